"""Streams over a change feed whose rows are corrected and withdrawn, and whose dictionary changes on the way.

Both keep what they need as append-only folders, one per micro-batch, which a batch that runs
again overwrites: a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.operators import changes as C
from clickledger.operators import lookups as K
from clickledger.operators import trade as T
from clickledger.sinks.files import read_changelog, write_changelog
from clickledger.streaming.visitors import start_stream

ORDER_TABLES = ("order_info", "order_detail", "order_detail_activity", "order_detail_coupon")
_LINE_SCHEMA = ", ".join(f"{c} string" for c in T.CURRENT_LINE_COLUMNS)
# The facts that carry a dictionary code: table, code column, change types.
CODED_FACTS = (("order_detail", "source_type", ("insert",)), ("order_info", "order_status", ("insert", "update")))


def _start(feed: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str, **trigger) -> StreamingQuery:
    return start_stream(feed.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint), feed, **trigger)


def _file_key() -> Column:
    """The order that a row belongs to: activities and coupons are filed under it as ``order_detail_id``."""
    data, table = F.col("data"), F.col("table_name")
    return F.when(table == "order_info", F.col("id")).when(table == "order_detail", data["order_id"]).otherwise(data["order_detail_id"])


def touched_lines(versions: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """(line ids, row versions needed to compute them anew) after the batch with this number.

    A line is touched by its own changes and by those of a row filed under an order that the
    line belongs or belonged to.
    """
    keyed = versions.withColumn("order", _file_key())
    changed = keyed.where(F.col("batch") == batch_id).select("table_name", "id").distinct()
    orders = keyed.join(changed, ["table_name", "id"], "left_semi").select("order").distinct()
    filed = keyed.join(orders, "order", "left_semi").select("table_name", "id").distinct()
    lines = filed.where("table_name = 'order_detail'").select("id")
    # Lines may have moved to orders that the batch does not name, so those orders' rows are needed, too.
    homes = keyed.join(filed, ["table_name", "id"], "left_semi").select("order").distinct()
    around = keyed.join(homes, "order", "left_semi").select("table_name", "id").distinct()
    return lines, versions.join(around, ["table_name", "id"], "left_semi")


def start_current_lines(feed: DataFrame, dictionary: DataFrame, root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the wide order lines current under ``root``; read them with :func:`read_current_lines`.

    ``feed`` is a streaming DataFrame of change messages (``seq, value``).  Each batch appends to a
    changelog keyed by line id: the new state of every line that it touches, or its withdrawal.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = C.row_versions(batch).where(F.col("table_name").isin(*ORDER_TABLES))
        rows.write.mode("overwrite").parquet(f"{root}/versions/batch={batch_id}")
        lines, versions = touched_lines(feed.sparkSession.read.parquet(f"{root}/versions"), batch_id)
        current = T.current_order_lines(C.latest_rows(versions), dictionary).withColumn("_remains", F.lit(True))
        log = lines.join(current, "id", "left").withColumns({"_withdrawn": F.col("_remains").isNull(), "version": F.lit(batch_id)})
        write_changelog(log.drop("_remains"), f"{root}/changelog/batch={batch_id}", order=("version",), mode="overwrite", deleted="_withdrawn")

    return _start(feed, each_batch, checkpoint, **trigger)


def read_current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The order lines that remain, one row each."""
    return read_changelog(spark, f"{root}/changelog", _LINE_SCHEMA, order=("version",))


def coded_facts(changes: DataFrame) -> DataFrame:
    """(seq, table_name, id, code) of the order lines and headers that carry a dictionary code."""
    code = F.lit(None).cast("string")
    for table, column, types in CODED_FACTS:
        code = F.when((F.col("table_name") == table) & F.col("type").isin(*types), F.col("data")[column]).otherwise(code)
    return changes.select("seq", "table_name", F.col("data")["id"].alias("id"), code.alias("code")).where("code is not null")


def start_named_facts(feed: DataFrame, root: str, checkpoint: str, database: str = "shop", **trigger) -> StreamingQuery:
    """Append the feed's coded facts to ``root/facts``, each with its code's name as it stood on arrival.

    The dictionary (``base_dic``) changes in the same feed: every batch stores its changes and
    names its facts by all that are stored, so a code added while the stream runs is found.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        changes = C.tag_changes(batch).where(F.col("_valid") & (F.col("database") == database))
        entries = changes.where("table_name = 'base_dic'").select("seq", F.col("xid").try_cast("bigint").alias("xid"), "type", "data")
        entries.write.mode("overwrite").parquet(f"{root}/dictionary/batch={batch_id}")
        versions = K.dictionary_versions(feed.sparkSession.read.parquet(f"{root}/dictionary"))
        K.lookup_on_arrival(coded_facts(changes), versions).write.mode("overwrite").parquet(f"{root}/facts/batch={batch_id}")

    return _start(feed, each_batch, checkpoint, **trigger)
