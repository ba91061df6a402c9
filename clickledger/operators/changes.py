"""The shop database's row-change feed.

Each message is a JSON object ``{database, table, type, ts, xid, commit,
data, old}``: ``data`` is the row after the change and ``old`` the previous
values of the changed columns only.  Messages are parsed through Spark's
VARIANT type, which keeps decimal digits exactly (``12345678.90`` stays a
decimal; ``from_json`` into a string map would go through a double).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.jsontext import is_json_object

CHANGE_COLUMNS = ["seq", "database", "table_name", "type", "data", "old", "ts"]
_END = "\uE001"  # a private-use character: the item after a message
UPSERT_TYPES = ("insert", "update", "bootstrap-insert")


def _get(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, path, type_name)


def _is_string(v: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING", F.lit(False))


def tag_changes(raw: DataFrame) -> DataFrame:
    """Messages with ``_valid``, the parsed fields, ``xid`` and the raw ``value``.

    Valid means one JSON object with string ``table`` and ``type``.
    """
    value = F.col("value")
    # One strict parse, as the first of two items: the second is found there only if nothing else follows the message.
    items = raw.select("seq", "value", F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]'))).alias("_items"))
    tagged = items.select("seq", "value", _get(F.col("_items"), "$[0]", "variant").alias("_v"), _get(F.col("_items"), "$[1]", "string").alias("_next"))
    holds_end = reduce(or_, [value.contains(end) for end in (_END, r"\uE001", r"\ue001")])
    alone = (F.col("_next") == _END) & (~holds_end | is_json_object(value))
    valid = alone & _is_string(F.col("_v"), "$.table") & _is_string(F.col("_v"), "$.type")
    record = F.struct(
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        _get(F.col("_v"), "$.database", "string").alias("database"),
        _get(F.col("_v"), "$.table", "string").alias("table_name"),
        _get(F.col("_v"), "$.type", "string").alias("type"),
        _get(F.col("_v"), "$.data", "map<string,string>").alias("data"),
        _get(F.col("_v"), "$.old", "map<string,string>").alias("old"),
        _get(F.col("_v"), "$.ts", "string").alias("ts"),
        _get(F.col("_v"), "$.xid", "string").alias("xid"))
    # A one-element inline keeps filters on these fields from being pushed
    # below the parse, which would repeat it for every field read.  Generators
    # interpret their input, so the record is computed before, as compiled code.
    return tagged.select("seq", "value", record.alias("_record")).select("seq", "value", F.inline(F.array("_record")))


def parse_changes(raw: DataFrame) -> DataFrame:
    """Valid change messages: ``seq, database, table_name, type, data, old, ts``."""
    return tag_changes(raw).where("_valid").select(*CHANGE_COLUMNS)


def dirty_changes(raw: DataFrame) -> DataFrame:
    """Messages that are not valid changes, unchanged (the complement of :func:`parse_changes`)."""
    return tag_changes(raw).where(~F.col("_valid")).select("seq", "value")


def row_versions(raw: DataFrame, database: str = "shop") -> DataFrame:
    """Every stored state of every source row: ``table_name, id, xid, seq, deleted, data``.

    Inserts, updates and deletes count if they name their row's ``id`` and an integer ``xid``,
    which orders the changes however late or often they arrive.
    """
    xid = F.when(F.col("xid").rlike(r"^[+-]?[0-9]+$"), F.col("xid").try_cast("bigint"))
    rows = tag_changes(raw).where(F.col("_valid") & (F.col("database") == database) & F.col("type").isin("insert", "update", "delete"))
    return (rows.select("table_name", F.col("data")["id"].alias("id"), xid.alias("xid"), "seq", (F.col("type") == "delete").alias("deleted"), "data")
            .where("id is not null and xid is not null"))


def latest_rows(versions: DataFrame) -> DataFrame:
    """The rows that remain: per table and id the version with the largest ``xid``, then ``seq``, unless it is a delete."""
    last = versions.groupBy("table_name", "id").agg(F.max_by(F.struct("deleted", "data", "xid", "seq"), F.struct("xid", "seq")).alias("_last"))
    return last.where("not _last.deleted").select("table_name", "id", "_last.xid", "_last.seq", "_last.data")


def keep_upserts(changes: DataFrame, types: Sequence[str] = UPSERT_TYPES) -> DataFrame:
    """Changes that insert or update rows (bootstrap inserts included)."""
    return changes.where(F.col("type").isin(list(types)))


def replayed_messages(raw: DataFrame) -> DataFrame:
    """Identical message texts delivered more than once, among valid changes.

    One row per repeated text: ``first_seq, copies, table_name, type, xid``.
    A partial aggregate per text, so a message replayed many times is
    combined inside each task.
    """
    valid = tag_changes(raw).where("_valid")
    return (valid.groupBy("value")
            .agg(F.min_by(F.struct("seq", "table_name", "type", "xid"), "seq").alias("_first"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.col("_first.seq").alias("first_seq"), "copies",
                    F.col("_first.table_name").alias("table_name"), F.col("_first.type").alias("type"),
                    F.col("_first.xid").alias("xid")))


def select_table(changes: DataFrame, table: str, types: Sequence[str], columns: Sequence[str],
                 database: str | None = None, extra: Sequence[str | Column] = ()) -> DataFrame:
    """One table's changes with the named ``data`` keys as columns (absent keys are null)."""
    cond = (F.col("table_name") == table) & F.col("type").isin(list(types))
    if database is not None:
        cond = cond & (F.col("database") == database)
    return changes.where(cond).select(*[F.col("data")[c].alias(c) for c in columns], *extra)


def changed_to(changes: DataFrame, column: str, value: str) -> DataFrame:
    """Updates that set ``column`` to ``value`` and name its previous value in ``old``."""
    return changes.where((F.col("type") == "update") & (F.col("data")[column] == value)
                         & F.col("old")[column].isNotNull())
