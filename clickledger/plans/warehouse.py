"""The whole warehouse in one run: every log, fact, summary and dimension output, written and described.

A build writes only new folders.  Its last step publishes it, by one row in ``<root>/published``;
readers take the build that was published last.  So a build that stops midway is never seen, and
a repeated one neither doubles nor loses rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import changes as C
from clickledger.operators import dimensions as D
from clickledger.operators import keywords as K
from clickledger.operators import logs as L
from clickledger.operators import trade as T
from clickledger.operators import traffic as TR
from clickledger.operators import visitors as V
from clickledger.plans import dimensions, logs, trade
from clickledger.session import materialize, scratch_subdir
from clickledger.sinks import files
from clickledger.sinks.dimension_log import DimensionLog

HEADER_VERSION = ("_header_seq", "_activity_seq", "_coupon_seq")  # orders the records of an order line


def _json(df: DataFrame, target: str) -> DataFrame:
    files.write_json(df, target)
    return df.sparkSession.read.schema(df.schema).json(target)


def _summary(df: DataFrame, target: str) -> DataFrame:
    files.write_summary(df, target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def write_log_outputs(raw: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the outputs of the app log under ``root``; returns them by name, as read back.

    Dirty messages are quarantined, valid ones split into their records by a single write.
    Visits and bounces are taken from the page records as written, and the traffic summary from all three.
    """
    spark = raw.sparkSession
    tagged = materialize(L.repair_is_new(materialize(L.tag_logs(raw), "tagged-logs")), "repaired-logs")
    valid = tagged.where("_valid")
    files.write_routes(L.routed_records(tagged).where("route <> 'dirty'"), f"{root}/log_records")
    splits = {"error": L.error_logs, "start": L.start_logs, "display": L.display_logs, "action": L.action_logs, "page": L.page_logs}
    out = {f"{route}_logs": files.read_route(spark, f"{root}/log_records", route, split(valid).schema) for route, split in splits.items()}
    out["log_dirty_lines"] = _json(tagged.where("not _valid").select("seq", "value"), f"{root}/log_dirty_lines")

    pages = out["page_logs"] = materialize(out["page_logs"], "page-records")  # read many times below
    visits = out["unique_visit_job"] = _json(V.unique_visits(V.session_entries(pages)), f"{root}/unique_visits")
    bounces = out["bounce_job"] = _json(V.bounces(pages, within_ms=10_000), f"{root}/bounces")
    traffic = TR.traffic_summary(TR.traffic_measures(pages, visits, bounces), size_ms=10_000)
    viewers = TR.page_visitor_summary(V.first_page_views(pages), size_ms=10_000)
    words = TR.keyword_summary(K.extract_keywords(K.search_queries(pages)), size_ms=10_000)
    out["traffic_window_job"] = _summary(traffic, f"{root}/traffic_windows")
    out["page_view_window_job"] = _summary(viewers, f"{root}/page_view_windows")
    out["keyword_window_job"] = _summary(words, f"{root}/keyword_windows")
    return out


def write_trade_outputs(changes: DataFrame, dictionary: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the trade facts under ``root``; returns them by name, as read back.

    Order lines are a changelog keyed by line; placed and cancelled lines are read from it.
    """
    wide = T.order_lines_wide(changes, dictionary, keep_versions=True)
    files.write_changelog(wide, f"{root}/order_lines", order=HEADER_VERSION)
    lines = materialize(files.read_records(changes.sparkSession, f"{root}/order_lines", wide.drop(*HEADER_VERSION).schema), "order-lines")
    return {
        "order_preprocess_job": lines,
        "order_detail_job": _json(T.placed_order_lines(lines), f"{root}/placed_order_lines"),
        "order_cancel_job": _json(T.cancelled_order_lines(lines), f"{root}/cancelled_order_lines"),
        "cart_add_job": _json(T.cart_additions(changes, dictionary), f"{root}/cart_additions"),
        "order_refund_job": _json(T.order_refunds(changes, dictionary), f"{root}/order_refunds"),
    }


def described(name: str, df: DataFrame) -> DataFrame:
    """``output, column_name, row_count, filled`` of an output: its rows, and those where each column is not null."""
    counts = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled")) for c in df.columns]).alias("_columns"))
    return counts.select(F.lit(name).alias("output"), "row_count", F.inline("_columns")).select("output", "column_name", "row_count", "filled")


def described_dimensions(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """The same of every dimension table that the rules name, with or without rows."""
    filled = D.wide_rows(cells, rules).groupBy("sink_table", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("value").alias("filled"))
    named = D.table_columns(rules).select("sink_table", F.explode("columns").alias("column_name"))
    return named.join(filled, ["sink_table", "column_name"], "left").select(
        F.col("sink_table").alias("output"), "column_name", F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("filled", F.lit(0)).alias("filled"))


def build_warehouse(spark: SparkSession, data_dir: str, root: str) -> str:
    """Build all outputs from the feeds under ``data_dir`` and publish them under ``root``; returns the build's folder.

    The folder also holds a ``report`` of what was written, taken from the outputs as read back.
    """
    build = f"{root.rstrip('/')}/build-{uuid.uuid4().hex}"
    changes = materialize(trade.changes(spark, data_dir), "changes")
    rules = materialize(dimensions.rules(spark, data_dir), "rules")
    outputs = write_log_outputs(logs.raw_logs(spark, data_dir), build)
    outputs |= write_trade_outputs(changes, trade.dictionary(spark, data_dir), build)
    tables = DimensionLog(spark, f"{build}/dimensions")
    tables.append(D.route_dimensions(C.keep_upserts(changes), rules), D.table_columns(rules), 0)

    report = reduce(DataFrame.unionByName, [described(name, df) for name, df in outputs.items()])
    report.unionByName(described_dimensions(tables.cells(), rules)).coalesce(1).write.parquet(f"{build}/report")
    spark.range(1).select(F.lit(build).alias("build"), F.current_timestamp().alias("at")).write.mode("append").parquet(f"{root.rstrip('/')}/published")
    return build


def published_build(spark: SparkSession, root: str) -> str:
    """The folder of the build under ``root`` that was published last."""
    return spark.read.parquet(f"{root.rstrip('/')}/published").agg(F.max_by("build", "at")).first()[0]


def warehouse_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse in a new folder under the checkpoint folder; one row per output and column says what it holds."""
    root = scratch_subdir(spark, f"warehouse/{uuid.uuid4().hex}")
    build_warehouse(spark, data_dir, root)
    return spark.read.parquet(f"{published_build(spark, root)}/report")
