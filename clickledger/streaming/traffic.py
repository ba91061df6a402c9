"""The traffic and page-visitor summaries as streams over page records.

Unique visits and bounces keep per-device state (:mod:`clickledger.streaming.visitors`); page
measures need none.  Each micro-batch adds its window sums to the summary table as its own
partition ``batch=<id>``, written with overwrite; the summary is the sum over all partitions.
A batch re-run after a failure replaces its own partition, so a restart neither loses nor
double-counts rows, and a bounce decided long after its window closed is still counted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.calendar import DAY_MS
from clickledger.operators import traffic as TR
from clickledger.operators import visitors as V
from clickledger.streaming.visitors import bounces_stream, first_page_views_stream, start_stream, unique_visits_stream


def traffic_measure_stream(pages: DataFrame, within_ms: int = 10_000, delay_ms: int = 2_000, ttl_ms: int | None = DAY_MS) -> DataFrame:
    """Measure rows (page, visit, bounce) of a stream of page records."""
    return TR.traffic_measures(pages, unique_visits_stream(V.session_entries(pages), ttl_ms), bounces_stream(pages, within_ms, delay_ms))


def _start_sums(sums, rows: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sums(batch).write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))

    return start_stream(rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint), rows, **trigger)


def start_traffic_summary(pages: DataFrame, target: str, checkpoint: str, size_ms: int = 10_000, within_ms: int = 10_000,
                          delay_ms: int = 2_000, **trigger) -> StreamingQuery:
    """Start the traffic summary; partial sums land under ``target/batch=<id>``."""
    return _start_sums(lambda batch: TR.traffic_partials(batch, size_ms), traffic_measure_stream(pages, within_ms, delay_ms), target, checkpoint, **trigger)


def start_page_view_summary(pages: DataFrame, target: str, checkpoint: str, size_ms: int = 10_000, **trigger) -> StreamingQuery:
    """Start the count of first home and product-detail views of the day per window."""
    return _start_sums(lambda batch: TR.page_visitor_partials(batch, size_ms), first_page_views_stream(pages), target, checkpoint, **trigger)


def read_page_view_summary(spark: SparkSession, target: str, size_ms: int = 10_000) -> DataFrame:
    """The page-visitor summary rows: partial counts of all batches added up."""
    return TR.combine_page_visitor_partials(spark.read.parquet(target).drop("batch"), size_ms)


def read_traffic_summary(spark: SparkSession, target: str, size_ms: int = 10_000) -> DataFrame:
    """The summary rows: the partial sums of all batches added up."""
    return TR.combine_traffic_partials(spark.read.parquet(target).drop("batch"), size_ms)
