"""Structured Streaming forms of the log jobs.

``start_log_split`` reads the log topic as a stream and writes each route to its own folder per
micro-batch.  The new-visitor repair keeps each device's anchor in the query's state.  A batch
writes to ``batch=<id>/route=<name>/`` with overwrite, so a batch re-run after a failure
produces the same files: no loss and no duplicates.  ``start_page_records`` stores only the page
records, as a table that the summaries read as a stream.

``keyword_window_stream`` is the search-keyword summary as a watermarked streaming aggregation
(append mode: a window is emitted once the watermark passes its end; rows later than that are
dropped).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.operators import keywords as K
from clickledger.operators import logs as L
from clickledger.operators import traffic as TR
from clickledger.streaming.visitors import repair_is_new_stream, start_stream


def start_log_split(logs: DataFrame, target: str, checkpoint: str, grain: str = "ms", **trigger) -> StreamingQuery:
    """Start the log split over a streaming DataFrame of messages (``seq, value``)."""
    tagged = L.tag_logs(logs)
    claims = tagged.where("_valid").select("seq", "value", F.col("common.mid").alias("mid"), F.col("common.is_new").alias("is_new"), "ts")
    repaired = repair_is_new_stream(claims, grain).select("seq", "value", "is_new")
    dirty = tagged.where(~F.col("_valid")).select("seq", "value", F.lit(None).cast("string").alias("is_new"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        routed = L.routed_records(L.tag_logs(batch, keep=("is_new",)))
        routed.write.mode("overwrite").partitionBy("route").parquet(os.path.join(target, f"batch={batch_id}"))

    rows = repaired.union(dirty)
    return start_stream(rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint), rows, **trigger)


def read_routes(spark: SparkSession, target: str) -> DataFrame:
    """The routed output written by the stream: ``route, seq, idx, payload, batch``."""
    return spark.read.parquet(target).select("route", "seq", "idx", "payload", "batch")


def start_page_records(logs: DataFrame, target: str, checkpoint: str, grain: str = "ms", **trigger) -> StreamingQuery:
    """Append the page records of a stream of messages, with the new-visitor flag repaired, to Parquet files, each once."""
    records = L.flat_records(L.parse_logs(logs, L.PAGE_RECORD_FIELDS))
    pages = repair_is_new_stream(records, grain).where(~F.col("is_start")).select(*L.PAGE_LOG_COLUMNS)
    writer = pages.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return start_stream(writer, pages, **trigger)


def keyword_window_stream(logs: DataFrame, size_ms: int = 10_000, watermark_ms: int = 5_000) -> DataFrame:
    """Occurrences of each search word per window over a stream of messages."""
    pages = L.page_logs(L.parse_logs(logs, L.PAGE_RECORD_FIELDS))
    return TR.keyword_summary(K.extract_keywords(K.search_queries(pages)), size_ms, watermark_ms=watermark_ms)
