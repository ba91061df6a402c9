"""Streaming dimension maintenance.

Before each micro-batch the current rules are computed anew from the rule table, so a rule
change applies from the next batch on.  The batch's routed rows are appended to the dimension
log under the batch's number, which a restart repeats, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.operators import changes as C
from clickledger.operators import dimensions as D
from clickledger.sinks.dimension_log import DimensionLog
from clickledger.streaming.visitors import start_stream


def start_dimension_stream(changes: DataFrame, load_rules: Callable[[], DataFrame], log: DimensionLog,
                           checkpoint: str, **trigger) -> StreamingQuery:
    """Start the stream over a streaming DataFrame of change messages (``seq, value``).

    ``load_rules`` returns the messages of the rule topic that are there by now.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rules = D.current_rules(D.parse_rule_changes(load_rules()))
        log.append(D.route_dimensions(C.keep_upserts(C.parse_changes(batch)), rules), D.table_specs(rules), batch_id)

    return start_stream(changes.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint), changes, **trigger)


def write_rule_snapshot(snapshot: DataFrame, target: str) -> None:
    """Store the rule table's present rows (the five rule fields) as the first events of a feed."""
    none = snapshot.sparkSession.createDataFrame([], f"seq long, {D.RULE_CHANGE_SCHEMA.simpleString()[7:-1]}")
    D.rule_events(snapshot, none).write.mode("overwrite").parquet(f"{target}/batch=-1")


def start_rule_feed(changes: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append the changes of the rule table to the feed under ``target``, numbered on from what it holds.

    ``changes`` is a streaming DataFrame of rule messages (``seq, value``).  A restart goes on
    where the stream stopped and never reads the snapshot again.
    """
    spark = changes.sparkSession
    none = spark.createDataFrame([], D.RULE_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        held = read_rule_feed(spark, target).where(F.col("batch") < batch_id).agg(F.max("event_no")).first()[0] or 0
        events = D.rule_events(none, D.parse_rule_changes(batch))
        events.withColumn("event_no", F.col("event_no") + held).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return start_stream(changes.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint), changes, **trigger)


def read_rule_feed(spark: SparkSession, target: str) -> DataFrame:
    """``event_no, op, before, after, batch``; with ``event_no`` as ``seq`` it gives the current rules."""
    return spark.read.parquet(target)
