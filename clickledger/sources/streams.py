"""Streaming readers for the topics: Kafka when the connector is present, else files.

Both return ``seq, value``: the message text and its arrival order.  For
Kafka, ``seq`` is unique over the topic and increases within a partition;
the operators that need a device's arrival order read it per device, and a
device's messages share a partition when the producer keys them by device.
A stored topic gets one order over all partitions from
:func:`clickledger.sources.tables.in_arrival_order`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.sources.tables import TOPIC_SCHEMA


def record_number(partition: str, offset: str) -> Column:
    """A number for a record of a partitioned topic: unique, and increasing within a partition."""
    return F.shiftleft(F.col(offset).cast("bigint"), 16) + F.col(partition)


def read_topic_stream(spark: SparkSession, path: str | None = None, *, servers: str | None = None,
                      topic: str | None = None, starting: str = "latest",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as a streaming DataFrame of ``seq, value``.

    With ``servers`` and ``topic`` it reads Kafka from ``starting`` offsets
    (``seq`` is the offset, followed by 16 bits for the partition).  Otherwise
    it tails Parquet files of topic rows under ``path``.
    """
    if servers:
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic).option("startingOffsets", starting).load())
        return raw.select(record_number("partition", "offset").alias("seq"), F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select("seq", "value")


def replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored topic table as a streaming DataFrame of ``seq, value``, all of it in the first batch."""
    # A pattern, because a plain path to a single file cannot be streamed; a folder of files matches too.
    return spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]").select("seq", "value")
