"""Batch readers for topic tables and lookup tables.

A topic table holds one broker message per row: ``seq`` (arrival order,
unique), ``received_at`` and the message text ``value``.  The lookup tables
are the code dictionary ``base_dic`` and the search word list
``segment_words``.  Every reader selects only the columns it returns, so the
Parquet scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickledger.operators.ordered import places

TOPIC_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# Smallest slice of input worth its own task when an input is spread.
MIN_SPLIT_BYTES = 512 * 1024


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (one metadata call)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def spread(df: DataFrame, size_bytes: int | None = None, min_split_bytes: int = MIN_SPLIT_BYTES) -> DataFrame:
    """Round-robin an input that arrives in fewer splits than it deserves.

    A topic file written as one Parquet row group is scanned by one task, and
    all parsing before the first shuffle would run on one core.  The input is
    spread over at most one task per ``min_split_bytes`` (and no more tasks
    than the cluster has cores); tiny inputs and inputs that already have
    enough splits pass through without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    target = cores if size_bytes is None else min(cores, max(1, size_bytes // min_split_bytes))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Messages of a topic table as ``seq, value``, spread over the cores when large."""
    path = table_path(data_dir, name)
    return spread(spark.read.parquet(path).select("seq", "value"), input_bytes(spark, path))


def in_arrival_order(records: DataFrame) -> DataFrame:
    """Stored records of a partitioned topic with ``arrival_no``, their place in the whole topic from 1.

    ``records`` has ``topic_partition``, ``topic_offset``, ``time_ms`` and ``value``.  Records are
    ordered by time, then partition, then offset; those without a time come first.  Each
    second of the topic is numbered by its own task.
    """
    numbered = places(records, [], ["time_ms", "topic_partition", "topic_offset"], "arrival_no", width=1000)
    return numbered.select("topic_partition", "topic_offset", "arrival_no", "value")


def read_dictionary(spark: SparkSession, data_dir: str, name: str = "base_dic") -> DataFrame:
    """The code dictionary: ``dic_code`` (unique) and ``dic_name``."""
    return read_table(spark, data_dir, name).select("dic_code", "dic_name")


def read_words(spark: SparkSession, data_dir: str, name: str = "segment_words") -> DataFrame:
    """The search word list as one ``word`` column."""
    return read_table(spark, data_dir, name).select("word")
