"""Calendar helpers, the streaming topic reader and the broadcast bound."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from clickledger.functions.calendar import local_day, local_label, utc_text_local_day, utc_text_to_timestamp
from clickledger.sources.streams import read_topic_stream
from clickledger.sources.tables import TOPIC_SCHEMA


def test_calendar_at_utc8(spark):
    turn = 1_772_467_200_000  # 2026-03-02 16:00:00 UTC, midnight at UTC+8
    df = spark.createDataFrame([(turn - 1,), (turn,), (17_724_096_000_000,), (None,)], "ms long")
    rows = df.select(local_day("ms").alias("d"), local_label("ms").alias("l")).collect()
    assert rows[0].d == dt.date(2026, 3, 2) and rows[0].l == "2026-03-02 23:59:59"
    assert rows[1].d == dt.date(2026, 3, 3) and rows[1].l == "2026-03-03 00:00:00"
    assert rows[2].d.year == 2531  # a far-future time still gets a date
    assert rows[3].d is None and rows[3].l is None


def test_utc_text(spark):
    df = spark.createDataFrame([("2026-03-02 16:00:00",), ("not a time",), (None,)], "t string")
    rows = df.select(utc_text_to_timestamp("t").alias("ts"), utc_text_local_day("t").alias("d")).collect()
    assert rows[0].ts == dt.datetime(2026, 3, 2, 16, 0) and rows[0].d == dt.date(2026, 3, 3)
    assert rows[1].ts is None and rows[2].d is None


def test_topic_stream_from_files(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    spark.createDataFrame([(1, None, "a"), (2, None, "b")], TOPIC_SCHEMA).write.parquet(os.path.join(folder, "p"))
    stream = read_topic_stream(spark, os.path.join(folder, "p"), max_files_per_trigger=1)
    q = stream.writeStream.format("memory").queryName("topic_rows").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted((r.seq, r.value) for r in spark.table("topic_rows").collect()) == [(1, "a"), (2, "b")]
