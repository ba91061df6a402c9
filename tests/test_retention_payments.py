"""Small hand-worked inputs for device retention, payments, dimension attributes and record numbers."""

import helpers
from pyspark.sql import functions as F

from clickledger.operators import changes as C
from clickledger.operators import trade as T
from clickledger.plans import reports
from clickledger.sources.streams import record_number
from clickledger.sources.tables import in_arrival_order

DAY = 86_400_000


def test_retention_counts_devices_by_days_since_the_first(spark, tmp_path):
    noon = 20_000 * DAY
    logs = [helpers.page("a", noon), helpers.page("a", noon + DAY), helpers.page("a", noon + DAY), helpers.start("b", noon),
            helpers.page("c", noon + DAY), helpers.page("c", 2**63 - 1)]  # the last time fits no date
    helpers.topic(spark, enumerate(logs)).withColumn("received_at", F.current_timestamp()).write.parquet(f"{tmp_path}/app_log.parquet")
    rows = reports.device_retention_daily(spark, str(tmp_path)).orderBy("first_day", "days_since").collect()
    assert [(r.days_since, r.cohort_size, r.devices, r.retention) for r in rows] == [(0, 2, 2, 1.0), (1, 2, 1, 0.5), (0, 1, 1, 1.0)]


def test_each_payment_meets_all_lines_of_its_order(spark):
    paid = lambda n, order, kind: helpers.change("payment_info", "insert", {"id": n, "order_id": order, "payment_type": kind, "total_amount": 9})
    feed = C.parse_changes(helpers.topic(spark, enumerate([paid("1", "7", "1101"), paid("2", "7", "none"), paid("3", "8", "1101")])))
    lines = spark.createDataFrame([("10", "7"), ("11", "7"), ("12", "9")], "id string, order_id string")
    lines = lines.select(*[F.col(c) if c in lines.columns else F.lit(None).cast("string").alias(c) for c in T.LINE_FACT_COLUMNS])
    got = T.paid_order_lines(feed, lines, helpers.dictionary(spark, [("1101", " card ")])).collect()
    assert sorted((r.payment_id, r.id, r.payment_type_name) for r in got) == [("1", "10", " card "), ("1", "11", " card ")]


def test_record_numbers_and_arrival_order(spark):
    records = spark.createDataFrame([(1, 999, 5, "b"), (1, 1000, 5, "c"), (0, 4, 5, "a"), (0, 5, 2000, None), (1, 2**40, 1999, "d")],
                                    "topic_partition int, topic_offset long, time_ms long, value string")
    assert [r.value for r in in_arrival_order(records).orderBy("arrival_no").collect()] == ["a", "b", "c", "d", None]
    numbered = records.select("value", record_number("topic_partition", "topic_offset").alias("seq")).where("value in ('b', 'c', 'd')")
    assert [r.value for r in numbered.orderBy("seq").collect()] == ["b", "c", "d"]
