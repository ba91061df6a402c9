"""Business days and window labels do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import oracle
from clickledger.plans import logs, reports, trade

JOBS = [logs.traffic_window_job, logs.unique_visits_day, reports.top_keywords_daily,
        trade.order_amount_by_province_daily, trade.cancel_rate_daily, trade.order_header_versions]


def _portable(df):
    # Timestamps as epoch microseconds, so collected values do not depend on the zone either.
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_results_ignore_session_zone(spark, sample_dir, job):
    utc = oracle.spark_rows(_portable(job(spark, sample_dir)))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = oracle.spark_rows(_portable(job(spark, sample_dir)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
