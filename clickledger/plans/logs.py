"""Jobs over the app log topic: parsing, quarantine, the log split and visitor facts.

Every job reads ``app_log`` under ``data_dir`` and returns a DataFrame; none
collects data.  Columns are those the warehouse publishes for each output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import logs as L
from clickledger.operators import visitors as V
from clickledger.operators import keywords as K
from clickledger.operators import traffic as TR
from clickledger.operators.people import device_people
from clickledger.session import materialize
from clickledger.sources.tables import read_topic, read_words

APP_LOG = "app_log"


def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, APP_LOG)


def parsed_logs(spark: SparkSession, data_dir: str, fields: Sequence[str] = L.LOG_FIELDS) -> DataFrame:
    return L.parse_logs(raw_logs(spark, data_dir), fields)


def repaired_logs(spark: SparkSession, data_dir: str, grain: str = "ms", fields: Sequence[str] = L.PAGE_RECORD_FIELDS) -> DataFrame:
    """Valid logs with these fields and the repaired flag.

    The repair reads them twice, for each device's first message and for all, so they are parsed once and stored.
    """
    return L.repair_is_new(materialize(parsed_logs(spark, data_dir, fields), "parsed-logs"), grain)


def pages(spark: SparkSession, data_dir: str, grain: str = "ms") -> DataFrame:
    return L.page_logs(repaired_logs(spark, data_dir, grain))


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid app log messages as typed nested fields with their arrival order."""
    return parsed_logs(spark, data_dir)


def log_dirty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not valid logs, quarantined unchanged."""
    return L.dirty_logs(raw_logs(spark, data_dir))


def log_collect_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector-side filter: messages that parse as exactly one JSON value."""
    return L.collect_filter(raw_logs(spark, data_dir))


def is_new_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-visitor claims repaired per device at millisecond grain."""
    return L.is_new_repairs(repaired_logs(spark, data_dir, "ms", ("common", "ts")))


def is_new_repair_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-visitor claims repaired per device at UTC+8 day grain."""
    return L.is_new_repairs(repaired_logs(spark, data_dir, "day", ("common", "ts")))


def page_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page records: every valid non-start log, flat, with the repaired flag."""
    return pages(spark, data_dir)


def session_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page records that start a session."""
    return V.session_entries(pages(spark, data_dir))


def error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error objects alone: ``seq, error_code, msg``."""
    return L.error_logs(parsed_logs(spark, data_dir, ("error",)))


def error_logs_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error objects with device, app version, repaired flag and time."""
    return L.error_logs(repaired_logs(spark, data_dir, fields=("common", "error", "ts")), with_context=True)


def start_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """App start records alone."""
    return L.start_logs(parsed_logs(spark, data_dir, ("start",)))


def start_logs_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """App start records with device, version, channel, area, brand, model, flag and time."""
    return L.start_logs(repaired_logs(spark, data_dir), with_context=True)


def display_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per displayed item of a page record."""
    return L.display_logs(repaired_logs(spark, data_dir, fields=(*L.PAGE_RECORD_FIELDS, "displays")))


def action_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user action of a page record."""
    return L.action_logs(repaired_logs(spark, data_dir, fields=(*L.PAGE_RECORD_FIELDS, "actions")))


def log_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log job as routed records: ``route, seq, idx, payload``.

    One scan of the topic feeds all six routes; the device anchors for the
    new-visitor repair come from a partial aggregate of the same table.
    """
    tagged = L.tag_logs(raw_logs(spark, data_dir))
    repaired = L.repair_is_new(tagged)
    return L.routed_records(repaired)


def shared_pages(spark: SparkSession, data_dir: str, grain: str = "ms") -> DataFrame:
    """Page records computed once and kept in the checkpoint folder, for jobs
    that read them several times."""
    return materialize(pages(spark, data_dir, grain))


def unique_visit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session entries that do not replay the device's previous entry time."""
    entries = V.session_entries(shared_pages(spark, data_dir))
    return V.unique_visits(entries)


def unique_visits_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first session entry of each device per UTC+8 day."""
    return V.unique_visits_by_day(V.session_entries(pages(spark, data_dir)))


def bounce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session entries not followed within 10 seconds by another page of the session."""
    return V.bounces(shared_pages(spark, data_dir), within_ms=10_000)


def first_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """First home and product-detail view of each device per UTC+8 day and page."""
    return V.first_page_views(shared_pages(spark, data_dir))


def late_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page records a 2-second watermark on 10-second windows would drop."""
    return V.late_rows(shared_pages(spark, data_dir), 2_000, 10_000)


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions split by 30 minutes of inactivity per device."""
    return V.inactivity_sessions(shared_pages(spark, data_dir), gap_ms=1_800_000)


def traffic_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, unique visits and bounces as five measures each."""
    p = shared_pages(spark, data_dir)
    visits = V.unique_visits(V.session_entries(p))
    return TR.traffic_measures(p, visits, V.bounces(p, within_ms=10_000))


def traffic_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, sessions, page views, duration and bounces per 10-second window
    and app version, channel, area and new flag."""
    return TR.traffic_summary(traffic_measures(spark, data_dir), size_ms=10_000)


def traffic_summary_day_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic summary with day-grain repair and visits, hourly windows and a
    30-minute bounce timeout."""
    p = shared_pages(spark, data_dir, grain="day")
    visits = V.unique_visits_by_day(V.session_entries(p)).drop("day")
    measures = TR.traffic_measures(p, visits, V.bounces(p, within_ms=1_800_000))
    return TR.traffic_summary(measures, size_ms=3_600_000)


def page_view_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second window, devices making their first home and product-detail view of the day."""
    views = V.first_page_views(shared_pages(spark, data_dir))
    return TR.page_visitor_summary(views, size_ms=10_000)


def search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search texts typed by users, with their event time cut to seconds."""
    return K.search_queries(pages(spark, data_dir))


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each search text: Han runs and other letter/digit runs, lower-cased."""
    return K.extract_keywords(K.search_queries(pages(spark, data_dir)))


def search_keywords_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each search text, with Han runs cut by longest match against the word list."""
    return K.extract_keywords_vocab(K.search_queries(pages(spark, data_dir)), read_words(spark, data_dir))


def keyword_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each search word per 10-second window, with source 'search'."""
    return TR.keyword_summary(search_keywords(spark, data_dir), size_ms=10_000)


def approx_keyword_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent search words over the whole log (share at least 0.1%), with counts."""
    return K.frequent_words(search_keywords(spark, data_dir), support=0.001, error=0.0005)


def device_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each device: devices that share users, directly or through others."""
    return device_people(parsed_logs(spark, data_dir, ("common",)))
