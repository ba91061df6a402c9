"""Daily reports over the app log, by UTC+8 business day.

All are aggregates over the log outputs.  Distinct counts are computed by
first deduplicating ``(group, device)`` pairs with a partial aggregate, so a
busy device is combined inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.calendar import (epoch_seconds_local_day, is_calendar_day, local_day, timestamp_local_day,
                                            utc_text_local_day)
from clickledger.operators import logs as L
from clickledger.operators import trade as T
from clickledger.operators import visitors as V
from clickledger.plans import logs as P
from clickledger.plans import trade


def _day(col: str = "ts"):
    return local_day(F.col(col)).alias("day")


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct active devices and events per day, app version, channel and area."""
    logs = P.parsed_logs(spark, data_dir)
    rows = logs.select(_day(), F.col("common.vc").alias("vc"), F.col("common.ch").alias("ch"),
                       F.col("common.ar").alias("ar"), F.col("common.mid").alias("mid"))
    per_device = rows.groupBy("day", "vc", "ch", "ar", "mid").agg(F.count(F.lit(1)).alias("_n"))
    return per_device.groupBy("day", "vc", "ch", "ar").agg(F.count(F.lit(1)).alias("devices"),
                                                          F.sum("_n").cast("bigint").alias("events"))


def approx_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active devices per day and channel (HyperLogLog++, 2% error),
    never above the group's row count."""
    logs = P.parsed_logs(spark, data_dir)
    return (logs.select(_day(), F.col("common.ch").alias("ch"), F.col("common.mid").alias("mid"))
            .groupBy("day", "ch")
            .agg(F.least(F.approx_count_distinct("mid", 0.02), F.count(F.lit(1))).alias("devices_est")))


def bounce_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, bounces and bounce rate per day and channel."""
    pages = P.shared_pages(spark, data_dir)
    entries = V.session_entries(pages).select(_day(), "ch", F.lit(1).alias("s"), F.lit(0).alias("b"))
    bounced = V.bounces(pages, within_ms=10_000).select(_day(), "ch", F.lit(0).alias("s"), F.lit(1).alias("b"))
    counts = (entries.unionByName(bounced).groupBy("day", "ch")
              .agg(F.sum("s").cast("bigint").alias("sessions"), F.sum("b").cast("bigint").alias("bounces")))
    return (counts.where(F.col("sessions") > 0)
            .withColumn("bounce_rate", F.col("bounces") / F.col("sessions")))


def new_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices claiming to be new, and new after the millisecond and day repairs, per day and channel."""
    logs = P.parsed_logs(spark, data_dir)
    both = L.repair_is_new(logs, "ms", day_column="_day_flag")
    flags = (both.select(_day(), F.col("common.ch").alias("ch"), F.col("common.mid").alias("mid"),
                         (F.col("common.is_new") == "1").alias("c"), (F.col("is_new") == "1").alias("m"),
                         (F.col("_day_flag") == "1").alias("d"))
             .groupBy("day", "ch", "mid")
             .agg(F.bool_or("c").alias("c"), F.bool_or("m").alias("m"), F.bool_or("d").alias("d")))
    return flags.groupBy("day", "ch").agg(F.count_if("c").cast("bigint").alias("claimed"),
                                          F.count_if("m").cast("bigint").alias("repaired_ms"),
                                          F.count_if("d").cast("bigint").alias("repaired_day"))


def session_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, page views per session and time spent per day and app version.

    A session is an entry plus the device's following pages by ``(ts, seq)``
    up to the next entry; pages before a device's first entry are left out.
    """
    tagged = (V.assign_sessions(P.shared_pages(spark, data_dir))
              .where(F.col("_session").isNotNull()))
    sessions = (tagged.groupBy("_session")
                .agg(F.count(F.lit(1)).alias("_pages"),
                     F.sum(F.coalesce(F.col("during_time"), F.lit(0))).alias("_dur")))
    return (sessions.select(local_day(F.col("_session.ts")).alias("day"), F.col("_session.vc").alias("vc"),
                            "_pages", "_dur")
            .groupBy("day", "vc")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("_pages").cast("bigint").alias("page_views"),
                 F.sum("_dur").cast("bigint").alias("dur_sum"))
            .withColumn("avg_pages", F.col("page_views") / F.col("sessions")))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from one page to the next (by ``last_page_id``) per day, with devices."""
    pages = P.pages(spark, data_dir).select(_day(), "last_page_id", "page_id", "mid")
    per_device = pages.groupBy("day", "last_page_id", "page_id", "mid").agg(F.count(F.lit(1)).alias("_n"))
    return per_device.groupBy("day", "last_page_id", "page_id").agg(
        F.sum("_n").cast("bigint").alias("moves"), F.count(F.lit(1)).alias("devices"))


def top_keywords_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent search words per day (ties by word in code-point order)."""
    words = P.search_keywords(spark, data_dir)
    counts = (words.select(timestamp_local_day("row_time").alias("day"), "word")
              .groupBy("day", "word").agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy("day").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 10)
            .select("day", "rank", "word", "occurrences"))


FUNNEL_STEPS = ("home", "good_detail", "cart", "trade", "payment")


def purchase_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices reaching each shopping step per day, counted independently."""
    pages = P.pages(spark, data_dir)
    step = F.when(F.col("page_id").isin(list(FUNNEL_STEPS)), F.col("page_id"))
    pairs = pages.select(_day(), step.alias("step"), "mid").groupBy("day", "step", "mid").agg(F.lit(1).alias("_x"))
    return pairs.groupBy("day").agg(*[F.count_if(F.col("step") == s).cast("bigint").alias(s) for s in FUNNEL_STEPS])


def _events_and_devices(df: DataFrame, keys: list, count_name: str) -> DataFrame:
    per_device = df.groupBy(*keys, "mid").agg(F.count(F.lit(1)).alias("_n"))
    return per_device.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias(count_name),
                                         F.count(F.lit(1)).alias("devices"))


def error_counts_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """App errors per day, app version and error code, with affected devices."""
    errs = L.error_logs(P.repaired_logs(spark, data_dir, fields=("common", "error", "ts")), with_context=True)
    return _events_and_devices(errs.select(_day(), "vc", "error_code", "mid"), ["day", "vc", "error_code"], "errors")


def start_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of start loading time per app version and brand."""
    starts = L.start_logs(P.repaired_logs(spark, data_dir), with_context=True)
    q = F.percentile_approx("loading_time", [0.5, 0.95], 10_000)
    return (starts.where(F.col("loading_time").isNotNull()).groupBy("vc", "ba")
            .agg(F.count(F.lit(1)).alias("starts"), q.alias("_q"))
            .select("vc", "ba", "starts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def display_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item exposures per day, display type and item, with devices."""
    shown = P.display_logs(spark, data_dir).select(
        _day(), F.col("display")["display_type"].alias("display_type"), F.col("display")["item"].alias("item"), "mid")
    return _events_and_devices(shown, ["day", "display_type", "item"], "exposures")


def action_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """User actions per day (of the parent record), action and page, with devices."""
    acts = P.action_logs(spark, data_dir).select(
        _day(), F.col("action")["action_id"].alias("action_id"), "page_id", "mid")
    return _events_and_devices(acts, ["day", "action_id", "page_id"], "actions")


def device_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the devices first seen on a day, how many are active again each number of days later."""
    active = (P.parsed_logs(spark, data_dir).select(F.col("common.mid").alias("mid"), _day())
              .where(is_calendar_day("day")))
    days = active.groupBy("mid").agg(F.collect_set("day").alias("days"))  # at most one entry per calendar day
    seen = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = (seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_since"))
              .agg(F.count(F.lit(1)).alias("devices")))
    cohort = F.max(F.when(F.col("days_since") == 0, F.col("devices"))).over(Window.partitionBy("first_day"))
    return (counts.withColumn("cohort_size", cohort)
            .select("first_day", "days_since", "cohort_size", "devices", (F.col("devices") / F.col("cohort_size")).alias("retention")))


def _sku_views(logs: DataFrame) -> DataFrame:
    """One row per product exposure and per product-detail view, from one pass over the page records."""
    def seen(sku, exposures: int, views: int):
        return F.struct(sku.alias("sku_id"), F.lit(exposures).alias("exposures"), F.lit(views).alias("detail_views"))

    shown = F.transform(F.filter("displays", lambda d: d["item_type"] == "sku_id"), lambda d: seen(d["item"], 1, 0))
    viewed = F.when((F.col("page.page_id") == "good_detail") & (F.col("page.item_type") == "sku_id"),
                    F.array(seen(F.col("page.item"), 0, 1)))
    none = F.array().cast("array<struct<sku_id:string,exposures:int,detail_views:int>>")
    return logs.where(F.col("start").isNull()).select(
        _day(), F.inline(F.concat(F.coalesce(shown, none), F.coalesce(viewed, none))))


def sku_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures, detail views, units added to carts, order lines and placed amount per day and product."""
    rows, codes = trade.stored_orders(spark, data_dir, "cart_info"), trade.dictionary(spark, data_dir)
    carts = T.cart_additions(rows, codes).select(epoch_seconds_local_day("ts").alias("day"), "sku_id",
                                                 T.integer_text("sku_num").alias("cart_units"))
    lines = trade.one_per_line(T.placed_order_lines(T.order_lines_wide(rows, codes))).select(
        utc_text_local_day("create_time").alias("day"), "sku_id", F.lit(1).alias("order_lines"),
        F.col("split_total_amount").try_cast("decimal(16,2)").alias("amount"))
    measures = {"exposures": "bigint", "detail_views": "bigint", "cart_units": "bigint", "order_lines": "bigint", "amount": "decimal(20,2)"}
    every = (_sku_views(P.parsed_logs(spark, data_dir)).unionByName(carts, allowMissingColumns=True)
             .unionByName(lines, allowMissingColumns=True))
    return (every.where(F.col("sku_id").isNotNull() & is_calendar_day("day")).groupBy("day", "sku_id")
            .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(kind).alias(m) for m, kind in measures.items()]))


def order_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each placed order with the buyer's last app visit before it."""
    pages = L.page_logs(P.parsed_logs(spark, data_dir, L.PAGE_RECORD_FIELDS))
    return T.attributed_orders(T.header_versions(trade.changes(spark, data_dir)), pages)
