"""Jobs over the row-change topic: parsing, quarantine, trade facts and order reports.

Every job reads ``db_changes`` (and ``base_dic`` where names or codes are
checked) under ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.calendar import epoch_seconds_local_day, timestamp_local_day, utc_text_local_day
from clickledger.operators import changes as C
from clickledger.operators import trade as T
from clickledger.session import materialize, scratch_subdir
from clickledger.sinks.files import write_summary
from clickledger.sources.streams import replay_table
from clickledger.sources.tables import read_dictionary, read_topic
from clickledger.streaming.order_edits import read_current_lines, start_current_lines, start_named_facts

DB_CHANGES = "db_changes"
ORDER_EDITS = "order_edits"


def raw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, DB_CHANGES)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_changes(raw_changes(spark, data_dir))


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dictionary(spark, data_dir)


def change_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid change messages: database, table, type, data and old maps, commit time."""
    return changes(spark, data_dir)


def change_dirty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages that are not valid JSON objects with a table and type."""
    return C.dirty_changes(raw_changes(spark, data_dir))


def change_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that insert or update rows, bootstrap inserts included."""
    return C.keep_upserts(changes(spark, data_dir))


def change_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts delivered more than once."""
    return C.replayed_messages(raw_changes(spark, data_dir))


def order_header_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order header inserts and updates as typed columns."""
    return T.header_versions(changes(spark, data_dir))


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status transitions with old and new status."""
    return T.status_changes(T.header_versions(changes(spark, data_dir)))


def dictionary_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts dropped because their code is not in the dictionary, per table, column and code."""
    return T.dictionary_misses(changes(spark, data_dir), dictionary(spark, data_dir))


def cart_add_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart additions with the added quantity and the source type name."""
    return T.cart_additions(changes(spark, data_dir), dictionary(spark, data_dir))


ORDER_TABLES = ("order_detail", "order_info", "order_detail_activity", "order_detail_coupon")


def stored_orders(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    """Changes of the order tables, and of the tables ``others``, parsed once for the jobs that join them."""
    return materialize(changes(spark, data_dir).where(F.col("table_name").isin([*ORDER_TABLES, *others])))


def _wide(spark, data_dir, promo_key="order_id", keep_versions=False):
    return T.order_lines_wide(stored_orders(spark, data_dir), dictionary(spark, data_dir), promo_key=promo_key,
                              keep_versions=keep_versions)


def order_preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted order lines x header versions x activities x coupons, with dictionary names."""
    return _wide(spark, data_dir)


def upsert_topic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last written row per line id of the order-line changelog."""
    return T.changelog_snapshot(_wide(spark, data_dir, keep_versions=True))


def order_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as placed."""
    return T.placed_order_lines(_wide(spark, data_dir))


def order_cancel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of header updates carrying the cancelled status."""
    return T.cancelled_order_lines(_wide(spark, data_dir))


def order_cancel_on_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled order lines counted once, at the move into the cancelled status."""
    return T.cancelled_order_lines(_wide(spark, data_dir), on_transition=True)


def order_lines_by_line_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed order lines with activities and coupons attached to the right line."""
    return T.placed_order_lines(_wide(spark, data_dir, promo_key="id"))


def order_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed order lines of each payment, with the payment type's name."""
    rows, codes = stored_orders(spark, data_dir, "payment_info"), dictionary(spark, data_dir)
    lines = T.placed_order_lines(T.order_lines_wide(rows, codes))
    return T.paid_order_lines(rows, lines, codes)


def order_refund_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund requests joined to the order's move into refund status."""
    return T.order_refunds(changes(spark, data_dir), dictionary(spark, data_dir))


def order_refund_with_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund rows with the refund type's dictionary name."""
    return T.order_refunds(changes(spark, data_dir), dictionary(spark, data_dir), with_name=True)


def order_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known status of every order."""
    return T.current_order_status(T.header_versions(changes(spark, data_dir)))


def order_payment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from order creation to payment for each paid order."""
    return T.payment_latency(T.header_versions(changes(spark, data_dir)))


def one_per_line(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """One row per line id (and extra keys): replays and promotion matches collapse."""
    cols = [c for c in lines.columns if c not in ("id", *extra_keys)]
    return (lines.groupBy("id", *extra_keys).agg(F.min(F.struct(*cols)).alias("_r"))
            .select("id", *extra_keys, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def _top(df: DataFrame, part: str, order, limit: int) -> DataFrame:
    # Top-k per group: Spark applies a partial per-task limit before the shuffle.
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(part).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= limit)


def order_amount_by_province_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed order amount and lines per UTC+8 day and province."""
    lines = one_per_line(order_detail_job(spark, data_dir))
    return (lines.withColumn("day", utc_text_local_day("create_time"))
            .groupBy("day", "province_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
                 F.sum(F.col("split_total_amount").try_cast("decimal(16,2)")).cast("decimal(20,2)").alias("amount")))


def top_sku_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest placed amount per UTC+8 day."""
    lines = one_per_line(order_detail_job(spark, data_dir))
    sums = (lines.withColumn("day", utc_text_local_day("create_time"))
            .groupBy("day", "sku_id")
            .agg(F.sum(F.col("split_total_amount").try_cast("decimal(16,2)")).cast("decimal(20,2)").alias("amount")))
    top = _top(sums, "day", [F.col("amount").desc(), F.col("sku_id").try_cast("decimal(38,0)").asc(),
                             F.col("sku_id").asc()], 10)
    return top.select("day", "rank", "sku_id", "amount")


def promotion_reductions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and coupon reductions on placed lines per UTC+8 day, activity and coupon."""
    lines = one_per_line(order_lines_by_line_id(spark, data_dir), "activity_id", "coupon_id")
    zero = F.lit(0).cast("decimal(16,2)")
    return (lines.withColumn("day", utc_text_local_day("create_time"))
            .groupBy("day", "activity_id", "coupon_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.coalesce(F.col("split_activity_amount").try_cast("decimal(16,2)"), zero))
                 .cast("decimal(20,2)").alias("activity_amount"),
                 F.sum(F.coalesce(F.col("split_coupon_amount").try_cast("decimal(16,2)"), zero))
                 .cast("decimal(20,2)").alias("coupon_amount")))


def cancel_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders created and cancelled per UTC+8 day of creation."""
    headers = T.header_versions(changes(spark, data_dir))
    created = (headers.where(F.col("type") == "insert").groupBy("id")
               .agg(F.min_by("create_time", "seq").alias("create_time")))
    cancelled = (T.status_changes(headers).where(F.col("to_status") == T.CANCELLED)
                 .select(F.col("order_id").alias("id")).distinct().withColumn("_cancelled", F.lit(1)))
    orders = created.join(cancelled, "id", "left")
    return (orders.withColumn("day", timestamp_local_day("create_time"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("orders"), F.count("_cancelled").alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("orders")))


def refund_amount_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund requests and amounts per UTC+8 day and refund type, each request once."""
    refunds = one_per_line(order_refund_with_name(spark, data_dir))
    return (refunds.withColumn("day", utc_text_local_day("create_time"))
            .groupBy("day", "refund_type", "refund_type_name")
            .agg(F.count(F.lit(1)).alias("refunds"),
                 F.sum(F.col("refund_amount").try_cast("decimal(16,2)")).cast("decimal(20,2)").alias("amount")))


def top_cart_skus_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the most units added to carts per UTC+8 day."""
    adds = cart_add_job(spark, data_dir)
    units = T.integer_text("sku_num")
    sums = (adds.where(units.isNotNull())
            .withColumn("day", epoch_seconds_local_day("ts"))
            .groupBy("day", "sku_id").agg(F.sum(units).alias("units")))
    top = _top(sums, "day", [F.col("units").desc(), F.col("sku_id").try_cast("decimal(38,0)").asc(),
                             F.col("sku_id").asc()], 20)
    return top.select("day", "rank", "sku_id", "units")


def first_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers placing their first order, and all buyers, per UTC+8 day."""
    headers = T.header_versions(changes(spark, data_dir))
    buyer_days = (headers.where((F.col("type") == "insert") & F.col("user_id").isNotNull())
                  .select("user_id", timestamp_local_day("create_time").alias("day"))
                  .where(F.col("day").isNotNull()).distinct())
    firsts = buyer_days.groupBy("user_id").agg(F.min("day").alias("_first"))
    return (buyer_days.join(firsts, "user_id")
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("day") == F.col("_first")).alias("new_buyers")))


def cart_to_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users adding to cart, and those also ordering, per UTC+8 day."""
    carts = (cart_add_job(spark, data_dir).where(F.col("user_id").isNotNull())
             .select("user_id", epoch_seconds_local_day("ts").alias("day")).distinct())
    orders = (T.header_versions(changes(spark, data_dir))
              .where((F.col("type") == "insert") & F.col("user_id").isNotNull())
              .select("user_id", timestamp_local_day("create_time").alias("day")).distinct()
              .withColumn("_ordered", F.lit(1)))
    both = carts.join(orders, ["user_id", "day"], "left")
    return (both.groupBy("day")
            .agg(F.count(F.lit(1)).alias("cart_users"), F.count("_ordered").alias("converted"))
            .withColumn("rate", F.col("converted") / F.col("cart_users")))


def approx_distinct_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per UTC+8 day and province (HyperLogLog++, 2% error)."""
    inserts = T.header_versions(changes(spark, data_dir)).where(F.col("type") == "insert")
    return (inserts.withColumn("day", timestamp_local_day("create_time"))
            .groupBy("day", "province_id")
            .agg(F.least(F.approx_count_distinct("user_id", 0.02), F.count(F.lit(1))).alias("buyers_est")))


def order_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose header amount and lines agree, and those that the feed delivered incompletely.

    The latter are also written to a report of their own, in a new folder under the checkpoint folder.
    """
    orders = materialize(T.reconciled_orders(changes(spark, data_dir)), "reconciled-orders")
    write_summary(orders.where("verdict <> 'ok'"), scratch_subdir(spark, f"order_differences/{uuid.uuid4().hex}"))
    return orders


def product_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two products are ordered together, and how much more often than by chance."""
    return T.product_pairs(order_detail_job(spark, data_dir))


def order_retract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as they are after all corrections, moves and deletions in ``order_edits``.

    A stream keeps them in a keyed changelog under the session's shared checkpoint folder; the
    result is what the changelog leaves.
    """
    root = scratch_subdir(spark, f"current_lines/{uuid.uuid4().hex}")
    start_current_lines(replay_table(spark, data_dir, ORDER_EDITS), dictionary(spark, data_dir), root, f"{root}/checkpoint",
                        available_now=True).awaitTermination()
    return read_current_lines(spark, root)


def dictionary_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and headers of ``order_edits`` with their code's name as it stood on arrival, named by a stream."""
    root = scratch_subdir(spark, f"named_facts/{uuid.uuid4().hex}")
    start_named_facts(replay_table(spark, data_dir, ORDER_EDITS), root, f"{root}/checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/facts").drop("batch")
