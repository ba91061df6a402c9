"""Wide order lines as a stream: stream-stream joins bounded in event time.

The change feed is parsed and watermarked once, before it is split by table,
so every join side carries the watermark (a side whose table falls silent
still advances).  Lines meet header inserts and updates within ``max_gap_s``
of each other (inner join); activities and coupons are left-joined within
the same bound.  In append mode a line without a promotion is emitted only
once the watermark has passed its join window, so every emitted row is
settled: nothing is retracted later.  Join state older than the window is
dropped, so the state stays bounded by the 30-minute window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.operators.changes import parse_changes
from clickledger.operators.lookups import lookup
from clickledger.operators.trade import (
    HEADER_WIDE_KEYS,
    ORDER_DETAIL_KEYS,
    ORDER_GAP_S,
    REFUND_GAP_S,
    REFUND_KEYS,
    REFUNDING,
    WIDE_COLUMNS,
)
from clickledger.streaming.visitors import start_stream


def _table(changes: DataFrame, table: str, types, columns, extra) -> DataFrame:
    """One table of the watermarked feed.

    The condition is tied to the event-time column, so Catalyst keeps it above
    the watermark: every branch then sees the whole feed's event time, and a
    table that falls silent cannot hold the watermark back.
    """
    cond = (F.col("table_name") == table) & F.col("type").isin(list(types))
    tied = F.when(F.col("_et").isNotNull(), cond).otherwise(F.lit(False))
    return changes.where(tied).select(*[F.col("data")[c].alias(c) for c in columns], *extra)


def _within(left: str, right: str, gap_s: int) -> Column:
    gap = F.expr(f"INTERVAL {gap_s} SECONDS")
    return (F.col(left) >= F.col(right) - gap) & (F.col(left) <= F.col(right) + gap)


def _watermarked(raw_changes: DataFrame, delay_s: int) -> DataFrame:
    return (parse_changes(raw_changes)
            .withColumn("_et", F.timestamp_seconds(F.col("ts").try_cast("bigint")))
            .withWatermark("_et", f"{delay_s} seconds"))


def order_lines_stream(raw_changes: DataFrame, dictionary: DataFrame, promo_key: str = "order_id",
                       max_gap_s: int = ORDER_GAP_S, delay_s: int = 0, database: str = "shop") -> DataFrame:
    """The wide order-line rows of a stream of change messages (``seq, value``)."""
    changes = _watermarked(raw_changes, delay_s).where(F.col("database") == database)
    lines = _table(changes, "order_detail", ["insert"], ORDER_DETAIL_KEYS, extra=[F.col("_et").alias("_lt")])
    lines = lookup(lines, dictionary, "source_type", "source_type_name")
    headers = _table(changes, "order_info", ["insert", "update"], ["id", *HEADER_WIDE_KEYS],
                           extra=["type", "old", F.col("_et").alias("_ht")])
    headers = lookup(headers.withColumnRenamed("id", "_header_id"), dictionary, "order_status", "order_status_name")
    acts = _table(changes, "order_detail_activity", ["insert"],
                        ["id", "order_detail_id", "activity_id", "activity_rule_id"], extra=[F.col("_et").alias("_at")])
    acts = acts.select(F.col("id").alias("order_detail_activity_id"), F.col("order_detail_id").alias("_act_key"),
                       "activity_id", "activity_rule_id", "_at")
    coupons = _table(changes, "order_detail_coupon", ["insert"],
                           ["id", "order_detail_id", "coupon_id", "coupon_use_id"], extra=[F.col("_et").alias("_ct")])
    coupons = coupons.select(F.col("id").alias("order_detail_coupon_id"), F.col("order_detail_id").alias("_cpn_key"),
                             "coupon_id", "coupon_use_id", "_ct")
    wide = lines.join(headers, (F.col("order_id") == F.col("_header_id")) & _within("_lt", "_ht", max_gap_s), "inner")
    wide = wide.join(acts, (F.col(promo_key) == F.col("_act_key")) & _within("_at", "_lt", max_gap_s), "leftOuter")
    wide = wide.join(coupons, (F.col(promo_key) == F.col("_cpn_key")) & _within("_ct", "_lt", max_gap_s),
                     "leftOuter")
    return wide.select(*WIDE_COLUMNS)


def start_order_lines(raw_changes: DataFrame, dictionary: DataFrame, target: str, checkpoint: str, delay_s: int = 0,
                      available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Append the settled wide order lines to Parquet files under ``target``, each row once.

    ``delay_s`` is how much later than others a message may arrive and still count.  Read
    the result with ``spark.read.parquet(target)``, which skips files of unfinished batches.
    """
    lines = order_lines_stream(raw_changes, dictionary, delay_s=delay_s)
    writer = lines.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return start_stream(writer, lines, available_now, interval)


def refunds_stream(raw_changes: DataFrame, dictionary: DataFrame, status: str = REFUNDING,
                   max_gap_s: int = REFUND_GAP_S, delay_s: int = 0, with_name: bool = False) -> DataFrame:
    """Refund requests joined to the order's move into refund status, as a stream.

    Refund inserts meet header updates that set ``order_status`` to ``status``
    (naming the previous status) within ``max_gap_s`` of event time; the join
    state is dropped once the watermark passes that window.  The refund type
    must be a dictionary code.
    """
    changes = _watermarked(raw_changes, delay_s)
    refunds = _table(changes, "order_refund_info", ["insert"], REFUND_KEYS, extra=[F.col("_et").alias("_rt")])
    moved = F.when(F.col("_et").isNotNull(),
                   (F.col("table_name") == "order_info") & (F.col("type") == "update")
                   & (F.col("data")["order_status"] == status) & F.col("old")["order_status"].isNotNull()) \
        .otherwise(F.lit(False))
    moves = changes.where(moved).select(F.col("data")["id"].alias("_header_id"),
                                        F.col("data")["province_id"].alias("province_id"),
                                        F.col("_et").alias("_ht"))
    joined = refunds.join(moves, (F.col("order_id") == F.col("_header_id")) & _within("_rt", "_ht", max_gap_s),
                          "inner")
    named = lookup(joined, dictionary, "refund_type", "refund_type_name", code_name="order_status")
    return named.select(*REFUND_KEYS, "province_id", "order_status", *(["refund_type_name"] if with_name else []))
