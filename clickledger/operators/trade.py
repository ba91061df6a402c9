"""Trade facts from the change feed: cart additions, order lines, cancellations, refunds.

Order lines are joined to every insert or update of their order header that
lies within a time bound, then left-joined to activity and coupon rows.  The
result has one row per line message x header message x match: the keyed
changelog that later facts read by version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.calendar import utc_text_to_timestamp
from clickledger.operators.changes import changed_to, select_table
from clickledger.operators.lookups import lookup
from clickledger.operators.ordered import HOUR_MS, running_max
from clickledger.session import materialize

ORDER_DETAIL_KEYS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num", "create_time",
                     "source_type", "source_id", "split_total_amount", "split_activity_amount",
                     "split_coupon_amount"]
ORDER_INFO_KEYS = ["id", "consignee", "consignee_tel", "total_amount", "order_status", "user_id", "payment_way",
                   "delivery_address", "order_comment", "out_trade_no", "trade_body", "create_time",
                   "operate_time", "expire_time", "process_status", "tracking_no", "parent_order_id", "img_url",
                   "province_id", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
                   "feight_fee", "feight_fee_reduce", "refundable_time"]
HEADER_WIDE_KEYS = [k for k in ORDER_INFO_KEYS if k not in ("id", "create_time", "img_url")]
REFUND_KEYS = ["id", "user_id", "order_id", "sku_id", "refund_type", "refund_num", "refund_amount",
               "refund_reason_type", "refund_reason_txt", "refund_status", "create_time"]
WIDE_COLUMNS = (ORDER_DETAIL_KEYS + HEADER_WIDE_KEYS
                + ["order_detail_activity_id", "activity_id", "activity_rule_id",
                   "order_detail_coupon_id", "coupon_id", "coupon_use_id", "type", "old",
                   "source_type_name", "order_status_name"])
LINE_FACT_COLUMNS = ["id", "order_id", "user_id", "sku_id", "sku_name", "sku_num", "order_price", "province_id",
                     "activity_id", "activity_rule_id", "coupon_id", "create_time", "source_id", "source_type_id",
                     "source_type_name", "split_activity_amount", "split_coupon_amount", "split_total_amount"]
CART_COLUMNS = ["id", "user_id", "sku_id", "source_id", "source_type_code", "source_type_name", "sku_num", "ts"]

CANCELLED = "1003"   # order status: cancelled
REFUNDING = "1005"   # order status: refund requested
ORDER_GAP_S = 1800   # order lines meet header, activity and coupon changes within 30 minutes
REFUND_GAP_S = 30    # refunds meet the header's move to refund status within 30 seconds


def _secs(c: str = "ts"):
    return F.col(c).try_cast("bigint")


def _is_integer_text(c):
    return F.coalesce(c.rlike(r"^[+-]?[0-9]+$"), F.lit(False)) & c.try_cast("bigint").isNotNull()


def integer_text(column: str) -> Column:
    """The number that a text of digits, with or without a sign, stands for; null for other texts."""
    return F.when(F.col(column).rlike(r"^[+-]?[0-9]+$"), F.col(column).try_cast("bigint"))


def cart_additions(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Units added to carts, with the source type named.

    Inserts add their full ``sku_num``; updates whose quantity rises (both
    values integers, the old one named in ``old``) add the difference.  The
    source type must be a dictionary code.  Every message counts.
    """
    cart = changes.where(F.col("table_name") == "cart_info")
    new, old = F.col("data")["sku_num"], F.col("old")["sku_num"]
    rising = ((F.col("type") == "update") & old.isNotNull() & _is_integer_text(new) & _is_integer_text(old)
              & (new.try_cast("bigint") > old.try_cast("bigint")))
    added = (F.when(F.col("type") == "insert", new)
             .when(rising, (new.try_cast("bigint") - old.try_cast("bigint")).cast("string")))
    rows = cart.where((F.col("type") == "insert") | rising).select(
        *[F.col("data")[c].alias(c) for c in ("id", "user_id", "sku_id", "source_id", "source_type")],
        added.alias("sku_num"), "ts")
    named = lookup(rows, dictionary, "source_type", "source_type_name")
    return named.select("id", "user_id", "sku_id", "source_id", F.col("source_type").alias("source_type_code"),
                        "source_type_name", "sku_num", "ts")


def header_versions(changes: DataFrame, database: str = "shop") -> DataFrame:
    """Order header inserts and updates as typed columns, one row per message."""
    d = F.col("data")
    return (changes.where((F.col("database") == database) & (F.col("table_name") == "order_info")
                          & F.col("type").isin("insert", "update"))
            .select("seq", "type", "ts", d["id"].alias("id"), d["order_status"].alias("order_status"),
                    d["user_id"].alias("user_id"), d["province_id"].alias("province_id"),
                    d["total_amount"].try_cast("decimal(16,2)").alias("total_amount"),
                    utc_text_to_timestamp(d["create_time"]).alias("create_time"),
                    utc_text_to_timestamp(d["operate_time"]).alias("operate_time"),
                    F.col("old")["order_status"].alias("old_order_status")))


def status_changes(headers: DataFrame) -> DataFrame:
    """Header updates that name a previous status: ``seq, order_id, from_status, to_status, ts``."""
    return (headers.where((F.col("type") == "update") & F.col("old_order_status").isNotNull())
            .select("seq", F.col("id").alias("order_id"), F.col("old_order_status").alias("from_status"),
                    F.col("order_status").alias("to_status"), _secs().alias("ts")))


def _within(left: str, right: str, gap_s: int):
    return F.abs(F.col(left) - F.col(right)) <= F.lit(gap_s)


def order_lines_wide(changes: DataFrame, dictionary: DataFrame, promo_key: str = "order_id",
                     max_gap_s: int = ORDER_GAP_S, database: str = "shop",
                     keep_versions: bool = False) -> DataFrame:
    """Inserted order lines x header inserts and updates, with activities, coupons and names.

    Lines join headers on ``order_id = id`` when their ``ts`` differ by at most
    ``max_gap_s``.  Activity and coupon inserts are left-joined when their
    ``order_detail_id`` equals the line's ``promo_key`` column (``order_id`` by
    default, the published behaviour; ``id`` attaches them to the right line), within the
    same bound.  Lines with an unknown source type and headers with an unknown
    status are dropped.  With ``keep_versions`` the message ``seq`` of the
    header, activity and coupon are kept as ``_header_seq``, ``_activity_seq``
    and ``_coupon_seq``.
    """
    if promo_key not in ("order_id", "id"):
        raise ValueError("promo_key must be 'order_id' or 'id'")
    shop = changes.where(F.col("database") == database)
    lines = select_table(shop, "order_detail", ["insert"], ORDER_DETAIL_KEYS, extra=[_secs().alias("_line_ts")])
    lines = lookup(lines, dictionary, "source_type", "source_type_name")
    headers = select_table(shop, "order_info", ["insert", "update"], ["id", *HEADER_WIDE_KEYS],
                           extra=["type", "old", _secs().alias("_header_ts"), F.col("seq").alias("_header_seq")])
    headers = lookup(headers.withColumnRenamed("id", "_header_id"), dictionary, "order_status", "order_status_name")
    acts = select_table(shop, "order_detail_activity", ["insert"],
                        ["id", "order_detail_id", "activity_id", "activity_rule_id"],
                        extra=[_secs().alias("_act_ts"), F.col("seq").alias("_activity_seq")])
    acts = acts.select(F.col("id").alias("order_detail_activity_id"), F.col("order_detail_id").alias("_act_key"),
                       "activity_id", "activity_rule_id", "_act_ts", "_activity_seq")
    coupons = select_table(shop, "order_detail_coupon", ["insert"],
                           ["id", "order_detail_id", "coupon_id", "coupon_use_id"],
                           extra=[_secs().alias("_cpn_ts"), F.col("seq").alias("_coupon_seq")])
    coupons = coupons.select(F.col("id").alias("order_detail_coupon_id"), F.col("order_detail_id").alias("_cpn_key"),
                             "coupon_id", "coupon_use_id", "_cpn_ts", "_coupon_seq")

    wide = lines.join(headers, (F.col("order_id") == F.col("_header_id"))
                      & _within("_line_ts", "_header_ts", max_gap_s), "inner")
    wide = wide.join(acts, (F.col(promo_key) == F.col("_act_key")) & _within("_line_ts", "_act_ts", max_gap_s),
                     "left")
    wide = wide.join(coupons, (F.col(promo_key) == F.col("_cpn_key")) & _within("_line_ts", "_cpn_ts", max_gap_s),
                     "left")
    extra = ["_header_seq", "_activity_seq", "_coupon_seq"] if keep_versions else []
    return wide.select(*WIDE_COLUMNS, *extra)


CURRENT_LINE_COLUMNS = [c for c in WIDE_COLUMNS if c not in ("type", "old")]


def current_order_lines(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One wide row per order line that remains, from the latest source rows (see :func:`~clickledger.operators.changes.latest_rows`).

    A line needs its order's header, and both codes must be in the dictionary.  Activity and
    coupon are the latest ones filed under the line's ``order_id``, as in :func:`order_lines_wide`.
    """
    data = F.col("data")

    def table(name: str) -> DataFrame:
        return rows.where(F.col("table_name") == name)

    def promotion(name: str, attributes: list[str]) -> DataFrame:
        filed = table(name).where(data["order_detail_id"].isNotNull()).groupBy(data["order_detail_id"].alias(f"_{name}"))
        last = filed.agg(F.max_by(F.struct("id", *[data[a].alias(a) for a in attributes]), F.struct("xid", "seq")).alias("_last"))
        return last.select(f"_{name}", F.col("_last.id").alias(f"{name}_id"), *[f"_last.{a}" for a in attributes])

    lines = lookup(table("order_detail").select(*[data[c].alias(c) for c in ORDER_DETAIL_KEYS]), dictionary, "source_type", "source_type_name")
    headers = table("order_info").select(F.col("id").alias("_header"), *[data[c].alias(c) for c in HEADER_WIDE_KEYS])
    wide = lines.join(lookup(headers, dictionary, "order_status", "order_status_name"), F.col("order_id") == F.col("_header"))
    for name, attributes in (("order_detail_activity", ["activity_id", "activity_rule_id"]), ("order_detail_coupon", ["coupon_id", "coupon_use_id"])):
        wide = wide.join(promotion(name, attributes), F.col("order_id") == F.col(f"_{name}"), "left")
    return wide.select(*CURRENT_LINE_COLUMNS)


def line_facts(wide: DataFrame) -> DataFrame:
    """The 18 order-line fact columns of wide rows (``source_type`` as ``source_type_id``)."""
    return wide.select(*[F.col("source_type").alias(c) if c == "source_type_id" else F.col(c)
                         for c in LINE_FACT_COLUMNS])


def placed_order_lines(wide: DataFrame) -> DataFrame:
    """Lines as placed: wide rows whose header change is the insert."""
    return line_facts(wide.where(F.col("type") == "insert"))


def cancelled_order_lines(wide: DataFrame, status: str = CANCELLED, on_transition: bool = False) -> DataFrame:
    """Lines of header updates carrying the cancelled status.

    By default later edits of a cancelled order repeat its lines; with
    ``on_transition`` only the update that moved the order into the status
    (its ``old`` names a previous status) counts.
    """
    cond = (F.col("type") == "update") & (F.col("order_status") == status)
    if on_transition:
        cond = cond & F.col("old")["order_status"].isNotNull()
    return line_facts(wide.where(cond))


def order_refunds(changes: DataFrame, dictionary: DataFrame, status: str = REFUNDING,
                  max_gap_s: int = REFUND_GAP_S, with_name: bool = False) -> DataFrame:
    """Refund requests joined to the order's move into refund status.

    Refund inserts meet header updates that set ``order_status`` to ``status``
    (with the previous status named) when their ``ts`` differ by at most
    ``max_gap_s``.  The refund type must be a dictionary code; ``order_status``
    is that matched code.  ``with_name`` adds ``refund_type_name``.
    """
    refunds = select_table(changes, "order_refund_info", ["insert"], REFUND_KEYS,
                           extra=[_secs().alias("_refund_ts")])
    moves = changed_to(changes.where(F.col("table_name") == "order_info"), "order_status", status)
    moves = moves.select(F.col("data")["id"].alias("_header_id"), F.col("data")["province_id"].alias("province_id"),
                         _secs().alias("_header_ts"))
    joined = refunds.join(moves, (F.col("order_id") == F.col("_header_id"))
                          & _within("_refund_ts", "_header_ts", max_gap_s), "inner")
    named = lookup(joined, dictionary, "refund_type", "refund_type_name", code_name="order_status")
    cols = [*REFUND_KEYS, "province_id", "order_status"] + (["refund_type_name"] if with_name else [])
    return named.select(*cols)


def paid_order_lines(changes: DataFrame, lines: DataFrame, dictionary: DataFrame, database: str = "shop") -> DataFrame:
    """Placed order lines of each payment, whatever time lies between them.

    The payment type must be a dictionary code.  ``payment_amount`` is the whole payment,
    repeated on each of its lines.  Every payment message counts.
    """
    d = F.col("data")
    payments = (changes.where((F.col("database") == database) & (F.col("table_name") == "payment_info")
                              & (F.col("type") == "insert"))
                .select(d["id"].alias("payment_id"), d["order_id"].alias("_paid_order"), d["payment_type"].alias("payment_type"),
                        d["total_amount"].alias("payment_amount"), F.col("ts").alias("payment_ts")))
    named = lookup(payments, dictionary, "payment_type", "payment_type_name", code_name="payment_type_code")
    return named.join(lines, F.col("_paid_order") == F.col("order_id")).select(
        "payment_id", "payment_type_code", "payment_type_name", "payment_amount", "payment_ts", *LINE_FACT_COLUMNS)


def changelog_snapshot(wide_versions: DataFrame) -> DataFrame:
    """Current state of the order-line changelog keyed by line id.

    Per id, the row of the latest header message wins; among its rows, the
    latest activity and then coupon message (a missing match counts as
    oldest).  A partial aggregate, so replays of a busy line combine early.
    """
    payload = F.struct("order_id", "order_status", "type", "activity_id", "coupon_id", "split_total_amount",
                       "order_status_name")
    version = F.struct("_header_seq", "_activity_seq", "_coupon_seq")
    return (wide_versions.groupBy("id").agg(F.max_by(payload, version).alias("_row"))
            .select("id", "_row.order_id", "_row.order_status", "_row.type", "_row.activity_id", "_row.coupon_id",
                    "_row.split_total_amount", "_row.order_status_name"))


def current_order_status(headers: DataFrame) -> DataFrame:
    """Latest status of every order: the header message with the largest ``seq`` wins."""
    return (headers.groupBy(F.col("id").alias("order_id"))
            .agg(F.max_by(F.struct("order_status", "create_time", "operate_time", "seq"), "seq").alias("_last"),
                 F.count_if(F.col("type") == "update").alias("updates"))
            .select("order_id", F.col("_last.order_status").alias("order_status"),
                    F.col("_last.create_time").alias("created"), F.col("_last.operate_time").alias("operate_time"),
                    F.col("_last.seq").alias("last_seq"), F.col("updates").cast("bigint").alias("updates")))


def payment_latency(headers: DataFrame, paid_status: str = "1002") -> DataFrame:
    """Seconds from an order's first insert to its first move into ``paid_status``."""
    paid = (status_changes(headers).where(F.col("to_status") == paid_status)
            .groupBy("order_id").agg(F.min_by("ts", "seq").alias("paid_ts")))
    created = (headers.where(F.col("type") == "insert")
               .groupBy(F.col("id").alias("order_id")).agg(F.min_by(_secs(), "seq").alias("_created_ts")))
    return (paid.join(created, "order_id", "inner")
            .select("order_id", "paid_ts", (F.col("paid_ts") - F.col("_created_ts")).alias("latency_s")))


# Code columns checked against the dictionary: (table, column, message types).
CODE_CHECKS = [
    ("cart_info", "source_type", ("insert", "update")),
    ("order_detail", "source_type", ("insert", "update")),
    ("order_info", "order_status", ("insert", "update")),
    ("order_refund_info", "refund_type", ("insert",)),
]


def dictionary_misses(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Facts the dictionary lookup drops: per table, code column and code (null included)."""
    from clickledger.operators.lookups import unknown_codes
    column = F.lit(None).cast("string")
    wanted = F.lit(False)
    for table, col, types in CODE_CHECKS:
        hit = (F.col("table_name") == table) & F.col("type").isin(list(types))
        column = F.when(hit, F.lit(col)).otherwise(column)
        wanted = wanted | hit
    coded = changes.where(wanted).select("table_name", column.alias("code_column"), "data")
    coded = coded.select("table_name", "code_column", F.col("data")[F.col("code_column")].alias("code"))
    missing = unknown_codes(coded, dictionary, "code")
    return (missing.groupBy("table_name", "code_column", "code")
            .agg(F.count(F.lit(1)).alias("misses")))


def reconciled_orders(changes: DataFrame, database: str = "shop") -> DataFrame:
    """Each order's header amount against the sum of its lines: ``order_id, lines, header_amount, line_amount, verdict``.

    Inserted headers and lines count once per id, by their first message.  ``verdict`` is the
    first that holds of ``no_header``, ``no_lines``, ``differs`` and ``ok``; a header amount
    that is no number differs, a line amount that is none adds 0.
    """
    data, is_line = F.col("data"), F.col("table_name") == "order_detail"
    money = lambda name: data[name].try_cast("decimal(20,2)")
    inserted = changes.where((F.col("database") == database) & (F.col("type") == "insert")
                             & F.col("table_name").isin("order_info", "order_detail") & data["id"].isNotNull())
    rows = inserted.select(
        "seq", is_line.alias("is_line"), data["id"].alias("id"), F.when(is_line, data["order_id"]).otherwise(data["id"]).alias("order_id"),
        F.when(is_line, money("split_total_amount")).otherwise(money("total_amount")).alias("amount"))
    once = rows.groupBy("is_line", "id").agg(F.min_by(F.struct("order_id", "amount"), "seq").alias("_first"))
    amount = F.col("_first.amount")
    orders = once.where("_first.order_id is not null").groupBy(F.col("_first.order_id").alias("order_id")).agg(
        F.count_if("is_line").alias("lines"), F.count_if(~F.col("is_line")).alias("_headers"),
        F.max(F.when(~F.col("is_line"), amount)).alias("header_amount"),
        F.coalesce(F.sum(F.when(F.col("is_line"), amount)), F.lit(0)).cast("decimal(20,2)").alias("line_amount"))
    verdict = (F.when(F.col("_headers") == 0, "no_header").when(F.col("lines") == 0, "no_lines")
               .when(F.col("header_amount") == F.col("line_amount"), "ok").otherwise("differs"))
    return orders.select("order_id", "lines", "header_amount", "line_amount", verdict.alias("verdict"))


def product_pairs(lines: DataFrame) -> DataFrame:
    """Products ordered together: ``sku_a, sku_b, orders_both, orders_a, orders_b, lift``.

    ``lift`` says how much more often than by chance.  A product counts once per order, and each
    pair appears once, the smaller product first.
    """
    baskets = materialize(lines.where("order_id is not null and sku_id is not null").select("order_id", "sku_id").distinct(), "baskets")
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    one, other = baskets.withColumnRenamed("sku_id", "sku_a"), baskets.withColumnRenamed("sku_id", "sku_b")
    both = one.join(other, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_both"))
    held = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("held"))
    out = (both.join(held.toDF("sku_a", "orders_a"), "sku_a").join(held.toDF("sku_b", "orders_b"), "sku_b"))
    as_double = lambda name: F.col(name).cast("double")
    lift = as_double("orders_both") * F.lit(float(orders)) / (as_double("orders_a") * as_double("orders_b"))
    return out.select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def attributed_orders(headers: DataFrame, pages: DataFrame) -> DataFrame:
    """Each placed order with its buyer's last app visit at or before it.

    ``headers`` come from :func:`header_versions`; an order counts once, by its first insert.  A
    visit is a page record without a previous page.  Of visits at the same time the one with the
    smallest ``seq`` counts.  Orders without a buyer, time or visit keep null visit columns.
    """
    orders = materialize(headers.where("type = 'insert' and id is not null").groupBy(F.col("id").alias("order_id"))
                         .agg(F.min_by(F.struct("user_id", "create_time", "total_amount"), "seq").alias("_o")).select("order_id", "_o.*"), "orders")
    visit = F.struct("ts", (-F.col("seq")).alias("_latest_first"), "mid", "ch", "vc", F.col("page_id").alias("entry_page"))
    visits = pages.where("last_page_id is null and uid is not null").select(
        F.col("uid").alias("user_id"), "ts", F.lit(0).alias("_is_order"), F.lit(None).cast("string").alias("order_id"), visit.alias("_visit"))
    placed = orders.where("user_id is not null and create_time is not null").select(
        "user_id", F.unix_millis("create_time").alias("ts"), F.lit(1).alias("_is_order"), "order_id")
    # Visits and orders of a buyer in one line of time: the greatest visit so far is the last one.
    moments = materialize(visits.unionByName(placed, allowMissingColumns=True), "moments")
    found = running_max(moments, ["user_id"], ["ts", "_is_order"], "_visit", "_last", width=HOUR_MS).where("_is_order = 1")
    return orders.join(found.select("order_id", "_last"), "order_id", "left").select(
        "order_id", "user_id", "create_time", "total_amount", F.col("_last.ts").alias("visit_ts"),
        *[F.col(f"_last.{c}").alias(c) for c in ("mid", "ch", "vc", "entry_page")])
