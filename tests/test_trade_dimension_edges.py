"""Edge cases of the change feed, trade facts and dimension maintenance."""

from clickledger.operators import changes as C
from clickledger.operators import trade as T
from helpers import change, dictionary, topic

DIC = [("1001", "unpaid"), ("1003", "cancelled"), ("1005", "refunding"), ("3101", "query"),
       ("1501", " refund only ")]


def _changes(spark, msgs):
    return C.parse_changes(topic(spark, msgs))


def test_upsert_types(spark):
    types = ["insert", "update", "delete", "bootstrap-start", "bootstrap-insert", "bootstrap-complete"]
    msgs = [(i, change("t", ty, {"id": i})) for i, ty in enumerate(types)]
    kept = sorted(r.type for r in C.keep_upserts(_changes(spark, msgs)).collect())
    assert kept == ["bootstrap-insert", "insert", "update"]


def test_change_values_keep_decimals_and_nulls(spark):
    msg = '{"database":"shop","table":"t","type":"insert","ts":17,"data":{"a":12345678.90,"b":null,"c":"x\'y"}}'
    row = _changes(spark, [(1, msg)]).first()
    assert row.data == {"a": "12345678.9", "b": None, "c": "x'y"}
    assert row.ts == "17" and row.old is None


def test_cart_additions(spark):
    cart = "cart_info"
    msgs = [
        (1, change(cart, "insert", {"id": 1, "sku_num": 2, "source_type": "3101"})),
        (2, change(cart, "update", {"id": 1, "sku_num": 10, "source_type": "3101"}, {"sku_num": 9})),
        (3, change(cart, "update", {"id": 1, "sku_num": 3, "source_type": "3101"}, {"sku_num": 5})),
        (4, change(cart, "update", {"id": 1, "sku_num": 4, "source_type": "3101"}, {"is_checked": 1})),
        (5, change(cart, "insert", {"id": 2, "sku_num": 1, "source_type": "3104"})),
        (6, change(cart, "update", {"id": 1, "sku_num": "many", "source_type": "3101"}, {"sku_num": 1})),
    ]
    rows = T.cart_additions(_changes(spark, msgs), dictionary(spark, DIC)).collect()
    assert sorted(r.sku_num for r in rows) == ["1", "2"]
    assert {r.source_type_name for r in rows} == {"query"}


def _order_feed(detail_id=7, order_id=1):
    return [
        (1, change("order_detail", "insert", {"id": detail_id, "order_id": order_id, "sku_id": 5,
                                              "source_type": "3101", "split_total_amount": 10.00})),
        (2, change("order_info", "insert", {"id": order_id, "order_status": "1001", "province_id": 3})),
        (3, change("order_detail_activity", "insert", {"id": 90, "order_id": order_id,
                                                       "order_detail_id": detail_id, "activity_id": 4})),
        (4, change("order_info", "update", {"id": order_id, "order_status": "1003", "province_id": 3},
                   {"order_status": "1001"}, ts=1100)),
        (5, change("order_info", "update", {"id": order_id, "order_status": "1003", "province_id": 3,
                                            "order_comment": "late edit"}, {"order_comment": None}, ts=1200)),
    ]


def test_promotions_attach_by_order_id_or_line_id(spark):
    ch = _changes(spark, _order_feed())
    dic = dictionary(spark, DIC)
    by_order = T.placed_order_lines(T.order_lines_wide(ch, dic)).collect()
    by_line = T.placed_order_lines(T.order_lines_wide(ch, dic, promo_key="id")).collect()
    assert [r.activity_id for r in by_order] == [None]
    assert [r.activity_id for r in by_line] == ["4"]


def test_cancellations_repeat_unless_on_transition(spark):
    ch = _changes(spark, _order_feed())
    wide = T.order_lines_wide(ch, dictionary(spark, DIC))
    assert T.placed_order_lines(wide).count() == 1
    assert T.cancelled_order_lines(wide).count() == 2
    assert T.cancelled_order_lines(wide, on_transition=True).count() == 1


def test_headers_outside_the_time_bound_do_not_join(spark):
    msgs = _order_feed()[:2] + [(9, change("order_info", "update", {"id": 1, "order_status": "1003"},
                                           {"order_status": "1001"}, ts=1000 + 1801))]
    wide = T.order_lines_wide(_changes(spark, msgs), dictionary(spark, DIC))
    assert sorted(r.type for r in wide.collect()) == ["insert"]


def test_refund_needs_named_previous_status(spark):
    msgs = [
        (1, change("order_refund_info", "insert", {"id": 1, "order_id": 8, "refund_type": "1501"})),
        (2, change("order_info", "update", {"id": 8, "order_status": "1005"}, {"operate_time": None}, ts=1001)),
        (3, change("order_refund_info", "insert", {"id": 2, "order_id": 9, "refund_type": "1501"})),
        (4, change("order_info", "update", {"id": 9, "order_status": "1005", "province_id": 7},
                   {"order_status": "1002"}, ts=1010)),
    ]
    rows = T.order_refunds(_changes(spark, msgs), dictionary(spark, DIC), with_name=True).collect()
    assert [(r.id, r.province_id, r.order_status, r.refund_type_name) for r in rows] == [
        ("2", "7", "1501", " refund only ")]


def _rule(seq, before, after):
    return (seq, {"before": before, "after": after, "source": {}, "op": "u", "ts_ms": seq})


def _r(table, sink="dim_x", columns="id,a,b", pk="id"):
    return {"source_table": table, "sink_table": sink, "sink_columns": columns, "sink_pk": pk, "sink_extend": None}
