"""Devices of one person, and orders met with visits, lines and each other.  All rows are made up."""

import helpers
import pytest
from pyspark.sql import functions as F

from clickledger.operators import changes as C
from clickledger.operators import logs as L
from clickledger.operators import people
from clickledger.operators import trade as T
from clickledger.plans import logs, trade


def people_by_hand(pairs):
    """(device, user) pairs to {device: (person, devices, users)}, by merging sets one pair at a time."""
    groups = []
    for mid, uid in pairs:
        new = {("m", mid)} | ({("u", uid)} if uid else set())
        touched = [g for g in groups if g & new]
        groups = [g for g in groups if not g & new] + [new.union(*touched)]
    out = {}
    for g in groups:
        mids = [n for kind, n in g if kind == "m"]
        out |= {m: (min(mids), len(mids), len(g) - len(mids)) for m in mids}
    return out


def found(df):
    rows = df.collect()
    assert len({r.mid for r in rows}) == len(rows)
    return {r.mid: (r.person_id, r.devices, r.users) for r in rows}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_people_equal_merged_sets(spark, folder, request):
    path = request.getfixturevalue(folder)
    pairs = logs.parsed_logs(spark, path).select("common.mid", "common.uid").distinct().collect()
    assert found(logs.device_identity_job(spark, path)) == people_by_hand(pairs)


def test_long_chains_hot_users_and_devices_without_users(spark):
    chain = [(f"d{(i * 37) % 101:03}", f"u{j}") for i in range(100) for j in (i, i + 1)]
    hot = [(f"h{i}", "shared") for i in range(300)]
    pairs = [*chain, *hot, *hot, ("alone", None), ("blank", ""), ("", "x"), ("D000", "U0"), ("h1 ", "shared ")]
    rows = spark.createDataFrame([((m, u),) for m, u in pairs], "common struct<mid:string,uid:string>")
    assert found(people.device_people(rows)) == people_by_hand(pairs)
    assert people.device_people(rows.limit(0)).count() == 0


def feed(spark, *messages):
    return C.parse_changes(helpers.topic(spark, enumerate(messages)))


def test_verdicts_of_orders(spark):
    order = lambda n, total, **kw: helpers.change("order_info", "insert", {"id": n, "total_amount": total}, **kw)
    line = lambda n, of, amount, **kw: helpers.change("order_detail", "insert", {"id": n, "order_id": of, "split_total_amount": amount}, **kw)
    rows = feed(spark, order("1", "10.30"), line("a", "1", "10.10"), line("b", "1", 0.2), line("b", "1", "99"), order("1", "7"),
                order("2", "5"), line("c", "3", None), order("4", "?"), line("d", "4", "?"), order("5", "1"), line("e", "5", "2"),
                line("f", None, "1"), order(None, "1"), order("6", "1", database="other"), helpers.change("order_info", "update", {"id": "7"}))
    got = {r.order_id: (r.lines, r.header_amount and str(r.header_amount), str(r.line_amount), r.verdict) for r in T.reconciled_orders(rows).collect()}
    assert got == {"1": (2, "10.30", "10.30", "ok"), "2": (0, "5.00", "0.00", "no_lines"), "3": (1, None, "0.00", "no_header"),
                   "4": (1, None, "0.00", "differs"), "5": (1, "1.00", "2.00", "differs")}


def test_differing_orders_are_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trade, "scratch_subdir", lambda spark, name: f"{tmp_path}/report")
    orders = [helpers.change("order_info", "insert", {"id": n, "total_amount": 1}) for n in ("1", "2")]
    line = helpers.change("order_detail", "insert", {"id": "a", "order_id": "2", "split_total_amount": 1})
    helpers.topic(spark, enumerate([*orders, line])).withColumn("received_at", F.current_timestamp()).write.parquet(f"{tmp_path}/db_changes.parquet")
    assert trade.order_reconciliation_job(spark, str(tmp_path)).count() == 2
    assert [(r.order_id, r.verdict) for r in spark.read.parquet(f"{tmp_path}/report").collect()] == [("1", "no_lines")]


def test_pairs_count_orders_once(spark):
    lines = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "B"), ("2", "a"), ("2", "B"), ("3", "a"), ("4", "c"), (None, "a"), ("4", None)],
                                  "order_id string, sku_id string")
    assert [tuple(r) for r in T.product_pairs(lines).collect()] == [("B", "a", 2, 2, 3, 2 * 4 / 6)]
    assert T.product_pairs(lines.limit(0)).count() == 0


def test_orders_meet_the_last_visit_before_them(spark):
    placed = lambda n, user, time: helpers.change("order_info", "insert", {"id": n, "user_id": user, "create_time": time, "total_amount": "1.5"})
    rows = feed(spark, placed("1", "u", "1970-01-02 00:00:00"), placed("2", "u", "1970-01-01 00:00:05"), placed("3", "u", "1970-01-01 00:00:01"),
                placed("4", None, "1970-01-02 00:00:00"), placed("5", "u", "?"), placed("1", "v", "1970-01-03 00:00:00"))

    def visit(mid, ts, last=None, uid="u"):
        message = helpers.page(mid, ts, last=last)
        message["common"]["uid"] = uid
        return message
    pages = L.page_logs(L.parse_logs(helpers.topic(spark, enumerate(
        [visit("late", 2**63 - 1), visit("a", 5_000), visit("b", 5_000), visit("c", 6_000, last="home"), visit("d", 7_000, uid=None), visit("e", 4_000)]))))
    got = {r.order_id: (r.visit_ts, r.mid) for r in T.attributed_orders(T.header_versions(rows), pages).collect()}
    assert got == {"1": (5_000, "a"), "2": (5_000, "a"), "3": (None, None), "4": (None, None), "5": (None, None)}
