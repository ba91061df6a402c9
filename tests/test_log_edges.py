"""Edge cases of log parsing, splitting and the per-device visitor rules."""

from pyspark.sql import functions as F

from clickledger.operators import logs as L
from helpers import page, start, topic

BASE = 1_772_409_600_000  # 2026-03-02 00:00:00 UTC, epoch ms


def _pages(spark, msgs, grain="ms"):
    return L.page_logs(L.repair_is_new(L.parse_logs(topic(spark, msgs)), grain))


def test_malformed_messages_are_dirty(spark):
    good = page("m1", BASE)
    msgs = [(1, ""), (2, '{"common":{"mid":"m1"'), (3, '{"a":1} x'), (4, "[1]"), (5, None),
            (6, {"common": {"mid": "m1"}, "ts": BASE}),                       # neither page nor start
            (7, {"common": {"mid": None}, "ts": BASE, "page": {}}),           # null device
            (8, {"common": {"mid": "m1"}, "ts": str(BASE), "page": {}}),      # ts as text
            (9, good)]
    raw = topic(spark, msgs)
    dirty = {r.seq for r in L.dirty_logs(raw).collect()}
    clean = {r.seq for r in L.parse_logs(raw).collect()}
    assert dirty == {1, 2, 3, 4, 5, 6, 7, 8}
    assert clean == {9}


def test_collect_filter_accepts_any_single_value(spark):
    msgs = [(1, "[1]"), (2, "3"), (3, '{"a":1}  '), (4, '{"a":1} x'), (5, ""), (6, '{"a":'), (7, None)]
    passed = {r.seq for r in L.collect_filter(topic(spark, msgs)).collect()}
    assert passed == {1, 2, 3}


def test_start_with_error_and_displays_yields_error_and_start_only(spark):
    disp = [{"display_type": "query", "item": "1"}, {"display_type": "query", "item": "2"}]
    logs = L.repair_is_new(L.parse_logs(topic(spark, [(1, start("m", BASE, displays=disp,
                                                                   error={"error_code": 5, "msg": "x"}))])))
    assert L.error_logs(logs).count() == 1
    assert L.start_logs(logs).count() == 1
    assert L.display_logs(logs).count() == 0
    assert L.action_logs(logs).count() == 0
    assert L.page_logs(logs).count() == 0


def test_page_with_error_displays_and_empty_actions(spark):
    disp = [{"display_type": "query", "item": "1"}, {"display_type": "promotion", "item": "2"}]
    logs = L.repair_is_new(L.parse_logs(topic(spark, [(1, page("m", BASE, displays=disp, actions=[],
                                                                 error={"error_code": 700, "msg": "boom"}))])))
    errors = L.error_logs(logs).collect()
    assert [(e.error_code, e.msg) for e in errors] == [("700", "boom")]
    shown = L.display_logs(logs).orderBy("idx").collect()
    assert [(d.idx, d.display["item"]) for d in shown] == [(0, "1"), (1, "2")]
    assert L.action_logs(logs).count() == 0
    assert L.page_logs(logs).count() == 1


def _repaired(spark, msgs, grain):
    rows = L.is_new_repairs(L.repair_is_new(L.parse_logs(topic(spark, msgs)), grain)).orderBy("seq").collect()
    return [r.is_new for r in rows]


def test_is_new_repair_millisecond_and_day(spark):
    msgs = [(1, page("m", BASE + 1000, is_new="1")), (2, page("m", BASE + 1000, is_new="1")),
            (3, page("m", BASE + 2000, is_new="1"))]
    assert _repaired(spark, msgs, "ms") == ["1", "1", "0"]
    assert _repaired(spark, msgs, "day") == ["1", "1", "1"]


def test_is_new_repair_first_claim_old(spark):
    msgs = [(1, page("m", BASE + 1000, is_new="0")), (2, page("m", BASE + 5000, is_new="1"))]
    assert _repaired(spark, msgs, "ms") == ["0", "0"]
    assert _repaired(spark, msgs, "day") == ["0", "0"]


def test_is_new_repair_follows_arrival_not_time(spark):
    # The first message by seq carries a far-future time; it still fixes the anchor.
    msgs = [(1, page("m", 17_724_096_000_000, is_new="1")), (2, page("m", BASE, is_new="1")),
            (3, page("m", BASE + 10, is_new=None))]
    assert _repaired(spark, msgs, "ms") == ["1", "0", None]


def test_log_split_routes(spark):
    msgs = [(1, page("m", BASE, displays=[{"item": "1"}], actions=[{"action_id": "a"}],
                     error={"error_code": 1, "msg": "e"})),
            (2, start("m", BASE + 1)), (3, "{bad")]
    routed = L.routed_records(L.repair_is_new(L.tag_logs(topic(spark, msgs))))
    got = sorted((r.route, r.seq, r.idx) for r in routed.collect())
    assert got == sorted([("action", 1, 0), ("display", 1, 0), ("dirty", 3, 0), ("error", 1, 0), ("page", 1, 0),
                          ("start", 2, 0)])
    payload = routed.where(F.col("route") == "page").first().payload
    assert '"last_page_id":null' in payload and '"is_new":"0"' in payload


def test_repaired_logs_are_parsed_once(spark, sample_dir):
    from clickledger.plans import logs as plans
    plan = plans.page_logs(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan  # the repair reads stored records twice, not the messages
