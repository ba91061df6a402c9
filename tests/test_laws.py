"""Laws and accuracy bounds of jobs whose result has no single SQL form."""

import json
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from clickledger.plans import logs, reports, trade


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_parse_and_dirty_partition_the_topic(spark, data_dir):
    raw = {r.seq for r in logs.raw_logs(spark, data_dir).collect()}
    clean = [r.seq for r in logs.log_parse(spark, data_dir).select("seq").collect()]
    dirty = [r.seq for r in logs.log_dirty_lines(spark, data_dir).collect()]
    assert len(clean) + len(dirty) == len(raw)
    assert set(clean) | set(dirty) == raw and not set(clean) & set(dirty)


def test_log_split_routes_equal_the_splits(spark, data_dir):
    routed = logs.log_split_job(spark, data_dir)
    by_route = {}
    for r in routed.collect():
        by_route.setdefault(r.route, Counter())[(r.seq, r.idx)] += 1
    expect = {
        "dirty": logs.log_dirty_lines, "error": logs.error_logs, "start": logs.start_logs,
        "page": logs.page_logs, "display": logs.display_logs, "action": logs.action_logs,
    }
    for route, job in expect.items():
        df = job(spark, data_dir)
        idx = F.col("idx") if "idx" in df.columns else F.lit(0)
        want = Counter((r.seq, r.i) for r in df.select("seq", idx.alias("i")).collect())
        assert by_route.get(route, Counter()) == want, route
    page = routed.where(F.col("route") == "page").first()
    if page is not None:
        assert set(json.loads(page.payload)) == set(logs.page_logs(spark, data_dir).columns)


def test_bounces_within_entries_within_pages(spark, data_dir):
    pages = {r.seq for r in logs.page_logs(spark, data_dir).select("seq").collect()}
    entries = {r.seq for r in logs.session_entries(spark, data_dir).select("seq").collect()}
    bounces = {r.seq for r in logs.bounce_job(spark, data_dir).select("seq").collect()}
    assert bounces <= entries <= pages


def longest_match_cut(run, words, longest):
    out, i = [], 0
    while i < len(run):
        size = next((n for n in range(min(longest, len(run) - i), 1, -1) if run[i:i + n] in words), 1)
        out.append(run[i:i + size])
        i += size
    return out


def test_vocabulary_split_matches_direct_cut(spark, data_dir):
    words = frozenset(r.word for r in spark.read.parquet(f"{data_dir}/segment_words.parquet").collect())
    longest = max(map(len, words))
    pattern = regex.compile(r"\p{Han}+|[[\p{L}\p{N}]--\p{Han}]+", flags=regex.V1)
    want = Counter()
    for q in logs.search_queries(spark, data_dir).collect():
        out = []
        for token in pattern.findall(q.full_word):
            if regex.match(r"\p{Han}", token):
                out.extend(longest_match_cut(token, words, longest))
            else:
                out.append(token.lower())
        for i, w in enumerate(out):
            want[(q.seq, i, w)] += 1
    got = Counter((r.seq, r.idx, r.word) for r in logs.search_keywords_vocab(spark, data_dir).collect())
    assert got == want


def test_heavy_hitters_bounds(spark, data_dir):
    words = logs.search_keywords(spark, data_dir)
    exact = Counter(r.word for r in words.collect())
    n = sum(exact.values())
    got = {r.word: r.occurrences_est for r in logs.approx_keyword_heavy_hitters(spark, data_dir).collect()}
    for w, c in exact.items():
        if c > 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0005 * n


def _within(est, exact, rows):
    return est <= rows and abs(est - exact) <= 0.05 * exact


def test_approx_active_devices_bounds(spark, data_dir):
    est = {(r.day, r.ch): r.devices_est for r in reports.approx_daily_active_devices(spark, data_dir).collect()}
    exact = Counter()
    rows = Counter()
    for r in reports.daily_active_devices(spark, data_dir).collect():
        rows[(r.day, r.ch)] += r.events
    parsed = logs.log_parse(spark, data_dir).select(
        reports._day(), F.col("common.ch").alias("ch"), F.col("common.mid").alias("mid")).distinct()
    for r in parsed.collect():
        exact[(r.day, r.ch)] += 1
    assert set(est) == set(exact)
    good = sum(_within(est[k], exact[k], rows[k]) for k in exact)
    assert good >= 0.95 * len(exact)
    assert all(est[k] <= rows[k] for k in exact)


def test_approx_buyers_bounds(spark, data_dir):
    est = {(r.day, r.province_id): r.buyers_est
           for r in trade.approx_distinct_buyers_daily(spark, data_dir).collect()}
    inserts = trade.order_header_versions(spark, data_dir).where(F.col("type") == "insert")
    from clickledger.functions.calendar import timestamp_local_day
    grouped = (inserts.withColumn("day", timestamp_local_day("create_time")).groupBy("day", "province_id")
               .agg(F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("rows")).collect())
    assert set(est) == {(r.day, r.province_id) for r in grouped}
    good = sum(_within(est[(r.day, r.province_id)], r.exact, r.rows) for r in grouped)
    assert good >= 0.95 * len(grouped)


def test_start_load_quantile_ranks(spark, data_dir):
    starts = logs.start_logs_with_context(spark, data_dir).where(F.col("loading_time").isNotNull())
    values = {}
    for r in starts.collect():
        values.setdefault((r.vc, r.ba), []).append(r.loading_time)
    for r in reports.start_load_quantiles(spark, data_dir).collect():
        vals = sorted(values[(r.vc, r.ba)])
        n = len(vals)
        assert r.starts == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
