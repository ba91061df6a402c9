"""Sinks and streams: round trips, replays and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

import oracle
from clickledger.operators import changes as C
from clickledger.sources.tables import TOPIC_SCHEMA
from clickledger.streaming.visitors import start_stream
from helpers import change, topic


def _rule(seq, before, after):
    return (seq, {"before": before, "after": after, "source": {}, "op": "c", "ts_ms": seq})


RULE = {"source_table": "t", "sink_table": "dim_t", "sink_columns": "id,a,b", "sink_pk": None, "sink_extend": None}


def _feed_in_parts(spark, source, parts, folder):
    raw = spark.read.parquet(source)
    cuts = raw.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("seq") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("seq") <= bounds[i + 1])
        path = os.path.join(folder, f"part{i}")
        paths.append((path, raw.where(cond).coalesce(1)))
    return paths


def test_log_split_stream_restart_equals_batch(spark, sample_dir):
    from clickledger.plans import logs as plans_logs
    from clickledger.streaming.logs import read_routes, start_log_split
    work = tempfile.mkdtemp(prefix="logstream-")
    feed, out = os.path.join(work, "feed"), os.path.join(work, "out")
    parts = _feed_in_parts(spark, os.path.join(sample_dir, "app_log.parquet"), 3, feed)

    def run():
        stream = (spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", 1).parquet(feed).select("seq", "value"))
        start_log_split(stream, out, os.path.join(work, "ckpt"), available_now=True).awaitTermination()

    for path, part in parts[:2]:
        part.write.parquet(path)
    run()
    parts[2][1].write.parquet(parts[2][0])
    run()   # restart: only the third file is new
    run()
    got = oracle.spark_rows(read_routes(spark, out).drop("batch"))
    want = oracle.spark_rows(plans_logs.log_split_job(spark, sample_dir))
    assert got == want


def test_keyword_window_stream_matches_batch_windows(spark, sample_dir):
    from clickledger.plans import logs as plans_logs
    from clickledger.streaming.logs import keyword_window_stream
    stream = (spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", "app_log.parquet")
              .parquet(sample_dir).select("seq", "value"))
    q = (keyword_window_stream(stream).writeStream.format("memory").queryName("kw_stream")
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("kw_stream").drop("ts")
    batch = plans_logs.keyword_window_job(spark, sample_dir).drop("ts")
    # Windows still open at the end of the input stay in state; compare the emitted ones.
    emitted = {r.stt for r in got.select("stt").distinct().collect()}
    assert emitted
    assert oracle.spark_rows(got) == oracle.spark_rows(batch.where(F.col("stt").isin(list(emitted))))


def test_expiry_timers_and_late_rows(spark, tmp_path):
    from clickledger.streaming import visitors as SV
    schema = "seq long, mid string, vc string, ch string, ar string, is_new string, ts long, last_page_id string"

    def put(part, *rows):
        spark.createDataFrame([(seq, mid, "v", "c", "a", "0", ts, last) for seq, mid, ts, last in rows], schema).coalesce(1).write.parquet(f"{tmp_path}/in/{part}")

    def run(name, frame):
        query = SV.start_stream(frame.writeStream.format("parquet").option("path", f"{tmp_path}/{name}").option("checkpointLocation", f"{tmp_path}/{name}-ck"),
                                frame, available_now=True)
        query.awaitTermination()
        return query, {r.seq for r in spark.read.parquet(f"{tmp_path}/{name}").collect()}

    feed = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
    put(0, (1, "a", 100_000, None), (2, "b", 100_000, None), (3, "b", 105_000, "home"))
    assert run("kept", SV.unique_visits_stream(feed().where("last_page_id is null")))[1] == {1, 2}
    assert run("expired", SV.unique_visits_stream(feed().where("last_page_id is null"), ttl_ms=1))[1] == {1, 2}
    assert run("bounced", SV.bounces_stream(feed()))[1] == set()
    put(1, (4, "a", 100_000, None), (5, "end", 900_000, "home"))
    assert run("kept", SV.unique_visits_stream(feed().where("last_page_id is null")))[1] == {1, 2}       # the time before is still known
    assert run("expired", SV.unique_visits_stream(feed().where("last_page_id is null"), ttl_ms=1))[1] == {1, 2, 4}
    run("bounced", SV.bounces_stream(feed()))
    put(2, (6, "end", 900_001, "home"))  # the first batch that runs with the moved watermark
    assert run("bounced", SV.bounces_stream(feed()))[1] == {1, 4}
    put(3, (7, "a", 100_000, None), (8, "b", 899_000, None), (9, "end", 900_002, "home"))
    query, bounced = run("bounced", SV.bounces_stream(feed()))
    assert bounced == {1, 4} and SV.late_rows(query) == 2
    waiting = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{tmp_path}/bounced-ck")
    assert {r.mid for r in waiting.select("list_element.mid").distinct().collect()} == {"end"}  # silent devices leave no state


def test_state_lies_in_few_partitions(spark, tmp_path):
    from clickledger.streaming import visitors as SV
    schema = "seq long, mid string, vc string, ch string, ar string, is_new string, ts long"
    rows = [(k, f"m{k}", "v", "c", "a", "0", k) for k in range(3000)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/0")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        visits = SV.unique_visits_stream(spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*"))
        writer = visits.writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck")
        SV.start_stream(writer, visits, available_now=True).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3000
    stores = [name for name in os.listdir(f"{tmp_path}/ck/state/0") if name.isdigit()]
    assert len(stores) <= 2 * spark.sparkContext.defaultParallelism


def test_devices_share_state(spark, tmp_path):
    from clickledger.streaming import visitors as SV
    schema = "seq long, mid string, vc string, ch string, ar string, is_new string, ts long"
    spark.createDataFrame([(k, f"m{k}", "v", "c", "a", "0", k) for k in range(3000)], schema).write.parquet(f"{tmp_path}/in/0")
    visits = SV.unique_visits_stream(spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*"))
    writer = visits.writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck")
    SV.start_stream(writer, visits, available_now=True).awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3000
    held = spark.read.format("statestore").option("stateVarName", "last").load(f"{tmp_path}/ck")
    assert held.select("key").distinct().count() <= 1024


def test_waiting_pages_share_state(spark, tmp_path):
    from clickledger.streaming import visitors as SV
    schema = "seq long, mid string, vc string, ch string, ar string, is_new string, ts long, last_page_id string"
    odd = '2.10 "\u00e9\\ \n'
    rows = [(k, f"m{k}", odd, "", None, "0", 1_000_000 + k, None) for k in range(3000)]
    end = [(3000 + k, "end", None, None, None, None, 9_000_000 + k, "home") for k in range(2)]
    feed = spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*")
    for k, part in enumerate((rows, end[:1], end[1:])):
        spark.createDataFrame(part, schema).write.parquet(f"{tmp_path}/in/{k}")
        bounces = SV.bounces_stream(feed)
        writer = bounces.writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck")
        SV.start_stream(writer, bounces, available_now=True).awaitTermination()
        if k == 0:
            waiting = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{tmp_path}/ck")
            assert waiting.select("key").distinct().count() <= 1024
            assert waiting.select("list_element.mid").distinct().count() == 3000
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").collect()} == {row[:7] for row in rows}


def _page_feed(spark, sample_dir, folder, parts=2, sentinel_ts=None):
    """Page records of the sample written as files in arrival order, plus an
    optional later row of a device of its own that moves the watermark on."""
    from clickledger.plans import logs as plans_logs
    pages = plans_logs.page_logs(spark, sample_dir)
    cuts = pages.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    written = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("seq") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("seq") <= bounds[i + 1])
        path = os.path.join(folder, f"part{i}")
        # One file per part, so the stream reads the parts in arrival order.
        pages.where(cond).coalesce(1).write.parquet(path)
        written.append(path)
    if sentinel_ts is not None:
        # A made-up device whose only page view lies past all real rows.
        row = pages.limit(1).withColumn("mid", F.lit("sentinel-device")).withColumn("ts", F.lit(sentinel_ts)) \
            .withColumn("seq", F.lit(2 ** 62)).withColumn("last_page_id", F.lit("home")) \
            .withColumn("vc", F.lit("sentinel"))
        row.write.parquet(os.path.join(folder, f"part{parts}"))
    return pages


def _run_stream(df, name):
    start_stream(df.writeStream.format("memory").queryName(name).outputMode("append"), df, available_now=True).awaitTermination()
    return df.sparkSession.table(name)


def test_order_lines_stream_settles_to_batch(spark, sample_dir):
    import json as _json
    from clickledger.plans import trade as plans_trade
    from clickledger.streaming.trade import order_lines_stream
    folder = tempfile.mkdtemp(prefix="changefeed-")
    raw = spark.read.parquet(os.path.join(sample_dir, "db_changes.parquet"))
    cut = raw.approxQuantile("seq", [0.5], 0.0)[0]
    raw.where(F.col("seq") <= cut).coalesce(1).write.parquet(os.path.join(folder, "part0"))
    raw.where(F.col("seq") > cut).coalesce(1).write.parquet(os.path.join(folder, "part1"))
    # A made-up message of an unrelated table, far later, that moves the watermark past every join window.
    # It carries the join keys, as rows without them are filtered before the watermark.
    late = _json.dumps({"database": "shop", "table": "payment_info", "type": "insert", "ts": 4_000_000_000,
                        "data": {"id": 0, "order_id": 0, "order_detail_id": 0, "source_type": "0",
                                 "order_status": "0"}})
    for i in (2, 3):   # the second batch after the jump runs with the moved watermark
        spark.createDataFrame([(2 ** 62 + i, None, late)], TOPIC_SCHEMA).coalesce(1) \
            .write.parquet(os.path.join(folder, f"part{i}"))
    stream = (spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(folder).select("seq", "value"))
    dic = spark.read.parquet(os.path.join(sample_dir, "base_dic.parquet")).select("dic_code", "dic_name")
    got = _run_stream(order_lines_stream(stream, dic, delay_s=2 * 86400), "order_lines_stream")
    want = plans_trade.order_preprocess_job(spark, sample_dir)
    assert oracle.spark_rows(got, True) == oracle.spark_rows(want, True)


def test_page_view_summary_stream_equals_batch(spark, sample_dir):
    from clickledger.plans import logs as plans_logs
    from clickledger.streaming.traffic import read_page_view_summary, start_page_view_summary
    work = tempfile.mkdtemp(prefix="pvstream-")
    feed = os.path.join(work, "feed")
    pages = _page_feed(spark, sample_dir, feed, parts=3)

    def run():
        stream = (spark.readStream.schema(pages.schema).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", 1).parquet(feed))
        start_page_view_summary(stream, os.path.join(work, "out"), os.path.join(work, "ckpt"),
                                available_now=True).awaitTermination()

    run()
    run()
    got = read_page_view_summary(spark, os.path.join(work, "out")).drop("ts")
    want = plans_logs.page_view_window_job(spark, sample_dir).drop("ts")
    assert oracle.spark_rows(got) == oracle.spark_rows(want)


def test_cart_and_refund_streams_equal_batch(spark, sample_dir):
    from clickledger.operators import changes as C
    from clickledger.operators import trade as T
    from clickledger.plans import trade as plans_trade
    from clickledger.streaming.trade import refunds_stream
    folder = tempfile.mkdtemp(prefix="refundfeed-")
    raw = spark.read.parquet(os.path.join(sample_dir, "db_changes.parquet"))
    raw.coalesce(1).write.parquet(os.path.join(folder, "part0"))
    dic = spark.read.parquet(os.path.join(sample_dir, "base_dic.parquet")).select("dic_code", "dic_name")

    def stream():
        return (spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
                .parquet(folder).select("seq", "value"))

    carts = _run_stream(T.cart_additions(C.parse_changes(stream()), dic), "cart_stream")
    assert oracle.spark_rows(carts) == oracle.spark_rows(plans_trade.cart_add_job(spark, sample_dir))
    refunds = _run_stream(refunds_stream(stream(), dic, delay_s=86400, with_name=True), "refund_stream")
    assert oracle.spark_rows(refunds) == oracle.spark_rows(plans_trade.order_refund_with_name(spark, sample_dir))
