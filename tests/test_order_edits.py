"""Corrected, moved and withdrawn order rows, and a dictionary that changes: streams against a direct computation."""

import json
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from clickledger.operators import trade as T
from clickledger.plans import trade
from clickledger.sources.streams import read_topic_stream
from clickledger.sources.tables import TOPIC_SCHEMA
from clickledger.streaming import order_edits


def plain(value):
    try:
        return value if value is None else format(Decimal(str(value)).normalize(), "f")
    except InvalidOperation:
        return value


def messages(table):
    """(seq, message) of the valid ones."""
    for seq, text in sorted((r.seq, r.value) for r in table.collect()):
        try:
            found = json.loads(text or "", parse_float=Decimal)
        except ValueError:
            continue
        if isinstance(found, dict) and isinstance(found.get("table"), str) and isinstance(found.get("type"), str) and found.get("database") == "shop":
            yield seq, found


def expected_lines(table, codes):
    last = {}
    for seq, m in messages(table):
        name = (m.get("data") or {}).get("id")
        if m["type"] in ("insert", "update", "delete") and isinstance(m.get("xid"), int) and name is not None:
            key = m["table"], plain(name)
            if (m["xid"], seq) > last.get(key, ((-1, -1),))[0]:
                last[key] = (m["xid"], seq), m
    rows = {key: (rank, m["data"]) for key, (rank, m) in last.items() if m["type"] != "delete"}
    get = lambda data, c: plain(data.get(c))
    for (table_name, name), (_, line) in rows.items():
        header = rows.get(("order_info", get(line, "order_id"))) if table_name == "order_detail" else None
        if not header or get(line, "source_type") not in codes or get(header[1], "order_status") not in codes:
            continue
        out = [get(line, c) for c in T.ORDER_DETAIL_KEYS] + [get(header[1], c) for c in T.HEADER_WIDE_KEYS]
        for kind, fields in (("order_detail_activity", ["id", "activity_id", "activity_rule_id"]), ("order_detail_coupon", ["id", "coupon_id", "coupon_use_id"])):
            filed = [v for (t, _), v in rows.items() if t == kind and get(v[1], "order_detail_id") == get(line, "order_id")]
            best = max(filed, key=lambda v: v[0])[1] if filed else {}
            out += [get(best, f) for f in fields]
        yield tuple(out + [codes[get(line, "source_type")], codes[get(header[1], "order_status")]])


def comparable(rows):
    return sorted((tuple(map(plain, r)) for r in rows), key=str)


@pytest.fixture(scope="module")
def edits(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/order_edits.parquet").select(*TOPIC_SCHEMA.names)


def in_slices(edits, count):
    cuts = [0, *edits.approxQuantile("seq", [k / count for k in range(1, count)], 0.0), 2**62]
    return [edits.where((F.col("seq") > low) & (F.col("seq") <= high)) for low, high in zip(cuts, cuts[1:])]


def test_lines_stay_current_over_restarts(spark, edits, sample_dir, tmp_path):
    codes = spark.read.parquet(f"{sample_dir}/base_dic.parquet").select("dic_code", "dic_name")
    want = comparable(expected_lines(edits, {r.dic_code: r.dic_name for r in codes.collect()}))
    assert want and comparable(trade.order_retract_job(spark, sample_dir).collect()) == want
    for k, rows in enumerate(in_slices(edits, 3)):
        rows.write.parquet(f"{tmp_path}/feed/slice={k}")
        stream = read_topic_stream(spark, f"{tmp_path}/feed/*")
        order_edits.start_current_lines(stream, codes, f"{tmp_path}/lines", f"{tmp_path}/ck", available_now=True).awaitTermination()
    assert comparable(order_edits.read_current_lines(spark, f"{tmp_path}/lines").collect()) == want
    log = spark.read.parquet(f"{tmp_path}/lines/changelog")
    assert log.where("value is null").count() > 0


def test_names_as_they_stood_on_arrival(spark, edits, sample_dir, tmp_path):
    entries, want = {}, []
    for seq, m in messages(edits):
        data = m.get("data") or {}
        if m["table"] == "base_dic" and m["type"] in ("insert", "update", "bootstrap-insert", "delete"):
            rank = (m.get("xid") or -1, seq)
            code = plain(data.get("dic_code"))
            if rank >= entries.get(code, (rank,))[0]:
                entries[code] = rank, m["type"] != "delete", data.get("dic_name")
        for table, column, types in order_edits.CODED_FACTS:
            code = plain(data.get(column))
            if m["table"] == table and m["type"] in types and entries.get(code, (0, False))[1]:
                want.append((seq, table, plain(data["id"]), code, entries[code][2]))
    found = lambda rows: sorted(tuple(r) for r in rows.select("seq", "table_name", "id", "code", "dic_name").collect())
    assert want and found(trade.dictionary_refresh_job(spark, sample_dir)) == want
    for k, rows in enumerate(in_slices(edits, 3)):
        rows.write.parquet(f"{tmp_path}/feed/slice={k}")
        order_edits.start_named_facts(read_topic_stream(spark, f"{tmp_path}/feed/*"), f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True).awaitTermination()
    assert found(spark.read.parquet(f"{tmp_path}/out/facts")) == want
