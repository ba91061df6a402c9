"""Messages at the edge of validity, extreme times, and inputs stored as folders.  All messages are made up."""

import json

import pytest
from pyspark.sql import functions as F

from clickledger.functions.jsontext import is_single_json
from clickledger.operators import logs


def raw(spark, *values):
    return spark.createDataFrame(list(enumerate(values, 1)), "seq long, value string")


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' [1, 2] ', True), ('"it\'s"', True), ("3", True), ('{"a":1,"a":2}', True),
    ('{"a":1},{"b":2}]', False), ('{"a":1},0]', False), ('{"a":1}]', False), ('{"a":1} x', False), ('{"a":1},', False),
    ("{'a':1}", False), ("{'a':1,'a':2}", False), ('{"a":', False), ("", False), (None, False)])
def test_exactly_one_json_value(spark, text, valid):
    assert raw(spark, text).select(is_single_json("value").alias("ok")).first().ok is valid


def message(**changes):
    base = {"common": {"mid": "m1", "is_new": "0"}, "page": {"page_id": "home"}, "ts": 1000}
    return json.dumps(base | changes)


def test_device_must_be_a_string(spark):
    got = logs.parse_logs(raw(spark, message(), message(common={"mid": 123}), message(common={"mid": None}), message(common={})))
    assert [r.seq for r in got.collect()] == [1]


def test_numbers_in_text_fields_keep_their_digits(spark):
    text = message(error={"error_code": 0, "msg": None}).replace('"error_code": 0', '"error_code": 2.15, "big": 12345678.95')
    row = logs.parse_logs(raw(spark, text)).first()
    assert row.error == {"error_code": "2.15", "big": "12345678.95", "msg": None}


@pytest.mark.parametrize("number", ["2.10", "1e3", "-1.50E-7", "12345678.90", "0.0", "7", "-12"])
def test_numbers_in_text_fields_are_literal(spark, number):
    texts = [r'say \"1.50\", then', "a:1.50,b", "\\\\" * 5_000, "[2.0]"]  # numbers inside strings stay as they are
    text = (message(common={"mid": "m1", "vc": 0}, page={"item": 0, "page_id": "p"}, displays=[{"order": 0}, {"order": 0}])
            .replace(": 0", f" : {number}").replace("{", '{"t": ["' + '", "'.join(texts) + '"],', 1))
    row = logs.parse_logs(raw(spark, text)).first()
    assert (row.common.vc, row.page["item"], row.displays, row.ts) == (number, number, [{"order": number}] * 2, 1000)


def test_decimals_do_not_make_messages_valid(spark):
    bad = [message(common={"mid": 2.5}), message(ts=10.5), message().replace("1000", "1e3"), message(page=1.5)]
    assert logs.parse_logs(raw(spark, *bad)).count() == 0
    odd = message(page={"during_time": 1.5, "item": {"price": 0}, "page_id": "say \\ 1.50"}).replace(": 0}", ":1.50}")
    page = logs.parse_logs(raw(spark, odd)).first().page
    assert (page.during_time, page["item"], page.page_id) == (None, '{"price":1.50}', "say \\ 1.50")


def test_messages_without_device_spread_over_tasks(spark):
    tagged = logs.tag_logs(raw(spark, *["{broken"] * 400, message()))
    parts = logs.repair_is_new(tagged).where("not _valid").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(parts) > 1 and sum(p["count"] for p in parts) == 400


def test_generated_parse_is_small_enough_to_be_compiled(spark):
    """The JVM interprets methods of more than 8,000 bytes for good, which slows down every message."""
    page_records = logs.parse_logs(raw(spark, message()), logs.PAGE_RECORD_FIELDS)
    stages = page_records._jdf.queryExecution().debug().codegenToSeq()
    assert stages.size() and all(stages.apply(k)._3().maxMethodCodeSize() <= 8000 for k in range(stages.size()))


def test_ordinary_messages_are_read_once(spark, monkeypatch):
    """The second, slower reading is left to messages with decimals, nested texts or faults."""
    monkeypatch.setattr(logs, "_read_exactly", lambda value, fields: F.lit(None))
    page = message(page={"item": "手机 14.1"}, displays=[{"order": 1, "item": "20"}], actions=[{"ts": 7}], error={"msg": "it's"})
    assert [r.seq for r in logs.parse_logs(raw(spark, page, message(page=None, start={"entry": "icon"}))).collect()] == [1, 2]


def test_text_after_a_message_is_found_whatever_it_holds(spark):
    """Some tails would close the list that a message is read in, or imitate the item after it."""
    end = chr(0xE001)
    tails = [" x", ",{}", "]}", '],"items":[1', f',{{"{end}":0}}]}}', ',{"\\uE001":0}]} x', ',{"\\ue001":0}]}', '],"items":[{},{"\\ue001":0}]}']
    assert logs.dirty_logs(raw(spark, *[message() + tail for tail in tails])).count() == len(tails)
    escaped = message(page={"item": end})
    marked = logs.parse_logs(raw(spark, escaped, escaped.replace("\\ue001", end) + " \n"))
    assert [r.page["item"] for r in marked.collect()] == [end, end]


def test_long_integers_in_text_fields_keep_their_digits(spark):
    digits = 10**45 + 1
    row = logs.parse_logs(raw(spark, message(common={"mid": "m", "uid": digits}, error={"code": digits}))).first()
    assert (row.common.uid, row.error["code"]) == (str(digits), str(digits))


def test_a_change_message_is_alone(spark):
    from clickledger.operators.changes import parse_changes
    change = '{"table":"t","type":"insert","data":{"id":7}}'
    end = "\uE001"  # what the parser itself puts after a message
    good = [change, f" {change} \n", change[:-1] + f',"note":"{end}"}}', change[:-1] + ',"note":"it\'s"}']
    bad = [change + rest for rest in (" x", ",1", "]", f',"{end}"]', ',"\\ue001"]', f',"{end}"', "],[1", "] junk", change)] + [f"[{change}]", None]
    messages = spark.createDataFrame(list(enumerate(good + bad)), "seq long, value string")
    assert {(r.seq, r.data["id"]) for r in parse_changes(messages).collect()} == {(k, "7") for k in range(len(good))}
