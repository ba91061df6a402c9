"""Builders for small hand-made inputs."""

from __future__ import annotations

import json

from clickledger.sources.tables import TOPIC_SCHEMA


def topic(spark, messages):
    """A topic table from ``(seq, message)`` pairs; dict messages become JSON text."""
    rows = [(seq, None, m if (m is None or isinstance(m, str)) else json.dumps(m, ensure_ascii=False))
            for seq, m in messages]
    return spark.createDataFrame(rows, TOPIC_SCHEMA).select("seq", "value")


def page(mid, ts, page_id="home", last=None, is_new="0", during=1000, item=None, item_type=None,
         displays=None, actions=None, error=None, ch="web", vc="v1", ar="10"):
    msg = {"common": {"ar": ar, "ba": "b", "ch": ch, "is_new": is_new, "md": "m", "mid": mid, "os": "os",
                      "uid": None, "vc": vc},
           "page": {"during_time": during, "item": item, "item_type": item_type, "last_page_id": last,
                    "page_id": page_id},
           "ts": ts}
    if displays is not None:
        msg["displays"] = displays
    if actions is not None:
        msg["actions"] = actions
    if error is not None:
        msg["error"] = error
    return msg


def start(mid, ts, is_new="0", displays=None, error=None):
    msg = {"common": {"ar": "10", "ba": "b", "ch": "web", "is_new": is_new, "md": "m", "mid": mid, "os": "os",
                      "uid": None, "vc": "v1"},
           "start": {"entry": "icon", "loading_time": 100, "open_ad_id": 1, "open_ad_ms": 2, "open_ad_skip_ms": 0},
           "ts": ts}
    if displays is not None:
        msg["displays"] = displays
    if error is not None:
        msg["error"] = error
    return msg


def change(table, type_, data, old=None, ts=1000, database="shop"):
    msg = {"database": database, "table": table, "type": type_, "ts": ts, "xid": 1, "commit": True, "data": data}
    if old is not None:
        msg["old"] = old
    return msg


def dictionary(spark, codes):
    return spark.createDataFrame([(c, n) for c, n in codes], "dic_code string, dic_name string")
