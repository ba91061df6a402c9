"""Per-device visitor rules on streams, with state kept in Spark's state store.

Each operator takes a streaming DataFrame of page records (the columns of
:func:`clickledger.operators.logs.page_logs`, or those it names) and keeps per-key state with
``transformWithState``; the query's checkpoint holds the state, so a restart continues
where it stopped.

* :func:`repair_is_new_stream`: each device's anchor, set by its first record and kept for good.
* :func:`unique_visits_stream`: entries whose ``ts`` differs from the device's previous entry
  (by ``seq``).  The previous time expires a day of clock time after it was written.
* :func:`first_page_views_stream`: views whose UTC+8 day differs from the previous view of the
  same device and page, with the same expiry.
* :func:`bounces_stream`: entries not followed within ``within_ms`` by another page of the
  session.  Rows are appended to a list; an event-time timer decides an entry once the
  watermark passes its deadline and removes what no decision needs any more.

All deal devices to buckets and read and write a bucket's state as a whole: a call to the state
store costs far more than a device's few values.

Start the queries with :func:`start_stream`, which chooses the state store they need.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from clickledger.functions.calendar import DAY_MS, LOCAL_OFFSET_MS, local_day

VISIT_SCHEMA = "seq long, mid string, vc string, ch string, ar string, is_new string, ts long"
VISIT_COLUMNS = ["seq", "mid", "vc", "ch", "ar", "is_new", "ts"]
# Event times beyond the years 1 to 9999 count as their ends, so that no time is out of a timestamp's range.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999
BUCKETS = 1024  # fixed: the stored state is filed under them
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(writer: DataStreamWriter, frame: DataFrame, available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Start a query over ``frame`` with the settings that its state needs.

    With ``available_now`` it ends when it has read what is there.  State that expires by the
    clock would ask for further batches for ever, so such a run has none without data.

    Every batch commits each partition's state, however little changed, so a new query gets no
    more partitions than two per core, and a join keeps its state in one store, not in four.
    """
    conf = frame.sparkSession.conf
    partitions = min(int(conf.get("spark.sql.shuffle.partitions")), 2 * frame.sparkSession.sparkContext.defaultParallelism)
    wanted = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
              "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
              "spark.sql.streaming.join.stateFormatVersion": "3", "spark.sql.shuffle.partitions": str(partitions)}
    if available_now:
        wanted["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    before = {name: conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        conf.set(name, value)
    try:  # a query keeps the settings that it was started with
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def event_time(ts_ms: Column) -> Column:
    return F.timestamp_millis(F.least(F.greatest(ts_ms, F.lit(FIRST_MS)), F.lit(LAST_MS)))


def _bucketed(rows: DataFrame, *keys: str):
    return rows.withColumn("_bucket", F.pmod(F.hash(*keys), F.lit(BUCKETS))).groupBy("_bucket")


def _whole(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """A bucket's rows of one micro-batch, by ``seq``: they arrive in no particular order."""
    return pd.concat(list(frames), ignore_index=True).sort_values("seq", kind="stable")


class _NewVisitors(StatefulProcessor):
    """Turns a false claim ``is_new = '1'`` into ``'0'``."""

    def __init__(self, grain: str, offset_ms: int):
        self.unit, self.offset = (DAY_MS, offset_ms) if grain == "day" else (1, 0)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.anchors = handle.getListState("anchors", "mid string, time long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        whole = _whole(rows)
        anchors = dict(self.anchors.get()) if self.anchors.exists() else {}
        firsts = whole[~whole["mid"].isin(anchors)].drop_duplicates("mid")
        new = []
        for mid, ts, claim in zip(firsts["mid"], firsts["ts"].tolist(), firsts["is_new"]):
            anchor = ts if claim == "1" else ts - DAY_MS
            new.append((mid, (anchor + self.offset) // self.unit if anchor >= -2**63 else None))
        if new:
            self.anchors.appendList(new)
            anchors.update(new)
        differs = np.array([(t + self.offset) // self.unit != anchors[m] for m, t in zip(whole["mid"], whole["ts"].tolist())], bool)
        false_claim = (whole["is_new"] == "1") & differs & ~whole.index.isin(firsts.index)
        yield whole.assign(is_new=whole["is_new"].mask(false_claim, "0"))

    def close(self) -> None:
        pass


def repair_is_new_stream(logs: DataFrame, grain: str = "ms", offset_ms: int = LOCAL_OFFSET_MS) -> DataFrame:
    """``logs`` (with ``mid``, ``seq``, ``ts`` and ``is_new`` among flat columns) with the new-visitor flag repaired.

    All records of a device must pass here, app starts included, as its first one sets the anchor.
    """
    return _bucketed(logs, "mid").transformWithStateInPandas(_NewVisitors(grain, offset_ms), logs.schema, "Append", "None")


class _Changes(StatefulProcessor):
    """Keeps rows whose ``value`` differs from the row before with the same ``keys``; a first row always counts.

    Values carry the time of their writing; expired ones are dropped when their bucket is next read.
    """

    def __init__(self, keys: list[str], columns: list[str], ttl_ms: int | None):
        self.keys, self.columns, self.ttl_ms = keys, columns, ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = ", ".join(f"{k} string" for k in self.keys)
        self.last = handle.getListState("last", f"{schema}, value long, written long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        whole = _whole(rows)
        now = timerValues.getCurrentProcessingTimeInMs() if self.ttl_ms else 0
        held = self.last.get() if self.last.exists() else ()
        last = {tuple(k): (value, written) for *k, value, written in held if not self.ttl_ms or now < written + self.ttl_ms}
        values = whole["value"].astype(object).where(whole["value"].notna(), None).tolist()
        changed = []
        for k, value in zip(zip(*(whole[c] for c in self.keys)), values):
            changed.append(k not in last or last[k][0] != value)
            last[k] = (None if value is None else int(value), now)
        self.last.put([(*k, *state) for k, state in last.items()])
        yield whole.loc[changed, self.columns]

    def close(self) -> None:
        pass


def _changes(rows: DataFrame, keys: list[str], columns: list[str], ttl_ms: int | None) -> DataFrame:
    schema = T.StructType([rows.schema[c] for c in columns])
    return _bucketed(rows, *keys).transformWithStateInPandas(_Changes(keys, columns, ttl_ms), schema, "Append", "ProcessingTime" if ttl_ms else "None")


def unique_visits_stream(entries: DataFrame, ttl_ms: int | None = DAY_MS) -> DataFrame:
    """Session entries that do not repeat the previous entry time of their device."""
    return _changes(entries.select(*VISIT_COLUMNS, F.col("ts").alias("value")), ["mid"], VISIT_COLUMNS, ttl_ms)


def first_page_views_stream(pages: DataFrame, ids=("home", "good_detail"), ttl_ms: int | None = DAY_MS,
                            offset_ms: int = LOCAL_OFFSET_MS) -> DataFrame:
    """First view of each device, page and UTC+8 day, as the previous-day rule decides."""
    day = local_day(F.col("ts"), offset_ms)
    views = pages.where(F.col("page_id").isin(list(ids))).select("seq", "mid", "page_id", "ts", F.unix_date(day).cast("long").alias("value"))
    kept = _changes(views, ["mid", "page_id"], ["seq", "mid", "page_id", "ts"], ttl_ms)
    return kept.withColumn("day", day)


_PAGE_VIEW = "seq long, ts long, entry struct<vc: string, ch: string, ar: string, is_new: string>"


def decide_bounces(times: list[int], entries: list[bool], watermark: int, within_ms: int) -> tuple[list[int], int]:
    """(places of bounced entries, how many rows are due) once event time has reached ``watermark``.

    ``times`` and ``entries`` describe a device's rows by ``(ts, seq)``.  A row is due when none can
    still come within ``within_ms`` of it: its decision is final, and no later one needs it.
    """
    due = sum(min(max(t, FIRST_MS), LAST_MS) + within_ms <= watermark for t in times)
    bounced = [k for k in range(due) if entries[k]
               and (k + 1 == len(times) or entries[k + 1] or times[k + 1] - times[k] >= within_ms)]
    return bounced, due


class _Bounces(StatefulProcessor):
    """Works on rows, as pandas cannot hold event times after the year 2262.

    A page view is one JSON text, since each column of a row takes its time on the way to Python.
    What a micro-batch brings of a device is one item of its bucket's list.
    """

    def __init__(self, within_ms: int):
        self.within_ms = within_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "mid string, views array<string>")

    def _wake(self, time: int) -> None:
        self.handle.registerTimer(min(max(time, FIRST_MS), LAST_MS) + self.within_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new, first = defaultdict(list), LAST_MS
        for row in rows:
            new[row["mid"]].append(row["view"])
            first = min(first, json.loads(row["view"])["ts"])
        self.waiting.appendList(list(new.items()))
        self._wake(first)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        held, rest, next_time = defaultdict(list), [], LAST_MS
        for mid, views in self.waiting.get() if self.waiting.exists() else ():
            held[mid].extend((json.loads(view), view) for view in views)
        for mid, views in held.items():
            views.sort(key=lambda v: (v[0]["ts"], v[0]["seq"]))
            bounced, due = decide_bounces([v["ts"] for v, _ in views], [v.get("entry") is not None for v, _ in views],
                                          timerValues.getCurrentWatermarkInMs(), self.within_ms)
            yield from (Row(mid=mid, view=views[k][1]) for k in bounced)
            if due < len(views):
                rest.append((mid, [view for _, view in views[due:]]))
                next_time = min(next_time, views[due][0]["ts"])
        if rest:
            self.waiting.put(rest)
            self._wake(next_time)
        else:
            self.waiting.clear()

    def close(self) -> None:
        pass


def bounces_stream(pages: DataFrame, within_ms: int = 10_000, delay_ms: int = 0) -> DataFrame:
    """Bounced session entries, decided once event time passes ``ts + within_ms``.

    ``delay_ms`` is how much earlier than the latest ``ts`` a row may be and still count; rows
    beyond it are dropped, and :func:`late_rows` tells how many.  Every other decision equals the batch rule.
    """
    entry = F.when(F.col("last_page_id").isNull(), F.struct("vc", "ch", "ar", "is_new"))
    timed = (pages.withColumn("_et", event_time(F.col("ts"))).withWatermark("_et", f"{delay_ms} milliseconds")
             .select("_et", "mid", F.to_json(F.struct("seq", "ts", entry.alias("entry"))).alias("view")))
    bounced = _bucketed(timed, "mid").transformWithState(_Bounces(within_ms), "mid string, view string", "Append", "EventTime")
    return bounced.withColumn("view", F.from_json("view", _PAGE_VIEW)).select("view.seq", "mid", "view.entry.*", "view.ts")


def late_rows(query: StreamingQuery) -> int:
    """Rows that the query's operators have dropped as too late, over the batches whose progress it still holds."""
    return sum(operator["numRowsDroppedByWatermark"] for batch in query.recentProgress for operator in batch["stateOperators"])


# Functions of this module run inside Python tasks; ship them by value so the
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
