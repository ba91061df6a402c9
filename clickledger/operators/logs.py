"""App log parsing, quarantine, new-visitor repair and the split into record kinds.

A log message is one JSON object: ``common`` (device fields), either ``start``
(an app start) or ``page`` (a page view), optional ``displays``, ``actions``
and ``error``, and ``ts`` in epoch milliseconds.  Parsing uses a declared
schema; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger.functions.calendar import LOCAL_OFFSET_MS, local_day
from clickledger.functions.jsontext import decimals_as_text, is_json_object, is_marked, is_single_json, without_marks

_S = T.StringType()
_L = T.LongType()
_STRMAP = T.MapType(_S, _S)

COMMON_FIELDS = ["ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc"]
START_FIELDS = ["entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms"]
PAGE_FIELDS = ["during_time", "item", "item_type", "last_page_id", "page_id"]

LOG_SCHEMA = T.StructType([
    T.StructField("common", T.StructType([T.StructField(f, _S) for f in COMMON_FIELDS])),
    T.StructField("start", T.StructType([
        T.StructField("entry", _S), T.StructField("loading_time", _L), T.StructField("open_ad_id", _L),
        T.StructField("open_ad_ms", _L), T.StructField("open_ad_skip_ms", _L)])),
    T.StructField("page", T.StructType([
        T.StructField("during_time", _L), T.StructField("item", _S), T.StructField("item_type", _S),
        T.StructField("last_page_id", _S), T.StructField("page_id", _S)])),
    T.StructField("displays", T.ArrayType(_STRMAP)),
    T.StructField("actions", T.ArrayType(_STRMAP)),
    T.StructField("error", _STRMAP),
    T.StructField("ts", _L),
])

def _with_text_as(kind: T.DataType, schema: T.DataType) -> T.DataType:
    """``schema`` with every string value replaced by ``kind``; map keys stay strings."""
    if isinstance(schema, T.StructType):
        return T.StructType([T.StructField(f.name, _with_text_as(kind, f.dataType)) for f in schema.fields])
    if isinstance(schema, T.ArrayType):
        return T.ArrayType(_with_text_as(kind, schema.elementType))
    if isinstance(schema, T.MapType):
        return T.MapType(schema.keyType, _with_text_as(kind, schema.valueType))
    return kind if isinstance(schema, T.StringType) else schema


# Text fields are read as variants, which remember whether a value was a string.
_PARSED_SCHEMA = _with_text_as(T.VariantType(), LOG_SCHEMA)
_OTHER_THAN_MID = T.StructType([T.StructField(f, _S) for f in COMMON_FIELDS if f != "mid"])
_MID_AS_VARIANT = T.StructField("common", T.StructType([T.StructField(f, T.VariantType() if f == "mid" else _S) for f in COMMON_FIELDS]))
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "unread"}
_END = "\uE001"  # a private-use character: the only field of the item after a message

LOG_FIELDS = ("common", "start", "page", "displays", "actions", "error", "ts")
PAGE_RECORD_FIELDS = ("common", "start", "page", "ts")  # what a page record is made of, and what makes a message valid

# Milliseconds a first visit without a new-visitor claim is backdated by.
ONE_DAY_MS = 86_400_000


def _literal(value: Column, schema: T.DataType) -> Column:
    """``value``, of the type ``schema``, with its texts freed of the marks of quoted decimals."""
    if isinstance(schema, T.StructType):
        fields = [_literal(value[f.name], f.dataType).alias(f.name) for f in schema.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(schema, T.ArrayType):
        return F.transform(value, lambda x: _literal(x, schema.elementType))
    if isinstance(schema, T.MapType):
        return F.transform_values(value, lambda _, v: without_marks(v))
    return without_marks(value) if isinstance(schema, T.StringType) else value


def _changes_when_read(value: Column, schema: T.DataType) -> Column:
    """Whether a text of ``value`` looks like a decimal, an object or a list, which a string field may not hold literally."""
    if isinstance(schema, T.StructType):
        return reduce(or_, [_changes_when_read(value[f.name], f.dataType) for f in schema.fields], F.lit(False))
    if isinstance(schema, T.ArrayType):
        return F.coalesce(F.exists(value, lambda x: _changes_when_read(x, schema.elementType)), F.lit(False))
    if isinstance(schema, T.MapType):
        return F.coalesce(F.exists(F.map_values(value), lambda v: _changes_when_read(v, schema.valueType)), F.lit(False))
    return F.coalesce(value.rlike(r"^(?:[\"{\[]|-?[0-9]+\.)"), F.lit(False)) if isinstance(schema, T.StringType) else F.lit(False)


def _has_log_fields(log: Column) -> Column:
    """What a valid log must have: a string ``common.mid``, an integer ``ts``, and an object ``page`` or ``start``."""
    return (F.coalesce(F.schema_of_variant(log["common"]["mid"]) == "STRING", F.lit(False))
            & log["ts"].isNotNull() & (log["page"].isNotNull() | log["start"].isNotNull()))


def _read_exactly(value: Column, fields: Sequence[str]) -> Column:
    """``_valid`` and ``_record`` of any message: text fields keep the digits of numbers, and JSON is checked strictly.

    Each step is a function over a one-element array, so that it is computed once, and only for the messages that need it.
    """
    read = T.StructType([f for f in _PARSED_SCHEMA if f.name in (*PAGE_RECORD_FIELDS, *fields)])

    def tagged(log: Column) -> Column:
        valid = is_json_object(value) & _has_log_fields(log) & F.coalesce(~is_marked(log["common"]["mid"].cast("string")), F.lit(False))
        return F.struct(valid.alias("_valid"), _record(log, fields, literal=True).alias("_record"))

    return F.transform(F.transform(F.array(value), lambda text: F.from_json(decimals_as_text(text), read)), tagged)[0]


def _record(log: Column, fields: Sequence[str], literal: bool = False) -> Column:
    """The ``fields`` of a parsed message with the declared types."""
    typed = [(log[c].cast(LOG_SCHEMA[c].dataType), c) for c in fields]
    return F.struct(*[(_literal(v, LOG_SCHEMA[c].dataType) if literal else v).alias(c) for v, c in typed])


def tag_logs(raw: DataFrame, keep: tuple[str, ...] = (), fields: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """``seq, value`` messages with ``_valid`` and the parsed ``fields`` (null when invalid), and the columns to ``keep``.

    Lists and maps that ``fields`` does not name are not built, which saves most of the work.

    A strict parser reads every message once, as the first of two items in a list.  The second item
    is found only if nothing follows the message's object.  The parser tells which messages it could
    not read as declared; these, and the few with a text that it may have changed, such as the number
    ``2.10``, are read again by :func:`_read_exactly`, which takes several times as long.

    The parsed record is unnested with a one-element ``inline``.  A later
    filter on ``_valid`` cannot be pushed below a generator, so each message
    is parsed exactly once; pushed below a plain projection, the filter would
    repeat the JSON parsing for every field it reads.
    """
    value = F.col("value")
    item = T.StructType([*(_MID_AS_VARIANT if f.name == "common" else f for f in LOG_SCHEMA if f.name in (*PAGE_RECORD_FIELDS, *fields)),
                         T.StructField(_END, _L)])
    read = T.StructType([T.StructField("items", T.ArrayType(item)), T.StructField("unread", _S)])
    items = F.from_json(F.concat(F.lit('{"items":['), value, F.lit(f',{{"{_END}":0}}]}}')), read, _STRICT)
    parsed = raw.select("seq", "value", *keep, items.alias("_read"))
    parts = parsed.select("seq", "value", *keep, F.get("_read.items", F.lit(0)).alias("_log"), F.col("_read.unread").isNotNull().alias("_unread"),
                          ((F.size("_read.items") == 2) & F.get("_read.items", F.lit(1))[_END].isNotNull()).alias("_alone"))
    log = F.col("_log")
    again = F.col("_unread") | reduce(or_, [value.contains(end) for end in (_END, r"\uE001", r"\ue001")])
    for c in fields:
        again = again | _changes_when_read(log[c], _OTHER_THAN_MID if c == "common" else LOG_SCHEMA[c].dataType)
    checked = parts.select("seq", "value", *keep, "_log", "_alone", again.alias("_again"))
    valid = F.coalesce(F.col("_alone") & _has_log_fields(log), F.lit(False))
    tagged = F.when(F.col("_again"), _read_exactly(value, fields)).otherwise(
        F.struct(valid.alias("_valid"), _record(log, fields).alias("_record")))
    return (checked.select("seq", "value", *keep, F.inline(F.array(tagged)))
            .select("seq", "value", *keep, "_valid", *[F.when(F.col("_valid"), F.col(f"_record.{c}")).alias(c) for c in fields]))


def parse_logs(raw: DataFrame, fields: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """Valid log messages as typed nested columns, one row per message (replays included)."""
    return tag_logs(raw, fields=fields).where("_valid").select("seq", *fields)


def dirty_logs(raw: DataFrame) -> DataFrame:
    """Messages that are not valid logs, unchanged: exactly the complement of ``parse_logs``."""
    return tag_logs(raw, fields=()).where(~F.col("_valid")).select("seq", "value")


def collect_filter(raw: DataFrame) -> DataFrame:
    """Collector-side filter: pass messages that are exactly one JSON value of any kind."""
    return raw.where(is_single_json(F.col("value"))).select("seq", "value")


def device_firsts(logs: DataFrame) -> DataFrame:
    """Per device, its first message by ``seq``: ``mid, first_seq, first_ts, first_claim``.

    A partial aggregate, so a busy device costs one row per task before the shuffle.
    """
    first = (logs.where(F.col("common.mid").isNotNull())
             .groupBy(F.col("common.mid").alias("mid"))
             .agg(F.min_by(F.struct(F.col("seq").alias("first_seq"), F.col("ts").alias("first_ts"),
                                    F.col("common.is_new").alias("first_claim")), "seq").alias("_f")))
    return first.select("mid", "_f.first_seq", "_f.first_ts", "_f.first_claim")


def _anchors(firsts: DataFrame) -> DataFrame:
    anchor = F.when(F.col("first_claim") == "1", F.col("first_ts")).otherwise(F.try_subtract("first_ts", F.lit(ONE_DAY_MS)))
    return firsts.select(F.col("mid").alias("_mid"), F.col("first_seq").alias("_first_seq"), anchor.alias("_anchor"))


def repair_is_new(logs: DataFrame, grain: str = "ms", offset_ms: int = LOCAL_OFFSET_MS,
                  day_column: str | None = None) -> DataFrame:
    """Add ``is_new`` (repaired) next to the claimed ``common.is_new``.

    Per device, in ``seq`` order, the first message fixes an anchor: its
    ``ts`` when it claims ``is_new = '1'``, else one day earlier.  A later
    message claiming ``'1'`` becomes ``'0'`` when its time differs from the
    anchor: to the millisecond with ``grain="ms"``, or by UTC+8 calendar date
    with ``grain="day"``.  Other values, including null and blank, pass
    unchanged; no row is dropped.  ``day_column`` adds the day-grain repair under that
    name as well, from the same join.
    """
    if grain not in ("ms", "day"):
        raise ValueError("grain must be 'ms' or 'day'")
    anchors = _anchors(device_firsts(logs))
    # Rows without a device (quarantined messages passed through) get a key of
    # their own, so they spread over tasks instead of sharing the null key.
    own_key = F.concat(F.lit("\u0000"), F.col("seq").cast("string"))
    joined = logs.withColumn("_mid", F.coalesce(F.col("common.mid"), own_key)).join(anchors, on="_mid", how="left")
    claim = F.col("common.is_new")
    by_ms = ~F.col("ts").eqNullSafe(F.col("_anchor"))  # null: a day before the earliest time there is
    by_day = ~local_day(F.col("ts"), offset_ms).eqNullSafe(local_day(F.col("_anchor"), offset_ms))

    def repaired(differs):
        return (F.when((claim == "1") & (F.col("seq") != F.col("_first_seq")) & differs,
                       F.lit("0")).otherwise(claim))

    out = joined.withColumn("is_new", repaired(by_ms if grain == "ms" else by_day))
    if day_column:
        out = out.withColumn(day_column, repaired(by_day))
    return out.drop("_mid", "_first_seq", "_anchor")


def is_new_repairs(repaired: DataFrame) -> DataFrame:
    """The repair as a report: ``seq, mid, ts, is_new_claimed, is_new``."""
    return repaired.select("seq", F.col("common.mid").alias("mid"), "ts",
                           F.col("common.is_new").alias("is_new_claimed"), "is_new")


def _ctx(*names: str) -> list[Column]:
    return [F.col(f"common.{n}").alias(n) for n in names]


def error_logs(logs: DataFrame, with_context: bool = False) -> DataFrame:
    """Error objects of start and page records: ``seq, error_code, msg``.

    With ``with_context`` the device, version, repaired flag and time are added.
    """
    errs = logs.where(F.col("error").isNotNull())
    code = F.col("error")["error_code"].alias("error_code")
    msg = F.col("error")["msg"].alias("msg")
    if not with_context:
        return errs.select("seq", code, msg)
    return errs.select("seq", *_ctx("mid", "vc"), "is_new", code, msg, "ts")


def start_logs(logs: DataFrame, with_context: bool = False) -> DataFrame:
    """App start records: ``seq`` and the five start fields (plus context on request)."""
    starts = logs.where(F.col("start").isNotNull())
    fields = [F.col(f"start.{f}").alias(f) for f in START_FIELDS]
    if not with_context:
        return starts.select("seq", *fields)
    return starts.select("seq", *_ctx("mid", "vc", "ch", "ar", "ba", "md"), "is_new", *fields, "ts")


def _non_start(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("start").isNull())


def display_logs(logs: DataFrame) -> DataFrame:
    """One row per displayed item of a page record, with its 0-based position."""
    return (_non_start(logs)
            .select("seq", F.posexplode("displays").alias("idx", "display"),
                    F.col("common.mid").alias("mid"), "is_new", F.col("page.page_id").alias("page_id"), "ts")
            .select("seq", F.col("idx").cast("int").alias("idx"), "display", "mid", "is_new", "page_id", "ts"))


def action_logs(logs: DataFrame) -> DataFrame:
    """One row per user action of a page record, stamped with the record's ``ts``."""
    return (_non_start(logs)
            .select("seq", F.posexplode("actions").alias("idx", "action"),
                    F.col("common.mid").alias("mid"), "is_new", F.col("page.page_id").alias("page_id"), "ts")
            .select("seq", F.col("idx").cast("int").alias("idx"), "action", "mid", "is_new", "page_id", "ts"))


PAGE_LOG_COLUMNS = ["seq", "mid", "uid", "vc", "ch", "ar", "ba", "md", "os", "is_new",
                    "page_id", "last_page_id", "item", "item_type", "during_time", "ts"]


def flat_records(logs: DataFrame) -> DataFrame:
    """Every record as a flat row with the page columns, and whether it ``is_start``.

    ``is_new`` is the repaired flag when present, else the claimed one.
    """
    flag = F.col("is_new") if "is_new" in logs.columns else F.col("common.is_new").alias("is_new")
    return logs.select(
        "seq", *_ctx("mid", "uid", "vc", "ch", "ar", "ba", "md", "os"), flag,
        *[F.col(f"page.{f}").alias(f) for f in ("page_id", "last_page_id", "item", "item_type", "during_time")],
        "ts", F.col("start").isNotNull().alias("is_start"))


def page_logs(logs: DataFrame) -> DataFrame:
    """Every non-start record as a flat page row, without error, displays and actions."""
    return flat_records(_non_start(logs)).drop("is_start")


ROUTES = ("dirty", "error", "start", "display", "action", "page")


def routed_records(tagged_repaired: DataFrame) -> DataFrame:
    """Route every message to its outputs in one pass: ``route, seq, idx, payload``.

    Input is :func:`tag_logs` output with ``is_new`` repaired on valid rows.
    Each message yields its dirty record, or its error, start, page, display
    and action records, as JSON text with the columns of the matching split.
    The records are built as one array per message and unnested with
    ``inline``, so a single scan feeds all six routes.
    """
    seq = F.col("seq")
    mid = F.col("common.mid").alias("mid")
    page_id = F.col("page.page_id").alias("page_id")

    def rec(route: str, idx: Column, payload: Column) -> Column:
        return F.struct(F.lit(route).alias("route"), seq.alias("seq"), idx.cast("int").alias("idx"),
                        payload.alias("payload"))

    def one(cond: Column, route: str, payload: Column) -> Column:
        return F.when(cond, F.array(rec(route, F.lit(0), payload)))

    def to_json(*cols: Column) -> Column:
        return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})

    is_start = F.col("start").isNotNull()
    dirty = one(~F.col("_valid"), "dirty", F.col("value"))
    error = one(F.col("_valid") & F.col("error").isNotNull(), "error",
                to_json(seq, F.col("error")["error_code"].alias("error_code"), F.col("error")["msg"].alias("msg")))
    start = one(F.col("_valid") & is_start, "start",
                to_json(seq, *[F.col(f"start.{f}").alias(f) for f in START_FIELDS]))
    page = one(F.col("_valid") & ~is_start, "page", to_json(
        seq, *_ctx("mid", "uid", "vc", "ch", "ar", "ba", "md", "os"), F.col("is_new"),
        *[F.col(f"page.{f}").alias(f) for f in ("page_id", "last_page_id", "item", "item_type", "during_time")],
        F.col("ts")))

    def unnest(column: str, route: str, field: str) -> Column:
        items = F.when(F.col("_valid") & ~is_start, F.col(column))
        return F.transform(items, lambda x, i: rec(route, i, to_json(
            seq, i.cast("int").alias("idx"), x.alias(field), mid, F.col("is_new"), page_id, F.col("ts"))))

    empty = F.array().cast(T.ArrayType(T.StructType([
        T.StructField("route", _S), T.StructField("seq", _L), T.StructField("idx", T.IntegerType()),
        T.StructField("payload", _S)])))
    parts = [F.coalesce(p, empty) for p in (dirty, error, start, page,
                                            unnest("displays", "display", "display"),
                                            unnest("actions", "action", "action"))]
    return tagged_repaired.select(F.inline(F.concat(*parts)))
