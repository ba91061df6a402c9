"""Secret scans that never read the same content twice.

Content is addressed by its SHA-256.  A ledger table records, for every blob, which rule
versions have scanned it and what they found.  A scan of any number of paths or historical
versions looks only at (blob, rule version) pairs that the ledger lacks, appends them, and
joins the findings back to every path that holds the blob.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.frames import bind


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length that a group of the match must have."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_chars: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# A greedy run of at least n characters equals a greedy run of any length, kept when it has n.
RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]{1,20} ){0,4}PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, rule: Rule, kind: int) -> Column:
    """(start, kind, end) of every match that is long enough, in code points, end exclusive.

    The pieces between matches and the matches themselves alternate, so their lengths add
    up to the positions.
    """
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    pieces = F.zip_with(F.zip_with(between, whole, lambda b, m: F.struct(F.length(b).alias("gap"), F.length(m).alias("size"))), judged,
                        lambda p, g: F.struct(p["gap"].alias("gap"), p["size"].alias("size"), F.length(g).alias("judged")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + F.coalesce(piece["size"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        good = piece["size"].isNotNull() & (piece["judged"] >= rule.min_chars)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(rule.pattern), F.aggregate(pieces, start, step, lambda s: s["found"])).otherwise(
        F.array().cast(_SPANS))


def _read_ledger(docs: DataFrame, ledger: str) -> DataFrame:
    schema = f"blob binary, found array<struct<rule:string,spans:{_SPANS}>>"
    spark = docs.sparkSession
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)  # so that a new ledger can be read
    return spark.read.schema(schema).parquet(ledger)


def scan(docs: DataFrame, ledger: str, path_col: str = "doc_id", text_col: str = "text",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: its path, ``blob`` (SHA-256) and ``spans``.

    ``ledger`` is a folder that all executors share; it is created when missing.  It keeps the
    findings of every rule version apart, and only those of the given ``rules`` are returned.
    Spans are sorted by start, then by the order of ``rules``; ``kind`` is the rule's place there.
    A null text counts as empty.  Paths may be null or repeat: each row gets its own content's findings.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = docs.select(F.col(path_col).alias("path"), F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    known = _read_ledger(docs, ledger).groupBy("blob").agg(F.flatten(F.collect_set("found.rule")).alias("done"))
    names = F.array(*[F.lit(r.name) for r in rules])
    # One path per blob carries the text to the scan; only ids and hashes are shuffled to choose it.
    todo = (content.groupBy("blob").agg(F.min(F.struct(F.col("path").isNull(), "path")).alias("first")).join(known, "blob", "left")
            .select(F.col("first.path").alias("reader"), F.col("blob").alias("unseen"),
                    F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))).alias("todo"))
            .where(F.size("todo") > 0))
    unseen = content.join(todo, F.col("path").eqNullSafe(F.col("reader")) & (F.col("blob") == F.col("unseen")))
    found = [F.when(F.array_contains("todo", r.name), F.struct(F.lit(r.name).alias("rule"), _spans(F.col("text"), r, k).alias("spans")))
             for k, r in enumerate(rules)]
    unseen.select("blob", F.array_compact(F.array(*found)).alias("found")).write.mode("append").parquet(ledger)

    # A scan stores a rule's place in its own list; the current place counts.  Blobs without findings need no row here.
    entries = _read_ledger(docs, ledger).select("blob", F.inline("found")).where(F.size("spans") > 0)
    place = F.array_position(names, F.col("rule")).cast("int") - 1
    placed = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), place.alias("kind"), s["end"].alias("end")))
    current = (entries.where(F.col("rule").isin([r.name for r in rules])).groupBy("blob")
               .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list(placed)))).alias("spans")))
    return content.select("path", "blob").join(current, "blob", "left").select(
        F.col("path").alias(path_col), "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))


def spans_text(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kinds(spans: Column, *kinds: int) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
