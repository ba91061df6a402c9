"""Finds benchmark questions in a corpus, also when they were given new numbers or names.

Texts become templates: numbers, names and units turn into typed placeholders, all else is
lower-cased without punctuation.  Windows of the template are matched by hash, and so are
those of the lower-cased words, which hold wherever the letter case hides a name.  Where a
matched window has placeholders, the values behind them are compared: a re-parameterised
question replaces each value by the same new value throughout, while a chance match does not.
Every occurrence in a document is compared for itself, as each may have new values of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.frames import BLANKS, bind, saved, unused, words

WINDOW = 8
MIN_SHARE = 50  # percent of a question's windows that a document must hold
# Benchmark windows that are copied to every executor, 16 bytes each; beyond it both sides are shuffled.
COPIED_WINDOWS = 1_000_000
# Units of measure and currencies that follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hours minutes seconds days weeks months years "
         "percent pct usd eur gbp dollars euros pounds cents degrees mph kmh km/h kb mb gb w kw v hz").split()
_NAME, _NUMBER, _UNIT = "\u0001n", "\u0001d", "\u0001u"


def _replace_if(text: Column, present: Column, pattern: str, new: str) -> Column:
    """``regexp_replace`` for texts where a cheap test says that there is something to replace."""
    return F.when(present, F.regexp_replace(text, pattern, new)).otherwise(text)


def _marked(text: Column) -> Column:
    """Words of the text without punctuation; names (capitalised inside a sentence) start with a mark."""
    spaced = F.translate(F.coalesce(text, F.lit("")), BLANKS + "\u0085\u00a0\u2028\u2029", " " * (len(BLANKS) + 4))
    single = bind(spaced, lambda t: _replace_if(t, t.contains("  "), " {2,}", " "))
    marked = F.regexp_replace(single, r" (?<=[\p{L}\p{N},;:] )(?=\p{Lu}\p{Ll})", " \u0001")
    whole = bind(marked, lambda t: _replace_if(t, t.rlike(r"\d[.,]\d"), r"(?<=\d)[.,](?=\d)", ""))
    return F.trim(F.regexp_replace(whole, r"[^\p{L}\p{M}\p{N}\u0001]+", " "))


def _template(marked: Column) -> Column:
    """The same words in the same places, with placeholders for numbers, names and units."""
    units = rf"(?<=\u0001d )(?:{'|'.join(UNITS)})(?!\S)"
    named = bind(F.lower(marked), lambda t: _replace_if(t, t.contains("\u0001"), r"\u0001\S+", _NAME))
    numbered = bind(named, lambda t: _replace_if(t, t.rlike(r"\d"), r"(?<!\S)\d+(?!\S)", _NUMBER))
    return bind(numbered, lambda t: _replace_if(t, t.contains(_NUMBER), units, _UNIT))


def _placed(texts: DataFrame, carried: list[str]) -> DataFrame:
    """One row per word: the carried columns, its place, and all words of the text, in lower case and as template."""
    marked = texts.select(*carried, _marked(F.col("text")).alias("marked"))
    split = marked.select(*carried, F.split(F.translate(F.lower("marked"), "\u0001", ""), " ").alias("plain"),
                          F.split(_template(F.col("marked")), " ").alias("template"))
    return split.select("*", F.posexplode("template").alias("at", "word")).drop("word")


def _window(form: str, width: int = WINDOW) -> Column:
    """Hash of the words from this place on; beyond the end of the text there is nothing to add."""
    return F.xxhash64(*[F.get(form, F.col("at") + k) for k in range(width)])


def _slots() -> Column:
    """The window's words where the template has a placeholder, by place; null elsewhere."""
    return F.array(*[F.when(F.get("template", F.col("at") + k).startswith("\u0001"), F.get("plain", F.col("at") + k)) for k in range(WINDOW)])


def _questions(benchmark: DataFrame) -> DataFrame:
    """(item, place, width, window, ``asked``): the hashes by which each window of a question is found.

    The words before a question and its letter case decide which of its words look like
    names, so its template is also taken as after a comma and in lower case.  A question of
    fewer than 8 words is one window.  Where no window has 4 words besides placeholders, the
    question is found by its own words only.
    """
    text = F.col("text")
    forms = benchmark.select("item", F.posexplode(F.array(text, F.concat(F.lit(", "), text), F.lower(text))).alias("form", "text"))
    literal = sum(F.when(~F.get("template", F.col("at") + k).startswith("\u0001"), 1).otherwise(0) for k in range(WINDOW))
    placed = _placed(forms, ["item", "form"]).where((F.col("at") <= F.greatest(F.size("plain") - WINDOW, F.lit(0))) & (F.get("plain", F.lit(0)) != ""))
    placed = placed.withColumns({"telling": literal * 2 >= WINDOW, "width": F.least(F.size("plain"), F.lit(WINDOW))})
    own = F.max((F.col("form") == 0) & F.col("telling"))
    used = placed.withColumn("used", own.over(Window.partitionBy("item", "at")) | ~own.over(Window.partitionBy("item"))).where("used")
    by_template = used.where("telling").select("item", "at", "width", _window("template").alias("window"), _slots().alias("asked"),
                                               ((F.col("form") == 1) & (F.col("at") == 0)).alias("after_comma"))
    by_words = used.select("item", "at", "width", _window("plain").alias("window"), F.array_repeat(F.lit(None).cast("string"), WINDOW).alias("asked"),
                           F.lit(False).alias("after_comma"))
    return by_template.union(by_words).distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, ``percent``, ``same_values``) for every document that holds a question.

    ``percent`` is the share of the question's windows found, as template or word for word
    in any letter case; at least half are needed.  A question value that stands for several
    values in one occurrence makes those windows a chance match, and they do not count.
    ``same_values`` is false for a question with new parameters.  Windows that are mostly
    placeholders are not used, unless the question has no others; then its own words must
    be there.  Questions with fewer than 8 words are looked for as a whole, so a question of
    one word is found wherever that word is.  Null and empty questions are never found.
    """
    items = saved(_questions(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))), "benchmark")
    sizes = items.groupBy("item").agg(F.count_distinct("at").alias("windows"))
    wanted = items.select("window").distinct()
    if wanted.count() <= COPIED_WINDOWS:
        wanted = F.broadcast(wanted)
    widths = [r.width for r in items.select("width").distinct().collect()] or [WINDOW]
    placed = _placed(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), ["doc"]).where(F.col("at") <= F.size("template") - min(widths))
    windows = placed.select("*", F.explode(F.array(*[_window(form, w) for w in widths for form in ("template", "plain")])).alias("window"))
    held = windows.join(wanted, "window", "left_semi").select("doc", "at", "window", _slots().alias("held"))
    place = F.when(F.exists("held", lambda value: value.isNotNull()), F.col("at"))  # others have no values to compare
    hits = saved(held.select("doc", place.alias("place"), "window", "held").distinct(), "hits")
    # The first word of a question is no parameter, even where it looks like a name.
    matched = (hits.join(items, "window").where("not after_comma or asked[0] is null or asked[0] = held[0]")
               .withColumn("start", F.col("place") - F.col("at")))
    values = (matched.select("doc", "item", "start", "at", F.explode(F.arrays_zip("asked", "held")).alias("slot"))
              .where(F.col("slot.asked").isNotNull()))
    clashing = (values.groupBy("doc", "item", "start", F.col("slot.asked").alias("value")).agg(
        F.min("slot.held").alias("low"), F.max("slot.held").alias("high"), F.collect_set("at").alias("places"))
        .where("low <> high").select("doc", "item", "start", F.explode("places").alias("at")).distinct())
    exact = F.forall(F.arrays_zip("asked", "held"), lambda s: s["asked"].isNull() | s["asked"].eqNullSafe(s["held"]))
    sound = matched.withColumn("exact", exact).join(clashing.withColumn("clashes", F.lit(True)), ["doc", "item", "start", "at"], "left")
    found = (sound.where("exact or clashes is null").groupBy("doc", "item", "at").agg(F.some("exact").alias("exact"))
             .groupBy("doc", "item").agg(F.count("*").alias("found"), F.every("exact").alias("same_values")))
    percent = F.floor(100 * F.col("found") / F.col("windows")).cast("int")
    return found.join(sizes, "item").withColumn("percent", percent).where(F.col("percent") >= MIN_SHARE).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), "percent", "same_values")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark question; rows without an id stay.

    Questions of fewer than 8 words are part of ordinary language, so no document goes for them.
    """
    leaked = unused(docs, "leaked_doc")
    telling = benchmark.where(F.size(words(F.col("text"))) >= WINDOW)
    found = contaminated(docs, telling, id_col, text_col).select(F.col(id_col).alias(leaked)).distinct()
    return docs.join(found, docs[id_col] == F.col(leaked), "left_anti")
