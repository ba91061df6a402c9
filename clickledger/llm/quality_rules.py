"""Quality rules whose thresholds follow the data.

Fixed cut-offs fit one language or site and fail on another.  Here each measure's usual range
is learnt per language and source from mergeable quantile sketches: every task sketches what
it reads, and the sketches are merged per group, and again per language for groups that are
too small to speak for themselves.  A document fails when a measure lies far above the
group's typical spread, so a clean group loses nothing.  Junk widens the spread above the
median once it is over a quarter of a group; a spread wider than both the group's own below
the median and its language's is therefore not taken as typical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.frames import BLANKS, bind, saved, unused, words

WINDOW = 8
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Measure -> distance above the median that is always tolerated.
MEASURES = {"symbol_share": 0.05, "capital_share": 0.25, "repeat_share": 0.30, "repeated_line_share": 0.50}
SPREADS = 6.0  # tolerated distance above the median, in distances from the median to the 75th percentile
MIN_GROUP = 100  # smaller groups use their language's thresholds


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(found: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more, the first one included.

    Windows are compared by hash.  Only a text with a repeated window pays for sorting its
    windows to find their places; the words covered follow from the gaps between places.
    """
    hashes = F.when(F.size(found) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(found) - WINDOW + 1), lambda i: F.xxhash64(F.slice(found, i, WINDOW)))).otherwise(
        F.array().cast("array<bigint>"))

    def covered(places: Column) -> Column:
        following = F.concat(F.slice(places, 2, F.size(places)), F.array(F.lit(2**31 - 1)))
        return F.aggregate(F.zip_with(places, following, lambda p, q: F.least(q - p, F.lit(WINDOW))), F.lit(0), lambda a, x: a + x)

    def places(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(x["h"] == F.get(ordered, i)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    def count(all_hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(all_hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(all_hashes)) == F.size(all_hashes), F.lit(0)).otherwise(
            bind(bind(ordered, places), covered))

    return bind(hashes, count).cast("long")


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals."""
    whole = F.coalesce(text, F.lit(""))
    filled_lines = F.filter(F.split(whole, "\n", -1), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    return F.struct(
        bind(words(whole), lambda found: F.struct(F.size(found).cast("long").alias("n_words"), _repeated_words(found).alias("n_repeat_words"))).alias("by_word"),
        F.length(F.translate(whole, BLANKS, "")).cast("long").alias("word_chars"),
        _count_of(whole, SYMBOLS).cast("long").alias("n_symbols"),
        bind(filled_lines, lambda found: F.struct((F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("dup"), F.size(found).alias("n"))).alias("lines"),
        _count_of(whole, CAPITALS).cast("long").alias("n_capitals"))


def measured(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """One narrow row per document with its counts and the shares that the rules judge."""
    found = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                        F.xxhash64(text_col).alias("content"), text_measures(F.col(text_col)).alias("m"))
    flat = found.select("id", "lang", "source", "content", "m.by_word.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.dup").alias("n_dup_lines"),
                        "m.by_word.n_repeat_words", "m.n_capitals", F.col("m.lines.n").alias("n_filled_lines"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return flat.withColumns({"symbol_share": share("n_symbols", "word_chars"), "capital_share": share("n_capitals", "word_chars"),
                             "repeat_share": share("n_repeat_words", "n_words"), "repeated_line_share": share("n_dup_lines", "n_filled_lines")})


def _usual() -> Column:
    """The median of every sketched measure and its distances to the quartiles."""
    quantile = lambda m, q: F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
    return F.struct(*[F.struct(quantile(m, 0.5).alias("median"), (quantile(m, 0.5) - quantile(m, 0.25)).alias("below"),
                               (quantile(m, 0.75) - quantile(m, 0.5)).alias("above")).alias(m) for m in MEASURES])


def _limit(measure: str, least: float) -> Column:
    own, wide = F.col("own")[measure], F.col("wide")[measure]
    limit = lambda median, spread: median + F.greatest(F.lit(least), SPREADS * spread)
    return F.when(F.col("members") >= MIN_GROUP, limit(own["median"], F.least(own["above"], F.greatest(own["below"], wide["above"])))).otherwise(
        limit(wide["median"], wide["above"])).alias(measure)


def thresholds(counts: DataFrame) -> DataFrame:
    """Upper limits of every measure per language and source."""
    groups = saved(counts.groupBy("lang", "source").agg(F.count("*").alias("members"), *[
        F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]), "sketches")
    by_lang = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])
    wide = by_lang.select(F.col("lang").alias("its_lang"), _usual().alias("wide"))
    own = groups.select("lang", "source", "members", _usual().alias("own"))
    return own.join(wide, F.col("lang").eqNullSafe(F.col("its_lang"))).select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
        F.struct(*[_limit(m, least) for m, least in MEASURES.items()]).alias("limits"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30% of the words in repeated windows.
    ``kept``: not base_failed and no measure above its group's limit.  Null and empty texts
    count 0 throughout and fail.  Null languages and sources are groups of their own.
    """
    counts = saved(measured(docs, id_col, text_col, lang_col, source_col), "measures")
    limits = thresholds(counts)
    judged = counts.join(limits, F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")), "left")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & F.coalesce(F.col(m) <= F.col("limits")[m], F.lit(True))
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & usual).alias("kept"), "content", *MEASURES)


def filter_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns.  Rows without an id go."""
    judged = judge_documents(docs, id_col, text_col, lang_col, source_col).where("kept")
    doc, content = unused(docs, "judged_doc"), unused(docs, "judged_content")
    passed = judged.select(F.col(id_col).alias(doc), F.col("content").alias(content)).distinct()
    return docs.join(passed, (docs[id_col] == F.col(doc)) & (F.xxhash64(docs[text_col]) == F.col(content)), "left_semi")
