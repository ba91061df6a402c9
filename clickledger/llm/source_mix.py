"""Mixing sources to target weights by systematic sampling.

Every source gets a target in words.  Its documents are lined up, each expecting
``target / source size`` copies; along the running sum of expected copies, one random offset
is added and a copy is emitted at every whole number crossed.  A document therefore appears
the whole-number part of its expectation, or once more, and the source's total stays close
to its target.

Documents are lined up by size within hashed stretches of a source, so a source of any size
spreads over many tasks and long documents cannot all be rounded the same way.  Reruns give
the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.frames import BLANKS, unused

STRETCH = 5_000  # documents of a source that one task lines up


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; 0 for null."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, max_repeat: float) -> DataFrame:
    """(source, source_size, target) for ``sized`` rows of (source, size).

    Sources in code-point order, null last, take ``weights`` in turn.  They share ``share``
    times all words by weight; no target exceeds ``max_repeat`` times its source, and what
    lies above is shared again by weight.  That rule has one fixed point,
    ``least(cap, level * weight)``; the level is found from running sums over the sources
    ordered by the level at which each reaches its cap.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "cap", F.col("source_size") * float(max_repeat))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped_before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (F.sum("source_size").over(everything) * float(share) - capped_before) / weight_left)
    # The first source whose cap lies above the level that the sources from it on would share.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return levels.select("source", "source_size", "source_docs",
                         F.coalesce(F.least("cap", level["level"] * F.col("weight")), "cap").alias("target"))


def sampled_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeat: float = 2.0,
                   seed: int = 7) -> DataFrame:
    """One row per document: id, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Null and blank texts have size 0.  A null source is a source of its own, the last one.
    In a source without any word nothing is expected, so nothing is taken.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    targets = source_targets(sized, weights, share, max_repeat)
    stretches = F.ceil(F.col("source_docs") / STRETCH).cast("long")
    placed = (sized.join(targets.withColumnRenamed("source", "its_source"), F.col("source").eqNullSafe(F.col("its_source")))
              .drop("its_source").withColumn("stretch", F.pmod(F.xxhash64("id", "size", F.lit(seed)), stretches)))
    before = (placed.groupBy("source", "stretch").count()
              .select(F.col("source").alias("its_source"), F.col("stretch").alias("its_stretch"), F.coalesce(F.sum("count").over(
                  Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    lined_up = placed.withColumn("nth", F.row_number().over(
        Window.partitionBy("source", "stretch").orderBy(F.desc("size"), F.col("id"))))
    ranked = lined_up.join(before, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("stretch") == F.col("its_stretch")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(2**30)) / float(2**30)
    end = (F.col("before") + F.col("nth")) * F.col("rate") + offset
    crossed = F.floor(end) - F.floor((F.col("before") + F.col("nth") - 1) * F.col("rate") + offset)
    return ranked.withColumn("rate", rate).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.least(crossed, F.ceil("rate")).alias("copies"))  # guards against rounding at whole rates


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, possibly never.

    Rows without an id leave the mix.  Of rows that share an id, each is repeated as often
    as all of them together were sampled.
    """
    doc, copies = unused(docs, "mixed_doc"), unused(docs, "copies")
    taken = sampled_copies(docs, id_col, text_col, source_col, **options).groupBy(F.col(id_col).alias(doc)).agg(
        F.max("copies").cast("int").alias(copies)).where(F.col(copies) > 0)
    nth = unused(docs, "nth_copy")
    return docs.join(taken, docs[id_col] == F.col(doc)).withColumn(
        nth, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
