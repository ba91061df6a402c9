"""Removal of lines that many documents repeat.

Every text is cut at newlines and each line gets a key: the line without white space at its
ends, A-Z lower-cased.  A key counts the documents that hold it; lines whose key reaches the
limit go from all of them but the document with the smallest id.  Only hashes and ids are
shuffled to find those keys, and the text is put together again from the lines that stay,
in their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.frames import BLANKS, bind, unused


def lines(text: Column) -> Column:
    """The newline-separated lines of ``text``; null counts as one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    lower = F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(lower, F.lit(BLANKS))


def _long_enough(line: Column, min_chars: int) -> Column:
    """Whether the key has ``min_chars`` code points; lower-casing does not change that."""
    return F.length(F.trim(line, F.lit(BLANKS))) >= min_chars


def _key_hash(line: Column) -> Column:
    """A 128-bit hash of the line's key: safe for trillions of distinct lines."""
    return F.unhex(F.md5(line_key(line)))


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """(key, keeper): hashes of line keys held by ``min_docs`` documents or more, and the smallest such id."""
    exploded = docs.select(F.col(id_col).alias("id"), F.explode(lines(F.col(text_col))).alias("line"))
    keyed = exploded.where(_long_enough(F.col("line"), min_chars)).select("id", _key_hash(F.col("line")).alias("key"))
    if min_docs <= 2:  # two documents differ exactly when the smallest and largest id do
        return (keyed.groupBy("key").agg(F.min("id").alias("keeper"), F.max("id").alias("last"))
                .where("keeper < last").select("key", "keeper"))
    return (keyed.distinct().groupBy("key").agg(F.min("id").alias("keeper"), F.count("id").alias("held"))
            .where(F.col("held") >= min_docs).select("key", "keeper"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                        min_docs: int = 2, counts: bool = False) -> DataFrame:
    """``docs`` with repeated lines removed from ``text_col``; all rows and columns stay.

    With ``counts``, adds ``n_lines`` (before) and ``n_dropped``.  A null text is one empty
    line; a text that loses no line stays as it is, null included.  Rows without an id
    neither count as documents nor lose lines.  Rows that share an id are one document.
    """
    row, gone = unused(docs, "line_row"), unused(docs, "line_positions")
    row_key = F.struct(F.col(id_col), F.xxhash64(F.col(text_col)))  # rows that share an id may differ in text
    repeated = repeated_lines(docs, id_col, text_col, min_chars, min_docs)
    held = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"),
                        F.posexplode(lines(F.col(text_col))).alias("position", "line"))
            .where(_long_enough(F.col("line"), min_chars))
            .select("id", "content", "position", _key_hash(F.col("line")).alias("key")))
    drops = (held.join(repeated, "key").where("id > keeper").groupBy("id", "content")
             .agg(F.collect_set("position").alias(gone)).select(F.struct("id", "content").alias(row), gone))
    joined = docs.join(drops, row_key == F.col(row), "left")
    text, positions = F.col(text_col), F.col(gone)
    kept = bind(lines(text), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), positions), lambda i: F.get(all_lines, i)), "\n"))
    out = [F.when(positions.isNull(), text).otherwise(kept).alias(c) if c == text_col else F.col(c) for c in docs.columns]
    if counts:
        out += [F.size(lines(text)).cast("long").alias("n_lines"),
                F.coalesce(F.size(positions), F.lit(0)).cast("long").alias("n_dropped")]
    return joined.select(*out)


def drop_copied_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_kept: int = 20, **lines_by) -> DataFrame:
    """As :func:`drop_repeated_lines`, without the documents of which little or nothing is left.

    A document that keeps less than ``min_kept`` percent of its characters is a copy of others
    with few changes, whose scraps are no text of their own.  Documents without a word, null
    texts included, go as well.
    """
    before = unused(docs, "chars_before")
    sized = docs.withColumn(before, F.length(text_col))
    left = drop_repeated_lines(sized, id_col, text_col, **lines_by)
    return left.where((100 * F.length(text_col) >= min_kept * F.col(before)) & F.col(text_col).rlike(rf"[^{BLANKS}]")).drop(before)
