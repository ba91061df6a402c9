"""Spelling variants, grouped under the form that is written most.

Two words are near if one inserted, deleted or replaced character turns one into the other.
No two words are compared: every word generates its possible neighbours, and Bloom filters of
the vocabulary, which all executors hold, tell at once which of them can exist.

* The filters are sharded by word length, as a deletion leads to words one shorter and a
  replacement to words as long.  A shard grows with its words and consists of blocks of 64
  bits; a word sets and tests bits of one block only.
* Filters beyond ``FILTER_BYTES`` are broadcast and probed one part after another.
* Only neighbours that pass a filter are shuffled, to a join with the vocabulary itself, which
  removes the false positives.

Every pair is generated once: by the longer word, or by the one with the smaller character in
the replaced place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.frames import saved

FILTER_BYTES = 32 * 2**20  # filters that are broadcast at once
_PART_BLOCKS = 8192  # blocks of 64 bits in a part of a shard
_PART_WORDS = 16_384  # words in a part, about: 32 bits for each
_BITS = 5  # bits that a word sets in its block
_SLICE = 2048  # words whose neighbours are generated at once
_U = np.uint64


def words(docs: DataFrame, text_col: str = "text", min_chars: int = 7, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``word`` of ``min_chars`` or more: runs of Latin letters up to U+00FF, with only A-Z lower-cased.

    Columns named in ``keep`` stay.  Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(rf"[A-Za-zÀ-ÿ]{{{min_chars},}}"), F.lit(0))
    run = F.col("run")
    lower = F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = F.length(run) == F.octet_length(run)  # ASCII only, for which the faster function does the same
    return docs.select(*keep, F.explode(runs).alias("run")).select(*keep, F.when(plain, F.lower(run)).otherwise(lower).alias("word"))


def vocabulary(found: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the words of at least ``min_chars`` that occur ``min_count`` times or more."""
    return (found.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _characters(same_length: list[str]) -> np.ndarray:
    """Code points, a row for each word."""
    return np.array(same_length, f"<U{len(same_length[0])}").view(np.uint32).reshape(len(same_length), -1).astype(_U)


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [0x9E3779B97F4A7C15] * count, _U))[:count]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def _block(h: np.ndarray, parts: int) -> np.ndarray:
    return ((h >> _U(6 * _BITS)) & _U(parts * _PART_BLOCKS - 1)).astype(np.int64)


def _bits(h: np.ndarray) -> np.ndarray:
    bits = _U(1) << (h & _U(63))
    for k in range(1, _BITS):
        bits |= _U(1) << ((h >> _U(6 * k)) & _U(63))
    return bits


def _by_length(found: list[str]) -> Iterator[list[str]]:
    """The words in slices of one length each."""
    found = sorted(found, key=len)
    lengths = np.array([len(w) for w in found])
    for start in np.flatnonzero(np.diff(lengths, prepend=-1)):
        end = np.searchsorted(lengths, lengths[start], side="right")
        for k in range(start, end, _SLICE):
            yield found[k:min(k + _SLICE, end)]


def _filter_parts(vocab: DataFrame, parts: dict[int, int]) -> DataFrame:
    """(length, part, blocks): the filters, in parts of ``_PART_BLOCKS`` blocks."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in _by_length(batch["word"].tolist()):
                chars = _characters(found)
                length = chars.shape[1]
                h = _mixed((chars * _powers(length)).sum(axis=1, dtype=_U))
                part, block = np.divmod(_block(h, parts[length]), _PART_BLOCKS)
                yield pd.DataFrame({"length": length, "part": part, "block": block, "bits": _bits(h).view(np.int64)})

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        blocks = np.zeros(_PART_BLOCKS, np.int64)
        np.bitwise_or.at(blocks, group["block"].to_numpy(), group["bits"].to_numpy())
        return pd.DataFrame({"length": group["length"].iloc[:1], "part": group["part"].iloc[:1], "blocks": [blocks.tobytes()]})

    placed = vocab.select("word").mapInPandas(place, "length int, part int, block int, bits long")
    return placed.groupBy("length", "part").applyInPandas(fill, "length int, part int, blocks binary")


class _Filters:
    """A run of parts of each shard: length -> (parts of the whole shard, first part held, blocks held)."""

    def __init__(self, shards: dict[int, tuple[int, int, np.ndarray]]):
        self.shards = shards

    def may_hold(self, raw: np.ndarray, length: int) -> np.ndarray:
        """Places in ``raw``, hashes of words of this length, that the filter lets pass."""
        parts, first, blocks = self.shards[length]
        h = _mixed(raw)
        block = _block(h, parts) - first * _PART_BLOCKS
        here = np.flatnonzero((block >= 0) & (block < len(blocks)))
        bits = _bits(h[here])
        return here[blocks[block[here]] & bits == bits]

    def neighbours(self, found: list[str], letters: list[int]) -> Iterator[tuple[str, str]]:
        """(word, neighbour) for words of one length and their deletions and replacements that may exist."""
        chars, length = _characters(found), len(found[0])
        terms = chars * _powers(length)
        if length - 1 in self.shards:
            before = np.cumsum(terms, axis=1, dtype=_U) - terms
            shifted = chars[:, 1:] * _powers(length - 1)
            after = np.zeros_like(terms)
            after[:, :-1] = np.cumsum(shifted[:, ::-1], axis=1, dtype=_U)[:, ::-1]
            new = np.ones(chars.shape, bool)  # leaving out any of several equal letters in a row gives one word
            new[:, 1:] = chars[:, 1:] != chars[:, :-1]
            row, at = np.nonzero(new)
            for k in self.may_hold((before + after)[row, at], length - 1):
                word, i = found[row[k]], at[k]
                yield word, word[:i] + word[i + 1:]
        if length in self.shards:
            whole = terms.sum(axis=1, dtype=_U)
            for letter in letters:
                row, at = np.nonzero(chars < letter)
                changed = whole[row] + (_U(letter) - chars[row, at]) * _powers(length)[at]
                for k in self.may_hold(changed, length):
                    word, i = found[row[k]], at[k]
                    yield word, word[:i] + chr(letter) + word[i + 1:]


def near_pairs(vocab: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(word, n, other, other_n): every pair of near words of the vocabulary once.

    ``vocab`` (word, n) should be stored: it is read once for the filters, then once per pass.
    """
    spark = vocab.sparkSession
    sizes = vocab.groupBy(F.length("word").alias("length")).count().collect()  # a row for each word length
    parts = {r["length"]: 1 << (-(-r["count"] // _PART_WORDS) - 1).bit_length() for r in sizes}
    letters = sorted(ord(r[0]) for r in vocab.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect())
    stored = saved(_filter_parts(vocab, parts), "word-filters")

    runs = [[]]  # the parts of each pass
    for length, count in sorted(parts.items()):
        for part in range(count):
            if len(runs[-1]) * _PART_BLOCKS * 8 >= filter_bytes:
                runs.append([])
            runs[-1].append((length, part))
    proposals = []
    for run in runs:
        ends = {length: (min(p for n, p in run if n == length), max(p for n, p in run if n == length)) for length in {n for n, _ in run}}
        chosen = F.lit(False)
        for length, (first, last) in ends.items():
            chosen = chosen | ((F.col("length") == length) & F.col("part").between(first, last))
        shards = {n: (parts[n], first, np.zeros((last - first + 1) * _PART_BLOCKS, _U)) for n, (first, last) in ends.items()}
        for r in stored.where(chosen).toLocalIterator():
            _, first, blocks = shards[r["length"]]
            start = (r["part"] - first) * _PART_BLOCKS
            blocks[start:start + _PART_BLOCKS] = np.frombuffer(r["blocks"], _U)
        held = spark.sparkContext.broadcast(shards)

        def propose(batches: Iterator[pd.DataFrame], held=held) -> Iterator[pd.DataFrame]:
            filters = _Filters(held.value)
            for batch in batches:
                counts = dict(zip(batch["word"], batch["n"]))
                for found in _by_length(list(counts)):
                    pairs = list(filters.neighbours(found, letters))
                    yield pd.DataFrame({"word": np.array([w for w, _ in pairs], object), "n": np.array([counts[w] for w, _ in pairs], np.int64),
                                        "other": np.array([o for _, o in pairs], object)})

        touched = vocab.where(F.length("word").isin([*ends, *[n + 1 for n in ends]]))
        proposals.append(touched.mapInPandas(propose, "word string, n long, other string"))
    proposed = proposals[0]
    for more in proposals[1:]:
        proposed = proposed.union(more)
    return proposed.join(vocab.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").select("word", "n", "other", "other_n")


def _roots(links: DataFrame, largest: int) -> DataFrame:
    """(word, root): the end of each word's chain of forms; every turn doubles the links followed.

    A form is at least ten times as frequent as its word, which bounds a chain by the largest count.
    """
    roots = links.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log10(max(largest, 10)))))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(found: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per distinct word of ``found`` (a ``word`` per row, see :func:`words`).

    ``n`` is how often it occurs and ``n_near`` how many words are near.  ``form`` is its most
    frequent near word (of equals, the first in code-point order) if that occurs at least
    ``ratio`` (10 or more) times as often, with the count ``form_n``; else both are null.
    ``root`` is where the chain of forms ends, the word itself without one.  Null words count for nothing.
    """
    vocab = saved(vocabulary(found, min_chars, min_count), "vocabulary")
    pairs = near_pairs(vocab)
    both = pairs.select(F.inline(F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                                         F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form: Column = -F.col("best.less") >= ratio * F.col("n")
    judged = saved(vocab.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "variants")
    largest = vocab.agg(F.max("n")).first()[0] or 0
    roots = _roots(judged.where("form is not null"), largest)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
