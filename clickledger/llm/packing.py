"""Documents packed into training sequences of a fixed number of tokens.

1. Every document is encoded once and ends with a closing token.  Only documents longer than a
   sequence are cut.
2. The pieces are dealt over groups of bounded size, and each group is packed best fit
   decreasing: the longest piece first, each into the fullest sequence that has room.
3. Dual feasible functions bound from below how many sequences a set of lengths needs.  A group
   above its bound has a gap: the pieces of its unfilled sequences meet those of other such
   groups and are packed again, until that saves nothing or the bound of the whole table
   certifies that no packing has fewer sequences.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickledger.llm.frames import saved
from clickledger.llm.token_counts import SPLIT_PATTERN

SEQUENCE_TOKENS = 1024
CLOSING_TOKEN = 2
GROUP_PIECES = 100_000  # pieces that one task packs, about
_LONG_BLANK = re.compile(r"\s{20000}")  # the fast encoder's pattern engine overflows on longer runs of white space
_PIECES = "document long, id string, piece int, start long, length long, ids_crc32 long"


def _shown_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Token ids of a byte-level ``tokenizers`` vocabulary, given as the text of its file.

    Texts go through a faster encoder made from the same vocabulary, with the same ids.
    Texts that it cannot take (special tokens, very long white space) go through the original.
    """

    def __init__(self, vocabulary: str):
        parsed = json.loads(vocabulary)
        shown = _shown_bytes()
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.exact = Tokenizer.from_str(vocabulary)
        ranks = {bytes(shown[c] for c in token): rank for token, rank in parsed["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if any(t in text for t in self.special) or _LONG_BLANK.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text)


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def cut_points(tokens: int, size: int) -> list[int]:
    """Where the pieces of a document end: whole sequences at its end, and first what is left over."""
    return list(range((tokens - 1) % size + 1, tokens + 1, size))


def document_pieces(docs: DataFrame, vocabulary_file: str, id_col: str, text_col: str, size: int) -> DataFrame:
    """The pieces of every document, each with a checksum of its ids (unsigned, little-endian, 32 bits)."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            rows = []
            for document, name, text in batch.itertuples(index=False):
                ids = np.append(encoder.ids(text or ""), CLOSING_TOKEN).astype("<u4")
                start = 0
                for piece, end in enumerate(cut_points(len(ids), size)):
                    rows.append((document, name, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            yield pd.DataFrame(rows, columns=["document", "id", "piece", "start", "length", "ids_crc32"])

    # Rows that share an id stay apart by their number, which holds once the pieces are stored.
    numbered = docs.select(F.monotonically_increasing_id().alias("document"), F.col(id_col).cast("string").alias("id"),
                           F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return numbered.mapInPandas(cut, _PIECES)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every length: the longest first, each into the fullest sequence with room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]  # sequences by the tokens they can still take
    rooms = opened = 0  # ``rooms`` has a bit for every list that is not empty
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = size, opened
            opened += 1
        sequence[k], offset[k] = chosen, size - room
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return sequence, offset


@functools.lru_cache(maxsize=1)
def _feasible(size: int, folds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Dual feasible functions: a row of weights for the lengths 1 to ``size`` each, and what a sequence holds of them.

    No lengths that fit into a sequence together weigh more than it holds.  The first kind
    drops short lengths and rounds up those that leave room for dropped ones only; the second
    rounds the result to steps of 1 / (k + 1) of a sequence.
    """
    x = np.arange(1, size + 1)
    dropped = np.arange(0, size // 2 + 1)[:, None]
    first = np.where(x > size - dropped, size, np.where(x < dropped, 0, x))
    weights, holds = [first], [np.full(len(first), size)]
    for k in range(1, folds + 1):
        steps, rest = np.divmod((k + 1) * first, size)
        weights.append(np.where(rest == 0, steps * k, steps * (k + 1)))
        holds.append(np.full(len(first), k * (k + 1)))
    return np.concatenate(weights), np.concatenate(holds)


def sequences_needed(counts: np.ndarray, size: int) -> float:
    """What any packing needs at least, before rounding up; ``counts[n - 1]`` is the number of pieces of length n."""
    weights, holds = _feasible(size)
    return float((weights @ counts / holds).max())


def _packed(pieces: DataFrame, groups: int, turn: int, size: int) -> DataFrame:
    """Every piece with its sequence and offset; ``released`` marks unfilled sequences of groups with a gap."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["document", "piece"])
        lengths = group["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, size)
        filled = np.bincount(sequence, lengths)
        gap = len(filled) > sequences_needed(np.bincount(lengths, minlength=size + 1)[1:], size)
        return group.assign(sequence=sequence, offset=offset, released=gap & (filled < size)[sequence])

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("document", "piece", F.lit(turn)), F.lit(groups)))
    packed = dealt.groupBy("group").applyInPandas(pack, f"{_PIECES}, group long, sequence long, offset long, released boolean")
    number = F.lit(turn * 2**55) + F.col("group") * 2**24 + F.col("sequence")
    return packed.select(*dealt.drop("group").columns, number.alias("sequence_id"), "offset", "released")


def pack_documents(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    ``start`` is the piece's place in its document, ``offset`` its place in the sequence; the
    pieces of a sequence follow each other without gaps.  Null and empty texts are one closing
    token.  Ids may be null or repeat: every row is a document.  ``vocabulary_file`` is a
    byte-level vocabulary of the ``tokenizers`` library and is read where the job starts.
    """
    pieces = saved(document_pieces(docs, vocabulary_file, id_col, text_col, size), "pieces")
    counts = np.zeros(size, np.int64)
    for row in pieces.groupBy("length").count().collect():  # no more rows than a sequence has tokens
        counts[row["length"] - 1] = row["count"]
    needed = np.ceil(sequences_needed(counts, size) - 1e-9)

    settled, released, full, turn = [], pieces, 0, 0
    waiting, unfilled = int(counts.sum()), None
    while True:
        groups = max(1, -(-waiting // group_pieces))
        packed = saved(_packed(released.select(*pieces.columns), groups, turn, size), "packed")
        first = F.col("offset") == 0
        used, still_unfilled, waiting = packed.agg(F.count_if(first), F.count_if(first & F.col("released")), F.count_if("released")).first()
        if unfilled is not None and used >= unfilled:
            break  # the exchange saved nothing: what was released stays as it was
        settled.append(packed.where("not released"))
        released, unfilled, full, turn = packed.where("released"), still_unfilled, full + used - still_unfilled, turn + 1
        if groups == 1 or not waiting or full + unfilled <= needed:
            break
    out = functools.reduce(DataFrame.union, settled, released)
    return out.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
