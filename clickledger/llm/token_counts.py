"""Token counts per section, from one encoding of the whole document.

Encoding sections one by one gives other tokens at their borders and counts that do not add
up.  Here the document is encoded once; the tokens' character spans are joined to the
sections' spans, and a token that crosses a border goes to one section by an explicit rule.
The counts of a document's sections always add up to its own.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's authors cut text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "most")
_LONG_BLANK = re.compile(r"\s{20000}")  # the encoder's pattern engine overflows on longer runs of white space


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def token_ends(text: str, vocabulary: bytes) -> np.ndarray:
    """Byte offset at which each token of ``text`` ends, in UTF-8.

    Runs of over 20,000 white-space characters are encoded in pieces of that length.
    """
    encoder, sizes = _encoder(vocabulary)
    cuts = [m.end() for m in _LONG_BLANK.finditer(text)]
    ids = [np.asarray(encoder.encode_to_numpy(text[a:b], disallowed_special=()), np.int64)
           for a, b in zip([0, *cuts], [*cuts, len(text)]) if a < b]
    return np.cumsum(sizes[np.concatenate(ids)]) if ids else np.empty(0, np.int64)


def tokens_per_section(ends: np.ndarray, section_ends: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens of each section; both arguments are ascending end offsets that cover the same text.

    ``first``: a token belongs to the section of its first byte.  ``most``: to the section
    that holds most of its bytes, the earliest on ties.
    """
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    owner = np.searchsorted(section_ends, starts, side="right")
    if rule == "most":
        last = np.searchsorted(section_ends, ends - 1, side="right")
        begins = np.concatenate([[0], section_ends[:-1]])
        for k in np.flatnonzero(last > owner):
            touched = np.arange(owner[k], last[k] + 1)
            held = np.minimum(section_ends[touched], ends[k]) - np.maximum(begins[touched], starts[k])
            owner[k] = touched[held.argmax()]
    return np.bincount(owner, minlength=len(section_ends))[:len(section_ends)]


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", fields: tuple[str, ...] = ("text",),
                 rule: str = "first") -> DataFrame:
    """One row per section: id, ``field``, ``section`` (line number in the field), ``n_bytes``, ``n_tokens``.

    A document is its ``fields`` joined by newlines, and every line is a section that ends
    after its newline.  Null fields are empty; an empty document has one empty section per
    field.  Ids may be null or repeat.  ``vocabulary_file`` holds byte-pair ranks, one
    base64 token and its rank per line, and is read where the job starts.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(vocabulary_file, "rb") as file:
        vocabulary = file.read()

    def count(batches):
        for batch in batches:
            ids, lines_in, sizes, held = [], [], [], []
            for row in batch.itertuples(index=False):
                texts = [t if isinstance(t, str) else "" for t in row[1:]]
                split = [t.encode().split(b"\n") for t in texts]
                ends = np.fromiter((len(line) + 1 for lines in split for line in lines), np.int64)
                ends[-1] -= 1  # no newline follows the last line
                ids.append(row[0])
                lines_in.append([len(lines) for lines in split])
                sizes.append(ends)
                held.append(tokens_per_section(token_ends("\n".join(texts), vocabulary), np.cumsum(ends), rule))
            per_field = np.array(lines_in).ravel()
            yield pd.DataFrame({
                "id": np.repeat(np.array(ids, object), [len(e) for e in sizes]), "field": np.repeat(np.tile(fields, len(ids)), per_field),
                "section": np.concatenate([np.arange(n) for n in per_field]), "n_bytes": np.concatenate(sizes),
                "n_tokens": np.concatenate(held)})

    chosen = docs.select(F.col(id_col).cast("string").alias("id"), *[F.col(f).cast("string").alias(f"field_{k}") for k, f in enumerate(fields)])
    counted = chosen.mapInPandas(count, "id string, field string, section int, n_bytes long, n_tokens long")
    return counted.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "field", "section", "n_bytes", "n_tokens")
