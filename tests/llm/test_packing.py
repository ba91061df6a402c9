"""Packing: token ids, cuts and places of every piece, and the number of sequences.  All texts are made up."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickledger.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fast_and_exact_encoder_agree(vocabulary):
    rng = random.Random(3)
    encoder = packing.Encoder(open(vocabulary, encoding="utf-8").read())
    texts = ["", "a<|endoftext|> b", " " * 25_000 + "x", "\n" * 30_000 + " y", "don't DON'T we’ll", "日本語 \U0001f642 é"]
    texts += ["".join(rng.choice("ab Z\n\t'sé1²_-.\U0001f642日　 \r") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    for text in texts:
        assert encoder.ids(text).tolist() == encoder.exact.encode(text, add_special_tokens=False).ids


def test_best_fit_and_its_bound():
    rng = np.random.RandomState(2)
    for lengths in (rng.randint(1, 101, 400), rng.randint(34, 51, 300), np.full(50, 60), np.array([100, 1])):
        sequence, offset = packing.best_fit_decreasing(lengths, 100)
        filled = np.bincount(sequence, lengths)
        needed = packing.sequences_needed(np.bincount(lengths, minlength=101)[1:], 100)
        assert filled.max() <= 100 and lengths.sum() / 100 <= needed <= len(filled) <= 1.1 * needed + 1
        for k in range(len(filled)):
            inside = np.flatnonzero(sequence == k)
            inside = inside[np.argsort(offset[inside])]
            assert offset[inside].tolist() == [0, *np.cumsum(lengths[inside])[:-1]]
    assert packing.sequences_needed(np.bincount(np.full(50, 60), minlength=101)[1:], 100) == 50  # no two of 60 fit into 100


@pytest.mark.parametrize("group_pieces", [100_000, 40])
def test_every_token_is_packed_once(spark, vocabulary, group_pieces):
    rng = random.Random(7)
    texts = [None, "", "x", "<|endoftext|>"] + ["word " * rng.randint(1, 200) for _ in range(300)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "no id", 1, "x"), (None, "no id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int, document string")
    found = packing.pack_documents(docs, vocabulary, size=64, group_pieces=group_pieces).collect()
    exact = Tokenizer.from_file(vocabulary)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(exact.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        held = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in held] == list(range(len(held))) and all(r.length == 64 for r in held[1:])
        assert [r.start for r in held] == [0, *np.cumsum([r.length for r in held])[:-1]] and sum(r.length for r in held) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in held)
    assert len(pieces[None]) == 2
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [0, *np.cumsum([n for _, n in held])[:-1]] and sum(n for _, n in held) <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in found) / 64 + 2


def test_no_documents(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, vocabulary).count() == 0
