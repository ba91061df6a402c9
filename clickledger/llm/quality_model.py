"""A text-quality classifier: logistic regression over hashed word n-grams.

Words and runs of punctuation are hashed, alone and in pairs, into a fixed number of
weights.  Training follows the regularised leader: each weight has its own learning rate, and
weights that never earn their keep stay exactly zero.  A score is a sparse dot product.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.frames import unused

BITS = 18
MAX_TRAINING_ROWS = 8_000  # labelled rows that the model is fitted on, chosen by a hash of their ids
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def ngram_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of the text's hashed unigrams and bigrams; values have unit length.

    Index 0 is a constant term, the only feature of an empty text.
    """
    tokens = _TOKEN.findall(text or "")
    if not tokens:
        return np.zeros(1, np.int64), np.ones(1)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]
    pairs[single[:-1] == single[1:]] = 1  # any word said twice in a row is the same pair
    hashed = (np.concatenate([single, pairs ^ (pairs >> np.uint64(29))]) & np.uint64(2**BITS - 1)).astype(np.int64)
    index, counts = np.unique(hashed, return_counts=True)
    values = counts / np.sqrt((counts.astype(float)**2).sum())
    return np.concatenate([[0], index]), np.concatenate([[1.0], values])


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 4, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after ``epochs`` passes of follow-the-regularised-leader updates, one example at a time."""
    z, n = np.zeros(2**BITS), np.zeros(2**BITS)

    def weights(k):
        return np.where(np.abs(z[k]) <= l1, 0.0, (np.sign(z[k]) * l1 - z[k]) / ((beta + np.sqrt(n[k])) / alpha + l2))

    order = np.random.RandomState(3)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            index, values = examples[i]
            w = weights(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - labels[i]) * values
            squared = gradient**2
            z[index] += gradient - (np.sqrt(n[index] + squared) - np.sqrt(n[index])) / alpha * w
            n[index] += squared
    return weights(slice(None)).astype(np.float32)


def held_out(ids, folds: int = 5):
    """True for the fold that training never sees: CRC-32 of the id as text, modulo ``folds``, is 0."""
    return F.coalesce(F.crc32(ids.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Fit on at most ``max_rows`` labelled rows outside the held-out fold.

    Rows without a label are not used.  Without any labelled row all weights are zero, and
    every score is one half.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def featurise(batches):
        for batch in batches:
            made = [ngram_features(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "index": [i.astype(np.int32).tobytes() for i, _ in made],
                                "value": [v.astype(np.float32).tobytes() for _, v in made]})

    rows = texts.mapInPandas(featurise, "id long, label int, index binary, value binary").toPandas().sort_values(["id", "label", "index"])
    examples = [(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32).astype(float)) for i, v in zip(rows["index"], rows["value"])]
    return train(examples, rows["label"].to_numpy(float))


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: the probability that the text has label 1; null texts score like empty ones.

    Where a column has that name already, the new one gets an underscore at its end.
    """

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        sums = [float(weights[i] @ v) for i, v in map(ngram_features, texts)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

    return docs.withColumn(unused(docs, score_col), probability(F.col(text_col)))


def keep_good(docs: DataFrame, weights: np.ndarray, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns."""
    name = unused(docs, "score")
    return score(docs, weights, text_col, name).where(F.col(name) >= least).drop(name)
