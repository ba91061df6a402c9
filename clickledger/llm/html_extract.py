"""Main text of web pages by a linear-chain conditional random field.

A page is a chain of leaf blocks.  Each block votes for main text or not by its ancestors'
tags and names and by the shape of its text; neighbouring blocks influence each other.  The
model is trained on labelled pages by gradient ascent on the conditional likelihood, and the
best labelling of a page is found by Viterbi's algorithm.
"""

from __future__ import annotations

import functools
import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.frames import unused
from clickledger.llm.html_blocks import Block, leaf_blocks
from clickledger.llm.training_pages import MARK, labelled_page

TRAINING_PAGES = 600
_STEPS = 120


def features(block: Block) -> list[str]:
    """Names of the features that a block has."""
    chars, count = len(block.text), block.text.count(" ") + 1
    found = [f"in {t}" for t in block.tags]
    found += [f"named {n}" for n in block.names]
    found.append(f"is {block.parent}")
    found.append(f"words {min(count.bit_length(), 6)}")
    found.append(f"linked {4 * block.link_chars // chars}")
    found.append("ends a sentence" if block.text[-1] in ".!?:\"')" else "open end")
    if "©" in block.text or "copyright" in block.text[:40].lower():
        found.append("copyright")
    return found


class ChainModel:
    """Weights of the features (for main text against the rest), of the start and of each transition."""

    def __init__(self, weights: dict[str, float], start: np.ndarray, moves: np.ndarray):
        self.weights, self.start, self.moves = weights, start.tolist(), moves.tolist()

    def is_main(self, blocks: list[Block]) -> list[bool]:
        """The most likely labelling of the whole chain."""
        get = self.weights.get
        (a, b), back = self.start, []
        (stay_out, enter), (leave, stay_in) = self.moves
        for k, block in enumerate(blocks):
            if k:
                back.append((b + leave > a + stay_out, b + stay_in > a + enter))
                a, b = max(a + stay_out, b + leave), max(a + enter, b + stay_in)
            b += sum(get(f, 0.0) for f in features(block))
        label = b > a
        labels = [label]
        for choice in reversed(back):
            label = choice[label]
            labels.append(label)
        return labels[::-1] if blocks else []


def train(pages: list[tuple[list[Block], list[bool]]], steps: int = _STEPS, penalty: float = 1e-3) -> ChainModel:
    """Fit the model to pages given as blocks with their labels, by AdaGrad on the full likelihood gradient."""
    pages = [p for p in pages if p[0]]
    index: dict[str, int] = {}
    longest = max(len(b) for b, _ in pages)
    cells, ids = [], []
    gold = np.zeros((len(pages), longest), np.int64)
    mask = np.zeros((len(pages), longest))
    for i, (blocks, labels) in enumerate(pages):
        mask[i, :len(blocks)] = 1
        gold[i, :len(blocks)] = labels
        for t, block in enumerate(blocks):
            for f in features(block):
                cells.append(i * longest + t)
                ids.append(index.setdefault(f, len(index)))
    cells, ids = np.array(cells), np.array(ids)
    theta = np.zeros(len(index) + 6)
    history = np.full(len(theta), 1e-6)
    both = mask[:, 1:] * mask[:, :-1]
    for _ in range(steps):
        start, moves = theta[-6:-4], theta[-4:].reshape(2, 2)
        score = np.zeros((len(pages), longest, 2))
        score[:, :, 1] = np.bincount(cells, theta[ids], len(pages) * longest).reshape(len(pages), longest)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0] + start
        for t in range(1, longest):
            step = np.logaddexp(forward[:, t - 1, :1] + moves[0], forward[:, t - 1, 1:] + moves[1]) + score[:, t]
            forward[:, t] = np.where(mask[:, t, None] > 0, step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = score[:, t + 1] + backward[:, t + 1]
            step = np.logaddexp(moves[:, 0] + ahead[:, :1], moves[:, 1] + ahead[:, 1:])
            backward[:, t] = np.where(mask[:, t + 1, None] > 0, step, 0.0)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        likely = np.exp(forward + backward - total[:, None, None]) * mask[:, :, None]
        grad = np.zeros(len(theta))
        grad[:-6] = np.bincount(ids, ((gold - likely[:, :, 1]) * mask).ravel()[cells], len(index))
        for label in (0, 1):
            grad[len(index) + label] = ((gold[:, 0] == label) - likely[:, 0, label]).sum()
            for following in (0, 1):
                pair = np.exp(forward[:, :-1, label] + moves[label, following] + score[:, 1:, following] + backward[:, 1:, following] - total[:, None])
                seen = (gold[:, :-1] == label) & (gold[:, 1:] == following)
                grad[len(index) + 2 + 2 * label + following] = ((seen - pair) * both).sum()
        grad = grad / len(pages) - penalty * theta
        history += grad**2
        theta += 0.5 * grad / np.sqrt(history)
    return ChainModel({f: float(theta[k]) for f, k in index.items()}, theta[-6:-4], theta[-4:].reshape(2, 2))


def labelled(html: str) -> tuple[list[Block], list[bool]]:
    """Blocks and labels of a page whose main-text blocks start with ``MARK``."""
    blocks = leaf_blocks(html)
    return [b._replace(text=b.text.replace(MARK, "").strip() or ".") for b in blocks], [MARK in b.text for b in blocks]


@functools.lru_cache(maxsize=1)
def default_model() -> ChainModel:
    """A model trained on ``TRAINING_PAGES`` invented layouts; the same in every run."""
    rng = random.Random(11)
    return train([labelled(labelled_page(rng)) for _ in range(TRAINING_PAGES)])


def main_text(html: str | None, model: ChainModel) -> str:
    blocks = leaf_blocks(html)
    return "\n".join(b.text for b, main in zip(blocks, model.is_main(blocks)) if main)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", model: ChainModel | None = None) -> DataFrame:
    """``pages`` with ``text_col`` in place of ``html_col``: main-text blocks in page order, one per line.

    Null and empty pages, and pages without main text, give an empty text.  Where another column
    has that name, the new one gets an underscore at its end.
    """
    chosen = model or default_model()

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda h: main_text(h, chosen))

    name = unused(pages.drop(html_col), text_col)
    return pages.select(*[extract(F.col(c)).alias(name) if c == html_col else F.col(c) for c in pages.columns])
