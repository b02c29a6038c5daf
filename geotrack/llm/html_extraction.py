"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks, each main text or not. The score of a
labelling adds the weights of every block's features (its ancestor elements,
the words in their classes and ids, and the shape of its text) and of every pair
of neighbouring labels. Weights are learned from labelled pages by maximum
likelihood; the best labelling of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrack.llm.html_blocks import Block, leaf_blocks

STEPS, RATE, PENALTY = 250, 0.1, 1e-3  # of the training


class Model(NamedTuple):
    """weights: of main text by feature; moves: of label pairs (from, to); starts: of first labels."""

    weights: dict[str, float]
    moves: np.ndarray
    starts: np.ndarray


def features(block: Block) -> list[str]:
    """Names of the features that hold for a block."""
    text, size = block.text, len(block.text)
    found = [f"in {t}" for t in block.tags] + [f"named {n}" for n in block.names]
    found.append(f"size {min(size.bit_length(), 10)}")
    found.append(f"linked {round(block.linked * 4)}")
    if text[-1] in ".!?:;\"'”»":
        found.append("sentence")
    if text[0] in "©®" or "©" in text[:40]:
        found.append("rights")
    return [*found, "any"]


def train(pages: list[str]) -> Model:
    """Learn from pages whose elements carry data-main marks (held in memory: some hundred pages are enough)."""
    chains = [c for c in (leaf_blocks(page) for page in pages) if c]
    named = [[features(block) for block in chain] for chain in chains]
    number = {f: i for i, f in enumerate(sorted({f for chain in named for block in chain for f in block}))}
    n, longest = len(chains), max(map(len, chains))
    x = np.zeros((n, longest, len(number)))
    y, real = np.zeros((n, longest), dtype=int), np.zeros((n, longest), dtype=bool)
    for i, chain in enumerate(chains):
        for t, block in enumerate(chain):
            x[i, t, [number[f] for f in named[i][t]]] = 1
            y[i, t], real[i, t] = bool(block.main), True
    both = real[:, 1:]
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (y[:, :-1][both], y[:, 1:][both]), 1)
    seen_starts = np.bincount(y[:, 0], minlength=2)
    flat, flat_y = x[real], y[real]

    size = len(number)
    theta, mean, spread = np.zeros(size + 6), np.zeros(size + 6), np.zeros(size + 6)
    for step in range(1, STEPS + 1):  # Adam on the negative log likelihood
        w, moves, starts = theta[:size], theta[size:size + 4].reshape(2, 2), theta[size + 4:]
        score = np.zeros((n, longest, 2))
        score[:, :, 1] = x @ w
        ahead, back = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = starts + score[:, 0]
        for t in range(1, longest):
            onward = np.logaddexp(ahead[:, t - 1, 0, None] + moves[0], ahead[:, t - 1, 1, None] + moves[1]) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], onward, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after = score[:, t + 1] + back[:, t + 1]
            before = np.logaddexp(after[:, 0, None] + moves[:, 0], after[:, 1, None] + moves[:, 1])
            back[:, t] = np.where(real[:, t + 1, None], before, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        label = np.exp(ahead + back - total[:, None, None])
        pair = np.exp(ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None, :] - total[:, None, None, None])
        slope = np.concatenate([(label[:, :, 1][real] - flat_y) @ flat, (pair[both].sum(axis=0) - seen_moves).ravel(),
                                label[:, 0].sum(axis=0) - seen_starts]) / n + PENALTY * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        theta = theta - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return Model({f: float(theta[i]) for f, i in number.items()}, theta[size:size + 4].reshape(2, 2), theta[size + 4:])


def label_blocks(blocks: list[Block], model: Model) -> list[bool]:
    """The most likely labelling of a page (Viterbi); True is main text."""
    if not blocks:
        return []
    (stay0, rise), (fall, stay1) = model.moves.tolist()
    scores = [sum(model.weights.get(f, 0.0) for f in features(block)) for block in blocks]
    other, main = float(model.starts[0]), float(model.starts[1]) + scores[0]
    came = []
    for score in scores[1:]:
        came.append((fall + main > stay0 + other, stay1 + main >= rise + other))
        other, main = max(stay0 + other, fall + main), max(rise + other, stay1 + main) + score
    labels = [main > other]
    for step in reversed(came):
        labels.append(step[labels[-1]])
    return labels[::-1]


def main_text(html: str | None, model: Model) -> str:
    """The main blocks of a page, one line each."""
    blocks = leaf_blocks(html or "")
    return "\n".join(block.text for block, main in zip(blocks, label_blocks(blocks, model)) if main)


def _extract(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py(), model) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])


def extract(pages: DataFrame, model: Model, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col``, text.

    Null and empty pages, and pages without main text, get an empty text. Repeated
    rows are extracted each on their own. Other columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(partial(_extract, model=model), f"id {kind}, url string, text string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
