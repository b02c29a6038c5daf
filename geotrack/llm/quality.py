"""Document quality: a regularised quadratic discriminant on document statistics.

Each class (quality 1 and 0) is a normal distribution over transformed text
statistics. Its covariance is shrunk towards the diagonal; the score compares
the two log densities by Mahalanobis distances, computed with the Cholesky
factor kept in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrack.llm.words import pieces, text_bytes, word_hashes
from geotrack.session import checkpoint_root

SHRINKAGE = 0.1
FLOOR = 1e-3  # least deviation of a statistic
USUAL = 40    # bytes (or words / 4) added to every length, so that a mark in a short text weighs less
GOOD_SCORE = 0.7

# Share of the text's bytes (or words) that each statistic counts, after the two sizes.
STATISTICS = ["log_bytes", "bytes_per_word", "capitals", "digits", "marks", "symbols", "bars", "line_ends",
              "repeated_word", "repeated_pair", "non_ascii"]

_CLASSES = {  # byte classes, by code
    "capitals": [range(65, 91)],
    "digits": [range(48, 58)],
    "marks": [map(ord, ".,;:?'\"()-")],
    "symbols": [map(ord, "!#$%&*+/<=>@[\\]^_`{}~")],
    "bars": [[ord("|")]],
    "line_ends": [[10]],
    "non_ascii": [range(128, 256)],
}
_TABLES = {name: np.isin(np.arange(256), [int(b) for part in parts for b in part]).astype(np.int32)
           for name, parts in _CLASSES.items()}


class Discriminant(NamedTuple):
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and log weight."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray


def statistics(texts: pa.Array) -> np.ndarray:
    """The transformed statistics of each text (null: as an empty text)."""
    data, ends = text_bytes(texts)
    words, starts = word_hashes(texts)
    n_bytes, n_words = np.diff(ends), np.diff(starts)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[at[1:]] - total[at[:-1]]

    owner = np.repeat(np.arange(len(n_words)), n_words)
    same = [np.concatenate([np.zeros(min(lag, len(words)), dtype=bool), (words[lag:] == words[:-lag]) & (owner[lag:] == owner[:-lag])])
            for lag in (1, 2)]
    share = {name: per_text(table[data], ends) / (n_bytes + USUAL) for name, table in _TABLES.items()}
    share["repeated_word"], share["repeated_pair"] = (per_text(s, starts) / (n_words + USUAL / 4) for s in same)
    share["log_bytes"] = np.log1p(n_bytes)
    share["bytes_per_word"] = np.log1p(n_bytes / np.maximum(n_words, 1))
    # Square roots bring small shares apart and large ones together.
    return np.stack([share[s] if s in ("log_bytes", "bytes_per_word") else np.sqrt(share[s]) for s in STATISTICS], axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        values = statistics(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(values)], names=["id", "stats"])


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sums and sums of products of each class, one row per number."""
    for batch in batches:
        label = batch.column("label").to_numpy()
        for c in np.unique(label):
            x = _matrix(batch.column("stats"))[label == c]
            x = np.concatenate([np.ones((len(x), 1)), x], axis=1)
            sums = (x.T @ x).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), c, dtype=np.int32)),
                                              pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)],
                                             names=["label", "place", "value"])


def fit(measured: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit on ``measured`` (id, stats) joined with ``labels`` (id, label 0 or 1).

    All labelled rows count; only sums reach the driver. None if a class has no rows.
    """
    d = len(STATISTICS) + 1
    known = measured.join(labels.where("label in (0, 1)"), "id").select(F.col("label").cast("int").alias("label"), "stats")
    sums = np.zeros((2, d * d))
    for row in (known.mapInArrow(_moments, "label int, place int, value double")
                .groupBy("label", "place").agg(F.sum("value").alias("value")).collect()):
        sums[row["label"], row["place"]] = row["value"]
    sums = sums.reshape(2, d, d)
    counts = sums[:, 0, 0]
    if not counts.all():
        return None
    means = sums[:, 0, 1:] / counts[:, None]
    factors, offsets = [], []
    for c in (0, 1):
        covariance = sums[c, 1:, 1:] / counts[c] - np.outer(means[c], means[c])
        diagonal = np.diag(np.maximum(np.diag(covariance), FLOOR**2))
        lower = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * diagonal + FLOOR**2 * np.eye(d - 1))
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(counts[c] / counts.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(offsets))


def _score(batches: Iterator[pa.RecordBatch], model: Discriminant | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = np.full(batch.num_rows, 0.5)
        if model is not None and batch.num_rows:
            x = _matrix(batch.column("stats"))
            density = [model.offsets[c] - 0.5 * (((x - model.means[c]) @ model.factors[c].T) ** 2).sum(axis=1) for c in (0, 1)]
            score = 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], names=["id", "score"])


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality") -> DataFrame:
    """Learn from ``labels`` (``id_col``, ``label_col``) and score every row of ``docs``.

    Returns ``id_col`` and score, the probability of label 1. Null and empty
    texts are scored by the statistics of an empty text. Without rows of both
    labels every score is 0.5. Labels other than 0 and 1 are not used.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    measured = rows.mapInArrow(_measure, f"id {kind}, stats array<double>").checkpoint()
    model = fit(measured, labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")))
    return measured.mapInArrow(partial(_score, model=model), f"id {kind}, score double").withColumnRenamed("id", id_col)
