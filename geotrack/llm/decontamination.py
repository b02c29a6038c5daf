"""Find benchmark passages inside documents by winnowing.

A passage is ``span`` consecutive words of a benchmark item (a shorter item is
one passage). Both sides keep only the smallest k-gram hash of every sliding
window; two texts that share ``span`` words are certain to keep one k-gram in
common there. The kept hashes are joined, and every hit is extended word by
word to the whole shared run, so that hash hits without a shared passage go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrack.llm.bit_filter import bit_filter, passes
from geotrack.llm.words import gram_hashes, mix, pieces, sequence_keys, word_hashes


def _winnow(words: np.ndarray, starts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and hashes of the kept k-grams, and k, for passages of ``span`` words."""
    k = (span + 1) // 2
    width = span - k + 1
    if len(words) < span:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), k
    grams = gram_hashes(words, k)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    whole = text[:len(words) - span + 1] == text[span - 1:]  # the window stays inside one text
    best = np.lib.stride_tricks.sliding_window_view(grams, width).argmin(axis=1) + np.arange(len(grams) - width + 1)
    kept = np.zeros(len(grams), dtype=bool)
    kept[best[whole]] = True
    at = np.flatnonzero(kept)
    return at, mix(grams[at] ^ np.uint64(span)), k


def _around(words: np.ndarray, starts: np.ndarray, at: np.ndarray, k: int, span: int, outside: int) -> np.ndarray:
    """The words that a passage through each k-gram can reach; ``outside`` beyond the text."""
    text = np.searchsorted(starts, at, side="right") - 1
    place = at[:, None] + np.arange(k - span, span)[None, :]
    inside = (place >= starts[text][:, None]) & (place < starts[text + 1][:, None])
    return np.where(inside, words[np.clip(place, 0, len(words) - 1)], np.uint64(outside))


def _lists(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width),
                                    pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))


_ITEM_SCHEMA = "span int, print bigint, item {item}, item_words array<bigint>"
_DOC_SCHEMA = "id {id}, text_key bigint, n_words bigint, span int, print bigint, at bigint, doc_words array<bigint>"
_HIT_SCHEMA = "id {id}, text_key bigint, n_words bigint, first bigint, last bigint, item {item}"


def _item_prints(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, starts = word_hashes(batch.column("text"))
            counts = np.diff(starts)
            for size in np.unique(np.minimum(counts[counts > 0], span)):
                at, prints, k = _winnow(words, starts, int(size))
                text = np.searchsorted(starts, at, side="right") - 1
                own = np.minimum(counts[text], span) == size
                at, prints, text = at[own], prints[own], text[own]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(at), size, dtype=np.int32)), pa.array(prints.view(np.int64)),
                    batch.column("item").take(pa.array(text)), _lists(_around(words, starts, at, k, int(size), 1)),
                ], names=["span", "print", "item", "item_words"])
    return run


def _doc_prints(spans: list[int], bits: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "text_key", "n_words", "span", "print", "at", "doc_words"]
        for batch in pieces(batches, "text"):
            words, starts = word_hashes(batch.column("text"))
            keys = sequence_keys(words, starts)[:, 0].view(np.int64)
            counts = np.diff(starts)
            n = len(counts)
            # One row for each document, so that those without a hit stay too.
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(keys), pa.array(counts), pa.array(np.zeros(n, dtype=np.int32)),
                pa.array(keys), pa.array(np.zeros(n, dtype=np.int64)), _lists(np.zeros((n, 0), dtype=np.uint64)),
            ], names=names)
            for span in spans:
                at, prints, k = _winnow(words, starts, span)
                found = passes(bits, prints)
                at, prints = at[found], prints[found]
                text = np.searchsorted(starts, at, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(text)), pa.array(keys[text]), pa.array(counts[text]),
                    pa.array(np.full(len(at), span, dtype=np.int32)), pa.array(prints.view(np.int64)),
                    pa.array(at - starts[text]), _lists(_around(words, starts, at, k, span, 0)),
                ], names=names)
    return run


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn joined hits into whole shared runs; rows of documents without a hit pass."""
    names = ["id", "text_key", "n_words", "first", "last", "item"]
    for batch in batches:
        spans = batch.column("span").to_numpy()
        for span in np.unique(spans):
            part = batch.filter(pa.array(spans == span))
            if span == 0:
                none = pa.nulls(part.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text_key"), part.column("n_words"),
                                                  none, none, part.column("item")], names=names)
                continue
            part = part.filter(part.column("item_words").is_valid())
            if not part.num_rows:
                continue
            k, n = (int(span) + 1) // 2, part.num_rows
            same = (part.column("doc_words").flatten().to_numpy().reshape(n, -1)
                    == part.column("item_words").flatten().to_numpy().reshape(n, -1))
            reach = int(span) - k
            left = np.logical_and.accumulate(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
            right = np.logical_and.accumulate(same[:, reach + k:], axis=1).sum(axis=1)
            hit = same[:, reach:reach + k].all(axis=1) & (left + k + right >= span)
            at = part.column("at").to_numpy()
            found = part.filter(pa.array(hit))
            yield pa.RecordBatch.from_arrays([
                found.column("id"), found.column("text_key"), found.column("n_words"),
                pa.array((at - left)[hit]), pa.array((at + k + right - 1)[hit]), found.column("item"),
            ], names=names)


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", span: int = 13) -> DataFrame:
    """Benchmark passages found in every document.

    Returns ``id_col``, n_words, n_hit (words inside any shared passage),
    spans (array of first and last word position, from 0) and items (distinct
    ids of the items found). A null or empty text has no words and no hit; items
    without words are never found. Rows equal in id and words stay rows of their
    own; other columns of the inputs are not read, so their names do not matter.
    """
    spark = docs.sparkSession
    corpus = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bench = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    kinds = {"id": corpus.schema["id"].dataType.simpleString(), "item": bench.schema["item"].dataType.simpleString()}
    prints = bench.mapInArrow(_item_prints(span), _ITEM_SCHEMA.format(**kinds))

    bits = bit_filter(prints, "print")
    spans = sorted(r["span"] for r in prints.select("span").distinct().collect())  # 1 to span

    found = (corpus.mapInArrow(_doc_prints(spans, bits), _DOC_SCHEMA.format(**kinds))
             .join(prints, ["span", "print"], "left")
             .select("id", "text_key", "n_words", "span", "at", "doc_words", "item", "item_words")
             .mapInArrow(_extend, _HIT_SCHEMA.format(**kinds)))
    positions = "flatten(transform(spans, s -> sequence(s.first, s.last)))"
    return (found.groupBy("id", "text_key", "n_words")
            .agg(F.collect_set(F.when(F.col("first").isNotNull(), F.struct("first", "last"))).alias("spans"),
                 F.collect_set("item").alias("items"), F.count_if(F.col("first").isNull()).alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
            .select(F.col("id").alias(id_col), "n_words",
                    F.expr(f"cast(size(array_distinct({positions})) as bigint)").alias("n_hit"),
                    F.array_sort("spans").alias("spans"), F.array_sort("items").alias("items")))


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least one word in twenty lies in a benchmark passage."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * 20 >= F.col(n_words))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns (null ids stay)."""
    bad = benchmark_hits(docs, items, id_col, text_col).where(is_contaminated()).select(F.col(id_col).alias("_bad")).distinct()
    return docs.join(bad, docs[id_col] == bad["_bad"], "left_anti")
