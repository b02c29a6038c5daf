"""Similarity join of documents on word shingles (Jaccard), with Bayesian pruning.

1. Every text gets MinHash values of its shingles; equal word sequences are
   collapsed to one text first, so copies never meet each other.
2. Texts that agree in a band of MinHash values are candidates. Candidates are
   compared value by value, and a pair is dropped as soon as the posterior
   probability that its similarity reaches the threshold falls below TOLERANCE.
3. What remains is verified on the shingles themselves.

Large buckets and groups are cut into tiles of bounded size that are compared
pairwise inside tasks; only counts and spanning links leave a task, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrack.llm.bit_filter import bit_filter, passes
from geotrack.llm.components import connected_components
from geotrack.llm.words import pieces, sequence_keys, shingles, word_hashes
from geotrack.session import checkpoint_root

BANDS, BAND_ROWS = 25, 5  # a pair at similarity 0.8 shares no band once in 20,000 times, at 0.85 once in 2 million
TOLERANCE = 1e-6
TILE_TEXTS = 1024         # texts of one tile
TILE_BYTES = 8 << 20      # and their text bytes
PACK_TEXTS = 8192         # small tiles handled by one task call together

_RNG = np.random.default_rng(7)
_SCALE = _RNG.integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _RNG.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)


def least_matches(threshold: float, seen: int, tolerance: float = TOLERANCE) -> int:
    """Fewest equal MinHash values among ``seen`` that keep a pair alive.

    With a uniform prior, the similarity after m matches is Beta(m + 1, seen - m + 1)
    distributed; it reaches the threshold with the probability that a binomial of
    seen + 1 draws has at most m successes.
    """
    total = 0.0
    for m in range(seen + 1):
        total += comb(seen + 1, m) * threshold**m * (1 - threshold) ** (seen + 1 - m)
        if total >= tolerance:
            return m
    return seen


def _text_keys(words: np.ndarray, starts: np.ndarray) -> pa.Array:
    keys = np.ascontiguousarray(sequence_keys(words, starts))
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * 16
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(keys)])


def _signatures(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words, starts = word_hashes(batch.column("text"))
        grams, firsts = shingles(words, starts, k)
        full = np.flatnonzero(np.diff(firsts))
        values = np.zeros((len(starts) - 1, len(_SCALE)), dtype=np.uint32)
        if len(full):
            for j, (scale, flip) in enumerate(zip(_SCALE, _FLIP)):
                values[full, j] = np.minimum.reduceat((grams ^ flip) * scale, firsts[full]) >> np.uint64(32)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1] * 4
        signature = pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
        blank = pa.array(np.diff(firsts) == 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), _text_keys(words, starts), pc.if_else(blank, None, signature)],
            names=["id", "text_key", "signature"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text and band: the band's number and the hash of its values."""
    for batch in batches:
        values = _matrix(batch.column("signature")).reshape(batch.num_rows, BANDS, BAND_ROWS).astype(np.uint64)
        key = np.zeros(values.shape[:2], dtype=np.uint64)
        for j in range(BAND_ROWS):
            key = (key ^ values[:, :, j]) * _SCALE[j]
            key ^= key >> np.uint64(29)
        key += np.arange(BANDS, dtype=np.uint64) * _SCALE[BAND_ROWS]
        yield pa.RecordBatch.from_arrays([
            pa.array(key.view(np.int64).ravel()), pa.array(np.tile(np.arange(BANDS, dtype=np.int32), batch.num_rows)),
            batch.column("text_key").take(pa.array(np.repeat(np.arange(batch.num_rows), BANDS)))],
            names=["bucket", "band", "text_key"])


def _matrix(signatures: pa.Array) -> np.ndarray:
    _, offsets, data = signatures.buffers()
    ends = np.frombuffer(offsets, dtype=np.int32)[signatures.offset:signatures.offset + len(signatures) + 1]
    return np.frombuffer(data, dtype=np.uint32)[ends[0] // 4:ends[-1] // 4].reshape(len(signatures), -1)


def _tiled(df: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """Deal the rows of each key into tiles so that any two rows of a key meet once.

    ``sizes`` has key, chunks (parts of the key). A row of chunk i goes to the
    tiles (i, 0) to (i, chunks - 1); many small tiles share a pack.
    """
    dealt = (df.join(sizes, key)
             .withColumn("chunk", F.expr("cast(pmod(xxhash64(text_key), chunks) as int)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("chunks") - 1).cast("int"))))
             .withColumn("tile", F.xxhash64(key, F.least("chunk", "other"), F.greatest("chunk", "other")))
             .withColumn("cross", F.col("chunk") != F.col("other")))
    # In the tile (i, i) a chunk meets itself; in other tiles it meets the other chunk only.
    return dealt.drop("chunks", "other")


def _packed(df: DataFrame, rows: int, run: Callable, schema: str) -> DataFrame:
    def pack(table: pa.Table) -> pa.Table:
        return run(table)

    packs = max(1, -(-rows // PACK_TEXTS))
    return df.withColumn("pack", F.expr(f"pmod(tile, {packs})")).groupBy("pack").applyInArrow(pack, schema)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node that each of n nodes is connected to by the links a-b."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while True:
            jump = label[label]
            if np.array_equal(jump, label):
                break
            label = jump
        open_links = label[a] != label[b]
        a, b = a[open_links], b[open_links]
    return label


def _prune(table: pa.Table, threshold: float) -> pa.Table:
    """Compare the texts of each tile and return spanning links of the pairs that survive."""
    table = table.combine_chunks()
    order = np.lexsort((table.column("chunk").to_numpy(), table.column("tile").to_numpy()))
    table = table.take(pa.array(order)).combine_chunks()
    tile, chunk = table.column("tile").to_numpy(), table.column("chunk").to_numpy()
    cross, band = table.column("cross").to_numpy(), table.column("band").to_numpy()
    values = _matrix(table.column("signature").chunk(0))
    n = len(tile)
    least = {seen: least_matches(threshold, seen) for seen in range(25, values.shape[1] + 1, 25)}
    lefts, rights = [], []
    here, step = np.arange(n), 0
    while True:
        step += 1
        here = here[here + step < n]
        here = here[tile[here] == tile[here + step]]
        if not len(here):
            break
        a, b = here, here + step
        meet = ~cross[a] | (chunk[a] != chunk[b])
        a, b = a[meet], b[meet]
        for j in range(BANDS):  # a pair counts in the first band that it shares
            late = np.flatnonzero(band[a] > j)
            if not len(late):
                break
            part = slice(j * BAND_ROWS, (j + 1) * BAND_ROWS)
            seen_before = late[(values[a[late], part] == values[b[late], part]).all(axis=1)]
            if len(seen_before):
                a, b = np.delete(a, seen_before), np.delete(b, seen_before)
        matches = np.zeros(len(a), dtype=np.int64)
        for seen, needed in least.items():
            matches += (values[a, seen - 25:seen] == values[b, seen - 25:seen]).sum(axis=1)
            alive = matches >= needed
            a, b, matches = a[alive], b[alive], matches[alive]
        lefts.append(a)
        rights.append(b)
    root = _roots(n, np.concatenate(lefts), np.concatenate(rights)) if lefts else np.arange(n)
    linked = np.flatnonzero(root != np.arange(n))
    keys = table.column("text_key")
    return pa.table({"a": keys.take(pa.array(linked)), "b": keys.take(pa.array(root[linked]))})


def _intersections(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the shingle sets of some texts, and of all their intersections."""
    grams, firsts = shingles(*word_hashes(texts), k)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(firsts))
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    sizes = np.bincount(owner, minlength=n)
    number = np.cumsum(np.concatenate([[0], grams[1:] != grams[:-1]])) if len(grams) else grams.astype(np.int64)
    shared = np.bincount(number)[number] > 1
    number, owner = number[shared], owner[shared]
    number = np.cumsum(np.concatenate([[0], number[1:] != number[:-1]])) if len(number) else number
    common = np.zeros((n, n), dtype=np.float32)
    width = max(64, (16 << 20) // (4 * n))  # columns of the incidence matrix held at once
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        i, j = np.searchsorted(number, [low, low + width])
        block = np.zeros((n, min(width, int(number[-1]) + 1 - low)), dtype=np.float32)
        block[owner[i:j], number[i:j] - low] = 1
        common += block @ block.T
    return sizes, common


def _verify(table: pa.Table, threshold: float, k: int) -> pa.Table:
    """Exact links inside each tile: per text their number, and one spanning link."""
    order = np.lexsort((table.column("chunk").to_numpy(), table.column("tile").to_numpy()))
    table = table.combine_chunks().take(pa.array(order)).combine_chunks()
    tile, chunk, cross = (table.column(c).to_numpy() for c in ("tile", "chunk", "cross"))
    copies, n = table.column("copies").to_numpy(), len(tile)
    edges = np.concatenate([[0], np.flatnonzero(tile[1:] != tile[:-1]) + 1, [n]])
    links, root = np.zeros(n, dtype=np.int64), np.arange(n)
    texts = table.column("text").chunk(0)
    for low, high in zip(edges[:-1], edges[1:]):
        if high - low < 2:
            continue
        sizes, common = _intersections(texts.slice(low, high - low), k)
        union = sizes[:, None] + sizes[None, :] - common
        linked = common >= threshold * union - 1e-6
        np.fill_diagonal(linked, False)
        if cross[low]:
            linked &= chunk[low:high, None] != chunk[None, low:high]
        links[low:high] = linked @ copies[low:high]
        a, b = np.nonzero(np.triu(linked))
        root[low:high] = low + _roots(high - low, a, b)
    keys = table.column("text_key")
    return pa.table({"text_key": keys, "linked_to": keys.take(pa.array(root)), "links": pa.array(links)})


def _texts_of(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Texts with their keys, without most of those that no group holds."""
    for batch in pieces(batches, "text"):
        words, starts = word_hashes(batch.column("text"))
        rows = pa.RecordBatch.from_arrays([_text_keys(words, starts), batch.column("text")], names=["text_key", "text"])
        yield rows.filter(pa.array(passes(bits, sequence_keys(words, starts)[:, 0])))


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads = np.frombuffer(b"".join(batch.column("text_key").to_pylist()), dtype=np.int64)[::2]
        yield pa.RecordBatch.from_arrays([pa.array(heads)], names=["head"])


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      threshold: float = 0.8, k: int = 5) -> DataFrame:
    """Group documents whose sets of k-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns one row for each input row: ``id_col``, class_id (smallest id of the
    documents it is connected to through such pairs; its own if there are none)
    and n_links (rows with another or an equal text that are this similar to it).
    A text of fewer than k words has one shingle, all its words. Null texts and
    texts without words are similar to nothing and keep their own id. Rows with a
    null id take part; a class that has only null ids gets a null class_id. Other
    columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signed = rows.mapInArrow(partial(_signatures, k=k), f"id {kind}, text_key binary, signature binary").checkpoint()

    texts = (signed.where("signature is not null").groupBy("text_key")
             .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("id"), F.first("signature").alias("signature"))
             .checkpoint())
    bands = texts.select("text_key", "signature").mapInArrow(_bands, "bucket bigint, band int, text_key binary")
    buckets = bands.groupBy("bucket").count().where("count > 1").select(
        "bucket", F.ceil(F.col("count") / TILE_TEXTS).alias("chunks"))
    candidates = _tiled(bands, buckets, "bucket").drop("bucket").checkpoint()
    pruned = _packed(candidates.join(texts.select("text_key", "signature"), "text_key"), candidates.count(),
                     partial(_prune, threshold=threshold), "a binary, b binary")
    groups = connected_components(pruned).select(F.col("node").alias("text_key"), F.col("component").alias("group"))

    wanted = rows.mapInArrow(partial(_texts_of, bits=bit_filter(groups.mapInArrow(_heads, "head bigint"), "head")),
                             "text_key binary, text string")
    members = (wanted.join(groups, "text_key").groupBy("text_key", "group").agg(F.first("text").alias("text"))
               .join(texts.select("text_key", "copies"), "text_key").checkpoint())
    sizes = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / TILE_TEXTS), F.ceil(F.sum(F.octet_length("text")) / TILE_BYTES)).alias("chunks"))
    verified = _packed(_tiled(members, sizes, "group").drop("group"), members.count(),
                       partial(_verify, threshold=threshold, k=k),
                       "text_key binary, linked_to binary, links bigint").checkpoint()
    classes = connected_components(verified.select(F.col("text_key").alias("a"), F.col("linked_to").alias("b")))
    links = verified.groupBy("text_key").agg(F.sum("links").alias("links"))

    known = (texts.drop("signature").join(links, "text_key", "left")
             .join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
             .withColumn("component", F.coalesce("component", "text_key"))
             .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1))
    first = known.groupBy("component").agg(F.min("id").alias("class_id"))
    known = known.join(first, "component").select("text_key", "class_id", "n_links")
    has_words = F.col("signature").isNotNull()
    return (signed.select("id", F.when(has_words, F.col("text_key")).alias("text_key"))
            .join(known, "text_key", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("text_key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of their class, with all their columns.

    Rows without an id stay; repeated rows that share the kept id all stay.
    """
    extra = (similar_documents(docs, id_col, text_col).where(F.col(id_col) != F.col("class_id"))
             .select(F.col(id_col).alias("_extra")).distinct())
    return docs.join(extra, docs[id_col] == extra["_extra"], "left_anti")
