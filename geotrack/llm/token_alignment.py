"""Align the tokens of two tokenizers and count which of them go together.

Places where a token of both ends cut a text into groups. Most groups hold one
token of each, so the alignment keeps the current shift between both token
numbers and compares whole stretches of ends at that shift, doubling their
length while they agree. Only where they stop to agree are single tokens
compared, until both end together again at a new shift.

Every text is encoded once. What the counts need is written as one row per block
of documents, with each different pair once. So a pair that occurs everywhere is
one row per block when pairs are counted, and no table of all pairs is ever held
in one place.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrack.llm import tokenizers
from geotrack.llm.suffix_order import spread
from geotrack.session import work_dir

BLOCK = 12 << 20  # bytes of text whose pairs are put together before they are counted
PROBE = 8  # ends compared first at a new shift
WIDE = 4096  # links of a group from which repeated tokens in it are counted, not listed
PAIR_BITS = 20  # room for an id of the second tokenizer

_DOC = pa.struct([("id", pa.int64()), *((name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links", "n_pairs")),
                  ("groups_sha256", pa.string()), ("groups", pa.string())])
_BLOCK = pa.schema([("block", pa.string()), ("docs", pa.list_(_DOC)), ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int32())),
                    ("refs", pa.binary()), ("times", pa.binary())])
_COUNTS = "n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint"
_BLOCK_SQL = f"""block string, docs array<struct<id: bigint, {_COUNTS}, n_pairs: bigint, groups_sha256: string, groups: string>>,
    pairs array<bigint>, holders array<int>, refs binary, times binary"""


class Groups(NamedTuple):
    """How many tokens of both texts each group holds, in order."""

    a: np.ndarray
    b: np.ndarray


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> Groups:
    """Groups between the places where both token sequences end a token (the last end is the same)."""
    width = 4 if len(a_ends) and a_ends[-1] < 1 << 32 else 8
    a, b = (ends.astype(f"<u{width}").tobytes() for ends in (a_ends, b_ends))
    a_list, b_list = a_ends.tolist(), b_ends.tolist()
    segments = []  # groups in a row, and the tokens that each of them holds
    i = j = 0
    size = len(a_list)
    while i < size:
        start, shift, step = i, (j - i) * width, PROBE
        at, until = i * width, (i + step) * width
        while a[at:until] == b[at + shift:until + shift] and i < size:
            i, step = i + step, 2 * step
            at, until = i * width, (i + step) * width
        while step > 1:
            step //= 2
            until = at + step * width
            if a[at:until] == b[at + shift:until + shift]:
                i, at = i + step, until
        i = min(i, size)
        if i > start:
            segments.append((i - start, 1, 1))
            j += i - start
        if i < size:
            to_a, to_b = i, j
            a_end, b_end = a_list[i], b_list[j]
            while a_end != b_end:
                if a_end < b_end:
                    to_a += 1
                    a_end = a_list[to_a]
                else:
                    to_b += 1
                    b_end = b_list[to_b]
            segments.append((1, to_a - i + 1, to_b - j + 1))
            i, j = to_a + 1, to_b + 1
    repeat, a_sizes, b_sizes = np.array(segments, dtype=np.int64).reshape(-1, 3).T
    return Groups(np.repeat(a_sizes, repeat), np.repeat(b_sizes, repeat))


def linked_pairs(a: np.ndarray, b: np.ndarray, groups: Groups) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs of ids that share a group (as one number each), and how many links each has."""
    a_first, b_first = np.cumsum(groups.a) - groups.a, np.cumsum(groups.b) - groups.b
    links = groups.a * groups.b
    wide = np.flatnonzero(links >= WIDE)
    links[wide] = 0
    at = spread(np.zeros(len(links), dtype=np.int64), links)
    group = np.repeat(np.arange(len(links)), links)
    codes = [(a[a_first[group] + at // groups.b[group]] << PAIR_BITS) | b[b_first[group] + at % groups.b[group]]]
    times = [np.ones(len(at), dtype=np.int64)]
    for g in wide:
        a_ids, a_times = np.unique(a[a_first[g]:a_first[g] + groups.a[g]], return_counts=True)
        b_ids, b_times = np.unique(b[b_first[g]:b_first[g] + groups.b[g]], return_counts=True)
        codes.append(((a_ids[:, None] << PAIR_BITS) | b_ids).ravel())
        times.append((a_times[:, None] * b_times).ravel())
    codes, times = np.concatenate(codes), np.concatenate(times)
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(times[order], first) if len(first) else times


class _Texts:
    """Writes groups as text: ids of both sides apart by ``|``, groups by ``;``."""

    def __init__(self, a_size: int, b_size: int):
        self.a_size = a_size
        parts = [b"%d%c" % (i, c) for i in range(a_size) for c in b",|"] + [b"%d%c" % (i, c) for i in range(b_size) for c in b",;"]
        self.parts = np.array(parts, dtype=object)

    def __call__(self, a: np.ndarray, b: np.ndarray, groups: Groups) -> bytes:
        a_group, b_group = np.repeat(np.arange(len(groups.a)), groups.a), np.repeat(np.arange(len(groups.b)), groups.b)
        a_until, b_until = np.cumsum(groups.a), np.cumsum(groups.b)
        a_last, b_last = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        a_last[a_until - 1] = b_last[b_until - 1] = 1
        out = np.empty(len(a) + len(b), dtype=np.int64)
        out[np.arange(len(a)) + (b_until - groups.b)[a_group]] = 2 * a + a_last
        out[np.arange(len(b)) + a_until[b_group]] = 2 * (self.a_size + b) + b_last
        return b"".join(self.parts[out].tolist())[:-1]


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(numbers.astype("<u4").tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype="<u4").astype(np.int64)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """Ids and texts of about BLOCK bytes at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            ids.append(i)
            texts.append(text)
            size += len(text or "")
            if size >= BLOCK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, with_groups: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token groups of every document under two tokenizers, and how common its links are.

    ``byte_level`` and ``pieces`` are files of a byte-level BPE and a sentencepiece
    model that every worker can read (default: those in the folder TOKENIZER_DIR).
    The first encodes the text after a space, as the second adds one itself. A link
    is an occurrence of a token pair that shares a group; a pair's count is the
    number of documents that hold it.

    Returns ``id_col`` (a whole number), n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    count is the highest of their first token), count_sum (over all links),
    groups_sha256 (of the groups' text) and, if ``with_groups``, that text: groups
    in order as ``ids|ids``, apart by ``;``. Texts that are null, empty or changed by
    a tokenizer have no tokens: zeros and ''. Rows are documents of their own, even
    with equal or null ids. Other columns are not read.
    """
    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        first = tokenizers.load(byte_level or os.path.join(folder, "byte_bpe_50k.json"))
        second = tokenizers.load(pieces or os.path.join(folder, "piece_bpe_32k.model"))
        a_sizes, b_sizes = (np.fromiter(map(len, t.tokens), dtype=np.int64) for t in (first, second))
        write = _Texts(len(a_sizes), len(b_sizes))
        for ids, texts in _blocks(batches):
            found, codes, times = [], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for i, text in zip(ids, texts):
                row = {"id": i, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "n_pairs": 0, "groups_sha256": "", "groups": ""}
                found.append(row)
                b = second.encode(text) if text else None
                if not text or b"".join(map(second.tokens.__getitem__, b.tolist())) != b" " + text.encode():
                    continue
                a = first.encode(" " + text)
                groups = align(np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b]))
                named = write(a, b, groups)
                own, own_times = linked_pairs(a, b, groups)
                codes.append(own)
                times.append(own_times)
                row.update(n_a=len(a), n_b=len(b), n_groups=len(groups.a), n_links=int(own_times.sum()), n_pairs=len(own),
                           groups_sha256=hashlib.sha256(named).hexdigest(), groups=named.decode() if with_groups else None)
            pairs, refs, holders = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
            # Refs ascend inside a document, so their steps are small.
            yield pa.RecordBatch.from_arrays([
                pa.array([os.urandom(16).hex()]), pa.array([found], _BLOCK.field("docs").type),
                pa.ListArray.from_arrays([0, len(pairs)], pairs), pa.ListArray.from_arrays([0, len(pairs)], holders.astype(np.int32)),
                pa.array([_packed(np.diff(refs, prepend=0))]), pa.array([_packed(np.concatenate(times))])], schema=_BLOCK)

    spark = docs.sparkSession
    folder = work_dir(spark, "aligned")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows.mapInArrow(encoded, _BLOCK_SQL).write.option("compression", "zstd").parquet(folder)
    blocks = spark.read.schema(_BLOCK_SQL).parquet(folder)

    # One row for each block and different pair in it.
    held = blocks.select(F.col("block").alias("holder"), F.posexplode(F.arrays_zip("pairs", "holders")).alias("ref", "p")).select(
        "holder", "ref", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders"))
    counted = held.withColumn("n", F.sum("holders").over(Window.partitionBy("pair"))).withColumn("a", F.shiftright("pair", PAIR_BITS))
    highest = counted.groupBy("a").agg(F.max("n").alias("highest"))
    counted = (counted.join(F.broadcast(highest), "a")  # one row per token of the first vocabulary
               .select("holder", "ref", F.when(F.col("n") == F.col("highest"), F.col("n")).otherwise(-F.col("n")).alias("n")))

    def scored(key: tuple, block: pa.Table, counts: pa.Table) -> pa.Table:
        docs = block.column("docs").combine_chunks().flatten()
        n = np.zeros(counts.num_rows, dtype=np.int64)
        n[counts.column("ref").to_numpy()] = counts.column("n").to_numpy()
        refs, times = (_unpacked(block.column(name)[0].as_py()) for name in ("refs", "times"))
        n = n[np.cumsum(refs.astype(np.uint32), dtype=np.uint32)]  # steps down wrap around
        until = np.concatenate([[0], np.cumsum(docs.field("n_pairs").to_numpy())])
        sums = [np.concatenate([[0], np.cumsum(values)])[until] for values in (times * (n > 0), times * np.abs(n))]
        names = ("id", "n_a", "n_b", "n_groups", "n_links")
        return pa.table({**{name: docs.field(name) for name in names}, "n_best": np.diff(sums[0]), "count_sum": np.diff(sums[1]),
                         "groups_sha256": docs.field("groups_sha256"), "groups": docs.field("groups")})

    result = blocks.select("block", "docs", "refs", "times").groupBy("block").cogroup(counted.groupBy("holder")).applyInArrow(
        scored, f"id bigint, {_COUNTS.replace(':', '')}, n_best bigint, count_sum bigint, groups_sha256 string, groups string")
    return (result if with_groups else result.drop("groups")).withColumnRenamed("id", id_col)
