"""Remove every passage that an earlier document holds, byte by byte.

Two equal strings of LENGTH bytes also agree in the smallest hash of the short
strings inside them, their anchor. So each document is cut into pieces whose
strings share an anchor, and only pieces with equal anchors have to meet. There
a suffix array tells which strings are equal.

Most pieces need not meet: of two equal strings, SIDE bytes to the left or to the
right of the anchor are equal too. So anchors go ahead with a checksum of either
side, and only pieces move whose anchor and one side occur in another document.

Documents are dealt to blocks of about BLOCK bytes. A block names each of its
anchors once and sends each different piece once, so a passage that a third of
all documents share arrives as one row per block. Equal texts go to the same
block, where all but those with the smallest id are known to be repeats.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrack.llm.suffix_order import Pieces, shared_with_previous, sorted_suffixes, spread
from geotrack.llm.words import mix, text_bytes

LENGTH = 50  # bytes that two documents must have in common
GRAM = 16  # bytes hashed for an anchor
SIDE = (LENGTH - GRAM) // 2  # bytes next to the anchor: a string that has fewer on one side has as many on the other
BLOCK = 8 << 20
ID_BYTES = 8  # so that many empty texts fill a block too
STEP_BITS = 20  # a block's text is hashed in steps of this many bits' length

_VALUES = np.random.default_rng(50).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_DOCUMENT = "id bigint, size bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_PIECES = pa.schema([("anchor", pa.int64()), ("block", pa.int64()), ("at", pa.int64()), ("low", pa.int64()), ("span", pa.int64()),
                     ("piece", pa.binary())])


class Runs(NamedTuple):
    """Stretches of strings with one anchor: where the first starts, how many there are, the anchor and its place."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    places: np.ndarray

    def of(self, which: np.ndarray) -> Runs:
        return Runs(*(values[which] for values in self))


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """The runs of all strings of LENGTH bytes that lie inside one of the texts."""
    found = [Runs(*(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.int64)))]
    outside = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(outside, np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1]), 1)
    np.add.at(outside, offsets[1:], -1)
    outside = np.cumsum(outside[:-1], dtype=np.int32) > 0
    low = np.uint64((1 << STEP_BITS) - 1)
    step = (1 << STEP_BITS) - LENGTH
    for begin in range(0, len(data) - LENGTH + 1, step):
        part = data[begin:begin + step + LENGTH - 1]
        grams, size = _VALUES[part], 1
        while size < GRAM:
            grams = grams[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + grams[size:]
            size *= 2
        grams = mix(grams)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        smallest, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
        while width < LENGTH - GRAM + 1:
            move = min(width, LENGTH - GRAM + 1 - width)
            smallest = np.minimum(smallest[:-move], smallest[move:])
            width += move
        place = (smallest & low).astype(np.int64)
        place[outside[begin:begin + len(place)]] = -1
        edges = np.flatnonzero(np.diff(place, prepend=-2, append=-2))
        first = edges[:-1]
        inside = place[first] >= 0
        at = place[first[inside]]
        found.append(Runs(first[inside] + begin, np.diff(edges)[inside], grams[at], at + begin))
    return Runs(*map(np.concatenate, zip(*found)))


def side_sums(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Checksums of the SIDE bytes before and after each anchor, 16 bits each in one number."""
    blank = np.zeros(SIDE, dtype=np.uint8)
    data, sums = np.concatenate([blank, data, blank]), []
    for first in (places, places + SIDE + GRAM):
        total = np.zeros(len(places), dtype=np.uint64)
        for at in range(SIDE):
            total = (total + _VALUES[data[first + at]]) * np.uint64(_BASE)
        sums.append((mix(total) >> np.uint64(48)).astype(np.int64))
    return sums[0] << 16 | sums[1]


class Block:
    """The documents of one block in a fixed order, and the runs of those that have an id."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = docs.column("id")
        self.id_of = pc.fill_null(self.ids, 0).to_numpy()
        text = docs.column("text")
        self.data, self.offsets = text_bytes(text.chunk(0) if text.num_chunks else pa.array([], pa.binary()))
        named = docs.num_rows - self.ids.null_count  # nulls come last
        # Texts are numbered as they first appear, which is with their smallest id.
        number = text.combine_chunks().dictionary_encode().indices.to_numpy()[:named]
        smallest = self.id_of[np.unique(number, return_index=True)[1]]
        self.copies = np.flatnonzero(self.id_of[:named] > smallest[number])
        runs = anchor_runs(self.data[:self.offsets[named]], self.offsets[:named + 1])
        self.runs = runs.of(~np.isin(self.documents(runs.starts), self.copies))

    def documents(self, starts: np.ndarray) -> np.ndarray:
        """Places of the documents that hold these positions."""
        return np.searchsorted(self.offsets, starts, side="right") - 1

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """Ids of the documents that hold these positions."""
        return self.id_of[self.documents(starts)]

    def names(self) -> np.ndarray:
        """Half of each run's anchor, then the checksums of its sides. Chance hits only make more pieces meet."""
        # Anchors are the smallest hashes, so only their lower half is spread evenly.
        return (self.runs.anchors << np.uint64(32)).view(np.int64) | side_sums(self.data, self.runs.places)

    def pieces(self, runs: Runs) -> tuple[list[bytes], np.ndarray]:
        """The different pieces among runs, and the number of each run's piece."""
        sizes = runs.counts + LENGTH - 1
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        all_bytes = self.data[spread(runs.starts, sizes)].tobytes()
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(all_bytes)])
        coded = whole.dictionary_encode()
        return coded.dictionary, coded.indices.to_numpy()


def _anchors(key: tuple, docs: pa.Table) -> pa.Table:
    """Every name in a block once; ``held`` is the block's number, or ``~number`` if several documents hold it."""
    block = Block(docs)
    names = block.names()
    order = np.argsort(names)  # sorted rows shrink well
    names, owners = names[order], block.owners(block.runs.starts)[order]
    first = np.flatnonzero(np.concatenate([[True] * (len(order) > 0), names[1:] != names[:-1]]))
    several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first) if len(first) else np.zeros(0, dtype=bool)
    number = key[0].as_py()
    return pa.table({"name": names[first], "held": np.where(several, ~number, number)})


def _shared_pieces(key: tuple, docs: pa.Table, shared: pa.Table) -> pa.Table:
    """The different pieces of a block at shared anchors, with the smallest id that holds them and how far the greatest is from it."""
    block = Block(docs) if shared.num_rows else None
    wanted = np.sort(shared.column("wanted").to_numpy())
    if block is None or not len(block.runs.starts):
        return pa.table({name: [] for name in _PIECES.names}, schema=_PIECES)
    own = block.names()
    runs = block.runs.of(wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own)
    pieces, number = block.pieces(runs)
    order = np.argsort(number, kind="stable")
    first = np.flatnonzero(np.diff(number[order], prepend=-1))
    owners = block.owners(runs.starts)[order]
    low = np.minimum.reduceat(owners, first)
    return pa.table({
        "anchor": runs.anchors[order[first]].view(np.int64), "block": np.full(len(first), key[0].as_py()), "at": runs.starts[order[first]],
        "low": low, "span": np.maximum.reduceat(owners, first) - low, "piece": pieces.cast(pa.binary())}, schema=_PIECES)


def _repeated(pieces: pa.Table) -> pa.Table:
    """Which strings of each piece a smaller id holds: stretches of strings and the smallest id of all that hold them."""
    coded = pieces.column("piece").combine_chunks().dictionary_encode()
    number, low = coded.indices.to_numpy(), pieces.column("low").to_numpy()
    different = Pieces.joined(coded.dictionary.to_pylist(), LENGTH)
    lowest = np.full(len(different.starts), np.iinfo(np.int64).max)
    np.minimum.at(lowest, number, low)

    order = sorted_suffixes(different, LENGTH)
    classes = np.flatnonzero(~shared_with_previous(different.data, order, LENGTH))
    piece = np.searchsorted(different.starts, order, side="right") - 1
    smallest = np.minimum.reduceat(lowest[piece], classes)
    holder = np.zeros(len(different.data), dtype=np.int64)
    holder[order] = np.repeat(smallest, np.diff(classes, append=len(order)))

    at = spread(different.starts, different.counts)
    holder, piece = holder[at], np.repeat(np.arange(len(different.starts)), different.counts)
    cut = np.flatnonzero((np.diff(holder, prepend=-1) != 0) | (np.diff(piece, prepend=-1) != 0))
    begin, size, holder, piece = at[cut] - different.starts[piece[cut]], np.diff(cut, append=len(at)), holder[cut], piece[cut]
    # Every row gets the stretches of its piece.
    bounds = np.searchsorted(piece, np.arange(len(different.starts) + 1))
    each = np.diff(bounds)[number]
    row, stretch = np.repeat(np.arange(len(number)), each), spread(bounds[number], each)
    later = holder[stretch] < (low + pieces.column("span").to_numpy())[row]
    row, stretch = row[later], stretch[later]
    return pa.table({"block": pieces.column("block").to_numpy()[row], "at": pieces.column("at").to_numpy()[row],
                     "begin": begin[stretch], "size": size[stretch], "holder": holder[stretch]})


def _without_repeats(docs: pa.Table, repeats: pa.Table) -> pa.Table:
    """The documents of a block without the bytes of strings that a smaller id holds."""
    block = Block(docs)
    data, offsets = block.data, block.offsets
    edge = np.zeros(len(data) + 1, dtype=np.int32)
    copies = block.copies[np.diff(offsets)[block.copies] >= LENGTH]
    np.add.at(edge, offsets[copies], 1)
    np.add.at(edge, offsets[copies + 1], -1)
    if repeats.num_rows:
        at, begin, size, holder = (repeats.column(name).to_numpy() for name in ("at", "begin", "size", "holder"))
        sent = np.searchsorted(block.runs.starts, at)
        anchors = np.unique(block.runs.anchors[sent])
        near = np.minimum(np.searchsorted(anchors, block.runs.anchors), len(anchors) - 1)
        runs = block.runs.of(anchors[near] == block.runs.anchors)
        _, number = block.pieces(runs)
        # A repeat was found for one place of its piece and holds for all of them.
        order = np.argsort(number, kind="stable")
        bounds = np.searchsorted(number[order], np.arange(number.max() + 2))
        piece = number[np.searchsorted(runs.starts, at)]
        each = np.diff(bounds)[piece]
        repeat, run = np.repeat(np.arange(len(at)), each), order[spread(bounds[piece], each)]
        later = block.owners(runs.starts[run]) > holder[repeat]
        start = runs.starts[run[later]] + begin[repeat[later]]
        np.add.at(edge, start, 1)
        np.add.at(edge, start + size[repeat[later]] + LENGTH - 1, -1)
    gone = np.cumsum(edge[:-1], dtype=np.int32) > 0
    kept_before = np.concatenate([[0], np.cumsum(~gone)])
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    before, here = np.concatenate([[False], gone]), np.concatenate([gone, [False]])
    starts, ends = np.flatnonzero(here & (~before | border)), np.flatnonzero(before & (~here | border))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(starts - offsets[owner]), pa.array(ends - offsets[owner])], ["start", "end"])
    firsts = np.searchsorted(starts, offsets).astype(np.int32)
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(kept_before[offsets].astype(np.int64)), pa.py_buffer(data[~gone].tobytes())])
    return pa.table({"id": block.ids, "size": np.diff(offsets), "removed": pa.ListArray.from_arrays(pa.array(firsts), spans),
                     "kept": kept.cast(pa.binary())})


def _dealt(rows: DataFrame, blocks: int) -> DataFrame:
    """Rows with the number of their block: equal texts share one, or several if they fill much of a block."""
    rows = rows.withColumn("same", F.xxhash64("text"))
    common = (rows.groupBy("same").agg(F.sum(F.octet_length("text") + ID_BYTES).alias("bytes")).where(F.col("bytes") > BLOCK // 4)
              .select("same", F.ceil(F.col("bytes") / (BLOCK // 4)).alias("shares")))
    share = F.pmod(F.xxhash64("id"), F.coalesce("shares", F.lit(1)))
    return (rows.join(F.broadcast(common), "same", "left")
            .select("id", "text", F.pmod(F.xxhash64("same", share), F.lit(blocks)).alias("block")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes covered by a 50-byte string that also starts in a document with a smaller id.

    Texts are taken as UTF-8 bytes and compared as they came in, not as they are
    left. Returns ``id_col`` (a whole number), size (bytes), removed (the stretches
    taken out: start and end) and kept (the other bytes; a cut may fall inside a
    character). A null text is empty. A document without an id stays whole and
    removes nothing from others, and rows with the same id don't shorten each
    other. Other columns are not read.

    One task holds all different surroundings of a 16-byte string that repeat with SIDE more bytes,
    and one the text of a document.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"))
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = total // BLOCK + 1
    rows = _dealt(rows, blocks)

    # Rows of one anchor meet once; both counts work on that partitioning.
    anchor = F.shiftright("name", 32)
    anchors = rows.groupBy("block").applyInArrow(_anchors, "name bigint, held bigint").repartition(anchor).select(
        "name", "held", anchor.alias("anchor"), F.expr("name & 4294901760").alias("left"), F.expr("name & 65535").alias("right"))
    for side in ("left", "right"):
        anchors = anchors.withColumn(f"same_{side}", F.count(F.lit(1)).over(Window.partitionBy("anchor", side)))
    shared = (anchors.where("same_left > 1 or same_right > 1 or held < 0")
              .select(F.when(F.col("held") < 0, F.bitwise_not("held")).otherwise(F.col("held")).alias("block"), F.col("name").alias("wanted")))
    pieces = rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        _shared_pieces, "anchor bigint, block bigint, at bigint, low bigint, span bigint, piece binary")
    repeats = (pieces.withColumn("part", F.pmod("anchor", F.lit(2 * blocks))).drop("anchor").groupBy("part")
               .applyInArrow(_repeated, "block bigint, at bigint, begin bigint, size bigint, holder bigint"))
    return (rows.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(_without_repeats, _DOCUMENT)
            .withColumnRenamed("id", id_col))
