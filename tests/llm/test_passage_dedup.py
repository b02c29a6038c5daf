"""Passage removal and suffix sorting against plain sets and sorts of byte strings."""

import random

import numpy as np
import pyarrow as pa

from geotrack.llm import passage_dedup
from geotrack.llm.suffix_order import Pieces, shared_with_previous, sorted_suffixes

LENGTH = passage_dedup.LENGTH


def test_suffixes_sort_like_their_bytes():
    rng = random.Random(0)
    for _ in range(300):
        length, letters = rng.choice([8, 9, 20]), rng.choice([b"\0a", b"a", b"ab\xff", bytes(range(256))])
        base = bytes(rng.choice(letters) for _ in range(60))
        pieces = [base[at:at + length + rng.randrange(20)] for at in (rng.randrange(30) for _ in range(rng.randrange(1, 12)))]
        joined = Pieces.joined(pieces, length)
        order = sorted_suffixes(joined, length)
        strings = [joined.data[at:at + length].tobytes() for at in order]
        assert len(set(order.tolist())) == len(order) == sum(len(p) - length + 1 for p in pieces)
        assert strings == sorted(strings)
        assert shared_with_previous(joined.data, order, length)[1:].tolist() == [a == b for a, b in zip(strings[1:], strings)]


def plain(docs):
    """(id, text) -> removed stretches and kept bytes, from the set of strings of all smaller ids."""
    first, out = {}, []
    for i, text in docs:
        data = (text or "").encode()
        for at in range(len(data) - LENGTH + 1) if i is not None else ():
            own = data[at:at + LENGTH]
            first[own] = min(first.get(own, i), i)
    for i, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, dtype=bool)
        for at in range(len(data) - LENGTH + 1) if i is not None else ():
            if first[data[at:at + LENGTH]] < i:
                gone[at + 1:at + LENGTH + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        out.append((i, len(data), tuple(zip(edges[::2], edges[1::2])), kept))
    return sorted(out, key=repr)


def found(spark, docs):
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id bigint, text string, id int, block int")
    return sorted(((r["doc_id"], r["size"], tuple(map(tuple, r["removed"])), bytes(r["kept"]))
                   for r in passage_dedup.remove_repeated_passages(table).collect()), key=repr)


def test_removal_matches_sets_of_strings(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "BLOCK", 5000)
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdeéü") for _ in range(rng.randrange(1, 9))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared = [prose(n) for n in (8, 12, 15, 30, 100)]
    docs = [(i, " ".join(rng.choice(shared) if rng.random() < 0.2 else prose(10) for _ in range(rng.randrange(8)))) for i in range(150)]
    docs += [(200 + i, docs[7][1]) for i in range(40)]                                         # copies
    docs += [(300 + i, docs[9][1][:200] + rng.choice("xyz") + docs[9][1][201:]) for i in range(10)]  # near copies
    docs += [(7, docs[7][1]), (7, shared[4]), (None, docs[7][1]), (None, None), (400, None), (401, ""), (-5, shared[3])]
    docs += [(500, "ab" * 300), (501, "ab" * 200), (502, "a" * 500), (503, "a" * 49), (504, "a" * 50), (505, "\0" * 120), (506, "\0" * 60)]
    assert found(spark, docs) == plain(docs)


def test_long_text_and_empty_table(spark):
    rng = random.Random(2)
    text = " ".join(str(rng.random()) for _ in range(60_000))  # longer than one hashing step
    docs = [(1, text[1_040_000:1_060_000]), (2, text), (3, text[500_000:500_100])]
    assert found(spark, docs) == plain(docs)
    assert found(spark, []) == []


def test_copies_meet_in_a_block_and_send_nothing(spark, monkeypatch):
    rng = random.Random(3)
    text, other = (" ".join(str(rng.random()) for _ in range(30)) for _ in range(2))
    block = pa.table({"id": [5, 2, 9, 2, 7, None], "text": [text.encode()] * 4 + [other.encode()] * 2})
    assert (passage_dedup._anchors((pa.scalar(3),), block).column("held").to_numpy() == 3).all()  # one document holds each

    monkeypatch.setattr(passage_dedup, "BLOCK", 40_000)
    docs = [(i, text.encode()) for i in range(10)] + [(i, other.encode()) for i in range(10, 400)]
    dealt = passage_dedup._dealt(spark.createDataFrame(docs, "id bigint, text binary"), 1000).collect()
    assert len({r["block"] for r in dealt if r["id"] < 10}) == 1
    assert 10 < len({r["block"] for r in dealt if r["id"] >= 10}) < 40  # a very common text doesn't fill one block
