"""Conversation repair against a search over all edits."""

import heapq
import itertools
import random

import pytest

from geotrack.llm import turn_repair
from geotrack.llm.turn_repair import cheapest_repair


def search(turns):
    """Cheapest edits by trying them in order of cost and text, without any table."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        # What was made so far only matters as: nothing, a system turn, or whose turn it is.
        state = (i, roles[-1:] if roles[-1:] != "u" else "u", len(roles) == 0, roles == "s")
        if state in done:
            continue
        done.add(state)
        if i == len(turns) and (not roles or roles[-1] == "a"):
            return cost, audit
        places = "u" if roles[-1:] in ("s", "a") else "a" if roles else "su"
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles))
        for place in places:
            if place != "s":
                heapq.heappush(heap, (cost + 2, audit + "I", i, roles + place))
            if i < len(turns) and turns[i] != "-":
                cut, same = turns[i].isupper(), turns[i].lower() == place
                if same:
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, roles + place))
                elif place != "s":
                    heapq.heappush(heap, (cost + 2 + cut, audit + "R", i + 1, roles + place))


def test_all_short_conversations():
    for n in range(5):
        for turns in map("".join, itertools.product("suaxSUA-", repeat=n)):
            assert cheapest_repair(turns) == search(turns), turns


@pytest.mark.parametrize("segment", [3, 512])
def test_long_conversations(monkeypatch, segment):
    monkeypatch.setattr(turn_repair, "SEGMENT", segment)
    cheapest_repair.cache_clear()
    rng = random.Random(3)
    for n in [7, 12, 30, 80, 200] * 6:
        turns = "".join(rng.choice("ua") if rng.random() < 0.4 else "ua"[i % 2] if rng.random() < 0.8 else rng.choice("sxUA-") for i in range(n))
        assert cheapest_repair(turns) == search(turns), turns
    cheapest_repair.cache_clear()


def test_very_long_conversation():
    turns = "ua-uAxu" * 700
    cost, audit = cheapest_repair(turns)
    assert audit.count("D") + audit.count("K") + audit.count("R") == len(turns)
    price = {"D": 3, "I": 2, "K": 0, "R": 2}
    stay = [t for t, e in zip(turns, audit.replace("I", "")) if e != "D"]
    assert cost == sum(price[e] for e in audit) + sum(t.isupper() for t in stay)


def test_faults_and_repair(spark):
    # Made-up turns with planted faults.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),
            (2, 5, "user", "One."), (2, 9, "user", "One."), (2, 2, "user", " \t"), (2, 9, "assistant", "cut off"),
            (3, None, None, None), (3, 1, "assistant", "Only this."), (None, 1, "user", "No id!")]
    turns = spark.createDataFrame([(*r, 0, 0) for r in rows], "conv_id int, turn int, role string, text string, id int, rows int")
    known = spark.createDataFrame([(1,), (4,), (4,)], "conv_id int")
    got = {r["conv_id"]: r for r in turn_repair.repair_conversations(turns, known).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    assert (got[1]["cost"], got[1]["audit"], got[1]["illegal"]) == (0, "KKK", 0)
    second = got[2]
    assert (second["gaps"], second["blank"], second["duplicate"], second["truncated"]) == (5, 1, 1, 1)
    assert (second["illegal"], second["audit"], second["cost"]) == (1, "DKKD", 7)
    assert [tuple(t) for t in second["repaired"]] == [("user", "One."), ("assistant", "cut off")]
    assert (got[3]["blank"], got[3]["audit"], [tuple(t) for t in got[3]["repaired"]]) == (1, "DIK", [("user", ""), ("assistant", "Only this.")])
    assert (got[4]["cost"], got[4]["audit"], got[4]["repaired"]) == (0, "", [])
    assert got[None]["audit"] == "KI"
    assert turn_repair.repair_conversations(turns.limit(0)).count() == 0
