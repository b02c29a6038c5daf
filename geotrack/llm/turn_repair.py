"""Find damaged turns in conversations and repair each at the lowest cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. The turns are aligned to that alternating string
by a Wagner-Fischer table. Its targets of different length are prefixes of each
other, so one table serves them all, with an end cell for each feasible length.
A plain repair that never shifts turns gives the first cost to beat, and only the band of
cells that can still beat it is computed (Ukkonen).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE = 3, 2, 2
SEGMENT = 512  # table rows held at once; a longer conversation keeps one row in SEGMENT and computes the others again
LEGAL = {"su", "ua", "au"}
ROLES = ("user", "assistant")
ROLE_INITIALS = ("s", "u", "a")
_FAR = 1 << 40

RESULT = """struct<gaps: bigint, blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint,
    audit: string, repaired: array<struct<role: string, text: string>>>"""
_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_RESULT = pa.struct([*((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("repaired", pa.list_(_TURN))])


def faults(roles: list[str], texts: list[str]) -> list[str]:
    """First fault of every turn: ``blank``, ``duplicate``, ``truncated`` or none (``''``)."""
    seen, out = set(), []
    for role, text in zip(roles, texts):
        body = text.rstrip(BLANKS)
        known = (role, text) in seen
        seen.add((role, text))
        out.append("blank" if not body else "duplicate" if known else "" if body[-1] in ".!?" else "truncated")
    return out


class _Table:
    """Lowest cost of finishing from each cell (turns read, places filled) of the alignment to (user assistant)+.

    A row holds the cells of one number of turns read; cell ``low + d`` has d more places filled than turns read.
    """

    def __init__(self, turns: str, most: int):
        self.turns, self.low = turns, most // DELETE + 1
        self.shift = np.arange(-self.low, most // INSERT + 3)
        end = len(turns) + self.shift
        last = self._with_inserts(np.where((end >= 2) & (end % 2 == 0), 0, _FAR), len(turns))
        self.kept = {len(turns): last}
        self.first = len(turns)
        self.rows = [last]
        for stop in range(len(turns), 0, -SEGMENT):
            self._load(max(stop - SEGMENT, 0), stop)
            self.kept[self.first] = self.rows[0]

    def _with_inserts(self, row: np.ndarray, i: int) -> np.ndarray:
        slope = INSERT * self.shift
        row = np.minimum.accumulate((row + slope)[::-1])[::-1] - slope
        return np.where(i + self.shift < 0, _FAR, row)

    def _load(self, start: int, stop: int) -> None:
        """Compute the rows from ``start`` to ``stop``, of which the last one is kept."""
        rows = [self.kept[stop]]
        for i in range(stop - 1, start - 1, -1):
            after = rows[-1]
            deleted = np.concatenate([[_FAR], after[:-1]]) + DELETE
            if self.turns[i] != "-":
                own = [self.place_cost(i, j) for j in (0, 1)]
                odd = (i + self.shift) & 1
                deleted = np.minimum(deleted, after + np.where(odd, own[1], own[0]))
            rows.append(self._with_inserts(deleted, i))
        self.first, self.rows = start, rows[::-1]

    def place_cost(self, i: int, j: int) -> int:
        """Cost of turn i in place j: its role changed if need be, and 1 for a cut-off text."""
        turn = self.turns[i]
        return (0 if turn.lower() == "ua"[j % 2] else REROLE) + turn.isupper()

    def __call__(self, i: int, j: int) -> int:
        if not self.first <= i < self.first + len(self.rows):
            stop = len(self.turns) - (len(self.turns) - i) // SEGMENT * SEGMENT
            self._load(max(stop - SEGMENT, 0), stop)
        at = j - i + self.low
        return int(self.rows[i - self.first][at]) if 0 <= at < len(self.shift) else _FAR

    def audit(self, i: int) -> str:
        """ASCII-least of the cheapest edits that finish from turn i with no place filled."""
        out, j, n, left = [], 0, len(self.turns), self(i, 0)
        while i < n or left:
            if i < n and self(i + 1, j) + DELETE == left:
                edit, i = "D", i + 1
            elif self(i, j + 1) + INSERT == left:
                edit, j = "I", j + 1
            else:
                edit = "K" if self.turns[i].lower() == "ua"[j % 2] else "R"
                i, j = i + 1, j + 1
            out.append(edit)
            left = self(i, j)
        return "".join(out)


@lru_cache(maxsize=20_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits (Delete, Insert, Keep, Rerole) that make a conversation sound.

    Every turn is one character: ``-`` if it must go, else the initial of its role
    (``x``: neither system, user nor assistant), a capital if its text is cut off.
    Of equally cheap repairs the one whose edits come first in ASCII order wins.
    """
    kept = [t for t in turns if t != "-"]
    plain = (DELETE * (len(turns) - len(kept)) + sum(t.isupper() + REROLE * (t.lower() != "ua"[j % 2]) for j, t in enumerate(kept))
             + INSERT * (len(kept) % 2 if kept else 2))
    table = _Table(turns, min(plain, DELETE * len(turns)))
    # Each start: the edits that come before the pairs, and what they cost with all that follows.
    starts = [(table(0, 0), "")]
    # A system turn stays only in front, so all turns before it go; of equally cheap ones the last comes first in order.
    opened = [(DELETE * i + turns[i].isupper() + table(i + 1, 0), -i)
              for i in range(min(len(turns), table.low)) if turns[i].lower() == "s"]
    if opened:
        cost, first = min(opened)
        starts.append((cost, "D" * -first + "K"))
    best = min(DELETE * len(turns), *(cost for cost, _ in starts))
    audits = [edits + table.audit(len(edits)) for cost, edits in starts if cost == best]
    if DELETE * len(turns) == best:
        audits.append("D" * len(turns))
    return best, min(audits)


def repaired_turns(audit: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    """The conversation after the edits of an audit."""
    out, i, place = [], 0, 0
    for edit in audit:
        if edit == "D":
            i += 1
            continue
        if edit == "I":
            out.append({"role": ROLES[place % 2], "text": ""})
        else:
            out.append({"role": roles[i] if edit == "K" else ROLES[place % 2], "text": texts[i]})
            i += 1
        # A leading system turn fills no place of the user and assistant pairs.
        place += not out[-1]["role"].startswith("s")
    return out


def examine(turns: list[int | None], roles: list[str], texts: list[str]) -> dict:
    """Faults and cheapest repair of one conversation, its turns in order."""
    found = faults(roles, texts)
    initials = [role[:1] for role in roles]
    signs = ["-" if fault in ("blank", "duplicate") else initial if initial in ROLE_INITIALS else "x"
             for fault, initial in zip(found, initials)]
    cost, audit = cheapest_repair("".join(sign.upper() if fault == "truncated" else sign for sign, fault in zip(signs, found)))
    numbers = {t for t in turns if t is not None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{name: found.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": repaired_turns(audit, roles, texts)}


def repair_conversations(turns: DataFrame, known: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults, cheapest edits and repaired turns of every conversation.

    Turns are taken by number (null first), then role and text. Blank turns and
    repeated ones (role and text seen earlier) must go; a cut-off text that stays
    costs 1, another role or an inserted empty turn 2, a deletion 3. Returns
    ``id_col``, gaps (numbers missing between the first and the last turn), blank,
    duplicate, truncated, illegal (neighbours whose roles cannot follow each
    other), cost, audit (D, I, K or R per edit) and repaired (role and text of each turn).

    ``known`` may name further conversations in a column of the same name; those
    without turns are sound and empty. A null role or text counts as empty, turns
    with a null id form one conversation, and other columns are not read. One task
    holds a whole conversation.
    """
    row = F.struct(F.col(turn_col).cast("bigint").alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                   F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = turns.select(F.col(id_col).alias("id"), row.alias("row"))
    if known is not None:
        kind = "struct<turn: bigint, role: string, text: string>"
        rows = rows.unionByName(known.select(F.col(id_col).alias("id"), F.lit(None).cast(kind).alias("row")))
    grouped = rows.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("rows")
            bounds, fields = rows.offsets.to_pylist(), [rows.values.field(name).to_pylist() for name in ("turn", "role", "text")]
            results = [examine(*(field[start:end] for field in fields)) for start, end in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(results, _RESULT)], ["id", "result"])

    kind = grouped.schema["id"].dataType.simpleString()
    return grouped.mapInArrow(repair, f"id {kind}, result {RESULT}").select(F.col("id").alias(id_col), "result.*")
