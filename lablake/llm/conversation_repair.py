"""Repairing the order of roles in damaged conversations with the cheapest edits.

A whole conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing.  Turns can be kept, given the other role or
deleted, and empty ones inserted.  A dynamic program finds the cheapest edits
from the last turn to the first.  Its audits, the strings of edits, are linked
nodes: an edit in front of the audit of what follows it, so states share what
they have in common.  Each node knows the nodes 1, 2, 4, ... edits further on and
a rolling hash of the edits up to there.  Audits of equal cost are compared at
their first difference, which these hashes find in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# What keeping a turn that breaks off adds.
TRUNCATED_COST = 1
# For each state, the initials that may come next and the states they lead to.
# A conversation may end in START and after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

_BASE, _PRIME = 0x1F3D5B79, (1 << 61) - 1
_POWERS = [_BASE]

BLANKS = " \t\n\v\f\r"
SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired string")


class Audit:
    """An edit followed by another audit; `jumps` and `hashes` reach 1, 2, 4, ... edits ahead."""

    __slots__ = ("edit", "rest", "length", "jumps", "hashes")

    def __init__(self, edit: str, rest: Audit | None):
        self.edit, self.rest = edit, rest
        self.length = 1 + (rest.length if rest else 0)
        self.jumps, self.hashes = [rest], [ord(edit)]
        k = 0
        while (middle := self.jumps[k]) is not None and middle.length >= 1 << k:
            while len(_POWERS) <= k:
                _POWERS.append(_POWERS[-1] * _POWERS[-1] % _PRIME)
            self.hashes.append((self.hashes[k] * _POWERS[k] + middle.hashes[k]) % _PRIME)
            self.jumps.append(middle.jumps[k])
            k += 1

    def edits(self, most: int | None = None) -> str:
        """The first `most` edits, or all."""
        found, node = [], self
        while node is not None and (most is None or len(found) < most):
            found.append(node.edit)
            node = node.rest
        return "".join(found)


def precedes(a: Audit | None, b: Audit | None) -> bool:
    """Whether audit `a` is less than `b` in ASCII order."""
    first, second, common = a, b, 0
    while a is not b and a is not None and b is not None:
        k = min(len(a.hashes), len(b.hashes)) - 1
        while k >= 0 and a.hashes[k] != b.hashes[k]:
            k -= 1
        if k < 0:
            break
        a, b, common = a.jumps[k], b.jumps[k], common + (1 << k)
    if common:
        # Equal hashes don't prove equal edits.
        left, right = first.edits(common), second.edits(common)
        if left != right:
            return left < right
    if a is b or b is None:
        return False
    return a is None or a.edit < b.edit


class Turn(NamedTuple):
    """A turn's role and text, and its fault: blank, duplicate, truncated or none."""

    role: str
    text: str
    fault: str | None


def judged(turns: Sequence[tuple[str, str]]) -> list[Turn]:
    """Turns (role, text) with the first fault that each has."""
    seen, found = set(), []
    for role, text in turns:
        inside = text.rstrip(BLANKS)
        fault = ("blank" if not inside else "duplicate" if (role, text) in seen
                 else "truncated" if inside[-1] not in ".!?" else None)
        seen.add((role, text))
        found.append(Turn(role, text, fault))
    return found


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, str]:
    """The least cost of a repair, and of the audits with that cost the least in ASCII order."""
    Plan = tuple[int, Audit | None]
    better = lambda new, old: old is None or new[0] < old[0] or new[0] == old[0] and precedes(new[1], old[1])
    after: dict[int, Plan | None] = {state: (0, None) if state in ENDS else None for state in NEXT}
    for turn in (*reversed(turns), None):
        # Turns may be inserted before what follows; each costs something, so a few rounds settle it.
        changed = True
        while changed:
            changed = False
            for state, following in NEXT.items():
                for initial, then in following.items():
                    if initial in ROLES and after[then] is not None:
                        plan = after[then][0] + COSTS[INSERT], Audit(INSERT, after[then][1])
                        if better(plan, after[state]):
                            after[state], changed = plan, True
        if turn is None:
            break
        here: dict[int, Plan | None] = {}
        stays = TRUNCATED_COST if turn.fault == "truncated" else 0
        for state, following in NEXT.items():
            options = [(DELETE, state, COSTS[DELETE])]
            if turn.fault not in ("blank", "duplicate"):
                for initial, then in following.items():
                    if turn.role[:1] == initial:
                        options.append((KEEP, then, COSTS[KEEP] + stays))
                    elif initial in ROLES:
                        options.append((REROLE, then, COSTS[REROLE] + stays))
            here[state] = None
            for edit, then, cost in options:
                if after[then] is not None:
                    plan = after[then][0] + cost, Audit(edit, after[then][1])
                    if better(plan, here[state]):
                        here[state] = plan
        after = here
    cost, audit = after[START]
    return cost, audit.edits() if audit else ""


def repaired(turns: Sequence[Turn], audit: str) -> Iterator[str]:
    """`role:text` of each turn after the edits of `audit`."""
    state, rest = START, iter(turns)
    for edit in audit:
        turn = next(rest) if edit != INSERT else Turn("", "", None)
        if edit == DELETE:
            continue
        initial = turn.role[:1] if edit == KEEP else "a" if state == USER else "u"
        state = NEXT[state][initial]
        yield f"{turn.role if edit == KEEP else ROLES[initial]}:{turn.text}"


def repair(turns: Sequence[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest edits and repaired text of one conversation's turns (turn, role, text), in order."""
    numbers = {n for n, _, _ in turns if n is not None}
    found = judged([(role, text) for _, role, text in turns])
    count = lambda fault: sum(t.fault == fault for t in found)
    cost, audit = cheapest_edits(found)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": count("blank"), "duplicate": count("duplicate"), "truncated": count("truncated"),
        "illegal": sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in zip(found, found[1:], strict=False)),
        "cost": cost, "audit": audit, "repaired": "\n".join(repaired(found, audit))}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True)


def _repaired_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, size = [], 0
    for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
        found.append({"conv_id": conv_id} | repair([row[1:] for row in rows if row[2] is not None]))
        size += len(found[-1]["repaired"])
        if size > 1 << 22 or len(found) >= 10_000:
            yield _batch(found)
            found, size = [], 0
    if found:
        yield _batch(found)


def _batch(found: list[dict]) -> pa.RecordBatch:
    text = ("audit", "repaired")
    return pa.RecordBatch.from_pylist(found, pa.schema([(c, pa.string() if c in text else pa.int64()) for c in found[0]]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: its faults, the cost and audit of its cheapest repair, and the repaired text.

    `turns` has conv_id, turn, role and text; other columns are ignored.  A
    conversation's turns are taken by turn, null first, and those with the same
    number by role and text.  A null text counts as empty.  A row with a null
    role is no turn; it only makes sure that its conversation gets a row.  A
    null conv_id is a conversation of its own.  `repaired` has a line
    `role:text` for each turn.

    Turns are sorted within the partitions and read one conversation at a time,
    so memory is bounded by the longest one, whose text is a result anyway.
    """
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", F.coalesce("text", F.lit("")).alias("text")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text") \
        .mapInArrow(_repaired_batches, SCHEMA)
