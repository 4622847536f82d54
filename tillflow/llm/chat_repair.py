"""Repairing the structure of conversations at the least cost, with an audit.

A sound conversation is empty or has an optional system turn and then user and
assistant turns by turns.  Each turn is kept (K), given another role (R) or
deleted (D), and empty turns may be inserted (I).  The letters of all edits, in
order, are the audit; of equally cheap audits the least in ASCII order is taken.

The search goes through the turns once and keeps the best audit for each state of
the repaired conversation.  Audits share their beginnings: each is the last of a
chain of linked edits.  An edit knows the edits 1, 2, 4, ... places before it and a
rolling hash of all letters up to it, so two audits are compared by jumping to the
place where they part, without spelling them out.  Two audits with equal hashes are
only taken as equal once their letters have been compared.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; keeping a turn is free, leaving it truncated is not

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_LAST_VISIBLE = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
_MODULUS, _BASE = (1 << 61) - 1, 1_000_003

# States of a repaired conversation: nothing yet, system, user, assistant.  It may end in the first and the last.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {(_EMPTY, "s"): _SYSTEM, (_EMPTY, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_WANTED = ["user", "user", "assistant", "user"]
_ENDS = (_EMPTY, _ASSISTANT)
_LEGAL = {"su", "ua", "au"}


class Edit:
    """The last edit of an audit."""

    __slots__ = ("before", "digest", "length", "letter")

    def __init__(self, previous: Edit | None = None, letter: str = ""):
        self.letter = letter
        if previous is None:
            self.length, self.digest, self.before = 0, 0, ()
            return
        self.length = previous.length + 1
        self.digest = (previous.digest * _BASE + ord(letter)) % _MODULUS
        before = [previous]
        while len(before[-1].before) >= len(before):
            before.append(before[-1].before[len(before) - 1])
        self.before = tuple(before)

    def __str__(self) -> str:
        letters, at = [], self
        while at.length:
            letters.append(at.letter)
            at = at.before[0]
        return "".join(reversed(letters))

    def back_to(self, length: int) -> Edit:
        """The audit's first ``length`` letters."""
        at = self
        while at.length > length:
            at = at.before[(at.length - length).bit_length() - 1]
        return at

    def same_as(self, other: Edit) -> bool:
        if self.length != other.length or self.digest != other.digest:
            return False
        one = self
        while one is not other:  # equal hashes are no proof
            if one.letter != other.letter:
                return False
            one, other = one.before[0], other.before[0]
        return True

    def less_than(self, other: Edit) -> bool:
        """Whether this audit comes before the other one in ASCII order."""
        length = min(self.length, other.length)
        one, two = self.back_to(length), other.back_to(length)
        if one.same_as(two):
            return self.length < other.length
        for jump in reversed(range(len(one.before))):
            if jump < len(one.before) and not one.before[jump].same_as(two.before[jump]):
                one, two = one.before[jump], two.before[jump]
        return one.letter < two.letter


def _offer(best: dict[int, tuple[int, Edit]], state: int, cost: int, previous: Edit, letter: str) -> bool:
    """Takes an audit for a state if it beats the one that is there."""
    known = best.get(state)
    if known and known[0] < cost:
        return False
    edit = Edit(previous, letter)
    if known and known[0] == cost and not edit.less_than(known[1]):
        return False
    best[state] = cost, edit
    return True


def _insert(best: dict[int, tuple[int, Edit]]) -> None:
    """Adds audits that insert turns here."""
    waiting = sorted(best, key=lambda state: best[state][0])
    while waiting:
        state = waiting.pop(0)
        cost, edit = best[state]
        following = _NEXT[state, _WANTED[state][0]]
        if _offer(best, following, cost + INSERT, edit, "I"):
            waiting.append(following)


def cheapest_audit(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cost and the letters of the best repair, for turns given as the first letter of the role and the fault."""
    best = {_EMPTY: (0, Edit())}
    for initial, fault in turns:
        _insert(best)
        after: dict[int, tuple[int, Edit]] = {}
        for state, (cost, edit) in best.items():
            _offer(after, state, cost + DELETE, edit, "D")
            if fault in ("blank", "duplicate"):
                continue
            kept = cost + (TRUNCATED if fault else 0)
            if (state, initial) in _NEXT:
                _offer(after, _NEXT[state, initial], kept, edit, "K")
            _offer(after, _NEXT[state, _WANTED[state][0]], kept + REROLE, edit, "R")
        best = after
    _insert(best)
    ends = {}
    for state in _ENDS:
        if state in best and (not ends or best[state][0] <= min(ends)):
            cost, edit = best[state]
            if cost not in ends or edit.less_than(ends[cost]):
                ends[cost] = edit
    cost = min(ends)
    return cost, str(ends[cost])


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn, given as role and text: ``blank``, ``duplicate``, ``truncated`` or none."""
    found, seen = [], set()
    for turn in turns:
        last = _LAST_VISIBLE.search(turn[1]) if _VISIBLE.search(turn[1]) else None
        found.append("blank" if not last else "duplicate" if turn in seen else "" if last[1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def repaired(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit."""
    state, result, rest = _EMPTY, [], iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        role = role if letter == "K" else _WANTED[state]
        result.append((role, text))
        state = _NEXT[state, role[0]]
    return result


_RESULT = (
    "struct<gaps:bigint,blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,"
    "turns:array<struct<role:string,text:string>>>"
)


def _repair(numbered: list[dict]) -> dict:
    numbers = [row["turn"] for row in numbered if row["turn"] is not None]
    turns = [(row["role"], row["text"]) for row in numbered]
    fault = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_audit(list(zip(initials, fault, strict=True)))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{name: fault.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "turns": [{"role": role, "text": text} for role, text in repaired(turns, audit)],
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): what was wrong, the cost and the
    audit of the repair, and the repaired ``turns``.

    Turns are taken by number, those without one first, and of one number by role and text.  A null role or text counts
    as one space.  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles cannot follow each other, and
    ``blank``, ``duplicate`` and ``truncated`` the turns with that first fault.  Blank and duplicate turns are always
    deleted.  A conversation is repaired as a whole, so it has to fit into a task; further columns are left out."""

    @F.arrow_udf(_RESULT)
    def repair(conversations: pa.Array) -> pa.Array:
        kind = pa.struct([*((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                          ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
        return pa.array([_repair(conversation.as_py()) for conversation in conversations], kind)

    space = F.lit(" ")
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("all"))
    return grouped.select("conv_id", repair("all").alias("repair")).select("conv_id", "repair.*")
