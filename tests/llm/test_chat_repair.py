"""Conversation repair against a search through all edits.  All chat turns are made up for the test."""

from __future__ import annotations

import random
from itertools import product

import pytest

from tillflow.llm import chat_repair
from tillflow.llm.chat_repair import Edit, cheapest_audit

CONVERSATION = "conv_id bigint, turn bigint, role string, text string, id int, audit string"
NAMES = {"s": "system", "u": "user", "a": "assistant", " ": " "}


def _legal(roles: str) -> bool:
    rest = roles.removeprefix("s")
    return not roles or (len(rest) > 0 and rest == "ua" * (len(rest) // 2))


def _every_repair(turns, inserts: int):
    """All (cost, audit) of repairs with at most ``inserts`` turns in a row inserted, found without states."""
    added = [tuple("I" * n) for n in range(inserts + 1)]
    edits = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for _, fault in turns]
    for choice in product(*edits):
        for gaps in product(added, repeat=len(turns) + 1):
            audit, roles, cost = "", [[]], 0
            for i, gap in enumerate(gaps):
                for _ in gap:
                    audit, cost = audit + "I", cost + 3
                    roles = [r + [x] for r in roles for x in "ua"]
                if i < len(turns):
                    initial, fault = turns[i]
                    edit = choice[i]
                    audit += edit[0]
                    cost += {"D": 4, "K": 0, "R": 3}[edit[0]] + (3 if fault == "truncated" and edit != "D" else 0)
                    if edit != "D":
                        roles = [r + [edit[1] if edit[0] == "R" else initial] for r in roles]
            if any(_legal("".join(r)) for r in roles):
                yield cost, audit


def test_audits_are_the_cheapest_and_then_the_least():
    draw = random.Random(11)
    for _ in range(120):
        turns = [(draw.choice("suaua "), draw.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(draw.randrange(4))]
        assert cheapest_audit(turns) == min(_every_repair(turns, 2)), turns


def test_comparing_audits_spells_out_nothing_but_equals_text_order(monkeypatch):
    for modulus in (chat_repair._MODULUS, 3):  # nearly all hashes collide with the second
        monkeypatch.setattr(chat_repair, "_MODULUS", modulus)
        draw = random.Random(modulus)
        edits = [Edit()]
        for _ in range(400):
            edits.append(Edit(draw.choice(edits[-20:]), draw.choice("DIKR")))
        for _ in range(2000):
            one, two = draw.choice(edits), draw.choice(edits)
            assert one.less_than(two) == (str(one) < str(two))
            assert one.same_as(two) == (str(one) == str(two))


def test_a_long_conversation_is_repaired_whole():
    turns = [("u" if i % 2 == 0 else "a", "") for i in range(20_000)]
    del turns[10_001]
    cost, audit = cheapest_audit(turns)
    assert cost == 3 and audit.count("I") == 1 and len(audit) == 20_000


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, None, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "assistant", " \t"),
        (1, 5, "assistant", "It is"),
        (1, 6, "user", None),
        (2, 3, None, None),
        (3, 0, "assistant", "Hi!"),
        (None, 0, "user", "No number."),
    ]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], CONVERSATION)
    found = {row.conv_id: row for row in chat_repair.repair_conversations(table).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 2, 1, 1, 2)
    assert (one.cost, one.audit) == (15, "KKDDKD")
    assert [tuple(t) for t in one.turns] == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "It is")]
    assert (found[2].cost, found[2].audit, found[2].turns) == (4, "D", [])
    assert (found[3].audit, [tuple(t) for t in found[3].turns]) == ("IK", [("user", ""), ("assistant", "Hi!")])
    assert found[None].audit == "KI"
    assert chat_repair.repair_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize(("text", "fault"), [("", "blank"), (" \x0b\r", "blank"), (" ", "truncated"), ("Yes. \n", ""), ("Yes.)", "truncated")])
def test_first_fault_of_a_text(text, fault):
    assert chat_repair.faults([("user", text)]) == [fault]
