"""Repair of conversations against all possible repairs, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from railspark.llm import conversations
from tests.llm import plain

SCHEMA = "conv_id long, turn int, role string, text string, cost string, parts int, place int"
ROLES = ("user", "assistant", "system", "tool", "", None)
SAID = ("Yes.", "No!", "Why?", "cut of", "", " \n", None, "Yes.  ")


@pytest.fixture(scope="module")
def turns():
    draw = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(draw.randint(0, 4)):
            role = draw.choice(ROLES) if draw.random() < 0.4 else ROLES[turn % 2]
            number = draw.choice((turn, turn * 2, None, 1 << 40 if conv < 3 else turn))
            rows.append((conv if conv else None, number if number != 1 << 40 else 2**31 - 1, role, draw.choice(SAID)))
    return rows + rows[:5]


def repaired(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)
    plans = conversations.plan_repairs(df)
    fixed = conversations.apply_repairs(df, plans)
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(fixed).collect()}
    found = {r.conv_id: r for r in plans.collect()}
    return found, digests, fixed


def test_cheapest_repair(spark, turns):
    found, digests, _ = repaired(spark, turns)
    by_conv = defaultdict(list)
    for conv, turn, role, text in turns:
        by_conv[conv].append((turn, " " if role is None else role, " " if text is None else text))
    assert found.keys() == by_conv.keys()
    for conv, own in by_conv.items():
        rows, row = plain.turn_faults(own), found[conv]
        cost, audit, out = min(plain.repairs(rows))
        assert (row.cost, row.audit) == (cost, audit), rows
        assert [row.blank, row.duplicate, row.truncated] == [sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")]
        numbers = {t[0] for t in own} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        text = "\n".join(f"{role}:{text}" for role, text in out)
        assert digests.get(conv, plain.sha("")) == hashlib.sha256(text.encode()).hexdigest()


def test_long_conversations_are_repaired_in_parts(spark):
    """A thousand turns, some of them wrong, with numbers that leave a gap."""
    rows = [(1, i + 5000 * (i > 600), ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1100)]
    rows[511] = (1, 511, "assistant", "")
    rows[700] = (1, 5700, "assistant", "Turn 700.")
    found, digests, fixed = repaired(spark, rows)
    row = found[1]
    assert (row.gaps, row.blank, row.illegal, row.cost, len(row.parts)) == (5000, 1, 2, 5, 4)
    assert row.audit == "K" * 510 + "DD" + "K" * 188 + "R" + "K" * 399
    assert fixed.count() == 1098
    kept = [f"{r[2]}:{r[3]}" for r in rows if r[1] not in (510, 511)]
    kept[698] = "user:Turn 700."
    assert digests[1] == plain.sha("\n".join(kept))


def test_joining_parts_changes_nothing():
    """One run of turns repaired as a whole and in parts of every length."""
    draw = random.Random(5)
    for _ in range(50):
        turns = [draw.choice("sua-") + draw.choice("--bdt") for _ in range(12)]
        whole = conversations._joined([conversations.lightest_repairs("".join(turns))])
        for size in range(1, 12):
            parts = [conversations.lightest_repairs("".join(turns[i : i + size])) for i in range(0, 12, size)]
            assert conversations._joined(parts) == whole


def test_no_turns(spark):
    found, digests, fixed = repaired(spark, [])
    assert not found and not digests and fixed.isEmpty()
