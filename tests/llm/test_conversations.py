"""Conversation repair against a plain restatement of its rules."""

from __future__ import annotations

import hashlib
import random

import pytest
from plain_repairs import plain_repair

from pluvia.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, position string"


def _repaired(turns):
    plans, repaired = conversations.repair_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(repaired).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    return {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, empty)) for r in plans.collect()}


@pytest.mark.parametrize("segment", [3, 1024])
def test_repairs_match_plain_rules(spark, monkeypatch, segment):
    """Made-up chats of random roles and faults; short segments cut most of them."""
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment)
    rng = random.Random(3)
    texts = ["Hello.", "What now?", "cut off", "", " \t", None, "Well! ", "Yes.\n", "é?"]
    rows = [(c, rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "tool", "", None, "user", "assistant"]), rng.choice(texts), "clash") for c in range(60) for _ in range(rng.randint(1, 14))]
    want: dict = {}
    for c, turn, role, text, _ in rows:
        want.setdefault(c, []).append((turn, role, text))
    assert _repaired(spark.createDataFrame([*rows, (None, 1, "user", "lost.", "")], TURNS).repartition(3)) == {c: plain_repair(turns) for c, turns in want.items()}


def test_one_long_conversation_beside_short_ones(spark):
    """A made-up chat of 6,000 turns misses one answer in the middle."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "") for i in range(6001) if i != 3001] + [(2, 0, "user", "Hi.", "")]
    plans, repaired = conversations.repair_conversations(spark.createDataFrame(rows, TURNS))
    found = {r.conv_id: (r.gaps, r.cost, r.audit) for r in plans.collect()}
    assert found[1][:2] == (1, 4) and sorted(found[1][2]) == ["D"] * 2 + ["K"] * 5998
    assert found[2] == (0, 2, "D")
    kept = repaired.where("conv_id = 1").orderBy("place").collect()
    assert [r.role for r in kept] == ["user", "assistant"] * 2999 and [r.place for r in kept] == list(range(5998))


def test_lost_turns_are_inserted():
    """An answer cut from its question is worth an inserted turn only if two deletions cost more."""
    assert conversations.chain_repairs([{"codes": "a", "repairs": conversations.segment_repairs("a")}]) == (2, "D", 0)
    assert conversations.chain_repairs([{"codes": "uua", "repairs": conversations.segment_repairs("uua")}]) == (2, "DKK", 1)


def test_empty_table(spark):
    plans, repaired = conversations.repair_conversations(spark.createDataFrame([], TURNS))
    assert plans.count() == repaired.count() == conversations.conversation_digests(repaired).count() == 0
