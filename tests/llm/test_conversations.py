"""Conversation repair against a plain search over all edits, on chat turns made up for the test."""

import heapq
import random

import pytest

from cellspark.llm import conversations


def by_hand(turns):
    """Cheapest, then ASCII-least edits, by a search over whole paths in that order."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    paths, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, state = heapq.heappop(paths)
        if at == len(turns) and state in ("", "a"):
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        other = "a" if state == "u" else "u"
        heapq.heappush(paths, (cost + 2, audit + "I", at, other))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(paths, (cost + 3, audit + "D", at + 1, state))
            if fault in "03":
                extra = int(fault == "3")
                heapq.heappush(paths, (cost + 2 + extra, audit + "R", at + 1, other))
                if role in follows[state]:
                    heapq.heappush(paths, (cost + extra, audit + "K", at + 1, role))


@pytest.mark.parametrize("width", [1, 3, 32])
def test_edits_are_the_cheapest_and_least(monkeypatch, width):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", width)
    draw = random.Random(width)
    assert conversations.cheapest_edits("") == (0, "")
    for _ in range(800):
        turns = [draw.choice("uuuaaas-") + draw.choice("0000123") for _ in range(draw.randint(1, 14))]
        assert conversations.cheapest_edits("".join(turns)) == by_hand(turns)


def test_long_conversations_take_linear_time():
    draw = random.Random(1)
    cost, audit = conversations.cheapest_edits("".join(draw.choice("uuuaaas-") + draw.choice("0000123") for _ in range(20_000)))
    assert cost > 10_000 and len(audit) >= 20_000


@pytest.mark.parametrize("block", [2, 256])
def test_repaired_turns(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (1, 4, "user", "Go on"),
            (1, 4, "user", "Go on"), (2, 5, "assistant", "Alone!"), (3, 0, "user", " \t"), (4, None, None, None), (4, 3, "tool", "x."),
            (None, 1, "user", "No id."), (5, 0, "user", "One."), (5, 3, "user", "Two."), (5, 7, "assistant", "Three.")]
    frame = spark.createDataFrame([(*r, "own", 1) for r in rows], "conv_id int, turn int, role string, text string, audit string, block int")
    got = {}
    for r in conversations.repair(frame).orderBy("conv_id", "block").collect():
        audit, turns, _ = got.get(r.conv_id, ("", [], None))
        got[r.conv_id] = (audit + r.audit, turns + [(t.role, t.text) for t in r.turns],
                          (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost))
    assert got[1] == ("KKKDD", [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hello.")], (1, 0, 1, 1, 1, 6))
    assert got[2] == ("IK", [("user", ""), ("assistant", "Alone!")], (0, 0, 0, 0, 0, 2))
    assert got[3] == ("D", [], (0, 1, 0, 0, 0, 3))
    assert got[4] == ("DD", [], (0, 1, 0, 0, 1, 6))
    assert got[None] == ("KI", [("user", "No id."), ("assistant", "")], (0, 0, 0, 0, 0, 2))
    assert got[5] == ("KIKK", [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "Three.")], (5, 0, 0, 0, 1, 2))


def test_empty_table(spark):
    assert conversations.repair(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
