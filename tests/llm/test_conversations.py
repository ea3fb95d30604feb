"""Repair of conversations against a plain search for the cheapest edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from transloom.llm.conversations import repair_conversations, summarise_repairs

WHITE = " \t\n\x0b\x0c\r"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _repair(turns: list[tuple]) -> tuple:
    """Summary of one conversation, from all ways to edit it."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", hashlib.sha256((t[2] or "").encode()).hexdigest()))
    said, faults, seen = [(r or "", x or "") for _, r, x in turns], [], set()
    for turn in said:
        end = turn[1].rstrip(WHITE)
        faults.append("blank" if not end else "duplicate" if turn in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add(turn)

    @lru_cache(None)
    def best(i: int, state: str, inserted: int) -> tuple:
        ways = [(0, "", ())] if i == len(said) and state in ("", "a") else []
        if inserted < 3:
            for name in ("user", "assistant"):
                if (state, name[0]) in FOLLOWS:
                    cost, edits, lines = best(i, FOLLOWS[state, name[0]], inserted + 1)
                    ways.append((cost + 2, "I" + edits, (name + ":", *lines)))
        if i < len(said):
            role, text = said[i]
            cost, edits, lines = best(i + 1, state, 0)
            ways.append((cost + 3, "D" + edits, lines))
            if faults[i] not in ("blank", "duplicate"):
                for name, price, edit in ((role, 0, "K"), ("user", 2, "R"), ("assistant", 2, "R")):
                    if (state, name[:1]) in FOLLOWS:
                        cost, edits, lines = best(i + 1, FOLLOWS[state, name[:1]], 0)
                        ways.append((cost + price + (faults[i] == "truncated"), edit + edits, (f"{name}:{text}", *lines)))
        return min(ways, default=(1 << 30, "", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block_turns", [4096, 4])
def test_repairs_are_the_cheapest_and_least(spark, block_turns):
    rng = random.Random(block_turns)
    rows = []
    for conv in range(400):
        for _ in range(rng.choice((1, 2, 3, 5, 9, 30))):
            text = rng.choice(["", " \t", None, "Fine.", "Really?", "cut", "cut off \n", f"Turn {rng.random()}.", f"Other {rng.random()}"])
            rows.append((conv if conv else None, rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]), text, "x", 1))
    expected = defaultdict(list)
    for conv, *turn, _, _ in rows:
        expected[conv].append(tuple(turn))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, edit int").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in summarise_repairs(repair_conversations(table, block_turns)).collect()}
    assert got == {conv: _repair(turns) for conv, turns in expected.items()}


def test_one_very_long_conversation(spark):
    """Spread over many blocks: every turn comes back once, and roles alternate."""
    rng = random.Random(7)
    rows = [("c", i, rng.choice(["user", "assistant"]), f"Turn {i}.") for i in range(5000)]
    table = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string").repartition(4)
    found = repair_conversations(table, 256).orderBy("place", "step").collect()
    assert [r.turn for r in found if r.edit != "I"] == list(range(5000))
    left = [r.role[0] for r in found if r.edit != "D"]
    assert "".join(left) == "ua" * (len(left) // 2)


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert summarise_repairs(repair_conversations(nothing)).count() == 0
