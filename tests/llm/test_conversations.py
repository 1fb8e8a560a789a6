"""Repaired conversations against a search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from tastemap.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, cost string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _best(rows):
    """Cheapest and ASCII-least audit with its lines, over every sequence of edits."""
    seen, states = set(), {"": (0, "", ())}

    def inserted(states):
        for _ in range(2):
            for state, (cost, audit, lines) in list(states.items()):
                for role in NEXT[state].replace("s", ""):
                    name = {"u": "user", "a": "assistant"}[role]
                    new = (cost + 3, audit + "I", (*lines, f"{name}:"))
                    states[role] = min(states.get(role, new), new)
        return states

    states = inserted(states)
    for role, text in rows:
        shown = text.rstrip(" \t\n\v\f\r")
        gone = not shown or (role, text) in seen
        seen.add((role, text))
        cut, found = 3 * (shown[-1:] not in ".!?"), {}
        for state, (cost, audit, lines) in states.items():
            ways = [(state, (cost + 4, audit + "D", lines))]
            if not gone:
                for wanted in NEXT[state]:
                    name = {"u": "user", "a": "assistant"}.get(wanted)
                    if role[:1] == wanted:
                        ways.append((wanted, (cost + cut, audit + "K", (*lines, f"{role}:{text}"))))
                    elif name:
                        ways.append(
                            (wanted, (cost + cut + 3, audit + "R", (*lines, f"{name}:{text}"))))
            for end, way in ways:
                found[end] = min(found.get(end, way), way)
        states = inserted(found)
    cost, audit, lines = min(states[x] for x in ("", "a") if x in states)
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def _made_up(seed, size):
    pick = random.Random(seed)
    names = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "yes", "No!", "", " \t\n", None, "Why?\n", "é", *(f"{i}." for i in range(50))]
    turns = [pick.choice([*range(size), None]) for _ in range(size)]
    usual = pick.random() < 0.5
    return [(seed, t, names[i % 2] if usual and pick.random() < 0.9 else pick.choice(names),
             pick.choice(texts), "x") for i, t in enumerate(turns)]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [row for seed in range(400) for row in _made_up(seed, seed % 9)]
    rows += [row for seed in range(1000, 1040) for row in _made_up(seed, 130)]
    rows += [(None, 1, "user", "Hi.", "x"), (5000, 1, "user", "long. " * 300_000, None)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repairs_equal_a_full_search(turns):
    rows, table = turns
    found = {r.conv_id: r for r in conversations.repair_report(
        conversations.repair_conversations(table)).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv_id, got in found.items():
        own = [(-1 if r[1] is None else r[1], r[2] or (" " if r[2] is None else ""),
                " " if r[3] is None else r[3]) for r in rows if r[0] == conv_id]
        own.sort()
        assert (got.cost, got.audit, got.repaired_sha256) == _best([r[1:] for r in own]), own
        initials = [role[:1] for _, role, _ in own]
        pairs = [a + b for a, b in zip(initials, initials[1:])]
        assert got.illegal == sum(x not in ("su", "ua", "au") for x in pairs)
        numbers = {t for t, _, _ in own if t >= 0}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got.blank == sum(not t.strip(" \t\n\v\f\r") for *_, t in own)


def test_conversations_without_turns_are_reported(spark, turns):
    rows, table = turns
    ids = spark.createDataFrame([(7,), (7,), (-1,)], "conv_id long")
    found = conversations.repaired_conversations(table.filter("conv_id = 7"), ids).collect()
    assert sorted(r.conv_id for r in found) == [-1, 7]
    lost = next(r for r in found if r.conv_id == -1)
    assert lost[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversations.repair_conversations(table.limit(0)).count() == 0
