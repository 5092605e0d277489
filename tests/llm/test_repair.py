"""Conversation repair against a search over all edits, on invented turns."""

import heapq
import itertools
import random

import pytest

import tessera.llm.conversation_repair as repair
from tessera.llm.jobs import repair_digests

TURNS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(turns, faults):
    """The least cost, its first audit and the repaired turns, by trying every edit at every place."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, seen, told = heapq.heappop(heap)
        if i == len(turns) and seen in ("", "ua"):
            return cost, audit, list(told)
        if (i, seen) in done:
            continue
        done.add((i, seen))

        def step(more, edit, place, role, text):
            after = {"s": "s" * (seen == ""), "u": "u" * (seen != "u"), "a": "ua" * (seen == "u")}.get(role[:1])
            if after:
                heapq.heappush(heap, (cost + more, audit + edit, place, after, (*told, (role, text))))

        for role in ("user", "assistant"):
            step(2, "I", i, role, "")
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, seen, told))
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                step(cut, "K", i + 1, role, text)
                for new in ("user", "assistant"):
                    step(2 + cut, "R", i + 1, new, text)


def faults_of(turns):
    found = []
    for i, (_, text) in enumerate(turns):
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not end else "duplicate" if turns[i] in turns[:i] else "" if end in ".!?" else "truncated")
    return found


@pytest.mark.parametrize("block_turns", [3, 512])
def test_repairs_cost_no_more_than_any_others(spark, monkeypatch, block_turns):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block_turns)
    pick, rows, expected = random.Random(5), [], {}
    for conv in range(80):
        n = pick.randrange(1, 11)
        turns = [(pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice(["Yes.", "No", "", " \n", f"{i}!", f"{i}"])) for i in range(n)]
        rows += [(conv, turn, *t, "x") for turn, t in enumerate(turns)]
        faults = faults_of(turns)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        expected[conv] = (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *cheapest(turns, faults))
    pick.shuffle(rows)
    found = {}
    for r in repair.repair_conversations(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "part").collect():
        old = found.get(r.conv_id, (0, 0, 0, 0, 0, "", []))
        new = (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.turns])
        assert r.gaps == 0
        found[r.conv_id] = tuple(a + b for a, b in zip(old, new))
    assert found == expected


def test_long_runs_take_their_moves_from_powers():
    kinds = [("u", 1), ("x", 1000), ("a+", 1), ("u", 37)]
    one_by_one = repair.moves_over([(kind, 1) for kind, n in kinds for _ in range(n)])
    assert repair.moves_over(kinds) == one_by_one


def test_repair_of_odd_turns(spark):
    """Null roles, texts, numbers and ids, a row stored thrice, gaps, and no rows at all."""
    rows = [(1, 4, "user", "Hi.", None), (1, 9, "assistant", "Yes.", None), (1, None, None, None, None), (None, 0, "user", "a?", "x")] + [(2, 0, "user", "x.", None)] * 3
    table = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r for r in repair_digests(table).collect()}
    assert (found[1].gaps, found[1].blank, found[1].audit, found[1].cost) == (4, 1, "DKK", 3)
    assert (found[2].duplicate, found[2].illegal, found[2].audit) == (2, 2, "KDDI")
    assert found[None].audit == "KI" and len(found) == 3
    assert repair_digests(table.limit(0)).count() == 0
