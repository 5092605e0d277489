"""Find faults in conversations and repair them with the cheapest edits."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.llm.common import stored
from tessera.session import ship_package

BLOCK_TURNS = 512
SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

#: A repaired conversation is empty, or an optional system turn and then pairs of a user and an
#: assistant turn. States: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_ENDING = ("", INSERT * 2, INSERT, "")
#: Of each state before and each after some turns: the least cost and, of equally cheap edits, the
#: first in the alphabet. None where no edits lead from one to the other.
Moves = tuple[tuple[tuple[int, str] | None, ...], ...]


def joined(first: Moves, then: Moves) -> Moves:
    """The moves over two stretches of turns, one after the other."""
    return tuple(
        tuple(min(((a[0] + b[0], a[1] + b[1]) for a, row in zip(before, then) if a and (b := row[after])), default=None) for after in range(4))
        for before in first
    )


@lru_cache(maxsize=None)
def moves(kind: str, power: int = 0) -> Moves:
    """The moves over ``2 ** power`` equal turns.

    ``kind`` is ``x`` for a turn that has to go, else the initial of its role (``-`` if it is not
    s, u or a), followed by ``+`` if its text is cut off.
    """
    if power:
        half = moves(kind, power - 1)
        return joined(half, half)
    found: list[list[tuple[int, str] | None]] = [[None] * 4 for _ in range(4)]
    for state in range(4):
        options = [(state, DELETE)]
        if kind != "x":
            for inserted in ("", INSERT):
                after = _NEXT[_NEXT[state]] if inserted else _NEXT[state]
                options += [(after, inserted + REROLE)]
                options += [(after, inserted + KEEP)] if kind[0] == _ROLE[after][0] else []
            options += [(SYSTEM, KEEP)] if kind[0] == "s" and state == START else []
        for after, edits in options:
            cost = sum(COST[e] for e in edits) + TRUNCATED_COST * (kind[-1] == "+" and edits != DELETE)
            found[state][after] = min(filter(None, (found[state][after], (cost, edits))))
    return tuple(map(tuple, found))


def moves_over(kinds: list[tuple[str, int]]) -> Moves:
    """The moves over turns given as runs of equal ones; a run takes one step for each binary digit."""
    found: Moves = tuple(tuple((0, "") if a == b else None for b in range(4)) for a in range(4))
    for kind, n in kinds:
        for power in range(n.bit_length()):
            if n >> power & 1:
                found = joined(found, moves(kind, power))
    return found


def chosen(blocks: list[Moves]) -> list[tuple[int, int, str]]:
    """For each block of a conversation the state before it, the cost and the edits of its cheapest repair."""
    left = [tuple((COST[INSERT] * len(e), e) for e in _ENDING)]  # of each state: what the rest costs
    for block in reversed(blocks):
        left.append(tuple((min(m[0] + rest[0] for m, rest in zip(row, left[-1]) if m), "") for row in block))
    state, found = START, []
    for block, rest in zip(blocks, reversed(left[:-1])):
        cost, edits, after = min((m[0] + r[0], m[1] + r[1], s) for s, (m, r) in enumerate(zip(block[state], rest)) if m)
        found.append((state, cost - rest[after][0] + COST[INSERT] * len(rest[after][1]), edits))
        state = after
    return found


def repaired(turns: list[dict], kinds: list[tuple[str, int]], state: int, edits: str) -> list[dict]:
    """The turns that ``edits`` leave of those not bound to go, with their new roles."""
    told, turns, runs = [], iter(turns), iter(kinds)
    kind, n = next(runs, ("", 0))
    for edit in edits:
        turn = {"text": ""}
        if edit != INSERT:
            while not n:
                kind, n = next(runs)
            n -= 1
            turn = turn if kind == "x" else next(turns)
        if edit == DELETE:
            continue
        state = SYSTEM if edit == KEEP and state == START and kind[0] == "s" else _NEXT[state]
        told.append({"role": turn["role"] if edit == KEEP else _ROLE[state], "text": turn["text"]})
    return told


def _judged(rows: Iterator[dict]) -> dict:
    """Faults, runs and moves of one block, whose rows come in order, behind marks of turns that earlier blocks hold."""
    seen, turns, kinds, numbers = set(), [], [], set()
    found = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "first": None, "last": None}
    for row in rows:
        if row["n"] == 0:
            seen.add(row["mark"])
            continue
        text, initial = row["text"].rstrip(SPACE), row["role"][:1]
        numbers.add(row["turn"])
        kind = (initial if initial in ("s", "u", "a") else "-") + "+" * (text[-1:] not in (".", "!", "?"))
        again = row["n"] - 1
        if not text:
            kind, again = "x", again + 1
            found["blank"] += again
        elif row["mark"] in seen:
            kind, again = "x", again + 1
            found["duplicate"] += again
        else:
            found["duplicate"] += again
            found["truncated"] += kind[-1] == "+"
            turns.append({"role": row["role"], "text": row["text"]})
        seen.add(row["mark"])
        if found["first"] is None:
            found["first"] = initial
        else:
            found["illegal"] += found["last"] + initial not in ("su", "ua", "au")
        found["illegal"] += row["n"] - 1
        found["last"] = initial
        for kind, n in ((kind, 1), ("x", again)) if kind != "x" else (("x", again),):
            if kinds and kinds[-1][0] == kind:
                kinds[-1] = (kind, kinds[-1][1] + n)
            elif n:
                kinds.append((kind, n))
    numbers.discard(None)
    steps = [{"cost": m[0], "edits": m[1]} if m else None for row in moves_over(kinds) for m in row]
    span = {"low": min(numbers, default=None), "high": max(numbers, default=None), "n_numbers": len(numbers)}
    return found | span | {"turns": turns, "kinds": [{"kind": k, "n": n} for k, n in kinds], "moves": steps}


def _planned(blocks: list[dict]) -> Iterator[dict]:
    """Each block's share of its conversation's faults and of the cheapest repair."""
    steps = [[(m["cost"], m["edits"]) if m else None for m in b["moves"]] for b in blocks]
    high, last = None, None
    for place, (block, (state, cost, edits)) in enumerate(zip(blocks, chosen([tuple(tuple(s[i : i + 4]) for i in range(0, 16, 4)) for s in steps]))):
        gaps = 0
        if block["low"] is not None:
            gaps = block["high"] - (block["low"] - 1 if high is None else high) - block["n_numbers"]
            high = block["high"]
        illegal = block["illegal"] + (last is not None and last + block["first"] not in ("su", "ua", "au"))
        last = block["last"]
        yield {k: block[k] for k in ("conv_id", "block", "blank", "duplicate", "truncated")} | {
            "part": place, "gaps": gaps, "illegal": illegal, "cost": cost, "state": state, "audit": edits,
        }


def each_group(schema: pa.Schema, keys: list[str], work: Callable[[Iterator[dict]], Iterator[dict]]):
    """Apply ``work`` to each run of rows that agree in ``keys``, one after the other, as rows stream by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found = (out for _, group in itertools.groupby(rows, lambda r: tuple(r[k] for k in keys)) for out in work(group))
        while some := list(itertools.islice(found, 256)):
            yield pa.RecordBatch.from_pylist(some, schema)

    return run


def map_groups(rows: DataFrame, keys: list[str], order: list[str], work: Callable[[Iterator[dict]], Iterator[dict]], fields: str) -> DataFrame:
    """``work`` over the rows of each group, in ``order``; groups are never held as a whole."""
    schema = to_arrow_schema(rows.sparkSession.createDataFrame([], fields).schema)
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(each_group(schema, keys, work), fields)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of conversations given as rows ``conv_id, turn, role, text``.

    A turn's first fault counts: ``blank`` (only white space), ``duplicate`` (role and text of an
    earlier turn) or ``truncated`` (ends without a stop, question or exclamation mark). ``gaps``
    counts missing turn numbers, ``illegal`` neighbours other than system-user, user-assistant and
    assistant-user, by the roles' initials. Edits keep a turn, give it the role of a user or
    assistant (2), delete it (3; blank ones and duplicates must go) or insert an empty one (2);
    a truncated turn that stays costs 1. They leave nothing, or pairs of a user's and an
    assistant's turn behind at most one system turn.

    One row per conversation and part of it, a part being ``BLOCK_TURNS`` turn numbers: ``conv_id``,
    ``part`` (from 0), the faults, ``cost``, ``audit`` (the edits' initials K, R, D, I; of equally
    cheap ones the first in the alphabet) and ``turns``, the repaired ones. Faults and costs of
    parts add up, audits and turns follow each other. Only costs and audits of a conversation
    ever meet in one task.

    Turns are ordered by number, role and text, nulls first. Null roles and texts count as empty,
    so do their initials, which fit no neighbour. Rows with a null ``conv_id`` make one
    conversation. Other columns are ignored, and an empty table gives an empty result.
    """
    ship_package(turns.sparkSession)
    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("n"))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2**62)))
    rows = rows.withColumn("block", block).withColumn("mark", F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256))

    # A block also gets the marks of its turns that an earlier block holds.
    places = rows.select("conv_id", "mark", "block").distinct()
    first = places.groupBy("conv_id", "mark").agg(F.min("block").alias("first"), F.max("block").alias("last")).filter("first < last")
    again = places.alias("p").join(first.alias("f"), F.expr("p.mark = f.mark AND p.conv_id <=> f.conv_id AND p.block > f.first"))
    again = again.select("p.conv_id", "p.block", "p.mark", F.lit(0).cast("long").alias("n"))

    sizes = "blank long, duplicate long, truncated long, illegal long"
    fields = (
        f"{conv}, block long, {sizes}, first string, last string, low long, high long, n_numbers long, "
        "turns array<struct<role: string, text: string>>, kinds array<struct<kind: string, n: long>>, moves array<struct<cost: long, edits: string>>"
    )

    def judge(group: Iterator[dict]) -> Iterator[dict]:
        row = next(group)
        yield {"conv_id": row["conv_id"], "block": row["block"]} | _judged(itertools.chain([row], group))

    both = rows.withColumn("kind", F.lit(1)).unionByName(again.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    blocks = stored(map_groups(both, ["conv_id", "block"], ["kind", "turn", "role", "text"], judge, fields), "conversation-blocks")
    plan = map_groups(blocks.drop("turns", "kinds"), ["conv_id"], ["block"], lambda g: _planned(list(g)), f"{conv}, block long, part int, gaps long, {sizes}, cost long, state int, audit string")

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("old", "kinds", "state", "audit"))
            told = [repaired(old, [(k["kind"], k["n"]) for k in kinds], state, edits) for old, kinds, state, edits in zip(*columns)]
            kept = batch.select([n for n in batch.schema.names if n not in ("old", "kinds", "state")])
            yield kept.append_column("turns", pa.array(told, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))))

    both = plan.alias("p").join(blocks.alias("b"), F.expr("p.block = b.block AND p.conv_id <=> b.conv_id"))
    results = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    both = both.select("p.conv_id", "p.part", *(f"p.{c}" for c in results), F.col("b.turns").alias("old"), "b.kinds", "p.state")
    return both.mapInArrow(tell, f"{conv}, part int, gaps long, {sizes}, cost long, audit string, turns array<struct<role: string, text: string>>")
