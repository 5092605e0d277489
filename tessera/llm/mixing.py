"""Interleave sources at target weights by proportionate-fair (Pfair) scheduling."""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a source are ranked in this many parts, so that no source is ranked in one task.
RANK_PARTS = 4096


def cycle(shares: dict[str, int]) -> list[tuple[str, int]]:
    """One cycle of ``sum(shares)`` slots: which source's block, and which of its blocks, fills each.

    Block k of a source with share s is released at slot floor(k * total / s) and due by slot
    ceil((k + 1) * total / s). Filling every slot with the released block that is due first
    meets all deadlines, so at any slot each source is less than one block from its share.
    """
    total = sum(shares.values())
    waiting = [(k * total // s, -(-(k + 1) * total // s), name, k) for name, s in shares.items() for k in range(s)]
    heapq.heapify(waiting)
    ready, slots = [], []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, name, k = heapq.heappop(ready)
        slots.append((name, k))
    return slots


def source_rows(docs: DataFrame, source_col: str = "source") -> dict[str, int]:
    """The number of rows of each source; a null source counts as the source ``""``."""
    return {r[0]: r[1] for r in docs.groupBy(F.coalesce(source_col, F.lit("")).alias("s")).count().collect()}


def rows_on_target(rows: dict[str, int], shares: dict[str, int]) -> int:
    """How many rows of a mixture keep to ``shares``: those before the first source runs out."""
    return min((rows.get(name, 0) * sum(shares.values()) // share for name, share in shares.items()), default=0)


def repeat_small_sources(docs: DataFrame, shares: dict[str, int], source_col: str = "source", most: int = 4) -> DataFrame:
    """``docs`` with small sources repeated, so that a mixture keeps to ``shares`` for longer.

    A source is repeated as often as it needs to last as long as the one that lasts longest, but
    each row comes at most ``most`` times; ``mix_pass`` numbers its copies from 0. Sources without a share, and the
    columns of ``docs``, stay as they are. An empty table gives an empty result.
    """
    rows = source_rows(docs, source_col)
    lasts = {name: rows[name] / share for name, share in shares.items() if rows.get(name)}
    passes = [(name, min(most, math.ceil(max(lasts.values()) / n))) for name, n in lasts.items()]
    passes = docs.sparkSession.createDataFrame(passes, "__source string, __passes int")  # a row for each share given
    found = docs.withColumn("__source", F.coalesce(source_col, F.lit(""))).join(F.broadcast(passes), "__source", "left")
    return found.select(*docs.columns, F.explode(F.sequence(F.lit(0), F.coalesce("__passes", F.lit(1)) - 1)).alias("mix_pass"))


def even_shares(docs: DataFrame, source_col: str = "source", total: int = 1000, power: float = 0.5) -> dict[str, int]:
    """Shares for ``docs``: each source's part of ``total`` follows its row count to ``power``.

    A power below 1 lifts small sources over their natural part. Every source gets at least 1.
    """
    counts = source_rows(docs, source_col)
    weight = sum(n**power for n in counts.values())
    return {name: max(1, round(total * n**power / weight)) for name, n in counts.items()}


def mix_sources(docs: DataFrame, shares: dict[str, int], source_col: str = "source", block_rows: int = 8) -> DataFrame:
    """``docs`` with ``mix_block``, the slot of the row's block, and ``mix_position``, its own place.

    Each source's rows are put in a random but fixed order and cut into blocks of
    ``block_rows``; the blocks follow the cycle of ``shares`` again and again. Up to the slot
    where the first source runs out, every source is within one block of its share of the
    blocks so far. After that its slots stay empty and the others keep their proportions, so
    every row appears exactly once.

    A null source counts as the source ``""``. Rows of a source without a share keep null places.
    Repeated rows each get a place of their own, null columns are allowed, and columns named
    like those added here are replaced; an empty table gives an empty result.
    """
    docs = docs.drop("mix_block", "mix_position")
    hashed = [f.name for f in docs.schema if "map<" not in f.dataType.simpleString() and f.dataType.simpleString() != "variant"]
    keyed = docs.withColumn("__source", F.coalesce(source_col, F.lit(""))).withColumn("__order", F.xxhash64(*(docs[c] for c in hashed)))
    keyed = keyed.withColumn("__part", F.pmod("__order", F.lit(RANK_PARTS)))

    # A row's rank in its source: the rows of earlier parts, then its rank in its own part.
    before = F.sum("__rows").over(Window.partitionBy("__source").orderBy("__part")) - F.col("__rows")
    parts = keyed.groupBy("__source", "__part").agg(F.count("*").alias("__rows")).withColumn("__before", before).drop("__rows")
    rank = F.row_number().over(Window.partitionBy("__source", "__part").orderBy("__order")) - 1
    ranked = keyed.withColumn("__rank", rank).join(parts, ["__source", "__part"]).withColumn("__rank", F.col("__rank") + F.col("__before"))

    total = sum(shares.values())
    slots = [(name, k, slot, shares[name]) for slot, (name, k) in enumerate(cycle(shares))]
    slots = docs.sparkSession.createDataFrame(slots, "__source string, __k long, __slot long, __share long")
    first = slots.filter("__k = 0").select("__source", "__share")  # at most one row for each share given
    block = F.floor(F.col("__rank") / block_rows)
    placed = ranked.join(F.broadcast(first), "__source", "left").withColumn("__k", block % F.col("__share"))
    placed = placed.join(F.broadcast(slots.drop("__share")), ["__source", "__k"], "left")
    placed = placed.withColumn("mix_block", F.floor(block / F.col("__share")) * total + F.col("__slot"))
    return placed.select(*docs.columns, "mix_block", (F.col("mix_block") * block_rows + F.col("__rank") % block_rows).alias("mix_position"))


def in_mixed_order(docs: DataFrame, shares: dict[str, int], source_col: str = "source") -> DataFrame:
    """The rows and columns of ``docs``, sorted into the mixture's order."""
    return mix_sources(docs, shares, source_col).orderBy(F.col("mix_position").asc_nulls_last()).select(*docs.columns)
