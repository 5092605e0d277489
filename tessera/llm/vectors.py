"""Near-duplicate embeddings: tiled comparison of vectors in the order of their principal axes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import by_group, drop_stored, stored, whole_groups
from tessera.llm.components import connected_components
from tessera.session import ship_package

TILE_ROWS = 1 << 14  # vectors on each side of a tile; larger tiles send each vector to fewer places
PAIRS = 1 << 20  # pairs that are compared at once
STEP = 16  # axes that are added up before hopeless pairs are dropped


def _units(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision, shorter ones padded with zeros."""
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = flat
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _products(width: int):
    """Sums over the partition of the products of each two components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            units = _units(batch.column("v"), width)
            total += units.T @ units
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(total.ravel())], ["at", "x"])

    return run


def _turned(axes: np.ndarray, side: float):
    """Coordinates along the principal axes, and the cell of the first two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _units(batch.column("v"), len(axes)) @ axes
            cell = np.floor(turned[:, :2] / side).astype(np.int32)
            x, y = cell[:, 0], cell[:, -1]
            data = pa.array([r.tobytes() for r in turned], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copies"), pa.array(x), pa.array(y), data], ["id", "copies", "x", "y", "data"])

    return run


def close_pairs(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows of ``a`` and ``b`` whose dot product is at least ``least``, some rows of ``a`` at a time.

    Leading axes are added up first. What the later ones can add is at most the product of the
    two vectors' remaining lengths; pairs that it cannot lift to ``least`` go no further.
    """
    rest = [np.sqrt(np.cumsum((m**2)[:, ::-1], axis=1)[:, ::-1]) for m in (a, b)]
    left = lambda side, rows, at: rest[side][rows, at] if at < a.shape[1] else np.zeros(len(rows))
    step = max(1, PAIRS // max(len(b), 1))
    for top in range(0, len(a), step):
        part = a[top : top + step]
        sums = part[:, :STEP] @ b[:, :STEP].T
        bound = np.outer(left(0, np.arange(top, top + len(part)), STEP), left(1, np.arange(len(b)), STEP))
        i, j = np.nonzero(sums + bound >= least - 1e-9)
        s = sums[i, j]
        for at in range(STEP, a.shape[1], STEP):
            s = s + np.einsum("ij,ij->i", part[i, at : at + STEP], b[j, at : at + STEP])
            keep = s + left(0, i + top, at + STEP) * left(1, j, at + STEP) >= least - (1e-9 if at + STEP < a.shape[1] else 0)
            i, j, s = i[keep], j[keep], s[keep]
        keep = s >= least
        yield i[keep] + top, j[keep]


def join_groups(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``label``, the first item of each item's group, after linking the items ``i`` to ``j``."""
    while True:
        one, two = label[i], label[j]
        apart = one != two
        if not apart.any():
            return label
        i, j, one, two = i[apart], j[apart], one[apart], two[apart]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while (label != (first := label[label])).any():
            label = first


def _compared(least: float):
    """For each vector with links in a tile: how many, and the first vector that they reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "tile"):
            ids, copies, second = (rows[c].to_numpy() for c in ("id", "copies", "second"))
            for start, end in bounds:
                at = np.arange(start, end)
                a, b = at[~second[start:end]], at[second[start:end]]
                if not len(a) or (not len(b) and second[start:end].any()):
                    continue
                data = lambda rows_at: np.frombuffer(b"".join(rows["data"].take(rows_at).to_pylist())).reshape(len(rows_at), -1)
                one = data(a)
                links, label = np.zeros(end - start, np.int64), np.arange(end - start)
                for i, j in close_pairs(one, data(b) if len(b) else one, least):
                    i, j = a[i], (b if len(b) else a)[j]
                    if not len(b):
                        i, j = i[i < j], j[i < j]
                    np.add.at(links, i - start, copies[j])
                    np.add.at(links, j - start, copies[i])
                    label = join_groups(label, i - start, j - start)
                hit = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[start:end][hit]), pa.array(links[hit]), pa.array(ids[start:end][label[hit]])], ["a", "links", "b"])

    return run


def _in_tiles(turned: DataFrame, cells: dict[tuple[int, int], int]) -> DataFrame:
    """Every vector once for each tile it belongs to, so that all close pairs share one tile.

    Two close vectors lie in the same or in touching cells. Full cells are dealt into blocks,
    and a tile compares two blocks, or one with itself.
    """
    blocks = {c: -(-n // TILE_ROWS) for c, n in cells.items()}
    near = [(*c, blocks[c], dx, dy, blocks[o]) for c in cells for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (o := (c[0] + dx, c[1] + dy)) in cells]
    near = turned.sparkSession.createDataFrame(near, "x int, y int, blocks long, dx int, dy int, others long")
    own, other = F.col("block"), F.col("other")
    second = (F.struct("dx", "dy") < F.struct(F.lit(0), F.lit(0))) | ((F.col("dx") == 0) & (F.col("dy") == 0) & (own > other))
    here, there = F.struct("x", "y", own.alias("b")), F.struct((F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"), other.alias("b"))
    # The cells of a unit square are bounded in number, whatever the table's size.
    dealt = turned.join(F.broadcast(near), ["x", "y"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
    return dealt.select(F.when(second, F.xxhash64(there, here)).otherwise(F.xxhash64(here, there)).alias("tile"), second.alias("second"), "id", "copies", "data")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95) -> DataFrame:
    """Classes of close vectors: ``id_col, n_links, component_id, kept``.

    Vectors with a cosine of at least ``least`` are linked; ``n_links`` counts the others that a
    vector is linked to directly, ``component_id`` is the smallest id that links reach, and that
    vector alone is ``kept``. All vectors are compared, in double precision; equal ones are
    compared once and counted in full.

    Vectors that are null, empty, all zeros or hold a null or non-finite component link with
    nothing. Shorter vectors count as padded with zeros. ``id_col`` identifies a vector; rows with
    a null id are kept and link with nothing. Other columns are ignored, and an empty table gives
    an empty result.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("v", lambda x: x != 0)
    usable = rows.filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
    distinct = stored(usable.distinct().groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    width = distinct.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    sums = distinct.mapInArrow(_products(width), "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).collect()  # width ** 2 rows
    products = np.zeros(width**2)
    for at, x in sums:
        products[at] = x
    axes = np.linalg.eigh(products.reshape(width, width))[1][:, ::-1]
    side = (2 - 2 * least) ** 0.5 + 1e-9  # no link is longer than this
    turned = stored(distinct.mapInArrow(_turned(axes, side), "id long, copies long, x int, y int, data binary"), "turned-vectors")
    cells = {(r[0], r[1]): r[2] for r in turned.groupBy("x", "y").count().collect()}
    links = by_group(_in_tiles(turned, cells), "tile").mapInArrow(_compared(least), "a long, links long, b long")
    links = stored(links, "vector-links")
    drop_stored(turned)

    component = connected_components(links.select("a", "b"))
    counted = distinct.join(links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")), "id", "left")
    counted = counted.join(component.withColumnRenamed("node", "id"), "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    joined = rows.withColumn("v", F.when(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)), F.col("v"))).join(counted, "v", "left")
    found = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), found.alias("component_id"), F.coalesce(found == F.col("id"), F.lit(True)).alias("kept"))
