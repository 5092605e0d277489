"""Near-duplicate documents: a chosen-path set similarity join over word shingles.

Every distinct shingle set goes down several independent trees. A tree sends a document to
the node named by its smallest token under a random order, nodes with many documents branch
again by the next such token, and small nodes are compared exhaustively. Two documents with
Jaccard similarity s meet in one step of one tree with probability s, so the chance that all
trees miss them is (1 - s) ** trees for nodes that never branch, and (1 - s ** levels) ** trees
where every node on the way is crowded. There are enough trees for the second case.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import by_group, in_tiles, linked_groups, mixed, shingles, stored, whole_groups, word_hashes
from tessera.llm.components import connected_components
from tessera.session import ship_package

RECALL = 0.999  # least chance that a pair of similarity 0.75 meets, however large the table
LEVELS = 4  # tokens that a tree may branch by
TREES = math.ceil(math.log(1 - RECALL) / math.log(1 - 0.75**LEVELS))
NODE_ROWS = 2048  # most documents that are compared exhaustively at once
BLOCK_SHINGLES = 1 << 22  # about as many shingles as a block of whole texts may hold
HASHES = 256  # random orders; 2 bits of each one's smallest token make a document's sketch

_ORDERS = mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_TIMES, _PLUS = (_ORDERS[:HASHES] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), _ORDERS[HASHES:].astype(np.uint32)
_ODD_BITS = np.uint64(0x5555555555555555)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the text's distinct word shingles."""
    return np.unique(shingles(word_hashes(text), width))


def smallest_tokens(tokens: np.ndarray) -> np.ndarray:
    """The set's smallest value under each of the random orders."""
    short, low = (tokens >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(low, (short[i : i + 1024, None] * _TIMES + _PLUS).min(0), out=low)
    return low


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, paths, sketches = [], [], [], []
            for text in batch.column("text").to_pylist():
                tokens = shingle_set(text, width)
                low = smallest_tokens(tokens)
                sizes.append(len(tokens))
                digests.append(int(mixed(mixed(tokens) + np.uint64(len(tokens))).sum(dtype=np.uint64).astype(np.int64)))
                paths.append(low[: TREES * LEVELS].astype(np.int32))
                sketches.append(np.packbits(np.unpackbits(((low >> 8) & 3).astype(np.uint8)[:, None], axis=1)[:, 6:]).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(paths, pa.list_(pa.int32())), pa.array(sketches, pa.binary())],
                ["id", "n_shingles", "digest", "tokens", "sketch"],
            )

    return run


def _alike_in_nodes(least: int):
    """Groups of documents in one node whose sketches agree in at least ``least`` places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "tile"):
            ids = rows["id"].to_numpy()
            bits = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
            first = np.arange(len(ids))
            for start, end in bounds:
                part = bits[start:end]

                def similar(i: int, others: np.ndarray) -> np.ndarray:
                    x = part[others] ^ part[i]
                    return np.bitwise_count((x | (x >> np.uint64(1))) & _ODD_BITS).sum(1) <= HASHES - least

                if end - start > 1:
                    first[start:end] = start + linked_groups(end - start, similar)
            yield _links(ids, ids[first])

    return run


def _verified(width: int, percent: int):
    """Groups of documents linked by full shingle sets, among candidates that share a tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "tile"):
            ids, first = rows["id"].to_numpy(), np.arange(len(rows))
            for start, end in bounds:
                sets = [shingle_set(t, width) for t in rows["text"].slice(start, end - start).to_pylist()]
                sizes = np.array([len(s) for s in sets])
                names, flat = np.unique(np.concatenate(sets), return_inverse=True)
                places = np.split(flat.astype(np.int32), np.cumsum(sizes)[:-1])
                mark = np.zeros(len(names), bool)

                def similar(i: int, others: np.ndarray) -> np.ndarray:
                    near = (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])) & (sizes[others] > 0)
                    picked = others[near]
                    if len(picked):
                        mark[places[i]] = True
                        starts = np.concatenate([[0], np.cumsum(sizes[picked])[:-1]])
                        both = np.add.reduceat(mark[np.concatenate([places[j] for j in picked])].astype(np.int64), starts)
                        mark[places[i]] = False
                        near[near] = 100 * both >= percent * (sizes[picked] + sizes[i] - both)
                    return near

                first[start:end] = start + linked_groups(end - start, similar)
            yield _links(ids, ids[first])

    return run


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    moved = a != b
    return pa.RecordBatch.from_arrays([pa.array(a[moved]), pa.array(b[moved])], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Classes of near-duplicate documents: ``id_col, n_shingles, component_id, kept``.

    A document's set holds its distinct runs of ``width`` lower-cased words, or all its words
    as one run if it has fewer. Documents whose sets share at least ``percent`` hundredths of
    their union are linked; every link is confirmed on the full sets. ``component_id`` is the
    smallest id that links reach, and that document alone is ``kept``.

    Null, empty and blank texts have no shingles and link with nothing. ``id_col`` identifies a
    document: repeated rows give repeated result rows, and rows with a null id are kept with a
    null component. Other columns are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_signatures(width), "id long, n_shingles long, digest long, tokens array<int>, sketch binary"), "signatures")
    copies = signed.filter("n_shingles > 0 AND id IS NOT NULL").groupBy("digest", "n_shingles").agg(F.min("id").alias("first"))
    copied = signed.select("id", "digest", "n_shingles").join(copies, ["digest", "n_shingles"]).select("id", "first").distinct()

    single = signed.join(copies.select(F.col("first").alias("id"), "digest"), ["id", "digest"]).dropDuplicates(["id"])
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    nodes = single.select("id", "sketch", "tokens", tree).select(
        "id", "sketch", F.slice("tokens", F.col("tree") * LEVELS + 1, LEVELS).alias("tokens"), F.xxhash64("tree", F.col("tokens")[F.col("tree") * LEVELS]).alias("node")
    )
    leaves = None
    for level in range(1, LEVELS + 1):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
        nodes = stored(nodes.join(sizes, "node"), "tree-nodes")
        crowded = F.lit(False) if level == LEVELS else F.col("n") > NODE_ROWS
        leaf = nodes.filter(~crowded).select("id", "sketch", "node", "n")
        leaves = leaf if leaves is None else leaves.unionByName(leaf)
        if level == LEVELS or nodes.filter(crowded).isEmpty():
            break
        nodes = nodes.filter(crowded).select("id", "sketch", "tokens", F.xxhash64("node", F.col("tokens")[level]).alias("node"))

    # Sketches of a pair at the threshold agree in this share of places, less five deviations.
    share = percent / 100 + (1 - percent / 100) / 4
    least = int(HASHES * (share - 5 * (share * (1 - share) / HASHES) ** 0.5))
    tiles = by_group(in_tiles(leaves, "node", "n", NODE_ROWS).select("tile", "id", "sketch"), "tile")
    groups = connected_components(tiles.mapInArrow(_alike_in_nodes(least), "a long, b long"))

    members = stored(groups.unionByName(groups.select(F.col("component").alias("node"), "component")).distinct(), "candidates")
    members = members.withColumnRenamed("node", "id").join(signed.select("id", "n_shingles").dropDuplicates(["id"]), "id")
    # Long texts count as several, so that a block of them is no larger than one of short texts.
    rows = F.greatest(F.count("*"), F.ceil(F.sum("n_shingles") * NODE_ROWS / BLOCK_SHINGLES))
    members = members.drop("n_shingles").join(members.groupBy("component").agg(rows.alias("n")), "component")
    tiles = in_tiles(members, "component", "n", NODE_ROWS).join(texts.dropDuplicates(["id"]), "id").select("tile", "id", "text")
    links = by_group(tiles, "tile").mapInArrow(_verified(width, percent), "a long, b long")
    linked = connected_components(links).select(F.col("node").alias("first"), "component")

    classes = copied.join(linked, "first", "left").select("id", F.coalesce("component", "first").alias("component")).groupBy("id").agg(F.min("component").alias("component"))
    component = F.coalesce("component", "id")
    return signed.select("id", "n_shingles").join(classes, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near duplicates of another document; one of each group stays.

    One row stays of a document that is stored several times, too. Rows with a null id all stay.
    """
    gone = near_duplicates(docs, id_col, text_col).filter(~F.col("kept")).select(id_col).distinct()
    again = docs.filter(F.col(id_col).isNotNull()).groupBy(id_col).count().filter("count > 1").select(id_col).join(gone, id_col, "left_anti")
    # Only documents that are stored several times are shuffled to find one row of each.
    return docs.join(gone.unionByName(again), id_col, "left_anti").unionByName(docs.join(again, id_col, "left_semi").dropDuplicates([id_col]))
