"""Lines that repeat across documents: an exact set-similarity join over word shingles of lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import by_group, drop_stored, hashed_texts, in_tiles, mixed, run_hashes, stored, whole_groups
from tessera.llm.components import connected_components
from tessera.llm.vectors import join_groups
from tessera.session import ship_package

COUNTERS = 1 << 18  # shingles are counted by hash in this many counters, whatever the corpus
MARKS = 1 << 24  # lines to compare are marked by hash among this many, whatever the corpus
GROUP_LINES = 2048  # most lines that are compared exhaustively at once

Slice = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
    """Lines that have words: their documents, numbers, word counts and word hashes."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for row, data, bounds, starts, words in hashed_texts(batch.column("text")):
            # A line starts with each text and after each line feed; one that ends a text comes before the next text.
            feeds, n = np.flatnonzero(data == 10), len(bounds) - 1
            begins = np.concatenate([feeds + 1, bounds[:-1]])
            owner = np.concatenate([np.searchsorted(bounds, feeds, "right") - 1, np.arange(n)])
            opening = np.arange(len(begins)) >= len(feeds)
            order = np.argsort(begins, kind="stable")
            begins, owner, opening = begins[order], owner[order], opening[order]
            numbers = np.arange(len(begins)) - np.flatnonzero(opening)[owner]
            counts = np.diff(np.append(np.searchsorted(starts, begins), len(starts)))
            filled = counts > 0
            yield ids[row + owner[filled]], numbers[filled].astype(np.int32), counts[filled], words


def _line_shingles(counts: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lines' shingles, and the line of each; a shorter line is one shingle of all its words."""
    owner, n = np.repeat(np.arange(len(counts), dtype=np.uint64), counts), max(0, len(words) - width + 1)
    tokens = words[:n].copy()
    for i in range(1, width):
        tokens = mixed(tokens) + words[i : i + n]
    inside = owner[:n] == owner[width - 1 :]
    short = np.flatnonzero(counts < width)
    starts, sizes = (np.cumsum(counts) - counts)[short], counts[short]
    whole = words[starts]
    for i in range(1, width - 1):
        more = sizes > i
        whole[more] = mixed(whole[more]) + words[starts[more] + i]
    whole = mixed(mixed(whole) + sizes.astype(np.uint64))
    return np.concatenate([mixed(tokens[inside]), whole]), np.concatenate([owner[:n][inside], short.astype(np.uint64)])


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens % np.uint64(COUNTERS)).astype(np.int64)


def _shingle_counts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for _, _, counts, words in _lines(batches):
            if len(counts):
                total += np.bincount(_counter(_line_shingles(counts, words, width)[0]), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    return run


def commonness_levels(counts: np.ndarray) -> np.ndarray:
    """Counts as levels from 0 to 255, sixteen to each doubling above the smallest count."""
    scale = 16 * np.log2(np.maximum(counts, 1))
    return np.clip(scale - scale.min(), 0, 255).astype(np.uint8)


def _slot(names: np.ndarray) -> np.ndarray:
    return (names.view(np.uint64) % np.uint64(MARKS)).astype(np.int64)


def _differing(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many tokens of each set to look up, so that any two matching sets have one of these in common."""
    return sizes - -(-sizes * percent // 100) + 1


def _token_lists(commonness: np.ndarray, width: int, percent: int, marks: np.ndarray | None = None):
    """Each line's rarest distinct shingles; lines of the same words share the name ``line``.
    With ``marks``, all shingles of the lines whose names are marked.

    All lines order their tokens alike, by how full their counters are, which is what makes the
    prefix filter exact. A passage that many lines quote fills its counters, so its tokens come
    last and don't make candidates of lines that share nothing else. ``rarest``
    names the tokens of that prefix by 64 bits, since they are looked up in the whole corpus;
    32 bits do for comparing two lines, in ``tokens``. Lines of under ``width`` words can only
    match by name, so they have no lists.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers, counts, words in _lines(batches):
            if not len(ids):
                continue
            names = run_hashes(words, np.cumsum(counts) - counts).view(np.int64)
            new = np.zeros(len(ids), bool)
            new[np.unique(names, return_index=True)[1]] = True
            new &= counts >= width
            if marks is not None:
                new &= marks[_slot(names)]
            tokens, owner = _line_shingles(counts[new], words[np.repeat(new, counts)], width)
            if marks is not None:
                keys = np.sort(owner << np.uint64(32) | tokens >> np.uint64(32))
                keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
                lists = _lists((keys & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), np.bincount(keys >> np.uint64(32), minlength=new.sum()))
                yield pa.RecordBatch.from_arrays([pa.array(names[new]), lists], ["line", "tokens"])
                continue
            keys = owner << np.uint64(40) | commonness[_counter(tokens)].astype(np.uint64) << np.uint64(32) | tokens >> np.uint64(32)
            order = np.argsort(keys)
            order = order[np.diff(keys[order], prepend=~keys[order[:1]]) != 0]
            owner, sizes = owner[order].astype(np.int64), np.zeros(len(ids), np.int64)
            sizes[new] = np.bincount(owner, minlength=new.sum())
            differing = _differing(sizes, percent) * new
            early = np.arange(len(order)) - (np.cumsum(sizes) - sizes)[new][owner] < differing[new][owner]
            columns = [pa.array(ids, pa.int64()), pa.array(numbers), pa.array(names), _lists(tokens[order[early]].view(np.int64), differing)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "number", "line", "rarest"])

    return run


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])[: len(sorted_values)])


def _picked(flat: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The parts of ``flat`` that belong to ``rows``, one after the other."""
    ends, wanted = np.cumsum(sizes), sizes[rows]
    return flat[np.repeat(ends[rows] - np.cumsum(wanted), wanted) + np.arange(wanted.sum())]


def _candidates(group: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """For each line, the first of those in its group that it may match, directly or through others.

    This is the prefix filter again, with tokens ordered by how many lines of the group have them.
    Lines that came together by one passage and share nothing else part here without being compared.
    """
    _, places, lines = np.unique(np.repeat(group, sizes) << 32 | tokens, return_inverse=True, return_counts=True)
    rank = np.empty(len(lines), np.int64)
    rank[np.argsort(lines, kind="stable")] = np.arange(len(lines))
    row = np.repeat(np.arange(len(sizes)), sizes)
    ranks = np.sort(row << 32 | rank[places]) & 0xFFFFFFFF
    early = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(_differing(sizes, percent), sizes)
    shared = np.sort(ranks[early] << 32 | row[early])
    same = shared[1:] >> 32 == shared[:-1] >> 32
    return join_groups(np.arange(len(sizes)), shared[:-1][same] & 0xFFFFFFFF, shared[1:][same] & 0xFFFFFFFF)


def matching_lines(group: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """For each line, the first line of its group that it matches, directly or through others.

    ``tokens`` holds the lines' sets of 32-bit tokens one after the other, ``sizes`` their sizes.
    All groups go on at once: in each round one line of every group is compared with those that
    nothing has reached yet.
    """
    label = np.arange(len(sizes))
    group = _candidates(group, sizes, tokens, percent)
    left = np.argsort(group, kind="stable")
    left = left[np.bincount(group, minlength=len(group))[group[left]] > 1]
    if not len(left):
        return label
    places, own = np.zeros(len(tokens), np.int64), np.repeat(np.isin(label, left), sizes)
    places[own] = np.unique((np.repeat(group, sizes) << 32 | tokens)[own], return_inverse=True)[1]
    mark, reached = np.zeros(places.max() + 1, bool), np.zeros(len(sizes), bool)
    while len(left):
        # Lines that were reached go first, so that a class is whole before the next one begins.
        starts, at = _runs(group[left]), np.arange(len(left))
        pick = np.minimum.reduceat(np.where(reached[left], at, at + len(left)), starts) % len(left)
        pivot = np.repeat(left[pick], np.diff(np.append(starts, len(left))))
        open_ = ~reached[left]
        open_[pick] = False
        near = open_ & (100 * np.minimum(sizes[left], sizes[pivot]) >= percent * np.maximum(sizes[left], sizes[pivot]))
        others, pivots = left[near], pivot[near]
        if len(others):
            marked = _picked(places, sizes, left[pick])
            mark[marked] = True
            both = np.add.reduceat(mark[_picked(places, sizes, others)].astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
            mark[marked] = False
            hit = 100 * both >= percent * (sizes[others] + sizes[pivots] - both)
            label[others[hit]], reached[others[hit]] = label[pivots[hit]], True
        stays = np.repeat(np.add.reduceat((open_ & ~reached[left]).astype(np.int64), starts) > 0, np.diff(np.append(starts, len(left))))
        stays[pick] = False
        left = left[stays]
    return label


def _alike(percent: int):
    """Lines of a tile that match by their whole token sets, each with the first of its class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "tile"):
            ids, column = rows["id"].to_numpy(), rows["tokens"].combine_chunks()
            group = np.repeat(np.arange(len(bounds)), [end - start for start, end in bounds])
            tokens = column.flatten().to_numpy().view(np.uint32).astype(np.int64)
            first = matching_lines(group, np.diff(column.offsets.to_numpy()).astype(np.int64), tokens, percent)
            moved = first != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[first[moved]])], ["a", "b"])

    return run


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of the different lines that have a token in common, from rows sorted by token."""

    def groups(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        token, line = rows["token"].to_numpy(), rows["line"].to_numpy()
        n = np.diff(np.append(_runs(token), len(token)))
        several = np.repeat(n > 1, n)
        token, line = token[several], line[several]
        order = np.lexsort([line, token])
        token, line = token[order], line[order]
        new = np.concatenate([[True], (token[1:] != token[:-1]) | (line[1:] != line[:-1])])[: len(token)]
        token, line = token[new], line[new]
        starts = _runs(token)
        n = np.diff(np.append(starts, len(token)))
        name, several = np.bitwise_xor.reduceat(line, starts) if len(starts) else line, np.repeat(n > 1, n)
        columns = [np.repeat(name, n)[several], np.repeat(n, n)[several], line[several]]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["group", "n", "line"])

    held = []
    for batch in batches:
        if not len(batch):
            continue
        token = batch.column("token").to_numpy()
        last = int(np.searchsorted(token, token[-1]))  # the batch's last token may go on in the next one
        if last or (held and held[-1].column("token")[-1].as_py() != token[0]):
            yield groups([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield groups(held)


def _sharing_lines(tokens: DataFrame) -> DataFrame:
    """``group, n, line``: the different lines that share a token, and how many they are.

    Similar lines share most of their tokens, so tokens that the same lines share make one group,
    named by these lines.
    """
    return by_group(tokens, "token").mapInArrow(_sharing, "group long, n long, line long").distinct()


def _marks(lines: DataFrame) -> np.ndarray:
    """Whether any of the ``lines`` has each slot, summed up as 64 slots to a number."""
    slot = F.expr(f"CAST(pmod(line, {MARKS}) AS INT)")
    words = lines.select(slot.alias("slot")).groupBy(F.expr("slot DIV 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("bits"))
    found = words.toPandas()  # MARKS / 64 rows at most
    bits = np.zeros(MARKS // 64, np.int64)
    bits[found["word"]] = found["bits"]
    return np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little").view(bool)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """``id_col, n_lines, repeated`` for each document: the numbers (from 0) of its lines that
    match a line before them, in order of document and line.

    Lines are compared by their sets of ``width``-word shingles, case aside. Lines sharing
    ``percent`` hundredths of their union match, directly or through other lines, and all but
    the first of such a class are repeated. Lines of fewer words match if all their words are
    the same. Blank lines are never repeated.

    Two sets can only match if they share one of the few rarest tokens that the threshold lets
    them differ in, and if their sizes are close; lines that share such a token are compared in
    full. Tokens are 32-bit hashes there; equal lines are found by 64-bit ones.

    Null and empty texts have no repeated lines, nor have documents with a null id. Repeated
    rows of one document count as one. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.filter("id IS NOT NULL AND text IS NOT NULL")
    counts = known.mapInArrow(_shingle_counts(width), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # COUNTERS rows at most
    filled = np.zeros(COUNTERS, np.int64)
    filled[found["counter"]] = found["n"]
    commonness = commonness_levels(filled)
    lines = stored(known.mapInArrow(_token_lists(commonness, width, percent), "id long, number int, line long, rarest array<long>"), "line-tokens")

    groups = stored(_sharing_lines(lines.select("line", F.explode("rarest").alias("token"))), "line-groups")
    sets = known.mapInArrow(_token_lists(commonness, width, percent, _marks(groups)), "line long, tokens array<int>").dropDuplicates(["line"])
    members = groups.join(sets, "line").withColumnRenamed("line", "id")
    tiles = by_group(in_tiles(members, "group", "n", GROUP_LINES).select("tile", "id", "tokens"), "tile")
    classes = connected_components(tiles.mapInArrow(_alike(percent), "a long, b long"))
    drop_stored(groups)

    # Exact copies are summed up first, so a very common line is one row until the last join.
    place = F.struct("id", "number")
    copies = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    named = copies.join(classes.withColumnRenamed("node", "line"), "line", "left").withColumn("class", F.coalesce("component", "line"))
    firsts = named.groupBy("class").agg(F.min("first").alias("first"), F.sum("n").alias("n")).filter("n > 1")
    wanted = named.select("line", "class").join(firsts, "class").select("line", "first")
    later = lines.select("id", "number", "line").join(wanted, "line").filter(place != F.col("first")).groupBy("id").agg(F.array_sort(F.collect_set("number")).alias("repeated"))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines")
    return texts.select("id", n_lines).join(later, "id", "left").select(
        F.col("id").alias(id_col), F.when(F.col("n_lines") > 0, F.col("n_lines")).otherwise(0).alias("n_lines"), F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of their texts; every document stays."""
    found = repeated_lines(docs, id_col, text_col).filter(F.size("repeated") > 0).select(F.col(id_col).alias("__id"), "repeated").dropDuplicates(["__id"])
    d = docs.join(found.withColumnRenamed("repeated", "__repeated"), docs[id_col] == F.col("__id"), "left")
    rest = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("__repeated", i)), "\n")
    return d.select(*(F.when(F.col("__id").isNull(), docs[c]).otherwise(rest).alias(c) if c == text_col else docs[c] for c in docs.columns))
