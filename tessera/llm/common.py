"""Helpers shared by the training-data operators: stored intermediates, tables, word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import delete_folder, run_folder, table_path

_MIX = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 21


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once to a new folder under the shared root and read back.

    Later steps then read the table instead of repeating the work, and an executor that is
    lost afterwards takes nothing with it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", compression).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def drop_stored(*tables: DataFrame) -> None:
    """Delete tables made by ``stored`` that no later step reads any more."""
    for table in tables:
        delete_folder(table.sparkSession, table.stored_at)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def byte_values(between: Callable[[int], bool]) -> np.ndarray:
    """A value for each byte, the same for both cases of A-Z and 0 for bytes ``between`` words."""
    values = mixed(mixed(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)))
    return values * np.array([not between(b) for b in range(256)])


_BYTE_VALUES = byte_values(lambda b: b in b" \t\n\x0b\f\r")


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the text's words in order: A-Z lower-cased, split at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hashed_texts(column: pa.Array, values: np.ndarray = _BYTE_VALUES) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of all words of a column of texts, some megabytes of whole texts at a time.

    Gives the first row, its texts' UTF-8 bytes, each text's place there with the end of the
    last, and each word's place and 64-bit hash. Words are those of ``word_hashes``, or runs of
    bytes that have ``values`` from ``byte_values``; the hashes are others: a polynomial over the
    word's bytes, taken for some megabytes of words at once.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, places, data = column.buffers()
    if not len(column) or data is None:
        return
    places = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data, row = np.frombuffer(data, np.uint8), 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(places, places[row] + SLICE_BYTES, "right")) - 1)
        part, bounds = data[places[row] : places[end]], places[row : end + 1] - places[row]
        letter = (values != 0)[part]
        opens = letter.copy()
        opens[1:] &= ~letter[:-1]
        inner = bounds[:-1][bounds[:-1] < len(part)]
        opens[inner] = letter[inner]
        starts = np.flatnonzero(opens)
        del letter, opens
        yield row, part, bounds, starts, _word_values(part, starts, values)
        row = end


def _word_values(part: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hash of each word that begins at one of ``starts``."""
    found, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES, "right")) - 1)
        last = len(starts) if len(part) - starts[first] <= SLICE_BYTES else last
        data = part[starts[first] : starts[last] if last < len(starts) else len(part)]
        found[first:last] = run_hashes(values[data], starts[first:last] - starts[first])
        first = last
    return found


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hash of each run of ``values`` that begins at one of ``starts``: a polynomial over the run."""
    sums = np.add.reduceat(values * _powers(len(values), int(_MIX)), starts)
    return mixed(sums * _powers(len(values), pow(int(_MIX), -1, 1 << 64))[starts])


@lru_cache(maxsize=4)
def _power_table(bits: int, base: int) -> np.ndarray:
    table = np.full(1 << bits, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def _powers(n: int, base: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` as unsigned 64-bit values."""
    return _power_table(max(n, SLICE_BYTES).bit_length(), base)[:n]


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, in order; a shorter text is one run of all its words."""
    width = min(width, len(words))
    if width == 0:
        return words
    n = len(words) - width + 1
    out = words[:n].copy()
    for i in range(1, width):
        out = mixed(out) + words[i : i + n]
    return mixed(out + np.uint64(width))


def in_tiles(rows: DataFrame, group: str, size: str, limit: int) -> DataFrame:
    """``rows`` with a column ``tile`` such that any two rows of a group share a tile.

    A group of at most ``limit`` rows is one tile. A larger one is dealt into blocks of about
    ``limit`` rows, and each pair of blocks is a tile, so no task holds more than two blocks.
    ``size`` names the column with the number of rows of the row's group.
    """
    blocks = F.greatest(F.ceil(F.col(size) / limit), F.lit(1)).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda o: (blocks == 1) | (o != block))
    pair = F.transform(others, lambda o: F.xxhash64(F.col(group), F.least(block, o), F.greatest(block, o)))
    return rows.withColumn("tile", F.explode(pair))


def by_group(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt out by ``key`` and sorted, so that each group is one run of one partition."""
    return rows.repartition(F.col(key)).sortWithinPartitions(key)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables of whole groups from batches made by ``by_group``, with each group's first row and end."""
    rest = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        rest = new if rest is None else pa.concat_tables([rest, new]).combine_chunks()
        if len(rest) == 0:
            continue
        keys = rest[key].to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        if len(starts) > 1:
            yield rest.slice(0, starts[-1]), list(zip(starts[:-1], starts[1:]))
            rest = rest.slice(starts[-1])
    if rest is not None and len(rest):
        yield rest, [(0, len(rest))]


def linked_groups(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` items, the first item it is linked to directly or through others.

    ``similar(i, others)`` marks which of ``others`` link to item ``i``. Each item is compared
    only with those that nothing has reached yet, which leaves the groups exact.
    """
    label, left = np.arange(n), np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            hit = similar(queue.pop(), left)
            label[left[hit]] = first
            queue.extend(left[hit])
            left = left[~hit]
    return label
