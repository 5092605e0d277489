"""Find passages of a benchmark in training documents and remove the documents that hold any."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import byte_values, hashed_texts, mixed, stored
from tessera.session import ship_package

BLOCK_BYTES = 64_000_000  # benchmark text that tasks hold at once
LEAD_WORDS = 4
#: Words are runs of 0-9, A-Z, a-z and all bytes beyond ASCII.
WORD_VALUES = byte_values(lambda b: b < 128 and not chr(b).isalnum())


class Passages:
    """The suffixes of all benchmark items that begin with a whole window, ready to be searched for.

    A window is ``window`` words, or all words of a shorter item. Words are numbered from 1 in
    ``vocabulary``; 0 stands for any other word and for the end of a text.
    """

    def __init__(self, ids: list[str], texts: pa.Array, window: int):
        parts = [(row, bounds, starts, hashes) for row, _, bounds, starts, hashes in hashed_texts(texts, WORD_VALUES)]
        self.vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *(p[3] for p in parts)]))
        words, starts, sizes, items = [np.zeros(1, np.int32)], [], [], []
        at = 1
        for row, bounds, places, hashes in parts:
            numbers = self.numbers(hashes)
            cuts = np.searchsorted(places, bounds)
            for item, first, last in zip(range(row, row + len(cuts)), cuts, cuts[1:]):
                size = min(window, last - first)
                if size:
                    n = last - first - size + 1
                    words += [numbers[first:last], np.zeros(1, np.int32)]
                    starts.append(np.arange(at, at + n))
                    sizes.append(np.full(n, size))
                    items.append(np.full(n, item))
                    at += last - first + 1
        self.words = np.concatenate(words)
        self.starts, self.sizes, self.items = (np.concatenate([np.empty(0, np.int64), *x]) for x in (starts, sizes, items))
        self.ids = np.array(ids, object)
        self.depth = int(max((len(w) for w in words), default=0))
        self.lead = int(min(LEAD_WORDS, self.sizes.min(initial=LEAD_WORDS)))
        self.leads = np.unique(self._leads(self.words, self.starts))
        self.first = np.zeros(len(self.vocabulary) + 1, bool)
        self.first[self.words[self.starts]] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int32)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.int32)

    def _leads(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A value for the first words of each suffix."""
        value = np.zeros(len(starts), np.uint64)
        for i in range(self.lead):
            value = mixed(value + words[starts + i].astype(np.uint64))
        return value

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Places in ``words`` where a match can begin, by its first words."""
        places = np.flatnonzero(self.first[words])
        places = places[places + self.lead <= len(words)]
        if not len(places) or not len(self.leads):
            return places[:0]
        values = self._leads(words, places)
        at = np.minimum(np.searchsorted(self.leads, values), len(self.leads) - 1)
        return places[self.leads[at] == values]


def suffix_array(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of the words that follow them, up to ``depth`` words or a 0."""
    places, group = places.copy(), np.zeros(len(places), np.int64)
    tied = np.arange(len(places))
    for at in range(depth):
        if not len(tied):
            break
        word = words[places[tied] + at]
        order = np.lexsort((word, group[tied]))
        places[tied], word, old = places[tied[order]], word[order], group[tied]
        opens = np.append(True, (word[1:] != word[:-1]) | (old[1:] != old[:-1]))
        first = np.flatnonzero(opens)
        group[tied] = tied[first][np.cumsum(opens) - 1]
        several = np.repeat(np.diff(first, append=len(tied)) > 1, np.diff(first, append=len(tied)))
        tied = tied[several & (word > 0)]
    return places


def search(passages: Passages, words: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Search a suffix array for all benchmark suffixes, one more word at a time.

    Gives the longest match at each place of the array (0 if it is no whole window) and, for every
    window found, the range of the array that begins with it and its item.
    """
    reach, windows = np.zeros(len(suffixes), np.int64), []
    tests, low, high = np.arange(len(passages.starts)), *np.array([[0], [len(suffixes)]]).repeat(len(passages.starts), axis=1)
    for depth in range(passages.depth):
        wanted = passages.words[passages.starts[tests] + depth]
        column = words[suffixes + depth]
        low, high = (_bound(column, wanted, low, high, after) for after in (False, True))
        found = (low < high) & (wanted > 0)
        tests, low, high = tests[found], low[found], high[found]
        if not len(tests):
            break
        sizes = passages.sizes[tests]
        whole = sizes <= depth + 1
        if whole.any():
            steps = np.bincount(low[whole], minlength=len(suffixes) + 1) - np.bincount(high[whole], minlength=len(suffixes) + 1)
            reach[np.cumsum(steps[:-1]) > 0] = depth + 1
            new = sizes == depth + 1
            windows.append((low[new], high[new], passages.items[tests[new]]))
    return reach, windows


def _bound(column: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in a sorted range of ``column`` for each wanted word: its first place or the place after its last."""
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        word = column[np.minimum(middle, len(column) - 1)]
        right = open_ & ((word <= wanted) if after else (word < wanted))
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in the order of their starts, those that overlap or touch made one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    opens = np.append(True, starts[1:] > ends[:-1])
    return starts[opens], ends[np.append(opens[1:], True)]


def _matches(passages: Passages, bounds: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> dict[int, tuple]:
    """Spans, longest match and items of each text of a shard that holds any window."""
    text = np.searchsorted(bounds, places, "right") - 1
    words = np.zeros(len(places) + len(bounds) + passages.depth, np.int32)  # a 0 after every text
    words[np.arange(len(places)) + text] = passages.numbers(hashes)
    begins = np.searchsorted(places, bounds) + np.arange(len(bounds))
    suffixes = suffix_array(words, passages.candidates(words), passages.depth)
    if not len(suffixes):
        return {}
    reach, windows = search(passages, words, suffixes)
    hit = reach > 0
    if not hit.any():
        return {}
    owner = np.searchsorted(begins, suffixes, "right") - 1
    starts, ends = _spans(suffixes[hit], suffixes[hit] + reach[hit])
    longest = np.zeros(len(bounds), np.int64)
    np.maximum.at(longest, owner[hit], reach[hit])
    low, high, items = map(np.concatenate, zip(*windows))
    order = np.lexsort((items, high, low))
    low, high, items = low[order], high[order], items[order]
    cuts = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
    held: dict[int, set] = {}
    for first, last in zip(cuts, np.append(cuts[1:], len(low))):
        of_window = set(items[first:last].tolist())
        for t in np.unique(owner[low[first] : high[first]]).tolist():
            held.setdefault(t, set()).update(of_window)
    span_owner = np.searchsorted(begins, starts, "right") - 1
    found = {}
    for t, numbers in held.items():
        a, b = np.searchsorted(span_owner, (t, t + 1))
        found[t] = ((starts[a:b] - begins[t]).tolist(), (ends[a:b] - begins[t]).tolist(), int(longest[t]), set(passages.ids[list(numbers)]))
    return found


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FIELDS = "n_words long, spans array<struct<start: long, end: long>>, longest long, items array<string>"


def _scanned(passages: Passages, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = np.zeros(len(batch), np.int64)
            spans, longest, items = (batch.column(name).to_pylist() for name in ("spans", "longest", "items"))
            for row, _, bounds, places, hashes in hashed_texts(pc.struct_field(batch.column("doc"), text_col), WORD_VALUES):
                n_words[row : row + len(bounds) - 1] = np.diff(np.searchsorted(places, bounds))
                for t, (starts, ends, length, ids) in _matches(passages, bounds, places, hashes).items():
                    t += row
                    starts, ends = _spans(*(np.array([s[k] for s in spans[t]] + new, np.int64) for k, new in (("start", starts), ("end", ends))))
                    spans[t] = [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())]
                    longest[t] = max(longest[t], length)
                    items[t] = sorted(ids.union(items[t]))
            columns = [batch.column("doc"), pa.array(n_words), pa.array(spans, pa.list_(_SPAN)), pa.array(longest, pa.int64()), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_words", "spans", "longest", "items"])

    return run


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    """``docs``, rows of one struct ``doc``, with the passages found in each.

    The benchmark goes to every task, at most about ``BLOCK_BYTES`` of it at a time; a larger one
    takes several passes over the documents.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    nothing = [F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start: long, end: long>>").alias("spans"), F.lit(0).cast("long").alias("longest"), F.array().cast("array<string>").alias("items")]
    found = docs.select("doc", *nothing)
    fields = f"doc {docs.schema['doc'].dataType.simpleString()}, {_FIELDS}"
    for block in range(blocks):
        held = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        passages = Passages(held["id"].to_pylist(), held["text"].combine_chunks(), window)
        found = found.mapInArrow(_scanned(passages, text_col), fields)
        if block < blocks - 1:
            found = stored(found, "searched-documents")
    return found


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The benchmark passages in every document: ``id_col, n_words, spans, longest, items``.

    Words are runs of ASCII letters and digits and all characters beyond ASCII, with A-Z
    lower-cased. A passage is ``window`` words or more that stand the same in an item, or all words
    of a shorter item. ``spans`` lists where they lie (words from 0, ``start`` and ``end``, in
    order, touching ones joined), ``longest`` the words of the longest single match, ``items`` the
    ids of all items with a passage there, as sorted strings.

    Each task sorts the suffixes of its documents, some megabytes of text at a time, and looks up
    every suffix of the benchmark in them. Words are compared by 64-bit hashes.

    Null and empty texts have no words and match nothing, on either side. Each document is judged
    alone, so repeated rows and null ids give rows of their own; items that share an id count as
    one, a null id as an empty one. Other columns are ignored. Without documents the result is
    empty, without items no document has a passage.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.col(text_col).alias("text")).alias("doc"))
    found = _searched(rows, benchmark, window, "text", item_col, item_text_col)
    return found.select(F.col("doc.id").alias(id_col), "n_words", "spans", "longest", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows in which ``find_passages`` finds any passage."""
    found = _searched(docs.select(F.struct("*").alias("doc")), benchmark, window, text_col, item_col, item_text_col)
    return found.filter(F.size("spans") == 0).select("doc.*")
