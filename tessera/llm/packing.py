"""Pack tokenised documents into fixed-length training sequences with few gaps."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.session import ship_package

BUFFER_TOKENS = 4_000_000  # tokens that a task holds while it packs
ORDERED_SEQUENCES = 64  # sequences' worth of tokens that are packed at once where order counts
ORDERED_BINS = 64  # neighbouring underfull bins that are merged at once where order counts
ROUND_BINS = 50_000  # underfull bins that one task merges in a round
CACHED_WORDS = 1_500_000


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items by bin: the largest item first, each into the fullest bin that still holds it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[place].append(item)
        else:
            room, place = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(place)
        if room > size:
            rooms |= 1 << (room - size)
    return bins


class WordTokenizer(dict):
    """Token ids of texts as little-endian unsigned 32-bit integers, remembering words already met.

    Most tokenizers that mark word ends lower-case letters and never join characters across
    white space, or a word and the comma or stop after it. For those, a text's ids are its
    words' ids. A trial text tells; under any other tokenizer whole texts are encoded.
    """

    _TRIAL = "So it's plain, Mr. Öl: 12 CATS (don't) sat...\nÉte, ok.  End"

    def __init__(self, spec: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.by_word = self._joined(self._TRIAL) == self._encoded(self._TRIAL)

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            found = np.array([t.id for t in self.model.tokenize(word.lower())], "<u4").tobytes()
        elif word[-1:] in (",", ".") and word[-2:-1].isalpha():
            found = self[word[:-1]] + self[word[-1]]
        else:
            found = self._encoded(word)
        self[word] = found
        return found

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _joined(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def ids(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return self._joined(text) if self.by_word else self._encoded(text)


def _packed_locally(spec: str, end_id: int, capacity: int, slack: int, buffer: int, id_type: pa.DataType):
    """Tokenise a partition and pack it buffer by buffer; bins with room go on as items.

    A bin is numbered by the place of its largest item in the partition.
    """
    names = ["bin", "open", "size", "id", "piece", "start", "length", "offset", "ids"]
    types = [pa.int64(), pa.bool_(), pa.int32(), id_type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = WordTokenizer(spec), np.array([end_id], "<u4").tobytes()
        items: list[list[tuple]] = []  # of each bin or lone piece: its pieces
        place, held = TaskContext.get().partitionId() << 32, 0

        def rows(last: bool) -> pa.RecordBatch:
            nonlocal items, held
            sizes, out, rest = [sum(p[3] for p in i) for i in items], [], []
            for members in best_fit(sizes, capacity):
                size, pieces, offset = sum(sizes[m] for m in members), [p for m in members for p in items[m]], 0
                if size < capacity - slack and not last:
                    rest.append(pieces)
                    continue
                for p in pieces:
                    out.append((pieces[0][5], size < capacity - slack, size, *p[:4], offset, p[4]))
                    offset += p[3]
            items, held = rest, 0
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(names), types)], names)

        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = tokenizer.ids(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    items.append([(key, piece, at // 4, len(part) // 4, part, place)])
                    place += 1
                held += len(ids) // 4
                if held >= buffer:
                    yield rows(last=False)
        yield rows(last=True)

    return run


def _merged(capacity: int, at_once: int):
    """Best-fit whole bins into sequences, ``at_once`` neighbours at a time; each row lists the bins of a sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [m for b in batches for m in b.column("members").to_pylist()]
        sizes = [sum(m["size"] for m in members) for members in table]
        found = [[i + at for i in items] for at in range(0, len(table), at_once) for items in best_fit(sizes[at : at + at_once], capacity)]
        members = pa.array([[m for i in items for m in table[i]] for items in found], pa.list_(pa.struct([("bin", pa.int64()), ("size", pa.int32())])))
        yield pa.RecordBatch.from_arrays([pa.array([sum(sizes[i] for i in items) for items in found], pa.int32()), members], ["size", "members"])

    return run


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text", order_col: str | None = None
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids`` (its token ids, little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset``, its gapless place there. A document is its token ids, then ``end_id``; only one
    longer than ``capacity`` is cut.

    Each task packs its own documents by best fit and closes the bins that are nearly full. The
    others are merged as single items in rounds over ever fewer tasks, until one task holds them
    all or a round finds nothing to merge.

    With ``order_col``, sequences sorted by ``sequence_id`` follow the documents sorted by that
    column: each stands at the place of its first piece and is filled up with pieces from nearby.

    A null text counts as empty and takes one token. Repeated rows and null ids are packed like
    any others, other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    slack = capacity // 128
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if order_col is not None:
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(order_col).alias("order"))
        order = F.col("order").asc_nulls_last()
        texts = texts.repartitionByRange(order).sortWithinPartitions(order).select("id", "text")
    kind = texts.schema["id"].dataType.simpleString()
    from pyspark.sql.pandas.types import to_arrow_type

    local = _packed_locally(spec, end_id, capacity, slack, BUFFER_TOKENS if order_col is None else ORDERED_SEQUENCES * capacity, to_arrow_type(texts.schema["id"].dataType))
    fields = f"bin long, open boolean, size int, id {kind}, piece int, start long, length long, offset long, ids binary"
    packed = stored(texts.mapInArrow(local, fields), "packed")

    done, parts = None, 2
    bins = packed.filter("open AND offset = 0").select("size", F.array(F.struct("bin", "size")).alias("members"))
    n = bins.count()
    while n and parts > 1:
        parts, before = -(-n // ROUND_BINS), n
        lead = F.col("members")[0]["bin"]
        dealt = bins.repartition(parts, lead) if order_col is None else bins.repartitionByRange(parts, lead).sortWithinPartitions(lead)
        merged = dealt.mapInArrow(_merged(capacity, n if order_col is None else ORDERED_BINS), "size int, members array<struct<bin: long, size: int>>")
        merged = stored(merged, "merged-bins")
        full = F.col("size") >= capacity - slack
        n = merged.count()
        last = parts == 1 or n > 0.98 * before
        out = merged if last else merged.filter(full)
        done = out if done is None else done.unionByName(out)
        if last:
            break
        bins = merged.filter(~full)
        n = bins.count()

    columns = [F.col("id").alias(id_col), "piece", "start", "length", "ids"]
    closed = packed.filter("NOT open").select(*columns, F.col("bin").alias("sequence_id"), "offset")
    if done is None:
        return closed
    earlier = F.aggregate(F.slice("members", 1, F.col("at")), F.lit(0).cast("long"), lambda a, m: a + m["size"])
    places = done.select("members", F.posexplode("members").alias("at", "member")).select(
        F.col("member.bin").alias("bin"), F.col("members")[0]["bin"].alias("sequence_id"), earlier.alias("before")
    )
    moved = packed.filter("open").join(places, "bin").select(*columns, "sequence_id", (F.col("offset") + F.col("before")).alias("offset"))
    return closed.unionByName(moved)
