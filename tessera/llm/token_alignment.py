"""Align the tokens of two tokenizers and count, over all documents, which pairs of tokens meet.

Each task turns its documents into runs: pairs of token ids in order, each with the documents it
occurs in. A run's pairs are dealt by the second tokenizer's id into slices that hold compressed
columns. One task per slice number merges the slices of all runs in order, so that it has seen all
pairs of an id, and thus the highest count, when the next id begins. It answers each run with the
counts of that run's own pairs, and every run then adds them up for its documents. Documents never
move to where pairs are counted, however common a pair is.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import by_group, stored, whole_groups
from tessera.session import ship_package

RUN_LINKS = 6_000_000  # links that a task collects before it closes a run
SLICE_CHARS = 1 << 20  # longer texts are taken in parts
BLOCK_PIECES = 2_000  # pieces that are tokenised at once
CACHED_PIECES = 500_000
_ID_BITS, _DOC_BITS = 20, 24


def _bytes_by_letter() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable Latin-1 as it is, other
    bytes in order from U+0100."""
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenAligner:
    """Links between the tokens of two tokenizers, remembered for each piece of text already met.

    A piece runs up to a space or newline that follows another character than white space. No
    token of either kind of tokenizer spans such a place, so a text's tokens are those of its pieces.
    """

    def __init__(self, left_spec: str, right_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.left, self.right = Tokenizer.from_str(left_spec), SentencePieceProcessor(model_proto=right_model)
        self.left.encode_special_tokens = True
        letters, vocabulary = _bytes_by_letter(), self.left.get_vocab()
        self.left_bytes = {i: bytes(letters.get(c, 32) for c in token) for token, i in vocabulary.items()}
        pieces = [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        self.right_bytes = [bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        if any("\n" in p[1:] or "▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the second tokenizer has tokens that span words")
        self.clear()

    def clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.shown: list[str] = []  # of each slot: its groups as text
        self.sizes = array("q")  # of each slot: left tokens, right tokens, links and the place of its first link
        self.links = array("Q")  # right id, then left id, of all links

    def pieces(self, text: str) -> list[str]:
        """``text``, which starts with a space, cut into pieces."""
        if "\0" in text:
            return [text + "\0"]
        parts = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]
        if not any(map(str.isspace, {p[-1] for p in parts})):
            return parts
        whole, held = [], ""
        for part in parts:
            held += part
            if not held[-1].isspace():
                whole.append(held)
                held = ""
        return whole + [held + "\0"] if held else whole  # white space at the end is cut in other ways than before a word

    def find(self, pieces: list[str]) -> np.ndarray:
        """The slot of each piece."""
        new = [p for p in dict.fromkeys(pieces) if p not in self.slots]
        for at in range(0, len(new), BLOCK_PIECES):
            self._learn(new[at : at + BLOCK_PIECES])
        return np.fromiter(map(self.slots.__getitem__, pieces), np.int64, len(pieces))

    def _learn(self, pieces: list[str]) -> None:
        ending = [p for p in pieces if p[-1] == "\0"]
        self._align([p for p in pieces if p[-1] != "\0"])
        for p in ending:
            self._align([p])

    def _align(self, pieces: list[str]) -> None:
        """Tokenise pieces as one text behind a first word, which is then left out."""
        if not pieces:
            return
        texts = [" a", *(p[:-1] if p[-1] == "\0" else p for p in pieces)]
        text = "".join(texts)
        left = self.left.encode(text, add_special_tokens=False).ids
        right = self.right.encode(text[1:])
        left_parts, right_parts = [self.left_bytes[i] for i in left], [self.right_bytes[i] for i in right]
        if not text.encode() == b"".join(left_parts) == b"".join(right_parts):
            if len(pieces) > 1:
                for half in (pieces[: len(pieces) // 2], pieces[len(pieces) // 2 :]):
                    self._align(half)
            else:
                self._add(pieces[0], "", (-1, 0, 0, len(self.links)))
            return
        left_ends, right_ends = (np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))) for parts in (left_parts, right_parts))
        # Between two neighbouring ends of either kind lies what one token of each kind shares.
        ends = np.union1d(left_ends, right_ends)
        first = len(self.links)
        codes = np.array(right, np.uint64)[np.searchsorted(right_ends, ends)] << np.uint64(_ID_BITS)
        self.links.frombytes((codes | np.array(left, np.uint64)[np.searchsorted(left_ends, ends)]).tobytes())

        both = np.intersect1d(left_ends, right_ends)
        left_names, right_names = list(map(str, left)), list(map(str, right))
        left_cuts, right_cuts = ([0, *(np.searchsorted(e, both) + 1).tolist()] for e in (left_ends, right_ends))
        groups = [
            ",".join(left_names[a:b]) + "|" + ",".join(right_names[c:d])
            for a, b, c, d in zip(left_cuts, left_cuts[1:], right_cuts, right_cuts[1:])
        ]
        bounds = np.cumsum([len(t.encode()) for t in texts])
        places = [np.searchsorted(e, bounds, "right").tolist() for e in (left_ends, right_ends, ends, both)]
        for piece, a, a2, b, b2, e, e2, g, g2 in zip(pieces, *(x for p in places for x in (p, p[1:]))):
            self._add(piece, ";".join(groups[g:g2]), (a2 - a, b2 - b, e2 - e, first + e))

    def _add(self, piece: str, shown: str, sizes: tuple[int, int, int, int]) -> None:
        self.slots[piece] = len(self.shown)
        self.shown.append(shown)
        self.sizes.extend(sizes)


def _text_parts(text: str) -> Iterator[str]:
    """``text`` behind a space, long ones in parts that end where a piece does."""
    text, at = " " + text, 0
    while len(text) - at > SLICE_CHARS and "\0" not in text:
        end = text.find(" ", at + SLICE_CHARS)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        if end < 0:
            break
        yield text[at:end]
        at = end
    yield text[at:]


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 3)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the parts in order, each once, with the sum of its numbers."""
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys, numbers = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    keys, numbers = keys[order], numbers[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(numbers, starts) if len(starts) else numbers


def _slice(keys: np.ndarray, n: np.ndarray, mine: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """One slice of a run: its pairs, their totals, and the documents of each pair."""
    ends = np.cumsum(sizes)
    rows = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
    docs = keys[rows] & np.uint64((1 << _DOC_BITS) - 1)
    records = np.concatenate([sizes, docs.astype(np.int64), n[rows]]).astype("<u4")
    return _packed(np.diff(mine, prepend=np.uint64(0))), _packed(np.add.reduceat(n[rows], ends - sizes)), _packed(records)


_SIZES = ["n_left", "n_right", "n_links"]
_DOC_FIELDS = "id: {0}, n_left: long, n_right: long, n_links: long, groups_sha256: string"


def _runs(spec: str, model: bytes, slices: int, id_type: pa.DataType):
    """Align a partition's documents and give sorted runs of their token pairs, cut into slices."""
    doc_type = pa.struct([("id", id_type), *((name, pa.int64()) for name in _SIZES), ("groups_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = TokenAligner(spec, model), TaskContext.get().partitionId() << 32

        def closed(docs: list[tuple], found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            keys, n = _summed(found)
            pairs, starts = np.unique(keys >> np.uint64(_DOC_BITS), return_index=True)
            sizes = np.diff(starts, append=len(keys))
            dealt = (pairs >> np.uint64(_ID_BITS)).astype(np.int64) % slices
            columns = [[None] * slices for _ in range(3)]
            for s in np.unique(dealt):
                mine = np.flatnonzero(dealt == s)
                for column, data in zip(columns, _slice(keys, n, pairs[mine], starts[mine], sizes[mine])):
                    column[s] = data
            values = [pa.array([number], pa.int64()), pa.array([docs], pa.list_(doc_type)), *(pa.array([c], pa.list_(pa.binary())) for c in columns)]
            return pa.RecordBatch.from_arrays(values, ["run", "docs", "pairs", "counts", "records"])

        docs, found, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                sizes, digest, own = _aligned(aligner, text.as_py() or "", len(docs))
                docs.append((key, *sizes, digest))
                found += own
                held += sizes[2]
                if len(aligner.shown) > CACHED_PIECES:
                    aligner.clear()
                if held > RUN_LINKS or len(docs) == 1 << _DOC_BITS:
                    yield closed(docs, found)
                    docs, found, held, number = [], [], 0, number + 1
        if docs:
            yield closed(docs, found)

    return run


def _aligned(aligner: TokenAligner, text: str, place: int) -> tuple[list[int], str, list[tuple[np.ndarray, np.ndarray]]]:
    """Numbers of tokens and links of a text, the digest of its groups, and its pairs with their
    numbers of links; nothing for a text that a tokenizer changes."""
    total, digest, own = np.zeros(3, np.int64), hashlib.sha256(), []
    for part in _text_parts(text) if text else ():
        slots = aligner.find(aligner.pieces(part))
        sizes = np.frombuffer(aligner.sizes, np.int64).reshape(-1, 4)[slots]
        if (sizes[:, 0] < 0).any():
            return [0, 0, 0], "", []
        digest.update((";" if own else "").encode() + ";".join([aligner.shown[s] for s in slots.tolist()]).encode())
        total += sizes[:, :3].sum(axis=0)
        n = sizes[:, 2]
        links = np.repeat(sizes[:, 3] - np.cumsum(n) + n, n) + np.arange(n.sum())
        keys, numbers = np.unique(np.frombuffer(aligner.links, np.uint64)[links], return_counts=True)
        own.append((keys << np.uint64(_DOC_BITS) | np.uint64(place), numbers))
    return total.tolist(), digest.hexdigest() if own else "", own


def merged_counts(slices: list[tuple[np.ndarray, np.ndarray]]) -> list[array]:
    """For each run's sorted pairs and their numbers there: twice the pair's number in all runs,
    plus one if no other pair of its right token has more."""

    def entries(run: int, pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        for at in range(0, len(pairs), 4096):
            yield from zip(pairs[at : at + 4096].tolist(), itertools.repeat(run), counts[at : at + 4096].tolist())

    answers = [array("q") for _ in slices]
    merged = heapq.merge(*(entries(run, *s) for run, s in enumerate(slices)))
    for _, same in itertools.groupby(merged, lambda entry: entry[0] >> _ID_BITS):
        same, total = list(same), {}
        for pair, _, n in same:
            total[pair] = total.get(pair, 0) + n
        best = max(total.values())
        total = {pair: 2 * n + (n == best) for pair, n in total.items()}
        for pair, run, _ in same:
            answers[run].append(total[pair])
    return answers


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the slices of all runs, one slice number after the other."""
    for table, groups in whole_groups(batches, "slice"):
        for start, end in groups:
            rows = table.slice(start, end - start)
            slices = [(np.cumsum(_unpacked(p, "<u8"), dtype=np.uint64), _unpacked(c, "<i8")) for p, c in zip(rows["pairs"].to_pylist(), rows["counts"].to_pylist())]
            answers = pa.array([_packed(np.frombuffer(a, np.int64)) for a in merged_counts(slices)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows["run"].combine_chunks(), rows["slice"].combine_chunks(), answers], ["run", "slice", "answer"])


def _added_up(id_type: pa.DataType):
    """Add up the counts of each document's links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, records, answers in zip(*(batch.column(name) for name in ("docs", "records", "answers"))):
                best, total = np.zeros((2, len(docs)), np.int64)
                for answer in answers.as_py() or ():
                    counts = _unpacked(answer["answer"], "<i8")
                    sizes, places, n = np.split(*_cut(_unpacked(records[answer["slice"]].as_py(), "<u4"), len(counts)))
                    counts = np.repeat(counts, sizes)
                    np.add.at(total, places, (counts >> 1) * n)
                    np.add.at(best, places, (counts & 1) * n)
                columns = [docs.values.field(i) for i in range(5)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(best), pa.array(total)], ["id", *_SIZES, "groups_sha256", "n_best", "count_sum"])

    return run


def _cut(values: np.ndarray, head: int) -> tuple[np.ndarray, list[int]]:
    """``values`` and where its three columns begin, of which the first has ``head`` entries."""
    return values, [head, head + (len(values) - head) // 2]


def align_tokens(docs: DataFrame, left_file: str, right_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers overlap in every document.

    ``left_file`` is a byte-level tokenizer's JSON file, ``right_file`` a sentencepiece model whose
    pieces hold a space at most in front. Both take each text behind one space, control strings in
    it as plain text. Places where tokens of both end cut a text into groups; two tokens are linked
    if they share bytes. One row per document: ``id_col``, ``n_left`` and ``n_right`` tokens,
    ``n_groups``, ``n_links``, ``groups_sha256`` (of the ids, ``1,2|3;4|5,6`` for two groups),
    ``n_best`` (links whose pair of ids no other pair of its right id outnumbers) and ``count_sum``
    (over the links, how many links of all documents have the same pair).

    Null and empty texts, and texts that a tokenizer doesn't give back unchanged, have no tokens:
    zeros and an empty digest. Repeated rows and null ids count like any others, other columns are
    ignored, and an empty table gives an empty result. Long texts are aligned in parts.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark = docs.sparkSession
    ship_package(spark)
    with open(left_file, encoding="utf-8") as f:
        spec = f.read()
    with open(right_file, "rb") as f:
        model = f.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type, kind = to_arrow_type(rows.schema["id"].dataType), rows.schema["id"].dataType.simpleString()
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fields = f"run long, docs array<struct<{_DOC_FIELDS.format(kind)}>>, pairs array<binary>, counts array<binary>, records array<binary>"
    runs = stored(rows.mapInArrow(_runs(spec, model, slices, id_type), fields), "token-runs")

    dealt = runs.select("run", F.explode(F.arrays_zip(F.sequence(F.lit(0), F.lit(slices - 1)).alias("slice"), "pairs", "counts")).alias("s"))
    dealt = dealt.select("run", "s.*").filter("pairs IS NOT NULL")
    answers = by_group(dealt, "slice").mapInArrow(_counted, "run long, slice int, answer binary")
    answers = answers.groupBy("run").agg(F.collect_list(F.struct("slice", "answer")).alias("answers"))
    found = runs.select("run", "docs", "records").join(answers, "run", "left")
    fields = f"{_DOC_FIELDS.format(kind).replace(':', '')}, n_best long, count_sum long"
    found = found.select("docs", "records", "answers").mapInArrow(_added_up(id_type), fields)
    n_groups = F.col("n_left") + F.col("n_right") - F.col("n_links")
    return found.select(F.col("id").alias(id_col), "n_left", "n_right", n_groups.alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
