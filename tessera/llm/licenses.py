"""Find licence notices and SPDX tags in texts and judge how freely the text may be used."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

#: Notice phrases, as lower-cased words, and the licence that each one names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
#: How freely a licence lets a text be used for training, from 0 (not at all) to 1.
FREEDOM = {
    "mit": 1.0, "apache-2": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "public-domain": 1.0, "cc-by": 0.9,
    "mpl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
}
UNKNOWN_FREEDOM = 0.2

_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}
#: Bytes of words in lower case (0-9, a-z and all beyond ASCII), a space for every other byte.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def licence_name(identifier: str) -> str:
    """The label of an SPDX identifier: the longest known name that it starts with, else itself."""
    name = identifier.lower()
    return max((k for k in FREEDOM if name == k or name.startswith((f"{k}-", f"{k}."))), key=len, default=name)


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order, by the shunting-yard algorithm.

    ``with`` binds closest, then ``and``, then ``or``. Text that no longer fits an expression
    ends it; a missing bracket closes at the end.
    """
    out, held, operand_next = [], [], True
    for symbol in _SYMBOL.findall(expression):
        low = symbol.lower()
        if symbol == "(" and operand_next:
            held.append(low)
        elif symbol == ")" and "(" in held and not operand_next:
            while (top := held.pop()) != "(":
                out.append(top)
        elif low in _BINDS and not operand_next:
            while held and held[-1] != "(" and _BINDS[held[-1]] >= _BINDS[low]:
                out.append(held.pop())
            held.append(low)
            operand_next = True
        elif symbol not in "()" and low not in _BINDS and operand_next:
            out.append(symbol)
            operand_next = False
        else:
            break
    while operand_next and held:  # a cut-off end: open brackets, then the operator that lacks its right side
        operand_next = held.pop() not in _BINDS
    return out + [x for x in reversed(held) if x != "("]


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """The licences that an expression names, and its freedom: the freer side of an ``or``, the
    stricter of an ``and``; an exception after ``with`` keeps its licence's. None if it names none."""
    names, values = set(), []
    for symbol in postfix(expression):
        if symbol in _BINDS:
            right, left = values.pop(), values.pop()
            if symbol == "with":
                names.discard(right[0])
                values.append(left)
            else:
                values.append(("", (min if symbol == "and" else max)(left[1], right[1])))
        else:
            name = licence_name(symbol)
            names.add(name)
            values.append((name, FREEDOM.get(name, UNKNOWN_FREEDOM)))
    return names, values[-1][1] if values else None


def _scanned(phrases: dict[str, str]):
    place = pa.struct([("phrase", pa.string()), ("word", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        found = ahocorasick.Automaton()
        for phrase in phrases:
            found.add_word(f" {phrase} ", phrase)
        found.add_word(" spdx license identifier ", "")
        found.make_automaton()
        for batch in batches:
            sizes, places, tags, labels, scores = [], [], [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
                flat = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
                at, tagged, last, word = [], False, 0, 0
                for end, phrase in found.iter(flat):
                    if phrase:
                        start = end - len(phrase) - 1
                        word += flat.count(" ", last, start) - flat.count(" ", start, last)
                        last = start
                        at.append({"phrase": phrase, "word": word})
                    tagged |= not phrase
                expressions = [m[1].strip() for m in _TAG.finditer(text)] if tagged else []
                names = {phrases[p["phrase"]] for p in at}
                freedom = [FREEDOM.get(n, UNKNOWN_FREEDOM) for n in names]
                for named, value in map(evaluate, expressions):
                    names |= named
                    freedom += [] if value is None else [value]
                sizes.append(len(words))
                places.append(at)
                tags.append(expressions)
                labels.append(sorted(names))
                scores.append(min(freedom, default=0.0))
            columns = [(sizes, pa.int64()), (places, pa.list_(place)), (tags, pa.list_(pa.string())), (labels, pa.list_(pa.string())), (scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in columns)], ["id", "n_words", "places", "expressions", "labels", "score"])

    return run


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence evidence in every document: ``id_col, n_words, places, expressions, labels, score``.

    Words are runs of ASCII letters and digits and all characters beyond ASCII, with A-Z
    lower-cased. ``places`` lists each notice phrase and the word it starts at, ``expressions``
    the text after each SPDX tag, ``labels`` all licences named by either. ``score`` is the
    freedom of the strictest of them, 0 if the text states none.

    ``phrases`` maps phrases to licences and defaults to ``PHRASES``. Null and empty texts have
    no words and no evidence. Each row is scanned alone, so repeated rows and null ids give rows
    of their own; other columns are ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    fields = f"id {kind}, n_words long, places array<struct<phrase: string, word: long>>, expressions array<string>, labels array<string>, score double"
    return rows.mapInArrow(_scanned(PHRASES if phrases is None else phrases), fields).withColumnRenamed("id", id_col)
