"""Language identification by the rank order of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ship_package

RANKS = 300  # n-grams in a profile
_BITS = np.uint64(21)

Profiles = dict[str, tuple[np.ndarray, np.ndarray]]


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of 1 to 3 characters of the text's words, with their counts.

    Characters other than letters separate words; one blank on either side counts as part of
    a word. A run around a blank belongs to no word.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]]).astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    pairs = codes[:-1] << _BITS | codes[1:]
    triples = pairs[:-1] << _BITS | codes[2:]
    return np.unique(np.concatenate([codes[codes != 0], pairs, triples[codes[1:-1] != 0]]), return_counts=True)


def top_ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams first; equal counts go by n-gram."""
    return grams[np.lexsort((grams, -counts))[:RANKS]]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, list] = {}

    def summed(lang: str) -> tuple[np.ndarray, np.ndarray]:
        grams, place = np.unique(np.concatenate([g for g, _ in total[lang]]), return_inverse=True)
        return grams, np.bincount(place, np.concatenate([c for _, c in total[lang]])).astype(np.int64)

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            total.setdefault(lang, []).append(ngrams(text.as_py()))
            if len(total[lang]) >= 500:
                total[lang] = [summed(lang)]
    for lang in total:
        grams, counts = summed(lang)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """The ``RANKS`` most frequent n-grams of each language, over all its texts.

    Rows without a language or text are passed over. The result has one short profile for each
    language: its n-grams in order, and their ranks.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = rows.mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < RANKS)
    found: dict[str, list] = {}
    for r in top.select("lang", "gram", "rank").collect():
        found.setdefault(r[0], []).append((r[1], r[2]))
    return {lang: tuple(np.array(sorted(rows), np.int64).T) for lang, rows in sorted(found.items())}


def distance(ranked: np.ndarray, profile: tuple[np.ndarray, np.ndarray]) -> float:
    """Out-of-place distance from 0 to 1; an n-gram that the profile lacks is out by ``RANKS``."""
    grams, ranks = profile
    at = np.minimum(np.searchsorted(grams, ranked), len(grams) - 1)
    out = np.where(grams[at] == ranked, np.abs(ranks[at] - np.arange(len(ranked))), RANKS)
    return float(out.sum()) / (RANKS * len(ranked))


def _identified(profiles: Profiles):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                grams, counts = ngrams(text.as_py())
                grams, counts = (grams.view(np.int64), counts) if (grams != 0).any() else ([], [])
                if len(grams) == 0 or not profiles:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                ranked = top_ranked(grams, counts)
                near = sorted((distance(ranked, p), lang) for lang, p in profiles.items())
                langs.append(near[0][1])
                scores.append(1 - near[0][0] / near[1][0] if len(near) > 1 and near[1][0] else 1 - near[0][0])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every document: the language whose profile is nearest.

    ``score`` tells how much nearer it is than the next one, from 0 (a tie, which goes to the
    name that sorts first) to 1. Null texts and texts without a letter are ``und`` with score 0,
    as is everything without profiles. Rows are judged alone: repeated rows and null ids give
    rows of their own, other columns are ignored, an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_identified(profiles), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
