"""Scored pair lines (``key<TAB>integer``): parsing, quarantine and per-key means.

These are the reducer's input records. Parsing never fails the job: a malformed line is
set aside with its identity so it can be inspected or repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.functions.numbers import parse_integer


def classify_pairs(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``key`` and ``valence`` (both null for a malformed line).

    After stripping outer whitespace a line must split at tabs into exactly two fields,
    the second an optionally signed ASCII integer that fits 64 bits once its surrounding
    spaces are removed. The key is the first field exactly as written.
    """
    parts = F.split(T.strip_whitespace(value_col), "\t", -1)
    valence = F.when(F.size(parts) == 2, parse_integer(T.strip_whitespace(F.get(parts, 1)), "bigint"))
    return lines.withColumn("valence", valence).withColumn(
        "key", F.when(F.col("valence").isNotNull(), F.get(parts, 0))
    )


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Valid pair lines as ``line_id, key, valence``."""
    return classify_pairs(lines).where(F.col("valence").isNotNull()).select("line_id", "key", "valence")


def malformed_pairs(lines: DataFrame) -> DataFrame:
    """Lines that are not key, tab, integer: ``line_id, source, value`` unchanged."""
    return classify_pairs(lines).where(F.col("valence").isNull()).select("line_id", "source", "value")


def parse_tuple_pairs(lines: DataFrame) -> DataFrame:
    """Lines written as ``('Key', n)``: ``line_id, key, valence`` with a lower-cased key.

    The line is stripped, lower-cased and loses every parenthesis and apostrophe; it then
    splits at its first comma. The key is kept untrimmed.
    """
    s = F.translate(F.lower(T.strip_whitespace("value")), "()'", "")
    comma = F.instr(s, ",")
    rest = T.strip_whitespace(F.substring(s, comma + 1, 1 << 30))
    valence = F.when(comma > 0, parse_integer(rest, "bigint"))
    key = F.substring(s, F.lit(1), comma - 1)
    return (
        lines.select("line_id", key.alias("key"), valence.alias("valence"))
        .where(F.col("valence").isNotNull())
    )


def mean_by_key(pairs: DataFrame) -> DataFrame:
    """Per-key ``valence_sum, n_pairs, mean_valence`` (a pooled mean)."""
    # A sum of 64-bit values may need more than 64 bits: it is then null, but the mean is not.
    total = F.sum(F.col("valence").cast("decimal(38,0)"))
    return pairs.groupBy("key").agg(
        total.try_cast("long").alias("valence_sum"),
        F.count(F.lit(1)).alias("n_pairs"),
        (total.cast("double") / F.count(F.lit(1))).alias("mean_valence"),
    )
