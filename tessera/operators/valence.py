"""Lexicon scoring of text: tokens, lexicon loading, scoring and pooled means.

The scoring job is a map step (tokenise, look each token up) followed by a reduce step
(sum and count per key). In Spark the lookup is a broadcast hash join against the
lexicon and the reduce is a hash aggregation with a map-side partial aggregate, so a key
holding a large share of the tokens never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions import text as T
from tessera.functions.numbers import parse_integer

# The four-word lexicon the project ships as its default (word, valence).
INLINE_LEXICON = [("the", 1), ("a", 0), ("and", 2), ("there", 0)]

# A speech's date line: month, day and year.
DATE_LINE = r'''^<date="([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})">\z'''
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]


def inline_lexicon(spark: SparkSession, entries=None) -> DataFrame:
    """A lexicon given as (word, valence) pairs: ``word string, valence int``.

    Spark cannot tell the size of a table made from values; this one is small enough to broadcast.
    """
    return F.broadcast(spark.createDataFrame(entries or INLINE_LEXICON, "word string, valence int"))


def with_author(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Add ``author``: the file name up to its first underscore, case kept."""
    return lines.withColumn("author", F.substring_index(F.col(file_col), "_", 1))


def explode_tokens(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """One row per token occurrence: ``keep..., position (from 1), word``."""
    exploded = docs.select(*keep, F.posexplode(T.tokens(text_col)).alias("pos", "word"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "word")


def parse_lexicon_lines(lines: DataFrame) -> DataFrame:
    """Classify raw lexicon lines: ``line_no, value, word, valence, counts``.

    A line counts when its whitespace-separated fields are exactly a word and an
    optionally signed ASCII integer that fits 32 bits.
    """
    f = T.fields("value")
    parsed = lines.select("line_no", "value", f.alias("_f"))
    valence = F.when(F.size("_f") == 2, parse_integer(F.get(F.col("_f"), 1), "int"))
    return parsed.select(
        "line_no",
        "value",
        F.when(valence.isNotNull(), F.get(F.col("_f"), 0)).alias("word"),
        valence.alias("valence"),
        valence.isNotNull().alias("counts"),
    )


def lexicon_from_lines(lines: DataFrame) -> DataFrame:
    """The lexicon ``word, valence, line_no``: one row per word, the latest counting line wins."""
    counting = parse_lexicon_lines(lines).where("counts")
    latest = counting.groupBy("word").agg(F.max(F.struct("line_no", "valence")).alias("w"))
    return latest.select("word", F.col("w.valence").alias("valence"), F.col("w.line_no").alias("line_no"))


def lexicon_rejects(lines: DataFrame) -> DataFrame:
    """Lexicon lines that supply no entry: ``line_no, value, reason``.

    ``malformed`` lines do not count; ``superseded`` lines count but a later line has the
    same word.
    """
    parsed = parse_lexicon_lines(lines)
    winners = lexicon_from_lines(lines).select("line_no")
    rejected = parsed.join(winners, "line_no", "left_anti")
    reason = F.when(F.col("counts"), F.lit("superseded")).otherwise(F.lit("malformed"))
    return rejected.select("line_no", "value", reason.alias("reason"))


def score_tokens(tokens: DataFrame, lexicon: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``valence`` to tokens whose ``word`` is a lexicon word (code point equality).

    Spark broadcasts a lexicon within its size limit and shuffles for a larger one;
    ``how='left'`` keeps unmatched tokens with a null valence.
    """
    return tokens.join(lexicon.select("word", "valence"), "word", how)


def mean_valence(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Pooled mean per key: ``keys..., valence_sum, n_words, mean_valence``."""
    agg = scored.groupBy(*keys).agg(
        F.sum("valence").cast("long").alias("valence_sum"), F.count(F.lit(1)).alias("n_words")
    )
    return agg.withColumn("mean_valence", F.col("valence_sum").cast("double") / F.col("n_words"))


def file_years(lines: DataFrame) -> DataFrame:
    """The year of each file that has a date line such as ``<date="March 4, 1797">``: ``file_name, year``.

    The first date line by number counts, ties going to the smaller id. The month's full English
    name may be in any case, and the date has to exist.
    """
    line = T.strip_whitespace("value")
    part = lambda i: F.regexp_extract(line, DATE_LINE, i)
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(part(1)))
    date = F.try_to_date(F.concat_ws("-", part(3), month.cast("string"), part(2)), "yyyy-M-d")
    dated = lines.where(F.col("value").contains("<date=")).select("file_name", "line_no", "line_id", F.year(date).alias("year"))
    first = dated.where("year IS NOT NULL").groupBy("file_name").agg(F.min(F.struct("line_no", "line_id", "year")).alias("_d"))
    return first.select("file_name", "_d.year")


def valence_by_year(by_file: DataFrame, years: DataFrame) -> DataFrame:
    """Pool per-file sums by author and year: ``author, year, n_files, valence_sum, n_words,
    mean_valence``; an author's files without a year make one row."""
    pooled = by_file.join(years, "file_name", "left").groupBy("author", "year").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("valence_sum").cast("long").alias("valence_sum"), F.sum("n_words").cast("long").alias("n_words")
    )
    return pooled.withColumn("mean_valence", F.col("valence_sum").cast("double") / F.col("n_words"))


def lexicon_coverage(tokens: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """Share of each key's tokens that the lexicon scores: ``keys..., n_tokens, n_scored, coverage``."""
    marked = score_tokens(tokens, lexicon, how="left")
    agg = marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count("valence").alias("n_scored")
    )
    return agg.withColumn("coverage", F.col("n_scored").cast("double") / F.col("n_tokens"))


def lexicon_candidates(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Words that the lexicon lacks, with the tone of the lines they stand in:
    ``word, n, n_lines, n_scored, valence_sum, tone``.

    ``n_scored`` and ``valence_sum`` cover the scored tokens of a word's lines, each line once.
    Lines are scored first and then meet their sums again as whole texts, so that words are only
    ever gathered by word: no task holds the words of many lines at once.
    """
    scored = score_tokens(lines.select("line_id", F.explode(T.tokens("value")).alias("word")), lexicon)
    sums = scored.groupBy("line_id").agg(F.count(F.lit(1)).alias("n_scored"), F.sum("valence").alias("valence_sum"))
    entry = lambda n, n_lines: lambda w: F.struct(w.alias("word"), F.lit(n).alias("n"), F.lit(n_lines).alias("n_lines"))
    toned = lines.select("line_id", "value").join(sums, "line_id", "left").select("n_scored", "valence_sum", T.tokens("value").alias("_t"))
    uses = toned.select(
        "n_scored", "valence_sum", F.explode(F.concat(F.transform("_t", entry(1, 0)), F.transform(F.array_distinct("_t"), entry(0, 1)))).alias("_e")
    )
    per_line = lambda c: F.coalesce(F.sum(F.col("_e.n_lines") * F.col(c)), F.lit(0)).alias(c)
    found = uses.groupBy("_e.word").agg(F.sum("_e.n").alias("n"), F.sum("_e.n_lines").alias("n_lines"), per_line("n_scored"), per_line("valence_sum"))
    found = found.join(lexicon.select("word"), "word", "left_anti")
    return found.withColumn("tone", F.when(F.col("n_scored") > 0, F.col("valence_sum") / F.col("n_scored")))


def word_counts(tokens: DataFrame, keys: list[str]) -> DataFrame:
    """Occurrences of each word per key: ``keys..., word, n``."""
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(scored: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent scored words per key: ``key, rank, word, n, valence``.

    Ties go to the word first in code-point order. The per-key ranking sees one row per
    distinct (key, word) after the aggregate, so its size is bounded by the lexicon.
    """
    counts = scored.groupBy(key, "word").agg(
        F.count(F.lit(1)).alias("n"), F.max("valence").alias("valence")
    )
    w = Window.partitionBy(key).orderBy(F.col("n").desc(), F.col("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(key, F.col("rank").cast("int").alias("rank"), "word", "n", "valence")


def word_shifts(scored: DataFrame, key: str) -> DataFrame:
    """How much each scored word moves a key's mean valence away from the mean of all tokens:
    ``key, word, valence, n_<key>, n_all, shift``.

    A word adds the difference between its share of the key's scored tokens and its share of all
    of them, times the distance of its valence from the mean of all. Every key has a row for
    every scored word, as one it never uses counts too; the shifts of a key sum to the
    difference of the means. Differences are taken between whole numbers, so equal shares give 0.
    """
    own = f"n_{key}"
    counts = scored.groupBy(key, "word").agg(F.count(F.lit(1)).alias(own), F.max("valence").alias("valence"))
    words = counts.groupBy("word").agg(F.max("valence").alias("valence"), F.sum(own).alias("n_all"))
    totals = words.agg(F.sum("n_all").alias("_n"), F.sum(F.col("n_all") * F.col("valence")).alias("_sum"))
    keys = counts.groupBy(key).agg(F.sum(own).alias("_own"))
    # The result is the grid of keys and words, and the totals are one row.
    grid = keys.crossJoin(words).crossJoin(F.broadcast(totals)).join(counts.drop("valence"), [key, "word"], "left").fillna(0, [own])
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    share = (whole(own) * whole("_n") - whole("n_all") * whole("_own")).cast("double") / F.col("_own") / F.col("_n")
    distance = (whole("valence") * whole("_n") - whole("_sum")).cast("double") / F.col("_n")
    return grid.select(key, "word", "valence", own, "n_all", (share * distance).alias("shift"))


def distinct_words(tokens: DataFrame, key: str) -> DataFrame:
    """Vocabulary size per key.

    Words are made distinct before the shuffle, so it carries each task's vocabulary and not
    its tokens. A sketch would be smaller, but is off by whole words for small vocabularies.
    """
    return tokens.groupBy(key).agg(F.count_distinct("word").cast("double").alias("distinct_words"))
