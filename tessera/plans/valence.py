"""Valence jobs over stored speech lines, lexicon lines and scored pair lines.

Each function takes a session and the folder holding the Parquet tables and returns a
DataFrame. Whole jobs also write their outputs (text lines, quarantine tables) into a
fresh folder under the session's shared checkpoint folder, and return the result read
back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.functions.numbers import shortest_decimal
from tessera.operators import pairs as P
from tessera.operators import valence as V
from tessera.session import run_folder, ship_package
from tessera.sources.readers import read_table, read_table_stream
from tessera.sources.sinks import read_back, tab_pair, write_lines, write_table
from tessera.streaming import jobs as SJ


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "speech_lines")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.lexicon_from_lines(read_table(spark, tables_dir, "lexicon_lines"))


def _author_tokens(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    lines = V.with_author(_lines(spark, tables_dir).select("line_id", "file_name", "value"))
    return V.explode_tokens(lines, "value", ["line_id", "author", *(extra or [])])


def speech_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence of every speech line: ``line_id, position, word``."""
    return V.explode_tokens(_lines(spark, tables_dir), "value", ["line_id"])


def cleaned_speech_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's cleaned text (lower-cased, asides deleted, punctuation/digits/newlines blanked)."""
    return _lines(spark, tables_dir).select("line_id", T.clean_text("value").alias("clean"))


def lines_with_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line tagged with the author from its file-name prefix."""
    lines = V.with_author(_lines(spark, tables_dir))
    return lines.select("line_id", "author", "file_name", "line_no", F.col("value").alias("text"))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon loaded from its raw lines: ``word, valence, line_no``."""
    return _lexicon(spark, tables_dir)


def lexicon_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of the loaded lexicon have each valence: ``valence, n_words``."""
    return _lexicon(spark, tables_dir).groupBy("valence").agg(F.count(F.lit(1)).alias("n_words"))


def lexicon_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon lines that supply no entry, with the reason."""
    return V.lexicon_rejects(read_table(spark, tables_dir, "lexicon_lines"))


def scored_speech_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that are lexicon words, with their valence."""
    scored = V.score_tokens(speech_tokens(spark, tables_dir), _lexicon(spark, tables_dir))
    return scored.select("line_id", "position", "word", "valence")


def valence_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole valence job: pooled mean valence per author, also written as
    ``author<TAB>mean`` text lines."""
    scored = V.score_tokens(_author_tokens(spark, tables_dir), _lexicon(spark, tables_dir))
    means = V.mean_valence(scored, ["author"])
    out = run_folder(spark, "valence_by_author")
    write_table(means, f"{out}/means")
    result = read_back(spark, f"{out}/means")
    ship_package(spark)
    write_lines(result, tab_pair("author", shortest_decimal("mean_valence")), f"{out}/lines")
    return result


def valence_inline_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valence per author with the shipped four-word lexicon."""
    scored = V.score_tokens(_author_tokens(spark, tables_dir), V.inline_lexicon(spark))
    return V.mean_valence(scored, ["author"])


def valence_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valence per speech file, with its author."""
    scored = V.score_tokens(_author_tokens(spark, tables_dir, ["file_name"]), _lexicon(spark, tables_dir))
    return V.mean_valence(scored, ["author", "file_name"])


def valence_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valence per author and year, by the date line at the head of every speech."""
    return V.valence_by_year(valence_by_file(spark, tables_dir), V.file_years(_lines(spark, tables_dir)))


def author_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word per author."""
    return V.word_counts(_author_tokens(spark, tables_dir), ["author"])


def lexicon_coverage_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each author's tokens the lexicon scores."""
    return V.lexicon_coverage(_author_tokens(spark, tables_dir), _lexicon(spark, tables_dir), ["author"])


def lexicon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to consider for the lexicon, with their use and the tone around them."""
    return V.lexicon_candidates(_lines(spark, tables_dir), _lexicon(spark, tables_dir))


def top_words_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's ten most used lexicon words."""
    scored = V.score_tokens(_author_tokens(spark, tables_dir), _lexicon(spark, tables_dir))
    return V.top_words(scored, "author", 10)


def word_shifts_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What makes each author sound more positive or negative than all authors together, by word."""
    scored = V.score_tokens(_author_tokens(spark, tables_dir), _lexicon(spark, tables_dir))
    return V.word_shifts(scored, "author")


def distinct_words_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size per author."""
    return V.distinct_words(_author_tokens(spark, tables_dir), "author")


def source_valence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valence per ``source`` of the documents table, with the four-word lexicon."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    toks = docs.select("source", F.explode(T.tokens("text")).alias("word"))
    scored = V.score_tokens(toks, V.inline_lexicon(spark))
    return V.mean_valence(scored, ["source"])


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole mapper job: one ``author<TAB>valence`` line per scored token, also written
    as a text output (the reducer's input)."""
    scored = V.score_tokens(_author_tokens(spark, tables_dir), _lexicon(spark, tables_dir))
    pairs = scored.select("line_id", "position", tab_pair("author", F.col("valence").cast("string")).alias("value"))
    out = run_folder(spark, "score_pairs")
    write_table(pairs, f"{out}/pairs")
    result = read_back(spark, f"{out}/pairs")
    write_lines(result, "value", f"{out}/lines")
    return result


def pair_lines_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ``key<TAB>integer`` lines as typed rows."""
    return P.parse_pairs(read_table(spark, tables_dir, "pair_lines"))


def malformed_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair lines that are not ``key<TAB>integer``."""
    return P.malformed_pairs(read_table(spark, tables_dir, "pair_lines"))


def tuple_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair lines written as ``('Key', n)``, with lower-cased keys."""
    return P.parse_tuple_pairs(read_table(spark, tables_dir, "pair_lines"))


def pair_mean_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole reducer job: parse pair lines, quarantine malformed ones, and report each
    key's mean, also written as ``key<TAB>mean`` text lines."""
    lines = P.classify_pairs(read_table(spark, tables_dir, "pair_lines"))
    out = run_folder(spark, "pair_mean_by_key")
    write_table(lines.where(F.col("valence").isNull()).select("line_id", "source", "value"), f"{out}/quarantine")
    means = P.mean_by_key(lines.where(F.col("valence").isNotNull()))
    write_table(means, f"{out}/means")
    result = read_back(spark, f"{out}/means")
    ship_package(spark)
    write_lines(result, tab_pair("key", shortest_decimal("mean_valence")), f"{out}/lines")
    return result


def streaming_valence(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running mean valence per author over a stream of speech lines; returns the
    current result once the available input is consumed."""
    out = run_folder(spark, "streaming_valence", run_dir)
    lines = read_table_stream(spark, tables_dir, "speech_lines")
    SJ.speech_valence(lines, _lexicon(spark, tables_dir), out)
    return SJ.current_valence(spark, out)


# Reference SQL (DuckDB dialect) for the lexicon and pair-line parsers; tests compare the
# Spark jobs with it over the same tables registered as views.

WS_CLASS_SQL = "\\pZ\\t-\\r\\x{1c}-\\x{1f}\\x{85}"

LEXICON_LINES_SQL = f"""
fields AS (
  SELECT line_no, value, regexp_extract_all(value, '[^{WS_CLASS_SQL}]+') AS f FROM lexicon_lines
),
counting AS (
  SELECT line_no, value, f[1] AS word, TRY_CAST(f[2] AS INTEGER) AS valence FROM fields
  WHERE len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
),
winners AS (
  SELECT word, arg_max(valence, line_no) AS valence, max(line_no) AS line_no FROM counting GROUP BY word
)"""

LEXICON_FROM_LINES_SQL = "WITH" + LEXICON_LINES_SQL + "\nSELECT word, valence, line_no FROM winners"

LEXICON_REJECTS_SQL = "WITH" + LEXICON_LINES_SQL + """
SELECT l.line_no, l.value,
       CASE WHEN l.line_no IN (SELECT line_no FROM counting) THEN 'superseded' ELSE 'malformed' END AS reason
FROM lexicon_lines l WHERE l.line_no NOT IN (SELECT line_no FROM winners)
"""

PAIR_LINES_SQL = f"""
stripped AS (
  SELECT line_id, source, value,
         string_split(regexp_replace(value, '^[{WS_CLASS_SQL}]+|[{WS_CLASS_SQL}]+$', '', 'g'), chr(9)) AS f
  FROM pair_lines
),
checked AS (
  SELECT *, regexp_replace(f[2], '^[{WS_CLASS_SQL}]+|[{WS_CLASS_SQL}]+$', '', 'g') AS v FROM stripped
),
parsed AS (
  SELECT line_id, source, value, f[1] AS key, TRY_CAST(v AS BIGINT) AS valence FROM checked
  WHERE len(f) = 2 AND regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
)"""

PAIR_LINES_PARSED_SQL = "WITH" + PAIR_LINES_SQL + "\nSELECT line_id, key, valence FROM parsed"

MALFORMED_PAIR_LINES_SQL = "WITH" + PAIR_LINES_SQL + """
SELECT line_id, source, value FROM pair_lines WHERE line_id NOT IN (SELECT line_id FROM parsed)
"""

PAIR_MEAN_BY_KEY_SQL = "WITH" + PAIR_LINES_SQL + """
SELECT key, sum(valence)::BIGINT AS valence_sum, count(*) AS n_pairs, sum(valence)::DOUBLE / count(*) AS mean_valence
FROM parsed GROUP BY key
"""

PAIR_TUPLE_STYLE_SQL = f"""
WITH cleaned AS (
  SELECT line_id,
         replace(replace(replace(lower(regexp_replace(value, '^[{WS_CLASS_SQL}]+|[{WS_CLASS_SQL}]+$', '', 'g')), '(', ''), ')', ''), '''', '') AS s
  FROM pair_lines
),
split AS (
  SELECT line_id, s[:strpos(s, ',') - 1] AS key,
         regexp_replace(s[strpos(s, ',') + 1:], '^[{WS_CLASS_SQL}]+|[{WS_CLASS_SQL}]+$', '', 'g') AS rest
  FROM cleaned WHERE strpos(s, ',') > 0
)
SELECT line_id, key, TRY_CAST(rest AS BIGINT) AS valence FROM split
WHERE regexp_full_match(rest, '[+-]?[0-9]+') AND TRY_CAST(rest AS BIGINT) IS NOT NULL
"""
