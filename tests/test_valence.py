from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.operators import pairs as P
from tessera.operators import valence as V
from tessera.plans import valence as PV
import pytest

from tests import pyref
from tests.compare import duckdb_rows, same_rows, spark_rows


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_no int, value string")


def test_lexicon_last_line_wins_and_skips_malformed(spark):
    lines = _lines(spark, [(1, "good\t3"), (2, "bad\t-3"), (3, "not good\t-2"), (4, ""), (5, "good\t2"),
                           (6, "x\t2.5"), (7, "y\tn/a"), (8, "z"), (9, "w\t1\t2"), (10, "big\t99999999999")])
    lex = {r.word: (r.valence, r.line_no) for r in V.lexicon_from_lines(lines).collect()}
    assert lex == {"good": (2, 5), "bad": (-3, 2)}
    rejects = {r.line_no: r.reason for r in V.lexicon_rejects(lines).collect()}
    assert rejects == {1: "superseded", 3: "malformed", 4: "malformed", 6: "malformed", 7: "malformed",
                       8: "malformed", 9: "malformed", 10: "malformed"}


def test_lexicon_matches_python_on_stored_lines(spark, sf01):
    got = {r.word: (r.valence, r.line_no) for r in PV.lexicon(spark, sf01).collect()}
    want = {}
    for r in sorted(pq.read_table(f"{sf01}/lexicon_lines.parquet").to_pylist(), key=lambda r: r["line_no"]):
        parsed = pyref.lexicon_line(r["value"])
        if parsed:
            want[parsed[0]] = (parsed[1], r["line_no"])
    assert got == want
    rejected = {r.line_no for r in PV.lexicon_rejects(spark, sf01).collect()}
    kept = {ln for _, ln in got.values()}
    assert not rejected & kept
    assert len(rejected | kept) == pq.read_metadata(f"{sf01}/lexicon_lines.parquet").num_rows


def test_pooled_mean_by_author(spark):
    # Made-up speech files for the test.
    rows = [
        (1, "alpha_speeches_001.txt", '<title="The First Talk">'),
        (2, "alpha_speeches_001.txt", '<date="May 1, 1801">'),
        (3, "alpha_speeches_001.txt", "The cat AND the dog. [the applause]"),
        (4, "alpha_speeches_001.txt", "There's a 2nd bird."),
        (5, "alpha_speeches_002.txt", "and"),
        (6, "beta_speeches_001.txt", "a there"),
        (7, "gamma_speeches_001.txt", "nothing matches"),
        (8, "gamma", None),
    ]
    lines = V.with_author(spark.createDataFrame(rows, "line_id long, file_name string, value string"))
    toks = V.explode_tokens(lines, "value", ["line_id", "author", "file_name"])
    scored = V.score_tokens(toks, V.inline_lexicon(spark))
    by_author = {r.author: (r.valence_sum, r.n_words, r.mean_valence) for r in V.mean_valence(scored, ["author"]).collect()}
    assert by_author == {"alpha": (7, 7, 1.0), "beta": (0, 2, 0.0)}
    by_file = {r.file_name: (r.valence_sum, r.n_words) for r in V.mean_valence(scored, ["author", "file_name"]).collect()}
    assert by_file == {"alpha_speeches_001.txt": (5, 6), "alpha_speeches_002.txt": (2, 1), "beta_speeches_001.txt": (0, 2)}
    cover = {r.author: (r.n_tokens, r.n_scored) for r in V.lexicon_coverage(toks, V.inline_lexicon(spark), ["author"]).collect()}
    assert cover["gamma"] == (2, 0)


def test_file_means_sum_to_author_means(spark, sf01):
    files = PV.valence_by_file(spark, sf01).groupBy("author").agg(F.sum("valence_sum").alias("s"), F.sum("n_words").alias("n"))
    files = {r.author: (r.s, r.n) for r in files.collect()}
    authors = {r.author: (r.valence_sum, r.n_words) for r in PV.valence_by_author(spark, sf01).collect()}
    assert files == authors


def test_word_counts_cover_all_tokens(spark, sf01):
    total = PV.author_word_counts(spark, sf01).agg(F.sum("n")).first()[0]
    assert total == PV.speech_tokens(spark, sf01).count()


def test_top_words_ranked_with_ties_by_word(spark):
    rows = [(1, "a_1.txt", "the the and and there a")]
    lines = V.with_author(spark.createDataFrame(rows, "line_id long, file_name string, value string"))
    toks = V.explode_tokens(lines, "value", ["line_id", "author"])
    top = V.top_words(V.score_tokens(toks, V.inline_lexicon(spark)), "author", 3).orderBy("rank").collect()
    assert [(r.rank, r.word, r.n) for r in top] == [(1, "and", 2), (2, "the", 2), (3, "a", 1)]


def test_distinct_words_within_five_percent(spark, sf01):
    approx = {r.author: r.distinct_words for r in PV.distinct_words_by_author(spark, sf01).collect()}
    toks = PV.speech_tokens(spark, sf01).join(PV.lines_with_author(spark, sf01).select("line_id", "author"), "line_id")
    exact = {r.author: r.n for r in toks.groupBy("author").agg(F.countDistinct("word").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for a, n in exact.items():
        assert abs(approx[a] - n) <= 0.05 * n


def test_mapper_lines_reduce_to_author_means(spark, sf01):
    pairs = P.classify_pairs(PV.score_pairs(spark, sf01).withColumn("source", F.lit("m")))
    means = {r.key: (r.valence_sum, r.n_pairs) for r in P.mean_by_key(pairs.where("valence is not null")).collect()}
    authors = {r.author: (r.valence_sum, r.n_words) for r in PV.valence_by_author(spark, sf01).collect()}
    assert means == authors


def test_pairs(spark):
    rows = [(1, "s", "x\t1"), (2, "s", "y\t-3"), (3, "s", "x\t2"), (4, "s", "x"), (5, "s", "  x\t-3 \r"),
            (6, "s", "x\t+4"), (7, "s", "x\t1\t2"), (8, "s", "x\t1.5"), (9, "s", "x 3"), (10, "s", ""),
            (11, "s", "x\t12345678901234567890"), (12, "s", "('Alpha', 2)")]
    lines = spark.createDataFrame(rows, "line_id long, source string, value string")
    parsed = {r.line_id: (r.key, r.valence) for r in P.parse_pairs(lines).collect()}
    assert parsed == {1: ("x", 1), 2: ("y", -3), 3: ("x", 2), 5: ("x", -3), 6: ("x", 4)}
    bad = {r.line_id for r in P.malformed_pairs(lines).collect()}
    assert bad == {4, 7, 8, 9, 10, 11, 12}
    tup = {r.line_id: (r.key, r.valence) for r in P.parse_tuple_pairs(lines).collect()}
    assert tup == {12: ("alpha", 2)}
    means = {r.key: r.mean_valence for r in P.mean_by_key(P.parse_pairs(lines)).collect()}
    assert means["y"] == -3.0


def test_pairs_match_python_on_stored_lines(spark, odd):
    rows = pq.read_table(f"{odd}/pair_lines.parquet").to_pylist()
    got = {r.line_id: (r.key, r.valence) for r in PV.pair_lines_parsed(spark, odd).collect()}
    want = {r["line_id"]: pyref.pair_line(r["value"]) for r in rows if pyref.pair_line(r["value"])}
    assert got == want
    got_t = {r.line_id: (r.key, r.valence) for r in PV.tuple_pairs(spark, odd).collect()}
    want_t = {r["line_id"]: pyref.tuple_line(r["value"]) for r in rows if pyref.tuple_line(r["value"])}
    assert got_t == want_t
    bad = {r.line_id for r in PV.malformed_pair_lines(spark, odd).collect()}
    assert bad == {r["line_id"] for r in rows} - set(want)


ORACLE_PAIRS = [
    (PV.lexicon, PV.LEXICON_FROM_LINES_SQL),
    (PV.lexicon_rejects, PV.LEXICON_REJECTS_SQL),
    (PV.pair_lines_parsed, PV.PAIR_LINES_PARSED_SQL),
    (PV.malformed_pair_lines, PV.MALFORMED_PAIR_LINES_SQL),
    (PV.pair_mean_by_key, PV.PAIR_MEAN_BY_KEY_SQL),
    (PV.tuple_pairs, PV.PAIR_TUPLE_STYLE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_PAIRS, ids=[j.__name__ for j, _ in ORACLE_PAIRS])
def test_parsers_match_reference_sql_on_odd_tables(spark, odd, job, sql):
    ok, why = same_rows(spark_rows(job(spark, odd)), duckdb_rows(odd, sql)[1])
    assert ok, why


def test_years_of_files_by_their_first_date_line(spark):
    lines = [("a_1", 2, '<date="March 4, 1797">'), ("a_1", 3, '<date="May 1, 1800">'), ("a_2", 1, ' \t<date="FEBRUARY 29, 2024">\r'), ("b_1", 1, '<date="February 30, 2024">'),
             ("b_1", 2, 'said <date="May 1, 1800">'), ("b_2", 1, '<date="May 01, 1801"> '), ("b_3", 5, '<date="Mai 1, 1801">'), ("b_3", 5, '<date="June 3, 0999">')]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(lines)], "line_id long, file_name string, line_no int, value string")
    assert {r.file_name: r.year for r in V.file_years(rows).collect()} == {"a_1": 1797, "a_2": 2024, "b_2": 1801, "b_3": 999}


def test_sums_over_years_equal_those_by_author(spark, odd):
    years = PV.valence_by_year(spark, odd)
    pooled = years.groupBy("author").agg(F.sum("valence_sum").alias("valence_sum"), F.sum("n_words").alias("n_words"))
    ok, why = same_rows(spark_rows(pooled), spark_rows(PV.valence_by_author(spark, odd).select("author", "valence_sum", "n_words")))
    assert ok, why
    assert years.where("year IS NOT NULL").count() > 0


def test_candidates_for_the_lexicon(spark, odd):
    lines = spark.createDataFrame([(1, "Good dog, dog"), (2, "bad dog"), (3, "cat"), (4, None)], "line_id long, value string")
    lexicon = spark.createDataFrame([("good", 3), ("bad", -1)], "word string, valence int")
    candidates = V.lexicon_candidates(lines, lexicon)
    assert "Window" not in candidates._jdf.queryExecution().toString()  # it would hold the words of many lines in one task
    found = {r[0]: tuple(r[1:]) for r in candidates.collect()}
    assert found == {"dog": (3, 2, 2, 2, 1.0), "cat": (1, 1, 0, 0, None)}
    n = PV.lexicon_candidates(spark, odd).agg(F.sum("n")).first()[0]
    assert n + PV.scored_speech_tokens(spark, odd).count() == PV.speech_tokens(spark, odd).count()


def test_word_shifts(spark, sf01):
    """Two invented authors with a word each, then exact fractions over the stored lines."""
    scored = spark.createDataFrame([("x", "good", 3), ("y", "bad", -1)], "author string, word string, valence int")
    assert sorted((r.author, r.word, r.shift) for r in V.word_shifts(scored, "author").collect()) == [("x", "bad", 1.0), ("x", "good", 1.0), ("y", "bad", -1.0), ("y", "good", -1.0)]
    rows = PV.word_shifts_by_author(spark, sf01).collect()
    words = {r.word: (r.n_all, r.valence) for r in rows}
    total = sum(n for n, _ in words.values())
    mean = Fraction(sum(n * v for n, v in words.values()), total)
    own = Counter()
    for r in rows:
        own[r.author] += r.n_author
    assert len(rows) == len(words) * len(own) and sum(own.values()) == total
    for r in rows:
        exact = (Fraction(r.n_author, own[r.author]) - Fraction(r.n_all, total)) * (r.valence - mean)
        assert r["shift"] == pytest.approx(float(exact), rel=1e-13, abs=0)
    means = {r.author: r.mean_valence for r in PV.valence_by_author(spark, sf01).collect()}
    for author, valence in means.items():
        assert sum(r["shift"] for r in rows if r.author == author) == pytest.approx(valence - float(mean), abs=1e-9)
