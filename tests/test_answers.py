import datetime as dt

import pytest

from tessera.operators import answers as A
from tessera.plans import answers as PA
from tests.compare import duckdb_rows, same_rows, spark_rows


def test_replaced_pages(spark):
    """Invented fetches: one URL changed, one gone, one the same again, one changed back."""
    rows = [
        (1, "a", 200, 1, "old"), (2, "a", 200, 2, "new"), (3, "b", 200, 1, "x"), (4, "b", None, 2, None),
        (5, "c", 200, 1, "same"), (6, "c", 200, 2, "same"), (7, "d", 200, 1, "x"), (8, "d", 200, 2, "y"), (9, "d", 200, 3, "x"),
        (10, "e", 200, 1, " "), (11, "e", 404, 2, None), (12, "f", 200, 1, "x"), (13, "f", 200, 1, None),
    ]
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    fetches = spark.createDataFrame([(p, u, s, day(d), t) for p, u, s, d, t in rows], "page_id long, url string, status int, fetched_at timestamp, page_text string")
    assert sorted(map(tuple, A.replaced_pages(fetches).collect())) == [(1, 2, "changed"), (3, 4, "gone"), (8, 9, "changed"), (12, 13, "changed")]


def test_grounding_of_answers(spark):
    """Invented answers: tokens from the notes, from one or two pages, from nowhere, and none at all."""
    answered = spark.createDataFrame([(1, "Red fox, red HEN; ox!"), (2, "..."), (3, "lost")], "request_id long, final_response string")
    requests = spark.createDataFrame([(1, "a fox", None), (2, None, "why"), (3, None, None)], "request_id long, notes string, question string")
    hits = spark.createDataFrame([(1, 11), (1, 11), (1, 10), (2, 10), (1, 99)], "request_id long, page_id long")
    texts = spark.createDataFrame([(10, "red fox"), (11, "hen fox hen"), (12, "lost")], "page_id long, page_text string")
    sources = A.term_sources(answered, requests, hits, texts)
    assert sorted(map(tuple, A.unsupported_terms(sources).collect())) == [(1, "ox"), (3, "lost")]
    assert sorted(map(tuple, A.grounding(answered, sources).collect())) == [(1, 4, 3, 0.75, 10, 2), (2, 0, 0, None, None, 0), (3, 1, 0, 0.0, None, 0)]


@pytest.mark.parametrize("job,sql", [(PA.outdated_answers, PA.OUTDATED_ANSWERS_SQL), (PA.answer_grounding, PA.ANSWER_GROUNDING_SQL)], ids=["outdated", "grounding"])
def test_answer_jobs_match_reference_sql(spark, odd, sf01, job, sql):
    for tables in (odd, sf01):
        expected = duckdb_rows(tables, sql)[1]
        ok, why = same_rows(spark_rows(job(spark, tables)), expected)
        assert ok and expected, why


def test_side_tables(spark, odd, tmp_path):
    outdated = PA.outdated_answers(spark, odd, str(tmp_path / "outdated"))
    again = [r[0] for r in spark.read.parquet(str(tmp_path / "outdated" / "requests")).collect()]
    assert sorted(again) == sorted({r.request_id for r in outdated.collect()})
    support = PA.answer_grounding(spark, odd, str(tmp_path / "grounding")).selectExpr("sum(n_terms - n_supported)", "bool_and(n_best <= n_supported)").first()
    assert tuple(support) == (spark.read.parquet(str(tmp_path / "grounding" / "unsupported")).count(), True)
