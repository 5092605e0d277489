import datetime as dt
import math
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.functions.html import paragraph_text
from tessera.operators import context as C
from tessera.plans import context as PC
import pytest

from tests import pyref
from tests.compare import duckdb_rows, same_rows, spark_rows

HTML_CASES = [
    ("<p>One <b>two</b></p><div>skip</div><p>three</p>", "One two three"),
    ('<script>var t="<p>x</p>";</script><p>a &amp; b</p>', "a & b"),
    ("<p><b>x<br><p>y</p>", "x y"),
    ('<P class="k">up</P>', "up"),
    ("<p>&amp;lt;</p>", "&lt;"),
    ("<pre>code</pre>", ""),
    ("<!-- <p>hidden</p> --><p>shown", "shown"),
    (None, None),
]


def test_paragraph_text_cases(spark):
    df = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(HTML_CASES)], "i int, html string")
    got = {r.i: r.t for r in df.select("i", paragraph_text("html").alias("t")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(HTML_CASES)}


def test_page_text_matches_python_on_stored_pages(spark, sf01, odd):
    for tables, table in ((sf01, "pages"), (odd, "crawl_pages")):
        rows = pq.read_table(f"{tables}/{table}.parquet", columns=["page_id", "html"]).to_pylist()
        df = spark.read.parquet(f"{tables}/{table}.parquet").select("page_id", paragraph_text("html").alias("t"))
        got = {r.page_id: r.t for r in df.collect()}
        for r in rows:
            assert got[r["page_id"]] == pyref.page_text(r["html"]), r["page_id"]


def _crawl(spark, rows):
    data = [(pid, url, status, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=pid), html)
            for pid, url, status, html in rows]
    return spark.createDataFrame(data, "page_id long, url string, status int, fetched_at timestamp, html string")


def test_site_filter_and_status(spark):
    crawl = _crawl(spark, [
        (1, "https://example.org/a", 200, "<p>a"), (2, "https://Docs.Example.org:8080/b?q=1", 200, "<p>b"),
        (3, "https://badexample.org/c", 200, "<p>c"), (4, "https://docs.example.org/d", 404, None),
        (5, "https://docs.example.org/e", None, None), (1, "https://example.org/a", 200, "<p>a"),
    ])
    kept = {r.page_id: r.host for r in C.filter_site(C.successful_pages(crawl), "example.org").collect()}
    assert kept == {1: "example.org", 2: "docs.example.org"}
    hosts = {r.host: (r.n_fetches, r.n_ok, r.n_urls) for r in C.host_summary(crawl).collect()}
    assert hosts["docs.example.org"] == (3, 1, 3)


def test_bm25_ranks_and_ties(spark, tmp_path):
    texts = spark.createDataFrame(
        [(1, "u1", "red fox"), (2, "u2", "red red"), (3, "u3", "blue sky"), (4, "u4", "red fox")],
        "page_id long, url string, page_text string",
    )
    requests = spark.createDataFrame([(7, "Red?"), (8, None), (9, "green")], "request_id long, question string")
    hits = C.rank_pages(C.query_terms(requests), C.term_index(texts), str(tmp_path)).orderBy("rank").collect()
    assert [(r.request_id, r.page_id, r.rank) for r in hits] == [(7, 2, 1), (7, 1, 2), (7, 4, 3)]
    n, avgdl, df = 4, 2.0, 3
    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
    w = math.floor(idf * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 2 / avgdl)) * 1e6)
    assert hits[0].score == w


def test_pruned_ranking_equals_scoring_every_page(spark, tmp_path):
    """Invented pages of few words, some in nearly all of them, so that scores often tie."""
    pick = random.Random(4)
    words = ["the"] * 30 + ["a"] * 20 + ["is"] * 9 + [f"w{chr(97 + i)}" for i in range(12)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    texts = spark.createDataFrame([(i, "u", text(pick.randrange(1, 25))) for i in range(400)], "page_id long, url string, page_text string")
    terms = C.query_terms(spark.createDataFrame([(i, text(pick.randrange(1, 7))) for i in range(120)], "request_id long, question string"))
    index = C.term_index(texts)
    every = terms.join(C.bm25_term_scores(index), "term").groupBy("request_id", "page_id").agg(F.sum("w").alias("score")).collect()
    expected = []
    for request in {r.request_id for r in every}:
        best = sorted((-r.score, r.page_id) for r in every if r.request_id == request)[:5]
        expected += [(request, page, rank, -score) for rank, (score, page) in enumerate(best, 1)]
    assert sorted(map(tuple, C.rank_pages(terms, index, str(tmp_path), 5).collect())) == sorted(expected)
    assert sorted(map(tuple, C.rank_pages(terms, index, str(tmp_path), 5, tile_terms=300).collect())) == sorted(expected)
    # What a ranking writes grows with the pages, not with the pairs of a page and a request.
    assert sum(spark.read.parquet(str(folder)).count() for folder in tmp_path.iterdir()) <= 400


def test_ranking_reads_each_page_text_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    pages = spark.createDataFrame([(i, "u", f"red page {'blue ' * i}" if i else None) for i in range(5)], "page_id long, url string, page_text string")
    texts = pages.withColumn("page_text", F.udf(counted, "string")("page_text"))
    requests = spark.createDataFrame([(1, "blue")], "request_id long, question string")
    assert [r.page_id for r in PC._ranked(texts, requests, str(tmp_path)).orderBy("rank").collect()] == [4, 3, 2, 1]
    assert read.value == 5


def test_prompts_keep_no_tables_of_the_ranking(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(PC, "run_folder", lambda *_: str(tmp_path))
    assert PC.prompts_from_ranking(spark, odd).count() > 0
    assert {folder.name for folder in tmp_path.iterdir()} == {"page_texts", "hits", "contexts", "prompts"}


def test_contexts_routing_and_responses(spark):
    requests = spark.createDataFrame([(i, None, None) for i in (1, 2, 3, 4)], "request_id long, notes string, question string")
    hits = spark.createDataFrame(
        [(10, 1, 2, 12), (11, 1, 1, 11), (12, 2, 1, 21), (13, 2, 2, 22), (14, 4, 1, 99), (15, 4, 2, 41)],
        "hit_id long, request_id long, rank int, page_id long",
    )
    texts = spark.createDataFrame([(11, "a"), (12, "b"), (21, ""), (22, ""), (41, "c")], "page_id long, page_text string")
    contexts = C.assemble_contexts(requests, C.hit_pages(hits, texts))
    routed = {r.request_id: (r.n_pages, r.context, r.status) for r in C.route(contexts).collect()}
    assert routed == {1: (2, "a\n\nb", "ready"), 2: (2, "\n\n", "no_context"), 3: (0, "", "no_context"), 4: (1, "c", "ready")}
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    responses = spark.createDataFrame(
        [(1, 1, t0, "old"), (2, 1, t0 + dt.timedelta(hours=1), "ok"), (3, 1, t0 + dt.timedelta(hours=2), "  "),
         (4, 4, t0, None), (5, 2, t0, "ignored: no context")],
        "response_id long, request_id long, responded_at timestamp, response string",
    )
    final = {r.request_id: (r.final_response, r.used_fallback) for r in C.attach_responses(C.route(contexts), responses).collect()}
    assert final[1] == ("ok", False)
    assert final[2] == (C.FALLBACK_RESPONSE, True)
    assert final[3] == (C.FALLBACK_RESPONSE, True)
    assert final[4] == (C.FALLBACK_RESPONSE, True)


def test_prompts_keep_text_unchanged(spark):
    # Made-up request text with braces and percent signs for the test.
    requests = spark.createDataFrame([(1, "notes {x} 100%\n", " Set up {y}. ")], "request_id long, notes string, question string")
    q = C.build_queries(requests, "docs.example.org").first()
    assert " Set up {y}. " in q.query and "docs.example.org" in q.query
    assert q.instruction.startswith("notes {x} 100%\n") and " Set up {y}. " in q.instruction
    minutes = C.minutes_prompts(requests).first().prompt
    assert "notes {x} 100%\n" in minutes and "Next steps" in minutes
    prompt = spark.range(1).select(C.research_prompt(F.lit("ctx {a} %s"), F.lit(q.instruction)).alias("p")).first().p
    assert prompt.index("ctx {a} %s") < prompt.index(q.instruction)


def test_whole_jobs_agree(spark, sf01):
    ready = {r.request_id for r in PC.request_routing(spark, sf01).where("status = 'ready'").collect()}
    prompts = {r.request_id for r in PC.prompts_from_search_hits(spark, sf01).collect()}
    streamed = {r.request_id for r in PC.streaming_prompts(spark, sf01).collect()}
    assert prompts == ready == streamed
    unanswered = {r.request_id for r in PC.unanswered_ready(spark, sf01).collect()}
    fallback_ready = {r.request_id for r in PC.final_responses(spark, sf01).where("status = 'ready' and used_fallback").collect()}
    assert unanswered == fallback_ready
    total = PC.outcome_summary(spark, sf01).agg(F.sum("n_requests")).first()[0]
    assert total == pq.read_metadata(f"{sf01}/help_requests.parquet").num_rows


ORACLE_PAIRS = [
    (PC.page_texts, PC.PAGE_TEXTS_SQL),
    (PC.shared_pages_text, PC.SHARED_PAGES_TEXT_SQL),
    (PC.hit_pages, PC.HIT_PAGES_SQL),
    (PC.request_contexts, PC.REQUEST_CONTEXTS_SQL),
    (PC.request_routing, PC.REQUEST_ROUTING_SQL),
    (PC.final_responses, PC.FINAL_RESPONSES_SQL),
    (PC.outcome_summary, PC.REQUEST_OUTCOME_SUMMARY_SQL),
    (PC.unanswered_ready, PC.UNANSWERED_READY_SQL),
    (PC.latest_page_by_url, PC.LATEST_PAGE_BY_URL_SQL),
    (PC.conversation_final_responses, PC.CONVERSATION_FINAL_RESPONSES_SQL),
    (PC.top_pages, PC.TOP_PAGES_SQL),
    (PC.benchmark_top_pages, PC.BENCHMARK_TOP_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_PAIRS, ids=[j.__name__ for j, _ in ORACLE_PAIRS])
def test_context_jobs_match_reference_sql_on_odd_tables(spark, odd, job, sql):
    ok, why = same_rows(spark_rows(job(spark, odd)), duckdb_rows(odd, sql)[1])
    assert ok, why


def test_ranking_recall(spark):
    requests = spark.createDataFrame([(1,), (2,), (3,)], "request_id long")
    expected = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (3, 12), (9, 10)], "request_id long, page_id long")
    ranked = spark.createDataFrame([(1, 11), (1, 13), (2, 10)], "request_id long, page_id long")
    found = sorted(map(tuple, C.ranking_recall(requests, expected, ranked).collect()))
    assert found == [(1, 2, 2, 1, 0.5), (2, 0, 1, 0, None), (3, 1, 0, 0, 0.0)]


def test_next_steps_of_an_answer(spark):
    """Invented answers: steps before the heading, odd white space, empty and repeated items."""
    cases = [("Summary\n- a\nNext steps\n - call B - today\n-\n- c", ["call B - today", "c"]), ("\u00a0NEXT STEPS: \r\n-\u2003x\ttwo \r\ntext\n-x\n-x\nNext steps\n--y", ["x\ttwo", "x", "x", "-y"]),
             ("Next steps are\n- a", []), ("- a", []), ("next steps", []), (None, [])]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, text string")
    assert {r.i: r.steps for r in rows.select("i", C.next_steps(F.col("text")).alias("steps")).collect()} == {i: steps for i, (_, steps) in enumerate(cases)}


def test_each_answered_request_is_in_one_table(spark, odd, tmp_path):
    steps = PC.action_items(spark, odd, str(tmp_path / "steps"))
    without = spark.read.parquet(str(tmp_path / "steps" / "without_steps"))
    answered = {r[0] for r in PC.final_responses(spark, odd).where("NOT used_fallback").select("request_id").collect()}
    with_steps, rest = {r.request_id for r in steps.collect()}, [r.request_id for r in without.collect()]
    assert with_steps and not with_steps & set(rest) and with_steps | set(rest) == answered and len(rest) == len(set(rest))
