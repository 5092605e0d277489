"""Jobs that check stored model answers against the pages and requests they rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.html import paragraph_text
from tessera.operators import answers as A
from tessera.plans.context import FINAL_RESPONSES_SQL, HAS_TEXT_SQL, HIT_PAGES_SQL, LATEST_PAGE_BY_URL_SQL, page_text_sql, tokens_sql
from tessera.session import run_folder
from tessera.sources.readers import read_table
from tessera.sources.sinks import read_back, write_table, written


def _fetches(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Every stored fetch once, with its paragraph text, written so that pages are parsed once."""
    crawl = read_table(spark, tables_dir, "crawl_pages").dropDuplicates(["page_id"])
    return written(crawl.select("page_id", "url", "status", "fetched_at", paragraph_text("html").alias("page_text")), f"{out}/fetches")


def outdated_answers(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Answers that rest on pages which have since changed or gone, with those pages; the
    requests to answer anew go to a table of their own, ``requests``."""
    out = run_folder(spark, "outdated_answers", run_dir)
    requests, hits, responses = (read_table(spark, tables_dir, t) for t in ("help_requests", "search_hits", "model_responses"))
    fetches = _fetches(spark, tables_dir, out)
    answered = A.answered_requests(requests, hits, fetches.where("status = 200"), responses)
    found = written(A.outdated_answers(answered, hits, A.replaced_pages(fetches)), f"{out}/outdated")
    write_table(found.select("request_id").distinct(), f"{out}/requests")
    return found


def answer_grounding(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """How much of each answer its request and pages support; tokens without any support go to a
    table of their own, ``unsupported``."""
    out = run_folder(spark, "answer_grounding", run_dir)
    requests, hits, responses = (read_table(spark, tables_dir, t) for t in ("help_requests", "search_hits", "model_responses"))
    texts = _fetches(spark, tables_dir, out).where("status = 200")
    answered = written(A.answered_requests(requests, hits, texts, responses), f"{out}/answered")
    sources = written(A.term_sources(answered, requests, hits, texts), f"{out}/term_sources")
    write_table(A.unsupported_terms(sources), f"{out}/unsupported")
    write_table(A.grounding(answered, sources), f"{out}/grounding")
    return read_back(spark, f"{out}/grounding")


# Reference SQL (DuckDB dialect) over the same tables registered as views.

OUTDATED_ANSWERS_SQL = f"""
WITH texts AS (SELECT DISTINCT page_id, status, coalesce({page_text_sql('html')}, '') AS page_text FROM crawl_pages),
behind AS (
  SELECT DISTINCT h.request_id, h.page_id, h.page_text, c.url
  FROM ({HIT_PAGES_SQL}) h JOIN (SELECT DISTINCT page_id, url FROM crawl_pages) c USING (page_id)
  WHERE {HAS_TEXT_SQL.format('h.page_text')}
    AND h.request_id IN (SELECT request_id FROM ({FINAL_RESPONSES_SQL}) WHERE NOT used_fallback)
)
SELECT b.request_id, b.page_id, n.page_id AS new_page_id,
       CASE WHEN n.status IS DISTINCT FROM 200 THEN 'gone' ELSE 'changed' END AS change
FROM behind b JOIN ({LATEST_PAGE_BY_URL_SQL}) l USING (url) JOIN texts n ON n.page_id = l.page_id
WHERE l.page_id <> b.page_id AND (n.status IS DISTINCT FROM 200 OR n.page_text <> b.page_text)
"""

ANSWER_GROUNDING_SQL = f"""
WITH answers AS (SELECT request_id, final_response FROM ({FINAL_RESPONSES_SQL}) WHERE NOT used_fallback),
terms AS (SELECT request_id, unnest(list_distinct({tokens_sql('final_response')})) AS term FROM answers),
pages AS (SELECT DISTINCT request_id, page_id, unnest({tokens_sql('page_text')}) AS term FROM ({HIT_PAGES_SQL})),
told AS (
  SELECT request_id, unnest({tokens_sql('notes')}) AS term FROM help_requests
  UNION SELECT request_id, unnest({tokens_sql('question')}) FROM help_requests
  UNION SELECT request_id, term FROM pages
),
held AS (SELECT request_id, page_id, count(*) AS n FROM terms JOIN pages USING (request_id, term) GROUP BY ALL),
best AS (SELECT request_id, arg_max(page_id, (n, -page_id)) AS best_page_id, max(n) AS n_best FROM held GROUP BY request_id),
counts AS (
  SELECT request_id, count(*) AS n_terms, count(told.term) AS n_supported
  FROM terms LEFT JOIN told USING (request_id, term) GROUP BY request_id
)
SELECT request_id, coalesce(n_terms, 0) AS n_terms, coalesce(n_supported, 0) AS n_supported,
       n_supported::DOUBLE / n_terms AS support, best_page_id, coalesce(n_best, 0) AS n_best
FROM answers LEFT JOIN counts USING (request_id) LEFT JOIN best USING (request_id)
"""
