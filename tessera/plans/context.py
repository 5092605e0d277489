"""Context jobs: stored crawl pages and search hits to ranked context and prompt tables,
and the merge of model answers back onto requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators import context as C
from tessera.session import delete_folder, run_folder
from tessera.sources.keyed import KeyedTable
from tessera.sources.readers import read_table, read_table_stream
from tessera.sources.sinks import read_back, write_table, written
from tessera.streaming import jobs as SJ

FILTER_SITE = "example.org"
QUERY_SITE = "docs.example.org"
TOP_K = 10
BENCHMARK_QUESTION_TOKENS = 8


def _crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_pages")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "help_requests")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.page_texts(C.successful_pages(_crawl(spark, tables_dir)))


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = read_table(spark, tables_dir, "search_hits")
    return C.request_status(_requests(spark, tables_dir), hits, _texts(spark, tables_dir))


def page_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful fetches from one site, subdomains included."""
    return C.filter_site(C.successful_pages(_crawl(spark, tables_dir)), FILTER_SITE)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole page-text job: paragraph text of every successful fetch, written as a table."""
    out = run_folder(spark, "page_texts")
    write_table(_texts(spark, tables_dir), f"{out}/page_texts")
    return read_back(spark, f"{out}/page_texts")


def shared_pages_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraph text of every row of the shared pages table."""
    return C.page_texts(read_table(spark, tables_dir, "pages"))


def request_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A search string and a planning instruction per request."""
    return C.build_queries(_requests(spark, tables_dir), QUERY_SITE)


def page_term_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term index of the stored page texts: ``term, page_id, tf, df``."""
    return C.postings(_texts(spark, tables_dir))


def _ranked(texts: DataFrame, requests: DataFrame, out: str) -> DataFrame:
    """The best pages for each request, with the term index of ``texts`` written once to ``out``, so
    the ranking's statistics and scores read a table instead of re-parsing pages. The index reads its
    term counts twice, so these are written before it and deleted after it."""
    counts = written(C.term_counts(texts), f"{out}/term_counts")
    index = written(C.with_page_frequencies(counts), f"{out}/term_index")
    delete_folder(index.sparkSession, f"{out}/term_counts")
    return C.rank_pages(C.query_terms(requests), index, out, TOP_K)


def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BM25 top ten stored pages for every request."""
    return _ranked(_texts(spark, tables_dir), _requests(spark, tables_dir), run_folder(spark, "top_pages"))


def ranking_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the search service's stored pages the own ranking finds, per request."""
    stored = C.successful_pages(_crawl(spark, tables_dir)).select("page_id")
    service = read_table(spark, tables_dir, "search_hits").join(stored, "page_id", "left_semi")
    return C.ranking_recall(_requests(spark, tables_dir), service, top_pages(spark, tables_dir))


def benchmark_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BM25 top ten shared pages for benchmark items used as requests (the question is
    the item's first eight tokens)."""
    items = read_table(spark, tables_dir, "benchmark")
    requests = items.select(
        F.col("item_id").alias("request_id"),
        T.first_tokens_joined("text", BENCHMARK_QUESTION_TOKENS).alias("question"),
    )
    return _ranked(C.page_texts(read_table(spark, tables_dir, "pages")), requests, run_folder(spark, "benchmark_top_pages"))


def hit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits resolved to stored page text; missing or failed pages drop out."""
    return C.hit_pages(read_table(spark, tables_dir, "search_hits"), _texts(spark, tables_dir))


def request_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's context from its hit pages, in rank order, with the page count."""
    hits = read_table(spark, tables_dir, "search_hits")
    return C.assemble_contexts(_requests(spark, tables_dir), C.hit_pages(hits, _texts(spark, tables_dir)))


def request_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ready`` or ``no_context`` for every request."""
    return _routed(spark, tables_dir).select("request_id", "n_pages", "status")


def _written_prompts(requests: DataFrame, pages: DataFrame, out: str) -> DataFrame:
    """Contexts with status for every request and prompts for ready ones, each written to a table
    below ``out``. Contexts keep the requests' instructions beside them, so that prompts need no
    second shuffle of the long texts."""
    routed = C.route(C.assemble_contexts(requests, pages))
    queries = C.build_queries(requests, QUERY_SITE).select("request_id", "instruction")
    contexts = written(routed.join(queries, "request_id"), f"{out}/contexts")
    write_table(C.prompts_for_ready(contexts), f"{out}/prompts")
    return read_back(contexts.sparkSession, f"{out}/prompts")


def prompts_from_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole context job with the stored search hits: writes page texts, contexts with
    status for every request, and research-brief prompts for ready requests."""
    out = run_folder(spark, "prompts_from_hits")
    texts = written(_texts(spark, tables_dir), f"{out}/page_texts")
    hits = read_table(spark, tables_dir, "search_hits")
    return _written_prompts(_requests(spark, tables_dir), C.hit_pages(hits, texts), out)


def prompts_from_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole context job with BM25 ranking instead of an external search: writes the
    ranked hits, contexts with status, and research-brief prompts for ready requests. The
    ranking's own tables are deleted before the long texts are written."""
    out = run_folder(spark, "prompts_from_ranking")
    requests = _requests(spark, tables_dir)
    texts = written(_texts(spark, tables_dir), f"{out}/page_texts")
    hits = written(_ranked(texts, requests, f"{out}/ranking"), f"{out}/hits").withColumn("hit_id", F.col("page_id"))
    delete_folder(spark, f"{out}/ranking")
    return _written_prompts(requests, C.hit_pages(hits, texts), out)


def minutes_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A meeting-minutes prompt from every request's notes."""
    return C.minutes_prompts(_requests(spark, tables_dir))


def final_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model answers merged onto every request, with the fixed fallback text; written as
    a table and returned from it."""
    merged = C.attach_responses(_routed(spark, tables_dir), read_table(spark, tables_dir, "model_responses"))
    out = run_folder(spark, "final_responses")
    write_table(merged, f"{out}/final_responses")
    return read_back(spark, f"{out}/final_responses")


def action_items(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The next steps in the model's answers, one row each; answers without any go to a table of
    their own, ``without_steps``."""
    merged = C.attach_responses(_routed(spark, tables_dir), read_table(spark, tables_dir, "model_responses"))
    answers = merged.where("NOT used_fallback").select("request_id", "final_response", C.next_steps(F.col("final_response")).alias("items")).persist()
    steps = answers.select("request_id", F.posexplode("items").alias("position", "item"))
    out = run_folder(spark, "action_items", run_dir)
    write_table(steps.withColumn("position", F.col("position") + 1), f"{out}/next_steps")
    write_table(answers.where(F.size("items") == 0).select("request_id", "final_response"), f"{out}/without_steps")
    answers.unpersist()
    return read_back(spark, f"{out}/next_steps")


def outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests counted by routing status and fallback use."""
    merged = C.attach_responses(_routed(spark, tables_dir), read_table(spark, tables_dir, "model_responses"))
    return merged.groupBy("status", "used_fallback").agg(F.count(F.lit(1)).alias("n_requests"))


def unanswered_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ready requests without a usable answer, with their attempts so far."""
    responses = read_table(spark, tables_dir, "model_responses")
    ready = _routed(spark, tables_dir).where(F.col("status") == "ready").select("request_id")
    usable = C.usable_responses(responses).select("request_id")
    waiting = ready.join(usable, "request_id", "left_anti")
    attempts = responses.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.max("responded_at").alias("last_attempt")
    )
    out = waiting.join(attempts, "request_id", "left")
    return out.select(
        "request_id", F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"), "last_attempt"
    )


def latest_page_by_url(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The current fetch of every URL, upserted into a table keyed by URL; a table that
    ``run_dir`` already holds is brought up to date."""
    out = run_folder(spark, "latest_page_by_url", run_dir)
    latest = KeyedTable(spark, f"{out}/latest", ["url"], "url string, page_id long, status int, fetched_at timestamp", C.latest_by_url)
    latest.upsert(C.latest_by_url(_crawl(spark, tables_dir)))
    return latest.read()


def host_crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches, successful fetches and distinct URLs per host."""
    return C.host_summary(_crawl(spark, tables_dir))


def conversation_final_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First user turn as the request and first assistant turn as the answer, per
    conversation, with the fixed fallback for a missing or blank answer. Ties on the turn
    go to the smallest text; a missing turn or text ranks after every value."""
    conv = read_table(spark, tables_dir, "conversations")
    first_turn = F.struct(F.col("turn").isNull(), "turn", F.col("text").isNull(), "text")
    firsts = conv.groupBy("conv_id").agg(
        F.min(F.when(F.col("role") == "user", first_turn)).alias("_u"),
        F.min(F.when(F.col("role") == "assistant", first_turn)).alias("_a"),
    )
    answer = F.col("_a.text")
    use = T.has_text(answer)
    return firsts.where(F.col("_u").isNotNull()).select(
        "conv_id",
        F.col("_u.text").alias("request_text"),
        F.when(use, answer).otherwise(F.lit(C.FALLBACK_RESPONSE)).alias("final_response"),
        (~use).alias("used_fallback"),
    )


def streaming_prompts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Research-brief prompts for requests as they arrive, against a stored context table
    built from the complete hits and pages; returns the appended prompts."""
    out = run_folder(spark, "streaming_prompts", run_dir)
    hits = read_table(spark, tables_dir, "search_hits")
    pages = C.hit_pages(hits, _texts(spark, tables_dir))
    contexts = C.assemble_contexts(pages.select("request_id").distinct(), pages)
    SJ.context_table(spark, out).upsert(contexts.select("request_id", "context", F.unix_micros(F.now()).alias("version")))
    SJ.request_prompts(read_table_stream(spark, tables_dir, "help_requests"), out)
    return read_back(spark, f"{out}/prompts").drop("batch")


# Reference SQL (DuckDB dialect) stating what the page-text, context and response queries
# return; tests compare the Spark jobs with it over the same tables registered as views.


def page_text_sql(html: str) -> str:
    """The paragraph-text steps as one DuckDB expression over the column ``html``."""
    cleaned = f"regexp_replace({html}, '(?is)<script\\b.*?</script>|<style\\b.*?</style>|<!--.*?-->', '', 'g')"
    pieces = f"(regexp_split_to_array({cleaned}, '(?i)<p(?:\\s[^>]*)?>'))[2:]"
    texts = (
        f"list_transform({pieces}, lambda x: regexp_replace(regexp_replace(x, "
        "'(?is)</(?:p|div|article|section|body)\\s*>.*', ''), '<[^>]*>', '', 'g'))"
    )
    joined = f"array_to_string({texts}, ' ')"
    return f"replace(replace(replace(replace({joined}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&amp;', '&')"


HAS_TEXT_SQL = "regexp_matches({0}, '[^\\pZ\\t-\\r\\x{{1c}}-\\x{{1f}}\\x{{85}}]')"

PAGE_TEXTS_SQL = f"""
SELECT DISTINCT page_id, url, {page_text_sql('html')} AS page_text
FROM crawl_pages WHERE status = 200
"""

SHARED_PAGES_TEXT_SQL = f"SELECT page_id, url, {page_text_sql('html')} AS page_text FROM pages"

HIT_PAGES_SQL = f"""
SELECT h.hit_id, h.request_id, h.rank, h.page_id, p.page_text
FROM search_hits h JOIN ({PAGE_TEXTS_SQL}) p USING (page_id)
"""

REQUEST_CONTEXTS_SQL = f"""
SELECT r.request_id, count(hp.hit_id) AS n_pages,
       coalesce(string_agg(coalesce(hp.page_text, ''), chr(10) || chr(10) ORDER BY hp.rank, hp.hit_id)
                FILTER (WHERE hp.hit_id IS NOT NULL), '') AS context
FROM help_requests r LEFT JOIN ({HIT_PAGES_SQL}) hp USING (request_id)
GROUP BY r.request_id
"""

REQUEST_ROUTING_SQL = f"""
SELECT request_id, n_pages,
       CASE WHEN {HAS_TEXT_SQL.format('context')} THEN 'ready' ELSE 'no_context' END AS status
FROM ({REQUEST_CONTEXTS_SQL})
"""

FINAL_RESPONSES_SQL = f"""
WITH routed AS ({REQUEST_ROUTING_SQL}),
usable AS (
  SELECT request_id, arg_max(response, (responded_at, response_id)) AS response
  FROM model_responses WHERE response IS NOT NULL AND {HAS_TEXT_SQL.format('response')}
  GROUP BY request_id
)
SELECT r.request_id, r.status,
       CASE WHEN r.status = 'ready' AND u.response IS NOT NULL THEN u.response
            ELSE 'Could not retrieve content from the search results.' END AS final_response,
       NOT (r.status = 'ready' AND u.response IS NOT NULL) AS used_fallback
FROM routed r LEFT JOIN usable u USING (request_id)
"""

REQUEST_OUTCOME_SUMMARY_SQL = f"""
SELECT status, used_fallback, count(*) AS n_requests FROM ({FINAL_RESPONSES_SQL}) GROUP BY status, used_fallback
"""

UNANSWERED_READY_SQL = f"""
WITH final AS ({FINAL_RESPONSES_SQL}),
attempts AS (SELECT request_id, count(*) AS n_attempts, max(responded_at) AS last_attempt FROM model_responses GROUP BY request_id)
SELECT f.request_id, coalesce(a.n_attempts, 0) AS n_attempts, a.last_attempt
FROM final f LEFT JOIN attempts a USING (request_id)
WHERE f.status = 'ready' AND f.used_fallback
"""

LATEST_PAGE_BY_URL_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, arg_max(status, (fetched_at, page_id)) AS status,
       max(fetched_at) AS fetched_at
FROM crawl_pages GROUP BY url
"""

CONVERSATION_FINAL_RESPONSES_SQL = f"""
WITH ranked AS (
  SELECT conv_id, role, text,
         row_number() OVER (PARTITION BY conv_id, role ORDER BY turn, text NULLS LAST) AS rn
  FROM conversations WHERE role IN ('user', 'assistant')
),
firsts AS (
  SELECT u.conv_id, u.text AS request_text, a.text AS answer
  FROM ranked u LEFT JOIN ranked a ON a.conv_id = u.conv_id AND a.role = 'assistant' AND a.rn = 1
  WHERE u.role = 'user' AND u.rn = 1
)
SELECT conv_id, request_text,
       CASE WHEN answer IS NOT NULL AND {HAS_TEXT_SQL.format('answer')} THEN answer
            ELSE 'Could not retrieve content from the search results.' END AS final_response,
       NOT coalesce(answer IS NOT NULL AND {HAS_TEXT_SQL.format('answer')}, false) AS used_fallback
FROM firsts
"""


def tokens_sql(text: str) -> str:
    """Tokens of a text as one DuckDB expression (same rules as ``functions.text.tokens``)."""
    no_asides = f"regexp_replace(lower({text}), '\\[[^\\]\\n]*\\]', '', 'g')"
    return f"regexp_extract_all({no_asides}, '[^[:punct:]\\p{{Nd}}\\pZ\\t-\\r\\x{{1c}}-\\x{{1f}}\\x{{85}}]+')"


def _bm25_sql(pages: str, requests: str) -> str:
    """BM25 top ten per request; ``pages`` yields (page_id, page_text) and ``requests``
    yields (request_id, question)."""
    return f"""
WITH docs AS ({pages}),
toks AS (SELECT page_id, unnest({tokens_sql('page_text')}) AS term FROM docs),
tf AS (SELECT term, page_id, count(*) AS tf FROM toks GROUP BY term, page_id),
lens AS (SELECT page_id, sum(tf) AS len FROM tf GROUP BY page_id),
stats AS (SELECT count(*)::DOUBLE AS n, sum(len)::DOUBLE / count(*) AS avgdl FROM lens),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
scores AS (
  SELECT tf.term, tf.page_id,
         floor(ln(1.0::DOUBLE + (stats.n - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) * tf * 2.2::DOUBLE
               / (tf + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * len / stats.avgdl)) * 1000000.0::DOUBLE)::BIGINT AS w
  FROM tf JOIN dfs USING (term) JOIN lens USING (page_id), stats
),
reqs AS ({requests}),
terms AS (SELECT DISTINCT request_id, unnest(list_distinct({tokens_sql('question')})) AS term FROM reqs),
summed AS (SELECT request_id, page_id, sum(w)::BIGINT AS score FROM terms JOIN scores USING (term) GROUP BY request_id, page_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, page_id) AS rank FROM summed)
SELECT request_id, page_id, rank::INTEGER AS rank, score FROM ranked WHERE rank <= 10
"""


TOP_PAGES_SQL = _bm25_sql(
    f"SELECT page_id, page_text FROM ({PAGE_TEXTS_SQL})",
    "SELECT request_id, question FROM help_requests",
)

BENCHMARK_TOP_PAGES_SQL = _bm25_sql(
    f"SELECT page_id, page_text FROM ({SHARED_PAGES_TEXT_SQL})",
    f"SELECT item_id AS request_id, array_to_string(({tokens_sql('text')})[1:8], ' ') AS question FROM benchmark",
)
