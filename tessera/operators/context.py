"""Web context for research requests: stored pages to paragraph text, BM25 ranking,
per-request contexts, routing, prompt datasets and the merge of model answers.

Scale notes. Pages are de-duplicated by ``page_id`` with one shuffle, and that hash
partitioning is reused by the join with search hits. Contexts gather at most one row per
hit of a request (ranks 1 to 10), so the per-request list is bounded. BM25 keeps only the
postings of query terms and adds up scores in memory, tile by tile (see ``rank_pages``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions import text as T
from tessera.functions.html import paragraph_text
from tessera.functions.misc import host_in_site, url_host
from tessera.session import ship_package
from tessera.sources.sinks import written

# Returned instead of a model answer when a request has no context or no usable answer.
FALLBACK_RESPONSE = "Could not retrieve content from the search results."

# Wording of the derived search string and planning instruction.
QUERY_PREFIX = "how to set up "
QUERY_SITE = " site:"
INSTRUCTION_TEXT = (
    "\n\nUsing the notes above as context, analyse the current situation and write a "
    "step-by-step plan for how to set up the following: "
)

# The research-brief prompt: context first, then the instruction.
BRIEF_HEAD = (
    "You are preparing a research brief. Read the web context and the instruction below, "
    "then write an email with two sections: 'Summary of current state' and 'Next steps'.\n\n"
    "### Web context\n"
)
BRIEF_MIDDLE = "\n\n### Instruction\n"
BRIEF_TAIL = "\n\n### Email\n"

# The meeting-minutes prompt around a request's notes.
MINUTES_HEAD = (
    "Turn the meeting notes below into a meeting-minutes email with two sections: "
    "'Summary' and 'Next steps'.\n\n### Notes\n"
)
MINUTES_TAIL = "\n\n### Email\n"

# BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_K1_PLUS_1 = 2.2
BM25_B = 0.75
SCORE_UNITS = 1_000_000
TILE_TERMS = 1 << 22  # about as many terms of pages as one task holds while it ranks
COUNT_BITS = 20  # low bits of a sum of scores that count its terms


def successful_pages(crawl: DataFrame) -> DataFrame:
    """Distinct stored fetches with HTTP status exactly 200 (copies count once)."""
    return crawl.where(F.col("status") == 200).dropDuplicates(["page_id"])


def filter_site(pages: DataFrame, site: str) -> DataFrame:
    """Pages whose lower-cased host is ``site`` or a subdomain: ``page_id, url, host``."""
    with_host = pages.select("page_id", "url", url_host("url").alias("host"))
    return with_host.where(host_in_site(F.col("host"), site))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, page_text`` for every page row given."""
    return pages.select("page_id", "url", paragraph_text("html").alias("page_text"))


def term_counts(texts: DataFrame) -> DataFrame:
    """How often each term occurs in each page: ``term, page_id, tf, len``.

    ``len`` is the page's token count, carried from the tokenised array, so no second pass is needed.
    Pages without tokens drop out after the array is unfolded: a filter before it would tokenise twice.
    """
    toks = texts.select("page_id", T.tokens("page_text").alias("_t"))
    exploded = toks.select("page_id", F.size("_t").alias("len"), F.explode_outer("_t").alias("term")).where("term IS NOT NULL")
    return exploded.groupBy("term", "page_id", "len").agg(F.count(F.lit(1)).alias("tf"))


def with_page_frequencies(counts: DataFrame) -> DataFrame:
    """Term counts with ``df``, the number of pages holding the term: ``term, page_id, tf, df, len``.

    The frequencies come from a partial-aggregated count joined back on the term; adaptive
    execution splits the partitions of very common terms. ``counts`` is read twice.
    """
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return counts.join(df, "term").select("term", "page_id", "tf", "df", "len")


def term_index(texts: DataFrame) -> DataFrame:
    """Term index of page texts: ``term, page_id, tf, df, len``."""
    return with_page_frequencies(term_counts(texts))


def postings(texts: DataFrame) -> DataFrame:
    """``term, page_id, tf, df`` for every term occurring in a page."""
    return term_index(texts).select("term", "page_id", "tf", "df")


def corpus_stats(index: DataFrame) -> tuple[int, float]:
    """``N`` (pages with at least one token) and the mean page length, as two scalars
    (one small aggregate, used as constants the way a scalar subquery would be)."""
    pages = index.select("page_id", "len").distinct()
    row = pages.agg(F.count(F.lit(1)).alias("n"), F.sum("len").alias("tokens")).first()
    n = int(row["n"] or 0)
    return n, (float(row["tokens"]) / n if n else 0.0)


def bm25_term_scores(index: DataFrame) -> DataFrame:
    """Each posting's BM25 term score in whole millionths: ``term, page_id, w``.

    ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))`` and
    ``w = floor(idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / avgdl)) * 1e6)``.
    """
    n, avgdl = corpus_stats(index)
    idf = F.log(
        F.lit(1.0) + (F.lit(float(n)) - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5))
    )
    norm = F.col("tf") + F.lit(BM25_K1) * (
        F.lit(1.0 - BM25_B) + F.lit(BM25_B) * F.col("len") / F.lit(avgdl)
    )
    score = idf * F.col("tf") * F.lit(BM25_K1_PLUS_1) / norm
    return index.select("term", "page_id", F.floor(score * F.lit(float(SCORE_UNITS))).cast("long").alias("w"))


def query_terms(requests: DataFrame, question_col: str = "question") -> DataFrame:
    """Distinct tokens of each request's question: ``request_id, term``."""
    toks = requests.select("request_id", F.explode(F.array_distinct(T.tokens(question_col))).alias("term"))
    return toks


def _page_scores(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, dict[int, tuple[np.ndarray | slice, np.ndarray]]]:
    """The pages' ids in order, and each term's places among them with its scores there.

    A score carries a one in its low bits, so that a page with a term is told from one without
    even where the score is 0. Terms of many pages have a score for every page, as adding up
    whole arrays is faster.
    """
    pages = np.concatenate([p.column("id").to_numpy() for p in parts])
    sizes = np.concatenate([np.diff(p.column("terms").offsets.to_numpy()) for p in parts])
    terms = np.concatenate([p.column("terms").flatten().to_numpy() for p in parts])
    scores = np.concatenate([p.column("scores").flatten().to_numpy() for p in parts])
    order = np.argsort(terms, kind="stable")
    terms, at, scores = terms[order], np.repeat(np.arange(len(pages)), sizes)[order], (scores[order] << COUNT_BITS) + 1
    starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
    found = {}
    for term, start, end in zip(terms[starts].tolist(), starts, np.append(starts[1:], len(terms))):
        places, values = at[start:end], scores[start:end]
        if 4 * len(places) > len(pages) or (np.diff(places) == 0).any():
            whole = np.zeros(len(pages), np.int64)
            np.add.at(whole, places, values)
            places, values = slice(None), whole
        found[term] = places, values
    return pages, found


def _best_pages(k: int):
    """The ``k`` best pages of a tile for each of its requests; its pages come first, then requests one by one."""

    def best(pages: np.ndarray, found: dict, asked: pa.RecordBatch) -> pa.RecordBatch:
        ends, terms = asked.column("terms").offsets.to_numpy(), asked.column("terms").flatten().to_numpy().tolist()
        ends, hits, sums = ends - ends[0], [], []
        for start, end in zip(ends[:-1], ends[1:]):
            total = np.zeros(len(pages), np.int64)
            for term in terms[start:end]:
                if term in found:
                    places, values = found[term]
                    total[places] += values
            if len(total) > k:  # ties go to the first pages, which have the smallest ids
                least = max(int(np.partition(total >> COUNT_BITS, -k)[-k]), 0)
                above = np.flatnonzero(total >> COUNT_BITS > least)
                level = np.flatnonzero((total >> COUNT_BITS == least) & (total > 0))[: k - len(above)]
                at = np.concatenate([above, level])
            else:
                at = np.flatnonzero(total)
            hits.append(at)
            sums.append(total[at] >> COUNT_BITS)
        requests = asked.column("id").to_numpy()
        columns = [np.repeat(requests, [len(h) for h in hits]), pages[np.concatenate(hits)], np.concatenate(sums)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["request_id", "page_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, parts, scored = None, [], None
        for batch in batches:
            tiles, asks = batch.column("tile").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((tiles[1:] != tiles[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(tiles)]):
                if start == end:
                    continue
                if tiles[start] != tile:
                    tile, parts, scored = tiles[start], [], None
                if not asks[start]:
                    parts.append(batch.slice(start, end - start))
                    continue
                if parts:
                    scored, parts = _page_scores(parts), []
                if scored:
                    yield best(*scored, batch.slice(start, end - start))

    return run


def rank_pages(terms: DataFrame, index: DataFrame, folder: str, k: int = 10, tile_terms: int = TILE_TERMS) -> DataFrame:
    """BM25 top-``k`` pages per request from a term index: ``request_id, page_id, rank, score``.

    Ties go to the smaller page id. Every page is scored for every request it shares a term with,
    but these sums, which grow with both tables, are never rows: pages are dealt into tiles of
    about ``tile_terms`` terms, each tile adds up its pages' scores for one request after the
    other in memory, and only its ``k`` best leave it. Where there are fewer tiles than cores,
    several share the same pages and halve the requests. The pages' scores under the terms that
    requests ask for are written to ``folder``. Terms are told apart by 64-bit hashes.
    """
    spark = index.sparkSession
    ship_package(spark)
    asked = terms.select("term").distinct()
    wanted = bm25_term_scores(index).join(asked, "term", "left_semi").select("page_id", F.struct(F.xxhash64("term").alias("t"), "w").alias("s"))
    pages = wanted.groupBy(F.col("page_id").alias("id")).agg(F.collect_list("s").alias("s"))
    pages = written(pages.select("id", F.col("s.t").alias("terms"), F.col("s.w").alias("scores")), f"{folder}/page_scores")
    shards = -(-(pages.agg(F.sum(F.size("terms"))).first()[0] or 1) // tile_terms)
    blocks = -(-spark.sparkContext.defaultParallelism // shards)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    requests = terms.where("request_id IS NOT NULL").groupBy(F.col("request_id").alias("id")).agg(F.collect_list(F.xxhash64("term")).alias("terms"))
    tiles = pages.where("id IS NOT NULL").withColumns({"shard": dealt(shards), "block": every(blocks), "asks": F.lit(False)}).unionByName(
        requests.withColumns({"scores": F.lit(None).cast("array<long>"), "shard": every(shards), "block": dealt(blocks), "asks": F.lit(True)})
    )
    tiles = tiles.select((F.col("shard") * blocks + F.col("block")).alias("tile"), "asks", F.col("id").cast("long").alias("id"), "terms", "scores")
    tiles = tiles.repartitionById(shards * blocks, F.col("tile")).sortWithinPartitions("tile", "asks", "id")
    hits = tiles.mapInArrow(_best_pages(k), "request_id long, page_id long, score long")
    best = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("page_id"))
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("request_id", "page_id", F.col("rank").cast("int").alias("rank"), "score")


def hit_pages(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Hits resolved to stored page text: ``hit_id, request_id, rank, page_id, page_text``.

    Hits whose page is missing drop out and are not replaced.
    """
    return hits.join(texts.select("page_id", "page_text"), "page_id").select(
        "hit_id", "request_id", "rank", "page_id", "page_text"
    )


def assemble_contexts(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per request: ``request_id, n_pages, context``.

    The context joins the page texts in rank order (ties to the smaller hit id) with a
    blank line between them; '' without pages.
    """
    per_request = pages.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.array_sort(
            F.collect_list(F.struct("rank", "hit_id", F.coalesce("page_text", F.lit("")).alias("t")))
        ).alias("_p"),
    )
    joined = per_request.select(
        "request_id", "n_pages", F.array_join(F.transform("_p", lambda p: p["t"]), "\n\n").alias("context")
    )
    out = requests.select("request_id").join(joined, "request_id", "left")
    return out.select(
        "request_id",
        F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"),
        F.coalesce("context", F.lit("")).alias("context"),
    )


def request_status(requests: DataFrame, hits: DataFrame, texts: DataFrame) -> DataFrame:
    """``request_id, n_pages, status`` as ``route`` would give them, from one flag per page.

    A context has a non-whitespace character exactly when one of its pages has one, so the
    page texts stay where they are.
    """
    pages = texts.select("page_id", F.coalesce(T.has_text("page_text"), F.lit(False)).alias("_filled"))
    found = hits.select("request_id", "page_id").join(pages, "page_id").groupBy("request_id")
    found = found.agg(F.count(F.lit(1)).alias("n_pages"), F.max("_filled").alias("_filled"))
    return requests.select("request_id").join(found, "request_id", "left").select(
        "request_id",
        F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"),
        F.when(F.col("_filled"), F.lit("ready")).otherwise(F.lit("no_context")).alias("status"),
    )


def route(contexts: DataFrame) -> DataFrame:
    """Add ``status``: ``ready`` when the context has a non-whitespace character."""
    status = F.when(T.has_text("context"), F.lit("ready")).otherwise(F.lit("no_context"))
    return contexts.withColumn("status", status)


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def search_query(site: str) -> Column:
    """A how-to search phrase for a request's question naming ``site`` (null counts as '')."""
    return F.concat(F.lit(QUERY_PREFIX), _text("question"), F.lit(QUERY_SITE + site))


def instruction() -> Column:
    """A request's notes followed by a request to analyse them and plan the question."""
    return F.concat(_text("notes"), F.lit(INSTRUCTION_TEXT), _text("question"))


def build_queries(requests: DataFrame, site: str) -> DataFrame:
    """A search string and a planning instruction per request: ``request_id, query, instruction``."""
    return requests.select("request_id", search_query(site).alias("query"), instruction().alias("instruction"))


def research_prompt(context: Column, instruction: Column) -> Column:
    """The research-brief prompt; text slots are concatenated, never formatted, so braces
    and percent signs pass through unchanged."""
    return F.concat(F.lit(BRIEF_HEAD), context, F.lit(BRIEF_MIDDLE), instruction, F.lit(BRIEF_TAIL))


def minutes_prompts(requests: DataFrame) -> DataFrame:
    """A meeting-minutes prompt for every request with notes: ``request_id, prompt``."""
    prompt = F.concat(F.lit(MINUTES_HEAD), F.col("notes"), F.lit(MINUTES_TAIL))
    return requests.where(F.col("notes").isNotNull()).select("request_id", prompt.alias("prompt"))


def prompts_for_ready(routed: DataFrame) -> DataFrame:
    """Research-brief prompts for ready requests, given with their instructions:
    ``request_id, context, instruction, prompt``."""
    prompt = research_prompt(F.col("context"), F.col("instruction"))
    return routed.where(F.col("status") == "ready").select("request_id", "context", "instruction", prompt.alias("prompt"))


def usable_responses(responses: DataFrame) -> DataFrame:
    """Per request, the latest usable answer (non-blank; latest ``responded_at``, ties to
    the greater ``response_id``): ``request_id, response``."""
    usable = responses.where(T.has_text("response"))
    latest = usable.groupBy("request_id").agg(
        F.max(F.struct("responded_at", "response_id", "response")).alias("_r")
    )
    return latest.select("request_id", F.col("_r.response").alias("response"))


def attach_responses(routed: DataFrame, responses: DataFrame) -> DataFrame:
    """``request_id, status, final_response, used_fallback`` for every routed request."""
    answers = usable_responses(responses)
    merged = routed.select("request_id", "status").join(answers, "request_id", "left")
    use = (F.col("status") == "ready") & F.col("response").isNotNull()
    return merged.select(
        "request_id",
        "status",
        F.when(use, F.col("response")).otherwise(F.lit(FALLBACK_RESPONSE)).alias("final_response"),
        (~use).alias("used_fallback"),
    )


def next_steps(response: Column) -> Column:
    """The next steps that an answer lists, in order.

    They follow the first line that reads ``Next steps`` (any case, with or without a colon), and
    are the texts of its lines that begin with a dash; empty ones and other lines don't count.
    """
    lines = F.transform(F.split(response, "\n"), T.strip_whitespace)
    heading = F.array_position(F.transform(lines, lambda x: F.lower(x).isin("next steps", "next steps:")), True)
    after = F.when(heading > 0, F.slice(lines, (heading + 1).cast("int"), F.size(lines)))
    items = F.transform(F.filter(after, lambda x: x.startswith("-")), lambda x: T.strip_whitespace(F.substring(x, 2, 2**31 - 1)))
    return F.coalesce(F.filter(items, lambda x: x != ""), F.array().cast("array<string>"))


def latest_by_url(crawl: DataFrame) -> DataFrame:
    """The current fetch of every URL: ``url, page_id, status, fetched_at``; latest
    ``fetched_at`` wins, ties to the greater page id (order-free, copies harmless)."""
    latest = crawl.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "status")).alias("_f"))
    return latest.select(
        "url", F.col("_f.page_id").alias("page_id"), F.col("_f.status").alias("status"), F.col("_f.fetched_at").alias("fetched_at")
    )


def host_summary(crawl: DataFrame) -> DataFrame:
    """Per lower-cased host: ``n_fetches`` (distinct page ids), ``n_ok`` (status 200) and
    ``n_urls`` (distinct URL strings)."""
    once = crawl.select("page_id", "url", "status").dropDuplicates(["page_id"])
    with_host = once.select(url_host("url").alias("host"), "page_id", "url", "status")
    return with_host.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("status") == 200, 1)).alias("n_ok"),
        F.countDistinct("url").alias("n_urls"),
    )


def ranking_recall(requests: DataFrame, expected: DataFrame, ranked: DataFrame) -> DataFrame:
    """Share of the expected pages that a ranking finds: ``request_id, n_service, n_own, n_both, recall``.

    ``expected`` and ``ranked`` hold ``request_id, page_id``; repeats count once. Every request
    keeps a row, with a null recall where no page was expected.
    """
    found = expected.select("request_id", "page_id", F.lit(1).alias("service"), F.lit(0).alias("own")).unionByName(
        ranked.select("request_id", "page_id", F.lit(0).alias("service"), F.lit(1).alias("own"))
    )
    pages = found.groupBy("request_id", "page_id").agg(F.max("service").alias("service"), F.max("own").alias("own"))
    counts = pages.groupBy("request_id").agg(
        F.sum("service").alias("n_service"), F.sum("own").alias("n_own"), F.sum(F.col("service") * F.col("own")).alias("n_both")
    )
    out = requests.select("request_id").join(counts, "request_id", "left").fillna(0, ["n_service", "n_own", "n_both"])
    return out.withColumn("recall", F.when(F.col("n_service") > 0, F.col("n_both") / F.col("n_service")))
