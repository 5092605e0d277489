"""Checks on stored model answers: sources that have changed since, and support by the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators.context import attach_responses, request_status


def answered_requests(requests: DataFrame, hits: DataFrame, texts: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests whose final response is a model's answer: ``request_id, final_response``."""
    merged = attach_responses(request_status(requests, hits, texts), responses)
    return merged.where("NOT used_fallback").select("request_id", "final_response")


def replaced_pages(fetches: DataFrame) -> DataFrame:
    """Pages with text whose URL was fetched again with another outcome: ``page_id, new_page_id, change``.

    ``fetches`` holds one row per page: ``page_id, url, status, fetched_at, page_text``. Only the
    latest fetch of a URL counts, ties going to the greater page id. It has ``gone`` if its status
    is not 200, and has ``changed`` if any character of its text has; a null text counts as ''.
    Texts are compared by digest, so that they stay out of the shuffle.
    """
    digest = F.sha2(F.coalesce("page_text", F.lit("")), 256).alias("digest")
    states = fetches.select("page_id", "url", "status", "fetched_at", digest, T.has_text("page_text").alias("filled"))
    latest = states.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "status", "digest")).alias("new"))
    pages = states.where("status = 200 AND filled").join(latest, "url").where("new.page_id <> page_id")
    change = F.when(~F.col("new.status").eqNullSafe(200), "gone").when(F.col("new.digest") != F.col("digest"), "changed")
    return pages.select("page_id", F.col("new.page_id").alias("new_page_id"), change.alias("change")).where("change IS NOT NULL")


def outdated_answers(answered: DataFrame, hits: DataFrame, replaced: DataFrame) -> DataFrame:
    """The replaced pages behind each answer, once each: ``request_id, page_id, new_page_id, change``."""
    behind = hits.join(replaced, "page_id").select("request_id", "page_id", "new_page_id", "change").distinct()
    return behind.join(answered.select("request_id"), "request_id", "left_semi")


def term_sources(answered: DataFrame, requests: DataFrame, hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Where each answer's distinct tokens stand: ``request_id, term, told, page_id``.

    ``told`` marks a token of the request's notes or question. A token has one row for each hit
    page that holds it, or a single row with a null ``page_id``. An answer's tokens are looked up
    in the vocabulary of its pages, so no page is copied to the requests that found it.
    """
    words = lambda c: F.coalesce(T.tokens(c), F.array().cast("array<string>"))
    known = requests.select("request_id", F.array_union(words("notes"), words("question")).alias("known"))
    terms = answered.select("request_id", F.array_distinct(T.tokens("final_response")).alias("terms")).join(known, "request_id")
    told = F.array_intersect("terms", "known")
    terms = terms.select("request_id", F.explode(F.concat(
        F.transform(told, lambda t: F.struct(t.alias("term"), F.lit(True).alias("told"))),
        F.transform(F.array_except("terms", "known"), lambda t: F.struct(t.alias("term"), F.lit(False).alias("told"))),
    )).alias("t")).select("request_id", "t.term", "t.told")

    pages = texts.select("page_id", F.explode(F.array_distinct(T.tokens("page_text"))).alias("term"))
    asked = terms.select("request_id", "term").join(hits.select("request_id", "page_id").distinct(), "request_id")
    return terms.join(asked.join(pages, ["page_id", "term"]), ["request_id", "term"], "left").select("request_id", "term", "told", "page_id")


def unsupported_terms(sources: DataFrame) -> DataFrame:
    """Tokens that neither the request nor its pages hold: ``request_id, term``."""
    return sources.where("NOT told AND page_id IS NULL").select("request_id", "term")


def grounding(answered: DataFrame, sources: DataFrame) -> DataFrame:
    """How much of each answer its sources support:
    ``request_id, n_terms, n_supported, support, best_page_id, n_best``.

    The best page holds most of the answer's tokens, ties going to the smaller id. An answer
    without tokens has a null ``support``.
    """
    # A term's rows differ by page, so per-page counts give the best page and one flag per term the rest.
    terms = sources.groupBy("request_id", "term").agg(F.max(F.col("told") | F.col("page_id").isNotNull()).alias("held"))
    counts = terms.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_terms"), F.count_if("held").alias("n_supported"))
    pages = sources.where("page_id IS NOT NULL").groupBy("request_id", "page_id").agg(F.count(F.lit(1)).alias("n"))
    best = pages.groupBy("request_id").agg(F.max(F.struct("n", (-F.col("page_id")).alias("minus"))).alias("best"))
    found = answered.select("request_id").join(counts, "request_id", "left").join(best, "request_id", "left")
    found = found.select("request_id", "n_terms", "n_supported", (-F.col("best.minus")).alias("best_page_id"), F.col("best.n").alias("n_best"))
    found = found.fillna(0, ["n_terms", "n_supported", "n_best"])
    support = F.when(F.col("n_terms") > 0, F.col("n_supported") / F.col("n_terms"))
    return found.select("request_id", "n_terms", "n_supported", support.alias("support"), "best_page_id", "n_best")
