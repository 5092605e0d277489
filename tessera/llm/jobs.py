"""Whole jobs over a folder of tables, one function ``(spark, tables_dir)`` each."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chat import format_conversations, read_turns
from tessera.llm.common import stored, table
from tessera.llm.contamination import find_passages
from tessera.llm.conversation_repair import map_groups, repair_conversations
from tessera.llm.language import identify_language, learn_profiles
from tessera.llm.licenses import PHRASES, scan_licenses
from tessera.llm.line_duplicates import repeated_lines
from tessera.llm.mixing import even_shares, mix_sources
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality_model import fit_rules, quality_statistics
from tessera.llm.quality_rules import apply_quality_rules
from tessera.llm.token_alignment import align_tokens
from tessera.llm.vectors import near_duplicate_vectors

#: The phrases that the licence report counts; the scan's other phrases only add labels.
REPORTED_PHRASES = {p: PHRASES[p] for p in ("under the mit license", "apache license version 2", "cc by nc")}


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest, per conversation, what is read back from the windows."""
    windows = read_turns(format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    found = windows.select(
        "conv_id", F.struct("part", "window", told.alias("told"), F.array_join("learned", "").alias("learned")).alias("w"), F.size("turns").alias("n"), F.length("formatted").alias("chars")
    )
    found = found.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"))
    joined = lambda name: F.array_join(F.transform("w", lambda w: w[name]), "")
    return found.select(
        "conv_id", "n_turns", F.sha2(joined("told"), 256).alias("turns_sha256"), F.length(joined("learned")).cast("long").alias("loss_chars"),
        F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars", "n_windows",
    )


def _repair_digest(parts: Iterator[dict]) -> Iterator[dict]:
    """One conversation's parts summed up, with a digest of its repaired turns."""
    totals, audit, digest, told = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0), [], hashlib.sha256(), False
    for part in parts:
        totals = {k: n + part[k] for k, n in totals.items()}
        audit.append(part["audit"])
        for turn in part["turns"]:
            digest.update(f"{chr(10) if told else ''}{turn['role']}:{turn['text']}".encode())
            told = True
    yield {"conv_id": part["conv_id"], **totals, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_digests(turns: DataFrame) -> DataFrame:
    """Repair conversations and give, for each, its faults, the edits and a digest of what they leave."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    fields = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return map_groups(repair_conversations(turns), ["conv_id"], ["part"], _repair_digest, fields)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its place in a mixture that lifts small sources."""
    docs = table(spark, tables_dir, "documents")
    return mix_sources(docs, even_shares(docs))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: counts and places of the reported phrases, all labels."""
    found = scan_licenses(table(spark, tables_dir, "documents"))
    base = F.filter("places", lambda p: p["phrase"].isin(*REPORTED_PHRASES))
    words = F.transform("base", lambda p: p["word"])
    names = F.create_map(*(F.lit(x) for pair in REPORTED_PHRASES.items() for x in pair))
    labels = F.array_sort(F.array_distinct(F.transform("base", lambda p: F.element_at(names, p["phrase"]))))
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score", "expressions",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    packed = pack_documents(table(spark, tables_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score of every document; held-out documents test the model."""
    rows = stored(quality_statistics(table(spark, tables_dir, "documents")), "quality-statistics")
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_rules(rows.filter(~held_out()).join(labels, "doc_id"))
    return rows.select("doc_id", held_out().alias("held_out"), model.score().alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every document that repeat a line of an earlier place."""
    return repeated_lines(table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of close ones and its class."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return apply_quality_rules(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    return identify_language(docs, learn_profiles(docs.filter(~held_out()))).withColumn("held_out", held_out()).select("doc_id", "held_out", "lang_pred", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and in which items."""
    found = find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "longest",
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer overlap in every document."""
    docs = table(spark, tables_dir, "documents")
    found = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.withColumnsRenamed({"n_left": "n_a", "n_right": "n_b"})
