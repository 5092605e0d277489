"""From raw documents to packed training sequences, one stored table after each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored, table
from tessera.llm.jobs import tokenizer_file
from tessera.llm.line_duplicates import drop_repeated_lines
from tessera.llm.mixing import even_shares, mix_sources
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import keep_clean


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with the lengths of their changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their bad lines."""
    return _counted(keep_clean(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one holds."""
    return _counted(drop_repeated_lines(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their places in a mixture that lifts small sources."""
    return mix_sources(docs, even_shares(docs)).drop("mix_block")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document and their places in training sequences, in the mixture's order."""
    return pack_documents(docs, tokenizer_file(), order_col="mix_position")


STAGES = [
    ("quality rules", clean),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_duplicates),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
