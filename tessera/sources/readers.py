"""Readers: stored Parquet tables and raw text files.

Every reader declares its schema; nothing is inferred. Filters and projections applied
after these readers reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table_path

# Column types of the stored tables this package reads.
SCHEMAS = {
    "speech_lines": "line_id long, file_name string, line_no int, value string, loaded_at timestamp",
    "lexicon_lines": "line_no int, value string",
    "pair_lines": "line_id long, source string, value string",
    "price_quotes": "quote_id long, symbol string, ts timestamp, price double, volume long, "
    "venue string, received_at timestamp",
    "tick_lines": "tick_id long, feed string, arrived_at timestamp, value string",
    "help_requests": "request_id long, submitted_at timestamp, notes string, question string",
    "crawl_pages": "page_id long, url string, status int, fetched_at timestamp, html string",
    "search_hits": "hit_id long, request_id long, page_id long, rank int, score double, "
    "retrieved_at timestamp",
    "model_responses": "response_id long, request_id long, responded_at timestamp, response string",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "orders": "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table opened as a file stream: files landing in ``tables_dir`` named
    ``<name>.parquet`` or ``<name>-<part>.parquet``, or in folders of these names, become
    micro-batches, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(tables_dir, f"{{{name}.parquet,{name}-*.parquet}}"))


def read_line_stream(spark: SparkSession, format: str = "text", **options) -> DataFrame:
    """A live stream of text lines, ``value``: files landing in a folder (``path``, in order of
    their time, ``maxFilesPerTrigger`` at once), or another source that Spark reads lines from.
    Only files can be read again after a stop."""
    lines = spark.readStream.format(format).options(**options)
    return (lines.schema("value string") if format == "text" else lines).load()


def read_corpus(spark: SparkSession, path: str, author: str | None = None) -> DataFrame:
    """Speech text files as lines: ``author, file_name, text``.

    The author is ``author`` if given, else the file-name prefix before the first
    underscore (``adams_speeches_001.txt`` is by ``adams``).
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text")
    )
    who = F.lit(author) if author is not None else F.substring_index("file_name", "_", 1)
    return lines.select(who.alias("author"), "file_name", "text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines with the file they came from: ``file_name, value``."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), "value")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of small text files with their 1-based number: ``file_name, line_no, value``.

    Each file is read whole (``wholetext``) so line order is known exactly; meant for
    files of bounded size such as a lexicon, not for corpora.
    """
    whole = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), "value"
    )
    parts = F.split("value", "\n", -1)
    lines = whole.select("file_name", F.size(parts).alias("n"), F.posexplode(parts).alias("pos", "value"))
    # A final newline ends the last line rather than starting an empty one.
    trailing = (F.col("pos") == F.col("n") - 1) & (F.col("value") == "")
    return lines.where(~trailing).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def read_pair_files(spark: SparkSession, path: str) -> DataFrame:
    """Scored pair text files (``key<TAB>integer`` per line): ``line_id, source, value``."""
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("source"), "value")
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "source", "value")
