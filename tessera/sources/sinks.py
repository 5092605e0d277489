"""Writers: text-line outputs and Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "overwrite") -> None:
    """Write one text line per row. Rows keep their partition order, so a frame sorted
    into one partition (as ``orderBy(...).limit(n)`` gives) is written in order."""
    c = F.col(line) if isinstance(line, str) else line
    df.select(c.alias("value")).write.mode(mode).text(path)


def tab_pair(key: Column | str, value: Column) -> Column:
    """``key<TAB>value`` as one text line."""
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(k, F.lit("\t"), value)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that later steps don't repeat its work."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_back(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a table written by ``write_table``; cuts the lineage of the writing job."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
