"""tessera: Spark-native jobs for lexicon scoring of speech text, price-series signals and
web-context prompt datasets.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), Structured Streaming jobs
(``streaming``) and whole jobs over a folder of Parquet tables (``plans``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
