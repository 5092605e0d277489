"""Tick-feed jobs: parsing, observations, feed quality, batch signals and the streaming
forms that must end in the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import prices as PR
from tessera.operators import ticks as TK
from tessera.plans.prices import VALID_CLOSES_SQL
from tessera.session import run_folder
from tessera.sources.readers import read_table, read_table_stream
from tessera.sources.sinks import read_back, written
from tessera.streaming import ticks as ST


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_lines")


def parse_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per well-formed tick line and non-gap price."""
    return TK.parse_ticks(_lines(spark, tables_dir))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted observations per feed, symbol and date (resent and late ticks dropped)."""
    return TK.observations(_lines(spark, tables_dir))


def crossover_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 10/40 crossover signals over the tick feed, per feed and symbol."""
    obs = TK.observations(_lines(spark, tables_dir))
    return PR.crossovers(obs, keys=["feed", "symbol"])


def feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: lines, malformed lines, gaps, prices and dropped prices."""
    return TK.feed_quality(_lines(spark, tables_dir))


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole reconciliation job: the feed's observations beside the stored closes they repeat."""
    out = run_folder(spark, "feed_reconciliation")
    obs = written(TK.observations(_lines(spark, tables_dir)), f"{out}/observations")
    closes = written(PR.daily_closes(read_table(spark, tables_dir, "price_quotes")), f"{out}/closes")
    return written(TK.reconcile(obs, closes), f"{out}/compared")


def sliding_means_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed ten-day sliding windows per feed and symbol, computed in batch."""
    return TK.sliding_means(TK.observations(_lines(spark, tables_dir)), 10)


def joined_means_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short and long closed windows ending on the same day, computed in batch."""
    return TK.joined_sliding_means(TK.observations(_lines(spark, tables_dir)))


# Each streaming job keeps its results and progress in ``run_dir`` and resumes there when called again.


def stream_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming ingest of the tick feed into a typed price table and a quarantine table;
    returns the price table."""
    out = run_folder(spark, "tick_ingest", run_dir)
    ST.ingest(read_table_stream(spark, tables_dir, "tick_lines"), out)
    return read_back(spark, f"{out}/prices").select(*ST.PRICE_COLUMNS)


def stream_signals(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming crossover signals with per-key state; returns the appended signals."""
    out = run_folder(spark, "tick_signals", run_dir)
    prices = ST.stream_prices(read_table_stream(spark, tables_dir, "tick_lines"))
    ST.run_to_table(ST.signals_stream(prices), out, "signals")
    return read_back(spark, f"{out}/signals", ST.SIGNAL_SCHEMA)


def stream_sliding_means(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming ten-day sliding windows, each closed window emitted once."""
    out = run_folder(spark, "tick_sliding", run_dir)
    prices = ST.stream_prices(read_table_stream(spark, tables_dir, "tick_lines"))
    ST.run_to_table(ST.sliding_stream(prices, 10), out, "windows")
    return read_back(spark, f"{out}/windows", ST.SLIDING_SCHEMA)


def stream_joined_means(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming short and long window means that end on the same day."""
    out = run_folder(spark, "tick_joined", run_dir)
    prices = ST.stream_prices(read_table_stream(spark, tables_dir, "tick_lines"))
    ST.run_to_table(ST.joined_stream(prices), out, "windows")
    return read_back(spark, f"{out}/windows", ST.JOINED_SCHEMA)


def stream_arrival_means(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Mean prices of the live feed over its last 10 and 40 seconds of arrival, every second, for
    windows with exactly one price a second."""
    out = run_folder(spark, "tick_arrivals", run_dir)
    prices = ST.stream_prices(read_table_stream(spark, tables_dir, "tick_lines"))
    ST.run_to_table(ST.arrival_means_stream(prices), out, "windows")
    return read_back(spark, f"{out}/windows", ST.ARRIVAL_SCHEMA)


# Reference SQL (DuckDB dialect) stating what the tick queries return; tests compare
# the Spark jobs with it over the same tables registered as views.

TICK_PRICES_SQL = """
fields AS (
  SELECT tick_id, feed, arrived_at, value, string_split(value, ' ') AS f FROM tick_lines
),
checked AS (
  SELECT *,
    len(f) = 3
    AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
    AND (lower(f[2]) = 'nan' OR (regexp_full_match(f[2], '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                 AND isfinite(TRY_CAST(f[2] AS DOUBLE))))
    AND (lower(f[3]) = 'nan' OR (regexp_full_match(f[3], '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                 AND isfinite(TRY_CAST(f[3] AS DOUBLE)))) AS ok
  FROM fields
),
prices AS (
  SELECT tick_id, feed, arrived_at, split_part(feed, '/', 1) AS symbol, CAST(f[1] AS DATE) AS date,
         CAST(f[2] AS DOUBLE) AS close
  FROM checked WHERE ok AND lower(f[2]) <> 'nan'
  UNION ALL
  SELECT tick_id, feed, arrived_at, split_part(feed, '/', 2) AS symbol, CAST(f[1] AS DATE) AS date,
         CAST(f[3] AS DOUBLE) AS close
  FROM checked WHERE ok AND lower(f[3]) <> 'nan'
),
marked AS (
  SELECT *, max(date) OVER (PARTITION BY feed, symbol ORDER BY arrived_at, tick_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM prices
),
observations AS (
  SELECT feed, symbol, date, close, tick_id FROM marked WHERE prior IS NULL OR date > prior
)"""

PARSE_TICKS_SQL = "WITH" + TICK_PRICES_SQL + "\nSELECT tick_id, feed, symbol, date, close FROM prices"

TICK_OBSERVATIONS_SQL = "WITH" + TICK_PRICES_SQL + "\nSELECT feed, symbol, date, close, tick_id FROM observations"

TICK_CROSSOVER_SIGNALS_SQL = "WITH" + TICK_PRICES_SQL + """,
sums AS (
  SELECT feed, symbol, date, row_number() OVER w AS n,
         avg(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sma_short,
         avg(close) OVER (w ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) AS sma_long,
         sum(CAST(close AS DECIMAL(18, 6))) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s10,
         sum(CAST(close AS DECIMAL(18, 6))) OVER (w ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) AS s40
  FROM observations WINDOW w AS (PARTITION BY feed, symbol ORDER BY date)
),
gaps AS (
  SELECT *, sign(40 * s10 - 10 * s40) AS g FROM sums
),
prev AS (
  SELECT *, lag(g) OVER (PARTITION BY feed, symbol ORDER BY date) AS pg FROM gaps
)
SELECT feed, symbol, date, sma_short, sma_long, CASE WHEN pg < 0 AND g > 0 THEN 'buy' ELSE 'sell' END AS side
FROM prev WHERE n > 40 AND ((pg < 0 AND g > 0) OR (pg > 0 AND g < 0))
"""

TICK_FEED_QUALITY_SQL = "WITH" + TICK_PRICES_SQL + """,
per_line AS (
  SELECT feed, count(*) AS n_lines, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS n_malformed,
         sum(CASE WHEN coalesce(ok, false) THEN (lower(f[2]) = 'nan')::INT + (lower(f[3]) = 'nan')::INT ELSE 0 END)::BIGINT AS n_gaps
  FROM checked GROUP BY feed
),
per_price AS (
  SELECT feed, count(*) AS n_prices, count(*) FILTER (WHERE NOT (prior IS NULL OR date > prior)) AS n_dropped
  FROM marked GROUP BY feed
)
SELECT l.feed, n_lines, n_malformed, n_gaps, coalesce(n_prices, 0) AS n_prices, coalesce(n_dropped, 0) AS n_dropped
FROM per_line l LEFT JOIN per_price USING (feed)
"""

SLIDING_MEANS_SQL = "WITH" + TICK_PRICES_SQL + """,
last AS (SELECT feed, symbol, max(date) AS last_date FROM observations GROUP BY feed, symbol),
copies AS (
  SELECT o.feed, o.symbol, o.close, CAST(o.date + INTERVAL (k) DAY AS DATE) AS window_end
  FROM observations o, range(10) AS t(k)
)
SELECT c.feed, c.symbol, CAST(window_end - INTERVAL 9 DAY AS DATE) AS window_start, window_end,
       count(*) AS n, sum(close) AS total, sum(close) / count(*) AS mean
FROM copies c JOIN last USING (feed, symbol)
WHERE window_end < last_date
GROUP BY c.feed, c.symbol, window_end
"""

JOINED_MEANS_SQL = "WITH" + TICK_PRICES_SQL + """,
last AS (SELECT feed, symbol, max(date) AS last_date FROM observations GROUP BY feed, symbol),
short_w AS (
  SELECT o.feed, o.symbol, CAST(o.date + INTERVAL (k) DAY AS DATE) AS window_end, avg(o.close) AS sma_short
  FROM observations o, range(10) AS t(k) GROUP BY 1, 2, 3
),
long_w AS (
  SELECT o.feed, o.symbol, CAST(o.date + INTERVAL (k) DAY AS DATE) AS window_end, avg(o.close) AS sma_long
  FROM observations o, range(40) AS t(k) GROUP BY 1, 2, 3
)
SELECT s.feed, s.symbol, s.window_end, sma_short, sma_long
FROM short_w s JOIN long_w USING (feed, symbol, window_end) JOIN last USING (feed, symbol)
WHERE s.window_end < last_date
"""

ARRIVAL_MEANS_SQL = "WITH" + TICK_PRICES_SQL + """,
seconds AS (
  SELECT feed, symbol, date_trunc('second', arrived_at) AS second, count(*) AS n, sum(close) AS total FROM prices GROUP BY ALL
),
spans AS (
  SELECT feed, symbol, second + to_seconds(k) AS window_end, sum(n) AS n_long, sum(total) / 40 AS sma_long,
         sum(n) FILTER (WHERE k <= 10) AS n_short, sum(total) FILTER (WHERE k <= 10) / 10 AS sma_short
  FROM seconds, range(1, 41) AS t(k) GROUP BY ALL
)
SELECT feed, symbol, window_end, sma_short, sma_long FROM spans
WHERE n_short = 10 AND n_long = 40 AND window_end <= (SELECT max(arrived_at) FROM prices)
"""

FEED_RECONCILIATION_SQL = "WITH" + TICK_PRICES_SQL + "," + VALID_CLOSES_SQL + """,
spans AS (
  SELECT feed, string_split(feed, '/') AS f, min(date) AS lo, max(date) AS hi FROM observations
  WHERE regexp_full_match(feed, '[^/]+/[^/]+') AND split_part(feed, '/', 1) <> split_part(feed, '/', 2) GROUP BY feed
),
days AS (
  SELECT feed, c.symbol, c.date, close AS stored FROM spans JOIN closes c ON c.symbol IN (f[1], f[2]) AND c.date BETWEEN lo AND hi
),
compared AS (
  SELECT feed, symbol, date, o.close AS tick_close, stored, symbol = split_part(feed, '/', 2) AS second
  FROM (SELECT * FROM observations WHERE feed IN (SELECT feed FROM spans)) o FULL JOIN days USING (feed, symbol, date)
),
factors AS (SELECT feed, arg_min(tick_close / stored, date) AS factor FROM compared WHERE second AND tick_close IS NOT NULL AND stored IS NOT NULL GROUP BY feed),
expected AS (
  SELECT feed, symbol, date, tick_close, CASE WHEN second THEN stored * factor ELSE stored END AS expected_close
  FROM compared LEFT JOIN factors USING (feed)
)
SELECT *, tick_close / nullif(expected_close, 0) AS ratio FROM expected WHERE tick_close IS NOT NULL OR expected_close IS NOT NULL
"""
