"""Price jobs over stored intraday quotes (and stand-in series from an orders table)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.numbers import shortest_decimal
from tessera.operators import prices as PR
from tessera.operators.ticks import classify_ticks
from tessera.session import run_folder, ship_package
from tessera.sources.readers import read_line_stream, read_table, read_table_stream
from tessera.sources.sinks import read_back, write_lines, write_table
from tessera.streaming import jobs as SJ
from tessera.streaming import ticks as ST

BASE_SYMBOL = "ZORV"
OTHER_SYMBOL = "QAAAA"
ALIGNED_SYMBOLS = ["ZORV", "QAAAA", "QBAAA"]
START = dt.datetime(2020, 3, 10, tzinfo=dt.timezone.utc)
START_DATE = dt.date(2020, 3, 10)
SESSIONS = 750


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_quotes")


def _closes(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None) -> DataFrame:
    return PR.daily_closes(_quotes(spark, tables_dir), symbols)


def _stored_closes(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The daily closes, written once so that a job that needs them often reads a small table."""
    out = run_folder(spark, job)
    write_table(_closes(spark, tables_dir), f"{out}/closes")
    return read_back(spark, f"{out}/closes")


def _anchor_factor(wide: DataFrame, base_c: str, other_c: str) -> float | None:
    """``base / other`` on the earliest date where both have a close (None if never, or if
    ``other`` is zero there).

    A single global aggregate whose one-row answer is used as a constant, as a scalar
    subquery would be."""
    row = wide.where(F.col(base_c).isNotNull() & F.col(other_c).isNotNull()).agg(
        F.min(F.struct("date", F.col(base_c).alias("base"), F.col(other_c).alias("other"))).alias("_a")
    ).first()["_a"]
    return None if row is None or row["other"] == 0 else float(row["base"]) / float(row["other"])


def quotes_for_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored quotes of the base and other symbol from the start date on."""
    q = PR.quotes_for_symbols(_quotes(spark, tables_dir), [BASE_SYMBOL, OTHER_SYMBOL], START)
    return q.select("quote_id", "symbol", "ts", "price")


def quote_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate quotes, each quote id once; returns those with an unusable price and the reason.

    One pass writes both kinds: clean quotes to the folder ``valid=true``, others to ``valid=false``."""
    checked = PR.checked_quotes(_quotes(spark, tables_dir))
    out = run_folder(spark, "quote_quarantine")
    checked.write.partitionBy("valid").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).where("NOT valid").drop("valid")


def daily_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One close per symbol and UTC date."""
    return _closes(spark, tables_dir)


def aligned_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes of three symbols side by side, one row per date."""
    return PR.align(_closes(spark, tables_dir, ALIGNED_SYMBOLS), ALIGNED_SYMBOLS)


def rebased_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol's closes rescaled to meet the base symbol on their first shared date.

    The daily closes are written once under the shared folder and read back, so the size
    checks on the broadcast sides (the base series, the per-symbol factors) read that small
    table instead of aggregating the quotes again."""
    out = run_folder(spark, "rebased_closes")
    write_table(_closes(spark, tables_dir), f"{out}/closes")
    return PR.rebase(read_back(spark, f"{out}/closes"), BASE_SYMBOL)


def first_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest 750 dates, from the start date, of the aligned base and other closes."""
    symbols = [BASE_SYMBOL, OTHER_SYMBOL]
    q = _quotes(spark, tables_dir).where(F.col("ts") >= F.lit(START))
    wide = PR.align(PR.daily_closes(q, symbols), symbols).where(F.col("date") >= F.lit(START_DATE))
    return wide.orderBy("date").limit(SESSIONS)


def export_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole export job: base and other closes from the start date, the other rebased to
    the base at their first shared date, written in date order as
    ``yyyy-mm-dd base other`` text lines."""
    symbols = [BASE_SYMBOL, OTHER_SYMBOL]
    q = _quotes(spark, tables_dir).where(F.col("ts") >= F.lit(START))
    closes = PR.daily_closes(q, symbols).where(F.col("date") >= F.lit(START_DATE))
    out = run_folder(spark, "export_ticks")
    # The aligned closes (one row per date) are written once: both the anchor and the
    # exported rows read that small table instead of aggregating the quotes twice.
    write_table(PR.align(closes, symbols), f"{out}/aligned")
    wide = read_back(spark, f"{out}/aligned")
    base_c, other_c = f"{BASE_SYMBOL}_close", f"{OTHER_SYMBOL}_close"
    factor = _anchor_factor(wide, base_c, other_c)
    first = wide.orderBy("date").limit(SESSIONS)
    rows = first.select(
        "date",
        F.col(base_c).alias("base_close"),
        (F.col(other_c) * F.lit(factor).cast("double")).alias("other_rebased"),
    )
    ship_package(spark)
    line = F.concat_ws(
        " ", F.date_format("date", "yyyy-MM-dd"), shortest_decimal("base_close"), shortest_decimal("other_rebased")
    )
    write_table(rows.select("date", "base_close", "other_rebased", line.alias("line")), f"{out}/rows")
    result = read_back(spark, f"{out}/rows")
    write_lines(result.repartition(1).sortWithinPartitions("date"), "line", f"{out}/lines")
    return result


def export_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all symbols' closes from the start date as tick lines and check what reads back."""
    quotes = _quotes(spark, tables_dir).where(F.col("ts") >= F.lit(START))
    return compare_exported(spark, PR.daily_closes(quotes).where(F.col("date") >= F.lit(START_DATE)), BASE_SYMBOL)


def tick_rows(closes: DataFrame, base: str) -> DataFrame:
    """Each close as a tick line against ``base``: ``symbol, date, base_close, other_rebased, line``."""
    ship_package(closes.sparkSession)
    base_closes = closes.where(F.col("symbol") == base).select("date", F.col("close").alias("base_close"))
    rows = PR.rebase(closes, base).join(base_closes, "date", "left")
    rows = rows.select("symbol", "date", "base_close", F.col("rebased").alias("other_rebased"))
    finite = [F.when(F.abs(c) < float("inf"), F.col(c)) for c in ("base_close", "other_rebased")]
    return rows.withColumn("line", F.concat_ws(" ", F.date_format("date", "yyyy-MM-dd"), *(shortest_decimal(c) for c in finite)))


def compare_exported(spark: SparkSession, closes: DataFrame, base: str) -> DataFrame:
    """Write ``closes`` as tick lines against ``base``, a folder of text per symbol, and set the
    values parsed from the written lines beside those they came from."""
    out = run_folder(spark, "export_round_trip")
    write_table(closes, f"{out}/closes")
    write_table(tick_rows(read_back(spark, f"{out}/closes"), base), f"{out}/rows")
    rows = read_back(spark, f"{out}/rows")
    lines = rows.select("symbol", F.col("line").alias("value")).repartition("symbol")
    lines.write.partitionBy("symbol").text(f"{out}/lines")

    written = spark.read.schema("value string, symbol string").text(f"{out}/lines")
    parsed = classify_ticks(written).select("symbol", "date", F.col("p1").alias("read_base"), F.col("p2").alias("read_other"))
    same = F.col("base_close").eqNullSafe(F.col("read_base")) & F.col("other_rebased").eqNullSafe(F.col("read_other"))
    found = rows.join(parsed.withColumn("read", F.lit(True)), ["symbol", "date"], "left")
    return found.select(*rows.columns, "read_base", "read_other", (F.col("read").isNotNull() & same).alias("same"))


def append_price_lines(spark: SparkSession, closes: DataFrame, base: str, folder: str) -> None:
    """Write ``closes`` as text lines, the symbol, a tab and the tick line, to ``folder``.

    Lines of dates that it already holds for a symbol are left out, so that a second call only adds
    what is new. A symbol's lines lie in one file, in date order.
    """
    spark.createDataFrame([], "value string").write.mode("append").text(folder)
    known = price_lines(spark.read.text(folder)).select("symbol", F.substring("value", 1, 10).alias("day"))
    rows = tick_rows(closes, base).select("symbol", F.date_format("date", "yyyy-MM-dd").alias("day"), "line")
    new = rows.join(known, ["symbol", "day"], "left_anti").repartition("symbol").sortWithinPartitions("symbol", "day")
    new.select(F.concat("symbol", F.lit("\t"), "line").alias("value")).write.mode("append").text(folder)


def price_lines(lines: DataFrame) -> DataFrame:
    """Split lines at their last tab into ``symbol`` and ``value``, the tick line."""
    return lines.where(F.col("value").contains("\t")).select(
        F.regexp_extract("value", r"(?s)^(.*)\t", 1).alias("symbol"), F.substring_index("value", "\t", -1).alias("value")
    )


def start_line_signals(spark: SparkSession, tables_dir: str, run_dir: str, every: str | None = "1 second") -> StreamingQuery:
    """Write stored closes as text lines below ``run_dir`` and follow them as a live stream of text,
    appending each crossover signal once to ``run_dir/signals``.

    The query runs with a batch every second until it is stopped; without ``every`` it ends with
    the lines there are. Called again with the same folder, it adds the lines of newer closes and
    goes on where it stopped.
    """
    quotes = _quotes(spark, tables_dir).where(F.col("ts") >= F.lit(START))
    write_table(PR.daily_closes(quotes).where(F.col("date") >= F.lit(START_DATE)), closes := run_folder(spark, "line_closes"))
    append_price_lines(spark, read_back(spark, closes), BASE_SYMBOL, f"{run_dir}/lines")
    ticks = classify_ticks(price_lines(read_line_stream(spark, path=f"{run_dir}/lines"))).where("p2 IS NOT NULL")
    signals = ST.signals_stream(ticks.select("symbol", "date", F.col("p2").alias("close")), keys=("symbol",), order=("date",))
    return ST.run_to_table(signals.select("symbol", "date", "side"), run_dir, "signals", every)


def line_signals(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Whole signal pipeline: stored quotes become text tick lines, which are read back as a stream
    of text and give crossover signals."""
    out = run_folder(spark, "line_signals", run_dir)
    start_line_signals(spark, tables_dir, out, every=None)
    return read_back(spark, f"{out}/signals", "symbol string, date date, side string")


def crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth per symbol of trading on its crossovers, against simply holding it."""
    return PR.backtest(_stored_closes(spark, tables_dir, "backtest"))


def walk_forward_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose each year's crossover windows by earlier trades only, and see what they earn in it."""
    return PR.walk_forward(_stored_closes(spark, tables_dir, "walk_forward"))


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 10- and 40-observation means for every symbol and date."""
    return PR.moving_averages(_closes(spark, tables_dir))


def paired_moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both means of a symbol and date on one row, where both exist."""
    ma = PR.moving_averages(_closes(spark, tables_dir))
    return ma.where(F.col("sma_40").isNotNull()).select(
        "symbol", "date", F.col("sma_10").alias("sma_short"), F.col("sma_40").alias("sma_long")
    )


def crossover_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch signal job: daily closes, then every 10/40 crossover; the signals are
    written as a table and returned from it."""
    signals = PR.crossovers(_closes(spark, tables_dir)).select("symbol", "date", "side")
    out = run_folder(spark, "crossover_signals")
    write_table(signals, f"{out}/signals")
    return read_back(spark, f"{out}/signals")


def signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: buys, sells, first and last signal and the current side."""
    return PR.signal_summary(PR.crossovers(_closes(spark, tables_dir)))


def quote_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality profile of the stored quotes per symbol."""
    return PR.quote_profile(_quotes(spark, tables_dir))


def close_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each symbol's daily closes."""
    return PR.close_quantiles(_closes(spark, tables_dir))


def orders_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossover signals on stand-in series from the orders table."""
    closes = PR.stand_in_closes(read_table(spark, tables_dir, "orders"))
    return PR.crossovers(closes).select("symbol", "date", "side")


def orders_rebased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in series ``O`` aligned with and rebased onto ``F`` from the orders table."""
    closes = PR.stand_in_closes(read_table(spark, tables_dir, "orders")).where(F.col("symbol").isin("F", "O"))
    out = run_folder(spark, "orders_rebased")
    write_table(PR.align(closes, ["F", "O"]), f"{out}/aligned")
    wide = read_back(spark, f"{out}/aligned")
    factor = _anchor_factor(wide, "F_close", "O_close")
    return wide.select(
        "date", "F_close", "O_close", (F.col("O_close") * F.lit(factor).cast("double")).alias("O_rebased")
    )


def incremental_closes(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily closes kept current by a stream of quotes; returns the close table once the
    available quotes are consumed. Called again with the same ``run_dir``, it goes on from there."""
    out = run_folder(spark, "incremental_closes", run_dir)
    quotes = read_table_stream(spark, tables_dir, "price_quotes")
    SJ.incremental_closes(quotes, out)
    return SJ.current_closes(spark, out)


# Reference SQL (DuckDB dialect) stating what the price queries return; tests compare
# the Spark jobs with it over the same tables registered as views.

VALID_CLOSES_SQL = """
closes AS (
  SELECT symbol, date, price AS close FROM (
    SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, price,
           row_number() OVER (PARTITION BY symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE)
                              ORDER BY ts DESC, received_at DESC, quote_id DESC) AS rn
    FROM price_quotes
    WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
  ) WHERE rn = 1
)"""

STAND_IN_CLOSES_SQL = """
closes AS (
  SELECT o_orderstatus AS symbol, CAST(o_orderdate AS DATE) AS date,
         arg_max(o_totalprice, o_orderkey) AS close
  FROM orders
  WHERE o_orderstatus IS NOT NULL AND o_orderdate IS NOT NULL
    AND o_totalprice IS NOT NULL AND NOT isnan(o_totalprice)
  GROUP BY 1, 2
)"""

SIGNALS_FROM_CLOSES_SQL = """
sums AS (
  SELECT symbol, date,
         row_number() OVER w AS n,
         sum(CAST(close AS DECIMAL(18, 6))) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s10,
         sum(CAST(close AS DECIMAL(18, 6))) OVER (w ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) AS s40
  FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
gaps AS (
  SELECT symbol, date, n, sign(40 * s10 - 10 * s40) AS g FROM sums
),
prev AS (
  SELECT *, lag(g) OVER (PARTITION BY symbol ORDER BY date) AS pg FROM gaps
)
SELECT symbol, date, CASE WHEN pg < 0 AND g > 0 THEN 'buy' ELSE 'sell' END AS side
FROM prev WHERE n > 40 AND ((pg < 0 AND g > 0) OR (pg > 0 AND g < 0))"""

QUOTES_FOR_SYMBOLS_SQL = """
SELECT quote_id, symbol, ts, price FROM price_quotes
WHERE symbol IN ('ZORV', 'QAAAA') AND ts >= TIMESTAMPTZ '2020-03-10 00:00:00+00'
"""

DAILY_CLOSES_SQL = "WITH" + VALID_CLOSES_SQL + "\nSELECT symbol, date, close FROM closes"

ALIGNED_CLOSES_SQL = "WITH" + VALID_CLOSES_SQL + """
SELECT date,
       max(close) FILTER (WHERE symbol = 'ZORV') AS ZORV_close,
       max(close) FILTER (WHERE symbol = 'QAAAA') AS QAAAA_close,
       max(close) FILTER (WHERE symbol = 'QBAAA') AS QBAAA_close
FROM closes WHERE symbol IN ('ZORV', 'QAAAA', 'QBAAA') GROUP BY date
"""

REBASED_CLOSES_SQL = "WITH" + VALID_CLOSES_SQL + """,
base AS (SELECT date, close AS b FROM closes WHERE symbol = 'ZORV'),
anchors AS (SELECT c.symbol, min(c.date) AS anchor FROM closes c JOIN base USING (date) GROUP BY c.symbol),
factors AS (
  SELECT a.symbol, a.anchor, base.b / c.close AS factor
  FROM anchors a JOIN closes c ON c.symbol = a.symbol AND c.date = a.anchor
  JOIN base ON base.date = a.anchor
)
SELECT c.symbol, c.date, c.close, f.anchor, c.close * f.factor AS rebased
FROM closes c LEFT JOIN factors f USING (symbol)
"""

FIRST_SESSIONS_SQL = "WITH" + VALID_CLOSES_SQL + """
SELECT date,
       max(close) FILTER (WHERE symbol = 'ZORV') AS ZORV_close,
       max(close) FILTER (WHERE symbol = 'QAAAA') AS QAAAA_close
FROM closes WHERE symbol IN ('ZORV', 'QAAAA') AND date >= DATE '2020-03-10'
GROUP BY date ORDER BY date LIMIT 750
"""

MOVING_AVERAGES_SQL = "WITH" + VALID_CLOSES_SQL + """
SELECT symbol, date, close,
       CASE WHEN count(*) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma_10,
       CASE WHEN count(*) OVER w40 = 40 THEN avg(close) OVER w40 END AS sma_40
FROM closes
WINDOW w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w40 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 39 PRECEDING AND CURRENT ROW)
"""

PAIRED_MOVING_AVERAGES_SQL = "SELECT symbol, date, sma_10 AS sma_short, sma_40 AS sma_long FROM (" + MOVING_AVERAGES_SQL + ") WHERE sma_40 IS NOT NULL"

CROSSOVER_SIGNALS_SQL = "WITH" + VALID_CLOSES_SQL + "," + SIGNALS_FROM_CLOSES_SQL

ORDERS_CROSSOVER_SIGNALS_SQL = "WITH" + STAND_IN_CLOSES_SQL + "," + SIGNALS_FROM_CLOSES_SQL

SIGNAL_SUMMARY_SQL = """
SELECT symbol,
       count(*) FILTER (WHERE side = 'buy') AS n_buy,
       count(*) FILTER (WHERE side = 'sell') AS n_sell,
       min(date) AS first_signal, max(date) AS last_signal,
       arg_max(side, date) AS last_side
FROM (""" + CROSSOVER_SIGNALS_SQL + """) GROUP BY symbol
"""

ORDERS_REBASED_ALIGNMENT_SQL = "WITH" + STAND_IN_CLOSES_SQL + """,
wide AS (
  SELECT date, max(close) FILTER (WHERE symbol = 'F') AS F_close,
         max(close) FILTER (WHERE symbol = 'O') AS O_close
  FROM closes WHERE symbol IN ('F', 'O') GROUP BY date
),
anchor AS (SELECT arg_min(F_close / O_close, date) AS factor FROM wide WHERE F_close IS NOT NULL AND O_close IS NOT NULL)
SELECT date, F_close, O_close, O_close * (SELECT factor FROM anchor) AS O_rebased FROM wide
"""

QUOTE_PROFILE_SQL = "WITH" + VALID_CLOSES_SQL + """,
per_quote AS (
  SELECT symbol, quote_id, count(*) AS copies,
         max(CASE WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 1 ELSE 0 END) AS bad
  FROM price_quotes GROUP BY symbol, quote_id
),
counts AS (
  SELECT symbol, sum(copies)::BIGINT AS n_rows, count(*) AS n_quotes, sum(bad)::BIGINT AS n_invalid
  FROM per_quote GROUP BY symbol
),
days AS (SELECT symbol, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date FROM closes GROUP BY symbol)
SELECT c.symbol, n_rows, n_quotes, n_invalid, coalesce(n_days, 0) AS n_days, first_date, last_date
FROM counts c LEFT JOIN days USING (symbol)
"""

QUOTE_QUARANTINE_SQL = """
SELECT DISTINCT quote_id, symbol, ts, price,
       CASE WHEN price IS NULL THEN 'missing' WHEN isnan(price) THEN 'nan' ELSE 'non_positive' END AS reason
FROM price_quotes WHERE price IS NULL OR isnan(price) OR price <= 0
"""

LINE_SIGNALS_SQL = "WITH" + VALID_CLOSES_SQL.replace("closes AS", "all_closes AS") + """,
later AS (SELECT * FROM all_closes WHERE date >= DATE '2020-03-10'),
base AS (SELECT date, close AS b FROM later WHERE symbol = 'ZORV'),
factors AS (SELECT symbol, arg_min(b / close, date) AS factor FROM later JOIN base USING (date) GROUP BY symbol),
closes AS (SELECT symbol, date, close * factor AS close FROM later JOIN factors USING (symbol)),""" + SIGNALS_FROM_CLOSES_SQL

TRADES_SQL = """
trades AS (
  SELECT symbol, date AS started, coalesce(next_date, last_date) AS ended, coalesce(next_close, last_close) / close AS growth
  FROM (
    SELECT *, lead(date) OVER w AS next_date, lead(close) OVER w AS next_close
    FROM (SELECT s.*, close, lag(side, 1, 'sell') OVER (PARTITION BY symbol ORDER BY date) AS held FROM signals s JOIN closes USING (symbol, date))
    WHERE side <> held WINDOW w AS (PARTITION BY symbol ORDER BY date)
  ) JOIN (SELECT symbol, max(date) AS last_date, arg_max(close, date) AS last_close FROM closes GROUP BY symbol) USING (symbol)
  WHERE side = 'buy'
)"""

CROSSOVER_BACKTEST_SQL = "WITH" + VALID_CLOSES_SQL + ", signals AS (WITH" + SIGNALS_FROM_CLOSES_SQL + ")," + TRADES_SQL + """
SELECT c.symbol, coalesce(n, 0) AS n_trades, coalesce(g, 1) AS strategy_growth, h AS hold_growth
FROM (SELECT symbol, arg_max(close, date) / arg_min(close, date) AS h FROM closes GROUP BY symbol) c
LEFT JOIN (SELECT symbol, count(*) AS n, product(growth) AS g FROM trades GROUP BY symbol) USING (symbol)
"""
