"""Price series: daily closes from stored quotes, alignment, rebasing, moving averages and
crossover signals.

Scale notes. Quotes are reduced to one close per symbol and day by a hash aggregate with
a partial (map-side) step, so a symbol holding a third of all quotes is pre-aggregated
before the shuffle. Every window below runs over daily closes: a partition is one
symbol's trading days, bounded by the calendar (about 250 rows a year) rather than by
the number of quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.misc import utc_date


def is_valid_price(price: Column | str) -> Column:
    """A usable price: not null, not NaN and above zero (NaN compares above every number)."""
    p = F.col(price) if isinstance(price, str) else price
    return p.isNotNull() & ~F.isnan(p) & (p > 0)


def invalid_reason(price: Column | str) -> Column:
    p = F.col(price) if isinstance(price, str) else price
    return (
        F.when(p.isNull(), F.lit("missing"))
        .when(F.isnan(p), F.lit("nan"))
        .when(p <= 0, F.lit("non_positive"))
    )


def quotes_for_symbols(quotes: DataFrame, symbols: list[str], start) -> DataFrame:
    """Stored quotes of some symbols from ``start`` (inclusive) on, as stored.

    Both predicates are pushed to the Parquet scan.
    """
    return quotes.where(F.col("symbol").isin(symbols) & (F.col("ts") >= F.lit(start)))


def daily_closes(quotes: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """One close per symbol and UTC date: ``symbol, date, close``.

    The close is the valid quote with the latest ``ts`` that day; ties go to the later
    ``received_at``, then the greater ``quote_id``. A row stored twice cannot change a
    maximum, so copies need no separate de-duplication.
    """
    q = quotes.where(F.col("price") > 0)
    if symbols is not None:
        q = q.where(F.col("symbol").isin(symbols))
    q = q.where(is_valid_price("price"))
    latest = q.groupBy("symbol", utc_date("ts").alias("date")).agg(
        F.max(F.struct("ts", "received_at", "quote_id", "price")).alias("_w")
    )
    return latest.select("symbol", "date", F.col("_w.price").alias("close"))


def stand_in_closes(orders: DataFrame) -> DataFrame:
    """Closes from an orders table: status as symbol, order date as date, and the total
    price of the order with the greatest key on that symbol and date."""
    o = orders.where(
        F.col("o_orderstatus").isNotNull()
        & F.col("o_orderdate").isNotNull()
        & F.col("o_totalprice").isNotNull()
        & ~F.isnan("o_totalprice")
    )
    latest = o.groupBy(
        F.col("o_orderstatus").alias("symbol"), F.to_date("o_orderdate").alias("date")
    ).agg(F.max(F.struct("o_orderkey", "o_totalprice")).alias("_w"))
    return latest.select("symbol", "date", F.col("_w.o_totalprice").alias("close"))


def align(closes: DataFrame, symbols: list[str], value: str = "close") -> DataFrame:
    """Full outer alignment on date: ``date, <symbol>_<value>...``, one row per date on
    which at least one symbol has a value. A pivot with fixed values is one aggregate."""
    wide = (
        closes.where(F.col("symbol").isin(symbols))
        .groupBy("date")
        .pivot("symbol", symbols)
        .agg(F.first(value))
    )
    return wide.select("date", *[F.col(f"`{s}`").alias(f"{s}_{value}") for s in symbols])


def rebase_factors(closes: DataFrame, base: str) -> DataFrame:
    """Per symbol, the anchor (earliest date shared with ``base``) and
    ``factor = base close / symbol close`` there: ``symbol, anchor, factor``."""
    base_closes = closes.where(F.col("symbol") == base).select("date", F.col("close").alias("_base"))
    shared = closes.join(base_closes, "date")
    first = shared.groupBy("symbol").agg(F.min(F.struct("date", "_base", "close")).alias("_a"))
    return first.select(
        "symbol",
        F.col("_a.date").alias("anchor"),
        (F.col("_a._base") / F.col("_a.close")).alias("factor"),
    )


def rebase(closes: DataFrame, base: str) -> DataFrame:
    """Rescale each symbol to equal ``base`` on its anchor: ``symbol, date, close, anchor, rebased``.

    A symbol that never shares a date with the base has a null anchor and rebased value.
    """
    out = closes.join(rebase_factors(closes, base), "symbol", "left")
    return out.select("symbol", "date", "close", "anchor", (F.col("close") * F.col("factor")).alias("rebased"))


def _series_window(keys: list[str], order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def moving_averages(closes: DataFrame, keys: list[str] | None = None, short: int = 10, long: int = 40) -> DataFrame:
    """Trailing means over the last ``short`` and ``long`` observations (null until full).

    Both frames share one partitioning and ordering, so Spark evaluates them in a single
    window operator after a single sort.
    """
    keys = keys or ["symbol"]
    w = _series_window(keys)
    ws, wl = w.rowsBetween(1 - short, 0), w.rowsBetween(1 - long, 0)
    return closes.select(
        *keys,
        "date",
        "close",
        F.when(F.count("close").over(ws) == short, F.avg("close").over(ws)).alias(f"sma_{short}"),
        F.when(F.count("close").over(wl) == long, F.avg("close").over(wl)).alias(f"sma_{long}"),
    )


def crossovers(closes: DataFrame, keys: list[str] | None = None, short: int = 10, long: int = 40) -> DataFrame:
    """Every observation where the short mean crosses the long one, with both means.

    The gap is judged exactly: closes are rounded to 6 decimals, and the sign of
    ``short_mean - long_mean`` is the sign of ``long * sum_short - short * sum_long``. Windows
    that hold a close of 10^24 or more, where a double has no decimals left, are summed as doubles;
    there a gap below 10^-12 of the prices is rounding noise and counts as zero. From observation ``long + 1`` on, a negative
    previous gap followed by a positive one is a ``buy``, the reverse a ``sell``; a zero
    gap never signals. Returns ``keys..., date, sma_short, sma_long, side``.
    """
    keys = keys or ["symbol"]
    w = _series_window(keys)
    ws, wl = w.rowsBetween(1 - short, 0), w.rowsBetween(1 - long, 0)
    exact = F.col("close").try_cast("decimal(30,6)")
    part = F.col("close").cast("double") * 1e-6  # sums of the largest doubles then stay finite
    with_sums = closes.select(
        *keys,
        "date",
        F.row_number().over(w).alias("_n"),
        F.sum(exact).over(ws).alias("_ss"),
        F.sum(exact).over(wl).alias("_sl"),
        (F.count(exact).over(wl) == F.count("close").over(wl)).alias("_exact"),
        (long * F.sum(part).over(ws)).alias("_rs"),
        (short * F.sum(part).over(wl)).alias("_rl"),
        F.avg("close").over(ws).alias("sma_short"),
        F.avg("close").over(wl).alias("sma_long"),
    )
    difference = F.lit(long) * F.col("_ss") - F.lit(short) * F.col("_sl")
    rough = F.col("_rs") - F.col("_rl")
    rough = F.when(F.abs(rough) > F.abs("_rl") * 1e-12, F.signum(rough)).otherwise(0.0)
    gap = F.when(F.col("_exact"), F.signum(difference)).otherwise(rough)
    signed = with_sums.withColumn("_g", gap).withColumn("_pg", F.lag("_g").over(w))
    side = F.when((F.col("_pg") < 0) & (F.col("_g") > 0), F.lit("buy")).when(
        (F.col("_pg") > 0) & (F.col("_g") < 0), F.lit("sell")
    )
    return (
        signed.where(F.col("_n") > long)
        .select(*keys, "date", "sma_short", "sma_long", side.alias("side"))
        .where(F.col("side").isNotNull())
    )


def signal_summary(signals: DataFrame, key: str = "symbol") -> DataFrame:
    """Per key: ``n_buy, n_sell, first_signal, last_signal, last_side``."""
    return signals.groupBy(key).agg(
        F.count(F.when(F.col("side") == "buy", 1)).alias("n_buy"),
        F.count(F.when(F.col("side") == "sell", 1)).alias("n_sell"),
        F.min("date").alias("first_signal"),
        F.max("date").alias("last_signal"),
        F.max(F.struct("date", "side")).getField("side").alias("last_side"),
    )


def trades(closes: DataFrame, short: int = 10, long: int = 40) -> DataFrame:
    """The trades that the crossovers of ``closes`` make, as ``signal_trades`` gives them."""
    return signal_trades(crossovers(closes, short=short, long=long), closes)


def signal_trades(signals: DataFrame, closes: DataFrame) -> DataFrame:
    """The trades that ``symbol, date, side`` signals make: ``symbol, started, ended, growth``.

    A buy opens a trade at that date's close unless one is open, a sell ends the open one. What a
    signal finds open depends only on the signal before it, so repeated buys and sells drop out
    by comparing neighbours; the signals left alternate. A trade still open ends with the
    symbol's last close. ``growth`` is the end price over the start price.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    acting = signals.select("symbol", "date", "side").withColumn("_held", F.coalesce(F.lag("side").over(w), F.lit("sell"))).where("side <> _held")
    priced = acting.join(closes, ["symbol", "date"]).select("symbol", "date", "side", "close")
    both = priced.withColumn("_end", F.lead(F.struct("date", "close")).over(w)).where("side = 'buy'")
    last = closes.groupBy("symbol").agg(F.max(F.struct("date", "close")).alias("_last"))
    ended = both.join(last, "symbol").withColumn("_end", F.coalesce("_end", "_last"))
    return ended.select("symbol", F.col("date").alias("started"), F.col("_end.date").alias("ended"), (F.col("_end.close") / F.col("close")).alias("growth"))


def backtest(closes: DataFrame, short: int = 10, long: int = 40) -> DataFrame:
    """Trading every symbol on its crossovers against holding it, without costs:
    ``symbol, n_trades, strategy_growth, hold_growth``."""
    held = closes.groupBy("symbol").agg((F.max_by("close", "date") / F.min_by("close", "date")).alias("hold_growth"))
    traded = trades(closes, short, long).groupBy("symbol").agg(F.count(F.lit(1)).alias("n_trades"), F.product("growth").alias("strategy_growth"))
    return held.join(traded, "symbol", "left").select(
        "symbol", F.coalesce("n_trades", F.lit(0)).cast("long").alias("n_trades"), F.coalesce("strategy_growth", F.lit(1.0)).alias("strategy_growth"), "hold_growth"
    )


def walk_forward(closes: DataFrame, shorts: tuple[int, ...] = (5, 10, 20), longs: tuple[int, ...] = (40, 60, 120)) -> DataFrame:
    """For each year, the crossover windows with the best trades before it and what they earn in it:
    ``year, short_window, long_window, n_past, past_growth, n_new, new_growth``.

    Past trades ended before the year, new ones started in it. Rules are compared by the mean
    growth of their past trades at 9 decimals, ties going to the smaller windows. Only each rule's
    sums per year are ever compared, never trades.
    """
    made = None
    for short in shorts:
        for long in longs:
            rule = trades(closes, short, long).select(F.lit(short).alias("short_window"), F.lit(long).alias("long_window"), F.year("started").alias("started"), F.year("ended").alias("ended"), "growth")
            made = rule if made is None else made.unionByName(rule)
    rule = ["short_window", "long_window"]
    sides = F.explode(F.array(F.struct(F.col("started").alias("year"), F.lit(1).alias("new")), F.struct((F.col("ended") + 1).alias("year"), F.lit(0).alias("new"))))
    of = lambda new, value: F.sum(F.when(F.col("s.new") == new, value))
    years = made.select(*rule, "growth", sides.alias("s")).groupBy(*rule, F.col("s.year").alias("year")).agg(
        of(0, F.lit(1)).alias("_ended"), of(0, F.col("growth")).alias("_earned"), of(1, F.lit(1)).alias("n_new"), of(1, F.col("growth")).alias("_new")
    )
    # Every rule needs a row in each year that any rule starts a trade in.
    wanted = years.where("n_new > 0").select("year").distinct()
    pairs = [F.struct(F.lit(s).alias("short_window"), F.lit(n).alias("long_window")) for s in shorts for n in longs]
    grid = wanted.select("year", F.explode(F.array(*pairs)).alias("rule")).select("rule.*", "year")
    filled = years.select(*rule, "year").unionByName(grid).distinct().join(years, [*rule, "year"], "left")
    upto = Window.partitionBy(*rule).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    past = filled.withColumn("n_past", F.sum("_ended").over(upto)).withColumn("past_growth", F.sum("_earned").over(upto) / F.col("n_past"))
    past = past.join(wanted, "year").where("n_past > 0")
    best = Window.partitionBy("year").orderBy(F.round("past_growth", 9).desc(), *rule)
    chosen = past.withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
    return chosen.select(
        "year", *rule, F.col("n_past").cast("long").alias("n_past"), "past_growth", F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"), (F.col("_new") / F.col("n_new")).alias("new_growth")
    )


def quote_profile(quotes: DataFrame) -> DataFrame:
    """Data-quality profile per stored symbol value.

    ``n_rows`` counts stored rows, ``n_quotes`` distinct quote ids, ``n_invalid`` distinct
    quote ids with an unusable price, and ``n_days``/``first_date``/``last_date`` describe
    the dates with a close. Two-level aggregation (first by symbol and quote id) keeps a
    hot symbol spread over many tasks until it is a count.
    """
    per_quote = quotes.groupBy("symbol", "quote_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.when(~is_valid_price("price"), 1).otherwise(0)).alias("_bad"),
    )
    counts = per_quote.groupBy("symbol").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_quotes"),
        F.sum("_bad").cast("long").alias("n_invalid"),
    )
    days = (
        quotes.where(is_valid_price("price"))
        .select("symbol", utc_date("ts").alias("date"))
        .distinct()
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )
    out = counts.join(days, "symbol", "left")
    return out.select(
        "symbol",
        "n_rows",
        "n_quotes",
        "n_invalid",
        F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
        "first_date",
        "last_date",
    )


def checked_quotes(quotes: DataFrame) -> DataFrame:
    """Each quote id once: ``quote_id, symbol, ts, price, reason, valid``; a quote that is not valid
    has the ``reason`` ``missing``, ``nan`` or ``non_positive``."""
    once = quotes.dropDuplicates(["quote_id"])
    valid = is_valid_price("price")
    return once.select("quote_id", "symbol", "ts", "price", F.when(~valid, invalid_reason("price")).alias("reason"), valid.alias("valid"))


def close_quantiles(closes: DataFrame, probs=(0.25, 0.5, 0.75), accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of each symbol's closes in bounded memory (Greenwald-Khanna
    summaries merged across tasks; rank error at most ``n / accuracy``)."""
    q = F.percentile_approx("close", list(probs), accuracy)
    agg = closes.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_closes"), q.alias("_q"))
    names = [f"q{int(round(p * 100))}" for p in probs]
    return agg.select("symbol", "n_closes", *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)])
