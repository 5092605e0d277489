"""Tick lines (``yyyy-mm-dd price1 price2``): parsing, event-time observations, feed
quality and the batch forms of the sliding-window means.

A feed ``A/B`` carries A's close first and B's second; ``nan`` marks a missing price.
Observations are accepted in arrival order, and a price is kept only when its date is
later than every date already accepted for its feed and symbol. Because a dropped
price's date never exceeds the running maximum, that rule equals "date later than the
maximum date of all earlier-arriving prices", a running maximum over a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.numbers import parse_finite_double

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def classify_ticks(lines: DataFrame) -> DataFrame:
    """Add ``date``, ``p1``, ``p2`` (null for a gap), ``gaps`` and ``well_formed``.

    A line is well formed when it splits at single spaces into a valid calendar date and
    two prices, each a finite decimal number or ``nan`` in any case.
    """
    parts = F.split(F.col("value"), " ", -1)
    d, a, b = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    date = F.when(d.rlike(DATE_SHAPE), F.try_to_date(d, "yyyy-MM-dd"))
    a_nan, b_nan = F.lower(a) == "nan", F.lower(b) == "nan"
    pa, pb = parse_finite_double(a), parse_finite_double(b)
    ok = (
        (F.size(parts) == 3)
        & date.isNotNull()
        & (a_nan | pa.isNotNull())
        & (b_nan | pb.isNotNull())
    )
    ok = F.coalesce(ok, F.lit(False))
    return lines.select(
        "*",
        ok.alias("well_formed"),
        F.when(ok, date).alias("date"),
        F.when(ok, pa).alias("p1"),
        F.when(ok, pb).alias("p2"),
        F.when(ok, a_nan.cast("int") + b_nan.cast("int")).otherwise(0).alias("gaps"),
    )


def parse_ticks(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per well-formed line and non-gap price: ``tick_id, feed, [keep...,] symbol, date, close``."""
    keep = keep or []
    c = classify_ticks(lines).where("well_formed")
    syms = F.split(F.col("feed"), "/", -1)
    prices = F.array(
        F.struct(F.get(syms, 0).alias("symbol"), F.col("p1").alias("close")),
        F.struct(F.get(syms, 1).alias("symbol"), F.col("p2").alias("close")),
    )
    exploded = c.select("tick_id", "feed", *keep, "date", F.explode(prices).alias("_p"))
    return exploded.where(F.col("_p.close").isNotNull()).select(
        "tick_id", "feed", *keep, F.col("_p.symbol").alias("symbol"), "date", F.col("_p.close").alias("close")
    )


def mark_accepted(prices: DataFrame) -> DataFrame:
    """Add ``accepted``: the price's date is later than every date of the earlier-arriving
    prices (by ``arrived_at``, then ``tick_id``) of its feed and symbol."""
    w = (
        Window.partitionBy("feed", "symbol")
        .orderBy("arrived_at", "tick_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = F.max("date").over(w)
    return prices.withColumn("accepted", prior.isNull() | (F.col("date") > prior))


def observations(lines: DataFrame) -> DataFrame:
    """Accepted prices: ``feed, symbol, date, close, tick_id``."""
    prices = parse_ticks(lines, keep=["arrived_at"])
    return mark_accepted(prices).where("accepted").select("feed", "symbol", "date", "close", "tick_id")


def feed_quality(lines: DataFrame) -> DataFrame:
    """Per feed: ``n_lines, n_malformed, n_gaps, n_prices, n_dropped``."""
    per_line = classify_ticks(lines).groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("well_formed"), 1)).alias("n_malformed"),
        F.sum("gaps").cast("long").alias("n_gaps"),
    )
    prices = mark_accepted(parse_ticks(lines, keep=["arrived_at"]))
    per_price = prices.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_prices"), F.count(F.when(~F.col("accepted"), 1)).alias("n_dropped")
    )
    out = per_line.join(per_price, "feed", "left")
    return out.select(
        "feed",
        "n_lines",
        "n_malformed",
        "n_gaps",
        F.coalesce("n_prices", F.lit(0)).cast("long").alias("n_prices"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def sliding_means(obs: DataFrame, length: int = 10) -> DataFrame:
    """Closed ``length``-day windows sliding by one day, per feed and symbol.

    The window ending on day ``e`` covers ``e - length + 1`` to ``e``; it is closed once
    ``e`` is before the key's last observation date. Each observation is copied into the
    ``length`` windows that contain it (what a sliding ``window()`` does), then summed.
    Returns ``feed, symbol, window_start, window_end, n, total, mean``.
    """
    last = obs.groupBy("feed", "symbol").agg(F.max("date").alias("_last"))
    copies = obs.select(
        "feed", "symbol", "close", F.explode(F.sequence(F.col("date"), F.date_add("date", length - 1))).alias("window_end")
    )
    sums = copies.groupBy("feed", "symbol", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.sum("close").alias("total")
    )
    closed = sums.join(last, ["feed", "symbol"]).where(F.col("window_end") < F.col("_last"))
    return closed.select(
        "feed",
        "symbol",
        F.date_sub("window_end", length - 1).alias("window_start"),
        "window_end",
        "n",
        "total",
        (F.col("total") / F.col("n")).alias("mean"),
    )


def joined_sliding_means(obs: DataFrame, short: int = 10, long: int = 40) -> DataFrame:
    """Short and long closed windows that end on the same day, where the short one holds
    an observation: ``feed, symbol, window_end, sma_short, sma_long``."""
    s = sliding_means(obs, short).select("feed", "symbol", "window_end", F.col("mean").alias("sma_short"))
    lg = sliding_means(obs, long).select("feed", "symbol", "window_end", F.col("mean").alias("sma_long"))
    return s.join(lg, ["feed", "symbol", "window_end"])


def full_window_means(prices: DataFrame, short: int = 10, long: int = 40) -> DataFrame:
    """Means of the last ``short`` and ``long`` seconds of arrival before each whole second, where
    the windows hold exactly ``short`` and ``long`` prices: ``feed, symbol, window_end, sma_short, sma_long``.

    Prices are first summed up by second; both windows are made of these sums. On a stream with a
    watermark, each row comes once, when its windows are complete.
    """
    second = F.window("arrived_at", "1 second")
    seconds = prices.groupBy("feed", "symbol", second.alias("second")).agg(F.count("close").alias("n"), F.sum("close").alias("total"))
    spans = seconds.select("*", F.window(F.window_time("second"), f"{long} seconds", "1 second").alias("span"))
    recent = F.col("second.end") > F.col("span.end") - F.expr(f"INTERVAL {short} SECONDS")
    sums = spans.groupBy("feed", "symbol", "span").agg(
        F.sum("n").alias("n_long"),
        F.sum("total").alias("long"),
        F.sum(F.when(recent, F.col("n"))).alias("n_short"),
        F.sum(F.when(recent, F.col("total"))).alias("short"),
    )
    full = sums.where((F.col("n_short") == short) & (F.col("n_long") == long))
    return full.select(
        "feed", "symbol", F.col("span.end").alias("window_end"), (F.col("short") / short).alias("sma_short"), (F.col("long") / long).alias("sma_long")
    )


def reconcile(obs: DataFrame, closes: DataFrame) -> DataFrame:
    """Compare a feed's observations with the stored closes that it should repeat:
    ``feed, symbol, date, tick_close, expected_close, ratio``.

    A feed ``A/B`` repeats A's closes as they are and B's times one factor, which makes them equal
    on the first date that has both. One row per date within the feed's span on which a symbol has
    a price on either side. Feeds that don't name two different symbols are left out.
    """
    names = F.split("feed", "/", -1)
    pair = (F.size(names) == 2) & (F.get(names, 0) != F.get(names, 1)) & (F.get(names, 0) != "") & (F.get(names, 1) != "")
    spans = obs.groupBy("feed").agg(F.min("date").alias("_from"), F.max("date").alias("_to")).where(pair)
    sides = spans.select("*", F.posexplode(names).alias("_second", "symbol"))
    stored = sides.join(closes, "symbol").where(F.col("date").between(F.col("_from"), F.col("_to"))).select("feed", "symbol", "date", F.col("close").alias("_stored"))
    seen = obs.join(spans.select("feed"), "feed", "left_semi").select("feed", "symbol", "date", F.col("close").alias("tick_close"))
    both = seen.join(stored, ["feed", "symbol", "date"], "full").withColumn("_second", F.col("symbol") == F.get(names, 1))
    shared = both.where(F.col("_second") & F.col("tick_close").isNotNull() & F.col("_stored").isNotNull())
    factors = shared.groupBy("feed").agg(F.min(F.struct("date", (F.col("tick_close") / F.col("_stored")).alias("factor"))).alias("_f"))
    expected = F.when(F.col("_second"), F.col("_stored") * F.col("_f.factor")).otherwise(F.col("_stored"))
    out = both.join(factors, "feed", "left").withColumn("expected_close", expected).where("tick_close IS NOT NULL OR expected_close IS NOT NULL")
    return out.select("feed", "symbol", "date", "tick_close", "expected_close", F.try_divide("tick_close", "expected_close").alias("ratio"))
