"""Streaming jobs over a tick feed: typed ingest with quarantine, count-based crossover
signals, per-key event-time sliding windows and windows over arrival seconds.

The jobs with windows over observations keep one small state per key with
``applyInPandasWithState``: the last accepted date and the observations still inside the
longest window (at most 40). A batch's rows for a key are sorted by arrival before they
are applied, so a resent or late tick (date not after the last accepted one) is dropped
exactly as in the batch job; all arithmetic runs over the arrays of a key's observations.
Spark's own event-time windows close on one global watermark; these windows close per key,
when that key's next observation arrives. Windows over arrival time do use the watermark.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.operators.ticks import classify_ticks, full_window_means, parse_ticks
from tessera.session import ship_package
from tessera.sources.sinks import write_table
from tessera.streaming.common import append_parquet, start

PRICE_COLUMNS = ["tick_id", "feed", "symbol", "date", "close"]

SIGNAL_SCHEMA = "feed string, symbol string, date date, sma_short double, sma_long double, side string"
SIGNAL_STATE = "last_day int, n long, closes array<double>, prev_gap int"

SLIDING_SCHEMA = (
    "feed string, symbol string, window_start date, window_end date, n long, total double, mean double"
)
JOINED_SCHEMA = "feed string, symbol string, window_end date, sma_short double, sma_long double"
WINDOW_STATE = "last_day int, days array<int>, closes array<double>"
ARRIVAL_SCHEMA = "feed string, symbol string, window_end timestamp, sma_short double, sma_long double"


def _dates(days: np.ndarray) -> list:
    """Days since 1970 as dates."""
    return np.asarray(days, "int64").astype("datetime64[D]").tolist()


def _micros(prices: np.ndarray) -> np.ndarray:
    """Prices rounded to 6 decimals, as whole numbers of millionths of any size."""
    scaled = prices * 1e6
    whole = np.floor(scaled + 0.5)
    doubtful = ~(np.abs(scaled - np.floor(scaled) - 0.5) > np.abs(scaled) * 2.0**-50)
    large = np.abs(scaled).max(initial=0) > 2.0**50
    found = np.where(doubtful, 0, whole).astype(np.int64).astype(object if large else np.int64)
    for i in np.flatnonzero(doubtful):
        found[i] = int(Decimal(repr(float(prices[i]))).scaleb(6).to_integral_value(ROUND_HALF_UP))
    return found


def _new_observations(pdfs: Iterator[pd.DataFrame], order: list[str], last_day: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Days and closes of a batch's accepted prices: those later than all before them."""
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return np.empty(0, np.int64), np.empty(0)
    batch = pd.concat(frames, ignore_index=True).sort_values(order, kind="mergesort")
    days = np.array(batch["date"].tolist(), "datetime64[D]").astype(np.int64)
    before = np.maximum.accumulate(np.concatenate([[np.iinfo(np.int64).min if last_day is None else last_day], days]))[:-1]
    return days[days > before], batch["close"].to_numpy(np.float64)[days > before]


def _sums(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The sum of each range of ``values``; no range is empty."""
    sizes = end - first
    ends = np.cumsum(sizes)
    return np.add.reduceat(values[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])], ends - sizes)


def stream_prices(lines: DataFrame) -> DataFrame:
    """Streaming parse of tick lines into prices with their arrival time."""
    return parse_ticks(lines, keep=["arrived_at"])


def ingest(lines: DataFrame, run_dir: str, every: str | None = None) -> StreamingQuery:
    """Append parsed prices to ``run_dir/prices`` and malformed lines to ``run_dir/quarantine``.

    Each micro-batch writes both tables under its own batch id; a batch replayed after a
    failure overwrites exactly what it wrote before, so both tables stay exactly-once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_ticks(batch).persist()
        bad = classified.where(~F.col("well_formed")).select("tick_id", "feed", "value")
        good = parse_ticks(classified.where("well_formed").select("tick_id", "feed", "value"))
        write_table(good.select(*PRICE_COLUMNS), f"{run_dir}/prices/batch={batch_id}")
        write_table(bad, f"{run_dir}/quarantine/batch={batch_id}")
        classified.unpersist()

    return start(lines.writeStream.foreachBatch(write_batch), f"{run_dir}/_checkpoint", every)


def _signals(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState, keys: list[str], order: list[str], short: int, long: int):
    last_day, n, held, prev_gap = state.get if state.exists else (None, 0, [], None)
    days, new = _new_observations(pdfs, order, last_day)
    if not len(days):
        return
    closes = np.concatenate([np.array(held, np.float64), new])
    sums = np.concatenate([[0], np.cumsum(_micros(closes))])
    at = np.arange(len(held) + 1, len(closes) + 1)  # the end of the windows of each new observation
    full = n + np.arange(1, len(new) + 1) >= long
    difference = long * (sums[at] - sums[np.maximum(at - short, 0)]) - short * (sums[at] - sums[np.maximum(at - long, 0)])
    gap = np.where(full, (difference > 0).astype(int) - (difference < 0).astype(int), 0)
    before = np.concatenate([[prev_gap or 0], gap[:-1]])  # 0, which never signals, where there was no full window
    cross = np.flatnonzero(before * gap < 0)
    state.update((int(days[-1]), n + len(new), closes[-long:].tolist(), int(gap[-1]) if full[-1] else None))
    if len(cross):
        ends = at[cross]
        yield pd.DataFrame(
            {k: v for k, v in zip(keys, key)}
            | {"date": _dates(days[cross]), "sma_short": _sums(closes, ends - short, ends) / short, "sma_long": _sums(closes, ends - long, ends) / long}
            | {"side": np.where(gap[cross] > 0, "buy", "sell")}
        )


def signals_stream(prices: DataFrame, short: int = 10, long: int = 40, keys: tuple[str, ...] = ("feed", "symbol"), order: tuple[str, ...] = ("arrived_at", "tick_id")) -> DataFrame:
    """Crossover signals per key, kept across micro-batches in state."""
    ship_package(prices.sparkSession)
    return prices.groupBy(*keys).applyInPandasWithState(
        lambda k, it, st: _signals(k, it, st, list(keys), list(order), short, long),
        ", ".join(f"{k} string" for k in keys) + SIGNAL_SCHEMA[SIGNAL_SCHEMA.index(", date") :],
        SIGNAL_STATE,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _windows(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState, short: int, long: int, joined: bool):
    last_day, held_days, held = state.get if state.exists else (None, [], [])
    new_days, new = _new_observations(pdfs, ["arrived_at", "tick_id"], last_day)
    if not len(new_days):
        return
    days, closes = np.concatenate([np.array(held_days, np.int64), new_days]), np.concatenate([np.array(held, np.float64), new])
    kept = days > days[-1] - (long if joined else short)
    state.update((int(days[-1]), days[kept].tolist(), closes[kept].tolist()))
    # An observation closes the windows that end from its predecessor's day to the day before it.
    later = np.arange(max(len(held_days), 1), len(days))
    n = np.minimum(days[later] - days[later - 1], short)
    if not n.sum():
        return
    upto = np.repeat(later, n)
    ends = np.repeat(days[later - 1] - np.cumsum(n) + n, n) + np.arange(n.sum())
    first = np.searchsorted(days, ends - short + 1)
    total = _sums(closes, first, upto)
    found = {"feed": key[0], "symbol": key[1]}
    if joined:
        wide = np.searchsorted(days, ends - long + 1)
        found |= {"window_end": _dates(ends), "sma_short": total / (upto - first), "sma_long": _sums(closes, wide, upto) / (upto - wide)}
    else:
        found |= {"window_start": _dates(ends - short + 1), "window_end": _dates(ends), "n": upto - first, "total": total, "mean": total / (upto - first)}
    yield pd.DataFrame(found)


def sliding_stream(prices: DataFrame, length: int = 10) -> DataFrame:
    """Closed ``length``-day sliding windows (slide one day) per feed and symbol."""
    ship_package(prices.sparkSession)
    return prices.groupBy("feed", "symbol").applyInPandasWithState(
        lambda k, it, st: _windows(k, it, st, length, length, False),
        SLIDING_SCHEMA,
        WINDOW_STATE,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def joined_stream(prices: DataFrame, short: int = 10, long: int = 40) -> DataFrame:
    """Short and long closed windows ending on the same day, per feed and symbol."""
    ship_package(prices.sparkSession)
    return prices.groupBy("feed", "symbol").applyInPandasWithState(
        lambda k, it, st: _windows(k, it, st, short, long, True),
        JOINED_SCHEMA,
        WINDOW_STATE,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def arrival_means_stream(prices: DataFrame, short: int = 10, long: int = 40) -> DataFrame:
    """Mean prices of the last ``short`` and ``long`` seconds of arrival, for windows that hold
    exactly one price a second; a window is final once a price arrives at its end or later."""
    return full_window_means(prices.withWatermark("arrived_at", "0 seconds"), short, long)


def run_to_table(results: DataFrame, run_dir: str, name: str, every: str | None = None) -> StreamingQuery:
    """Append a stream's rows to the Parquet table ``run_dir/name``, exactly once."""
    return start(append_parquet(results, f"{run_dir}/{name}"), f"{run_dir}/_checkpoint", every)
