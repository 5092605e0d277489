import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import prices as PR
from tessera.plans import prices as PP
from tests.compare import duckdb_rows, same_rows, spark_rows

ORACLE_PAIRS = [
    (PP.quotes_for_symbols, PP.QUOTES_FOR_SYMBOLS_SQL),
    (PP.daily_closes, PP.DAILY_CLOSES_SQL),
    (PP.aligned_closes, PP.ALIGNED_CLOSES_SQL),
    (PP.rebased_closes, PP.REBASED_CLOSES_SQL),
    (PP.first_sessions, PP.FIRST_SESSIONS_SQL),
    (PP.moving_averages, PP.MOVING_AVERAGES_SQL),
    (PP.paired_moving_averages, PP.PAIRED_MOVING_AVERAGES_SQL),
    (PP.crossover_signals, PP.CROSSOVER_SIGNALS_SQL),
    (PP.signal_summary, PP.SIGNAL_SUMMARY_SQL),
    (PP.quote_profile, PP.QUOTE_PROFILE_SQL),
    (PP.quote_quarantine, PP.QUOTE_QUARANTINE_SQL),
    (PP.incremental_closes, PP.DAILY_CLOSES_SQL),
    (PP.line_signals, PP.LINE_SIGNALS_SQL),
    (PP.crossover_backtest, PP.CROSSOVER_BACKTEST_SQL),
    (PP.orders_crossovers, PP.ORDERS_CROSSOVER_SIGNALS_SQL),
    (PP.orders_rebased, PP.ORDERS_REBASED_ALIGNMENT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_PAIRS, ids=[j.__name__ for j, _ in ORACLE_PAIRS])
def test_price_jobs_match_reference_sql_on_odd_tables(spark, odd, job, sql):
    ok, why = same_rows(spark_rows(job(spark, odd)), duckdb_rows(odd, sql)[1])
    assert ok, why


def _quotes(spark, rows):
    return spark.createDataFrame(
        rows, "quote_id long, symbol string, ts timestamp, price double, volume long, venue string, received_at timestamp"
    )


def _ts(day, hour=16):
    return dt.datetime(2020, 3, day, hour, tzinfo=dt.timezone.utc)


def test_closes_alignment_and_rebase(spark):
    rows = [
        (1, "AAA", _ts(9), 90.0, 1, "v", _ts(9)),
        (2, "AAA", _ts(10, 10), 105.0, 1, "v", _ts(10, 10)),
        (3, "AAA", _ts(10, 16), 100.0, 1, "v", _ts(10, 16)),
        (4, "AAA", _ts(11), 110.0, 1, "v", _ts(11)),
        (5, "AAA", _ts(12), 120.0, 1, "v", _ts(12)),
        (6, "BBB", _ts(9), 9.0, 1, "v", _ts(9)),
        (7, "BBB", _ts(10), 25.0, 1, "v", _ts(10)),
        (8, "BBB", _ts(11), 30.0, 1, "v", _ts(11)),
        (9, "BBB", _ts(11), 31.0, 1, "v", _ts(13)),  # a correction received later wins
        (10, "BBB", _ts(12), float("nan"), 1, "v", _ts(12)),
        (11, "BBB", _ts(12), None, 1, "v", _ts(12)),
        (12, "BBB", _ts(12), -1.0, 1, "v", _ts(12)),
        (3, "AAA", _ts(10, 16), 100.0, 1, "v", _ts(10, 16)),  # a stored copy
    ]
    q = _quotes(spark, rows).where(F.col("ts") >= F.lit(_ts(10, 0)))
    closes = PR.daily_closes(q)
    got = {(r.symbol, r.date.day): r.close for r in closes.collect()}
    assert got == {("AAA", 10): 100.0, ("AAA", 11): 110.0, ("AAA", 12): 120.0, ("BBB", 10): 25.0, ("BBB", 11): 31.0}
    wide = {r.date.day: (r.AAA_close, r.BBB_close) for r in PR.align(closes, ["AAA", "BBB"]).collect()}
    assert wide[12] == (120.0, None)
    rebased = {(r.symbol, r.date.day): (r.anchor.day, r.rebased) for r in PR.rebase(closes, "AAA").collect()}
    assert rebased[("BBB", 10)] == (10, 100.0)
    assert rebased[("AAA", 12)] == (10, 120.0)
    first = PR.align(closes, ["AAA", "BBB"]).orderBy("date").limit(2).collect()
    assert [r.date.day for r in first] == [10, 11]


def _series(spark, symbol, closes):
    start = dt.date(2020, 1, 1)
    return [(symbol, start + dt.timedelta(days=i), c) for i, c in enumerate(closes)]


def test_crossovers_are_strict(spark):
    x = _series(spark, "X", [100.0] * 39 + [90.0, 200.0, 1.0, 1.0, 1.0, 1.0])
    t = _series(spark, "T", [100.0] * 39 + [90.0, 110.0, 120.0])
    closes = spark.createDataFrame(x + t, "symbol string, date date, close double")
    sig = {(r.symbol, (r.date - dt.date(2020, 1, 1)).days + 1): r.side for r in PR.crossovers(closes).collect()}
    assert sig == {("X", 41): "buy", ("X", 42): "sell"}
    ma = {(r.symbol, (r.date - dt.date(2020, 1, 1)).days + 1): (r.sma_10, r.sma_40) for r in PR.moving_averages(closes).collect()}
    assert ma[("X", 41)] == pytest.approx((109.0, 102.25))
    assert ma[("X", 9)] == (None, None)


def test_quantiles_are_stored_closes_within_rank_error(spark, sf01):
    closes = PP.daily_closes(spark, sf01)
    q = {r.symbol: r for r in PP.close_quantiles(spark, sf01).collect()}
    by_symbol = {}
    for r in closes.collect():
        by_symbol.setdefault(r.symbol, []).append(r.close)
    for sym, values in by_symbol.items():
        values.sort()
        n = len(values)
        row = q[sym]
        assert row.n_closes == n and row.q25 <= row.q50 <= row.q75
        for p, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            target = -(-p * n // 1)
            ranks = [i + 1 for i, c in enumerate(values) if c == v]
            assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_tick_export_lines_read_back(spark, sf01):
    rows = PP.export_ticks(spark, sf01).orderBy("date").collect()
    assert len(rows) == 750
    for r in rows:
        d, a, b = r.line.split(" ")
        assert d == r.date.isoformat()
        for text, value in ((a, r.base_close), (b, r.other_rebased)):
            assert (text == "nan" and value is None) or float(text) == value
            assert text == "nan" or ("e" not in text and "." in text)


def test_exported_lines_read_back(spark):
    """Made-up closes: a gap in the base series, a symbol without a shared date and an endless price."""
    days = [dt.date(2020, 3, d) for d in (10, 11, 12)]
    rows = [("B", days[0], 0.1), ("B", days[1], 3.0), (" a", days[1], 7.0), (" a", days[2], 1e-7), ("007", days[2], 5.0), ("x", days[0], 1e-300), ("x", days[1], 1e300)]
    found = PP.compare_exported(spark, spark.createDataFrame(rows, "symbol string, date date, close double"), "B").collect()
    got = {(r.symbol, r.date.day): (r.line, r.read_base, r.read_other, r.same) for r in found}
    assert len(found) == len(got) == len(rows)
    assert got["B", 10] == ("2020-03-10 0.1 0.1", 0.1, 0.1, True)
    assert got[" a", 11] == ("2020-03-11 3.0 3.0", 3.0, 3.0, True)
    assert got[" a", 12][1:] == (None, 1e-7 * (3.0 / 7.0), True)
    assert got["007", 12] == ("2020-03-12 nan nan", None, None, True)
    assert got["x", 11] == ("2020-03-11 3.0 nan", 3.0, None, False)


def _traded(closes, short, long):
    """Trades of one symbol by going through its days in order: start, end, growth."""
    mean = lambda i, n: sum(closes[i - n + 1 : i + 1]) * (long * short // n)
    gaps = [mean(i, short) - mean(i, long) if i + 1 >= long else None for i in range(len(closes))]
    opened, found = None, []
    for i in range(long, len(closes)):
        if gaps[i - 1] < 0 < gaps[i] and opened is None:
            opened = i
        elif gaps[i - 1] > 0 > gaps[i] and opened is not None:
            found.append((opened, i, closes[i] / closes[opened]))
            opened = None
    return found + ([(opened, len(closes) - 1, closes[-1] / closes[opened])] if opened is not None else [])


def _random_series(spark, n_symbols=6, days=900):
    """Invented whole prices; few different values, so that gaps are often zero."""
    pick = random.Random(2)
    series = {f"S{k}": [pick.randrange(8, 13) for _ in range(days - 100 * k)] for k in range(n_symbols)} | {"short": [3, 4]}
    first = dt.date(2019, 6, 1)
    rows = [(s, first + dt.timedelta(days=i), float(c)) for s, closes in series.items() for i, c in enumerate(closes)]
    return series, first, spark.createDataFrame(rows, "symbol string, date date, close double")


def test_backtest_equals_trading_day_by_day(spark):
    series, _, closes = _random_series(spark)
    for r in PR.backtest(closes, short=2, long=5).collect():
        made = _traded(series[r.symbol], 2, 5)
        assert r.n_trades == len(made) and math.isclose(r.strategy_growth, math.prod(t[2] for t in made))
        assert r.hold_growth == series[r.symbol][-1] / series[r.symbol][0]


def test_buys_and_sells_without_effect_make_no_trade(spark):
    """Bought at 10 and sold at 12, bought at 8 and still held at 10."""
    prices = [9, 9, 10, 12, 11, 8, 10]
    day = lambda i: dt.date(2020, 1, 1 + i)
    closes = spark.createDataFrame([("A", day(i), float(p)) for i, p in enumerate(prices)], "symbol string, date date, close double")
    signals = spark.createDataFrame([("A", day(i), s) for i, s in [(1, "sell"), (2, "buy"), (3, "sell"), (4, "sell"), (5, "buy"), (6, "buy")]], "symbol string, date date, side string")
    made = PR.signal_trades(signals, closes).orderBy("started").collect()
    assert [(r.started, r.ended, r.growth) for r in made] == [(day(2), day(3), 1.2), (day(5), day(6), 1.25)]


def test_walk_forward_chooses_by_earlier_trades_only(spark):
    series, first, closes = _random_series(spark)
    rules = {(s, n): [(first + dt.timedelta(days=a), first + dt.timedelta(days=b), g) for c in series.values() for a, b, g in _traded(c, s, n)] for s in (2, 3) for n in (5, 8)}
    expected = {}
    for year in {t[0].year for made in rules.values() for t in made}:
        past = {rule: [g for _, end, g in made if end.year < year] for rule, made in rules.items()}
        ranked = sorted((-round(sum(g) / len(g), 9), rule) for rule, g in past.items() if g)
        if ranked:
            rule = ranked[0][1]
            expected[year] = (*rule, len(past[rule]), -ranked[0][0], [g for start, _, g in rules[rule] if start.year == year])
    found = PR.walk_forward(closes, (2, 3), (5, 8)).collect()
    assert {r.year for r in found} == set(expected)
    for r in found:
        short, long, n_past, past, new = expected[r.year]
        assert (r.short_window, r.long_window, r.n_past, r.n_new) == (short, long, n_past, len(new))
        assert math.isclose(r.past_growth, past, rel_tol=1e-8) and (not new or math.isclose(r.new_growth, sum(new) / len(new)))
