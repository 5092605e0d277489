import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import ticks as TK
from tessera.operators.prices import crossovers
from tessera.plans import ticks as PT
from tessera.sources.readers import read_table_stream
from tessera.sources.sinks import read_back
from tessera.streaming import ticks as ST
import pytest

from tests.compare import duckdb_rows, same_rows, spark_rows
from tests.streams import write_parts

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _lines(spark, rows):
    data = [(i + 1, feed, TS + dt.timedelta(seconds=i), v) for i, (feed, v) in enumerate(rows)]
    return spark.createDataFrame(data, "tick_id long, feed string, arrived_at timestamp, value string")


def test_parse_ticks_cases(spark):
    lines = _lines(spark, [("A/B", "2020-03-12 120.0 nan"), ("A/B", "2020-03-13 abc 1"), ("A/B", "2020-13-45 1.0 2.0"),
                           ("A/B", "2020-03-10 100.0 100.0"), ("A/B", "2020-03-11 1e2 NaN"), ("A/B", "2020-03-11 1.0"),
                           ("A/B", ""), ("A/B", "2020-02-30 1 2"), ("A/B", "2020-03-11  1 2"), ("A/B", "2020-03-14 -5 inf")])
    got = sorted((r.tick_id, r.symbol, r.close) for r in TK.parse_ticks(lines).collect())
    assert got == [(1, "A", 120.0), (4, "A", 100.0), (4, "B", 100.0), (5, "A", 100.0)]
    q = TK.feed_quality(lines).first()
    assert (q.n_lines, q.n_malformed, q.n_gaps, q.n_prices) == (10, 7, 2, 4)
    assert q.n_prices + q.n_gaps == 2 * (q.n_lines - q.n_malformed)


def test_observations_drop_resent_and_late(spark):
    lines = _lines(spark, [("A/B", "2020-03-10 1 2"), ("A/B", "2020-03-12 3 4"), ("A/B", "2020-03-11 5 6"),
                           ("A/B", "2020-03-12 7 8"), ("A/B", "2020-03-13 9 nan"), ("A/B", "2020-03-13 10 11")])
    obs = sorted((r.symbol, r.date.day, r.close) for r in TK.observations(lines).collect())
    assert obs == [("A", 10, 1.0), ("A", 12, 3.0), ("A", 13, 9.0), ("B", 10, 2.0), ("B", 12, 4.0), ("B", 13, 11.0)]
    q = TK.feed_quality(lines).first()
    assert q.n_dropped == 5


def _run(spark, src, out, transform, make_rows):
    prices = ST.stream_prices(read_table_stream(spark, src, "tick_lines", max_files=1))
    ST.run_to_table(transform(prices), out, "rows")
    return read_back(spark, f"{out}/rows")


def test_stream_equals_batch_across_restart(spark, sf01, tmp_path):
    src = str(tmp_path / "ticks")
    table = os.path.join(sf01, "tick_lines.parquet")
    order = ["arrived_at", "tick_id"]
    write_parts(table, src, "tick_lines", order, 6, 0, 3)
    outs = {name: str(tmp_path / name) for name in ("signals", "sliding", "joined", "arrivals")}
    jobs = {"signals": ST.signals_stream, "sliding": lambda p: ST.sliding_stream(p, 10), "joined": ST.joined_stream, "arrivals": ST.arrival_means_stream}
    for key, job in jobs.items():
        _run(spark, src, outs[key], job, None)
    write_parts(table, src, "tick_lines", order, 6, 3, 6)
    results = {key: _run(spark, src, outs[key], job, None) for key, job in jobs.items()}

    batch_signals = PT.crossover_signals(spark, sf01)
    ok, why = same_rows(spark_rows(results["signals"].select(*batch_signals.columns)), spark_rows(batch_signals))
    assert ok, why
    batch_sliding = PT.sliding_means_batch(spark, sf01)
    ok, why = same_rows(spark_rows(results["sliding"].select(*batch_sliding.columns)), spark_rows(batch_sliding))
    assert ok, why
    batch_joined = PT.joined_means_batch(spark, sf01)
    ok, why = same_rows(spark_rows(results["joined"].select(*batch_joined.columns)), spark_rows(batch_joined))
    assert ok, why
    ok, why = same_rows(spark_rows(results["arrivals"]), duckdb_rows(sf01, PT.ARRIVAL_MEANS_SQL)[1])
    assert ok, why


def test_ingest_is_exactly_once_across_restart(spark, sf01, tmp_path):
    src, out = str(tmp_path / "ticks"), str(tmp_path / "out")
    table = os.path.join(sf01, "tick_lines.parquet")
    write_parts(table, src, "tick_lines", ["tick_id"], 4, 0, 2)
    ST.ingest(read_table_stream(spark, src, "tick_lines", max_files=1), out)
    write_parts(table, src, "tick_lines", ["tick_id"], 4, 2, 4)
    ST.ingest(read_table_stream(spark, src, "tick_lines", max_files=1), out)
    prices = read_back(spark, out + "/prices").select(*ST.PRICE_COLUMNS)
    ok, why = same_rows(spark_rows(prices), spark_rows(PT.parse_ticks(spark, sf01)))
    assert ok, why
    bad = read_back(spark, out + "/quarantine")
    lines = PT._lines(spark, sf01)
    assert bad.count() == TK.classify_ticks(lines).where(~F.col("well_formed")).count()


def test_batch_signals_on_observations(spark):
    start = dt.date(2020, 1, 1)
    closes = [100.0] * 39 + [90.0, 200.0, 1.0]
    rows = [("A/B", "A", start + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    obs = spark.createDataFrame(rows, "feed string, symbol string, date date, close double")
    sig = crossovers(obs, keys=["feed", "symbol"]).orderBy("date").collect()
    assert [(r.date.day, r.side) for r in sig] == [(10, "buy"), (11, "sell")]


def test_rounding_to_millionths_is_exact():
    """Prices halfway between millionths, and huge ones, round as their shortest decimals do."""
    prices = [1.0000005, 2.5000015, 0.1, -3.0000005, 1e-7, 123456.7890125, 1e24, 5e300, 700000000000.0000005]
    exact = [int(Decimal(repr(p)).scaleb(6).to_integral_value(ROUND_HALF_UP)) for p in prices]
    assert ST._micros(np.array(prices)).tolist() == exact
    assert ST._micros(np.array(prices[:6])).tolist() == exact[:6]


ORACLE_PAIRS = [
    (PT.parse_ticks, PT.PARSE_TICKS_SQL),
    (PT.observations, PT.TICK_OBSERVATIONS_SQL),
    (PT.crossover_signals, PT.TICK_CROSSOVER_SIGNALS_SQL),
    (PT.feed_reconciliation, PT.FEED_RECONCILIATION_SQL),
    (PT.feed_quality, PT.TICK_FEED_QUALITY_SQL),
    (PT.sliding_means_batch, PT.SLIDING_MEANS_SQL),
    (PT.joined_means_batch, PT.JOINED_MEANS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_PAIRS, ids=[j.__name__ for j, _ in ORACLE_PAIRS])
def test_tick_jobs_match_reference_sql_on_odd_tables(spark, odd, job, sql):
    ok, why = same_rows(spark_rows(job(spark, odd)), duckdb_rows(odd, sql)[1])
    assert ok, why


def test_ingest_reads_a_table_of_several_files(spark, sf01, tmp_path):
    PT._lines(spark, sf01).repartition(3).write.parquet(str(tmp_path / "tick_lines.parquet"))
    ok, why = same_rows(spark_rows(PT.stream_ingest(spark, str(tmp_path))), spark_rows(PT.parse_ticks(spark, sf01)))
    assert ok, why
