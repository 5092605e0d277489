"""Inputs at the edges of what the tables may hold: huge prices, odd URLs, line ends, zero prices."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tessera.functions.misc import url_host
from tessera.operators.pairs import mean_by_key
from tessera.operators.prices import crossovers
from tessera.operators.ticks import classify_ticks
from tessera.plans.prices import _anchor_factor
from tessera.plans.valence import lexicon_histogram
from tessera.streaming.ticks import _micros

START = dt.date(2020, 1, 1)


def test_crossovers_do_not_depend_on_the_price_level(spark):
    moves = [0] * 45 + [2] * 20 + [-5] * 30 + [4] * 30
    rows = [(name, START + dt.timedelta(i), float(level + m * step)) for name, level, step in (("a", 100, 1), ("b", 5e10, 1), ("c", 1e13, 1), ("d", 1e20, 1e6), ("e", 1e30, 1e20)) for i, m in enumerate(moves)]
    found = crossovers(spark.createDataFrame(rows, "symbol string, date date, close double")).collect()
    by_symbol = {s: [(r.date, r.side) for r in sorted(found, key=lambda r: r.date) if r.symbol == s] for s in "abcde"}
    assert len(by_symbol["a"]) >= 2 and all(by_symbol[s] == by_symbol["a"] for s in "bcd")
    assert [side for _, side in by_symbol["e"]] == [side for _, side in by_symbol["a"]]


def test_millionths_of_any_price():
    assert _micros(np.array([0.1, 2.0000005, 1e20])).tolist() == [100_000, 2_000_001, 10**26]


def test_hosts_of_urls_that_a_strict_parser_rejects(spark):
    urls = {
        "http://Docs.example.org/a b|{c}%": "docs.example.org", "https://my_host.example.org:8080/x": "my_host.example.org",
        "http://user:word@example.org?q=http://other.example.org": "example.org", "http://[::1]:80/": "[::1]", "no url": None, "http:///path": None,
    }
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_host("url").alias("host")).collect()
    assert {r.url: r.host for r in rows} == urls


def test_a_price_followed_by_a_line_end_is_malformed(spark):
    lines = ["2020-03-12 1.0 5.0", "2020-03-12 1.0 5.0\r", "2020-03-12 1.0 5.0\n", "2020-03-12 1e20 5.0"]
    rows = classify_ticks(spark.createDataFrame([(v,) for v in lines], "value string")).select("value", "well_formed").collect()
    assert {r.value: r.well_formed for r in rows} == dict(zip(lines, [True, False, False, True]))


def test_a_zero_close_off_the_anchor_does_no_harm(spark):
    rows = [(START, 6.0, 3.0), (START + dt.timedelta(1), 5.0, 0.0)]
    wide = spark.createDataFrame(rows, "date date, base double, other double")
    assert _anchor_factor(wide, "base", "other") == 2.0
    assert _anchor_factor(wide.filter(F.col("other") == 0), "base", "other") is None
    assert _anchor_factor(wide.limit(0), "base", "other") is None


def test_mean_of_pairs_whose_sum_needs_more_than_64_bits(spark):
    top = 2**63 - 1
    row = mean_by_key(spark.createDataFrame([("k", top), ("k", top)], "key string, valence long")).first()
    assert (row.valence_sum, row.n_pairs, row.mean_valence) == (None, 2, float(top))


def test_a_word_counts_once_under_its_last_valence(spark, tmp_path):
    lines = ["good\t3", "bad\t-3", "fine\t2", "good\t2", "two words\t1", "none"]
    rows = spark.createDataFrame(list(enumerate(lines, 1)), "line_no int, value string")
    rows.write.parquet(str(tmp_path / "lexicon_lines.parquet"))
    assert sorted(map(tuple, lexicon_histogram(spark, str(tmp_path)).collect())) == [(-3, 1), (2, 2)]
