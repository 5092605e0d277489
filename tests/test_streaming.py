import os
import time

from tessera.plans import context as PC
from tessera.plans import prices as PP
from tessera.sources.readers import read_table_stream
from tests.compare import same_rows, spark_rows
from tests.streams import write_parts


def _two_runs(spark, sf01, tmp_path, name, order, start):
    """Feed half of a table's part files, stop, feed the rest and resume."""
    src = str(tmp_path / name)
    table = os.path.join(sf01, f"{name}.parquet")
    write_parts(table, src, name, order, 4, 0, 2)
    start(read_table_stream(spark, src, name, max_files=1))
    write_parts(table, src, name, order, 4, 2, 4)
    start(read_table_stream(spark, src, name, max_files=1))


def test_latest_pages_are_merged_into_an_earlier_table(spark, sf01, tmp_path):
    once = spark_rows(PC.latest_page_by_url(spark, sf01, str(tmp_path / "pages")))
    assert same_rows(spark_rows(PC.latest_page_by_url(spark, sf01, str(tmp_path / "pages"))), once)[0]


def test_price_lines_resume_in_the_same_folder(spark, sf01, tmp_path):
    """Quotes of a first span, then all: nothing is lost or repeated, also when the stream keeps running."""
    tables, run_dir = str(tmp_path / "tables"), str(tmp_path / "run")
    quotes = spark.read.parquet(os.path.join(sf01, "price_quotes.parquet"))
    quotes.where("ts < '2022-06-01'").write.parquet(f"{tables}/price_quotes.parquet")
    assert 0 < PP.line_signals(spark, tables, run_dir).count()
    query = PP.start_line_signals(spark, sf01, run_dir, every="1 second")
    expected = PP.line_signals(spark, sf01)
    while not query.lastProgress or query.status["isDataAvailable"] or query.status["isTriggerActive"]:
        time.sleep(0.2)
    assert query.isActive
    query.stop()
    for _ in range(2):
        ok, why = same_rows(spark_rows(PP.line_signals(spark, sf01, run_dir)), spark_rows(expected))
        assert ok, why


def test_prompts_are_made_for_a_table_of_several_files(spark, sf01, tmp_path):
    tables = str(tmp_path / "tables")
    for name in ("help_requests", "search_hits", "crawl_pages"):
        spark.read.parquet(os.path.join(sf01, f"{name}.parquet")).repartition(3).write.parquet(f"{tables}/{name}.parquet")
    ok, why = same_rows(spark_rows(PC.streaming_prompts(spark, tables)), spark_rows(PC.prompts_from_search_hits(spark, sf01)))
    assert ok, why
