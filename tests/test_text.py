import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.plans import valence as PV
from tests import pyref

TOKEN_CASES = [
    ("th[x]e end", ["the", "end"]),
    ("[the applause] a", ["a"]),
    ("[the\nand] a", ["a"]),
    ("[a [the] and] there", ["and", "there"]),
    ("there's a2and", ["there", "s", "a", "and"]),
    ("the_and$the", ["the", "and", "the"]),
    ("the and", ["the", "and"]),
    ("the٣and", ["the", "and"]),
    ("the and", ["the", "and"]),
    ("the—and", ["the—and"]),
    ("thé", ["thé"]),
    ("1797 !?", []),
    ("", []),
    ("unclosed [bracket stays", ["unclosed", "bracket", "stays"]),
    ("İstanbul", ["i̇stanbul"]),
]


def test_token_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TOKEN_CASES)], "id int, v string")
    got = {r.id: list(r.t) for r in df.select("id", T.tokens("v").alias("t")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i]


def test_null_text_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(F.explode(T.tokens("v"))).count() == 0


def test_clean_keeps_length(spark):
    df = spark.createDataFrame([("Th[x]e cat, 2nd.",)], "v string")
    assert df.select(T.clean_text("v")).first()[0] == "the cat   nd "


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_tokens_match_python_on_all_speech_lines(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = PV.speech_tokens(spark, tables).collect()
    got = sorted((r.line_id, r.position, r.word) for r in got)
    rows = pq.read_table(f"{tables}/speech_lines.parquet", columns=["line_id", "value"]).to_pylist()
    want = sorted((r["line_id"], i + 1, w) for r in rows for i, w in enumerate(pyref.tokens(r["value"])))
    assert got == want


def test_clean_matches_python(spark, sf01):
    got = {r.line_id: r.clean for r in PV.cleaned_speech_lines(spark, sf01).collect()}
    rows = pq.read_table(f"{sf01}/speech_lines.parquet", columns=["line_id", "value"]).to_pylist()
    for r in rows:
        assert got[r["line_id"]] == pyref.clean(r["value"])
