import os
import subprocess
import sys

from tessera.operators import pairs as P
from tessera.operators import valence as V
from tessera.sources import readers as R
from tessera.sources.sinks import tab_pair, write_lines

# Made-up speech files for the test.
SPEECHES = {
    "alpha_speeches_001.txt": '<title="The First Talk">\n<date="May 1, 1801">\nThe cat AND the dog. [the applause]\nThere\'s a 2nd bird.\n',
    "alpha_speeches_002.txt": "and\n",
    "beta_speeches_001.txt": "a there\n",
    "gamma_speeches_001.txt": "nothing matches\n",
}


def test_corpus_files_score_by_author(spark, tmp_path):
    for name, text in SPEECHES.items():
        (tmp_path / name).write_text(text)
    corpus = R.read_corpus(spark, str(tmp_path))
    toks = V.explode_tokens(corpus, "text", ["author"])
    means = {r.author: (r.valence_sum, r.n_words) for r in V.mean_valence(V.score_tokens(toks, V.inline_lexicon(spark)), ["author"]).collect()}
    assert means == {"alpha": (7, 7), "beta": (0, 2)}
    fixed = R.read_corpus(spark, str(tmp_path), author="adams")
    assert {r.author for r in fixed.collect()} == {"adams"}


def test_lexicon_file(spark, tmp_path):
    (tmp_path / "lexicon.txt").write_text("good\t3\nbad\t-3\nnot good\t-2\n\ngood\t2\n")
    lex = V.lexicon_from_lines(R.read_numbered_lines(spark, str(tmp_path / "lexicon.txt")))
    assert {r.word: r.valence for r in lex.collect()} == {"good": 2, "bad": -3}


def test_pair_files_round_trip(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part-0.txt").write_text("x\t1\ny\t-3\nx\t2\nx\n")
    lines = R.read_pair_files(spark, str(tmp_path / "in"))
    means = P.mean_by_key(P.parse_pairs(lines))
    write_lines(means, tab_pair("key", means["mean_valence"].cast("string")), str(tmp_path / "out"))
    back = {k: float(v) for k, v in (r.value.split("\t") for r in spark.read.text(str(tmp_path / "out")).collect())}
    assert back == {"x": 1.5, "y": -3.0}


def test_a_plain_local_session_writes_its_outputs(odd, tmp_path):
    """Without any settings of the machine; a process of its own, as a session keeps its settings."""
    code = (
        "import sys; from tessera.session import local_session; from tessera.plans import valence\n"
        "spark = local_session(cores=2); assert not spark.conf.get('spark.checkpoint.dir', None)\n"
        "assert valence.valence_by_author(spark, sys.argv[1]).count() > 0"
    )
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    subprocess.run([sys.executable, "-c", code, odd], check=True, env=env)
