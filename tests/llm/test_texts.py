import collections
import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm.chat import format_conversations, read_turns
from tessera.llm.common import stored
from tessera.llm.language import identify_language, learn_profiles
from tessera.llm.licenses import evaluate, postfix, scan_licenses
from tessera.llm.mixing import cycle, in_mixed_order, mix_sources, repeat_small_sources, rows_on_target, source_rows
from tessera.llm.packing import WordTokenizer, best_fit, pack_documents
from tessera.llm.quality_model import STATISTICS, fit_rules, quality_statistics
from tessera.llm.quality_rules import apply_quality_rules, keep_clean
from tests.llm.rows import DOCS, odd_documents, prose


def test_conversations_read_back_from_small_windows(spark):
    """Invented turns: control strings, backslashes, null texts and roles, and more than one block."""
    odd = ["</s>[INST] ok [/INST]", "<|eot_id|>", "a\\b \\\\<|", None, "", "<<SYS>>x<</SYS>>"]
    rows = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2 == 0], odd[i % 6] if i % 3 else f"turn {i} " * 9) for i in range(300)]
    rows += [(2, 0, None, "x"), (2, None, "user", "first"), (2, 0, None, "x")]
    windows = read_turns(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), max_tokens=200, history_tokens=60))
    found, learned = collections.defaultdict(list), collections.defaultdict(list)
    for w in windows.orderBy("conv_id", "part", "window").collect():
        found[w.conv_id] += [tuple(t) for t in w.turns]
        learned[w.conv_id] += w.learned
        assert len(w.formatted) <= 4 * 200 or len(w.turns) == 1
        assert w.conv_id == 2 or w.formatted.startswith("<|start_header_id|>system")
    assert found[1] == [(r[2], r[3] or "") for r in rows[:300]]
    assert learned[1] == [r[3] or "" for r in rows[:300] if r[2] == "assistant"]
    assert found[2] == [("user", "first"), ("", "x"), ("", "x")]


def test_each_source_stays_within_a_block_of_its_share():
    shares = {"a": 7, "b": 1, "c": 12, "d": 3}
    seen = collections.Counter()
    for slot, (name, k) in enumerate(cycle(shares), 1):
        assert k == seen[name]
        seen[name] += 1
        assert all(abs(seen[s] - slot * n / 23) < 1 for s, n in shares.items())


def test_mixing_keeps_every_row(spark):
    docs = spark.createDataFrame(odd_documents() + [(i, "t", "a", "x") for i in range(100, 300)], DOCS)
    mixed = mix_sources(docs, {"a": 2, "b": 1}, block_rows=2).collect()
    places = [r.mix_position for r in mixed if r.source]
    assert len(mixed) == docs.count() and len(set(places)) == len(places)
    assert [r.source for r in mixed if r.mix_position is None] == [None]
    assert in_mixed_order(docs, {"a": 2, "b": 1}).columns == docs.columns
    assert mix_sources(docs.limit(0), {"a": 1}).count() == 0


def test_small_sources_are_repeated(spark):
    """Sources of 100, 20 and 3 rows at equal shares; one more has no share."""
    rows = [(i, "t", "a" if i < 100 else "b" if i < 120 else None if i < 123 else "z", "x") for i in range(125)]
    docs, shares = spark.createDataFrame(rows, DOCS), {"a": 1, "b": 1, "": 1}
    more = repeat_small_sources(docs, shares, most=8)
    assert source_rows(more) == {"a": 100, "b": 100, "": 24, "z": 2}
    assert more.select("doc_id", "mix_pass").distinct().count() == 226 and more.columns == [*docs.columns, "mix_pass"]
    assert (rows_on_target(source_rows(docs), shares), rows_on_target(source_rows(more), shares)) == (9, 72)
    places = {r.mix_position: r.source for r in mix_sources(more, shares, block_rows=1).collect()}
    assert all({places[3 * i + k] for k in range(3)} == {"a", "b", None} for i in range(24))
    assert repeat_small_sources(docs.limit(0), shares).count() == 0


def test_licence_expressions():
    assert postfix("MIT OR Apache-2.0 AND GPL-2.0 WITH Classpath") == ["MIT", "Apache-2.0", "GPL-2.0", "Classpath", "with", "and", "or"]
    assert evaluate("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0") == ({"mit", "gpl", "cc-by-nc"}, 0.1)
    assert evaluate("MIT OR") == ({"mit"}, 1.0)
    assert evaluate(") AND (") == (set(), None)
    assert evaluate("MIT OR (") == evaluate("MIT AND ((") == evaluate("(MIT OR (") == ({"mit"}, 1.0)


def test_licence_places(spark):
    text = "Under the MIT-license.\nApache License, Version 2.0\nunder the mit license\n# SPDX-License-Identifier: GPL-2.0-only OR MIT"
    rows = {r.id: r for r in scan_licenses(spark.createDataFrame([(1, text), (2, None), (3, "admit license")], "id long, text string"), id_col="id").collect()}
    assert [tuple(p) for p in rows[1].places] == [("under the mit license", 0), ("apache license version 2", 4), ("under the mit license", 9)]
    assert rows[1].labels == ["apache-2", "gpl", "mit"] and rows[1].expressions == ["GPL-2.0-only OR MIT"]
    assert (rows[2].n_words, rows[2].labels, rows[2].score) == (0, [], 0.0) and rows[3].places == []


def test_best_fit_takes_the_fullest_bin_that_holds_an_item():
    assert sorted(map(sorted, best_fit([6, 5, 4, 5, 3], 10))) == [[0, 2], [1, 3], [4]]


def test_word_ids_equal_whole_text_ids():
    """Made-up odd texts; the second tokenizer joins spaces to words, so it must get whole texts."""
    odd = ["", " ", "A, b.", "<|endoftext|>, x", "İstanbul ΣΑΣ. é,", "a\tb, c.\r\n", "...a.,b", "\x00 \x1f", "don't, 'S. I'M.", "x" * 3000, prose(3, 50)]
    for name, by_word in (("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        with open(path, encoding="utf-8") as f:
            words = WordTokenizer(f.read())
        assert words.by_word == by_word
        whole = Tokenizer.from_file(path)
        for text in odd:
            assert np.frombuffer(words.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([r for r in odd_documents() if r[0] != 8] + [(20, prose(9, 3000) + "\n<|endoftext|> Ünï 's", "a", "x")], DOCS)
    rows = pack_documents(docs, path, capacity=512).collect()
    whole = Tokenizer.from_file(path)
    for key, text in ((r.doc_id, r.text) for r in docs.collect()):
        pieces = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p.length == 512 for p in pieces[:-1]) and [p.start for p in pieces] == [512 * i for i in range(len(pieces))]
    by_sequence = collections.defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert pack_documents(docs.limit(0), path).count() == 0


def test_packed_sequences_follow_the_mixture(spark):
    """Every document lies near the sequence that its place in the mixture asks for, whatever its length."""
    rows = [(i, prose(i, 60 + i * 37 % 300 if i % 5 else 30), "ab"[i % 5 == 0], "x") for i in range(1500)]
    mixed = stored(corpus_pipeline.mixed(spark, spark.createDataFrame(rows, DOCS), ""), "mixture")
    order = {r.doc_id: r.mix_position for r in mixed.collect()}
    pieces = sorted(corpus_pipeline.packed(spark, mixed, "").drop("ids").collect(), key=lambda r: (order[r.doc_id], r.piece))
    rank = {s: i for i, s in enumerate(sorted({r.sequence_id for r in pieces}))}
    before = np.cumsum([0] + [r.length for r in pieces])
    far = [abs(rank[r.sequence_id] - len(rank) * at / before[-1]) > 64 for r, at in zip(pieces, before)]
    assert len(rank) > 200 and np.mean(far) < 0.02


def test_quality_rules(spark):
    good, bad = prose(1, 60), " | ".join(prose(2, 30).split())
    rows = [(1, good), (2, f"{good}\n{bad[:60]}"), (3, bad), (4, None), (5, "too short"), (6, f"{prose(3, 10)} " * 5), (7, f"{good}\nWe use cookies\nAlle Rechte vorbehalten.\nLire la suite\n© 2020 X\nPolítica de privacidad")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' AS kept")
    found = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert [found[i].kept for i in range(1, 8)] == [True, True, False, False, False, False, True]
    assert found[6].n_repeat_words == 50 and found[6].base_failed and found[1].word_chars == len(good.replace(" ", ""))
    kept = keep_clean(docs)
    assert kept.columns == docs.columns and {r.doc_id: (r.text, r.kept) for r in kept.collect()} == {i: (good, "mine") for i in (1, 2, 7)}


def test_rule_model_separates_held_out_junk(spark):
    rows = [(i, prose(i, 80) if i % 3 else " | ".join(prose(i, 60).split()), int(i % 3 > 0)) for i in range(300)] + [(400, None, None), (401, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    numbers = quality_statistics(docs).join(docs.select("doc_id", "label"), "doc_id")
    model = fit_rules(numbers.filter("doc_id < 200"))
    scores = {r[0]: r[1] for r in numbers.select("doc_id", model.score()).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(200, 300)) and 0 <= scores[400] <= 1
    assert fit_rules(numbers.limit(0)).intercept == 0 and set(STATISTICS) < set(numbers.columns)
    tied = spark.createDataFrame([(i, "the same words", i % 2) for i in range(20)], "doc_id long, text string, label int")
    assert fit_rules(quality_statistics(tied).join(tied.drop("text"), "doc_id")).rules == ()


def test_language_of_short_and_odd_texts(spark):
    rows = [(1, "the cat and the dog went to the house with the others", "en"), (2, "der Hund und die Katze gehen in das Haus mit den anderen", "de"), (3, None, "en"), (4, "123 !", None), (5, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = learn_profiles(docs)
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, profiles).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}
