"""Benchmark passages in documents against a search of every window, on invented texts."""

import random
import re

import tessera.llm.contamination as contamination
from tessera.llm.contamination import drop_contaminated, find_passages
from tests.llm.rows import DOCS, odd_documents

ITEMS = "item_id long, text string, spans string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window):
    windows = {}
    for item, text, _ in items:
        found = words(text)
        size = min(window, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(str(item if item is not None else ""))
    rows = []
    for doc in docs:
        found, hit, ids = words(doc[1]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if same := windows.get(tuple(found[i : i + size])):
                    hit |= set(range(i, i + size))
                    ids |= same
        rows.append((str(doc[0]), len(found), len(hit), sorted(ids)))
    return sorted(rows)


def test_passages_equal_those_of_all_windows(spark, monkeypatch):
    """Few different words, so that windows repeat; one pass and several over the documents."""
    pick = random.Random(3)
    text = lambda n: " ".join(pick.choice(["Ab", "cd", "é", "7", "x-y", "Cd."]) for _ in range(n))
    docs = [(i, text(pick.randrange(120)), "a", None) for i in range(60)] + odd_documents()
    items = [(i, text(pick.randrange(1, 30)), None) for i in range(2, 14)] + [(20, docs[3][1], None), (20, "two words", None), (None, docs[5][1], None), (21, None, None), (22, "...", None)]
    table, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    for block_bytes in (contamination.BLOCK_BYTES, 300):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
        found = find_passages(table, benchmark, window=5).collect()
        assert sorted((str(r.doc_id), r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in found) == expected(docs, items, 5)
        assert all(a.end < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))


def test_longest_match_and_removal(spark):
    item = " ".join(f"q{i}" for i in range(40))
    docs = [(1, f"before {item} after", "a", "x"), (2, " ".join(item.split()[5:17]) + " end", "a", "x"), (3, " ".join(item.split()[:9]), "a", "x"), (4, None, None, None)]
    table, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, item, None)], ITEMS)
    found = {r.doc_id: r for r in find_passages(table, benchmark).collect()}
    assert [found[i].longest for i in (1, 2, 3, 4)] == [40, 12, 0, 0]
    assert [tuple(s) for s in found[1].spans] == [(1, 41)]
    left = drop_contaminated(table, benchmark)
    assert left.columns == table.columns and sorted(r.doc_id for r in left.collect()) == [3, 4]
    assert find_passages(table, benchmark.limit(0)).filter("size(spans) > 0").count() == 0
    assert find_passages(table.limit(0), benchmark).count() == 0
