"""Operators compared with plain versions that look at every pair of rows or every word."""

import random
import re
from collections import Counter

from tessera.llm import line_duplicates, near_duplicates
from tessera.llm.licenses import PHRASES, scan_licenses
from tessera.llm.quality_rules import text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited_texts(seed: int, n: int, bases: int, words: int) -> list[str]:
    """Invented texts: each is one of a few base texts with up to a tenth of its words changed or cut off."""
    pick = random.Random(seed)
    base = [[f"w{pick.randrange(900)}" for _ in range(pick.randrange(4, words))] for _ in range(bases)]
    texts = []
    for _ in range(n):
        text = list(pick.choice(base))
        for _ in range(pick.randrange(1 + len(text) // 10)):
            text[pick.randrange(len(text))] = f"x{pick.randrange(50)}"
        texts.append(" ".join(text[: len(text) - pick.randrange(1 + len(text) // 5)]))
    return texts


def classes(texts: list[str]) -> list[int]:
    """The first text that each one reaches by links of Jaccard similarity 0.75 over five-word runs."""
    sets = []
    for text in texts:
        words = [w.lower() for w in WORD.findall(text)]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    first = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if first[i] != first[j] and a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(first[i], first[j]), min(first[i], first[j])
                first = [new if f == old else f for f in first]
    return first


def test_near_duplicates_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 16)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1000)
    texts = edited_texts(1, 260, 12, 120)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == classes(texts)


def test_repeated_lines_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(line_duplicates, "GROUP_LINES", 8)
    lines = edited_texts(2, 400, 25, 40)
    docs = spark.createDataFrame([(i, "\n".join(lines[4 * i : 4 * i + 4])) for i in range(100)], "doc_id long, text string")
    found = {4 * r.doc_id + k for r in line_duplicates.repeated_lines(docs).collect() for k in r.repeated}
    assert found == {i for i, first in enumerate(classes(lines)) if first != i}


def test_text_statistics(spark):
    """Invented texts with repeated runs and lines, odd white space and symbols."""
    pick = random.Random(3)
    texts = [None, "", " \n\x0b", " ", *("".join(pick.choice(["a", "b ", "a b a b ", "\n", " x\n", "é|", "#", "\t", " ", "a b c d e f g h\n"]) for _ in range(pick.randrange(1, 90))) for _ in range(150))]
    found = {r.i: r for r in text_statistics(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (found[i].n_words, found[i].word_chars, found[i].n_symbols, found[i].n_dup_lines, found[i].n_repeat_words) == expected, text


def test_licence_notices(spark):
    """Invented texts made of the phrases' own words, so that phrases begin, break off and overlap."""
    pick = random.Random(4)
    parts = sorted({w for p in PHRASES for w in p.split()})
    texts = ["".join(pick.choice([*PHRASES, *parts, "É"]).upper() + pick.choice([" ", "-", "\n", ", "]) for _ in range(pick.randrange(40))) for _ in range(150)]
    found = {r.i: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), id_col="i").collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate({c: c + 32 for c in range(65, 91)}))
        expected = sorted((k, p) for p in PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        assert found[i].n_words == len(words) and sorted((p.word, p.phrase) for p in found[i].places) == expected
