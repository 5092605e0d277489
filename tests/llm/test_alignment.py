"""Aligned tokens against a walk over both token lists, on invented texts."""

import collections
import hashlib
import os

import tessera.llm.token_alignment as alignment
from tessera.llm.token_alignment import TokenAligner, align_tokens
from tests.llm.rows import DOCS, odd_documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["a  b \n c  ", "x▁y", "z <|endoftext|> </s> \0q", "tab\t x\n\n\ny  z\r\n w  v\x1c u", "ﬁ 日本語 \U0001f600 é", " lead", "\n", " ", "it's 12,000"]


def by_hand(texts):
    """Per text its token numbers, groups and links, from whole texts."""
    with open(FILES[0], encoding="utf-8") as left, open(FILES[1], "rb") as right:
        aligner = TokenAligner(left.read(), right.read())
    for text in texts:
        left, right = aligner.left.encode(f" {text}", add_special_tokens=False).ids if text else [], aligner.right.encode(text or "")
        owners = [[i for i, t in enumerate(ids) for _ in table[t]] for ids, table in ((left, aligner.left_bytes), (right, aligner.right_bytes))]
        joined = [b"".join(table[t] for t in ids) for ids, table in ((left, aligner.left_bytes), (right, aligner.right_bytes))]
        if not text or not joined[0] == joined[1] == f" {text}".encode():
            yield None
            continue
        pairs = list(dict.fromkeys(zip(*owners)))
        groups = []
        for a, b in pairs:
            if not groups or a not in groups[-1][0] and b not in groups[-1][1]:
                groups.append(({}, {}))
            groups[-1][0][a] = groups[-1][1][b] = None
        told = ";".join("|".join(",".join(str(ids[i]) for i in side) for ids, side in zip((left, right), group)) for group in groups)
        yield len(left), len(right), len(groups), told, [(left[a], right[b]) for a, b in pairs]


def test_alignment_equals_a_walk_over_all_bytes(spark):
    docs = [(100 + i, text, None, None) for i, text in enumerate(ODD)] + odd_documents()
    walked = list(by_hand(d[1] for d in docs))
    count = collections.Counter(link for w in walked if w for link in w[4])
    best = collections.defaultdict(int)
    for (_, right), n in count.items():
        best[right] = max(best[right], n)
    expected = []
    for doc, w in zip(docs, walked):
        row = (0, 0, 0, 0, 0, 0, "")
        if w:
            row = (*w[:3], len(w[4]), sum(count[x] == best[x[1]] for x in w[4]), sum(count[x] for x in w[4]), hashlib.sha256(w[3].encode()).hexdigest())
        expected.append((str(doc[0]), *row))
    table = spark.createDataFrame(docs, DOCS)
    assert sorted((str(r[0]), *r[1:]) for r in align_tokens(table, *FILES).collect()) == sorted(expected)
    assert align_tokens(table.limit(0), *FILES).count() == 0


def test_a_run_may_end_after_any_document(spark, monkeypatch):
    table = spark.createDataFrame([(i, "one two, three " * (i % 4), None, None) for i in range(40)], DOCS)
    whole = sorted(map(tuple, align_tokens(table, *FILES).collect()))
    monkeypatch.setattr(alignment, "RUN_LINKS", 1)
    assert sorted(map(tuple, align_tokens(table, *FILES).collect())) == whole


def test_long_texts_are_aligned_in_parts(monkeypatch):
    with open(FILES[0], encoding="utf-8") as left, open(FILES[1], "rb") as right:
        aligner = TokenAligner(left.read(), right.read())
    text = " \n".join(ODD[:1] + ODD[3:]) * 50
    sizes, digest, own = alignment._aligned(aligner, text, 0)
    monkeypatch.setattr(alignment, "SLICE_CHARS", 300)
    parts = alignment._aligned(aligner, text, 0)
    assert len(parts[2]) > 5 > len(own) and parts[:2] == (sizes, digest)
    assert (alignment._summed(parts[2])[1] == own[0][1]).all()
