import numpy as np
import pyarrow as pa

from tessera.llm import line_duplicates
from tessera.llm.common import hashed_texts, in_tiles, word_hashes
from tessera.llm.components import connected_components
from tessera.llm.line_duplicates import drop_repeated_lines, repeated_lines
from tessera.llm.near_duplicates import HASHES, LEVELS, TREES, drop_near_duplicates, near_duplicates
from tessera.llm.vectors import _in_tiles, join_groups, near_duplicate_vectors
from tests.llm.rows import DOCS, odd_documents, prose


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, 100 + i) for i in range(1, 9)] + [(200, 200), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(2, 31)} | {100 + i: 100 for i in range(1, 9)}


def test_near_duplicates_of_odd_documents(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True), (6, 6, True), (7, 7, True), (8, 8, True), (None, None, True), (9, 9, True), (10, 9, False)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [1, 4, 5, 6, 7, 8, None, 9]))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_link_at_exactly_three_quarters(spark):
    """A text cut to 75 of its 100 shingles links with the whole; cut to 74 it does not."""
    words = prose(5, 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:79])), (3, " ".join(words[:78]))]  # 100, 75 and 74 shingles
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows[:2], "doc_id long, text string")).collect()}
    assert found == {1: 1, 2: 1}
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame([rows[0], rows[2]], "doc_id long, text string")).collect()}
    assert found == {1: 1, 3: 3}


def test_trees_find_pairs_in_crowded_nodes():
    assert (1 - 0.75**LEVELS) ** TREES <= 0.001
    assert TREES * LEVELS <= HASHES


def test_words_hashed_in_bulk_are_those_of_single_texts():
    texts = ["", None, "A b\ta", "a", "\n", " é\r\x0bÉ ", "x" * 5000 + " B", None, "b"] + [prose(i, 9) for i in range(9)]
    bulk = np.concatenate([part[4] for part in hashed_texts(pa.array(["left out", *texts])[1:])])
    single = np.concatenate([word_hashes(t) for t in texts])
    assert np.array_equal(np.unique(bulk, return_inverse=True)[1][:, None] == np.unique(bulk, return_inverse=True)[1], single[:, None] == single)


def test_repeated_lines(spark):
    line = prose(1, 40)
    near = line.replace(line.split()[39], "edited")
    rows = [(2, f"{near}\nshort line\n{prose(2, 30)}", "x"), (1, f"{line}\nshort line\n{line.upper()}", "x"), (3, None, "x"), (4, "", "x"), (None, line, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeated string")
    assert {r.doc_id: (r.n_lines, r.repeated) for r in repeated_lines(docs).collect()} == {1: (3, [2]), 2: (3, [0, 1]), 3: (0, []), 4: (1, []), None: (1, [])}
    rest = drop_repeated_lines(docs)
    assert rest.columns == docs.columns
    assert {r.doc_id: r.text for r in rest.collect()} == {1: f"{line}\nshort line", 2: prose(2, 30), 3: None, 4: "", None: line}
    assert repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_of_few_words(spark):
    """Every line with words counts: short ones match as a whole, blank ones never."""
    rows = [(1, "All rights reserved.\n\nx\na b c d e f g\na b"), (2, "all  RIGHTS reserved.\n\nX\na b c d e f g\na b c\nb a\nreserved. rights all"), (3, " \nx\na b c d e\na b c d")]
    found = {r.doc_id: r.repeated for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [], 2: [0, 2, 3], 3: [1]}


def test_only_lines_that_share_a_token_are_compared(spark, monkeypatch):
    """Each line overlaps the next ones by less than the threshold; the chain of them all is no group."""
    words, sizes = prose(4, 600).split(), []

    def seen(rows, group, size, limit):
        sizes.append(rows.agg({size: "max"}).first()[0])
        return in_tiles(rows, group, size, limit)

    monkeypatch.setattr(line_duplicates, "in_tiles", seen)
    rows = [(i, " ".join(words[3 * i : 3 * i + 18])) for i in range(190)]
    assert not any(r.repeated for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert 2 <= sizes[0] <= 5


def test_lines_that_only_quote_a_passage_are_not_compared():
    """Three lines of each ten are near copies; all of a group share half of their tokens."""
    pick, passage = np.random.default_rng(1), np.arange(20)
    sets, expected = [], []
    for i in range(400):
        copy = i % 10 in (4, 7)
        own = np.append(sets[i - i % 10][20:39], 5000 + i) if copy else pick.integers(10_000, 1 << 32, 20)
        sets.append(np.concatenate([passage, own]))
        expected.append(i - i % 10 if copy else i)
    group, sizes, tokens = np.arange(400) // 200, np.full(400, 40), np.concatenate(sets)
    assert line_duplicates._candidates(group, sizes, tokens, 75).tolist() == expected
    assert line_duplicates.matching_lines(group, sizes, tokens, 75).tolist() == expected


def test_matching_lines_against_all_pairs():
    pick = np.random.default_rng(2)
    sets = [np.unique(pick.integers(0, 14, pick.integers(3, 24))) for _ in range(300)]
    group = np.arange(300) // 60
    found = line_duplicates.matching_lines(group, np.array(list(map(len, sets))), np.concatenate(sets), 75)
    alike = np.array([[g == h and 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)) for b, h in zip(sets, group)] for a, g in zip(sets, group)])
    for _ in range(8):
        alike = (alike.astype(int) @ alike) > 0
    assert found.tolist() == alike.argmax(1).tolist()
    assert 5 < len(set(found.tolist())) < 300


def test_lines_of_a_token_are_found_across_batches():
    rows = [(1, 5), (2, 7), (2, 9), (2, 7), (2, 8), (3, 1), (3, 1), (4, 6), (5, 2), (5, 3)]
    expected = sorted([(7 ^ 8 ^ 9, 3, line) for line in (7, 8, 9)] + [(2 ^ 3, 2, line) for line in (2, 3)])
    for size in (1, 2, 3, 10):
        parts = [pa.RecordBatch.from_pylist([{"token": t, "line": n} for t, n in rows[i : i + size]]) for i in range(0, len(rows), size)]
        found = [tuple(r.values()) for batch in line_duplicates._sharing(iter(parts)) for r in batch.to_pylist()]
        assert sorted(found) == expected


def test_vectors_against_all_pairs(spark):
    pick = np.random.default_rng(3)
    base = pick.normal(size=(300, 24))
    base[100:200] = base[:100] + pick.normal(scale=0.06, size=(100, 24)) * np.linalg.norm(base[:100], axis=1, keepdims=True)
    base[200:210] = base[0]
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(900, None), (901, [0.0] * 24), (902, [None] * 24), (903, [float("nan")] * 24), (904, []), (None, base[0].tolist())]
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i].n_links for i in range(300)] == (close.sum(1) - 1).tolist()
    reach = close
    for _ in range(5):
        reach = (reach.astype(int) @ reach) > 0
    assert [found[i].component_id for i in range(300)] == reach.argmax(1).tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in (900, 901, 902, 903, 904, None))


def test_vectors_of_one_cell_share_a_tile(spark):
    turned = spark.range(5000).selectExpr("id", "1L AS copies", "0 AS x", "0 AS y", "X'00' AS data")
    assert _in_tiles(turned, {(0, 0): 5000}).count() == 5000


def test_groups_are_joined_through_later_links():
    label = join_groups(np.arange(7), np.array([5, 3]), np.array([4, 6]))
    assert label.tolist() == [0, 1, 2, 3, 4, 4, 3]
    assert join_groups(label, np.array([6, 1]), np.array([5, 2])).tolist() == [0, 1, 1, 3, 3, 3, 3]
