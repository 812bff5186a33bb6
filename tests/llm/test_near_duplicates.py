from itertools import combinations

from reelstats.llm.graph import connected_components
from reelstats.llm.near_duplicates import linked_pairs, near_duplicates
from tests.llm.documents import ODD_TEXTS, frame, words


def shingles(text, size):
    found = (text or "").lower().split()
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def components(texts, size, percent):
    """Smallest reachable id of every document, by comparing all pairs."""
    sets, reached = {i: shingles(t, size) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((reached[a], reached[b]))
            reached = {i: low if r == high else r for i, r in reached.items()}
    return {i: (len(sets[i]), reached[i], reached[i] == i) for i in texts}


def near_copies(n, n_words, n_edits):
    """Texts that differ from one base text in a few words each, so that some pairs are linked only by way of others."""
    base = words(1, n_words).split()
    texts = {}
    for i in range(n):
        edited = list(base)
        for k in range(i % (n_edits + 1)):
            edited[(37 * i + 11 * k) % n_words] = f"edit{i}x{k}"
        texts[i] = " ".join(edited)
    return texts


def test_groups_match_a_comparison_of_all_pairs(spark):
    texts = near_copies(60, 80, 4) | {200 + i: words(i, 60) for i in range(20)} | {300: words(3, 60).upper(), 301: words(3, 60)}
    for size, percent in ((3, 85), (5, 80)):
        found = near_duplicates(frame(spark, texts), shingle_words=size, similarity_percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == components(texts, size, percent)


def test_odd_rows_have_defined_results(spark):
    rows = [*ODD_TEXTS.items(), (110, "a"), (103, "a"), (None, "a"), (None, None)]
    found = near_duplicates(frame(spark, rows), shingle_words=3, similarity_percent=85).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert [by_id[i].n_shingles for i in (100, 101, 102, 103, 107)] == [0, 0, 0, 1, 1]
    assert by_id[110].component_id == 103 and not by_id[110].kept
    assert all(r.component_id is None and r.kept for r in found if r.doc_id is None)
    assert near_duplicates(frame(spark, {})).count() == 0


def test_links_connect_sets_across_a_chain():
    import numpy as np

    sets = [np.arange(k, k + 40, dtype=np.uint64) for k in (0, 3, 6, 100)]
    same = np.zeros((4, 16), np.uint8)
    assert linked_pairs(sets, same, 85) == [(0, 1), (1, 2)]


def test_components_of_paths_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (301, 300), (300, 301), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)} | {300: 300, 301: 300}
