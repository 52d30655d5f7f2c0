import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, strategies as st

from tabwright.llm import jaccard_bounds, jaccard_tiles
from tabwright.llm.components import connected_components
from tabwright.llm.incidence import overlap_counts, label_components
from tabwright.llm.jaccard import jaccard_join
from tabwright.llm.jaccard_bounds import classify_entries, find_candidate_pairs
from tabwright.runtime.storage import materialize
from tests.llm.texts import (
    VOCABULARY,
    apply_random_edits,
    sample_words,
    with_clashing_columns,
)
from tests.support import rows


def find_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def compare_all_pairs(texts: dict, n: int, threshold: Fraction) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - n + 1, 1)) if words else ()
        shingles[doc_id] = {tuple(words[start : start + n]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and Fraction(overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        >= threshold
    ]
    roots = find_connected_components(shingles, edges)
    return sorted(
        (d, len(shingles[d]), roots[d], sum(d in edge for edge in edges))
        for d in shingles
    )


def make_varied_corpus() -> list[str]:
    rng, texts = random.Random(1), []
    for length in (8, 30, 60, 150, 400) * 4:
        base = sample_words(rng, length)
        texts += [
            base,
            *(
                apply_random_edits(rng, base, rng.randrange(length // 20 + 2))
                for _ in range(3)
            ),
        ]
    cluster_base, template, chain_words = (
        sample_words(rng, 120),
        sample_words(rng, 90),
        sample_words(rng, 200),
    )
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(4)) for _ in range(90)
    ]
    texts += [template + [f"own{n}-{k}" for k in range(n % 13)] for n in range(52)]
    texts += [template + sample_words(rng, 40) for _ in range(20)]
    texts += [chain_words := apply_random_edits(rng, chain_words, 3) for _ in range(25)]
    texts += [
        sample_words(rng, rng.randrange(1, 30), VOCABULARY[:2]) for _ in range(60)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("n, threshold, short_column", [(3, "0.9", 24), (5, "0.8", 3)])
def test_join_matches_all_pairs_comparison(documents, n, threshold, short_column):
    texts = make_varied_corpus()
    result_df = jaccard_join(
        documents(texts),
        n,
        float(threshold),
        short_column=short_column,
        stripe_entries=20_000,
    )
    assert rows(result_df) == compare_all_pairs(
        dict(enumerate(texts)), n, Fraction(threshold)
    )


def test_components_are_the_same_without_link_counts(documents):
    texts = make_varied_corpus()
    result_df = jaccard_join(
        documents(texts), 3, 0.9, count_links=False, stripe_entries=5000
    )
    expected = compare_all_pairs(dict(enumerate(texts)), 3, Fraction("0.9"))
    assert rows(result_df) == [row[:3] for row in expected]


def test_large_near_duplicate_cluster_skips_tile_products(documents, monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "overlap_counts", None)
    rng = random.Random(5)
    original = sample_words(rng, 150)
    texts = [
        " ".join(apply_random_edits(rng, original, min(n, 1))) for n in range(5000)
    ]
    result_df = jaccard_join(documents(texts), 3, 0.9, stripe_entries=20_000)
    assert rows(result_df, "component_id", "n_links") == [(0, 4999)] * 5000


def count_join_output_rows(df) -> int:
    """Sum the output rows of all joins. `df` must already have been collected with AQE disabled."""
    total_rows = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if "Join" in node.nodeName():
            total_rows += node.metrics().apply("numOutputRows").value()
    return total_rows


@pytest.mark.parametrize("own, linked", [(10, True), (11, False), (100, False)])
def test_shared_passage_produces_one_join_row_per_candidate_pair(
    table, settings, own, linked
):
    threshold, set_ids = Fraction("0.9"), range(1, 21)
    sets = [
        (n, 180 + own, [*range(180), *range(1000 * n, 1000 * n + own)]) for n in set_ids
    ]
    incidence_df = table("set_id long, size long, grams array<long>", sets)
    entries_df = materialize(classify_entries(incidence_df, threshold, short_column=24))
    settings({"spark.sql.adaptive.enabled": "false"})
    pairs_df = find_candidate_pairs(entries_df, threshold)
    expected = list(combinations(set_ids, 2)) if linked else []
    assert sorted(map(tuple, pairs_df.collect())) == expected
    assert count_join_output_rows(pairs_df) == len(expected)


def test_small_near_duplicate_cluster_avoids_per_shingle_pairs(documents, monkeypatch):
    row_counts = []
    original_short_products = jaccard_bounds.short_products

    def short_products_spy(*args):
        row_counts.append((products_df := original_short_products(*args)).count())
        return products_df

    monkeypatch.setattr(jaccard_bounds, "short_products", short_products_spy)
    rng = random.Random(6)
    original = sample_words(rng, 600)
    texts = [" ".join(apply_random_edits(rng, original, 5)) for _ in range(24)]
    result_df = jaccard_join(documents(texts), 5, 0.8)
    assert rows(result_df) == compare_all_pairs(
        dict(enumerate(texts)), 5, Fraction("0.8")
    )
    assert len(row_counts) == 2 and sum(row_counts) < len(texts)


@pytest.mark.parametrize("settled_only", [True, False])
def test_spanning_pairs_preserve_connectivity_for_unequal_set_sizes(
    table, settled_only
):
    threshold = Fraction("0.8")
    rng = random.Random(7)
    sets = []
    for set_id in range(3000):
        start, size = 1000 * (set_id // 10) + rng.randrange(90), rng.randrange(60, 160)
        sets.append(
            (
                set_id,
                size,
                [gram for gram in range(start, start + size) if gram % 4 == 0],
            )
        )
    incidence_df = table("set_id long, size long, grams array<long>", sets)
    entries_df = materialize(classify_entries(incidence_df, threshold, short_column=9))
    all_pairs = rows(find_candidate_pairs(entries_df, threshold, settled_only))
    spanning_pairs = rows(
        jaccard_bounds.find_spanning_pairs(entries_df, threshold, settled_only)
    )
    roots = find_connected_components(range(len(sets)), spanning_pairs)
    assert len(spanning_pairs) < len(all_pairs) and all(
        roots[a] == roots[b] for a, b in all_pairs
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(documents):
    long_doc_words = sample_words(random.Random(2), 100_000)
    texts = {
        -5: None,
        1: "",
        2: " \t\n",
        3: "One",
        4: " one\r\n",
        5: "É",
        6: "é",
        7: "a b",
        8: "a b",
        10: " ".join(VOCABULARY[:12]),
        11: " ".join(VOCABULARY[:11]),
        12: " ".join(VOCABULARY[:10]),
        20: " ".join(long_doc_words),
        21: " ".join(long_doc_words[500:]),
    }
    extra_rows = [(3, "One"), (10, "one"), (None, "one")]
    actual = rows(
        jaccard_join(
            with_clashing_columns(documents([*texts.items(), *extra_rows])), 3, 0.9
        )
    )
    assert actual == compare_all_pairs(texts, 3, Fraction("0.9"))
    assert {(11, 9, 10, 1), (12, 8, 12, 0), (1, 0, 1, 0), (4, 1, 3, 1)} <= set(actual)


def test_components_of_shuffled_path_and_star_graphs(table):
    path = random.Random(3).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((900, n) for n in range(100, 700)),
        (5, 5),
        (7, None),
    ]
    expected = {**dict.fromkeys(path, 0), **dict.fromkeys([*range(100, 700), 900], 100)}
    assert dict(rows(connected_components(table("a long, b long", edges)))) == expected


def test_tile_product_with_sparse_and_dense_columns():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.zipf(1.2, rng.integers(1, 300))) for _ in range(150)]
    expected = [[len(set(a) & set(b)) for b in sets[60:]] for a in sets[:70]]
    assert overlap_counts(sets[:70], sets[60:]).tolist() == expected


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_label_components_matches_union_find(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    expected = find_connected_components(range(20), edges)
    assert label_components(20, left, right).tolist() == list(expected.values())
