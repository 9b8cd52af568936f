import random
from fractions import Fraction
from itertools import combinations

import pytest

from baleyard.llm import jaccard_join
from baleyard.llm.components import connected_components
from baleyard.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from baleyard.llm.queries import near_duplicate_components, get_report_sql
from tests.llm.corpus import (
    as_multiset,
    apply_random_edits,
    make_corpus_df,
    edge_case_rows,
    random_text,
    make_shingles,
)


def build_component_lookup(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return find_root


def brute_force_clusters(rows, width, threshold):
    shingle_sets = [(doc_id, make_shingles(text, width)) for doc_id, text in rows]
    min_similarity = Fraction(str(threshold))
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    find_root = build_component_lookup(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if (overlap := len(a & b))
        and overlap >= min_similarity * (len(a) + len(b) - overlap)
    )
    return [
        (doc_id, len(shingles), find_root(doc_id)) for doc_id, shingles in shingle_sets
    ]


def assign_shuffled_ids(texts, seed=0):
    return list(zip(random.Random(seed).sample(range(len(texts)), len(texts)), texts))


def generate_near_duplicates():
    """Generate near-duplicates of varied lengths so many pairs are near the threshold and span size bands."""
    sizes = [2, 5, 8, 12, 19, 21, 28, 39, 57, 84, 125, 190, 275, 410]
    texts = [
        apply_random_edits(random_text(n, n), seed, seed % (2 + n // 25))
        for n in sizes
        for seed in range(25)
    ]
    footer = random_text(99, 50)
    return texts + [
        f"{random_text(n, n % 20, prefix='own')} {footer}" for n in range(60)
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_clusters_match_brute_force(spark, width, threshold):
    rows = assign_shuffled_ids(generate_near_duplicates()) + edge_case_rows()
    result = near_duplicate_classes(make_corpus_df(spark, rows), width, threshold)
    assert as_multiset(result.collect()) == as_multiset(
        brute_force_clusters(rows, width, threshold)
    )


def test_large_group_is_split_into_bounded_tiles_without_losing_edges(
    spark, monkeypatch
):
    base = random_text(0, 150)
    original_search = jaccard_join._search
    max_tile_sizes = []
    outliers = [apply_random_edits(base, seed, 5) for seed in range(60)]
    rows = assign_shuffled_ids(
        [apply_random_edits(base, n, n % 5) for n in range(300)]
        + outliers
        + [apply_random_edits(t, 1, 1) for t in outliers]
    )

    def search_spy(tiles, *args):
        max_tile_sizes.append(
            max(
                row["count"]
                for row in tiles.groupBy(*jaccard_join._TILE_KEY).count().collect()
            )
        )
        return original_search(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    result = near_duplicate_classes(make_corpus_df(spark, rows), 3, 0.9, block_docs=16)
    assert as_multiset(result.collect()) == as_multiset(
        brute_force_clusters(rows, 3, 0.9)
    )
    assert len(max_tile_sizes) == 2 and max(max_tile_sizes) < 64


def test_returns_all_similar_pairs_of_distinct_sets_and_one_pair_per_duplicate(spark):
    rows = assign_shuffled_ids(generate_near_duplicates()) + edge_case_rows()
    canonical_ids = {}
    expected = set()
    for doc_id, text in sorted(
        row for row in rows if row[0] is not None and make_shingles(row[1], 5)
    ):
        if (
            canonical_id := canonical_ids.setdefault(
                frozenset(make_shingles(text, 5)), doc_id
            )
        ) != doc_id:
            expected.add((doc_id, canonical_id, 1.0))
    for (a, earlier_id), (b, later_id) in combinations(canonical_ids.items(), 2):
        if 5 * (overlap := len(a & b)) >= 4 * (union_size := len(a) + len(b) - overlap):
            expected.add((later_id, earlier_id, overlap / union_size))
    assert as_multiset(
        similar_pairs(make_corpus_df(spark, rows), block_docs=8).collect()
    ) == as_multiset(expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:90])), (3, " ".join(words[11:]))]
    result = near_duplicate_classes(make_corpus_df(spark, rows), 1, 0.9)
    assert as_multiset(result.collect()) == [(1, 100, 1), (2, 90, 1), (3, 89, 3)]


def test_id_with_two_texts_merges_their_clusters(spark):
    text_a = random_text(1, 200)
    text_b = random_text(2, 200)
    rows = [
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (5, ""),
        (7, text_b + " more"),
        (8, ""),
    ]
    assert as_multiset(
        near_duplicate_classes(make_corpus_df(spark, rows)).collect()
    ) == as_multiset(brute_force_clusters(rows, 5, 0.8))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(0, 100)
    expected = [(1, text), (3, random_text(1, 100)), (4, None), (5, ""), (None, text)]
    result = drop_near_duplicates(
        make_corpus_df(
            spark, [*expected, (1, text), (2, text + " more"), (6, text.upper())]
        )
    )
    assert result.columns == make_corpus_df(spark, expected).columns
    assert as_multiset(result.collect()) == as_multiset(
        make_corpus_df(spark, expected).collect()
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).collect() == []


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(100, 2000)),
        (70, 70),
        (81, 80),
        (80, 81),
    ]
    find_root = build_component_lookup(edges)
    expected = {
        (node, find_root(node))
        for edge in edges
        for node in edge
        if node != find_root(node)
    }
    assert as_multiset(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    ) == as_multiset(expected)


def test_report_matches_reference_sql(spark, sample_dir, corpus_sql):
    expected = corpus_sql.sql(get_report_sql("near_duplicate_components")).fetchall()
    assert as_multiset(
        near_duplicate_components(spark, sample_dir).collect()
    ) == as_multiset(expected)
