"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from sluicebox.llm.batches import map_whole_groups
from sluicebox.llm.components import connected_components
from sluicebox.llm.count_tree import (
    build_tree,
    meets_jaccard_threshold,
    find_candidate_pairs,
)
from sluicebox.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from sluicebox.llm.scratch import scratch_tables
from sluicebox.session import scoped_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force_similar_pairs(rows, shingle_words, threshold):
    sequences = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words, 0) + 1)
        }
        - {()}
        for words in sequences
    ]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and len(left & right) >= threshold * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited, stack = {i}, [i]
        while stack:
            unvisited = set(neighbors[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        min_doc_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        expected[doc_id, len(shingle_sets[i]), min_doc_id, len(neighbors[i])] += 1
    return expected


def generate_near_duplicates():
    rng, texts = random.Random(7), []
    for seed, (num_words, num_variants) in enumerate(
        [(150, 60), (40, 25), (12, 15), (600, 8)]
    ):
        variants = [generate_text(seed, num_words)]
        for variant_seed in range(num_variants):
            parent = rng.choice(variants)
            truncated = " ".join(parent.split()[: -1 - num_words // 30]) or parent
            variants.append(
                rng.choice(
                    [
                        replace_random_words(parent, variant_seed, rng.randrange(1, 3)),
                        truncated,
                        parent.upper(),
                    ]
                )
            )
        texts += variants
    texts += [
        f"{generate_text('shared', 60)} {generate_text(f'own{i}', i)}"
        for i in range(1, 30)
    ]
    numbered_words = [f"w{i}" for i in range(14)]
    texts += [" ".join(numbered_words[:num_words]) for num_words in range(1, 15)] + [
        "a b",
        "A\tB",
        "a b c",
        "b a",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(5, 0.8, tile_sets=7),
        SimilarityConfig(1, 0.5, tile_shingles=2000),
    ],
)
def test_clusters_and_neighbor_counts_match_brute_force(spark, similarity):
    rows = generate_near_duplicates() + EDGE_CASE_ROWS
    result_df = cluster_near_duplicates(make_documents_df(spark, rows), similarity)
    assert collect_multiset(result_df, *result_df.columns) == brute_force_similar_pairs(
        rows, similarity.shingle_words, similarity.ratio
    )


def test_long_chain_of_texts_is_not_replicated_to_every_tile(spark, monkeypatch):
    words = generate_text("chain", 3100).split()
    shuffled_row_counts = []
    rows = [(i, " ".join(words[5 * i : 5 * i + 100])) for i in range(600)]

    def spy_map_whole_groups(tile_pairs_df, *args):
        shuffled_row_counts.append(tile_pairs_df.count())
        return map_whole_groups(tile_pairs_df, *args)

    monkeypatch.setattr("sluicebox.llm.jaccard.map_whole_groups", spy_map_whole_groups)
    similarity = SimilarityConfig(5, 0.8, tile_sets=6)
    result_df = cluster_near_duplicates(make_documents_df(spark, rows), similarity)
    assert collect_multiset(result_df, *result_df.columns) == brute_force_similar_pairs(
        rows, similarity.shingle_words, similarity.ratio
    )
    # The chain forms a single neighborhood spanning 100 tiles.
    assert sum(shuffled_row_counts) < 20 * len(rows)


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, None),
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in result_df.collect()) == [3, 7, 8, 9]


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_count_tree_returns_exactly_the_pairs_allowed_by_overlap_bound():
    rng = np.random.default_rng(0)
    vectors = (
        rng.poisson(rng.integers(1, 9, (12, 1)), (12, 16))[rng.integers(0, 12, 300)]
    ).astype(np.int32)
    vectors += rng.random(vectors.shape) < 0.2
    tree = build_tree(vectors, np.arange(300))
    threshold = Fraction(9, 10)
    actual = {
        (point, candidate)
        for point, candidates in find_candidate_pairs(vectors, tree, tree, threshold)
        for candidate in candidates
    }
    overlap_bounds = np.minimum(vectors[:, None], vectors).sum(axis=2)
    sizes = vectors.sum(axis=1)
    assert actual == set(
        zip(
            *np.nonzero(
                np.triu(
                    meets_jaccard_threshold(
                        overlap_bounds, sizes[:, None] + sizes, threshold
                    ),
                    1,
                )
            )
        )
    )


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark):
    edges = [(node, node + 1) for node in range(300) if node % 100 != 99] + [
        (-1, -node) for node in range(1, 200)
    ]
    random.Random(0).shuffle(edges)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}
    with scratch_tables(spark) as materialize, scoped_settings(spark, small_batch_conf):
        labels = connected_components(
            materialize(spark.createDataFrame(edges, "a long, b long")), materialize, 60
        ).collect()
    assert len(labels) == 499
    assert len({(max(node // 100, -1), component) for node, component in labels}) == 4
    assert len({component for _, component in labels}) == 4
