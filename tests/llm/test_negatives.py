from math import floor, inf, isfinite, nan, pi

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyport.folders import Scratch
from tallyport.llm import cover_tree
from tallyport.llm.negatives import (
    SCORE_BOUND,
    build_forest,
    mine_hard_negatives,
    quantise_embeddings,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(
    count: int, num_clusters: int, spread: float, width: int = 16
) -> np.ndarray:
    random = np.random.default_rng(0)
    centres = random.normal(size=(num_clusters, width))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return centres[random.integers(num_clusters, size=count)] + random.normal(
        0, spread, (count, width)
    )


def make_labelled_rows(vectors: np.ndarray, num_labels: int) -> list[tuple]:
    return [
        (vec_id, vector, vec_id % num_labels)
        for vec_id, vector in enumerate(vectors.tolist())
    ]


def brute_force_triples(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    valid_rows = sorted(
        (vec_id, [floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and None not in vector
        and all(map(isfinite, vector))
    )
    rows_by_id = {vec_id: (vector, label) for vec_id, vector, label in valid_rows}
    triples = []
    for anchor in filter(lambda vec_id: vec_id % anchor_stride == 0, rows_by_id):
        query, anchor_label = rows_by_id[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(query, rows_by_id[vec_id][0]))
            for vec_id in rows_by_id
        }
        ranked = sorted(
            rows_by_id.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negatives = [
            vec_id for vec_id in ranked if rows_by_id[vec_id][1] != anchor_label
        ]
        for positive in [
            vec_id for vec_id in ranked if rows_by_id[vec_id][1] == anchor_label
        ][:5]:
            positive_score = scores[positive]
            in_window = [
                vec_id
                for vec_id in negatives
                if 80 * positive_score <= 100 * scores[vec_id] <= 100 * positive_score
            ]
            for rank, vec_id in enumerate(in_window[:5], start=1):
                triples.append(
                    (anchor, positive, rank, vec_id, positive_score, scores[vec_id])
                )
    return sorted(triples)


def build_cover_tree(vectors: np.ndarray) -> cover_tree.CoverTree:
    max_norm = max(np.linalg.norm(vectors, axis=1).max(), 1)
    order, child_counts, radii = cover_tree.build_tree(
        cover_tree.project_to_sphere(vectors, max_norm)
    )
    return cover_tree.CoverTree(order, vectors[order], child_counts, radii, max_norm)


def test_tree_satisfies_covering_and_separation_invariants():
    vectors = make_clustered_vectors(1500, 12, 0.08, width=5)
    points = cover_tree.project_to_sphere(
        vectors, np.linalg.norm(vectors, axis=1).max()
    )
    order, child_counts, radii = cover_tree.build_tree(points)
    assert sorted(order) == list(range(1500))
    angles = cover_tree.cosines_to_angles(points[order] @ points[order].T)
    first_child = np.cumsum(child_counts) - child_counts + 1
    descendants = {}
    for node in reversed(range(1500)):
        children = list(
            range(first_child[node], first_child[node] + child_counts[node])
        )
        descendants[node] = children + [
            descendant for child in children for descendant in descendants[child]
        ]
        assert angles[node, descendants[node]].max(initial=0) == pytest.approx(
            radii[node], abs=1e-7
        )
        if len(descendants[node]) > len(children):
            level_radius = max(
                r
                for i in range(99)
                if (r := pi / cover_tree.EXPANSION_BASE**i) < radii[node]
            )
            assert radii[children].max() <= level_radius + 1e-7
            assert (
                angles[np.ix_(children, children)] + 9 * np.eye(len(children))
                > level_radius - 1e-7
            ).all()


@pytest.mark.parametrize(
    "width, largest", [(1, 3), (2, 2), (3, 40), (20, 1), (8, 10**8)]
)
def test_tree_search_matches_linear_scan_for_any_score_window(width, largest):
    random = np.random.default_rng(width)
    vectors = random.integers(-largest, largest + 1, (600, width))
    tree = build_cover_tree(vectors)
    for query in [*vectors[:30], vectors[0] * 0]:
        scores = vectors @ query
        lows, highs = np.sort(random.choice(scores, (2, 4)), axis=0)
        actual = tree.best_in_windows(
            query, lows, highs, 3, lambda nodes: tree.ids[nodes] % 3 > 0
        )
        ranked = [vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id % 3]
        assert list(zip(*actual)) == [
            (window, vec_id, scores[vec_id])
            for window, (low, high) in enumerate(zip(lows, highs))
            for vec_id in [
                vec_id for vec_id in ranked if low <= scores[vec_id] <= high
            ][:3]
        ]


def test_tree_search_prunes_nodes_outside_score_window():
    vectors = np.floor(256 * make_clustered_vectors(8000, 80, 0.02)).astype(int)
    tree = build_cover_tree(vectors)
    candidate_counts = []

    def count_and_accept(nodes: np.ndarray) -> np.ndarray:
        candidate_counts.append(len(nodes))
        return nodes >= 0

    for query in vectors[:20]:
        for low, high in ((-SCORE_BOUND, SCORE_BOUND), (30_000, 40_000)):
            tree.best_in_windows(
                query, np.array([low]), np.array([high]), 5, count_and_accept
            )
    assert sum(candidate_counts) / 40 < 0.15 * len(vectors)


def test_anchors_are_routed_only_to_shards_overlapping_their_windows(spark):
    embeddings = spark.createDataFrame(
        make_labelled_rows(make_clustered_vectors(2000, 20, 0.01), 3), SCHEMA
    )
    with Scratch(spark) as scratch:
        forest = build_forest(
            scratch.keep(quantise_embeddings(embeddings, 256)), scratch, shard_rows=100
        )
        probes = forest.nodes.filter("vec_id < 50").selectExpr(
            "*", "array(struct(55000L AS low, 65000L AS high)) AS windows"
        )
        assert forest.nodes.count() == 2000
        assert (
            50 <= forest.routed(probes).count() < 0.15 * 50 * forest.cells.shards.sum()
        )


@pytest.mark.parametrize("spread, shard_rows", [(0.03, 60), (1.0, 400)])
def test_mined_negatives_match_brute_force(spark, spread, shard_rows):
    vectors = make_clustered_vectors(700, 9, spread)
    vectors[::3] = vectors[0]
    vectors[1::50] *= 0.01
    rows = make_labelled_rows(vectors, 4) + [
        (1000, vectors[5].tolist(), 7),
        (1001, vectors[8].tolist(), 7),
    ]
    mined = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA),
        "vec_id % 10 = 0",
        shard_rows=shard_rows,
        sample_rows=50,
    )
    assert sorted(mined.collect()) == brute_force_triples(rows, 10) != []


def test_handles_edge_case_rows_and_window_boundaries(spark):
    rows = [
        (0, [1 / 256, 0.0], 1),
        (1, [100 / 256, 0.0], 1),
        (2, [-1.0, 0.0], 1),
        (3, [], 1),
        *[
            (10 + n, [score / 256], 2)
            for n, score in enumerate([79, 80, 100, 100, 101, 0, -256])
        ],
        (12, [100 / 256], 2),
        (11, [0.0, 9.0], 1),
        (None, [90 / 256, 0.0], 2),
        (20, [90 / 256, 0.0], None),
        (100, None, 1),
        *[
            (200 + n, [90 / 256, invalid], 2)
            for n, invalid in enumerate([None, nan, inf, -inf])
        ],
    ]
    conflicting_columns = {
        name: F.lit("own") for name in ("vector", "shard", "score", "rank", "node")
    }
    embeddings = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    expected = [
        (0, 1, 1, 12, 100, 100),
        (0, 1, 2, 13, 100, 100),
        (0, 1, 3, 11, 100, 80),
    ]
    expected.append((0, 3, 1, 15, 0, 0))
    mined = mine_hard_negatives(embeddings, "vec_id % 100 = 0")
    assert sorted(mined.collect()) == brute_force_triples(rows, 100) == expected
    empty_result = mine_hard_negatives(embeddings.limit(0))
    assert empty_result.dtypes == mined.dtypes and empty_result.isEmpty()


def test_rejects_scores_that_overflow_64_bits(spark):
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(spark.createDataFrame([(0, [1e30], 1)], SCHEMA))
