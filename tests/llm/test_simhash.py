from itertools import product
from random import Random

import numpy as np
import pytest

from tallyport.folders import Scratch
from tallyport.llm import hamming_join
from tallyport.llm.simhash import (
    drop_near_duplicate_documents,
    find_near_duplicate_groups,
)
from tests.builders import values
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, make_edge_case_corpus, generate_text


def make_clustered_fingerprints() -> list[int]:
    """Build fingerprint chains with steps near the Hamming threshold, plus a dense cluster varying in only nine bits."""
    rng = Random(0)
    fingerprints = set(range(512))
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
            )
            fingerprints.add(value - 2**63)
    return sorted(fingerprints)


@pytest.mark.parametrize("distance, part_count", [(4, None), (4, 3), (4, 7), (1, 2)])
def test_connected_components_match_brute_force(spark, distance, part_count):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        zip(fingerprints), "fingerprint bigint"
    ).coalesce(2)
    with Scratch(spark) as scratch:
        edges_df = hamming_join.find_hamming_edges(
            scratch.keep(fingerprints_df), distance, scratch, part_count, 200
        )
        src, dst = (column.to_numpy() for column in edges_df.toArrow().columns)
    labels = dict(zip(*hamming_join.spanning_forest_edges(src, dst)))
    expected = brute_force.hamming_components(
        {value: value for value in fingerprints}, distance
    )
    assert {value: labels.get(value, value) for value in fingerprints} == expected
    assert len(src) < 10 * len(fingerprints)


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for row, thresholds in enumerate(hamming_join.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, row].sum(),
        )


def test_correlated_bits_are_assigned_to_same_part():
    bit_groups = np.random.default_rng(0).permutation(64) % 4
    parts = hamming_join.partition_bits(
        np.where(bit_groups[:, None] == bit_groups, -0.8, 0.1), 4
    )
    assert sorted(bit for part in parts for bit in part) == list(range(64))
    assert all(len(set(bit_groups[part])) == 1 for part in parts)


def test_part_count_decreases_as_corpus_grows():
    assert [hamming_join.choose_part_count(10**n, 4) for n in (5, 8, 11)] == [4, 3, 2]


def test_drops_near_duplicates_and_keeps_distinct_documents(spark):
    original = generate_text(0, 2000)
    texts = [
        generate_text(1, 500),
        original,
        original.upper(),
        original + " and more",
        generate_text(2, 500),
    ]
    assert values(
        drop_near_duplicate_documents(make_corpus(spark, texts + [original] * 50)),
        "doc_id",
    ) == [0, 1, 4]


def test_handles_edge_case_rows(spark):
    documents_df, texts = make_edge_case_corpus(spark)
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    components = brute_force.hamming_components(fingerprints, 4)
    actual = values(
        find_near_duplicate_groups(documents_df),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ] == [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in [*texts, 100]
    ]
    deduplicated_df = drop_near_duplicate_documents(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id") == sorted(set(components.values()))


def test_handles_empty_corpus(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).isEmpty()
