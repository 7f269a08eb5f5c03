from random import Random

import pytest

from tallyport.folders import Scratch
from tallyport.operators import layout
from tallyport.operators.components import connected_components
from tallyport.operators.frames import (
    aggregate_grouping_sets,
    conform_to_schema,
    empty_table,
    inline_table,
)
from tallyport.operators.joins import look_up, look_up_few
from tallyport.operators.running import total_before
from tallyport.operators.upsert import upsert
from tallyport.operators.winners import greatest_per_key
from tallyport.session import configured
from tests.builders import values


def test_upsert_applies_incoming_nulls_and_preserves_other_values(spark):
    target_df = inline_table(
        spark,
        "id int, k string, v int, note string",
        [(1, "a", 1, "mine"), (2, "b", 2, "kept"), (3, None, 3, "keyless")],
    )
    source_df = inline_table(
        spark, "id int, k string, v int", [(7, "a", None), (8, "c", 5), (9, None, 6)]
    )
    merged_df = upsert(
        target_df, source_df, ["k"], insert_only=["id"], nullable_keys=["k"]
    )
    assert values(merged_df, *merged_df.columns) == [
        (1, "a", None, "mine", "UPDATED"),
        (2, "b", 2, "kept", "KEPT"),
        (3, None, 6, "keyless", "UPDATED"),
        (8, "c", 5, None, "INSERTED"),
    ]


def test_greatest_per_key_ranks_nulls_lowest_and_returns_whole_rows(spark):
    df = inline_table(
        spark,
        "k int, o int, v string",
        [(1, None, "x"), (1, -5, None), (None, 1, "y"), (None, 1, "y")],
    )
    assert values(greatest_per_key(df, ["k"], ["o"]), "k", "v") == [
        (1, None),
        (None, "y"),
    ]


@pytest.mark.parametrize("join", [look_up, look_up_few])
def test_lookup_matches_left_join_with_different_key_types(spark, join):
    df = inline_table(spark, "k int", [(1,), (1,), (2,), (None,)])
    lookup_df = inline_table(
        spark, "k bigint, v string", [(1, "found"), (3, "unused"), (None, "null")]
    )
    actual = values(join(df, lookup_df, ["k"]), "k", "v")
    assert actual == [(1, "found"), (1, "found"), (2, None), (None, None)]


def test_running_totals_reset_per_group_and_span_range_partitions(spark):
    df = spark.range(3000, numPartitions=5).selectExpr("id", "nullif(id % 3, 0) AS k")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = values(
            total_before(df, "before", "id", ["-id"], ["k"]), "id", "before"
        )
    assert actual == [(n, sum(range(n + 3, 3000, 3))) for n in range(3000)]


def test_running_totals_use_requested_partition_count(spark):
    df = spark.range(3000, numPartitions=5).selectExpr("id", "nullif(id % 3, 0) AS k")
    totals_df = total_before(df, "before", "id", ["-id"], ["k"], tasks=19)
    assert totals_df.rdd.getNumPartitions() == 19
    assert values(totals_df, "id", "before") == [
        (n, sum(range(n + 3, 3000, 3))) for n in range(3000)
    ]


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    with Scratch(spark) as outer:
        outer_df = outer.keep(spark.range(3))
        tables_before = outer.children("")
        with Scratch(spark) as inner:
            assert inner.keep(spark.range(0)).count() == 0
            for name in tables_before:
                inner.retire(name)
        assert outer.children("") == tables_before and outer_df.count() == 3


def test_conform_to_schema_adds_missing_columns_and_keeps_extra_columns(spark):
    df = inline_table(spark, "extra string, a int", [("x", 1)])
    conformed_df = conform_to_schema(df, "a bigint, b boolean, c string", {"b": False})
    assert conformed_df.dtypes[0] == ("a", "bigint")
    assert conformed_df.first().asDict() == {
        "a": 1,
        "b": False,
        "c": None,
        "extra": "x",
    }


def test_grouping_sets_distinguish_null_keys_from_totals(spark):
    df = inline_table(spark, "a string", [(None,), ("x",), ("x",)])
    counts_df = aggregate_grouping_sets(
        df, "level", {"A": ["a"], "ALL": []}, n="count(*)"
    )
    assert values(counts_df, "level", "a", "n") == [
        ("A", "x", 2),
        ("A", None, 1),
        ("ALL", None, 3),
    ]


@pytest.mark.parametrize("partitions", [1, 256])
@pytest.mark.parametrize("kept", [5, 50, 95])
def test_filter_by_ids_matches_semi_join_for_every_strategy(
    spark, monkeypatch, partitions, kept
):
    monkeypatch.setattr(layout, "MAX_BROADCAST_IDS", 10)
    documents_df = spark.range(100, numPartitions=partitions)
    assert values(
        layout.filter_by_ids(documents_df, spark.range(kept), "id"), "id"
    ) == list(range(kept))


def brute_force_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        if None not in edge and len(set(edge)) == 2:
            overlapping = {
                component for component in components if component & set(edge)
            }
            components = components - overlapping | {
                frozenset(edge).union(*overlapping)
            }
    return components


def test_connected_components_match_brute_force(spark):
    rng = Random(3)
    chain = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(150)]
    star = [(f"s{n}", "hub") for n in range(150)]
    random_edges = [
        (f"t{rng.randrange(120)}", f"t{rng.randrange(120)}") for _ in range(90)
    ]
    edges = [
        *chain,
        *star,
        *random_edges,
        *random_edges[:9],
        ("self", "self"),
        ("lone", None),
        ("", "é"),
    ]
    rng.shuffle(edges)
    labels_df = connected_components(inline_table(spark, "a string, b string", edges))
    nodes_by_component = {}
    for node, component in values(labels_df, "node", "component"):
        nodes_by_component.setdefault(component, []).append(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force_components(
        edges
    )
    assert all(
        label in nodes and len(set(nodes)) == len(nodes)
        for label, nodes in nodes_by_component.items()
    )


def test_connected_components_handles_empty_input(spark):
    assert connected_components(empty_table(spark, "a string, b string")).count() == 0
