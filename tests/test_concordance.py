from collections import Counter
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from tallyport.catalog import load_portable_sql
from tallyport.models.proportional_fit import ProportionalFit
from tallyport.models.queries import allocate_split_codes
from tallyport.sources.workspace import Workspace
from tests.builders import WORLD_KEY, mirrored, official, make_product, values
from tests.compare import run_sql

LINKS_SCHEMA = "source string, target string, supply double, demand double"


def dense_proportional_fit(
    links: list[tuple], rounds: int = 20_000
) -> dict[tuple, float]:
    """Compute reference link weights by iterative proportional fitting (IPF) on a dense matrix."""
    (sources, row_indices), (targets, column_indices) = (
        np.unique([link[side] for link in links], return_inverse=True)
        for side in (0, 1)
    )
    matrix = np.zeros((len(sources), len(targets)))
    supplies = np.zeros((len(sources), 1))
    demands = np.zeros(len(targets))
    matrix[row_indices, column_indices] = 1
    supplies[row_indices, 0], demands[column_indices] = (
        [float(link[i]) for link in links] for i in (2, 3)
    )
    for _ in range(rounds):
        matrix *= demands / matrix.sum(axis=0)
        matrix *= supplies / matrix.sum(axis=1, keepdims=True)
    return dict(
        zip(
            [link[:2] for link in links],
            (matrix / supplies)[row_indices, column_indices],
        )
    )


def fit_link_weights(spark, links: list[tuple], **settings) -> tuple[dict, set]:
    rows = (
        ProportionalFit(**settings)
        .weights(spark.createDataFrame(links, LINKS_SCHEMA))
        .collect()
    )
    return {row[:2]: row.weight for row in rows}, {row.converged for row in rows}


def make_world_report(value, date_key, product=1, **fields) -> dict:
    return official(value, date_key, WORLD_KEY, product, **fields)


def test_weights_match_dense_proportional_fit(spark):
    rng = Random(0)
    supply, demand = ([10 ** rng.uniform(0, 3) for _ in range(60)] for _ in range(2))
    pairs = {(rng.randrange(60), rng.randrange(60)) for _ in range(100)}
    links = [
        (str(source), str(target), supply[source], demand[target])
        for source, target in pairs
    ]
    weights, converged = fit_link_weights(spark, links)
    assert weights == pytest.approx(
        dense_proportional_fit(links), abs=1e-6
    ) and converged == {True}


def test_fit_handles_slow_and_delayed_convergence(spark):
    slow_links = [("a", "x", 1.0, 1.0), ("a", "y", 1.0, 1.0), ("b", "y", 1.0, 1.0)]
    # The weight of the link from c to p starts at 1e-9 and grows by 0.1% per iteration.
    delayed_links = [("c", "p", 1.0, 1001.0), ("c", "q", 1.0, 1e12)]
    delayed_links += [("p", "p", 1000.0, 1001.0), ("q", "q", 1e12, 1e12)]
    weights, converged = fit_link_weights(spark, slow_links + delayed_links)
    assert weights["a", "x"] > 0.9999 and weights["c", "p"] > 0.998
    assert fit_link_weights(spark, slow_links)[1] == {True}
    assert fit_link_weights(spark, slow_links, max_rounds=50)[1] == {False}


def test_oversized_component_falls_back_to_equivalent_join_iterations(spark):
    large_component = [
        (s, t, 10.0 + ord(s), 3.0 * ord(t))
        for s in "abc"
        for t in "xyz"
        if s + t != "az"
    ]
    links = [*large_component, ("small", "u", 4.0, 1.0), ("small", "v", 4.0, 3.0)]
    weights, converged = fit_link_weights(
        spark, links, max_task_links=2, max_joined_rounds=2
    )
    assert weights == pytest.approx(
        dense_proportional_fit(links, rounds=2)
    ) and converged == {True, False}
    weights, converged = fit_link_weights(
        spark, links, max_task_links=2, tolerance=1e-4
    )
    assert weights == pytest.approx(
        dense_proportional_fit(links), abs=1e-4
    ) and converged == {True}


def test_recovers_known_split_and_preserves_each_reported_value(spark, given, work):
    old_codes_by_product = {
        1: ["900001"],
        2: ["900001", None, "900001"],
        3: ["900001", "900002"],
    }
    data_dir = given(
        dim_commodity=[
            *[
                make_product(key, split_from=codes)
                for key, codes in old_codes_by_product.items()
            ],
            *[make_product(key, old_hs6="900002") for key in (4, 5)],
            make_product(6, split_from=["900003"]),
        ],
        fact_trade=[
            make_world_report(1000, 202112, hs6_reported="900001"),
            make_world_report(100, 201501, 4, hs6_reported="900002"),
            official("-0.007", 202001, hs6_reported="900001"),
            official(9, 202001, flow=2, hs6_reported="900001"),
            make_world_report(0, 202001, 6, hs6_reported="900003"),
            official(5, 202001, product=99),
            mirrored(8, 202001, hs6_reported="900001"),
            make_world_report(140, 202201),
            make_world_report(60, 202301, 2),
            make_world_report(-5, 202301, 3),
            official(999, 202301, product=2),
        ],
    )
    weights_df = allocate_split_codes(spark, data_dir, work)
    assert values(weights_df, "old_code", "hs6", "weight", "allocated_usd") == [
        ("900001", "000001", pytest.approx(0.7), 700),
        ("900001", "000002", pytest.approx(0.3), 300),
        ("900001", "000003", 0, 0),
        ("900002", "000003", pytest.approx(1 / 3), Decimal("33.333")),
        ("900002", "000004", pytest.approx(1 / 3), Decimal("33.334")),
        ("900002", "000005", pytest.approx(1 / 3), Decimal("33.333")),
    ]
    workspace = Workspace(spark, data_dir, work)
    restated_df = workspace.read("restated_trade").filter("trade_key <> 2")
    assert values(
        restated_df, "trade_key", "hs6_reported", "commodity_key", "restated_usd"
    ) == [
        (1, "900001", 1, 700),
        (1, "900001", 2, 300),
        (3, "900001", 1, Decimal("-0.005")),
        (3, "900001", 2, Decimal("-0.002")),
        (4, "900001", 1, 9),
        (5, "900003", 6, 0),
        (6, "000099", 99, 5),
    ]
    report = workspace.last_report("allocate_split_codes")
    assert (report["outcome"], report["converged"], report["unallocated_rows"]) == (
        "PASS",
        True,
        3,
    )
    assert not workspace.is_written("fact_trade")


def test_sample_data_matches_dense_fit_and_preserves_totals(spark, medium, work):
    rows = allocate_split_codes(spark, medium, work).collect()
    links = run_sql(medium, load_portable_sql("concordance_links")).to_pylist()
    supplies = {(link["flow_key"], link["old_code"]): link["supply"] for link in links}
    expected = dense_proportional_fit(
        [
            (f"{flow}{old_code}", f"{flow}{new_code}", supply, demand)
            for flow, old_code, new_code, supply, demand in map(dict.values, links)
            if demand
        ]
    )
    assert sorted(row[:4] for row in rows) == sorted(
        (*link.values(),)[:4] for link in links
    )
    weights = {(f"{row[0]}{row[1]}", f"{row[0]}{row[2]}"): row.weight for row in rows}
    assert {link: weights[link] for link in expected} == pytest.approx(
        expected, abs=1e-6
    )
    allocated_totals = Counter()
    for row in rows:
        allocated_totals[row[:2]] += row.allocated_usd
        assert (
            abs(float(row.old_value_usd) * row.weight - float(row.allocated_usd))
            < 0.0011
        )
    assert allocated_totals == supplies

    workspace = Workspace(spark, medium, work)
    reported_df = workspace.read("fact_trade").filter(
        "perspective_key = 1 AND date_key < 202200"
    )
    restated_df = (
        workspace.read("restated_trade").groupBy("trade_key").sum("restated_usd")
    )
    assert sorted(restated_df.collect()) == values(
        reported_df, "trade_key", "primary_value_usd"
    )
