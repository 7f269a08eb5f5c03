"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from tallyport.analytics import queries as analytics
from tallyport.operators import layout
from tallyport.operators.joins import look_up
from tallyport.plans import parts
from tallyport.quality import queries as quality
from tallyport.reconcile import queries as reconcile
from tallyport.sources.workspace import Workspace, read_input
from tallyport.staging import queries as staging


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "query",
    [
        staging.plan_pending_batches,
        staging.plan_tariff_requests,
        analytics.monthly_growth,
        analytics.top_products,
        analytics.tariff_margin_value,
        quality.calendar_coverage,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_forced_broadcast(
    without_broadcasts, small, plan, query
):
    assert not re.search(
        "Cartesian|Broadcast|Python", plan(query(without_broadcasts, small))
    )


def test_fact_table_is_partially_aggregated_before_first_shuffle(
    without_broadcasts, small, plan
):
    plan_lines = plan(
        analytics.turnover_rollup(without_broadcasts, small), "simple"
    ).splitlines()
    scan_index = next(
        n
        for n, line in enumerate(plan_lines)
        if "FileScan" in line and "flow_key" in line
    )
    first_operator = next(
        line
        for line in reversed(plan_lines[:scan_index])
        if re.search("Exchange|Aggregate", line)
    )
    assert "partial_sum" in first_operator


def test_join_with_aggregate_splits_skewed_partition(without_broadcasts, plan):
    session = without_broadcasts
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS k"
    )
    joined_df = look_up(skewed_df, skewed_df.groupBy("k").count(), ["k"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in plan(joined_df)


def test_large_batch_selects_only_matching_product_years(
    spark, small, work, monkeypatch
):
    monkeypatch.setattr(parts, "MAX_BROADCAST_IDS", 2)
    existing_df = spark.range(48).selectExpr(
        "id % 2 AS commodity_key",
        "int(202201 + id DIV 24 * 100 + id DIV 2 % 12) AS date_key",
    )
    table = parts.PartitionedTable(
        Workspace(spark, small, work), "fact_trade", existing_df, "commodity_key"
    )
    matched_df = table.met_by(
        existing_df.filter("commodity_key = 1 AND date_key BETWEEN 202301 AND 202303")
    )
    assert sorted(matched_df.collect()) == [(1, 202301 + month) for month in range(12)]


def test_reporting_gaps_partition_count_scales_with_fact_rows(
    spark, small, plan, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1)
    row_count = read_input(spark, small, "fact_trade").count()
    physical_plan = plan(reconcile.reporting_gaps(spark, small), "simple")
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\),", physical_plan) == [
        str(row_count)
    ]
