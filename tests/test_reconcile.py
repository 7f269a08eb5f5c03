from decimal import Decimal
from math import ceil, floor

import pytest

from tallyport.catalog import load_portable_sql
from tallyport.reconcile import queries
from tallyport.sources.workspace import Workspace, read_input
from tests.builders import (
    WORLD_KEY,
    make_case,
    mirrored,
    official,
    make_partner,
    make_partners,
    make_product,
    values,
)
from tests.compare import run_sql

# (home value, mirror value, signed % difference, severity). The first six are published figures.
SEVERITY_CASES = [
    ("10127757.599", "16784397.261", 65.73, "HIGH"),
    ("20201618.072", "37790801.000", 87.07, "HIGH"),
    ("41199796.464", "38271554.955", -7.11, "LOW"),
    ("29869079.442", "29945226.000", 0.25, "LOW"),
    ("252083766.166", "217401413.000", -13.76, "MODERATE"),
    (None, "35660719.503", None, "MISSING_VN_REPORTED"),
    (100, 90, -10, "LOW"),
    (100, 110, 10, "LOW"),
    (100, 110.001, 10, "MODERATE"),
    (100, 130, 30, "MODERATE"),
    (100, 130.001, 30, "HIGH"),
    (-100, -105, 5, "LOW"),
    (0, 0, None, "HIGH"),
    (0, None, None, "MISSING_MIRROR"),
]


def make_report_pair(home_value, mirror_value, **fields) -> list[dict]:
    reports = [official(home_value, **fields), mirrored(mirror_value, **fields)]
    return [report for report in reports if report["primary_value_usd"] is not None]


def test_discrepancy_levels_use_exact_thresholds(spark, given):
    facts = [
        row
        for n, (home, mirror, *_) in enumerate(SEVERITY_CASES)
        for row in make_report_pair(home, mirror, product=n)
    ]
    queries.reconcile_trade(spark, given(fact_trade=facts))
    result_df = spark.sql(
        "SELECT round(pct_diff_vs_vn, 2), discrepancy_level FROM trade_reconciliation "
        "ORDER BY commodity_key"
    )
    assert list(map(tuple, result_df.collect())) == [
        expected[2:] for expected in SEVERITY_CASES
    ]


def test_reconciliation_does_not_match_two_exports_and_excludes_world(spark, given):
    facts = [official(1, flow=1), mirrored(1, flow=2), official(9, partner=WORLD_KEY)]
    reconciled_df = queries.reconcile_trade(spark, given(fact_trade=facts))
    assert values(reconciled_df, "flow_key", "discrepancy_level") == [
        (1, "MISSING_MIRROR"),
        (2, "MISSING_VN_REPORTED"),
    ]


def test_reconciliation_preserves_home_and_mirror_totals(spark, small):
    actual_df = queries.reconcile_trade(spark, small).selectExpr(
        "sum(vn_value)", "sum(mirror_value)"
    )
    expected_df = read_input(spark, small, "fact_trade").selectExpr(
        "sum(primary_value_usd) FILTER (WHERE perspective_key = 1 AND partner_code_src <> '0')",
        "sum(primary_value_usd) FILTER (WHERE perspective_key = 2)",
    )
    assert tuple(actual_df.first()) == tuple(expected_df.first())


def test_mirror_case_check_keeps_duplicates_and_quarantines_invalid_directions(
    spark, given, work
):
    cases = [make_case(case_id=1, direction="export")] * 2 + [
        make_case(case_id=2, direction="TRANSIT")
    ]
    data_dir = given(
        mirror_cases=cases, fact_trade=make_report_pair(80, 100, net_wgt_kg=0)
    )
    result_df = queries.mirror_case_check(spark, data_dir, work)
    pct_diffs = values(
        result_df, "pct_diff_vs_vn", "pct_diff_vs_max", "pct_net_wgt_diff_vs_vn"
    )
    assert pct_diffs == [(25, 20, None)] * 2
    assert result_df.first().analysis_note.startswith("The partner's figure is higher")
    workspace = Workspace(spark, data_dir, work)
    assert values(workspace.read("quarantine/mirror_cases"), "case_id") == [2]
    assert values(workspace.read("evidence/mirror_cases_csv"), "value_diff") == [20, 20]


def test_approximate_quantiles_are_within_rank_error(spark, medium):
    reference_table = run_sql(
        medium,
        "SELECT commodity_group, flow_key, date_key // 100, list(pct_diff_vs_vn) "
        f"FROM ({load_portable_sql('reconcile_trade')}) JOIN dim_commodity USING (commodity_key) "
        "WHERE pct_diff_vs_vn IS NOT NULL GROUP BY ALL",
    )
    diffs_by_group = {
        row[:3]: sorted(row[3]) for row in zip(*reference_table.to_pydict().values())
    }
    rows = queries.discrepancy_quantiles(spark, medium).collect()
    assert len(rows) == len(diffs_by_group)
    for row in rows:
        sorted_diffs = diffs_by_group[row[:3]]
        n = row.cell_count
        assert n == len(sorted_diffs) and list(row[4:]) == sorted(row[4:])
        for q, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            min_rank = max(floor((q - 0.005) * n), 1)
            max_rank = min(ceil((q + 0.005) * n) + 1, n)
            assert (
                sorted_diffs[min_rank - 1] - 1e-6
                <= estimate
                <= sorted_diffs[max_rank - 1] + 1e-6
            )


@pytest.mark.parametrize("scale", [1, 40])
def test_anomaly_detection_ignores_constant_discrepancy(spark, given, scale):
    def make_monthly_pairs(product: int, mirror_values: list) -> list[dict]:
        monthly_values = enumerate(mirror_values, start=202301)
        return [
            row
            for date, value in monthly_values
            for row in make_report_pair(100, value * scale, date=date, product=product)
        ]

    baseline = [100, 101, 102, 103, 104, 105] * 2
    short_series = [*baseline[:10], 900]
    zero_spread_series = [100] * 11 + [900]
    facts = (
        make_monthly_pairs(1, [*baseline[:11], 900])
        + make_monthly_pairs(2, short_series)
        + make_monthly_pairs(3, zero_spread_series)
    )
    (anomaly,) = queries.mirror_anomalies(spark, given(fact_trade=facts)).collect()
    assert (anomaly.commodity_key, anomaly.date_key) == (1, 202312)
    assert anomaly.score == pytest.approx(100.1, abs=0.1)


def test_freight_factors_are_trained_on_earlier_years_only(spark, given, work):
    facts = [
        *make_report_pair(100, 100, date=202101),
        *make_report_pair(100, 121, date=202201),
        *make_report_pair(100, 110, date=202301),
        *make_report_pair(100, 500, date=202401),
        *make_report_pair(100, 500, date=202201, flow=2),
    ]
    data_dir = given(
        fact_trade=facts, dim_partner=make_partners(1), dim_commodity=[make_product(1)]
    )
    (fit,) = queries.fit_freight_factors(spark, data_dir, work).collect()
    assert (fit.train_cells, fit.test_cells) == (2, 1)
    assert (fit.factor_pct, fit.test_rmse) == pytest.approx((10, 0))
    assert fit.default_rmse == pytest.approx(
        float((Decimal("1.1") / Decimal("1.06")).ln())
    )
    assert not Workspace(spark, data_dir, work).is_written("freight_factor")
