import re
from statistics import correlation

import pytest

from tallyport.analytics import queries, rerouting
from tallyport.operators import layout
from tallyport.session import checkpointed, configured
from tests.builders import (
    mirrored,
    official,
    make_partner,
    make_product,
    rate,
    values,
    write_inputs,
)

EXPORT, IMPORT = 1, 2
BASELINE = [10] * 12
SURGE = [50, 400, 90, 700, 60, 300, 800, 70, 500, 80, 600, 40]
LAGGED_SURGE = [10, *SURGE[:-1]]


def make_lane_reports(
    country: int,
    flow: int,
    current_values: list,
    before=BASELINE,
    year=2023,
    report=official,
) -> list:
    """Build monthly rows: ``current_values`` for ``year``, ``before`` for prior years from 2015."""
    yearly_series = [
        (prior_year, before, official) for prior_year in range(2015, year)
    ] + [(year, current_values, report)]
    return [
        make_report(value, report_year * 100 + month, country, flow=flow)
        for report_year, monthly_values, make_report in yearly_series
        for month, value in enumerate(monthly_values, start=1)
    ]


def make_route_reports(monthly_values: list = SURGE, **kwargs) -> list[dict]:
    """Build imports from country 102 and matching exports to 103 in the same months."""
    return make_lane_reports(2, IMPORT, monthly_values, **kwargs) + make_lane_reports(
        3, EXPORT, monthly_values, **kwargs
    )


# Each case is assigned its own commodity key.
ROUTES = {
    "old lanes": make_route_reports(),
    "new lanes": make_route_reports(before=[]),
    "three months": make_route_reports(SURGE[:3], before=[]),
    "the destination supplies even more": make_route_reports()
    + make_lane_reports(3, IMPORT, [400] * 12),
    "a larger flat surge from elsewhere": make_route_reports()
    + make_lane_reports(4, IMPORT, [900] * 12),
    "reported by the partners alone": make_route_reports(year=2024, report=mirrored),
}
CASES = {
    "every signal": [
        *make_lane_reports(2, IMPORT, SURGE),
        *make_lane_reports(3, EXPORT, LAGGED_SURGE),
        *make_lane_reports(
            3, EXPORT, [2 * value for value in LAGGED_SURGE], [], report=mirrored
        ),
        *make_lane_reports(4, EXPORT, BASELINE),
    ],
    "exports alone": make_lane_reports(3, EXPORT, SURGE),
    "back to the origin": make_lane_reports(2, IMPORT, SURGE)
    + make_lane_reports(2, EXPORT, SURGE),
    "fuller reporting": make_route_reports(BASELINE, before=[10]),
    "the first year": make_route_reports(before=[], year=2015),
    "flat growth": make_lane_reports(2, IMPORT, [14] * 12)
    + make_lane_reports(4, EXPORT, [30] * 12),
    **ROUTES,
}
DIMENSIONS = {
    "dim_partner": [make_partner(key, has_fta=True) for key in range(1, 6)],
    "dim_commodity": [make_product(key) for key in range(len(CASES))],
}


@pytest.fixture(scope="module")
def alerts(spark, tmp_path_factory) -> dict[str, list]:
    """Return the alerts for each case, ordered by rank."""
    data_dir = write_inputs(
        tmp_path_factory.mktemp("data"),
        fact_trade=[
            row | {"commodity_key": key}
            for key, rows in enumerate(CASES.values())
            for row in rows
        ],
        fact_tariff=[
            rate(pct, 1, year, 3, 0, "MKT_EXPORT_MFN")
            for pct, year in ((25, 2021), (0, 2024))
        ],
        **DIMENSIONS,
    )
    alert_rows = (
        queries.origin_fraud_alerts(spark, data_dir).orderBy("alert_rank").collect()
    )
    assert [row.alert_rank for row in alert_rows] == list(range(1, len(alert_rows) + 1))
    return {
        name: [row for row in alert_rows if int(row.hs6) == key]
        for key, name in enumerate(CASES)
    }


@pytest.mark.parametrize("case", ROUTES)
def test_synthetic_route_origin_and_destination_rank_highest(alerts, case):
    route_alerts = alerts[case][:2]
    other_alerts = alerts[case][2:]
    assert {row.role: row.partner_code for row in route_alerts} == {
        "ORIGIN": "102",
        "DESTINATION": "103",
    }
    assert [row.risk_score for row in route_alerts] == [80, 80]
    assert all(row.risk_score < 40 for row in other_alerts)


def test_route_with_all_risk_signals_ranks_first(alerts):
    destination, origin = alerts["every signal"]
    assert (destination.alert_rank, destination.risk_score, origin.alert_rank) == (
        1,
        100,
        2,
    )
    assert origin.monthly_correlation == pytest.approx(
        correlation(SURGE[:-1], LAGGED_SURGE[1:])
    )
    assert destination.duty_at_stake_pct == origin.duty_at_stake_pct == 25


def test_benign_cases_have_no_alerts_or_low_risk_scores(alerts):
    no_alert_cases = (
        "exports alone",
        "back to the origin",
        "fuller reporting",
        "the first year",
    )
    assert not any(alerts[case] for case in no_alert_cases)
    assert [row.rerouted_usd for row in alerts["flat growth"]] == [48, 48]
    assert all(row.risk_score < 30 for row in alerts["flat growth"])


def test_alerts_indicate_sparse_or_mirror_only_data(alerts):
    cases = ("three months", "reported by the partners alone")
    assert [alerts[case][0][-5:-2] for case in cases] == [(3, 0, 0), (12, 12, 12)]


def test_extra_trade_is_summed_with_existing_facts(spark, given):
    extra_rows = make_route_reports([value / 2 for value in SURGE], before=[]) * 2
    data_dir = given(
        fact_trade=make_route_reports(BASELINE), extra_trade=extra_rows, **DIMENSIONS
    )
    alerts_df = queries.rerouting_with_extra_trade(spark, data_dir)
    assert values(alerts_df, "partner_code", "rerouted_usd") == [
        ("102", 3690),
        ("103", 3690),
    ]


def get_partition_counts(query, spark, data_dir, monkeypatch, capsys) -> set[int]:
    """Return the partition counts used to repartition by lane and product, at one row per task."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(rerouting, "checkpointed", lambda df: df.explain() or df)
    monkeypatch.setattr(
        rerouting, "total_before", lambda df, *_: df.selectExpr("0 AS ahead")
    )
    query(spark, data_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\), REPARTITION", capsys.readouterr().out
    )
    return set(map(int, partition_counts))


def test_partition_count_scales_with_fact_rows(spark, given, monkeypatch, capsys):
    data_dir = given(fact_trade=make_route_reports())
    assert get_partition_counts(
        queries.origin_fraud_alerts, spark, data_dir, monkeypatch, capsys
    ) == {216}


def test_partition_count_scales_with_extra_trade_rows(
    spark, given, monkeypatch, capsys
):
    extra_rows = [
        {"report_id": report_id, "date_key": 202301} for report_id in range(84)
    ]
    data_dir = given(fact_trade=make_route_reports(), extra_trade=extra_rows)
    assert get_partition_counts(
        queries.rerouting_with_extra_trade, spark, data_dir, monkeypatch, capsys
    ) == {300}


@pytest.fixture
def with_rates(given) -> str:
    """Write 300 trade rows with one route whose origin and destination both have an MFN rate."""
    return given(
        fact_trade=make_route_reports(BASELINE),
        extra_trade=make_route_reports(before=[])
        + make_lane_reports(4, EXPORT, BASELINE, year=2019),
        fact_tariff=[
            rate(pct, 1, 2021, key, 1, "MKT_EXPORT_MFN")
            for key, pct in ((2, 5), (3, 9))
        ],
        **DIMENSIONS,
    )


def test_joins_do_not_fall_back_to_default_shuffle_partitions(
    spark, with_rates, monkeypatch, capsys
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(rerouting, "checkpointed", lambda df: df.explain() or df)
    monkeypatch.setattr(
        rerouting, "total_before", lambda df, *_: df.selectExpr("0 AS ahead")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        queries.rerouting_with_extra_trade(spark, with_rates)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ", capsys.readouterr().out
    )
    assert set(partition_counts) == {"300"}


def test_ranking_partition_count_scales_with_input_rows(spark, with_rates, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1)
    alerts_df = queries.rerouting_with_extra_trade(spark, with_rates)
    assert alerts_df.rdd.getNumPartitions() == 300
    ranked_alerts = values(alerts_df, "alert_rank", "partner_code", "duty_at_stake_pct")
    assert ranked_alerts == [(1, "102", 9), (2, "103", 9)]


def test_max_partition_bytes_is_lowered_then_restored(spark, with_rates, monkeypatch):
    conf_key = "spark.sql.files.maxPartitionBytes"
    observed_values = []
    monkeypatch.setattr(
        rerouting,
        "checkpointed",
        lambda df: observed_values.append(spark.conf.get(conf_key, None))
        or checkpointed(df),
    )
    queries.rerouting_with_extra_trade(spark, with_rates)
    assert observed_values == ["32m"] and spark.conf.get(conf_key, None) is None
