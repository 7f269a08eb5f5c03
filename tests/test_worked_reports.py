"""Test reports on a small shared warehouse against hand-calculated results."""

from decimal import Decimal
from math import log

import pytest

from tallyport.catalog import get_entry_points
from tallyport.operators.frames import union_by_name
from tests.builders import (
    WORLD_KEY,
    mirrored,
    official,
    make_partner,
    make_product,
    rate,
    values,
    write_inputs,
)

M = 1_000_000
IMPORT = 2
DIMENSIONS = {
    "dim_partner": [
        make_partner(WORLD_KEY),
        make_partner(2, region="Asia", sub_region="North-East Asia", has_fta=True),
        make_partner(3),
        make_partner(4, partner_code="704", is_home=True),
    ],
    "dim_commodity": [make_product(1, commodity_group="HEAVY"), make_product(2)],
}
# The first two mirror values fall exactly on the LOW and MODERATE discrepancy thresholds.
TRADE = [
    official(10 * M, 202201),
    mirrored(11 * M, 202201),
    official(4 * M, 202202, product=2, flow=IMPORT),
    mirrored(5_200_000, 202202, product=2, flow=IMPORT),
    official(6 * M, 202401),
    official(0, 202401, partner=3, product=2),
    mirrored(M, 202401, partner=3, product=2),
    mirrored(2_160_000, 202402),
    official(24 * M, 202401, partner=WORLD_KEY),
]
# (year, partner key, indicator key, value)
MACRO = [
    (2022, 4, 1, 500),
    (2022, 4, 4, 25),
    (2021, 2, 1, 80),
    (2022, 2, 1, 100),
    (2024, 2, 1, 0),
]


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("data"),
        fact_trade=TRADE,
        fact_macro=[
            {
                "date_key": year * 100,
                "partner_key": partner_key,
                "indicator_key": indicator_key,
                "value": value,
            }
            for year, partner_key, indicator_key, value in MACRO
        ],
        country_codes=[{"country_code": "102", "country_name": "Land 2", "tier": 1}],
        **DIMENSIONS,
    )


@pytest.fixture
def report(spark, warehouse, given):
    """Provide a helper that returns report rows matching ``where``, using ``tables`` if given."""

    def run_report(name: str, where: str = "true", **tables) -> list[tuple]:
        data_dir = given(**DIMENSIONS | tables) if tables else warehouse
        result_df = get_entry_points()[name](spark, data_dir).filter(where)
        return values(result_df, *result_df.columns)

    return run_report


def test_turnover_rollup(report):
    assert report("turnover_rollup", "calendar_year IS DISTINCT FROM 2022") == [
        (2024, "Land 2", 1, 6 * M, 1, 0, 0, 0),
        (2024, "Land 2", None, 6 * M, 1, 0, 0, 1),
        (2024, "Land 3", 1, 0, 1, 0, 0, 0),
        (2024, "Land 3", None, 0, 1, 0, 0, 1),
        (2024, None, None, 6 * M, 2, 0, 1, 1),
        (None, None, None, 20 * M, 4, 1, 1, 1),
    ]
    assert report("turnover_rollup", fact_trade=[]) == []


def test_region_group_cube(report):
    assert report("region_group_cube", "grouping_level IN (0, 5, 7)") == [
        ("Asia", "HEAVY", 2022, 10 * M, 1, 1, 0),
        ("Asia", "HEAVY", 2024, 6 * M, 1, 1, 0),
        ("Asia", None, 2022, 4 * M, 1, 1, 0),
        (None, "HEAVY", None, 16 * M, 1, 1, 5),
        (None, None, None, 4 * M, 2, 1, 5),
        (None, None, None, 20 * M, 2, 2, 7),
    ]


def test_multi_view_totals(report):
    assert report("multi_view_totals", "calendar_year IS DISTINCT FROM 2022") == [
        ("Land 2", None, None, 2024, 1, 6 * M, 6),
        ("Land 3", None, None, 2024, 1, 0, 6),
        (None, "HEAVY", None, 2024, 1, 6 * M, 10),
        (None, None, "Asia", 2024, 1, 6 * M, 12),
        (None, None, None, 2024, 1, 0, 10),
        (None, None, None, 2024, 1, 0, 12),
        (None, None, None, None, 1, 16 * M, 15),
        (None, None, None, None, 2, 4 * M, 15),
    ]


def test_home_country_is_excluded_from_fta_rollup_but_not_fta_by_year(report):
    trade = [official(5), official(3, flow=IMPORT), official(2, partner=4)]
    assert report("fta_rollup", fact_trade=trade) == [
        (2023, "FTA", 1, 5, 1, 0, 0),
        (2023, "FTA", 2, 3, 1, 0, 0),
        (2023, "FTA", None, 8, 1, 0, 1),
        (2023, None, None, 8, 1, 0, 1),
        (None, None, None, 8, 1, 1, 1),
    ]
    assert report("fta_by_year", fact_trade=trade) == [
        ("FTA", 2023, 8, 1),
        ("NON_FTA", 2023, 2, 1),
    ]
    assert report("fta_rollup", fact_trade=[]) == []


def test_region_subtotals(report):
    assert report("region_subtotals", "calendar_year = 2024") == [
        ("GLOBAL", None, None, 2024, 1, 6 * M, 2),
        ("REGION", "Asia", None, 2024, 1, 6 * M, 1),
        ("REGION", None, None, 2024, 1, 0, 1),
        ("SUB_REGION", "Asia", "North-East Asia", 2024, 1, 6 * M, 1),
        ("SUB_REGION", None, None, 2024, 1, 0, 1),
    ]


def test_hierarchy_rollup(report):
    assert report("hierarchy_rollup", "flow_key = 2 AND depth = 3") == [
        ("GEOGRAPHY", 3, "Asia", "102", "000002", 2, 4 * M, 1),
        ("PRODUCT", 3, "00", "0000", "000002", 2, 4 * M, 1),
        ("TIME", 3, "2022", "2022-Q1", "2022-02", 2, 4 * M, 1),
    ]
    assert report(
        "hierarchy_rollup", "flow_key = 1 AND hierarchy = 'GEOGRAPHY' AND depth < 2"
    ) == [
        ("GEOGRAPHY", 0, None, None, None, 1, 16 * M, 3),
        ("GEOGRAPHY", 1, "Asia", None, None, 1, 16 * M, 2),
        ("GEOGRAPHY", 1, None, None, None, 1, 0, 1),
    ]


def test_next_year_change_skips_missing_year(report):
    assert report("next_year_change", "partner_name = 'Land 2' AND flow_key = 1") == [
        (2022, "Land 2", 1, 10 * M, 6 * M, -4 * M),
        (2024, "Land 2", 1, 6 * M, None, None),
    ]


def test_unchanged_trade_balance_is_not_labeled_improved(report):
    assert report("trade_balance") == [
        (2022, "Land 2", 10, 4, 6, "SURPLUS", None, "IMPROVED"),
        (2024, "Land 2", 6, 0, 6, "SURPLUS", 6 * M, "DECLINED"),
        (2024, "Land 3", 0, 0, 0, "BALANCED", None, "DECLINED"),
    ]


def test_pareto_orders_ties_by_name(report):
    trade = [official(1), official(1, partner=3), official(4, partner=4)]
    assert report("partner_pareto", fact_trade=trade) == [
        ("Land 2", 1, 2, 0, 5, Decimal("83.33")),
        ("Land 3", 1, 3, 0, 6, 100),
        ("Land 4", 4, 1, 1, 4, Decimal("66.67")),
    ]
    assert report("partner_pareto", fact_trade=[official(0)]) == [
        ("Land 2", 0, 1, 0, 0, None)
    ]


def test_group_rank_shift(report):
    trade = [official(M, 202101), official(3 * M, 202101, product=2)]
    trade += [official(M, partner=WORLD_KEY), official(5000, product=2)]
    assert report("group_rank_shift", fact_trade=trade) == [
        (2021, "HEAVY", 1, 25, 2, None, "SAME"),
        (2021, None, 3, 75, 1, None, "SAME"),
        (2023, "HEAVY", 1, Decimal("99.5"), 1, 2, "UP"),
        (2023, None, Decimal("0.01"), Decimal("0.5"), 2, 1, "DOWN"),
    ]


def test_seasonality_classification_at_thresholds(report):
    totals = {202201: 100, 202301: 120, 202302: 90, 202303: 111, 202304: 89}
    trade = [official(total, date) for date, total in totals.items()]
    assert report("seasonality", fact_trade=trade) == [
        (1, 1, 110, 100, 120, 2, 110, "NORMAL"),
        (2, 1, 90, 90, 90, 1, 90, "NORMAL"),
        (3, 1, 111, 111, 111, 1, 111, "PEAK"),
        (4, 1, 89, 89, 89, 1, 89, "LOW"),
    ]
    product_rows = report(
        "product_seasonality", fact_trade=[*trade, official(M, 202401)]
    )
    assert [row[2:] for row in product_rows] == [
        (1, 2, 110, pytest.approx(110), "NORMAL"),
        (2, 1, 90, pytest.approx(90), "NORMAL"),
        (3, 1, 111, pytest.approx(111), "PEAK"),
        (4, 1, 89, pytest.approx(89), "LOW"),
    ]


def test_tariff_margins_cover_only_imports_with_both_rates(report):
    trade = [
        official(201, 202001, flow=IMPORT),
        official(50, 202001, product=2, flow=IMPORT),
    ]
    rates = [rate(2), rate(2.5, partner=2, combo="VN_IMPORT_PREF"), rate(9, product=2)]
    margins = report("tariff_margin_value", fact_trade=trade, fact_tariff=rates)
    assert margins == [(2020, 2, 251, 201, Decimal("-1.01"), -0.5)]


def test_trade_is_joined_to_home_and_partner_macro_indicators(report):
    assert report("trade_vs_macro") == [
        (2022, 10, 4, 500, 25, None, None),
        (2024, 30, 0, None, None, 10, 500),
    ]
    assert report("market_potential") == [
        (2, "Land 2", 2021, 80, None, None, None),
        (2, "Land 2", 2022, 100, 25, 10 * M, 10**11),
        (2, "Land 2", 2024, 0, None, 6 * M, None),
    ]


def test_code_families_resolve_splits_transitively(report):
    products = [
        make_product(1, split_from=["900001", None]),
        make_product(2, old_hs6="900001", split_from=["900002"]),
        make_product(3, split_from=["900002"]),
        make_product(4, old_hs6="000004"),
    ]
    assert report("code_families", dim_commodity=products, fact_trade=TRADE) == [
        *[(f"00000{n}", "000001", 3, 24 * M) for n in (1, 2, 3)],
        ("000004", "000004", 1, 0),
    ]


def test_tariff_cut_impact(report):
    totals = {
        (2, 2020): 100,
        (2, 2021): 150,
        (3, 2020): 100,
        (3, 2021): 110,
        (3, 2023): 5,
    }
    trade = [
        official(total, year * 100 + 1, key, flow=IMPORT)
        for (key, year), total in totals.items()
    ]
    mfn_rates = [rate(25, year=year) for year in (2020, 2021, 2023)]
    preferential_rates = [
        rate(pct, 1, 2021, key, combo="VN_IMPORT_PREF")
        for key, pct in ((2, 0), (3, -1))
    ]
    (row,) = report(
        "tariff_cut_impact",
        fact_trade=trade,
        fact_tariff=mfn_rates + preferential_rates,
    )
    slope = log(1.5 / 1.1) / -log(1.25)
    assert row == pytest.approx(("HEAVY", 2, 2, 1, log(1.5), log(1.1), slope))
    (row,) = report("tariff_cut_impact", fact_trade=trade, fact_tariff=mfn_rates)
    assert row == pytest.approx(("HEAVY", 2, 2, 0, None, log(1.65) / 2, None))


def test_reporting_gaps_span_years_and_extend_to_calendar_bounds(report):
    trade = [
        official(0, 201503),
        mirrored(9, 201503),
        mirrored(1, 202312),
        mirrored(2, 202401),
    ]
    assert [row[3:] for row in report("reporting_gaps", fact_trade=trade)] == [
        (201501, 201502, "NO_DATA", 2, None),
        (201504, 202311, "NO_DATA", 104, None),
        (202312, 202401, "MIRROR_ONLY", 2, 3),
        (202402, 202412, "NO_DATA", 11, None),
    ]


def test_asymmetry_by_partner_excludes_unpublished_years(report):
    assert report("asymmetry_by_partner") == [
        ("Land 2", 1, 1, 10, 11, 10),
        ("Land 2", 2, 1, 4, Decimal("5.2"), 30),
    ]


def test_quality_cube_distinguishes_null_region_from_grand_total(report):
    assert report("reconciliation_quality_cube", "gs_id IN (1, 3)") == [
        ("Asia", None, 4, 1, 1, 0, 2, 25, 1),
        (None, None, 1, 0, 0, 1, 0, 0, 1),
        (None, None, 5, 1, 1, 1, 2, 20, 3),
    ]
