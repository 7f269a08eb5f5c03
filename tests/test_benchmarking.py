from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyport.catalog import load_portable_sql
from tallyport.models.benchmarking import check_benchmarks, compute_denton_factors
from tallyport.models.queries import benchmark_monthly_trade
from tallyport.sources.workspace import Workspace
from tests.builders import WORLD_KEY, make_annual_total, official, values
from tests.compare import assert_same_rows, run_sql


def solve_dense_lagrange_system(
    monthly_values: list, annual_totals: list
) -> np.ndarray:
    """Compute reference Denton factors by solving the dense Lagrange system, with one unknown per month."""
    year_indices = np.repeat(range(len(monthly_values)), list(map(len, monthly_values)))
    benchmarked_years = [
        year for year, total in enumerate(annual_totals) if total is not None
    ]
    if not benchmarked_years:
        return np.ones(len(year_indices))
    constraints = np.array(
        [
            np.concatenate(monthly_values)
            * (year_indices == year)
            / annual_totals[year]
            for year in benchmarked_years
        ]
    )
    diff_matrix = np.diff(np.eye(len(year_indices)), axis=0)
    system = np.block(
        [
            [diff_matrix.T @ diff_matrix, constraints.T],
            [constraints, np.zeros((len(benchmarked_years),) * 2)],
        ]
    )
    return np.linalg.solve(
        system, [0] * len(year_indices) + [1] * len(benchmarked_years)
    )[: len(year_indices)]


@pytest.mark.parametrize("seed", range(20))
def test_denton_factors_match_dense_solution(seed):
    rng = np.random.default_rng(seed)
    month_counts = rng.choice([1, 5, 12, 12, 12], rng.integers(1, 9))
    monthly_values = [
        rng.lognormal(10, 2, n) * rng.choice([0, -0.1, 1, 1, 1], n)
        for n in month_counts
    ]
    annual_totals = [
        (
            months.sum() * rng.uniform(0.5, 2)
            if len(months) == 12 and months.sum() > 0
            else None
        )
        for months in monthly_values
    ]
    assert compute_denton_factors(monthly_values, annual_totals) == pytest.approx(
        solve_dense_lagrange_system(monthly_values, annual_totals), abs=1e-9
    )


def test_sample_data_matches_dense_solution_for_every_series(spark, medium, work):
    adjusted_df = benchmark_monthly_trade(spark, medium, work)
    expected = run_sql(medium, load_portable_sql("months_to_benchmark"))
    assert_same_rows(adjusted_df.drop("factor", "adjusted_usd"), expected)
    for _, series in groupby(sorted(adjusted_df.collect()), lambda row: row[:2]):
        rows_by_year = [
            list(months)
            for _, months in groupby(series, lambda row: row.date_key // 100)
        ]
        monthly_values = [
            [float(row.value_usd) for row in year_rows] for year_rows in rows_by_year
        ]
        annual_totals = [
            float(year_rows[0].annual_usd) if year_rows[0].benchmarked else None
            for year_rows in rows_by_year
        ]
        factors, rows = solve_dense_lagrange_system(monthly_values, annual_totals), sum(
            rows_by_year, []
        )
        assert [row.factor for row in rows] == pytest.approx(factors, abs=1e-9)
        assert [row.adjusted_usd for row in rows] == pytest.approx(
            factors * sum(monthly_values, [])
        )
    report = Workspace(spark, medium, work).last_report("benchmark_monthly_trade")
    assert report["outcome"] == "PASS" and report["rows"] > 100


def test_benchmarks_only_complete_years_with_positive_latest_total(spark, given, work):
    def make_monthly_rows(
        value, year: int, count: int = 12, product: int = 1
    ) -> list[dict]:
        return [
            official(value, year * 100 + n + 1, WORLD_KEY, product)
            for n in range(count)
        ]

    recoded_rows = make_monthly_rows(10, 2023)
    recoded_rows[5]["hs6_reported"] = "900001"
    data_dir = given(
        fact_trade=[
            *make_monthly_rows(10, 2019, count=11),
            *make_monthly_rows(0, 2020),
            *make_monthly_rows(10, 2021),
            *make_monthly_rows(10, 2022),
            *recoded_rows,
            *make_monthly_rows(10, 2023, product=2),
            official(99),
        ],
        annual_totals=[
            *[make_annual_total(500, year) for year in (2019, 2020, 2021, 2023)],
            make_annual_total(500, 2021, fetched=1, ok=False),
            make_annual_total(0, 2022),
            make_annual_total(180, 2023, fetched=1),
            make_annual_total(900, 2023, hs6="900001"),
        ],
    )
    adjusted_df = benchmark_monthly_trade(spark, data_dir, work)
    years_df = adjusted_df.selectExpr(
        "commodity_key",
        "date_key DIV 100",
        "annual_usd",
        "benchmarked",
        "round(factor, 9)",
    )
    assert sorted(years_df.distinct().collect()) == [
        (1, 2019, 500, False, 1.5),
        (1, 2020, 500, False, 1.5),
        (1, 2021, None, False, 1.5),
        (1, 2022, 0, False, 1.5),
        (1, 2023, 180, True, 1.5),
        (2, 2023, None, False, 1),
    ]
    assert not Workspace(spark, data_dir, work).is_written("fact_trade")
    perturbed_df = adjusted_df.withColumn("adjusted_usd", F.col("adjusted_usd") + 0.001)
    assert [
        values(check_benchmarks(df), "result") for df in (adjusted_df, perturbed_df)
    ] == [
        ["PASS"],
        ["FAIL"],
    ]
