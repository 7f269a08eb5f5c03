import numpy as np
import pandas as pd
import pytest
from tallyport.models.imputation import impute_months, build_initial_factors
from tallyport.models.low_rank import LowRank, fit_columns
from tests.builders import values
from tests.compare import assert_same_rows

LANE_COLUMNS = ["partner_key", "commodity_key", "flow_key"]


def create_cells_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "date_key int, partner_key long, usd double"
    ).selectExpr(
        "* EXCEPT (usd)",
        "0L AS commodity_key",
        "1 AS flow_key",
        "CAST(usd AS DECIMAL(18,3)) AS best_estimate_usd",
        "'VN_OFFICIAL_ONLY' AS data_source_flag",
    )


def test_low_rank_matrix_completion_is_robust_to_outliers(spark):
    rng = np.random.default_rng(0)
    true_matrix = rng.normal(10, 3, (400, 1)) + rng.normal(0, 0.3, 40)
    true_matrix += rng.normal(size=(400, 2)) @ rng.normal(0, 0.3, (2, 40))
    is_missing = rng.random(true_matrix.shape) < 0.3
    is_outlier = rng.random(true_matrix.shape) < 0.02
    cells = np.where(is_missing, None, np.where(is_outlier, 0, true_matrix))
    df = spark.createDataFrame(
        list(enumerate(cells.tolist())), "id int, cells array<double>"
    )

    def compute_mae(model: LowRank) -> float:
        completed = df.select("id", model.completed("cells")).orderBy("id").collect()
        return np.abs(np.array([row[1] for row in completed]) - true_matrix)[
            is_missing
        ].mean()

    initial_model = LowRank(build_initial_factors(40, 2))
    (model,) = fit_columns(df.repartition(3), ["cells"], initial_model, passes=8)
    assert compute_mae(model) < 0.04 and compute_mae(initial_model) > 0.3


def test_backtest_is_independent_of_holdout_values_and_row_order(spark):
    rng = np.random.default_rng(1)
    rows = [
        (date, lane, float(rng.lognormal(lane % 9)))
        for lane in range(20)
        for date in range(202301, 202313)
        if rng.random() < 0.8
    ]
    perturbed_rows = [
        (date, lane, usd * (1 if (date + lane) % 7 else 2)) for date, lane, usd in rows
    ]
    baseline, perturbed = (
        impute_months(create_cells_df(spark, input_rows), years=[2023]).toArrow()
        for input_rows in (rows, perturbed_rows[::-1])
    )
    backtest_columns = ["date_key", "partner_key", "backtest_usd", "median_usd"]
    assert_same_rows(
        baseline.select(backtest_columns), perturbed.select(backtest_columns)
    )
    assert set(baseline["estimate_usd"].to_pylist()) != set(
        perturbed["estimate_usd"].to_pylist()
    )


def test_sparse_zero_and_negative_lanes_get_finite_estimates(spark):
    holdout_only_row = (202301, -202301 % 7, 50.0)
    rows = [
        holdout_only_row,
        (202301, 1, 0.0),
        (202301, 2, -9.0),
        (202302, 3, 1e14),
        (201412, 4, 1.0),
    ]
    imputed_df = impute_months(create_cells_df(spark, rows), years=[2023]).cache()
    max_estimates_df = imputed_df.groupBy("partner_key").agg({"estimate_usd": "max"})
    assert dict(max_estimates_df.collect()) == pytest.approx(
        {1: 0, 2: 0, 3: 1e14, holdout_only_row[1]: 50}
    )
    assert values(imputed_df.dropna(subset="known_usd"), "known_usd") == [
        -9,
        0,
        50,
        10**14,
    ]
    (backtest_usd,) = values(imputed_df.dropna(subset="backtest_usd"), "backtest_usd")
    assert (
        backtest_usd == pytest.approx(1e14 ** (1 / 3), rel=1e-3)
        and imputed_df.count() == 4 * 12
    )
