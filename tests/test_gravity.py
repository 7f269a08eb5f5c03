from itertools import product

import numpy as np
import pandas as pd
import pytest

from tallyport.catalog import load_portable_sql
from tallyport.models.poisson_panels import (
    CONVERGED,
    DIVERGED,
    NOT_IDENTIFIED,
    fit_poisson,
)
from tallyport.models.queries import trade_macro_elasticity
from tallyport.sources.workspace import Workspace
from tests.builders import official, make_partners
from tests.compare import run_sql

COLUMNS = ["panel", "unit", "period", "y", "x1", "x2"]


def fit_dense_irls(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit by IRLS with fixed-effect dummies; return coefficients and full-model clustered standard errors."""
    groups = [
        pdf.groupby(["panel", key]).ngroup().to_numpy() for key in ("unit", "period")
    ]
    regressors = pdf[["x1", "x2"]] - pdf.groupby("unit")[["x1", "x2"]].transform("mean")
    design = np.column_stack(
        [regressors, *[np.eye(group_ids.max() + 1)[group_ids] for group_ids in groups]]
    )
    y = pdf.y.to_numpy()
    means = (y + pdf.y.groupby(groups[0]).transform("mean").to_numpy()) / 2
    linear_predictor = np.log(means)
    estimates = np.zeros(design.shape[1])
    for _ in range(25):
        information = (design.T * means) @ design
        information += 1e-12 * np.diag(np.diag(information))
        gradient = design.T @ (
            y - means + means * (linear_predictor - design @ estimates)
        )
        estimates += np.linalg.solve(information, gradient)
        means = np.exp(linear_predictor := design @ estimates)
    scores = (
        pd.DataFrame(design * (y - means)[:, None]).groupby(pdf.unit.to_numpy()).sum()
    )
    influences = np.linalg.solve(information, scores.to_numpy().T)[:2]
    return estimates[:2], np.sqrt((influences**2).sum(axis=1))


def drop_all_zero_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    unit_max, period_max = (
        pdf.groupby(["panel", key]).y.transform("max") for key in ("unit", "period")
    )
    return pdf[(unit_max > 0) & (period_max > 0)]


def simulate_panel(seed: int, level: float, presence: float) -> pd.DataFrame:
    """Simulate Poisson panel counts with true coefficients 0.8 and -0.5."""
    rng = np.random.default_rng(seed)
    x, unit_effects, period_effects = (
        rng.normal(0, 0.7, shape) for shape in ((25, 6, 2), (8, 25), (8, 6))
    )
    rows = [
        (
            p,
            u,
            t,
            rng.poisson(
                np.exp(
                    level
                    + unit_effects[p, u]
                    + period_effects[p, t]
                    + x[u, t] @ [0.8, -0.5]
                )
            ),
        )
        + tuple(x[u, t])
        for p, u, t in product(range(8), range(25), range(6))
        if rng.random() < presence
    ]
    return pd.DataFrame(rows, columns=COLUMNS)


@pytest.fixture(scope="module")
def cases(spark) -> dict:
    full = simulate_panel(0, level=4, presence=1)
    sparse = simulate_panel(1, level=-0.5, presence=0.5)
    # The fixed effects diverge: unit 0 is zero in period 1, whose only trade comes from a singleton unit.
    divergent_effect_rows = [(9, 0, 0, 5, 1, 0), (9, 0, 1, 0, 2, 3), (9, 1, 1, 7, 0, 1)]
    datasets = {
        "full": full,
        "sparse": sparse,
        "runaway effects": pd.concat(
            [sparse, pd.DataFrame(divergent_effect_rows, columns=COLUMNS)]
        ),
        "rescaled": full.assign(y=full.y * 1e9, x1=full.x1 / 20 + 25),
        "collinear": full.assign(x2=2 * full.x1 + full.unit),
        "absorbed": full.assign(x2=np.log(full.unit + 2) + np.log(full.period + 2)),
        "separated": sparse.assign(x2=(sparse.y == 0) * 1.0),
        "all zero": sparse.assign(y=0),
    }
    stacked = pd.concat(
        [pdf.assign(model=model_id) for model_id, pdf in enumerate(datasets.values())]
    )
    fits = fit_poisson(spark.createDataFrame(stacked), ["x1", "x2"], max_steps=12)
    return {
        name: (pdf, fits.get(model_id))
        for model_id, (name, pdf) in enumerate(datasets.items())
    }


@pytest.mark.parametrize("name", ["full", "sparse", "runaway effects", "rescaled"])
def test_coefficients_and_clustered_errors_match_dense_fit(cases, name):
    pdf = drop_all_zero_groups(cases[name][0].reset_index(drop=True))
    fit = cases[name][1]
    coefficients, std_errors = fit_dense_irls(pdf)
    assert fit.status == CONVERGED
    assert (*fit.coefficients, *fit.errors) == pytest.approx(
        (*coefficients, *std_errors), rel=1e-6
    )
    assert (fit.observations, fit.zeros) == (len(pdf), (pdf.y == 0).sum())


def test_true_coefficients_are_recovered(cases):
    assert cases["full"][1].coefficients == pytest.approx((0.8, -0.5), abs=0.02)


def test_unidentified_or_diverged_fits_return_no_coefficients(cases):
    fits = [cases[name][1] for name in ("collinear", "absorbed", "separated")]
    assert [fit.status for fit in fits] == [NOT_IDENTIFIED, NOT_IDENTIFIED, DIVERGED]
    assert {(fit.coefficients, fit.errors) for fit in fits} == {(None, None)}
    assert cases["all zero"][1] is None


def test_elasticities_on_sample_data_match_dense_fit(spark, medium, work):
    result = sorted(trade_macro_elasticity(spark, medium, work).collect())
    observations = run_sql(
        medium, load_portable_sql("gravity_observations")
    ).to_pandas()
    column_mapping = {"commodity_key": "panel", "partner_key": "unit", "year": "period"}
    expected = []
    for flow, pdf in observations.rename(columns=column_mapping).groupby("flow_key"):
        estimates = fit_dense_irls(pdf.assign(x1=np.log(pdf.gdp), x2=np.log(pdf.rate)))
        counts = len(pdf), (pdf.y == 0).sum(), pdf.unit.nunique()
        expected += [(flow, *estimate, *counts) for estimate in zip((1, 4), *estimates)]
    assert np.array(result) == pytest.approx(np.array(expected), rel=1e-6)
    assert Workspace(spark, medium, work).last_report("trade_macro_elasticity")[
        "converged"
    ]


def test_single_partner_model_is_reported_as_not_identified(spark, given, work):
    data = given(
        dim_partner=make_partners(1),
        fact_trade=[official(5, 202001), official(-5, 202101), official(9, 202201)],
        fact_macro=[
            {
                "date_key": year * 100,
                "partner_key": 2,
                "indicator_key": key,
                "value": year**key,
            }
            for year, key in product((2020, 2021, 2022), (1, 4))
        ],
    )
    result = sorted(trade_macro_elasticity(spark, data, work).collect())
    assert result == [(1, key, None, None, 2, 0, 1) for key in (1, 4)]
    report = Workspace(spark, data, work).last_report("trade_macro_elasticity")
    assert (report["outcome"], report["flows"]) == (
        "WARN",
        {"EXPORT": [NOT_IDENTIFIED, 1]},
    )
