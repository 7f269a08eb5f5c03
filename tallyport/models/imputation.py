"""Impute the months of a trade lane that neither the home country nor the partner reported.

A *lane* is a combination of partner, product and flow. Lanes differ in size by orders of
magnitude, but on a log scale they share a few latent factors, such as trend and seasonality. The
factors are learned from all lanes together, and each lane's loadings from its own observed months.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tallyport.domain import YEARS
from tallyport.functions.expressions import sql_literals, named_columns
from tallyport.models.low_rank import LowRank, fit_columns
from tallyport.session import checkpointed

MODEL_ESTIMATED = "MODEL_ESTIMATED"
IMPUTED_COLUMNS = (
    """date_key partner_key commodity_key flow_key data_source_flag known_usd
    estimate_usd backtest_usd""".split()
)

_LANE_KEY = ["partner_key", "commodity_key", "flow_key"]


def impute_months(
    best_estimates: DataFrame,
    years: Sequence[int] = YEARS,
    rank: int = 4,
    holdout_modulus: int = 7,
) -> DataFrame:
    """Return every month of ``years`` for each lane that has ``best_estimates`` in those years.

    Observed months keep their value (including zeros) and flag; missing months get an
    ``estimate_usd``. One in ``holdout_modulus`` observed months is held out for validation. These
    also get a ``backtest_usd`` from a second model trained without them, and the ``median_usd`` of
    the lane's training months as a baseline.
    """
    months = [year * 100 + month for year in years for month in range(1, 13)]
    months_expr = f"array({sql_literals(months)})"
    remainders = (
        f"pmod({key}, {holdout_modulus})" for key in ("date_key", *_LANE_KEY[:2])
    )
    is_held_out = f"({' + '.join(remainders)}) % {holdout_modulus} = 0"
    cell_expr = f"struct(best_estimate_usd AS usd, data_source_flag AS flag, {is_held_out} AS held_out)"
    lanes = checkpointed(
        best_estimates.filter(f"date_key IN ({sql_literals(months)})")
        .groupBy(*_LANE_KEY)
        .agg(
            *named_columns(
                known=f"map_from_entries(collect_list(struct(date_key, {cell_expr})))"
            )
        )
        .selectExpr(
            *_LANE_KEY,
            f"transform({months_expr}, month -> try_element_at(known, month)) AS cells",
        )
    ).selectExpr(
        "*",
        "transform(cells, cell -> log1p(IF(cell.usd < 0, 0, cell.usd))) AS logs",
        "zip_with(cells, logs, (cell, value) -> IF(cell.held_out, NULL, value)) AS kept_logs",
        "sort_array(filter(cells, cell -> NOT cell.held_out).usd) AS kept",
    )
    initial_model = LowRank(build_initial_factors(len(months), rank))
    model, backtest_model = fit_columns(lanes, ["logs", "kept_logs"], initial_model)
    median_expr = "double(get(kept, int(size(kept) / 2)) + get(kept, int((size(kept) - 1) / 2))) / 2"
    return (
        lanes.select(
            *_LANE_KEY,
            *named_columns(date_key=months_expr, cell="cells", median_usd=median_expr),
            model.completed("logs").alias("estimate"),
            backtest_model.completed("kept_logs").alias("backtest"),
        )
        .selectExpr(
            *_LANE_KEY,
            "median_usd",
            "inline(arrays_zip(date_key, cell, estimate, backtest))",
        )
        .selectExpr(
            "date_key",
            *_LANE_KEY,
            f"coalesce(cell.flag, '{MODEL_ESTIMATED}') AS data_source_flag",
            "cell.usd AS known_usd",
            f"IF(cell IS NULL, {_log_to_usd_expr('estimate')}, NULL) AS estimate_usd",
            f"IF(cell.held_out, {_log_to_usd_expr('backtest')}, NULL) AS backtest_usd",
            "IF(cell.held_out, median_usd, NULL) AS median_usd",
        )
    )


def backtest_metric_exprs() -> dict[str, str]:
    """Return aggregate expressions that evaluate the output of ``impute_months``.

    They give month counts and the mean absolute log error of the model and the lane median.
    """
    is_evaluated = "known_usd > 0 AND median_usd >= 0"

    def log_error_expr(prediction_col: str) -> str:
        return f"avg(IF({is_evaluated}, abs(log1p({prediction_col}) - log1p(known_usd)), NULL))"

    return {
        "estimated_months": "count(estimate_usd)",
        "held_out_months": f"count_if({is_evaluated})",
        "model_error": log_error_expr("backtest_usd"),
        "lane_median_error": log_error_expr("median_usd"),
    }


def build_initial_factors(num_months: int, rank: int) -> np.ndarray:
    """Return a zero column effect, then a linear trend and annual harmonics varying by about 15%."""
    t = np.arange(num_months)
    harmonics = [
        np.sin(np.pi * (t * (i // 2 + 1) / 6 + i % 2 / 2)) for i in range(rank)
    ]
    factors = [np.zeros(num_months), np.linspace(-1.2, 1.2, num_months), *harmonics]
    return 0.2 * np.column_stack(factors[: rank + 1])


def _log_to_usd_expr(log_expr: str) -> str:
    return f"round(greatest(expm1({log_expr}), 0), 3)"
