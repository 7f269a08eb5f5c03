"""Benchmarking of monthly World values to the home country's published annual totals.

Scaling each year independently would introduce a step between December and January. Proportional
Denton benchmarking (Denton, 1971; Cholette, 1984) instead applies monthly adjustment factors that
change as little as possible from one month to the next.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.domain import FLOW_CODES
from tallyport.functions.expressions import reverse_lookup, named_columns
from tallyport.functions.periods import CALENDAR_YEAR
from tallyport.functions.trade import IS_BILATERAL, IS_OFFICIAL
from tallyport.quality.annual import get_latest_annual_totals

_SERIES_KEY = ["commodity_key", "flow_key"]


def benchmark_months(trade: DataFrame, annual_totals: DataFrame) -> DataFrame:
    """Return each official monthly World value with its ``factor`` and ``adjusted_usd``.

    A year is ``benchmarked`` if it has twelve months, and both their sum and the latest annual
    total for its lowest reported HS6 code are positive. Other years add no constraint, so their
    factors are interpolated or carried over. Missing months are skipped. Each series is collected
    into one row, whose size is bounded by the number of calendar months.
    """
    annual_df = get_latest_annual_totals(annual_totals).selectExpr(
        "hs6",
        f"{reverse_lookup('flow_code', FLOW_CODES)} AS flow_key",
        "year AS calendar_year",
        "IF(ok, value_usd, NULL) AS annual_usd",
    )
    year_expr = """struct(calendar_year, months, annual_usd,
        (size(months) = 12 AND total > 0 AND annual_usd > 0) IS TRUE AS benchmarked)"""
    series_df = (
        trade.filter(f"{IS_OFFICIAL} AND NOT {IS_BILATERAL}")
        .groupBy(*_SERIES_KEY, F.expr(CALENDAR_YEAR))
        .agg(
            *named_columns(
                hs6="min(hs6_reported)",
                total="sum(primary_value_usd)",
                months="sort_array(collect_list(struct(date_key, primary_value_usd AS value_usd)))",
            )
        )
        .join(annual_df, ["hs6", "flow_key", "calendar_year"], "left")
        .groupBy(*_SERIES_KEY)
        .agg(*named_columns(years=f"sort_array(collect_list({year_expr}))"))
    )
    factors = F.arrow_udf(_compute_factors_batch, "array<double>")(
        F.expr("CAST(years.months AS ARRAY<ARRAY<STRUCT<month: INT, value: DOUBLE>>>)"),
        F.expr(
            "transform(years, year -> IF(year.benchmarked, double(year.annual_usd), NULL))"
        ),
    )
    months_expr = """flatten(transform(years, year -> transform(year.months, month -> struct(
        month.date_key AS date_key, month.value_usd AS value_usd,
        year.annual_usd AS annual_usd, year.benchmarked AS benchmarked))))"""
    return (
        series_df.select(
            *_SERIES_KEY, *named_columns(month=months_expr), factors.alias("factor")
        )
        .selectExpr(*_SERIES_KEY, "inline(arrays_zip(month, factor))")
        .selectExpr(
            *_SERIES_KEY,
            "month.*",
            "factor",
            "month.value_usd * factor AS adjusted_usd",
        )
    )


def check_benchmarks(adjusted_df: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Check that each benchmarked year sums to its published total, up to floating-point error."""
    return (
        adjusted_df.filter("benchmarked")
        .groupBy(*_SERIES_KEY, F.expr(CALENDAR_YEAR), "annual_usd")
        .agg(
            *named_columns(
                monthly_usd="sum(value_usd)",
                adjusted_usd="sum(adjusted_usd)",
                gross_usd="sum(abs(adjusted_usd) + abs(value_usd))",
            )
        )
        .selectExpr(
            "* EXCEPT (gross_usd)",
            f"IF(abs(adjusted_usd - annual_usd) / gross_usd <= {tolerance}, 'PASS', 'FAIL')"
            " AS result",
        )
    )


def compute_denton_factors(
    years: Sequence[np.ndarray], totals: Sequence[float | None]
) -> np.ndarray:
    """Compute the smoothest monthly factors that scale ``years`` to their non-null ``totals``.

    Factors are parameterised as a free initial value plus first differences. Each difference shifts
    a year's weighted mean factor by the share of that year's value in or after its month, so the
    minimum-norm differences are a linear combination of those shares. This reduces the system to
    one equation per year instead of one per month.
    """
    year_ends = np.cumsum([len(months) for months in years])
    shares, ratios = [], []
    for months, year_end, total in zip(years, year_ends, totals):
        if total is not None:
            suffix_sums = np.cumsum(months[::-1])[::-1]
            pad_width = (year_end - len(months), year_ends[-1] - year_end)
            shares.append(
                np.pad(suffix_sums / suffix_sums[0], pad_width, constant_values=(1, 0))[
                    1:
                ]
            )
            ratios.append(total / suffix_sums[0])
    if not ratios:
        return np.ones(year_ends[-1])
    # Subtract the first year's equation from the others to eliminate the free initial factor.
    shares = np.array(shares)
    ratios = np.array(ratios)
    diffs = np.linalg.lstsq(shares[1:] - shares[0], ratios[1:] - ratios[0])[0]
    return ratios[0] - shares[0] @ diffs + np.append(0, np.cumsum(diffs))


def _compute_factors_batch(series: pa.Array, totals: pa.Array) -> pa.Array:
    years = series.flatten()
    values = years.flatten().field("value").to_numpy()
    months_by_year = iter(np.split(values, np.cumsum(years.value_lengths())))
    factors = [
        compute_denton_factors([next(months_by_year) for _ in targets], targets)
        for targets in totals.to_pylist()
    ]
    return pa.array(factors, pa.list_(pa.float64()))
