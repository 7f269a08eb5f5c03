"""Seasonal profiles: each calendar month's mean relative to the mean of all twelve months.

A month with no reports in a given year is excluded from its mean rather than counted as zero.
"""

from pyspark.sql import DataFrame

from tallyport.analytics.official import bilateral_rows, official_totals
from tallyport.domain import FIRST_YEAR, LAST_PUBLISHED_YEAR
from tallyport.functions.expressions import case_when, named_columns
from tallyport.functions.numbers import safe_divide, rounded_ratio, to_stable_decimal
from tallyport.functions.periods import in_year_range, month_of

# Seasonal index thresholds, in percent of the baseline: PEAK above the first, LOW below the second.
PEAK_INDEX, LOW_INDEX = 110, 90


def _seasonal_profile(monthly_totals: DataFrame, series_keys: list[str]) -> DataFrame:
    def excess_over(threshold: int) -> str:
        """Build SQL with the sign of ``mean - base * threshold / 100``, for a base of any sign."""
        return f"coalesce(sign(base) * ({to_stable_decimal('seasonal_index')} - {threshold}), mean)"

    label = case_when(
        {
            f"{excess_over(PEAK_INDEX)} > 0": "PEAK",
            f"{excess_over(LOW_INDEX)} < 0": "LOW",
        },
        "NORMAL",
    )
    return (
        monthly_totals.selectExpr("*", f"{month_of('date_key')} AS month")
        .groupBy(*series_keys, "month")
        .agg(
            *named_columns(
                total="sum(total)",
                year_count="count(*)",
                mean=safe_divide("sum(total)", "count(*)"),
                least="min(total)",
                greatest="max(total)",
            )
        )
        .selectExpr(
            "*", f"avg(mean) OVER (PARTITION BY {', '.join(series_keys)}) AS base"
        )
        .selectExpr(
            "*",
            f"{safe_divide('mean', 'base', times=100)} AS seasonal_index",
            f"{label} AS season_label",
        )
    )


def seasonality(trade: DataFrame, partner_scope: str = "all") -> DataFrame:
    """Return each flow's seasonal profile. By default, World and partner rows are both summed."""
    monthly_totals = official_totals(
        trade, "flow_key", "date_key", partner_scope=partner_scope
    )
    return _seasonal_profile(monthly_totals, ["flow_key"]).selectExpr(
        "month",
        "flow_key",
        f"{rounded_ratio('total', 'year_count', 0)} AS avg_monthly_value",
        "CAST(least AS DECIMAL(28,0)) AS min_monthly_value",
        "CAST(greatest AS DECIMAL(28,0)) AS max_monthly_value",
        "year_count",
        f"CAST({to_stable_decimal('seasonal_index')} AS DECIMAL(28,2)) AS seasonal_index",
        "season_label",
    )


def product_seasonality(
    trade: DataFrame,
    partners: DataFrame,
    commodities: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_PUBLISHED_YEAR,
) -> DataFrame:
    """Return the unrounded seasonal profile of bilateral trade per product and flow."""
    bilateral_trade = bilateral_rows(
        trade.filter(in_year_range("date_key", first_year, last_year)), partners
    )
    monthly_totals = official_totals(
        bilateral_trade, "commodity_key", "flow_key", "date_key"
    )
    return (
        _seasonal_profile(monthly_totals, ["commodity_key", "flow_key"])
        .join(commodities, "commodity_key")
        .selectExpr(
            "hs6",
            "flow_key",
            "month",
            "year_count",
            "mean AS avg_monthly_value",
            "seasonal_index",
            "season_label",
        )
    )
