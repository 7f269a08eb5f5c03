"""Validation of monthly World values against the home country's published annual totals."""

from pyspark.sql import DataFrame

from tallyport.analytics.official import official_totals
from tallyport.domain import EXPORT, FLOW_CODES, IMPORT, LAST_PUBLISHED_YEAR, WORLD
from tallyport.functions.expressions import case_when, lookup, named_columns, is_in
from tallyport.functions.numbers import number, safe_divide, cast_usd
from tallyport.functions.periods import (
    CALENDAR_YEAR,
    in_year_range,
    is_valid_period,
    period_year,
)
from tallyport.functions.trade import is_product_code
from tallyport.operators.winners import greatest_per_key
from tallyport.staging.landing import trim_fields

_SERIES_YEAR_KEY = ["hs6", "flow_code", "year"]


def get_latest_annual_totals(annual_totals: DataFrame) -> DataFrame:
    """Return the most recently fetched annual total for each product, flow and year."""
    order_by = ["fetched_at", "ok", "value_usd", "cmd_desc"]
    return greatest_per_key(annual_totals, _SERIES_YEAR_KEY, order_by)


def get_published_totals(annual_totals: DataFrame, year: int) -> DataFrame:
    """Return the totals for ``year`` whose latest fetch succeeded with a non-null value."""
    latest_totals = get_latest_annual_totals(annual_totals.filter(f"year = {year}"))
    return latest_totals.filter("ok AND value_usd IS NOT NULL")


def _select_core_values(landing: DataFrame) -> DataFrame:
    """Select core file values for valid months, keeping duplicates so checks can detect them."""
    return (
        trim_fields(landing.filter("staging_file = 'core'"))
        .filter(is_valid_period("period"))
        .selectExpr(
            "hs6",
            "flow_code",
            f"{period_year('period')} AS year",
            f"partner_code <=> '{WORLD}' AS is_world",
            f"{number('primary_value_usd')} AS value",
        )
    )


def check_annual_anchors(
    trade: DataFrame, annual_totals: DataFrame, year: int = LAST_PUBLISHED_YEAR
) -> DataFrame:
    """Check that stored monthly World values sum to each published ``year`` total within 0.01%."""
    monthly_sums = official_totals(
        trade.filter(in_year_range("date_key", year, year)),
        "hs6_reported AS hs6",
        "flow_key",
        partner_scope="world",
    )
    return (
        get_published_totals(annual_totals, year)
        .selectExpr(
            "*",
            f"IF(flow_code = '{FLOW_CODES[EXPORT]}', {EXPORT}, {IMPORT}) AS flow_key",
        )
        .join(monthly_sums, ["hs6", "flow_key"], "left")
        .selectExpr(
            "'V4' AS check_id",
            "concat(flow_code, '/', hs6) AS check_name",
            "value_usd AS expected",
            f"{cast_usd('coalesce(total, 0)')} AS actual",
            "IF(abs(total - value_usd) <= abs(value_usd) * 0.0001, 'PASS', 'FAIL') AS result",
        )
    )


def compare_annual_to_monthly(annual_totals: DataFrame, trade: DataFrame) -> DataFrame:
    """Compare each published annual total with the sum of its stored monthly World values."""
    world_totals = official_totals(
        trade, "hs6_reported", "flow_key", CALENDAR_YEAR, partner_scope="world"
    )
    monthly_sums = world_totals.selectExpr(
        "hs6_reported AS hs6",
        f"{lookup('flow_key', FLOW_CODES)} AS flow_code",
        "calendar_year AS year",
        "total AS monthly_usd",
    )
    return _compare_with_annual(monthly_sums, annual_totals, "full_outer")


def compare_annual_to_staged(annual_totals: DataFrame, staged: DataFrame) -> DataFrame:
    """Compare the sums of newly staged monthly World values with the published annual totals."""
    monthly_sums = (
        staged.filter("is_aggregate_partner AND month BETWEEN 1 AND 12")
        .groupBy(*_SERIES_YEAR_KEY)
        .agg(*named_columns(monthly_usd="sum(primary_value_usd)"))
    )
    return _compare_with_annual(monthly_sums, annual_totals, "left")


def _compare_with_annual(
    monthly_sums: DataFrame, annual_totals: DataFrame, how: str
) -> DataFrame:
    """Classify differences. Annual totals are revised independently, so mismatches only warn."""
    annual = get_latest_annual_totals(annual_totals).selectExpr(
        *_SERIES_YEAR_KEY, "IF(ok, value_usd, NULL) AS annual_usd"
    )
    status = case_when(
        {
            "annual_usd IS NULL AND coalesce(monthly_usd, 0) = 0": "NO_DATA",
            "diff_usd IS NULL": "WARN_PARTIAL",
            "abs(diff_usd) <= 0.01": "MATCH",
        },
        "WARN_MISMATCH",
    )
    tier = case_when(
        {
            "diff_usd IS NULL": None,
            "abs(diff_usd) <= 0.01": "MATCH",
            "abs(diff_usd) <= 1": "ROUNDING",
        },
        "SOURCE_LEVEL_DIFF",
    )
    return monthly_sums.join(annual, _SERIES_YEAR_KEY, how).selectExpr(
        *_SERIES_YEAR_KEY,
        "annual_usd",
        "monthly_usd",
        f"{cast_usd('annual_usd - monthly_usd')} AS diff_usd",
        f"{status} AS status",
        f"{tier} AS tier",
        "(abs(diff_usd) > 1 AND abs(diff_usd) * 100 > abs(annual_usd)) IS TRUE AS flagged",
    )


def anchor_bands(
    landing: DataFrame, annual_totals: DataFrame, year: int = LAST_PUBLISHED_YEAR
) -> DataFrame:
    """Grade the summed World landing values for ``year`` against each positive published total."""
    monthly_sums = (
        _select_core_values(landing)
        .filter(f"is_world AND year = {year}")
        .groupBy("hs6", "flow_code")
        .agg(*named_columns(sum_months="sum(value)"))
    )
    abs_diff = "abs(nullif(sum_months, 0) - value_usd)"
    status = case_when(
        {
            f"{abs_diff} IS NULL": "MISSING",
            f"{abs_diff} <= value_usd * 0.005": "MATCH",
            f"{abs_diff} <= value_usd * 0.02": "CLOSE",
        },
        "SOURCE_DIFF",
    )
    return (
        get_published_totals(annual_totals, year)
        .filter("value_usd > 0")
        .join(monthly_sums, ["hs6", "flow_code"], "left")
        .selectExpr(
            "hs6",
            "flow_code",
            "value_usd AS anchor",
            "sum_months",
            f"{safe_divide(abs_diff, 'value_usd')} AS rel_diff",
            f"{status} AS status",
        )
    )


def world_containment(landing: DataFrame, max_ratio: float = 1.02) -> DataFrame:
    """Find product-years whose partner values sum to over ``max_ratio`` times the World total."""
    return (
        _select_core_values(landing)
        .groupBy(*_SERIES_YEAR_KEY)
        .agg(
            *named_columns(
                world_usd="sum(value) FILTER (WHERE is_world)",
                partners_usd="sum(value) FILTER (WHERE NOT is_world)",
            )
        )
        .filter(
            f"{is_product_code('hs6')} AND {is_in('flow_code', FLOW_CODES.values())}"
            f" AND world_usd > 0 AND partners_usd > world_usd * {max_ratio}"
        )
        .selectExpr("*", f"{safe_divide('partners_usd', 'world_usd')} AS ratio")
    )
