"""Spot checks of home and mirror values for selected cells, identified by their reported codes."""

from pyspark.sql import DataFrame

from tallyport.domain import EXPORT, FLOW_NAMES
from tallyport.functions.expressions import case_when, lookup, named_columns
from tallyport.functions.numbers import safe_divide, cast_usd
from tallyport.functions.trade import (
    HOME_FLOW,
    IS_MIRROR,
    IS_OFFICIAL,
    direction_to_flow_key,
    discrepancy_level,
)
from tallyport.operators.joins import look_up_few

_CASE_CELL_KEY = ["hs6", "partner_code", "date_key", "flow_key"]

_HIGHER_SIDE_NOTES = {
    "api_ok IS NOT TRUE": "A fetch failed; run the case again.",
    "home IS NULL AND mirror IS NULL": "Neither side has a figure.",
    "home IS NULL": "Only the partner has a figure.",
    "mirror IS NULL": "Only home has a figure.",
    "mirror.value > home.value": "The partner's figure is higher.",
    "mirror.value < home.value": "Home's figure is higher.",
}
_EXPECTED_PATTERN_NOTES = {
    "api_ok IS NOT TRUE OR home IS NULL OR mirror IS NULL": None,
    f"flow_key = {EXPORT}": "On exports the partner adds freight, so it tends to report more.",
}


def find_invalid_direction_cases(cases: DataFrame) -> DataFrame:
    """Return cases that cannot be checked because their direction is not ``EXPORT`` or ``IMPORT``."""
    return cases.filter(f"{direction_to_flow_key('direction')} IS NULL")


def join_reports(cases: DataFrame, trade: DataFrame) -> DataFrame:
    """Join cases with a valid direction to their ``home`` and ``mirror`` reports.

    Each report is a struct of ``value`` and ``weight``. The fact table is reduced to one row per
    requested cell first, so duplicate cases do not cause join fan-out.
    """
    valid_cases = cases.selectExpr(
        "*",
        f"{direction_to_flow_key('direction')} AS flow_key",
        "IF(string(try_cast(period AS INT)) = period, try_cast(period AS INT), NULL) AS date_key",
    ).filter("flow_key IS NOT NULL")
    latest_report = (
        "max_by(struct(primary_value_usd AS value, net_wgt_kg AS weight), trade_key)"
    )
    reports = (
        trade.selectExpr(
            "hs6_reported AS hs6",
            f"IF({IS_OFFICIAL}, partner_code_src, reporter_code) AS partner_code",
            "date_key",
            f"{HOME_FLOW} AS flow_key",
            "perspective_key",
            "trade_key",
            "primary_value_usd",
            "net_wgt_kg",
        )
        .groupBy(*_CASE_CELL_KEY)
        .agg(
            *named_columns(
                home=f"{latest_report} FILTER (WHERE {IS_OFFICIAL})",
                mirror=f"{latest_report} FILTER (WHERE {IS_MIRROR})",
            )
        )
    )
    return look_up_few(valid_cases, reports, _CASE_CELL_KEY)


def check_cases(cases: DataFrame, trade: DataFrame) -> DataFrame:
    """Return each valid case with its value and weight differences, discrepancy level and note."""
    level_expr = f"""CASE
        WHEN api_ok IS NOT TRUE THEN 'API_ERROR'
        WHEN home IS NULL AND mirror IS NULL THEN 'NO_DATA_BOTH'
        WHEN home.value = 0 AND mirror IS NOT NULL THEN 'HAS_DATA_BUT_CANNOT_COMPARE'
        ELSE {discrepancy_level("home.value", "mirror.value")} END"""
    higher_side_note = case_when(_HIGHER_SIDE_NOTES, "The figures are equal.")
    pattern_note = case_when(
        _EXPECTED_PATTERN_NOTES,
        "On imports home adds freight, so it tends to report more.",
    )
    value_diff = "mirror.value - home.value"
    weight_diff = "mirror.weight - home.weight"

    def abs_pct_diff(diff: str, base: str) -> str:
        return safe_divide(f"abs({diff})", f"abs({base})", times=100)

    return join_reports(cases, trade).selectExpr(
        "case_id",
        f"{lookup('flow_key', FLOW_NAMES)} AS direction",
        "period",
        "partner_code",
        "hs6",
        "home.value AS vn_value_usd",
        "mirror.value AS mirror_value_usd",
        f"{cast_usd(value_diff)} AS value_diff",
        f"{abs_pct_diff(value_diff, 'home.value')} AS pct_diff_vs_vn",
        f"{abs_pct_diff(value_diff, 'greatest(abs(home.value), abs(mirror.value))')} AS pct_diff_vs_max",
        f"{cast_usd(weight_diff)} AS net_wgt_diff",
        f"{abs_pct_diff(weight_diff, 'home.weight')} AS pct_net_wgt_diff_vs_vn",
        f"{level_expr} AS discrepancy_level",
        f"concat_ws(' ', {higher_side_note}, {pattern_note}) AS analysis_note",
    )
