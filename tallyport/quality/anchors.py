"""Validation against anchors: reference values recorded in earlier spot checks and API probes."""

from pyspark.sql import DataFrame

from tallyport.domain import FLOW_CODES
from tallyport.functions.expressions import case_when, lookup, named_columns
from tallyport.functions.numbers import finite_double, number, cast_usd
from tallyport.functions.text import has_digits
from tallyport.functions.trade import IS_MIRROR, direction_to_flow_key, opposite_flow
from tallyport.operators.joins import look_up, look_up_few
from tallyport.quality.probes import sample_field_expr
from tallyport.reconcile.cases import join_reports
from tallyport.staging.landing import COUNTERPARTY_EXPR, IS_MIRROR_LINE, trim_fields

_TARIFF_URL_PATTERN = (
    "reporter/([0-9]+)/partner/([0-9]+)/product/([0-9]+)/year/([0-9]{4})"
)


def check_cell_anchors(
    trade: DataFrame, cases: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Check that the stored mirror value of each spot-checked cell still matches its anchor."""
    anchored_cases = cases.filter("mirror_anchor_usd IS NOT NULL")
    return join_reports(anchored_cases, trade.filter(IS_MIRROR)).selectExpr(
        "'V5' AS check_id",
        "string(case_id) AS check_name",
        "mirror_anchor_usd AS expected",
        f"{cast_usd('coalesce(mirror.value, 0)')} AS actual",
        f"IF(abs(mirror.value - mirror_anchor_usd) <= {tolerance}, 'PASS', 'FAIL') AS result",
    )


def validate_trade(
    cases: DataFrame, landing: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare each home and mirror anchor with the last staged row for its cell, as reported."""
    join_keys = ["hs6", "partner_code", "period", "flow_code", "side"]
    home_flow = lookup("flow_key", FLOW_CODES)
    partner_flow = lookup(opposite_flow("flow_key"), FLOW_CODES)
    anchors = (
        cases.selectExpr("*", f"{direction_to_flow_key('direction')} AS flow_key")
        .selectExpr(
            "*",
            f"stack(2, 'HOME', {home_flow}, vn_anchor_usd, 'MIRROR', {partner_flow}, "
            "mirror_anchor_usd) AS (side, flow_code, anchor_usd)",
        )
        .filter("flow_key IS NOT NULL AND anchor_usd IS NOT NULL")
    )
    staged = (
        trim_fields(landing)
        .selectExpr(
            "* EXCEPT (partner_code)",
            f"{COUNTERPARTY_EXPR} AS partner_code",
            f"IF({IS_MIRROR_LINE}, 'MIRROR', 'HOME') AS side",
        )
        .groupBy(*join_keys)
        .agg(*named_columns(staged_usd=number("max_by(primary_value_usd, line_id)")))
    )
    status = case_when(
        {
            "staged_usd IS NULL AND side = 'HOME'": "MISSING_IN_EXTRACT",
            "staged_usd IS NULL": "MISSING_IN_MIRROR",
            f"abs(staged_usd - anchor_usd) <= {tolerance}": "MATCH",
        },
        "MISMATCH",
    )
    return look_up_few(anchors, staged, join_keys).selectExpr(
        "case_id", "side", "anchor_usd", "staged_usd", f"{status} AS status"
    )


def validate_tariffs(
    probes: DataFrame, staged: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare each probed tariff rate with the staged rate for the latest nomenclature."""
    join_keys = ["reporter_code", "partner_code", "hs6", "year", "tariff_type"]

    def extract_from_url(group: int) -> str:
        return f"regexp_extract(url, '{_TARIFF_URL_PATTERN}', {group})"

    anchors = (
        probes.filter(f"url RLIKE '{_TARIFF_URL_PATTERN}'")
        .selectExpr(
            f"{extract_from_url(1)} AS reporter_code",
            f"{extract_from_url(2)} AS partner_code",
            f"{extract_from_url(3)} AS hs6",
            f"try_cast({extract_from_url(4)} AS INT) AS year",
            f"{sample_field_expr('obs.TARIFFTYPE')} AS tariff_type",
            f"{number(sample_field_expr('obs.OBS_VALUE'), 'DECIMAL(9,4)')} AS anchor_pct",
        )
        .filter("anchor_pct IS NOT NULL")
    )
    staged_rates = staged.groupBy(*join_keys).agg(
        *named_columns(staged_pct="max((nomenclature, rate_pct)).rate_pct")
    )
    status = case_when(
        {
            "staged_pct IS NULL": "MISSING",
            f"abs(staged_pct - anchor_pct) <= {tolerance}": "MATCH",
        },
        "MISMATCH",
    )
    return look_up(anchors, staged_rates, join_keys).selectExpr(
        "*", f"{status} AS status"
    )


def validate_macro(
    probes: DataFrame, staged: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare each probed macro value with the staged value, reporting drift as a revision."""
    join_keys = ["country_iso3", "indicator", "year"]
    date_expr = sample_field_expr("date")
    anchors = (
        probes.filter("feed = 'macro'")
        .selectExpr(
            f"{sample_field_expr('countryiso3code')} AS country_iso3",
            f"{sample_field_expr('indicator')} AS indicator",
            f"IF({has_digits(date_expr, 4)}, try_cast({date_expr} AS INT), NULL) AS year",
            f"nullif({finite_double(sample_field_expr('value'))}, 0) AS anchor_value",
        )
        .dropna()
    )
    staged_values = staged.groupBy(*join_keys).agg(
        *named_columns(staged_value="max(value)")
    )
    status = case_when(
        {"staged_value IS NULL": "MISSING", f"rel_diff <= {tolerance}": "MATCH"},
        "WARN_REVISION",
    )
    return look_up(anchors, staged_values, join_keys).selectExpr(
        "*",
        "abs(staged_value - anchor_value) / abs(anchor_value) AS rel_diff",
        f"{status} AS status",
    )
