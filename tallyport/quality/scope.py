"""Warehouse scope recommendations based on annual totals, spot checks and API probes."""

from pyspark.sql import DataFrame

from tallyport.domain import LAST_PUBLISHED_YEAR
from tallyport.functions.expressions import case_when, lookup, named_columns
from tallyport.functions.numbers import format_percent
from tallyport.operators.frames import union_by_name
from tallyport.operators.joins import look_up
from tallyport.quality.annual import get_latest_annual_totals
from tallyport.quality.probes import NEEDS_REVIEW, classify_availability
from tallyport.reconcile.cases import check_cases

# Maps a spot check's discrepancy level to the scope recommendation for its cell.
CASE_RECOMMENDATIONS = {
    "LOW": "CORE_CANDIDATE",
    "MODERATE": "CORE_CANDIDATE_WITH_FLAG",
    "HIGH": "RECONCILIATION_DEMO",
    "MISSING_VN_REPORTED": "MIRROR_FALLBACK_DEMO",
    "MISSING_MIRROR": "VN_REPORTED_ONLY_RISK",
    "NO_DATA_BOTH": "EXCLUDE_OR_RETEST",
    "API_ERROR": "RETRY_REQUIRED",
}


def scope_profile(
    commodities: DataFrame, annual_totals: DataFrame, year: int = LAST_PUBLISHED_YEAR
) -> DataFrame:
    """Check each candidate product and flow for recent trade and expected description keywords."""
    candidates = commodities.selectExpr(
        "hs6",
        "expect_kw",
        """explode(CASE side
            WHEN 'EXPORT' THEN array('X')
            WHEN 'IMPORT' THEN array('M')
            WHEN 'BOTH' THEN array('X', 'M') END) AS flow_code""",
    )
    annual_record = "max(struct(ok, value_usd, nullif(cmd_desc, '') AS description))"
    recent_totals = (
        get_latest_annual_totals(annual_totals.filter(f"year IN ({year - 1}, {year})"))
        .groupBy("hs6", "flow_code")
        .agg(
            *named_columns(
                earlier=f"{annual_record} FILTER (WHERE year < {year})",
                recent=f"{annual_record} FILTER (WHERE year = {year})",
            )
        )
    )
    description = "coalesce(recent.description, earlier.description)"
    keywords = r"split(coalesce(expect_kw, ''), r'(?U)\s+')"
    name_match = case_when(
        {
            f"{description} IS NULL": "NO_DESCRIPTION",
            f"forall({keywords}, word -> contains(lower({description}), word))": "MATCH",
        },
        "RECHECK",
    )
    decision = case_when(
        {
            "NOT earlier.ok OR NOT recent.ok": "API_ERROR",
            "recent.value_usd > 0": "KEEP",
            "earlier.value_usd > 0": "KEEP_FLAG_RECENT_GAP",
        },
        "REPLACE_OR_DROP",
    )
    return candidates.join(recent_totals, ["hs6", "flow_code"], "left").selectExpr(
        "hs6",
        "flow_code",
        f"earlier.value_usd AS value_{year - 1}",
        f"recent.value_usd AS value_{year}",
        f"{description} AS cmd_desc",
        f"{name_match} AS name_match",
        f"{decision} AS decision",
    )


def build_coverage_matrix(
    cases: DataFrame,
    trade: DataFrame,
    probes: DataFrame,
    partners: DataFrame,
    commodities: DataFrame,
) -> DataFrame:
    """Union spot checks and API probe results, each with its status and recommended action.

    A spot check that uses a retired HS code gets the name of the product that code maps to.
    """

    def availability_flag(value_col: str) -> str:
        return f"IF(discrepancy_level <> 'API_ERROR' AND {value_col} IS NOT NULL, 'YES', 'NO')"

    recommendation = lookup("discrepancy_level", CASE_RECOMMENDATIONS, NEEDS_REVIEW)
    commodity_names = (
        commodities.selectExpr(
            "name_en", "hs6 AS own", "posexplode(array(hs6, old_hs6))"
        )
        .groupBy(*named_columns(hs6="col"))
        .agg(*named_columns(commodity_name="min_by(name_en, struct(pos, own))"))
    )
    case_results = look_up(check_cases(cases, trade), commodity_names, ["hs6"]).join(
        partners.select("partner_code", "partner_name"), "partner_code", "left"
    )
    case_results = case_results.selectExpr(
        "'TRADE_MIRROR' AS coverage_area",
        "concat('case ', case_id) AS evidence",
        "discrepancy_level AS coverage_status",
        f"{recommendation} AS scope_recommendation",
        "period AS year_or_month",
        "direction",
        "partner_code",
        "partner_name",
        "hs6",
        "commodity_name",
        f"{availability_flag('vn_value_usd')} AS home_available",
        f"{availability_flag('mirror_value_usd')} AS mirror_available",
        "vn_value_usd",
        "mirror_value_usd",
        "pct_diff_vs_vn",
        f"{format_percent('pct_diff_vs_vn')} AS pct_diff_text",
        "analysis_note AS note",
    )
    return union_by_name(
        case_results,
        classify_availability(probes).withColumnRenamed("test_name", "evidence"),
    )


def count_recommendations(matrix: DataFrame) -> DataFrame:
    """Count coverage matrix rows by area, by status and by recommended action."""
    return (
        matrix.selectExpr(
            "stack(3, 'AREA', coverage_area, 'STATUS', coverage_status, "
            "'ACTION', scope_recommendation) AS (breakdown, member)"
        )
        .groupBy("breakdown", "member")
        .agg(*named_columns(row_count="count(*)"))
    )
