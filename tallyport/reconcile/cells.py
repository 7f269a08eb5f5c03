"""Join home-country reports to the partners' mirror reports.

A *cell* is one month, partner, product and flow, from the home country's perspective. The fact
table has at most one report per cell and side, so the join is one-to-one with no key skew.
"""

from pyspark.sql import DataFrame

from tallyport.domain import DISCREPANCY_THRESHOLDS
from tallyport.functions.expressions import case_when
from tallyport.functions.numbers import safe_divide, cast_usd
from tallyport.functions.trade import (
    IS_BILATERAL,
    IS_MIRROR,
    IS_OFFICIAL,
    discrepancy_level,
    opposite_flow,
)
from tallyport.schemas import CELL_KEY

RECONCILIATION_VIEW = "trade_reconciliation"

SIGNED_GAP_PCT = safe_divide("mirror_value - vn_value", "vn_value", times=100)

_NOTES = {
    "vn_value IS NULL": "Home has not published this cell; only the partner's figure exists",
    "mirror_value IS NULL": "The partner has not reported this cell; only home's figure exists",
    "vn_value = 0": "Home reports zero; check the direction and the unit before use",
}


def exclude_world_totals(trade: DataFrame) -> DataFrame:
    """Filter out the home country's World totals, which have no mirror reports."""
    return trade.filter(f"{IS_MIRROR} OR {IS_BILATERAL}")


def match_reports(trade: DataFrame, how: str = "full_outer") -> DataFrame:
    """Join home and mirror reports into one row per cell with ``vn_value`` and ``mirror_value``.

    An ``inner`` join keeps only two-sided cells.
    """
    home = trade.filter(IS_OFFICIAL).selectExpr(
        *CELL_KEY, "primary_value_usd AS vn_value"
    )
    mirror = trade.filter(IS_MIRROR).selectExpr(
        "commodity_key",
        "partner_key",
        "date_key",
        f"{opposite_flow('flow_key')} AS flow_key",
        "primary_value_usd AS mirror_value",
        "is_reported AS mirror_is_reported",
        "mirror_role",
    )
    return home.join(mirror.hint("merge"), CELL_KEY, how)


def get_two_sided_cells(trade: DataFrame) -> DataFrame:
    """Return the bilateral cells that both countries reported."""
    return match_reports(exclude_world_totals(trade), "inner")


def reconcile(
    trade: DataFrame, thresholds: tuple[float, float] = DISCREPANCY_THRESHOLDS
) -> DataFrame:
    """Return every bilateral cell with its home-mirror discrepancy, graded by ``thresholds``."""
    return grade_cells(match_reports(exclude_world_totals(trade)), thresholds)


def grade_cells(
    cells: DataFrame, thresholds: tuple[float, float] = DISCREPANCY_THRESHOLDS
) -> DataFrame:
    """Add value differences, a discrepancy level and a note to the output of ``match_reports``."""
    return cells.selectExpr(
        "date_key",
        "partner_key",
        "commodity_key",
        "flow_key",
        "vn_value",
        "mirror_value",
        "mirror_is_reported",
        "mirror_role",
        f"{cast_usd('abs(coalesce(mirror_value, 0) - coalesce(vn_value, 0))')} AS abs_diff_usd",
        f"{SIGNED_GAP_PCT} AS pct_diff_vs_vn",
        f"{discrepancy_level('vn_value', 'mirror_value', thresholds)} AS discrepancy_level",
        f"{case_when(_NOTES)} AS reconciliation_note",
    )
