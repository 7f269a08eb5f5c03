"""Home and mirror agreement metrics by partner, region and product group, plus outlier detection."""

from pyspark.sql import DataFrame

from tallyport.domain import FIRST_YEAR, LAST_PUBLISHED_YEAR
from tallyport.functions.expressions import sql_literals, named_columns
from tallyport.functions.numbers import to_millions, percent
from tallyport.functions.periods import CALENDAR_YEAR, in_year_range
from tallyport.reconcile.cells import SIGNED_GAP_PCT, reconcile, get_two_sided_cells

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Iglewicz-Hoaglin modified z-score: the scale factor, and the minimum median absolute deviation
# (MAD) required to compute a score.
_NORMAL_MAD = 0.6745
_MIN_MAD = 1e-6


def asymmetry_by_partner(
    trade: DataFrame,
    partners: DataFrame,
    commodities: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_PUBLISHED_YEAR,
) -> DataFrame:
    """Sum home and mirror values over two-sided cells, by partner and flow.

    ``avg_pct_diff`` is the percentage difference between the sums, not a per-cell average.
    """
    return (
        get_two_sided_cells(
            trade.filter(in_year_range("date_key", first_year, last_year))
        )
        .join(commodities, "commodity_key", "left_semi")
        .groupBy("partner_key", "flow_key")
        .agg(
            *named_columns(
                cells="count(*)", home="sum(vn_value)", mirror="sum(mirror_value)"
            )
        )
        .join(partners, "partner_key")
        .groupBy("partner_name", "flow_key")
        .agg(
            *named_columns(
                total_months_items="sum(cells)",
                total_vn_million_usd=to_millions("sum(home)"),
                total_mirror_million_usd=to_millions("sum(mirror)"),
                avg_pct_diff=percent("sum(mirror) - sum(home)", "sum(home)"),
            )
        )
    )


def build_quality_cube(
    trade: DataFrame, partners: DataFrame, commodities: DataFrame
) -> DataFrame:
    """Count cells per discrepancy level by region and year, with all subtotals."""
    count_exprs = {
        "total_cells": "count(*)",
        "low_count": "count_if(discrepancy_level = 'LOW')",
        "moderate_count": "count_if(discrepancy_level = 'MODERATE')",
        "high_count": "count_if(discrepancy_level = 'HIGH')",
        "missing_count": "count_if(startswith(discrepancy_level, 'MISSING'))",
    }
    return (
        reconcile(trade)
        .join(commodities, "commodity_key", "left_semi")
        .selectExpr("partner_key", CALENDAR_YEAR, "discrepancy_level")
        .groupBy("partner_key", "calendar_year")
        .agg(*named_columns(**count_exprs))
        .join(partners, "partner_key")
        .cube("region", "calendar_year")
        .agg(
            *named_columns(
                **{name: f"sum({name})" for name in count_exprs},
                pct_low=percent("sum(low_count)", "sum(total_cells)", 1, precision=5),
                gs_id="int(grouping_id())",
            )
        )
    )


def compute_discrepancy_quantiles(
    trade: DataFrame, commodities: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate quantiles of the signed percentage difference.

    Uses mergeable sketches with a rank error of ``1 / accuracy``.
    """
    quantiles_expr = f"percentile_approx(gap, array({sql_literals(_QUANTILES.values())}), {accuracy})"
    return (
        get_two_sided_cells(trade)
        .filter("vn_value <> 0")
        .join(commodities, "commodity_key")
        .selectExpr(
            "commodity_group", "flow_key", CALENDAR_YEAR, f"{SIGNED_GAP_PCT} AS gap"
        )
        .groupBy("commodity_group", "flow_key", "calendar_year")
        .agg(*named_columns(cell_count="count(*)", quantiles=quantiles_expr))
        .selectExpr(
            "* EXCEPT (quantiles)",
            *[f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)],
        )
    )


def detect_mirror_anomalies(
    trade: DataFrame, min_pairs: int = 12, threshold: float = 3.5
) -> DataFrame:
    """Find months whose mirror-to-home ratio is an outlier for its lane (partner, product, flow).

    Each lane is scored against its own median, so a constant markup such as freight is not
    flagged. A lane has one cell per month, so exact medians stay cheap as the fact table grows.
    """
    lane_window = "OVER (PARTITION BY commodity_key, partner_key, flow_key)"
    return (
        get_two_sided_cells(trade.filter("primary_value_usd > 0"))
        .selectExpr(
            "date_key",
            "partner_key",
            "commodity_key",
            "flow_key",
            "vn_value",
            "mirror_value",
            "ln(double(mirror_value) / double(vn_value)) AS log_ratio",
        )
        .selectExpr(
            "*",
            f"median(log_ratio) {lane_window} AS lane_median",
            f"count(*) {lane_window} AS pairs",
        )
        .filter(f"pairs >= {min_pairs}")
        .selectExpr("*", f"median(abs(log_ratio - lane_median)) {lane_window} AS mad")
        .filter(f"mad >= {_MIN_MAD}")
        .selectExpr(
            "* EXCEPT (pairs, mad)",
            f"try_divide({_NORMAL_MAD} * (log_ratio - lane_median), mad) AS score",
        )
        .filter(f"abs(score) > {threshold}")
    )
