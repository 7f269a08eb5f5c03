"""Evaluate the fixed freight factors against observed markups, and fit new ones from the data."""

from pyspark.sql import DataFrame

from tallyport.domain import DEFAULT_FREIGHT_PCT, EXPORT, LAST_PUBLISHED_YEAR
from tallyport.functions.expressions import named_columns
from tallyport.functions.numbers import safe_divide
from tallyport.functions.periods import in_year_range
from tallyport.reconcile.estimates import routed_cells
from tallyport.warehouse.lookups import LOOKUPS


def compute_asymmetry_by_group(
    trade: DataFrame,
    partners: DataFrame,
    commodities: DataFrame,
    factors: DataFrame | None = None,
) -> DataFrame:
    """Measure how much of the discrepancy in two-sided cells the freight ``factors`` explain.

    The importer's value includes freight and the exporter's does not. Per product group, route
    and flow, ``unexplained_pct`` is the importer's observed markup minus the assumed freight.
    """
    if factors is None:
        factors = LOOKUPS["freight_factor"].frame(trade.sparkSession)
    join_keys = ["commodity_group", "transport_route"]
    return (
        routed_cells(trade, partners, commodities, "inner")
        .groupBy(*join_keys, "flow_key")
        .agg(
            *named_columns(
                cell_count="count(*)",
                exporter_usd=f"sum(IF(flow_key = {EXPORT}, vn_value, mirror_value))",
                importer_usd=f"sum(IF(flow_key = {EXPORT}, mirror_value, vn_value))",
            )
        )
        .join(factors.selectExpr(*join_keys, "factor_pct"), join_keys, "left")
        .selectExpr(
            "* EXCEPT (factor_pct)",
            f"{safe_divide('importer_usd - exporter_usd', 'exporter_usd', times=100)} AS markup_pct",
            f"CAST(coalesce(factor_pct, {DEFAULT_FREIGHT_PCT}) AS DECIMAL(5,2)) AS freight_pct",
            "markup_pct - freight_pct AS unexplained_pct",
        )
    )


def fit_freight_factors(
    trade: DataFrame,
    partners: DataFrame,
    commodities: DataFrame,
    test_year: int = LAST_PUBLISHED_YEAR,
) -> DataFrame:
    """Fit freight factors on two-sided exports before ``test_year`` and evaluate on that year.

    The importer's value includes freight and the exporter's does not, so the least-squares
    factor in log space is the geometric mean of their ratios. A factor's test MSE is the variance
    of the test log ratios plus its squared bias, so a single pass both fits and evaluates.
    """
    is_test = in_year_range("date_key", test_year, test_year)
    eligible_trade = trade.filter(
        f"primary_value_usd > 0 AND date_key < {(test_year + 1) * 100}"
    )
    markup_stats = (
        routed_cells(eligible_trade, partners, commodities, "inner")
        .filter(f"flow_key = {EXPORT}")
        .selectExpr("*", "ln(double(mirror_value) / double(vn_value)) AS markup")
        .groupBy("commodity_group", "transport_route")
        .agg(
            *named_columns(
                train_cells=f"count_if(NOT {is_test})",
                test_cells=f"count_if({is_test})",
                fitted=f"avg(markup) FILTER (WHERE NOT {is_test})",
                test_mean=f"avg(markup) FILTER (WHERE {is_test})",
                test_variance=f"var_pop(markup) FILTER (WHERE {is_test})",
            )
        )
    )
    default_log_markup = f"ln(1 + {DEFAULT_FREIGHT_PCT} / 100)"
    return markup_stats.filter("train_cells > 0").selectExpr(
        "commodity_group",
        "transport_route",
        "train_cells",
        "test_cells",
        "100 * expm1(fitted) AS factor_pct",
        "sqrt(test_variance + pow(test_mean - fitted, 2)) AS test_rmse",
        f"sqrt(test_variance + pow(test_mean - {default_log_markup}, 2)) AS default_rmse",
    )
