"""Rankings of partners, product groups and products by trade value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.analytics.official import (
    TOTAL_USD,
    bilateral_totals,
    official_totals,
    yearly_by_partner,
)
from tallyport.functions.expressions import case_when, named_columns
from tallyport.functions.numbers import to_millions, percent, rounded_ratio, cast_usd
from tallyport.functions.periods import CALENDAR_YEAR


def top_partners(trade: DataFrame, partners: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top partners per year and flow. Ties share a rank and are all included."""
    rank_window = (
        "OVER (PARTITION BY calendar_year, flow_key ORDER BY total_value_usd DESC)"
    )
    return (
        yearly_by_partner(trade, partners)
        .selectExpr(
            "*",
            f"rank() {rank_window} AS rank_in_year",
            f"dense_rank() {rank_window} AS dense_rank_in_year",
        )
        .filter(f"rank_in_year <= {top_n}")
    )


def partner_pareto(trade: DataFrame, partners: DataFrame) -> DataFrame:
    """Rank partners by all-time turnover. The unpartitioned windows only process one row per country."""
    descending_window = "OVER (ORDER BY total_value_usd DESC, partner_name)"
    return (
        bilateral_totals(trade, partners)
        .groupBy("partner_name")
        .agg(*named_columns(total_value_usd=TOTAL_USD))
        .selectExpr(
            "*",
            f"ntile(4) {descending_window} AS quartile",
            f"sum(total_value_usd) {descending_window} AS running",
            "rank() OVER (ORDER BY total_value_usd) - 1 AS smaller",
            "count(*) OVER () - 1 AS others",
            "sum(total_value_usd) OVER () AS overall",
        )
        .selectExpr(
            "partner_name",
            "total_value_usd",
            "quartile",
            f"{rounded_ratio('smaller', 'greatest(others, 1)', 4, precision=5)} AS percentile_rank",
            f"{cast_usd('running')} AS cumulative_value_usd",
            f"{percent('running', 'overall')} AS cumulative_pct",
        )
    )


def _yearly_by_product(
    trade: DataFrame, commodities: DataFrame, partner_scope: str
) -> DataFrame:
    totals = official_totals(
        trade, "commodity_key", CALENDAR_YEAR, partner_scope=partner_scope
    )
    return totals.join(commodities, "commodity_key")


def group_rank_shift(
    trade: DataFrame, commodities: DataFrame, partner_scope: str = "all"
) -> DataFrame:
    """Return each product group's yearly share and rank.

    By default, World and partner rows are summed together.
    """
    year_partition = "PARTITION BY calendar_year"
    prev_rank = (
        "lag(group_rank) OVER (PARTITION BY commodity_group ORDER BY calendar_year)"
    )
    trend = case_when(
        {f"group_rank < {prev_rank}": "UP", f"group_rank > {prev_rank}": "DOWN"}, "SAME"
    )
    return (
        _yearly_by_product(trade, commodities, partner_scope)
        .groupBy("calendar_year", "commodity_group")
        .agg(*named_columns(total=TOTAL_USD))
        .selectExpr(
            "calendar_year",
            "commodity_group",
            f"{to_millions('total')} AS value_mil_usd",
            f"{percent('total', f'sum(total) OVER ({year_partition})')} AS market_share_pct",
            f"rank() OVER ({year_partition} ORDER BY total DESC) AS group_rank",
        )
        .selectExpr("*", f"{prev_rank} AS prev_year_rank", f"{trend} AS rank_trend")
    )


def top_products(
    trade: DataFrame, commodities: DataFrame, top_n: int = 3, partner_scope: str = "all"
) -> DataFrame:
    """Return the top products per group and year.

    By default, World and partner rows are summed together. Groups are skewed: one may hold a
    third of all products. Group totals therefore use an aggregate rather than a window, which lets
    Spark apply the top-N limit to each partition before the shuffle.
    """
    product_totals = _yearly_by_product(trade, commodities, partner_scope)
    group_totals = (
        product_totals.selectExpr(
            "calendar_year AS group_year", "commodity_group AS group_name", "total"
        )
        .groupBy("group_year", "group_name")
        .agg(*named_columns(group_total=TOTAL_USD))
    )
    rank_window = "PARTITION BY calendar_year, commodity_group ORDER BY total DESC, hs6"
    return (
        product_totals.selectExpr("*", f"row_number() OVER ({rank_window}) AS rn")
        .filter(f"rn <= {top_n}")
        .join(
            group_totals,
            F.expr("calendar_year <=> group_year AND commodity_group <=> group_name"),
        )
        .selectExpr(
            "calendar_year",
            "commodity_group",
            "hs6",
            "name_en AS commodity_name",
            "total AS hs6_value_usd",
            "group_total",
            f"{percent('total', 'group_total')} AS pct_in_group",
            "rn",
        )
    )
