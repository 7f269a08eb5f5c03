"""Rollups, cubes and grouping sets over official turnover with partner countries."""

from itertools import combinations

from pyspark.sql import DataFrame

from tallyport.analytics.official import (
    TOTAL_USD,
    bilateral_rows,
    bilateral_totals,
    official_totals,
)
from tallyport.functions.expressions import named_columns
from tallyport.functions.numbers import cast_usd
from tallyport.functions.periods import (
    CALENDAR_YEAR,
    month_label,
    quarter_of,
    year_label,
)
from tallyport.operators.frames import aggregate_grouping_sets, union_by_name

_FTA_STATUS = "IF(has_fta, 'FTA', 'NON_FTA') AS fta_status"
_TOTAL_AND_RECORD_AGGS = {"total_value_usd": TOTAL_USD, "record_count": "sum(records)"}
_TOTAL_AND_PARTNER_AGGS = {
    "total_value_usd": TOTAL_USD,
    "partner_count": "count(DISTINCT partner_key)",
}


def turnover_rollup(trade: DataFrame, partners: DataFrame) -> DataFrame:
    """Roll up turnover by year, partner and flow, with subtotals and a grand total."""
    return (
        bilateral_totals(trade, partners, CALENDAR_YEAR, "flow_key")
        .rollup("calendar_year", "partner_name", "flow_key")
        .agg(
            *named_columns(
                **_TOTAL_AND_RECORD_AGGS,
                is_all_years="int(grouping(calendar_year))",
                is_all_partners="int(grouping(partner_name))",
                is_all_flows="int(grouping(flow_key))",
            )
        )
    )


def region_group_cube(
    trade: DataFrame, partners: DataFrame, commodities: DataFrame
) -> DataFrame:
    """Cube turnover by region, product group and year, with exact partner and product counts.

    Only cells with positive turnover are returned. A cube with two distinct counts would expand
    each input row 24 times. Instead, partners and products are deduplicated at the finest grain,
    expanded into the eight grouping sets, and counted without ``DISTINCT``.
    """
    dimensions = ["region", "commodity_group", "calendar_year"]
    distinct_keys = ["partner_key", "commodity_key"]
    grouping_sets = [
        [*subset, *distinct_keys]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    grouping_id = (
        "4 * grouping(region) + 2 * grouping(commodity_group) + grouping(calendar_year)"
    )
    return (
        bilateral_totals(trade, partners, "commodity_key", CALENDAR_YEAR)
        .join(commodities, "commodity_key")
        .groupingSets(
            [[*dimensions, key] for key in distinct_keys], *dimensions, *distinct_keys
        )
        .agg(*named_columns(total="sum(total)"))
        .groupingSets(grouping_sets, *dimensions, *distinct_keys)
        .agg(*named_columns(total="sum(total)", grouping_level=grouping_id))
        .groupBy(*dimensions, "grouping_level")
        .agg(
            *named_columns(
                total_value_usd=cast_usd(
                    "sum(total) FILTER (WHERE partner_key IS NOT NULL)"
                ),
                partner_count="count(partner_key)",
                commodity_count="count(commodity_key)",
            )
        )
        .filter("total_value_usd > 0")
        .selectExpr("* EXCEPT (grouping_level)", "grouping_level")
    )


def multi_view_totals(
    trade: DataFrame, partners: DataFrame, commodities: DataFrame
) -> DataFrame:
    """Return yearly turnover per flow by partner, product group and region, plus flow totals.

    ``gs_id`` is a bitmask of the rolled-up columns: partner (8), group (4), region (2), year (1).
    """
    totals = bilateral_totals(
        trade, partners, "commodity_key", CALENDAR_YEAR, "flow_key"
    )
    grouping_sets = {
        6: ["partner_name", "calendar_year", "flow_key"],
        10: ["commodity_group", "calendar_year", "flow_key"],
        12: ["region", "calendar_year", "flow_key"],
        15: ["flow_key"],
    }
    return aggregate_grouping_sets(
        totals.join(commodities, "commodity_key"),
        "gs_id",
        grouping_sets,
        total_value_usd=TOTAL_USD,
    ).selectExpr(
        "partner_name",
        "commodity_group",
        "region",
        "calendar_year",
        "flow_key",
        "total_value_usd",
        "gs_id",
    )


def fta_rollup(trade: DataFrame, partners: DataFrame) -> DataFrame:
    """Roll up turnover by year, free-trade agreement status and flow, excluding the home country."""
    foreign_partners = partners.filter("NOT is_home").selectExpr("*", _FTA_STATUS)
    return (
        bilateral_totals(trade, foreign_partners, CALENDAR_YEAR, "flow_key")
        .rollup("calendar_year", "fta_status", "flow_key")
        .agg(
            *named_columns(
                **_TOTAL_AND_PARTNER_AGGS,
                is_total_year="int(grouping(calendar_year))",
                is_total_flow="int(grouping(flow_key))",
            )
        )
    )


def fta_by_year(trade: DataFrame, partners: DataFrame) -> DataFrame:
    """Return yearly turnover and partner counts by current FTA status, across both flows."""
    return (
        bilateral_totals(trade, partners.selectExpr("*", _FTA_STATUS), CALENDAR_YEAR)
        .groupBy("fta_status", "calendar_year")
        .agg(*named_columns(**_TOTAL_AND_PARTNER_AGGS))
    )


def region_subtotals(trade: DataFrame, partners: DataFrame) -> DataFrame:
    """Return turnover per year and flow at sub-region, region and global level."""
    grouping_sets = {
        "SUB_REGION": ["region", "sub_region", "calendar_year", "flow_key"],
        "REGION": ["region", "calendar_year", "flow_key"],
        "GLOBAL": ["calendar_year", "flow_key"],
    }
    totals = bilateral_totals(trade, partners, CALENDAR_YEAR, "flow_key")
    return aggregate_grouping_sets(
        totals, "geo_level", grouping_sets, **_TOTAL_AND_PARTNER_AGGS
    ).selectExpr("geo_level", "* EXCEPT (geo_level)")


def hierarchy_rollup(
    trade: DataFrame, partners: DataFrame, commodities: DataFrame
) -> DataFrame:
    """Roll up each flow's turnover to every node of the time, geography and product hierarchies."""
    matched_trade = bilateral_rows(trade, partners).join(
        commodities, "commodity_key", "left_semi"
    )
    monthly_totals = official_totals(matched_trade, "date_key", "flow_key")
    lane_totals = bilateral_totals(trade, partners, "commodity_key", "flow_key").join(
        commodities, "commodity_key"
    )
    level_cols = ["level_1", "level_2", "level_3"]

    def select_leaves(
        totals: DataFrame, hierarchy: str, *level_exprs: str
    ) -> DataFrame:
        aliased_levels = [
            f"{expr} AS {name}" for expr, name in zip(level_exprs, level_cols)
        ]
        return totals.selectExpr(
            f"'{hierarchy}' AS hierarchy",
            *aliased_levels,
            "flow_key",
            "total",
            "records",
        )

    year = year_label("date_key")
    quarter = f"concat({year}, '-Q', {quarter_of('date_key')})"
    all_leaves = union_by_name(
        select_leaves(monthly_totals, "TIME", year, quarter, month_label("date_key")),
        select_leaves(lane_totals, "GEOGRAPHY", "region", "partner_code", "hs6"),
        select_leaves(lane_totals, "PRODUCT", "left(hs6, 2)", "left(hs6, 4)", "hs6"),
    )
    grouping_sets = {
        depth: ["hierarchy", "flow_key", *level_cols[:depth]] for depth in range(4)
    }
    return aggregate_grouping_sets(
        all_leaves, "depth", grouping_sets, **_TOTAL_AND_RECORD_AGGS
    ).selectExpr("hierarchy", "depth", *level_cols, "flow_key", *_TOTAL_AND_RECORD_AGGS)
