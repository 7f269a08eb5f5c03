"""Compare totals across the HS code revision, by code family and via the old-to-new code bridge."""

from pyspark.sql import DataFrame

from tallyport.analytics.official import official_totals
from tallyport.domain import CUTOVER_YEAR
from tallyport.functions.expressions import named_columns
from tallyport.functions.numbers import safe_divide, cast_usd
from tallyport.functions.periods import CALENDAR_YEAR
from tallyport.functions.trade import IS_BILATERAL, IS_OFFICIAL
from tallyport.operators.components import connected_components
from tallyport.operators.joins import look_up


def code_families(commodities: DataFrame, trade: DataFrame) -> DataFrame:
    """Assign each product to a family: the connected component of codes linked by splits and merges."""
    edges = commodities.selectExpr(
        "hs6 AS a", "explode(array_append(coalesce(split_from, array()), old_hs6)) AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "hs6")
    members = commodities.join(components, "hs6", "left").selectExpr(
        "hs6", "commodity_key", "coalesce(component, hs6) AS component"
    )
    families = (
        members.join(
            official_totals(trade, "commodity_key", partner_scope="world"),
            "commodity_key",
            "left",
        )
        .groupBy("component")
        .agg(
            *named_columns(
                family_code="min(hs6)",
                family_size="count(*)",
                family_world_usd=cast_usd("coalesce(sum(total), 0)"),
            )
        )
    )
    return look_up(members, families, ["component"]).drop("component", "commodity_key")


def bridge_continuity(
    commodities: DataFrame,
    trade: DataFrame,
    cutover_year: int = CUTOVER_YEAR,
    max_step: float = 2,
) -> DataFrame:
    """Return yearly World totals of bridged products, as mapped and under the current code only.

    ``step`` is the ratio of a year's monthly mean to the previous year's. A rise or fall by more
    than a factor of ``max_step`` in the cutover year suggests that the codes cover different goods.
    """
    series_window = "PARTITION BY hs6, flow_key ORDER BY calendar_year"
    step_expr = safe_divide(
        "as_mapped_usd * before.month_count", "before.as_mapped_usd * month_count"
    )
    return (
        trade.filter(f"{IS_OFFICIAL} AND NOT {IS_BILATERAL}")
        .join(commodities.filter("old_hs6 IS NOT NULL"), "commodity_key")
        .selectExpr("*", CALENDAR_YEAR)
        .groupBy("hs6", "old_hs6", "flow_key", "calendar_year")
        .agg(
            *named_columns(
                month_count="count(DISTINCT date_key)",
                as_mapped_usd="sum(primary_value_usd)",
                as_reported_usd="sum(primary_value_usd) FILTER (WHERE hs6_reported = hs6)",
            )
        )
        .selectExpr(
            "*",
            f"max((as_mapped_usd, month_count)) OVER ({series_window} "
            "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS before",
        )
        .selectExpr(
            "* EXCEPT (before)",
            f"{step_expr} AS step",
            f"(calendar_year = {cutover_year} AND step NOT BETWEEN 1 / {max_step} AND {max_step})"
            " IS TRUE AS is_break",
        )
    )
