"""Decompose trade growth into price and volume indices.

An *item* is a combination of partner, product and flow, and its price is its value per kilogram.
Each year is compared with the previous year on matched items only, so a shift in the product or
market mix is not mistaken for a price change. The yearly links are then chained.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyport.analytics.official import bilateral_rows
from tallyport.domain import EXPORT, IMPORT
from tallyport.functions.expressions import named_columns
from tallyport.functions.periods import CALENDAR_YEAR
from tallyport.functions.trade import IS_OFFICIAL

_ITEM_KEYS = ["commodity_key", "partner_key", "flow_key"]
_SERIES_KEYS = ["commodity_group", "flow_key"]


def yearly_links(
    trade: DataFrame, partners: DataFrame, commodities: DataFrame
) -> DataFrame:
    """Compute the Fisher ``price_link`` and ``volume_link`` per product group, flow and year.

    Only official reports with a positive value and weight are included. The two links multiply to
    the value growth of the matched items, and both are null in a year with no matched items.
    """
    prev_year_window = f"""OVER (PARTITION BY {", ".join(_ITEM_KEYS)} ORDER BY calendar_year
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    items = (
        bilateral_rows(trade, partners)
        .filter(f"{IS_OFFICIAL} AND primary_value_usd > 0 AND net_wgt_kg > 0")
        .groupBy(*_ITEM_KEYS, F.expr(CALENDAR_YEAR))
        .agg(
            *named_columns(
                usd="double(sum(primary_value_usd))", kg="double(sum(net_wgt_kg))"
            )
        )
        .selectExpr(
            "*",
            f"max(usd) {prev_year_window} AS old_usd",
            f"max(kg) {prev_year_window} AS old_kg",
        )
    )
    matched_usd = "sum(nvl2(old_usd, usd, NULL))"
    return (
        items.join(commodities, "commodity_key")
        .groupBy(*_SERIES_KEYS, "calendar_year")
        .agg(
            *named_columns(
                item_count="count(old_usd)",
                laspeyres="sum(usd / kg * old_kg) / sum(old_usd)",
                paasche=f"{matched_usd} / sum(old_usd / old_kg * kg)",
                growth=f"{matched_usd} / sum(old_usd)",
            )
        )
        .selectExpr(
            "* EXCEPT (laspeyres, paasche, growth)",
            "sqrt(laspeyres * paasche) AS price_link",
            "growth / price_link AS volume_link",
        )
    )


def chained_indices(links: DataFrame) -> DataFrame:
    """Chain ``yearly_links`` by cumulative product, rebasing to 100 wherever a link is missing.

    ``terms_of_trade`` is a group's export price index as a percentage of its import price index.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("calendar_year")
    chain_window = Window.partitionBy(*_SERIES_KEYS, "chain").orderBy("calendar_year")
    index_columns = {
        f"{index_type}_index": 100
        * F.product(F.coalesce(f"{index_type}_link", F.lit(1))).over(chain_window)
        for index_type in ("price", "volume")
    }
    export_index, import_index = (
        f"max(IF(flow_key = {flow}, price_index, NULL))"
        " OVER (PARTITION BY commodity_group, calendar_year)"
        for flow in (EXPORT, IMPORT)
    )
    return (
        links.repartition("commodity_group")
        .withColumn("chain", F.count_if(F.isnull("price_link")).over(series_window))
        .withColumns(index_columns)
        .selectExpr(
            "* EXCEPT (chain)",
            f"100 * {export_index} / {import_index} AS terms_of_trade",
        )
    )
