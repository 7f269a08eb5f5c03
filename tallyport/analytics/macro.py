"""Trade versus macroeconomic indicators. Monthly trade is aggregated to yearly grain before joining."""

from pyspark.sql import DataFrame

from tallyport.analytics.official import official_totals
from tallyport.domain import EXCHANGE_RATE, EXPORT, GDP, HOME, IMPORT
from tallyport.functions.expressions import named_columns
from tallyport.functions.numbers import to_millions, safe_divide
from tallyport.functions.periods import CALENDAR_YEAR
from tallyport.functions.trade import flow_total
from tallyport.warehouse.dimensions import filter_countries


def trade_vs_macro(
    trade: DataFrame, macro: DataFrame, partners: DataFrame, partner_scope: str = "all"
) -> DataFrame:
    """Return the home country's yearly trade, GDP and exchange rate.

    By default, World and partner rows are summed together.
    """
    home_indicators = (
        macro.join(
            partners.filter(f"partner_code = '{HOME}'"), "partner_key", "left_semi"
        )
        .selectExpr("*", CALENDAR_YEAR)
        .groupBy("calendar_year")
        .agg(
            *named_columns(
                gdp_current_usd=f"max(value) FILTER (WHERE indicator_key = {GDP})",
                exchange_rate=f"max(value) FILTER (WHERE indicator_key = {EXCHANGE_RATE})",
            )
        )
    )
    return (
        official_totals(trade, CALENDAR_YEAR, "flow_key", partner_scope=partner_scope)
        .groupBy("calendar_year")
        .agg(
            *named_columns(
                export_mil_usd=to_millions(flow_total("total", EXPORT)),
                import_mil_usd=to_millions(flow_total("total", IMPORT)),
            )
        )
        .join(home_indicators, "calendar_year", "left")
        .selectExpr(
            "*",
            "lag(export_mil_usd) OVER (ORDER BY calendar_year) AS prev_export",
            "lag(gdp_current_usd) OVER (ORDER BY calendar_year) AS prev_gdp",
        )
    )


def market_potential(
    trade: DataFrame, macro: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return each foreign market's GDP and GDP growth, with the home country's exports to it."""
    exports = official_totals(
        trade.filter(f"flow_key = {EXPORT}"), "partner_key", CALENDAR_YEAR
    )
    prev_year_gdp = (
        "max(value) OVER (PARTITION BY partner_key ORDER BY calendar_year "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return (
        macro.filter(f"indicator_key = {GDP} AND value IS NOT NULL")
        .selectExpr("partner_key", CALENDAR_YEAR, "value")
        .selectExpr("*", f"{prev_year_gdp} AS previous")
        .join(filter_countries(partners).filter("NOT is_home"), "partner_key")
        .join(exports, ["partner_key", "calendar_year"], "left")
        .selectExpr(
            "partner_key",
            "partner_name",
            "calendar_year",
            "value AS gdp_usd",
            f"{safe_divide('value - previous', 'previous', times=100)} AS gdp_growth_pct",
            "total AS export_value_usd",
            f"{safe_divide('total', 'value', times=1_000_000)} AS exports_per_million_gdp",
        )
    )
