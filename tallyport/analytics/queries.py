"""Report entry points that read from ``data_dir``, or from the warehouse in ``work_dir`` if given.

``partner_scope`` is ``all`` (World and partner rows summed together), ``bilateral`` or ``world``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyport.analytics import (
    elasticity,
    families,
    forecast,
    governed,
    macro,
    prices,
    rankings,
    rerouting,
    seasons,
    tariffs,
    trends,
    turnover,
)
from tallyport.operators.frames import observe_metrics, union_by_name
from tallyport.schemas import TRADE_STAR_TABLES
from tallyport.sources.workspace import Workspace, read_tables

_BILATERAL_TABLES = ("fact_trade", "dim_partner")
_TARIFF_TABLES = ("fact_tariff", "dim_partner", "dim_commodity")
_MACRO_TABLES = ("fact_trade", "fact_macro", "dim_partner")
_TRADE_AND_TARIFF_TABLES = ("fact_trade", *_TARIFF_TABLES)


def turnover_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return official turnover by year, partner and flow, with subtotals and a grand total."""
    return turnover.turnover_rollup(
        *read_tables(spark, data_dir, work_dir, *_BILATERAL_TABLES)
    )


def region_group_cube(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return a cube of turnover, partners and products over region, product group and year."""
    return turnover.region_group_cube(
        *read_tables(spark, data_dir, work_dir, *TRADE_STAR_TABLES)
    )


def multi_view_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return turnover for four grouping sets: partner, product group, region and flow only."""
    return turnover.multi_view_totals(
        *read_tables(spark, data_dir, work_dir, *TRADE_STAR_TABLES)
    )


def fta_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return turnover with FTA and non-FTA partners by year and flow, with subtotals."""
    return turnover.fta_rollup(
        *read_tables(spark, data_dir, work_dir, *_BILATERAL_TABLES)
    )


def fta_by_year(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return yearly turnover and partner counts with and without a free-trade agreement."""
    return turnover.fta_by_year(
        *read_tables(spark, data_dir, work_dir, *_BILATERAL_TABLES)
    )


def region_subtotals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return turnover and partner counts by sub-region, region and worldwide, per year and flow."""
    return turnover.region_subtotals(
        *read_tables(spark, data_dir, work_dir, *_BILATERAL_TABLES)
    )


def hierarchy_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return drill-down totals along the time, geography and product hierarchies."""
    return turnover.hierarchy_rollup(
        *read_tables(spark, data_dir, work_dir, *TRADE_STAR_TABLES)
    )


def yoy_growth(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return year-over-year growth per partner and flow."""
    return trends.yoy_growth(
        *read_tables(spark, data_dir, work_dir, *_BILATERAL_TABLES)
    )


def next_year_change(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each partner's yearly trade with the following year's actual value."""
    return trends.next_year_change(
        *read_tables(spark, data_dir, work_dir, *_BILATERAL_TABLES)
    )


def moving_average(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each partner's yearly trade with a centred three-year moving average."""
    return trends.moving_average(
        *read_tables(spark, data_dir, work_dir, *_BILATERAL_TABLES)
    )


def trade_balance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the yearly surplus or deficit with each partner, and whether it improved."""
    return trends.trade_balance(
        *read_tables(spark, data_dir, work_dir, *_BILATERAL_TABLES)
    )


def monthly_growth(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return month-over-month and year-over-year growth per product, with year-to-date totals."""
    return trends.monthly_growth(
        *read_tables(spark, data_dir, work_dir, *_BILATERAL_TABLES)
    )


def top_partners(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, top: int = 5
) -> DataFrame:
    """Return the top partners by export and import value for each year."""
    return rankings.top_partners(
        *read_tables(spark, data_dir, work_dir, *_BILATERAL_TABLES), top
    )


def partner_pareto(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank partners by all-time turnover, with quartile, percentile and cumulative share."""
    return rankings.partner_pareto(
        *read_tables(spark, data_dir, work_dir, *_BILATERAL_TABLES)
    )


def group_rank_shift(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    partner_scope: str = "all",
) -> DataFrame:
    """Return each product group's yearly share and change in rank."""
    tables = read_tables(spark, data_dir, work_dir, "fact_trade", "dim_commodity")
    return rankings.group_rank_shift(*tables, partner_scope)


def top_products(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    top: int = 3,
    partner_scope: str = "all",
) -> DataFrame:
    """Return the top products per product group and year, with their share of the group."""
    tables = read_tables(spark, data_dir, work_dir, "fact_trade", "dim_commodity")
    return rankings.top_products(*tables, top, partner_scope)


def seasonality(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    partner_scope: str = "all",
) -> DataFrame:
    """Return the peak and low calendar months for exports and imports."""
    return seasons.seasonality(
        *read_tables(spark, data_dir, work_dir, "fact_trade"), partner_scope
    )


def product_seasonality(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each product's seasonal profile, for heat maps of peak and low months."""
    return seasons.product_seasonality(
        *read_tables(spark, data_dir, work_dir, *TRADE_STAR_TABLES)
    )


def weighted_tariff(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    combo_code: str | None = None,
) -> DataFrame:
    """Return mean general and preferential tariffs, weighted by tariff line count."""
    tables = read_tables(spark, data_dir, work_dir, *_TARIFF_TABLES)
    return tariffs.weighted_tariff(*tables, combo_code)


def tariff_gap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the home country's general-to-preferential tariff margin per year, partner and product."""
    return tariffs.tariff_gap(*read_tables(spark, data_dir, work_dir, *_TARIFF_TABLES))


def tariff_margin_value(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the potential value of tariff preferences per partner, based on actual imports."""
    tables = read_tables(
        spark, data_dir, work_dir, "fact_trade", "fact_tariff", "dim_partner"
    )
    return tariffs.tariff_margin_value(*tables)


def trade_vs_macro(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    partner_scope: str = "all",
) -> DataFrame:
    """Return yearly official trade with the home country's GDP and exchange rate."""
    tables = read_tables(spark, data_dir, work_dir, *_MACRO_TABLES)
    return macro.trade_vs_macro(*tables, partner_scope)


def market_potential(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each market's GDP and GDP growth, with the home country's exports to it."""
    return macro.market_potential(
        *read_tables(spark, data_dir, work_dir, *_MACRO_TABLES)
    )


def price_volume_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return chained price and volume indices per product group and flow, and the terms of trade."""
    links = prices.yearly_links(
        *read_tables(spark, data_dir, work_dir, *TRADE_STAR_TABLES)
    )
    return prices.chained_indices(links)


def code_families(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group product codes into families whose totals are comparable across the HS code revision."""
    tables = read_tables(spark, data_dir, work_dir, "dim_commodity", "fact_trade")
    return families.code_families(*tables)


def bridge_continuity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return bridged products' yearly totals as mapped and as reported, flagging cutover breaks."""
    tables = read_tables(spark, data_dir, work_dir, "dim_commodity", "fact_trade")
    return families.bridge_continuity(*tables)


def origin_fraud_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return ranked alerts for goods possibly rerouted via the home country to falsify their origin."""
    return rerouting.rerouting_alerts(
        *read_tables(spark, data_dir, work_dir, *_TRADE_AND_TARIFF_TABLES)
    )


def rerouting_with_extra_trade(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute ``origin_fraud_alerts`` on the union of stored trade and extra, unloaded reports."""
    extra_trade, trade, *other_tables = read_tables(
        spark, data_dir, work_dir, "extra_trade", *_TRADE_AND_TARIFF_TABLES
    )
    return rerouting.rerouting_alerts(union_by_name(trade, extra_trade), *other_tables)


def tariff_cut_impact(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the tariff elasticity of official trade and its growth with and without tariff cuts."""
    return elasticity.tariff_cut_impact(
        *read_tables(spark, data_dir, work_dir, *_TRADE_AND_TARIFF_TABLES)
    )


def governed_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    measure: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measure`` by the given keys under the usage rules; defaults to the standard requests."""
    requests = (
        {measure: governed.MeasureRequest(measure, by)}
        if measure
        else governed.STANDARD_REQUESTS
    )
    workspace = Workspace(spark, data_dir, work_dir)
    indicators = workspace.read_or_empty("fact_macro")
    return governed.evaluate_requests(
        *workspace.tables(*_TRADE_AND_TARIFF_TABLES), requests, indicators
    )


def forecast_gap_year(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Forecast monthly World trade for the unpublished year and backtest on the previous year.

    Forecasts are written to a separate table so they are not mistaken for official figures.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    forecasts, backtest_observation = observe_metrics(
        forecast.forecast_world_trade(workspace.read("fact_trade")),
        **forecast.backtest_metrics(),
    )
    workspace.write("forecast_world_trade", forecasts)
    workspace.report("forecast_gap_year", **backtest_observation.get)
    return workspace.read("forecast_world_trade")
