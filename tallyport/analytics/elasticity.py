"""Tariff elasticity of trade, estimated from year-over-year changes in each trade lane."""

from pyspark.sql import DataFrame

from tallyport.analytics.official import official_totals
from tallyport.domain import (
    EXPORT,
    HOME_GENERAL,
    HOME_PREFERENTIAL,
    IMPORT,
    MARKET_GENERAL,
    MFN,
    PREF,
    WORLD,
)
from tallyport.functions.expressions import named_columns
from tallyport.functions.periods import CALENDAR_YEAR
from tallyport.warehouse.dimensions import filter_countries

# Below this variation in rate changes, the regression slope would be floating-point noise.
_MIN_VARIATION = 1e-12


def tariff_cut_impact(
    trade: DataFrame, tariffs: DataFrame, partners: DataFrame, commodities: DataFrame
) -> DataFrame:
    """Estimate ``elasticity`` and mean growth with and without tariff cuts per product group and flow.

    An observation is a lane (product, partner and flow) in two consecutive years that both have
    positive trade and a rate. Growth is the change in ln(trade), and the elasticity is its
    least-squares slope on the change in ln(1 + rate), with year fixed effects to absorb shocks
    common to all lanes. It measures association, not causation. The slope needs only per-year
    moments, so no rows are collected.
    """
    lane_window = (
        "PARTITION BY commodity_key, partner_key, flow_key ORDER BY calendar_year"
    )
    yearly_stats = (
        _yearly_totals_with_rates(trade, tariffs, partners)
        .selectExpr(
            "*",
            f"lag(struct(calendar_year, total, rate)) OVER ({lane_window}) AS before",
        )
        .filter("before.calendar_year = calendar_year - 1")
        .join(commodities, "commodity_key")
        .selectExpr(
            "*",
            "ln(double(total)) - ln(double(before.total)) AS growth",
            "log1p(double(rate) / 100) - log1p(double(before.rate) / 100) AS price_change",
            "rate < before.rate AS is_cut",
        )
        .groupBy("commodity_group", "flow_key", "calendar_year")
        .agg(
            *named_columns(
                observations="count(*)",
                cuts="count_if(is_cut)",
                after_cuts="sum(growth) FILTER (WHERE is_cut)",
                elsewhere="sum(growth) FILTER (WHERE NOT is_cut)",
                variation="regr_sxx(growth, price_change)",
                covariation="regr_sxy(growth, price_change)",
            )
        )
    )
    return yearly_stats.groupBy("commodity_group", "flow_key").agg(
        *named_columns(
            observation_count="sum(observations)",
            cut_count="sum(cuts)",
            cut_growth="try_divide(sum(after_cuts), sum(cuts))",
            other_growth="try_divide(sum(elsewhere), sum(observations - cuts))",
            elasticity=f"IF(sum(variation) < {_MIN_VARIATION}, NULL,"
            " sum(covariation) / sum(variation))",
        )
    )


def _yearly_totals_with_rates(
    trade: DataFrame, tariffs: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return each lane's positive yearly ``total`` with its lowest applicable tariff ``rate``."""
    rates = tariffs.filter("ad_valorem_pct >= 0").selectExpr(
        "commodity_key",
        "partner_key",
        CALENDAR_YEAR,
        f"IF(combo_code = '{MARKET_GENERAL}', {EXPORT}, {IMPORT}) AS flow_key",
        "combo_code",
        "tariff_type_key",
        "ad_valorem_pct",
    )

    def tariff_filter(combo_code: str, tariff_type: int) -> str:
        return f"combo_code = '{combo_code}' AND tariff_type_key = {tariff_type}"

    join_keys = ["commodity_key", "calendar_year", "flow_key"]
    partner_rates = rates.filter(
        f"{tariff_filter(MARKET_GENERAL, MFN)} OR {tariff_filter(HOME_PREFERENTIAL, PREF)}"
    )
    world_partner = partners.filter(f"partner_code = '{WORLD}'")
    general_rates = rates.filter(tariff_filter(HOME_GENERAL, MFN)).join(
        world_partner, "partner_key", "left_semi"
    )
    partner_join_keys = [*join_keys, "partner_key"]
    return (
        official_totals(
            trade, "commodity_key", "partner_key", "flow_key", CALENDAR_YEAR
        )
        .filter("total > 0")
        .join(filter_countries(partners), "partner_key", "left_semi")
        .join(
            partner_rates.selectExpr(*partner_join_keys, "ad_valorem_pct AS own_rate"),
            partner_join_keys,
            "left",
        )
        .join(
            general_rates.selectExpr(*join_keys, "ad_valorem_pct AS general_rate"),
            join_keys,
            "left",
        )
        .selectExpr(
            *partner_join_keys, "total", "least(own_rate, general_rate) AS rate"
        )
        .filter("rate IS NOT NULL")
    )
