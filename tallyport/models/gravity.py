"""Gravity model of the home country's trade against partner GDP and exchange rates.

Expected trade is ``exp(lane effect + product-year effect + b * ln(indicators))``. Lane fixed
effects absorb distance and historical ties; product-year fixed effects absorb world prices and
domestic conditions. The coefficients therefore measure how trade with a partner responds to that
partner's own indicators. Poisson regression retains the zero-trade years that a log-linear
regression would drop.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyport.analytics.official import official_totals
from tallyport.domain import EXCHANGE_RATE, FIRST_YEAR, GDP, LAST_PUBLISHED_YEAR
from tallyport.functions.expressions import named_columns
from tallyport.functions.periods import CALENDAR_YEAR, in_year_range
from tallyport.models.poisson_panels import PoissonFit, fit_poisson
from tallyport.operators.frames import empty_table, inline_table
from tallyport.operators.joins import look_up
from tallyport.warehouse.dimensions import filter_countries

INDICATORS = (GDP, EXCHANGE_RATE)
_RESULT_SCHEMA = """flow_key int, indicator_key int, elasticity double, std_error double,
    observation_count bigint, zero_count bigint, partner_count bigint"""


def fit_elasticities(
    trade: DataFrame,
    macro: DataFrame,
    partners: DataFrame,
    indicators: Sequence[int] = INDICATORS,
    year_range: tuple[int, int] = (FIRST_YEAR, LAST_PUBLISHED_YEAR),
) -> dict[int, PoissonFit]:
    """Fit one model per flow that has observations, with standard errors clustered by partner.

    Each foreign country's lane has an observation for every year in which all of the partner's
    ``indicators`` are positive. Trade is 0 if that year has no official rows or they sum to a
    negative value. Each product is processed within one task and has at most one lane per country.
    """
    regressor_exprs = {
        f"x{key}": f"max(IF(indicator_key = {key}, ln(value), NULL))"
        for key in indicators
    }
    partner_indicators = (
        macro.filter(f"{in_year_range('date_key', *year_range)} AND value > 0")
        .join(
            filter_countries(partners).filter("NOT is_home"), "partner_key", "left_semi"
        )
        .selectExpr("*", CALENDAR_YEAR)
        .groupBy("partner_key", "calendar_year")
        .agg(*named_columns(**regressor_exprs))
        .dropna()
    )
    lanes = (
        official_totals(
            trade.filter(in_year_range("date_key", *year_range)),
            "flow_key",
            "commodity_key",
            "partner_key",
            CALENDAR_YEAR,
        )
        .groupBy("flow_key", "commodity_key", "partner_key")
        .agg(
            *named_columns(
                totals="map_from_entries(collect_list(struct(calendar_year, total)))"
            )
        )
    )
    observations = (
        look_up(lanes, partner_indicators, ["partner_key"])
        .filter("calendar_year IS NOT NULL")
        .selectExpr(
            "flow_key AS model",
            "commodity_key AS panel",
            "partner_key AS unit",
            "calendar_year AS period",
            "greatest(try_element_at(totals, calendar_year), 0) AS y",
            *regressor_exprs,
        )
    )
    return fit_poisson(observations, list(regressor_exprs))


def build_elasticity_table(
    spark: SparkSession,
    fits: Mapping[int, PoissonFit],
    indicators: Sequence[int] = INDICATORS,
) -> DataFrame:
    """Return one row per flow and indicator. Estimates are null unless identified and finite."""
    nulls = [None] * len(indicators)
    rows = [
        (flow, *estimate, fit.observations, fit.zeros, fit.units)
        for flow, fit in sorted(fits.items())
        for estimate in zip(indicators, fit.coefficients or nulls, fit.errors or nulls)
    ]
    return (
        inline_table(spark, _RESULT_SCHEMA, rows)
        if rows
        else empty_table(spark, _RESULT_SCHEMA)
    )
