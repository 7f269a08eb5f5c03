"""Official trade totals, the base aggregation for most reports.

The fact table is pre-aggregated on its integer keys before any dimension join. A skewed partner
or product with a third of all rows is therefore reduced by partial aggregation in the scan stage,
and joins, subtotals and windows only process aggregated rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.expressions import named_columns
from tallyport.functions.numbers import cast_usd
from tallyport.functions.periods import CALENDAR_YEAR
from tallyport.functions.trade import IS_BILATERAL, IS_OFFICIAL
from tallyport.warehouse.dimensions import filter_countries

# Row filter for each scope. "all" double-counts, because World already includes the partners.
PARTNER_SCOPES = {
    "all": "true",
    "bilateral": IS_BILATERAL,
    "world": f"NOT ({IS_BILATERAL})",
}

TOTAL_USD = cast_usd("sum(total)")


def official_totals(
    trade: DataFrame, *keys: str, partner_scope: str = "all"
) -> DataFrame:
    """Aggregate home-reported trade into ``total`` and ``records`` by the expressions in ``keys``."""
    if partner_scope not in PARTNER_SCOPES:
        raise ValueError(f"partner_scope must be one of {list(PARTNER_SCOPES)}")
    return (
        trade.filter(f"{IS_OFFICIAL} AND {PARTNER_SCOPES[partner_scope]}")
        .groupBy(*map(F.expr, keys))
        .agg(*named_columns(total="sum(primary_value_usd)", records="count(*)"))
    )


def bilateral_totals(trade: DataFrame, partners: DataFrame, *keys: str) -> DataFrame:
    """Return official totals by partner country and ``keys``, joined with partner attributes."""
    totals = official_totals(trade, "partner_key", *keys)
    return totals.join(filter_countries(partners), "partner_key")


def bilateral_rows(trade: DataFrame, partners: DataFrame) -> DataFrame:
    """Filter fact rows to partner countries, for aggregations that do not group by partner."""
    return trade.join(filter_countries(partners), "partner_key", "left_semi")


def yearly_by_partner(trade: DataFrame, partners: DataFrame) -> DataFrame:
    """Return ``total_value_usd`` per year, partner name and flow, merging partners that share a name."""
    return (
        bilateral_totals(trade, partners, CALENDAR_YEAR, "flow_key")
        .groupBy("calendar_year", "partner_name", "flow_key")
        .agg(*named_columns(total_value_usd=TOTAL_USD))
    )
