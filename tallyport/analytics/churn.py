"""Product churn: distinct products traded, gained and lost per partner and region.

Distinct counts are not additive across partners, years or deliveries, so the product sets are
stored instead, as exact bitmaps of 32,768 product keys each. Sets are merged by union, which is
idempotent, and every count is computed as a difference of union cardinalities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.expressions import named_columns
from tallyport.functions.periods import CALENDAR_YEAR
from tallyport.functions.trade import IS_OFFICIAL
from tallyport.operators.frames import union_by_name
from tallyport.warehouse.dimensions import filter_countries

_SERIES_KEYS = ["level", "member", "flow_key"]


def build_product_sets(trade: DataFrame) -> DataFrame:
    """Build a ``products`` bitmap per partner, flow, year and ``bucket``.

    Includes every product with an official row, even if its value is zero.
    """
    return (
        trade.filter(IS_OFFICIAL)
        .groupBy(
            "partner_key",
            "flow_key",
            F.expr(CALENDAR_YEAR),
            *named_columns(bucket="bitmap_bucket_number(commodity_key)"),
        )
        .agg(
            *named_columns(
                products="bitmap_construct_agg(bitmap_bit_position(commodity_key))"
            )
        )
    )


def merge_product_sets(*product_sets: DataFrame) -> DataFrame:
    """Merge several ``build_product_sets`` results by taking the union of their bitmaps."""
    keys = ["partner_key", "flow_key", "calendar_year", "bucket"]
    return (
        union_by_name(*product_sets)
        .groupBy(*keys)
        .agg(*named_columns(products="bitmap_or_agg(products)"))
    )


def product_churn(
    loaded_sets: DataFrame, delivered_sets: DataFrame, partners: DataFrame
) -> DataFrame:
    """Count products per flow at partner, region and global level, by year and across all years.

    ``loaded_sets`` comes from the fact table and ``delivered_sets`` from additional reports. Gains
    and losses are relative to the previous calendar year; a year with no rows is an empty set.
    """
    partition_clause = f"PARTITION BY {', '.join(_SERIES_KEYS)}, calendar_year IS NULL"

    def rolling_distinct_count(lookback: str) -> str:
        frame = (
            f"ORDER BY calendar_year RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW"
        )
        return f"bitmap_count(bitmap_or_agg(products) OVER ({partition_clause}, bucket {frame}))"

    def max_over_prior_years(column: str, lookback: str, extra_keys: str = "") -> str:
        frame = (
            f"ORDER BY calendar_year RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
        )
        return (
            f"coalesce(max({column}) OVER ({partition_clause}{extra_keys} {frame}), 0)"
        )

    members = filter_countries(partners).selectExpr(
        "partner_key",
        "stack(3, 'PARTNER', partner_code, 'REGION', region, 'ALL', NULL) AS (level, member)",
    )
    keys = [*_SERIES_KEYS, "bucket"]
    bucket_counts = (
        union_by_name(loaded_sets.selectExpr("*", "products AS loaded"), delivered_sets)
        .join(members, "partner_key")
        .groupingSets([[*keys, "calendar_year"], keys], *keys, "calendar_year")
        .agg(
            *named_columns(
                products="bitmap_or_agg(products)", loaded="bitmap_or_agg(loaded)"
            )
        )
        .selectExpr(
            *keys,
            "calendar_year",
            "bitmap_count(products) AS traded",
            "bitmap_count(loaded) AS loaded",
            f"{rolling_distinct_count('1')} AS in_two_years",
            f"{rolling_distinct_count('UNBOUNDED')} AS so_far",
        )
        .selectExpr(
            "*",
            f"in_two_years - {max_over_prior_years('traded', '1', ', bucket')} AS gained",
            f"so_far - {max_over_prior_years('so_far', 'UNBOUNDED', ', bucket')} AS first_time",
        )
    )
    sum_exprs = {
        name: f"sum({name})" for name in ("traded", "loaded", "gained", "first_time")
    }
    churn_exprs = {
        "gained_count": "gained",
        "lost_count": f"{max_over_prior_years('traded', '1')} + gained - traded",
        "first_time_count": "first_time",
    }
    return (
        bucket_counts.groupBy(*_SERIES_KEYS, "calendar_year")
        .agg(*named_columns(**sum_exprs))
        .selectExpr(
            *_SERIES_KEYS,
            "calendar_year",
            "traded AS product_count",
            "traded - loaded AS delivered_count",
            *[
                f"nvl2(calendar_year, {expr}, NULL) AS {name}"
                for name, expr in churn_exprs.items()
            ],
        )
    )
