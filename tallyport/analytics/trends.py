"""Time-series trend reports. Yearly windows skip years that have no data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.analytics.official import (
    bilateral_rows,
    bilateral_totals,
    official_totals,
    yearly_by_partner,
)
from tallyport.domain import EXPORT, IMPORT, YEARS
from tallyport.functions.expressions import case_when, sql_literals, named_columns
from tallyport.functions.numbers import (
    to_millions,
    percent,
    safe_divide,
    rounded_ratio,
    cast_usd,
)
from tallyport.functions.periods import CALENDAR_YEAR, in_year_range, year_of
from tallyport.functions.trade import flow_total

_SERIES_WINDOW = "PARTITION BY partner_name, flow_key ORDER BY calendar_year"


def yoy_growth(trade: DataFrame, partners: DataFrame) -> DataFrame:
    """Return yearly totals and year-over-year growth per partner and flow."""
    growth_pct = percent("total_value_usd - prev_year_value", "prev_year_value")
    return (
        yearly_by_partner(trade, partners)
        .selectExpr(
            "*", f"lag(total_value_usd) OVER ({_SERIES_WINDOW}) AS prev_year_value"
        )
        .selectExpr("*", f"{growth_pct} AS yoy_growth_pct")
    )


def next_year_change(trade: DataFrame, partners: DataFrame) -> DataFrame:
    """Compare each partner's yearly total per flow with the next year's actual total."""
    next_year_total = f"lead(total_value_usd) OVER ({_SERIES_WINDOW})"
    return yearly_by_partner(trade, partners).selectExpr(
        "* EXCEPT (total_value_usd)",
        "total_value_usd AS current_value_usd",
        f"{next_year_total} AS next_year_value_usd",
        f"{cast_usd(f'{next_year_total} - total_value_usd')} AS change_to_next_year",
    )


def moving_average(trade: DataFrame, partners: DataFrame) -> DataFrame:
    """Return a centred three-year moving average in whole dollars and each year's deviation."""
    window = f"OVER ({_SERIES_WINDOW} ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    return (
        yearly_by_partner(trade, partners)
        .selectExpr(
            "*",
            f"sum(total_value_usd) {window} AS total",
            f"count(*) {window} AS years",
        )
        .selectExpr(
            "* EXCEPT (total_value_usd, total, years)",
            "total_value_usd AS annual_value_usd",
            f"{rounded_ratio('total', 'years', 0)} AS moving_avg_3yr",
            f"{cast_usd('total_value_usd - moving_avg_3yr')} AS deviation_from_trend",
        )
    )


def trade_balance(trade: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the yearly surplus or deficit with each partner, and whether it improved."""
    prev_balance = (
        "lag(exports - imports) OVER (PARTITION BY partner_name ORDER BY calendar_year)"
    )
    status = case_when({"balance > 0": "SURPLUS", "balance < 0": "DEFICIT"}, "BALANCED")
    return (
        bilateral_totals(trade, partners, CALENDAR_YEAR, "flow_key")
        .groupBy("calendar_year", "partner_name")
        .agg(
            *named_columns(
                exports=flow_total("total", EXPORT), imports=flow_total("total", IMPORT)
            )
        )
        .selectExpr("*", "exports - imports AS balance", f"{prev_balance} AS previous")
        .selectExpr(
            "calendar_year",
            "partner_name",
            f"{to_millions('exports')} AS export_mil_usd",
            f"{to_millions('imports')} AS import_mil_usd",
            f"{to_millions('balance')} AS balance_mil_usd",
            f"{status} AS balance_status",
            f"{cast_usd('previous')} AS prev_year_balance",
            "IF(balance > coalesce(previous, 0), 'IMPROVED', 'DECLINED') AS trend_vs_prev",
        )
    )


def monthly_growth(
    trade: DataFrame, partners: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Return each product's monthly growth and year-to-date total over a dense date spine.

    A month with no reports is null rather than zero, so growth relative to it is also null.
    """
    first_year, last_year = min(years), max(years)
    date_spine = sql_literals(
        year * 100 + month
        for year in range(first_year, last_year + 1)
        for month in range(1, 13)
    )
    totals_by_month = (
        "map_from_entries(collect_list(struct(date_key, total)) "
        f"FILTER (WHERE {in_year_range('date_key', first_year, last_year)}))"
    )
    partition_by = "PARTITION BY commodity_key, flow_key"

    def growth_pct(lag_months: int) -> str:
        prev_value = f"lag(value_usd, {lag_months}) OVER ({partition_by} ORDER BY year, date_key)"
        return safe_divide(f"value_usd - {prev_value}", prev_value, times=100)

    ytd_total = f"sum(value_usd) OVER ({partition_by}, year ORDER BY date_key ROWS UNBOUNDED PRECEDING)"
    return (
        official_totals(
            bilateral_rows(trade, partners), "commodity_key", "flow_key", "date_key"
        )
        .groupBy("commodity_key", "flow_key")
        .agg(*named_columns(reported=totals_by_month))
        .selectExpr("*", f"explode(array({date_spine})) AS date_key")
        .selectExpr(
            "* EXCEPT (reported)",
            "reported[date_key] AS value_usd",
            f"{year_of('date_key')} AS year",
        )
        .selectExpr(
            "* EXCEPT (year)",
            f"{growth_pct(1)} AS mom_pct",
            f"{growth_pct(12)} AS yoy_pct",
            f"{cast_usd(ytd_total)} AS ytd_value_usd",
        )
    )
