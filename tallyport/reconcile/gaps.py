"""Find the periods in which a trade lane has no official data."""

from pyspark.sql import DataFrame

from tallyport.domain import FIRST_YEAR, GAP_YEAR
from tallyport.functions.expressions import named_columns
from tallyport.functions.numbers import cast_usd
from tallyport.functions.periods import in_year_range, month_of, year_of
from tallyport.functions.trade import HOME_FLOW, IS_OFFICIAL
from tallyport.operators.layout import broadcast_if_small, estimate_partition_count
from tallyport.warehouse.dimensions import filter_countries

_LANE_KEY = ["partner_key", "commodity_key", "flow_key"]


def reporting_gaps(
    trade: DataFrame,
    partners: DataFrame,
    commodities: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = GAP_YEAR,
) -> DataFrame:
    """Return one row per lane and maximal run of consecutive ``MIRROR_ONLY`` or ``NO_DATA`` months.

    A lane is a partner country, product and flow with at least one report; a zero value counts as
    a report. Missing months are never materialized: they are derived from the gaps between runs
    of reported months. The fact table is shuffled once, by lane, with a partition count based on
    its size, and a lane has at most two rows per month.
    """
    partition_cols = ", ".join(_LANE_KEY)
    month_index = f"{year_of('date_key')} * 12 + {month_of('date_key')} - 1"
    # Gaps and islands: month minus row number is constant across consecutive months of one type.
    run_id = f"month - row_number() OVER (PARTITION BY {partition_cols}, is_official ORDER BY month)"
    runs = (
        trade.filter(in_year_range("date_key", first_year, last_year))
        .join(filter_countries(partners), "partner_key", "left_semi")
        .join(
            broadcast_if_small(commodities.select("commodity_key")),
            "commodity_key",
            "left_semi",
        )
        .selectExpr(
            *_LANE_KEY[:2],
            f"{HOME_FLOW} AS flow_key",
            f"{month_index} AS month",
            "perspective_key",
            "primary_value_usd",
        )
        .repartition(estimate_partition_count(trade), *_LANE_KEY)
        .groupBy(*_LANE_KEY, "month")
        .agg(
            *named_columns(
                is_official=f"any({IS_OFFICIAL})", value="sum(primary_value_usd)"
            )
        )
        .selectExpr("*", f"{run_id} AS run")
        .groupBy(*_LANE_KEY, "is_official", "run")
        .agg(
            *named_columns(opens="min(month)", closes="max(month)", value="sum(value)")
        )
    )
    lane_window = f"OVER (PARTITION BY {partition_cols} ORDER BY opens)"
    return (
        runs.selectExpr(
            "*",
            f"lag(closes + 1, 1, {first_year * 12}) {lane_window} AS silent_since",
            f"lead(opens) {lane_window} IS NULL AS is_last",
        )
        .selectExpr(
            *_LANE_KEY,
            f"""stack(3,
                'NO_DATA', silent_since, opens - 1, NULL,
                IF(is_official, NULL, 'MIRROR_ONLY'), opens, closes, value,
                IF(is_last, 'NO_DATA', NULL), closes + 1, {last_year * 12 + 11}, NULL
            ) AS (gap_type, first_month, last_month, mirrored)""",
        )
        .filter("gap_type IS NOT NULL AND first_month <= last_month")
        .selectExpr(
            *_LANE_KEY,
            *[
                f"int({bound}_month DIV 12 * 100 + {bound}_month % 12 + 1) AS {bound}_date_key"
                for bound in ("first", "last")
            ],
            "gap_type",
            "last_month - first_month + 1 AS month_count",
            f"{cast_usd('mirrored')} AS mirror_value_usd",
        )
    )
