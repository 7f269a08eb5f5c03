"""Detect goods that are routed through the home country only to acquire its origin.

Rerouting shows up in trade statistics: within one year, a product's imports from one country
and its exports to another both surge, by comparable amounts and in the same months. Ordinary
growth can look the same, so an alert is a lead for inspectors, not a finding.

Every surging lane (product, partner and flow) is scored without pairing lanes: an origin is
compared with the sum of the product's export surges to other countries, and a destination with
the sum of its import surges. The two ends of a route therefore appear as two alerts with the
same product and year.
"""

from pyspark.sql import DataFrame

from tallyport.domain import EXPORT, FIRST_YEAR, IMPORT, MARKET_GENERAL, MFN
from tallyport.functions.expressions import named_columns
from tallyport.functions.numbers import safe_divide, cast_usd
from tallyport.functions.periods import CALENDAR_YEAR, month_of, year_of
from tallyport.functions.trade import HOME_FLOW, IS_MIRROR, IS_OFFICIAL
from tallyport.operators.layout import broadcast_if_small, estimate_partition_count
from tallyport.operators.running import total_before
from tallyport.session import checkpointed, eager_shuffle_cleanup
from tallyport.warehouse.dimensions import filter_countries

# Risk signal expressions, each clamped to [0, 1], and their weights in the 100-point score.
SIGNAL_WEIGHTS = {
    "double(rerouted_usd) / double(rise_usd)": 20,
    "2 * double(rise_usd) / double(trade_usd)": 15,
    "monthly_correlation": 45,
    "duty_at_stake_pct / 20": 15,
    "mirror_excess_pct / 50": 5,
}

_MARKET_KEYS = ["commodity_key", "partner_key"]
_LANE_KEYS = [*_MARKET_KEYS, "flow_key"]


def rerouting_alerts(
    trade: DataFrame,
    tariffs: DataFrame,
    partners: DataFrame,
    commodities: DataFrame,
    min_growth_pct: float = 25,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return one ranked alert per surging lane and year that has a surge in the opposite flow.

    Each month uses the official value, falling back to the partner's mirror value. A surge
    requires growth above ``min_growth_pct`` in both the yearly total and the monthly mean, so
    more complete reporting alone does not qualify. A lane with no reports in the previous year
    has a zero baseline, except in ``first_year``, which has no known baseline. Alerts based on
    sparse data are not filtered out; coverage is shown in ``reported_months``, ``mirror_months``
    and ``baseline_months``.

    The score increases with the share of the surge matched month by month in the opposite flow,
    the surge's relative size, the monthly correlation, the duty at stake, and the excess of
    mirror over official values. Exports may lag imports by one month. Reports at the same grain
    are summed.

    The lane and tariff join, the product windows and the ranking all use a partition count
    estimated from the number of trade records.
    """
    tasks = estimate_partition_count(trade)
    foreign_partners = broadcast_if_small(
        filter_countries(partners).filter("NOT is_home")
    )
    lanes = _aggregate_lane_years(
        trade.join(foreign_partners, "partner_key", "left_semi"), tasks
    )
    latest_rate = "array_max(filter(rates, known -> known.year <= calendar_year)).rate"
    duty = f"IF(flow_key = {EXPORT}, double({latest_rate}), NULL)"
    surges = (
        _detect_surges(lanes, min_growth_pct, first_year)
        .join(foreign_partners, "partner_key")
        .join(_market_rates(tariffs, tasks).hint("merge"), _MARKET_KEYS, "left")
        # Without an FTA, home-country origin saves only part of the MFN rate.
        .selectExpr("*", f"{duty} * IF(has_fta, 1, 0.5) AS duty")
    )
    matched_amounts = ", ".join(_summed("least(x, y)", lag) for lag in (0, 1))
    score_expr = " + ".join(
        f"{weight} * least(greatest(double({signal}), 0), 1)"
        for signal, weight in SIGNAL_WEIGHTS.items()
    )
    alerts = (
        _with_opposite_surges(surges.repartition(tasks, "commodity_key"))
        .filter("opposite_rise > 0")
        .join(commodities, "commodity_key")
        .selectExpr(
            "calendar_year",
            "hs6",
            f"IF(flow_key = {IMPORT}, 'ORIGIN', 'DESTINATION') AS role",
            "partner_code",
            "partner_name",
            f"{cast_usd('total')} AS trade_usd",
            f"{cast_usd('rise')} AS rise_usd",
            f"{cast_usd('opposite_rise')} AS opposite_rise_usd",
            f"{cast_usd(f'least(greatest({matched_amounts}), rise, opposite_rise)')} AS rerouted_usd",
            f"greatest({_correlation(lag=0)}, {_correlation(lag=1)}) AS monthly_correlation",
            f"coalesce(duty, {safe_divide('opposite_duty', 'opposite_rise')}) AS duty_at_stake_pct",
            "mirror_excess_pct",
            "reported_months",
            "mirror_months",
            "baseline_months",
        )
        .selectExpr("*", f"round({score_expr}, 3) AS risk_score")
    )
    # A task shuffling to many partitions buffers its whole input, so input splits must be small.
    with eager_shuffle_cleanup(trade.sparkSession):
        alerts = checkpointed(alerts)
    sort_keys = [
        "-risk_score",
        "-rerouted_usd",
        "hs6",
        "calendar_year",
        "partner_code",
        "role",
    ]
    ranked = total_before(alerts, "ahead", "1", sort_keys, (), tasks)
    return ranked.selectExpr("* EXCEPT (ahead)", "ahead + 1 AS alert_rank")


def _aggregate_lane_years(trade: DataFrame, tasks: int) -> DataFrame:
    """Aggregate the yearly total and monthly values per product, partner and flow."""
    monthly_sums = ", ".join(
        f"sum(IF({month_of('date_key')} = {month}, value, 0))" for month in range(1, 13)
    )
    return (
        trade.selectExpr("* EXCEPT (flow_key)", f"{HOME_FLOW} AS flow_key")
        .repartition(tasks, *_MARKET_KEYS)
        .groupBy(*_LANE_KEYS, "date_key")
        .agg(
            *named_columns(
                official=f"sum(primary_value_usd) FILTER (WHERE {IS_OFFICIAL})",
                mirror=f"sum(primary_value_usd) FILTER (WHERE {IS_MIRROR})",
            )
        )
        .selectExpr("*", CALENDAR_YEAR, "coalesce(official, mirror) AS value")
        .groupBy(*_LANE_KEYS, "calendar_year")
        .agg(
            *named_columns(
                total=cast_usd("sum(value)"),
                mean=cast_usd("avg(value)"),
                months=f"array({monthly_sums})",
                reported_months="count(*)",
                mirror_months="count_if(official IS NULL)",
                mirror_excess_pct=safe_divide(
                    "sum(mirror - official)",
                    "sum(IF(mirror IS NULL, 0, official))",
                    times=100,
                ),
            )
        )
    )


def _detect_surges(
    lane_years: DataFrame, min_growth_pct: float, first_year: int
) -> DataFrame:
    """Return surge years with their ``rise`` and monthly ``excess`` over the prior year's mean."""
    prev_year_window = f"""OVER (PARTITION BY {", ".join(_LANE_KEYS)} ORDER BY calendar_year
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    growth_factor = 1 + min_growth_pct / 100
    return (
        lane_years.selectExpr(
            "*",
            f"greatest(max(total) {prev_year_window}, 0) AS old_total",
            f"greatest(max(mean) {prev_year_window}, 0) AS old_mean",
            f"coalesce(max(reported_months) {prev_year_window}, 0) AS baseline_months",
        )
        .filter(
            f"calendar_year > {first_year}"
            f" AND total > {growth_factor} * old_total AND mean > {growth_factor} * old_mean"
        )
        .selectExpr(
            "*",
            f"{cast_usd('total - old_total')} AS rise",
            f"transform(months, value -> {cast_usd('greatest(value - old_mean, 0)')}) AS excess",
        )
    )


def _with_opposite_surges(surges: DataFrame) -> DataFrame:
    """Add other partners' opposite-flow surge totals and the monthly import and export series.

    Each window partition has at most two rows per country. Sums are decimal, so subtracting the
    partner's own lane introduces no floating-point error.
    """
    product_year_window = "PARTITION BY commodity_key, calendar_year"

    def sum_opposite_flow(amount: str) -> str:
        def sum_other_partners(flow: int) -> str:
            flow_sum = f"sum(IF(flow_key = {flow}, {amount}, 0))"
            return f"{flow_sum} OVER ({product_year_window}) - {flow_sum} OVER ({product_year_window}, partner_key)"

        return f"IF(flow_key = {EXPORT}, {sum_other_partners(IMPORT)}, {sum_other_partners(EXPORT)})"

    monthly_sums = ", ".join(
        sum_opposite_flow(f"excess[{month}]") for month in range(12)
    )
    return surges.selectExpr(
        "*",
        f"{sum_opposite_flow('rise')} AS opposite_rise",
        f"{sum_opposite_flow(cast_usd('rise * coalesce(duty, 0)'))} AS opposite_duty",
        f"array({monthly_sums}) AS opposite",
    ).selectExpr(
        "*",
        f"CAST(IF(flow_key = {IMPORT}, excess, opposite) AS ARRAY<DOUBLE>) AS imports",
        f"CAST(IF(flow_key = {EXPORT}, excess, opposite) AS ARRAY<DOUBLE>) AS exports",
    )


def _market_rates(tariffs: DataFrame, tasks: int) -> DataFrame:
    """Collect yearly MFN ``rates`` per market and product: the duty a change of origin can save.

    The result is co-partitioned with the lanes, so joining them needs no further shuffle.
    """
    return (
        tariffs.filter(
            f"combo_code = '{MARKET_GENERAL}' AND tariff_type_key = {MFN}"
            " AND ad_valorem_pct IS NOT NULL"
        )
        .selectExpr(
            "*",
            f"struct({year_of('date_key')} AS year, ad_valorem_pct AS rate) AS known",
        )
        .repartition(tasks, *_MARKET_KEYS)
        .groupBy(*_MARKET_KEYS)
        .agg(*named_columns(rates="collect_list(known)"))
    )


def _summed(term: str, lag: int) -> str:
    """Build SQL summing ``term`` over monthly imports ``x`` and exports ``y`` ``lag`` months on."""
    aligned_series = (
        f"slice(imports, 1, {12 - lag}), slice(exports, {1 + lag}, {12 - lag})"
    )
    return f"reduce(zip_with({aligned_series}, (x, y) -> {term}), 0D, (a, b) -> a + b)"


def _correlation(lag: int) -> str:
    """Build SQL for the Pearson correlation of imports and exports; null if either is constant.

    Each series is shifted by its first value, so a constant series has exactly zero variance.
    """
    x, y = "(x - imports[0])", f"(y - exports[{lag}])"

    def scaled_covariance(a: str, b: str) -> str:
        sum_ab, sum_a, sum_b = (_summed(term, lag) for term in (f"{a} * {b}", a, b))
        return f"({12 - lag} * {sum_ab} - {sum_a} * {sum_b})"

    return f"try_divide({scaled_covariance(x, y)}, sqrt(greatest({scaled_covariance(x, x)} * {scaled_covariance(y, y)}, 0)))"
