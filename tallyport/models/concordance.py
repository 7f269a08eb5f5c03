"""Restate trade reported before the product code revision under the current codes.

The code bridge maps all of an old code's trade to a single successor, which misallocates value
when codes were split or merged. This module allocates each old code's pre-cutover World total
across its successors to fit their post-cutover totals, then applies the same weights to
individual reports.
"""

from pyspark.sql import DataFrame

from tallyport.analytics.official import official_totals
from tallyport.domain import CUTOVER_YEAR
from tallyport.functions.expressions import named_columns
from tallyport.functions.numbers import cast_usd
from tallyport.functions.trade import IS_OFFICIAL
from tallyport.models.proportional_fit import ProportionalFit
from tallyport.operators.joins import look_up
from tallyport.operators.shares import prorate_expr, with_share_bounds
from tallyport.session import checkpointed

_OLD_CODE_KEY = ["flow_key", "old_code"]


def build_code_links(commodities: DataFrame) -> DataFrame:
    """Return one row per product and ``old_code`` it may have been reported under."""
    codes_expr = "concat(array(hs6, old_hs6), coalesce(split_from, array()))"
    return commodities.selectExpr(
        f"explode(array_distinct(array_compact({codes_expr}))) AS old_code",
        "hs6",
        "commodity_key",
    )


def fit_concordance(
    trade: DataFrame,
    commodities: DataFrame,
    cutover_year: int = CUTOVER_YEAR,
    fitter: ProportionalFit = ProportionalFit(),
) -> DataFrame:
    """Compute the ``weight`` and allocated value for each flow, old code and successor.

    Only old codes with a positive World total are included. A successor with no trade since the
    cutover gets zero weight, unless none of the code's successors has any, in which case they are
    weighted equally. ``allocated_usd`` sums exactly to ``old_value_usd``.
    """
    cutover_date_key = cutover_year * 100
    supplies = official_totals(
        trade.filter(f"date_key < {cutover_date_key}"),
        "flow_key",
        "hs6_reported AS old_code",
        partner_scope="world",
    ).selectExpr(*_OLD_CODE_KEY, f"{cast_usd('total')} AS supply")
    demands = official_totals(
        trade.filter(f"date_key >= {cutover_date_key}"),
        "flow_key",
        "commodity_key",
        partner_scope="world",
    ).selectExpr("flow_key", "commodity_key", "total AS demand")
    links = checkpointed(
        build_code_links(commodities)
        .join(supplies.filter("supply > 0"), "old_code")
        .join(demands.filter("demand > 0"), ["flow_key", "commodity_key"], "left")
        .selectExpr(
            "*",
            "concat(flow_key, ':', old_code) AS source",
            "concat(flow_key, ':', hs6) AS target",
        )
    )
    link_counts = links.groupBy("source").agg(
        *named_columns(linked="count(*)", traded="count(demand)")
    )
    weighted_links = (
        look_up(links, link_counts, ["source"])
        .join(fitter.weights(links.filter("demand > 0")), ["source", "target"], "left")
        .selectExpr(
            *_OLD_CODE_KEY,
            "hs6",
            "commodity_key",
            "supply AS old_value_usd",
            "IF(traded = 0, 1 / linked, round(coalesce(weight, 0), 18)) AS weight",
            "coalesce(rounds, 0) AS rounds",
            "converged IS NOT FALSE AS converged",
        )
    )
    return with_share_bounds(weighted_links, _OLD_CODE_KEY, "weight", "hs6").selectExpr(
        "*", f"{prorate_expr('old_value_usd', 'DECIMAL(28,3)')} AS allocated_usd"
    )


def restate_reports(
    trade: DataFrame,
    concordance: DataFrame,
    commodities: DataFrame,
    cutover_year: int = CUTOVER_YEAR,
) -> DataFrame:
    """Split each official pre-cutover report into one row per current product with a share of it.

    A report's ``restated_usd`` values sum exactly to its ``reported_usd``. A report whose code has
    no weights keeps its stored product and has ``is_allocated`` set to false.
    """
    reports = trade.filter(
        f"{IS_OFFICIAL} AND date_key < {cutover_year * 100}"
    ).selectExpr(
        "trade_key",
        "date_key",
        "partner_key",
        "flow_key",
        "hs6_reported AS old_code",
        "commodity_key AS stored_commodity_key",
        "primary_value_usd AS reported_usd",
    )
    return (
        reports.join(concordance.filter("share_to > share_from"), _OLD_CODE_KEY, "left")
        .selectExpr(
            "trade_key",
            "date_key",
            "partner_key",
            "flow_key",
            "old_code AS hs6_reported",
            "coalesce(commodity_key, stored_commodity_key) AS commodity_key",
            "weight IS NOT NULL AS is_allocated",
            "coalesce(weight, 1) AS weight",
            "reported_usd",
            f"coalesce({prorate_expr('reported_usd', 'DECIMAL(18,3)')}, reported_usd) AS restated_usd",
        )
        .join(commodities.select("commodity_key", "hs6"), "commodity_key", "left")
    )
