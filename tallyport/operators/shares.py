"""Pro rata allocation of monetary amounts whose rounded shares sum exactly to the total.

Cumulative weights give each row a lower and an upper bound between 0 and 1, and its share is the
difference between the rounded amounts at those bounds. Rounding errors cancel out, each share is
off by less than one unit in the last place, and each row can be prorated independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_BOUND_TYPE = "DECIMAL(19,18)"


def with_share_bounds(
    df: DataFrame, keys: Sequence[str], weight: str, tiebreaker: str
) -> DataFrame:
    """Add ``share_from`` and ``share_to`` for weights that sum to 1 in each group of ``keys``.

    The largest weight is ordered last and absorbs the floating-point error of that sum.
    """
    over_clause = (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {weight}, {tiebreaker})"
    )
    decimal_weight = f"CAST({weight} AS {_BOUND_TYPE})"
    return df.selectExpr(
        "*",
        f"CAST(sum({decimal_weight}) {over_clause} - {decimal_weight} AS {_BOUND_TYPE}) AS share_from",
        f"CAST(nvl2(lead({weight}) {over_clause}, sum({decimal_weight}) {over_clause}, 1) AS {_BOUND_TYPE}) AS share_to",
    )


def prorate_expr(amount: str, sql_type: str) -> str:
    """Return a SQL expression that prorates the decimal ``amount`` by a row's share bounds."""
    upper, lower = (
        f"CAST({amount} * {bound} AS {sql_type})"
        for bound in ("share_to", "share_from")
    )
    return f"CAST({upper} - {lower} AS {sql_type})"
