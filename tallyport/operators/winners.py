"""Deduplicate to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the top row per key, sorted by ``order`` descending with nulls last.

    Spark plans this as a window group limit that also runs before the shuffle, so even a heavily
    skewed key shuffles only one row per input partition.
    """
    order_by = ", ".join(f"{expr} DESC" for expr in order)
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        rows.selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
