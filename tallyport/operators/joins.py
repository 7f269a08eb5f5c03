"""Skew-tolerant joins against aggregated lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def look_up(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``rows`` to a ``table`` aggregated by ``keys``, tolerating skewed join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. An aggregate is already partitioned by its keys, so it is not shuffled
    again; adding a hash of the keys to the join forces that shuffle. A small enough table is still
    broadcast.
    """
    hash_expr = f"xxhash64({', '.join(f'string({key})' for key in keys)}) AS _hash"
    left = rows.selectExpr("*", hash_expr)
    right = table.selectExpr("*", hash_expr)
    return left.join(right, ["_hash", *keys], "left").drop("_hash")


def look_up_few(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run ``look_up`` for ``rows`` that reference only a small subset of a large ``table``.

    The table is first semi-joined to the distinct keys of ``rows``. If those keys can be broadcast,
    Spark pushes the semi-join below the aggregation. Otherwise it runs after the aggregation, when
    each skewed key has been reduced to one row.
    """
    lookup_keys = rows.selectExpr(*keys).distinct()
    return look_up(rows, table.join(lookup_keys, list(keys), "left_semi"), keys)
