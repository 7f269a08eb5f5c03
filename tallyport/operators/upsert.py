"""Upsert incoming rows into an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    nullable_keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``target`` with matched rows updated and unmatched ``source`` rows inserted.

    No rows are deleted. ``source`` must have one row per key; ``nullable_keys`` are compared with
    null-safe equality. Matched rows take the source values, including nulls, except in
    ``insert_only`` columns and columns missing from ``source``. Adds a ``change`` column with the
    value ``INSERTED``, ``UPDATED`` or ``KEPT``.
    """
    source_columns = source.columns

    def merge_expr(name: str) -> str:
        old, new = f"old.`{name}`", f"new.`{name}`"
        if name not in source_columns:
            return old
        if name in insert_only:
            return f"IF(old._present, {old}, {new}) AS `{name}`"
        return f"IF(new._present, {new}, {old}) AS `{name}`"

    old_rows = target.selectExpr("*", "true AS _present").alias("old")
    new_rows = source.selectExpr("*", "true AS _present").alias("new")
    join_conditions = [
        f"old.{key} {'<=>' if key in nullable_keys else '='} new.{key}" for key in keys
    ]
    return old_rows.join(
        new_rows, F.expr(" AND ".join(join_conditions)), "full_outer"
    ).selectExpr(
        *map(merge_expr, target.columns),
        "IF(new._present, IF(old._present, 'UPDATED', 'INSERTED'), 'KEPT') AS change",
    )
