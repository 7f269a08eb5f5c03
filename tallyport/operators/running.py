"""Distributed running totals that avoid a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.expressions import named_columns
from tallyport.session import checkpointed


def total_before(
    df: DataFrame,
    output_col: str,
    amount: str,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each group.

    An ``amount`` of 1 gives zero-based row numbers. ``order`` lists ascending sort expressions and
    should have no ties. Rows are range-partitioned in that order, so a large group is summed by
    many tasks and only the per-range totals are combined. Sampling the range boundaries scans
    ``df`` an extra time, so it should be cheap to read. ``tasks`` sets the number of ranges and of
    tasks that sum them; by default the session configuration decides.
    """
    sort_keys = [F.expr(key) for key in (*group_cols, *order)]
    partitioned_df = (
        df.repartitionByRange(tasks, *sort_keys)
        if tasks
        else df.repartitionByRange(*sort_keys)
    )
    ranged_df = checkpointed(
        partitioned_df.selectExpr(
            "*",
            f"struct({', '.join(['spark_partition_id() AS _number', *group_cols])}) AS _range",
        )
    )
    partition_clause = (
        f"PARTITION BY {', '.join(f'_range.{key}' for key in group_cols)}"
        if group_cols
        else ""
    )
    offsets_df = (
        ranged_df.groupBy("_range")
        .agg(*named_columns(total=f"sum({amount})"))
        .selectExpr(
            "_range",
            f"sum(total) OVER ({partition_clause} ORDER BY _range._number) - total AS _start",
        )
    )
    running_window = (
        f"PARTITION BY _range ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    )
    if tasks:
        # Force a sort-merge join, or the planner may broadcast the rows to the single task that
        # holds the offsets.
        ranged_df = ranged_df.repartition(tasks, "_range")
        offsets_df = offsets_df.hint("merge")
    return (
        ranged_df.selectExpr(
            "*", f"sum({amount}) OVER ({running_window}) - ({amount}) AS _within"
        )
        .join(offsets_df, "_range")
        .selectExpr(
            "* EXCEPT (_range, _start, _within)", f"_start + _within AS {output_col}"
        )
    )
