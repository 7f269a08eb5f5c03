"""Helpers for creating, combining and collecting metrics on DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from tallyport.functions.expressions import literal, sql_literals, lookup, named_columns
from tallyport.schemas import parse_column_types


def inline_table(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame from literal ``rows`` using VALUES, so the planner knows its size."""
    column_types = parse_column_types(ddl)
    values = ", ".join(f"({sql_literals(row)})" for row in rows)
    columns = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in column_types.items()
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values} AS fixed({', '.join(column_types)})"
    )


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimiser eliminate joins with it."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{ddl}>>))")
        .limit(0)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(
    rows: DataFrame, ddl: str, defaults: Mapping[str, Any]
) -> DataFrame:
    """Cast ``rows`` to the ``ddl`` schema, keeping any extra columns.

    Missing columns are filled from ``defaults``, or with null if they have no default.
    """
    input_cols = rows.columns
    column_types = parse_column_types(ddl)
    return rows.selectExpr(
        *[
            f"CAST({name if name in input_cols else literal(defaults.get(name))} AS {dtype}) AS {name}"
            for name, dtype in column_types.items()
        ],
        *[f"`{name}`" for name in input_cols if name not in column_types],
    )


def aggregate_grouping_sets(
    rows: DataFrame,
    label: str,
    grouping_sets: Mapping[Any, Sequence[str]],
    **measures: str,
) -> DataFrame:
    """Aggregate over several grouping sets in one pass. Column ``label`` holds each set's key."""
    columns = list(
        dict.fromkeys(name for grouping in grouping_sets.values() for name in grouping)
    )
    column_bits = {
        name: 1 << position for position, name in enumerate(reversed(columns))
    }
    labels_by_grouping_id = {
        sum(bit for name, bit in column_bits.items() if name not in grouping): key
        for key, grouping in grouping_sets.items()
    }
    return rows.groupingSets(
        [list(grouping) for grouping in grouping_sets.values()], *columns
    ).agg(
        *named_columns(
            **measures, **{label: lookup("grouping_id()", labels_by_grouping_id)}
        )
    )


def observe_metrics(
    rows: DataFrame, /, **figures: str
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the next action on the result computes without an extra pass."""
    observation = Observation()
    return rows.observe(observation, *named_columns(**figures)), observation
