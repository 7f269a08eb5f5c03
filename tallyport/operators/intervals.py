"""Slowly changing dimension (SCD Type 2) operators with inclusive monthly validity intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.expressions import named_columns
from tallyport.functions.periods import from_month_index, to_month_index, month_of


def build_version_intervals(
    observations: DataFrame,
    key: str,
    attributes: Sequence[str],
    first_month: int,
    last_month: int,
) -> DataFrame:
    """Build one version per ``key`` and run of consecutive months with unchanged ``attributes``.

    ``observations`` has a ``date_key`` column and nulls for unobserved attributes; an attribute
    has at most one value per key and month. Values are forward-filled, and the earliest value is
    backfilled. Versions cover ``first_month`` to ``last_month``, but observations outside that
    range are also used for filling. Each row gets a 1-based ``version``, ``valid_from``,
    ``valid_to`` and ``is_current``.
    """
    window = f"PARTITION BY {key} ORDER BY date_key"
    full_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    fill_exprs = ", ".join(
        f"coalesce(last({name}, true) OVER ({window}), first({name}, true) OVER ({full_window})) AS {name}"
        for name in attributes
    )
    month_before_next = from_month_index(
        f"{to_month_index(f'lead(date_key) OVER ({window})')} - 1"
    )
    start_rows = observations.selectExpr(key, f"{first_month} AS date_key")
    return (
        observations.unionByName(start_rows, allowMissingColumns=True)
        .groupBy(key, "date_key")
        .agg(*named_columns(**{name: f"max({name})" for name in attributes}))
        .selectExpr(key, "date_key", f"struct({fill_exprs}) AS state")
        .filter(f"date_key BETWEEN {first_month} AND {last_month}")
        .selectExpr("*", f"state <=> lag(state) OVER ({window}) AS is_unchanged")
        .filter("NOT is_unchanged")
        .selectExpr(
            key,
            f"row_number() OVER ({window}) AS version",
            "state.*",
            "date_key AS valid_from",
            f"coalesce({month_before_next}, {last_month}) AS valid_to",
            f"lead(date_key) OVER ({window}) IS NULL AS is_current",
        )
    )


def join_as_of(df: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Left-join each row of ``df`` to the version of its ``key`` that is valid at its ``date_key``.

    An annual date key, ``YYYY00``, matches the January version. Versions are exploded to one row
    per month, so this is an equi-join with at most one match per row, and a skewed key is spread
    across partitions.
    """
    months_expr = (
        f"sequence({to_month_index('valid_from')}, {to_month_index('valid_to')})"
    )
    monthly_versions = versions.selectExpr("*", f"explode({months_expr}) AS _month")
    month_index = f"{to_month_index('date_key')} + int({month_of('date_key')} = 0)"
    indexed_df = df.selectExpr("*", f"{month_index} AS _month")
    return indexed_df.join(monthly_versions, [key, "_month"], "left").drop("_month")


def find_interval_violations(
    versions: DataFrame, key: str, first_month: int, last_month: int
) -> DataFrame:
    """Return the versions that break exactly-once coverage of ``first_month`` to ``last_month``.

    Coverage is checked per ``key``. ``fault`` is ``BACKWARDS``, ``OUT_OF_RANGE``, ``OVERLAP``,
    ``HOLE_BEFORE`` or ``HOLE_AFTER``.
    """
    window = f"PARTITION BY {key} ORDER BY valid_from, valid_to"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_start = f"coalesce(max({to_month_index('valid_to')}) OVER ({preceding_window}) + 1, {to_month_index(first_month)})"
    return versions.selectExpr(
        key,
        "valid_from",
        "valid_to",
        f"""CASE WHEN valid_from > valid_to THEN 'BACKWARDS'
            WHEN valid_from < {first_month} OR valid_to > {last_month} THEN 'OUT_OF_RANGE'
            WHEN {to_month_index("valid_from")} < {expected_start} THEN 'OVERLAP'
            WHEN {to_month_index("valid_from")} > {expected_start} THEN 'HOLE_BEFORE'
            WHEN lead(valid_to) OVER ({window}) IS NULL AND valid_to < {last_month} THEN 'HOLE_AFTER'
        END AS fault""",
    ).filter("fault IS NOT NULL")
