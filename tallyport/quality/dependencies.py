"""Discovery of approximate functional dependencies in a table.

A *determinant*, a small set of columns, determines a *dependent* column if rows with equal
determinant values also have equal dependent values. A dependency's violation count is the minimum
number of rows to remove for it to hold (Kivinen and Mannila, 1995). Determinants are searched level
by level, pruning supersets of those that already hold (Huhtala et al., 1999).

Most candidates have many violations. The sum of per-batch violations is a lower bound for the whole
table, so a shuffle-free scan prunes these candidates and rules out most determinants as keys. Exact
counts are computed only for the remaining candidates, using map-side pre-aggregation.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyport.functions.expressions import named_columns
from tallyport.operators.frames import empty_table, inline_table
from tallyport.operators.layout import estimate_partition_count

_RESULT_SCHEMA = """determinant string, dependent string, row_count bigint, violation_rows bigint,
    is_key boolean"""
# Skip measures and complex types, which are neither identifiers nor descriptive attributes.
_SKIPPED_TYPES = ("decimal", "array", "map", "struct", "binary", "variant")
# Number of rows a task buffers before pre-aggregating them.
_TALLIED_ROWS = 250_000


class FunctionalDependency(NamedTuple):
    determinant: tuple[str, ...]
    dependent: str


def find_minimal_dependencies(
    rows: DataFrame, max_columns: int = 2, tolerance: float = 0.01
) -> DataFrame:
    """Find the minimal dependencies violated by at most a ``tolerance`` fraction of ``rows``.

    ``determinant`` lists up to ``max_columns`` column names in ascending order; it is empty if the
    dependent is constant within tolerance. ``is_key`` indicates whether the determinant is unique.
    Comparisons are null-safe. All counts are exact, and an empty table has no dependencies.
    """
    rows, alias_to_name = _select_comparable_columns(rows)
    total, discovered = rows.count(), {}
    max_violations = total * Fraction(str(tolerance))
    for size in range(max_columns + 1 if total else 0):
        candidates = list(_generate_candidates(list(alias_to_name), size, discovered))
        lower_bounds, non_unique = _screen_candidates(rows, candidates, tolerance)
        fds = [fd for fd in candidates if lower_bounds[fd] <= max_violations]
        keys = _keys_among(
            rows, sorted({fd.determinant for fd in fds} - non_unique), total
        )
        violations = _count_violations(
            rows, [fd for fd in fds if fd.determinant not in keys]
        )
        for fd in fds:
            if violations[fd] <= max_violations:
                discovered[fd] = violations[fd], fd.determinant in keys
    result = [
        (
            ",".join(map(alias_to_name.get, fd.determinant)),
            alias_to_name[fd.dependent],
            total,
            *stats,
        )
        for fd, stats in discovered.items()
    ]
    spark = rows.sparkSession
    return (
        inline_table(spark, _RESULT_SCHEMA, result)
        if result
        else empty_table(spark, _RESULT_SCHEMA)
    )


def _select_comparable_columns(rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the columns to profile under safe aliases, and an alias-to-name map sorted by name."""
    aliased = rows.toDF(*[f"column_{i}" for i in range(len(rows.columns))])
    alias_to_name, exprs = {}, {}
    for name, (alias, dtype) in sorted(zip(rows.columns, aliased.dtypes)):
        if not dtype.startswith(_SKIPPED_TYPES):
            alias_to_name[alias] = name
            # Unlike timestamp strings, epoch microseconds are unambiguous in every time zone.
            exprs[alias] = f"unix_micros({alias})" if dtype == "timestamp" else alias
    return aliased.select(*named_columns(**exprs)), alias_to_name


def _generate_candidates(
    columns: Sequence[str], size: int, discovered: Iterable[FunctionalDependency]
) -> Iterator[FunctionalDependency]:
    for determinant in combinations(columns, size):
        implied = {
            fd.dependent for fd in discovered if set(fd.determinant) < set(determinant)
        }
        for dependent in columns:
            if dependent not in determinant and dependent not in implied:
                yield FunctionalDependency(determinant, dependent)


def _screen_candidates(
    rows: DataFrame, fds: Sequence[FunctionalDependency], tolerance: float
) -> tuple[dict[FunctionalDependency, int], set[tuple]]:
    """Return a lower bound on each candidate's violations, and the determinants found non-unique.

    A task skips a candidate while its violation count is well above the tolerance.
    """

    def count_batch_violations(group_ids: np.ndarray, dependent: np.ndarray) -> int:
        sample_values = np.empty_like(dependent)
        sample_values[group_ids] = dependent
        if np.array_equal(sample_values[group_ids], dependent):
            return 0
        pairs, counts = np.unique(
            group_ids * len(group_ids) + dependent, return_counts=True
        )
        group_starts = np.flatnonzero(np.diff(pairs // len(group_ids), prepend=-1))
        return len(group_ids) - np.maximum.reduceat(counts, group_starts).sum()

    def screen_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (bounds, duplicates), rows_seen = np.zeros((2, len(fd_tuples)), np.int64), 0
        for batch in batches:
            rows_seen += len(batch)
            codes = {
                name: batch[name].dictionary_encode("encode").indices.to_numpy()
                for name in batch.column_names
            }
            grouped_by = None
            for idx in np.flatnonzero(bounds <= 4 * tolerance * rows_seen):
                determinant, dependent = fd_tuples[idx]
                if determinant != grouped_by:
                    group_ids = np.zeros(len(batch), np.int64)
                    grouped_by = determinant
                    for name in determinant:
                        group_ids = pd.factorize(group_ids * len(batch) + codes[name])[
                            0
                        ]
                bounds[idx] += count_batch_violations(group_ids, codes[dependent])
                duplicates[idx] += len(batch) - group_ids.max() - 1
        yield pa.record_batch(
            {"number": range(len(fd_tuples)), "bound": bounds, "repeats": duplicates}
        )

    if not fds:
        return {}, set()
    fd_tuples = list(map(tuple, fds))
    partition_stats = rows.mapInArrow(
        screen_partition, "number long, bound long, repeats long"
    )
    totals = partition_stats.groupBy("number").sum("bound", "repeats").collect()
    return (
        {fds[idx]: bound for idx, bound, _ in totals},
        {fds[idx].determinant for idx, _, duplicates in totals if duplicates},
    )


def _keys_among(
    rows: DataFrame, determinants: Sequence[tuple], total: int
) -> set[tuple]:
    """Return the determinants that are unique keys, i.e. whose distinct count equals ``total``."""
    if not determinants:
        return set()
    exploded = _explode_column_sets(rows, determinants)
    repartitioned = exploded.repartition(
        estimate_partition_count(rows) * len(determinants), *exploded.columns
    )
    distinct_counts = repartitioned.distinct().groupBy("number").count()
    return {
        determinants[idx] for idx, count in distinct_counts.collect() if count == total
    }


def _count_violations(
    rows: DataFrame, fds: Sequence[FunctionalDependency]
) -> Counter[FunctionalDependency]:
    """Count, per dependency, the rows whose dependent isn't the mode of their determinant group.

    The dependencies have passed screening, so each task emits few distinct dependent values per
    determinant value, however many rows share it. A single shuffle on the determinant value
    therefore serves both aggregations.
    """
    if not fds:
        return Counter()
    partial_counts = _preaggregate_column_sets(
        rows, [(*fd.determinant, fd.dependent) for fd in fds]
    )
    *group_keys, dependent, _ = partial_counts.columns
    totals = (
        partial_counts.repartition(estimate_partition_count(rows), *group_keys)
        .groupBy(*group_keys, dependent)
        .agg(*named_columns(count="sum(count)"))
        .groupBy(*group_keys)
        .agg(*named_columns(violations="sum(count) - max(count)"))
        .groupBy("number")
        .sum("violations")
    )
    return Counter({fds[idx]: count for idx, count in totals.collect()})


def _preaggregate_column_sets(
    rows: DataFrame, choices: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Like ``_explode_column_sets``, but combine each buffered chunk's duplicates into a ``count``."""

    def aggregate_chunk(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = pa.concat_batches(batches)
        codes = {
            name: chunk[name].dictionary_encode("encode").indices.to_numpy()
            for name in used_columns
        }
        for idx, (first, *rest) in enumerate(choices):
            group_ids = codes[first].astype(np.int64)
            for name in rest:
                group_ids = pd.factorize(group_ids * len(chunk) + codes[name])[0]
            counts = np.bincount(group_ids)
            sample_indices = np.empty_like(counts)
            sample_indices[group_ids] = np.arange(len(chunk))
            values = chunk.select([first, *rest]).take(sample_indices).columns
            yield pa.record_batch(
                [np.full(len(counts), idx), *values, counts], output_columns
            )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if (
                sum(map(len, buffer)) >= _TALLIED_ROWS
                or sum(b.nbytes for b in buffer) > 2**26
            ):
                yield from aggregate_chunk(buffer)
                buffer = []
        if buffer:
            yield from aggregate_chunk(buffer)

    used_columns = sorted({name for columns in choices for name in columns})
    string_df = rows.select(
        *named_columns(**{name: f"string({name})" for name in used_columns})
    )
    output_columns = [
        "number",
        *[f"value_{i}" for i in range(len(choices[0]))],
        "count",
    ]
    output_types = ["long", *["string"] * len(choices[0]), "long"]
    return string_df.mapInArrow(
        aggregate_partition, ", ".join(map(" ".join, zip(output_columns, output_types)))
    )


def _explode_column_sets(
    rows: DataFrame, choices: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Emit each row once per equal-sized column set, with its index (``number``) and string values."""
    used_columns = sorted({name for columns in choices for name in columns})
    string_df = rows.select(
        *named_columns(**{name: f"string({name})" for name in used_columns})
    )
    stack_args = ", ".join(
        ", ".join([str(idx), *columns]) for idx, columns in enumerate(choices)
    )
    output_columns = ["number", *[f"value_{i}" for i in range(len(choices[0]))]]
    return string_df.selectExpr(
        f"stack({len(choices)}, {stack_args}) AS ({', '.join(output_columns)})"
    )
