"""A working-set solver for sparse ordinal regression over millions of features.

The driver holds only the active features. The full matrix is stored once, partitioned by feature
into size-bounded blocks. Each pass computes every feature's gradient without a shuffle and collects
the columns with the largest magnitudes. These are added to the working set, and features whose
weight has returned to zero are removed. Once no inactive feature's gradient exceeds its penalty,
the solution is optimal over all features.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyport.llm.arrays import concat_ranges, run_start_mask
from tallyport.llm.ordinal import TOLERANCE, SparseRows, fit_ordinal, score_gradients

BLOCK_SCHEMA = "block bigint, cells binary"
_FEATURE_COLUMN_SCHEMA = (
    "feature bigint, steepness double, rows array<int>, values array<float>"
)
# Each block is a small Parquet file. Values repeat, which suits dictionary encoding. Hashes and row
# indices vary little in their high bytes, which suits byte stream split.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": ["values.list.element"],
    "use_byte_stream_split": ["feature", "rows.list.element"],
}


def encode_blocks(
    features: np.ndarray, matrix: SparseRows, num_blocks: int
) -> pa.RecordBatch:
    """Encode matrix rows as ``BLOCK_SCHEMA`` records; ``features`` are the sorted column hashes."""
    order = np.argsort(matrix.columns, kind="stable")
    hashes = features[matrix.columns[order]]
    rows = np.int32(matrix.rows[order])
    values = np.float32(matrix.values[order])
    bounds = np.searchsorted(
        ((hashes >> 32) + (1 << 31)) * num_blocks >> 32, np.arange(num_blocks + 1)
    )
    packed = [
        _serialize_block(hashes[a:b], rows[a:b], values[a:b])
        for a, b in pairwise(bounds)
    ]
    return pa.record_batch({"block": np.arange(num_blocks), "cells": packed})


def merge_blocks(partial_blocks: DataFrame, num_blocks: int) -> DataFrame:
    """Merge partial blocks into one row per block, with entries sorted by feature."""

    def merge_group(group: pa.Table) -> pa.Table:
        features, sizes, rows, values = map(
            np.concatenate, zip(*map(_deserialize_block, group["cells"]))
        )
        hashes = np.repeat(features, sizes)
        order = np.lexsort((rows, hashes))
        packed = _serialize_block(hashes[order], rows[order], values[order])
        return pa.table({"block": group["block"][:1], "cells": [packed]})

    return (
        partial_blocks.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(merge_group, BLOCK_SCHEMA)
    )


class WorkingSet:
    """The active ``features`` of the stored ``blocks``, with their ``matrix`` and ``weights``."""

    def __init__(
        self, blocks: DataFrame, rows: int, penalty: float, features_per_block: int
    ):
        self._blocks = blocks
        self._penalty = penalty
        self._step = features_per_block
        self.features = np.zeros(0, np.int64)
        self.weights = np.zeros(0)
        self.matrix = SparseRows(self.features, self.features, self.weights, (rows, 0))

    def fit(self, grades: np.ndarray, grade_count: int) -> np.ndarray:
        """Fit the weights to ``grades`` in place and return the grade thresholds.

        The tolerance starts loose, because an approximate fit is enough to find the inactive
        features whose gradients far exceed the penalty.
        """
        thresholds, tolerance = None, 1.0
        while True:
            self.weights, thresholds = fit_ordinal(
                self.matrix,
                grades,
                grade_count,
                self._penalty,
                self.weights,
                thresholds,
                tolerance,
            )
            self._drop_unused()
            candidates = self._steepest(
                score_gradients(self.matrix.times(self.weights), grades, thresholds)
            )
            if not len(candidates) and tolerance == TOLERANCE:
                return thresholds
            max_violation = (
                candidates["steepness"].to_numpy().max(initial=0) - self._penalty
            )
            tolerance = max(min(tolerance / 2, max_violation / 4), TOLERANCE)
            self._take_in(candidates)

    def _drop_unused(self) -> None:
        is_active, (rows, columns, values, (num_rows, _)) = (
            self.weights != 0,
            self.matrix,
        )
        entry_mask = is_active[columns]
        column_map = np.cumsum(is_active) - 1
        self.features, self.weights = self.features[is_active], self.weights[is_active]
        shape = num_rows, len(self.features)
        self.matrix = SparseRows(
            rows[entry_mask], column_map[columns[entry_mask]], values[entry_mask], shape
        )

    def _take_in(self, candidates: pa.Table) -> None:
        rows = candidates["rows"].combine_chunks()
        values = candidates["values"].combine_chunks()
        columns = rows.value_parent_indices().to_numpy() + len(self.features)
        coo_arrays = map(
            np.append, self.matrix[:3], (rows.flatten(), columns, values.flatten())
        )
        self.features = np.append(self.features, candidates["feature"].to_numpy())
        self.weights = np.append(self.weights, np.zeros(len(candidates)))
        self.matrix = SparseRows(
            *coo_arrays, (self.matrix.shape[0], len(self.features))
        )

    def _steepest(self, row_gradients: np.ndarray) -> pa.Table:
        """Collect each block's inactive features whose gradients most exceed their penalty."""
        active_features = self.features
        top_k = self._step
        cutoff = self._penalty + 2 * TOLERANCE

        def select_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed in (packed for batch in batches for packed in batch["cells"]):
                features, sizes, rows, values = _deserialize_block(packed)
                starts = np.cumsum(sizes) - sizes
                squared_norms = np.add.reduceat(values**2, starts, dtype=float)
                gradients = np.add.reduceat(values * row_gradients[rows], starts)
                magnitudes = np.abs(gradients) / np.sqrt(1 + squared_norms)
                selected = np.flatnonzero(magnitudes > cutoff)
                selected = selected[~np.isin(features[selected], active_features)]
                selected = selected[
                    np.argsort(-magnitudes[selected], kind="stable")[:top_k]
                ]
                entry_indices = concat_ranges(starts[selected], sizes[selected])
                offsets = np.append(0, np.cumsum(sizes[selected]))
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, arr[entry_indices])
                    for arr in (rows, values)
                ]
                columns = [features[selected], magnitudes[selected], *list_arrays]
                yield pa.record_batch(
                    columns, ["feature", "steepness", "rows", "values"]
                )

        return (
            self._blocks.mapInArrow(select_candidates, _FEATURE_COLUMN_SCHEMA)
            .toArrow()
            .sort_by("feature")
        )


def _serialize_block(hashes: np.ndarray, rows: np.ndarray, values: np.ndarray) -> bytes:
    starts = np.flatnonzero(run_start_mask(hashes))
    sink = pa.BufferOutputStream()
    list_arrays = [
        pa.ListArray.from_arrays(np.append(starts, len(arr)), arr)
        for arr in (rows, values)
    ]
    table = pa.table([hashes[starts], *list_arrays], ["feature", "rows", "values"])
    pq.write_table(table, sink, **_PARQUET_OPTIONS)
    return sink.getvalue().to_pybytes()


def _deserialize_block(packed: pa.BinaryScalar) -> list[np.ndarray]:
    """Return a block's feature hashes, entry counts per feature, row indices and values."""
    table = pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read(use_threads=False)
    features, rows, values = (column.combine_chunks() for column in table.columns)
    return list(
        map(
            np.asarray,
            (features, rows.value_lengths(), rows.flatten(), values.flatten()),
        )
    )
