"""Low-rank completion of a tall matrix using alternating least squares (ALS).

Each cell is modelled as a row level plus a column effect plus the dot product of row loadings and
column factors. The matrix may have any number of rows but has few columns, so the column parameters
are small enough to send to every task. In each pass, a task solves for its rows' loadings and
accumulates the normal equations for the columns. Only those sums are shuffled, never the rows.

Cells are reweighted by their residuals (Cauchy weights) to make the fit robust to outliers.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REWEIGHT_ITERATIONS = 3
# Row levels are almost unpenalised; this only keeps them defined when all weights are near zero.
_LEVEL_RIDGE = 1e-3


@dataclass(frozen=True)
class LowRank:
    """Column parameters of the model. ``columns`` holds each column's effect, then its factors.

    A residual of ``outlier_scale`` halves a cell's weight. ``row_ridge`` shrinks the loadings of
    sparse rows towards zero. Rows with no observed cells default to ``usual_level``.
    """

    columns: np.ndarray
    row_ridge: float = 0.3
    outlier_scale: float = 0.5
    usual_level: float = 0.0

    def completed(self, array_col: Column | str) -> Column:
        """Return the fitted value for every element of ``array_col``, where null means missing."""

        @F.arrow_udf("array<double>")
        def predict(rows: pa.Array) -> pa.Array:
            medians, deviations, is_observed = self._centred(rows)
            fitted = medians + self._fitted(self._solve_rows(deviations, is_observed))
            offsets = np.arange(len(rows) + 1) * len(self.columns)
            return pa.ListArray.from_arrays(offsets, fitted.ravel())

        return predict(array_col)

    def moments(self, rows: pa.Array) -> np.ndarray:
        """Return the non-empty row count, sum of levels and normal equations as one flat array."""
        medians, deviations, is_observed = self._centred(rows)
        loadings = self._solve_rows(deviations, is_observed)
        weights = self._weights(deviations - self._fitted(loadings), is_observed)
        design = _with_intercept(loadings)
        lhs = weights.T @ _row_outer_products(design)
        weighted_y = (weights * (deviations - loadings[:, :1])).T
        levels = medians[is_observed.any(axis=1)]
        return np.concatenate(
            [[len(levels), levels.sum()], lhs.ravel(), (weighted_y @ design).ravel()]
        )

    def stepped(
        self, moments: np.ndarray, prior: np.ndarray, ridge: float
    ) -> "LowRank":
        """Return the model updated from summed ``moments``, shrunk towards ``prior`` by ``ridge``."""
        num_columns, dim = self.columns.shape
        (row_count, level_sum), lhs, rhs = np.split(
            moments, [2, 2 + num_columns * dim * dim]
        )
        lhs = lhs.reshape(num_columns, dim, dim) + ridge * np.eye(dim)
        columns = _solve_batch(lhs, rhs.reshape(num_columns, dim) + ridge * prior)
        # Round for reproducibility: the last digits depend on the order task results are summed in.
        return replace(
            self,
            columns=columns.round(6),
            usual_level=round(level_sum / max(row_count, 1), 6),
        )

    def _centred(self, rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = (
            rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(self.columns))
        )
        is_observed = ~np.isnan(values)
        has_values = is_observed.any(axis=1, keepdims=True)
        medians = np.nanmedian(
            np.where(has_values, values, self.usual_level), axis=1, keepdims=True
        )
        return medians, np.where(is_observed, values - medians, 0), is_observed

    def _solve_rows(
        self, deviations: np.ndarray, is_observed: np.ndarray
    ) -> np.ndarray:
        """Return each row's level (relative to its median), followed by its loadings."""
        design = _with_intercept(self.columns)
        dim = self.columns.shape[1]
        ridge = np.diag([_LEVEL_RIDGE] + [self.row_ridge] * (dim - 1))
        loadings = np.zeros((len(deviations), dim))
        for _ in range(_REWEIGHT_ITERATIONS):
            weights = self._weights(deviations - self._fitted(loadings), is_observed)
            lhs = (weights @ _row_outer_products(design)).reshape(-1, dim, dim) + ridge
            loadings = _solve_batch(
                lhs, (weights * (deviations - self.columns[:, 0])) @ design
            )
        return loadings

    def _fitted(self, loadings: np.ndarray) -> np.ndarray:
        return loadings @ _with_intercept(self.columns).T + self.columns[:, 0]

    def _weights(self, residuals: np.ndarray, is_observed: np.ndarray) -> np.ndarray:
        return is_observed / (1 + (residuals / self.outlier_scale) ** 2)


def fit_columns(
    df: DataFrame,
    array_cols: Sequence[str],
    initial_model: LowRank,
    passes: int = 6,
    ridge: float = 10,
) -> list[LowRank]:
    """Fit one model per column in ``array_cols``, sharing the same ``passes`` over the data.

    ``ridge`` shrinks sparse matrix columns towards ``initial_model``. A matrix column with no
    observed cells keeps its initial parameters.
    """
    models = [initial_model] * len(array_cols)
    for _ in range(passes):
        moments = _aggregate_moments(df.select(*array_cols), models)
        if not len(moments):
            break
        models = [
            model.stepped(model_moments, initial_model.columns, ridge)
            for model, model_moments in zip(models, np.split(moments, len(models)))
        ]
    return models


def _aggregate_moments(df: DataFrame, models: Sequence[LowRank]) -> np.ndarray:
    def sum_partition_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.concatenate(
                [model.moments(rows) for model, rows in zip(models, batch.columns)]
            )
            for batch in batches
        )
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(len(total)), "moment": total})

    sums = (
        df.mapInArrow(sum_partition_moments, "place long, moment double")
        .groupBy("place")
        .sum("moment")
    )
    return sums.toArrow().sort_by("place").column(1).to_numpy()


def _with_intercept(factors: np.ndarray) -> np.ndarray:
    """Build a design matrix from ``factors`` by replacing the bias column with ones."""
    return np.column_stack([np.ones(len(factors)), factors[:, 1:]])


def _row_outer_products(design: np.ndarray) -> np.ndarray:
    return (design[:, :, None] * design[:, None, :]).reshape(len(design), -1)


def _solve_batch(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
