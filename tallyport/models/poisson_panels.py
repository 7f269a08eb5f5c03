"""Poisson regression with two-way fixed effects and standard errors clustered by unit.

The data consists of many *panels* of units by periods. Each panel has its own unit and period
fixed effects; only the coefficients are shared (Santos Silva and Tenreyro, 2006). Given the
coefficients, a task can therefore fit a panel's effects and partial them out of the regressors
independently of other panels. Newton's method on the coefficients (iteratively reweighted least
squares) then takes one pass per step and collects only a few aggregates to the driver.

Unit effects have a closed form, which leaves one equation per period. Solving these directly gives
the same result as alternating projections, without the slow convergence on weakly connected panels.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns, is_in

CONVERGED = "CONVERGED"
NOT_IDENTIFIED = "NOT_IDENTIFIED"
DIVERGED = "DIVERGED"

_MAX_FIXED_EFFECT_STEPS = 200
_TOLERANCE = 1e-9
# Variation below this threshold, relative to a regressor's scale, is treated as rounding error.
_MIN_VARIATION = 1e-22
_MIN_EIGENVALUE = 1e-11


@dataclass(frozen=True)
class PoissonFit:
    """Result of fitting one model. Coefficients and standard errors are set only if ``CONVERGED``.

    ``NOT_IDENTIFIED`` means a regressor is collinear with the fixed effects or other regressors.
    ``DIVERGED`` means the likelihood has no finite maximum, or the solver did not reach one.
    """

    status: str
    steps: int
    observations: int
    zeros: int
    units: int
    coefficients: tuple[float, ...] | None = None
    errors: tuple[float, ...] | None = None


def fit_poisson(
    observations: DataFrame, regressors: Sequence[str], max_steps: int = 60
) -> dict[int, PoissonFit]:
    """Fit a separate regression for each value of ``model``, sharing passes over the data.

    ``observations`` has one row per integer ``model``, ``panel``, ``unit`` and ``period``, with a
    non-negative outcome ``y`` and the ``regressors``. The number of models and periods must be
    small, and each panel must fit in one task. Within a panel, units and periods with no positive
    outcome are dropped. Standard errors use the sandwich estimator with no small-sample correction.
    """
    cell_expr = (
        f"struct(unit, period, double(y) AS y, array({', '.join(regressors)}) AS x)"
    )
    is_informative = " AND ".join(
        f"max(y) OVER (PARTITION BY model, panel, {key}) > 0"
        for key in ("unit", "period")
    )
    with Scratch(observations.sparkSession) as scratch:
        panels = scratch.keep(
            observations.repartition("model", "panel")
            .selectExpr("*", f"{is_informative} AS is_informative")
            .filter("is_informative")
            .groupBy("model", "panel")
            .agg(*named_columns(cells=f"sort_array(collect_list({cell_expr}))"))
        )
        models = panels.select("model").distinct().collect()
        solvers = {
            model: _NewtonSolver(len(regressors), max_steps) for (model,) in models
        }
        fits = {}
        while solvers:
            coefficients = {model: solver.trial for model, solver in solvers.items()}
            for moments in _aggregate_moments(panels, coefficients, len(regressors)):
                if fit := solvers[moments.model].step(moments):
                    fits[moments.model] = fit
                    del solvers[moments.model]
    return fits


class _NewtonSolver:
    """Newton's method for one model, with step halving when the likelihood decreases."""

    def __init__(self, size: int, max_steps: int):
        self.trial = self._best = np.zeros(size)
        self._likelihood = -np.inf
        self._steps = 0
        self._max_steps = max_steps

    def step(self, moments) -> PoissonFit | None:
        """Update ``trial`` from the moments evaluated at it. Return the fit if finished, else None."""
        self._steps += 1
        counts = self._steps, moments.observations, moments.zeros, moments.units
        if (
            moments.unsettled
            or not moments.likelihood >= self._likelihood - 1e-12 * moments.total
        ):
            self.trial = (self._best + self.trial) / 2
        else:
            information = np.reshape(moments.information, (len(self.trial), -1))
            if _is_singular(information, np.array(moments.sizes)):
                return PoissonFit(
                    DIVERGED if self._steps > 1 else NOT_IDENTIFIED, *counts
                )
            bread = np.linalg.inv(information)
            self._best, self._likelihood = self.trial, moments.likelihood
            self.trial = self._best + bread @ moments.score
            if np.allclose(self.trial, self._best, _TOLERANCE, _TOLERANCE):
                variances = np.diag(
                    bread @ np.reshape(moments.meat, bread.shape) @ bread
                )
                std_errors = np.sqrt(np.maximum(variances, 0))
                return PoissonFit(
                    CONVERGED, *counts, (*self.trial.tolist(),), (*std_errors.tolist(),)
                )
        return PoissonFit(DIVERGED, *counts) if self._steps == self._max_steps else None


def _is_singular(information: np.ndarray, scales: np.ndarray) -> bool:
    variation = np.diag(information)
    if not (variation > _MIN_VARIATION * scales).all():
        return True
    correlations = information / np.sqrt(np.outer(variation, variation))
    return np.linalg.eigvalsh(correlations)[0] < _MIN_EIGENVALUE


def _aggregate_moments(
    panels: DataFrame, coefficients: Mapping[int, np.ndarray], size: int
) -> list:
    """Collect one row of moments per model.

    Scores are summed per unit first to form the meat of the clustered sandwich estimator.
    """
    indices = range(size)
    index_pairs = list(product(range(size), repeat=2))
    scalar_cols = ["observations", "zeros", "unsettled", "total", "likelihood"]
    vector_cols = {
        "score": [f"score_{i}" for i in indices],
        "sizes": [f"size_{i}" for i in indices],
        "information": [f"information_{i}_{j}" for i, j in index_pairs],
    }
    moment_cols = scalar_cols + [name for cols in vector_cols.values() for name in cols]

    def compute_unit_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dense_panels = _DensePanels(batch["cells"])
            models = batch["model"].to_numpy()
            moments = dense_panels.moments(
                np.array([coefficients[model] for model in models])
            )
            keys = models[dense_panels.panel].astype(
                np.int64
            ), dense_panels.units.astype(np.int64)
            yield pa.record_batch(
                [*keys, *moments.T.copy()], ["model", "unit", *moment_cols]
            )

    def sum_array_expr(terms: Iterable[str]) -> str:
        return f"array({', '.join(f'sum({term})' for term in terms)})"

    schema = ", ".join(
        ["model long", "unit long", *[f"{name} double" for name in moment_cols]]
    )
    aggregates = named_columns(
        units="count(*)",
        **{name: f"bigint(sum({name}))" for name in scalar_cols[:3]},
        **{name: f"sum({name})" for name in scalar_cols[3:]},
        **{name: sum_array_expr(cols) for name, cols in vector_cols.items()},
        meat=sum_array_expr(f"score_{i} * score_{j}" for i, j in index_pairs),
    )
    return (
        panels.filter(is_in("model", coefficients))
        .mapInArrow(compute_unit_moments, schema)
        .groupBy("model", "unit")
        .agg(*named_columns(**{name: f"sum({name})" for name in moment_cols}))
        .groupBy("model")
        .agg(*aggregates)
        .collect()
    )


class _DensePanels:
    """A batch of panels as dense arrays, with one row per (panel, unit) and one column per period."""

    def __init__(self, panel_cells: pa.Array):
        cells = panel_cells.flatten()
        units, periods, y = (
            cells.field(name).to_numpy() for name in ("unit", "period", "y")
        )
        panels = np.repeat(np.arange(len(panel_cells)), panel_cells.value_lengths())
        is_row_start = np.append(
            True, (units[1:] != units[:-1]) | (panels[1:] != panels[:-1])
        )
        index = np.cumsum(is_row_start) - 1, np.unique(periods, return_inverse=True)[1]
        self.panel = panels[is_row_start]
        self.units = units[is_row_start]
        self._first_rows = np.searchsorted(self.panel, np.arange(len(panel_cells)))

        x = cells.field("x").flatten().to_numpy().reshape(len(cells), -1)
        shape = len(self.units), index[1].max() + 1
        self._y = np.zeros(shape)
        self._x = np.zeros((*shape, x.shape[1]))
        self._is_observed = np.zeros(shape, bool)
        self._y[index], self._x[index], self._is_observed[index] = y, x, True
        self._row_totals = self._y.sum(axis=1, keepdims=True)
        self._period_totals = self._per_panel(self._y)
        self._is_free, self._is_base = self._support()

    def moments(self, coefficients: np.ndarray) -> np.ndarray:
        """Return per-row moments at each panel's ``coefficients``.

        The column order matches ``moment_cols`` in ``_aggregate_moments``.
        """
        y, is_positive = self._y, self._y > 0
        with np.errstate(all="ignore"):
            means = self._means(
                np.einsum("rtk,rk->rt", self._x, coefficients[self.panel])
            )
            x_within = self._demeaned(self._x, means)
            effects = self._period_steps(
                means, self._per_panel(means[:, :, None] * x_within)
            )
            x_within = self._demeaned(x_within - effects[self.panel], means)
            log_likelihood = np.where(is_positive, y * np.log(means / y), 0)
        is_converged = np.abs(self._per_panel(y - means)) <= 1e-6 * self._period_totals
        return np.column_stack(
            [
                self._is_observed.sum(axis=1),
                (self._is_observed & ~is_positive).sum(axis=1),
                ~is_converged.all(axis=1)[self.panel],
                self._row_totals,
                log_likelihood.sum(axis=1),
                np.einsum("rt,rtk->rk", y - means, x_within),
                np.einsum("rt,rtk->rk", means, self._x**2),
                np.einsum("rt,rtj,rtk->rjk", means, x_within, x_within).reshape(
                    len(y), -1
                ),
            ]
        )

    def _support(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the cells with a positive fitted mean and of each component's base period.

        Fitted means preserve all row and period totals. A zero cell can therefore have a positive
        mean only if value can be shifted around a cycle: out of its period through other rows, and
        into a period where its own row is positive. All other zeros are separated, meaning they
        are fitted exactly by fixed effects that diverge to infinity.
        """
        is_positive = self._y > 0
        periods = np.arange(self._y.shape[1])
        reachable = (
            self._per_panel(is_positive[:, :, None] & self._is_observed[:, None, :]) > 0
        )
        for _ in range(len(periods).bit_length()):
            reachable = reachable @ reachable
        is_free = self._is_observed & (
            reachable[self.panel] & is_positive[:, None, :]
        ).any(axis=2)
        connected_totals = (reachable & reachable.mT) * self._period_totals[:, None, :]
        return is_free, (connected_totals.argmax(axis=2) == periods) | (
            self._period_totals == 0
        )

    def _means(self, offsets: np.ndarray) -> np.ndarray:
        """Compute the fitted means. Logarithmic damping ensures each step raises the likelihood."""
        totals = np.where(self._period_totals > 0, self._period_totals, 1)
        effects = np.log(totals) - self._per_panel(self._y * offsets) / totals
        for _ in range(_MAX_FIXED_EFFECT_STEPS):
            exponents = np.where(self._is_free, offsets + effects[self.panel], -np.inf)
            shares = np.exp(exponents - exponents.max(axis=1, keepdims=True))
            means = shares * (self._row_totals / shares.sum(axis=1, keepdims=True))
            steps = self._period_steps(
                means, self._per_panel(self._y - means)[:, :, None]
            )[:, :, 0]
            spans = np.ptp(steps, axis=1, keepdims=True)
            if not (spans > _TOLERANCE / 100).any():
                break
            effects += steps * np.where(spans > 0, np.log1p(spans) / spans, 0)
        return means

    def _period_steps(self, means: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Solve the weighted normal equations for the period effects, fixing base periods at 0."""
        identity = np.eye(means.shape[1])
        adjacency = self._per_panel(
            means[:, :, None] * (means / self._row_totals)[:, None, :]
        )
        adjacency *= 1 - identity
        # Inflate the diagonal slightly to keep the system non-singular when means underflow.
        laplacian = (
            identity * (adjacency.sum(axis=2, keepdims=True) * (1 + 1e-14) + 1e-200)
            - adjacency
        )
        is_base = self._is_base[:, :, None]
        return np.linalg.solve(
            np.where(is_base | is_base.mT, identity, laplacian),
            np.where(is_base, 0, rhs),
        )

    def _demeaned(self, values: np.ndarray, means: np.ndarray) -> np.ndarray:
        return (
            values
            - np.einsum("rt,rtk->rk", means / self._row_totals, values)[:, None, :]
        )

    def _per_panel(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._first_rows, axis=0, dtype=float)
