"""Minimum covariance determinant (MCD) estimation in SQL, for many pools of points at once.

The estimate is the mean and covariance of the ``support`` fraction of a pool's points whose
covariance has the smallest determinant. It is found by concentration steps (C-steps; Rousseeuw and
Van Driessen, 1999): keep the points nearest to the current estimate, then re-estimate. A fixed
variance is added to each dimension as regularisation (Boudt et al., 2020), so that a feature that
is zero for most points does not make the covariance singular.

Each model is one row: the mean ``m_i`` and the Cholesky factor ``l_i_j`` of the covariance.
"""

from collections.abc import Callable, Iterator, Mapping
from math import exp, lgamma, log

from pyspark.sql import DataFrame

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns
from tallyport.operators.frames import observe_metrics
from tallyport.operators.joins import look_up
from tallyport.operators.winners import greatest_per_key

# Number of bins per unit of log distance, used to rank points. Points in the same bin are tied.
_RADIAL_BINS = 64


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at ``value``."""
    shape, x = dof / 2, value / 2
    return sum(
        exp((shape + k) * log(x) - x - lgamma(shape + k + 1)) for k in range(1000)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class RobustCovariance:
    """MCD estimator. ``spreads`` maps each feature column to its minimum standard deviation."""

    def __init__(self, spreads: Mapping[str, float], support: float = 0.6):
        if not 0.5 <= support < 1 or min(spreads.values()) <= 0:
            raise ValueError(
                "support must lie in [0.5, 1) and spreads must be positive"
            )
        self.columns = list(spreads)
        self.spreads = list(spreads.values())
        self.support = support
        self._axes = range(len(spreads))
        self._cells = [(i, j) for i in self._axes for j in range(i + 1)]
        self._model = [
            *(f"m_{i}" for i in self._axes),
            *(f"l_{i}_{j}" for i, j in self._cells),
        ]
        self._sums = {
            "n": "1D",
            **{f"s_{i}": self.columns[i] for i in self._axes},
            **{
                f"s_{i}_{j}": f"{self.columns[i]} * {self.columns[j]}"
                for i, j in self._cells
            },
        }

    def fit(self, points: DataFrame, scratch: Scratch) -> DataFrame:
        """Fit one model for each value of the non-null column ``pool``.

        C-steps run on three initial estimates in parallel until no determinant reaches a new
        minimum. This always terminates because the regularisation bounds the determinant from
        below. The best model is then refitted on all the points it classifies as inliers.
        """
        models = scratch.keep(self._starts(points, scratch))
        while True:
            updated_models, observation = observe_metrics(
                self._concentrate(points, models),
                falling="count_if(log_det < before - 0.01)",
            )
            models = scratch.keep(updated_models).selectExpr(
                "* EXCEPT (before)", "least(before, log_det) AS before"
            )
            if not observation.get["falling"]:
                break
        best_models = scratch.keep(
            greatest_per_key(models, ["pool"], ["-log_det", "start"])
        )
        inliers = self.distances(look_up(points, best_models, ["pool"])).filter(
            f"distance <= sqrt({chi_square_quantile(0.975, len(self.columns))})"
        )
        sums = inliers.groupBy("pool").agg(*self._summed())
        return scratch.keep(self._estimate(sums, ["pool"], trimmed_to=0.975))

    def blend(self, models: DataFrame, key: str) -> DataFrame:
        """Average the models' means and covariances per ``key``, weighted by ``weight``."""
        means = {f"m_{i}": f"sum(weight * m_{i})" for i in self._axes}
        covariances = {
            f"c_{i}_{j}": " + ".join(
                f"sum(weight * l_{i}_{k} * l_{j}_{k})" for k in range(j + 1)
            )
            for i, j in self._cells
        }
        blended = models.groupBy(key).agg(*named_columns(**means, **covariances))
        return blended.selectExpr(
            key, *means, *self._factors(lambda i, j: f"c_{i}_{j}")
        )

    def distances(self, df: DataFrame) -> DataFrame:
        """Replace each row's joined model columns with its Mahalanobis ``distance`` to that model."""
        whitened_cols = [f"z_{i}" for i in self._axes]
        whitening_exprs = [
            f"({self.columns[i]} - m_{i}{''.join(f' - l_{i}_{j} * z_{j}' for j in range(i))})"
            f" / l_{i}_{i} AS z_{i}"
            for i in self._axes
        ]
        return df.selectExpr("*", *whitening_exprs).selectExpr(
            f"* EXCEPT ({', '.join(whitened_cols + self._model)})",
            f"sqrt({' + '.join(f'{z} * {z}' for z in whitened_cols)}) AS distance",
        )

    def _starts(self, points: DataFrame, scratch: Scratch) -> DataFrame:
        """Build the initial estimates for each pool.

        One uses the medians and the minimum standard deviations. The other two have the smallest
        determinants among the fits to the whole pool and to each half of a median split. An
        outlier cluster lies on one side of the median in some dimension, so the other half is
        uncontaminated.
        """
        # Rounding to a tenth of the spread bounds the distinct values that percentile() buffers.
        medians = {
            f"m_{i}": f"percentile(floor({column} / {spread / 10}D + 0.5), 0.5) * {spread / 10}D"
            for i, (column, spread) in enumerate(zip(self.columns, self.spreads))
        }
        diagonal = {
            f"l_{i}_{j}": f"{self.spreads[i] * (i == j)}D" for i, j in self._cells
        }
        median_models = scratch.keep(
            points.groupBy("pool").agg(*named_columns(**medians, **diagonal))
        )
        subset_ids = ", ".join(
            f"{2 * i + 2} + int({self.columns[i]} > m_{i})" for i in self._axes
        )
        subset_sums = (
            look_up(points, median_models, ["pool"])
            .selectExpr(
                "pool", *self.columns, f"explode(array(1, {subset_ids})) AS start"
            )
            .groupBy("pool", "start")
            .agg(*self._summed())
            .selectExpr("*", "n / max(n) OVER (PARTITION BY pool) AS share")
            .filter("share >= 0.4")
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY pool ORDER BY log_det, start) AS place"
        )
        ranked_models = self._estimate(subset_sums, ["pool", "start"]).selectExpr(
            "pool", rank_expr, *self._model
        )
        initial_models = median_models.selectExpr(
            "pool", "0 AS start", *self._model
        ).union(ranked_models)
        return initial_models.filter("start <= 2").selectExpr(
            "*", "double('inf') AS before"
        )

    def _concentrate(self, points: DataFrame, models: DataFrame) -> DataFrame:
        """Run one C-step. Pre-aggregating by distance bin avoids sorting or collecting a pool."""
        keys = ["pool", "start", "before"]
        bin_sums = (
            self.distances(look_up(points, models, ["pool"]))
            .selectExpr("*", f"floor({_RADIAL_BINS} * log1p(distance)) AS ring")
            .groupBy(*keys, "ring")
            .agg(*self._summed())
        )
        model_window = "PARTITION BY pool, start"
        support_size = f"ceil({self.support} * sum(n) OVER ({model_window}))"
        preceding_count = f"(sum(n) OVER ({model_window} ORDER BY ring) - n)"
        sums = (
            bin_sums.selectExpr(
                "*",
                f"greatest(0, least(1, ({support_size} - {preceding_count}) / n)) AS share",
            )
            .groupBy(*keys)
            .agg(
                *named_columns(**{name: f"sum(share * {name})" for name in self._sums})
            )
        )
        return self._estimate(sums, keys, trimmed_to=self.support)

    def _summed(self) -> list:
        return named_columns(
            **{name: f"sum({term})" for name, term in self._sums.items()}
        )

    def _estimate(
        self, sums: DataFrame, keys: list[str], trimmed_to: float = 1
    ) -> DataFrame:
        """Fit models from sufficient statistics, with a normal consistency correction if trimmed."""
        num_dims, correction = len(self.columns), 1.0
        if trimmed_to < 1:
            correction = trimmed_to / chi_square_cdf(
                chi_square_quantile(trimmed_to, num_dims), num_dims + 2
            )

        def covariance(i: int, j: int) -> str:
            ridge = self.spreads[i] ** 2 * (i == j)
            return f"{ridge}D + {correction}D * (s_{i}_{j} - s_{i} * s_{j} / n) / n"

        model_exprs = [
            *(f"s_{i} / n AS m_{i}" for i in self._axes),
            *self._factors(covariance),
        ]
        log_det = " + ".join(f"2 * ln(l_{i}_{i})" for i in self._axes)
        return sums.selectExpr(*keys, *model_exprs).selectExpr(
            "*", f"{log_det} AS log_det"
        )

    def _factors(self, covariance: Callable[[int, int], str]) -> Iterator[str]:
        """Yield SQL expressions for the Cholesky factor's entries, in dependency order."""
        for i, j in self._cells:
            residual = covariance(i, j) + "".join(
                f" - l_{i}_{k} * l_{j}_{k}" for k in range(j)
            )
            yield (
                f"sqrt({residual}) AS l_{i}_{j}"
                if i == j
                else f"({residual}) / l_{j}_{j} AS l_{i}_{j}"
            )
