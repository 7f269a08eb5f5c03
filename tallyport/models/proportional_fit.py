"""Iterative proportional fitting over a sparse table of links (Deming and Stephan, 1940).

Links start with equal values. Each round scales them to sum to each target's demand, then to each
source's supply. Even if the demands are infeasible, the state after each full round converges
(Gietl and Reffel, 2013), but this can take many thousands of rounds. Links are therefore grouped
into connected components (*families*), and each family is fitted in memory within one task.
Families with too many links for one task run the same algorithm using distributed joins.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns
from tallyport.operators.components import connected_components
from tallyport.operators.frames import observe_metrics
from tallyport.operators.joins import look_up
from tallyport.session import checkpointed

_RESULT_SCHEMA = (
    "source string, target string, weight double, rounds int, converged boolean"
)
_LINKS_PER_TASK = 100_000
_ROUNDS_PER_CONVERGENCE_CHECK = 16
# Lower bound for weights that tend to zero, so that sums of weights never underflow.
_MIN_WEIGHT = 1e-150


@dataclass(frozen=True)
class ProportionalFit:
    """Iterative proportional fitting with configurable convergence and size limits.

    A family has converged when no weight's relative growth in a round exceeds ``tolerance``. The
    test is relative because a tiny weight that is still growing can become significant later.
    Families with up to ``max_task_links`` links run for at most ``max_rounds``, and larger ones
    for at most ``max_joined_rounds``.
    """

    tolerance: float = 1e-10
    max_rounds: int = 1_000_000
    max_task_links: int = 1_000_000
    max_joined_rounds: int = 1_000

    def weights(self, links: DataFrame) -> DataFrame:
        """Compute each link's share of its source's supply, along with the convergence status.

        ``links`` has one row per string ``source`` and ``target``, with the source's ``supply`` and
        the target's ``demand``, both positive. Returns ``source``, ``target``, ``weight``, the
        number of ``rounds`` run and whether the fit ``converged``.
        """
        spark = links.sparkSession
        with Scratch(spark) as scratch:
            links = scratch.keep(
                links.selectExpr("source", "target", "double(supply)", "double(demand)")
            )
            labelled_links = scratch.keep(_with_families(links))
            link_count, max_family_size = labelled_links.selectExpr(
                "count(*)", "max(family_links)"
            ).first()
            num_buckets = max(
                link_count // _LINKS_PER_TASK, spark.sparkContext.defaultParallelism
            )
            tolerance = self.tolerance
            max_rounds = self.max_rounds
            fitted = (
                labelled_links.filter(f"family_links <= {self.max_task_links}")
                .groupBy(
                    *named_columns(bundle=f"pmod(xxhash64(family), {num_buckets})")
                )
                .applyInArrow(
                    lambda bucket: _fit_partition(bucket, tolerance, max_rounds),
                    _RESULT_SCHEMA,
                )
            )
            if link_count and max_family_size > self.max_task_links:
                large_families = labelled_links.filter(
                    f"family_links > {self.max_task_links}"
                )
                fitted = fitted.unionByName(self._fit_by_joins(large_families, scratch))
            return checkpointed(fitted)

    def _fit_by_joins(self, links: DataFrame, scratch: Scratch) -> DataFrame:
        link_cols = ["source", "target", "supply", "demand"]
        state = scratch.keep(links.selectExpr(*link_cols, "1 / supply AS weight"))
        for rounds in range(1, self.max_joined_rounds + 1):
            inflows = state.groupBy("target").agg(
                *named_columns(inflow="sum(supply * weight)")
            )
            scaled = look_up(state, inflows, ["target"]).selectExpr(
                "*", "weight * demand / inflow AS scaled"
            )
            outflows = scaled.groupBy("source").agg(
                *named_columns(outflow="sum(scaled)")
            )
            updated, observation = observe_metrics(
                look_up(scaled, outflows, ["source"]),
                growth="max(scaled / outflow / weight) - 1",
            )
            weight_expr = f"greatest(scaled / outflow, {_MIN_WEIGHT}) AS weight"
            state = scratch.replace(state, updated.selectExpr(*link_cols, weight_expr))
            if converged := rounds > 1 and observation.get["growth"] <= self.tolerance:
                break
        return state.selectExpr(
            "source",
            "target",
            "weight",
            f"{rounds} AS rounds",
            f"{converged} AS converged",
        )


def _with_families(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("concat('>', source) AS a", "concat('<', target) AS b")
    families = (
        connected_components(edges)
        .filter("startswith(node, '>')")
        .selectExpr("substring(node, 2) AS source", "component AS family")
    )
    labelled_links = links.join(families, "source")
    family_sizes = labelled_links.groupBy("family").agg(
        *named_columns(family_links="count(*)")
    )
    return look_up(labelled_links, family_sizes, ["family"])


def _fit_partition(links: pa.Table, tolerance: float, max_rounds: int) -> pa.Table:
    """Fit a batch of complete families in memory. Each stops independently of the others."""
    links = links.sort_by([("source", "ascending"), ("target", "ascending")])
    keys = [
        links[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in ("source", "target", "family")
    ]
    supplies = links["supply"].to_numpy()
    demands = links["demand"].to_numpy()
    weights = 1 / supplies
    rounds = np.zeros(len(links), np.int32)
    is_active = np.ones(len(links), bool)
    round_num = 0
    while is_active.any() and round_num < max_rounds:
        rows = np.flatnonzero(is_active)
        source, target, family = (
            np.unique(key[rows], return_inverse=True)[1] for key in keys
        )
        weight = weights[rows]
        supply = supplies[rows]
        demand = demands[rows]
        while is_active[rows].all() and round_num < max_rounds:
            for round_num in range(
                round_num + 1,
                min(round_num + _ROUNDS_PER_CONVERGENCE_CHECK, max_rounds) + 1,
            ):
                prev_weight = weight
                scaled = weight * demand / np.bincount(target, supply * weight)[target]
                weight = np.maximum(
                    scaled / np.bincount(source, scaled)[source], _MIN_WEIGHT
                )
            is_growing = (weight > prev_weight * (1 + tolerance)) | (round_num == 1)
            is_active[rows] = np.bincount(family, is_growing)[family] > 0
        weights[rows], rounds[rows] = weight, round_num
    result_cols = {"weight": weights, "rounds": rounds, "converged": ~is_active}
    return pa.table(
        {"source": links["source"], "target": links["target"], **result_cols}
    )
