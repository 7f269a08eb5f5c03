"""A cover tree for exact inner product search, run by one task on a single shard.

Appending ``sqrt(M**2 - |x|**2)`` to every vector maps them all onto a sphere of radius ``M`` and
preserves their inner products with a zero-padded query (Bachrach et al., 2014). The inner product
then depends only on the angle, which is a metric. Level ``i`` of the tree has covering radius
``pi / EXPANSION_BASE ** i``: a node's children are separated by more than that radius, and each
child's descendants lie within it (Beygelzimer, Kakade and Langford, 2006). By the triangle
inequality, a node's inner product and radius give lower and upper bounds for its whole subtree.
"""

from collections import deque
from collections.abc import Callable
from math import floor, log, pi

import numpy as np

from tallyport.llm.arrays import concat_ranges

EXPANSION_BASE = 1.3
# Up to this many points are faster to scan than to prune, so they become leaves directly.
_LEAF_SIZE = 16
# Angular tolerance, well above any floating-point rounding error.
_EPSILON = 1e-6


def project_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map ``vectors`` of norm at most ``max_norm`` onto the unit sphere by adding a dimension."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.minimum(np.maximum(cosines, -1), 1))


def inner_product_bounds(
    angles: np.ndarray, radii: np.ndarray, scale: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper inner product bounds within ``radii`` of centres at ``angles``.

    Angles are measured from the query. ``scale`` is the query's norm times the sphere's radius.
    """
    padded_radii = radii + _EPSILON
    tolerance = 1e-12 * scale
    return (
        scale * np.cos(np.minimum(angles + padded_radii, pi)) - tolerance,
        scale * np.cos(np.maximum(angles - padded_radii, 0)) + tolerance,
    )


def select_centres(
    points: np.ndarray, radius: float, max_centres: int | None = None
) -> tuple[list[int], np.ndarray]:
    """Select centres over ``radius`` apart covering unit ``points``; assign each to its nearest.

    Uses farthest-first traversal, so stopping at ``max_centres`` gives a cover of larger radius.
    """
    centres = []
    assignments = np.zeros(len(points), int)
    best_cosines = np.full(len(points), -np.inf)
    min_cosine = np.cos(radius)
    while (
        best_cosines[centre := int(best_cosines.argmin())] < min_cosine
        and len(centres) != max_centres
    ):
        cosines = points @ points[centre]
        cosines[centre] = np.inf
        assignments[cosines > best_cosines] = len(centres)
        np.maximum(best_cosines, cosines, out=best_cosines)
        centres.append(centre)
    return centres, assignments


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a cover tree over unit ``points``; return point indices, child counts and radii.

    Nodes are in breadth-first order. Levels with no splits are skipped, and a node's radius is the
    angle to its farthest descendant, which is at most the covering radius of its level.
    """
    nodes = []
    queue = deque([(0, np.arange(1, len(points)))])
    while queue:
        point, descendants = queue.popleft()
        radius = (
            cosines_to_angles((points[descendants] @ points[point]).min())
            if len(descendants)
            else 0.0
        )
        if len(descendants) <= _LEAF_SIZE or radius <= _EPSILON:
            children = [(leaf, descendants[:0]) for leaf in descendants]
        else:
            level = floor(log(pi / radius, EXPANSION_BASE)) + 1
            centres, assignments = select_centres(
                points[descendants], pi / EXPANSION_BASE**level
            )
            assignments[centres] = -1
            offsets = np.cumsum(
                np.bincount(assignments + 1, minlength=len(centres) + 1)
            )
            _, *subtrees = np.split(
                descendants[np.argsort(assignments, kind="stable")], offsets[:-1]
            )
            children = list(zip(descendants[centres], subtrees))
        nodes.append((point, len(children), radius))
        queue.extend(children)
    return tuple(map(np.array, zip(*nodes)))


class CoverTree:
    """Search index over integer ``vectors`` and their ``ids``, in the layout from ``build_tree``."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        child_counts: np.ndarray,
        radii: np.ndarray,
        max_norm: float,
    ):
        self.ids = ids
        self._vectors = vectors
        self._norm = max_norm
        self._children, self._radii = child_counts, radii
        self._first_child = np.cumsum(child_counts) - child_counts + 1

    def best_in_windows(
        self,
        query: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
        is_eligible: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the top ``k`` eligible nodes by inner product with ``query`` in each score window.

        Returns window indices, ids and inner products; ties are broken by the smaller id. The
        search is best-first and doubles the number of nodes expanded in each iteration. Once a
        window has ``k`` results, its lower bound rises to the ``k``-th score, and subtrees outside
        all windows are pruned.
        """
        scale = max(np.linalg.norm(query), 1) * self._norm
        thresholds = min_scores
        nodes = np.zeros(1, int)
        batch_size = 1
        candidates = scores = frontier = nodes[:0]
        starts = counts = np.zeros(len(min_scores), int)
        angles = np.zeros(0)
        while len(nodes):
            products = np.einsum("nd,d->n", self._vectors.take(nodes, axis=0), query)
            hits = (
                (products >= thresholds.min())
                & (products <= max_scores.max())
                & is_eligible(nodes)
            )
            if hits.any():
                candidates = np.append(candidates, nodes[hits])
                scores = np.append(scores, products[hits])
                order = np.lexsort((self.ids[candidates], -scores))
                candidates = candidates[order]
                scores = scores[order]
                starts = np.searchsorted(-scores, -max_scores)
                counts = np.clip(
                    np.searchsorted(-scores, -min_scores, "right") - starts, 0, k
                )
                thresholds = np.where(
                    counts == k, scores[starts + counts - 1], min_scores
                )

            is_parent = self._children[nodes] > 0
            frontier = np.append(frontier, nodes[is_parent])
            angles = np.append(angles, cosines_to_angles(products[is_parent] / scale))
            radii = self._radii[frontier]
            lower, upper = inner_product_bounds(angles, radii, scale)
            active = np.flatnonzero(
                ((upper[:, None] >= thresholds) & (lower[:, None] <= max_scores)).any(1)
            )
            active = active[np.argsort((angles - radii)[active])]
            expanded = frontier[active[:batch_size]]
            remaining = active[batch_size:]
            frontier = frontier[remaining]
            angles = angles[remaining]
            batch_size = 2 * batch_size
            nodes = concat_ranges(self._first_child[expanded], self._children[expanded])
        top_k = concat_ranges(starts, counts)
        return (
            np.repeat(np.arange(len(min_scores)), counts),
            self.ids[candidates[top_k]],
            scores[top_k],
        )
