"""Hamming-distance self-join on 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are partitioned into ``m`` parts, each with a threshold of at least -1, so that the
thresholds sum to ``distance - m + 1``. Two fingerprints within the distance are then within the
threshold in at least one part (Qin et al., "GPH: similarity search in Hamming space", 2018). Any
such allocation finds every pair, so each fingerprint uses the one with the fewest estimated
candidates: a high threshold where its value is rare, and -1 (no probe) where it is common.
Grouping correlated bits into the same part increases the skew that this exploits.
"""

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns
from tallyport.llm.arrays import (
    bounded_slices,
    bit_flip_masks,
    concat_ranges,
    rebatch_by_key,
)

# Approximate cost of shuffling one probe, measured in comparisons.
PROBE_COST = 200
# Maximum number of bits per histogram cell, which bounds the broadcast size.
_CELL_BITS = 16
_COMPARISON_BATCH_SIZE = 1 << 20

BitPartitions = list[list[int]]


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    scratch: Scratch,
    part_count: int | None = None,
    tile_rows: int = 512,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct ``fingerprint`` values within ``distance``.

    The edges have the same connected components as the full set of matching pairs. Each task
    reduces its verified pairs to a spanning forest, so the output is linear rather than quadratic
    in cluster size. To handle skew, a bucket with more than ``tile_rows`` entries or probes is
    split into a grid of tiles, which together compare every probe with every entry.
    """
    total, correlations = _bit_correlations(fingerprints)
    parts = partition_bits(
        correlations, part_count or choose_part_count(total, distance)
    )
    histograms_bc = fingerprints.sparkSession.sparkContext.broadcast(
        _build_distance_histograms(fingerprints, parts)
    )

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            costs = [
                _estimate_probe_costs(values, part, histograms, total, distance)
                for part, histograms in zip(parts, histograms_bc.value)
            ]
            yield from _generate_postings(
                values, parts, allocate_thresholds(np.stack(costs))
            )

    postings = fingerprints.mapInArrow(
        emit_postings, "bucket bigint, fingerprint bigint, is_probe boolean"
    )
    return (
        _assign_tiles(scratch.keep(postings), tile_rows, scratch)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: _verify_candidates(batches, distance), "a bigint, b bigint"
        )
    )


def choose_part_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    A few wide parts need many probes, while many narrow parts produce many false positives.
    """

    def estimate_cost(part_count: int) -> float:
        part_width = 64 // part_count
        steps = [(distance + 1 + part) // part_count for part in range(part_count)]
        num_probes = sum(
            comb(part_width, radius) for step in steps for radius in range(step)
        )
        return num_probes * (PROBE_COST + num_fingerprints / 2**part_width)

    return min(range(2, max(distance, 2) + 1), key=estimate_cost)


def partition_bits(correlations: np.ndarray, part_count: int) -> BitPartitions:
    """Split the bits into near-equal parts, greedily adding the most correlated unassigned bit."""
    if not 2 <= part_count <= 64:
        raise ValueError("The bits must be cut into 2 to 64 parts")
    abs_corr = np.abs(correlations) * (1 - np.eye(64))
    unassigned, parts = list(range(64)), []
    for remaining in range(part_count, 0, -1):
        width = len(unassigned) // remaining
        part = [
            unassigned.pop(
                int(abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(
                    int(abs_corr[np.ix_(unassigned, part)].sum(axis=1).argmax())
                )
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the cheapest valid thresholds ``[part, row]`` for ``costs[part, threshold + 1, row]``.

    Uses dynamic programming to distribute ``distance + 1`` steps across the parts, where each step
    raises a threshold by one, starting from -1. ``min_costs[s]`` is the minimum cost of allocating
    ``s`` steps to the parts processed so far.
    """
    _, num_options, num_rows = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        split_costs = [
            min_costs[budget::-1] + part_costs[: budget + 1]
            for budget in range(num_options)
        ]
        choices.append(np.stack([cost.argmin(axis=0) for cost in split_costs]))
        min_costs = np.stack([cost.min(axis=0) for cost in split_costs])
    remaining = np.full(num_rows, num_options - 1)
    steps = []
    for choice in reversed(choices):
        steps.append(choice[remaining, np.arange(num_rows)])
        remaining = remaining - steps[-1]
    return np.stack([remaining, *reversed(steps)]) - 1


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest linking each node to the smallest in its component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = nodes != nodes[roots]
    return nodes[is_child], nodes[roots[is_child]]


def _extract_bits(values: np.ndarray, bits: Iterable[int]) -> np.ndarray:
    """Pack the selected bits of each value into the low bits of an integer."""
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _cells(part: list[int]) -> BitPartitions:
    return [cell.tolist() for cell in np.array_split(part, -(-len(part) // _CELL_BITS))]


def _summed(fingerprints: DataFrame, size: int, count_fn) -> np.ndarray:
    """Sum ``count_fn(values)``, an integer vector of length ``size``, over all batches."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            sums += count_fn(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"item": np.flatnonzero(sums), "n": sums[sums > 0]})

    totals_df = (
        fingerprints.mapInArrow(compute_partial_sums, "item bigint, n bigint")
        .groupBy("item")
        .sum("n")
    )
    indices, counts = totals_df.toArrow().columns
    sums = np.zeros(size, np.int64)
    sums[indices.to_numpy()] = counts.to_numpy()
    return sums


def _bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the pairwise correlation matrix of their bits."""

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(64) & 1).astype(float)
        return np.append(bits.T @ bits, len(values)).astype(np.int64)

    sums = _summed(fingerprints, 64 * 64 + 1, count_cooccurrences)
    joint = sums[:-1].reshape(64, 64) / max(sums[-1], 1)
    marginal = joint.diagonal()
    stddev = np.sqrt(marginal * (1 - marginal)) + 1e-12
    return int(sums[-1]), (joint - np.outer(marginal, marginal)) / np.outer(
        stddev, stddev
    )


def _build_distance_histograms(
    fingerprints: DataFrame, parts: BitPartitions
) -> list[list[np.ndarray]]:
    """Return, per part and cell, the fraction of fingerprints at each distance from each value."""
    cells = [cell for part in parts for cell in _cells(part)]

    def count_cell_values(values: np.ndarray) -> np.ndarray:
        counts = [
            np.bincount(_extract_bits(values, cell), minlength=1 << len(cell))
            for cell in cells
        ]
        return np.concatenate(counts)

    offsets = np.cumsum([1 << len(cell) for cell in cells])
    histograms = []
    for cell, counts in zip(
        cells, np.split(_summed(fingerprints, offsets[-1], count_cell_values), offsets)
    ):
        fractions = np.zeros((len(cell) + 1, len(counts)), np.float32)
        fractions[0] = counts / max(counts.sum(), 1)
        for bit in range(len(cell)):
            fractions[1:] += fractions[:-1, np.arange(len(counts)) ^ 1 << bit]
        histograms.append(fractions)
    return [[histograms.pop(0) for _ in _cells(part)] for part in parts]


def _estimate_probe_costs(
    values: np.ndarray,
    part: list[int],
    histograms: list[np.ndarray],
    total: int,
    distance: int,
) -> np.ndarray:
    """Estimate candidate plus probe costs ``[threshold + 1, row]``, assuming independent cells."""
    fractions = np.zeros((distance + 1, len(values)))
    fractions[0] = 1
    for cell, histogram in zip(_cells(part), histograms):
        previous = fractions
        fractions = np.zeros_like(fractions)
        for cell_distance, fraction in enumerate(
            histogram[: distance + 1, _extract_bits(values, cell)]
        ):
            fractions[cell_distance:] += (
                fraction * previous[: distance + 1 - cell_distance]
            )
    probe_counts = np.array(
        [[comb(len(part), radius)] for radius in range(distance + 1)]
    )
    return np.vstack(
        [
            np.zeros(len(values)),
            np.cumsum(total * fractions + PROBE_COST * probe_counts, 0),
        ]
    )


def _generate_postings(
    values: np.ndarray, parts: BitPartitions, thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Per fingerprint and part, yield an entry for its bucket and probes within its threshold."""

    def build_batch(
        buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        flags = np.full(len(fingerprints), is_probe)
        return pa.record_batch(
            {"bucket": buckets, "fingerprint": fingerprints, "is_probe": flags}
        )

    for part_index, (part, radii) in enumerate(zip(parts, thresholds)):
        buckets = _extract_bits(values, part) | part_index << 32
        yield build_batch(buckets, values, False)
        for radius in np.unique(radii[radii >= 0]):
            masks = bit_flip_masks(len(part), radius)
            indices = np.flatnonzero(radii == radius)
            for chunk in np.array_split(
                indices, 1 + len(indices) * len(masks) // 100_000
            ):
                probe_buckets = (buckets[chunk, None] ^ masks).ravel()
                yield build_batch(probe_buckets, values[chunk].repeat(len(masks)), True)


def _assign_tiles(postings: DataFrame, tile_rows: int, scratch: Scratch) -> DataFrame:
    """Replicate each entry across a row of its bucket's tile grid, and each probe down a column."""
    grids = scratch.keep(
        postings.groupBy("bucket")
        .agg(
            *named_columns(
                height=f"greatest(ceil(count_if(NOT is_probe) / {tile_rows}), 1)",
                width=f"greatest(ceil(count_if(is_probe) / {tile_rows}), 1)",
            )
        )
        .filter("height > 1 OR width > 1")
    )
    return (
        postings.join(grids, "bucket", "left")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), coalesce(IF(is_probe, width, height), 1)) AS own",
            "explode(sequence(0L, coalesce(IF(is_probe, height, width), 1) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, IF(is_probe, other, own), IF(is_probe, own, other)) AS tile",
            "fingerprint",
            "is_probe",
        )
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare every probe with the entries of its tile on all 64 bits."""
    for batch in rebatch_by_key(batches, "tile"):
        tiles, values, is_probe = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        entries = values[~is_probe]
        probes = values[is_probe]
        starts = np.searchsorted(tiles[~is_probe], tiles[is_probe])
        counts = np.searchsorted(tiles[~is_probe], tiles[is_probe], "right") - starts
        for chunk in bounded_slices(counts, _COMPARISON_BATCH_SIZE):
            a = probes[chunk].repeat(counts[chunk])
            b = entries[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= distance) & (
                a != b
            )
            yield pa.record_batch(
                list(spanning_forest_edges(a[is_match], b[is_match])), names=["a", "b"]
            )
