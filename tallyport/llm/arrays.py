"""Executor-side NumPy and Arrow helpers shared by several operators."""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

# 2 ** 64 divided by the golden ratio: odd, so invertible mod 2 ** 64, with well-distributed bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any of ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``, or that hold one item."""
    prefix_sums = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        max_stop = np.searchsorted(
            prefix_sums, prefix_sums[start] - sizes[start] + limit, "right"
        )
        stop = max(int(max_stop), start + 1)
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by the integer column ``key`` so that no key spans two batches."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def bit_flip_masks(bits: int, radius: int) -> np.ndarray:
    """Return all ``bits``-bit masks with at most ``radius`` bits set; empty if it is negative."""
    flips = (
        indices
        for count in range(radius + 1)
        for indices in combinations(range(bits), count)
    )
    return np.array([sum(1 << bit for bit in indices) for indices in flips], np.int64)


def find_sorted(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``hashes`` found in ``sorted_hashes`` and their positions in it."""
    low_bits_mask = (1 << 18) - 1
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[sorted_hashes & low_bits_mask] = True
    candidates = np.flatnonzero(prefilter[hashes & low_bits_mask])
    positions = np.searchsorted(sorted_hashes[:-1], hashes[candidates])
    is_match = sorted_hashes[positions] == hashes[candidates]
    return candidates[is_match], positions[is_match]


class SpanHasher:
    """Computes the polynomial hash of any span of a byte array in constant time."""

    _STRIDE = 1024

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        weighted = np.outer(*self._powers(GOLDEN_RATIO_64, len(data))).ravel()[
            : len(data)
        ]
        # UTF-8 never contains byte 255, so no term is zero and trailing NULs affect the hash.
        weighted *= data + np.uint8(1)
        np.cumsum(weighted, out=self._sums[1:])
        self._coarse, self._fine = self._powers(
            pow(GOLDEN_RATIO_64, -1, 1 << 64), len(data)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return signed 64-bit hashes that depend only on each span's bytes, not its position."""
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= (
            self._coarse[starts // self._STRIDE]
            * self._fine[starts & (self._STRIDE - 1)]
        )
        return (hashes ^ (hashes >> np.uint64(32))).view(np.int64)

    def _powers(self, base: int, max_exponent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return lookup tables of every ``_STRIDE``-th power of ``base`` and the first ``_STRIDE``."""

        def power_table(count: int, factor: int) -> np.ndarray:
            return np.cumprod(np.array([1, *[factor] * (count - 1)], np.uint64))

        num_strides = max_exponent // self._STRIDE + 1
        return power_table(num_strides, pow(base, self._STRIDE, 1 << 64)), power_table(
            self._STRIDE, base
        )
