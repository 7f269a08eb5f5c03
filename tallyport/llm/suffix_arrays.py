"""Sparse suffix arrays: the work that one task does on the bytes it holds.

A *window* is a string of ``window`` bytes inside one document. Its *anchor* is the position in it
whose next ``head`` bytes hash lowest, so equal windows have their anchors at the same offset.
Sorting only the suffixes that start at anchors therefore brings all equal windows together, with
about 2 / (window - head + 2) of the entries of a full suffix array (Grabowski and Raniszewski,
"Sampling the suffix array with minimizers", 2015).

Consecutive windows with the same anchor form a *segment*, given by ``doc_id``, the ``start`` of
its first window, the number of its ``windows`` and the ``lead`` from its start to the anchor.
"""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyport.llm.arrays import GOLDEN_RATIO_64, concat_ranges, run_start_mask
from tallyport.llm.text import get_utf8_buffers

RUN_SCHEMA = "doc_id bigint, start int, windows int"
SEGMENT_SCHEMA = f"{RUN_SCHEMA}, lead int, digest_high bigint, digest_low bigint"
ENTRY_SCHEMA = f"{SEGMENT_SCHEMA}, head binary, salt bigint"

# Anchors are chosen for this many windows at a time, few enough to stay in the processor's cache.
_STRIDE = 1 << 15
_OFFSET_MASK = np.uint64((1 << 20) - 1)


@dataclass(frozen=True)
class SuffixSampler:
    """Repeats of ``window`` bytes are sought in suffixes sorted by their first ``head`` bytes."""

    window: int = 100
    head: int = 32

    def __post_init__(self):
        if not 8 <= self.head < self.window <= _STRIDE:
            raise ValueError(f"Lengths must satisfy 8 <= head < window <= {_STRIDE}")

    def suffix_array(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        """The anchored suffixes of ``texts`` in sorted order, as ``ENTRY`` rows.

        What repeats within ``texts`` is settled at once, so that no head is hot later on. A
        segment equal to an earlier one, by its 128-bit digest, loses its head and joins its
        like in longer runs. Of the other entries with one head, two are enough to show that it
        repeats, and the rest get a nonzero ``salt``.
        """
        data, offsets = get_utf8_buffers(texts["text"])
        starts, windows, anchors = self._segments(data, offsets)
        owners = np.searchsorted(offsets, starts, "right") - 1
        doc_ids = texts["doc_id"].to_numpy()[owners]
        high, low = _hash_spans(
            data.tobytes(), starts, starts + windows + self.window - 1
        )
        padded = np.append(data, np.zeros(self.head, np.uint8))
        heads = (
            sliding_window_view(padded, self.head)[anchors]
            .view(f"V{self.head}")
            .ravel()
        )
        entries = {
            "doc_id": doc_ids,
            "start": (starts - offsets[owners]).astype(np.int32),
            "windows": windows.astype(np.int32),
            "lead": (anchors - starts).astype(np.int32),
            "digest_high": high,
            "digest_low": low,
        }

        by_digest = np.lexsort((doc_ids, high))
        is_new = run_start_mask(high[by_digest], low[by_digest])
        new = by_digest[is_new]
        again = np.sort(by_digest[~is_new])
        new = new[np.argsort(heads[new], kind="stable")]
        run_starts = np.flatnonzero(
            run_start_mask(again - np.arange(len(again)), owners[again])
        )
        runs = again[run_starts]
        entries["windows"][runs] = np.add.reduceat(windows[again], run_starts)

        kept = np.concatenate([new, runs])
        salts = (high[kept] + doc_ids[kept] * 2) | 1
        opening = run_start_mask(heads[new])
        salts[: len(new)][opening | np.roll(opening, 1)] = 0
        buffers = [None, pa.py_buffer(heads[new].tobytes())]
        stored = pa.Array.from_buffers(pa.binary(self.head), len(new), buffers)
        stored = pa.concat_arrays(
            [stored.cast(pa.binary()), pa.nulls(len(runs), pa.binary())]
        )
        columns = {name: column[kept] for name, column in entries.items()}
        return pa.record_batch({**columns, "head": stored, "salt": salts})

    def first_windows(self, segments: pa.RecordBatch) -> pa.RecordBatch:
        """The ``RUN``s of windows that no earlier one of these segments has, by their ``bytes``.

        The segments are aligned at their anchors and sorted twice: by the suffix from the anchor,
        and by the reversed text before it. Two windows are equal exactly when the common prefixes
        in both orders reach their two ends.
        """
        segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = get_utf8_buffers(segments["bytes"])
        count = len(segments)
        reach = self.window - self.head
        first_column = reach - segments["lead"].to_numpy()
        end_column = first_column + segments["windows"].to_numpy()
        aligned = np.zeros((count, reach + self.window), np.uint8)
        row_starts = np.arange(count) * aligned.shape[1]
        aligned.ravel()[
            concat_ranges(row_starts + first_column, np.diff(offsets))
        ] = data
        after, before = map(
            _PrefixClasses, (aligned[:, reach:], aligned[:, reach - 1 :: -1])
        )

        is_first = np.zeros((count, reach + 2), bool)
        for column in range(reach + 1):
            rows = np.flatnonzero((first_column <= column) & (column < end_column))
            classes = after.at(self.head + column, rows) * count + before.at(
                reach - column, rows
            )
            is_first[rows[np.unique(classes, return_index=True)[1]], column] = True
        rows, edges = np.nonzero(np.diff(is_first, axis=1, prepend=False))
        rows = rows[::2]
        opens = edges[::2]
        closes = edges[1::2]
        starts = segments["start"].to_numpy()[rows] + opens - first_column[rows]
        return pa.record_batch(
            {
                "doc_id": segments["doc_id"].take(rows),
                "start": starts.astype(np.int32),
                "windows": (closes - opens).astype(np.int32),
            }
        )

    def _segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """The start, number of windows and anchor of each segment, as positions in ``data``."""
        inside = np.ones(len(data), bool)
        overhang = np.minimum(np.diff(offsets), self.window - 1)
        inside[concat_ranges(offsets[1:] - overhang, overhang)] = False
        anchors = np.full(len(data) + 1, -1, np.int32)
        for start in range(0, len(data) - self.window + 1, _STRIDE):
            found = (
                self._anchors(data[start : start + _STRIDE + self.window - 1]) + start
            )
            here = slice(start, start + len(found))
            np.copyto(anchors[here], found, where=inside[here])
        edges = np.flatnonzero(run_start_mask(anchors))
        real = anchors[edges[:-1]] >= 0
        starts = edges[:-1][real]
        return starts, np.diff(edges)[real], anchors[starts]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """The anchor of every window of ``data``: a sliding minimum of hash, then offset."""
        octets = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * np.uint64(
            GOLDEN_RATIO_64
        )
        count = len(data) - self.head + 1
        keys = (octets[:count] >> np.uint64(29)) ^ octets[self.head - 8 :]
        keys *= np.uint64(GOLDEN_RATIO_64)
        keys &= ~_OFFSET_MASK
        keys |= np.arange(count, dtype=np.uint64)
        covered, choices = 1, self.window - self.head + 1
        while covered < choices:
            step = min(covered, choices - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        return (keys & _OFFSET_MASK).astype(np.int32)


def _hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Two 64-bit halves per span. Texts are untrusted, so the hash is a cryptographic one."""
    spans = zip(starts.tolist(), stops.tolist())
    digests = b"".join(
        [blake2b(data[start:stop]).digest()[:16] for start, stop in spans]
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


class _PrefixClasses:
    """Rows of bytes in sorted order, with the longest common prefix of each and the one before."""

    def __init__(self, rows: np.ndarray):
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"V{rows.shape[1]}").ravel())
        self._rank = np.argsort(order)
        differs = rows[order[1:]] != rows[order[:-1]]
        self._common = np.where(
            differs.any(axis=1), differs.argmax(axis=1), rows.shape[1]
        )

    def at(self, depth: int, rows: np.ndarray) -> np.ndarray:
        """Numbers that are equal for those of ``rows`` whose first ``depth`` bytes are."""
        return np.append(0, np.cumsum(self._common < depth))[self._rank[rows]]
