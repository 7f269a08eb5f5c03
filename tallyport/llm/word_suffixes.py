"""A word-level suffix array for finding test text in one shard of training text.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. They
are dictionary-encoded rather than hashed, so every match is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyport.llm.arrays import bounded_slices, concat_ranges, run_start_mask
from tallyport.llm.text import get_utf8_buffers

# Maps each byte to its lowercase form, or to 0 if it is a word delimiter.
_CASE_FOLD_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
).lower()
_UNKNOWN_WORD_ID = -1
_MAX_OCCURRENCES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Words:
    """Tokenised texts, stored as ``codes`` into a ``vocabulary`` with each word's byte offsets.

    Words ``bounds[i]`` to ``bounds[i + 1]`` belong to text ``i``, which begins at ``offsets[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = get_utf8_buffers(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        normalised = data.tobytes().translate(_CASE_FOLD_TABLE)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalised, np.uint8) > 0, prepend=False)
        )
        starts = boundaries[::2].copy()
        stops = boundaries[1::2].copy()
        offsets_and_data = np.append(
            0, np.cumsum(stops - starts)
        ), normalised.translate(None, b"\0")
        buffers = [None, *map(pa.py_buffer, offsets_and_data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        bounds = np.searchsorted(starts, offsets)
        return cls(
            words.dictionary, words.indices.to_numpy(), bounds, starts, stops, offsets
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must be non-negative and end in a unique value.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes are first sorted by as many symbols
    as fit in a 64-bit key. Each later pass doubles the prefix length and re-sorts only the ties.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    depth = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    positions = suffixes = np.arange(size)
    while len(positions):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = run_start_mask(keys[key_order])
        suffix_array[positions] = suffixes
        ranks[suffixes] = np.maximum.accumulate(positions * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth = 2 * depth
    return suffix_array


class SuffixArray:
    """A generalised suffix array over the training ``words``, with a unique sentinel per text."""

    def __init__(self, words: Words):
        self._words = words
        self._texts = len(words.counts)
        self._symbols = np.insert(
            words.codes + self._texts, words.bounds[1:], range(self._texts)
        )
        self._firsts = words.bounds[:-1] + np.arange(self._texts)
        self._order = build_suffix_array(self._symbols)
        self._first_with = np.append(0, np.cumsum(np.bincount(self._symbols)))
        self._before = self._symbols[self._order - 1]
        self._runs_before = np.cumsum(run_start_mask(self._before))

    def matches(self, items: Words, min_length: int) -> dict[str, np.ndarray]:
        """Find maximal matches of at least ``min_length`` words; shorter items must match in full.

        Returns ``text``, ``start``, ``length``, ``item`` and ``item_start`` arrays, sorted by those
        keys in that order. Matches contained in another match of the same item are excluded.
        """
        spans = np.concatenate(
            [np.zeros((5, 0), int), *self._ended(items, min_length)], axis=1
        )
        spans = spans[:, np.argsort(spans[0], kind="stable")]
        item_bounds = np.append(
            np.flatnonzero(run_start_mask(spans[0])), spans.shape[1]
        )
        occurrence_counts = np.diff(np.append(0, np.cumsum(spans[4]))[item_bounds])
        results = [
            self._maximal(spans[:, item_bounds[batch.start] : item_bounds[batch.stop]])
            for batch in bounded_slices(occurrence_counts, _MAX_OCCURRENCES_PER_BATCH)
        ]
        results = np.concatenate([np.zeros((4, 0), int), *results], axis=1)
        positions, lengths, item_ids, item_starts = results[
            :, np.lexsort(results[::-1])
        ]
        text_ids = np.searchsorted(self._firsts, positions, "right") - 1
        return {
            "text": text_ids,
            "start": positions - self._firsts[text_ids],
            "length": lengths,
            "item": item_ids,
            "item_start": item_starts,
        }

    def _ended(self, items: Words, min_length: int) -> Iterator[np.ndarray]:
        """Run a vectorised binary search for all suffixes of all items, one word deeper per step.

        Each query suffix tracks the suffix array range that matches it so far. An entry that drops
        out of all of an item's ranges has reached its longest match with that item. These entries
        are yielded as spans: (item, start in item, match length, first array index, entry count).

        A suffix is pruned once all its occurrences start one word into a longer match, and depths
        at which no range changes are skipped by galloping. This keeps long verbatim copies, such
        as a whole book, linear in time.
        """
        vocab_indices = pc.index_in(items.vocabulary, self._words.vocabulary)
        symbols = (
            pc.add(vocab_indices, self._texts).fill_null(_UNKNOWN_WORD_ID).to_numpy()
        )
        query = np.insert(symbols[items.codes], items.bounds[1:], _UNKNOWN_WORD_ID)
        item_ids = np.repeat(np.arange(len(items.counts)), items.counts)
        min_lengths = np.minimum(items.counts, min_length)
        item_stride = len(self._order) + 1

        def get_distinct_ranges(
            length: int,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Return the deduplicated ranges, offset per item so that no two of them overlap."""
            eligible = np.flatnonzero(min_lengths[item_ids[suffixes]] <= length)
            offsets = item_ids[suffixes[eligible]] * item_stride
            starts, first_idx = np.unique(offsets + lows[eligible], return_index=True)
            return (
                starts,
                (offsets + highs[eligible])[first_idx],
                suffixes[eligible[first_idx]],
            )

        suffixes, depth, lookahead = np.arange(len(item_ids)), 0, 1
        lows, highs = np.zeros(len(item_ids), int), np.full(
            len(item_ids), len(self._order)
        )
        while len(suffixes):
            range_starts, range_ends, range_suffixes = get_distinct_ranges(depth)
            next_symbols = query[suffixes + item_ids[suffixes] + depth]
            highs = np.where(next_symbols == _UNKNOWN_WORD_ID, lows, highs)
            lows = self._first_at_least(next_symbols, lows, highs, depth)
            highs = self._first_at_least(next_symbols + 1, lows, highs, depth)
            suffixes, lows, highs = (
                values[lows < highs] for values in (suffixes, lows, highs)
            )
            narrowed_starts, narrowed_ends, _ = get_distinct_ranges(depth)
            span_starts = np.sort(np.append(range_starts, narrowed_ends))
            counts = np.sort(np.append(narrowed_starts, range_ends)) - span_starts
            span_starts = span_starts[counts > 0]
            counts = counts[counts > 0]
            range_suffixes = range_suffixes[
                np.searchsorted(range_starts, span_starts, "right") - 1
            ]
            span_items, positions = np.divmod(span_starts, item_stride)
            lengths = np.full(len(span_items), depth)
            yield np.stack(
                [
                    span_items,
                    range_suffixes - items.bounds[span_items],
                    lengths,
                    positions,
                    counts,
                ]
            )
            is_active = ~self._always_after(
                query[suffixes + item_ids[suffixes] - 1], lows, highs
            )
            suffixes, lows, highs, depth = (
                suffixes[is_active],
                lows[is_active],
                highs[is_active],
                depth + 1,
            )
            depths = depth + np.arange(
                min(lookahead, _MAX_OCCURRENCES_PER_BATCH // (len(suffixes) + 1))
            )
            lookahead_symbols = query.take(
                (suffixes + item_ids[suffixes])[:, None] + depths, mode="clip"
            )
            num_skipped = self._unchanged_for(lookahead_symbols, lows, highs, depths)
            depth = depth + num_skipped
            lookahead = 2 * num_skipped + 1

    def _always_after(
        self, symbols: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        """Check, for each range, whether all its suffixes are preceded by the given symbol."""
        is_uniform = self._runs_before[lows] == self._runs_before[highs - 1]
        return is_uniform & (self._before[lows] == symbols)

    def _unchanged_for(
        self,
        symbols: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        depths: np.ndarray,
    ) -> int:
        """Count the leading ``depths`` at which both ends of every range match its ``symbols``."""
        first_matches, last_matches = (
            self._symbols.take(self._order[endpoint, None] + depths, mode="clip")
            == symbols
            for endpoint in (lows, highs - 1)
        )
        return int(
            np.append((first_matches & last_matches).all(axis=0), False).argmin()
        )

    def _first_at_least(
        self, symbols: np.ndarray, lows: np.ndarray, highs: np.ndarray, depth: int
    ) -> np.ndarray:
        """Binary-search each range for the lower bound of its target symbol at ``depth``."""
        if depth == 0:
            return np.clip(self._first_with[symbols], lows, highs)
        lows, highs = lows.copy(), highs.copy()
        active = np.flatnonzero(lows < highs)
        while len(active):
            mids = (lows[active] + highs[active]) // 2
            is_below = self._symbols[self._order[mids] + depth] < symbols[active]
            lows[active[is_below]] = mids[is_below] + 1
            highs[active[~is_below]] = mids[~is_below]
            active = active[lows[active] < highs[active]]
        return lows

    def _maximal(self, spans: np.ndarray) -> np.ndarray:
        """Expand ``spans`` to occurrences, dropping those inside an earlier one of their item."""
        positions = self._order[concat_ranges(spans[3], spans[4])]
        item_ids, item_starts, lengths = np.repeat(spans[:3], spans[4], axis=1)
        order = np.lexsort((positions, item_ids))
        max_ends = np.maximum.accumulate(
            (item_ids * len(self._order) + positions + lengths)[order]
        )
        maximal = order[run_start_mask(max_ends)]
        return np.stack(
            [
                positions[maximal],
                lengths[maximal],
                item_ids[maximal],
                item_starts[maximal],
            ]
        )
