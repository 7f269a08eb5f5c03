"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words, strictly increasing in both sequences.

    Words that occur exactly once on each side are anchors. Their longest increasing subsequence
    is kept, and the gaps between them are aligned the same way, since an ambiguous word may be
    unique within a gap. A gap with no anchors falls back to the longest common subsequence of
    its words.
    """
    aligned = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        low, high = gaps.pop()
        text_range, template_range = range(low[0] + 1, high[0]), range(
            low[1] + 1, high[1]
        )
        if not (text_range and template_range):
            continue
        counts, positions = Counter(text[i] for i in text_range), {}
        for j in reversed(template_range):
            positions.setdefault(template[j], []).append(j)
        matches = [(i, positions[text[i]]) for i in text_range if text[i] in positions]
        anchors = [
            (i, indices[0])
            for i, indices in matches
            if len(indices) == counts[text[i]] == 1
        ]
        chain = longest_increasing_subsequence(
            anchors or [(i, j) for i, indices in matches for j in indices]
        )
        aligned += chain
        if anchors:
            gaps += pairwise([low, *chain, high])
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with strictly increasing second items, by patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    chain, node = [], chains[-1]
    while node:
        pair, node = node
        chain.append(pair)
    return chain[::-1]
