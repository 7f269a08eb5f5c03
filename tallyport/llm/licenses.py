"""Detect license notices in documents by word-level alignment with templates.

Case, punctuation and line breaks are ignored. A template's *coverage* is the fraction of its words
that patience alignment matches, in order, within a window of text at most twice its length. Only
windows with enough of the template's words to reach the minimum coverage are aligned. This
prefilter skips nearly every document and introduces no false negatives.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyport.llm.arrays import find_sorted
from tallyport.llm.license_notices import CATEGORIES, NOTICES, NoticeTemplate
from tallyport.llm.patience import align
from tallyport.llm.text import Terms, chunk_batches, select_texts

MAX_SPAN_RATIO = 2
_CHUNK_BYTES = 1 << 20
_MATCH_SCHEMA = """license string, category string, coverage double, first_word bigint, last_word bigint,
    negated boolean"""
# Negation words; "t" is the last token of contractions such as "isn't".
_NEGATIONS = "not never t"


class _Match(NamedTuple):
    license: str
    category: str
    coverage: float
    first_word: int
    last_word: int
    negated: bool
    words: frozenset[int]


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[NoticeTemplate] = NOTICES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``matches`` and its governing ``license``, ``category`` and ``coverage``.

    When matches overlap, the longer and more complete one takes precedence. Ties are broken by
    stricter category, then license name, then earlier position. Each license is listed once, with
    its best match, ordered from most to least restrictive, and the first one governs. Proprietary
    notices ("All rights reserved") sort last because they often accompany an open license. A match
    is ``negated``, and never governs, if a negation word appears immediately before it or between
    its start and the license name.

    Texts without a notice, including empty and null texts, get no matches, a null license and
    coverage 0. Duplicate rows are scanned separately. No shuffle is required.
    """
    if not 0 < min_coverage <= 1 or not notices:
        raise ValueError("There must be a notice, and min_coverage must lie in (0, 1]")
    matchers = [_TemplateMatcher(notice, min_coverage) for notice in notices]
    vocabulary = np.unique(np.concatenate([matcher.words for matcher in matchers]))
    word_masks = [np.isin(vocabulary, matcher.words) for matcher in matchers]
    required_masks = [
        np.isin(vocabulary, [matcher.words[i] for i in matcher.required])
        for matcher in matchers
    ]
    field_types = [
        pa.string(),
        pa.string(),
        pa.float64(),
        pa.int64(),
        pa.int64(),
        pa.bool_(),
    ]
    list_type = pa.list_(pa.struct(zip(_Match._fields, field_types)))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            terms = Terms.of(chunk["text"])
            word_hashes = terms.hashes()
            positions, vocab_indices = find_sorted(vocabulary, word_hashes)
            matches_by_doc = [[] for _ in range(len(chunk))]
            doc_indices = terms.owners()[positions]
            has_word = np.zeros((len(vocabulary), len(chunk)), bool)
            has_word[vocab_indices, doc_indices] = True
            for matcher, word_mask, required_mask in zip(
                matchers, word_masks, required_masks
            ):
                if (is_candidate := has_word[required_mask].all(axis=0)).any():
                    hits = positions[
                        word_mask[vocab_indices] & is_candidate[doc_indices]
                    ]
                    for doc_index, match in matcher.matches(
                        word_hashes, hits, terms.bounds
                    ):
                        matches_by_doc[doc_index].append(match)
            resolved = pa.array(
                [
                    [match[:-1] for match in _resolve_overlaps(matches)]
                    for matches in matches_by_doc
                ],
                list_type,
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "matches": resolved})

    return (
        select_texts(documents)
        .mapInArrow(
            scan_partition, f"doc_id bigint, matches array<struct<{_MATCH_SCHEMA}>>"
        )
        .selectExpr(
            "*", "get(filter(matches, match -> NOT match.negated), 0) AS governing"
        )
        .selectExpr(
            "doc_id",
            "governing.license",
            "governing.category",
            "coalesce(governing.coverage, 0) AS coverage",
            "matches",
        )
    )


class _TemplateMatcher:
    def __init__(self, notice: NoticeTemplate, min_coverage: float):
        segments = Terms.of(pa.array(re.split(r"[\[\]]", notice.wording)))
        self.notice = notice
        self.words = segments.hashes().tolist()
        if not self.words or notice.category not in CATEGORIES:
            raise ValueError(
                f"The notice for {notice.license} needs words and a known category"
            )
        self.required = set(np.flatnonzero(segments.owners() % 2).tolist())
        self.needed = ceil(round(min_coverage * len(self.words), 9))
        self.span = MAX_SPAN_RATIO * len(self.words)
        self._negations = set(Terms.of(pa.array([_NEGATIONS])).hashes().tolist())

    def matches(
        self, word_hashes: np.ndarray, hits: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield ``(document index, match)``. ``hits`` are the positions of the template's words."""
        doc_indices = np.searchsorted(offsets, hits, "right") - 1
        starts = np.arange(len(hits))
        stops = np.searchsorted(
            hits, np.minimum(hits + self.span, offsets[doc_indices + 1])
        )
        is_candidate = stops - starts >= self.needed
        for required_index in self.required:
            cumulative_counts = np.append(
                0, np.cumsum(word_hashes[hits] == self.words[required_index])
            )
            is_candidate &= cumulative_counts[stops] > cumulative_counts[starts]
        for start in np.flatnonzero(is_candidate):
            window = hits[start : stops[start]]
            doc_index = int(doc_indices[start])
            pairs = align(word_hashes[window].tolist(), self.words)
            if len(pairs) >= self.needed and self.required <= {j for _, j in pairs}:
                positions = (
                    window[[i for i, _ in pairs]] - offsets[doc_index]
                ).tolist()
                coverage = len(pairs) / len(self.words)
                name_start = next(
                    (
                        pos
                        for pos, pair in zip(positions, pairs)
                        if pair[1] in self.required
                    ),
                    positions[0],
                )
                prefix = word_hashes[offsets[doc_index] :][
                    max(positions[0] - 1, 0) : name_start
                ]
                negated = not self._negations.isdisjoint(prefix.tolist())
                match_fields = (
                    coverage,
                    positions[0],
                    positions[-1],
                    negated,
                    frozenset(positions),
                )
                yield doc_index, _Match(*self.notice[:2], *match_fields)


def _resolve_overlaps(matches: list[_Match]) -> list[_Match]:
    """Drop matches that mostly overlap better ones, deduplicate by license and sort the rest."""

    def strictness(match: _Match) -> int:
        return CATEGORIES.index(match.category)

    def priority_key(match: _Match) -> tuple:
        return -len(match.words) * match.coverage**2, -strictness(match), match[:-1]

    covered_positions, best_matches = set(), {}
    for match in sorted(matches, key=priority_key):
        if 2 * len(match.words & covered_positions) < len(match.words):
            covered_positions |= match.words
            best_matches.setdefault((match.license, match.negated), match)
    return sorted(
        best_matches.values(),
        key=lambda m: (m.category == "proprietary", -strictness(m)),
    )
