"""Unoptimised Python reference implementations of the operators."""

import base64
import os
import re
from collections import Counter
from functools import cache
from math import log10
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import xxhash

from tallyport.llm.packing import DEFAULT_VOCABULARY, SPLIT_PATTERN

_ASCII_LOWERCASE_TABLE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def text_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fingerprint(text: str | None) -> int:
    tokens = words(text, lower=True)
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each key to the smallest key in its connected component.

    Two keys are adjacent if their fingerprints' Hamming distance is at most ``max_distance``.
    """
    labels = {}
    for root in sorted(fingerprints):
        frontier = [] if root in labels else [root]
        labels.setdefault(root, root)
        while frontier:
            current = fingerprints[frontier.pop()]
            for key, other in fingerprints.items():
                if (
                    key not in labels
                    and ((current ^ other) % 2**64).bit_count() <= max_distance
                ):
                    labels[key] = root
                    frontier.append(key)
    return labels


def repeats(texts: dict[int, str | None], window: int) -> dict[int, tuple[list, bytes]]:
    """Deduplicate substrings and return each document's removed byte ranges and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                duplicate_mask[i : i + window] = b"x" * window
            seen.add(data[i : i + window])
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], remaining
    return result


def unigram_scores(
    training_texts: list[str | None], texts: dict[int, str | None]
) -> dict[int, tuple]:
    """Return each document's token count, in-vocabulary count and smoothed log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*words(text, True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_by_doc = {
        key: [counts[token] for token in [*words(text, True), None]]
        for key, text in texts.items()
    }
    return {
        key: (
            len(freqs),
            sum(map(bool, freqs)),
            sum(log10((c + 0.5) / smoothed_total) for c in freqs),
        )
        for key, freqs in freqs_by_doc.items()
    }


def capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, share in shares.items()
            if share > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def compute_recall(results: list[tuple], vectors: dict[int, list], k: int) -> float:
    """Return recall@k for (query, rank, id, score) rows, asserting that scores are exact distances."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[key] for key in ids], float)
    hits = []
    for query in {row[0] for row in results}:
        distances = np.linalg.norm(matrix - np.array(vectors[query], float), axis=1)
        distances[ids == query] = np.inf
        ranked = [(row[3], row[2]) for row in sorted(results) if row[0] == query]
        scores, neighbours = zip(*ranked)
        assert ranked == sorted(ranked) and scores == pytest.approx(
            distances[ids.searchsorted(neighbours)]
        )
        hits += np.isin(
            neighbours, ids[np.argsort(distances, kind="stable")[:k]]
        ).tolist()
    return np.mean(hits)


@cache
def whole_text_encoder() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_tokens(text: str) -> int:
    """Count the BPE tokens in ``text``, plus one for the end-of-text token."""
    return len(whole_text_encoder().encode_ordinary(text)) + 1
