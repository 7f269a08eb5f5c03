import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyport.llm.decontamination import (
    decontaminate,
    find_contamination,
    summarise_item_contamination,
)
from tallyport.llm.word_suffixes import SuffixArray, Words, build_suffix_array
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_window_matches(
    text: str | None, items: list[tuple], window: int = 10
) -> tuple:
    """Return the word count, matched word count and matched item IDs by checking every position."""
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = words_of(item) if item_id is not None else []
        width = min(len(item_words), window) or 1
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


def brute_force_matches(texts: list[str], items: list[str], window: int) -> list[tuple]:
    def common_prefix_length(left: list, right: list) -> int:
        return next(
            n for n, (a, b) in enumerate(zip([*left, 0], [*right, 1])) if a != b
        )

    matches = []
    for doc_index, words in enumerate(map(words_of, texts)):
        for item_index, item_words in enumerate(map(words_of, items)):
            last_end = 0
            for start in range(len(words) if item_words else 0):
                lengths = [
                    common_prefix_length(words[start:], item_words[i:])
                    for i in range(len(item_words))
                ]
                if (length := max(lengths)) >= min(
                    window, len(item_words)
                ) and start + length > last_end:
                    matches.append(
                        (doc_index, start, length, item_index, lengths.index(length))
                    )
                    last_end = start + length
    return sorted(matches)


@pytest.mark.parametrize(
    "size, alphabet", [(0, 1), (1, 1), (300, 1), (500, 2), (500, 1 << 40)]
)
def test_suffixes_are_sorted(size, alphabet):
    symbols = np.random.default_rng(size).integers(
        1, alphabet + 1, size
    ).tolist() * 2 + [0]
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


def test_tokenisation_matches_reference_regex():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["x".join(map(chr, range(300)))]
    words = Words.of(pa.array(["skipped", *texts])[1:])
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert [decoded[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == [
        *map(words_of, texts)
    ]


@pytest.mark.parametrize("seed", range(30))
def test_longest_matches_agree_with_brute_force(seed):
    rng = Random(seed)
    alphabet = "abc"[: 1 + seed % 3]
    window = rng.randint(1, 6)

    def make_random_texts(count: int, letters: str, length_limit: int) -> list[str]:
        return [
            " ".join(rng.choices(letters, k=rng.randrange(length_limit)))
            for _ in range(count)
        ]

    texts = make_random_texts(6, alphabet, 40)
    items = make_random_texts(5, alphabet * 9 + "z", 15)
    matches = SuffixArray(Words.of(pa.array(texts))).matches(
        Words.of(pa.array(items)), window
    )
    assert list(zip(*matches.values())) == brute_force_matches(texts, items, window)


@pytest.mark.parametrize("seed", range(20))
def test_long_overlapping_matches_agree_with_brute_force(seed):
    rng = Random(seed)
    source = rng.choices("abcdefgh"[: 2 + seed % 7], k=60)

    def make_spliced_texts(count: int) -> list[str]:
        spans_per_text = [
            [sorted(rng.sample(range(61), 2)) for _ in range(3)] for _ in range(count)
        ]
        return [
            " ".join(word for a, b in spans for word in source[a:b])
            for spans in spans_per_text
        ]

    texts = make_spliced_texts(3)
    items = make_spliced_texts(2)
    window = rng.randint(1, 12)
    matches = SuffixArray(Words.of(pa.array(texts))).matches(
        Words.of(pa.array(items)), window
    )
    assert list(zip(*matches.values())) == brute_force_matches(texts, items, window)


def test_long_copied_passage_yields_single_match_in_few_iterations():
    book = [f"w{word_id}" for word_id in Random(0).choices(range(500), k=100_000)]
    texts = [" ".join(["preface", *book, "index"]), " ".join(book[40_000:70_000])]
    suffix_array = SuffixArray(Words.of(pa.array(texts)))
    items = Words.of(pa.array([" ".join(book)]))
    matches = suffix_array.matches(items, 10)
    assert list(zip(*matches.values())) == [
        (0, 1, 100_000, 0, 0),
        (1, 0, 30_000, 0, 40_000),
    ]
    assert len(list(suffix_array._ended(items, 10))) < 50


def test_repeated_word_does_not_cause_quadratic_match_count():
    text, item = (Words.of(pa.array(["la " * count])) for count in (300_000, 500))
    matches = SuffixArray(text).matches(item, 10)
    assert len(matches["start"]) == 300_000 - 499 and set(matches["length"]) == {500}


@pytest.fixture(scope="module")
def planted():
    items = [(key, generate_text(key, 30, "q")) for key in (2, 9, 10, 11)] + [
        (12, "Short, but whole!")
    ]
    first, second, third = (text.split() for _, text in items[:3])
    texts = [
        generate_text(0, 200),
        f"Ünï {generate_text(1, 5)} <{' -- '.join(first[5:20]).upper()}> {generate_text(3, 20)}",
        " ".join(second[:9]),
        " ".join(second[9:18]),
        " ".join(second[:10] + third + second[20:]),
        "it is SHORT but\nwhole.",
        "short but wholesome",
        items[2][1],
    ]
    return texts, items


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 100, "block_bytes": 300}])
def test_finds_injected_passages_with_offsets(spark, planted, sizes):
    texts, items = planted
    contamination = find_contamination(
        make_corpus(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA), **sizes
    )
    rows = sorted(contamination.collect())
    assert [row[1:4] for row in rows] == [
        brute_force_window_matches(text, items) for text in texts
    ]
    assert [row.n_hit for row in rows] == [0, 15, 0, 0, 50, 3, 0, 30]
    assert rows[4]["items"] == ["10", "9"]
    (match,) = rows[1].matches
    assert match[:4] == (6, 15, "2", 5)
    passage = texts[1].encode()[match.start_byte : match.stop_byte].decode()
    assert (
        words_of(passage) == words_of(items[0][1])[5:20] and f"<{passage}" in texts[1]
    )
    assert sorted(summarise_item_contamination(contamination).collect()) == [
        ("10", 2, 30, 4, 10),
        ("12", 1, 3, 5, 2),
        ("2", 1, 15, 1, 6),
        ("9", 1, 10, 4, 0),
    ]


def test_removes_only_contaminated_documents(spark, planted):
    texts, items = planted
    clean = decontaminate(
        make_corpus(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert values(clean, "doc_id", "text") == [
        (key, texts[key]) for key in (0, 2, 3, 6)
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    documents, texts = make_edge_case_corpus(spark)
    items = [*enumerate(EDGE_CASE_TEXTS), (3, texts[100]), (3, texts[100]), (None, "a")]
    items.append((50, max(filter(None, texts.values()), key=len)[-3000:]))
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA).selectExpr("*", "1 AS doc_id")
    contamination = find_contamination(documents, benchmark)
    assert values(contamination, "doc_id", "n_words", "n_hit", "items") == [
        (key, *brute_force_window_matches(texts[key], items)) for key in [*texts, 100]
    ]
    clean = decontaminate(documents, benchmark)
    assert clean.dtypes == documents.dtypes and values(clean, "doc_id") == [
        0,
        1,
        2,
        4,
        7,
    ]
    assert values(decontaminate(documents, benchmark.limit(0)), "doc_id") == [
        *texts,
        100,
    ]
    assert find_contamination(documents.limit(0), benchmark).isEmpty()
