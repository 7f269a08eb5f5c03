import base64
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyport.llm import packing
from tallyport.llm.packing import (
    Tokenizer,
    optimal_bucket_boundaries,
    materialise_batches,
    plan_batches,
)
from tests.builders import values
from tests.llm.brute_force import whole_text_encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)


@pytest.fixture(scope="module")
def bytewise(spark, tmp_path_factory) -> Tokenizer:
    """Return a byte-level tokenizer with no merges, so token IDs equal the text's byte values."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"\n".join(base64.b64encode(bytes([n])) + b" %d" % n for n in range(256))
    )
    return Tokenizer(spark, str(path))


@pytest.mark.parametrize("buckets", [1, 2, 4, 12, 20])
def test_bucket_boundaries_minimise_padding(buckets):
    random = np.random.default_rng(buckets)
    lengths = np.sort(random.choice(99, 12, replace=False)) + 1
    counts = random.integers(1, 50, 12)

    def count_padded_tokens(boundaries) -> int:
        return counts @ np.array(boundaries)[np.searchsorted(boundaries, lengths)]

    actual = optimal_bucket_boundaries(lengths, counts, buckets)
    candidates = combinations(lengths[:-1], min(buckets, 12) - 1)
    assert len(actual) <= buckets
    assert count_padded_tokens(actual) == min(
        count_padded_tokens([*candidate, lengths[-1]]) for candidate in candidates
    )


def test_batches_fill_token_budget_in_requested_order(spark):
    documents = spark.range(900).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 10, nullif(id % 50, 1)) AS n"
    )
    plan = plan_batches(
        documents, "n", 40, buckets=3, batch_tokens=200, order=["-doc_id"]
    )
    rows = plan.orderBy("batch_id", "slot").collect()
    assert (
        sum(row.n_tokens for row in rows) == documents.selectExpr("sum(n)").first()[0]
    )
    batch_sizes = Counter(row.batch_id for row in rows)
    assert [(row.batch_id, row.slot) for row in rows] == [
        (batch_id, slot)
        for batch_id in range(len(batch_sizes))
        for slot in range(batch_sizes[batch_id])
    ]
    lower_bound = 0
    for boundary in sorted({row.padded_length for row in rows}):
        bucket_rows = [row for row in rows if row.padded_length == boundary]
        assert all(lower_bound < row.n_tokens <= boundary for row in bucket_rows)
        assert {
            batch_sizes[n]
            for n in range(bucket_rows[0].batch_id, bucket_rows[-1].batch_id)
        } == {200 // boundary}
        assert [row.doc_id for row in bucket_rows] == sorted(
            (row.doc_id for row in bucket_rows), reverse=True
        )
        lower_bound = boundary


def test_texts_round_trip_through_batches(spark, bytewise):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(seed, seed) for seed in range(40)]]
    documents = make_corpus(spark, texts)
    plan = plan_batches(
        documents, bytewise.count("text"), 64, buckets=4, batch_tokens=256
    )
    batches = {
        row.batch_id: row
        for row in materialise_batches(documents, plan, bytewise).collect()
    }
    reconstructed = [[] for _ in texts]
    for doc_id, _, batch_id, slot in values(
        plan, "doc_id", "token_start", "batch_id", "slot"
    ):
        batch = batches[batch_id]
        assert len(batch.input_ids[slot]) == batch.padded_length
        reconstructed[doc_id] += batch.input_ids[slot][: batch.lengths[slot]]
    assert reconstructed == [[*(text or "").encode(), 256] for text in texts]


def test_token_counts_are_additive_and_long_character_runs_do_not_hang(spark):
    chunk = " " + generate_text(0, 1000)
    documents = make_corpus(
        spark, [chunk, chunk * 30, " " * 2_000_000 + "x", "a" * 300_000]
    )
    counts = dict(values(documents, "doc_id", Tokenizer(spark).count("text")))
    assert counts[1] - 1 == 30 * (counts[0] - 1) and counts[2] > counts[3] > 1


def test_chunked_encoding_matches_whole_text_encoding_even_without_spaces(spark):
    encode = whole_text_encoder().encode_ordinary
    long_text = generate_text(0, 12_000)
    texts = [
        long_text.replace(" ", separator)
        for separator in (" ", "  ", "\n", "'s\n\n", "。")
    ] + ["中文，" * 9000]
    expected = list(map(encode, texts))
    texts.append("x" + "ab" * packing.MAX_PIECE_CHARS)
    chunk_starts = range(0, len(texts[-1]), packing.MAX_PIECE_CHARS)
    expected.append(
        sum(
            (
                encode(texts[-1][start : start + packing.MAX_PIECE_CHARS])
                for start in chunk_starts
            ),
            [],
        )
    )
    encoded = values(
        make_corpus(spark, texts), "doc_id", Tokenizer(spark).encode("text")
    )
    assert [token_ids[:-1] for _, token_ids in encoded] == expected


def test_handles_edge_case_rows(spark, bytewise):
    documents, texts = make_edge_case_corpus(spark)
    token_totals = (
        plan_batches(documents, bytewise.count("text"))
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    sizes = {doc_id: len((text or "").encode()) + 1 for doc_id, text in texts.items()}
    assert dict(token_totals.collect()) == sizes | {100: 2 * sizes[100]}


def test_handles_empty_input(spark):
    assert plan_batches(make_corpus(spark, []), "n_chars").isEmpty()
