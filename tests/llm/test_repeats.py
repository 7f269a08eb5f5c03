from random import Random

import pyarrow as pa
import pytest

from tallyport.llm.repeats import remove_repeated_spans, find_repeated_spans
from tallyport.llm.suffix_arrays import SuffixSampler
from tallyport.llm.suffix_index import SuffixIndex
from tests.builders import values
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, make_edge_case_corpus, generate_text


def make_overlapping_texts(count: int) -> list[str]:
    """Build texts by concatenating overlapping substrings of a few sources, some of them periodic."""
    rng = Random(0)
    sources = [
        generate_text(0, 150),
        "ab" * 200,
        "\0" * 200,
        "".join(rng.choices("xyé", k=600)),
    ]

    def sample_substring() -> str:
        source = rng.choice(sources)
        return source[rng.randrange(len(source)) :][: rng.randrange(120)]

    return [
        "".join(sample_substring() for _ in range(rng.randrange(6)))
        for _ in range(count)
    ]


def assert_equals_brute_force(result_df, texts: dict, window: int) -> None:
    rows = result_df.select("doc_id", "spans", "kept_bytes").collect()
    actual = {
        doc_id: (list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    }
    assert len(rows) == len(actual) and actual == brute_force.repeats(texts, window)


@pytest.mark.parametrize("head, batches, max_variants", [(8, 5, 256), (20, 1, 2)])
def test_span_removal_matches_brute_force(spark, head, batches, max_variants):
    texts = make_overlapping_texts(120)
    sampler = SuffixSampler(40, head)
    result_df = remove_repeated_spans(
        make_corpus(spark, texts), sampler, batches, max_variants=max_variants
    )
    assert_equals_brute_force(result_df, dict(enumerate(texts)), 40)


def test_repeated_span_requires_full_window_within_one_document(spark):
    shared = generate_text(0, 50)[:100]
    texts = [f"é{shared}é", shared[:99], shared[99:], f"<{shared}>", f"-©{shared}ü-"]
    result_df = remove_repeated_spans(make_corpus(spark, texts), batches=1)
    _, spans, kept_texts = zip(*values(result_df, "doc_id", "spans", "kept_text"))
    # The last span includes one byte of each adjacent multi-byte character.
    assert [list(map(tuple, doc_spans)) for doc_spans in spans] == [
        [],
        [],
        [],
        [(1, 101)],
        [(2, 104)],
    ]
    assert list(kept_texts) == [*texts[:3], "<>", "--"]


@pytest.mark.parametrize("batches", [1, 2])
def test_polynomial_hash_collisions_are_not_treated_as_repeats(spark, batches):
    prefix = "The harbour office reported that the cargo ship arrived on Tuesday with the label "
    texts = [prefix + "mmmmmmmmmmmmmmmmmm", prefix + "kigrspmkompmnlmkhk"]
    result_df = remove_repeated_spans(
        make_corpus(spark, texts, partitions=1), batches=batches
    )
    assert values(result_df, "doc_id", "kept_text") == list(enumerate(texts))


def test_suffix_array_is_sorted_sparse_and_covers_each_window_once():
    text = generate_text(0, 12_000)
    entries = (
        SuffixSampler()
        .suffix_array(pa.record_batch({"doc_id": [7], "text": [text]}))
        .to_pylist()
    )
    heads = [text[entry["start"] + entry["lead"] :][:32].encode() for entry in entries]
    assert [entry["head"] for entry in entries] == heads == sorted(heads)
    window_starts = [
        entry["start"] + offset
        for entry in entries
        for offset in range(entry["windows"])
    ]
    assert sorted(window_starts) == list(range(len(text) - 99))
    assert len(entries) < len(text) / 30


def test_incremental_index_merges_levels_like_binary_counter(spark, tmp_path):
    texts = make_overlapping_texts(60)
    documents_df = make_corpus(spark, texts)
    level_sizes = []
    for batch in range(5):
        index = SuffixIndex(spark, str(tmp_path), 3, SuffixSampler(40, 12))
        index.add(documents_df.filter(f"doc_id DIV 12 = {batch}"))
        level_sizes.append(list(index.levels.values()))
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    last_batch_rows = (
        find_repeated_spans(index, documents_df, from_batch=4)
        .filter("doc_id >= 48")
        .collect()
    )
    expected = brute_force.repeats(dict(enumerate(texts)), 40)
    assert {doc_id: list(map(tuple, spans)) for doc_id, spans in last_batch_rows} == {
        doc_id: spans
        for doc_id, (spans, _) in expected.items()
        if spans and doc_id >= 48
    }


def test_handles_edge_case_rows(spark):
    documents_df, texts = make_edge_case_corpus(spark)
    result_df = remove_repeated_spans(documents_df, batches=2)
    assert_equals_brute_force(result_df, texts, 100)
    assert values(result_df.filter("doc_id < 2"), "row", "kept_text") == [
        ("own", ""),
        ("own", None),
    ]


def test_handles_empty_corpus(spark):
    assert remove_repeated_spans(make_corpus(spark, [])).isEmpty()
