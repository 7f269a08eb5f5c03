"""Integration tests for the operators (with production settings) and the pipeline on sample data."""

import hashlib
import re
import zlib
from collections import Counter
from functools import partial
from itertools import cycle

import numpy as np
import pytest

import corpus_pipeline
from tallyport.catalog import load_portable_sql
from tallyport.llm import queries
from tallyport.llm.toxicity import grade_toxicity, train_severity
from tallyport.session import run_concurrently
from tests.builders import values
from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)

QUERIES = (
    queries.repeated_passages,
    queries.quality_outliers,
    queries.balanced_shards,
    queries.simhash_groups,
    queries.curriculum_mix,
    queries.toxicity_grades,
    queries.language_model_scores,
    queries.length_bucket_batches,
    queries.license_scan,
    queries.nearest_neighbours,
)


@pytest.fixture(scope="module")
def texts(spark, small) -> dict[int, str]:
    return dict(values(queries.read_table(spark, small), "doc_id", "text"))


@pytest.fixture(scope="module")
def results(spark, small) -> dict[str, list]:
    def collect_rows(query) -> list:
        return sorted(query(spark.newSession(), small).collect())

    outputs = run_concurrently(
        spark, *[partial(collect_rows, query) for query in QUERIES]
    )
    return {query.__name__: rows for query, rows in zip(QUERIES, outputs)}


def test_results_cover_every_document(results, texts):
    for name, rows in results.items():
        if name != "nearest_neighbours":
            assert {row.doc_id for row in rows} == set(texts), name
    assert [row[:2] for row in results["nearest_neighbours"]] == [
        (query_id, rank) for query_id in range(0, 500, 100) for rank in range(1, 11)
    ]


def test_digests_match_brute_force(results, texts):
    for row, (spans, kept_bytes) in zip(
        results["repeated_passages"],
        brute_force.repeats(texts, 100).values(),
        strict=True,
    ):
        size = len(texts[row.doc_id].encode())
        assert row[1:] == (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    groups = brute_force.hamming_components(fingerprints, 4)
    assert results["simhash_groups"] == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in texts
    ]
    for row in results["balanced_shards"]:
        data = texts[row.doc_id].encode()
        assert row[1:4] == (len(data) + 8, zlib.crc32(data), "bytes")


@pytest.mark.parametrize(
    "query", [queries.filter_interactions, queries.benchmark_overlap]
)
def test_results_match_reference_sql(spark, medium, query):
    assert_same_rows(
        query(spark, medium), run_sql(medium, load_portable_sql(query.__name__))
    )


def test_nearest_neighbours_have_high_recall(spark, small, results):
    vectors = dict(
        values(queries.read_table(spark, small, "embeddings"), "vec_id", "embedding")
    )
    assert (
        brute_force.compute_recall(
            results["nearest_neighbours"], vectors, queries.NUM_NEIGHBOURS
        )
        >= 0.9
    )


def test_curriculum_mix_meets_weighted_source_targets(results, texts):
    assert np.trapezoid(queries.MIX_CONFIG["schedules"], dx=0.5).tolist() == [3, 1, 2]
    rows = results["curriculum_mix"]
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        assert row.size == len(brute_force.words(texts[row.doc_id])) >= row.taken / 2
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = dict(zip(sorted(source_sizes), cycle([3, 1, 2])))
    targets = brute_force.capped_targets(
        source_sizes, weights, 1.5 * source_sizes.total(), 2
    )
    assert {row.source: row.source_size for row in rows} == source_sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        max_doc_size = max(row.size for row in rows if row.source == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2


def test_batches_contain_each_token_once_and_stay_within_budget(results, texts):
    tokens_by_doc = Counter()
    padded_tokens_by_batch = Counter()
    for row in results["length_bucket_batches"]:
        assert row.n_tokens <= row.padded_length
        tokens_by_doc[row.doc_id] += row.n_tokens
        padded_tokens_by_batch[row.batch_id] += row.padded_length
    assert tokens_by_doc == {
        doc_id: brute_force.count_tokens(text) for doc_id, text in texts.items()
    }
    assert max(padded_tokens_by_batch.values()) <= 65_536


def test_license_scan_matches_exactly_the_documents_with_license_keywords(
    results, texts
):
    search_keywords = re.compile(
        "licen[cs]e|rights reserved|public domain", re.IGNORECASE
    ).search
    expected = {doc_id for doc_id, text in texts.items() if search_keywords(text)}
    assert (
        expected
        and {row.doc_id for row in results["license_scan"] if row.matches} == expected
    )


def test_detects_toxic_documents_in_held_out_set(spark, data_root):
    documents, labels = (
        queries.read_table(spark, data_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    training_labels = labels.filter("doc_id % 2 = 0").selectExpr(
        "doc_id", "toxic AS grade"
    )
    graded = grade_toxicity(
        documents, train_severity(documents, training_labels, 2, (0.5, 0.85))
    )
    held_out_labels = labels.filter("doc_id % 2 = 1").selectExpr(
        "doc_id", "toxic AS label"
    )
    confusion_matrix = Counter(
        values(graded.join(held_out_labels, "doc_id"), "label", "toxic")
    )
    assert confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 200 * confusion_matrix[0, True]


def test_language_model_beats_unigram_baseline_on_held_out_documents(results, texts):
    rows = results["language_model_scores"]
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    expected = brute_force.unigram_scores(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], texts
    )
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.doc_id]
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_quality_and_toxicity_predictions_agree_with_labels(spark, small, results):
    labels = queries.read_table(spark, small, "labels").collect()
    for label in labels:
        prediction = results["quality_outliers"][label.doc_id]
        assert prediction.base_failed or prediction.kept == bool(label.quality)
    num_correct = sum(
        results["toxicity_grades"][label.doc_id].toxic == label.toxic
        for label in labels
    )
    assert num_correct >= 0.9 * len(labels)


def stage_outputs(spark, documents, folder) -> list:
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents, str(folder)).write.parquet(str(folder / name))
        documents = spark.read.parquet(str(folder / name))
        outputs.append(documents)
    return outputs


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean = [generate_text(seed, 300) for seed in range(30)]
    dirty = [
        "too short",
        generate_text(31, 200).replace(" ", "### "),
        clean[0].capitalize(),
        f"{generate_text(33, 100)}<{clean[1][:900]}>",
        clean[2][:500],
    ]
    rows = [
        {"text": text, "source": f"s{n % 2}"} for n, text in enumerate(clean + dirty)
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    documents = queries.read_table(spark, str(tmp_path))
    (filtered, deduplicated, trimmed, mixed, packed), end_to_end = run_concurrently(
        spark,
        partial(stage_outputs, spark, documents, tmp_path),
        partial(corpus_pipeline.run, spark.newSession(), str(tmp_path)),
    )
    assert all(
        df.dtypes == documents.dtypes for df in (filtered, deduplicated, trimmed, mixed)
    )
    assert values(filtered, "doc_id") == [*range(30), 32, 33, 34]
    assert values(deduplicated, "doc_id") == [*range(30), 33, 34]
    expected_trimmed = [*enumerate(clean), (33, f"{generate_text(33, 100)}<>")]
    assert values(trimmed, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected_trimmed
    ]

    files = sorted((tmp_path / "mixing").glob("*.parquet"))
    training_order = [
        row.doc_id for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert all(Counter(training_order)[doc_id] == 2 for doc_id in range(0, 30, 2))
    sequences = packed.orderBy("batch_id", "slot").collect()
    buckets = {row.doc_id: row.bucket for row in sequences}
    assert [row.doc_id for row in sequences] == sorted(training_order, key=buckets.get)
    assert_same_rows(end_to_end, packed)


@pytest.mark.parametrize("is_empty", [False, True])
def test_each_pipeline_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, is_empty
):
    make_edge_case_corpus(spark)[0].filter(str(not is_empty)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def run_stage(stage) -> tuple:
        session = spark.newSession()
        result = stage(
            session, queries.read_table(session, str(tmp_path)), str(tmp_path)
        )
        return result.columns, result.collect()

    outputs = run_concurrently(
        spark, *[partial(run_stage, stage) for _, stage in corpus_pipeline.STAGES]
    )
    columns, (filtered, deduplicated, trimmed, mixed, packed) = zip(*outputs)
    assert columns[:4] == (queries.read_table(spark, str(tmp_path)).columns,) * 4
    if is_empty:
        assert filtered == deduplicated == trimmed == mixed == packed == []
        return

    def get_id_text_pairs(rows: list) -> list[tuple]:
        assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)
        return sorted((row.doc_id, row.text or "") for row in rows)

    texts = {
        doc_id: text or "" for doc_id, text in make_edge_case_corpus(spark)[1].items()
    }
    assert get_id_text_pairs(filtered) == [(100, texts[100])] * 2
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    canonical_ids = sorted(
        set(brute_force.hamming_components(fingerprints, 4).values())
    )
    assert get_id_text_pairs(deduplicated) == [
        (doc_id, texts[doc_id]) for doc_id in canonical_ids
    ]
    expected_trimmed = brute_force.repeats(texts, 100)
    assert get_id_text_pairs(trimmed) == [
        (doc_id, kept_bytes.decode())
        for doc_id, (_, kept_bytes) in expected_trimmed.items()
    ]
    sample_counts = Counter(get_id_text_pairs(mixed))
    assert sample_counts.pop((100, texts[100])) == 4 and set(
        sample_counts.values()
    ) <= {1, 2}
    assert list(sample_counts) == [(doc_id, texts[doc_id]) for doc_id in range(3, 10)]
    tokens_by_doc = {
        doc_id: sum(row.n_tokens for row in packed if row.doc_id == doc_id)
        for doc_id in texts
    }
    assert tokens_by_doc.pop(100) == 2 * brute_force.count_tokens(texts.pop(100))
    assert tokens_by_doc == {
        doc_id: brute_force.count_tokens(text) for doc_id, text in texts.items()
    }
