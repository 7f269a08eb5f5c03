from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyport.llm import toxicity
from tallyport.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from tallyport.llm.text import Terms
from tallyport.llm.toxicity import SeverityModel, grade_toxicity, train_severity
from tests.builders import values
from tests.llm.corpora import make_corpus, make_edge_case_corpus, generate_text

# Made-up placeholders for abusive words.
TOXIC_WORDS = ["zyxglorp", "ZYXGLUM!", "“qqvrang”", "jjxnid"]


def make_graded_text(seed: int, grade: int) -> str:
    rng = Random(seed)
    words = generate_text(seed, 100).split() + rng.choices(
        TOXIC_WORDS, k=[0, 3, 25][grade]
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def documents(spark):
    """Return a corpus in which each document's grade is its ``doc_id`` modulo 3."""
    return make_corpus(spark, [make_graded_text(seed, seed % 3) for seed in range(900)])


def test_ordinal_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((8000, 4)) * (rng.random((8000, 4)) < 0.5)
    weights = np.array([3, -2, 0, 1])
    thresholds = np.array([-0.5, 1, 2.5])
    grades = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=8000))
    nonzero_indices = np.nonzero(dense)
    fitted = fit_ordinal(
        SparseRows(*nonzero_indices, dense[nonzero_indices], dense.shape),
        grades,
        4,
        penalty=0.1,
    )
    assert fitted[0] == pytest.approx(weights, abs=0.2)
    assert fitted[1] == pytest.approx(thresholds, abs=0.15)


def test_ordinal_fit_is_local_optimum_of_penalised_likelihood():
    rng = np.random.default_rng(1)
    dense = rng.random((200, 12)) * (rng.random((200, 12)) < 0.3)
    grades = np.searchsorted(
        [0, 2], 4 * dense[:, 0] - 3 * dense[:, 1] + rng.logistic(size=200)
    )
    scales = np.sqrt(1 + (dense**2).sum(axis=0))

    def loss(params: np.ndarray) -> float:
        scores = np.append(dense @ params[:12], 0)[:, None]
        probabilities = np.diff(
            1 / (1 + np.exp(scores - params[12:])), prepend=0, append=1
        )
        log_likelihood = (
            np.log(probabilities[np.arange(200), grades]).sum()
            + np.log(probabilities[-1]).sum() / 2
        )
        magnitudes = np.abs(params[:12]) * scales
        return (
            0.3 * (magnitudes.sum() + 0.005 * magnitudes @ magnitudes) - log_likelihood
        )

    nonzero_indices = np.nonzero(dense)
    optimum = np.append(
        *fit_ordinal(
            SparseRows(*nonzero_indices, dense[nonzero_indices], dense.shape),
            grades,
            3,
            0.3,
        )
    )
    assert 2 <= np.count_nonzero(optimum[:12]) < 12
    assert all(
        loss(optimum + step * direction) > loss(optimum)
        for direction in np.eye(14)
        for step in (-0.01, 0.01)
    )


def test_incremental_feature_selection_matches_fit_on_all_features(spark):
    texts = pa.array(
        [
            make_graded_text(seed, seed % 3) + " kindly" * (seed % 6 == 0)
            for seed in range(60)
        ]
    )
    documents_df = make_corpus(spark, texts.to_pylist())
    labels_df = documents_df.selectExpr("doc_id", "doc_id % 3 AS grade")
    model = train_severity(documents_df, labels_df, 3, features_per_pass=60)

    features = np.unique(toxicity._hash_features(Terms.of(texts))[1])
    matrix = toxicity._build_feature_matrix(texts, features)
    weights, thresholds = fit_ordinal(matrix, np.arange(60) % 3, 3, penalty=0.1)
    assert len(features) > 5000 and model.weights.min() < 0
    assert model.thresholds == pytest.approx(thresholds, abs=0.05)
    severities = values(
        grade_toxicity(documents_df, model), "doc_id", "expected_severity"
    )
    expected = exceedance_probabilities(matrix.times(weights), thresholds).sum(axis=1)
    assert [severity for _, severity in severities] == pytest.approx(expected, abs=0.01)


def test_probability_ties_resolve_to_lower_grade(spark):
    uniform_model = SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(1))
    assert values(
        grade_toxicity(make_corpus(spark, ["text"]), uniform_model), "toxic", "grade"
    ) == [(0, 0)]


def test_predicts_held_out_grades(documents):
    labels_df = documents.filter("doc_id < 600").selectExpr(
        "doc_id", "doc_id % 3 AS grade"
    )
    model = train_severity(documents, labels_df, 3, max_documents=500)
    rows = grade_toxicity(documents.filter("doc_id >= 600"), model).collect()
    assert all(row.toxic == (row.doc_id % 3 > 0) for row in rows)
    assert np.mean([row.grade == row.doc_id % 3 for row in rows]) > 0.97
    for row in rows:
        assert min(row.grade_chances) >= 0 and sum(row.grade_chances) == pytest.approx(
            1
        )
        assert row.expected_severity == pytest.approx(np.arange(3) @ row.grade_chances)


def test_binary_labels_are_split_into_grades_by_toxic_word_density(spark, documents):
    binary_labels_df = documents.selectExpr("doc_id", "sign(doc_id % 3) AS grade")
    model = train_severity(documents, binary_labels_df, 2, split_top_grade=[0.5])
    texts = [
        *[make_graded_text(1000, grade) for grade in range(3)],
        generate_text(1001, 20_000),
    ]
    grades = values(grade_toxicity(make_corpus(spark, texts), model), "doc_id", "grade")
    assert [grade for _, grade in grades] == [0, 1, 2, 0]


def test_handles_edge_case_rows_and_labels(spark):
    documents_df, texts = make_edge_case_corpus(spark)
    labels = [
        (0, 1),
        (1, 0),
        (3, None),
        (4, 7),
        (None, 1),
        (55, 1),
        (9, 0),
        (100, 0),
        (100, 1),
    ]
    model = train_severity(
        documents_df, spark.createDataFrame(labels, "doc_id long, grade int"), 2
    )
    rows = values(grade_toxicity(documents_df, model), "doc_id", "expected_severity")
    assert [doc_id for doc_id, _ in rows] == [*texts, 100]
    assert all(0 <= severity <= 1 for _, severity in rows) and rows[0][1] == rows[1][1]


def test_handles_empty_corpus(spark):
    empty_df = make_corpus(spark, [])
    model = train_severity(
        empty_df, empty_df.selectExpr("doc_id", "1 AS grade"), 2, [0.5]
    )
    assert grade_toxicity(empty_df, model).isEmpty()
    (probabilities,) = values(
        grade_toxicity(make_corpus(spark, ["text"]), model), "grade_chances"
    )
    assert probabilities == pytest.approx([1 / 3] * 3)
