from itertools import combinations

import numpy as np
import pytest

from tallyport.folders import Scratch
from tallyport.llm.covariance import (
    RobustCovariance,
    chi_square_cdf,
    chi_square_quantile,
)
from tallyport.llm.quality import (
    evaluate_quality,
    keep_good_documents,
    compute_text_statistics,
)
from tallyport.llm.text import select_texts
from tests.builders import values
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, make_edge_case_corpus, generate_text

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 1) == pytest.approx(5.0239, abs=1e-4)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


def test_repeated_ngram_statistics_match_brute_force(spark):
    random = np.random.default_rng(0)
    texts = [" ".join(random.choice(["a", "b", "a\n"], size)) for size in range(60)]
    texts += ["a " * 8, "a " * 9, "a b c d e f g h " * 2, "a b c d e f g " * 2]
    actual = values(
        compute_text_statistics(select_texts(make_corpus(spark, texts))),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert [row[1:] for row in actual] == list(map(brute_force.text_statistics, texts))


def test_robust_covariance_resists_masking_with_one_third_outliers(spark):
    random = np.random.default_rng(0)
    centres = {"near": [0, 0], "far": [50, -9]}
    covariance = np.array([[1, 0.95], [0.95, 1]])
    rows = []
    for pool, centre in centres.items():
        # The outliers look normal in each individual dimension and only violate the correlation.
        outliers = random.normal(np.add(centre, [1.5, -1.5]), 0.3, (330, 2))
        inliers = random.multivariate_normal(centre, covariance, 670)
        rows += [
            (pool, *point, n < len(outliers))
            for n, point in enumerate(np.r_[outliers, inliers].tolist())
        ]
    points = spark.createDataFrame(
        rows, "pool string, x double, y double, is_odd boolean"
    )
    estimator = RobustCovariance({"x": 0.01, "y": 0.01})
    with Scratch(spark) as scratch:
        points = scratch.keep(points)
        models = estimator.fit(points, scratch)
        scored_rows = estimator.distances(points.join(models, "pool")).collect()
        models = {model.pool: model for model in models.collect()}
    for pool, model in models.items():
        cholesky_factor = np.array([[model.l_0_0, 0], [model.l_1_0, model.l_1_1]])
        assert [model.m_0, model.m_1] == pytest.approx(centres[pool], abs=0.15)
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(
            covariance, abs=0.25
        )
        point = next(row for row in scored_rows if row.pool == pool)
        whitened = np.linalg.solve(
            cholesky_factor, [point.x - model.m_0, point.y - model.m_1]
        )
        assert point.distance == pytest.approx(np.linalg.norm(whitened))
    assert all((row.distance > 4.3) == row.is_odd for row in scored_rows)


def test_robust_covariance_matches_exhaustive_subset_search(spark):
    random = np.random.default_rng(1)
    points = np.r_[random.normal(0, 1, (9, 2)), random.normal(0, 1, (6, 2)) * 9 + 30]
    consistency_factors = {
        p: p / chi_square_cdf(chi_square_quantile(p, 2), 4) for p in (0.6, 0.975)
    }

    def estimate(subset: np.ndarray, support_fraction: float) -> tuple:
        return subset.mean(axis=0), consistency_factors[support_fraction] * np.cov(
            subset.T, bias=True
        ) + 0.01 * np.eye(2)

    candidates = (estimate(np.array(subset), 0.6) for subset in combinations(points, 9))
    mean, covariance = min(
        candidates, key=lambda candidate: np.linalg.det(candidate[1])
    )
    squared_distances = (
        (points - mean) @ np.linalg.inv(covariance) * (points - mean)
    ).sum(axis=1)
    mean, covariance = estimate(
        points[squared_distances <= chi_square_quantile(0.975, 2)], 0.975
    )
    points_df = spark.createDataFrame(points.tolist(), "x double, y double").selectExpr(
        "*", "1 AS pool"
    )
    with Scratch(spark) as scratch:
        model = (
            RobustCovariance({"x": 0.1, "y": 0.1})
            .fit(scratch.keep(points_df), scratch)
            .first()
        )
    cholesky_factor = np.linalg.cholesky(covariance)[np.tril_indices(2)]
    assert model[1:6] == pytest.approx((*mean, *cholesky_factor))


def test_quality_is_evaluated_per_language_and_source(spark):
    def make_table_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", " | ")

    clean = [generate_text(seed, 30 + 5 * seed) for seed in range(80)]
    duplicates = [make_table_text(0)] * 200
    junk = [
        generate_text(1, 99).upper(),
        generate_text(2, 99).replace(" ", "$$$ "),
        generate_text(3, 999).replace(" ", ""),
    ]
    tables = [{"text": make_table_text(seed), "source": "tables"} for seed in range(60)]
    rare_source = [
        {"text": text, "source": None}
        for text in (generate_text(4, 90), generate_text(5, 90).upper())
    ]
    results = evaluate_quality(
        make_corpus(spark, clean + duplicates + junk + tables + rare_source)
    )
    _, kept_flags, pools = zip(*values(results, "doc_id", "kept", "pool"))
    assert list(kept_flags) == [True] * 80 + [False] * 203 + [True] * 60 + [True, False]
    assert (pools[0], pools[-3], pools[-1]) == (
        '["en","web"]',
        '["en","tables"]',
        '["en",null]',
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    phrase = " ".join("abcdefghi")
    texts = [
        make_distinct_words(19),
        make_distinct_words(20),
        *[f"{phrase} {make_distinct_words(n)} {phrase}" for n in (41, 42)],
    ]
    results = values(
        evaluate_quality(make_corpus(spark, texts)), "doc_id", "base_failed"
    )
    assert [failed for _, failed in results] == [True, False, True, False]


def test_handles_edge_case_rows(spark):
    documents, texts = make_edge_case_corpus(spark)
    expected = [
        (doc_id, *brute_force.text_statistics(texts[doc_id]))
        for doc_id in [*texts, 100]
    ]
    assert values(evaluate_quality(documents), "doc_id", *COUNT_COLUMNS) == expected
    filtered_df = keep_good_documents(documents)
    assert filtered_df.columns == documents.columns and values(
        filtered_df, "doc_id"
    ) == [100, 100]


def test_handles_empty_input(spark):
    assert evaluate_quality(make_corpus(spark, [])).isEmpty()
