from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyport.llm.mixing import sort_in_training_order, plan_curriculum
from tests.builders import values
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, make_edge_case_corpus


def make_source_documents(**counts: int) -> list[dict]:
    random = Random(0)
    return [
        {
            "source": None if source == "null" else source,
            "text": "word " * random.randrange(1, 20),
        }
        for source, count in counts.items()
        for _ in range(count)
    ]


@pytest.mark.parametrize("budget_ratio", [0.3, 1.5, 9])
def test_targets_are_capped_redistributed_and_met(spark, budget_ratio):
    rows = make_source_documents(B=20, a=400, b=90, é=150, null=60)
    plan = plan_curriculum(
        make_corpus(spark, rows), [[3], [0, 2], [2, 2, 2]], budget_ratio, 2
    ).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += len(rows[row.doc_id]["text"].split())
        sampled_sizes[row.source] += row.size * len(row.positions)
    weights = {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}
    targets = brute_force.capped_targets(
        source_sizes, weights, budget_ratio * source_sizes.total(), 2
    )
    assert {row.source: row.source_size for row in plan} == source_sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=19 / 2)
    assert max(len(row.positions) for row in plan) <= 2


def test_source_mix_follows_schedule_throughout_training(spark):
    curves = {"fading": [4.0, 0.0], "late": [0.0, 0.0, 4.0], "peaked": [0.0, 2.0, 0.0]}
    schedules = spark.createDataFrame(
        curves.items(), "source string, weights array<double>"
    )
    rows = make_source_documents(fading=500, late=500, peaked=500, unlisted=50)
    documents = make_corpus(spark, rows)
    plan = plan_curriculum(documents, schedules)
    assert_same_rows(
        plan, plan_curriculum(make_corpus(spark, rows, partitions=7), schedules)
    )

    ordered_rows = sort_in_training_order(documents, plan).collect()
    positions = np.array([row.position for row in ordered_rows])
    assert (np.diff(positions) >= 0).all() and 0 < positions[0] < positions[-1] < 1
    budget = sum(len(row["text"].split()) for row in rows)
    for source, curve in {**curves, "unlisted": [0.0]}.items():
        word_counts = np.array(
            [len(row.text.split()) * (row.source == source) for row in ordered_rows]
        )
        for progress in np.linspace(0.1, 1, 10):
            grid = np.linspace(0, progress, 1001)
            area = np.trapezoid(
                np.interp(grid, np.linspace(0, 1, len(curve)), curve), grid
            )
            assert word_counts[positions <= progress].sum() == pytest.approx(
                budget * area / 4, abs=10
            )


def test_handles_edge_case_rows(spark):
    documents, texts = make_edge_case_corpus(spark)
    plan = plan_curriculum(documents, [[1]], budget_ratio=2, max_epochs=2)
    sizes = {doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()}
    assert dict(values(plan, "doc_id", "size")) == sizes | {100: 2 * sizes[100]}
    ordered_df = sort_in_training_order(documents, plan)
    assert set(ordered_df.columns) == set(documents.columns)
    assert values(ordered_df, "doc_id", "epoch", "size") == sorted(
        (doc_id, epoch, "own")
        for doc_id in [*texts, 100]
        if sizes[doc_id]
        for epoch in (0, 1)
    )


def test_handles_empty_input(spark):
    assert plan_curriculum(make_corpus(spark, []), [[1]]).isEmpty()
