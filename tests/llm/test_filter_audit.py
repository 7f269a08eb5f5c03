from collections import Counter
from itertools import permutations
from random import Random

import pytest

from tallyport.llm.filter_audit import audit_filter_orders, count_failure_masks
from tallyport.llm.queries import FILTER_RULES, LABELLED_LOSSES
from tests.builders import values
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, make_edge_case_corpus, generate_text

COUNT_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
    "shapley",
)
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def run_filter_audit(spark, documents, labels) -> dict:
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    mask_counts = count_failure_masks(
        documents, [*FILTER_RULES.values()], labels, LABELLED_LOSSES, drop_copies=True
    )
    rows = audit_filter_orders(mask_counts, "ABCDE").collect()
    assert len(rows) == len({row[:3] for row in rows})
    return {row[:3]: tuple(row[name] for name in COUNT_COLUMNS) for row in rows}


def brute_force_filter_audit(documents, labels) -> dict:
    """Compute the expected audit by applying the filters sequentially in all 120 orders."""
    rows = values(documents.filter("doc_id IS NOT NULL"), "doc_id", "text", "source")
    rows = [(doc_id, text or "", source or "") for doc_id, text, source in rows]
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} for i in (1, 2)
    )

    def get_failed_filters(doc_id: int, text: str) -> set[str]:
        words = brute_force.words(text)
        checks = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= char <= "Z" for char in text) > 5 * len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": any(
                other_id < doc_id and other_text == text
                for other_id, other_text, _ in rows
            ),
        }
        return {filter_name for filter_name, fails in checks.items() if fails}

    counts, shapley = {}, Counter()
    for part in {source for _, _, source in rows}:
        part_rows = [
            (doc_id, get_failed_filters(doc_id, text))
            for doc_id, text, source in rows
            if source == part
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = part_rows
            for step, filter_name in enumerate(order, start=1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_name in failed
                ]
                remaining = [row for row in remaining if filter_name not in row[1]]
                counts[part, order, step] = (
                    len(remaining),
                    len(removed_ids),
                    sum(filter_name in failed for _, failed in part_rows)
                    - len(removed_ids),
                    sum(failed == {filter_name} for _, failed in part_rows),
                    sum(doc_id in good_ids for doc_id in removed_ids),
                    sum(doc_id in toxic_ids for doc_id in removed_ids),
                )
                shapley[part, filter_name] += len(removed_ids)
    return {
        key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in counts.items()
    }


def test_audit_matches_brute_force_for_every_filter_order(spark):
    random = Random(0)
    corruptions = (
        lambda text: text[:90],
        lambda text: text * 3,
        str.upper,
        lambda text: f"{text}%",
    )
    texts = []
    for seed in range(80):
        text = generate_text(seed, 70)
        for corrupt in corruptions:
            text = corrupt(text) if random.random() < 0.3 else text
        texts.append(text)
    rows = [
        {"text": random.choice(texts[: random.choice([1, 80, 80])]), "source": source}
        for source in random.choices(["web", "books", "", None], k=200)
    ]
    label_values = (0, 1, None)
    labels = [
        (doc_id, *random.choices(label_values, k=2))
        for doc_id in random.choices(range(230), k=150)
    ]
    documents = make_corpus(spark, rows)
    assert run_filter_audit(spark, documents, labels) == brute_force_filter_audit(
        documents, labels
    )


def test_filter_rules_at_threshold_boundaries(spark):
    distinct_words = [f"w{i}" for i in range(100)]
    expected_failures = {
        " ".join(distinct_words[:49]): "A",
        " ".join(distinct_words[:50]): "",
        " ".join(distinct_words[:64] + ["w0"] * 36): "B",
        " ".join(distinct_words[:65] + ["w0"] * 35): "",
        "Q" + "🚢" * 18: "AC",
        "Q" + "É" * 19: "A",
        "a<b>": "A",
        "a|b": "AD",
    }
    documents = make_corpus(
        spark, [{"text": text, "source": text} for text in expected_failures]
    )
    mask_counts = count_failure_masks(documents, [*FILTER_RULES.values()])
    assert dict(values(mask_counts, "part", "failed")) == {
        text: [filter_name in failed for filter_name in "ABCD"]
        for text, failed in expected_failures.items()
    }


def test_shapley_values_account_for_all_removed_documents(spark):
    mask_counts = spark.createDataFrame(
        [("p", [True, False], 3), ("p", [True, True], 4), ("p", [False, False], 5)],
        "part string, failed array<boolean>, documents long",
    )
    audit = audit_filter_orders(mask_counts, ["short", "spam"], separator=">")
    assert values(
        audit, "filter_order", "step", "filter", "kept", "removed", "shapley"
    ) == [
        ("short>spam", 1, "short", 5, 7, 10),
        ("short>spam", 2, "spam", 5, 0, 4),
        ("spam>short", 1, "spam", 8, 4, 4),
        ("spam>short", 2, "short", 5, 3, 10),
    ]
    for invalid_names in (["one"], ["same", "same"], "ABCDEFG"):
        with pytest.raises(ValueError):
            audit_filter_orders(mask_counts, invalid_names)


def test_handles_edge_case_rows_and_empty_input(spark):
    documents, _ = make_edge_case_corpus(spark)
    labels = [(100, 1, None), (100, 0, 1), (0, 1, 1), (None, 1, 1)]
    assert run_filter_audit(spark, documents, labels) == brute_force_filter_audit(
        documents, labels
    )
    assert run_filter_audit(spark, documents, []) == brute_force_filter_audit(
        documents, []
    )
    assert run_filter_audit(spark, documents.limit(0), labels) == {}
