"""Test similarity joins and functional dependency discovery against brute-force references."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tallyport.operators.similarity import set_digest_expr, jaccard_similarity_join
from tallyport.quality import dependencies
from tallyport.quality.dependencies import find_minimal_dependencies
from tallyport.quality.queries import discover_dependencies, match_descriptions
from tests.builders import (
    make_annual_total,
    make_landing_line,
    make_partner,
    make_product,
    values,
)


@pytest.mark.parametrize(
    "threshold, tile_rows", [(0.7, 1000), (0.7, 3), (Fraction(1, 3), 10), (1, 5)]
)
def test_similarity_join_matches_brute_force(spark, threshold, tile_rows):
    rng = Random(0)
    left, right = (
        [
            ["common", *rng.choices("abcdefghijkl", k=rng.randrange(25))]
            for _ in range(70)
        ]
        for _ in range(2)
    )
    right[0] = left[0][::-1]
    dfs = [
        spark.createDataFrame(
            [(items,) for items in [*side, [], None]], "items array<string>"
        )
        for side in (left, right)
    ]
    digests_df = (
        dfs[0].union(dfs[1]).dropna().selectExpr(set_digest_expr("items"), "items")
    )
    sets_by_digest = {
        bytes(digest): frozenset(items) for digest, items in digests_df.collect()
    }
    actual = jaccard_similarity_join(*dfs, threshold, tile_rows).collect()
    expected = {
        (a, b, len(a & b) / len(a | b))
        for a in map(frozenset, left)
        for b in map(frozenset, right)
        if Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    }
    assert {
        (sets_by_digest[bytes(a)], sets_by_digest[bytes(b)], score)
        for a, b, score in actual
    } == expected
    assert len(actual) == len(expected) > 0


def test_descriptions_match_products_regardless_of_hs_code(spark, given):
    ten_tokens = "a b c d e f g h i j"
    data = given(
        dim_commodity=[
            make_product(1, name_en="Café beans, 5 µm", old_hs6="900001"),
            make_product(2, name_en="beans; CAFÉ (5 µm)"),
            make_product(3, name_en=ten_tokens),
            make_product(4, name_en=None),
            make_product(5, name_en="--"),
        ],
        trade_landing=[
            make_landing_line(
                hs6=" 900001 ", commodity_desc=" µm_5 café\nbeans beans "
            ),
            make_landing_line(hs6="", commodity_desc=ten_tokens[:13]),
            make_landing_line(commodity_desc=ten_tokens[:11]),
            *[
                make_landing_line(commodity_desc=text)
                for text in ("Cafe beans, 5 µm", "--", "--", " ", None)
            ],
        ],
        annual_totals=[
            make_annual_total(None, hs6="000003", cmd_desc=ten_tokens, ok=False)
        ],
    )
    matches_df = match_descriptions(spark, data)
    assert values(matches_df, *matches_df.columns) == [
        ("000001", "--", None, None, None),
        ("000001", "Cafe beans, 5 µm", None, None, None),
        ("000001", ten_tokens[:11], None, None, None),
        ("000003", ten_tokens, "000003", 1, True),
        ("900001", "µm_5 café\nbeans beans", "000001", 1, True),
        ("900001", "µm_5 café\nbeans beans", "000002", 1, False),
        (None, ten_tokens[:13], "000003", 0.7, False),
    ]


def brute_force_dependencies(rows: list[dict], max_columns: int) -> list[tuple]:
    valid_dependencies, columns = {}, sorted(rows[0])
    for determinant in (
        subset for n in range(max_columns + 1) for subset in combinations(columns, n)
    ):
        for dependent in set(columns) - set(determinant):
            groups = defaultdict(Counter)
            for row in rows:
                groups[tuple(row[column] for column in determinant)][
                    row[dependent]
                ] += 1
            violations = len(rows) - sum(
                max(counts.values()) for counts in groups.values()
            )
            if 100 * violations <= len(rows):
                valid_dependencies[determinant, dependent] = (
                    len(rows),
                    violations,
                    len(groups) == len(rows),
                )
    return sorted(
        (",".join(determinant), dependent, *stats)
        for (determinant, dependent), stats in valid_dependencies.items()
        if not any(
            set(lhs) < set(determinant) and rhs == dependent
            for lhs, rhs in valid_dependencies
        )
    )


@pytest.mark.parametrize("size, max_columns", [(600, 3), (1, 2)])
def test_minimal_dependencies_match_brute_force(spark, size, max_columns):
    rng = Random(0)
    texts = [None, "", "null", "a", "A", "a "]
    rows = []
    for i in range(size):
        a, b, c = (rng.randrange(6) for _ in range(3))
        rows.append(
            {"a": a, "b": texts[b], "c": c, "high": i // 25, "low": i % 25}
            | {"of_b": b + (i < 6), "not_of_b": b + (i < 7), "nearly_true": i >= 6}
            | {"of_ab": (a + b) % 6, "of_abc": (a + b + c) % 6}
        )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    dtypes = {"b": "string", "nearly_true": "boolean"}
    df = session.createDataFrame(
        rows, ", ".join(f"{n} {dtypes.get(n, 'int')}" for n in rows[0])
    )
    df = df.selectExpr("*", "CAST(a AS DECIMAL(9,2)) AS amount", "array(a) AS listed")
    dependencies_df = find_minimal_dependencies(df, max_columns)
    assert sorted(dependencies_df.collect()) == brute_force_dependencies(
        rows, max_columns
    )


def test_partition_local_dependencies_and_keys_are_rejected(spark, monkeypatch):
    checked_determinants = []
    original_keys_among = dependencies._keys_among

    def spy_keys_among(df, determinants, row_count):
        checked_determinants.extend(determinants)
        return original_keys_among(df, determinants, row_count)

    monkeypatch.setattr(dependencies, "_keys_among", spy_keys_among)
    partitioned_df = spark.range(0, 4000, 1, 4).selectExpr(
        "id DIV 1000 AS year", "id % 1000 AS product", "id % 10 AS `product.family`"
    )
    dependencies_df = find_minimal_dependencies(partitioned_df, max_columns=1)
    assert dependencies_df.collect() == [("product", "product.family", 4000, 0, False)]
    # Only product (column index 1) is unique within every batch, so ruling it out as a key needs a shuffle.
    assert checked_determinants == [("column_1",)]


def test_sub_region_mapped_to_two_regions_is_reported_as_violation(spark, given):
    countries = [
        make_partner(key, sub_region=f"Part {key % 10}", region=f"Whole {key % 5}")
        for key in range(2, 202)
    ]
    countries[7]["region"] = "Whole 0"
    dependencies_df = discover_dependencies(spark, given(dim_partner=countries))
    assert set(values(dependencies_df, "table_name")) == {"dim_partner"}
    violated_df = dependencies_df.filter("violation_rows > 0")
    assert values(violated_df, "determinant", "dependent", "violation_rows") == [
        ("sub_region", "region", 1)
    ]


def test_preaggregation_emits_only_partial_counts(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "_TALLIED_ROWS", 20_000)
    df = spark.range(0, 60_000, 1, 2).selectExpr(
        "id % 3 AS a", "nullif(id % 3, 0) AS b"
    )
    partial_counts = dependencies._preaggregate_column_sets(df, [("a", "b")]).collect()
    totals = Counter()
    for _, a, b, count in partial_counts:
        totals[a, b] += count
    assert len(partial_counts) == 2 * 2 * 3
    assert totals == {("0", None): 20_000, ("1", "1"): 20_000, ("2", "2"): 20_000}
