"""Audit document filter overlap: what each filter removes at each step of every possible order.

The filters a document fails do not depend on their order, so texts are scanned once and aggregated
into counts per corpus part and failure mask. Each mask is then evaluated against every order,
giving one weighted struct per order and step, and these arrays are summed element-wise per part.
After the initial aggregation, the cost is independent of the number of documents.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.folders import Scratch
from tallyport.functions.expressions import sql_literals, named_columns
from tallyport.llm.text import WORDS_EXPR, select_texts
from tallyport.session import checkpointed

# Six filters give 720 orders. A part's 64 masks of 4,320 structs each then take about 20 MB.
MAX_FILTERS = 6


def count_failure_masks(
    documents: DataFrame,
    rules: Sequence[str],
    labels: DataFrame | None = None,
    losses: Mapping[str, str] | None = None,
    part: str = "source",
    drop_copies: bool = False,
) -> DataFrame:
    """Count ``documents`` per ``part`` and failure mask ``failed``, which has one flag per filter.

    ``rules`` are failure predicates on ``text`` and its ``words``; a null result counts as a pass.
    ``drop_copies`` appends a deduplication filter, which a document fails if one with a smaller id
    in any part has the same text. ``losses`` maps output column names to predicates on ``labels``;
    each column counts the documents that satisfy its predicate.

    A null part becomes an empty string. Duplicate rows are each counted, and rows tied for a text's
    smallest id all pass deduplication. A document satisfies a predicate if any of its labels does.
    """
    losses = dict(losses or {})
    if losses and labels is None:
        raise ValueError("Losses are conditions on labels, but none were given")
    flags = ", ".join(f"({rule}) IS TRUE" for rule in rules)
    digest_exprs = ["unhex(sha2(text, 256)) AS digest"] if drop_copies else []
    flagged_df = (
        select_texts(documents, f"coalesce(string({part}), '') AS part")
        .selectExpr("*", f"{WORDS_EXPR} AS words")
        .selectExpr(
            "doc_id",
            "part",
            f"CAST(array({flags}) AS ARRAY<BOOLEAN>) AS failed",
            *digest_exprs,
        )
    )
    if losses:
        label_flags = {
            name: f"max(bigint({condition}))" for name, condition in losses.items()
        }
        flagged_df = flagged_df.join(
            labels.groupBy("doc_id").agg(*named_columns(**label_flags)),
            "doc_id",
            "left",
        )
    loss_sums = {name: f"sum(sign * coalesce({name}, 0))" for name in losses}
    with Scratch(documents.sparkSession) as scratch:
        if drop_copies:
            signed_df = _with_duplicate_flag(scratch.keep(flagged_df))
        else:
            signed_df = flagged_df.selectExpr("*", "1 AS sign")
        mask_counts = signed_df.groupBy("part", "failed").agg(
            *named_columns(documents="sum(sign)", **loss_sums)
        )
        return checkpointed(mask_counts.filter("documents > 0"))


def audit_filter_orders(
    mask_counts: DataFrame, filter_names: Sequence[str], separator: str = ""
) -> DataFrame:
    """Return one row per part, ``filter_order`` and ``step`` from ``count_failure_masks`` output.

    ``kept`` counts the documents remaining after the step, and ``removed`` those dropped by it.
    ``redundant`` counts those that fail its ``filter`` but were dropped earlier, and
    ``unique_fails`` those that fail only this filter. Each loss column counts the removed documents
    with that label. ``shapley`` sums the filter's removals over all orders; dividing by the number
    of orders gives the filter's Shapley value for the total removed.
    """
    if not 0 < len(filter_names) == len(set(filter_names)) <= MAX_FILTERS:
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters with different names")
    if not mask_counts.filter(f"size(failed) <> {len(filter_names)}").isEmpty():
        raise ValueError("Give one name for each filter of the cells")
    loss_cols = [
        name
        for name in mask_counts.columns
        if name not in ("part", "failed", "documents")
    ]
    # Each mask's contribution to a step, given how many steps its documents pass in that order.
    metrics = {
        "kept": "IF(place < survived, documents, 0)",
        "removed": "IF(place = survived, documents, 0)",
        "redundant": "IF(place > survived AND failed[rule], documents, 0)",
        "unique_fails": "IF(failed[rule] AND size(array_remove(failed, false)) = 1, documents, 0)",
        **{name: f"IF(place = survived, {name}, 0)" for name in loss_cols},
    }
    steps_passed = """aggregate(ordering, struct(0 AS steps, true AS alive), (state, rule) -> struct(
        state.steps + int(state.alive AND NOT failed[rule]) AS steps,
        state.alive AND NOT failed[rule] AS alive), state -> state.steps)"""
    metric_fields = ", ".join(f"{expr} AS {name}" for name, expr in metrics.items())
    step_metrics = f"""flatten(zip_with(orders, transform(orders, ordering -> {steps_passed}),
        (ordering, survived) -> transform(ordering, (rule, place) ->
            struct(ordering AS ordering, place AS place, {metric_fields}))))"""

    summed_fields = ", ".join(f"a.{name} + b.{name} AS {name}" for name in metrics)
    step_totals = f"""aggregate(slice(folds, 2, size(folds)), folds[0], (total, fold) ->
        zip_with(total, fold, (a, b) -> struct(a.ordering AS ordering, a.place AS place, {summed_fields})))"""
    shapley_totals = f"""transform(sequence(0, {len(filter_names) - 1}), rule -> aggregate(steps, 0L,
        (total, step) -> total + IF(step.ordering[step.place] = rule, step.removed, 0)))"""
    names_array = f"array({sql_literals(filter_names)})"
    return (
        mask_counts.withColumn("width", F.size("failed"))
        .join(
            F.broadcast(
                _filter_permutations(mask_counts.sparkSession, len(filter_names))
            ),
            "width",
        )
        .groupBy("part")
        .agg(*named_columns(folds=f"collect_list({step_metrics})"))
        .selectExpr("part", f"{step_totals} AS steps")
        .selectExpr("*", f"{shapley_totals} AS shapleys")
        .selectExpr("part", "shapleys", "inline(steps)")
        .select(
            "part",
            F.array_join(
                F.expr(f"transform(ordering, rule -> {names_array}[rule])"), separator
            ).alias("filter_order"),
            *named_columns(step="place + 1"),
            *metrics,
            *named_columns(
                shapley="shapleys[ordering[place]]",
                filter=f"{names_array}[ordering[place]]",
            ),
        )
    )


def _with_duplicate_flag(flagged_df: DataFrame) -> DataFrame:
    """Append a duplicate flag to ``failed``, using signed rows to correct the counts.

    Every row is first counted as a duplicate. Each text's first occurrences are then retracted
    (``sign`` -1) and added back as non-duplicates (``sign`` 1). This avoids a join on text, and
    the rank filter is applied before the shuffle, so even a text with a billion duplicates
    shuffles only one row per task.
    """
    ranked_df = flagged_df.selectExpr(
        "*", "rank() OVER (PARTITION BY digest ORDER BY doc_id) AS place"
    )
    first_occurrences = ranked_df.filter("place = 1").drop("place")
    return (
        flagged_df.selectExpr("*", "true AS is_copy", "1 AS sign")
        .union(first_occurrences.selectExpr("*", "stack(2, true, -1, false, 1)"))
        .withColumn("failed", F.expr("array_append(failed, is_copy)"))
    )


def _filter_permutations(spark: SparkSession, num_filters: int) -> DataFrame:
    """Return a single-row DataFrame with every permutation of ``num_filters`` filter indices."""
    orders = ", ".join(
        f"array({sql_literals(order)})" for order in permutations(range(num_filters))
    )
    return spark.sql(
        f"SELECT * FROM VALUES ({num_filters}, array({orders})) AS fixed(width, orders)"
    )
