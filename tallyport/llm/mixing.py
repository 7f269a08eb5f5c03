"""Curriculum data mixing: plan how much of each source to train on, and when.

Training time runs from 0 to 1. Each source has a piecewise-linear *schedule*, given as weights at
equally spaced knots. The integral of the schedule is the source's overall weight and determines
its token target. The integral up to a given time, scaled to that target, is the cumulative demand
for the source's tokens. A source's documents are shuffled and repeated for each epoch, and each is
positioned at the time when cumulative demand reaches its middle token. Sorting by that position
interleaves the sources so that every interval of training has its scheduled mix.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.folders import Scratch
from tallyport.functions.expressions import sql_literals, named_columns
from tallyport.llm.text import WORDS_EXPR, select_texts
from tallyport.operators.running import total_before
from tallyport.session import checkpointed

Schedules = DataFrame | Sequence[Sequence[float]]


def plan_curriculum(
    documents: DataFrame,
    schedules: Schedules,
    budget_ratio: float = 1.0,
    max_epochs: float = 4.0,
    size: str = f"size({WORDS_EXPR})",
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``size`` and ``positions``, with its source's size and ``target``.

    ``schedules`` is a DataFrame of ``(source, weights)`` with one row per source, or a list of
    weight lists assigned round-robin to the sources in name order, nulls last. ``size`` is a SQL
    expression over ``text`` and defaults to the word count.

    The budget, ``budget_ratio`` times the corpus size, is split among the sources by overall
    weight. Each source is capped at ``max_epochs`` times its own size, and any shortfall is
    redistributed to the others where possible. Documents are included whole, once per position, so
    a source misses its target by at most half a document. Empty documents and sources without a
    positive weight get no positions.

    A null source is treated as a source of its own. Rows with the same id and source count as one
    document with their sizes summed. The plan is deterministic for given rows and ``seed``,
    regardless of partitioning or row order.
    """
    if budget_ratio < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_ratio must not be negative and max_epochs must be positive"
        )
    with Scratch(documents.sparkSession) as scratch:
        # Wrap the source in an array to make the join key null-safe.
        doc_sizes = scratch.keep(
            select_texts(documents, "array(string(source)) AS origin")
            .groupBy("doc_id", "origin")
            .agg(*named_columns(size=f"sum(bigint({size}))"))
        )
        scratch.size_for(doc_sizes.count())
        sources = scratch.keep(
            doc_sizes.groupBy("origin").agg(*named_columns(source_size="sum(size)"))
        )
        weighted_sources = scratch.keep(
            _integrate_schedules(_with_weights(sources, schedules))
        )
        targets = scratch.keep(
            _with_targets(weighted_sources, budget_ratio, max_epochs)
        )
        shuffle_order = [f"xxhash64(doc_id, {seed})", "doc_id"]
        doc_offsets = total_before(
            doc_sizes, "before", "size", shuffle_order, ["origin"]
        )
        return checkpointed(
            _assign_positions(doc_offsets.join(targets, "origin"), max_epochs)
        )


def sort_in_training_order(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat ``documents`` per planned position, add ``epoch`` and ``position``, and range-sort.

    Ties on position are broken by document id.
    """
    nested_plan = plan.selectExpr("struct(doc_id, source, positions) AS _planned")
    plan_col = nested_plan["_planned"]
    join_condition = (documents["doc_id"] == plan_col["doc_id"]) & (
        documents["source"].cast("string").eqNullSafe(plan_col["source"])
    )
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in ("epoch", "position")
    ]
    return (
        documents.join(nested_plan, join_condition)
        .select(
            *[documents[f"`{name}`"] for name in passthrough_cols],
            F.posexplode(plan_col["positions"]).alias("epoch", "position"),
        )
        .orderBy("position", "doc_id")
    )


def _with_weights(sources: DataFrame, schedules: Schedules) -> DataFrame:
    if isinstance(schedules, DataFrame):
        source_weights = schedules.selectExpr(
            "array(string(source)) AS origin", "weights"
        )
        return sources.join(source_weights, "origin", "left")
    schedule_literals = ", ".join(
        f"array({sql_literals(weights)})" for weights in schedules
    )
    ranked = total_before(sources, "rank", "1", ["origin[0] IS NULL", "origin[0]"])
    weights = f"array({schedule_literals})[rank % {len(schedules)}] AS weights"
    return ranked.selectExpr(*sources.columns, weights)


def _integrate_schedules(sources: DataFrame) -> DataFrame:
    """Add ``areas``, the schedule's cumulative integral at each knot, and the total ``weight``.

    A single weight defines a constant schedule. Null and negative weights are treated as zero.
    """
    knot_weights = "IF(size(weights) > 1, weights, array_repeat(get(weights, 0), 2))"
    return (
        sources.withColumn(
            "weights",
            F.expr(f"transform({knot_weights}, w -> greatest(double(w), 0D))"),
        )
        .selectExpr("*", "size(weights) - 1 AS legs")
        .selectExpr(
            "*",
            """aggregate(sequence(1, legs), array(0D), (areas, i) ->
                array_append(areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2 / legs)
            ) AS areas""",
        )
        .selectExpr("*", "areas[legs] AS weight")
    )


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add each ``target`` by water-filling: find the tokens-per-weight level that uses the budget.

    Sources reach their epoch cap in order of size per weight. Each source gives a candidate level
    by assuming that all earlier sources are capped and the rest share the remaining budget. The
    true level is the maximum of these candidates.
    """
    corpus_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap_order = ["source_size / weight", "origin"]
    running_totals = total_before(
        sources.filter("weight > 0"), "dry_size", "source_size", cap_order
    )
    running_totals = total_before(running_totals, "dry_weight", "weight", cap_order)
    remaining_budget = (
        f"{budget_ratio * (corpus_size or 0)}D - {max_epochs}D * dry_size"
    )
    level_df = running_totals.selectExpr(
        f"max(({remaining_budget}) / greatest({total_weight or 0}D - dry_weight, weight))"
    )
    target_expr = (
        f"least({level_df.first()[0] or 0}D * weight, {max_epochs}D * source_size)"
    )
    return sources.selectExpr("*", f"{target_expr} AS target")


def _assign_positions(df: DataFrame, max_epochs: float) -> DataFrame:
    """Compute ``positions`` by inverting cumulative demand, which is quadratic on each segment."""
    midpoints = f"""transform(sequence(0, int(ceil({max_epochs})) - 1),
        epoch -> epoch * source_size + before + size / 2)"""
    demands = f"""transform(filter({midpoints}, middle -> size > 0 AND middle < target),
        middle -> middle / target * weight)"""
    demand_segments = f"""transform({demands}, area ->
        struct(area AS area, size(filter(areas, reached -> reached < area)) - 1 AS leg))"""
    remaining_area = "(at.area - areas[at.leg]) * legs"
    start_weight = "weights[at.leg]"
    end_weight = "weights[at.leg + 1]"
    sqrt_discriminant = f"sqrt(greatest({start_weight} * {start_weight} + 2 * ({end_weight} - {start_weight}) * {remaining_area}, 0D))"
    return df.selectExpr(
        "doc_id",
        "origin[0] AS source",
        "size",
        "source_size",
        "target",
        f"transform({demand_segments}, at -> (at.leg + 2 * {remaining_area} / ({start_weight} + {sqrt_discriminant})) / legs) AS positions",
    )
