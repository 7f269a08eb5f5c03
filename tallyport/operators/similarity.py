"""Exact Jaccard similarity join using prefix and positional filtering.

Each set is sorted by ascending item frequency. Two sets that meet the threshold must share an item
in their prefixes (Chaudhuri, Ganti and Kaushik, 2006), and the suffixes starting at that item must
be long enough to contain the required overlap (Xiao et al., 2008). Only these candidate pairs are
compared, so frequent items rarely generate candidates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from tallyport.folders import Scratch
from tallyport.functions.expressions import named_columns
from tallyport.operators.joins import look_up
from tallyport.session import checkpointed

_SIDES = ("left", "right")


def set_digest_expr(items: str) -> str:
    """Return a SQL expression that hashes an array, ignoring item order and duplicates."""
    return f"unhex(sha2(to_json(sort_array(array_distinct({items}))), 256))"


def jaccard_similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float | Fraction,
    tile_rows: int = 1_000,
) -> DataFrame:
    """Return ``(left_key, right_key, similarity)`` for every pair at or above ``threshold``.

    The threshold comparison is exact. Both sides need an ``items`` array without null elements,
    and the output keys are its ``set_digest_expr``. Duplicate sets are compared once. Null and
    empty sets match nothing. To limit skew, sets that share an item are salted into tiles of about
    ``tile_rows`` per side, each with its own join key.
    """
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    if not 0 < numerator <= denominator:
        raise ValueError("The threshold must be above 0 and at most 1")

    def meets_threshold(overlap: str) -> str:
        return f"{overlap} * {denominator + numerator}L >= (left_size + right_size) * {numerator}L"

    with Scratch(left.sparkSession) as scratch:
        sets = scratch.keep(
            _sort_items_by_frequency(scratch.keep(_deduplicate_sets(left, right)))
        )
        prefix = f"slice(items, 1, int(size(items) * {denominator - numerator}L DIV {denominator}) + 1)"
        postings = sets.selectExpr(
            "side",
            "key",
            "size(items) AS size",
            f"posexplode({prefix}) AS (place, item)",
        )
        candidates = (
            DataFrame.join(
                *_tile_postings(postings, tile_rows),
                ["item", "left_tile", "right_tile"],
            )
            .filter(meets_threshold("least(left_rest, right_rest)"))
            .select("left_key", "right_key")
            .distinct()
        )
        for side in _SIDES:
            side_sets = sets.filter(f"side = '{side}'").selectExpr(
                f"key AS {side}_key",
                f"items AS {side}_items",
                f"size(items) AS {side}_size",
            )
            candidates = candidates.join(side_sets, f"{side}_key")
        return checkpointed(
            candidates.selectExpr(
                "*", "size(array_intersect(left_items, right_items)) AS shared"
            )
            .filter(meets_threshold("shared"))
            .selectExpr(
                "left_key",
                "right_key",
                "shared / (left_size + right_size - shared) AS similarity",
            )
        )


def _deduplicate_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    left, right = (
        df.filter("size(items) > 0").selectExpr(
            f"'{side}' AS side", "sort_array(array_distinct(items)) AS items"
        )
        for side, df in zip(_SIDES, (left, right))
    )
    return (
        left.union(right)
        .distinct()
        .selectExpr("*", f"{set_digest_expr('items')} AS key")
    )


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    exploded_df = sets.selectExpr("side", "key", "explode(items) AS item")
    return (
        look_up(exploded_df, exploded_df.groupBy("item").count(), ["item"])
        .groupBy("side", "key")
        .agg(*named_columns(items="sort_array(collect_list(struct(count, item))).item"))
    )


def _tile_postings(postings: DataFrame, tile_rows: int) -> list[DataFrame]:
    """Hash each posting to one tile of its own side and replicate it to all tiles of the other."""
    tile_count_exprs = {
        f"{side}_tiles": f"ceil(count_if(side = '{side}') / {tile_rows})"
        for side in _SIDES
    }
    with_tile_counts = look_up(
        postings,
        postings.groupBy("item").agg(*named_columns(**tile_count_exprs)),
        ["item"],
    )
    return [
        with_tile_counts.filter(
            f"side = '{side}' AND {other_side}_tiles > 0"
        ).selectExpr(
            "item",
            f"key AS {side}_key",
            f"size AS {side}_size",
            f"size - place AS {side}_rest",
            f"pmod(xxhash64(key), {side}_tiles) AS {side}_tile",
            f"explode(sequence(0L, {other_side}_tiles - 1)) AS {other_side}_tile",
        )
        for side, other_side in (_SIDES, _SIDES[::-1])
    ]
