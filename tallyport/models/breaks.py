"""Change point detection for a lane's official level and its gap to the partner's mirror value.

A shift in the gap suggests a change in how one side records the trade, while a shift in the level
suggests a change in the trade itself. Each series is segmented by optimal partitioning (Jackson et
al., 2005), which finds the globally optimal segmentation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.expressions import named_columns
from tallyport.functions.trade import HOME_FLOW, IS_MIRROR, IS_OFFICIAL
from tallyport.warehouse.dimensions import filter_countries

_LANE_KEY = ["partner_key", "commodity_key", "flow_key"]
# Series below the minimum variance are treated as constant. Costs within the tie tolerance (in
# units of variance) are treated as equal.
_MIN_VARIANCE = 1e-12
_TIE_TOLERANCE = 1e-9


def lane_series(trade: DataFrame, partners: DataFrame) -> DataFrame:
    """Collect date-ordered ``points`` per lane and ``measure``; size is bounded by the month count.

    ``LEVEL`` is the log of the home value, and ``GAP`` is the log ratio of the mirror value to the
    home value. Reports at the same grain are summed. Months are skipped when a value required by
    the measure is missing or not positive.
    """
    monthly_df = (
        trade.join(filter_countries(partners), "partner_key", "left_semi")
        .withColumn("flow_key", F.expr(HOME_FLOW))
        .groupBy(*_LANE_KEY, "date_key")
        .agg(
            *named_columns(
                home=f"double(sum(primary_value_usd) FILTER (WHERE {IS_OFFICIAL}))",
                mirror=f"double(sum(primary_value_usd) FILTER (WHERE {IS_MIRROR}))",
            )
        )
    )
    measure_exprs = "'LEVEL', ln(home), 'GAP', IF(mirror > 0, ln(mirror / home), NULL)"
    return (
        monthly_df.filter("home > 0")
        .selectExpr(
            *_LANE_KEY, "date_key", f"stack(2, {measure_exprs}) AS (measure, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy(*_LANE_KEY, "measure")
        .agg(*named_columns(points="sort_array(collect_list(struct(date_key, value)))"))
    )


def segment_lanes(
    trade: DataFrame, partners: DataFrame, min_points: int = 6, penalty: float = 3
) -> DataFrame:
    """Return one row per segment, for every series long enough to contain a change point.

    Each segment has at least ``min_points`` points. A change point must reduce the squared error
    by ``penalty * ln(n)`` times the series variance, so the result is scale-invariant. A series
    with no change points yields a single segment.
    """

    @F.arrow_udf("array<int>")
    def find_segment_ends(series: pa.Array) -> pa.Array:
        return _find_segment_ends_batch(series, min_points, penalty)

    segments_expr = """transform(ends, (stop, i) ->
        slice(points, coalesce(get(ends, i - 1), 0) + 1, stop - coalesce(get(ends, i - 1), 0)))"""
    return (
        lane_series(trade, partners)
        .filter(f"size(points) >= {2 * min_points}")
        .withColumn("ends", find_segment_ends("points.value"))
        .selectExpr(*_LANE_KEY, "measure", f"explode({segments_expr}) AS segment")
        .selectExpr(
            *_LANE_KEY,
            "measure",
            "segment[0].date_key AS first_date_key",
            "element_at(segment, -1).date_key AS last_date_key",
            "size(segment) AS point_count",
            "exp(aggregate(segment.value, 0D, (total, value) -> total + value) / size(segment))"
            " AS geometric_mean",
        )
    )


def find_change_points(
    series: np.ndarray, min_points: int, penalty: float
) -> np.ndarray:
    """Return a mask where ``[i, j]`` is true if a segment of series ``i`` ends after ``j`` points.

    Uses backward dynamic programming over equal-length series: the optimal segmentation from
    ``start`` is a first segment plus the optimal segmentation of the remainder. Ties prefer fewer
    change points, then earlier ones. The total sum of squares is the same for every segmentation,
    so a segment's cost includes only the reduction from fitting its mean.
    """
    num_series, num_points = series.shape
    rows = np.arange(num_series)
    variances = series.var(axis=1, keepdims=True)
    std_devs = np.where(variances < _MIN_VARIANCE, np.inf, np.sqrt(variances))
    standardised = (series - series.mean(axis=1, keepdims=True)) / std_devs
    prefix_sums = np.cumulative_sum(standardised, axis=1, include_initial=True)

    costs = np.full((num_series, num_points + 1), np.inf)
    costs[:, num_points] = 0
    segment_counts = np.zeros(costs.shape, int)
    next_end = np.full(costs.shape, num_points)
    for start in range(num_points - min_points, -1, -1):
        stops = slice(start + min_points, None)
        lengths = np.arange(min_points, num_points - start + 1)
        candidate_costs = (
            costs[:, stops]
            - (prefix_sums[:, stops] - prefix_sums[:, start, None]) ** 2 / lengths
        )
        is_best = (
            candidate_costs
            <= candidate_costs.min(axis=1, keepdims=True) + _TIE_TOLERANCE
        )
        best_idx = np.where(is_best, segment_counts[:, stops], num_points).argmin(
            axis=1
        )
        next_end[:, start] = start + lengths[best_idx]
        costs[:, start] = candidate_costs[rows, best_idx] + penalty * np.log(num_points)
        segment_counts[:, start] = segment_counts[rows, next_end[:, start]] + 1

    is_end = np.zeros(costs.shape, bool)
    positions = np.zeros(num_series, int)
    while (positions < num_points).any():
        positions = next_end[rows, positions]
        is_end[rows, positions] = True
    return is_end


def _find_segment_ends_batch(
    series: pa.Array, min_points: int, penalty: float
) -> pa.Array:
    """Find the segment ends of each series, vectorising across series of equal length."""
    lengths = series.value_lengths().to_numpy()
    ends = [None] * len(series)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        values = series.take(rows).flatten().to_numpy().reshape(len(rows), length)
        for row, is_end in zip(rows, find_change_points(values, min_points, penalty)):
            ends[row] = np.flatnonzero(is_end).tolist()
    return pa.array(ends, pa.list_(pa.int32()))
