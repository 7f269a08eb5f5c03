from functools import cache
from itertools import pairwise
from math import exp, log

import numpy as np
import pytest

from tallyport.catalog import load_portable_sql
from tallyport.models.breaks import find_change_points
from tallyport.models.queries import lane_breaks
from tests.builders import WORLD_KEY, mirrored, official, make_partners, values
from tests.compare import run_sql

MONTHS = [year * 100 + month for year in range(2018, 2022) for month in range(1, 13)]


def enumerate_segmentations(start: int, size: int, min_points: int) -> list[tuple]:
    first_segment_ends = range(start + min_points, size - min_points + 1)
    return [
        (size,),
        *[
            (end, *rest)
            for end in first_segment_ends
            for rest in enumerate_segmentations(end, size, min_points)
        ],
    ]


def make_segmentation_sort_key(series: np.ndarray, penalty: float):
    """Return a sort key that ranks segmentations of ``series`` sharing a start index by penalised cost."""
    change_point_penalty = penalty * log(len(series)) * series.var()
    sum_squared_errors = cache(
        lambda start, stop: series[start:stop].var() * (stop - start)
    )

    def sort_key(boundaries: tuple) -> tuple:
        cost = sum(
            sum_squared_errors(*segment) for segment in pairwise(boundaries)
        ) + change_point_penalty * len(boundaries)
        return round(cost, 9), len(boundaries), boundaries

    return sort_key


@pytest.mark.parametrize(
    "size, min_points, penalty", [(12, 6, 3), (31, 6, 1), (14, 2, 0), (12, 2, 0.3)]
)
def test_change_points_match_exhaustive_search_including_ties(
    size, min_points, penalty
):
    rng = np.random.default_rng(size)
    step_series = np.repeat(rng.integers(0, 2, (40, size)), min_points, axis=1)[
        :, :size
    ]
    symmetric_series = np.maximum(step_series, step_series[:, ::-1])
    all_series = np.vstack(
        [
            step_series,
            symmetric_series,
            step_series + rng.normal(0, 0.4, step_series.shape),
        ]
    )
    for series, is_end in zip(
        all_series, find_change_points(all_series, min_points, penalty)
    ):
        candidates = [
            (0, *ends) for ends in enumerate_segmentations(0, size, min_points)
        ]
        assert (0, *np.flatnonzero(is_end)) == min(
            candidates, key=make_segmentation_sort_key(series, penalty)
        )


def test_detects_injected_break_dates_and_no_breaks_in_stable_lanes(spark, given):
    noise = np.random.default_rng(0).lognormal(0, 0.05, len(MONTHS)).round(2)
    trade_rows = [official(0, 201701), mirrored(5, 201701), mirrored(5, 201702)]
    for month, noise_factor in zip(MONTHS, noise):
        trade_rows += [
            official(100, month),
            official(int(1000 * noise_factor), month, partner=3),
        ]
        trade_rows.append(mirrored(100 if month < 202001 else 400, month))
        trade_rows.append(mirrored(1000 if month < 201907 else 2000, month, partner=3))
        trade_rows.append(official(month, month, partner=WORLD_KEY))
    trade_rows += [official(7, month, product=2) for month in MONTHS[:11]]
    level_shift_rows = [official(150, month) for month in MONTHS[24:] * 2]
    segments_df = lane_breaks(
        spark,
        given(
            dim_partner=make_partners(2),
            fact_trade=trade_rows,
            extra_trade=level_shift_rows,
        ),
    )
    actual_df = segments_df.drop("commodity_key", "flow_key")
    assert values(actual_df, *actual_df.columns) == [
        (2, "GAP", 201801, 202112, 48, 1),
        (2, "LEVEL", 201801, 201912, 24, pytest.approx(100)),
        (2, "LEVEL", 202001, 202112, 24, pytest.approx(400)),
        (3, "GAP", 201801, 201906, 18, pytest.approx(1, rel=0.03)),
        (3, "GAP", 201907, 202112, 30, pytest.approx(2, rel=0.03)),
        (3, "LEVEL", 201801, 202112, 48, pytest.approx(1000, rel=0.03)),
    ]


def test_sample_data_matches_dynamic_programming_reference(spark, small):
    expected = []
    for *lane, dates, points in map(
        dict.values, run_sql(small, load_portable_sql("lane_series")).to_pylist()
    ):
        size, sort_key, best_by_start = (
            len(points),
            make_segmentation_sort_key(np.array(points), 3),
            {},
        )
        for start in range(size - 6, -1, -1):
            candidates = [
                (start, *best_by_start[end]) for end in range(start + 6, size - 5)
            ]
            best_by_start[start] = min([(start, size), *candidates], key=sort_key)
        for start, stop in pairwise(best_by_start[0]):
            geometric_mean = pytest.approx(exp(np.mean(points[start:stop])))
            expected.append(
                (*lane, dates[start], dates[stop - 1], stop - start, geometric_mean)
            )
    assert (
        sorted(map(tuple, lane_breaks(spark, small).collect()))
        == sorted(expected)
        != []
    )
