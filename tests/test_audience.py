"""Compare sketch-based approximate audience metrics with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from jobloom.plans.behavior.audience import (
    audience_reach_approx,
    dwell_percentiles_approx,
)
from tests.compare import collect_sorted_rows
from tests.tables import VIEW, read_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_view_events(data_dir):
    return [
        row
        for row in read_rows(data_dir, "behavior_events")
        if row["event_type"] == VIEW
    ]


def test_approx_reach_is_within_tolerance_of_distinct_viewer_count(spark, data_dir):
    viewers = defaultdict(list)
    for view in read_view_events(data_dir):
        for period in (view["timestamp"][:10], None):
            viewers[view["category"], period].append(view["user_id"])
    estimates = collect_sorted_rows(audience_reach_approx(spark, data_dir))
    assert len(estimates) == len(viewers)
    for category, period, view_count, approx_user_count in estimates:
        assert view_count == len(viewers[category, period])
        assert approx_user_count == pytest.approx(
            len(set(viewers[category, period])), rel=0.03
        )


def test_approx_dwell_percentiles_are_within_rank_error_bound(spark, data_dir):
    durations = defaultdict(list)
    for view in read_view_events(data_dir):
        if view["session_duration"] is not None:
            durations[view["category"], view["is_ai_recommended"]].append(
                view["session_duration"]
            )
    estimates = collect_sorted_rows(dwell_percentiles_approx(spark, data_dir))
    assert len(estimates) == len(durations)
    for category, is_ai_recommended, view_count, *percentiles in estimates:
        sorted_durations = sorted(durations[category, is_ai_recommended])
        assert view_count == len(sorted_durations)
        for percent, value in zip((50, 95), percentiles):
            ranks = range(
                bisect_left(sorted_durations, value) + 1,
                bisect_right(sorted_durations, value) + 1,
            )
            assert (
                min(abs(rank - math.ceil(percent * view_count / 100)) for rank in ranks)
                <= view_count / 1000 + 1
            )
