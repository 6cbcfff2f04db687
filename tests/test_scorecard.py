"""Test that skew handling applies only to hot channels and does not change scorecard metrics.

All channel and video data is synthetic.
"""

import re
from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    get_broadcast_columns,
    make_df,
    physical_plan,
)
from viewledger.analytics import performance
from viewledger.operators import joins, ordered
from viewledger.schemas import CHANNELS, VIDEOS

AS_OF = date(2024, 8, 10)
JAN, FEB, AUG = (datetime(2024, month, 1) for month in (1, 2, 8))
CHANNEL_ROWS = [
    ("busy", "Busy", 10, 1),
    ("busy", "Busy", 10, 1),
    ("hidden", None, None, None),
    ("", "Blank", 2, 0),
    ("idle", "Idle", 0, 0),
    (None, "Nobody", 1, 1),
]
VIDEO_ROWS = [
    *[("busy", "b", None, JAN, 8)] * 3,
    ("busy", "b", None, FEB, None),
    ("busy", "a", None, FEB, 2),
    ("busy", "a", None, None, 8),
    ("busy", "c", None, AUG, 3),
    ("busy", "", None, None, -1),
    ("busy", "d", None, FEB, None),
    ("busy", None, None, JAN, 99),
    ("hidden", "a", None, None, None),
    ("hidden", "b", None, JAN, None),
    ("", "a", None, None, 5),
    ("unknown", "a", None, JAN, 7),
    (None, "a", None, JAN, 7),
]
EXPECTED_SCORECARD = [
    ("busy", "Busy", 10, 5, 18, 5.5, "a", AUG, 1, 1.8),
    ("hidden", None, None, 2, 0, None, None, JAN, 1, None),
    ("", "Blank", 2, 1, 5, 5.0, "a", None, 0, 2.5),
    ("idle", "Idle", 0, 0, 0, None, None, None, 0, None),
]


def build_scorecard(spark, video_rows):
    channels_df = make_df(spark, CHANNEL_ROWS, CHANNELS.schema)
    return performance.channel_scorecard(
        channels_df, make_df(spark, video_rows, VIDEOS.schema), AS_OF
    )


def record_inputs(monkeypatch, module, func_name):
    inputs = []
    original_func = getattr(module, func_name)
    monkeypatch.setattr(
        module, func_name, lambda *args: inputs.append(args[0]) or original_func(*args)
    )
    return inputs


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("hot_above", "most_hot"), [(100, 10), (2, 10), (1, 10), (1, 1)]
)
def test_edge_case_metrics_are_independent_of_hot_key_settings(
    spark, monkeypatch, hot_above, most_hot
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", hot_above)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", most_hot)
    assert_same_rows(build_scorecard(spark, VIDEO_ROWS), EXPECTED_SCORECARD)


def test_empty_video_input_reports_no_activity_for_every_channel(spark):
    metrics_df = build_scorecard(spark, []).select(
        "videos", "total_views", "median_views", "active_months"
    )
    assert_same_rows(metrics_df, [(0, 0, None, 0)] * 4)


@pytest.mark.usefixtures("as_if_large")
def test_splits_only_hot_channels_and_shuffles_others_once(spark, monkeypatch):
    running_total_inputs = record_inputs(monkeypatch, ordered, "with_running_totals")
    materialize_inputs = record_inputs(monkeypatch, performance, "materialize")
    build_scorecard(spark, VIDEO_ROWS)

    assert {
        row.channelid
        for counts_df in running_total_inputs
        for row in counts_df.collect()
    } == {"busy"}
    (non_skewed_df,) = materialize_inputs
    assert len(re.findall(r"\bExchange ", physical_plan(non_skewed_df))) == 1
    assert get_broadcast_columns(non_skewed_df) == {"_hot_channelid"}
