"""Test values, ordering, options and query plans of the eight reports on hand-built data."""

from datetime import date, datetime, timezone

import pytest

from tests.support import make_df, physical_plan, collect_tuples
from viewledger.analytics import reports
from viewledger.functions.times import months_spanned, shift_month
from viewledger.plans.publish import build_reports
from viewledger.schemas import CHANNELS, VIDEOS
from viewledger.sources.exports import Export

START, END = date(2023, 8, 11), date(2024, 8, 10)


@pytest.fixture
def channels(spark):
    rows = [
        ("c1", "Alpha", 100, 12),
        ("c2", "Beta", 50, 4),
        ("c3", "Beta", 10, 1),
        ("c4", "Idle", 0, 0),
    ]
    return make_df(spark, rows, CHANNELS.schema)


@pytest.fixture
def videos(spark):
    """Return monthly uploads for Alpha, videos for both Beta channels, and one orphan video."""
    monthly_rows = [
        (
            "c1",
            f"a{index:02d}",
            f"A{index:02d}",
            datetime(month.year, month.month, 15, 12),
            10,
        )
        for index, month in enumerate(months_spanned(START, date(2024, 7, 1)), start=1)
    ]
    other_rows = [
        ("c2", "b1", "B1", datetime(2024, 1, 5), 20),
        ("c2", "b2", "B2", datetime(2024, 1, 20), None),
        ("c2", "b3", "B3", datetime(2024, 4, 1), 1000),
        ("c2", "b4", "B4", datetime(2024, 8, 10), 5),
        ("c3", "d1", "D1", datetime(2024, 8, 10, 0, 0, 1), 6),
        ("c9", "z1", "Z1", datetime(2024, 2, 1), 30),
    ]
    return make_df(spark, monthly_rows + other_rows, VIDEOS.schema)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("k", "last_titles"), [(2, ["B3", "B1"]), (3, ["B1", "A01"]), (50, ["B4", "B2"])]
)
def test_top_videos_deduplicates_before_limit_with_nulls_last(
    videos, channels, k, last_titles
):
    top_rows = reports.top_videos(
        videos.union(videos), channels.union(channels), k
    ).collect()
    assert len(top_rows) == min(k, 17)
    assert [row.title for row in top_rows[-2:]] == last_titles


def test_average_views_groups_by_channel_name(videos, channels):
    assert collect_tuples(reports.average_views(videos, channels)) == [
        ("Beta", 257.75),
        ("Alpha", 10.0),
    ]
    truncated_df = reports.average_views(videos, channels, integer_mean=True)
    assert collect_tuples(truncated_df) == [("Beta", 257), ("Alpha", 10)]


def test_average_views_does_not_overflow(spark, channels):
    high_views_df = make_df(spark, [("c1", "v", "t", None, 2**62)] * 4, VIDEOS.schema)
    assert collect_tuples(
        reports.average_views(high_views_df, channels, integer_mean=True)
    ) == [("Alpha", 2**62)]


@pytest.mark.parametrize(("whole_end_day", "last_month"), [(False, 1), (True, 2)])
def test_dashboard_range_ends_at_midnight_unless_whole_end_day_is_set(
    videos, channels, whole_end_day, last_month
):
    assert collect_tuples(
        reports.monthly_dashboard(videos, channels, START, END, whole_end_day)
    ) == [
        ("Alpha", 0, *[1] * 12),
        ("Beta", last_month, 0, 0, 0, 1, 0, 0, 2, 0, 0, 0, 0, 0),
    ]


def test_dashboard_columns_match_date_range(videos, channels):
    dashboard_df = reports.monthly_dashboard(
        videos, channels, date(2023, 12, 31), date(2024, 1, 6)
    )
    assert dashboard_df.columns == ["channelname", "january_2024", "december_2023"]
    assert collect_tuples(dashboard_df) == [("Beta", 1, 0)]


def test_monthly_change_skips_months_without_uploads(videos, channels):
    rows = collect_tuples(
        reports.monthly_change(videos, channels.filter("channelid <> 'c3'"))
    )
    assert [change for *_, change in rows[:12]] == [None, *[0.0] * 11]
    assert rows[12:] == [
        ("Beta", datetime(2024, 1, 1), 2, None),
        ("Beta", datetime(2024, 4, 1), 1, -50.0),
        ("Beta", datetime(2024, 8, 1), 1, 0.0),
    ]


def test_consistent_channels_counts_complete_months_only(videos, channels):
    assert collect_tuples(reports.consistent_channels(videos, channels, END)) == [
        ("Alpha",)
    ]
    assert (
        collect_tuples(reports.consistent_channels(videos, channels, date(2024, 7, 31)))
        == []
    )
    assert (
        collect_tuples(reports.consistent_channels(videos, channels, date(2024, 9, 1)))
        == []
    )


def test_consistent_channels_defaults_to_current_date(spark, channels):
    previous_month = shift_month(datetime.now(timezone.utc).date(), -1)
    upload = ("c4", "v", "t", datetime(previous_month.year, previous_month.month, 1), 1)
    recent_df = make_df(spark, [upload], VIDEOS.schema)
    assert collect_tuples(
        reports.consistent_channels(recent_df, channels, months=1)
    ) == [("Idle",)]


def test_outlier_threshold_includes_orphan_videos(videos, channels):
    assert videos.agg(reports.outlier_threshold()).first()[0] == pytest.approx(
        549.19, abs=0.01
    )
    assert collect_tuples(reports.outlier_videos(videos, channels)) == [
        ("Beta", "B3", 1000)
    ]
    assert (
        collect_tuples(
            reports.outlier_videos(videos, channels, sigmas=4, integer_mean=True)
        )
        == []
    )


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("report_top_videos", ["viewcount"], True),
        ("report_average_views", ["avg_views_per_video"], True),
        ("report_monthly_dashboard", ["channelname"], False),
        ("report_monthly_change", ["channelname", "month"], False),
        ("report_consistent_channels", ["channelname"], False),
        ("report_outlier_videos", ["viewcount"], True),
    ],
)
def test_reports_are_sorted_with_nulls_last(
    spark, medium_export, name, columns, descending
):
    report_df = build_reports(
        Export(spark, medium_export).warehouse(), START, END, END
    )[name]
    sort_keys = [
        [((row[column] is None) != descending, row[column]) for column in columns]
        for row in report_df.collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=descending)


@pytest.mark.usefixtures("as_if_large")
def test_report_plans_avoid_python_udfs_and_prune_columns(spark, small_export):
    report_dfs = build_reports(Export(spark, small_export).warehouse(), START, END, END)
    plans = {name: physical_plan(report_df) for name, report_df in report_dfs.items()}
    for plan in plans.values():
        assert not any(
            node in plan for node in ("Python", "CartesianProduct", "NestedLoop")
        )
    assert "TakeOrderedAndProject(limit=10," in plans["report_top_videos"]
    assert "struct<channelid:string,viewcount:bigint>" in plans["report_average_views"]
    assert "title" not in plans["report_monthly_dashboard"]
