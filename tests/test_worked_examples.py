"""Hand-computed examples for each analysis, covering ties, nulls, duplicates and date bounds."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    CRAWL_START,
    api_error,
    assert_same_rows,
    make_search_hit,
    make_response,
    views,
    write_export,
)
from viewledger.queries.catalog import get_all_queries

JAN, FEB, MAR, APR = (datetime(2024, month, 1) for month in (1, 2, 3, 4))
INSTANT = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a catalog query on an export containing the given rows."""
    return lambda name, **tables: get_all_queries()[name](
        spark, write_export(tmp_path, **tables)
    )


def make_video_row(videoid="v", count=1, at=JAN, channel="c", title=None):
    return (channel, videoid, title, at, count)


def popular(videoid="v", count=1, at=JAN, channel="c", title=None):
    return (channel, videoid, title, count, at)


def make_channel_row(channelid="c", name="Name", subscribers=None, declared=None):
    return (channelid, name, subscribers, declared)


def test_calendar_month_change_includes_inactive_months(run):
    august = datetime(2023, 8, 1)
    uploads = (
        [make_video_row(at=august - INSTANT)] * 2
        + [make_video_row(None, at=august)] * 3
        + [make_video_row(at=None)]
    )
    result = run(
        "calendar_month_change",
        channel_details=[make_channel_row()] * 2,
        video_details=uploads,
    )
    inactive_rows = [
        ("c", date(2023 + month // 12, month % 12 + 1, 1), 0, 0, None)
        for month in range(9, 19)
    ]
    active_rows = [
        ("c", date(2023, 8, 1), 3, 2, 50.0),
        ("c", date(2023, 9, 1), 0, 3, -100.0),
    ]
    assert_same_rows(result, active_rows + inactive_rows)


def test_upload_cadence_picks_earliest_of_tied_longest_gaps(run):
    uploads = [
        make_video_row(f"v{n}", at=JAN + hours * HOUR)
        for n, hours in enumerate((0, 0, 3, 4, 7))
    ]
    result = run(
        "upload_cadence",
        video_details=[
            *uploads * 2,
            make_video_row(None),
            make_video_row(channel="once"),
        ],
    )
    assert_same_rows(result, [("c", 5, 6300.0, 7200.0, 10800.0, JAN)])


def test_upload_streaks_cross_year_boundary_and_break_ties_by_latest(run):
    uploads = [
        make_video_row(at=at) for at in (JAN - INSTANT, JAN, JAN, MAR, APR, None)
    ]
    assert_same_rows(
        run("upload_streaks", video_details=uploads),
        [
            ("c", date(2023, 12, 1), JAN.date(), 2, 3, False),
            ("c", MAR.date(), APR.date(), 2, 2, True),
        ],
    )


def test_rolling_activity_spans_28_calendar_days(run):
    uploads = [
        make_video_row(count=count, at=JAN + days * DAY)
        for days, count in ((0, 5), (0, 5), (27, None), (28, 1))
    ]
    assert_same_rows(
        run("rolling_channel_activity", video_details=uploads),
        [
            ("c", date(2024, 1, 1), 2, 2, 10, 10),
            ("c", date(2024, 1, 28), 1, 3, 10, 10),
            ("c", date(2024, 1, 29), 1, 2, 1, 11),
        ],
    )


def test_cohort_retention_fills_gaps_through_last_month(run):
    uploads = [
        make_video_row(channel=channel_id, at=at)
        for channel_id, at in (("a", JAN), ("a", MAR), ("b", JAN), ("c", MAR))
    ]
    jan_cohort, mar_cohort = JAN.date(), MAR.date()
    assert_same_rows(
        run("channel_cohort_retention", video_details=uploads * 2),
        [
            (jan_cohort, 0, 2, 2, 1.0),
            (jan_cohort, 1, 2, 0, 0.0),
            (jan_cohort, 2, 2, 1, 0.5),
            (mar_cohort, 0, 1, 1, 1.0),
        ],
    )


@pytest.mark.parametrize(
    "name, order",
    [("top_videos_per_channel", "Ban"), ("latest_videos_per_channel", "naB")],
)
def test_per_channel_rankings_deduplicate_videos_and_sort_nulls_last(run, name, order):
    uploads = [
        make_video_row("a", 9),
        make_video_row("a", 1, APR),
        make_video_row("B", 9, None),
        make_video_row("n", None, FEB),
        make_video_row(None),
    ]
    result = run(name, video_details=uploads).select("position", "videoid")
    assert_same_rows(result, list(enumerate(order, 1)))


def test_scorecard_merges_duplicates_and_includes_inactive_channels(run):
    channels = [
        make_channel_row("c", "B", 10),
        make_channel_row("c", "A", 10),
        make_channel_row("c", "0"),
        make_channel_row("idle", None, 0),
    ]
    last_upload = datetime(2024, 8, 1)
    uploads = [
        make_video_row("b", 8),
        make_video_row("b", 2, FEB),
        make_video_row("a", 8, FEB),
        make_video_row("x", 3, last_upload),
        make_video_row("y", 1, None),
    ]
    assert_same_rows(
        run(
            "channel_scorecard",
            channel_details=channels,
            video_details=[*uploads, make_video_row("z", None, FEB)],
        ),
        [
            ("c", "A", 10, 5, 20, 5.5, "a", last_upload, 1, 2.0),
            ("idle", None, 0, 0, 0, None, None, None, 0, None),
        ],
    )


def test_views_dashboard_includes_full_end_date_and_aggregates_four_levels(run):
    end = datetime(2024, 8, 11)
    august = date(2024, 8, 1)
    uploads = [
        make_video_row(),
        make_video_row(),
        make_video_row(count=6, at=end - INSTANT),
        make_video_row(at=end),
        make_video_row(channel="unknown"),
    ]
    assert_same_rows(
        run(
            "monthly_views_dashboard",
            channel_details=[make_channel_row()] * 2,
            video_details=uploads,
        ),
        [
            ("channel_month", "c", JAN.date(), 2, 2, 0.25),
            ("channel_month", "c", august, 1, 6, 0.75),
            ("month", None, JAN.date(), 2, 2, 0.25),
            ("month", None, august, 1, 6, 0.75),
            ("channel", "c", None, 3, 8, 1.0),
            ("total", None, None, 3, 8, 1.0),
        ],
    )


def test_leaderboard_looks_back_exactly_one_month(run):
    monthly_views = [
        ("b", JAN, 5),
        ("a", JAN, 5),
        ("b", FEB, 0),
        ("b", APR, 2),
        ("a", APR, None),
    ]
    uploads = [
        make_video_row("v", count, at, channel_id)
        for channel_id, at, count in monthly_views
    ]
    assert_same_rows(
        run("monthly_channel_leaderboard", video_details=uploads),
        [
            (JAN.date(), 1, "a", 5, None, 0.5),
            (JAN.date(), 2, "b", 5, None, 0.5),
            (FEB.date(), 1, "b", 0, 2, None),
            (APR.date(), 1, "b", 2, None, 1.0),
        ],
    )


def test_tied_videos_share_a_rank_and_leave_a_gap(run):
    uploads = [
        make_video_row("a", 9),
        make_video_row("a", 9, channel=None),
        make_video_row("b", 9, channel=None),
        make_video_row("d", 4),
        make_video_row("e", 4),
    ]
    assert_same_rows(
        run("video_view_ranks", video_details=[*uploads, make_video_row("f", None)]),
        [
            ("a", "c", 9, 1, 1, 100.0),
            ("b", None, 9, 1, None, 100.0),
            *[(video_id, "c", 4, 3, 2, 50.0) for video_id in "de"],
        ],
    )


def test_view_concentration_handles_exact_80_percent_boundary(run):
    uploads = [
        make_video_row("a", 8),
        make_video_row("a", 3),
        make_video_row("b", 2),
        make_video_row("d", 0),
        make_video_row("e", -1),
        make_video_row(count=0, channel="z"),
    ]
    assert_same_rows(
        run("view_concentration", video_details=uploads),
        [("c", 3, 10, 0.8, 1, 16 / 30)],
    )


def test_publish_time_performance_normalizes_by_channel_median(run):
    sunday_night = JAN - INSTANT
    uploads = [
        make_video_row(count=10),
        make_video_row(count=30, at=sunday_night),
        make_video_row(count=7, channel="d"),
        make_video_row(count=0, channel="z"),
    ]
    assert_same_rows(
        run("publish_time_performance", video_details=uploads),
        [(1, 0, 2, 2, 0.75), (7, 23, 1, 1, 1.5)],
    )


def test_title_words_require_ten_rows_and_count_once_per_row(run):
    uploads = (
        [make_video_row(count=15, title="Café, CAFÉ! rare")] * 9
        + [make_video_row(count=15, title="café")]
        + [make_video_row(count=0)] * 10
    )
    assert_same_rows(
        run("title_word_performance", video_details=uploads),
        [("café", 10, 1, 15.0, 4.0)],
    )


def test_outlier_threshold_is_computed_per_channel(run):
    zero_variance_rows = [make_video_row(count=500, channel="d")] * 2
    out_of_range_row = make_video_row(count=999, at=datetime(2024, 8, 1))
    uploads = [
        *[make_video_row(count=0)] * 8,
        make_video_row(None, 9),
        *zero_variance_rows,
        out_of_range_row,
    ]
    assert_same_rows(
        run("channel_outlier_videos", video_details=uploads),
        [("c", None, 9, 7.0, 8 / 3)],
    )


def test_sigma_clipping_iterates_until_no_rows_are_removed(run):
    result = run(
        "clipped_outlier_threshold",
        video_details=[make_video_row(count=0)] * 8 + [make_video_row(count=2**9 - 1)],
    )
    assert_same_rows(result, [(1, 9, math.pow(2, 7) - 1, 1), (2, 8, 0.0, 0)])


def test_appended_batches_are_matched_by_column_name(run):
    tables = {
        "video_details": [make_video_row()] * 2,
        "staged_videos": [make_video_row()],
        "popular_video_details": [popular()],
    }
    assert_same_rows(
        run("append_video_batches", **tables),
        [(name, *make_video_row()) for name in [*tables, "video_details"]],
    )


def test_consolidation_keeps_one_whole_row_per_video(run):
    popular_rows = [
        popular("v", 9, title="b"),
        popular("v", 9, title="a"),
        popular("v", 4, FEB),
        popular("n", None),
        popular(None),
    ]
    assert_same_rows(
        run("consolidate_popular_videos", popular_video_details=popular_rows),
        [("v", "c", "a", 9, JAN, 3, 5), ("n", "c", None, None, JAN, 1, None)],
    )


def test_snapshot_diff_distinguishes_null_from_empty_and_skips_unchanged_videos(run):
    old = [
        make_video_row("same", None),
        make_video_row("gone"),
        make_video_row("v", 5),
        make_video_row("v", 2, FEB),
        make_video_row(None),
    ]
    new = [
        make_video_row("same", None),
        make_video_row("new", 3),
        make_video_row("v", 6, title=""),
    ]
    assert_same_rows(
        run("video_snapshot_diff", video_details=old, staged_videos=new),
        [
            ("gone", "removed", None, 1, None),
            ("new", "added", None, None, 3),
            ("v", "changed", "title,viewcount", 5, 6),
        ],
    )


def test_trending_videos_require_increase_from_non_null_count(run):
    old = [
        make_video_row("b", 0),
        make_video_row("a", 4),
        make_video_row("a", 1),
        make_video_row("flat", 7),
        make_video_row("unknown", None),
    ]
    new = [
        make_video_row("b", 2),
        make_video_row("a", 6),
        make_video_row("flat", 7),
        make_video_row("unknown", 99),
    ]
    assert_same_rows(
        run("trending_videos", video_details=old, staged_videos=new),
        [(1, "a", "c", None, 4, 6, 2, 50.0), (2, "b", "c", None, 0, 2, 2, None)],
    )


def test_catalog_fills_nulls_from_popular_rows_and_decodes_only_their_titles(run):
    detail_rows = [
        make_video_row("both", 1, None),
        make_video_row("own", title="&amp;"),
        make_video_row("empty", title=""),
    ]
    popular_rows = [
        popular("both", 5, FEB, "d", "&amp;"),
        popular("empty", None, title="x"),
    ]
    assert_same_rows(
        run(
            "video_catalog",
            video_details=detail_rows,
            popular_video_details=popular_rows,
        ),
        [
            ("both", "c", "&", FEB, 5, True, True),
            ("own", "c", "&amp;", JAN, 1, True, False),
            ("empty", "c", "", JAN, 1, True, True),
        ],
    )


def test_latest_channel_per_name_keeps_last_row_even_with_null_id(run):
    lines = [("a", "N"), ("b", "N"), (None, "N"), ("a", None), ("a", None), ("b", "")]
    rows = [(line_no, *line, None, None) for line_no, line in enumerate(lines)]
    assert_same_rows(
        run("last_channel_per_name", staged_channels=rows),
        [("N", None, 2, 2), (None, "a", 4, 0), ("", "b", 5, 0)],
    )


def test_confusable_channels_are_grouped_transitively_by_handle_and_name(run):
    result = run(
        "confusable_channel_groups",
        staged_channel_ids=[("x", "c"), ("", "d")],
        api_responses=[
            make_response(
                1, "channel_search", "x", {"items": [{"id": {"channelId": "b"}}]}
            )
        ],
        channel_details=[
            make_channel_row("a", "N"),
            make_channel_row("b", "N"),
            make_channel_row("d", "x"),
            make_channel_row("e", ""),
        ],
    )
    assert_same_rows(
        result,
        [*[(channel_id, "a", 3) for channel_id in "abc"], ("d", "d", 1), ("e", "e", 1)],
    )


def test_titles_are_decoded_exactly_once(run):
    cases = {
        "&amp;amp; &#x1F525; &copy": "&amp; 🔥 ©",
        " & &nope; ": " & &nope; ",
        None: None,
    }
    result = run(
        "clean_titles", popular_video_details=[popular(title=title) for title in cases]
    )
    assert_same_rows(
        result,
        [("v", title, decoded, title != decoded) for title, decoded in cases.items()],
    )


def test_raw_text_shows_failed_conversions(run):
    valid = (" +7 ", "2024-01-01T08:00:00+08:00")
    invalid = ("", "2023-02-29T00:00:00Z")
    rows = [
        ("c", "v", "t", *raw_values) for raw_values in (valid, invalid, (None, None))
    ]
    result = run("popular_videos_with_raw_text", staged_popular_videos=rows).drop(
        "channelid", "videoid", "title"
    )
    assert_same_rows(
        result,
        [
            (7, JAN, *valid, False),
            (None, None, *invalid, True),
            (None, None, None, None, False),
        ],
    )


def test_integrity_audit_can_report_multiple_violations_per_row(run):
    uploads = [
        make_video_row("v", 1),
        make_video_row("v", 2),
        make_video_row(None, channel=None),
    ]
    assert_same_rows(
        run(
            "warehouse_integrity_audit",
            channel_details=[make_channel_row()] * 2,
            video_details=uploads,
        ),
        [
            ("channel_details", "repeated_row", "c", 2),
            ("video_details", "conflicting_key", "v", 2),
            ("video_details", "null_key", None, 1),
            ("video_details", "unknown_channel", None, 1),
        ],
    )


def test_coverage_deduplicates_videos_across_tables(run):
    declared_counts = {"c": 1, "few": 4, "many": 0, "hidden": None}
    result = run(
        "channel_coverage",
        channel_details=[
            make_channel_row(channel_id, declared=count)
            for channel_id, count in declared_counts.items()
        ],
        video_details=[
            make_video_row(channel=channel_id)
            for channel_id in ("c", "few", "many", "orphan")
        ],
        popular_video_details=[popular(), popular(None)],
    )
    assert_same_rows(
        result,
        [
            ("c", 1, 1, 1.0, "complete"),
            ("few", 4, 1, 0.25, "partial"),
            ("many", 0, 1, None, "excess"),
            ("hidden", None, 0, None, "no_counter"),
            ("orphan", None, 1, None, "unknown_channel"),
        ],
    )


def test_reconciliation_ignores_videos_at_or_below_full_popular_list_minimum(run):
    start = datetime(2023, 8, 11)
    full_popular_list = [popular(f"old{n}", 10, start - INSTANT) for n in range(49)] + [
        popular("recent", 10, start)
    ]
    uploads = [
        make_video_row("equal", 10),
        make_video_row("higher", 11),
        make_video_row("listless", 99, channel="d"),
    ]
    assert_same_rows(
        run(
            "popular_list_reconciliation",
            video_details=uploads,
            popular_video_details=full_popular_list,
        ),
        [
            ("c", "recent", "missing_from_details", 10, start),
            ("c", "higher", "missing_from_popular", 11, JAN),
        ],
    )


def test_unseen_videos_match_ids_case_sensitively(run):
    pages = [
        make_response(
            5,
            "video_search",
            "d",
            {
                "items": [
                    make_search_hit("V"),
                    make_search_hit("V"),
                    make_search_hit(""),
                ]
            },
        ),
        make_response(
            2,
            "video_search",
            "c",
            {"items": [make_search_hit("V"), make_search_hit("v")]},
        ),
        make_response(
            1, "video_search", "e", {"items": [make_search_hit("V")]}, status=500
        ),
    ]
    result = run(
        "unseen_videos",
        api_responses=pages,
        video_details=[make_video_row("v"), make_video_row(None)],
    )
    assert_same_rows(result, [("V", "c", 2, 3)])


def test_request_batches_preserve_order_and_duplicates(run):
    page = {
        "items": [
            make_search_hit("b"),
            make_search_hit(None),
            make_search_hit("a"),
            make_search_hit(""),
            make_search_hit("b"),
        ]
    }
    pages = [
        make_response(seq, "popular_search", "c", body)
        for seq, body in enumerate((page, {}, "{"))
    ]
    assert_same_rows(
        run("statistics_request_batches", api_responses=pages),
        [(0, "c", "b,a,b", 3), (1, "c", "", 0)],
    )


def test_retry_worklist_counts_failures_since_last_success(run):
    attempts = [
        (None, 500),
        (None, 200),
        (None, 500),
        (None, None),
        ("t", 500),
        ("t", 200),
    ]
    rows = [
        make_response(seq, "video_search", "c", {}, token=token, status=status)
        for seq, (token, status) in enumerate(attempts)
    ]
    assert_same_rows(
        run("retry_worklist", api_responses=rows),
        [("video_search", "c", None, 3, None, 4, 2)],
    )


def test_quota_usage_resets_daily(run):
    timestamps = [CRAWL_START - INSTANT, CRAWL_START, CRAWL_START + HOUR]
    rows = [
        make_response(seq, "video_search", "c", {}, at=at)
        for seq, at in enumerate(timestamps)
    ]
    rows.append(
        make_response(
            9,
            "video_stats",
            "v",
            api_error("quotaExceeded"),
            at=timestamps[2] + INSTANT,
        )
    )
    assert_same_rows(
        run("quota_usage_by_key", api_responses=rows),
        [
            (0, CRAWL_START - HOUR, 1, 1, 0, None, 1),
            (0, CRAWL_START, 1, 1, 0, None, 1),
            (0, timestamps[2], 2, 1, 1, timestamps[2] + INSTANT, 3),
        ],
    )


def test_crawl_cost_counts_bytes_and_redundant_requests(run):
    attempts = [("c", "{}"), ("c", "{}"), ("c", "é"), ("d", None), (None, "{}")]
    rows = [
        (*make_response(seq, "video_stats", "v", body)[:-1], channel_id)
        for seq, (channel_id, body) in enumerate(attempts)
    ]
    assert_same_rows(
        run("crawl_cost_per_channel", api_responses=rows),
        [("c", 3, 1, 1, 6, 2 / 3, 0.75), ("d", 1, 1, 0, 0, 1.0, 0.25)],
    )


def test_crawl_fitness_fails_for_missing_request_kinds(run):
    rows = [
        make_response(1, "video_search", "c", {}),
        make_response(2, "popular_stats", "c", {}),
        make_response(3, "popular_stats", "c", ""),
    ]
    missing_kinds = ("channel_search", "channel_stats", "video_stats", "popular_search")
    assert_same_rows(
        run("crawl_fitness", api_responses=rows),
        [
            ("video_search", 1, 1, 0, True),
            ("popular_stats", 2, 1, 1, False),
            *[(kind, 0, 0, 0, False) for kind in missing_kinds],
        ],
    )


def test_quantiles_preserve_counts_beyond_double_precision(run):
    low, high = 2**53 + 1, 2**63 - 1
    result = run(
        "approx_view_quantiles",
        video_details=[make_video_row(count=low), make_video_row(count=high)],
    )
    assert_same_rows(
        result, [(channel_id, 2, low, high, high) for channel_id in ("c", None)]
    )


def test_orphan_rows_are_excluded_from_key_conflict_resolution(run):
    uploads = [
        make_video_row("v", 5),
        make_video_row("v", 5),
        make_video_row("v", None),
        make_video_row("v", 9, channel="x"),
        make_video_row(None, 7, channel="x"),
    ]
    result = run(
        "enforce_warehouse_keys",
        channel_details=[make_channel_row()],
        video_details=uploads,
    )
    assert_same_rows(
        result.filter("table_name = 'video_details'").select("viewcount", "outcome"),
        [
            (5, "kept"),
            (5, "repeat"),
            (None, "conflict"),
            (9, "unknown_channel"),
            (7, "null_key"),
        ],
    )


def test_purge_uses_only_latest_successful_response(run):
    responses = [
        ("gone", views(1)),
        ("gone", {"items": []}),
        ("gone", "{"),
        ("back", {"items": []}),
        ("back", {}),
    ]
    rows = [
        make_response(seq, "video_stats", *response)
        for seq, response in enumerate(responses)
    ]
    result = run(
        "purge_removed_content",
        api_responses=[*rows, make_response(9, "channel_stats", "closed", {})],
        channel_details=[
            make_channel_row("closed"),
            make_channel_row(None, subscribers=4),
        ],
        video_details=[
            make_video_row("gone"),
            make_video_row("gone"),
            make_video_row("back", 7),
            make_video_row("gone", channel="closed"),
        ],
    )
    assert_same_rows(
        result,
        [
            ("channel_details", "closed", 1, 0, 0, 0),
            ("channel_details", None, 0, 0, 1, 4),
            ("video_details", "c", 0, 2, 1, 7),
            ("video_details", "closed", 1, 0, 0, 0),
        ],
    )
