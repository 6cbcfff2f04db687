"""Test response parsing and extraction against manually computed results.

All responses, including the malformed bodies, are synthetic.
"""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, format_string, when

from tests.support import (
    api_error,
    assert_same_rows,
    make_df,
    make_search_hit,
    physical_plan,
    make_response,
    collect_tuples,
    views,
)
from viewledger.crawl import channels, health, paging, popular, responses, videos
from viewledger.schemas import HANDLES, RESPONSES
from viewledger.sources.exports import Export

WINDOW = date(2023, 8, 11), date(2024, 8, 10)
NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture
def listed(spark):
    return make_df(spark, [("c1",), ("c1",), ("c2",), (None,)], "channelid string")


def test_classifies_every_response_without_raising(spark):
    cases = [
        (200, {}, "ok"),
        (200, ' {"error": null, "note": "quotaExceeded"}\n', "ok"),
        (200, api_error("quotaExceeded"), "quota_exceeded"),
        (403, api_error("QuotaExceeded"), "api_error"),
        (403, {"error": {"errors": [{}, {"reason": "quotaExceeded"}]}}, "api_error"),
        (200, {"error": {}}, "api_error"),
        (200, {"error": "down"}, "api_error"),
        (502, "<html>", "http_error"),
        (None, {}, "http_error"),
    ]
    malformed_bodies = [
        None,
        "",
        " ",
        "{bad",
        '{"items": [',
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "[{}]",
        "null",
    ]
    malformed_bodies += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{}, "a": 1',
        "[" * 5000,
        '{"a":' * 5000,
    ]
    malformed_bodies += [
        '{"items":[]}],"x":[1',
        '{}],"complete":true} junk',
        '{}],"bodies":[{},{}',
        "{},{}]}",
    ]
    cases += [(200, body, "malformed") for body in malformed_bodies]
    rows = [
        make_response(seq, "video_stats", "v", body, status=status)
        for seq, (status, body, _) in enumerate(cases)
    ]
    classified_df = responses.classify_responses(
        make_df(spark, rows, RESPONSES)
    ).orderBy("seq")
    assert [row.label for row in classified_df.collect()] == [
        label for _, _, label in cases
    ]


def test_detects_quota_reason_with_unicode_escapes(spark):
    escaped_body = '{"error": {"errors": [{"reason": "\\u0071uotaExceeded"}]}}'
    responses_df = make_df(
        spark, [make_response(1, "video_stats", "v", escaped_body)], RESPONSES
    )
    assert responses.with_quota_flag(responses_df).first().out_of_quota


def test_parses_body_once_and_pushes_down_kind_filter(spark, small_export):
    responses_df = Export(spark, small_export).read("api_responses")
    plan = physical_plan(channels.existing_channels(responses_df))
    assert plan.count("from_json(") == 1
    assert "EqualTo(kind,channel_stats)" in plan


def test_resolves_handle_to_first_hit_of_latest_successful_search(spark):
    def make_search_body(*channel_ids):
        return {
            "items": [{"id": {"channelId": channel_id}} for channel_id in channel_ids]
        }

    response_rows = [
        make_response(1, "channel_search", "a", make_search_body("old")),
        make_response(2, "channel_search", "a", make_search_body("c1", "c2")),
        make_response(3, "channel_search", "a", api_error("backendError")),
        make_response(4, "channel_search", "gone", make_search_body("c3")),
        make_response(5, "channel_search", "gone", make_search_body()),
        make_response(6, "channel_search", "unlisted", make_search_body("c4")),
    ]
    handles_df = make_df(spark, [("a",), ("a",), ("A",), ("gone",), ("",)], HANDLES)
    assert_same_rows(
        channels.resolve_handles(handles_df, make_df(spark, response_rows, RESPONSES)),
        [("a", "c1"), ("a", "c1"), ("A", None), ("gone", None), (None, None)],
    )


def test_channel_requires_item_in_latest_successful_response(spark, listed):
    item = {"snippet": {"title": " A &amp; B"}, "statistics": {"videoCount": 12}}
    response_rows = [
        make_response(1, "channel_stats", "c1", {"items": [item]}),
        make_response(2, "channel_stats", "c2", {"items": [item]}),
        make_response(3, "channel_stats", "c2", {}),
        make_response(4, "channel_stats", "c3", {"items": [item]}),
    ]
    channels_df = channels.extract_channels(
        listed, make_df(spark, response_rows, RESPONSES)
    )
    assert collect_tuples(channels_df) == [("c1", " A &amp; B", 0, 12)]


class TestVideos:
    @pytest.fixture
    def landed(self, spark):
        first_page = [
            make_search_hit("twice", "a&amp;b &amp;amp;", "2024-01-01T08:00:00+08:00"),
            make_search_hit("retried", "early"),
            make_search_hit("hidden"),
            make_search_hit("gone"),
            make_search_hit("undated", published=""),
            make_search_hit("late", published="2024-08-11T00:00:00Z"),
            make_search_hit(None),
        ]
        second_page = [
            make_search_hit("twice"),
            make_search_hit("retried", "later"),
            make_search_hit("undated"),
        ]
        lookups = [
            (1, "twice", views("1")),
            (1, "twice", views(2)),
            (1, "retried", api_error("backendError")),
            (1, "hidden", {}),
            (1, "gone", {"items": []}),
            (1, "undated", views("3")),
            (1, "late", views("4")),
            (2, "twice", views("5")),
            (2, "retried", views("1.2M")),
            (2, "undated", views("6")),
            (3, "other", views("7")),
        ]
        rows = [
            make_response(1, "video_search", "c1", {"items": first_page}),
            make_response(2, "video_search", "c2", {"items": second_page}),
            make_response(
                3, "video_search", "c3", {"items": [make_search_hit("other")]}
            ),
            *[
                make_response(seq, "video_stats", video_id, body, parent=page_seq)
                for seq, (page_seq, video_id, body) in enumerate(lookups, start=10)
            ],
        ]
        return make_df(spark, rows, RESPONSES)

    def test_extracts_video_from_first_hit_with_usable_lookup(self, listed, landed):
        assert_same_rows(
            videos.extract_videos(listed, landed, *WINDOW),
            [
                ("c1", "twice", "a&b &amp;", NEW_YEAR, 2),
                ("c1", "hidden", "title", NEW_YEAR, 0),
                ("c2", "retried", "later", NEW_YEAR, None),
            ],
        )

    def test_already_collected_videos_do_not_count_toward_limit(
        self, spark, listed, landed
    ):
        existing_df = make_df(spark, [("hidden",), (None,)], "videoid string")
        new_df = videos.extract_videos(
            listed, landed, *WINDOW, max_videos=1, collected=existing_df
        )
        assert_same_rows(new_df.select("videoid"), [("twice",), ("retried",)])

    def test_every_hit_has_an_outcome(self, listed, landed):
        classified_df = videos.classify_hits(listed, landed, *WINDOW, max_videos=1)
        assert [
            row.outcome
            for row in classified_df.orderBy("page_seq", "position").collect()
        ] == [
            *[
                "over_limit",
                "no_lookup",
                "kept",
                "gone",
                "bad_date",
                "outside_window",
                "no_id",
            ],
            *["repeat", "kept", "repeat"],
            "unlisted_channel",
        ]


@pytest.mark.usefixtures("as_if_large")
def test_limit_avoids_ranking_skewed_channel_in_single_task(spark, monkeypatch, caplog):
    videos_df = spark.range(0, 60_010, 1, 6).select(
        when(col("id") < 60_000, "hot").otherwise("quiet").alias("channelid"),
        format_string("%05d", "id").alias("videoid"),
        when(col("id") % 20 == 0, "2024-02-01")
        .otherwise("2024-01-01")
        .alias("publishdate"),
    )
    ranked_dfs = []
    original_with_row_numbers = videos.with_row_numbers
    monkeypatch.setattr(
        videos,
        "with_row_numbers",
        lambda *args: ranked_dfs.append(original_with_row_numbers(*args))
        or ranked_dfs[0],
    )

    latest_df = videos.newest_videos(videos_df, 5000)
    ids_newest_first = sorted(range(60_000), key=lambda video_id: video_id % 20 != 0)
    assert sorted(int(row.videoid) for row in latest_df.collect()) == sorted(
        [*ids_newest_first[:5000], *range(60_000, 60_010)]
    )
    assert "Window" not in physical_plan(latest_df)
    assert re.search(
        r"windowspecdefinition\(channelid#\d+, _slice#", physical_plan(ranked_dfs[0])
    )
    assert "leaves out 55000 video(s) of 1 channel(s)" in caplog.text


def test_ranks_over_limit_channels_without_rejoining_all_videos(spark, monkeypatch):
    later_date = datetime(2024, 2, 1)
    expected_rows = [
        ("crowded", "b", later_date),
        ("crowded", "a", NEW_YEAR),
        ("quiet", "q", NEW_YEAR),
    ]
    expected_rows += [(None, "n", NEW_YEAR)] * 3
    dropped_rows = [
        ("crowded", "c", NEW_YEAR),
        ("crowded", "c", NEW_YEAR),
        ("crowded", "", None),
    ]
    schema = "channelid string, videoid string, publishdate timestamp_ntz"
    plans = []
    original_with_row_numbers = videos.with_row_numbers

    def spy_with_row_numbers(keys_df, *args):
        plans.append(physical_plan(keys_df))
        return original_with_row_numbers(keys_df, *args)

    monkeypatch.setattr(videos, "with_row_numbers", spy_with_row_numbers)
    assert_same_rows(
        videos.newest_videos(make_df(spark, expected_rows + dropped_rows, schema), 2),
        expected_rows,
    )
    assert len(plans) == 1 and "Join" not in plans[0]


def test_unlimited_extraction_uses_single_plan_without_windows(spark, small_export):
    export = Export(spark, small_export)
    plan = physical_plan(
        videos.extract_videos(
            export.read("staged_channels"), export.read("api_responses"), *WINDOW
        )
    )
    assert not re.search("Window|CartesianProduct|NestedLoopJoin|Python", plan)
    assert "EqualTo(kind,video_search)" in plan and "EqualTo(kind,video_stats)" in plan


@pytest.mark.parametrize(("decode", "title"), [(False, "a&amp;b"), (True, "a&b")])
def test_popular_stats_use_title_from_first_matching_hit(spark, listed, decode, title):
    page = {
        "items": [
            make_search_hit(None),
            make_search_hit("v1", "a&amp;b"),
            make_search_hit("v1", "again"),
            make_search_hit("no statistics"),
        ]
    }
    items = [{"id": "v1", "snippet": {"publishedAt": "unknown"}}, {"id": "no hit"}, {}]
    response_rows = [
        make_response(1, "popular_search", "c1", page),
        make_response(2, "popular_stats", "c1", {"items": items}, parent=1),
        make_response(3, "popular_stats", "c1", {"items": items}, parent=1),
    ]
    popular_df = popular.extract_popular(
        listed, make_df(spark, response_rows, RESPONSES), decode
    )
    assert collect_tuples(popular_df) == [("c1", "v1", title, 0, "unknown")] * 2


def test_pagination_resumes_from_failed_page(spark):
    response_rows = [
        make_response(1, "video_search", "failed", {"nextPageToken": "t2"}),
        make_response(
            2,
            "video_search",
            "failed",
            api_error("quotaExceeded"),
            token="t2",
            status=403,
        ),
        make_response(3, "video_search", "stopped", {"nextPageToken": "t2"}),
        make_response(4, "video_search", "done", {"nextPageToken": ""}, token="t9"),
    ]
    assert_same_rows(
        paging.paging_status(make_df(spark, response_rows, RESPONSES)),
        [
            ("failed", 2, False, "t2", 1, 1),
            ("stopped", 3, False, "t2", 1, 0),
            ("done", 4, True, None, 1, 0),
        ],
    )


def test_cyclic_page_token_does_not_cause_infinite_loop(spark):
    response_rows = [
        make_response(1, "video_search", "c1", {"nextPageToken": "t"}),
        make_response(2, "video_search", "c1", {"nextPageToken": "t"}, token="t"),
        make_response(3, "video_search", "c2", {"nextPageToken": "t"}, token="t"),
        make_response(4, "video_search", "c1", {}, token="t"),
    ]
    assert_same_rows(
        paging.page_chains(make_df(spark, response_rows, RESPONSES)),
        [
            (1, "c1", 1, 1, True),
            (2, "c1", 1, 2, True),
            (3, "c2", 3, 1, False),
            (4, "c1", 1, 3, True),
        ],
    )


def test_reports_problems_for_unhealthy_crawl(spark, caplog):
    healthy_rows = [
        make_response(seq, kind, "c1", {})
        for seq, kind in enumerate(responses.KINDS, start=1)
    ]
    recovered_failure = make_response(0, "popular_search", "c1", None, status=None)
    assert (
        health.crawl_problems(
            make_df(spark, [*healthy_rows, recovered_failure, (None,)], RESPONSES)
        )
        == []
    )
    assert "1 landed line(s) could not be read" in caplog.text

    unhealthy_rows = [
        *healthy_rows[1:],
        make_response(9, "popular_stats", "c1", None, status=None),
    ]
    assert health.crawl_problems(make_df(spark, unhealthy_rows, RESPONSES)) == [
        "channel_search has no ok response",
        "popular_stats ended in a failure for 1 channel(s)",
    ]
