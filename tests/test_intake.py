"""Test that partitioning responses by kind enables partition pruning without changing results.

All responses, including the malformed ones, are synthetic.
"""

import json
import re
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    make_search_hit,
    physical_plan,
    make_response,
    make_small_crawl,
    views,
    write_export,
)
from viewledger.crawl import channels, health, popular, videos
from viewledger.plans.intake import split_by_kind
from viewledger.schemas import HANDLES, RESPONSES
from viewledger.sources.exports import Export
from viewledger.sources.folders import Folder
from viewledger.sources.landing import Landing

WINDOW = date(2023, 8, 11), date(2024, 8, 10)
EDGE_CASE_RESPONSES = [
    make_response(20, "channel_search", None, {"items": [{"id": {"channelId": "c2"}}]}),
    make_response(21, "channel_stats", "", {"items": [{}]}),
    make_response(
        22,
        "video_search",
        "c1",
        {
            "items": [
                make_search_hit(None),
                make_search_hit("v1"),
                make_search_hit("v4", None),
            ]
        },
    ),
    make_response(None, "video_stats", "v4", views(4), parent=22),
    make_response(24, "video_stats", "v1", views(1)),
    make_response(25, "video_stats", "v2", None, parent=3, status=None),
    make_response(26, "popular_stats", "c1", '{"items": [', parent=7),
    make_response(27, "VIDEO_STATS", "v3", views(99), parent=3),
    make_response(28, None, "c1", {}),
    make_response(None, "", "c1", ""),
    make_response(None, "no/such=kind", "c1", {}),
]


def land_as_parquet(spark, folder, rows):
    return Export(spark, write_export(folder, api_responses=rows)).landing(
        "api_responses"
    )


def land_as_json(_spark, folder, rows):
    lines = [
        json.dumps(dict(zip(RESPONSES.fieldNames(), row)), default=str) for row in rows
    ]
    (folder / "landed.json").write_text(
        "\n".join([*lines, '{"seq": 30, "kind": "video_st'])
    )
    return Landing(str(folder), "json")


@pytest.mark.parametrize(
    ("land", "unreadable"), [(land_as_parquet, 3), (land_as_json, 4)]
)
def test_partitioning_preserves_results_on_dirty_data(
    spark, tmp_path, caplog, land, unreadable
):
    handles = make_df(spark, [("one",), ("one",), ("",), (None,)], HANDLES)
    channel_ids = make_df(spark, [("c1",), ("",), (None,)], "channelid string")

    def run_extractions(landing):
        responses = landing.read(spark, RESPONSES)
        caplog.clear()
        problems = health.crawl_problems(responses)
        assert problems == ["popular_stats ended in a failure for 1 channel(s)"]
        assert f"{unreadable} landed line(s) could not be read" in caplog.text
        return [
            channels.resolve_handles(handles, responses).collect(),
            channels.extract_channels(channel_ids, responses).collect(),
            videos.extract_videos(channel_ids, responses, *WINDOW).collect(),
            popular.extract_popular(channel_ids, responses).collect(),
        ]

    landing = land(
        spark,
        tmp_path,
        [*make_small_crawl(), *make_small_crawl(), *EDGE_CASE_RESPONSES],
    )
    expected = run_extractions(landing)
    assert [len(rows) for rows in expected] == [4, 2, 4, 4]
    with split_by_kind(spark, landing) as partitioned:
        for actual_rows, expected_rows in zip(run_extractions(partitioned), expected):
            assert_same_rows(actual_rows, expected_rows)


def test_empty_crawl_reports_every_kind_as_missing(spark, tmp_path):
    with split_by_kind(spark, land_as_parquet(spark, tmp_path, [])) as partitioned:
        assert len(health.crawl_problems(partitioned.read(spark, RESPONSES))) == 6


def test_each_step_uses_partition_pruning(spark, tmp_path, monkeypatch):
    captured, original = [], health._outcomes
    monkeypatch.setattr(
        health, "_outcomes", lambda rows: captured.append(rows) or original(rows)
    )
    with split_by_kind(
        spark, land_as_parquet(spark, tmp_path, make_small_crawl())
    ) as partitioned:
        responses = partitioned.read(spark, RESPONSES)
        assert health.crawl_problems(responses) == []
        assert re.search(r"PartitionFilters: \[[^]]*probed", physical_plan(captured[0]))
        plan = physical_plan(channels.existing_channels(responses))
        assert re.search(r"PartitionFilters: \[[^]]*= channel_stats", plan)
        assert responses.rdd.getNumPartitions() == len(responses.inputFiles())


def test_failure_removes_temp_files_and_restores_config(spark, tmp_path):
    landing = land_as_parquet(spark, tmp_path, make_small_crawl())
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), split_by_kind(spark, landing) as partitioned:
        raise InterruptedError
    assert (
        Folder(spark, partitioned.path).is_empty()
        and spark.conf.getAll == original_conf
    )
    assert landing.read(spark, RESPONSES).count() == len(make_small_crawl())


def test_already_partitioned_responses_are_not_rewritten(spark, tmp_path):
    landing = Landing(str(tmp_path / "landed"))
    make_df(spark, make_small_crawl(), RESPONSES).write.parquet(
        landing.path, partitionBy="kind"
    )
    original_files = list_data_files(landing.path)
    with split_by_kind(spark, landing) as partitioned:
        assert partitioned is landing
    assert list_data_files(landing.path) == original_files
