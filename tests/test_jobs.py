"""Test batch job idempotency, crash recovery and handling of rejected rows.

The crawl and the staged files are synthetic.
"""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    list_data_files,
    make_df,
    make_response,
    make_small_crawl,
    collect_tuples,
)
from viewledger.plans import cleanup, daily, extract, publish, upkeep
from viewledger.plans.staging import Staging
from viewledger.schemas import CHANNELS, HANDLES, RESPONSES, VIDEOS
from viewledger.session import default_settings
from viewledger.sources.external import ExternalWarehouse
from viewledger.sources.folders import UnfinishedOutputError
from viewledger.sources.landing import Landing
from viewledger.sources.video_dataset import read_videos, write_videos
from viewledger.sources.warehouse import MixedLoadError, create_tables, read_warehouse

WINDOW = date(2023, 8, 11), date(2024, 8, 10)
CRAWLED_ROWS = [
    [("c1", "One", 5, 3)],
    [("c1", f"v{day}", "A & B", datetime(2024, 1, day), day) for day in (1, 2, 3)],
    [("c1", "v1", "A &amp; B", 9, datetime(2020, 1, 1))],
]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments, **_options):
    raise SimulatedCrash


def write_parquet_file(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def collect_warehouse_rows(warehouse):
    return [sorted(collect_tuples(table)) for table in warehouse]


@pytest.fixture
def handles(spark):
    return make_df(spark, [("one",), ("dead",)], HANDLES)


@pytest.fixture
def crawl(tmp_path):
    return Landing(
        write_parquet_file(tmp_path / "crawl.parquet", make_small_crawl(), RESPONSES)
    )


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "staging")


@pytest.fixture
def staged(tmp_path, root):
    """Return a staging root where each dataset has a duplicate row and one over a length limit."""
    video = ("c1", "v1", "", datetime(2024, 3, 10, 2, 30), 5)
    too_long = ("c1", "v" * 51, None, None, None)
    partition_dir = tmp_path / "staging/video_details/Year=2024/Month=03/Day=10"
    write_parquet_file(
        partition_dir / "part-0.parquet",
        [video, video, too_long, too_long],
        VIDEOS.schema,
    )
    files = {
        "channel_details": "ChannelID,ChannelName,SubscriberCount,VideoCount\r\n"
        f"c1,One ,7,n/a\r\nc1,One ,7,n/a\r\nc2,{'n' * 256},1,1\r\n",
        "popular_video_details": "ChannelID,VideoID,Title,ViewCount,PublishDate\n"
        f"c1,v1,{'🔥' * 1000},9,2024-01-01T03:00:00+08:00\n"
        f"c1,v1,{'🔥' * 1000}, 9 ,2023-12-31T19:00:00Z\nc1,v2,{'t' * 1001},1,\n",
    }
    for name, text in files.items():
        (tmp_path / "staging" / name).mkdir()
        (tmp_path / "staging" / name / "file.csv").write_bytes(text.encode())
    return root


def test_interrupted_refresh_leaves_tables_unchanged_and_completes_on_restart(
    spark, handles, crawl, staged, database, monkeypatch
):
    daily.run_loads(spark, staged, database)
    before = collect_warehouse_rows(read_warehouse(spark, database))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(extract, "stage_popular_videos", stop)
        daily.refresh_warehouse(spark, handles, crawl, staged, database, *WINDOW)
    assert collect_warehouse_rows(read_warehouse(spark, database)) == before

    refreshed = daily.refresh_warehouse(
        spark, handles, crawl, staged, database, *WINDOW
    )
    assert collect_warehouse_rows(refreshed) == CRAWLED_ROWS


def test_refresh_finishes_reading_landing_files_before_crawl_validation(
    spark, handles, crawl, root, database, monkeypatch
):
    original_check = daily.crawl_problems

    def truncate_landing_file_and_check(responses):
        Path(crawl.path).write_bytes(b"")
        return original_check(responses)

    monkeypatch.setattr(daily, "crawl_problems", truncate_landing_file_and_check)
    refreshed = daily.refresh_warehouse(spark, handles, crawl, root, database, *WINDOW)
    assert collect_warehouse_rows(refreshed) == CRAWLED_ROWS


def test_incomplete_crawl_writes_nothing(spark, handles, tmp_path, root, database):
    rows = [
        *make_small_crawl(),
        make_response(99, "popular_search", "c1", None, status=502),
    ]
    incomplete_crawl = Landing(
        write_parquet_file(tmp_path / "unfit.parquet", rows, RESPONSES)
    )
    with pytest.raises(
        daily.UnfitCrawlError, match="popular_search ended in a failure"
    ):
        daily.refresh_warehouse(
            spark, handles, incomplete_crawl, root, database, *WINDOW
        )
    assert not list_data_files(root) and not spark.catalog.databaseExists(database)


def test_same_run_id_resumes_from_failed_step(spark, handles, crawl, root, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(extract, "stage_videos", stop)
        daily.run_extractions(
            spark, handles, crawl, root, *WINDOW, run_id="2024-08-26T00:00"
        )
    committed_files = list_data_files(root)
    assert {name.split("/")[0] for name in committed_files} == {
        "channel_ids",
        "channel_details",
    }

    daily.run_extractions(
        spark, handles, crawl, root, *WINDOW, run_id="2024-08-26T00:00"
    )
    assert committed_files < list_data_files(root)
    daily.run_extractions(spark, handles, crawl, root, *WINDOW, run_id="next day")
    assert not committed_files & list_data_files(root)
    assert collect_tuples(daily.summarize_staging(spark, root)) == [
        ("c1", 1, True, "One", 3, 1, 6)
    ]


def test_loads_reconcile_row_counts_and_are_idempotent(spark, staged, database):
    for _ in range(2):
        assert_same_rows(
            daily.run_loads(spark, staged, database),
            [
                ("channel_details", 3, 1, 0, 2, 1, 14),
                ("video_details", 4, 2, 1, 1, 1, 5),
                ("popular_video_details", 3, 1, 1, 1, 1, 9),
            ],
        )
    rejected_df = spark.table(f"{database}.channel_details_rejected").select(
        "channelid", "reason"
    )
    assert collect_tuples(rejected_df) == [
        ("c2", "channelname is longer than 255 characters")
    ]


def test_failed_load_aborts_subsequent_loads(spark, tmp_path, staged, database):
    (tmp_path / "staging/video_details/_temporary").mkdir()
    with pytest.raises(UnfinishedOutputError):
        daily.run_loads(spark, staged, database)
    assert [table.count() for table in read_warehouse(spark, database)] == [2, 0, 0]


def test_republishing_overwrites_reports(spark, tmp_path, staged, database):
    daily.run_loads(spark, staged, database)
    output = tmp_path / "reports"
    counts = [
        collect_tuples(publish.publish_reports(spark, database, str(output), *WINDOW))
        for _ in range(2)
    ]
    assert counts[0] == counts[1]
    assert {("report_subscriber_counts", 2, 1), ("report_outlier_videos", 0, 0)} <= set(
        counts[0]
    )
    assert len(list(output.glob("report_*/_SUCCESS"))) == 8


def test_tables_from_different_loads_are_not_published(
    spark, tmp_path, staged, database
):
    daily.run_loads(spark, staged, database)
    upkeep.upsert_videos(spark, Staging(staged).videos, f"{database}.video_details")
    publish.publish_reports(spark, database, str(tmp_path / "after an upsert"), *WINDOW)

    (tmp_path / "staging/popular_video_details/_temporary").mkdir()
    with pytest.raises(UnfinishedOutputError):
        daily.run_loads(spark, staged, database)
    spark.sql(f"DROP TABLE {database}.channel_details")
    create_tables(spark, database)
    with pytest.raises(MixedLoadError):
        publish.publish_reports(spark, database, str(tmp_path / "mixed"), *WINDOW)
    assert not (tmp_path / "mixed").exists()


def test_interrupted_purge_keeps_audit_record_and_completes_on_restart(
    spark, tmp_path, staged, database, monkeypatch
):
    daily.run_loads(spark, staged, database)
    rows = [
        make_response(7, "channel_stats", "c1", {}),
        make_response(8, "channel_stats", "never held", {}),
    ]
    landing = Landing(write_parquet_file(tmp_path / "closed.parquet", rows, RESPONSES))
    original = cleanup.replace_rows
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            cleanup,
            "replace_rows",
            lambda *args: stop() if "video" in args[1] else original(*args),
        )
        cleanup.purge_removed(spark, landing, database)

    result = cleanup.purge_removed(spark, landing, database).select(
        "table_name", "channel_gone"
    )
    assert_same_rows(result, [("video_details", 1), ("popular_video_details", 1)])
    assert collect_warehouse_rows(read_warehouse(spark, database)) == [[], [], []]
    assert collect_tuples(spark.table(f"{database}.removed_content")) == [
        ("channel_gone", "c1", 7)
    ]


class TestExternalWarehouse:
    """JDBC warehouse tests. Embedded Derby runs in-process and does not open a port."""

    TOTALS = [
        ("channel_details", 2, 1, 14),
        ("video_details", 1, 1, 5),
        ("popular_video_details", 1, 1, 9),
    ]

    @pytest.fixture
    def target(self, database):
        return ExternalWarehouse(
            f"jdbc:derby:memory:{database};create=true", connections=2
        )

    @staticmethod
    def user_tables(spark, target):
        sql = "SELECT tablename, tableid FROM sys.systables WHERE tabletype = 'T'"
        return sorted(collect_tuples(target.query(spark, sql)))

    def test_jdbc_connection_count_is_configurable(self, spark):
        with default_settings(spark, {"spark.viewledger.jdbc.connections": "64"}):
            assert ExternalWarehouse.from_session(spark, "jdbc:x") == ExternalWarehouse(
                "jdbc:x", {}, 64
            )


def test_restarted_append_is_idempotent_and_respects_max_videos(
    spark, tmp_path, crawl, staged
):
    dataset = tmp_path / "dataset"
    existing_row = ("c0", "v0", "old", datetime(2023, 1, 1), 0)
    write_videos(make_df(spark, [existing_row], VIDEOS.schema), str(dataset))
    original_files = list_data_files(dataset)

    def run_append(run_name):
        args = (
            Staging(staged).channels,
            crawl,
            str(dataset),
            str(tmp_path / run_name),
            *WINDOW,
        )
        return sorted(
            collect_tuples(upkeep.append_new_videos(spark, *args, max_videos=2))
        )

    assert run_append("first") == CRAWLED_ROWS[1][1:]
    for part_file in (dataset / "Year=2024/Month=01/Day=03").glob("part-*"):
        part_file.unlink()
    assert run_append("first") == CRAWLED_ROWS[1][1:]
    assert_same_rows(
        read_videos(spark, str(dataset)), [existing_row, *CRAWLED_ROWS[1][1:]]
    )

    assert run_append("second") == CRAWLED_ROWS[1][:1]
    assert_same_rows(read_videos(spark, str(dataset)), [existing_row, *CRAWLED_ROWS[1]])
    assert original_files <= list_data_files(dataset)


def test_history_allows_replaying_latest_snapshot_and_rejects_older_ones(
    spark, database
):
    stable = ("steady", None, 1, 1)
    intermittent = ("away", "A", 1, 1)

    def record_snapshot(snapshot_id, *rows):
        channels = make_df(spark, rows, CHANNELS.schema)
        return upkeep.record_channel_snapshot(
            spark, channels, f"{database}.history", snapshot_id
        )

    record_snapshot(1, stable, intermittent)
    record_snapshot(2, stable)
    for _ in range(2):
        assert_same_rows(
            record_snapshot(3, stable, intermittent),
            [
                ("steady", 1, 3, None, 1, 1, True),
                ("away", 1, 1, "A", 1, 1, False),
                ("away", 3, 3, "A", 1, 1, True),
            ],
        )
    with pytest.raises(ValueError, match="already holds snapshot 3"):
        record_snapshot(2, stable)
