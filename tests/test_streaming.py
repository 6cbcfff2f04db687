"""Test that streams match batch results across arrival orders, batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor

from tests.support import (
    CRAWL_START,
    api_error,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_search_hit,
    make_response,
    run_sql,
    collect_tuples,
)
from viewledger.queries import sql_terms, streams
from viewledger.schemas import CHANNELS, RESPONSES, STAGED_POPULAR_VIDEOS, VIDEOS
from viewledger.sources.exports import Export
from viewledger.sources.landing import Landing
from viewledger.sources.video_dataset import append_videos
from viewledger.sources.warehouse import create_tables, read_warehouse, replace_rows
from viewledger.streaming import extraction, loading, monitors
from viewledger.streaming.sinks import KeyedTable, TimePartitionedLog


def run_with_crash_and_restart(make_job, export_path, dataset, folder):
    """Stream randomly ordered rows from three files, failing before one commit and restarting."""
    arrow_table = pq.read_table(f"{export_path}/{dataset}.parquet")
    shuffled_indices = random.Random(0).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    folder.mkdir()
    for part in range(3):
        pq.write_table(
            arrow_table.take(shuffled_indices[part::3]), folder / f"{part}.parquet"
        )
    source = Landing(str(folder), files_per_batch=1)

    failing_job = make_job()
    original_store = failing_job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    failing_job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        failing_job.run(source)
    return make_job().run(source)


@pytest.mark.parametrize(
    ("job", "dataset", "statement"),
    [
        (extraction.ChannelStream, "api_responses", streams.STREAM_CHANNEL_DETAILS_SQL),
        (extraction.VideoStream, "api_responses", streams.STREAM_EXTRACT_VIDEOS_SQL),
        (
            monitors.ResponseHealthStream,
            "api_responses",
            streams.STREAM_RESPONSE_HEALTH_SQL,
        ),
        (monitors.QuotaOutageStream, "api_responses", streams.STREAM_QUOTA_OUTAGES_SQL),
        (
            monitors.UnrecoveredFailureStream,
            "api_responses",
            streams.STREAM_UNRECOVERED_FAILURES_SQL,
        ),
        (loading.VideoLoadStream, "staged_videos", streams.STREAM_LOAD_VIDEOS_SQL),
        (
            loading.MonthlyUploadStream,
            "staged_videos",
            streams.STREAM_MONTHLY_UPLOADS_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_result_after_restart(
    spark, odd_export, tmp_path, job, dataset, statement
):
    job_dir = str(tmp_path / "job")
    landing_dir = tmp_path / "landed"
    result_df = run_with_crash_and_restart(
        lambda: job(spark, job_dir), odd_export, dataset, landing_dir
    )
    assert_matches_sql(result_df, odd_export, statement)


def test_top_video_stream_matches_batch_result_after_restart(
    spark, odd_export, tmp_path
):
    def make_job():
        load_warehouse = Export(spark, odd_export).warehouse
        return loading.TopVideoStream(spark, str(tmp_path / "job"), load_warehouse)

    result_df = run_with_crash_and_restart(
        make_job, odd_export, "staged_popular_videos", tmp_path / "landed"
    )
    assert_matches_sql(result_df, odd_export, streams.STREAM_TOP_VIDEOS_SQL)


def test_first_seen_stream_emits_each_new_video_once_across_restart(
    spark, small_export, tmp_path
):
    def make_job():
        load_warehouse = Export(spark, small_export).warehouse
        return extraction.FirstSeenStream(spark, str(tmp_path / "job"), load_warehouse)

    statement = f"""
        WITH {sql_terms.RESPONSES}, {sql_terms.HITS}
        SELECT videoid, channelid, page_seq
        FROM hits ANTI JOIN video_details USING (videoid)
        ANTI JOIN popular_video_details USING (videoid) WHERE videoid <> ''
    """
    new_video_hits = set(collect_tuples(run_sql(small_export, statement)))
    emitted_rows = collect_tuples(
        run_with_crash_and_restart(
            make_job, small_export, "api_responses", tmp_path / "landed"
        )
    )
    assert emitted_rows and set(emitted_rows) <= new_video_hits
    assert sorted(row[0] for row in emitted_rows) == sorted(
        {row[0] for row in new_video_hits}
    )


class TestLateArrivals:
    """Test handling of late-arriving data using synthetic API responses."""

    @pytest.fixture
    def deliver(self, spark, tmp_path):
        """Provide a helper that lands a new file, runs a job and returns its stored result."""
        landing_dir = tmp_path / "landed"
        landing_dir.mkdir()

        def write_and_run(job, *rows):
            pq.write_table(
                make_arrow_table(rows, RESPONSES), landing_dir / f"{rows[0][0]}.parquet"
            )
            return sorted(
                collect_tuples(
                    job(spark, str(tmp_path / "job")).run(Landing(str(landing_dir)))
                )
            )

        return write_and_run

    @staticmethod
    def minute(offset):
        return CRAWL_START + timedelta(minutes=offset)

    def test_stale_response_does_not_restore_deleted_channel(self, deliver):
        def make_channel_response(seq, items):
            return make_response(seq, "channel_stats", "c1", {"items": items})

        assert deliver(extraction.ChannelStream, make_channel_response(1, [{}])) == [
            ("c1", None, 0, 0, 1)
        ]
        assert deliver(extraction.ChannelStream, make_channel_response(3, [])) == []
        assert deliver(extraction.ChannelStream, make_channel_response(2, [{}])) == []

    def test_late_error_merges_two_outages(self, deliver):
        def make_quota_error(minute):
            return make_response(
                minute,
                "video_stats",
                "v",
                api_error("quotaExceeded"),
                at=self.minute(minute),
            )

        assert (
            len(
                deliver(
                    monitors.QuotaOutageStream,
                    *map(make_quota_error, (0, 20, 24, 28, 38)),
                )
            )
            == 3
        )
        assert deliver(monitors.QuotaOutageStream, make_quota_error(33)) == [
            (0, self.minute(0), self.minute(0), 1, 0),
            (0, self.minute(20), self.minute(38), 5, 0),
        ]

    def test_late_success_retracts_only_alerts_for_recovered_failures(self, deliver):
        def make_attempt(minute, status):
            return make_response(
                minute, "video_stats", "v", {}, status=status, at=self.minute(minute)
            )

        job = monitors.UnrecoveredFailureStream
        assert (
            len(deliver(job, *[make_attempt(minute, 500) for minute in (4, 5, 14, 16)]))
            == 4
        )
        assert [alert[0] for alert in deliver(job, make_attempt(15, 200))] == [4, 16]


def test_keyed_table_is_consistent_across_snapshots_and_replays(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], min_batches=2
    )
    rng, expected = random.Random(0), {}
    for batch_id in range(5):
        previous_rows = list(expected.items())
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(6), 4)
        ]
        for _ in range(1 + batch_id % 2):
            table.write(
                make_df(spark, changes, "key int, value int, deleted boolean"), batch_id
            )
        expected.update(
            {key: None if deleted else value for key, value, deleted in changes}
        )
        expected = {key: value for key, value in expected.items() if value is not None}
        assert_same_rows(table.read(), list(expected.items()))
        assert_same_rows(table.read(before=batch_id), previous_rows)
    assert table.snapshots.batch_ids() == [1, 3]

    (tmp_path / "changes/batch=4/_SUCCESS").unlink()
    assert_same_rows(table.read(), previous_rows)


@contextmanager
def watching(job, folder):
    """Start a streaming job on an empty folder; on exit, process any new files and stop it."""
    folder.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, Landing(str(folder)), "100 milliseconds")
        while not (job.spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = job.spark.streams.active
        try:
            query.processAllAvailable()
            yield
            # The first call may return based on a listing that started before the files landed.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        future.result()


def test_stream_discovers_kind_partitions_created_after_start(spark, tmp_path):
    job = monitors.ResponseHealthStream(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landed"
    rows = [
        make_response(1, "video_stats", "v", {}),
        make_response(2, "video_search", "c", ""),
    ]
    with watching(job, landing_dir):
        make_df(spark, rows, RESPONSES).write.parquet(
            str(landing_dir), "append", "kind"
        )
    assert_same_rows(
        job.result().select("kind", "ok"), [("video_stats", 1), ("video_search", 0)]
    )


def test_stream_discovers_day_partitions_created_after_start(spark, tmp_path):
    job = loading.VideoLoadStream(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landed"
    rows = [("c", "v1", "title", CRAWL_START, 1), ("c", "v2", None, None, None)]
    with watching(job, landing_dir):
        append_videos(make_df(spark, rows * 2, VIDEOS.schema), str(landing_dir))
    assert_same_rows(job.result(), rows)


def test_streams_read_latest_warehouse_data_after_reloads(spark, tmp_path, database):
    def load_tables(name):
        replace_rows(
            make_df(spark, [("c", name, 1, 1)], CHANNELS.schema),
            f"{database}.channel_details",
        )
        replace_rows(
            make_df(spark, [("c", name)], VIDEOS.schema), f"{database}.video_details"
        )

    def make_landing_zone(name, rows, schema):
        make_df(spark, rows, schema).write.parquet(str(tmp_path / name))
        return Landing(str(tmp_path / name))

    create_tables(spark, database)
    load_tables("first")
    top_video_job = loading.TopVideoStream(
        spark, str(tmp_path / "top"), lambda: read_warehouse(spark, database)
    )
    first_seen_job = extraction.FirstSeenStream(
        spark, str(tmp_path / "seen"), top_video_job.warehouse
    )
    load_tables("second")
    load_tables("third")

    page = make_response(
        1,
        "video_search",
        "c",
        {"items": [make_search_hit("first"), make_search_hit("third")]},
    )
    assert collect_tuples(
        first_seen_job.run(make_landing_zone("pages", [page], RESPONSES))
    ) == [("first", "c", 1)]
    popular_videos_source = make_landing_zone(
        "lists", [("c", "v", "t", "5", None)], STAGED_POPULAR_VIDEOS
    )
    assert collect_tuples(top_video_job.run(popular_videos_source)) == [
        (1, "v", "third", "t", 5)
    ]


def test_partitioned_log_reads_few_files_as_batch_count_grows(spark, tmp_path):
    log = TimePartitionedLog(spark, str(tmp_path), "id bigint", floor(col("id") / 20))
    for batch_id in [*range(16), 15, *range(16, 50)]:
        log.append(spark.range(batch_id, batch_id + (batch_id != 7), 1, 1), batch_id)
    for before in (0, 5, 16, 50):
        assert_same_rows(
            log.read(before), [(key, key // 20) for key in range(before) if key != 7]
        )

    def list_partition_files(period, before):
        return [
            path for path in log.read(before).inputFiles() if f"period={period}" in path
        ]

    assert (
        len(list_partition_files(0, before=5)),
        len(list_partition_files(2, before=50)),
    ) == (2, 3)
