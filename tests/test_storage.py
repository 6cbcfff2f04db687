"""Test reads and writes of staged CSV, the video dataset, warehouse tables and scratch storage."""

import gzip
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, sha1

from tests.support import assert_same_rows, list_data_files, make_df, collect_tuples
from viewledger import session
from viewledger.operators.mapping import ColumnMatchError
from viewledger.plans.staging import read_staged
from viewledger.schemas import CHANNEL_ID_HEADER, CHANNELS, STAGED_CHANNEL_IDS, VIDEOS
from viewledger.sources import compaction, video_dataset
from viewledger.sources.csv_files import read_csv, write_csv
from viewledger.sources.folders import Folder, UnfinishedOutputError
from viewledger.sources.warehouse import (
    create_database,
    create_table,
    create_tables,
    read_warehouse,
    replace_rows,
)


def make_videos_df(spark, *timestamps, title="title"):
    rows = [
        ("c", f"v{index}", title, timestamp, 1)
        for index, timestamp in enumerate(timestamps)
    ]
    return make_df(spark, rows, VIDEOS.schema)


@pytest.fixture(params=["few files", "many files"])
def either_listing(request, spark):
    """Run a test twice, reading file headers and footers on the driver and then on executors."""
    threshold = "0" if request.param == "many files" else "32"
    conf = {"spark.sql.sources.parallelPartitionDiscovery.threshold": threshold}
    with session.default_settings(spark, conf):
        yield


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "🔥",
        " ",
    ]
    tokens += ["\0", "\ufeff"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4000)]
    rows = [
        *zip(texts[::2], texts[1::2]),
        (None, None),
        ("Handle", "Channel ID"),
        ("null", "\\N"),
    ]
    write_csv(
        make_df(spark, rows, STAGED_CHANNEL_IDS), str(tmp_path), CHANNEL_ID_HEADER
    )
    assert_same_rows(read_csv(spark, str(tmp_path), ["handle", "channelid"]), rows)
    headers = {file.read_text().partition("\n")[0] for file in tmp_path.glob("part*")}
    assert headers == {"Handle,Channel ID"}


@pytest.mark.parametrize("endings", [["\n"], ["\r\n"], ["\n", "\r\n"], ["\r\n", "\n"]])
def test_read_csv_preserves_quoted_text_across_line_endings(spark, tmp_path, endings):
    records = ["a,b", '"x\r\ny\nz", last ', 'plain,"ends, in\r"', "", '"\r",']
    content = "".join(map("".join, zip(records, endings * 5)))
    (tmp_path / "file.csv").write_bytes(content.encode())
    expected = [("x\r\ny\nz", " last "), ("plain", "ends, in\r"), ("\r", None)]
    assert collect_tuples(read_csv(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    "record",
    [
        'c,"open,1,2',
        'c,n,1,"2',
        'c,"a"b",1,2',
        "c,n,extra,1,2",
        "c,n,1",
        'c,"open\nc,"n",1,2',
    ],
)
def test_read_staged_fails_on_malformed_record(spark, tmp_path, record):
    # The record is intentionally malformed.
    (tmp_path / "file.csv").write_text(
        f"{','.join(CHANNELS.columns)}\n{record}\nd,m,3,4\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|unclosed quote"):
        read_staged(spark, CHANNELS, str(tmp_path)).collect()


def test_read_csv_infers_types_across_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("No.,Count\n1,2\n")
    (tmp_path / "b.csv").write_text("count,no.\nmany, 3\n")
    typed_df = read_csv(spark, str(tmp_path), infer_types=True)
    assert typed_df.dtypes == [("No.", "bigint"), ("Count", "string")]
    assert_same_rows(typed_df, [(1, "2"), (3, "many")])


@pytest.mark.usefixtures("either_listing")
def test_read_csv_maps_columns_per_file_header(spark, tmp_path):
    nested_dir = tmp_path / "older [1] 100%"
    nested_dir.mkdir()
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbfChannelID,ChannelName\r\nc1,"A, a"\r\nc2,""\r\n'
    )
    (nested_dir / "b.csv").write_text(
        'a.b,"channel_name",,n,N,Channel ID\nx, B ,1,2,3,c3'
    )
    (nested_dir / "c.csv.gz").write_bytes(
        gzip.compress(b"CHANNELNAME,CHANNELID\nC,c4\n")
    )
    (nested_dir / "empty.csv").touch()
    df = read_csv(spark, str(tmp_path), ["channelid", "channelname"])
    assert_same_rows(df, [("c1", "A, a"), ("c2", None), ("c3", " B "), ("c4", "C")])
    assert collect_tuples(
        read_csv(spark, str(nested_dir / "b.csv"), ["channelid"])
    ) == [("c3",)]


@pytest.mark.parametrize(
    ("header", "problem"),
    [("Handle,Name", "missing"), ("ChannelID,channel_id", "ambiguous")],
)
def test_read_csv_rejects_invalid_header_in_any_file(spark, tmp_path, header, problem):
    (tmp_path / "a.csv").write_text("ChannelID\nc1\n")
    (tmp_path / "b.csv").write_text(f"{header}\nx,y\n")
    with pytest.raises(ColumnMatchError, match=problem):
        read_csv(spark, str(tmp_path), ["channelid"])


def test_read_csv_rejects_uncommitted_output(spark, tmp_path):
    with pytest.raises(UnfinishedOutputError):
        read_csv(spark, str(tmp_path), ["channelid"])
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-0.csv").write_text("ChannelID\nc1\n")
    with pytest.raises(UnfinishedOutputError):
        read_csv(spark, str(tmp_path), ["channelid"])


def test_read_days_prunes_partitions_outside_range(spark, tmp_path):
    in_range = datetime(2024, 2, 9, 23, 59, 59)
    out_of_range = datetime(2024, 2, 10)
    video_dataset.write_videos(
        make_videos_df(spark, in_range, out_of_range, None), str(tmp_path)
    )
    # Intentionally corrupt file: the read fails unless this partition is pruned.
    (tmp_path / "Year=2024/Month=02/Day=10/part-broken.parquet").write_text(
        "not parquet"
    )
    df = video_dataset.read_days(
        spark, str(tmp_path), date(2023, 12, 31), date(2024, 2, 9)
    )
    assert collect_tuples(df) == [("c", "v0", "title", in_range, 1, "2024", "02", "09")]


def test_write_videos_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    with session.default_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for day in (1, 2):
            video_dataset.write_videos(
                make_videos_df(spark, datetime(2024, 1, day)), str(tmp_path)
            )
    assert [path.name for path in tmp_path.glob("*/*/Day=*")] == ["Day=02"]


def test_append_does_not_commit_files_from_aborted_write(spark, tmp_path):
    videos_df = make_videos_df(spark, datetime(2024, 1, 1))
    video_dataset.write_videos(
        videos_df, str(tmp_path / "_temporary/0/task_1_m_000000")
    )
    video_dataset.append_videos(videos_df, str(tmp_path))
    assert_same_rows(video_dataset.read_videos(spark, str(tmp_path)), videos_df)


def test_read_staged_resolves_external_parquet_columns_by_name(spark, tmp_path):
    external_df = spark.sql(
        "SELECT 'c' ChannelID, TIMESTAMP '2024-01-01T03:00:00+08:00' PublishDate,"
        " 't' Title, 'v' VideoID, 7L ViewCount, '2023' Year"
    )
    external_df.write.partitionBy("Year").parquet(str(tmp_path / "whole"))
    staged_df = read_staged(spark, VIDEOS, str(tmp_path / "whole"))
    assert collect_tuples(staged_df) == [("c", "v", "t", datetime(2023, 12, 31, 19), 7)]

    external_df.drop("ViewCount").write.parquet(str(tmp_path / "partial"))
    with pytest.raises(ColumnMatchError, match="viewcount"):
        read_staged(spark, VIDEOS, str(tmp_path / "partial"))


@pytest.mark.usefixtures("either_listing")
def test_read_staged_validates_and_maps_video_schema_per_file(spark, tmp_path):
    videos_df = make_videos_df(spark, datetime(2024, 1, 1))
    root = tmp_path / "100% [staged]"
    videos_df.write.parquet(f"{root}/usual")
    renamed_df = videos_df.toDF(
        "Channel_ID", "VideoID", "Title", "Publish_Date", "View_Count"
    )
    renamed_df.write.parquet(f"{root}/other")
    assert (
        collect_tuples(read_staged(spark, VIDEOS, str(root)))
        == collect_tuples(videos_df) * 2
    )

    invalid_dfs = {
        "missing": videos_df.drop("title"),
        "ambiguous": renamed_df.withColumn("viewcount", lit(1)),
    }
    for expected_error, df in invalid_dfs.items():
        df.write.parquet(f"{root}/zz", mode="overwrite")
        with pytest.raises(ColumnMatchError, match=expected_error):
            read_staged(spark, VIDEOS, str(root))


def test_compaction_skips_compact_partitions_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    fragmented_day = datetime(2024, 1, 1)
    compact_day = datetime(2024, 1, 2)
    for timestamps in (
        [fragmented_day] * 5 + [compact_day, None],
        [fragmented_day, None],
        [fragmented_day],
    ):
        video_dataset.append_videos(make_videos_df(spark, *timestamps), path)
    expected_rows = collect_tuples(video_dataset.read_videos(spark, path))
    compact_day_files = list_data_files(tmp_path / "Year=2024/Month=01/Day=02")

    def fail_during_rewrite(*_):
        for file in tmp_path.glob("Year=2024/Month=01/Day=01/part-*"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(compaction, "_rewrite_days", fail_during_rewrite)
        compaction.compact_videos(spark, path, rows_per_file=3)
    with pytest.raises(UnfinishedOutputError):
        video_dataset.append_videos(make_videos_df(spark, fragmented_day), path)

    files_per_run = []
    for _ in range(2):
        partition_stats_df = compaction.compact_videos(
            spark, path, rows_per_file=3
        ).select("day", "files", "row_count")
        assert_same_rows(
            partition_stats_df,
            [(fragmented_day.date(), 3, 7), (compact_day.date(), 1, 1), (None, 1, 2)],
        )
        files_per_run.append(list_data_files(tmp_path / "Year=2024"))
    assert files_per_run[0] == files_per_run[
        1
    ] and compact_day_files == list_data_files(tmp_path / "Year=2024/Month=01/Day=02")
    assert_same_rows(video_dataset.read_videos(spark, path), expected_rows)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 40_000, 1, 8).select(
        *[sha1(col("id").cast("string")).alias(name) for name in VIDEOS.widths],
        lit("2024-01-01").cast("timestamp_ntz").alias("publishdate"),
        col("id").alias("viewcount"),
    )
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"}
    with session.default_settings(spark, small_partition_conf):
        video_dataset.write_videos(skewed_df, str(tmp_path))
    assert len(list_data_files(tmp_path)) >= 4


def test_replace_days_overwrites_entire_range_and_preserves_other_partitions(
    spark, tmp_path
):
    path = str(tmp_path)
    days = [datetime(2024, 1, day) for day in (1, 2, 3, 4, 5)]
    video_dataset.write_videos(
        make_videos_df(spark, *days[:3], days[4], None, title="old"), path
    )
    out_of_range_files = {
        name
        for name in list_data_files(path)
        if "Day=02" not in name and "Day=03" not in name
    }
    for _ in range(2):
        replacement_df = make_videos_df(
            spark, days[0], days[1], days[3], None, title="new"
        )
        video_dataset.replace_days(
            replacement_df, path, date(2024, 1, 2), date(2024, 1, 4)
        )
        assert_same_rows(
            video_dataset.read_videos(spark, path).select("publishdate", "title"),
            [
                (days[0], "old"),
                (days[1], "new"),
                (days[3], "new"),
                (days[4], "old"),
                (None, "old"),
            ],
        )
    assert out_of_range_files <= list_data_files(path)


class TestWarehouse:
    OLD, NEW = [("c1", "Old", 1, 1)], [("c2", "New", 2, 2)]

    @pytest.fixture
    def table(self, spark, database):
        create_tables(spark, database)
        replace_rows(
            make_df(spark, self.OLD, CHANNELS.schema), f"{database}.channel_details"
        )
        return f"{database}.channel_details"

    def test_replace_rows_matches_columns_by_name_and_preserves_table_definition(
        self, spark, table
    ):
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('team' = 'data')")
        reordered_df = make_df(spark, self.NEW, CHANNELS.schema).select(
            *reversed(CHANNELS.columns)
        )
        assert collect_tuples(replace_rows(reordered_df, table)) == self.NEW
        ddl = spark.sql(f"SHOW CREATE TABLE {table}").first()[0]
        assert "channelname VARCHAR(255)" in ddl and "'team' = 'data'" in ddl

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        failing_df = spark.table(table).withColumn(
            "channelname", raise_error("stopped")
        )
        with pytest.raises(PySparkException):
            replace_rows(failing_df, table)
        assert collect_tuples(spark.table(table)) == self.OLD

    def test_replace_rows_can_overwrite_its_source_table(self, spark, table):
        for _ in range(3):
            replace_rows(spark.table(table).union(spark.table(table)), table)
        assert collect_tuples(spark.table(table)) == self.OLD * 8

    def test_existing_reader_keeps_snapshot_after_next_load(
        self, spark, database, table
    ):
        snapshot = read_warehouse(spark, database)
        replace_rows(make_df(spark, self.NEW, CHANNELS.schema), table)
        assert collect_tuples(snapshot.channels) == self.OLD
        assert collect_tuples(read_warehouse(spark, database).channels) == self.NEW

    def test_recreated_catalog_entry_points_to_latest_load(
        self, spark, database, table
    ):
        replace_rows(make_df(spark, self.NEW, CHANNELS.schema), table)
        spark.sql(f"DROP TABLE {table}")
        create_tables(spark, database)
        assert collect_tuples(spark.table(table)) == self.NEW

    def test_read_warehouse_detects_load_by_another_application(
        self, spark, database, table
    ):
        (file_path,) = (
            spark.table(table)
            .filter("channelid = 'c1'")
            .select("_metadata.file_path")
            .first()
        )
        active_dir = Path(file_path.removeprefix("file:")).parent
        (standby_dir,) = set(active_dir.parent.iterdir()) - {active_dir}
        make_df(spark, self.NEW, CHANNELS.schema).write.parquet(
            str(standby_dir), mode="overwrite"
        )
        assert collect_tuples(read_warehouse(spark, database).channels) == self.NEW

    def test_tables_are_stored_under_database_location_with_spaces(
        self, spark, database, tmp_path
    ):
        create_database(spark, database, str(tmp_path / "our data"))
        create_table(spark, f"{database}.channels", CHANNELS.schema)
        replace_rows(make_df(spark, self.NEW, CHANNELS.schema), f"{database}.channels")
        assert {name.split("/")[0] for name in list_data_files(tmp_path)} == {
            "our data"
        }

    def test_seed_data_is_readable_but_never_modified(self, spark, database, tmp_path):
        path = str(tmp_path / "blue")
        table = f"{database}.adopted"
        make_df(spark, self.OLD, CHANNELS.schema).write.parquet(path)
        create_table(spark, table, CHANNELS.schema, starting_rows=path)
        assert collect_tuples(spark.table(table)) == self.OLD
        for _ in range(3):
            assert (
                collect_tuples(
                    replace_rows(make_df(spark, self.NEW, CHANNELS.schema), table)
                )
                == self.NEW
            )
        assert collect_tuples(spark.read.parquet(path)) == self.OLD

    def test_externally_created_table_is_overwritten_in_place(
        self, spark, database, table
    ):
        spark.table(table).write.format("orc").saveAsTable(f"{database}.blue")
        result_df = replace_rows(
            make_df(spark, self.NEW, CHANNELS.schema), f"{database}.blue"
        )
        assert collect_tuples(result_df) == self.NEW


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file_path,) = session.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert (
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
        in file_path
    )


def test_materialized_decorator_cleans_up_intermediate_results(spark):
    @session.materialized
    def duplicate_rows(df):
        for _ in range(2):
            df = session.materialize(df.union(df))
        return df

    shared_dir = Folder(spark, session.get_shared_folder(spark))
    input_df = session.materialize(spark.range(1))
    initial_count = len(shared_dir.names())
    result_df = duplicate_rows(input_df)
    assert (result_df.count(), input_df.count(), len(shared_dir.names())) == (
        4,
        1,
        initial_count + 1,
    )
    session.release(result_df, input_df)
    assert len(shared_dir.names()) == initial_count - 1


def test_create_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        session, "SHARED_FOLDER_SETTING", "spark.a.setting.that.is.not.set"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.create_scratch_folder(spark)
