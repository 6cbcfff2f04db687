"""End-to-end CLI tests, from a handle list and JSON Lines responses to published reports.

The crawl data is synthetic.
"""

import json

import pytest

from tests.support import make_response, make_small_crawl, collect_tuples
from viewledger.cli import EXIT_UNHEALTHY_CRAWL, main
from viewledger.schemas import RESPONSES

DATE_ARGS = ["--start=2023-08-11", "--end=2024-08-10"]


def write_landing_files(landing_dir, file_stem, rows):
    """Write responses as JSON Lines, partitioned by `kind`."""
    for row in rows:
        record = dict(zip(RESPONSES.fieldNames(), row))
        partition_dir = landing_dir / f"kind={record.pop('kind')}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        with open(partition_dir / f"{file_stem}.json", "a") as output_file:
            print(
                json.dumps(record, default=lambda timestamp: timestamp.isoformat()),
                file=output_file,
            )


def test_publishes_reports_from_raw_responses(spark, tmp_path, database, capsys):
    (tmp_path / "handles.txt").write_text("one\ndead\n")
    write_landing_files(tmp_path / "landed", "first", make_small_crawl())
    refresh_args = [
        "refresh-warehouse",
        f"--handles={tmp_path}/handles.txt",
        f"--responses={tmp_path}/landed",
        "--responses-format=json",
        f"--staging-root={tmp_path}/staging area",
        f"--database={database}",
        *DATE_ARGS,
    ]
    assert main([*refresh_args, "--max-videos=2"]) == 0
    write_landing_files(
        tmp_path / "landed",
        "second",
        [make_response(99, "popular_stats", "c1", None, status=500)],
    )
    assert main([*refresh_args, "--max-videos=all"]) == EXIT_UNHEALTHY_CRAWL

    publish_args = [
        "publish-reports",
        f"--database={database}",
        f"--output={tmp_path}/out",
        *DATE_ARGS,
    ]
    assert main(publish_args) == 0
    assert "report_top_videos" in capsys.readouterr().out
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/report_average_views")
    ) == [("One", 2.5)]

    source_args = [
        f"--source={tmp_path}/staging area/popular_video_details",
        "--source-format=csv",
    ]
    stream_args = [
        "stream",
        "top-videos",
        f"--root={tmp_path}/top",
        f"--database={database}",
    ]
    assert main([*stream_args, *source_args]) == 0
    assert "A &amp; B" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_stream_reads_partitioned_json_lines(tmp_path, capsys):
    write_landing_files(tmp_path / "landed", "first", make_small_crawl())
    source_args = [f"--source={tmp_path}/landed", "--source-format=json"]
    assert (
        main(["stream", "response-health", f"--root={tmp_path}/job", *source_args]) == 0
    )
    assert "|2024-08-26 00:00:00|   video_stats|        3|" in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, small_export, tmp_path):
    options = [f"--export={small_export}", f"--output={tmp_path}/top"]
    assert main(["query", "report_top_videos", *options]) == 0
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10


@pytest.mark.parametrize(
    "command", [[], ["query"], ["stream"], ["stage-videos"], ["load-external"]]
)
def test_help_is_available_without_spark(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: viewledger" in capsys.readouterr().out
