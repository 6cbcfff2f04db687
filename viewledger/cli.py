"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Each job's options are generated from its function signature, so the two stay in sync. Cluster
settings come from `spark-submit` or `spark-defaults.conf`.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewledger.plans import cleanup, daily, extract, load, publish, requests, upkeep
from viewledger.queries.catalog import get_all_queries
from viewledger.sources.compaction import compact_videos
from viewledger.sources.external import ExternalWarehouse
from viewledger.sources.landing import FORMATS, Landing
from viewledger.sources.warehouse import create_tables, read_warehouse
from viewledger.streaming import extraction, loading, monitors

log = logging.getLogger(__name__)

EXIT_UNHEALTHY_CRAWL = 3

_JOBS = (
    daily.refresh_warehouse,
    daily.run_extractions,
    daily.run_loads,
    publish.publish_reports,
    extract.stage_channel_ids,
    extract.stage_channels,
    extract.stage_videos,
    extract.stage_popular_videos,
    create_tables,
    load.load_channels,
    load.load_videos,
    load.load_popular_videos,
    load.load_external,
    upkeep.upsert_videos,
    upkeep.backfill_days,
    upkeep.append_new_videos,
    upkeep.record_channel_snapshot,
    compact_videos,
    cleanup.enforce_keys,
    cleanup.purge_removed,
    requests.plan_refresh,
)

_STREAMS = {
    "channels": extraction.ChannelStream,
    "videos": extraction.VideoStream,
    "first-seen": extraction.FirstSeenStream,
    "response-health": monitors.ResponseHealthStream,
    "quota-outages": monitors.QuotaOutageStream,
    "unrecovered-failures": monitors.UnrecoveredFailureStream,
    "video-load": loading.VideoLoadStream,
    "monthly-uploads": loading.MonthlyUploadStream,
    "top-videos": loading.TopVideoStream,
}

_HELP = {
    "handles": "text file with one channel handle per line",
    "responses": "folder of landed API responses",
    "channel_list": "CSV file or folder with a channel id column",
    "staging_root": "folder that holds the four staged outputs",
    "staged": "staged file or folder to read",
    "output": "folder to overwrite",
    "database": "catalog database of the three warehouse tables",
    "table": "catalog table to write, as [database.]name",
    "channels": "catalog table that holds the snapshot",
    "snapshot": "number of the snapshot",
    "dataset": "video dataset in folders by publish day",
    "run_folder": "folder of this run's own; reuse it only to restart the run",
    "run_id": "name of this run; a restart with the same name skips finished steps",
    "start": "first day, as yyyy-mm-dd",
    "end": "last day, as yyyy-mm-dd",
    "as_of": "day from which complete months are counted back; today if left out",
    "max_videos": "newest videos to keep per channel, or 'all', which is the default",
    "decode_titles": "decode HTML entities in titles",
    "rows_per_file": "most rows in one file (default: %(default)s)",
    "target_database": "catalog database in which to rebuild the tables",
    "quarantine": "folder to overwrite with the rows that are left out",
    "key_slots": "numbers of the API keys, separated by commas",
    "request_size": "most video ids in one request (default: %(default)s)",
    "daily_requests": "requests that a key may send per day (default: %(default)s)",
}

_PARSERS: dict[str, Callable[[str], object]] = {
    "start": date.fromisoformat,
    "end": date.fromisoformat,
    "as_of": date.fromisoformat,
    **dict.fromkeys(
        ["snapshot", "rows_per_file", "request_size", "daily_requests"], int
    ),
    "key_slots": lambda text: [int(slot) for slot in text.split(",")],
    "max_videos": lambda text: None if text == "all" else int(text),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    run = options.pop("run")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewledger").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"viewledger {command}").getOrCreate()
    try:
        result = run(spark, **options)
    except daily.UnfitCrawlError as exc:
        log.error("%s", exc)
        return EXIT_UNHEALTHY_CRAWL
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to its handler."""
    parser = argparse.ArgumentParser(
        "viewledger", description="Video-channel analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job in _JOBS:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), **_help_kwargs(job)
        )
        command.set_defaults(run=partial(_run_job, job))
        for parameter in inspect.signature(job).parameters.values():
            _add_option(command, parameter)

    stream_parser = commands.add_parser("stream", help="Run a streaming job.")
    subparsers = stream_parser.add_subparsers(required=True, metavar="job")
    for name, job in _STREAMS.items():
        command = subparsers.add_parser(name, **_help_kwargs(job))
        command.set_defaults(run=partial(_run_stream, job))
        command.add_argument(
            "--source", required=True, help="folder in which files land"
        )
        command.add_argument("--source-format", choices=FORMATS, default="parquet")
        command.add_argument(
            "--root", required=True, help="folder for checkpoint and result"
        )
        command.add_argument(
            "--every", help="keep watching at this interval, such as '1 minute'"
        )
        if "warehouse" in inspect.signature(job).parameters:
            command.add_argument("--database", required=True, help=_HELP["database"])

    query_parser = commands.add_parser(
        "query", help="Run a ready-made query on an export."
    )
    subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in get_all_queries().items():
        command = subparsers.add_parser(name, **_help_kwargs(query))
        command.set_defaults(run=partial(_run_query, query))
        command.add_argument(
            "--export", required=True, help="folder of <dataset>.parquet tables"
        )
        command.add_argument(
            "--output", help="write the result here as Parquet, not to the screen"
        )
    return parser


def _help_kwargs(func: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(func)
    return {"help": docstring.splitlines()[0], "description": docstring}


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    if name in ("spark", "target"):
        return
    flag = f"--{name.replace('_', '-')}"
    if default is False:
        command.add_argument(flag, action="store_true", help=_HELP[name])
    else:
        kwargs = (
            {"required": True} if default is parameter.empty else {"default": default}
        )
        command.add_argument(
            flag, type=_PARSERS.get(name, str), help=_HELP[name], **kwargs
        )
    if name == "responses":
        command.add_argument("--responses-format", choices=FORMATS, default="parquet")


def _run_job(job: Callable, spark: SparkSession, **options: object) -> object:
    """Resolve path and table options to their data sources, then run the job."""
    if "responses" in options:
        options["responses"] = Landing(
            options["responses"], options.pop("responses_format")
        )
    if "handles" in options:
        options["handles"] = spark.read.text(options["handles"]).toDF("handle")
    if "channels" in options:
        options["channels"] = spark.table(options["channels"])
    if "target" in inspect.signature(job).parameters:
        options["target"] = ExternalWarehouse.from_session(spark)
    return job(spark, **options)


def _run_stream(
    job: Callable,
    spark: SparkSession,
    source: str,
    source_format: str,
    root: str,
    every: str | None,
    database: str | None = None,
) -> DataFrame:
    warehouse_args = [partial(read_warehouse, spark, database)] if database else []
    return job(spark, root, *warehouse_args).run(Landing(source, source_format), every)


def _run_query(
    query: Callable, spark: SparkSession, export: str, output: str | None
) -> DataFrame | None:
    result = query(spark, export)
    if output is None:
        return result
    result.write.parquet(output)
    return None
