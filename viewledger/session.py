"""Spark session helpers for configuration, size estimates and shared scratch storage.

The library works with any session: results do not depend on its time zone or ANSI mode.
"""

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from importlib import resources
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from viewledger.sources.folders import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_ROW_GROUP_BYTES = 128 << 20
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_LIBRARY_ARCHIVE = "viewledger-library.zip"
_scratch_tables: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
_current_call_tables: ContextVar[list[DataFrame]] = ContextVar("tables_of_call")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark puts the size of `rows` within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files across all cores before expensive per-row work.

    A small Parquet file often has a single row group, which only one task can read. Larger or
    streaming DataFrames are returned unchanged.
    """
    if df.isStreaming or _estimated_bytes(df) > _ROW_GROUP_BYTES:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df


def coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to about one row group per partition, but not below the number of cores.

    Use this for work that is more efficient in longer tasks. It does not trigger a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        min(max(num_cores, _estimated_bytes(df) // _ROW_GROUP_BYTES), 2**31 - 1)
    )


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then uses the temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return (folder or tempfile.gettempdir()).rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted on application exit."""
    return ScratchFolder(spark, get_shared_folder(spark)).path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table in the shared folder and read it back.

    The data survives executor loss. Unlike a checkpoint, a table also supports column pruning and
    gives Spark accurate size statistics, so estimation errors do not compound across iterations.
    Spark cleans up the upstream shuffle files as soon as the table is written.
    """
    spark = df.sparkSession
    folder = ScratchFolder(spark, get_shared_folder(spark))
    with default_settings(spark, _FREE_SHUFFLE_FILES):
        df.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _scratch_tables[materialized_df] = folder
    _current_call_tables.get([]).append(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `materialize`. They must no longer be in use."""
    for table in tables:
        _scratch_tables.pop(table).remove()


def materialized(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and release its intermediate tables."""

    @wraps(build)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        intermediate_tables: list[DataFrame] = []
        token = _current_call_tables.set(intermediate_tables)
        try:
            df = build(*args, **kwargs)
        finally:
            _current_call_tables.reset(token)
        result_df = materialize(df)
        release(*[table for table in intermediate_tables if table in _scratch_tables])
        return result_df

    return wrapper


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to Python workers so it need not be installed on executors."""
    sc = spark.sparkContext
    if any(name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        entries = [(__package__, resources.files(__package__))]
        for name, entry in entries:
            if entry.is_dir():
                entries += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    folder = ScratchFolder(spark, get_shared_folder(spark))
    folder.write(_LIBRARY_ARCHIVE, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.absolute()}/{_LIBRARY_ARCHIVE}".replace(" ", "%20"))
