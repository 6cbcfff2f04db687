"""Typed warehouse tables in the Spark catalog, with atomic blue-green overwrites.

A plain overwrite of a Parquet table deletes the old files before writing the new ones. Each table
created here therefore has two directories: data is written to the inactive one, and then the table
location is switched to it. Readers never see a partial load, a failed load changes nothing, and a
merge can read the table it overwrites. Concurrent writes to a table are not supported.
"""

import json
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from viewledger.schemas import WAREHOUSE_TABLES
from viewledger.sources.folders import Folder

_SIDES = ("blue", "green")
_BLUE_GREEN_PROPERTY = "viewledger.two_folders"
_LOAD_MARKER = "_LOAD_"
_LOAD_PROPERTY = "viewledger.load_id"


class MixedLoadError(RuntimeError):
    """The warehouse tables have different load IDs because a load is running or was interrupted."""


class Warehouse(NamedTuple):
    """DataFrames for the three warehouse tables, in the order of `schemas.WAREHOUSE_TABLES`."""

    channels: DataFrame
    videos: DataFrame
    popular: DataFrame


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at `location` or in the Spark warehouse directory."""
    location_clause = "LOCATION :location" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) {location_clause}",
        {"database": database, "location": location},
    )


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    widths: Mapping[str, int] | None = None,
    starting_rows: str | None = None,
) -> None:
    """Create the table `[database.]name` and its database if they do not exist.

    If the catalog entry was lost, as happens between applications with the in-memory catalog, the
    table is recovered from the last committed write. If `starting_rows` is set, the table instead
    points to the Parquet files at that path until its first load; they are never copied or modified.
    """
    if spark.catalog.tableExists(table):
        # Another application may have switched the table location since this session cached it.
        spark.catalog.refreshTable(table)
        return
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    column_types.update(
        {name: f"VARCHAR({width})" for name, width in (widths or {}).items()}
    )
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())

    database = table.rpartition(".")[0]
    if database and not spark.catalog.databaseExists(database):
        create_database(spark, database)
    if starting_rows:
        folder = Folder(spark, starting_rows)
    else:
        folder = max(_get_table_folders(spark, table).values(), key=Folder.committed_at)
        folder.make()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({schema_ddl}) USING parquet"
        f" LOCATION :folder TBLPROPERTIES ('{_BLUE_GREEN_PROPERTY}' = 'true')",
        {"table": table, "folder": folder.absolute()},
    )


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the database and its three tables if they do not exist."""
    for table in WAREHOUSE_TABLES:
        create_table(spark, f"{database}.{table.name}", table.schema, table.widths)


def replace_rows(rows: DataFrame, table: str, load_id: str | None = None) -> DataFrame:
    """Overwrite an existing table, preserving its definition, and return the stored rows.

    Columns are matched by name. Tables created outside this module, which may use a transactional
    format, get a regular `INSERT OVERWRITE`. A job that overwrites all three tables should pass the
    same `load_id` for each. If it is omitted, the table keeps its current load ID.
    """
    spark = rows.sparkSession
    rows = rows.select(
        *[col(name).cast(dtype) for name, dtype in spark.table(table).dtypes]
    )
    state = _get_table_state(spark, table)
    if state.made_here:
        inactive_folder = next(
            folder
            for side, folder in _get_table_folders(spark, table).items()
            if side != state.side
        )
        rows.write.parquet(inactive_folder.path, mode="overwrite")
        if load_id or state.load_id:
            inactive_folder.mark(_LOAD_MARKER + (load_id or state.load_id))
        _set_table_location(spark, table, inactive_folder)
    else:
        rows.write.insertInto(table, overwrite=True)
        if load_id:
            property_sql = f"'{_LOAD_PROPERTY}' = '{quote(load_id)}'"
            spark.sql(
                f"ALTER TABLE IDENTIFIER(?) SET TBLPROPERTIES ({property_sql})", [table]
            )
    return spark.table(table)


def read_warehouse(spark: SparkSession, database: str) -> Warehouse:
    """Return snapshots of the three tables, valid through the next load but not the one after.

    A database missing from the catalog is re-registered from its default location.
    """
    default_location = (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/{database.lower()}.db"
    )
    if not (
        spark.catalog.databaseExists(database)
        or Folder(spark, default_location).is_empty()
    ):
        create_tables(spark, database)
    table_names = [f"{database}.{table.name}" for table in WAREHOUSE_TABLES]
    for name in table_names:
        _sync_catalog(spark, name)
    return Warehouse(*[spark.table(name) for name in table_names])


def read_consistent_warehouse(spark: SparkSession, database: str) -> Warehouse:
    """Like `read_warehouse`, but raise `MixedLoadError` if the tables are from different loads."""

    def get_load_ids() -> set[str | None]:
        return {
            _get_table_state(spark, f"{database}.{table.name}").load_id
            for table in WAREHOUSE_TABLES
        }

    read_warehouse(spark, database)
    ids_before = get_load_ids()
    warehouse = read_warehouse(spark, database)
    ids_after = get_load_ids()
    if len(ids_before | ids_after) > 1:
        raise MixedLoadError(
            f"the tables of {database} are from different loads; finish the load"
        )
    return warehouse


class _TableState(NamedTuple):
    made_here: bool
    side: str
    load_id: str | None


def _get_table_state(spark: SparkSession, table: str) -> _TableState:
    (metadata_json,) = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [table]
    ).first()
    metadata = json.loads(metadata_json)
    properties = metadata.get("table_properties", {})
    location = metadata.get("location", "")
    if _BLUE_GREEN_PROPERTY not in properties:
        return _TableState(False, "", properties.get(_LOAD_PROPERTY))
    side = location.rpartition("/")[2]
    # The load ID is stored with the data files so that it survives loss of the in-memory catalog.
    file_names = (
        _get_table_folders(spark, table)[side].names() if side in _SIDES else []
    )
    load_ids = [
        name.removeprefix(_LOAD_MARKER)
        for name in file_names
        if name.startswith(_LOAD_MARKER)
    ]
    return _TableState(True, side, load_ids[0] if load_ids else None)


def _sync_catalog(spark: SparkSession, table: str) -> None:
    """Pick up loads committed by other applications, which an in-memory catalog does not track."""
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        folders = _get_table_folders(spark, table)
        commit_times = {side: folder.committed_at() for side, folder in folders.items()}
        latest_side = max(commit_times, key=commit_times.get)
        if commit_times[latest_side] > commit_times.get(
            _get_table_state(spark, table).side, commit_times[latest_side]
        ):
            _set_table_location(spark, table, folders[latest_side])
    spark.catalog.refreshTable(table)


def _set_table_location(spark: SparkSession, table: str, folder: Folder) -> None:
    spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table, folder.path])


def _get_table_folders(spark: SparkSession, table: str) -> dict[str, Folder]:
    """Return the table's blue and green directories under its database location."""
    database, _, name = table.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return {
        side: Folder(spark, f"{unquote(database_uri)}/{name.lower()}/{side}")
        for side in _SIDES
    }
