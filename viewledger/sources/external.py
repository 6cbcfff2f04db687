"""JDBC access to an external relational warehouse."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, zeroifnull

from viewledger.schemas import Table
from viewledger.session import materialize

SETTINGS_PREFIX = "spark.viewledger.jdbc."
_SQL_TYPES = {"bigint": "BIGINT", "timestamp_ntz": "TIMESTAMP"}
# Widths are in characters, but many databases measure VARCHAR in bytes or UTF-16 units.
_MAX_BYTES_PER_CHARACTER = 4
# Databases that can roll back a TRUNCATE. All others use DELETE.
_TRANSACTIONAL_TRUNCATE = ("jdbc:derby:", "jdbc:postgresql:", "jdbc:sqlserver:")


@dataclass(frozen=True)
class ExternalWarehouse:
    """A database that supports standard SQL and transactions.

    `properties` are passed to every connection and should hold any credentials. `connections` is
    the maximum number of concurrent writers.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(
        cls, spark: SparkSession, default_url: str | None = None
    ) -> "ExternalWarehouse":
        """Create an instance for the database configured by `spark.viewledger.jdbc.url`.

        Under the same prefix, `connections` sets the number of writers, and other settings, such as
        `user` and `password`, become connection properties.
        """
        properties = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = properties.pop("url", default_url)
        if not url:
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        max_connections = int(properties.pop("connections", cls.connections))
        return cls(url, properties, max_connections)

    def replace_tables(self, table_data: Sequence[tuple[Table, DataFrame]]) -> None:
        """Atomically overwrite multiple tables, creating any that do not exist.

        Spark commits JDBC writes per task, so a retried task can insert duplicate rows. Rows are
        therefore written to staging tables first, tagged with their task and attempt IDs. A single
        transaction then clears the targets and copies one attempt per task, so either all tables
        are updated or none are.
        """
        spark = table_data[0][1].sparkSession
        staging_tables = []
        with self._connection(spark) as connection:
            try:
                for table, df in table_data:
                    if not _table_exists(connection, table.name):
                        _run_transaction(connection, _create_table_sql(table))
                    staging_table = f"{table.name}_{uuid.uuid4().hex}"
                    staging_tables.append((table, staging_table))
                    row_no = monotonically_increasing_id().alias("row_no")
                    self.upload(
                        materialize(df.select(row_no, *table.columns)), staging_table
                    )
                load_sql = [self._copy_once(spark, *pair) for pair in staging_tables]
                _run_transaction(
                    connection, *[sql for statements in load_sql for sql in statements]
                )
            finally:
                for _, staging_table in staging_tables:
                    if _table_exists(connection, staging_table):
                        _run_transaction(connection, f"DROP TABLE {staging_table}")

    def upload(self, df: DataFrame, table_name: str) -> None:
        """Append `df` to a table, creating it if needed.

        `df` must have a `row_no` column. Each task commits its rows atomically.
        """

        def add_task_metadata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ctx = TaskContext.get()
            for batch in batches:
                tagged = batch.append_column(
                    "task", pa.repeat(ctx.partitionId(), len(batch))
                )
                yield tagged.append_column(
                    "attempt", pa.repeat(ctx.taskAttemptId(), len(batch))
                )

        partitioned_df = df.repartition(self.connections, "row_no").drop("row_no")
        tagged_df = partitioned_df.mapInArrow(
            add_task_metadata,
            f"{partitioned_df.schema.toDDL()}, task bigint, attempt bigint",
        )
        writer = tagged_df.write.option("batchsize", 10_000)
        writer.jdbc(self.url, table_name, "append", dict(self.properties))

    def control_totals(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return one row with a table's row count, distinct channel count and counter total."""
        totals_df = self.query(
            spark,
            "SELECT COUNT(*) AS rows_loaded, COUNT(DISTINCT channelid) AS channels,"
            f" SUM({table.counter}) AS counter_total FROM {table.name}",
        )
        metrics = [
            zeroifnull(name).cast("bigint").alias(name) for name in totals_df.columns
        ]
        return totals_df.select(lit(table.name).alias("table_name"), *metrics)

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run a query in the database and return the result with lowercase column names.

        The read uses a single connection, so use this only for aggregates and other small results.
        """
        options = {
            "url": self.url,
            "query": sql,
            "preferTimestampNTZ": True,
            **self.properties,
        }
        result_df = spark.read.format("jdbc").options(**options).load()
        return result_df.toDF(*[name.lower() for name in result_df.columns])

    def _copy_once(
        self, spark: SparkSession, table: Table, staging_table: str
    ) -> list[str]:
        """Build the SQL statements that clear the target and copy one attempt per task.

        Columns are quoted and cast because Spark creates the staging table with quoted names and
        may choose a different string type.
        """
        sql = f'SELECT MIN("attempt") AS first_attempt FROM {staging_table} GROUP BY "task"'
        attempts = ", ".join(
            str(int(attempt)) for (attempt,) in self.query(spark, sql).collect()
        )
        select_list = ", ".join(
            f'CAST("{name}" AS {sql_type})'
            for name, sql_type in _column_types(table).items()
        )
        clear_sql = (
            "TRUNCATE TABLE"
            if self.url.startswith(_TRANSACTIONAL_TRUNCATE)
            else "DELETE FROM"
        )
        insert_sql = (
            f"INSERT INTO {table.name} ({', '.join(table.columns)})"
            f' SELECT {select_list} FROM {staging_table} WHERE "attempt" IN ({attempts})'
        )
        return (
            [f"{clear_sql} {table.name}", insert_sql]
            if attempts
            else [f"{clear_sql} {table.name}"]
        )

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.close()


def _column_types(table: Table) -> dict[str, str]:
    types = {
        column.name: _SQL_TYPES.get(column.dataType.simpleString())
        for column in table.schema
    }
    for name, width in table.widths.items():
        types[name] = f"VARCHAR({width * _MAX_BYTES_PER_CHARACTER})"
    return types


def _create_table_sql(table: Table) -> str:
    column_defs = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _column_types(table).items()
    )
    return f"CREATE TABLE {table.name} ({column_defs})"


def _table_exists(connection: JavaObject, table_name: str) -> bool:
    with suppress(Py4JJavaError):
        _run_transaction(connection, f"SELECT 1 FROM {table_name} WHERE 1 = 0")
        return True
    return False


def _run_transaction(connection: JavaObject, *statements: str) -> None:
    """Execute statements in a single transaction, rolling back on failure."""
    statement = connection.createStatement()
    try:
        for sql in statements:
            statement.execute(sql)
        connection.commit()
    except Py4JJavaError:
        connection.rollback()
        raise
    finally:
        statement.close()
