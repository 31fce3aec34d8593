"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import or_empty
from millrace.sources.tables import Table

URL_SETTING = "spark.millrace.jdbc.url"
_PROPERTY_SETTINGS = {
    "user": "spark.millrace.jdbc.user",
    "password": "spark.millrace.jdbc.password",
}

# An additional output for each batch, called with a target name, the source table and the rows.
Sink = Callable[[str, Table, DataFrame], None]
SinkName = Literal["database"]

_JDBC_BATCH_SIZE = 10_000
_ROW_NO_DDL = "row_no BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY"

# Maps Spark primitive types to standard SQL types. There is no standard type for unbounded strings.
_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, credentials and the maximum connections per job."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a `Database` from the session's `spark.millrace.jdbc.*` settings."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise ValueError(f"set {URL_SETTING} to the database's JDBC address")
        properties = {
            name: spark.conf.get(key, None) for name, key in _PROPERTY_SETTINGS.items()
        }
        return cls(
            url,
            {name: value for name, value in properties.items() if value is not None},
        )

    @property
    def options(self) -> dict[str, str]:
        return {"url": self.url, **self.properties}

    @property
    def text_type(self) -> str:
        """The largest SQL string type that supports comparisons."""
        return "VARCHAR(32672)" if self.url.startswith("jdbc:derby:") else "TEXT"

    @property
    def long_text_type(self) -> str:
        """The SQL type for unbounded strings."""
        return "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT"

    def copy(self, name: str, table: Table, df: DataFrame) -> None:
        """Insert rows with new keys into the database table `name`. Implements `Sink`."""
        DatabaseTable.like(table, self, name).export(df)

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run a query in the database and read the result over a single connection."""
        return spark.read.format("jdbc").options(**self.options, query=sql).load()

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator:
        """Open a JDBC connection for statements that Spark's writer cannot issue."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            yield connection


@dataclass(frozen=True)
class DatabaseTable:
    """A table with a primary key. `columns` uses database types; reads are partitioned on `time`."""

    database: Database
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    time: str

    @classmethod
    def like(cls, table: Table, database: Database, name: str) -> DatabaseTable:
        """Derive a table definition from a time-partitioned `Table`. Arrays are stored as JSON."""
        columns = {
            column: (
                f"{_SQL_TYPES.get(data_type, database.text_type)} NOT NULL"
                if column in table.key
                else _SQL_TYPES.get(data_type, database.long_text_type)
            )
            for column, data_type in table.columns.items()
        }
        return cls(database, name, columns, table.key, table.layout.source)

    def create(self, spark: SparkSession) -> None:
        """Create the table if it does not exist."""
        with self.database.connect(spark) as connection:
            if not self._exists(connection):
                body = f"{_format_column_definitions(self.columns)}, PRIMARY KEY ({_format_column_names(self.key)})"
                _execute(connection, f"CREATE TABLE {self.name} ({body})")

    def insert_new(self, df: DataFrame) -> None:
        """Atomically insert rows whose keys are not already in the table.

        Executors write to a staging table, where task retries may create duplicates. After
        deduplicating by key and removing existing keys, a single INSERT loads the remaining rows.
        """
        staging_table = f"{self.name}_load_{uuid.uuid4().hex[:12]}"
        staging_df, columns, select_exprs = self._staged(df)
        join_condition = " AND ".join(f't."{name}" = s."{name}"' for name in self.key)
        with self.database.connect(df.sparkSession) as connection:
            _execute(
                connection,
                f"CREATE TABLE {staging_table} ({_format_column_definitions(columns)}, {_ROW_NO_DDL})",
            )
            try:
                staging_df.write.format("jdbc").mode("append").options(
                    **self.database.options,
                    dbtable=staging_table,
                    numPartitions=self.database.connections,
                    batchsize=_JDBC_BATCH_SIZE,
                ).save()
                delete_prefix = (
                    f"DELETE FROM {staging_table} s WHERE EXISTS (SELECT 1 FROM"
                )
                for statement in (
                    f"CREATE INDEX {staging_table}_key ON {staging_table} ({_format_column_names(self.key)}, row_no)",
                    f"{delete_prefix} {staging_table} t WHERE {join_condition} AND t.row_no < s.row_no)",
                    f"{delete_prefix} {self.name} t WHERE {join_condition})",
                    f"INSERT INTO {self.name} ({_format_column_names(self.columns)}) "
                    f"SELECT {', '.join(select_exprs)} FROM {staging_table}",
                ):
                    _execute(connection, statement)
            finally:
                _execute(connection, f"DROP TABLE {staging_table}")

    def export(self, df: DataFrame) -> None:
        """Create the table if it does not exist and insert rows with new keys."""
        self.create(df.sparkSession)
        self.insert_new(df)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in parallel by time range. Filters are pushed down to the database."""
        bounds_query = f'SELECT MIN("{self.time}") AS lo, MAX("{self.time}") AS hi FROM {self.name}'
        lower_bound, upper_bound = self.database.query(spark, bounds_query).first()
        reader = spark.read.format("jdbc").options(
            **self.database.options, dbtable=self.name, fetchsize=_JDBC_BATCH_SIZE
        )
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=self.time,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=self.database.connections,
            )
        return reader.load()

    def _staged(self, df: DataFrame) -> tuple[DataFrame, dict[str, str], list[str]]:
        """Return the staging rows, their schema and SQL expressions restoring the original values.

        Spark binds null strings with its own JDBC text type, which Derby rejects for VARCHAR
        columns. Nulls are therefore encoded as an empty string plus a boolean flag column.
        """
        json_columns = {
            name: F.to_json(name)
            for name, data_type in df.dtypes
            if data_type.startswith("array")
        }
        staging_df = df.withColumns(json_columns).select(*self.columns)
        columns, select_exprs = dict(self.columns), []
        for name, data_type in self.columns.items():
            if not data_type.startswith("VARCHAR"):
                select_exprs.append(f'"{name}"')
                continue
            flag = f"{name}_is_set"
            columns[flag] = "BOOLEAN"
            staging_df = staging_df.withColumns(
                {flag: F.col(name).isNotNull(), name: or_empty(name)}
            )
            select_exprs.append(f'CASE WHEN "{flag}" THEN "{name}" END')
        return staging_df, columns, select_exprs

    def _exists(self, connection) -> bool:
        metadata = connection.getMetaData()
        name = self.name.upper() if metadata.storesUpperCaseIdentifiers() else self.name
        with closing(
            metadata.getTables(None, connection.getSchema(), name, None)
        ) as result_set:
            return result_set.next()


def open_sink(spark: SparkSession, name: SinkName | None) -> Sink | None:
    """Return the sink selected on the command line, failing fast if it is not configured."""
    return Database.from_settings(spark).copy if name else None


def _format_column_definitions(columns: Mapping[str, str]) -> str:
    return ", ".join(f'"{name}" {data_type}' for name, data_type in columns.items())


def _format_column_names(columns: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _execute(connection, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.executeUpdate(sql)
