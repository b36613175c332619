"""Write tables to a relational database over JDBC, and read them back."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import unquote, urlsplit, urlunsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from tallyworks.errors import ConfigError, StoreError
from tallyworks.session import is_local_mode, shared_folder

URL_SETTING = "spark.tallyworks.database.url"
CONNECTIONS_SETTING = "spark.tallyworks.database.connections"

_LOAD_ATTEMPTS = 3
# String columns use the smallest of these VARCHAR lengths that fits. Spark's default, a CLOB, is
# used only for longer values, because databases can't compare or index CLOBs.
_TEXT_LENGTHS = (1_000, 32_000)

# Disable the log file in the working directory and the disk sync on every commit.
_TEMP_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.system.durability": "test",
}


class ViewCreationError(StoreError):
    """Raised when the database fails to create a view."""

    def __init__(self, view: str, reason: str):
        super().__init__(f"The database refuses the view {view}: {reason}")
        self.view = view


@dataclass(frozen=True)
class Database:
    """A JDBC target. The URL and properties may contain a password and are never printed."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def at(cls, url: str) -> Database:
        """Build a target from a JDBC URL or a URL like ``postgresql://user:password@host/name``."""
        if url.startswith("jdbc:"):
            return cls(url)
        parts = urlsplit(url)
        if not parts.scheme or not parts.hostname:
            raise ConfigError("A database URL must start with jdbc: or name a host")
        credentials = {"user": parts.username, "password": parts.password}
        host = parts.netloc.rpartition("@")[2]
        address = urlunsplit(
            (parts.scheme.partition("+")[0], host, parts.path, parts.query, "")
        )
        return cls(
            f"jdbc:{address}",
            {key: unquote(value) for key, value in credentials.items() if value},
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or replace one table."""
        self.stage(df.sparkSession, {table: df})
        self.swap(df.sparkSession, [table])

    def stage(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        """Load each DataFrame into ``<name>_staged``, leaving the live table untouched."""
        with self._connect(spark) as connection:
            # Match the database's identifier case so that column names don't need quoting.
            normalize_case = (
                str.upper
                if connection.getMetaData().storesUpperCaseIdentifiers()
                else str
            )
            for name, df in tables.items():
                self._load(f"{name}_staged", df.toDF(*map(normalize_case, df.columns)))
                if "id" in df.columns:
                    index_name = f"{name}_{uuid.uuid4().hex[:12]}"
                    _execute(
                        connection, f"CREATE INDEX {index_name} ON {name}_staged (id)"
                    )
                connection.commit()

    def swap(
        self,
        spark: SparkSession,
        tables: Collection[str],
        views: Mapping[str, str] | None = None,
        obsolete: Collection[str] = (),
    ) -> None:
        """Promote staged ``tables``, create ``views`` and drop ``obsolete`` tables and views.

        This runs in one transaction, so it is atomic on databases with transactional DDL, such as
        Derby and PostgreSQL. List each view after the views it depends on.
        """
        views = views or {}
        with self._connect(spark) as connection:
            existing = _get_table_types(connection)
            to_drop = dict.fromkeys(map(str.lower, [*obsolete, *views, *tables]))
            for table_type in ("VIEW", "TABLE"):
                for name in reversed(to_drop):
                    if existing.get(name) == table_type:
                        _execute(connection, f"DROP {table_type} {name}")
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self._is_derby
                else "ALTER TABLE {} RENAME TO {}"
            )
            for name in tables:
                _execute(connection, rename_sql.format(f"{name}_staged", name))
            for name, sql in views.items():
                try:
                    _execute(connection, f"CREATE VIEW {name} AS {sql}")
                except StoreError as error:
                    raise ViewCreationError(name, str(error)) from error
            connection.commit()

    def execute(self, spark: SparkSession, sql: str) -> None:
        """Run one statement that returns no rows."""
        with self._connect(spark) as connection:
            _execute(connection, sql)
            connection.commit()

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database. Intended for small result sets."""
        return self.read(spark, f"({sql}) answer")

    def read(
        self, spark: SparkSession, table: str, split_on: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel if ``split_on`` names an integer partition column."""
        reader = spark.read.options(fetchsize=10_000)
        if split_on:
            bounds_sql = (
                f"SELECT MIN({split_on}) AS low, MAX({split_on}) AS high FROM {table}"
            )
            low, high = self.query(spark, bounds_sql).first()
            if low is not None:
                reader = reader.options(
                    partitionColumn=split_on,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.connections,
                )
        df = reader.jdbc(self.url, table, properties=dict(self.properties))
        return df.toDF(*map(str.lower, df.columns))

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _load(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, sizing string columns to fit their longest values."""
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        length_aggs = (
            coalesce(F.max(octet_length(name)), lit(0)) for name in string_columns
        )
        expected_count, *max_lengths = df.agg(count("*"), *length_aggs).first()
        column_types = {
            name: f"VARCHAR({min(size for size in _TEXT_LENGTHS if size >= length)})"
            for name, length in zip(string_columns, max_lengths)
            if length <= _TEXT_LENGTHS[-1]
        }
        if not (column_types and self._is_derby):
            self._write(table, df, expected_count, column_types)
            return
        # Spark binds null strings as CLOBs on Derby, which VARCHAR columns reject.
        self._write(f"{table}_raw", df, expected_count, {})
        self._write(table, df.limit(0), 0, column_types)
        select_list = ", ".join(
            f"CAST({x} AS {column_types[x]})" if x in column_types else x
            for x in df.columns
        )
        self.execute(
            df.sparkSession,
            f"INSERT INTO {table} SELECT {select_list} FROM {table}_raw",
        )
        self.execute(df.sparkSession, f"DROP TABLE {table}_raw")

    def _write(
        self,
        table: str,
        df: DataFrame,
        expected_count: int,
        column_types: Mapping[str, str],
    ) -> None:
        """Write ``df`` over parallel connections and validate the row count.

        Each task commits independently, so one that fails just after committing is retried and
        duplicates its rows. The whole write is therefore retried if the row count doesn't match.
        """
        # Without the shuffle, upstream computation would also be limited to these few tasks.
        writer = df.repartition(self.connections).write.options(batchsize=10_000)
        if column_types:
            column_ddl = ", ".join(
                f"`{name}` {sql_type}" for name, sql_type in column_types.items()
            )
            writer = writer.options(createTableColumnTypes=column_ddl)
        for _ in range(_LOAD_ATTEMPTS):
            writer.jdbc(self.url, table, "overwrite", dict(self.properties))
            actual_count = self.query(
                df.sparkSession, f"SELECT COUNT(*) AS n FROM {table}"
            ).first()[0]
            if actual_count == expected_count:
                return
        raise StoreError(
            f"Database table {table} holds {actual_count} rows instead of {expected_count}"
        )

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC connection, rolling back uncommitted changes on exit."""
        jdbc_properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        try:
            connection = spark._jvm.java.sql.DriverManager.getConnection(
                self.url, jdbc_properties
            )
        except Py4JJavaError as error:
            # Report only the SQL state, because the original message may leak the URL.
            sql_state = error.java_exception.getSQLState()
            raise StoreError(
                f"Can't connect to the database: SQL state {sql_state}"
            ) from None
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _execute(connection: JavaObject, sql: str) -> None:
    statement = connection.createStatement()
    try:
        statement.execute(sql)
    except Py4JJavaError as error:
        raise StoreError(error.java_exception.getMessage()) from error
    finally:
        statement.close()


def _get_table_types(connection: JavaObject) -> dict[str, str]:
    """Map each lowercase table name in the connection's schema to its type, TABLE or VIEW."""
    result_set = connection.getMetaData().getTables(
        None, connection.getSchema(), "%", None
    )
    table_types = {}
    while result_set.next():
        table_types[result_set.getString("TABLE_NAME").lower()] = result_set.getString(
            "TABLE_TYPE"
        )
    result_set.close()
    return table_types


def open_database(spark: SparkSession, url: str | None = None) -> Database:
    """Return the database at ``url``, defaulting to ``spark.tallyworks.database.url``.

    If neither is set, a local session gets a temporary Derby database in its scratch space.
    Derby ships with Spark and runs embedded, so other processes can't access it.
    ``spark.tallyworks.database.connections`` sets the number of connections per read or write.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    connections = int(spark.conf.get(CONNECTIONS_SETTING, "0"))
    if url:
        return replace(
            Database.at(url), connections=connections or Database.connections
        )
    if not is_local_mode(spark):
        raise ConfigError(f"Give a JDBC URL, or set {URL_SETTING}")
    for name, value in _TEMP_DERBY_PROPERTIES.items():
        spark._jvm.System.setProperty(name, value)
    folder = f"{urlsplit(shared_folder(spark)).path}/derby-{spark.sparkContext.applicationId}"
    return Database(f"jdbc:derby:{folder};create=true", connections=connections or 2)
