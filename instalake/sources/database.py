"""Tables in a relational database, read and written in parallel over JDBC."""

import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from instalake.session import is_local
from instalake.sources.filesystem import Folder
from instalake.sources.tables import column_names, empty_dataframe
from instalake.workspace import new_scratch_path

SETTINGS_PREFIX = "spark.instalake.jdbc."
URL_SETTING = f"{SETTINGS_PREFIX}url"
DEFAULT_CONNECTIONS = 8


class NoDatabaseError(RuntimeError):
    """Raised when an operation requires a database but none is configured."""


@dataclass(frozen=True)
class Database:
    """Connection settings. `properties` holds credentials, the `driver` class and any other JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    def options(self) -> dict[str, str]:
        tuning = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            "fetchsize": "10000",
        }
        return {
            "url": self.url,
            "preferTimestampNTZ": "true",
            **tuning,
            **self.properties,
        }

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Callable[..., int]]:
        """Yield a function that executes SQL and returns the affected row count. All statements commit atomically."""
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)

        def execute(sql: str, *parameters: str) -> int:
            statement = connection.prepareStatement(sql)
            for index, value in enumerate(parameters, 1):
                statement.setString(index, value)
            return statement.executeUpdate()

        try:
            connection.setAutoCommit(False)
            yield execute
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def configured_database(spark: SparkSession) -> Database:
    """Build a `Database` from the `spark.instalake.jdbc.*` settings: `url`, `connections` and any JDBC option."""
    names = (name for name in spark.conf.getAll if name.startswith(SETTINGS_PREFIX))
    options = {
        name.removeprefix(SETTINGS_PREFIX): spark.conf.get(name) for name in names
    }
    url = options.pop("url", None)
    connections = int(options.pop("connections", DEFAULT_CONNECTIONS))
    if not url:
        raise NoDatabaseError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    return Database(url, options, connections)


def embedded_database(spark: SparkSession) -> Database:
    """Return a new, empty in-process Derby database for a local session. It needs no server and opens no port."""
    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    location = urlsplit(Folder(spark, new_scratch_path(spark, "database")).uri())
    storage = "directory" if location.scheme == "file" else "memory"
    return Database(f"jdbc:derby:{storage}:{unquote(location.path)};create=true")


class DatabaseTable:
    """A JDBC-backed `AppendTable` that also supports overwrites.

    Tasks write to a staging table, which is then copied into or swapped with the target in a single transaction.
    Readers therefore never see a partial write, and task retries and replayed loads do not create duplicates.

    Reads are range-partitioned across connections by quantiles of the first column, which must be an integer.
    `column_types`, such as 'phone VARCHAR(10)', overrides the default types when the table is created.
    """

    STAGING_ATTEMPTS = 3

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: str,
        column_types: str = "",
    ):
        if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", name, re.ASCII):
            raise ValueError(f"not a plain table name: {name!r}")
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self.column_types = column_types

    def create(self) -> None:
        self._create(self.name, self.schema, self.column_types)

    def read(self) -> DataFrame:
        options = self.database.options()
        df = self.spark.read.jdbc(
            self.database.url, self.name, predicates=self._ranges(), properties=options
        )
        return df.to(StructType.fromDDL(self.schema))

    def highest(self, column: str) -> int | None:
        return self._value_of(f'SELECT MAX("{column}") AS highest FROM {self.name}')

    def first_in_load(self, load_id: str) -> int | None:
        loads = (
            self.spark.read.format("jdbc")
            .options(**self.database.options(), dbtable=self._ledger())
            .load()
        )
        return (
            loads.where(loads["load_id"] == load_id).select("first_value").first()
            or [None]
        )[0]

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return self._value_of(f"SELECT COUNT(*) AS total FROM {self.name}")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, creating the table if needed.

        The staging table is swapped in, so each row is written once; as with Spark's overwrite, indexes and grants
        are not preserved. A table with `column_types` keeps its definition instead, and the rows are copied.
        """
        with self._staged(df) as staging_table, self.database.transaction(
            self.spark
        ) as execute:
            if self.column_types:
                execute(f"DELETE FROM {self.name}")
                execute(self._copy_from(staging_table))
            else:
                for old, new in (
                    (self.name, f"{staging_table}_"),
                    (staging_table, self.name),
                    (f"{staging_table}_", staging_table),
                ):
                    execute(self._renaming(old, new))

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        loads_table = load_id and self._ledger()
        with self._staged(df) as staging_table, self.database.transaction(
            self.spark
        ) as execute:
            if load_id:
                if execute(
                    f'UPDATE {loads_table} SET "load_id" = "load_id" WHERE "load_id" = ?',
                    load_id,
                ):
                    return
                select_list = (
                    f'CAST(? AS VARCHAR(255)), MIN("{column_names(self.schema)[0]}")'
                )
                execute(
                    f"INSERT INTO {loads_table} SELECT {select_list} FROM {staging_table}",
                    load_id,
                )
            execute(self._copy_from(staging_table))

    def _ledger(self) -> str:
        self._create(
            f"{self.name}_loads",
            "load_id string, first_value bigint",
            "load_id VARCHAR(255)",
        )
        return f"{self.name}_loads"

    def _copy_from(self, staging_table: str) -> str:
        columns = ", ".join(f'"{name}"' for name in column_names(self.schema))
        return (
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
        )

    def _renaming(self, old: str, new: str) -> str:
        is_derby = self.database.url.startswith("jdbc:derby:")
        new = new.rpartition(".")[2]
        return (
            f"RENAME TABLE {old} TO {new}"
            if is_derby
            else f"ALTER TABLE {old} RENAME TO {new}"
        )

    def _ranges(self) -> list[str]:
        """Build predicates for roughly equal partitions, using a log-scale histogram of fewer than 3,000 bins."""
        key = f'"{column_names(self.schema)[0]}"'
        min_key = self._value_of(f"SELECT MIN({key}) AS lowest FROM {self.name}") or 0
        bin_expr = (
            f"FLOOR(64 * LN(ABS(CAST({key} AS DOUBLE PRECISION) - ({min_key})) + 1))"
        )
        bin_sql = f"SELECT {key} AS id, {bin_expr} AS band FROM {self.name} WHERE {key} IS NOT NULL"
        bins = sorted(
            self._query(
                f"SELECT MIN(id) AS low, COUNT(*) AS n FROM ({bin_sql}) b GROUP BY band"
            ).collect()
        )
        target_size = sum(size for _, size in bins) / self.database.connections
        cumulative_size = 0
        bounds = []
        for low, size in bins:
            if cumulative_size >= target_size * (len(bounds) + 1):
                bounds.append(low)
            cumulative_size += size
        if not bounds:
            return ["1 = 1"]
        inner_predicates = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        )
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a new staging table and yield its name. On exit, drop whichever table has that name."""
        self.create()
        df = df.to(StructType.fromDDL(self.schema))
        expected_count = df.count()
        for _ in range(self.STAGING_ATTEMPTS):
            staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
            self._create(staging_table, self.schema)
            try:
                self._save(df, "append", dbtable=staging_table)
                # Check for duplicates: if an executor is lost just after committing, Spark writes its partition again.
                if (
                    self._value_of(f"SELECT COUNT(*) AS staged FROM {staging_table}")
                    == expected_count
                ):
                    yield staging_table
                    return
            finally:
                with self.database.transaction(self.spark) as execute:
                    execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.name}"
        )

    def _create(self, name: str, schema: str, column_types: str = "") -> None:
        type_options = {"createTableColumnTypes": column_types} if column_types else {}
        self._save(
            empty_dataframe(self.spark, schema), "ignore", dbtable=name, **type_options
        )

    def _value_of(self, query: str) -> int | None:
        return self._query(query).first()[0]

    def _query(self, query: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self.database.options(), query=query)
            .load()
        )

    def _save(self, df: DataFrame, mode: str, **options) -> None:
        df.write.format("jdbc").options(**self.database.options(), **options).mode(
            mode
        ).save()


def scratch_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to an embedded one in local mode only."""
    use_embedded = is_local(spark) and not spark.conf.get(URL_SETTING, None)
    return embedded_database(spark) if use_embedded else configured_database(spark)


def scratch_table(spark: SparkSession, prefix: str, schema: str) -> DatabaseTable:
    """Return a uniquely named table in the `scratch_database`, so trial runs never modify an existing table."""
    return DatabaseTable(
        spark, scratch_database(spark), f"{prefix}_{uuid.uuid4().hex[:8]}", schema
    )
