"""File-backed tables with atomic writes. Each assumes a single writer at a time and never deletes files."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, greatest, lit
from pyspark.sql.types import StructType

from instalake.operators.joins import null_safe_join
from instalake.operators.sequences import top_per_group
from instalake.sources.filesystem import Folder, generate_run_id


class AppendTable(Protocol):
    """A file- or database-backed table that is appended to one load at a time."""

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def read(self) -> DataFrame:
        """Read the current rows. Raise if the table is missing, so a misspelled blacklist is never read as empty."""

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append `df` atomically, creating the table if needed. Skip the load if `load_id` is already committed."""

    def highest(self, column: str) -> int | None:
        """Return the maximum value of an integer column."""

    def first_in_load(self, load_id: str) -> int | None:
        """Return a load's minimum value in the first column (an integer), or None if the load does not exist."""


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return StructType.fromDDL(schema).fieldNames()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema).fields
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


class FolderTable:
    """An `AppendTable` with one subfolder per load. Any reader of the file format can read the whole folder."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self.folder = Folder(spark, path)
        self._highest: dict[str, tuple[set[str], int | None]] = {}

    def create(self) -> None:
        self.folder.create()

    def read(self) -> DataFrame:
        return self._scan(self.folder.path)

    def read_loads(self, *load_ids: str) -> DataFrame:
        """Read the rows appended by the given loads."""
        return self._scan(
            *(f"{self.folder.path}/load={load_id}" for load_id in load_ids)
        )

    def loads(self) -> list[str]:
        return self.folder.labels("load=")

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        name = f"load={load_id or generate_run_id()}"
        if not self.folder.child(name).exists():
            self.folder.publish(
                name,
                df.to(StructType.fromDDL(self.schema))
                .write.format(self.file_format)
                .save,
            )

    def highest(self, column: str) -> int | None:
        """Return the column's maximum. Streams call this every micro-batch, so later calls scan only new loads."""
        loads = set(self.loads())
        scanned_loads, cached_max = self._highest.get(column, (None, None))
        new_rows = (
            self.read()
            if scanned_loads is None
            else self.read_loads(*(loads - scanned_loads))
        )
        max_value = new_rows.agg(greatest(F.max(column), lit(cached_max))).first()[0]
        self._highest[column] = (loads, max_value)
        return max_value

    def first_in_load(self, load_id: str) -> int | None:
        if not self.folder.child(f"load={load_id}").exists():
            return None
        return (
            self.read_loads(load_id).agg(F.min(column_names(self.schema)[0])).first()[0]
        )

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.load(
            list(paths), self.file_format, self.schema, recursiveFileLookup=True
        )


class VersionedTable:
    """A merge-on-read table in which each overwrite or upsert creates a numbered version.

    A version is either a full snapshot or a delta of changed rows. Reads merge the latest snapshot with subsequent
    deltas, so write cost is proportional to the changes and a failed write leaves the table unchanged.
    Deltas are compacted into a new snapshot every `changes_per_snapshot` upserts; older versions may then be expired.
    Setting `sorted_by` sorts snapshots by that column, so filters on it can skip non-matching row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        changes_per_snapshot: int = 16,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.changes_per_snapshot = changes_per_snapshot
        self.sorted_by = sorted_by
        self._snapshots = Folder(spark, path).child("snapshots")
        self._changes = Folder(spark, path).child("changes")

    def exists(self) -> bool:
        return self._versions()[0] > 0

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame before the first write."""
        snapshot, delta_versions = self._versions()
        snapshot_df = empty_dataframe(self.spark, self.schema)
        if snapshot:
            snapshot_df = self.spark.read.schema(self.schema).parquet(
                f"{self._snapshots.path}/version={snapshot}"
            )
        if not delta_versions:
            return snapshot_df
        changes = (
            self.spark.read.schema(f"{self.schema}, deleted boolean, version bigint")
            .option("basePath", self._changes.path)
            .parquet(
                *(
                    f"{self._changes.path}/version={version}"
                    for version in delta_versions
                )
            )
        )
        latest_changes = top_per_group(
            changes, self.keys, [desc("version"), asc("deleted")], 1
        )
        unchanged_rows = null_safe_join(snapshot_df, changes, self.keys, "anti")
        return unchanged_rows.unionByName(
            latest_changes.where(~col("deleted")).select(snapshot_df.columns)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table's current contents."""
        snapshot, delta_versions = self._versions()
        if self.sorted_by:
            df = df.orderBy(self.sorted_by)
        self._snapshots.publish(
            f"version={max([snapshot, *delta_versions]) + 1}",
            self._conform(df).write.parquet,
        )

    def upsert(self, df: DataFrame, deletions: DataFrame | None = None) -> None:
        """Atomically delete the keys in `deletions` and then upsert `df`, using null-safe key matching.

        Keys must be unique in `df`. The operation is idempotent.
        """
        if not self.keys:
            raise ValueError("a table without keys can only be replaced")
        snapshot, delta_versions = self._versions()
        if not snapshot:
            self.replace(df)
            return
        changes = self._conform(df).withColumn("deleted", lit(False))
        if deletions is not None:
            tombstones = deletions.select(*self.keys, lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.publish(
            f"version={max([snapshot, *delta_versions]) + 1}", changes.write.parquet
        )
        if len(delta_versions) + 1 >= self.changes_per_snapshot:
            self.replace(self.read())

    def _versions(self) -> tuple[int, list[int]]:
        """Return the latest snapshot version (0 if there is none) and the delta versions written after it."""
        snapshot = max(map(int, self._snapshots.labels("version=")), default=0)
        return snapshot, [
            version
            for version in map(int, self._changes.labels("version="))
            if version > snapshot
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))
