"""Folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, resolving a bare path against the default file system."""
        return self._system.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def create(self, temporary: bool = False) -> None:
        """Create the folder if needed. With `temporary`, a newly created folder is deleted on application exit."""
        if not self.exists():
            self._system.mkdirs(self._location)
            if temporary:
                self._system.deleteOnExit(self._location)

    @contextmanager
    def temporary_child(self) -> Iterator["Folder"]:
        """Create and yield a uniquely named subfolder, deleting it when the block exits."""
        folder = self.child(f"temporary-{uuid.uuid4().hex}")
        folder.create()
        try:
            yield folder
        finally:
            self._system.delete(folder._location, True)

    def labels(self, prefix: str) -> list[str]:
        """Return the sorted names of entries that start with `prefix`, with the prefix removed."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def publish(self, name: str, write: Callable[[str], None]) -> str:
        """Write the subfolder `name` atomically and return its path.

        `write` populates a staging folder that readers ignore, which is then renamed. Like Spark's streaming
        checkpoints, this requires a file system with atomic renames.
        """
        staging = self.child(f"_staging-{uuid.uuid4().hex}")
        target = self.child(name)
        write(staging.path)
        staging._rename_to(target)
        return target.path

    def publish_by(self, prefix: str, name: str, write: Callable[[str], None]) -> None:
        """Like `publish`, but for a partitioned `write` whose partition folder names start with `prefix`.

        Each partition is moved to `<partition>/<name>` under this folder, unless that target already exists.
        """
        with self.temporary_child() as staging:
            staged_output = staging.child(name)
            write(staged_output.path)
            for partition_value in staged_output.labels(prefix):
                partition = self.child(prefix + partition_value)
                partition.create()
                if not (target := partition.child(name)).exists():
                    staged_output.child(prefix + partition_value)._rename_to(target)

    def _rename_to(self, target: "Folder") -> None:
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(
                f"could not rename {self.path} to {target.path}; is another writer at work?"
            )


def generate_run_id() -> str:
    """Generate a unique, time-sortable ID for a run's output."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
