"""Scratch storage for intermediate results, shared by all executors.

Each run writes to its own directory under `spark.checkpoint.dir`, so results survive executor loss. This module
creates the directory, and it is deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from instalake.session import configured, is_local
from instalake.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without this, shuffle files stay on the executors' disks until the next garbage collection happens to free them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_scratch_folder: ContextVar[Folder | None] = ContextVar(
    "inner_folder", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's workspace."""
    folder = _scoped_scratch_folder.get() or _get_run_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Use for work that repeats indefinitely, such as micro-batches."""
    with _get_run_folder(spark).temporary_child() as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage. Unlike a cache, the table survives executor loss, lets each reader prune columns and
    gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables and shuffle files it created."""
    path = new_scratch_path(spark, "table")
    with short_lived(spark), configured(spark, _SHUFFLE_CLEANUP_CONF):
        return _materialize_to_parquet(compute(), path)


def materialize_as_constant(rows: DataFrame) -> DataFrame:
    """Collect a summary to the driver and embed it in the query plan as a constant.

    Use only for results whose size is bounded by the number of tasks and does not grow with the data.
    """
    # Arrow rejects a null struct whose fields are non-nullable.
    schema = rows.schema.toNullable()
    nullable_rows = rows.select(
        *(rows[field.name].cast(field.dataType) for field in schema)
    )
    return rows.sparkSession.createDataFrame(nullable_rows.toArrow(), schema)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    # Dictionary encoding slows the write and makes the optimizer underestimate the table's broadcast size.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


@cache
def _generate_run_name(application_id: str) -> str:
    return f"instalake-{application_id}-{uuid.uuid4().hex[:8]}"


def _get_run_folder(spark: SparkSession) -> Folder:
    folder = Folder(spark, _get_checkpoint_dir(spark)).child(
        _generate_run_name(spark.sparkContext.applicationId)
    )
    folder.create(temporary=True)
    return folder
