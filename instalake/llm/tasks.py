"""Helpers for broadcasting models to workers and processing grouped rows in Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from instalake.llm.arrays import run_offsets

_SLICE_BYTES = 2 * 1024**2


class WorkerSingleton:
    """An object built once per Python worker from broadcast `parts` and cached across tasks.

    The caller must bound the size of the parts, which must be plain values and arrays.
    """

    def __init__(self, spark: SparkSession, build: Callable, *parts):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"parts": parts})

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["parts"])
        return cache["built"]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, each sorted by `order_by`. The caller must bound the group size.

    Most groups have two or three rows, so the overhead of one call per group, as in `applyInArrow`, would dominate.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch_slice in split_batches(batches):
            batch = pa.concat_batches([*pending, batch_slice])
            last_group_start = group_offsets(batch, keys)[-2]
            if last_group_start:
                yield func(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        yield from map(func, pending)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]):
    """Return the group boundary offsets of a batch sorted by `keys`."""
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 2 MB to keep intermediate arrays small."""
    for batch in filter(len, batches):
        step = max(1, len(batch) * _SLICE_BYTES // batch.nbytes)
        yield from (batch.slice(start, step) for start in range(0, len(batch), step))
