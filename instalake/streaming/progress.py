"""Configuration and startup of checkpointed streaming queries."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from instalake.session import ROCKSDB_STATE_SETTINGS, configured
from instalake.sources.filesystem import Folder
from instalake.sources.tables import VersionedTable
from instalake.workspace import short_lived


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    The query stops after processing all available input, unless `poll_seconds` sets a processing-time trigger.
    """

    path: str
    poll_seconds: float | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch and its load id.

        A batch replayed after a failure keeps its load id, which allows idempotent writes. A query started from a
        new checkpoint location gets new ids, so the input it reprocesses is written again. State is kept in RocksDB
        unless the session configures another state store.
        """
        stream_id = self._stream_id(stream)

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived(batch.sparkSession):
                process_batch(batch, f"{stream_id}-{batch_id}")

        spark = stream.sparkSession
        with configured(
            spark,
            {
                name: spark.conf.get(name, value)
                for name, value in ROCKSDB_STATE_SETTINGS.items()
            },
        ):
            return (
                stream.writeStream.outputMode(output_mode)
                .option("checkpointLocation", f"{self.path}/checkpoint={stream_id}")
                .trigger(**self._trigger())
                .foreachBatch(run_batch)
                .start()
            )

    def start_upserts(
        self, aggregates: DataFrame, table: VersionedTable
    ) -> StreamingQuery:
        """Upsert the aggregate rows updated by each micro-batch into `table`. Replays are idempotent."""
        return self.start(aggregates, lambda batch, _: table.upsert(batch), "update")

    def _trigger(self) -> dict:
        if self.poll_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{int(self.poll_seconds * 1000)} milliseconds"}

    def _stream_id(self, stream: DataFrame) -> str:
        existing_ids = Folder(stream.sparkSession, self.path).labels("checkpoint=")
        return existing_ids[0] if existing_ids else uuid.uuid4().hex[:12]
