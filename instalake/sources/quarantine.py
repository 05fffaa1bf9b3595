"""Quarantine storage for rejected rows, so that bad records neither fail a run nor get dropped silently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from instalake.sources.tables import FolderTable


class RejectedRowsError(RuntimeError):
    """Raised when a job rejects rows in strict mode."""


class Quarantine:
    """Stores rejected rows in one table per stage, each row tagged with its `stage` and `reason`.

    With `strict`, rejected rows are still stored, but the job then fails before writing anything else.
    """

    def __init__(self, spark: SparkSession, path: str, strict: bool = False):
        self.spark = spark
        self.path = path
        self.strict = strict

    def put(self, stage: str, rejects: DataFrame, load_id: str | None = None) -> None:
        rejects = rejects.withColumn("stage", lit(stage))
        FolderTable(
            self.spark, f"{self.path}/{stage}", rejects.schema.toNullable().toDDL()
        ).append(rejects, load_id)
        if self.strict and not rejects.isEmpty():
            raise RejectedRowsError(
                f"stage {stage} rejected rows; they are in {self.path}/{stage}"
            )

    def read(self, stage: str) -> DataFrame:
        """Read a stage's rejected rows with all their columns."""
        return self.spark.read.option("recursiveFileLookup", "true").parquet(
            f"{self.path}/{stage}"
        )

    def summary(self) -> DataFrame:
        """Return the number of `rejects` by stage and reason."""
        rejects = FolderTable(
            self.spark, self.path, "stage string, reason string"
        ).read()
        return rejects.groupBy("stage", "reason").agg(count("*").alias("rejects"))
