"""Stream history, partitioned by time so that each micro-batch reads only the periods it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from instalake.operators.periods import Periods, period_start
from instalake.sources.filesystem import Folder
from instalake.sources.tables import empty_dataframe
from instalake.workspace import materialize


class HistoryTable:
    """A table partitioned into periods of `days` days on the non-null `time` column, and then by load.

    Reads prune partitions, so files in other periods are neither listed nor opened. Concurrent writers are not
    supported, and `days` must not change during the lifetime of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time: str, days: int = 1
    ):
        self.spark = spark
        self.schema = schema
        self.time = time
        self.days = days
        self.folder = Folder(spark, path)

    def append(self, df: DataFrame, load_id: str) -> DataFrame:
        """Append the rows and return them. Retrying an interrupted load writes only its missing partitions."""
        new_rows = materialize(df.to(StructType.fromDDL(self.schema)))
        with_day = new_rows.withColumn(
            "day", period_start(col(self.time), self.days)
        ).hint("rebalance", "day")
        self.folder.publish_by(
            "day=", f"load={load_id}", with_day.write.partitionBy("day").parquet
        )
        return new_rows

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read the given periods, or all rows by default. The period length must match the table's."""
        selected_days = [
            day
            for day in self.folder.labels("day=")
            if periods is None or int(day) in periods
        ]
        if not selected_days:
            return empty_dataframe(self.spark, self.schema)
        paths = [f"{self.folder.path}/day={day}" for day in selected_days]
        return self.spark.read.load(
            paths, "parquet", self.schema, recursiveFileLookup=True
        )
