"""Readers for the input tables, each a Parquet file or folder named `<name>.parquet` in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from instalake import schemas

BATCH_BYTES_SETTING = "spark.instalake.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 256 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    return stream_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files as a stream. A backlog is processed in size-limited micro-batches, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(spark))
        .parquet(path)
    )


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream options that enable recursive lookup, limit batch size and include files of any age."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": batch_bytes,
        "maxFileAge": "36500d",
    }
