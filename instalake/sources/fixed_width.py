"""Read files of fixed-width binary records in chunks, so that large files are processed in parallel.

A chunk is a row with `first_record`, the index of its first record in the file, and `chunk`, the bytes of consecutive
complete records. A trailing partial record is ignored, and a file with no complete record yields one null chunk.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    concat,
    explode_outer,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    url_decode,
    when,
)

from instalake.operators.joins import lookup_join
from instalake.operators.skew import estimated_bytes, estimate_partition_count
from instalake.sources.datasets import file_stream_options
from instalake.workspace import materialize

RECORDS_PER_CHUNK = 1024
RECORDS_PER_RANGE = 1024 * RECORDS_PER_CHUNK

# Any separator byte yields the same records. 0x07, the high byte of the years 1792-2047, gives the shortest lines.
_SEPARATOR = b"\x07"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_WILDCARD = re.compile(r"[\\*?\[\]{}]")


def chunk_payloads(
    files: DataFrame,
    width: int,
    records_per_chunk: int = RECORDS_PER_CHUNK,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Split each file's `payload` into chunks and repartition them across tasks.

    The other columns identify the file and are preserved. They are the join keys for the optional table of `wanted`
    files, which is joined after splitting to avoid shuffling whole payloads.
    """
    file_keys = [name for name in files.columns if name != "payload"]
    chunks = _split_into_chunks(
        files.withColumn("first_record", lit(0)), width, records_per_chunk
    )
    if wanted is not None:
        chunks = lookup_join(chunks, wanted, file_keys, "inner")
    return chunks.repartition(
        estimate_partition_count(files), *file_keys, "first_record"
    )


@dataclass(frozen=True)
class BinaryFiles:
    """File contents: small files in `whole` (`file`, `payload`), large ones in `ranges` (`file`, `start`, `bytes`)."""

    whole: DataFrame
    ranges: DataFrame | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, paths: str | list[str], range_bytes: int
    ) -> "BinaryFiles":
        """Read files of any size from `paths`. All I/O goes through Hadoop, using its URI schemes and credentials.

        Spark's binary reader cannot split a file or read one above 2 GiB, so files larger than `range_bytes` are
        read in parallel as text lines and reassembled into byte ranges.
        """
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
        )
        small_files = (
            files.where(col("length") <= range_bytes)
            .select("path", "content")
            .toDF("file", "payload")
        )
        if estimated_bytes(files) <= range_bytes:
            return cls(small_files)
        lines = spark.read.text(
            paths, lineSep=_SEPARATOR.decode(), recursiveFileLookup=True
        )
        return cls(
            small_files,
            _byte_ranges(lines.where(col("_metadata.file_size") > range_bytes)),
        )

    @classmethod
    def in_batch(cls, batch: DataFrame, range_bytes: int) -> "BinaryFiles":
        """Load the files in a micro-batch, which contains either a `payload` column or paths from `stream_paths`."""
        if "payload" in batch.columns:
            return cls(batch.select("file", "payload"))
        paths = [_WILDCARD.sub(r"\\\g<0>", row.file) for row in batch.collect()]
        if not paths:
            return cls(batch.withColumn("payload", lit(b"")))
        return cls.at(batch.sparkSession, paths, range_bytes)

    def digests(self) -> DataFrame:
        """Return each `file` with its SHA-256 `content_hash`.

        SHA-256 is sequential, so a file's ranges stream through a single task, with only a few in memory at a time.
        """
        digests = self.whole.select("file", sha2("payload", 256).alias("content_hash"))
        if self.ranges is None:
            return digests
        sorted_ranges = self.ranges.repartition("file").sortWithinPartitions(
            "file", "start"
        )
        return digests.union(sorted_ranges.mapInArrow(_hash_ranges, digests.schema))

    def chunks(self, width: int, wanted: DataFrame) -> DataFrame:
        """Return the chunks of the files listed in `wanted`, joined with that table's columns."""
        chunks = chunk_payloads(self.whole, width, wanted=wanted)
        if self.ranges is None:
            return chunks
        range_chunks = _split_into_chunks(
            _align_to_records(self.ranges, width), width, RECORDS_PER_CHUNK
        )
        return chunks.unionByName(lookup_join(range_chunks, wanted, ["file"], "inner"))


def read_chunks(
    spark: SparkSession,
    path: str,
    width: int,
    records_per_range: int = RECORDS_PER_RANGE,
) -> DataFrame:
    """Read files of any size from `path` as chunks, each with its source `file`."""
    files = BinaryFiles.at(spark, path, records_per_range * width)
    segments = files.whole.select("file", lit(0).alias("first_record"), "payload")
    if files.ranges is not None:
        segments = segments.union(_align_to_records(files.ranges, width))
    return _split_into_chunks(segments, width, RECORDS_PER_CHUNK)


def stream_paths(spark: SparkSession, path: str) -> DataFrame:
    """Stream the path of each `file` that arrives in a folder. Files are not opened, so there is no size limit."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .options(**file_stream_options(spark))
        .load(path)
    )
    return files.select(col("path").alias("file"))


def split_records(
    chunks: DataFrame, width: int, keep_empty_files: bool = False
) -> DataFrame:
    """Explode chunks into one row per record, with `record_no` (zero-based index in the file) and `record` (bytes).

    With `keep_empty_files`, a file without records yields one row in which both columns are null.
    """
    explode = explode_outer if keep_empty_files else F.explode
    exploded = chunks.select(
        "*", explode(_record_start_indices(F.length("chunk"), width, 1)).alias("place")
    )
    return exploded.select(
        "*",
        (col("first_record") + col("place")).alias("record_no"),
        _slice_records(col("chunk"), width, 1).alias("record"),
    ).drop("first_record", "chunk", "place")


def _byte_ranges(lines: DataFrame) -> DataFrame:
    """Reassemble `lines` into contiguous ranges of `bytes`, each with its `file` and `start` offset."""
    file = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines = lines.select(
        file,
        "_metadata.file_size",
        "_metadata.file_block_start",
        col("value").cast("binary"),
    )
    ranges = lines.toDF("file", "size", "split", "bytes")
    ranges = materialize(
        ranges.mapInArrow(_join_lines, ranges.schema).withColumn(
            "run", monotonically_increasing_id()
        )
    )

    # A separator was appended to every line, though the last may not have had one, and the text reader strips a
    # leading byte order mark (BOM). Use the file size to detect and correct both cases.
    length = col("length")
    file_window = Window.partitionBy("file")
    sizes = ranges.select(
        "file", "size", "split", "run", F.length("bytes").alias("length")
    )
    offset = F.sum(length).over(file_window.orderBy("split", "run")) - length
    bom = when(
        F.sum(length).over(file_window) < col("size"), lit(_BYTE_ORDER_MARK)
    ).otherwise(lit(b""))
    with_offsets = ranges.join(
        sizes.select("run", offset.alias("before"), bom.alias("skipped")), "run"
    )
    is_first = col("before") == 0
    start = when(is_first, 0).otherwise(col("before") + F.length("skipped"))
    restored_bytes = when(is_first, concat("skipped", "bytes")).otherwise(col("bytes"))
    valid_size = least(F.length(restored_bytes), col("size") - start).cast("int")
    return with_offsets.select(
        "file",
        start.alias("start"),
        substring(restored_bytes, 1, valid_size).alias("bytes"),
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = {
            end
            for name in ("file", "split")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(ends)]):
            joined_bytes = _SEPARATOR.join(
                [*batch["bytes"][start:end].to_numpy(zero_copy_only=False), b""]
            )
            yield batch.slice(start, 1).drop_columns("bytes").append_column(
                "bytes", pa.array([joined_bytes])
            )


def _hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = (
        pair
        for batch in batches
        for pair in zip(batch["file"].to_pylist(), batch["bytes"])
    )
    for file, file_ranges in groupby(ranges, itemgetter(0)):
        digest = hashlib.sha256()
        for _, data in file_ranges:
            digest.update(data.as_py())
        yield pa.record_batch({"file": [file], "content_hash": [digest.hexdigest()]})


def _align_to_records(ranges: DataFrame, width: int) -> DataFrame:
    """Align ranges to record boundaries. A record that spans ranges is reassembled from at most `width` fragments."""
    start, length = col("start"), F.length("bytes")
    head_len = least(pmod(-start, width), length).cast("int")
    body_len = (length - head_len) - (length - head_len) % width

    def slice_range(offset: Column, size: Column) -> Column:
        record_no = call_function("div", start + offset, lit(width))
        data = substring("bytes", offset + 1, size)
        return struct(record_no.alias("first_record"), data.alias("payload"))

    fragments = ranges.select(
        "file",
        start,
        inline(
            array(
                slice_range(lit(0), head_len), slice_range(head_len + body_len, length)
            )
        ),
    )
    sorted_fragments = sort_array(collect_list(struct(start, "payload")))["payload"]
    record = aggregate(
        sorted_fragments, lit(b""), lambda acc, fragment: concat(acc, fragment)
    )
    aligned = ranges.select("file", inline(array(slice_range(head_len, body_len))))
    return aligned.union(fragments.groupBy("file", "first_record").agg(record)).where(
        F.length("payload") >= width
    )


def _split_into_chunks(df: DataFrame, width: int, records_per_chunk: int) -> DataFrame:
    exploded = df.select(
        "*",
        explode_outer(
            _record_start_indices(F.length("payload"), width, records_per_chunk)
        ).alias("place"),
    )
    return exploded.withColumns(
        {
            "first_record": col("first_record") + col("place"),
            "chunk": _slice_records(col("payload"), width, records_per_chunk),
        }
    ).drop("payload", "place")


def _record_start_indices(length: Column, width: int, step: int) -> Column:
    """Return the index of every `step`-th record in `length` bytes, or null if there is no complete record."""
    num_records = floor(length / width)
    return when(num_records > 0, sequence(lit(0), num_records - 1, lit(step)))


def _slice_records(data: Column, width: int, num_records: int) -> Column:
    return substring(data, (col("place") * width + 1).cast("int"), num_records * width)
