"""Helpers shared by the tests."""

import csv
import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from instalake import schemas
from instalake.operators.graphs import TASK_EDGES_SETTING
from instalake.operators.skew import MIN_SLICE_SETTING

# Force the large-data code paths on small tables: disable broadcast joins, salt keys and slice groups.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_SLICE_SETTING: "3",
    TASK_EDGES_SETTING: "20",
}

# A Spark job per example is slow, so property tests draw a few long lists.
spark_hypothesis_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

START_TIME = datetime(2024, 3, 1)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START_TIME`."""
    return START_TIME + timedelta(**offset)


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[tuple | Mapping]]
) -> str:
    """Write the input tables to `data_dir` as Parquet files and return its path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def records(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_csv_rows(output_dir: str, header: list[str]) -> list[list[str]]:
    """Read CSV output with Python's `csv` module, asserting that every file starts with `header`."""
    rows = []
    for path in Path(output_dir).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            file_header, *file_rows = csv.reader(file)
        assert file_header == header
        rows += file_rows
    return rows


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value."""
    df = table(spark, f"place int, value {data_type}", enumerate(values))
    return [
        row[1] for row in sorted(df.select("place", function(df["value"])).collect())
    ]


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[-1]


def get_planned_shuffles(df: DataFrame) -> list[tuple[set[str], set[str]]]:
    """Return the partition keys and output columns of each shuffle in the initial physical plan of `df`."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def get_names(attributes) -> set[str]:
        return {attribute.name() for attribute in to_list(attributes.toSeq())}

    def walk(node) -> Iterator[tuple[set[str], set[str]]]:
        if node.nodeName() == "Exchange":
            yield get_names(node.references()), get_names(node.output())
        for child in to_list(node.children()):
            yield from walk(child)

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan()))


@contextmanager
def side_by_side(request, check: Callable) -> Iterator[dict[Hashable, Future]]:
    """Run `check` concurrently for each selected `case` in a test module. Small queries run serially leave most cores idle."""
    tests = (test for test in request.session.items if test.module is request.module)
    cases = dict.fromkeys(test.callspec.params["case"] for test in tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(check, case) for case in cases}
        pool.shutdown(cancel_futures=True)


class Crash(Exception):
    pass


@contextmanager
def crashing(target: object, method: str, after_calls: int = 1) -> Iterator[None]:
    """Patch `method` to call the original and raise `Crash` right after call number `after_calls` completes."""
    original = getattr(target, method)
    call_counter = count(1)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        if next(call_counter) == after_calls:
            raise Crash

    with patch.object(target, method, call_then_crash):
        yield
