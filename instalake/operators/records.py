"""Parse blacklist entries (`id`, `phone`, `datetime`) from binary records and CSV fields."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    substring,
)

from instalake.functions.binary import from_big_endian, decode_utf8
from instalake.functions.text import parse_integer
from instalake.functions.times import make_timestamp, parse_time
from instalake.operators.screening import (
    first_matching_condition,
    with_columns_evaluated_once,
)

ENTRY_COLUMNS = ("id", "phone", "datetime")
TIME_BYTES = 7


@dataclass(frozen=True)
class RecordLayout:
    """Layout of a fixed-width dump record: an unsigned big-endian id, a UTF-8 phone number and a timestamp.

    The timestamp is a two-byte little-endian year, then one byte each for month, day, hour, minute and second.
    """

    id_bytes: int = 4
    phone_bytes: int = 10

    @property
    def width(self) -> int:
        return self.id_bytes + self.phone_bytes + TIME_BYTES


DEFAULT_LAYOUT = RecordLayout()


def decode_and_validate_records(
    records: DataFrame, layout: RecordLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Decode `record`. Set `reason` to 'bad_phone' for invalid UTF-8, else 'bad_time' for an invalid timestamp."""

    def extract_bytes(offset: int, length: int) -> Column:
        return substring("record", offset + 1, length)

    def extract_time_byte(index: int) -> Column:
        return (
            shiftright("time_bits", 8 * (TIME_BYTES - 1 - index))
            .bitwiseAND(255)
            .cast("int")
        )

    year_low, year_high, *month_to_second = map(extract_time_byte, range(TIME_BYTES))
    decoded_df = with_columns_evaluated_once(
        records.withColumn(
            "time_bits",
            from_big_endian(extract_bytes(layout.width - TIME_BYTES, TIME_BYTES)),
        ),
        id=from_big_endian(extract_bytes(0, layout.id_bytes)),
        phone=decode_utf8(extract_bytes(layout.id_bytes, layout.phone_bytes)),
        datetime=make_timestamp(year_high * 256 + year_low, *month_to_second),
    ).drop("time_bits")
    return decoded_df.withColumn(
        "reason",
        first_matching_condition(
            bad_phone=isnull("phone"), bad_time=isnull("datetime")
        ),
    )


def validate_csv_fields(raw_df: DataFrame) -> DataFrame:
    """Parse and validate the blacklist CSV fields, preserving the raw strings in `as_written`.

    Any phone value is accepted, and null becomes ''. Invalid rows get `reason` 'bad_line', 'bad_id' or 'bad_time'.
    """
    typed_df = raw_df.withColumns(
        {
            "as_written": struct(*ENTRY_COLUMNS),
            "id": parse_integer(col("id")),
            "phone": coalesce("phone", lit("")),
            "datetime": parse_time(col("datetime"), padded=False),
        }
    )
    reason = first_matching_condition(
        bad_line=isnotnull("malformed_line"),
        bad_id=isnull("id"),
        bad_time=isnull("datetime"),
    )
    return typed_df.withColumn("reason", reason)
