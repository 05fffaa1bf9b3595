"""Column expressions for timestamps without a time zone (`timestamp_ntz`).

`date_format` and `date_trunc` convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. These functions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    extract,
    lit,
    make_timestamp_ntz,
    substring_index,
    trunc,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

from instalake.functions.text import fully_matches


def parse_time(text: Column, padded: bool = True) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss'; null if invalid. With `padded=False`, fields after the year may have one digit."""
    field_pattern = "[0-9]{2}" if padded else "[0-9]{1,2}"
    pattern = f"(?!0000)[0-9]{{4}}-{field_pattern}-{field_pattern} {field_pattern}:{field_pattern}:{field_pattern}"
    return when(fully_matches(text, pattern), text.try_cast("timestamp_ntz"))


def format_time(time: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return substring_index(time.cast("string"), ".", 1)


def make_timestamp(
    year: Column,
    month: Column,
    day: Column,
    hour: Column,
    minute: Column,
    second: Column,
) -> Column:
    """Build a timestamp from its fields; null if it is invalid, outside years 1 to 9999, or a leap second."""
    return when(
        year.between(1, 9999) & (second < 60),
        try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def whole_seconds(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return make_timestamp_ntz(
        *(
            get_field(time)
            for get_field in (F.year, F.month, F.day, F.hour, F.minute, F.second)
        )
    )


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, which are much cheaper to add and compare."""
    seconds = (
        unix_date(time.cast("date")).cast("bigint") * 86_400
        + F.hour(time) * 3600
        + F.minute(time) * 60
    )
    return seconds * 1_000_000 + (extract(lit("second"), time) * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp; the inverse of `epoch_micros`."""
    return (
        timestamp_literal(datetime(1970, 1, 1))
        + interval_literal(timedelta(microseconds=1)) * micros
    )


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(time.cast("date"), "month")


def timestamp_literal(time: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")
