"""Column expressions for encoding and decoding binary data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    conv,
    lit,
    lpad,
    translate,
    try_validate_utf8,
    unhex,
    when,
)


def from_big_endian(data: Column) -> Column:
    """Decode up to seven bytes as a big-endian unsigned integer."""
    return conv(F.hex(data), 16, 10).cast("bigint")


def to_big_endian(number: Column, num_bytes: int) -> Column:
    """Encode an unsigned integer as `num_bytes` big-endian bytes; null on overflow, since `lpad` would truncate it."""
    return when(
        number.between(0, 256**num_bytes - 1),
        unhex(lpad(F.hex(number), 2 * num_bytes, "0")),
    )


def to_hex(data: Column) -> Column:
    """Encode bytes as a lowercase hexadecimal string."""
    return translate(F.hex(data), "ABCDEF", "abcdef")


def single_bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the index given by the lowest six bits of `number`."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(data.cast("string"))
