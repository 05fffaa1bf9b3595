"""Parsing and exact averaging of prices from shop pages and the products CSV."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    btrim,
    call_function,
    ceil,
    coalesce,
    concat,
    length,
    lit,
    lpad,
    ltrim,
    regexp_replace,
    reverse,
    rpad,
    sequence,
    signum,
    split,
    split_part,
    struct,
    substring_index,
    try_add,
    try_multiply,
    when,
)

from instalake.functions.text import fully_matches, strip_white_space

_AMOUNT_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

# Amounts are summed in 20-digit parts. Part 0 covers ten digits on each side of the decimal point, so it is almost
# always the only part. Per-part sums are exact, so the mean does not depend on the order in which rows are aggregated.
_DECIMALS = 10
_PART_DIGITS = 2 * _DECIMALS
_PART_TYPE = "decimal(38, 0)"


def page_price(content: Column) -> Column:
    """Parse the integer part before the first '.', without rounding; null if it is not a valid 64-bit integer."""
    integer_part = strip_white_space(substring_index(content, ".", 1))
    return when(
        fully_matches(integer_part, "[+-]?[0-9]+"), integer_part.try_cast("bigint")
    )


def usable_price(text: Column) -> Column:
    """Parse a positive amount as a double, allowing surrounding spaces; null for zero and any other text."""
    return when(
        fully_matches(text, f" *(?=[0.]*+[1-9]){_AMOUNT_PATTERN} *"),
        text.try_cast("double"),
    )


def split_price_parts(text: Column) -> Column:
    """Split a plain decimal of any length into an array of `place` and signed `digits`, with consecutive places.

    Place 0 is always present. Its `digits` field is null if the text is not a plain decimal.
    """
    unsigned = btrim(text, lit(" -"))
    integer_digits = substring_index(unsigned, ".", 1)
    fraction_digits = split_part(unsigned, lit("."), lit(2))
    num_high_parts, num_low_parts = (
        ceil((length(segment) - _DECIMALS) / _PART_DIGITS).cast("int")
        for segment in (integer_digits, fraction_digits)
    )
    padded = concat(
        lpad(integer_digits, num_high_parts * _PART_DIGITS + _DECIMALS, "0"),
        rpad(fraction_digits, num_low_parts * _PART_DIGITS + _DECIMALS, "0"),
    )
    signed = regexp_replace(
        padded,
        f".{{{_PART_DIGITS}}}",
        when(text.contains("-"), " -$0").otherwise(" $0"),
    )
    parts = arrays_zip(
        sequence(num_high_parts, -num_low_parts, lit(-1)), split(ltrim(signed), " ")
    )

    def wrap_single_part(digits: Column) -> Column:
        return array(
            struct(lit(0).alias("place"), digits.cast(_PART_TYPE).alias("digits"))
        )

    fits_single_part = fully_matches(
        text, rf" *-?[0-9]{{1,{_DECIMALS}}}(?:\.[0-9]{{1,{_DECIMALS}}})? *"
    )
    return (
        when(
            fits_single_part,
            wrap_single_part(
                text.try_cast(f"decimal({_PART_DIGITS}, {_DECIMALS})") * 10**_DECIMALS
            ),
        )
        .when(
            fully_matches(text, f" *-?{_AMOUNT_PATTERN} *"),
            parts.cast(f"array<struct<place: int, digits: {_PART_TYPE}>>"),
        )
        .otherwise(wrap_single_part(lit(None)))
    )


def mean_of_parts(totals: Column, count: Column) -> Column:
    """Compute the exact mean of `count` amounts, truncated toward zero; null if there are none or on 32-bit overflow.

    `totals` is an array of `place` and `total`, the per-place sum of the `split_price_parts` output, sorted by
    ascending `place`.
    """
    base = lit(Decimal(10**_PART_DIGITS))

    def shift_and_add(acc: Column, part: Column) -> Column:
        # A value that overflows here is too large for the lower-order parts to cancel out.
        return try_add(try_multiply(acc, base), part["total"])

    def propagate_carry(doubled_carry: Column, part: Column) -> Column:
        # The carry is doubled. An odd value means it lies strictly between two integers, which is enough for truncation.
        total = 2 * part["total"] + doubled_carry
        return 2 * call_function("div", total, 2 * base) + signum(
            total % (2 * base)
        ).cast("bigint")

    high_sum = aggregate(
        reverse(F.filter(totals, lambda part: part["place"] >= 0)),
        lit(0).cast(_PART_TYPE),
        shift_and_add,
    )
    low_carry = aggregate(
        F.filter(totals, lambda part: part["place"] < 0),
        lit(0).cast("bigint"),
        propagate_carry,
    )
    total = try_add(try_multiply(high_sum, lit(2)), low_carry)
    divisor = count.cast(_PART_TYPE) * (2 * 10**_DECIMALS)
    is_in_range = F.abs(total.cast("double")) < divisor * float(2**32)
    return when(is_in_range, call_function("div", total, divisor).try_cast("int"))


def is_finite(number: Column) -> Column:
    """Check whether a number is finite; false for null, NaN and positive or negative infinity."""
    return coalesce(F.abs(number) < float("inf"), lit(False))
