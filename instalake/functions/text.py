"""Parsing and normalization of titles, phone numbers and whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    lit,
    lower,
    nullif,
    regexp_replace,
    substr,
    substring_index,
    trim,
    when,
)

WHITE_SPACE = r"\p{IsWhite_Space}"


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Unlike `$`, this does not allow a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse decimal digits with an optional minus sign as a 64-bit integer; null for anything else."""
    return when(fully_matches(text, "-?[0-9]+"), text.try_cast("bigint"))


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def extract_brand(title: Column) -> Column:
    """Return the text before the title's first space, unmodified; null for a null or empty title."""
    return when(title != "", substring_index(title, " ", 1))


def extract_model(title: Column) -> Column:
    """Return the text after the title's first space, or '' if it has no space; null for a null or empty title."""
    first_space = instr(title, " ")
    return when(first_space > 0, substr(title, first_space + 1)).when(title != "", "")


def normal_form(title: Column) -> Column:
    """Normalize a title by lowercasing it and collapsing and trimming whitespace; null if the result is empty."""
    return nullif(trim(regexp_replace(lower(title), f"{WHITE_SPACE}+", " ")), lit(""))


def canonical_phone(phone: Column) -> Column:
    """Normalize a phone number to digits without the country or trunk prefix (7 or 8) or leading zeros; null if empty."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return nullif(regexp_replace(digits, r"\A(?:[78](?=[0-9]{10}\z))?0*", ""), lit(""))
