"""Extraction of RAM and storage sizes from the shop's Russian-language specification text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    create_map,
    lit,
    lower,
    regexp_extract,
    try_element_at,
    when,
)

# Patterns for the shop's RAM and built-in storage labels in a product excerpt.
RAM_PATTERN = r", Оперативная память: (\d+ \D+),"
STORAGE_PATTERN = r", Встроенная память: (\d+)(\D+),"

# Megabytes per unit, keyed by lowercase Russian and English unit names.
UNIT_MEGABYTES = {
    "мб": 1,
    "mb": 1,
    "гб": 1024,
    "gb": 1024,
    "тб": 1024**2,
    "tb": 1024**2,
}

_UNICODE_CLASSES = "(?U)"


def ram_text(excerpt: Column, pattern: str = RAM_PATTERN) -> Column:
    """Extract the RAM size captured by the first match, such as '4 Гб'; null if there is no match.

    The unit matches greedily up to the last comma before the next digit, so it may include later specifications.
    """
    pattern = _UNICODE_CLASSES + pattern
    return when(excerpt.rlike(pattern), regexp_extract(excerpt, pattern, 1))


def storage_text(excerpt: Column, pattern: str = STORAGE_PATTERN) -> Column:
    """Extract the storage size and unit from the first match, joined by a space; null if there is no match.

    The unit keeps its leading space, so '128 Гб' is returned with two spaces and '64Гб' with one.
    """
    pattern = _UNICODE_CLASSES + pattern
    number, unit = (regexp_extract(excerpt, pattern, group) for group in (1, 2))
    return when(excerpt.rlike(pattern), concat_ws(" ", number, unit))


def megabytes(size: Column) -> Column:
    """Convert the leading size to megabytes, ignoring any text after the unit; null if there is no leading size."""
    pattern = rf"(?iu)\A([0-9]{{1,9}}) *({'|'.join(UNIT_MEGABYTES)})"
    factors = create_map(
        *(lit(item) for pair in UNIT_MEGABYTES.items() for item in pair)
    )
    number, unit = (regexp_extract(size, pattern, group) for group in (1, 2))
    return number.try_cast("bigint") * try_element_at(factors, lower(unit))
