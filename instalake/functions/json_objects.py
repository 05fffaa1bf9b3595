"""Strict parsing of JSON objects whose members may have any type.

`from_json` alone is too permissive for validation: it ignores trailing content after the first value, and cannot
distinguish `"12"` from `12` when members are read as strings. `parse_json_object` therefore prefixes every JSON string
with a marker and parses the text as the first element of an array that must end in an unmarked sentinel. `get_member`
extracts a raw value from the result, and the `as_*` functions convert raw values to typed columns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    reverse,
    size,
    sort_array,
    substr,
    transform,
    when,
)

from instalake.functions.prices import is_finite
from instalake.functions.text import fully_matches, parse_integer

_STRING_MARKER = "~"
_STRING = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_SENTINEL = "end"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser rejects longer numbers. Quoting them without the marker yields the same raw value as an unquoted number.
_MAX_UNQUOTED_LENGTH = 1000
_UNQUOTED_CHAR = r"[-+.\w]"
_UP_TO_LONG_NUMBER = (
    rf'(?s)\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^-+.\w"]++|{_UNQUOTED_CHAR}{{1,{_MAX_UNQUOTED_LENGTH}}}+(?!{_UNQUOTED_CHAR}))*+)'
    rf"(?!-?0[0-9])((?>{_NUMBER}))(?!{_UNQUOTED_CHAR}|\s*+:)"
)


def parse_json_object(text: Column) -> Column:
    """Parse `text` into a map of top-level members; null unless it is exactly one JSON object with depth below 1,000."""
    marked_json = regexp_replace(text, _STRING, f'"{_STRING_MARKER}$1')
    with_quoted_numbers = regexp_replace(marked_json, _UP_TO_LONG_NUMBER, '$1"$2"')
    marked_json = when(
        octet_length(text) > _MAX_UNQUOTED_LENGTH, with_quoted_numbers
    ).otherwise(marked_json)
    values = from_json(
        concat(lit("["), marked_json, lit(f',{{"{_SENTINEL}":0}}]')),
        "array<map<string, string>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(parsed: Column) -> Column:
        return when(map_contains_key(get(parsed, 1), _SENTINEL), get(parsed, 0))

    return transform(array(values), extract_single_object)[0]


def get_member_names(members: Column) -> Column:
    """Return the object's distinct keys, sorted by code point."""
    return sort_array(array_distinct(transform(map_keys(members), _strip_marker)))


def has_exact_keys(members: Column, names: tuple[str, ...]) -> Column:
    """Check that the object is not null and has exactly the given keys."""
    expected_keys = lit([_STRING_MARKER + name for name in sorted(names)])
    return sort_array(array_distinct(map_keys(members))).eqNullSafe(expected_keys)


def get_member(members: Column, name: str) -> Column:
    """Return the last raw value for `name`. The parsed map keeps duplicate keys, and a plain lookup returns the first."""
    position_from_end = array_position(
        reverse(map_keys(members)), _STRING_MARKER + name
    ).cast("int")
    return get(map_values(members), size(members) - position_from_end)


def as_string(value: Column, or_integer: bool = False) -> Column:
    """Return the value if it is a JSON string, otherwise null. With `or_integer`, integers are returned as text too."""
    text = when(value.startswith(_STRING_MARKER), _strip_marker(value))
    return text.when(fully_matches(value, "-?[0-9]+"), value) if or_integer else text


def as_integer(value: Column, or_quoted: bool = False) -> Column:
    """Parse the value as a 64-bit integer, or return null. With `or_quoted`, quoted integers are accepted too."""
    return parse_integer(_strip_marker_if_present(value) if or_quoted else value)


def as_number(value: Column) -> Column:
    """Parse a finite number, quoted or unquoted, as a double; null for anything else."""
    text = _strip_marker_if_present(value)
    number = text.try_cast("double")
    return when(fully_matches(text, _NUMBER) & is_finite(number), number)


def _strip_marker(value: Column) -> Column:
    return substr(value, lit(len(_STRING_MARKER) + 1))


def _strip_marker_if_present(value: Column) -> Column:
    return when(value.startswith(_STRING_MARKER), _strip_marker(value)).otherwise(value)
