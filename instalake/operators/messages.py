"""Encode and decode blacklist messages. The key is the big-endian id and the value is a UTF-8 JSON object."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, length, struct, to_json, when

from instalake.functions.binary import from_big_endian, to_big_endian, decode_utf8
from instalake.functions.json_objects import (
    as_integer,
    as_string,
    get_member,
    parse_json_object,
)
from instalake.functions.times import format_time, parse_time
from instalake.operators.records import ENTRY_COLUMNS
from instalake.operators.screening import (
    BLACKLIST_LIMITS,
    accepted,
    exceeds_limits,
    first_matching_condition,
    with_columns_evaluated_once,
)

KEY_BYTES = 2
MAX_KEY_BYTES = 4


def with_messages(
    validated_entries: DataFrame, key_bytes: int = KEY_BYTES
) -> DataFrame:
    """Serialize each valid entry into `msg_key` and `msg_value`.

    Ids are never truncated. An entry whose id does not fit the key is rejected with `reason` 'id_outside_key'.
    """
    key = to_big_endian(col("id"), key_bytes)
    value = to_json(
        struct("id", "phone", format_time(col("datetime")).alias("datetime"))
    ).cast("binary")
    checked_df = validated_entries.withColumn(
        "reason",
        coalesce("reason", first_matching_condition(id_outside_key=key.isNull())),
    )
    is_valid = isnull("reason")
    return checked_df.withColumns(
        {"msg_key": when(is_valid, key), "msg_value": when(is_valid, value)}
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate messages. The entry is read only from the value, and the key is decoded into `key_id`.

    `reason` is 'unreadable' if the value is not a single UTF-8 JSON object, 'bad_field' if a required field is
    missing or has the wrong type, and 'too_wide' if it exceeds the blacklist column limits. Extra fields are ignored.
    """
    members, key = col("members"), col("msg_key")
    parsed_df = with_columns_evaluated_once(
        messages, members=parse_json_object(decode_utf8(col("msg_value")))
    )
    raw_columns = {f"raw_{name}": get_member(members, name) for name in ENTRY_COLUMNS}
    entries = with_columns_evaluated_once(
        parsed_df.withColumns(raw_columns),
        id=as_integer(col("raw_id")),
        phone=as_string(col("raw_phone")),
        datetime=parse_time(as_string(col("raw_datetime"))),
    )
    reason = first_matching_condition(
        unreadable=members.isNull(),
        bad_field=isnull("id") | isnull("phone") | isnull("datetime"),
        too_wide=exceeds_limits(BLACKLIST_LIMITS),
    )
    key_id = when(length(key).between(1, MAX_KEY_BYTES), from_big_endian(key))
    return entries.withColumns({"key_id": key_id, "reason": reason}).drop(
        "members", *raw_columns
    )


def get_valid_entries(messages: DataFrame) -> DataFrame:
    """Return the blacklist entries from messages that pass validation."""
    return accepted(validate_messages(messages)).select(*ENTRY_COLUMNS)
