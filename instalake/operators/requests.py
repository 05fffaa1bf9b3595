"""Parse raw decision endpoint requests into typed application records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from instalake.functions.json_objects import (
    as_integer,
    as_number,
    as_string,
    has_exact_keys,
    get_member,
    parse_json_object,
)
from instalake.operators.screening import with_columns_evaluated_once

# Request body keys and the columns they map to. All keys are required and extra keys are not allowed.
REQUEST_KEYS = ("ctn", "iin", "smartphoneID", "income", "creationDate")
APPLICATION_FIELDS = ("ctn", "iin", "smartphone_id", "income", "creation_date")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse `body` into the `APPLICATION_FIELDS` columns and add an `accepted` flag.

    A body is accepted if it is a single, strictly valid JSON object with exactly the `REQUEST_KEYS`; otherwise all
    fields are null. Quoted numbers and unquoted phone numbers are allowed. Any other type mismatch nulls only the
    affected field.
    """
    members = col("members")
    parsed_df = with_columns_evaluated_once(
        requests, members=parse_json_object(col("body"))
    )
    validated_df = parsed_df.withColumn(
        "accepted", has_exact_keys(members, REQUEST_KEYS)
    )
    raw_columns = {
        field: when(col("accepted"), get_member(members, key))
        for field, key in zip(APPLICATION_FIELDS, REQUEST_KEYS)
    }
    typed_columns = {
        "ctn": as_string(col("ctn"), or_integer=True),
        "iin": as_string(col("iin"), or_integer=True),
        "smartphone_id": as_integer(col("smartphone_id"), or_quoted=True),
        "income": as_number(col("income")),
        "creation_date": as_string(col("creation_date"), or_integer=True),
    }
    return (
        with_columns_evaluated_once(validated_df, **raw_columns)
        .withColumns(typed_columns)
        .drop("members")
    )
