"""The decision job, which reads raw requests and writes responses, audit log rows and errors."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    substring_index,
    when,
)

from instalake import schemas
from instalake.functions.json_objects import get_member_names, parse_json_object
from instalake.operators.decisions import (
    DEFAULT_POLICY,
    Policy,
    answer_requests,
    log_rows,
    log_rows_as_stored,
)
from instalake.operators.requests import (
    APPLICATION_FIELDS,
    REQUEST_KEYS,
    parse_requests,
)
from instalake.operators.screening import LOG_LIMITS, exceeds_limits
from instalake.operators.skew import repartition_if_small
from instalake.sources.datasets import read_table, read_tables
from instalake.sources.filesystem import generate_run_id
from instalake.sources.quarantine import Quarantine
from instalake.sources.tables import AppendTable, FolderTable, column_names
from instalake.workspace import materialize, new_scratch_path

ANSWERS_SCHEMA = "request_id bigint, result string, reason string"
DECIDED_REQUESTS_SCHEMA = f"{schemas.API_REQUESTS}, ctn string, result string, reason string, error string, response_json string"
PARSED_APPLICATIONS_SCHEMA = schemas.APPLICATIONS.replace(
    "application_id", "request_id"
)


@dataclass(frozen=True)
class DecisionOutputs:
    """The decision job's sinks: responses, audit rows, errors and the `decided` batches they are derived from.

    Log ids are unique and gapless. Unless `ids_by_arrival` is disabled, ids within a batch also follow request
    arrival order, which requires a global sort.
    """

    answers: AppendTable
    log: AppendTable
    quarantine: Quarantine
    decided: FolderTable
    ids_by_arrival: bool = True

    @classmethod
    def under(
        cls, spark: SparkSession, base_path: str, ids_by_arrival: bool = True
    ) -> "DecisionOutputs":
        """Create all four sinks under `base_path`. Responses are written as JSON Lines, omitting null reasons."""
        return cls(
            FolderTable(
                spark, f"{base_path}/answers", ANSWERS_SCHEMA, file_format="json"
            ),
            FolderTable(spark, f"{base_path}/logs", schemas.TRACED_LOGS),
            Quarantine(spark, f"{base_path}/quarantine"),
            FolderTable(spark, f"{base_path}/decided", DECIDED_REQUESTS_SCHEMA),
            ids_by_arrival,
        )


def append_to_log(
    responses: DataFrame,
    log: AppendTable,
    load_id: str | None = None,
    build_log_rows: Callable[[DataFrame, int], DataFrame] = log_rows,
) -> DataFrame:
    """Append the responses to the log with sequential ids following its maximum id, and return those rows.

    Idempotent per `load_id`: an existing load is not appended again, and its rows are returned with their original ids.
    """
    log.create()
    if load_id and (first_id := log.first_in_load(load_id)) is not None:
        return build_log_rows(responses, first_id)
    max_id = log.highest("id")
    rows = build_log_rows(responses, 1 if max_id is None else max_id + 1)
    log.append(rows, load_id)
    return rows


def run_decisions(
    requests: DataFrame,
    blacklist: DataFrame,
    catalog: DataFrame,
    outputs: DecisionOutputs,
    policy: Policy = DEFAULT_POLICY,
    load_id: str | None = None,
) -> DataFrame:
    """Evaluate the requests, write each response and its audit row, and return every request's response or error.

    Failed requests are quarantined with their body under the 'decide' stage and produce no audit row.

    Decisions are persisted once per `load_id`, and all other outputs are derived from that copy. A retry therefore
    completes an interrupted run with the same decisions, even if the lookup tables have since changed.
    """
    has_error = isnotnull("error")
    load_id = load_id or generate_run_id()
    results = answer_requests(requests, blacklist, catalog, policy).withColumn(
        "body", when(has_error, col("body"))
    )
    build_log_rows = log_rows
    if not outputs.ids_by_arrival:
        # Sort errors to the end of each file so that the responses' row indexes are contiguous.
        results = results.sortWithinPartitions(has_error)
        build_log_rows = log_rows_as_stored
    outputs.decided.append(results, load_id)
    decisions = outputs.decided.read_loads(load_id)
    errors = decisions.where(has_error).select(
        *column_names(schemas.API_REQUESTS), col("error").alias("reason")
    )
    outputs.quarantine.put("decide", errors, load_id)
    outputs.answers.append(decisions.where(~has_error), load_id)
    append_to_log(decisions.where(~has_error), outputs.log, load_id, build_log_rows)
    return decisions.select("request_id", "result", "reason", "error", "response_json")


def run_request_parsing(
    requests: DataFrame, applications: AppendTable, quarantine: Quarantine
) -> DataFrame:
    """Append well-formed requests to a typed table, quarantine the rest under the 'parse' stage, and return both."""
    is_accepted = col("accepted")
    parsed = materialize(
        parse_requests(repartition_if_small(requests)).withColumn(
            "body", when(~is_accepted, col("body"))
        )
    )
    quarantine.put(
        "parse",
        parsed.where(~is_accepted).select(
            *requests.columns, lit("bad_request").alias("reason")
        ),
    )
    applications.append(parsed.where(is_accepted))
    return parsed.select("request_id", "accepted", *APPLICATION_FIELDS)


def profile_request_schemas(requests: DataFrame) -> DataFrame:
    """Report each endpoint's top-level key sets and when they were seen; `shape` is null for non-object bodies."""
    key_set = array_join(get_member_names(parse_json_object(col("body"))), ",")
    return (
        repartition_if_small(requests)
        .groupBy(
            substring_index("url", "?", 1).alias("endpoint"), key_set.alias("shape")
        )
        .agg(
            count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("expected", col("shape").eqNullSafe(",".join(sorted(REQUEST_KEYS))))
    )


def decide_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the decision job over all pending requests."""
    outputs = DecisionOutputs.under(
        spark, new_scratch_path(spark, "decisions"), ids_by_arrival=False
    )
    return run_decisions(
        *read_tables(spark, data_dir, "api_requests", "blacklist", "smartphones"),
        outputs,
    )


def parse_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all pending requests into typed applications."""
    output_path = new_scratch_path(spark, "parsing")
    applications = FolderTable(
        spark, f"{output_path}/applications", PARSED_APPLICATIONS_SCHEMA
    )
    quarantine = Quarantine(spark, f"{output_path}/quarantine")
    return run_request_parsing(
        read_table(spark, data_dir, "api_requests"), applications, quarantine
    )


def request_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per endpoint: bodies with missing, extra or misspelled keys, and when they first appeared."""
    return profile_request_schemas(read_table(spark, data_dir, "api_requests"))


def decision_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON response for every request that evaluates without error; nothing is written."""
    return _answer_pending_requests(spark, data_dir).select(
        "request_id", "response_json"
    )


def audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that processing all pending requests would append to an empty audit log."""
    return log_rows(
        materialize(
            _answer_pending_requests(spark, data_dir).drop("body", "response_json")
        )
    )


def log_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's URL and phone number are within the audit log's column limits."""
    parsed = parse_requests(
        repartition_if_small(read_table(spark, data_dir, "api_requests"))
    )
    return parsed.select(
        "request_id",
        *(
            (~exceeds_limits(LOG_LIMITS, name)).alias(f"{name}_fits")
            for name in ("url", "ctn")
        ),
    )


def _answer_pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    results = answer_requests(
        *read_tables(spark, data_dir, "api_requests", "blacklist", "smartphones")
    )
    return results.where(isnull("error"))
