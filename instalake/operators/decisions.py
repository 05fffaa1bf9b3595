"""Lending rules: reject if the phone is blacklisted or the payment is too high for the income, otherwise approve."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from instalake.functions.prices import is_finite
from instalake.functions.times import whole_seconds
from instalake.operators.joins import lookup_join, prefilter_lookup
from instalake.operators.numbering import add_row_numbers_in_file_order, add_row_numbers
from instalake.operators.requests import parse_requests
from instalake.operators.screening import (
    LOG_LIMITS,
    exceeds_limits,
    first_matching_condition,
)
from instalake.operators.skew import RowSample, repartition_if_small

# Exact customer-facing text for results and rejection reasons.
APPROVED = "Одобрение"
REFUSED = "Отказ"
BLACKLIST_REASON = "Клиент находится в черном списке"
INCOME_REASON = "Клиент не имеет достаточный уровень дохода"

# Order applications by arrival time, with the ID as a tiebreaker.
ARRIVAL_ORDER = ("received_at", "application_id")

# Maps each outcome to its count column in reports.
OUTCOME_COUNTS = {
    "approve": "approved",
    "blacklist": "blacklist_rejects",
    "income": "income_rejects",
    "error": "errors",
}


@dataclass(frozen=True)
class Policy:
    """Equal, interest-free payments over `term_months`, each below `income_share` of the monthly income."""

    term_months: int = 12
    income_share: float = 0.2

    def __post_init__(self):
        if self.term_months < 1 or not self.income_share > 0:
            raise ValueError("the term and the income share must be positive")

    def payment(self, price: Column) -> Column:
        return price / float(self.term_months)

    def budget(self, income: Column) -> Column:
        return income * float(self.income_share)

    def affords(self, price: Column, income: Column) -> Column:
        """Check that the payment is strictly below the budget. Accepts plain numbers as well as columns."""
        return self.payment(price) < self.budget(income)


DEFAULT_POLICY = Policy()


def listed_phones(blacklist: DataFrame) -> DataFrame:
    """Aggregate by phone (`ctn`): the row count (`hits`), earliest `listed_at`, and whether any row is `undated`."""
    return (
        blacklist.where(col("phone").isNotNull())
        .groupBy(col("phone").alias("ctn"))
        .agg(
            count("*").alias("hits"),
            F.min("datetime").alias("listed_at"),
            bool_or(isnull("datetime")).alias("undated"),
        )
    )


def with_blacklist_hits(
    applications: DataFrame, blacklist: DataFrame, sample: RowSample | None = None
) -> DataFrame:
    """Add `hits`, the number of blacklist rows whose phone exactly matches `ctn`, and a `blacklisted` flag."""
    sample = sample or RowSample(applications)
    phones = prefilter_lookup(
        blacklist.select(col("phone").alias("ctn")), "ctn", sample
    )
    joined = lookup_join(
        applications,
        phones.groupBy("ctn").agg(count("*").alias("hits")),
        ["ctn"],
        sample=sample,
    )
    return joined.withColumns(
        {"hits": coalesce("hits", lit(0)), "blacklisted": isnotnull("hits")}
    )


def with_catalog(
    applications: DataFrame, catalog: DataFrame, sample: RowSample | None = None
) -> DataFrame:
    """Add the `brand` and `price` of the requested smartphone, or nulls if it is not in the catalog."""
    models = catalog.select(
        "smartphone_id",
        col("smartphone_brand").alias("brand"),
        col("smartphone_price").alias("price"),
    )
    sample = sample or RowSample(applications)
    return lookup_join(
        applications,
        prefilter_lookup(models, "smartphone_id", sample),
        ["smartphone_id"],
        sample=sample,
    )


def outcome(price: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the first matching outcome: 'blacklist', 'error', 'income' or 'approve'.

    Requires the `blacklisted` and `income` columns. An unknown price or income is an error, so it is never approved.
    """
    income = col("income")
    return (
        when(col("blacklisted"), "blacklist")
        .when(price.isNull() | ~is_finite(income), "error")
        .when(policy.affords(price, income), "approve")
        .otherwise("income")
    )


def with_outcomes(
    applications: DataFrame,
    blacklist: DataFrame,
    catalog: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    sample: RowSample | None = None,
) -> DataFrame:
    """Enrich parsed applications with the blacklist and catalog columns, then add the `outcome`."""
    sample = sample or RowSample(applications)
    enriched = with_catalog(
        with_blacklist_hits(applications, blacklist, sample), catalog, sample
    )
    return enriched.withColumn("outcome", outcome(col("price"), policy))


def is_approved() -> Column:
    """Return whether the application's `outcome` is an approval."""
    return col("outcome") == "approve"


def result_text() -> Column:
    """Return the customer-facing text for the outcome, or null for an error."""
    return when(is_approved(), APPROVED).when(col("outcome") != "error", REFUSED)


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count the applications with each outcome."""
    return [
        count_if(col("outcome") == value).alias(name)
        for value, name in OUTCOME_COUNTS.items()
    ]


def financed() -> Column:
    """Return an aggregate expression that sums the prices of approved applications."""
    return F.sum(when(is_approved(), col("price")).otherwise(0)).alias("financed")


def answer_requests(
    requests: DataFrame,
    blacklist: DataFrame,
    catalog: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate raw requests and apply the lending rules, adding `ctn` and either a response or an `error`.

    A response has a `result`, a `reason` if rejected, and both serialized as `response_json`. The error codes are
    'bad_request', 'too_long' (the request exceeds the audit log's length limits), 'no_price' and 'no_income'.
    """
    sample = RowSample(requests, parse_requests)
    decisions = with_outcomes(
        parse_requests(repartition_if_small(requests)),
        blacklist,
        catalog,
        policy,
        sample,
    )
    is_error_outcome = col("outcome") == "error"
    error = first_matching_condition(
        bad_request=~col("accepted"),
        too_long=exceeds_limits(LOG_LIMITS, "url", "ctn"),
        no_price=is_error_outcome & isnull("price"),
        no_income=is_error_outcome,
    )
    reason = when(col("outcome") == "blacklist", BLACKLIST_REASON).when(
        col("outcome") == "income", INCOME_REASON
    )
    has_response = isnull("error")
    return (
        decisions.withColumn("error", error)
        .withColumns(
            {
                "result": when(has_response, result_text()),
                "reason": when(has_response, reason),
            }
        )
        .withColumn(
            "response_json",
            when(
                has_response,
                to_json(struct("result", "reason"), {"ignoreNullFields": "true"}),
            ),
        )
        .select(*requests.columns, "ctn", "result", "reason", "error", "response_json")
    )


def log_rows(answers: DataFrame, first_id: int = 1) -> DataFrame:
    """Build one audit row per response, with consecutive IDs in arrival order and whole-second timestamps."""
    audit_df = answers.select("request_id", "url", "ctn", "result", "received_at")
    return _to_audit_log(
        add_row_numbers(audit_df, ["received_at", "request_id"], "id", first_id)
    )


def log_rows_as_stored(answers: DataFrame, first_id: int = 1) -> DataFrame:
    """Like `log_rows`, but for responses read from Parquet. Assign IDs in file order, without sorting."""
    return _to_audit_log(add_row_numbers_in_file_order(answers, "id", first_id))


def _to_audit_log(numbered_df: DataFrame) -> DataFrame:
    return numbered_df.select(
        "id",
        "url",
        "ctn",
        "result",
        whole_seconds(col("received_at")).alias("log_timestamp"),
        "request_id",
    )
