"""DuckDB SQL implementations of the lending queries."""

from instalake.plans.catalog.sql import (
    CRAWL_PRICES,
    LAST_CRAWL_PRICES,
    MODEL_OFFERS,
    same_model,
)

IS_BLACKLISTED = "EXISTS (SELECT 1 FROM blacklist WHERE phone = ctn)"
_WAS_BLACKLISTED = "EXISTS (SELECT 1 FROM blacklist WHERE phone = ctn AND coalesce(datetime <= received_at, true))"


def outcome(price: str, blacklist_predicate: str = IS_BLACKLISTED) -> str:
    """Return the SQL CASE expression that applies the lending rule."""
    return f"""CASE WHEN {blacklist_predicate} THEN 'blacklist'
                    WHEN {price} IS NULL OR income IS NULL OR NOT isfinite(income) THEN 'error'
                    WHEN {price} / 12 >= income * 0.2::DOUBLE THEN 'income' ELSE 'approve' END"""


DECIDED = f"""decided AS (
    SELECT applications.*, date_trunc('month', received_at)::DATE AS month_start,
           smartphone_brand AS brand, smartphone_price AS price, {outcome("smartphone_price")} AS outcome
    FROM applications LEFT JOIN smartphones USING (smartphone_id)
)"""
OUTCOME_COUNTS = """count(*) FILTER (outcome = 'approve') AS approved,
    count(*) FILTER (outcome = 'blacklist') AS blacklist_rejects,
    count(*) FILTER (outcome = 'income') AS income_rejects, count(*) FILTER (outcome = 'error') AS errors"""
FINANCED = "coalesce(sum(price) FILTER (outcome = 'approve'), 0)::BIGINT AS financed"
_RESULT = "CASE WHEN outcome = 'approve' THEN 'Одобрение' WHEN outcome <> 'error' THEN 'Отказ' END"


def _json_text_field(name: str) -> str:
    return f"CASE WHEN json_type(doc, '{name}') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> '{name}' END"


_REQUESTS = f"""shaped AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT'
                   THEN coalesce(array_to_string(list_sort(list_distinct(json_keys(body))), ','), '') END AS shape,
           coalesce(shape = 'creationDate,ctn,iin,income,smartphoneID', false) AS accepted,
           CASE WHEN accepted THEN body END AS doc
    FROM api_requests
), parsed AS (
    SELECT request_id, url, received_at, accepted, {_json_text_field("ctn")} AS ctn, {_json_text_field("iin")} AS iin,
           CASE WHEN regexp_full_match(doc ->> 'smartphoneID', '-?[0-9]+')
                THEN try_cast(doc ->> 'smartphoneID' AS BIGINT) END AS smartphone_id,
           CASE WHEN isfinite(try_cast(doc ->> 'income' AS DOUBLE)) THEN (doc ->> 'income')::DOUBLE END AS income,
           {_json_text_field("creationDate")} AS creation_date
    FROM shaped
)"""


def answers(
    catalog_table: str = "smartphones", blacklist_predicate: str = IS_BLACKLISTED
) -> str:
    """Build a chain of CTEs ending in `answers`, which has one row per request."""
    return f"""{_REQUESTS}, judged AS (
        SELECT *, {outcome("smartphone_price", blacklist_predicate)} AS verdict
        FROM parsed LEFT JOIN {catalog_table} USING (smartphone_id)
    ), checked AS (
        SELECT request_id, url, ctn, received_at,
               CASE WHEN NOT accepted THEN 'bad_request' WHEN length(ctn) > 10 OR length(url) > 255 THEN 'too_long'
                    WHEN verdict = 'error' AND smartphone_price IS NULL THEN 'no_price'
                    WHEN verdict = 'error' THEN 'no_income' END AS error,
               CASE WHEN error IS NULL THEN verdict END AS outcome
        FROM judged
    ), answers AS (
        SELECT *, {_RESULT} AS result,
               CASE outcome WHEN 'blacklist' THEN 'Клиент находится в черном списке'
                            WHEN 'income' THEN 'Клиент не имеет достаточный уровень дохода' END AS reason,
               '{{"result":"' || result || '"' || coalesce(',"reason":"' || reason || '"', '') || '}}' AS response_json
        FROM checked
    )"""


PARSED_REQUESTS = f"WITH {_REQUESTS} SELECT * EXCLUDE (url, received_at) FROM parsed"
ANSWERS_AND_ERRORS = f"WITH {answers()} SELECT request_id, result, reason, error, response_json FROM answers"
RESPONSES = f"WITH {answers()} SELECT request_id, response_json FROM answers WHERE error IS NULL"

AUDIT_ROWS = f"""
WITH {answers()}
SELECT row_number() OVER (ORDER BY received_at, request_id) AS id, url, ctn, result,
       date_trunc('second', received_at) AS log_timestamp, request_id
FROM answers WHERE error IS NULL
"""

LOG_COLUMN_LENGTH_CHECKS = f"""
WITH {_REQUESTS}
SELECT request_id, length(url) <= 255 AS url_fits, coalesce(length(ctn) <= 10, true) AS ctn_fits FROM parsed
"""

REQUEST_SHAPES = f"""
WITH {_REQUESTS}
SELECT split_part(url, '?', 1) AS endpoint, shape, count(*) AS requests, min(received_at) AS first_seen,
       max(received_at) AS last_seen, accepted AS expected
FROM shaped GROUP BY ALL
"""

OUTCOMES = (
    f"WITH {DECIDED} SELECT application_id, outcome, {_RESULT} AS result FROM decided"
)
PRICED_OUTCOMES = f"WITH {DECIDED} SELECT application_id, price, price / 12 AS monthly_payment, outcome FROM decided"
REQUESTED_PRICES = (
    f"WITH {DECIDED} SELECT application_id, smartphone_id, brand, price FROM decided"
)

PAYMENTS_AND_BUDGETS = f"""
WITH {DECIDED}
SELECT application_id, price / 12 AS monthly_payment,
       CASE WHEN isfinite(income) THEN income * 0.2::DOUBLE END AS monthly_budget,
       monthly_payment < monthly_budget AS affordable
FROM decided
"""

APPENDED_LOG_ROWS = f"""
WITH {DECIDED}
SELECT application_id,
       (SELECT coalesce(max(id), 0)
        FROM decision_logs) + row_number() OVER (ORDER BY received_at, application_id) AS id,
       'https://batch.lender.example/get_result' AS url, ctn, {_RESULT} AS result,
       date_trunc('second', received_at) AS log_timestamp
FROM decided WHERE outcome <> 'error' AND coalesce(length(ctn), 0) <= 10
"""

POINT_IN_TIME_OUTCOMES = f"""
WITH {MODEL_OFFERS}, {CRAWL_PRICES}, priced AS (
    SELECT a.*, crawled_at AS priced_at, crawl_price AS price
    FROM applications a LEFT JOIN smartphones s USING (smartphone_id)
    LEFT JOIN crawl_prices p
        ON p.smartphone_brand = s.smartphone_brand AND p.smartphone_model = s.smartphone_model
            AND crawled_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY crawled_at DESC) = 1
)
SELECT application_id, priced_at, price,
       {outcome("price", _WAS_BLACKLISTED)} AS outcome
FROM priced
"""

POLICY_TOTALS = f"""
WITH {DECIDED}, policies AS (
    SELECT * FROM unnest([6, 12, 18, 24, 36]) AS t(term_months), unnest([10, 15, 20, 25, 30]) AS s(share_pct)
), judged AS (
    SELECT term_months, share_pct, price, price / term_months < income * (share_pct / 100) AS passes
    FROM policies LEFT JOIN decided ON outcome IN ('approve', 'income')
)
SELECT term_months, share_pct, count(*) FILTER (passes) AS approved, count(*) FILTER (NOT passes) AS income_rejects,
       coalesce(sum(price) FILTER (passes), 0)::BIGINT AS financed
FROM judged GROUP BY ALL
"""

OUTCOME_CUBE = f"""
WITH {DECIDED}
SELECT ['month_brand', 'month', 'brand', 'all'][grouping(month_start, brand) + 1] AS grain, month_start, brand,
       {OUTCOME_COUNTS}, count(DISTINCT iin) AS applicants, approved / nullif(count(*) - errors, 0) AS approval_rate
FROM decided GROUP BY CUBE (month_start, brand)
"""

REPRICED_OUTCOMES = f"""
WITH {DECIDED}, {MODEL_OFFERS}, {LAST_CRAWL_PRICES}, repriced AS (
    SELECT smartphone_id, coalesce(new_price, smartphone_price) AS new_price
    FROM smartphones s LEFT JOIN last_prices p ON {same_model("s", "p")}
), compared AS (
    SELECT application_id, price AS old_price, new_price, outcome AS old_outcome, {outcome("new_price")} AS new_outcome
    FROM decided JOIN repriced USING (smartphone_id)
)
SELECT * FROM compared WHERE old_outcome <> new_outcome
"""

MOST_EXPENSIVE_AFFORDABLE_PHONES = f"""
WITH {DECIDED}
SELECT application_id, s.smartphone_id AS alternative_id, smartphone_price AS alternative_price
FROM (SELECT * FROM decided WHERE outcome = 'income') LEFT JOIN smartphones s
    ON smartphone_brand = brand AND smartphone_price > 0 AND smartphone_price / 12 < income * 0.2::DOUBLE
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY smartphone_price DESC, s.smartphone_id) = 1
"""

STACKED_PLANS = f"""
WITH RECURSIVE {DECIDED}, plans AS (
    SELECT *, row_number() OVER (PARTITION BY iin ORDER BY received_at, application_id) AS place
    FROM decided WHERE outcome = 'approve' AND iin IS NOT NULL
), walk AS (
    SELECT application_id, iin, place, price, 0::BIGINT AS committed, true AS granted FROM plans WHERE place = 1
    UNION ALL
    SELECT p.application_id, p.iin, p.place, p.price, w.committed + w.price * w.granted::INTEGER AS balance,
           (balance + p.price) / 12 < p.income * 0.2::DOUBLE
    FROM walk w JOIN plans p ON p.iin = w.iin AND p.place = w.place + 1
)
SELECT application_id, iin, committed, granted FROM walk
"""

PAYMENTS_DUE = f"""
WITH {DECIDED}
SELECT month_start AS approved_month, (month_start + to_months(instalment::INTEGER))::DATE AS due_month,
       count(*) AS plans, sum(price / 12) AS amount_due
FROM (SELECT *, unnest(range(1, 13)) AS instalment FROM decided WHERE outcome = 'approve') GROUP BY ALL
"""

TOP_MODELS = f"""
WITH {DECIDED}, models AS (
    SELECT month_start, brand, smartphone_id, count(*) AS requested, count(*) FILTER (outcome = 'approve') AS approved
    FROM decided WHERE brand IS NOT NULL GROUP BY ALL HAVING approved > 0
)
SELECT month_start, brand,
       (row_number() OVER (PARTITION BY month_start, brand ORDER BY approved DESC, smartphone_id))::INTEGER AS place,
       smartphone_id, requested, approved,
       approved / sum(approved) OVER (PARTITION BY month_start, brand) AS brand_share
FROM models QUALIFY place <= 3
"""

APPLICANT_PROFILES = f"""
WITH {DECIDED}
SELECT iin, count(*) AS applications, count(*) FILTER (outcome = 'approve') AS approved,
       count(*) FILTER (outcome = 'blacklist') AS blacklist_rejects, {FINANCED}, count(DISTINCT ctn) AS phones,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       last(ctn ORDER BY received_at, application_id) FILTER (ctn IS NOT NULL) AS latest_ctn,
       last(income ORDER BY received_at, application_id) FILTER (income IS NOT NULL) AS latest_income
FROM decided WHERE iin IS NOT NULL GROUP BY iin
"""

DAILY_LOG_TOTALS = """
SELECT log_timestamp::DATE AS log_date, count(*) AS log_rows, count(*) FILTER (result = 'Одобрение') AS approved,
       count(*) FILTER (result = 'Отказ') AS rejected, count(DISTINCT ctn) AS phones, min(id) AS first_id,
       max(id) AS last_id
FROM decision_logs GROUP BY ALL
"""

BLACKLISTED_APPROVALS = """
SELECT id AS log_id, ctn, listed_at,
       CASE WHEN listed_at > log_timestamp THEN 'listed_later' WHEN listed_at <= log_timestamp THEN 'already_listed'
            ELSE 'undated' END AS timing,
       (listed_at::DATE - log_timestamp::DATE)::INTEGER AS days_until
FROM decision_logs JOIN (SELECT phone, min(datetime) AS listed_at FROM blacklist GROUP BY phone) ON phone = ctn
WHERE result = 'Одобрение'
"""

RECOVERY_COHORTS = """
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY ctn ORDER BY log_timestamp, id) AS place
    FROM decision_logs WHERE ctn IS NOT NULL
), refusals AS (
    SELECT ctn, min(place) AS place, min(log_timestamp) AS refused_at FROM calls WHERE result = 'Отказ' GROUP BY ctn
), phones AS (
    SELECT refused_at,
           (SELECT min(log_timestamp)
            FROM calls WHERE ctn = r.ctn AND place > r.place AND result = 'Одобрение') AS back_at
    FROM refusals r
)
SELECT date_trunc('week', refused_at)::DATE AS week_start, count(*) AS phones,
       count(*) FILTER (back_at <= refused_at + INTERVAL 24 HOUR) AS within_day,
       count(*) FILTER (back_at <= refused_at + INTERVAL 168 HOUR) AS within_week,
       count(*) FILTER (back_at <= refused_at + INTERVAL 720 HOUR) AS within_month, count(back_at) AS ever
FROM phones GROUP BY ALL
"""

POPULATION_STABILITY = f"""
WITH {_REQUESTS}, sides AS (
    SELECT true AS is_past, smartphone_id, income FROM applications
    UNION ALL SELECT false, smartphone_id, income FROM parsed WHERE accepted
), features AS (
    SELECT is_past, unnest(['income', 'price', 'burden']) AS feature,
           unnest([income, smartphone_price::DOUBLE,
                   CASE WHEN isfinite(income) AND income > 0 THEN smartphone_price::DOUBLE / 12 / income END]) AS value
    FROM sides LEFT JOIN smartphones USING (smartphone_id)
), ranked AS (
    SELECT feature, list(value ORDER BY value) AS past FROM features WHERE is_past AND isfinite(value) GROUP BY feature
), cuts AS MATERIALIZED (
    SELECT feature, [past[(k * len(past) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM ranked
), banded AS (
    SELECT feature, is_past,
           CASE WHEN isfinite(value) THEN 1 + coalesce(len([cut FOR cut IN cuts IF cut < value]), 0) ELSE 0 END AS band
    FROM features LEFT JOIN cuts USING (feature)
    UNION ALL SELECT feature, NULL, unnest(range(11)) FROM (SELECT unnest(['income', 'price', 'burden']) AS feature)
), shares AS (
    SELECT feature, band::INTEGER AS band, count(*) FILTER (is_past) AS past_rows,
           count(*) FILTER (NOT is_past) AS waiting_rows,
           (past_rows + 1) / sum(past_rows + 1) OVER (PARTITION BY feature) AS p,
           (waiting_rows + 1) / sum(waiting_rows + 1) OVER (PARTITION BY feature) AS q
    FROM banded GROUP BY feature, band
)
SELECT * EXCLUDE (p, q), (q - p) * ln(q / p) AS contribution,
       sum((q - p) * ln(q / p)) OVER (PARTITION BY feature) AS stability_index
FROM shares
"""
