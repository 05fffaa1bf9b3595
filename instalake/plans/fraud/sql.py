"""DuckDB SQL for the fraud queries, except those that traverse the identity graph."""

from instalake.plans.lending.sql import DECIDED

PHONE_ACTIVITY = """
SELECT application_id, count(*) OVER past_hour AS last_hour, count(*) OVER past_day AS last_day,
       count(DISTINCT iin) OVER past_day AS iins_last_day,
       lag(application_id) OVER (PARTITION BY ctn ORDER BY received_at, application_id) AS previous_id
FROM applications WHERE ctn IS NOT NULL
WINDOW past_hour AS (PARTITION BY ctn ORDER BY received_at RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW),
       past_day AS (PARTITION BY ctn ORDER BY received_at RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)
"""

INCOME_INCREASES = f"""
WITH {DECIDED}, attempts AS (
    SELECT *, row_number() OVER (PARTITION BY iin ORDER BY received_at, application_id) AS place FROM decided
)
SELECT later.application_id, earlier.application_id AS rejected_id, earlier.income AS old_income,
       later.income AS new_income,
       earlier.smartphone_id = later.smartphone_id AS same_model
FROM attempts later JOIN attempts earlier ON earlier.iin = later.iin AND earlier.place = later.place - 1
WHERE later.outcome = 'approve' AND earlier.outcome = 'income' AND earlier.income < later.income
  AND later.received_at <= earlier.received_at + INTERVAL 168 HOUR
"""

_FORM_COLUMNS = "ctn, iin, smartphone_id, income, creation_date"
RESUBMISSIONS = f"""
WITH flagged AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER alike + INTERVAL 60 SECOND, true) AS starts_chain
    FROM applications WINDOW alike AS (PARTITION BY {_FORM_COLUMNS} ORDER BY received_at, application_id)
), chained AS (
    SELECT *,
           count(*) FILTER (starts_chain) OVER (PARTITION BY {_FORM_COLUMNS} ORDER BY received_at, application_id) AS chain_no
    FROM flagged
)
SELECT application_id, first_value(application_id) OVER in_chain AS original_id,
       row_number() OVER in_chain - 1 AS repeat_no
FROM chained WINDOW in_chain AS (PARTITION BY {_FORM_COLUMNS}, chain_no ORDER BY received_at, application_id)
QUALIFY repeat_no > 0
"""


def _canonicalize_phone(phone: str) -> str:
    digits = f"regexp_replace({phone}, '[^0-9]', '', 'g')"
    national = f"CASE WHEN regexp_full_match({digits}, '[78].{{10}}') THEN substr({digits}, 2) ELSE {digits} END"
    return f"nullif(ltrim({national}, '0'), '')"


PHONE_FORMAT_MISMATCHES = f"""
SELECT application_id, ctn, {_canonicalize_phone("ctn")} AS canonical, min(phone) AS listed_phone, count(*) AS hits
FROM (SELECT * FROM applications WHERE NOT EXISTS (SELECT 1 FROM blacklist WHERE phone = ctn))
JOIN blacklist ON {_canonicalize_phone("ctn")} = {_canonicalize_phone("phone")}
GROUP BY application_id, ctn
"""
