"""DuckDB reference queries for the expected contents of each stream's sink after all input is processed."""

from instalake.plans.blacklist.sql import ENTRY_COLUMNS, MESSAGES, RECORDS
from instalake.plans.catalog.sql import MEAN_PRICE, MODEL_COLUMNS, MODEL_OFFERS
from instalake.plans.lending.sql import AUDIT_ROWS, DECIDED, FINANCED, OUTCOME_COUNTS

ALL_MESSAGES = "SELECT * FROM blacklist_topic"
TOPIC_ENTRIES = f"WITH {MESSAGES} SELECT * FROM topic_entries"
DISTINCT_TOPIC_ENTRIES = f"WITH {MESSAGES} SELECT DISTINCT * FROM topic_entries"
EXTENDED_BLACKLIST = f"WITH {MESSAGES} SELECT {ENTRY_COLUMNS} FROM blacklist UNION ALL SELECT * FROM topic_entries"

PHONE_STATES = f"""
WITH {MESSAGES}
SELECT phone, count(*) AS messages, min(datetime) AS first_listed, max(datetime) AS last_listed,
       last(id ORDER BY datetime, id) AS latest_id
FROM topic_entries GROUP BY phone
"""

RECORDS_OF_DISTINCT_DUMPS = f"""
WITH {RECORDS}
SELECT content_hash, record_no, {ENTRY_COLUMNS}
FROM (SELECT sha256(payload) AS content_hash, min(dump_id) AS dump_id FROM blacklist_dumps GROUP BY ALL)
JOIN records USING (dump_id) WHERE reason IS NULL
"""

RUNNING_CATALOG = f"""
WITH {MODEL_OFFERS}
SELECT {MODEL_COLUMNS}, count(*) AS offers, {MEAN_PRICE} AS smartphone_price, max(crawled_at) AS last_crawled
FROM model_offers GROUP BY ALL
"""

# The log ids assume that the stream processes all requests in a single micro-batch.
LOGGED_REQUESTS = f"SELECT request_id, id AS log_id, url, ctn, result, log_timestamp FROM ({AUDIT_ROWS})"

HOURLY_OUTCOMES = f"""
WITH {DECIDED}
SELECT date_trunc('hour', received_at) AS hour_start, {OUTCOME_COUNTS}, {FINANCED} FROM decided GROUP BY ALL
"""

REFUSAL_ALERTS = """
SELECT ctn, time_bucket(INTERVAL 15 MINUTE, log_timestamp) - to_minutes(earlier) AS window_start,
       count(*) AS decisions, count(*) FILTER (result = 'Отказ') AS refusals
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM decision_logs WHERE ctn IS NOT NULL)
GROUP BY ALL HAVING refusals >= 3
"""

LISTING_ALERTS = f"""
WITH {MESSAGES}
SELECT application_id, ctn, min(datetime) AS listed_at
FROM applications JOIN topic_entries ON phone = ctn AND datetime > received_at
    AND datetime <= received_at + INTERVAL 720 HOUR
GROUP BY ALL
"""

SESSIONS = """
WITH flagged AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER in_order + INTERVAL 30 MINUTE, true) AS starts_session
    FROM applications WHERE iin IS NOT NULL WINDOW in_order AS (PARTITION BY iin ORDER BY received_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts_session) OVER (PARTITION BY iin ORDER BY received_at) AS session_no FROM flagged
)
SELECT iin, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS applications,
       count(DISTINCT smartphone_id) AS models, count(DISTINCT ctn) AS phones
FROM numbered GROUP BY iin, session_no
"""
