"""DuckDB SQL for the results of the end-to-end flows, excluding steps that require HTML parsing."""

from instalake.plans.blacklist.sql import (
    DECODED_MESSAGES,
    DUMP_ENTRIES,
    ENCODED_LINES,
    MESSAGES,
    VALIDATED_RECORDS,
)
from instalake.plans.catalog.sql import same_model
from instalake.plans.lending.sql import ANSWERS_AND_ERRORS, answers

ENTRIES_WITHIN_KEY_RANGE = f"SELECT * FROM ({DUMP_ENTRIES}) WHERE id <= 65535"

# Requires a `page_prices` table with the brand, model and `new_price` parsed from the stored pages.
ANSWERS_AFTER_REFRESH = f"""
WITH {MESSAGES}, refreshed AS (
    SELECT smartphone_id, coalesce(new_price, smartphone_price) AS smartphone_price
    FROM smartphones s LEFT JOIN page_prices p ON {same_model("s", "p")}
), {answers("refreshed", "ctn IN (SELECT phone FROM blacklist UNION SELECT phone FROM topic_entries)")}
SELECT request_id, result, reason, error FROM answers
"""

# Requires a `cards` table with the reject `reason` (null if valid) of every card on the listing pages.
REJECTS_BY_STAGE = f"""
WITH reasons AS (
    SELECT 'cards' AS stage, reason FROM cards
    UNION ALL SELECT 'decode', reason FROM ({VALIDATED_RECORDS})
    UNION ALL SELECT 'publish', reason FROM ({ENCODED_LINES})
    UNION ALL SELECT 'ingest', nullif(status, 'ok') FROM ({DECODED_MESSAGES})
    UNION ALL SELECT 'decide', error FROM ({ANSWERS_AND_ERRORS})
)
SELECT stage, reason, count(*) AS rejects, count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share
FROM reasons GROUP BY stage, reason QUALIFY reason IS NOT NULL
"""
