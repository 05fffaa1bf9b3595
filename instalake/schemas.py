"""Explicit schemas for all data that is read or stored. Readers never use schema inference.

Timestamps are wall-clock values without a time zone.
"""

# Input tables
SHOP_PAGES = (
    "fetch_id bigint, url string, status int, html string, fetched_at timestamp_ntz"
)
OFFERS = "crawled_at timestamp_ntz, title string, price string, seller string, ram string, memory string"
SMARTPHONES = "smartphone_id bigint, smartphone_brand string, smartphone_model string, smartphone_price int"
BLACKLIST_DUMPS = (
    "dump_id bigint, file_name string, modified_at timestamp_ntz, payload binary"
)
BLACKLIST_LINES = "file_id bigint, line_no bigint, line_text string"
BLACKLIST_TOPIC = "topic_partition bigint, topic_offset bigint, sent_at timestamp_ntz, msg_key binary, msg_value binary"
BLACKLIST = "id bigint, phone string, datetime timestamp_ntz"
API_REQUESTS = "request_id bigint, url string, received_at timestamp_ntz, body string"
APPLICATIONS = (
    "application_id bigint, received_at timestamp_ntz, ctn string, iin string, "
    "smartphone_id bigint, income double, creation_date string"
)
DECISION_LOGS = (
    "id bigint, url string, ctn string, result string, log_timestamp timestamp_ntz"
)

TABLES = {
    "shop_pages": SHOP_PAGES,
    "offers": OFFERS,
    "smartphones": SMARTPHONES,
    "blacklist_dumps": BLACKLIST_DUMPS,
    "blacklist_lines": BLACKLIST_LINES,
    "blacklist_topic": BLACKLIST_TOPIC,
    "blacklist": BLACKLIST,
    "api_requests": API_REQUESTS,
    "applications": APPLICATIONS,
    "decision_logs": DECISION_LOGS,
}

# Read CSV columns as strings so a malformed value affects only one field or row and can be reported verbatim.
PRODUCTS_CSV = "title string, price string, seller string, ram string, memory string"
BLACKLIST_CSV = "id string, phone string, datetime string"

# The audit log plus the ID of the request or application that produced each row.
TRACED_LOGS = f"{DECISION_LOGS}, request_id bigint"
