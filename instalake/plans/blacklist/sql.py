"""Reference implementations of the blacklist queries in DuckDB SQL."""

ENTRY_COLUMNS = "id, phone, datetime"

# One row per complete dump record, encoded as 42 hexadecimal digits.
RAW_RECORDS = """raw_records AS (
    SELECT dump_id, unnest(range(len(pieces))) AS record_no, unnest(pieces) AS digits
    FROM (SELECT dump_id, regexp_extract_all(hex(payload), '.{42}') AS pieces FROM blacklist_dumps)
)"""

RECORDS = f"""{RAW_RECORDS}, record_fields AS (
    SELECT dump_id, record_no, ('0x' || digits[1:8])::BIGINT AS id, try(decode(unhex(digits[9:28]))) AS phone,
           ('0x' || digits[31:32] || digits[29:30])::INTEGER AS y,
           list_transform([33, 35, 37, 39, 41], lambda i: ('0x' || digits[i:i + 1])::INTEGER) AS t
    FROM raw_records
), timed_records AS (
    SELECT dump_id, record_no, id, phone,
           CASE WHEN y BETWEEN 1 AND 9999 AND t[3] < 24 AND t[4] < 60 AND t[5] < 60
                THEN try(make_timestamp(y, t[1], t[2], t[3], t[4], t[5])) END AS datetime
    FROM record_fields
), records AS (
    SELECT *, CASE WHEN phone IS NULL THEN 'bad_phone' WHEN datetime IS NULL THEN 'bad_time' END AS reason
    FROM timed_records
)"""


def _parse_timestamp(text_expr: str, digits_regex: str) -> str:
    pattern = f"[0-9]{{4}}-{digits_regex}-{digits_regex} {digits_regex}:{digits_regex}:{digits_regex}"
    parsed = f"try_strptime({text_expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND {text_expr} NOT LIKE '0000%' THEN {parsed} END"


MESSAGES = f"""message_objects AS (
    SELECT *, CASE WHEN encode(text) = msg_value AND json_valid(text) AND ltrim(text) LIKE '{{%' THEN text END AS doc
    FROM (SELECT *, decode(msg_value, 'replace') AS text FROM blacklist_topic)
), message_fields AS (
    SELECT topic_partition, topic_offset,
           CASE WHEN length(hex(msg_key)) BETWEEN 2 AND 8 THEN ('0x' || hex(msg_key))::BIGINT END AS key_id,
           CASE WHEN json_type(doc, 'id') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'id' AS BIGINT) END AS id,
           CASE WHEN json_type(doc, 'phone') = 'VARCHAR' THEN doc ->> 'phone' END AS phone,
           {_parse_timestamp("(doc ->> 'datetime')", "[0-9]{2}")} AS datetime, doc
    FROM message_objects
), messages AS (
    SELECT * EXCLUDE (doc),
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN id IS NULL OR phone IS NULL OR datetime IS NULL THEN 'bad_field'
                WHEN id NOT BETWEEN -2147483648 AND 2147483647 OR length(phone) > 10 THEN 'too_wide'
                ELSE 'ok' END AS status
    FROM message_fields
), topic_entries AS (
    SELECT {ENTRY_COLUMNS} FROM messages WHERE status = 'ok'
)"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_LINES = f"""split_lines AS (
    SELECT file_id, line_no, regexp_full_match(line_text, '{_FIELD},{_FIELD},{_FIELD}') AS well_formed,
           regexp_extract(line_text, '^{_FIELD},{_FIELD},{_FIELD}$', ['id', 'phone', 'time']) AS raw
    FROM blacklist_lines WHERE line_no <> 1
), unquoted_lines AS (
    SELECT *, list_transform([raw.id, raw.phone, raw.time],
                             lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM split_lines
), typed_lines AS (
    SELECT file_id, line_no, well_formed, fields[2] AS phone, fields[3] AS written,
           CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END AS id,
           {_parse_timestamp("fields[3]", "[0-9]{1,2}")} AS parsed
    FROM unquoted_lines
), screened_lines AS (
    SELECT *, strftime(parsed, '%Y-%m-%d %H:%M:%S') AS datetime,
           CASE WHEN NOT well_formed THEN 'bad_line' WHEN id IS NULL THEN 'bad_id' WHEN parsed IS NULL THEN 'bad_time'
                WHEN id NOT BETWEEN 0 AND 65535 THEN 'id_outside_key' END AS reason
    FROM typed_lines
), encoded_lines AS (
    SELECT *, CASE WHEN reason IS NULL THEN printf('%04x', id) END AS key_hex,
           CASE WHEN reason IS NULL
                THEN json_object('id', id, 'phone', phone, 'datetime', datetime)::VARCHAR END AS value_json
    FROM screened_lines
)"""

VALIDATED_RECORDS = f"WITH {RECORDS} SELECT * FROM records"
VALID_RECORDS = f"WITH {RECORDS} SELECT dump_id, record_no, {ENTRY_COLUMNS} FROM records WHERE reason IS NULL"
DUMP_ENTRIES = f"SELECT {ENTRY_COLUMNS} FROM ({VALID_RECORDS})"
DUMP_ENTRIES_AS_TEXT = f"SELECT id::VARCHAR AS id, phone, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime FROM ({VALID_RECORDS})"

DUMP_AUDIT = f"""
WITH {RECORDS}
SELECT dump_id, count(record_no) AS records, tail_bytes,
       count(*) FILTER (reason = 'bad_phone') AS bad_phone, count(*) FILTER (reason = 'bad_time') AS bad_time,
       count(*) FILTER (reason IS NULL AND id > 2147483647) AS over_column,
       count(*) FILTER (reason IS NULL AND id BETWEEN 65536 AND 2147483647) AS over_key,
       count(*) FILTER (reason IS NULL AND id <= 65535) AS loadable,
       min(datetime) FILTER (reason IS NULL) AS earliest, max(datetime) FILTER (reason IS NULL) AS latest
FROM (SELECT dump_id, (length(hex(payload)) // 2 % 21)::INTEGER AS tail_bytes FROM blacklist_dumps)
LEFT JOIN records USING (dump_id)
GROUP BY dump_id, tail_bytes
"""

MISSING_ENTRIES = f"SELECT * FROM ({DUMP_ENTRIES}) WHERE id <= 2147483647 EXCEPT SELECT {ENTRY_COLUMNS} FROM blacklist"
DISTINCT_ENTRIES = (
    f"SELECT {ENTRY_COLUMNS}, count(*) AS copies FROM blacklist GROUP BY ALL"
)

ENCODED_LINES = f"WITH {_LINES} SELECT file_id, line_no, key_hex, value_json, reason FROM encoded_lines"
PUBLISHED_LINES = f"WITH {_LINES} SELECT file_id, line_no, key_hex, value_json, {ENTRY_COLUMNS} FROM encoded_lines WHERE reason IS NULL"
PUBLISHED_MESSAGES = f"SELECT key_hex, value_json FROM ({PUBLISHED_LINES})"
LINE_TIMES = f"""
WITH {_LINES} SELECT file_id, line_no, written, parsed, datetime AS formatted FROM screened_lines WHERE well_formed
"""

DECODED_MESSAGES = f"WITH {MESSAGES} SELECT *, coalesce(key_id = id, false) AS key_matches FROM messages"

TOPIC_AND_TABLE_DIFFERENCES = f"""
WITH {MESSAGES}, counted AS (
    SELECT {ENTRY_COLUMNS}, count(*) FILTER (side = 'topic') AS in_topic, count(*) FILTER (side = 'table') AS in_table
    FROM (SELECT *, 'topic' AS side FROM topic_entries UNION ALL SELECT *, 'table' FROM blacklist) GROUP BY ALL
)
SELECT *, CASE WHEN in_table = 0 THEN 'not_loaded' WHEN in_topic = 0 THEN 'not_in_topic'
               WHEN in_table > in_topic THEN 'extra_copies' ELSE 'fewer_copies' END AS finding
FROM counted WHERE in_topic <> in_table
"""

PARTITION_HEALTH = """
WITH steps AS (
    SELECT topic_partition, topic_offset, topic_offset - lag(topic_offset) OVER in_order - 1 AS skipped,
           sent_at < max(sent_at) OVER in_order AS is_late,
           msg_value IS NOT NULL
               AND topic_offset > min(topic_offset) OVER (PARTITION BY topic_partition, msg_value) AS is_resent
    FROM blacklist_topic WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset)
)
SELECT topic_partition, count(*) AS messages, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
       count(*) FILTER (is_late) AS out_of_order, count(*) FILTER (is_resent) AS resent
FROM steps GROUP BY topic_partition
"""

HITS_PER_APPLICATION = """
SELECT *, hits > 0 AS blacklisted
FROM (SELECT application_id, (SELECT count(*) FROM blacklist WHERE phone = ctn) AS hits FROM applications)
"""

BLACKLISTED_APPLICATIONS = """
SELECT application_id, ctn, (SELECT min(datetime) FROM blacklist WHERE phone = ctn) AS listed_at
FROM applications WHERE ctn IN (SELECT phone FROM blacklist)
"""
