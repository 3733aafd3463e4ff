"""SQL specifications for ``messages``, excluding results that require Avro decoding."""

from rowtide.catalog import ADDRESSES, CUSTOMERS
from rowtide.plans.common_sql import RECORDS_CTE

_DOCUMENTS_CTE = """
documents AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM json_messages)"""


def _json_integer_sql(path: str) -> str:
    is_integer = f"json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(doc ->> '{path}' AS BIGINT) END"


FRAME_STATUS = f"""
WITH {RECORDS_CTE}
SELECT topic, partition_no, offset_no,
    CASE WHEN msg_value IS NULL THEN 'tombstone'
        WHEN octet_length(msg_value) <= 5 THEN 'too_small'
        WHEN schema_id IS NULL THEN 'bad_magic'
        WHEN schema_id NOT IN (SELECT schema_id FROM registry_schemas) THEN 'unknown_schema'
        ELSE 'ok' END AS status,
    schema_id, octet_length(msg_value)::INT AS value_bytes
FROM records"""

SCHEMA_VERSION_USAGE = f"""
WITH {RECORDS_CTE},
fields AS (
    SELECT DISTINCT schema_id, unnest(json_extract(schema_json, '$.fields[*]')) AS field
    FROM registry_schemas
),
images AS (
    SELECT schema_id, array_to_string(field ->> '$.type[*].fields[*].name', ',') AS image_fields
    FROM fields WHERE (field ->> 'name') = 'before'
)
SELECT topic, schema_id, count(*) AS records, min(broker_ts) AS first_seen,
    max(broker_ts) AS last_seen,
    schema_id IN (SELECT schema_id FROM registry_schemas) AS registered, image_fields
FROM records LEFT JOIN images USING (schema_id)
WHERE schema_id IS NOT NULL GROUP BY topic, schema_id, image_fields"""

TOPIC_COMPACTION = f"""
WITH {RECORDS_CTE}
SELECT topic, partition_no, offset_no, broker_ts, hex(msg_key) AS key_hex,
    CASE WHEN msg_key IS NULL THEN 0 ELSE count(*) OVER same_key - 1 END AS superseded
FROM records
WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key)
QUALIFY msg_key IS NULL OR (offset_no = max(offset_no) OVER same_key AND msg_value IS NOT NULL)"""

OFFSET_GAPS = f"""
WITH {RECORDS_CTE}
SELECT topic, partition_no, lag(offset_no) OVER in_order + 1 AS first_missing,
    offset_no - 1 AS last_missing, offset_no - lag(offset_no) OVER in_order - 1 AS missing,
    lag(broker_ts) OVER in_order AS last_seen_at, broker_ts AS resumed_at
FROM records
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing > 0"""

JSON_ENVELOPE_FLATTEN = f"""
WITH {_DOCUMENTS_CTE}
SELECT message_id, doc ->> '$.op' AS op, doc ->> '$.after.id' AS id,
    doc ->> '$.after.first_name' AS first_name, doc ->> '$.after.last_name' AS last_name,
    doc ->> '$.after.email' AS email, epoch_ms({_json_integer_sql("$.ts_ms")}) AS ts
FROM documents WHERE table_name = 'customers'"""

DECLARED_SCHEMA_STREAM = f"""
WITH {_DOCUMENTS_CTE}
SELECT message_id, doc ->> '$.op' AS op, {_json_integer_sql("$.ts_ms")} AS ts_ms,
    {_json_integer_sql("$.after.id")} AS id, {_json_integer_sql("$.after.customer_id")} AS customer_id,
    doc ->> '$.after.zip' AS zip, doc ->> '$.source.file' AS source_file,
    {_json_integer_sql("$.source.pos")} AS source_pos
FROM documents WHERE table_name = 'addresses'"""

JSON_FIELD_DRIFT = f"""
WITH {_DOCUMENTS_CTE},
images AS (
    SELECT DISTINCT message_id, table_name, arrived_at, doc -> '$.after' AS image
    FROM documents WHERE json_type(doc, '$.after') = 'OBJECT'
)
SELECT table_name, member.key AS field_name,
    CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_kind,
    (table_name = 'customers' AND member.key IN {CUSTOMERS.fields})
        OR (table_name = 'addresses' AND member.key IN {ADDRESSES.fields}) AS declared,
    count(*) AS messages, min(arrived_at AT TIME ZONE 'UTC') AS first_seen,
    max(arrived_at AT TIME ZONE 'UTC') AS last_seen
FROM images, LATERAL json_each(image) member GROUP BY ALL"""

KEYS_ACROSS_PARTITIONS = """
WITH stays AS (
    SELECT topic, msg_key, partition_no, count(*) AS records,
        min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
    FROM topic_records WHERE msg_key IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, EXISTS (
        SELECT 1 FROM stays o
        WHERE o.topic = s.topic AND o.msg_key = s.msg_key AND o.partition_no <> s.partition_no
            AND o.first_seen <= s.last_seen AND s.first_seen <= o.last_seen
    ) AS shared
    FROM stays s
)
SELECT topic, hex(msg_key) AS key_hex, count(*) AS partitions, sum(records)::BIGINT AS records,
    bool_or(shared) AS is_interleaved
FROM compared GROUP BY topic, msg_key HAVING count(*) > 1"""

JSON_MESSAGE_FAULTS = f"""
WITH {_DOCUMENTS_CTE}
SELECT DISTINCT message_id, table_name, arrived_at AT TIME ZONE 'UTC' AS arrived_at,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN coalesce(doc ->> '$.op', '') NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op'
        WHEN {_json_integer_sql("$.ts_ms")} IS NULL THEN 'missing_time'
        WHEN if((doc ->> '$.op') = 'd', doc ->> '$.before.id', doc ->> '$.after.id') IS NULL
            THEN 'missing_key' END AS fault,
    body
FROM documents WHERE body IS NOT NULL AND fault IS NOT NULL"""
