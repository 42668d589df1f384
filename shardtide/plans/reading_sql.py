"""DuckDB reference queries for the expected output of the `reading` jobs."""

from shardtide.plans.common_sql import (
    CONSUMER_RECORD,
    CONSUMER_SHARD,
    RECORD,
    RECORDS,
    SHARD,
    SHARD_NUMBER,
    STATUS,
    UNREAD,
)

_REQUESTS = """
requests AS (
    SELECT * EXCLUDE (sequence_number),
           CASE WHEN regexp_full_match(sequence_number, '[0-9]{1,999}')
                THEN lpad(sequence_number, 999, '0') END AS bound
    FROM seek_requests
)"""

READ_LOG_SUMMARY = f"""
WITH {RECORDS}, landed AS (SELECT {SHARD}, count(*) AS landed_rows FROM log_records GROUP BY ALL)
SELECT {SHARD}, landed_rows, count(*) AS records, sum(bytes)::BIGINT AS payload_bytes,
       arg_min(sequence_number, n) AS first_sequence_number,
       arg_max(sequence_number, n) AS last_sequence_number,
       min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts
FROM records JOIN landed USING ({SHARD})
GROUP BY ALL
"""

SEQUENCE_SORT_KEYS = """
SELECT sequence_number,
       CASE WHEN regexp_full_match(sequence_number, '[0-9]{1,999}')
            THEN printf('%03d%s', length(ltrim(sequence_number, '0')), ltrim(sequence_number, '0'))
       END AS seq_key
FROM (SELECT sequence_number FROM log_records UNION SELECT sequence_number FROM seek_requests)
WHERE sequence_number IS NOT NULL
"""

SEEK_RECORDS = f"""
WITH {RECORDS}, {_REQUESTS}
SELECT request_id, sequence_number, {SHARD}, partition_key
FROM requests JOIN records USING ({SHARD})
WHERE seek_type = 'TRIM_HORIZON'
   OR (seek_type = 'AT_SEQUENCE_NUMBER' AND lpad(n, 999, '0') >= bound)
   OR (seek_type = 'AFTER_SEQUENCE_NUMBER' AND lpad(n, 999, '0') > bound)
"""

SEEK_LATEST = f"""
WITH {RECORDS}, {_REQUESTS},
pairs AS (SELECT * FROM requests JOIN records USING ({SHARD}) WHERE seek_type = 'LATEST'),
tips AS (
    SELECT request_id, arg_max(sequence_number, n) AS tip_sequence_number, max(n) AS tip_n
    FROM pairs WHERE arrival_ts <= requested_ts GROUP BY ALL
)
SELECT request_id, sequence_number, {SHARD}, partition_key, tip_sequence_number
FROM pairs LEFT JOIN tips USING (request_id)
WHERE tip_n IS NULL OR n > tip_n
"""

VALIDATE_POSITIONS = f"""
WITH {RECORDS}, {_REQUESTS},
tips AS (SELECT {SHARD}, arg_max(sequence_number, n) AS tip FROM records GROUP BY ALL),
known AS (SELECT DISTINCT {SHARD}, true AS listed FROM shard_listing)
SELECT request_id,
       CASE WHEN listed IS NULL THEN 'unknown_shard'
            WHEN seek_type IN ('TRIM_HORIZON', 'LATEST') THEN 'ok'
            WHEN seek_type IS NULL OR bound IS NULL
              OR seek_type NOT IN ('AT_SEQUENCE_NUMBER', 'AFTER_SEQUENCE_NUMBER') THEN 'malformed'
            WHEN tip IS NULL OR bound > lpad(tip, 999, '0') THEN 'beyond_tip'
            ELSE 'ok' END AS verdict,
       tip AS tip_sequence_number
FROM requests LEFT JOIN known USING ({SHARD}) LEFT JOIN tips USING ({SHARD})
"""

RESUME_RECORDS = f"""
WITH {UNREAD}
SELECT {CONSUMER_RECORD}, partition_key, checkpoint_seq AS resumed_after FROM unread
"""

TAKE_PER_SHARD = f"""
WITH {UNREAD}
SELECT {CONSUMER_RECORD}, partition_key,
       (row_number() OVER (PARTITION BY {CONSUMER_SHARD} ORDER BY n))::INT AS take_rank
FROM unread
QUALIFY take_rank <= if(max_records >= 1, max_records, 10000)
"""

FAIR_TAKE = f"""
WITH {RECORDS},
turns AS (SELECT *, (row_number() OVER (PARTITION BY {SHARD} ORDER BY n))::INT AS turn FROM records)
SELECT {RECORD}, partition_key, turn,
       (row_number() OVER (PARTITION BY stream_name
                           ORDER BY turn, {SHARD_NUMBER} NULLS LAST, shard_id))::INT AS take_rank
FROM turns
QUALIFY take_rank <= 5000
"""

NEXT_BATCH = f"""
WITH {RECORDS}, {STATUS},
emitted AS (SELECT {CONSUMER_SHARD}, max(n) AS emitted_n FROM current_statuses GROUP BY ALL),
waiting AS (
    SELECT {CONSUMER_RECORD}, true AS is_retry, queued_pos, n
    FROM current_statuses WHERE status = 'retry_queued'
    UNION ALL
    SELECT {CONSUMER_RECORD}, false, NULL, n
    FROM emitted JOIN records USING ({SHARD}) WHERE n > emitted_n
)
SELECT {CONSUMER_RECORD}, is_retry,
       (row_number() OVER (PARTITION BY {CONSUMER_SHARD}
                           ORDER BY is_retry DESC, queued_pos, n))::INT AS batch_rank
FROM waiting LEFT JOIN subscriptions USING (consumer, stream_name)
QUALIFY batch_rank <= if(max_records >= 1, max_records, 10000)
"""

ORDER_SHARD_RECORDS = f"""
WITH {RECORDS}
SELECT {RECORD}, partition_key, row_number() OVER (PARTITION BY {SHARD} ORDER BY n) AS record_rank,
       (record_rank - 1) // 10000 AS page_no
FROM records
"""

ORDER_VIOLATIONS = f"""
WITH {RECORDS}
SELECT {RECORD}, fetch_pos, lag(sequence_number) OVER fetched AS previous_sequence_number,
       lag(fetch_pos) OVER fetched AS previous_fetch_pos
FROM records
WINDOW fetched AS (PARTITION BY {SHARD} ORDER BY fetch_pos, n)
QUALIFY n < lag(n) OVER fetched
"""
