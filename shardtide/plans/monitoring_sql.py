"""DuckDB reference queries for the expected output of the `monitoring` jobs."""

from shardtide.plans.common_sql import (
    CONSUMER_RECORD,
    DELIVERY,
    FRONTIERS,
    RECORD,
    RECORDS,
    SHARD,
    SHARD_EPOCH,
)

STREAM_RECORDS_JSON = f"""
SELECT {RECORD}, partition_key, base64(record_data) AS data_base64, arrival_ts FROM log_records
"""

STREAM_TRACK_FRONTIER = f"""
WITH {FRONTIERS}
SELECT {SHARD_EPOCH}, frontier, arg_min(sequence_number, n) FILTER (NOT settled) AS lowest_open,
       count(*) FILTER (NOT settled) AS open_records
FROM statuses LEFT JOIN frontiers USING ({SHARD_EPOCH})
GROUP BY ALL
"""

STREAM_ACK_TIMEOUTS = f"""
WITH answers AS (
    SELECT {DELIVERY}, log_pos AS answer_pos, logged_ts AS answer_ts
    FROM deliveries WHERE kind IN ('ack', 'fail')
)
SELECT {SHARD_EPOCH}, log_pos, sequence_number, kind, logged_ts
FROM deliveries LEFT JOIN answers USING ({DELIVERY})
WHERE kind IN ('emit', 'retry')
GROUP BY ALL
HAVING count(*) FILTER (
    answer_pos > log_pos AND abs(epoch_us(answer_ts) - epoch_us(logged_ts)) <= 30000000
) = 0
"""

STREAM_DEDUPE_REPLAYS = f"""
WITH {RECORDS}
SELECT DISTINCT {CONSUMER_RECORD}, shard_id || ':' || sequence_number AS message_id, partition_key,
       bytes::INT AS payload_bytes
FROM deliveries LEFT JOIN records USING ({RECORD})
WHERE kind IN ('emit', 'retry')
"""

STREAM_SHARD_THROUGHPUT = f"""
WITH {RECORDS}
SELECT {SHARD}, date_trunc('minute', arrival_ts) AS minute_start, count(*) AS records,
       sum(bytes)::BIGINT AS payload_bytes, max(bytes)::INT AS largest_payload
FROM records WHERE arrival_ts IS NOT NULL
GROUP BY ALL
"""

STREAM_FAILURE_RATE = """
SELECT consumer, stream_name,
       time_bucket(INTERVAL 5 MINUTE, logged_ts) - to_minutes(back) AS period_start,
       count(*) FILTER (kind = 'emit') AS emits, count(*) FILTER (kind = 'retry') AS retries,
       count(*) FILTER (kind = 'ack') AS acks, count(*) FILTER (kind = 'fail') AS fails,
       fails / nullif(acks + fails, 0) AS failure_rate
FROM (SELECT DISTINCT *, unnest([0, 5, 10]) AS back FROM deliveries)
GROUP BY consumer, stream_name, period_start
"""

STREAM_LATEST_PER_KEY = f"""
WITH {RECORDS}
SELECT stream_name, partition_key, shard_id, sequence_number, arrival_ts,
       hex(record_data) AS data_hex
FROM records
QUALIFY row_number() OVER (PARTITION BY stream_name, partition_key
                           ORDER BY arrival_ts DESC NULLS LAST, shard_id DESC, n DESC) = 1
"""
