"""DuckDB reference queries for the jobs in `consuming` that have deterministic results."""

from shardtide.plans.common_sql import (
    ATTEMPTS_NEEDED,
    CONSUMER_SHARD,
    ENTRIES,
    RECORD,
    RECORDS,
    SHARD,
    STORED,
    UNREAD,
)

CONSUME_TEXT_LOG = f"""
WITH {RECORDS}
SELECT {RECORD}, partition_key, try(decode(record_data)) AS text FROM records
"""

CONSUME_FROM_LATEST = f"""
WITH {RECORDS}, {ENTRIES}, tips AS (SELECT {SHARD}, max(n) AS tip_n FROM records GROUP BY ALL)
SELECT {RECORD}, partition_key, hex(record_data) AS data_hex
FROM entries LEFT JOIN tips USING ({SHARD})
WHERE partition_key IS NOT NULL AND (tip_n IS NULL OR n > tip_n)
QUALIFY row_number() OVER (PARTITION BY {RECORD} ORDER BY page_id, place) = 1
"""

CONSUME_WITH_RETRIES = f"""
WITH {RECORDS}
SELECT {RECORD}, partition_key, if({ATTEMPTS_NEEDED} <= 4, 'acked', 'exhausted') AS outcome,
       least({ATTEMPTS_NEEDED}, 4)::INT AS attempts,
       arg_max(sequence_number, n) OVER (PARTITION BY {SHARD}) AS checkpoint_seq
FROM records
"""

VALIDATE_SUBSCRIPTIONS = f"""
WITH {STORED}, listed AS (SELECT DISTINCT {SHARD} FROM shard_listing)
SELECT consumer, stream_name,
       if(s.initial_position = 'TRIM_HORIZON', 'TRIM_HORIZON', 'LATEST') AS initial_position,
       if(s.retry_limit >= 0, s.retry_limit, 3) AS retry_limit,
       if(s.max_records > 0, s.max_records, 10000) AS max_records,
       if(s.checkpoint_interval_ms > 0, s.checkpoint_interval_ms, 60000) AS checkpoint_interval_ms,
       if(s.task_count > 0, s.task_count, 2) AS task_count,
       nullif(concat_ws('; ',
           if(s.initial_position NOT IN ('LATEST', 'TRIM_HORIZON'),
              'initial_position must be LATEST or TRIM_HORIZON', NULL),
           if(s.retry_limit < 0, 'retry_limit must be at least 0', NULL),
           if(s.max_records < 1, 'max_records must be at least 1', NULL),
           if(s.checkpoint_interval_ms < 1, 'checkpoint_interval_ms must be at least 1', NULL),
           if(s.task_count < 1, 'task_count must be at least 1', NULL)), '') AS problem,
       (SELECT count(*) FROM listed WHERE stream_name = s.stream_name) AS listed_shards,
       (SELECT count(checkpoint_seq) FROM stored JOIN listed USING ({SHARD})
        WHERE consumer = s.consumer AND stream_name = s.stream_name) AS checkpointed_shards
FROM subscriptions s
"""

CONSUME_SUBSCRIPTIONS = f"""
WITH {UNREAD},
tried AS (
    SELECT *, {ATTEMPTS_NEEDED} AS needed, coalesce(retry_limit, 3)::BIGINT + 1 AS allowed
    FROM unread
    WHERE (initial_position IN ('LATEST', 'TRIM_HORIZON') AND retry_limit >= 0
           AND max_records > 0 AND checkpoint_interval_ms > 0 AND task_count > 0) IS NOT false
)
SELECT {CONSUMER_SHARD}, count(*) FILTER (needed <= allowed) AS acked,
       count(*) FILTER (needed IS NULL OR needed > allowed) AS exhausted,
       sum(least(needed, allowed))::BIGINT AS attempts,
       arg_max(sequence_number, n) AS checkpoint_seq
FROM tried GROUP BY {CONSUMER_SHARD}
"""

CONSUME_AFTER_REWIND = f"""
WITH {RECORDS},
targeted AS (
    SELECT *, min(n) FILTER (arrival_ts >= TIMESTAMP '2024-03-05') OVER shard AS target,
           arg_max(sequence_number, n) OVER shard AS checkpoint_seq
    FROM records WINDOW shard AS (PARTITION BY {SHARD})
)
SELECT {RECORD}, 1 AS epoch, partition_key, NULL::VARCHAR AS resumed_after, checkpoint_seq
FROM targeted
UNION ALL
SELECT {RECORD}, 2, partition_key,
       arg_max(sequence_number, n) FILTER (n < target) OVER (PARTITION BY {SHARD}), checkpoint_seq
FROM targeted QUALIFY n >= target
"""
