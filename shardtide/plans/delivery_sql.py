"""DuckDB reference queries for the expected output of the `delivery` jobs."""

from shardtide.plans.common_sql import (
    ATTEMPTS_NEEDED,
    CONSUMER_RECORD,
    DELIVERY,
    FRONTIERS,
    RECORD,
    RECORDS,
    SHARD_EPOCH,
    STATUS,
    STEPS,
)

_QUEUE_RANK = (
    f"(row_number() OVER (PARTITION BY {SHARD_EPOCH} ORDER BY queued_pos))::INT"
)

RECORD_STATUS = f"""
WITH {STATUS}
SELECT {DELIVERY}, status, retries, queued_pos, settled_pos FROM statuses
"""

NUMBER_ATTEMPTS = f"""
WITH {STATUS}
SELECT {SHARD_EPOCH}, log_pos, sequence_number, kind, retries, retries + 1 AS attempt
FROM steps LEFT JOIN settlings USING ({DELIVERY})
WHERE (kind <> 'emit' OR log_pos = emitted_pos) AND (settled_pos IS NULL OR log_pos <= settled_pos)
"""

IGNORED_SIGNALS = f"""
WITH {STATUS}
SELECT {SHARD_EPOCH}, log_pos, sequence_number, kind,
       CASE WHEN emitted_pos IS NULL OR log_pos < emitted_pos THEN 'not_emitted'
            WHEN log_pos > settled_pos THEN 'already_settled' END AS reason
FROM signals LEFT JOIN first_emits USING ({DELIVERY}) LEFT JOIN settlings USING ({DELIVERY})
WHERE reason IS NOT NULL
"""

SHARD_PROGRESS = f"""
WITH {FRONTIERS}
SELECT {SHARD_EPOCH},
       count(*) FILTER (status = 'acked') AS acked,
       count(*) FILTER (status = 'exhausted') AS exhausted,
       count(*) FILTER (status = 'retry_queued') AS retry_queued,
       count(*) FILTER (status = 'in_flight') AS in_flight,
       frontier,
       max(opens) + count(DISTINCT opens) FILTER (settled AND opens > 0) AS tracked
FROM runs LEFT JOIN frontiers USING ({SHARD_EPOCH})
GROUP BY ALL
"""

SETTLED_RANGES = f"""
WITH {FRONTIERS}
SELECT {SHARD_EPOCH}, arg_min(sequence_number, n) AS first_sequence_number,
       arg_max(sequence_number, n) AS last_sequence_number, count(*) AS records,
       opens > 0 AS behind_open
FROM runs WHERE settled
GROUP BY {SHARD_EPOCH}, opens
"""

BLOCKING_RECORDS = f"""
WITH {RECORDS}, {FRONTIERS},
behind AS (
    SELECT {SHARD_EPOCH}, count(*) FILTER (settled AND opens > 0) AS held_back,
           count(*) FILTER (settled AND opens = 1) AS would_free
    FROM runs GROUP BY ALL
)
SELECT {DELIVERY}, emitted_ts, fails, held_back, would_free, partition_key
FROM runs JOIN epochs USING ({SHARD_EPOCH}) JOIN behind USING ({SHARD_EPOCH})
LEFT JOIN records USING ({RECORD})
WHERE opens = 1 AND NOT settled
"""

PEAK_PENDING = f"""
WITH {STATUS},
changes AS (
    SELECT {SHARD_EPOCH}, emitted_pos AS log_pos, 1 AS change FROM statuses
    UNION ALL
    SELECT {SHARD_EPOCH}, settled_pos, -1 FROM statuses WHERE settled
),
levels AS (
    SELECT *, (sum(change) OVER (PARTITION BY {SHARD_EPOCH} ORDER BY log_pos))::BIGINT AS pending
    FROM changes
)
SELECT {SHARD_EPOCH}, max(pending) AS peak,
       first(log_pos ORDER BY pending DESC, log_pos) AS peak_pos,
       arg_max(pending, log_pos) AS pending_at_end
FROM levels GROUP BY ALL
"""

RETRY_QUEUE = f"""
WITH {STATUS}
SELECT {DELIVERY}, retries, queued_pos, {_QUEUE_RANK} AS queue_rank
FROM statuses WHERE status = 'retry_queued'
"""

RETRY_BATCH = f"""
WITH {RECORDS}, {STATUS},
queue AS (
    SELECT *, {_QUEUE_RANK} AS queue_rank FROM current_statuses WHERE status = 'retry_queued'
)
SELECT {DELIVERY}, queue_rank, retries + 2 AS next_attempt, partition_key,
       hex(record_data) AS data_hex
FROM queue JOIN records USING ({RECORD})
"""

RETRY_LIMIT_SWEEP = f"""
WITH {STEPS},
judged AS (
    SELECT *, kind = 'ack' OR (kind = 'fail' AND retries >= retry_limit) AS settles
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS retry_limit FROM steps)
),
endings AS (
    SELECT {DELIVERY}, retry_limit, arg_min(kind, log_pos) FILTER (settles) AS ending,
           coalesce(arg_min(retries, log_pos) FILTER (settles), max(retries)) AS retries_used
    FROM judged GROUP BY ALL
)
SELECT consumer, stream_name, retry_limit,
       count(*) FILTER (ending = 'ack') AS acked, count(*) FILTER (ending = 'fail') AS exhausted,
       count(*) FILTER (ending IS NULL) AS still_open, sum(retries_used)::BIGINT AS retries
FROM endings GROUP BY ALL
"""

PROCESS_WITH_RETRY = f"""
WITH {RECORDS},
tried AS (
    SELECT {RECORD}, {ATTEMPTS_NEEDED} AS needed, unnest([1, 2, 3, 4]) AS attempt FROM records
)
SELECT {RECORD}, attempt, if(attempt = 1, 'emit', 'retry') AS sent_as,
       if(attempt = needed, 'ack', 'fail') AS answer, attempt = least(needed, 4) AS is_final
FROM tried WHERE attempt <= least(needed, 4)
"""

DEAD_LETTERS = f"""
WITH {RECORDS}, {STATUS}
SELECT {DELIVERY}, retries, settled_ts AS failed_ts, partition_key, hex(record_data) AS data_hex
FROM statuses LEFT JOIN records USING ({RECORD})
WHERE status = 'exhausted'
"""

REDRIVE_DEAD_LETTERS = f"""
WITH {RECORDS}, {STATUS},
letters AS (
    SELECT {CONSUMER_RECORD} FROM statuses WHERE status = 'exhausted'
    EXCEPT
    SELECT {CONSUMER_RECORD} FROM statuses WHERE status = 'acked'
)
SELECT {CONSUMER_RECORD},
       CASE WHEN n IS NULL THEN 'missing' WHEN {ATTEMPTS_NEEDED} <= 4 THEN 'recovered'
            ELSE 'dead' END AS outcome,
       if(n IS NULL, 0, least({ATTEMPTS_NEEDED}, 4))::INT AS attempts
FROM letters LEFT JOIN records USING ({RECORD})
"""
