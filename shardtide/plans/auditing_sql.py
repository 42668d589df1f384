"""DuckDB reference queries for the jobs in `auditing`."""

from shardtide.plans.common_sql import (
    CONSUMER_RECORD,
    CONSUMER_SHARD,
    DELIVERY,
    RECORD,
    RECORDS,
    SHARD,
    SHARD_EPOCH,
    STATUS,
    STORED,
)

_COMMITS = f"""
commits AS (
    SELECT DISTINCT {CONSUMER_SHARD}, commit_id, committed_ts, nullif(checkpoint_seq, '') AS number,
           lpad(number, 129, '0') AS checkpoint_n
    FROM checkpoint_commits
)"""

LOST_RECORDS = f"""
WITH {RECORDS}, {STORED}, {STATUS},
delivered AS (SELECT {CONSUMER_RECORD}, bool_or(settled) AS finished FROM statuses GROUP BY ALL)
SELECT {CONSUMER_RECORD}, partition_key,
       if(finished IS NULL, 'never_emitted', 'left_open') AS reason
FROM stored JOIN records USING ({SHARD}) LEFT JOIN delivered USING ({CONSUMER_RECORD})
WHERE n <= checkpoint_n AND finished IS NOT true
"""

DUPLICATE_PROCESSING = f"""
WITH {STATUS}
SELECT {CONSUMER_RECORD}, count(*)::INT AS times_acked,
       min(epoch) AS first_epoch, max(epoch) AS last_epoch,
       arg_min(settled_ts, epoch) AS first_ack_ts, arg_max(settled_ts, epoch) AS last_ack_ts
FROM statuses WHERE status = 'acked'
GROUP BY ALL HAVING count(*) >= 2
"""

RESENT_PAYLOADS = f"""
WITH {RECORDS}
SELECT {RECORD}, partition_key, first_value(shard_id) OVER sent AS original_shard_id,
       first_value(sequence_number) OVER sent AS original_sequence_number,
       (epoch_us(arrival_ts) - epoch_us(first_value(arrival_ts) OVER sent)) // 1000 AS delay_ms
FROM records WHERE bytes > 0
WINDOW sent AS (PARTITION BY stream_name, partition_key, record_data
                ORDER BY arrival_ts NULLS LAST, shard_id, n)
QUALIFY row_number() OVER sent > 1
"""

RESTART_HISTORY = f"""
WITH {STATUS},
marked AS (
    SELECT *, epoch > min(epoch) OVER (PARTITION BY {CONSUMER_RECORD}) AS is_repeat FROM statuses
),
summed AS (
    SELECT {SHARD_EPOCH}, min(emitted_ts) AS started_ts,
           greatest(max(emitted_ts), max(settled_ts)) AS ended_ts, count(*) AS emitted,
           count(*) FILTER (NOT settled) AS left_open, count(*) FILTER (is_repeat) AS repeated
    FROM marked GROUP BY ALL
),
paused AS (
    SELECT *, epoch_us(started_ts)
              - epoch_us(lag(ended_ts) OVER (PARTITION BY {CONSUMER_SHARD} ORDER BY epoch)) AS pause
    FROM summed
)
SELECT * EXCLUDE (pause), if(pause < 0, 0, pause // 1000) AS pause_ms FROM paused
"""

UNSAFE_COMMITS = f"""
WITH {STATUS}, {_COMMITS},
spans AS (
    SELECT {CONSUMER_RECORD}, n, min(emitted_ts) AS start_ts, min(settled_ts) AS end_ts
    FROM statuses GROUP BY ALL
)
SELECT {CONSUMER_SHARD}, commit_id, number AS checkpoint_seq, count(*) AS open_records,
       arg_min(sequence_number, n) AS lowest_open
FROM commits JOIN spans USING ({CONSUMER_SHARD})
WHERE n <= checkpoint_n AND start_ts <= committed_ts AND coalesce(end_ts > committed_ts, true)
GROUP BY ALL
"""

CHECKPOINT_REWINDS = f"""
WITH {RECORDS}, {_COMMITS},
rewinds AS (
    SELECT *, lag(number) OVER history AS previous_checkpoint,
           lag(checkpoint_n) OVER history AS previous_n
    FROM commits
    WINDOW history AS (PARTITION BY {CONSUMER_SHARD} ORDER BY commit_id)
    QUALIFY coalesce(checkpoint_n, '') < previous_n
)
SELECT {CONSUMER_SHARD}, commit_id, if(number IS NULL, 'clear', 'rewind') AS change,
       previous_checkpoint, number AS checkpoint_seq,
       count(*) FILTER (n <= previous_n AND n > coalesce(checkpoint_n, '')) AS records_reopened
FROM rewinds LEFT JOIN records USING ({SHARD})
GROUP BY ALL
"""

KEY_ORDER_BREAKS = f"""
WITH {RECORDS}, {STATUS}
SELECT {DELIVERY}, partition_key, arg_max(sequence_number, records.n) OVER earlier AS overtaken_by,
       retries > 0 AS was_retried
FROM statuses JOIN records USING ({RECORD})
WHERE status = 'acked'
WINDOW earlier AS (PARTITION BY {SHARD_EPOCH}, partition_key ORDER BY settled_pos
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY max(records.n) OVER earlier > records.n
"""

LANDING_GAPS = f"""
WITH {RECORDS},
witnesses AS (
    SELECT {RECORD}, 1 AS priority FROM deliveries WHERE kind = 'emit'
    UNION SELECT {SHARD}, last_sequence_number, 2 FROM fetch_status
),
witnessed AS (
    SELECT {SHARD}, lpad(sequence_number, 129, '0') AS n,
           arg_min(sequence_number, priority) AS spelt
    FROM witnesses WHERE sequence_number IS NOT NULL GROUP BY ALL
),
missing AS (
    SELECT {SHARD}, w.n, spelt,
           arg_max(r.sequence_number, r.n) FILTER (r.n < w.n) AS landed_before,
           arg_min(r.sequence_number, r.n) FILTER (r.n > w.n) AS landed_after
    FROM (FROM witnessed ANTI JOIN records USING ({SHARD}, n)) w LEFT JOIN records r USING ({SHARD})
    GROUP BY ALL
),
listed AS (SELECT DISTINCT {SHARD}, true AS is_listed FROM shard_listing)
SELECT {SHARD}, arg_min(spelt, n) AS first_missing, arg_max(spelt, n) AS last_missing,
       count(*) AS missing_records, landed_before, landed_after,
       is_listed IS NOT NULL AS refetchable
FROM missing LEFT JOIN listed USING ({SHARD})
GROUP BY ALL
"""
