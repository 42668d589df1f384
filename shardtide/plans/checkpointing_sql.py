"""DuckDB reference queries for the jobs in `checkpointing`.

The legacy state migration is omitted because DuckDB accepts non-standard JSON.
"""

from shardtide.plans.common_sql import (
    CONSUMER_RECORD,
    CONSUMER_SHARD,
    DELIVERY,
    FRONTIERS,
    RECORDS,
    SHARD,
    SHARD_EPOCH,
    STATUS,
    STORED,
)

_CHANGED = f"""{FRONTIERS}, {STORED},
changed AS (
    SELECT {CONSUMER_SHARD}, checkpoint_seq AS old_checkpoint, frontier AS new_checkpoint,
           coalesce(frontier_n < checkpoint_n, false) AS moves_back
    FROM epochs JOIN frontiers USING ({SHARD_EPOCH}) LEFT JOIN stored USING ({CONSUMER_SHARD})
    WHERE frontier IS DISTINCT FROM checkpoint_seq
)"""

RESTART_REPLAY_REPORT = f"""
WITH {FRONTIERS}
SELECT {SHARD_EPOCH}, frontier AS resume_after, count(n) AS emitted,
       count(*) FILTER (n > coalesce(frontier_n, '')) AS read_again,
       count(*) FILTER (n > coalesce(frontier_n, '') AND settled) AS already_settled
FROM epochs LEFT JOIN frontiers USING ({SHARD_EPOCH}) LEFT JOIN statuses USING ({SHARD_EPOCH})
GROUP BY ALL
"""

READ_CHECKPOINTS = f"""
WITH {STORED},
counted AS (
    SELECT {CONSUMER_SHARD}, count(DISTINCT commit_id) AS commits
    FROM checkpoint_commits GROUP BY ALL
)
SELECT {CONSUMER_SHARD}, checkpoint_seq, commit_id, committed_ts, commits
FROM stored JOIN counted USING ({CONSUMER_SHARD})
"""

CHECKPOINT_FRONTIER = f"""
WITH {FRONTIERS}, {STORED}
SELECT {SHARD_EPOCH}, coalesce(frontier, stored.checkpoint_seq) AS checkpoint_seq,
       CASE WHEN frontier IS NOT NULL THEN 'frontier'
            WHEN stored.checkpoint_seq IS NOT NULL THEN 'stored' ELSE 'none' END AS origin
FROM epochs LEFT JOIN frontiers USING ({SHARD_EPOCH}) FULL JOIN stored USING ({CONSUMER_SHARD})
"""

CHANGED_CHECKPOINTS = f"WITH {_CHANGED} SELECT * FROM changed"

COMMIT_CHECKPOINTS = f"""
WITH {_CHANGED}
SELECT {CONSUMER_SHARD}, checkpoint_seq, commit_id
FROM stored ANTI JOIN changed USING ({CONSUMER_SHARD})
UNION ALL
SELECT {CONSUMER_SHARD}, new_checkpoint,
       (SELECT coalesce(max(commit_id), 0) + 1 FROM checkpoint_commits)
FROM changed
"""

COMMIT_LATE_SIGNALS = f"""
WITH {FRONTIERS},
late AS (
    SELECT consumer, stream_name, split_part(message_id, ':', 1) AS shard_id,
           split_part(message_id, ':', 2) AS sequence_number, bool_or(kind = 'ack') AS has_ack
    FROM late_signals GROUP BY ALL
),
woken AS (
    SELECT *, settled OR (has_ack IS NOT NULL AND (has_ack OR retries >= 3)) AS now_settled
    FROM current_statuses LEFT JOIN late USING ({CONSUMER_RECORD})
),
passed AS (
    SELECT *, bool_and(now_settled) OVER (PARTITION BY {SHARD_EPOCH} ORDER BY n) AS is_passed
    FROM woken
)
SELECT {CONSUMER_SHARD}, frontier AS frontier_before,
       arg_max(sequence_number, n) FILTER (is_passed) AS frontier_after,
       count(*) FILTER (now_settled AND NOT settled) AS newly_settled
FROM epochs LEFT JOIN frontiers USING ({SHARD_EPOCH}) LEFT JOIN passed USING ({SHARD_EPOCH})
GROUP BY ALL
"""

REPLAY_SET = f"""
WITH {STATUS}, {STORED}
SELECT {DELIVERY}, checkpoint_seq, settled AS is_duplicate
FROM current_statuses LEFT JOIN stored USING ({CONSUMER_SHARD})
WHERE checkpoint_seq IS NULL OR n > checkpoint_n
"""

CHECKPOINT_TIMELINE = f"""
WITH {STATUS},
passed AS (
    SELECT {DELIVERY}, n, max(settled_pos) OVER upwards AS log_pos
    FROM statuses
    WINDOW upwards AS (PARTITION BY {SHARD_EPOCH} ORDER BY n)
    QUALIFY bool_and(settled) OVER upwards
)
SELECT {SHARD_EPOCH}, log_pos, arg_max(passed.sequence_number, n) AS checkpoint_seq,
       count(*) AS records_passed, logged_ts
FROM passed JOIN signals USING ({SHARD_EPOCH}, log_pos)
GROUP BY ALL
"""

CHECKPOINT_INTERVAL_SWEEP = f"""
WITH periods AS (
    SELECT {SHARD_EPOCH}, interval_ms, epoch_us(logged_ts) // (1000 * interval_ms) AS period,
           sum(records_passed)::BIGINT AS covered
    FROM (SELECT *, unnest([5000, 60000, 300000]) AS interval_ms FROM ({CHECKPOINT_TIMELINE}))
    GROUP BY ALL
)
SELECT consumer, stream_name, interval_ms, sum(covered)::BIGINT AS records_passed,
       count(*) AS commits, max(covered) AS most_uncommitted
FROM periods GROUP BY ALL
"""

CONSUMER_LAG = f"""
WITH {RECORDS}, {STORED},
marked AS (
    SELECT *, checkpoint_seq IS NULL OR n > checkpoint_n AS waits
    FROM subscriptions JOIN records USING (stream_name) LEFT JOIN stored USING ({CONSUMER_SHARD})
)
SELECT {CONSUMER_SHARD}, checkpoint_seq, count(*) FILTER (waits) AS lag_records,
       sum(if(waits, bytes, 0))::BIGINT AS lag_bytes,
       min(arrival_ts) FILTER (waits) AS oldest_waiting_ts,
       (epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts) FILTER (waits))) // 1000 AS lag_ms
FROM marked GROUP BY ALL
"""

REWIND_TO_TIME = f"""
WITH {RECORDS}, {STORED},
targets AS (
    SELECT {SHARD}, min(n) AS target_n
    FROM records WHERE arrival_ts >= TIMESTAMP '2024-03-05' GROUP BY ALL
)
SELECT {CONSUMER_SHARD}, checkpoint_seq AS old_checkpoint,
       arg_max(sequence_number, n) FILTER (n < target_n) AS new_checkpoint,
       count(*) FILTER (n BETWEEN target_n AND checkpoint_n) AS records_reopened
FROM stored JOIN targets USING ({SHARD}) JOIN records USING ({SHARD})
WHERE checkpoint_n >= target_n
GROUP BY ALL
"""

TRIM_CONSUMED_LOG = f"""
WITH {RECORDS}, {STORED},
limits AS (
    SELECT {SHARD}, first(checkpoint_seq ORDER BY checkpoint_n, checkpoint_seq) AS trim_through,
           min(checkpoint_n) AS trim_n
    FROM (SELECT DISTINCT {SHARD} FROM records)
    JOIN (SELECT DISTINCT consumer, stream_name FROM checkpoint_commits) USING (stream_name)
    LEFT JOIN stored USING ({CONSUMER_SHARD})
    GROUP BY ALL
    HAVING count(checkpoint_seq) = count(*)
)
SELECT {SHARD}, trim_through, count(*) FILTER (n <= trim_n) AS removed_records,
       count(*) FILTER (trim_n IS NULL OR n > trim_n) AS kept_records,
       sum(if(n <= trim_n, bytes, 0))::BIGINT AS removed_bytes
FROM records LEFT JOIN limits USING ({SHARD})
GROUP BY ALL
"""

EXPORT_LEGACY_STATE = f"""
WITH {STORED}
SELECT {CONSUMER_SHARD}, concat_ws('/', '/log_state', {CONSUMER_SHARD}, 'state') AS node_path,
       concat('{{"checkpoint":"', checkpoint_seq, '"}}') AS node_body
FROM stored
"""
