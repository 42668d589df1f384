"""Shared CTEs for the DuckDB reference queries that define each job's expected result.

The queries favour readability over performance. Column `n` is the sequence number zero-padded to
full width, so that string comparison matches numeric order.
"""

SHARD = "stream_name, shard_id"
RECORD = f"{SHARD}, sequence_number"
CONSUMER_SHARD = f"consumer, {SHARD}"
CONSUMER_RECORD = f"consumer, {RECORD}"
SHARD_EPOCH = f"{CONSUMER_SHARD}, epoch"
DELIVERY = f"{SHARD_EPOCH}, sequence_number"

SHARD_NUMBER = """
CASE WHEN regexp_full_match(split_part(shard_id, '-', 2), '[0-9]+')
     THEN try_cast(split_part(shard_id, '-', 2) AS INTEGER) END"""

# The first attempt on which `growing_buffer_processor` accepts a record; null if it never does.
ATTEMPTS_NEEDED = "(nullif(bytes, 0) + 255) // 256"

RECORDS = """
records AS (
    SELECT DISTINCT *, lpad(sequence_number, 129, '0') AS n,
           coalesce(octet_length(record_data), 0) AS bytes
    FROM log_records
)"""

STORED = f"""
stored AS (
    SELECT {CONSUMER_SHARD}, nullif(checkpoint_commits.checkpoint_seq, '') AS checkpoint_seq,
           lpad(nullif(checkpoint_commits.checkpoint_seq, ''), 129, '0') AS checkpoint_n,
           commit_id, committed_ts
    FROM checkpoint_commits
    QUALIFY row_number() OVER (PARTITION BY {CONSUMER_SHARD} ORDER BY commit_id DESC) = 1
)"""

CATALOG = f"""
catalog AS (
    SELECT *, (row_number() OVER (PARTITION BY stream_name
                                  ORDER BY shard_number NULLS LAST, shard_id) - 1)::INT AS ordinal
    FROM (SELECT DISTINCT *, {SHARD_NUMBER} AS shard_number FROM shard_listing)
)"""

# Entries with a valid sequence number from successfully fetched pages.
ENTRIES = f"""
entries AS (
    SELECT {SHARD}, page_id, place, entry.*, lpad(entry.sequence_number, 129, '0') AS n
    FROM (
        SELECT {SHARD}, page_id, unnest(fetch_pages.entries) AS entry,
               generate_subscripts(fetch_pages.entries, 1) AS place
        FROM fetch_pages
        WHERE fetch_error IS NULL
    )
    WHERE regexp_full_match(entry.sequence_number, '[0-9]{{1,129}}')
)"""

# Each delivery's log rows from its first emit onwards, with a running retry count.
STEPS = f"""
signals AS (SELECT DISTINCT * FROM deliveries),
first_emits AS (
    SELECT {DELIVERY}, min(log_pos) AS emitted_pos, arg_min(logged_ts, log_pos) AS emitted_ts
    FROM signals WHERE kind = 'emit' GROUP BY ALL
),
steps AS (
    SELECT *, (count(*) FILTER (kind = 'retry')
               OVER (PARTITION BY {DELIVERY} ORDER BY log_pos))::INT AS retries
    FROM signals JOIN first_emits USING ({DELIVERY})
    WHERE log_pos >= emitted_pos
)"""

STATUS = f"""{STEPS},
settlings AS (
    SELECT {DELIVERY}, log_pos AS settled_pos, logged_ts AS settled_ts, retries AS retries_used,
           if(kind = 'ack', 'acked', 'exhausted') AS ending
    FROM steps
    WHERE kind = 'ack' OR (kind = 'fail' AND retries >= 3)
    QUALIFY row_number() OVER (PARTITION BY {DELIVERY} ORDER BY log_pos) = 1
),
totals AS (
    SELECT {DELIVERY}, emitted_pos, emitted_ts, max(retries) AS all_retries,
           (count(*) FILTER (kind = 'fail'))::INT AS fails
    FROM steps GROUP BY ALL
),
last_failures AS (
    SELECT {DELIVERY}, min(log_pos) AS failed_pos
    FROM steps JOIN totals USING ({DELIVERY})
    WHERE kind = 'fail' AND retries = all_retries
    GROUP BY ALL
),
statuses AS (
    SELECT {DELIVERY}, lpad(sequence_number, 129, '0') AS n,
           coalesce(ending, if(failed_pos IS NULL, 'in_flight', 'retry_queued')) AS status,
           ending IS NOT NULL AS settled, coalesce(retries_used, all_retries) AS retries, fails,
           emitted_pos, emitted_ts, settled_pos, settled_ts,
           if(ending IS NULL, failed_pos, NULL) AS queued_pos
    FROM totals LEFT JOIN settlings USING ({DELIVERY}) LEFT JOIN last_failures USING ({DELIVERY})
),
epochs AS (SELECT {CONSUMER_SHARD}, max(epoch) AS epoch FROM deliveries GROUP BY ALL),
current_statuses AS (SELECT * FROM statuses SEMI JOIN epochs USING ({SHARD_EPOCH}))"""

FRONTIERS = f"""{STATUS},
runs AS (
    SELECT *, count(*) FILTER (NOT settled) OVER (PARTITION BY {SHARD_EPOCH} ORDER BY n) AS opens
    FROM statuses
),
frontiers AS (
    SELECT {SHARD_EPOCH}, arg_max(sequence_number, n) AS frontier, max(n) AS frontier_n
    FROM runs WHERE opens = 0 GROUP BY ALL
)"""

# Unread records for each subscription.
UNREAD = f"""{RECORDS}, {STORED},
unread AS (
    SELECT *
    FROM subscriptions JOIN records USING (stream_name) LEFT JOIN stored USING ({CONSUMER_SHARD})
    WHERE if(checkpoint_seq IS NULL, initial_position = 'TRIM_HORIZON', n > checkpoint_n)
)"""
