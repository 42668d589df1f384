"""DuckDB reference queries for the expected output of the `resharding` jobs."""

from shardtide.plans.common_sql import (
    CATALOG,
    CONSUMER_SHARD,
    RECORD,
    RECORDS,
    SHARD,
    STORED,
)

_PINNED = "pinned AS (SELECT DISTINCT *, true AS is_pinned FROM pinned_shards)"

_DRAINED = f"""{STORED},
landed AS (
    SELECT {SHARD}, bool_or(end_of_shard) AS closed,
           arg_max(last_sequence_number, lpad(last_sequence_number, 129, '0')) AS last_number
    FROM fetch_status GROUP BY ALL
),
draining AS (
    SELECT {CONSUMER_SHARD}, closed, last_number AS last_sequence_number, checkpoint_seq,
           closed AND (last_number IS NULL
                       OR coalesce(checkpoint_n >= lpad(last_number, 129, '0'), false)) AS drained
    FROM subscriptions JOIN landed USING (stream_name) LEFT JOIN stored USING ({CONSUMER_SHARD})
)"""

# One row per shard, ancestor and distinct path length. Requires WITH RECURSIVE.
_ANCESTOR_PATHS = f"""
links AS (
    SELECT DISTINCT * FROM (
        SELECT {SHARD}, unnest([parent_shard_id, adjacent_parent_shard_id]) AS parent
        FROM shard_listing
    ) WHERE parent IS NOT NULL
),
paths AS (
    SELECT {SHARD}, parent AS ancestor_shard_id, 1 AS hops FROM links
    UNION
    SELECT paths.stream_name, paths.shard_id, links.parent, hops + 1
    FROM paths JOIN links
      ON links.stream_name = paths.stream_name AND links.shard_id = paths.ancestor_shard_id
),
depths AS (SELECT {SHARD}, max(hops) AS depth FROM paths GROUP BY ALL)"""

SHARD_CATALOG = f"WITH {CATALOG} SELECT * FROM catalog"

PIN_SHARD_LISTS = f"""
SELECT {CONSUMER_SHARD}, false AS newly_pinned FROM pinned_shards
UNION
SELECT {CONSUMER_SHARD}, true
FROM subscriptions JOIN shard_listing USING (stream_name)
ANTI JOIN pinned_shards USING (consumer, stream_name)
"""

REACTIVATE_AFTER_RESHARD = f"""
WITH {CATALOG}, {STORED}, {RECORDS}, {_PINNED},
starts AS (
    SELECT {CONSUMER_SHARD}, ordinal % if(task_count >= 1, task_count, 2) AS task_index,
           is_pinned IS NULL AS is_new, checkpoint_seq, checkpoint_n,
           CASE WHEN checkpoint_seq IS NOT NULL THEN 'AFTER_SEQUENCE_NUMBER'
                WHEN initial_position = 'TRIM_HORIZON' THEN 'TRIM_HORIZON'
                ELSE 'LATEST' END AS seek_type
    FROM subscriptions JOIN catalog USING (stream_name)
    LEFT JOIN pinned USING ({CONSUMER_SHARD}) LEFT JOIN stored USING ({CONSUMER_SHARD})
)
SELECT {CONSUMER_SHARD}, task_index, is_new, checkpoint_seq, seek_type,
       count(n) FILTER (seek_type = 'TRIM_HORIZON' OR n > checkpoint_n) AS records_to_read
FROM starts LEFT JOIN records USING ({SHARD})
GROUP BY ALL
"""

RESHARD_DIFF = f"""
WITH listed AS (
    SELECT DISTINCT {CONSUMER_SHARD}
    FROM (SELECT DISTINCT consumer, stream_name FROM pinned_shards)
    JOIN shard_listing USING (stream_name)
)
SELECT *, 'added' AS change FROM (FROM listed EXCEPT FROM pinned_shards)
UNION ALL SELECT *, 'removed' FROM (FROM pinned_shards EXCEPT FROM listed)
UNION ALL SELECT *, 'kept' FROM (FROM pinned_shards INTERSECT FROM listed)
"""

RESHARD_BACKLOG_AT_RISK = f"""
WITH {CATALOG}, {STORED}, {RECORDS}, {_PINNED},
running AS (SELECT * FROM subscriptions SEMI JOIN pinned_shards USING (consumer, stream_name))
SELECT {CONSUMER_SHARD}, is_pinned IS NULL AS is_new, count(n) AS backlog_records,
       coalesce(sum(bytes), 0)::BIGINT AS backlog_bytes
FROM running JOIN catalog USING (stream_name)
LEFT JOIN pinned USING ({CONSUMER_SHARD}) LEFT JOIN stored USING ({CONSUMER_SHARD})
LEFT JOIN records USING ({SHARD})
WHERE initial_position IS DISTINCT FROM 'TRIM_HORIZON' AND checkpoint_seq IS NULL
GROUP BY ALL
"""

REBALANCE_LOAD = f"""
WITH {CATALOG}, {RECORDS},
tasks AS (
    SELECT *, unnest(range(task_count))::INT AS task_index
    FROM (SELECT DISTINCT stream_name, unnest([2, 4, 8, 16]) AS task_count FROM catalog)
),
dealt AS (
    SELECT *, ordinal % task_count AS task_index
    FROM (SELECT *, unnest([2, 4, 8, 16]) AS task_count FROM catalog)
    LEFT JOIN records USING ({SHARD})
)
SELECT stream_name, task_count, task_index, count(DISTINCT shard_id) AS shards,
       count(n) AS records, coalesce(sum(bytes), 0)::BIGINT AS payload_bytes
FROM tasks LEFT JOIN dealt USING (stream_name, task_count, task_index)
GROUP BY ALL
"""

DRAINED_SHARDS = f"WITH {_DRAINED} SELECT * FROM draining"

SHARD_LINEAGE = f"""
WITH {CATALOG},
merges AS (
    SELECT child.* FROM catalog child
    JOIN catalog one ON (one.stream_name, one.shard_id) = (child.stream_name, child.parent_shard_id)
    JOIN catalog two
      ON (two.stream_name, two.shard_id) = (child.stream_name, child.adjacent_parent_shard_id)
)
SELECT {SHARD},
       coalesce((SELECT list(child.shard_id ORDER BY child.ordinal) FROM catalog child
                 WHERE child.stream_name = shard.stream_name
                   AND child.parent_shard_id = shard.shard_id
                   AND child.adjacent_parent_shard_id IS NULL), []) AS splits_into,
       (SELECT arg_min(child.shard_id, child.ordinal) FROM merges child
        WHERE child.stream_name = shard.stream_name
          AND shard.shard_id IN (child.parent_shard_id, child.adjacent_parent_shard_id)
       ) AS merges_into
FROM catalog shard
"""

SHARD_ANCESTORS = f"""
WITH RECURSIVE {_ANCESTOR_PATHS},
known AS (SELECT DISTINCT stream_name, shard_id AS ancestor_shard_id, 1 AS hit FROM shard_listing)
SELECT {SHARD}, ancestor_shard_id, min(hops) AS distance, hit IS NOT NULL AS ancestor_listed
FROM paths LEFT JOIN known USING (stream_name, ancestor_shard_id)
GROUP BY ALL
"""

SHARD_FAMILIES = f"""
WITH RECURSIVE {_ANCESTOR_PATHS},
nodes AS (SELECT {SHARD} FROM shard_listing UNION SELECT stream_name, parent FROM links),
neighbours AS (
    SELECT {SHARD}, parent AS other FROM links UNION SELECT stream_name, parent, shard_id FROM links
),
reached AS (
    SELECT {SHARD}, shard_id AS origin FROM nodes
    UNION
    SELECT stream_name, other, origin FROM reached JOIN neighbours USING ({SHARD})
    WHERE origin < other
),
members AS (SELECT {SHARD}, min(origin) AS family_id FROM reached GROUP BY ALL),
parents AS (SELECT DISTINCT stream_name, parent AS shard_id, true AS has_child FROM links)
SELECT {SHARD}, coalesce(depth, 0) AS generation, family_id,
       count(*) OVER (PARTITION BY stream_name, family_id) AS family_size,
       has_child IS NULL AS is_leaf
FROM members LEFT JOIN depths USING ({SHARD}) LEFT JOIN parents USING ({SHARD})
"""

READABLE_SHARDS = f"""
WITH RECURSIVE {_ANCESTOR_PATHS}, {_DRAINED}, {CATALOG},
held AS (
    SELECT {CONSUMER_SHARD}, coalesce(drained, false) AS is_drained
    FROM subscriptions JOIN catalog USING (stream_name) LEFT JOIN draining USING ({CONSUMER_SHARD})
),
blockers AS (
    SELECT {CONSUMER_SHARD}, count(DISTINCT ancestor_shard_id) AS unfinished
    FROM paths
    JOIN (SELECT consumer, stream_name, shard_id AS ancestor_shard_id, is_drained FROM held)
    USING (stream_name, ancestor_shard_id)
    WHERE NOT is_drained
    GROUP BY ALL
)
SELECT {CONSUMER_SHARD},
       CASE WHEN is_drained THEN 'drained' WHEN unfinished IS NULL THEN 'ready'
            ELSE 'waiting' END AS state,
       coalesce(unfinished, 0) AS waiting_for
FROM held LEFT JOIN blockers USING ({CONSUMER_SHARD})
"""

PARENT_FIRST_ORDER = f"""
WITH RECURSIVE {_ANCESTOR_PATHS}, {RECORDS}
SELECT {RECORD}, partition_key, coalesce(depth, 0) AS generation,
       row_number() OVER (PARTITION BY stream_name, partition_key
                          ORDER BY coalesce(depth, 0), shard_id, n) AS key_rank
FROM records LEFT JOIN depths USING ({SHARD})
"""
