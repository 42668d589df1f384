"""DuckDB reference queries for the expected output of the `transfer` jobs."""

from shardtide.plans.common_sql import CATALOG, ENTRIES, RECORD, RECORDS, SHARD

LIST_SERVICE_SHARDS = f"""
WITH {CATALOG}
SELECT * FROM catalog SEMI JOIN log_streams USING (stream_name)
"""

LAND_FROM_SERVICE = f"""
WITH {ENTRIES},
open_shards AS (
    SELECT {SHARD} FROM shard_listing SEMI JOIN log_streams USING (stream_name)
    EXCEPT SELECT {SHARD} FROM fetch_status WHERE end_of_shard
),
fresh AS (
    SELECT *
    FROM entries SEMI JOIN open_shards USING ({SHARD}) ANTI JOIN log_records USING ({RECORD})
    WHERE partition_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {RECORD} ORDER BY page_id, place) = 1
),
ends AS (SELECT {SHARD}, max(fetch_pos) AS last_pos FROM log_records GROUP BY ALL)
SELECT {RECORD}, partition_key, hex(record_data) AS data_hex,
       coalesce(last_pos, 0)
       + row_number() OVER (PARTITION BY {SHARD} ORDER BY page_id, place) AS fetch_pos
FROM fresh LEFT JOIN ends USING ({SHARD})
"""

FETCH_SHARDS = f"""
WITH {ENTRIES},
positions AS (
    SELECT {SHARD}, max(lpad(last_sequence_number, 129, '0')) AS last_n
    FROM fetch_status GROUP BY ALL
),
fresh AS (
    SELECT * FROM entries LEFT JOIN positions USING ({SHARD})
    WHERE last_n IS NULL OR n > last_n
    QUALIFY row_number() OVER (PARTITION BY {RECORD} ORDER BY page_id, place) = 1
)
SELECT {RECORD}, partition_key, hex(record_data) AS data_hex,
       row_number() OVER (PARTITION BY {SHARD} ORDER BY n, sequence_number) AS fetch_rank
FROM fresh
"""

INGEST_FETCH_PAGES = f"""
WITH {RECORDS}, {ENTRIES}
SELECT {RECORD}, partition_key, hex(record_data) AS data_hex, arrival_ts, NULL::BIGINT AS page_id
FROM records
UNION ALL
SELECT {RECORD}, partition_key, hex(record_data), arrival_ts, page_id
FROM entries ANTI JOIN records USING ({RECORD})
WHERE partition_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {RECORD} ORDER BY page_id, place) = 1
"""

ADVANCE_FETCH_STATUS = f"""
WITH {ENTRIES},
numbers AS (
    SELECT {SHARD}, last_sequence_number AS number FROM fetch_status
    UNION SELECT {SHARD}, sequence_number FROM entries WHERE partition_key IS NOT NULL
),
positions AS (
    SELECT {SHARD}, last(number ORDER BY lpad(number, 129, '0'), number) AS last_number
    FROM numbers WHERE number IS NOT NULL GROUP BY ALL
),
earlier AS (
    SELECT {SHARD}, bool_or(end_of_shard) AS ended, last(fetch_error ORDER BY run_id) AS error
    FROM fetch_status GROUP BY ALL
),
run AS (
    SELECT {SHARD}, bool_or(end_of_shard AND fetch_error IS NULL) AS ended,
           last(fetch_error ORDER BY page_id) AS error, count(DISTINCT page_id) AS replies,
           count(DISTINCT page_id) FILTER (fetch_error IS NOT NULL) AS failures
    FROM fetch_pages GROUP BY ALL
)
SELECT {SHARD}, last_number AS last_sequence_number,
       coalesce(earlier.ended OR run.ended, false) AS end_of_shard,
       if(replies IS NULL, earlier.error, run.error) AS fetch_error,
       coalesce(replies, 0) AS pages, coalesce(failures, 0) AS failed_pages
FROM earlier FULL JOIN run USING ({SHARD}) LEFT JOIN positions USING ({SHARD})
"""

FETCH_ERROR_STREAKS = f"""
WITH runs AS (
    SELECT *, min(run_id) FILTER (fetch_error IS NULL)
              OVER (PARTITION BY {SHARD} ORDER BY run_id DESC) AS recovered_run_id
    FROM (SELECT DISTINCT * FROM fetch_status)
)
SELECT {SHARD}, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS failed_runs,
       arg_max(fetch_error, run_id) AS last_error, recovered_run_id
FROM runs WHERE fetch_error IS NOT NULL
GROUP BY ALL
"""

EXPORT_RECORDS_JSON = f"""
WITH {RECORDS}
SELECT {RECORD}, partition_key, base64(record_data) AS data_base64, arrival_ts FROM records
"""

SPLIT_LOG_BY_SHARD = f"""
WITH {RECORDS}, {CATALOG}
SELECT {RECORD}, partition_key, ordinal % 2 AS bucket FROM records LEFT JOIN catalog USING ({SHARD})
"""
