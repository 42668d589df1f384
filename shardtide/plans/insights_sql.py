"""DuckDB reference queries for the expected output of the `insights` jobs with exact results."""

from shardtide.plans.common_sql import RECORDS, SHARD

SHARD_KEY_SKEW = f"""
WITH {RECORDS},
loads AS (SELECT {SHARD}, partition_key, count(*) AS key_records FROM records GROUP BY ALL)
SELECT {SHARD}, sum(key_records)::BIGINT AS records, count(*) AS distinct_keys,
       first(partition_key ORDER BY key_records DESC, partition_key) AS top_key,
       max(key_records) AS top_key_records,
       sum(key_records) / sum(sum(key_records)) OVER (PARTITION BY stream_name) AS stream_share
FROM loads GROUP BY {SHARD}
"""
