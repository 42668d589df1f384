"""DuckDB reference queries for the jobs in `decoding`.

The frame and JSON schemes are omitted because DuckDB lacks CRC-32 and accepts non-standard JSON.
"""

from shardtide.plans.common_sql import RECORD, RECORDS, SHARD

KEYED_TUPLES = f"""
WITH {RECORDS}
SELECT {RECORD}, partition_key,
       struct_pack(partition_key, sequence_number, data_hex := hex(record_data)) AS record
FROM records
"""

FLAT_TUPLES = """
SELECT stream_name, shard_id || ':' || sequence_number AS message_id, partition_key,
       sequence_number, hex(record_data) AS data_hex
FROM log_records
"""

PARSE_MESSAGE_IDS = """
SELECT DISTINCT signal_id, consumer, stream_name, kind,
       nullif(string_split(message_id, ':')[1], '') AS shard_id,
       nullif(string_split(message_id, ':')[2], '') AS sequence_number,
       coalesce(regexp_full_match(message_id, '(?s)[^:]+:[0-9]+(:.*)?'), false) AS well_formed
FROM late_signals
"""

PAYLOAD_TEXT_REPORT = f"""
WITH {RECORDS}
SELECT {SHARD},
       count(*) FILTER (record_data IS NULL) AS null_payloads,
       count(*) FILTER (octet_length(record_data) = 0) AS empty_payloads,
       count(*) FILTER (bytes > 0 AND text IS NULL) AS invalid_payloads,
       count(*) FILTER (bytes > 0 AND text IS NOT NULL) AS text_payloads,
       coalesce(sum(length(text)), 0)::BIGINT AS text_characters
FROM (SELECT *, try(decode(record_data)) AS text FROM records)
GROUP BY ALL
"""

DECODE_CSV_PAYLOADS = rf"""
WITH {RECORDS},
split AS (
    SELECT {RECORD}, string_split(try(decode(record_data)), ',') AS parts,
           CASE WHEN len(parts) = 4 THEN parts END AS field
    FROM records JOIN log_streams USING (stream_name)
    WHERE payload_format = 'csv'
)
SELECT {RECORD}, field IS NOT NULL AS decoded, nullif(field[1], '') AS meter,
       CASE WHEN strftime(try_cast(field[2] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = field[2]
             AND field[2] >= '0001' AND length(field[2]) = 19
            THEN try_cast(field[2] AS TIMESTAMP) END AS read_at,
       CASE WHEN regexp_full_match(field[3], '-?[0-9]{{1,9}}(\.[0-9]{{1,3}})?')
            THEN try_cast(field[3] AS DECIMAL(12, 3)) END AS kwh,
       nullif(field[4], '') AS note
FROM split
"""
