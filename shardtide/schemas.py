"""Schemas and key columns of the library's input tables."""

SHARD_KEY = ["stream_name", "shard_id"]
RECORD_KEY = [*SHARD_KEY, "sequence_number"]
SUBSCRIPTION_KEY = ["consumer", "stream_name"]
CONSUMER_SHARD_KEY = ["consumer", *SHARD_KEY]
CONSUMER_RECORD_KEY = ["consumer", *RECORD_KEY]
SHARD_EPOCH_KEY = [*CONSUMER_SHARD_KEY, "epoch"]
DELIVERY_KEY = [*SHARD_EPOCH_KEY, "sequence_number"]
SIGNAL_KEY = [*SHARD_EPOCH_KEY, "log_pos"]

# Seek types: the supported start positions for reading a shard.
TRIM_HORIZON = "TRIM_HORIZON"
LATEST = "LATEST"
AT_SEQUENCE_NUMBER = "AT_SEQUENCE_NUMBER"
AFTER_SEQUENCE_NUMBER = "AFTER_SEQUENCE_NUMBER"

ENTRY_SCHEMA = (
    "struct<sequence_number:string, partition_key:string, record_data:binary,"
    " arrival_ts:timestamp_ntz>"
)

TABLE_SCHEMAS = {
    "log_streams": "stream_name string, payload_format string",
    "subscriptions": (
        "consumer string, stream_name string, initial_position string, retry_limit int,"
        " max_records int, checkpoint_interval_ms int, task_count int"
    ),
    "shard_listing": (
        "stream_name string, shard_id string, parent_shard_id string,"
        " adjacent_parent_shard_id string"
    ),
    "pinned_shards": "consumer string, stream_name string, shard_id string",
    "log_records": (
        "stream_name string, shard_id string, sequence_number string, partition_key string,"
        " record_data binary, fetch_pos bigint, arrival_ts timestamp_ntz"
    ),
    "fetch_status": (
        "stream_name string, shard_id string, run_id bigint, last_sequence_number string,"
        " end_of_shard boolean, fetch_error string"
    ),
    "fetch_pages": (
        f"page_id bigint, stream_name string, shard_id string, entries array<{ENTRY_SCHEMA}>,"
        " end_of_shard boolean, fetch_error string"
    ),
    "seek_requests": (
        "request_id bigint, stream_name string, shard_id string, seek_type string,"
        " sequence_number string, requested_ts timestamp_ntz"
    ),
    "deliveries": (
        "consumer string, stream_name string, shard_id string, epoch int,"
        " sequence_number string, log_pos bigint, kind string, logged_ts timestamp_ntz"
    ),
    "late_signals": (
        "signal_id bigint, consumer string, stream_name string, message_id string, kind string"
    ),
    "checkpoint_commits": (
        "consumer string, stream_name string, shard_id string, checkpoint_seq string,"
        " commit_id bigint, committed_ts timestamp_ntz"
    ),
    "state_nodes": "node_path string, node_body string, modified_ts timestamp_ntz",
}

# Logs ingested by this library also store each sequence number's sort key and are sorted by it.
SEQ_KEY = "seq_key"
KEYED_LOG_SCHEMA = f"{TABLE_SCHEMAS['log_records']}, {SEQ_KEY} string"
