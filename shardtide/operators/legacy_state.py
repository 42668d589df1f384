"""Convert checkpoints to and from the format of a legacy hierarchical state store.

Each checkpoint is stored at `/prefix/consumer/stream_name/shard_id/state`, with the body
`{"checkpoint":"..."}`. The prefix may have several segments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shardtide.functions import strict_json
from shardtide.functions.sequence import MAX_RECORD_DIGITS, is_sequence_number
from shardtide.schemas import CONSUMER_SHARD_KEY

# The last segment of a checkpoint's path, and the JSON field in its body.
STATE_NODE = "state"
CHECKPOINT_FIELD = "checkpoint"

CORRUPT = "corrupt"


def parse_state_nodes(nodes: DataFrame) -> DataFrame:
    """Parse the checkpoint nodes in a state store dump and extract their consumer and shard.

    `legacy_status` is `ok`, `none` for a readable node without a checkpoint, or `corrupt`.
    `legacy_seq` holds the checkpoint when the status is `ok`.
    """
    path = F.col("node_path")
    body = F.col("node_body")
    segments = F.split(path, "/")
    is_state_node = (
        path.startswith("/")
        & path.endswith(f"/{STATE_NODE}")
        & ~path.contains("//")
        & (F.size(segments) >= len(["", "prefix", *CONSUMER_SHARD_KEY, STATE_NODE]))
    )
    key_columns = {
        name: F.element_at(segments, i)
        for i, name in enumerate(CONSUMER_SHARD_KEY, start=-4)
    }

    json_object = strict_json.get_object(F.col("parsed"))
    raw_checkpoint = strict_json.get_field(json_object, CHECKPOINT_FIELD)
    checkpoint_seq = strict_json.cast_strict(raw_checkpoint, StringType())
    status = (
        F.when(json_object.isNull(), CORRUPT)
        .when(raw_checkpoint.isNull() | (checkpoint_seq == ""), "none")
        .when(is_sequence_number(checkpoint_seq, MAX_RECORD_DIGITS), "ok")
        .otherwise(CORRUPT)
    )
    return (
        nodes.filter(is_state_node)
        .withColumns(
            {**key_columns, "parsed": strict_json.parse(body, [CHECKPOINT_FIELD])}
        )
        .withColumn("legacy_status", status)
        .withColumn(
            "legacy_seq", F.when(F.col("legacy_status") == "ok", checkpoint_seq)
        )
        .drop("parsed")
    )


def plan_migration(state_nodes: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compute the `imported` flag for each consumer and shard that has a parsed node or a commit.

    Only the latest node is considered. It is imported only if it is `ok` and the shard has no
    commit, not even one clearing its checkpoint. `legacy_status` is `absent` if there is no node.
    """
    latest_node = F.max_by(
        F.struct("legacy_status", "legacy_seq"), F.struct("modified_ts", "node_path")
    )
    committed_shards = checkpoints.select(
        *CONSUMER_SHARD_KEY, F.lit(True).alias("committed")
    )
    return (
        state_nodes.groupBy(*CONSUMER_SHARD_KEY)
        .agg(latest_node.alias("node"))
        .join(committed_shards, CONSUMER_SHARD_KEY, "full")
        .select(
            *CONSUMER_SHARD_KEY,
            F.coalesce("node.legacy_status", F.lit("absent")).alias("legacy_status"),
            "node.legacy_seq",
            (F.col("node.legacy_seq").isNotNull() & F.col("committed").isNull()).alias(
                "imported"
            ),
        )
    )


def to_state_nodes(checkpoints: DataFrame, prefix: str) -> DataFrame:
    """Serialize checkpoints to `node_path` and `node_body`, writing nulls as empty strings."""
    path = F.concat_ws(
        "/", F.lit(f"/{prefix.strip('/')}"), *CONSUMER_SHARD_KEY, F.lit(STATE_NODE)
    )
    body = F.to_json(
        F.struct(F.coalesce("checkpoint_seq", F.lit("")).alias(CHECKPOINT_FIELD))
    )
    return checkpoints.select(
        *CONSUMER_SHARD_KEY, path.alias("node_path"), body.alias("node_body")
    )
