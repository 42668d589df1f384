"""A dead-letter queue backed by tables of pending and recovered records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.operators.dead_letters import RECOVERED, redrive
from shardtide.operators.processing import Processor
from shardtide.options import RETRY_LIMIT
from shardtide.schemas import CONSUMER_RECORD_KEY
from shardtide.sources.journal import DELETED, UpsertTable

_DEAD_LETTER_SCHEMA = (
    "consumer string, stream_name string, shard_id string, sequence_number string,"
    " partition_key string, record_data binary"
)


class DeadLetterQueue:
    """Tracks dead letters in `waiting` and `recovered` tables, keyed by consumer and record."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.waiting = UpsertTable(
            spark, f"{path}/waiting", _DEAD_LETTER_SCHEMA, CONSUMER_RECORD_KEY
        )
        self.recovered = UpsertTable(
            spark, f"{path}/recovered", _DEAD_LETTER_SCHEMA, CONSUMER_RECORD_KEY
        )

    def add(self, dead_letters: DataFrame) -> None:
        """Enqueue dead letters, skipping any already recovered. Input keys must be unique."""
        self.waiting.upsert(
            dead_letters.join(
                self.recovered.current(), CONSUMER_RECORD_KEY, "left_anti"
            )
        )

    def redrive(
        self, processor: Processor, retry_limit: int = RETRY_LIMIT
    ) -> DataFrame:
        """Reprocess pending dead letters, move successes to `recovered`, and return all outcomes.

        Records are written to `recovered` before they are dequeued, so a crash cannot lose data.
        """
        outcomes = redrive(self.waiting.current(), processor, retry_limit)
        recovered = outcomes.filter(F.col("outcome") == RECOVERED)
        self.recovered.upsert(recovered)
        self.waiting.upsert(
            recovered.select(*CONSUMER_RECORD_KEY, F.lit(True).alias(DELETED))
        )
        return outcomes
