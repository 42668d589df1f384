"""Consumer options, set in code or as rows of a subscriptions table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.schemas import LATEST, SUBSCRIPTION_KEY, TRIM_HORIZON

INITIAL_POSITIONS = (LATEST, TRIM_HORIZON)

# Default and minimum values for subscription options.
DEFAULTS = {
    "retry_limit": 3,
    "max_records": 10_000,
    "checkpoint_interval_ms": 60_000,
    "task_count": 2,
}
MINIMUMS = {
    "retry_limit": 0,
    "max_records": 1,
    "checkpoint_interval_ms": 1,
    "task_count": 1,
}

RETRY_LIMIT = DEFAULTS["retry_limit"]
MAX_RECORDS = DEFAULTS["max_records"]


def require_at_least(name: str, value: int | Column, minimum: int) -> None:
    """Raise `ValueError` unless `value` is a `Column` or an integer of at least `minimum`."""
    if isinstance(value, Column):
        return
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )


@dataclass(frozen=True)
class ConsumerOptions:
    """Configuration for a streaming consumer, validated on construction.

    Attributes:
        stream_name: The stream to read. Defaults to all streams in the input.
        initial_position: Start position for shards without a checkpoint.
        retry_limit: Maximum retries for a failed record; 0 means a single attempt.
        checkpoint_interval_ms: Time between micro-batches, each of which ends in a commit.
        task_count: Number of workers per batch. Defaults to the session's shuffle partitions.
        route_by_key: Whether records with the same partition key go to the same worker, in order.
            If set, a hot key bottlenecks every batch; otherwise records are distributed evenly.
        max_batch_bytes: Maximum input size of a micro-batch. The default scales with the number
            of workers, but with `route_by_key` it is sized for one worker processing a hot key.
    """

    stream_name: str | None = None
    initial_position: str = LATEST
    retry_limit: int = RETRY_LIMIT
    checkpoint_interval_ms: int = DEFAULTS["checkpoint_interval_ms"]
    task_count: int | None = None
    route_by_key: bool = False
    max_batch_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.initial_position not in INITIAL_POSITIONS:
            raise ValueError(
                f"initial_position must be one of {INITIAL_POSITIONS},"
                f" not {self.initial_position!r}"
            )
        for name in ("retry_limit", "checkpoint_interval_ms"):
            require_at_least(name, getattr(self, name), MINIMUMS[name])
        for name in ("task_count", "max_batch_bytes"):
            if getattr(self, name) is not None:
                require_at_least(name, getattr(self, name), 1)


def option_or_default(name: str) -> Column:
    """Return a numeric option column, falling back to the default if null or out of range."""
    return F.when(F.col(name) >= MINIMUMS[name], F.col(name)).otherwise(DEFAULTS[name])


def resolve_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Apply defaults to subscription options and report validation errors in `problem`.

    Unset and invalid options both fall back to their defaults, so reports can cover every
    subscription. Only subscriptions with a null `problem` should be run.
    """
    position = F.col("initial_position")
    is_valid_position = position.isin(*INITIAL_POSITIONS)
    validation_errors = [
        F.when(
            ~is_valid_position, f"initial_position must be {LATEST} or {TRIM_HORIZON}"
        ),
        *(
            F.when(F.col(name) < minimum, f"{name} must be at least {minimum}")
            for name, minimum in MINIMUMS.items()
        ),
    ]
    return subscriptions.select(
        *SUBSCRIPTION_KEY,
        F.when(is_valid_position, position).otherwise(LATEST).alias("initial_position"),
        *(option_or_default(name).alias(name) for name in DEFAULTS),
        F.nullif(F.concat_ws("; ", *validation_errors), F.lit("")).alias("problem"),
    )
