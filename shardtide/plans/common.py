"""Inputs and settings shared across jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.functions.payloads import payload_bytes
from shardtide.operators.checkpoints import get_stored_checkpoints
from shardtide.operators.deliveries import get_latest_epochs, compute_record_status
from shardtide.operators.frontier import compute_settled_runs
from shardtide.operators.processing import Processor, accept_if
from shardtide.operators.skew import materialize_if_needed
from shardtide.options import resolve_subscriptions
from shardtide.schemas import RECORD_KEY
from shardtide.scratch import new_intermediate_path
from shardtide.sources.tables import Tables, read_keyed_log


class Inputs(Tables):
    """The tables in a data directory, plus the derived views that most jobs use."""

    def record_keys(self) -> DataFrame:
        """Return the log's key columns, without payloads or timestamps."""
        return self["log_records"].select(*RECORD_KEY, "partition_key")

    def keyed_log(self) -> DataFrame:
        """Read the log with its stored sort keys, which enable data skipping on seeks."""
        return read_keyed_log(self._spark, self.path("log_records"))

    def subscriptions(self) -> DataFrame:
        """Return all subscriptions, with defaults applied to unset and invalid options."""
        return resolve_subscriptions(self["subscriptions"])

    def checkpoints(self) -> DataFrame:
        """Return the current checkpoints, or no rows before the first commit."""
        return get_stored_checkpoints(self.or_empty("checkpoint_commits"))

    def status(self) -> DataFrame:
        """Return the delivery statuses for all epochs."""
        return compute_record_status(self["deliveries"])

    @cached_property
    def current_epochs(self) -> DataFrame:
        """The latest epoch for each consumer and shard."""
        return materialize_if_needed(get_latest_epochs(self["deliveries"]))

    def current_status(self) -> DataFrame:
        """Return the delivery statuses for the current epochs."""
        return compute_record_status(self["deliveries"], epochs=self.current_epochs)

    def current_runs(self) -> DataFrame:
        """Return the current epochs' deliveries, collapsed into contiguous runs."""
        return compute_settled_runs(self.current_status())


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return `work_dir` if set, or a scratch directory that is cleaned up when its scope exits."""
    return work_dir or new_intermediate_path(spark)


def growing_buffer_processor(step_bytes: int = 256) -> Processor:
    """Build a processor that accepts non-empty payloads of up to `step_bytes * attempt` bytes."""
    fits_buffer = payload_bytes().between(
        1, step_bytes * F.col("attempt").cast("bigint")
    )
    return accept_if(
        fits_buffer, otherwise="the payload is missing or does not fit the buffer"
    )
