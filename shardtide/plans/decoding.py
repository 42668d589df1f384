"""Jobs that decode records into tuples using the built-in schemes and three custom schemes."""

import struct
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.functions.identifiers import message_id
from shardtide.functions.payloads import payload_hex
from shardtide.operators import schemes
from shardtide.operators.records import distinct_records, build_text_report
from shardtide.operators.schemes import ERROR, Scheme, apply_scheme
from shardtide.operators.signals import parse_signals
from shardtide.operators.user_code import RecordRejectedError
from shardtide.plans.common import Inputs
from shardtide.schemas import RECORD_KEY

# Frame layout (big-endian): version, probe id, sample count, 16-bit samples, then a CRC-32 of all
# preceding bytes.
_FRAME_HEADER = struct.Struct(">BIH")
_FRAME_VERSION = 1
_SAMPLE_BYTES = 2
_CHECKSUM_BYTES = 4


def _decode_frame(payload: bytes | None) -> tuple:
    overhead_bytes = _FRAME_HEADER.size + _CHECKSUM_BYTES
    if payload is None or len(payload) < overhead_bytes:
        raise RecordRejectedError("bad_length")
    version, probe_id, sample_count = _FRAME_HEADER.unpack_from(payload)
    if len(payload) != overhead_bytes + _SAMPLE_BYTES * sample_count:
        raise RecordRejectedError("bad_length")
    if version != _FRAME_VERSION:
        raise RecordRejectedError("bad_version")
    if zlib.crc32(payload[:-_CHECKSUM_BYTES]) != int.from_bytes(
        payload[-_CHECKSUM_BYTES:], "big"
    ):
        raise RecordRejectedError("bad_checksum")
    samples = struct.unpack_from(f">{sample_count}h", payload, _FRAME_HEADER.size)
    return (
        probe_id,
        sample_count,
        sum(samples),
        min(samples, default=None),
        max(samples, default=None),
    )


EVENT_SCHEME = schemes.json_scheme(
    "event_id bigint, event_type string, amount double, build int",
    paths={"event_type": "type", "build": "client.build"},
)
METER_SCHEME = schemes.delimited_scheme(
    "meter string, read_at timestamp_ntz, kwh decimal(12,3), note string"
)
FRAME_SCHEME = schemes.python_scheme(
    "probe_id bigint, sample_count int, sample_sum bigint, sample_min int, sample_max int",
    _decode_frame,
)


def _decode(inputs: Inputs, payload_format: str, scheme: Scheme) -> DataFrame:
    """Decode records of the given format, deduplicating afterwards to avoid shuffling payloads."""
    records = schemes.filter_by_payload_format(
        inputs["log_records"], inputs["log_streams"], payload_format
    )
    decoded = apply_scheme(records, scheme)
    return distinct_records(decoded.select(*RECORD_KEY, ERROR, *scheme.schema.names))


def keyed_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record to its partition key and a struct containing the full record."""
    log = distinct_records(Inputs(spark, data_dir)["log_records"])
    record_struct = F.struct(
        "record.partition_key",
        "record.sequence_number",
        payload_hex("record.record_data"),
    )
    return apply_scheme(log, schemes.KEYED_SCHEME).select(
        *RECORD_KEY, "partition_key", record_struct.alias("record")
    )


def flat_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each log row to a flat tuple with the message id used to acknowledge it."""
    return apply_scheme(
        Inputs(spark, data_dir)["log_records"], schemes.FLAT_SCHEME
    ).select(
        "stream_name",
        message_id().alias("message_id"),
        "partition_key",
        "sequence_number",
        payload_hex(),
    )


def parse_message_ids(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each late signal's message id into shard id, sequence number and `well_formed` flag."""
    return parse_signals(Inputs(spark, data_dir)["late_signals"], strict).drop(
        "message_id"
    )


def payload_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payloads in each shard that can and cannot be decoded as text."""
    return build_text_report(Inputs(spark, data_dir)["log_records"])


def decode_json_payloads(
    spark: SparkSession, data_dir: str, scheme: Scheme = EVENT_SCHEME
) -> DataFrame:
    """Decode payloads from the JSON streams into typed columns."""
    return _decode(Inputs(spark, data_dir), "json", scheme).select(
        *RECORD_KEY, F.col(ERROR).isNull().alias("decoded"), *scheme.schema.names
    )


def decode_csv_payloads(
    spark: SparkSession, data_dir: str, scheme: Scheme = METER_SCHEME
) -> DataFrame:
    """Decode payloads from the CSV streams into typed columns."""
    return _decode(Inputs(spark, data_dir), "csv", scheme).select(
        *RECORD_KEY, F.col(ERROR).isNull().alias("decoded"), *scheme.schema.names
    )


def decode_binary_frames(
    spark: SparkSession, data_dir: str, scheme: Scheme = FRAME_SCHEME
) -> DataFrame:
    """Run a Python decoder over the binary streams; `status` is `ok` or the failure reason."""
    return _decode(Inputs(spark, data_dir), "frame", scheme).select(
        *RECORD_KEY,
        F.coalesce(ERROR, F.lit("ok")).alias("status"),
        *scheme.schema.names,
    )
