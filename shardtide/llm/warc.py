"""Write web pages as WARC archives and read archives back, skipping corrupt data.

Tasks stream the files directly, so the directory must be accessible to both Spark and `pyarrow.fs`
from every executor, such as HDFS, an object store or a shared mount.
"""

import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardtide.filesystem import create_directory, qualified_path
from shardtide.llm.batches import (
    CHUNK_BYTES,
    Batches,
    split_batches_by_size,
    map_batches,
)
from shardtide.llm.documents import (
    DOC_KEY_COLUMNS,
    restore_original_id,
    key_columns,
    text_or_empty,
)
from shardtide.llm.warc_format import Gap, Record, serialise_record, recover_records
from shardtide.scratch import materialize

PAGE_ID_FIELD = "page-id"
ENTRY_SCHEMA = (
    "path string, start long, end long, gap_reason string, record_type string, record_id string, "
    "refers_to string, url string, fields map<string, string>, http_header binary, payload binary"
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BYTES_PER_HEADER = 512


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 1,
) -> int:
    """Append a WARC record per (`page_id`, `url`, `html`) row to a directory and return the count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is written as a response, and the others as revisits that refer to it. Null html becomes an
    empty payload. A null id or url is omitted from the header, and null ids sort last. Rows with
    the same id and html get the same record type. Other columns are ignored, and empty input
    produces no file.

    Each task writes one file of gzip members at compression `level`, and renames it to its final
    path only once it is complete. A retried task overwrites only its own file.
    """
    spark = pages.sparkSession
    keyed_pages = pages.select(
        *key_columns("page_id", "html"),
        F.col("url").cast("string").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    records = keyed_pages.join(
        _find_revisits(keyed_pages, min_revisit_bytes), DOC_KEY_COLUMNS, "left"
    )
    create_directory(spark, output_dir)
    write_partition = partial(
        _write_file,
        prefix=f"{qualified_path(spark, output_dir)}/part-{uuid4().hex}",
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        level=level,
    )
    record_counts = map_batches(
        records.withColumn("page_id", restore_original_id(F.col("id"))),
        write_partition,
        "n long",
    )
    return record_counts.agg(F.sum("n")).first()[0] or 0


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed archives, returning valid records and skipped byte ranges (gaps).

    Each record's gzip checksum, header syntax, length and digests are validated. After a failed
    check, reading resumes at the next valid gzip member or version line. An empty file or
    directory produces no rows.

    Returns:
        A DataFrame with `ENTRY_SCHEMA`. Every entry has its file's `path` and its `start` and `end`
        byte offsets. For a gap, the only other non-null column is `gap_reason`. For a record,
        `fields` holds the header, with lowercase field names.
    """
    files = (
        spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path"))
    )
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))
    return map_batches(files, partial(_read_files, schema=schema), ENTRY_SCHEMA)


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that `read_warc` skipped, with the reason for each."""
    return entries.dropna(subset="gap_reason").select(
        "path", "start", "end", "gap_reason"
    )


def describe_pages(entries: DataFrame) -> DataFrame:
    """Return payload metadata for each response and revisit, resolving revisits to their responses.

    Returns:
        `page_id`, `payload_bytes`, the SHA-256 `payload_digest`, `record_type` and the page that a
        revisit `refers_to`. If a revisit's response is missing, the columns taken from it are null.
    """
    pages = materialize(
        entries.where(F.col("record_type").isin("response", "revisit")).select(
            F.col("fields")[PAGE_ID_FIELD].try_cast("long").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            F.when(F.col("record_type") == "revisit", F.col("refers_to"))
            .otherwise(F.col("record_id"))
            .alias("response"),
        )
    )
    responses = pages.where(F.col("record_type") == "response")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = pages.where(F.col("record_type") == "revisit")
    resolved = revisits.drop("payload_bytes", "payload_digest").join(
        originals, "response", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `DOC_KEY_COLUMNS` of each page with a duplicate payload, and its `original`."""
    large_pages = pages.where(F.octet_length("payload") >= min_bytes)
    digests = materialize(
        large_pages.select(
            *DOC_KEY_COLUMNS, "url", F.sha2("payload", 256).alias("digest")
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    duplicates = digests.join(materialize(originals), "digest")
    revisits = duplicates.where(
        F.struct(*DOC_KEY_COLUMNS) != F.col("original").dropFields("url")
    )
    return materialize(revisits.select(*DOC_KEY_COLUMNS, "original").distinct())


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _write_file(batches: Batches, prefix: str, date: str, level: int) -> Batches:
    pages = (
        page
        for batch in split_batches_by_size(batches, "payload")
        for page in batch.to_pylist()
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    filesystem, path = _resolve_filesystem(
        f"{prefix}-{TaskContext.get().partitionId():05d}.warc.gz"
    )
    # Readers ignore files whose names start with an underscore.
    temp_path = f"{path.rpartition('/')[0]}/_{uuid4().hex}"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        for page in chain([first_page], pages):
            file.write(serialise_record(*_build_record(page, prefix, date), level))
            record_count += 1
    filesystem.move(temp_path, path)
    yield pa.record_batch({"n": [record_count]})


def _build_record(
    page: dict, run_id: str, date: str
) -> tuple[dict[str, object], bytes]:
    """Build the WARC header fields and content block for a page."""

    def make_record_id(row: dict) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr([run_id, row['id'], row['fingerprint'], row['url']])).urn}>"

    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    http_header = _HTTP_HEADER % len(payload) + b"\r\n\r\n"
    if not original:
        return fields, http_header + payload
    fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    fields["WARC-Refers-To"] = make_record_id(original)
    fields["WARC-Refers-To-Target-URI"] = original["url"]
    fields["WARC-Refers-To-Date"] = date
    return fields, http_header


def _read_files(batches: Batches, schema: pa.Schema) -> Batches:
    paths = (
        unquote(uri) for batch in batches for uri in batch["file_path"].to_pylist()
    )
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(map(_read_entries, paths)):
        rows.append(row)
        buffered_bytes += _BYTES_PER_HEADER + len(row.get("payload", b""))
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_entries(path: str) -> Iterator[dict]:
    filesystem, resolved_path = _resolve_filesystem(path)
    with filesystem.open_input_file(resolved_path) as file:
        for entry in recover_records(io.BufferedReader(file, CHUNK_BYTES), file.size()):
            yield {
                "path": path,
                "start": entry.start,
                "end": entry.end,
                **_extract_entry_fields(entry),
            }


def _extract_entry_fields(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return {"gap_reason": entry.reason}
    return {
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "refers_to": entry.fields.get("warc-refers-to"),
        "url": entry.fields.get("warc-target-uri"),
        "fields": entry.fields,
        "http_header": entry.http_header,
        "payload": entry.payload,
    }
