"""Helpers for building small test tables and comparing results."""

import itertools
import os
import time
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shardtide.operators.skew import HOT_GROUP_SETTING
from shardtide.schemas import TABLE_SCHEMAS
from shardtide.sources.tables import to_struct_type

NOON = datetime(2024, 3, 4, 12)
SIGNAL_KINDS = {"e": "emit", "r": "retry", "a": "ack", "f": "fail"}
# Makes sampling dense enough to split even small shards into slices.
LOW_SKEW_THRESHOLD_CONF = {HOT_GROUP_SETTING: 40}
_FILE_MTIMES = itertools.count(int(time.time()))


def _to_arrow_table(schema, data):
    arrow_schema = to_arrow_schema(to_struct_type(TABLE_SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in data
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark, schema, data):
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or a table name."""
    return spark.createDataFrame(
        _to_arrow_table(schema, data), to_struct_type(TABLE_SCHEMAS.get(schema, schema))
    )


def append_to_table(data_dir, table_name, data):
    """Append the rows as a new file in `<data_dir>/<table_name>.parquet` and return the table path."""
    path = Path(data_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    staging_file = path / f"_{uuid4().hex}"
    pq.write_table(_to_arrow_table(table_name, data), staging_file)
    # Streaming file sources order files by modification time, so give each file a unique one.
    mtime = next(_FILE_MTIMES)
    os.utime(staging_file, (mtime, mtime))
    staging_file.rename(path / f"part{staging_file.name}.parquet")
    return str(path)


def record(
    sequence_number,
    data=b"x",
    shard="shard-1",
    key="k",
    stream="s",
    arrival=NOON,
    fetch_pos=0,
):
    """Build a `log_records` row."""
    return (stream, shard, str(sequence_number), key, data, fetch_pos, arrival)


def parse_delivery_trace(trace, shard="shard-1", epoch=0, first_pos=0):
    """Parse tokens such as `e1 f1 r1 a1` (signal kind, then sequence number) into `deliveries` rows."""
    return [
        (
            "c",
            "s",
            shard,
            epoch,
            token[1:],
            pos,
            SIGNAL_KINDS[token[0]],
            NOON + timedelta(seconds=pos),
        )
        for pos, token in enumerate(trace.split(), first_pos)
    ]


def rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    collected = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df, column):
    return [value for (value,) in rows(df, column)]


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query on the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in (
            Path(data_dir, f"{table_name}.parquet") for table_name in TABLE_SCHEMAS
        ):
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that the columns and rows match the DuckDB query's exactly, and return the row count."""
    columns, expected_rows = run_duckdb_query(data_dir, sql)
    assert result_df.columns == columns
    actual = Counter(map(_to_hashable, result_df.collect()))
    expected = Counter(map(_to_hashable, expected_rows))
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == (
        [],
        [],
    ), "(extra, missing)"
    return len(expected_rows)


def get_executed_plan(df):
    """Run the query and return its final physical plan as text."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_parquet_rows(directory):
    """Count the rows in all Parquet files under a directory, recursively."""
    files = (path for path in Path(directory).rglob("*.parquet") if path.is_file())
    return sum(pq.read_metadata(path).num_rows for path in files)


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
