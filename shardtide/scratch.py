"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import io
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from shardtide.filesystem import (
    create_app_temp_directory,
    private_folder,
    write_new_file,
)

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_dirs: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_writers: dict[SparkSession, tuple[int, ExitStack]] = {}
_writers_lock = Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A session on a single machine gets a temporary folder if it names none. A cluster must name
    one, because its executors share no local disk.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        temp_root = f"file:{tempfile.gettempdir()}"
        sc.setCheckpointDir(create_app_temp_directory(spark, temp_root, "shardtide"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def _get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory, creating it if needed."""
    app_dirs = _application_dirs.setdefault(spark.sparkContext, {})
    shared_dir = get_shared_dir(spark)
    if shared_dir not in app_dirs:
        app_dirs[shared_dir] = create_app_temp_directory(
            spark, shared_dir, "application"
        )
    return app_dirs[shared_dir]


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path scoped to the active `scratch_scope`, or else to the application."""
    return f"{_scope.get() or _get_application_dir(spark)}/table-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the intermediate results created inside the block on exit.

    DataFrames built inside the block must not be used after it exits.
    """
    with private_folder(spark, get_shared_dir(spark), "scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last thread exits, as the config is session-wide."""
    with _writers_lock:
        writer_count, exit_stack = _writers.get(spark) or (0, ExitStack())
        if not writer_count:
            exit_stack.enter_context(setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"))
        _writers[spark] = writer_count + 1, exit_stack
    try:
        yield
    finally:
        with _writers_lock:
            writer_count, exit_stack = _writers.pop(spark)
            if writer_count > 1:
                _writers[spark] = writer_count - 1, exit_stack
            else:
                exit_stack.close()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to an intermediate Parquet table and read it back.

    This truncates the lineage, enables column pruning downstream, and gives Spark accurate size
    statistics for choosing a join strategy. The write's shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = new_intermediate_path(spark)
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{_get_application_dir(spark)}/{package_dir.name}-{uuid4().hex}.zip"
    write_new_file(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)
