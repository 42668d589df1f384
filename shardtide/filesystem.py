"""Filesystem operations that Spark's readers and writers do not provide.

These use the session's Hadoop configuration, so they work on any path that Spark can
write to.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a directory or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every machine."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, or an empty list if its directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
    # Concatenate the paths in the JVM to avoid one Py4J call per path.
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def rename_no_overwrite(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory in a single operation. Raise `FileExistsError` if `target` exists."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    no_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        context.rename(hadoop.Path(source), hadoop_path, no_options)
    except Py4JJavaError as error:
        if fs.exists(hadoop_path):
            raise FileExistsError(target) from error
        raise


def _create_unique_directory(spark: SparkSession, parent: str, label: str) -> str:
    path = f"{parent}/{label}-{uuid4().hex}"
    create_directory(spark, path)
    return path


# The two functions below are the only ones in the library that delete anything.


@contextmanager
def private_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique temporary directory under `parent` and delete it when the context exits."""
    path = _create_unique_directory(spark, parent, label)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def create_app_temp_directory(spark: SparkSession, parent: str, label: str) -> str:
    """Create a unique directory under `parent` that is deleted when the application exits."""
    path = _create_unique_directory(spark, parent, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path
