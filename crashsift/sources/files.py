"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from crashsift.session import get_checkpoint_dir


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under the shared checkpoint directory, deleted on application exit."""
    scratch_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a directory from `create_scratch_dir` and delete it when the ``with`` block exits."""
    scratch_dir = create_scratch_dir(spark, label)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return qualify_path(spark, first) == qualify_path(spark, second)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the relative paths under ``parent`` that match the glob ``pattern``."""
    escaped_parent = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(parent))
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_parent}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return ["/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in paths]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    fs, tmp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(tmp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(tmp_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"could not create {path}")
