"""File utilities built on the Hadoop FileSystem API, so that they work on any storage Spark supports."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    return count_matches(spark, pattern) > 0


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match the glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for libraries that would treat a path without a scheme as local."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def fingerprint(spark: SparkSession, *paths: str) -> int | None:
    """Hash the names, sizes and modification times of the data files at `paths`, skipping missing paths."""
    files_df = list_files(spark, *(path for path in paths if exists(spark, path)))
    return files_df.selectExpr("bit_xor(xxhash64(file, length, modified))").first()[0]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List each data `file` at the paths with its `length` and `modified` time, without reading its contents."""
    files_df = spark.read.format("binaryFile").load(list(paths))
    return files_df.selectExpr(
        "_metadata.file_path as file", "length", "modificationTime as modified"
    )


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by `write_json`. Return None if it is missing, truncated or otherwise invalid."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small dict, such as a job status, as one line of JSON, overwriting any existing file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{json.dumps(note)}\n".encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, note: dict) -> None:
    """Atomically create a new JSON file, so that readers never see a partial write."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    write_json(spark, temp_path, note)
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def new_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named subdirectory of `parent`. The subdirectory is deleted when the application exits."""
    path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named subdirectory of `parent`. The subdirectory is deleted when the context exits."""
    path = new_temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
