"""File system operations missing from the DataFrame API, for any storage that Spark supports."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_subpath(spark: SparkSession, path: str, parent_dir: str) -> bool:
    """Return whether ``path`` is under ``parent_dir``, comparing fully qualified paths."""
    return qualify_path(spark, path).startswith(
        qualify_path(spark, parent_dir).rstrip("/") + "/"
    )


def to_uri_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as it appears in its files' URIs: percent-encoded, without the scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return (uri.getRawAuthority() or "") + uri.getRawPath().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory ``path`` has the ``_SUCCESS`` marker of a finished write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df``. Spark reports an unknown size as a huge value."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small JSON settings file. ``path`` must not already exist."""
    require_absent(spark, path)
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(json.dumps(value, indent=2).encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by ``write_json``."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    require_absent(spark, path)
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if ``path`` exists. Spark checks this too, but only after the expensive stages."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def require_not_input(df: DataFrame, path: str) -> None:
    """Fail if ``df`` reads files under ``path``, as overwriting it would destroy the input."""
    if exists(df.sparkSession, path):
        prefix = qualify_path(df.sparkSession, path).rstrip("/") + "/"
        input_files = (
            unquote(uri).replace(":///", ":/", 1) + "/" for uri in df.inputFiles()
        )
        if any(file.startswith(prefix) for file in input_files):
            raise ValueError(f"{path} holds the job's own input and cannot be replaced")
