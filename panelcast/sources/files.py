"""Helpers for small files and folder listings on any file system that Spark can access."""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_path(folder: str, path: str) -> str:
    """Resolve ``path`` relative to ``folder``, unless it is absolute or a URI."""
    return path if urlparse(path).scheme else posixpath.join(folder, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries; empty if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if needed and return its fully qualified URI, for use on any node."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path contains anything other than Spark output files.

    An overwrite deletes the whole folder, so a wrong output path must be rejected beforehand.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        _, spark_output_glob = _get_fs_and_path(
            spark, f"{escaped_path}/{{part-,.part-,_,._}}*"
        )
        if len(fs.globStatus(spark_output_glob) or ()) < len(
            fs.listStatus(hadoop_path)
        ):
            raise FileExistsError(
                f"{path} holds something other than an earlier result"
            )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file. Raises ``FileNotFoundError`` if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file. An existing file stays intact until a rename replaces it."""
    fs, temp_path, target_path = _write_temp_json(spark, path, value)
    if not fs.rename(temp_path, target_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, target_path, options)


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file atomically, so that it can serve as a commit marker.

    Raises ``FileExistsError`` if the path already exists.
    """
    fs, temp_path, target_path = _write_temp_json(spark, path, value)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def find_changed_keys(
    stored: Mapping[str, Any], current: Mapping[str, Any]
) -> list[str]:
    """Return the keys of ``current`` whose values, after a JSON round trip, differ from ``stored``."""
    normalized = json.loads(json.dumps(current, default=str))
    return [key for key, value in normalized.items() if stored.get(key) != value]


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent``, and delete only that folder on exit."""
    folder = resolve_path(parent, f"panelcast-{uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, so that the cluster's credentials apply."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _write_temp_json(
    spark: SparkSession, path: str, value: Any
) -> tuple[Any, Any, Any]:
    """Write JSON to a temp file next to ``path``; return the file system, temp and target paths."""
    content = json.dumps(value, indent=2, ensure_ascii=False, default=str).encode()
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
    )
    if fs.getUri().getScheme() == "file":
        # Skip the checksum file: it can't be renamed in the same step, and manual edits invalidate it.
        fs = fs.getRawFileSystem()
    stream = fs.create(temp_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs, temp_path, target_path
