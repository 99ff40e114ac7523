"""Intermediate results, materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import files
from panelcast.sources.tables import COMPRESSION_OPTIONS, write_table

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Concurrent steps must use the same checkpoint directory.
_CHECKPOINT_DIR_LOCK = threading.Lock()

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session count of the active writes for which shuffle cleanup was enabled.
_SHUFFLE_CLEANUP_REF_COUNTS: Counter[SparkSession] = Counter()
_SHUFFLE_CLEANUP_LOCK = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which Spark is then set to checkpoint into.

    Only a local session may leave the setting out. It gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="panelcast-"))
    return configured_dir or sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the rows and truncate their lineage. Best for narrow results that are reused."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(
    rows: DataFrame, options: Mapping[str, Any] | None = None
) -> Iterator[DataFrame]:
    """Stage the rows in a temporary Parquet table that is deleted on exit.

    Best for wide results, because reads benefit from column pruning and predicate pushdown.
    ``options`` are passed to the writer. Upstream shuffle files are removed after the write.
    """
    with staged_parts([rows], options) as staged_df:
        yield staged_df


@contextmanager
def staged_parts(
    parts: Sequence[DataFrame], options: Mapping[str, Any] | None = None
) -> Iterator[DataFrame]:
    """Like ``staged``, for the union of ``parts``. Shuffle files are removed after each part."""
    spark = parts[0].sparkSession
    with files.temporary_folder(spark, ensure_checkpoint_dir(spark)) as staging_dir:
        paths = [
            files.resolve_path(staging_dir, f"rows-{index}")
            for index in range(len(parts))
        ]
        with _enable_shuffle_cleanup(spark):
            for part, path in zip(parts, paths, strict=True):
                write_table(part, path, {**COMPRESSION_OPTIONS, **(options or {})})
        yield spark.read.schema(parts[0].schema).parquet(*paths)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session configures it explicitly.

    Otherwise, the files occupy disk space until the driver runs garbage collection.
    """
    with _SHUFFLE_CLEANUP_LOCK:
        if (
            is_overridden := spark in _SHUFFLE_CLEANUP_REF_COUNTS
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            _SHUFFLE_CLEANUP_REF_COUNTS[spark] += 1
    try:
        yield
    finally:
        if is_overridden:
            with _SHUFFLE_CLEANUP_LOCK:
                _SHUFFLE_CLEANUP_REF_COUNTS[spark] -= 1
                if not _SHUFFLE_CLEANUP_REF_COUNTS[spark]:
                    del _SHUFFLE_CLEANUP_REF_COUNTS[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
