"""Scratch space on shared storage, where intermediate tables survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fairfunnel.sources.filesystem import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Spark's default codec (Snappy) cannot compress hex strings, and fact rows are mostly hashes and session IDs.
PARQUET_CODEC = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    configured = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@cache
def _create_session_dir(spark: SparkSession, parent: str) -> Location:
    """Create a per-session directory that is deleted when the application exits."""
    session_dir = (Location(spark, parent) / f"fairfunnel-{uuid4().hex}").make_folder()
    session_dir.file_system.deleteOnExit(session_dir.hadoop_path)
    return session_dir


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return _create_session_dir(spark, get_checkpoint_dir(spark)) / uuid4().hex


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a temporary directory and delete it on exit. Its files must not be read after the ``with`` block."""
    scratch_dir = new_scratch_location(spark).make_folder()
    try:
        yield scratch_dir
    finally:
        scratch_dir.remove()


def materialize(
    df: DataFrame, split_by: Sequence[str] = (), into: Location | None = None
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to Parquet and reading it back.

    Output is partitioned by the low-cardinality ``split_by`` columns to enable partition pruning. The files are
    deleted with the :func:`scratch_folder` passed as ``into``, or on application exit if none is given.
    """
    path = str(into / uuid4().hex if into else new_scratch_location(df.sparkSession))
    df.write.parquet(
        path, partitionBy=list(split_by) or None, compression=PARQUET_CODEC
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
