"""Spark helpers for the text operators: size-bounded Arrow UDFs, checkpoints and lookup joins."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from fairfunnel.functions import ColumnOrName
from fairfunnel.plans.skew import MAX_BROADCAST_KEYS, skew_join, get_shuffle_partitions
from fairfunnel.plans.workers import ship_package
from fairfunnel.sources.filesystem import Location
from fairfunnel.sources.scratch import new_scratch_location

# Target amount of text that a task processes at a time. A single longer text is not split.
SLICE_BYTES = 2 << 20

# Parquet options for tables with a few large rows. Small row groups keep read batches small.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MERGE_FAN_IN = 256

ArrowTransform = Callable[[pa.Array], pa.Array]


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Convert a text column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a batch of non-null texts or integer lists into slices of about ``SLICE_BYTES``."""
    sizes = (
        pc.multiply(values.value_lengths(), 4)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def iter_text_shards(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards of about ``target_bytes`` of non-null ``text``. A single longer text is not split."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        start = 0
        while start < len(batch):
            consumed_bytes = end_offsets[start - 1] if start else 0
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(batch),
            )
            buffered.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (end_offsets[stop - 1] - consumed_bytes)
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def map_slices(
    spark: SparkSession, compute: ArrowTransform, result_type: str, values: Column
) -> Column:
    """Apply ``compute`` to slices of a non-null column as an Arrow UDF, producing one output per input value."""
    ship_package(spark)

    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            compute(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch)
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter and again for the result.
    return arrow_udf(compute_in_slices, result_type).asNondeterministic()(values)


def map_texts(
    spark: SparkSession,
    compute: ArrowTransform,
    result_type: str,
    text: ColumnOrName = "text",
) -> Column:
    """Apply ``map_slices`` to a text column, treating nulls as empty strings."""
    return map_slices(spark, compute, result_type, sanitize_text(text))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make actions in this context delete their shuffle files on completion, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint(
    rows: DataFrame,
    folder: Location | None = None,
    split_by: Sequence[str] = (),
    **options: object
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss.

    The data lasts as long as ``folder``, or as long as the application if no folder is given.
    """
    spark = rows.sparkSession
    path = str(folder / uuid4().hex if folder else new_scratch_location(spark))
    with releasing_shuffles(spark):
        rows.write.option("compression", "zstd").options(**options).parquet(
            path, partitionBy=list(split_by) or None
        )
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def adaptive_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow table by broadcast if its row count allows, otherwise with a skew join that splits hot keys."""
    table = checkpoint(table)
    if table.count() <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(table), list(on), how)
    return skew_join(rows, table, on, how)


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Each group is salted into buckets whose top rows are merged in rounds, so no task sorts an entire group.
    """
    n_buckets = get_shuffle_partitions(rows.sparkSession)
    row_hash = xxhash64(*rows.columns)
    while True:
        bucket_window = Window.partitionBy(
            *group_cols, pmod(row_hash, lit(n_buckets))
        ).orderBy(*order)
        rows = rows.withColumn("rank", row_number().over(bucket_window)).filter(
            col("rank") <= limit
        )
        if n_buckets == 1:
            return rows
        n_buckets = -(-n_buckets // _MERGE_FAN_IN)


def wrapped(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and nest the whole row in a ``doc`` struct to avoid name collisions with temporary columns."""
    return docs.select("doc_id", struct("*").alias("doc"))


def with_text(doc: Column, text: Column, columns: Sequence[str]) -> Column:
    """Replace ``text`` in a document struct, and update ``n_chars`` if that column is present."""
    updated = doc.withField("text", text)
    return (
        updated.withField("n_chars", length(text).cast("long"))
        if "n_chars" in columns
        else updated
    )
