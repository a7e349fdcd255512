"""Skew-tolerant joins and per-key transformations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

# Session config: a key with fewer rows than this is never worth splitting.
HOT_KEY_ROWS = "spark.fairfunnel.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_CELLS_PER_PARTITION = 16
_SAMPLES_PER_HOT_KEY = 500
_TASK_GROUPS = 256

# Maximum number of keys to broadcast, assuming that each key is short.
MAX_BROADCAST_KEYS = 1_000_000
# The same limit caps the number of 64-bit words in a Bloom filter. These are the target number of keys
# per word, and the number above which the filter is too saturated to be useful.
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 4, 32

Step = Callable[[DataFrame], DataFrame]


def skew_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join in a way that always lets adaptive query execution (AQE) split skewed partitions.

    Spark only splits a skewed join if no other operator relies on either shuffle. It leaves the hot key
    in one task if ``table`` was just aggregated by that key, or if the result is about to be. Adding
    a hash of the key as an extra join key prevents that reuse. Spark still broadcasts a table that
    it finds to be small.
    """
    cast_keys = (col(name).try_cast(rows.schema[name].dataType) for name in on)
    hashed_table = table.withColumn("_route", F.hash(*cast_keys))
    joined = rows.withColumn("_route", F.hash(*on)).join(
        hashed_table, [*on, "_route"], how
    )
    return joined.select(*rows.columns, *joined.drop("_route", *rows.columns).columns)


def are_few(stored: DataFrame) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast one short key per row."""
    return stored.count() <= MAX_BROADCAST_KEYS


def restrict(
    rows: DataFrame, keys: DataFrame, n_keys: int, are_distinct: bool = False
) -> DataFrame:
    """Semi-join ``rows`` with ``keys``, which is known to have at most ``n_keys`` rows.

    A small key set is broadcast to avoid shuffling a large table for a small batch. A larger one uses
    a shuffle join, plus another shuffle to deduplicate the keys unless ``are_distinct`` is set.
    """
    if n_keys <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(keys), keys.columns, "left_semi").select(
            *rows.columns
        )
    return skew_join(
        rows, keys if are_distinct else keys.distinct(), keys.columns, "left_semi"
    )


def without(
    rows: DataFrame, keys: DataFrame, n_keys: int, are_distinct: bool = False
) -> DataFrame:
    """Anti-join ``rows`` with ``keys``, returning the complement of :func:`restrict`."""
    if n_keys <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(keys), keys.columns, "left_anti").select(
            *rows.columns
        )
    return skew_join(
        rows, keys if are_distinct else keys.distinct(), keys.columns, "left_anti"
    )


def pick(
    rows: DataFrame, keys: DataFrame, n_keys: int, are_distinct: bool = False
) -> DataFrame:
    """Semi-join like :func:`restrict`, for ``keys`` that match only a small fraction of the rows.

    A larger key set is broadcast as a Bloom filter. Only the rows that pass it are shuffled for the exact match.
    ``keys`` should be materialized or cheap to recompute.
    """
    if (
        n_keys * _KEYS_PER_WORD <= MAX_BROADCAST_KEYS
        or n_keys > _MAX_KEYS_PER_WORD * MAX_BROADCAST_KEYS
    ):
        return restrict(rows, keys, n_keys, are_distinct)
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in keys.columns)
    )
    word_index = pmod(
        key_hash, lit(min(n_keys // _KEYS_PER_WORD + 1, MAX_BROADCAST_KEYS))
    )
    bit_positions = (
        (shiftrightunsigned(key_hash, shift) % 64).cast("int") for shift in (46, 52, 58)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in bit_positions),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    candidates = rows.join(broadcast(bloom_filter), might_contain, "left_semi")
    return skew_join(
        candidates, keys if are_distinct else keys.distinct(), keys.columns, "left_semi"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never treated as hot."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """A predicate that matches every hot key, with a few false positives, and its estimated row count."""

    covers: Column
    n_rows: int


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> HotKeys | None:
    """Find the keys with more rows than one partition should hold, or return None if there are none.

    ``partitions`` defaults to the session's shuffle partition count. Row counts are estimated from a sample,
    per hash bucket instead of per key, so little is shuffled and the result size is bounded by the
    partition count. The estimate is only used to choose a plan.
    """
    partitions = partitions or get_shuffle_partitions(rows.sparkSession)
    min_rows = get_hot_key_threshold(rows.sparkSession)
    fraction = min(_SAMPLES_PER_HOT_KEY / min_rows, 1.0)
    bucket = pmod(xxhash64(*keys), lit(partitions * _CELLS_PER_PARTITION))
    sizes = {
        bucket_id: round(n / fraction)
        for bucket_id, n in rows.sample(fraction, 0).groupBy(bucket).count().collect()
    }
    threshold = max(sum(sizes.values()) / partitions, min_rows)
    hot_buckets = {
        bucket_id: size for bucket_id, size in sizes.items() if size > threshold
    }
    return (
        HotKeys(bucket.isin(sorted(hot_buckets)), sum(hot_buckets.values()))
        if hot_buckets
        else None
    )


def route_by_skew(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    ordinary: Step,
    hot: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Apply the cheap ``ordinary`` plan to non-skewed keys, and ``hot`` to spread each hot key over many tasks.

    ``hot`` also receives its estimated input row count. Both transforms must compute the same result, so routing
    only affects performance. Detection takes an extra scan, so ``rows`` should be materialized or cheap to recompute.
    """
    if not (hot_keys := find_hot_keys(rows, keys)):
        return ordinary(rows)
    return ordinary(rows.filter(~hot_keys.covers)).unionByName(
        hot(rows.filter(hot_keys.covers), hot_keys.n_rows)
    )


def apply_with_single_shuffle(
    rows: DataFrame, keys: Sequence[str], transform: Step
) -> DataFrame:
    """Apply a transform whose groupings all include ``keys``, shuffling non-skewed keys only once.

    Hot keys are not repartitioned up front; each grouping partially aggregates them before its own shuffle.
    """
    return route_by_skew(
        rows,
        keys,
        ordinary=lambda df: transform(df.repartition(*keys)),
        hot=lambda df, _: transform(df),
    )


def task_group() -> Column:
    """Return a salt column for merging the sketches of a large number of tasks in two stages instead of one."""
    return (spark_partition_id() % _TASK_GROUPS).alias("_task_group")
