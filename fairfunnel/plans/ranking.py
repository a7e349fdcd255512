"""Deduplicate, rank and assign surrogate keys without sorting a whole table or hot key in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fairfunnel.functions import ColumnOrName
from fairfunnel.plans.skew import route_by_skew
from fairfunnel.sources.scratch import materialize

_CELL_BITS = 28
_RANK_BITS = 14

# Takes a DataFrame, a column name and the natural key columns, and prepends a surrogate key column.
KeyAssigner = Callable[[DataFrame, str, Sequence[str]], DataFrame]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order``.

    Spark also applies the limit before the shuffle, so each task emits only one row for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key."""
    return first_per_key(rows, keys, [desc(name) for name in order])


def most_frequent_per_key(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Return each key's non-null value with the highest total ``n``, or null if none. Ties go to the lowest value."""
    totals = counts.groupBy(key, value).agg(F.sum("n").alias("n"))
    sort_key = struct(isnull(value), -col("n"), value)
    return totals.groupBy(key).agg(F.min(sort_key)[value].alias(value))


def with_position(
    rows: DataFrame, order: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based ``position`` in ``order`` and the row count ``n_positions`` per non-null ``within`` group.

    Rows are range-partitioned and numbered locally; only the partition sizes are combined to compute
    the offsets. The sorted rows are materialized first because range boundaries are sampled, and
    both passes must see the same boundaries.
    """
    numbered = materialize(
        rows.repartitionByRange(*within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    running_window = Window.partitionBy(*within).orderBy("_range")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        numbered.groupBy(*within, "_range")
        .agg(count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .select(
            *within,
            "_range",
            (F.sum("_size").over(running_window) - col("_last_row")).alias("_offset"),
            F.sum("_size").over(total_window).alias("n_positions"),
        )
    )
    position = (col("_row") + col("_offset")).alias("position")
    return numbered.join(offsets, [*within, "_range"]).select(
        *rows.columns, position, "n_positions"
    )


def with_rank(
    rows: DataFrame,
    within: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    each: tuple[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based rank within each non-null group, using range partitioning for hot keys.

    ``rows`` should be materialized, and ``order`` must be a total ordering. ``each`` is an optional
    (output column, array column) pair: the array is exploded and rows are ranked separately per element.
    Non-skewed groups are shuffled before they are exploded.
    """
    partition_cols = [*within, each[0]] if each else within

    def explode_if_needed(df: DataFrame) -> DataFrame:
        return df.withColumn(each[0], explode(each[1])).drop(each[1]) if each else df

    def rank_with_window(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return explode_if_needed(df.repartition(*within)).withColumn(name, row_number)

    def rank_with_range_partitions(df: DataFrame, _: int) -> DataFrame:
        ranked = with_position(explode_if_needed(df), order, partition_cols)
        return ranked.withColumn(name, col("position").cast("int")).drop(
            "position", "n_positions"
        )

    return route_by_skew(
        rows, within, ordinary=rank_with_window, hot=rank_with_range_partitions
    )


def with_surrogate_key(
    rows: DataFrame, name: str, natural_key: Sequence[str], generation: int = 0
) -> DataFrame:
    """Prepend a unique integer key that does not depend on row order or partitioning.

    A plain 64-bit hash collides within a few billion rows. This key combines a hash bucket with the
    row's rank in that bucket, which is unique up to four trillion rows. Separate loads into the
    same table avoid collisions by passing different values of ``generation``.
    """
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy(*natural_key))
    ranked = rows.withColumn(
        "_cell", bucket_base_key(natural_key, lit(generation))
    ).withColumn("_rank", rank)
    return ranked.select(
        surrogate_key_in_bucket(col("_cell"), col("_rank")).alias(name), *rows.columns
    )


def bucket_base_key(natural_key: Sequence[str], namespace: Column) -> Column:
    """Return the base surrogate key of a row's hash bucket. Each of two million namespaces has its own buckets."""
    bucket = shiftrightunsigned(xxhash64(*natural_key), 64 - _CELL_BITS)
    namespace = pmod(namespace.cast("bigint"), lit(1 << 63 - _CELL_BITS - _RANK_BITS))
    return shiftleft(shiftleft(namespace, _CELL_BITS) + bucket, _RANK_BITS)


def surrogate_key_in_bucket(base_key: Column, rank: Column) -> Column:
    """Return the surrogate key for ``rank`` within a bucket, failing the query if the bucket overflows."""
    overflow_error = raise_error(
        lit("too many rows in one load to keep their surrogate keys unique")
    )
    return base_key + when(rank < 1 << _RANK_BITS, rank).otherwise(overflow_error)
