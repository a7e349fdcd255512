"""Time-ordered operations per key: lag, validity intervals and as-of joins.

A window partitioned by key sorts all of a key's rows in one task, which suits non-skewed keys. Hot
keys are split into time slices of similar row counts that are sorted in parallel, and only one or two
rows per slice are shuffled to a single task.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from fairfunnel.functions.hashing import fingerprint
from fairfunnel.functions.validation import all_not_null
from fairfunnel.plans.skew import (
    get_hot_key_threshold,
    route_by_skew,
    get_shuffle_partitions,
)

# Task count for a key at the hot key threshold. Larger keys get proportionally more.
_MIN_TASKS = 4
_SLICES_PER_TASK = 4
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 100
_MIN_TIME_SENTINEL = -1e19


class _TimeSlices:
    """Time ranges with roughly equal row counts, so high-volume periods are split more finely.

    A hot timestamp (``has_floods``) has enough rows for several slices but cannot be split by time. It
    becomes one slice with that many salt buckets (``lanes``). Boundaries come from a fixed-size sample;
    they only affect partitioning, never the result.
    """

    def __init__(self, rows: DataFrame, n_rows: int, time: str):
        spark = rows.sparkSession
        self._n_tasks = min(
            math.ceil(_MIN_TASKS * n_rows / get_hot_key_threshold(spark)),
            get_shuffle_partitions(spark),
        )
        self._micros = coalesce(
            unix_micros(time).cast("double"), lit(_MIN_TIME_SENTINEL)
        )
        n_slices = min(_SLICES_PER_TASK * self._n_tasks, _MAX_SLICES)
        sample = rows.select(self._micros.alias("micros")).sample(
            min(_SAMPLES_PER_SLICE * n_slices / n_rows, 1.0), 1
        )
        probabilities = [i / n_slices for i in range(1, n_slices)]
        starts = Counter(sample.approxQuantile("micros", probabilities, 0.2 / n_slices))
        hot_slice_ends = (
            math.nextafter(start, math.inf)
            for start, n_salts in starts.items()
            if n_salts > 1
        )
        self._lanes = dict(
            sorted((dict.fromkeys([-math.inf, *hot_slice_ends], 1) | starts).items())
        )
        self.has_floods = max(self._lanes.values()) > 1

    def label(self, rows: DataFrame) -> DataFrame:
        """Add a ``_slice`` index that increases with time."""
        bucketizer = Bucketizer(
            splits=[*self._lanes, math.inf], inputCol="_micros", outputCol="_slice"
        )
        sliced = bucketizer.transform(rows.withColumn("_micros", self._micros))
        return sliced.select(*rows.columns, col("_slice").cast("int"))

    def lanes(self) -> Column:
        """Return the number of salt buckets for a row's ``_slice``."""
        return (
            get(expr(f"array{tuple(self._lanes.values())}"), "_slice")
            if self.has_floods
            else lit(1)
        )

    def spread(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Repartition to an explicit task count. A hot key's rows compress so well that Spark would use too few."""
        return rows.repartition(self._n_tasks, *columns)


def _sliced_lag(
    rows: DataFrame,
    slices: _TimeSlices,
    keys: Sequence[str],
    order: Sequence[Column],
    value_col: str,
    lag_col: str,
    levels: Sequence[Sequence[str]] = (["_slice"],),
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``lag_col``, without sorting a whole key in one task.

    ``levels`` lists progressively coarser subpartitions of a key, by columns or by a row's ``_task``.
    Within a subpartition, only the first row lacks a predecessor and only the last row precedes a row
    outside it, so only these two edge rows go to the next level. The rest are final and stay distributed.
    """
    is_edge = col("_edge")
    window = Window.partitionBy(*keys, "_part").orderBy(
        *order, asc_nulls_first(lag_col)
    )
    lag = when(is_edge, F.lag(value_col).over(window))
    stays_edge = is_edge & (
        F.lag(is_edge).over(window).isNull() | lead(is_edge).over(window).isNull()
    )
    rows = rows.withColumns(
        {"_edge": lit(True), lag_col: lit(None).cast(rows.schema[value_col].dataType)}
    )
    for level in [*levels, []]:
        subpartition = struct(
            *(when(is_edge, col(column)) for column in level),
            when(~is_edge, col("_task")),
        )
        keyed = rows.withColumn("_task", spark_partition_id()).withColumn(
            "_part", subpartition
        )
        rows = slices.spread(keyed, *keys, "_part").withColumns(
            {lag_col: coalesce(lag_col, lag), "_edge": stays_edge}
        )
    return rows.drop("_task", "_edge", "_part")


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    ties: Sequence[str] = (),
    value_col: str | None = None,
) -> DataFrame:
    """Add a ``previous`` column with the lag of ``value_col`` (by default ``time``) within each key.

    Rows are ordered by ``time`` and then by the tiebreakers in ``ties``, which must keep equal values of
    ``value_col`` adjacent. Null keys are treated like any other key.
    """
    order = [asc_nulls_first(time), *map(asc_nulls_last, ties)]
    source_col = value_col or time

    def lag_with_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "previous",
            F.lag(source_col).over(Window.partitionBy(*keys).orderBy(*order)),
        )

    def lag_with_slices(df: DataFrame, n_rows: int) -> DataFrame:
        slices = _TimeSlices(df, n_rows, time)
        levels = (
            [[source_col, "_task"], ["_slice"]] if slices.has_floods else [["_slice"]]
        )
        # Edge rows are partitioned differently from other rows, so the order must be deterministic across task retries.
        total_order = [*order, fingerprint(df.columns)]
        return _sliced_lag(
            slices.label(df), slices, keys, total_order, source_col, "previous", levels
        ).drop("_slice")

    return route_by_skew(rows, keys, ordinary=lag_with_window, hot=lag_with_slices)


def build_validity_intervals(
    observations: DataFrame, key: str, time: str, value_col: str, precedence: str
) -> DataFrame:
    """Convert non-null observations into half-open ``valid_from`` to ``valid_to`` intervals.

    For each timestamp, the observation with the highest ``precedence`` is kept. Each run of equal values
    becomes one interval, and a key's last interval is open-ended.
    """
    is_changed = ~col(value_col).eqNullSafe(col("_before"))

    def build_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(key).orderBy(time, desc(precedence))
        return (
            df.withColumn("_outranked", F.lag(time).over(window).eqNullSafe(col(time)))
            .filter(~col("_outranked"))
            .withColumn("_before", F.lag(value_col).over(window))
            .filter(is_changed)
            .select(key, value_col, time, lead(time).over(window).alias("valid_to"))
        )

    def build_with_slices(df: DataFrame, n_rows: int) -> DataFrame:
        slices = _TimeSlices(df, n_rows, time)
        deduplicated = slices.label(
            df.groupBy(key, time).agg(max_by(value_col, precedence).alias(value_col))
        )
        changes = _sliced_lag(
            deduplicated, slices, [key], [asc(time)], value_col, "_before"
        ).filter(is_changed)
        return _sliced_lag(changes, slices, [key], [desc(time)], time, "valid_to").drop(
            "_before", "_slice"
        )

    intervals = route_by_skew(
        observations, [key], ordinary=build_with_window, hot=build_with_slices
    )
    return intervals.withColumnRenamed(time, "valid_from")


def as_of_join(
    rows: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    time: str,
    entry_time: str,
    *,
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Left-join each row to the latest entry for its key at or before the row's ``time``.

    Ties between entries with the same timestamp go to the highest ``precedence``. Every row is kept exactly
    once; nulls never match. The two sides are unioned and sorted by time rather than joined pairwise, so the
    cost scales with the sum of their sizes instead of the product.
    """
    sort_cols = [entry_time, *precedence]
    entry_struct = struct(*sort_cols, *entries.drop(*keys, *sort_cols).columns)
    valid_entries = entries.filter(all_not_null(*keys, entry_time))
    right_rows = valid_entries.select(
        *keys, col(entry_time).alias(time), entry_struct.alias("_entry")
    )
    is_left = isnull("_entry")

    def join_with_window(df: DataFrame, *extra_keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys, *extra_keys)
            .orderBy(time, is_left, *(col("_entry")[column] for column in precedence))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            df.withColumn("_match", last("_entry", ignorenulls=True).over(window))
            .filter(is_left)
            .drop(*extra_keys)
        )

    def join_with_slices(df: DataFrame, n_rows: int) -> DataFrame:
        slices = _TimeSlices(df, n_rows, time)
        sliced, n_salts = slices.label(df), slices.lanes()
        salted = sliced.filter(is_left | (n_salts == 1)).withColumn(
            "_lane", spark_partition_id() % n_salts + 1
        )
        seed_entries = _carry_forward_entries(sliced, keys, time, n_salts).withColumn(
            time, col("_entry")[entry_time]
        )
        seeded = salted.unionByName(seed_entries, allowMissingColumns=True)
        return join_with_window(
            slices.spread(seeded, *keys, "_slice", "_lane"), "_slice", "_lane"
        )

    unioned = rows.unionByName(right_rows, allowMissingColumns=True)
    return route_by_skew(
        unioned, keys, ordinary=join_with_window, hot=join_with_slices
    ).select(*rows.columns, "_match.*")


def _carry_forward_entries(
    sliced: DataFrame, keys: Sequence[str], time: str, n_salts: Column
) -> DataFrame:
    """Replicate a key's last ``_entry`` from earlier slices into each salt bucket (``_lane``) of each ``_slice``.

    A hot timestamp's salt buckets are processed independently, so each also gets the highest-precedence
    entry at that timestamp.
    """
    entries = sliced.filter(isnotnull("_entry"))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        entries.unionByName(
            sliced.select(*keys, "_slice").distinct(), allowMissingColumns=True
        )
        .groupBy(*keys, "_slice")
        .agg(F.max("_entry").alias("_entry"))
        .withColumn("_entry", last("_entry", ignorenulls=True).over(preceding_window))
    )
    hot_entries = (
        entries.filter(n_salts > 1)
        .groupBy(*keys, "_slice", time)
        .agg(F.max("_entry").alias("_entry"))
        .drop(time)
    )
    effective_entries = forward_filled.filter(isnotnull("_entry")).unionByName(
        hot_entries
    )
    return effective_entries.withColumn("_lane", explode(sequence(lit(1), n_salts)))
