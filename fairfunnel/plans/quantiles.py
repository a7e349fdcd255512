"""Compute exact quantiles from a table of value counts.

Pre-aggregating by value reduces the events to one row per distinct value. Cumulative counts are
then computed within narrow value bands, so no single task has to hold an entire group.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

# Bands are about 3% wide, so twelve-digit amounts of either sign need fewer than 2,000 of them.
_BANDS_PER_LOG_UNIT = 32


def with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``n_through`` and ``n_total`` to a table with one row per group and value, and its count in ``n``.

    ``n_through`` counts the group's observations at or below the value. ``counts`` is read twice,
    so it should be materialized or cheap to recompute.
    """
    band = floor(
        signum(value_col) * log1p(F.abs(value_col) * 100) * _BANDS_PER_LOG_UNIT
    )
    banded = counts.withColumn("_band", band)
    running_window = Window.partitionBy(*group_cols).orderBy("_band")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        banded.groupBy(*group_cols, "_band")
        .agg(F.sum("n").alias("n"))
        .select(
            *group_cols,
            "_band",
            (F.sum("n").over(running_window) - col("n")).alias("_below"),
            F.sum("n").over(total_window).alias("n_total"),
        )
    )
    band_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    cumulative_count = col("_below") + F.sum("n").over(band_window)
    return banded.join(offsets, [*group_cols, "_band"]).select(
        *counts.columns, cumulative_count.alias("n_through"), "n_total"
    )


def _quantile_position(q: float) -> Column:
    """Return the zero-based, possibly fractional index of quantile ``q`` in the sorted observations."""
    return (col("n_total") - 1) * Decimal(str(q))


def discrete_quantile(value_col: str, q: float) -> Column:
    """Aggregate cumulative counts to the smallest value whose cumulative fraction is at least ``q``."""
    return F.min(
        when(col("n_through") >= col("n_total") * Decimal(str(q)), col(value_col))
    )


def interpolated_quantile(value_col: str, q: float) -> Column:
    """Aggregate cumulative counts to the linearly interpolated quantile. Decimal values stay exact."""
    position = _quantile_position(q)
    lower = F.min(when(col("n_through") > floor(position), col(value_col)))
    upper = F.min(when(col("n_through") > ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position % 1)


def is_below_quantile(q: float) -> Column:
    """Check whether a cumulative-count row's value is strictly below its group's interpolated quantile."""
    return col("n_through") <= ceil(_quantile_position(q))
