"""File layout helpers for tables partitioned by day or by key bucket."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    raise_error,
    trunc,
    when,
)

from fairfunnel.functions import ColumnOrName
from fairfunnel.functions.clock import utc_day
from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.skew import get_hot_key_threshold, get_shuffle_partitions

PARTITION_COLUMNS = DAY, BUCKET = "utc_day", "key_bucket"
FILE_GROUP = "_cell"
ROWS_PER_CELL = 750_000


def get_partition_columns(rows: DataFrame) -> list[str]:
    """Return the partition columns present in ``rows``."""
    return [name for name in PARTITION_COLUMNS if name in rows.columns]


def _partition_path(rows: DataFrame) -> Column:
    return concat_ws(
        "/",
        *(
            concat(lit(f"{name}="), col(name).cast("string"))
            for name in get_partition_columns(rows)
        ),
    )


def list_partition_paths(rows: DataFrame) -> list[str]:
    """Return the sorted partition paths of ``rows``, relative to the table root."""
    return sorted(
        path for (path,) in rows.select(_partition_path(rows)).distinct().collect()
    )


def is_in_partitions(rows: DataFrame, partition_paths: Iterable[str]) -> Column:
    """Return a predicate that matches ``partition_paths`` in a table partitioned like ``rows``."""
    return _partition_path(rows).isin(list(partition_paths))


def is_on_days(days: Iterable[date]) -> Column:
    """Return a predicate that is true where ``DAY`` is in ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"{DAY} IN ({date_literals})" if date_literals else "false")


def count_rows_per_day(rows: DataFrame, time: ColumnOrName) -> dict[date | None, int]:
    """Count rows by UTC day. The collected result grows with the number of days, not the number of rows."""
    return dict(rows.groupBy(utc_day(time)).count().collect())


def period_start(time: ColumnOrName, period: str) -> Column:
    """Return the first day of a timestamp's UTC week, month or year. Null is open-ended and maps to ``date.max``."""
    first_day = greatest(trunc(utc_day(time), period), lit(str(date.min)).cast("date"))
    return least(when(isnotnull(time), first_day), lit(str(date.max)).cast("date"))


def partition_by_day(rows: DataFrame, day: Column) -> DataFrame:
    """Add ``DAY`` and rebalance on it, so that each day is written to as few files as its size allows."""
    return rows.withColumn(DAY, day).hint("rebalance", DAY)


def cluster_by_day(
    rows: DataFrame, time: str, hash_cols: Sequence[str], days: Mapping[date, int]
) -> DataFrame:
    """Add ``DAY`` and ``FILE_GROUP``, and repartition so that each file group is written as one file.

    ``days`` gives an upper bound on the row count of every day in the data. A small day is one file group,
    and a large one is split by a hash of ``hash_cols`` into as many as it needs. File groups are assigned to
    tasks round-robin, so the load is balanced and a window over file groups needs no further shuffle.
    """
    spark = rows.sparkSession
    sorted_days = sorted(days)
    rows_per_task = max(
        sum(days.values()) / get_shuffle_partitions(spark), get_hot_key_threshold(spark)
    )
    groups_per_day = [
        math.ceil(days[day] / min(rows_per_task, ROWS_PER_CELL)) for day in sorted_days
    ]
    entries = zip(
        sorted_days, groups_per_day, accumulate(groups_per_day, initial=0), strict=False
    )
    group_ranges = literal_frame(spark, entries, f"{DAY} date, _width int, _first int")
    file_group = coalesce(
        col("_first") + pmod(F.hash(*hash_cols), "_width"),
        raise_error("a day was not counted"),
    )
    rows_with_day = rows.withColumn(DAY, utc_day(time))
    rows_with_group = rows_with_day.join(broadcast(group_ranges), DAY, "left").select(
        *rows_with_day.columns, file_group.alias(FILE_GROUP)
    )
    n_tasks = min(sum(groups_per_day), get_shuffle_partitions(spark))
    return rows_with_group.repartitionById(max(n_tasks, 1), FILE_GROUP)
