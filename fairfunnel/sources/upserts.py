"""Upsert and delete rows in a stored table, at a cost that scales with the changes rather than the table size."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from fairfunnel.plans.layout import (
    BUCKET,
    get_partition_columns,
    list_partition_paths,
    is_in_partitions,
)
from fairfunnel.plans.skew import (
    Step,
    are_few,
    pick,
    restrict,
    get_shuffle_partitions,
    without,
)
from fairfunnel.sources.scratch import materialize
from fairfunnel.sources.store import APPEND, REPLACE, Commit

# Session config: the number of hash buckets for key-partitioned tables in a new output directory.
KEY_BUCKETS = "spark.fairfunnel.keyBuckets"
_MIN_BUCKETS, _PARTITIONS_PER_BUCKET = 4, 16


def key_bucket(commit: Commit, key: str) -> Column:
    """Return the hash bucket for a key. The bucket count is fixed on first use in each output directory."""
    if KEY_BUCKETS not in commit.notes:
        spark = commit.store.spark
        default_buckets = max(
            get_shuffle_partitions(spark) // _PARTITIONS_PER_BUCKET, _MIN_BUCKETS
        )
        commit.notes[KEY_BUCKETS] = int(
            spark.conf.get(KEY_BUCKETS, str(default_buckets))
        )
    return pmod(xxhash64(key), lit(commit.notes[KEY_BUCKETS])).cast("int")


def _exclude_stale_rows(
    partitions_df: DataFrame, stale_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Anti-join ``partitions_df`` with ``stale_df``. If ``stale_df`` is small, only hash-matching rows are shuffled."""
    row_struct = struct(*columns)
    row_hash = xxhash64(*columns)

    def anti_join_stale(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_row", row_struct)
            .join(stale_df.select(row_struct.alias("_row")), "_row", "left_anti")
            .drop("_row")
        )

    if not are_few(stale_df):
        return anti_join_stale(partitions_df).hint(
            "rebalance", *get_partition_columns(partitions_df)
        )
    hashes_df = broadcast(stale_df.select(row_hash.alias("_digest")))
    matched_df, unmatched_df = (
        partitions_df.join(hashes_df, row_hash == col("_digest"), how)
        for how in ("left_semi", "left_anti")
    )
    return unmatched_df.unionByName(anti_join_stale(matched_df))


def replace_rows(
    commit: Commit,
    table: str,
    stored: DataFrame,
    replacement_df: DataFrame,
    add_partition_columns: Step,
) -> None:
    """Replace the ``stored`` subset of a table with ``replacement_df``. The table must have no duplicate rows.

    ``add_partition_columns`` applies the table's partitioning. New rows are appended, and a partition is rewritten
    only if one of its rows is updated or deleted.
    """
    columns = stored.columns
    signed_df = stored.withColumn("_sign", lit(-1)).unionByName(
        replacement_df.withColumn("_sign", lit(1))
    )
    net_counts_df = signed_df.groupBy(*columns).agg(F.sum("_sign").alias("_sign"))
    changes_df = materialize(
        add_partition_columns(net_counts_df.filter("_sign != 0")), into=commit.work
    )
    stale_df = changes_df.filter("_sign < 0")
    output_df = changes_df.filter("_sign > 0").drop("_sign")
    if stale_partitions := list_partition_paths(stale_df):
        output_df = output_df.unionByName(
            _exclude_stale_rows(
                commit.scan(table).filter(is_in_partitions(stale_df, stale_partitions)),
                stale_df,
                columns,
            )
        )
    commit.write(table, output_df, APPEND, replacing=stale_partitions)


class KeyScope:
    """Scopes reads and writes of tables bucketed by ``key`` to the key values in ``rows``, or all keys if omitted."""

    def __init__(self, commit: Commit, key: str, rows: DataFrame | None = None):
        self.commit = commit
        self.key = key
        self._bucket = key_bucket(commit, key)
        self.values = (
            None
            if rows is None
            else materialize(rows.select(key).dropna().distinct(), into=commit.work)
        )

    @cached_property
    def _per_bucket(self) -> dict[int, int]:
        return dict(self.values.groupBy(self._bucket).count().collect())

    def _match(self, join_fn: Callable[..., DataFrame], rows: DataFrame) -> DataFrame:
        return join_fn(
            rows, self.values, sum(self._per_bucket.values()), are_distinct=True
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in scope."""
        return rows if self.values is None else self._match(restrict, rows)

    def pick_from(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`among`, for inputs where many rows are out of scope."""
        return rows if self.values is None else self._match(pick, rows)

    def apart_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is out of scope."""
        return rows.limit(0) if self.values is None else self._match(without, rows)

    def rows_in(self, table: str) -> DataFrame:
        """Read a table's in-scope rows, scanning only the buckets that contain their keys."""
        bucket_filter = (
            None if self.values is None else col(BUCKET).isin(sorted(self._per_bucket))
        )
        return self.among(self.commit.read(table, bucket_filter))

    def _filed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, self._bucket).hint("rebalance", BUCKET)

    def append(self, table: str, rows: DataFrame, restricted: bool = False) -> None:
        """Append rows to a table."""
        self.commit.write(table, self._filed(rows), APPEND, restricted=restricted)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        restricted: bool = False,
        stored: DataFrame | None = None,
    ) -> None:
        """Replace a table's in-scope rows with ``rows``. Pass the existing rows as ``stored`` to avoid a re-read."""
        if self.values is None or not self.commit.has(table):
            self.commit.write(table, self._filed(rows), REPLACE, restricted=restricted)
        else:
            replace_rows(
                self.commit,
                table,
                self.rows_in(table) if stored is None else stored,
                rows,
                self._filed,
            )
