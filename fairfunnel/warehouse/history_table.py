"""An SCD Type 2 history table that supports backdated observations."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, when

from fairfunnel.operators.history import TrackedAttribute
from fairfunnel.plans.layout import (
    BUCKET,
    DAY,
    list_partition_paths,
    partition_by_day,
    is_in_partitions,
    is_on_days,
    period_start,
)
from fairfunnel.plans.ranking import latest_per_key
from fairfunnel.plans.skew import Step, skew_join
from fairfunnel.sources.scratch import materialize, scratch_folder
from fairfunnel.sources.store import APPEND, Commit, Store
from fairfunnel.sources.upserts import key_bucket


@dataclass(frozen=True)
class HistoryTable:
    """The validity intervals of one tracked attribute, partitioned by the ``period`` in which they end.

    Open intervals, one per key, are bucketed by key.

    Intervals do not retain individual observations, but splitting one for a late observation requires knowing
    whether the old value was observed again afterwards. The observations are therefore stored too, partitioned
    by period. A merge prunes the partitions of both tables that precede its earliest observation. ``describe``
    adds the table's columns other than key, value and validity.
    """

    name: str
    tracked: TrackedAttribute
    period: str
    describe: Step

    @property
    def observations(self) -> str:
        return f"{self.name}_observations"

    def merge(self, commit: Commit, observations_df: DataFrame) -> DataFrame:
        """Merge observations and return the changed intervals. Observations that are already stored have no effect."""
        key_col = self.tracked.key
        time_col = self.tracked.time
        with scratch_folder(observations_df.sparkSession) as scratch_dir:
            deduped_df = latest_per_key(
                self._news(commit, observations_df),
                [key_col, time_col],
                [self.tracked.precedence],
            )
            batch_df = materialize(deduped_df, into=scratch_dir)
            changes_df = materialize(self._changes(commit, batch_df))
            commit.write(
                self.observations,
                partition_by_day(batch_df, period_start(time_col, self.period)),
                APPEND,
            )
        stale_df = changes_df.filter("action != 'insert'")
        upserts_df = changes_df.filter("action != 'delete'")
        output_df = self.describe(
            upserts_df.select(key_col, self.tracked.value, "valid_from", "valid_to")
        )
        previous_df = self._filed(
            commit, stale_df.withColumn("valid_to", col("old_valid_to"))
        )
        if stale_partitions := list_partition_paths(previous_df):
            existing_df = commit.read(
                self.name, is_in_partitions(previous_df, stale_partitions)
            )
            output_df = output_df.unionByName(
                existing_df.join(stale_df, [key_col, "valid_from"], "left_anti")
            )
        commit.write(
            self.name,
            self._filed(commit, output_df).hint("rebalance", DAY, BUCKET),
            APPEND,
            replacing=stale_partitions,
        )
        return changes_df.drop("old_valid_to")

    def around(self, commit: Commit, changes_df: DataFrame) -> DataFrame:
        """Return the stored intervals of the keys that a merge changed, reading only the partitions it wrote to."""
        partitioned_df = self._filed(commit, changes_df)
        return commit.read(
            self.name,
            is_in_partitions(partitioned_df, list_partition_paths(partitioned_df)),
        ).join(changes_df, self.tracked.key, "left_semi")

    def _filed(self, commit: Commit, intervals_df: DataFrame) -> DataFrame:
        bucket = when(
            isnull("valid_to"), key_bucket(commit, self.tracked.key)
        ).otherwise(0)
        return intervals_df.withColumns(
            {DAY: period_start("valid_to", self.period), BUCKET: bucket}
        )

    def catch_up(
        self,
        store: Store,
        log_df: DataFrame,
        to_observations: Step,
        is_first_batch: Column,
    ) -> DataFrame:
        """Merge the log rows missing from the history, regardless of arrival time, and return the changed intervals.

        A new history is first built without the rows matching ``is_first_batch``, which are then merged in.
        """
        if not store.has(self.name):
            with store.commit(f"build-{self.name}") as commit:
                self.merge(commit, to_observations(log_df.filter(~is_first_batch)))
            log_df = log_df.filter(is_first_batch)
        with store.commit(f"merge-{self.name}") as commit:
            return self.merge(commit, to_observations(log_df))

    def _periods(self, df: DataFrame, time_col: str) -> set[date]:
        return {
            period
            for (period,) in df.select(period_start(time_col, self.period))
            .distinct()
            .collect()
        }

    def _news(self, commit: Commit, observations_df: DataFrame) -> DataFrame:
        """Filter out observations whose key and timestamp are already stored with equal or higher precedence."""
        if not commit.has(self.name):
            return observations_df
        key_col = self.tracked.key
        time_col = self.tracked.time
        precedence_col = self.tracked.precedence
        existing_df = commit.read(
            self.observations, self._periods(observations_df, time_col)
        ).select(key_col, time_col, precedence_col)
        join_condition = (
            (col(key_col) == col("_key"))
            & (col(time_col) == col("_time"))
            & (col(precedence_col) <= col("_rank"))
        )
        return observations_df.join(
            existing_df.toDF("_key", "_time", "_rank"), join_condition, "left_anti"
        )

    def _changes(self, commit: Commit, batch_df: DataFrame) -> DataFrame:
        """Rebuild each key from the interval in effect before its earliest new observation, and return the changes."""
        key_col = self.tracked.key
        time_col = self.tracked.time
        if not commit.has(self.name):
            initial_df = self.tracked.intervals(batch_df)
            return self.tracked.changes(initial_df.limit(0), initial_df)
        start_times_df = batch_df.groupBy(key_col).agg(F.min(time_col).alias("_since"))
        partition_aggs = F.min(period_start(time_col, self.period)), collect_set(
            key_bucket(commit, key_col)
        )
        min_period, buckets = batch_df.agg(*partition_aggs).first()
        is_recent = col(DAY) >= lit(str(min_period or date.max)).cast("date")

        def read_affected_rows(
            table: str, column: str, partition_filter: Column = is_recent
        ) -> DataFrame:
            recent_df = skew_join(
                commit.read(table, partition_filter), start_times_df, [key_col], "inner"
            )
            return recent_df.filter(isnull(column) | (col(column) >= col("_since")))

        existing_df = read_affected_rows(
            self.name,
            "valid_to",
            is_recent & (~is_on_days([date.max]) | col(BUCKET).isin(buckets)),
        )
        prior_values_df = existing_df.filter("valid_from < _since").select(
            key_col, self.tracked.value, col("valid_from").alias(time_col)
        )
        combined_df = batch_df.unionByName(
            read_affected_rows(self.observations, time_col).drop("_since")
        )
        seeded_df = combined_df.unionByName(
            prior_values_df, allowMissingColumns=True
        ).fillna(0, [self.tracked.precedence])
        return self.tracked.changes(existing_df, self.tracked.intervals(seeded_df))
