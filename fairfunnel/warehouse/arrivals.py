"""Track which rows have been loaded from a log with no primary key, regardless of their timestamps."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from fairfunnel.functions.hashing import fingerprint
from fairfunnel.plans.layout import DAY, period_start
from fairfunnel.plans.skew import pick
from fairfunnel.sources.filesystem import Location
from fairfunnel.sources.scratch import materialize
from fairfunnel.sources.store import APPEND, Commit, Store

_REPEAT_CHUNK_SIZE = 10_000


@dataclass(frozen=True)
class ArrivalLog:
    """The 64-bit fingerprint and arrival time of each loaded row, partitioned by arrival ``period``."""

    table: str
    period: str

    @property
    def _period(self) -> Column:
        return period_start("received_at", self.period)

    def _digests(self, fingerprints_df: DataFrame) -> dict:
        """Return a checksum for each period: the count and sum of its fingerprints."""
        checksum = struct(count("*"), F.sum(col("fingerprint").cast("decimal(28,0)")))
        return dict(fingerprints_df.groupBy(self._period).agg(checksum).collect())

    def unseen(
        self, store: Store, log_df: DataFrame, scratch_dir: Location
    ) -> DataFrame:
        """Return the rows not yet loaded. For identical rows, return only the copies beyond those already loaded.

        The log may be cumulative or a single batch. Fingerprints are compared only in periods whose checksum
        differs from that of the loaded rows. The result is valid only while ``scratch_dir`` exists.
        """
        if not store.has(self.table):
            return log_df
        hashed_df = log_df.withColumn("fingerprint", fingerprint(log_df.columns))
        source_checksums = self._digests(hashed_df)
        loaded_checksums = self._digests(store.read(self.table, source_checksums))
        changed_periods = [
            period
            for period in loaded_checksums
            if loaded_checksums[period] != source_checksums[period]
        ]
        new_rows_df = log_df.filter(
            self._period.isin(sorted(source_checksums.keys() - loaded_checksums.keys()))
        )
        if not changed_periods:
            return new_rows_df
        key_cols = ["received_at", "fingerprint"]
        candidates_df = hashed_df.filter(self._period.isin(changed_periods))
        loaded_df = store.read(self.table, changed_periods).withColumn(
            "is_loaded", lit(True)
        )
        combined_df = loaded_df.unionByName(
            candidates_df.select(*key_cols), allowMissingColumns=True
        )
        counts_df = combined_df.groupBy(*key_cols).agg(
            count("*").alias("n"), count("is_loaded").alias("n_loaded")
        )
        loaded_counts_df = materialize(
            counts_df.filter("n > 2 * n_loaded").drop("n"), into=scratch_dir
        )
        source_counts_df = (
            pick(
                candidates_df,
                loaded_counts_df.select("fingerprint"),
                loaded_counts_df.count(),
            )
            .groupBy(*hashed_df.columns)
            .count()
        )
        joined_df = source_counts_df.join(loaded_counts_df, key_cols, "left")
        return new_rows_df.unionByName(
            _repeat_rows(joined_df, col("count") - zeroifnull("n_loaded")).select(
                *log_df.columns
            )
        )

    def record(self, commit: Commit, df: DataFrame) -> None:
        """Mark the rows as loaded, effective once the commit is published."""
        hashed_df = df.select(
            "received_at",
            fingerprint(df.columns).alias("fingerprint"),
            self._period.alias(DAY),
        )
        commit.write(self.table, hashed_df, APPEND)


def _repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row the given number of times, exploding in two steps to keep array sizes small."""
    chunks_df = df.filter(times > 0).withColumn(
        "_left", explode(sequence(times, lit(1), lit(-_REPEAT_CHUNK_SIZE)))
    )
    return chunks_df.withColumn(
        "_copy", explode(sequence(lit(1), least("_left", lit(_REPEAT_CHUNK_SIZE))))
    )
