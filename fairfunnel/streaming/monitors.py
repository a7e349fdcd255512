"""Streaming funnel and fairness metrics.

Neither monitor uses a watermark: each keeps one row per hour or day, so it can afford to count
every late event, and a single future-dated event cannot cause all others to be dropped as late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    isnotnull,
    lit,
    sequence,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from fairfunnel.functions.arithmetic import ratio
from fairfunnel.functions.clock import utc_day
from fairfunnel.functions.conversion import (
    COHORT_COUNT_COLUMNS,
    cohort_counts,
    impact_ratio,
    is_view_or_purchase,
    funnel_step_counts,
)
from fairfunnel.functions.validation import holds
from fairfunnel.operators.enrichment import with_cohort
from fairfunnel.plans.ranking import latest_per_key
from fairfunnel.policy import DEPLOYMENT_THRESHOLD
from fairfunnel.sources.store import Commit, Store
from fairfunnel.streaming.runner import run_into

HOURLY_FUNNEL = "hourly_funnel"
WINDOWS = "fairness_windows"
ALERTS = "fairness_alerts"
WINDOW_DAYS = 7

# Spark keeps a state store per shuffle partition, and one row per hour does not need thousands of them.
STATE_PARTITIONS = 4


def start_hourly_funnel(
    stream_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain event and funnel counts per hour of event time, upserting the hours that changed.

    The stream should come from a Spark session with ``STATE_PARTITIONS`` shuffle partitions.
    """
    hourly_df = stream_df.groupBy(window("event_time", "1 hour")).agg(
        count("*").alias("n_events"), *funnel_step_counts()
    )
    funnel_df = hourly_df.select(
        col("window.start").alias("hour_start"),
        *hourly_df.drop("window").columns,
        ratio("purchases", "views").alias("view_to_purchase"),
    )

    def upsert_batch(commit: Commit, updates_df: DataFrame) -> None:
        combined_df = (
            updates_df.unionByName(commit.read(HOURLY_FUNNEL))
            if commit.has(HOURLY_FUNNEL)
            else updates_df
        )
        commit.write(
            HOURLY_FUNNEL, latest_per_key(combined_df, ["hour_start"], ["n_events"])
        )

    return run_into(
        store,
        HOURLY_FUNNEL,
        funnel_df,
        upsert_batch,
        trigger_interval,
        output_mode="update",
    )


def start_fairness_monitor(
    stream_df: DataFrame,
    store: Store,
    locations_df: DataFrame,
    threshold: float = DEPLOYMENT_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the disparate impact ratio per seven-day sliding window, and alert on those below ``threshold``.

    Each micro-batch is aggregated by day before each day is exploded into its seven windows. Joining per
    micro-batch also lets Spark split skewed user keys, which it would not do in a stateful stream.
    """

    def update_windows(commit: Commit, batch_df: DataFrame) -> None:
        daily_df = (
            with_cohort(batch_df, locations_df)
            .groupBy(utc_day("event_time").alias("day"))
            .agg(*cohort_counts())
        )
        exploded_df = daily_df.withColumn(
            "age", explode(sequence(lit(0), lit(WINDOW_DAYS - 1)))
        )
        counts_df = exploded_df.select(
            date_sub("day", "age").alias("window_start"), *COHORT_COUNT_COLUMNS
        )
        if store.has(WINDOWS):
            counts_df = counts_df.unionByName(
                store.read(WINDOWS).select(*counts_df.columns)
            )
        totals_df = counts_df.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in COHORT_COUNT_COLUMNS)
        )
        metrics_df = totals_df.withColumns(
            {"di_ratio": impact_ratio(), "alert": holds(impact_ratio() < threshold)}
        )
        commit.write(ALERTS, commit.write(WINDOWS, metrics_df).filter(col("alert")))

    events_df = stream_df.filter(is_view_or_purchase() & isnotnull("event_time"))
    return run_into(
        store,
        WINDOWS,
        events_df.select("user_id", "event_type", "event_time"),
        update_windows,
        trigger_interval,
    )
