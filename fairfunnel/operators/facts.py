"""Transform raw events into validated, deduplicated facts without product attributes."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lit,
    lower,
    row_number,
    unix_date,
    year,
    zeroifnull,
)

from fairfunnel.functions.clock import utc_day
from fairfunnel.functions.hashing import event_hash
from fairfunnel.functions.validation import all_of, event_validation_rules
from fairfunnel.plans.layout import FILE_GROUP, DAY, cluster_by_day
from fairfunnel.plans.ranking import (
    first_per_key,
    bucket_base_key,
    surrogate_key_in_bucket,
)
from fairfunnel.plans.skew import find_hot_keys, get_hot_key_threshold, skew_join

FACT_KEY = ("event_time", "session_uuid", "product_id", "event_type_code")
FACT_COLUMNS = (
    "event_time",
    "event_type_code",
    "user_id",
    "session_uuid",
    "product_id",
    "price_at_event",
)

# Maps event log column names to warehouse column names.
FACT_COLUMN_MAPPING = {
    "event_type": "event_type_code",
    "user_session": "session_uuid",
    "price": "price_at_event",
}

# Sort order that determines which duplicate of a fact is kept.
_DEDUP_ORDER = ("received_at", "user_id", "price_at_event")


def is_valid_event(as_of: datetime) -> Column:
    """Return a predicate for raw events that meet every constraint of the fact table."""
    return all_of(event_validation_rules(as_of).values())


def to_fact_schema(events: DataFrame) -> DataFrame:
    """Project events to the warehouse's fact columns and lowercase the session ids."""
    renamed = events.withColumnsRenamed(FACT_COLUMN_MAPPING).select(
        *FACT_COLUMNS, "received_at"
    )
    return renamed.withColumn("session_uuid", lower("session_uuid"))


def to_event_schema(facts: DataFrame) -> DataFrame:
    """Rename fact columns to their event log names, so that event operators can be applied."""
    return facts.withColumnsRenamed(
        {fact_name: name for name, fact_name in FACT_COLUMN_MAPPING.items()}
    )


def get_valid_deliveries(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the valid raw events in the fact schema, including duplicate deliveries."""
    return to_fact_schema(events.filter(is_valid_event(as_of)))


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by fact key, keeping the first received. Ties are broken by lowest user id, then price."""
    return first_per_key(deliveries, FACT_KEY, _DEDUP_ORDER)


def extract_distinct_facts(events: DataFrame, as_of: datetime) -> DataFrame:
    """Extract distinct facts from a raw log. Invalid events are dropped before deduplication."""
    return first_deliveries(get_valid_deliveries(events, as_of)).select(*FACT_COLUMNS)


def deduplicate_hot_keys(
    deliveries: DataFrame, events: DataFrame, n_deliveries: int
) -> DataFrame:
    """Deduplicate heavily redelivered facts, detected as hot ``event_time`` keys in the raw log."""
    may_have_hot_keys = n_deliveries > get_hot_key_threshold(events.sparkSession)
    if may_have_hot_keys and (hot_keys := find_hot_keys(events, ["event_time"])):
        return deliveries.filter(~hot_keys.covers).unionByName(
            first_deliveries(deliveries.filter(hot_keys.covers))
        )
    return deliveries


def id_bucket_start() -> Column:
    """Return the base id of a fact's bucket, shared by the few facts with the same day and hash."""
    return bucket_base_key(FACT_KEY, unix_date(utc_day("event_time")))


def build_keyed_facts(
    deliveries: DataFrame, days: Mapping[date, int], existing: DataFrame | None = None
) -> DataFrame:
    """Deduplicate deliveries, add ``event_id`` and ``event_hash``, and cluster them for writing by day.

    Deduplication, id assignment and file layout share one shuffle and one sort. All duplicates of a fact
    go to one task, so apply :func:`deduplicate_hot_keys` first to avoid skew.

    The id is the fact's :func:`id_bucket_start` plus its rank in the bucket. It is derived from the keys alone
    and is unique by construction, whereas a 64-bit hash can collide at this scale. ``existing`` optionally holds
    the facts already stored in these buckets. New facts are numbered after them, and a delivery that replaces
    an existing fact reuses its id and has ``is_new`` set to false.
    """
    candidates = deliveries.withColumn("event_id", lit(None).cast("bigint"))
    if existing is not None:
        candidates = candidates.unionByName(existing.select(*candidates.columns))
    clustered = cluster_by_day(
        candidates.withColumn("_id_cell", id_bucket_start()),
        "event_time",
        ["_id_cell"],
        days,
    )
    bucket_window = Window.partitionBy(DAY, FILE_GROUP, "_id_cell")
    dedup_window = Window.partitionBy(DAY, FILE_GROUP, "_id_cell", *FACT_KEY).orderBy(
        *_DEDUP_ORDER, desc("event_id")
    )
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    ranked = clustered.withColumns(
        {
            "_place": row_number().over(dedup_window),
            "_own_id": F.max("event_id").over(
                dedup_window.rowsBetween(*unbounded_frame)
            ),
        }
    ).withColumn("_last_id", F.max("event_id").over(bucket_window))
    upserts = ranked.filter("_place = 1 AND event_id IS NULL").withColumn(
        "is_new", isnull("_own_id")
    )
    id_offset = zeroifnull(col("_last_id") - col("_id_cell"))
    rank = id_offset + count_if("is_new").over(
        bucket_window.orderBy(*FACT_KEY).rowsBetween(Window.unboundedPreceding, 0)
    )
    event_id = coalesce(
        "_own_id", surrogate_key_in_bucket(col("_id_cell"), col("_rank"))
    ).alias("event_id")
    return upserts.withColumn("_rank", rank).select(
        event_id,
        event_hash(*FACT_KEY).alias("event_hash"),
        *FACT_COLUMNS,
        "received_at",
        "is_new",
        DAY,
    )


def with_demographics(
    facts: DataFrame, addresses: DataFrame, census_profile: DataFrame
) -> DataFrame:
    """Add the user's current ``zip5`` and its census estimates for the year of each fact.

    For audits only. ``pct_minority`` ranges from 0 to 100 and is 0, not null, without a census
    match, so unmatched facts must be excluded before it is used to assign cohorts.
    """
    enriched = skew_join(facts, addresses, ["user_id"]).withColumn(
        "year", year(utc_day("event_time"))
    )
    pct_minority = coalesce("pct_black", lit(0)) + coalesce("pct_hispanic", lit(0))
    return skew_join(enriched, census_profile, ["zip5", "year"]).select(
        *facts.columns,
        "zip5",
        "median_hh_income",
        pct_minority.cast("decimal(6,2)").alias("pct_minority"),
    )
