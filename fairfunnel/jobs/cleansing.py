"""Data cleansing jobs that fix the issues identified in the quality report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from fairfunnel.functions.validation import event_validation_rules, holds
from fairfunnel.operators import cleansing, duplicates, quality, taxonomy
from fairfunnel.operators.constraints import (
    UniqueKey,
    count_violations,
    require_no_violating_rows,
)
from fairfunnel.operators.facts import first_deliveries, to_event_schema, to_fact_schema
from fairfunnel.plans.frames import run_concurrently, literal_frame
from fairfunnel.plans.layout import cluster_by_day, count_rows_per_day
from fairfunnel.plans.skew import apply_with_single_shuffle
from fairfunnel.policy import AS_OF
from fairfunnel.schemas import ACTION_COLUMNS
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.scratch import materialize, scratch_folder
from fairfunnel.sources.store import Store

HISTORY_TABLE = "cleansed_events"


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by idempotency key so that redeliveries are counted once.

    The key is the raw event time, session, product and event type. Keeps the first received row and
    adds the key's hash and the number of copies. Events are not validated.
    """
    return duplicates.deduplicate(InputReader(spark, data_dir).events)


def debounce_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop near-duplicates with the same user, product and event type within two seconds.

    Devices report some actions twice with different timestamps, which the idempotency key cannot
    detect. Only the first event of each burst is kept. Events with a null user, product, type or
    timestamp cannot be compared and are all kept.
    """
    return duplicates.debounce(
        InputReader(spark, data_dir).events.select(
            *ACTION_COLUMNS, "price", "received_at"
        )
    )


def backfill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing category codes from the category id, marking unresolved ones as unmapped.

    Each id maps to its most frequent well-formed code in the event log. Existing codes are left
    unchanged, and ``origin`` records the source of each code.
    """
    events = InputReader(spark, data_dir).events
    return cleansing.backfill_codes(
        events.select(*ACTION_COLUMNS, "category_id", "category_code")
    )


def canonicalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the untrusted product attributes on events with values from the product master.

    Brand and category on raw events can be inconsistent or missing. In the output, all events for a
    product have the same attributes, a data steward's brand override takes precedence, and unknown
    products are kept as unmapped.
    """
    inputs = InputReader(spark, data_dir)
    return cleansing.enrich_with_catalogue(
        inputs.events.select(*ACTION_COLUMNS, "price"), inputs.catalogue
    )


def taxonomy_curation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List category codes missing from the catalogue taxonomy for data steward review.

    Each row has the code's event count, product count, time range and whether it is well-formed.
    Well-formed codes are candidates for new categories; the others are more likely typos.
    """
    inputs = InputReader(spark, data_dir)
    return cleansing.find_uncatalogued_codes(inputs.events, inputs.catalogue)


def suggest_canonical_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalogue taxonomy path for each code in the curation queue.

    Candidates are paths within an edit distance of three. A code with no candidates is more likely a new
    category than a typo, and an ``ambiguous`` suggestion must be resolved by a data steward.
    """
    inputs = InputReader(spark, data_dir)
    return taxonomy.suggest_paths(inputs.events, inputs.catalogue)


def product_retag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's category and brand history, separating real changes from noise.

    Returns one row per validity period of a value. A change is accepted only if it explains more than two
    observations; ``n_noise`` counts the period's unexplained observations.
    """
    return taxonomy.build_retag_history(InputReader(spark, data_dir).events)


def quarantine_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Split events into accepted and rejected tables, recording every rejection reason.

    An event is rejected for a missing field, an unknown type, a non-UUID session, a timestamp more than
    five minutes in the future, a negative price, or a price of 0 on a product that is not free. Returns
    every event with its ``status`` and ``reasons``.
    """
    inputs = InputReader(spark, data_dir)
    validated = cleansing.validate_events(inputs.events, as_of, inputs.catalogue)
    with Store(spark, out_dir).commit("quarantine") as commit:
        commit.sift(validated, cleansing.ACCEPTED, cleansing.REJECTED)
    accepted, rejected = map(
        commit.store.read, (cleansing.ACCEPTED, cleansing.REJECTED)
    )
    return cleansing.union_with_status(accepted, rejected).select(
        *ACTION_COLUMNS, "price", "status", "reasons"
    )


def find_remaining_defects(
    history: DataFrame, catalogue: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Return the violations in an event history, keyed by data quality dimension."""
    violates = {
        reason: ~holds(rule) for reason, rule in event_validation_rules(as_of).items()
    }
    zero_price_events = cleansing.validate_events(
        history.filter(col("price") == 0), as_of, catalogue
    )
    gaps = duplicates.with_gaps(history.select(*duplicates.BURST_KEY, "event_time"))
    key = UniqueKey(HISTORY_TABLE, duplicates.IDEMPOTENCY_KEY)
    tables = {HISTORY_TABLE: history}
    return {
        "Completeness": history.filter(
            violates["missing_field"] | isnull("category_code")
        ),
        "Uniqueness": (
            key.offenders(tables)
            if count_violations([key], tables)[key.name]
            else history.limit(0)
        ),
        "Idempotency": gaps.filter(col("near_duplicate")),
        "Validity": history.filter(
            violates["bad_type"] | violates["bad_session"] | violates["negative_price"]
        ),
        "Consistency": quality.check_attribute_conflicts(history).filter(
            col("n_violations") > 0
        ),
        "Accuracy": zero_price_events.filter(col("reasons").contains("zero_price")),
        "Timeliness": history.filter(violates["future_time"]),
    }


def cleansed_history_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild the event history with quarantine, deduplication, debouncing and catalogue enrichment.

    Also publishes the quarantined rows and the number of rows removed at each stage.
    Nothing is published if the written history fails any data quality check.
    """
    inputs = InputReader(spark, data_dir)
    events = inputs.events
    catalogue = inputs.catalogue
    validated = cleansing.validate_events(events, as_of, catalogue)
    is_valid = col("reasons") == ""
    with scratch_folder(spark) as scratch_dir, Store(spark, out_dir).commit(
        "cleansed-history"
    ) as commit:
        # Partition by session so that the long session ids compress well.
        facts = apply_with_single_shuffle(
            to_fact_schema(validated.filter(is_valid)),
            ["session_uuid"],
            first_deliveries,
        )
        deduplicated, quarantined = run_concurrently(
            spark,
            lambda: materialize(
                to_event_schema(facts).drop("received_at"), into=scratch_dir
            ),
            lambda: commit.write(
                cleansing.REJECTED, validated.filter(~is_valid).hint("rebalance")
            ),
        )
        enriched = cleansing.enrich_with_catalogue(
            duplicates.debounce(deduplicated, ties=["user_session"]), catalogue
        )
        cleansed = enriched.select(*ACTION_COLUMNS, "price", "brand", "category_code")
        clustered = cluster_by_day(
            cleansed,
            "event_time",
            ACTION_COLUMNS,
            count_rows_per_day(deduplicated, "event_time"),
        )
        history = commit.write(HISTORY_TABLE, clustered)
        require_no_violating_rows(find_remaining_defects(history, catalogue, as_of))
        n_raw, n_quarantined, n_distinct, n_cleansed = run_concurrently(
            spark, events.count, quarantined.count, deduplicated.count, history.count
        )
        stage_counts = [
            ("quarantine", n_quarantined, n_raw - n_quarantined),
            ("deduplication", n_raw - n_quarantined - n_distinct, n_distinct),
            ("debouncing", n_distinct - n_cleansed, n_cleansed),
        ]
        report = literal_frame(
            spark, stage_counts, "stage string, n_removed bigint, n_left bigint"
        )
        commit.write("stages", report.coalesce(1))
    return commit.store.read(HISTORY_TABLE)
