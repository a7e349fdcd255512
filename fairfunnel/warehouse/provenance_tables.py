"""Load the raw recommender logs idempotently, storing each recommendation and feature snapshot exactly once.

Rejected rows are revalidated on every load, so a recommendation is accepted as soon as its model,
product, user and session exist. Rows belonging to erased users are dropped rather than quarantined.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from fairfunnel.functions.clock import timestamp_literal
from fairfunnel.functions.formats import is_banned_feature
from fairfunnel.operators.enrichment import get_distinct_users
from fairfunnel.operators.facts import get_valid_deliveries
from fairfunnel.operators.geography import count_feature_usage
from fairfunnel.operators.provenance import (
    summarize_load_outcomes,
    screen_recommendations,
    screen_snapshots,
)
from fairfunnel.plans.skew import Step
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.store import APPEND, REPLACE, Commit, Store
from fairfunnel.warehouse.erasures import (
    record_erased_recommendations,
    exclude_erased_users,
)
from fairfunnel.warehouse.migration import is_migrated, migrate
from fairfunnel.warehouse.session_table import SESSIONS

RECOMMENDATIONS = "recommendation_event"
SNAPSHOTS = "ml_feature_snapshot"
BLOCKERS = "deployment_blockers"


def _get_parent_keys(
    inputs: InputReader, store: Store, as_of: datetime
) -> dict[str, DataFrame]:
    """Return the parent keys for foreign key checks.

    Keys come from the warehouse if it has been migrated, otherwise from the input.
    Products must also exist in the catalogue.
    """
    if is_migrated(store):
        products, sessions, users = map(store.read, ("product", SESSIONS, "user"))
    else:
        products = inputs.events
        sessions = (
            get_valid_deliveries(inputs.events, as_of).select("session_uuid").distinct()
        )
        users = get_distinct_users(
            inputs.events, inputs.locations, inputs.account_changes
        )
    product_ids = (
        products.select("product_id")
        .distinct()
        .join(inputs.catalogue.select("product_id"), "product_id")
    )
    return {
        "model_version_id": inputs.models,
        "product_id": product_ids,
        "session_uuid": sessions,
        "user_id": users,
    }


def _append_new(
    commit: Commit, table: str, log: DataFrame, key: str, validate: Step
) -> None:
    """Deduplicate and validate rows not yet in the table, appending valid ones and quarantining the rest."""
    existing_rows = commit.read(table) if commit.has(table) else log.limit(0)
    new_rows = (
        exclude_erased_users(commit, log)
        .dropDuplicates([key])
        .join(existing_rows, key, "left_anti")
    )
    commit.sift(validate(new_rows), table, f"quarantined_{table}", (APPEND, REPLACE))


def _read_processed_recommendations(tables: Store | Commit) -> DataFrame:
    loaded = tables.read(RECOMMENDATIONS).withColumn("reasons", lit(""))
    return loaded.unionByName(tables.read(f"quarantined_{RECOMMENDATIONS}"))


def _read_quarantined_geo_features(tables: Store | Commit) -> DataFrame:
    return (
        tables.read(f"quarantined_{SNAPSHOTS}")
        .filter(is_banned_feature("feature_name"))
        .drop("reasons")
    )


def load_logs(
    inputs: InputReader, store: Store, as_of: datetime, cutoff: datetime | None = None
) -> DataFrame:
    """Load the recommendation and feature logs in one commit and return each recommendation's load outcome.

    If ``cutoff`` is set, only recommendations made before it and their snapshots are loaded.
    """
    recs = inputs.recommendations.withColumn("session_uuid", lower("session_uuid"))
    features = inputs.features
    if cutoff:
        recs = recs.filter(col("rec_timestamp") < timestamp_literal(cutoff))
        features = features.join(recs, "rec_id", "left_semi").select(*features.columns)
    validate = partial(
        screen_recommendations,
        parents=_get_parent_keys(inputs, store, as_of),
        as_of=as_of,
    )
    with store.commit("recommendation-load") as commit:
        record_erased_recommendations(commit, recs)
        _append_new(commit, RECOMMENDATIONS, recs, "rec_id", validate)
        validate = partial(
            screen_snapshots, loaded_recommendations=commit.read(RECOMMENDATIONS)
        )
        _append_new(commit, SNAPSHOTS, features, "snapshot_id", validate)
        blockers = count_feature_usage(
            _read_quarantined_geo_features(commit),
            _read_processed_recommendations(commit),
        )
        commit.write_all(**{BLOCKERS: blockers, "dim_model_version": inputs.models})
    return summarize_load_outcomes(
        _read_processed_recommendations(store),
        store.read(SNAPSHOTS).unionByName(_read_quarantined_geo_features(store)),
    )


def ensure_warehouse(
    inputs: InputReader, store: Store, as_of: datetime, cutoff: datetime | None = None
) -> None:
    """Run the migration and the recommendation load unless already done, using only input before ``cutoff`` if set."""
    if not is_migrated(store):
        is_received = (
            col("received_at") < timestamp_literal(cutoff) if cutoff else lit(True)
        )
        with store.commit("migration") as commit:
            migrate(
                commit,
                inputs,
                inputs.events.filter(is_received),
                inputs.account_changes.filter(is_received),
                as_of,
            )
    if not store.has(RECOMMENDATIONS):
        load_logs(inputs, store, as_of, cutoff)
