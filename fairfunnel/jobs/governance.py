"""Enforce consent, process data subject requests and review the audit log."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from fairfunnel.functions.clock import timestamp_literal
from fairfunnel.operators import governance
from fairfunnel.plans.frames import run_concurrently, literal_frame
from fairfunnel.policy import AS_OF
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.store import Commit, Outputs, Store
from fairfunnel.warehouse import batches, erasures, privacy, profile_copies
from fairfunnel.warehouse.consent_table import CONSENTS, load_consents
from fairfunnel.warehouse.key_vault import KeyVault
from fairfunnel.warehouse.provenance_tables import load_logs, ensure_warehouse

# Incremental jobs with no prior state bootstrap from a snapshot of the input this long before ``as_of``.
INITIAL_SNAPSHOT_AGE = timedelta(weeks=2)

# The consent and audit logs are immutable evidence and are exempt from erasure.
ERASABLE_TABLES = (
    "ecommerce_events",
    "user_location",
    "account_changes",
    "recommendation_log",
    "feature_log",
)

# Tables covered by a subject access request, mapped to their count column names.
SUBJECT_ACCESS_TABLES = {
    "ecommerce_events": "n_events",
    "user_location": "n_locations",
    "account_changes": "n_account_changes",
    "consent_log": "n_consents",
    "recommendation_log": "n_recommendations",
    "feature_log": "n_features",
}


def current_consent(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Derive each user's current consent from the log of grants and revocations.

    Returns the latest record up to ``as_of`` per user and consent type, breaking ties by highest id.
    Users with no row have not consented.
    """
    return governance.get_consent_as_of(InputReader(spark, data_dir).consents, as_of)


def consent_log_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new grants and revocations into the warehouse's append-only consent table, and return it.

    The table is the proof of each user's consent. Stored rows are left unchanged if the source later
    modifies or deletes them, and modified rows are published separately for review.
    """
    store = Store(spark, out_dir)
    load_consents(store, InputReader(spark, data_dir).consents)
    return store.read(CONSENTS)


def consented_events(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Filter events to users with active consent to personalisation."""
    inputs = InputReader(spark, data_dir)
    return governance.filter_by_consent(
        inputs.events, inputs.consents, governance.PERSONALISATION, as_of
    )


def recommendations_without_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """List recommendations made to users without active consent at serving time.

    ``reason`` indicates whether there was no consent record or the latest one was a revocation.
    Later grants do not apply retroactively.
    """
    inputs = InputReader(spark, data_dir)
    served_recs = inputs.recommendations.select(
        "rec_id", "user_id", "model_version_id", "rec_timestamp"
    )
    return governance.find_unconsented_recommendations(
        served_recs, inputs.consents
    ).distinct()


def audit_weekly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the audit log per week, and flag demographic joins by the recommender.

    Returns counts of entries, distinct objects and affected rows per actor, action and object type. The
    recommender must never access demographics, so its joins are marked ``needs_review``.
    """
    return governance.summarize_weekly_activity(InputReader(spark, data_dir).audit_log)


def erase_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish copies of the user data tables, excluding users who requested erasure.

    The copies are restricted and published in one commit, after verifying that no erased user's rows
    remain and that row counts reconcile. The inputs, including the requests, are not modified, so an
    interrupted run is safe to retry; deleting the originals is their owner's responsibility. If copies
    from an earlier run in the output directory contain erased users, the job fails until they are deleted.
    """
    inputs = InputReader(spark, data_dir)
    subjects = governance.DataSubjects(
        inputs.account_changes, governance.ERASE_REQUEST, inputs.recommendations
    )

    def erase_from_table(commit: Commit, name: str) -> tuple:
        source = inputs[name]
        retained = commit.write(name, subjects.erased_from(source), restricted=True)
        (n_before, n_erased), (n_after, n_missed) = subjects.tally(
            source
        ), subjects.tally(retained)
        if n_missed or n_before != n_erased + n_after:
            raise RuntimeError(
                f"erasure from {name} left {n_after} of {n_before} rows, {n_missed} of them wrongly"
            )
        return name, n_before, n_erased, n_after

    with Store(spark, out_dir).commit("erasure") as commit:
        counts = run_concurrently(
            spark,
            *(partial(erase_from_table, commit, name) for name in ERASABLE_TABLES),
        )
    erasures.require_no_residual_data(commit.store, ERASABLE_TABLES, subjects)
    return literal_frame(
        spark,
        counts,
        "table_name string, n_before bigint, n_erased bigint, n_after bigint",
    )


def subject_access_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all data for each user with a subject access request, and return counts per source table.

    The restricted export has one JSON record per stored row. It is clustered and sorted by user, so
    that :func:`subject_records` can read one user's data without a full scan.
    """
    inputs = InputReader(spark, data_dir)
    subjects = governance.DataSubjects(
        inputs.account_changes, governance.ACCESS_REQUEST, inputs.recommendations
    )
    with Store(spark, out_dir).commit("subject-access") as commit:
        privacy.write_subject_records(
            commit,
            subjects.records({name: inputs[name] for name in SUBJECT_ACCESS_TABLES}),
        )
    exported = commit.store.read(privacy.SUBJECT_RECORDS)
    count_exprs = (
        count_if(col("table_name") == name).alias(count_col)
        for name, count_col in SUBJECT_ACCESS_TABLES.items()
    )
    return subjects.requests.join(
        exported.groupBy("user_id").agg(*count_exprs), "user_id"
    )


def warehouse_privacy_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Process access requests and then erasure requests against the warehouse.

    First loads the warehouse, its recommendations and its consents if missing. Shared sessions are recomputed
    from the remaining facts, and recommendations whose session is deleted are quarantined. Nothing is published
    if a foreign key is violated or any erased user's rows remain. If copies from an earlier run still contain
    such rows, the job fails until they are deleted. Returns one row per user.
    """
    inputs = InputReader(spark, data_dir)
    store = Store(spark, out_dir)
    ensure_warehouse(inputs, store, as_of)
    if not store.has(CONSENTS):
        load_consents(store, inputs.consents)
    privacy.process_privacy_requests(store, inputs.account_changes)
    return privacy.summarise_request_outcomes(store)


def warehouse_load_after_erasure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Reload all logs, including historical rows, into the warehouse without reintroducing erased users.

    If no warehouse with processed erasures exists, one is bootstrapped as of two weeks before ``as_of``, applying the
    erasures requested by then. Later requests are deferred to the next privacy run. Erased users' rows are never stored,
    and the job fails if any table contains one after the load. Returns stored and rejected row counts per user.
    """
    inputs = InputReader(spark, data_dir)
    store = Store(spark, out_dir)
    cutoff = as_of - INITIAL_SNAPSHOT_AGE
    ensure_warehouse(inputs, store, as_of, cutoff)
    if not store.has(erasures.SERVED_REQUESTS):
        requests = governance.get_erasure_requests(inputs.account_changes)
        privacy.process_privacy_requests(
            store, requests.filter(col("received_at") < timestamp_literal(cutoff))
        )
    batches.load_warehouse(store, inputs, [], as_of)
    load_logs(inputs, store, as_of)
    privacy.verify_erasures(store)
    return privacy.summarise_rejected_rows(store, inputs)


def erase_by_key_withdrawal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    keys_dir: str | None = None,
) -> DataFrame:
    """Store profile snapshots encrypted with per-user keys, and erase users by crypto-shredding.

    Each ``as_of`` adds a snapshot of every user's email, name and phone; the first run also stores a snapshot from
    two weeks earlier. Keys are stored separately in ``keys_dir``. The keys of users who requested erasure are then
    permanently revoked, without modifying any snapshot. Returns all snapshots, decrypted with the remaining keys.
    """
    if out_dir and not keys_dir:
        raise ValueError("copies that are to last need a folder for their keys")
    changes = InputReader(spark, data_dir).account_changes
    store = Store(spark, out_dir)
    vault = KeyVault(spark, keys_dir)
    snapshots = {as_of.isoformat(): changes}
    cutoff = as_of - INITIAL_SNAPSHOT_AGE
    if not store.has(profile_copies.PROFILE_COPIES):
        snapshots = {
            cutoff.isoformat(): changes.filter(
                col("received_at") < timestamp_literal(cutoff)
            )
        } | snapshots
    profile_copies.store_profile_copies(store, vault, snapshots)
    return profile_copies.erase_requesters(store, vault, changes)


def subject_records(spark: SparkSession, out_dir: str, user_id: int) -> DataFrame:
    """Return one user's records from a published subject access export."""
    return privacy.read_subject_records(Outputs(spark, out_dir), user_id)
