"""Process data subject access and erasure requests against the warehouse."""

from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from fairfunnel.operators import dimensions
from fairfunnel.operators.constraints import require_zero_violations
from fairfunnel.operators.enrichment import get_distinct_users
from fairfunnel.operators.governance import (
    ACCESS_REQUEST,
    ERASE_REQUEST,
    READ_PII,
    DataSubjects,
)
from fairfunnel.plans.frames import run_concurrently
from fairfunnel.plans.layout import (
    DAY,
    get_partition_columns,
    list_partition_paths,
    is_in_partitions,
    is_on_days,
    count_rows_per_day,
)
from fairfunnel.plans.skew import skew_join
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.store import APPEND, Commit, Outputs, Store, TableSource
from fairfunnel.sources.upserts import KeyScope
from fairfunnel.warehouse import erasures, model
from fairfunnel.warehouse.audit_trail import record_access
from fairfunnel.warehouse.consent_table import CONSENTS, REWRITTEN
from fairfunnel.warehouse.erasures import ERASED_RECOMMENDATIONS, SERVED_REQUESTS
from fairfunnel.warehouse.fact_table import FACTS, VACATED_DAYS
from fairfunnel.warehouse.key_vault import EXPORT_KEYS, KeyVault, decrypt_pii_columns
from fairfunnel.warehouse.provenance_tables import RECOMMENDATIONS, SNAPSHOTS
from fairfunnel.warehouse.session_table import SESSIONS, recompute_sessions

SUBJECT_RECORDS = "subject_records"

# Compliance records retained after an erasure: consents, privacy requests and subject access exports.
_COMPLIANCE_TABLES = (
    CONSENTS,
    REWRITTEN,
    SERVED_REQUESTS,
    ERASED_RECOMMENDATIONS,
    SUBJECT_RECORDS,
)


def write_subject_records(
    commit: Commit, records: DataFrame, existing_records: DataFrame | None = None
) -> None:
    """Write a restricted export, clustered and sorted by user for efficient single-user reads.

    ``existing_records`` are previously stored records to retain in the export.
    """
    if vault := KeyVault.of(commit, EXPORT_KEYS):
        records = vault.seal(records, ["record"])
    records = (
        records if existing_records is None else records.unionByName(existing_records)
    )
    clustered = records.hint("rebalance", "user_id").sortWithinPartitions(
        "user_id", "table_name"
    )
    commit.write(SUBJECT_RECORDS, clustered, restricted=True)


def read_subject_records(outputs: Outputs, user_id: int) -> DataFrame:
    """Read one user's records from a published export, decrypting them if needed."""
    records = outputs.read(SUBJECT_RECORDS).filter(col("user_id") == user_id)
    vault = KeyVault.of(outputs, EXPORT_KEYS)
    return vault.unseal(records, ["record"]).drop("readable") if vault else records


def _list_personal_data_tables(store: Store) -> list[str]:
    table_names = store.tables()
    tables = run_concurrently(
        store.spark, *(partial(store.scan, name) for name in table_names)
    )
    return [
        name
        for name, df in zip(table_names, tables, strict=True)
        if {"user_id", "rec_id"} & set(df.columns)
    ]


def _count_residual_rows(
    tables: TableSource, table_names: Iterable[str], erased: DataSubjects
) -> dict[str, int]:
    return erased.count_in(
        {
            name: tables.read(name)
            for name in table_names
            if name not in _COMPLIANCE_TABLES
        }
    )


def _require_erasure_complete(
    tables: TableSource, personal_data_tables: Iterable[str], erased: DataSubjects
) -> None:
    related_tables = {
        name
        for key in model.FOREIGN_KEYS
        for name in (key.table, key.parent)
        if tables.has(name)
    }
    dangling_counts, residual_counts = run_concurrently(
        erased.requests.sparkSession,
        lambda: model.count_dangling_keys(
            {name: tables.read(name) for name in related_tables}
        ),
        lambda: _count_residual_rows(tables, personal_data_tables, erased),
    )
    require_zero_violations(
        dangling_counts
        | {f"erased users in {name}": n for name, n in residual_counts.items()}
    )


def verify_erasures(store: Store) -> None:
    """Fail if an erased user has rows outside the compliance tables, or if any foreign key is dangling."""
    _require_erasure_complete(
        store, _list_personal_data_tables(store), erasures.get_erased_subjects(store)
    )


def process_privacy_requests(store: Store, account_changes: DataFrame) -> None:
    """Export and then erase user data in one commit, skipping access requests that were already processed.

    Every run checks all tables for all previously erased users, even if their request is no longer in the feed.
    """
    requests = account_changes.filter(
        col("change_type").isin(ACCESS_REQUEST, ERASE_REQUEST)
    )
    new_requests = requests = requests.select(
        "change_id", "user_id", "change_type", "changed_at"
    ).distinct()
    recommendations = store.read(RECOMMENDATIONS).unionByName(
        store.read(f"quarantined_{RECOMMENDATIONS}").drop("reasons")
    )
    recommendations = recommendations.select("rec_id", "user_id")
    if store.has(SERVED_REQUESTS):
        new_requests = requests.join(
            store.read(SERVED_REQUESTS), "change_id", "left_anti"
        )
        requests = new_requests.unionByName(store.read(SERVED_REQUESTS))
        recommendations = recommendations.unionByName(
            store.read(ERASED_RECOMMENDATIONS)
        )
    erased = DataSubjects(requests, ERASE_REQUEST, recommendations)
    personal_data_tables = _list_personal_data_tables(store)
    residual_counts = _count_residual_rows(store, personal_data_tables, erased)
    if residual_counts or not (store.has(SERVED_REQUESTS) and new_requests.isEmpty()):
        with store.commit("privacy-requests") as commit:
            _export_subject_data(
                commit,
                DataSubjects(new_requests, ACCESS_REQUEST, recommendations),
                [t for t in personal_data_tables if t != SUBJECT_RECORDS],
            )
            commit.write(SERVED_REQUESTS, new_requests, APPEND, restricted=True)
            erasures.record_erased_recommendations(commit, recommendations)
            _erase_users(commit, erased, residual_counts)
            _require_erasure_complete(commit, personal_data_tables, erased)
    if vault := KeyVault.of(store):
        vault.withdraw(erased.requests)
    erasures.require_no_residual_data(
        store,
        [table for table in personal_data_tables if table not in _COMPLIANCE_TABLES],
        erased,
    )


def _export_subject_data(
    commit: Commit, requesters: DataSubjects, tables: Iterable[str]
) -> None:
    records = requesters.records(
        {table: decrypt_pii_columns(commit, commit.read(table)) for table in tables}
    )
    existing_records = (
        requesters.erased_from(commit.read(SUBJECT_RECORDS))
        if commit.has(SUBJECT_RECORDS)
        else None
    )
    write_subject_records(commit, records, existing_records)
    record_access(commit, READ_PII, "user_pii", "subject access requests")


def _erase_users(
    commit: Commit, erased: DataSubjects, affected_tables: Collection[str]
) -> None:
    if not affected_tables:
        return
    provenance_tables = [
        name
        for table in (RECOMMENDATIONS, SNAPSHOTS)
        for name in (table, f"quarantined_{table}")
    ]
    delete_only_tables = (
        table
        for table in affected_tables
        if table not in (FACTS, SESSIONS, "email_issues", *provenance_tables)
    )
    tasks = (
        partial(_erase_from_table, commit, erased, table)
        for table in delete_only_tables
    )
    run_concurrently(
        commit.store.spark, partial(_erase_activity, commit, erased), *tasks
    )
    KeyScope(commit, "user_id").replace(
        "email_issues",
        dimensions.email_issues(decrypt_pii_columns(commit, commit.read("user_pii"))),
    )


def _erase_from_table(commit: Commit, erased: DataSubjects, table: str) -> None:
    """Delete the users' rows by rewriting the affected partitions, or the whole table if it is unpartitioned."""
    df = commit.scan(table)
    if get_partition_columns(df):
        partitions = list_partition_paths(erased.rows_in(df))
        commit.write(
            table,
            erased.erased_from(df.filter(is_in_partitions(df, partitions))),
            APPEND,
            replacing=partitions,
        )
    else:
        commit.write(table, erased.erased_from(df))


def _erase_activity(commit: Commit, erased: DataSubjects) -> None:
    """Delete the users' facts from the daily partitions, recompute their sessions, and cascade to dependent tables."""
    erased_facts = erased.rows_in(commit.read(FACTS))
    counts_by_day = count_rows_per_day(erased_facts, "event_time")
    remaining = erased.erased_from(commit.scan(FACTS).filter(is_on_days(counts_by_day)))
    # Rebalance only for a very large set of users, where the join shuffles each day's facts across partitions.
    commit.write(
        FACTS,
        remaining if erased.are_few else remaining.hint("rebalance", DAY),
        APPEND,
        replacing=counts_by_day,
    )
    commit.notes["load"]["n_facts_after"] -= sum(counts_by_day.values())
    commit.notes[VACATED_DAYS] = sorted(
        {*commit.notes.get(VACATED_DAYS, []), *map(str, counts_by_day)}
    )
    recompute_sessions(commit, erased_facts, counts_by_day)
    _erase_and_quarantine_orphans(
        commit, erased, RECOMMENDATIONS, SESSIONS, "session_uuid", "unknown_session"
    )
    _erase_and_quarantine_orphans(
        commit, erased, SNAPSHOTS, RECOMMENDATIONS, "rec_id", "no_recommendation"
    )


def _erase_and_quarantine_orphans(
    commit: Commit,
    erased: DataSubjects,
    table: str,
    parent_table: str,
    join_key: str,
    reason: str,
) -> None:
    """Delete the users' rows from a table and its quarantine table, and quarantine other users' orphaned rows."""
    quarantine_table = f"quarantined_{table}"
    parent_keys = commit.read(parent_table).select(join_key, lit("").alias("reasons"))
    validated = skew_join(commit.read(table), parent_keys, [join_key]).fillna(
        {"reasons": reason}
    )
    commit.sift(
        erased.erased_from(validated.unionByName(commit.read(quarantine_table))),
        table,
        quarantine_table,
    )


def _sum_per_user(
    users: DataFrame, *sources: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    """Sum the named measures for each user in ``users`` or any source. Missing totals default to 0."""
    combined = users.select("user_id")
    for source, measures in sources:
        projected = source.select(
            "user_id",
            *(value.cast("long").alias(name) for name, value in measures.items()),
        )
        combined = combined.unionByName(projected, allowMissingColumns=True)
    return combined.groupBy("user_id").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:])
    )


def summarise_request_outcomes(store: Store) -> DataFrame:
    """Return one row per current or erased user, with request flags and counts of exported and remaining records."""
    change_type = col("change_type")
    table = col("table_name")
    totals = _sum_per_user(
        store.read("user"),
        (
            store.read(SERVED_REQUESTS),
            {
                "exported": change_type == ACCESS_REQUEST,
                "erased": change_type == ERASE_REQUEST,
            },
        ),
        (
            store.read(SUBJECT_RECORDS),
            {
                "n_facts_exported": table == FACTS,
                "n_sessions_exported": table == SESSIONS,
            },
        ),
        (store.read(FACTS), {"n_facts_after": lit(1)}),
        (
            store.read(SESSIONS),
            {"n_sessions_after": lit(1), "n_session_events_after": col("n_events")},
        ),
    )
    return totals.withColumns({flag: col(flag) > 0 for flag in ("exported", "erased")})


def summarise_rejected_rows(store: Store, inputs: InputReader) -> DataFrame:
    """Return one row per user after a load, with their status and counts of stored facts and rejected input rows."""
    erased = erasures.get_erased_subjects(store)
    one = lit(1)
    input_dfs = (
        inputs.events,
        inputs.account_changes,
        inputs.recommendations,
        inputs.features,
    )
    totals = _sum_per_user(
        get_distinct_users(inputs.events, inputs.locations, inputs.account_changes),
        (erased.requests, {"erased": one}),
        (store.read("user"), {"in_warehouse": one}),
        (store.read(FACTS), {"n_facts": one}),
        *((erased.rows_in(df), {"n_refused": one}) for df in input_dfs),
    )
    return totals.withColumns(
        {flag: col(flag) > 0 for flag in ("erased", "in_warehouse")}
    )
