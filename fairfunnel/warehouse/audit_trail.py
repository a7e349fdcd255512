"""Audit logging for jobs that read personal data, join behaviour to demographics, or approve or block a model."""

import json
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from fairfunnel.plans.frames import literal_frame
from fairfunnel.schemas import TABLES
from fairfunnel.sources.store import APPEND, Commit

AUDIT_LOG = "audit_log"
APPROVE_MODEL = "APPROVE_MODEL"
BLOCK_MODEL = "BLOCK_MODEL"


def _append_entries(
    commit: Commit, entries: list[tuple[str, str, str, Mapping]]
) -> None:
    """Append (action, object type, object, details) entries with sequential ids, attributed to the Spark user."""
    sc = commit.store.spark.sparkContext
    start_id = commit.notes.get("n_audit_entries", 0)
    app_metadata = {"application": sc.applicationId}
    now = datetime.now(UTC)
    rows = [
        (
            entry_id,
            sc.sparkUser(),
            *entry_fields,
            json.dumps({**details, **app_metadata}, default=str),
            now,
        )
        for entry_id, (*entry_fields, details) in enumerate(entries, start=start_id)
    ]
    commit.notes["n_audit_entries"] = start_id + len(rows)
    commit.write(
        AUDIT_LOG,
        literal_frame(commit.store.spark, rows, TABLES[AUDIT_LOG]).coalesce(1),
        APPEND,
    )


def record_access(commit: Commit, action: str, object_type: str, reason: str) -> None:
    """Append a data access entry to the output directory's audit log."""
    _append_entries(commit, [(action, object_type, commit.label, {"reason": reason})])


def record_decisions(commit: Commit, decisions_df: DataFrame) -> None:
    """Log each model version as approved or blocked based on ``blocked``, with the full row as the details."""
    entries = [
        (
            BLOCK_MODEL if row.blocked else APPROVE_MODEL,
            "model_version",
            str(row.model_version_id),
            row.asDict(True),
        )
        for row in sorted(decisions_df.collect(), key=lambda row: row.model_version_id)
    ]
    _append_entries(commit, entries)
