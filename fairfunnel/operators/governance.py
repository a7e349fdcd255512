"""Consent enforcement, data subject requests and audit log reporting."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from fairfunnel.functions.arithmetic import total
from fairfunnel.functions.clock import timestamp_literal, week_start
from fairfunnel.functions.formats import parse_json
from fairfunnel.functions.validation import holds
from fairfunnel.plans.frames import union_all
from fairfunnel.plans.ranking import latest_per_key
from fairfunnel.plans.skew import are_few, skew_join
from fairfunnel.plans.timeline import as_of_join
from fairfunnel.sources.scratch import materialize

PERSONALISATION = "personalised_recs"
RECOMMENDER_ACCOUNT = "svc_recommender"
ACCESS_REQUEST = "access_request"
ERASE_REQUEST = "erase_request"
READ_PII = "READ_PII"
JOIN_DEMOGRAPHIC = "JOIN_DEMOGRAPHIC"
DEPLOY_MODEL = "DEPLOY_MODEL"

_MAX_PLAUSIBLE_ROWS = 10**12 - 1
_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def get_consent_as_of(consents: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest decision per user and consent type at ``as_of``. No row means no consent."""
    history = consents.filter(col("ts") <= timestamp_literal(as_of))
    latest = latest_per_key(history, ["user_id", "consent_type"], ["ts", "consent_id"])
    decided_at = col("ts").alias("decided_at")
    return latest.select(
        "user_id", "consent_type", "granted", decided_at, "source", "consent_id"
    )


def filter_by_consent(
    df: DataFrame, consents: DataFrame, consent_type: str, as_of: datetime
) -> DataFrame:
    """Keep the rows of users with active consent for ``consent_type`` at ``as_of``."""
    latest_consents = get_consent_as_of(
        consents.filter(col("consent_type") == consent_type), as_of
    )
    return skew_join(
        df, latest_consents.filter(col("granted")), ["user_id"], "left_semi"
    )


def find_unconsented_recommendations(
    recommendations: DataFrame, consents: DataFrame
) -> DataFrame:
    """Return recommendations served while the user's personalisation consent was missing or revoked."""
    personalisation_consents = consents.filter(col("consent_type") == PERSONALISATION)
    recs_with_consent = as_of_join(
        recommendations.filter(isnotnull("user_id")),
        personalisation_consents.select("user_id", "ts", "consent_id", "granted"),
        ["user_id"],
        "rec_timestamp",
        "ts",
        precedence=["consent_id"],
    )
    return recs_with_consent.filter(~holds(col("granted"))).select(
        *recommendations.columns,
        when(isnull("ts"), "no_record").otherwise("revoked").alias("reason"),
        col("ts").alias("revoked_at"),
    )


def get_erasure_requests(account_changes: DataFrame) -> DataFrame:
    """Filter account changes to erasure requests."""
    return account_changes.filter(col("change_type") == ERASE_REQUEST)


class DataSubjects:
    """Look up rows in any table for the users who submitted a given type of request.

    Tables without ``user_id``, such as the feature log, are joined on ``rec_id``. Both key sets are
    materialized, and broadcast if small enough. ``are_few`` indicates whether the user IDs are broadcast.
    """

    def __init__(
        self, account_changes: DataFrame, change_type: str, recommendations: DataFrame
    ):
        requests = account_changes.filter(col("change_type") == change_type)
        self.requests = materialize(
            requests.groupBy("user_id").agg(F.max("changed_at").alias("requested_at"))
        )
        self.are_few, user_ids = are_few(self.requests), self.requests.select("user_id")
        self._users = broadcast(user_ids) if self.are_few else user_ids
        subject_recs = materialize(
            self._match(
                recommendations.select("rec_id", "user_id"), "left_semi"
            ).distinct()
        )
        self._recommendations = (
            broadcast(subject_recs) if are_few(subject_recs) else subject_recs
        )

    def _keys_in(self, df: DataFrame) -> tuple[str, DataFrame]:
        """Return the join key for ``df`` and a DataFrame of the subjects' key values."""
        if "user_id" in df.columns:
            return "user_id", self._users
        return "rec_id", self._recommendations

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        key, subject_keys = self._keys_in(df)
        return skew_join(df, subject_keys, [key], how)

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to the subjects, each with its ``user_id``."""
        return self._match(df, "inner")

    def erased_from(self, df: DataFrame) -> DataFrame:
        """Return ``df`` without the subjects' rows."""
        return self._match(df, "left_anti")

    def tally(self, df: DataFrame) -> tuple[int, int]:
        """Return the total row count and the number of rows that belong to the subjects."""
        key, subject_keys = self._keys_in(df)
        key_counts = (
            df.groupBy(key)
            .count()
            .join(subject_keys.select(key, lit(True).alias("_theirs")), key, "left")
        )
        return tuple(
            key_counts.agg(total("count"), total("count", col("_theirs"))).first()
        )

    def count_in(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Count the subjects' rows per table, omitting tables with no matches."""
        subject_rows = union_all(
            self.rows_in(df).select(lit(name).alias("name"))
            for name, df in tables.items()
        )
        return dict(subject_rows.groupBy("name").count().collect())

    def records(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the subjects' rows from all tables as ``user_id``, ``table_name`` and a JSON ``record``."""
        return union_all(
            self.rows_in(df).select(
                "user_id",
                lit(name).alias("table_name"),
                to_json(struct(*df.columns), _RECORD_JSON_OPTIONS).alias("record"),
            )
            for name, df in tables.items()
        )


def is_recommender_join() -> Column:
    """Check whether an audit entry is a demographic join by the recommender, which is always prohibited."""
    return (col("actor") == RECOMMENDER_ACCOUNT) & (col("action") == JOIN_DEMOGRAPHIC)


def summarize_weekly_activity(audit_log: DataFrame) -> DataFrame:
    """Count audit entries, distinct objects and rows touched per week, actor, action and object type."""
    entries = audit_log.withColumn(
        "rows", parse_json("payload", "struct<rows: bigint>")["rows"]
    )
    is_valid_row_count = col("rows").between(-_MAX_PLAUSIBLE_ROWS, _MAX_PLAUSIBLE_ROWS)
    return (
        entries.groupBy(
            week_start("ts").alias("week_start"), "actor", "action", "object_type"
        )
        .agg(
            count("*").alias("n_entries"),
            count_distinct("object_id").alias("n_objects"),
            total("rows", is_valid_row_count).alias("rows_touched"),
        )
        .withColumn("needs_review", is_recommender_join())
    )
