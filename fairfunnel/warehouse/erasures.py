"""The suppression list of fulfilled erasures, checked by every loader so redelivery cannot restore an erased user.

It holds only ids and timestamps: the requests, and the erased users' recommendations, which identify their features.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from fairfunnel.operators.governance import (
    ERASE_REQUEST,
    DataSubjects,
    get_erasure_requests,
)
from fairfunnel.plans.skew import skew_join, without
from fairfunnel.sources.store import (
    APPEND,
    STAGED,
    SUPERSEDED,
    Commit,
    Outputs,
    TableSource,
)

SERVED_REQUESTS = "served_requests"
ERASED_RECOMMENDATIONS = "erased_recommendations"


class IncompleteErasureError(Exception):
    """An erasure was committed, but files written by an earlier run still contain erased users."""

    def __init__(self, folder: Outputs, tables: Iterable[str]):
        super().__init__(
            f"earlier copies of {', '.join(tables)} still hold erased users; "
            f"delete {folder.root / SUPERSEDED} and {folder.root / STAGED}, then run the job again"
        )


def require_no_residual_data(
    folder: Outputs, tables: Iterable[str], erased_subjects: DataSubjects
) -> None:
    """Raise if old files contain erased users. The library never deletes another run's files, so the owner must."""
    if affected_tables := sorted(
        erased_subjects.count_in(
            {table: folder.read_leftovers(table) for table in tables}
        )
    ):
        raise IncompleteErasureError(folder, affected_tables)


def get_erased_users(tables: TableSource) -> DataFrame:
    """Return the ``user_id`` of every fulfilled erasure request."""
    return get_erasure_requests(tables.read(SERVED_REQUESTS)).select("user_id")


def get_erased_subjects(tables: TableSource) -> DataSubjects:
    """Return the erased users as :class:`DataSubjects`, which can locate their rows in any table."""
    return DataSubjects(
        tables.read(SERVED_REQUESTS), ERASE_REQUEST, tables.read(ERASED_RECOMMENDATIONS)
    )


def exclude_erased_users(tables: TableSource, df: DataFrame) -> DataFrame:
    """Filter out incoming rows that belong to erased users, matching on ``user_id`` or else on ``rec_id``."""
    if "user_id" in df.columns and tables.has(SERVED_REQUESTS):
        erased_ids_df = get_erased_users(tables)
    elif "rec_id" in df.columns and tables.has(ERASED_RECOMMENDATIONS):
        erased_ids_df = tables.read(ERASED_RECOMMENDATIONS).select("rec_id")
    else:
        return df
    return without(df, erased_ids_df, erased_ids_df.count())


def record_erased_recommendations(commit: Commit, recs_df: DataFrame) -> None:
    """Record which recommendations belong to erased users, since their features may be delivered separately."""
    if commit.has(SERVED_REQUESTS):
        erased_recs_df = skew_join(
            recs_df.select("rec_id", "user_id"),
            get_erased_users(commit),
            ["user_id"],
            "left_semi",
        )
        if commit.has(ERASED_RECOMMENDATIONS):
            erased_recs_df = erased_recs_df.join(
                commit.read(ERASED_RECOMMENDATIONS), "rec_id", "left_anti"
            )
        commit.write(
            ERASED_RECOMMENDATIONS, erased_recs_df.distinct(), APPEND, restricted=True
        )
