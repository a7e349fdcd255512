"""Identity resolution: group user IDs that are linked by shared sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lower

from fairfunnel.functions.formats import UUID, matches_fully
from fairfunnel.plans.components import connected_components
from fairfunnel.plans.skew import skew_join
from fairfunnel.sources.scratch import materialize


def find_linked_users(events: DataFrame) -> DataFrame:
    """Return one row per user who shares a session, with their connected component as ``group_id``.

    Each user is linked only to the session's lowest user ID. This yields the same components as
    linking all pairs, with just one edge per user and session.
    """
    session_users = (
        events.filter(isnotnull("user_id") & matches_fully("user_session", UUID))
        .select(lower("user_session").alias("session"), "user_id")
        .distinct()
    )
    sessions = session_users.groupBy("session").agg(
        F.min("user_id").alias("anchor"), count("*").alias("n_users")
    )
    shared = sessions.filter(col("n_users") > 1).drop("n_users")
    edges = materialize(
        skew_join(session_users, shared, ["session"], "inner")
        .groupBy("user_id", "anchor")
        .agg(count("*").alias("n"))
    )
    components = connected_components(edges, "user_id", "anchor").toDF(
        "user_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    shared_session_counts = edges.groupBy("user_id").agg(
        F.sum("n").alias("n_shared_sessions")
    )
    return skew_join(components, group_sizes, ["group_id"]).join(
        shared_session_counts, "user_id"
    )
