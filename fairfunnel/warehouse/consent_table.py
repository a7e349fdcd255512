"""The warehouse's copy of the consent log, which is append-only because it serves as evidence of consent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from fairfunnel.sources.store import APPEND, REPLACE, Store

CONSENTS = "consent_event"
REWRITTEN = "rewritten_consents"


def load_consents(store: Store, consents_df: DataFrame) -> None:
    """Append consent records with a new id, and quarantine those that differ from the stored row with the same id."""
    record = struct(*consents_df.columns)
    existing_df = store.read(CONSENTS) if store.has(CONSENTS) else consents_df.limit(0)
    joined_df = consents_df.join(
        existing_df.select("consent_id", record.alias("_stored")), "consent_id", "left"
    )
    reasons = when(isnull("_stored"), "").otherwise("differs_from_stored")
    changes_df = joined_df.filter(~record.eqNullSafe(col("_stored"))).select(
        *consents_df.columns, reasons.alias("reasons")
    )
    with store.commit("consent-load") as commit:
        commit.sift(changes_df, CONSENTS, REWRITTEN, (APPEND, REPLACE))
