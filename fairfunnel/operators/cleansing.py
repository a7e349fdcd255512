"""Quarantine invalid events and repair the product attributes of the rest."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from fairfunnel.functions.formats import (
    CATEGORY_PATH,
    category_or_unmapped,
    matches_fully,
)
from fairfunnel.functions.validation import (
    event_validation_rules,
    holds,
    rejection_reasons,
)
from fairfunnel.operators.taxonomy import build_canonical_paths
from fairfunnel.plans.ranking import most_frequent_per_key
from fairfunnel.plans.skew import MAX_BROADCAST_KEYS, skew_join
from fairfunnel.policy import UNMAPPED
from fairfunnel.sources.scratch import materialize

# Output tables of the quarantine step.
ACCEPTED = "accepted_events"
REJECTED = "rejected_events"


def _with_free_tier(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``free_tier``. Broadcast the free products if there are few; otherwise join only zero-price events."""
    free_products = catalogue.filter(col("free_tier")).select("product_id", "free_tier")
    if free_products.count() <= MAX_BROADCAST_KEYS:
        return events.join(broadcast(free_products), "product_id", "left")
    is_zero_price = col("price").eqNullSafe(0)
    zero_price_events = skew_join(
        events.filter(is_zero_price), free_products, ["product_id"]
    )
    return zero_price_events.unionByName(
        events.filter(~is_zero_price), allowMissingColumns=True
    )


def validate_events(
    events: DataFrame, as_of: datetime, catalogue: DataFrame | None = None
) -> DataFrame:
    """Add ``reasons``: the validation rules each event fails, or an empty string if it is valid.

    If a catalogue is given, a price of 0 is also rejected unless the product is marked as free.
    """
    df, rules = events, event_validation_rules(as_of)
    if catalogue is not None:
        df = _with_free_tier(events, catalogue)
        rules["zero_price"] = ~holds(col("price") == 0) | col("free_tier")
    return df.select(*events.columns, rejection_reasons(rules).alias("reasons"))


def union_with_status(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the accepted and rejected events, with ``status`` and ``reasons`` columns."""
    accepted_with_status = accepted.withColumns(
        {"status": lit("accepted"), "reasons": lit("")}
    )
    return accepted_with_status.unionByName(
        rejected.withColumn("status", lit("rejected"))
    )


def backfill_codes(events: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Fill each missing ``category_code`` from the category id, and record the code's ``origin``.

    Each id maps to its most frequent well-formed code in ``categories``, which defaults to
    ``events``. Existing codes are never overwritten, even if malformed.
    """
    grouped = (events if categories is None else categories).groupBy(
        "category_id", "category_code"
    )
    well_formed_code = when(
        matches_fully("category_code", CATEGORY_PATH), col("category_code")
    )
    code_counts = grouped.agg(count("*").alias("n")).withColumn(
        "_usual", well_formed_code
    )
    # Materialize the lookup, or Spark would estimate its size from the source events and choose a shuffle join.
    joined = skew_join(
        events,
        materialize(most_frequent_per_key(code_counts, "category_id", "_usual")),
        ["category_id"],
    )
    origin = when(isnotnull("category_code"), "source").when(
        isnotnull("_usual"), "backfilled"
    )
    return joined.withColumns(
        {
            "category_code": coalesce("category_code", "_usual", lit(UNMAPPED)),
            "origin": origin.otherwise(UNMAPPED),
        }
    ).drop("_usual")


def enrich_with_catalogue(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Replace the product attributes on events with catalogue values, applying brand overrides.

    Events for unknown products are kept, with ``in_catalogue`` false and the unmapped category.
    """
    brand = coalesce("brand_override", "brand")
    product_attributes = catalogue.select(
        "product_id",
        lit(True).alias("in_catalogue"),
        "category_id",
        category_or_unmapped("category_code").alias("category_code"),
        brand.alias("brand"),
        brand.isNull().alias("is_unbranded"),
        "base_price",
    )
    enriched = skew_join(
        events.drop("category_id", "category_code", "brand"),
        product_attributes,
        ["product_id"],
    )
    return enriched.fillna(
        {"in_catalogue": False, "is_unbranded": False, "category_code": UNMAPPED}
    )


def find_uncatalogued_codes(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return event category codes missing from the catalogue's taxonomy, with usage statistics."""
    is_well_formed = matches_fully("category_code", CATEGORY_PATH)
    return (
        skew_join(
            events.filter(isnotnull("category_code")),
            build_canonical_paths(catalogue),
            ["category_code"],
            "left_anti",
        )
        .groupBy("category_code")
        .agg(
            is_well_formed.alias("well_formed"),
            count("*").alias("n_events"),
            count_distinct("product_id").alias("n_products"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
