"""Constraints, column lineage and views of the normalised model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairfunnel.functions.clock import timestamp_literal
from fairfunnel.functions.formats import EMAIL, ZIP5, is_banned_feature, matches_fully
from fairfunnel.functions.validation import all_not_null
from fairfunnel.operators.constraints import (
    UNIQUE,
    CheckConstraints,
    ForeignKey,
    UniqueKey,
    Tables,
    count_violations,
)
from fairfunnel.operators.facts import FACT_COLUMNS, with_demographics
from fairfunnel.operators.funnels import compute_user_funnels
from fairfunnel.operators.provenance import LIST_KEY
from fairfunnel.plans.frames import literal_frame
from fairfunnel.policy import (
    CLOCK_TOLERANCE,
    EVENT_TYPES,
    MAX_RANK,
    QUALITY_DIMENSIONS,
    SEVERITIES,
)
from fairfunnel.sources.store import Store

# The tables that a migration builds from the event log and its side inputs.
CORE_MODEL = (
    *("dim_zip", "ref_census_acs", "user", "user_pii", "user_address"),
    *("dim_brand", "dim_category", "product", "product_price_history"),
    *("dim_event_type", "dim_session", "fact_event"),
)

KEYS = (
    UniqueKey("dim_zip", ["zip5"]),
    UniqueKey("ref_census_acs", ["zip5", "year"]),
    UniqueKey("dim_brand", ["brand_id"]),
    UniqueKey("dim_brand", ["brand_name"], UNIQUE),
    UniqueKey("dim_category", ["category_id"]),
    UniqueKey("dim_category", ["full_path"], UNIQUE),
    UniqueKey("dim_event_type", ["event_type_code"]),
    UniqueKey("user", ["user_id"]),
    UniqueKey("user", ["email_hash"], UNIQUE),
    UniqueKey("user_pii", ["user_id"]),
    UniqueKey("user_address", ["address_id"]),
    UniqueKey("user_address", ["user_id", "valid_from"], UNIQUE),
    UniqueKey("product", ["product_id"]),
    UniqueKey("product", ["sku"], UNIQUE),
    UniqueKey("product_price_history", ["product_id", "valid_from"]),
    UniqueKey("dim_session", ["session_uuid"]),
    UniqueKey("fact_event", ["event_id"]),
    UniqueKey("fact_event", ["event_hash"], UNIQUE),
    UniqueKey("dim_model_version", ["model_version_id"]),
    UniqueKey("dim_model_version", ["version_string"], UNIQUE),
    UniqueKey("recommendation_event", ["rec_id"]),
    UniqueKey("ml_feature_snapshot", ["snapshot_id"]),
    UniqueKey("consent_event", ["consent_id"]),
    UniqueKey("dq_rule", ["name"]),
    UniqueKey("dq_violation", ["violation_id"]),
    UniqueKey("fairness_metric", ["metric_id"]),
    UniqueKey("audit_log", ["event_id"]),
    UniqueKey("data_lineage", ["lineage_id"]),
)

FOREIGN_KEYS = (
    ForeignKey("ref_census_acs", "zip5", "dim_zip"),
    ForeignKey("dim_category", "parent_id", "dim_category", "category_id"),
    ForeignKey("user", "current_address_id", "user_address", "address_id"),
    ForeignKey("user_pii", "user_id", "user"),
    ForeignKey("user_address", "user_id", "user"),
    ForeignKey("user_address", "zip5", "dim_zip"),
    ForeignKey("product", "brand_id", "dim_brand"),
    ForeignKey("product", "category_id", "dim_category"),
    ForeignKey("product_price_history", "product_id", "product"),
    ForeignKey("dim_session", "user_id", "user"),
    ForeignKey("fact_event", "event_type_code", "dim_event_type"),
    ForeignKey("fact_event", "user_id", "user"),
    ForeignKey("fact_event", "session_uuid", "dim_session"),
    ForeignKey("fact_event", "product_id", "product"),
    ForeignKey("recommendation_event", "user_id", "user"),
    ForeignKey("recommendation_event", "session_uuid", "dim_session"),
    ForeignKey("recommendation_event", "product_id", "product"),
    ForeignKey("recommendation_event", "model_version_id", "dim_model_version"),
    ForeignKey("ml_feature_snapshot", "rec_id", "recommendation_event"),
    ForeignKey("dq_violation", "rule_name", "dq_rule", "name"),
)

# Column lineage: (target table, transform, source table) -> {target column: space-separated source columns}.
_EVENT_KEY = "event_time user_session product_id event_type"
LINEAGE = {
    ("dim_zip", "zip_codes", "zip_reference"): {
        "zip5": "zip",
        "city": "city",
        "state_code": "state_code",
    },
    ("ref_census_acs", "census_profile", "api_responses"): {
        "zip5": "body",
        "year": "data_year",
        "total_pop": "body",
        "median_hh_income": "body",
        "pct_white": "body",
        "pct_black": "body",
        "pct_hispanic": "body",
    },
    ("dim_brand", "brands", "ecommerce_events"): {
        "brand_id": "brand",
        "brand_name": "brand",
    },
    ("dim_category", "categories", "ecommerce_events"): {
        "category_id": "category_code",
        "parent_id": "category_code",
        "name": "category_code",
        "level": "category_code",
        "full_path": "category_code",
        "source_category_id": "category_id",
    },
    ("product", "products", "ecommerce_events"): {
        "product_id": "product_id",
        "brand_id": "brand",
        "category_id": "category_code",
        "is_unbranded": "brand",
    },
    ("product", "screen_skus", "product_catalogue"): {"sku": "sku"},
    ("product_price_history", "with_list_price", "product_catalogue"): {
        "list_price": "base_price"
    },
    ("product_price_history", "price_history", "ecommerce_events"): {
        "product_id": "product_id",
        "price": "price",
        "valid_from": "event_time",
        "valid_to": "event_time",
    },
    ("user", "distinct_users", "ecommerce_events"): {"user_id": "user_id"},
    ("user", "distinct_users", "user_location"): {"user_id": "user_id"},
    ("user", "users", "account_changes"): {
        "user_id": "user_id",
        "email_hash": "email",
        "signup_date": "changed_at",
        "current_address_id": "zip changed_at",
    },
    ("user_pii", "personal_data", "account_changes"): {
        "user_id": "user_id",
        "email": "email",
        "full_name": "full_name",
        "phone": "phone",
    },
    ("user_address", "address_history", "account_changes"): {
        "address_id": "user_id changed_at",
        "user_id": "user_id",
        "zip5": "zip",
        "valid_from": "changed_at",
        "valid_to": "changed_at",
        "is_current": "changed_at",
    },
    ("user_address", "overlay_homes", "user_location"): {
        "user_id": "user_id",
        "zip5": "zip",
    },
    ("dim_session", "sessions", "ecommerce_events"): {
        "session_uuid": "user_session",
        "user_id": "user_id",
        "started_at": "event_time",
        "last_event_at": "event_time",
        "n_events": _EVENT_KEY,
        "n_users": "user_id",
    },
    ("fact_event", "keyed_facts", "ecommerce_events"): {
        "event_id": _EVENT_KEY,
        "event_hash": _EVENT_KEY,
        "event_time": "event_time",
        "event_type_code": "event_type",
        "user_id": "user_id",
        "session_uuid": "user_session",
        "product_id": "product_id",
        "price_at_event": "price",
        "received_at": "received_at",
    },
}


def build_checks(as_of: datetime) -> list[CheckConstraints]:
    """Build the NOT NULL and CHECK constraints for each table, excluding primary key constraints."""
    checks_by_table = {
        "dim_zip": {
            "not_null": all_not_null("city", "state_code"),
            "zip5_format": matches_fully("zip5", ZIP5),
        },
        "dim_brand": {"not_null": all_not_null("brand_name")},
        "dim_category": {
            "not_null": all_not_null("name", "level", "full_path"),
            "level_range": col("level").between(1, 5),
        },
        "dim_event_type": {
            "event_type_enum": col("event_type_code").isin(*EVENT_TYPES)
        },
        "user_pii": {"email_format": matches_fully("email", EMAIL)},
        "user_address": {
            "not_null": all_not_null("user_id", "zip5", "valid_from", "is_current")
        },
        "product": {"not_null": all_not_null("category_id", "is_unbranded")},
        "product_price_history": {
            "not_null": all_not_null("price"),
            "price_not_negative": col("price") >= 0,
        },
        "dim_session": {
            "not_null": all_not_null(
                "user_id", "started_at", "last_event_at", "n_events"
            )
        },
        "fact_event": {
            "not_null": all_not_null("event_hash", *FACT_COLUMNS),
            "price_not_negative": col("price_at_event") >= 0,
            "event_not_future": col("event_time")
            <= timestamp_literal(as_of + CLOCK_TOLERANCE),
        },
        "dim_model_version": {
            "not_null": all_not_null("version_string", "deployed_at")
        },
        "recommendation_event": {
            "not_null": all_not_null(*LIST_KEY, "product_id", "rank"),
            "rank_range": col("rank").between(1, MAX_RANK),
            "rec_not_future": col("rec_timestamp") <= timestamp_literal(as_of),
        },
        "ml_feature_snapshot": {
            "not_null": all_not_null("rec_id", "feature_name"),
            "no_geo_features": ~is_banned_feature("feature_name"),
        },
        "consent_event": {
            "not_null": all_not_null("user_id", "consent_type", "granted", "ts")
        },
        "dq_rule": {
            "dimension_enum": col("dimension").isin(*QUALITY_DIMENSIONS),
            "severity_enum": col("severity").isin(*SEVERITIES),
        },
        "fairness_metric": {
            "not_null": all_not_null(
                "model_version_id", "metric_value", "threshold", "passed"
            )
        },
    }
    return [
        CheckConstraints(table, checks) for table, checks in checks_by_table.items()
    ]


def _get_foreign_keys(tables: Tables) -> list[ForeignKey]:
    return [key for key in FOREIGN_KEYS if key.table in tables and key.parent in tables]


def count_dangling_keys(tables: Tables) -> dict[str, int]:
    """Count the missing parent keys for each foreign key between the given tables."""
    return count_violations(_get_foreign_keys(tables), tables)


def count_constraint_violations(tables: Tables, as_of: datetime) -> dict[str, int]:
    """Count the violating rows or keys for each constraint that involves only the given tables."""
    table_constraints = (
        constraint
        for constraint in (*KEYS, *build_checks(as_of))
        if constraint.table in tables
    )
    return count_violations([*table_constraints, *_get_foreign_keys(tables)], tables)


def build_lineage(spark: SparkSession, captured_at: datetime) -> DataFrame:
    """Build the lineage table, with one row per source-to-target column mapping."""
    mappings = [
        (source_table, source_column, target_table, target_column, transform)
        for (target_table, transform, source_table), columns in LINEAGE.items()
        for target_column, source_columns in columns.items()
        for source_column in source_columns.split()
    ]
    lineage = literal_frame(
        spark,
        [
            (lineage_id, *mapping)
            for lineage_id, mapping in enumerate(mappings, start=1)
        ],
        "lineage_id bigint, source_table string, source_column string, "
        "target_table string, target_column string, transform_id string",
    )
    return lineage.withColumn("captured_at", timestamp_literal(captured_at)).coalesce(1)


def build_views(warehouse: Store) -> dict[str, DataFrame]:
    """Build the funnel and demographic views. The demographic view is for audit use only."""
    facts = warehouse.read("fact_event")
    current_addresses = (
        warehouse.read("user_address")
        .filter(col("is_current"))
        .select("user_id", "zip5")
    )
    enriched_facts = with_demographics(
        facts, current_addresses, warehouse.read("ref_census_acs")
    )
    return {
        "v_user_funnel": compute_user_funnels(facts),
        "v_event_with_demographics": enriched_facts.drop(
            "event_hash", "session_uuid", "received_at"
        ),
    }


def register_views(warehouse: Store) -> None:
    """Register a published warehouse's views (see :func:`build_views`) as temporary views in its Spark session."""
    for name, view in build_views(warehouse).items():
        view.createOrReplaceTempView(name)
