"""Explicit schemas for the raw inputs. Readers never use schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
INT = IntegerType()
MONEY = DecimalType(12, 2)
SHARE = DecimalType(4, 3)
TEXT = StringType()
TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Fields reported by the device. The collector adds ``received_at``, which is not part of the event itself.
EVENT_SCHEMA = _build_schema(
    event_time=TIMESTAMP,
    event_type=TEXT,
    product_id=BIGINT,
    category_id=BIGINT,
    category_code=TEXT,
    brand=TEXT,
    price=MONEY,
    user_id=BIGINT,
    user_session=TEXT,
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# Columns that identify a user action: the event without its denormalized product attributes.
ACTION_COLUMNS = ("event_time", "event_type", "product_id", "user_id", "user_session")

# Schema of a user-defined data quality rule.
RULE_SCHEMA = _build_schema(
    name=TEXT,
    dimension=TEXT,
    severity=TEXT,
    sql_test=TEXT,
    threshold=DoubleType(),
    table_name=TEXT,
    row_key=TEXT,
)

TABLES = {
    "ecommerce_events": StructType(
        [*EVENT_SCHEMA, StructField("received_at", TIMESTAMP)]
    ),
    "event_file_lines": _build_schema(file_name=TEXT, line_no=BIGINT, line=TEXT),
    "user_location": _build_schema(
        user_id=BIGINT, zip=TEXT, pct_minority=SHARE, median_income=INT
    ),
    "product_catalogue": _build_schema(
        product_id=BIGINT,
        category_code=TEXT,
        category_id=BIGINT,
        brand=TEXT,
        base_price=MONEY,
        sku=TEXT,
        brand_override=TEXT,
        free_tier=BOOLEAN,
    ),
    "zip_reference": _build_schema(
        zip=TEXT, city=TEXT, state_code=TEXT, median_income=INT, pct_minority=SHARE
    ),
    "api_responses": _build_schema(
        response_id=BIGINT,
        feed=TEXT,
        data_year=INT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=TEXT,
    ),
    "account_changes": _build_schema(
        change_id=BIGINT,
        user_id=BIGINT,
        change_type=TEXT,
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
        email=TEXT,
        full_name=TEXT,
        phone=TEXT,
        zip=TEXT,
    ),
    "recommendation_log": _build_schema(
        rec_id=BIGINT,
        user_id=BIGINT,
        session_uuid=TEXT,
        product_id=BIGINT,
        model_version_id=BIGINT,
        rec_timestamp=TIMESTAMP,
        rank=ShortType(),
        score=FloatType(),
    ),
    "feature_log": _build_schema(
        snapshot_id=BIGINT, rec_id=BIGINT, feature_name=TEXT, feature_value=TEXT
    ),
    "model_versions": _build_schema(
        model_version_id=BIGINT,
        version_string=TEXT,
        deployed_at=TIMESTAMP,
        retired_at=TIMESTAMP,
        notes=TEXT,
    ),
    "model_weights": _build_schema(
        weight_id=BIGINT,
        model_version_id=BIGINT,
        feature_name=TEXT,
        feature_value=TEXT,
        weight=DecimalType(9, 6),
    ),
    "exploration_log": _build_schema(rec_id=BIGINT, noise=DecimalType(9, 6)),
    "consent_log": _build_schema(
        consent_id=BIGINT,
        user_id=BIGINT,
        consent_type=TEXT,
        granted=BOOLEAN,
        ts=TIMESTAMP,
        source=TEXT,
    ),
    "audit_log": _build_schema(
        event_id=BIGINT,
        actor=TEXT,
        action=TEXT,
        object_type=TEXT,
        object_id=TEXT,
        payload=TEXT,
        ts=TIMESTAMP,
    ),
}
