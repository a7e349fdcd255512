"""Business constants shared across jobs."""

from datetime import UTC, datetime, timedelta

# Default timestamp that jobs treat as "now". It is pinned so that reruns are
# reproducible; scheduled runs pass their own.
AS_OF = datetime(2025, 1, 13, tzinfo=UTC)

# Maximum clock skew: how far a device clock may run ahead before its events are rejected.
CLOCK_TOLERANCE = timedelta(minutes=5)

# Events that take longer than this to reach the collector are considered late-arriving.
LATENESS = timedelta(minutes=10)

# Repeated events less than NEAR_DUPLICATE_SECONDS apart are reported; those within DEBOUNCE_SECONDS are removed.
NEAR_DUPLICATE_SECONDS = 1
DEBOUNCE_SECONDS = 2

# Approximate input size per micro-batch when a stream processes a backlog.
MAX_BATCH_BYTES = 256 << 30

# The event types that the warehouse accepts.
EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")

# Minimum acceptable disparate-impact ratios: the four-fifths rule, and the stricter deployment threshold.
FOUR_FIFTHS = 0.80
DEPLOYMENT_THRESHOLD = 0.85

# Maximum length of a recommendation list.
MAX_RANK = 200

# Feature names that must never be passed to a recommender.
GEOGRAPHIC_FEATURES = (
    "zip",
    "zip5",
    "zip_code",
    "city",
    "state",
    "lat",
    "lng",
    "longitude",
    "latitude",
    "region_id",
    "neighborhood",
)

# Any other feature with this prefix is treated as derived from the ZIP code.
GEOGRAPHIC_PREFIX = "zip"

# Allowed dimensions and severities for data quality rules. Severities are ordered from most to least severe.
QUALITY_DIMENSIONS = (
    "Completeness",
    "Uniqueness",
    "Idempotency",
    "Validity",
    "Consistency",
    "Accuracy",
    "Timeliness",
    "Fairness",
)
SEVERITIES = ("Critical", "High", "Medium", "Low")

# Fallback category for products without a valid category code.
UNMAPPED = "unmapped"

SEED = 42


def is_geographic_name(feature_name: str) -> bool:
    """Check whether a name, given as a Python string rather than a column, is a prohibited geographic feature."""
    name = feature_name.lower()
    return name in GEOGRAPHIC_FEATURES or name.startswith(GEOGRAPHIC_PREFIX)
