"""Row validation rules and rejection reasons for warehouse loads."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from fairfunnel.functions.clock import timestamp_literal
from fairfunnel.functions.formats import UUID, matches_fully
from fairfunnel.policy import CLOCK_TOLERANCE, EVENT_TYPES


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def rejection_reasons(rules: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the failed rules, or an empty string if all pass."""
    failures = (when(~holds(rules[reason]), reason) for reason in sorted(rules))
    return concat_ws(",", *failures)


def event_validation_rules(as_of: datetime) -> dict[str, Column]:
    """Return the rules a raw event must pass to be loaded into the fact table, keyed by rejection reason."""
    event_time = col("event_time")
    price = col("price")
    return {
        "missing_field": all_not_null("event_time", "user_id", "product_id", "price"),
        "negative_price": price.isNull() | (price >= 0),
        "future_time": event_time.isNull()
        | (event_time <= timestamp_literal(as_of + CLOCK_TOLERANCE)),
        "bad_type": col("event_type").isin(*EVENT_TYPES),
        "bad_session": matches_fully("user_session", UUID),
    }
