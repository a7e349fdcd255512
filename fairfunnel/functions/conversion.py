"""Aggregates that count funnel steps, and the disparate-impact ratio computed from them."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

from fairfunnel.functions.arithmetic import ratio, total

# Maps each funnel step's count column to its event type.
FUNNEL_STEPS = {"views": "view", "carts": "cart", "purchases": "purchase"}
COHORT_COUNT_COLUMNS = ("views_high", "purchases_high", "views_low", "purchases_low")


def funnel_step_counts(event_type_col: str = "event_type") -> list[Column]:
    """Count the ``views``, ``carts`` and ``purchases`` in a group of events."""
    return [
        count_if(col(event_type_col) == event_type).alias(name)
        for name, event_type in FUNNEL_STEPS.items()
    ]


def is_view_or_purchase(event_type_col: str = "event_type") -> Column:
    """Check whether an event contributes to the view-to-purchase rate."""
    return col(event_type_col).isin("view", "purchase")


def cohort_sums(views: Column, purchases: Column) -> list[Column]:
    """Sum views and purchases for the high and low cohorts, as flagged by ``is_high``."""
    is_high = col("is_high")
    sums = [
        total(amount, in_cohort)
        for in_cohort in (is_high, ~is_high)
        for amount in (views, purchases)
    ]
    return [
        amount.alias(name)
        for amount, name in zip(sums, COHORT_COUNT_COLUMNS, strict=True)
    ]


def cohort_counts(event_type_col: str = "event_type") -> list[Column]:
    """Count view and purchase events for the high and low cohorts, as flagged by ``is_high``."""
    event_type = col(event_type_col)
    return cohort_sums(
        (event_type == "view").cast("bigint"), (event_type == "purchase").cast("bigint")
    )


def rate_ratio(
    successes_high: str, trials_high: str, successes_low: str, trials_low: str
) -> Column:
    """Return the high cohort's rate divided by the low cohort's, or null if any denominator is zero.

    Uses a single division so that a ratio exactly at a threshold also compares equal to it in floating point.
    """
    numerator = col(successes_high).cast("double") * col(trials_low)
    denominator = col(trials_high).cast("double") * col(successes_low)
    return when(col(trials_low) > 0, ratio(numerator, denominator))


def impact_ratio() -> Column:
    """Compute the view-to-purchase disparate-impact ratio from the four cohort counts."""
    return rate_ratio("purchases_high", "views_high", "purchases_low", "views_low")
