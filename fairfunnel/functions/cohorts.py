"""Three schemes for bucketing areas by minority share.

Their boundaries differ intentionally: 0.30 is in the low tier but has index 1, and 0.60 is in
the middle tier but has index 2 and belongs to the high cohort.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from fairfunnel.functions import ColumnOrName, as_column

# Reporting tier labels and bin edges, tier index bin edges, and the high/low cohort threshold.
TIERS = LOW_TIER, MID_TIER, HIGH_TIER = ("low(<30%)", "mid(30-60%)", "high(>60%)")
TIER_EDGES = (-0.01, 0.30, 0.60, 1.01)
INDEX_EDGES = (0.30, 0.60)
COHORT_THRESHOLD = 0.5


def minority_tier(
    share: ColumnOrName,
    edges: Sequence[float] = TIER_EDGES,
    labels: Sequence[str] = TIERS,
) -> Column:
    """Return the label of the right-closed bin containing the share, or null if it is out of range."""
    share = as_column(share)
    bins = zip(pairwise(edges), labels, strict=True)
    return coalesce(
        *(when((share > low) & (share <= high), label) for (low, high), label in bins)
    )


def tier_index(share: ColumnOrName, edges: Sequence[float] = INDEX_EDGES) -> Column:
    """Return the left-closed bin index (the number of edges at or below the share), or null for a null share."""
    return sum((as_column(share) >= edge).cast("int") for edge in edges)


def in_high_cohort(share: ColumnOrName, threshold: float = COHORT_THRESHOLD) -> Column:
    """Check whether the share exceeds the threshold. A null share falls in the low cohort."""
    return coalesce(as_column(share) > threshold, lit(False))
