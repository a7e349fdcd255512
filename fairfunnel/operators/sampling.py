"""Deterministic sampling, and injection of known defects into real events to verify that checks detect them.

The same rows and seed give the same result regardless of row order, partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    floor,
    isnotnull,
    least,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from fairfunnel.operators.exposure import rank_products_by_price
from fairfunnel.plans.draws import (
    flag_exact_samples,
    sample_exact,
    uniform,
    with_sampling_keys,
)
from fairfunnel.plans.ranking import with_position
from fairfunnel.plans.skew import skew_join
from fairfunnel.policy import SEED


@dataclass(frozen=True)
class Defect:
    """A defect that overwrites ``column`` with ``value`` in a ``share`` of the rows, marked by the ``flag`` column."""

    flag: str
    share: float
    column: str
    value: object


# Default defects. If two affect the same column of a row, the later one takes precedence.
DEFECTS = (
    Defect("hit_category", 0.30, "category_code", None),
    Defect("hit_brand", 0.15, "brand", None),
    Defect("hit_zero", 0.002, "price", 0),
    Defect("hit_negative", 0.0005, "price", -1),
    Defect("hit_session", 0.001, "user_session", ""),
)
REPLAY_SHARE, REPLAY_SEED = 0.005, 7

# Default biases: the probability that a top-tier funnel step is downgraded to a view, and the exponential price tilt.
SUPPRESSION_RATES = {"purchase": 0.25, "cart": 0.20}
SUPPRESSED_TIER = 2
TILT_STRENGTH = 1.6
TILT_BASE = 0.15
TILT_PER_TIER = 0.35


def compute_sample_size(n_rows: int, share: float) -> int:
    """Return ``n_rows * share`` rounded down, without floating-point error."""
    return math.floor(n_rows * Fraction(str(share)))


def inject_replays(
    events: DataFrame, share: float = REPLAY_SHARE, seed: int = REPLAY_SEED
) -> DataFrame:
    """Return all events, plus duplicates of an exact share of them flagged ``is_replay``."""
    n_rows = events.count()
    replays = sample_exact(events, n_rows, compute_sample_size(n_rows, share), seed)
    originals = events.withColumn("is_replay", lit(False))
    return originals.unionByName(replays.withColumn("is_replay", lit(True)))


def add_defects(
    events: DataFrame, defects: Sequence[Defect] = DEFECTS, seed: int = SEED
) -> DataFrame:
    """Inject each defect into an exact, independently sampled share of the events."""
    n_rows = events.count()
    corrupted = flag_exact_samples(
        events,
        n_rows,
        {defect.flag: compute_sample_size(n_rows, defect.share) for defect in defects},
        seed,
    )
    for defect in defects:
        value = lit(defect.value).cast(events.schema[defect.column].dataType)
        corrupted_col = when(col(defect.flag), value).otherwise(col(defect.column))
        corrupted = corrupted.withColumn(defect.column, corrupted_col)
    return corrupted


def assign_areas(users: DataFrame, areas: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign each ``user_id`` a uniformly sampled row of ``areas``, independently of the other users."""
    indexed_areas = with_position(areas, areas.columns).drop("n_positions")
    area_position = pmod(xxhash64(lit(seed), "user_id"), lit(max(areas.count(), 1))) + 1
    return skew_join(
        users.withColumn("position", area_position), indexed_areas, ["position"]
    ).drop("position")


def suppress_steps(
    pairs: DataFrame, rates: Mapping[str, float] = SUPPRESSION_RATES, seed: int = SEED
) -> DataFrame:
    """Add ``new_event_type``, in which a sample of top-tier carts and purchases is downgraded to views.

    Only the few eligible rows need a random number, so the rest are not shuffled.
    """
    event_type = col("event_type")
    probability = coalesce(
        *(when(event_type == step, rate) for step, rate in rates.items())
    )
    is_eligible = (
        col("tier_index").eqNullSafe(SUPPRESSED_TIER) & probability.isNotNull()
    )
    new_event_type = when(uniform(seed, "suppress") < probability, "view").otherwise(
        event_type
    )
    eligible_rows = with_sampling_keys(pairs.filter(is_eligible)).select(
        *pairs.columns, new_event_type.alias("new_event_type")
    )
    return (
        pairs.filter(~is_eligible)
        .withColumn("new_event_type", event_type)
        .unionByName(eligible_rows)
    )


def resample_products(
    pairs: DataFrame, catalogue: DataFrame, seed: int = SEED
) -> DataFrame:
    """Sample a product for each row, with a bias towards expensive products that grows with ``tier_index``.

    A product's weight is ``exp(tilt * price_rank)``. Ranks are evenly spaced, so the weights form
    a geometric series whose CDF can be inverted in closed form: each row computes its sampled
    position and looks up the product with an equi-join.
    """
    ranked_products = rank_products_by_price(catalogue).select(
        "position",
        col("product_id").alias("drawn_product_id"),
        col("base_price").alias("drawn_price"),
    )
    n_products = catalogue.filter(isnotnull("base_price")).count()
    tilt = TILT_STRENGTH * (TILT_BASE + TILT_PER_TIER * col("tier_index"))
    growth_rate = tilt / max(n_products - 1, 1)
    sampled_position = (
        floor(
            log1p(uniform(seed, "product") * expm1(growth_rate * n_products))
            / growth_rate
        )
        + 1
    )
    pairs_with_position = with_sampling_keys(
        pairs.filter(isnotnull("tier_index"))
    ).select(*pairs.columns, least(sampled_position, lit(n_products)).alias("position"))
    return skew_join(pairs_with_position, ranked_products, ["position"]).drop(
        "position"
    )
