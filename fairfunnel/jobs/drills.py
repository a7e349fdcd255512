"""Inject known defects or bias into the real event log to verify that the checks and audits detect them."""

from pyspark.sql import DataFrame, SparkSession

from fairfunnel.operators import sampling
from fairfunnel.operators.enrichment import join_locations
from fairfunnel.policy import SEED
from fairfunnel.schemas import ACTION_COLUMNS
from fairfunnel.sources.inputs import InputReader


def append_replays(
    spark: SparkSession, data_dir: str, *, seed: int = sampling.REPLAY_SEED
) -> DataFrame:
    """Append duplicates of exactly 0.5% of the events to test deduplication.

    Returns the original events, followed by the duplicates with ``is_replay`` set.
    """
    return sampling.inject_replays(InputReader(spark, data_dir).events, seed=seed)


def inject_defects(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Inject five defect types at exact rates, each with a flag column, to test the quality checks.

    Removes the category code from 30% of events and the brand from 15%, sets the price to 0 for 0.2%
    and to -1 for 0.05%, and blanks the session for 0.1%. The five samples are independent.
    """
    return sampling.add_defects(InputReader(spark, data_dir).events, seed=seed)


def suppress_conversions(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Relabel a known share of carts and purchases in high-minority areas as views to test the audits.

    Returns each event-location pair with a ``new_event_type``. Where the minority share is at least
    0.60, a purchase becomes a view with probability 0.25 and a cart with probability 0.20.
    """
    inputs = InputReader(spark, data_dir)
    event_locations = join_locations(inputs.events, inputs.locations)
    suppressed = sampling.suppress_steps(
        event_locations.select(*ACTION_COLUMNS, "pct_minority", "tier_index"), seed=seed
    )
    return suppressed.drop("tier_index")


def weighted_exposure_sample(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Resample each event's product with a known bias towards expensive items to test exposure metrics.

    Returns each event-location pair with a product sampled from all priced catalogue products. The
    higher the area's minority share, the more weight is given to high price ranks.
    """
    inputs = InputReader(spark, data_dir)
    event_locations = join_locations(inputs.events, inputs.locations)
    return sampling.resample_products(
        event_locations.select(*ACTION_COLUMNS, "tier_index"), inputs.catalogue, seed
    )
