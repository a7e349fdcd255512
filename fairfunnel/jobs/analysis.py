"""Explore the event log: profiles, funnels, volumes and price exposure."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairfunnel import reports
from fairfunnel.functions.cohorts import TIERS
from fairfunnel.operators import enrichment, exposure, funnels, profiling
from fairfunnel.operators.fairness import with_tier_impact
from fairfunnel.plans.frames import run_concurrently, records
from fairfunnel.schemas import ACTION_COLUMNS, EVENT_COLUMNS, TABLES
from fairfunnel.sources.inputs import InputReader
from fairfunnel.sources.store import Commit, Store

_FUNNEL_FIELDS = (
    "views",
    "carts",
    "purchases",
    "view_to_cart",
    "cart_to_purchase",
    "view_to_purchase",
)
_EXPOSURE_FIELDS = ("n_priced_views", "mean_price", "median_price")
_PROFILED_TABLES = ("ecommerce_events", "user_location")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and their distinct users and products."""
    return profiling.summarize_events(InputReader(spark, data_dir).events)


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users in the event log."""
    return enrichment.get_distinct_users(InputReader(spark, data_dir).events)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, cardinality and range of every event and location column.

    Returns one row per column with its null count, exact distinct count and, for numeric columns, the
    minimum, maximum and mean. Intended as a first check on a raw log.
    """
    inputs = InputReader(spark, data_dir)
    return profiling.profile_tables({name: inputs[name] for name in _PROFILED_TABLES})


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every event column, per arrival week and overall.

    Row and null counts are exact, and distinct counts typically within 1%. Unlike ``profile_columns``
    it shuffles only sketches, so it is cheap enough for drift monitoring on a log of any size.
    """
    return profiling.estimate_cardinality(
        InputReader(spark, data_dir).events, EVENT_COLUMNS, "received_at"
    )


def event_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank event types, brands and category codes by frequency.

    Values are compared exactly, so spelling variants appear as separate rare values. ``position``
    starts at 1 for each column, and ties are broken by value.
    """
    return profiling.count_column_values(
        InputReader(spark, data_dir).events, ["event_type", "brand", "category_code"]
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to user locations and add the tier, tier index and cohort.

    An event appears once per matching location row, and unmatched events are dropped. The three labels
    are the minority-share bucketing schemes used by reports, drills and audits.
    """
    inputs = InputReader(spark, data_dir)
    return enrichment.join_locations(
        inputs.events.select(*ACTION_COLUMNS, "price"), inputs.locations
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day, filling missing dates with zero so that outages are visible.

    The series runs in UTC from the earliest event time to the latest, including future timestamps.
    Events with a null timestamp are excluded.
    """
    return funnels.count_daily_events(InputReader(spark, data_dir).events)


def funnel_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, carts and purchases over the whole log, with the conversion rates between them.

    Rates are ratios of raw counts, rounded to four decimals. They ignore event order and can exceed 1.
    """
    return funnels.compute_overall_funnel(InputReader(spark, data_dir).events)


def funnel_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tier funnels and disparate impact to check whether users in high-minority areas convert less.

    An event counts once per location row of its user. ``di_ratio`` is the high tier's reported
    view-to-purchase rate divided by the low tier's, and ``passed`` checks it against the four-fifths rule.
    """
    inputs = InputReader(spark, data_dir)
    return with_tier_impact(funnels.tier_funnels(inputs.events, inputs.locations))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-ordered view, cart and purchase funnel for each session.

    Returns when each step was first reached after the previous step, the last ``stage``, and whether
    anything was removed from the cart. Unlike the count-based funnels, this shows where shoppers drop
    off.
    """
    return funnels.compute_session_funnels(InputReader(spark, data_dir).events)


def _tier_prices(inputs: InputReader) -> DataFrame:
    return exposure.compute_tier_price_distribution(inputs.events, inputs.locations)


def exposure_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and exact median of the prices viewed in each tier.

    This is an early indicator of the recommender steering some areas towards more expensive products.
    The log is not cleaned first, so zero and negative prices are included.
    """
    summary = exposure.summarize_prices(_tier_prices(InputReader(spark, data_dir)))
    return summary.withColumnRenamed("segment", "minority_tier")


def trimmed_view_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by tier and price, excluding non-positive prices and the top percentile.

    This is the distribution underlying ``price_histogram``, exposed for custom binning.
    """
    return exposure.trim_prices(_tier_prices(InputReader(spark, data_dir))).toDF(
        "minority_tier", "price", "n_views"
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the prices viewed in the low and high tiers, with outliers trimmed.

    Each tier keeps its positive prices below its own 99th percentile, in 60 equal-width bins over its
    own range. ``density`` makes tiers of different sizes comparable.
    """
    return exposure.build_tier_histograms(_tier_prices(InputReader(spark, data_dir)))


def exposure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the viewed price per tier in a single pass.

    Each estimate is an observed price with a relative rank error of at most 0.1%. Use this when the
    exact median in ``exposure_by_tier`` is too expensive to compute.
    """
    inputs = InputReader(spark, data_dir)
    return exposure.estimate_tier_quantiles(inputs.events, inputs.locations)


def product_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole catalogue by price on a scale from 0 to 1.

    Ranks are evenly spaced, and ties are broken by product id. Products without a list price
    are excluded.
    """
    ranks = exposure.rank_products_by_price(InputReader(spark, data_dir).catalogue)
    return ranks.select("product_id", "base_price", "price_rank")


def _write_segment_metrics(commit: Commit, inputs: InputReader) -> DataFrame:
    """Write overall and per-tier funnel and price metrics, and their chart data, from a single scan."""
    counts = exposure.count_by_segment(inputs.events, inputs.locations)
    rates = exposure.compute_segment_funnels(counts)
    prices = exposure.compute_viewed_price_distribution(counts)
    metrics = rates.join(exposure.summarize_prices(prices), "segment", "left").fillna(
        {"n_priced_views": 0}
    )
    is_tier = col("segment").isin(*TIERS)
    steps = rates.filter(~is_tier).unpivot(
        [], ["views", "carts", "purchases"], "step", "n_events"
    )
    segments, *_ = run_concurrently(
        inputs.spark,
        lambda: commit.write("segments", with_tier_impact(metrics, "segment")),
        lambda: commit.write_csv(
            "charts/price_histogram", exposure.build_tier_histograms(prices)
        ),
        lambda: commit.write_csv("charts/funnel", steps),
        lambda: commit.write_csv(
            "charts/tier_conversion",
            rates.filter(is_tier).select("segment", "view_to_purchase"),
        ),
    )
    return segments


def _build_metrics_document(segments: list[dict], profile: list[dict]) -> dict:
    by_segment = {row["segment"]: row for row in segments}
    tiers = [by_segment[tier] for tier in TIERS if tier in by_segment]
    overall = by_segment[exposure.ALL_EVENTS]
    n_rows = {row["table_name"]: row.pop("n_rows") for row in profile}
    columns = {(row.pop("table_name"), row["column_name"]): row for row in profile}
    return {
        "overview": {
            "n_events": n_rows["ecommerce_events"],
            "n_users": columns["ecommerce_events", "user_id"]["n_unique"],
            "n_products": columns["ecommerce_events", "product_id"]["n_unique"],
        },
        "profiles": {
            table: {
                "n_rows": n_rows[table],
                "columns": [columns[table, name] for name in TABLES[table].names],
            }
            for table in _PROFILED_TABLES
        },
        "funnel": {name: overall[name] for name in _FUNNEL_FIELDS},
        "exposure": [
            {name: tier[name] for name in ("segment", *_EXPOSURE_FIELDS)}
            for tier in tiers
        ],
        "tier_funnels": [
            {name: tier[name] for name in ("segment", *_FUNNEL_FIELDS)}
            for tier in tiers
        ],
        "di_ratio": overall["di_ratio"],
    }


def eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory data analysis on the raw, uncleaned log.

    Publishes the column profiles, ``metrics.json``, ``summary.md`` and the data for four charts.
    Returns the funnel, viewed prices and disparate-impact result for the whole log and each tier.
    """
    inputs = InputReader(spark, data_dir)
    with Store(spark, out_dir).commit("analysis") as commit:
        segments, profile, _ = run_concurrently(
            spark,
            lambda: _write_segment_metrics(commit, inputs),
            lambda: commit.write("profile", profile_columns(spark, data_dir)),
            lambda: commit.write_csv(
                "charts/daily_volume", funnels.count_daily_events(inputs.events)
            ),
        )
        metrics = _build_metrics_document(records(segments), records(profile))
        commit.write_text("metrics.json", json.dumps(metrics, indent=1))
        commit.write_text("summary.md", reports.render_analysis_summary(metrics))
    return commit.store.read("segments")
