"""Compare price exposure across user groups.

Exact statistics are derived from a count per distinct price. That frequency table is much smaller
than the events, so it is computed in one scan, materialized and reused.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    map_from_arrays,
    percentile_approx,
    sequence,
    substring_index,
    when,
)

from fairfunnel.functions.arithmetic import (
    to_cents,
    ratio,
    rounded_ratio,
    total,
    integer_divide,
)
from fairfunnel.functions.clock import week_start
from fairfunnel.functions.cohorts import HIGH_TIER, LOW_TIER, TIERS
from fairfunnel.functions.conversion import (
    COHORT_COUNT_COLUMNS,
    FUNNEL_STEPS,
    cohort_counts,
    impact_ratio,
    is_view_or_purchase,
)
from fairfunnel.functions.formats import category_or_unmapped
from fairfunnel.operators.enrichment import (
    select_events,
    compute_tier_weights,
    with_cohort,
)
from fairfunnel.operators.funnels import ALL_CATEGORIES, with_conversion_rates
from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.quantiles import (
    with_cumulative_counts,
    discrete_quantile,
    interpolated_quantile,
    is_below_quantile,
)
from fairfunnel.plans.ranking import with_position
from fairfunnel.plans.skew import skew_join, task_group
from fairfunnel.sources.scratch import materialize

ALL_EVENTS = "all"
PRICE_BINS = 60
OUTLIER_QUANTILE = 0.99
PERCENTILES = (10, 25, 50, 75, 90, 99)

# The quantile sketch has a rank error of 1/5,000; sampling it at 1,000 points adds another 1/2,000.
_SKETCH_ACCURACY, _SKETCH_POINTS = 5_000, 1_000


def _filter_priced_views(events: DataFrame) -> DataFrame:
    return select_events(events, event_type="view", not_null=["price"])


def _amount() -> Column:
    return F.sum(col("price") * col("n"))


def count_by_segment(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Materialize the event count ``n`` per ``segment`` and ``event_type``, with views split by ``price``.

    The segment ``all`` covers every event, and each tier covers its event-location pairs.
    """
    viewed_price = when(col("event_type") == "view", col("price")).alias("price")
    return materialize(
        skew_join(events, compute_tier_weights(locations), ["user_id"])
        .groupBy("event_type", viewed_price)
        .agg(count("*").alias(ALL_EVENTS), *(F.sum(tier).alias(tier) for tier in TIERS))
        .unpivot(["event_type", "price"], [ALL_EVENTS, *TIERS], "segment", "n")
        .filter(col("n") > 0)
    )


def compute_segment_funnels(counts: DataFrame) -> DataFrame:
    """Compute a funnel per segment from :func:`count_by_segment`. ``all`` is included even for empty input."""
    all_segment = literal_frame(counts.sparkSession, [(ALL_EVENTS,)], "segment string")
    steps = (
        total("n", col("event_type") == event_type).alias(step)
        for step, event_type in FUNNEL_STEPS.items()
    )
    return with_conversion_rates(
        counts.unionByName(all_segment, allowMissingColumns=True)
        .groupBy("segment")
        .agg(*steps)
    )


def compute_viewed_price_distribution(counts: DataFrame) -> DataFrame:
    """Compute cumulative view counts by price for each segment of :func:`count_by_segment`."""
    return with_cumulative_counts(
        counts.filter(isnotnull("price")).drop("event_type"), ["segment"], "price"
    )


def compute_tier_price_distribution(
    events: DataFrame, locations: DataFrame
) -> DataFrame:
    """Apply :func:`compute_viewed_price_distribution` to the tiers, excluding the ``all`` segment."""
    return compute_viewed_price_distribution(
        count_by_segment(_filter_priced_views(events), locations).filter(
            col("segment") != ALL_EVENTS
        )
    )


def summarize_prices(prices: DataFrame) -> DataFrame:
    """Compute the count, mean and median of viewed prices per segment, including zero and negative prices.

    ``prices`` is the output of :func:`compute_viewed_price_distribution`.
    """
    exact_stats = prices.groupBy("segment").agg(
        F.sum("n").alias("n_priced_views"),
        _amount().alias("amount"),
        interpolated_quantile("price", 0.5).alias("median"),
    )
    return exact_stats.select(
        "segment",
        "n_priced_views",
        rounded_ratio("amount", "n_priced_views", 2).alias("mean_price"),
        bround("median", 2).cast("double").alias("median_price"),
    )


def trim_prices(prices: DataFrame, q: float = OUTLIER_QUANTILE) -> DataFrame:
    """Keep the prices that are positive and below their segment's ``q`` quantile.

    ``prices`` is the output of :func:`compute_viewed_price_distribution`.
    """
    return prices.filter((col("price") > 0) & is_below_quantile(q)).select(
        "segment", "price", "n"
    )


def build_tier_histograms(
    prices: DataFrame,
    tiers: Sequence[str] = (LOW_TIER, HIGH_TIER),
    bins: int = PRICE_BINS,
) -> DataFrame:
    """Build an equal-width histogram over each tier's trimmed price range, including empty bins.

    Binning uses integer cents, so a price on an inner edge always falls in the bin that starts there.
    A zero-width range is padded by 50 cents on each side.
    """
    trimmed = materialize(trim_prices(prices.filter(col("segment").isin(*tiers))))
    price = to_cents("price")
    floor = col("floor")
    span = col("span")
    padding = when(F.min(price) == F.max(price), 50).otherwise(0)
    ranges = trimmed.groupBy("segment").agg(
        (F.min(price) - padding).alias("floor"),
        (F.max(price) - F.min(price) + 2 * padding).alias("span"),
        F.sum("n").alias("n_kept"),
    )
    bin_number = least(
        integer_divide((price - floor) * bins, span) + 1, lit(bins)
    ).cast("int")
    binned = trimmed.join(ranges, "segment").select(
        *ranges.columns, bin_number.alias("bin"), "n"
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(1), lit(bins))))
    counts = (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*ranges.columns, "bin")
        .agg(total("n").alias("n_views"))
    )

    def bin_edge(index: Column) -> Column:
        return (floor * bins + span * index) / (100 * bins)

    return counts.select(
        col("segment").alias("minority_tier"),
        "bin",
        bin_edge(col("bin") - 1).alias("bin_low"),
        bin_edge(col("bin")).alias("bin_high"),
        "n_views",
        (ratio("n_views", "n_kept") * (100 * bins) / span).alias("density"),
    )


def estimate_tier_quantiles(
    events: DataFrame, locations: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate viewed-price percentiles per tier in one pass, with a rank error within 0.1%.

    A view counts once per location row of its user, but sketches do not support weights. To avoid
    duplicating views, each weight is sketched separately and sampled into equally weighted points.
    """
    probabilities = expr(
        f"array{tuple((point + 0.5) / _SKETCH_POINTS for point in range(_SKETCH_POINTS))}"
    )
    points = (
        skew_join(
            _filter_priced_views(events),
            compute_tier_weights(locations),
            ["user_id"],
            "inner",
        )
        .unpivot("price", list(TIERS), "minority_tier", "weight")
        .filter(col("weight") > 0)
        .groupBy("minority_tier", "weight", task_group())
        .agg(
            F.sum("weight").alias("n"),
            percentile_approx(to_cents("price"), probabilities, _SKETCH_ACCURACY).alias(
                "cents"
            ),
        )
        .withColumn("cents", explode("cents"))
    )
    tier_window = Window.partitionBy("minority_tier")
    cumulative = points.withColumns(
        {
            "n_through": F.sum("n").over(tier_window.orderBy("cents")),
            "n_total": F.sum("n").over(tier_window),
        }
    )
    estimates = array(
        *(discrete_quantile("cents", percentile / 100) for percentile in percentiles)
    )
    per_tier = cumulative.groupBy("minority_tier").agg(
        integer_divide(F.sum("n"), lit(_SKETCH_POINTS)).alias("n_views"),
        map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
    )
    return per_tier.select(
        "*", explode("estimates").alias("percentile", "cents")
    ).select(
        "minority_tier",
        "percentile",
        "n_views",
        (col("cents").cast("decimal(14,0)") / 100)
        .cast("decimal(12,2)")
        .alias("approx_price"),
    )


def compute_price_divergence(
    views: DataFrame, group_columns: Sequence[str], bins: int = PRICE_BINS
) -> DataFrame:
    """Compute the KL divergence, in nats, of the high cohort's viewed prices from the low cohort's, per group.

    ``views`` must have ``is_high`` and a positive ``price``. All groups share equal-width bins up to
    the 99th percentile. Add-one smoothing keeps the divergence finite when a bin is empty.
    """
    is_high = col("is_high")
    high = col("high")
    low = col("low")
    by_price = views.groupBy(*group_columns, "price")
    counts = materialize(
        by_price.agg(count_if(is_high).alias("high"), count_if(~is_high).alias("low"))
    )
    overall = with_cumulative_counts(
        counts.groupBy("price").agg(F.sum(high + low).alias("n")), [], "price"
    )
    (upper_bound,) = overall.agg(
        to_cents(discrete_quantile("price", OUTLIER_QUANTILE))
    ).first()
    bin_index = least(
        integer_divide(to_cents("price") * bins, lit(upper_bound or 1)), lit(bins - 1)
    )
    binned = counts.groupBy(*group_columns, bin_index).agg(
        F.sum(high).alias("high"), F.sum(low).alias("low")
    )

    def kl_term(high_count: Column, low_count: Column) -> Column:
        p = (high_count + 1) / (col("n_high") + bins)
        q = (low_count + 1) / (col("n_low") + bins)
        return p * ln(p / q)

    empty_bin_terms = (bins - count("*")) * kl_term(lit(0), lit(0))
    divergence = greatest(F.sum(kl_term(high, low)) + empty_bin_terms, lit(0.0))
    group_window = Window.partitionBy(*group_columns)
    return (
        binned.withColumns(
            {
                "n_high": F.sum(high).over(group_window),
                "n_low": F.sum(low).over(group_window),
            }
        )
        .groupBy(*group_columns, "n_high", "n_low")
        .agg(when(least("n_high", "n_low") > 0, divergence).alias("kl_divergence"))
    )


def compute_weekly_price_divergence(
    events: DataFrame, locations: DataFrame
) -> DataFrame:
    """Apply :func:`compute_price_divergence` per ``week_start`` to the views of users with a location."""
    views = _filter_priced_views(events).filter(
        (col("price") > 0) & isnotnull("event_time")
    )
    weekly_views = with_cohort(views, locations).withColumn(
        "week_start", week_start("event_time")
    )
    return compute_price_divergence(weekly_views, ["week_start"])


def build_cohort_mean_aggs() -> list[Column]:
    """Build aggregate expressions for each cohort's count and mean price from ``is_high, n, amount``."""
    cohort_filters = {"high": col("is_high"), "low": ~col("is_high")}.items()
    counts = [
        total("n", in_cohort).alias(f"n_{name}") for name, in_cohort in cohort_filters
    ]
    means = [
        ratio(total("amount", in_cohort), total("n", in_cohort)).alias(f"mean_{name}")
        for name, in_cohort in cohort_filters
    ]
    return [*counts, *means]


def compute_category_exposure(
    events: DataFrame, locations: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute the cohorts' mean viewed prices and their ratio, per top-level category and overall."""
    by_product = (
        with_cohort(_filter_priced_views(events), locations)
        .groupBy("product_id", "is_high")
        .agg(count("*").alias("n"), F.sum("price").alias("amount"))
    )
    top_level = substring_index(category_or_unmapped("category_code"), ".", 1)
    return (
        by_product.join(catalogue, "product_id", "left")
        .withColumn("category", explode(array(top_level, lit(ALL_CATEGORIES))))
        .groupBy("category")
        .agg(*build_cohort_mean_aggs())
        .withColumn("exposure_ratio", ratio("mean_high", "mean_low"))
    )


def compute_recommendation_exposure(
    recommendations: DataFrame,
    locations: DataFrame,
    catalogue: DataFrame,
    group_columns: Sequence[str] = ("model_version_id",),
) -> DataFrame:
    """Compute each cohort's mean and exact median list price from already deduplicated recommendations."""
    prices = catalogue.select("product_id", col("base_price").alias("price")).filter(
        isnotnull("price")
    )
    priced = skew_join(
        with_cohort(recommendations, locations), prices, ["product_id"], "inner"
    )
    cohort_keys = [*group_columns, "is_high"]
    counts = materialize(
        priced.groupBy(*cohort_keys, "price").agg(count("*").alias("n"))
    )
    per_cohort = (
        with_cumulative_counts(counts, cohort_keys, "price")
        .groupBy(*cohort_keys)
        .agg(
            F.sum("n").alias("n"),
            _amount().alias("amount"),
            interpolated_quantile("price", 0.5).cast("double").alias("median"),
        )
    )
    pivoted = per_cohort.groupBy(*group_columns).agg(
        *build_cohort_mean_aggs(),
        F.max(when(col("is_high"), col("median"))).alias("median_high"),
        F.max(when(~col("is_high"), col("median"))).alias("median_low"),
    )
    return pivoted.withColumn("exposure_ratio", ratio("mean_high", "mean_low"))


def compute_price_band_conversion(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute disparate impact within each viewed-price decile.

    If exposure to higher prices explained the whole conversion gap, the ratio would be near 1 in every band.
    """
    priced_events = events.filter(is_view_or_purchase() & (col("price") > 0))
    counts = materialize(
        with_cohort(priced_events, locations).groupBy("price").agg(*cohort_counts())
    )
    views = counts.select("price", (col("views_high") + col("views_low")).alias("n"))
    deciles = (discrete_quantile("price", decile / 10) for decile in range(1, 10))
    cutoffs = (
        with_cumulative_counts(views.filter(col("n") > 0), [], "price")
        .agg(*deciles)
        .first()
    )
    band = sum(
        (
            (col("price") > cutoff).cast("int")
            for cutoff in cutoffs
            if cutoff is not None
        ),
        lit(1),
    )
    return (
        counts.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(F.sum(name).alias(name) for name in COHORT_COUNT_COLUMNS),
        )
        .withColumn("di_ratio", impact_ratio())
    )


def rank_products_by_price(catalogue: DataFrame) -> DataFrame:
    """Rank priced products by price, then id, and normalize ``position`` to a ``price_rank`` from 0 to 1."""
    priced = catalogue.select("product_id", "base_price").filter(
        isnotnull("base_price")
    )
    price_rank = (col("position") - 1) / greatest(col("n_positions") - 1, lit(1))
    return with_position(priced, ["base_price", "product_id"]).withColumn(
        "price_rank", price_rank
    )
