"""Generalise user demographics into k-anonymous equivalence classes for external release.

Each user is a point of minority share and income. Mondrian partitioning recursively splits a box of points near the
median of its widest normalized axis, while both halves keep at least k users (LeFevre, DeWitt and Ramakrishnan, 2006).
Boxes with too many distinct points for one task are split by Spark, all in the same pass. Each smaller box is then
partitioned within a task by the same rule, so the classes do not depend on where the splits ran.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from fairfunnel.functions.arithmetic import ratio, total
from fairfunnel.functions.cohorts import in_high_cohort
from fairfunnel.functions.validation import all_not_null
from fairfunnel.operators.constraints import require_zero_violations
from fairfunnel.plans.frames import union_all
from fairfunnel.plans.quantiles import with_cumulative_counts
from fairfunnel.plans.ranking import with_position
from fairfunnel.plans.skew import skew_join
from fairfunnel.plans.workers import ship_package
from fairfunnel.policy import EVENT_TYPES
from fairfunnel.sources.scratch import materialize

MIN_CLASS_SIZE = 10
POINTS_PER_TASK = 200_000

QUASI_IDENTIFIERS = ("pct_minority", "median_income")
BOUNDS = tuple(
    f"{name}_{suffix}" for name in QUASI_IDENTIFIERS for suffix in ("min", "max")
)

# The quasi-identifiers as integer coordinates.
_AXES = {"x0": "bigint(pct_minority * 1000)", "x1": "bigint(median_income)"}


def partition_box(
    points: np.ndarray, n_users: np.ndarray, axis_ranges: np.ndarray, k: int
) -> np.ndarray:
    """Assign an equivalence class id to each distinct point, normalizing axis widths by ``axis_ranges``."""
    class_ids = np.empty(len(points), np.int64)
    boxes = [np.arange(len(points))]
    while boxes:
        indices = boxes.pop()
        for axis in np.argsort(
            -np.ptp(points[indices], axis=0) / axis_ranges, kind="stable"
        ):
            order = indices[np.argsort(points[indices, axis])]
            cum_users = np.cumsum(n_users[order])
            splits = np.flatnonzero(np.diff(points[order, axis]))
            splits = splits[
                (cum_users[splits] >= k) & (cum_users[-1] - cum_users[splits] >= k)
            ]
            if len(splits):
                boxes += np.split(
                    order,
                    [
                        splits[np.argmin(np.abs(2 * cum_users[splits] - cum_users[-1]))]
                        + 1
                    ],
                )
                break
        else:
            class_ids[indices] = indices.min()
    return class_ids


def _split_boxes_once(
    points: DataFrame, axis_ranges: Mapping[str, int], k: int
) -> DataFrame:
    """Split every box once, using the same rule as :func:`partition_box`. Mark unsplittable boxes as ``final``."""
    grouped = points.unpivot(["box", "n"], list(_AXES), "axis", "value").groupBy(
        "box", "axis", "value"
    )
    cumulative = with_cumulative_counts(
        materialize(grouped.agg(F.sum("n").alias("n"))), ["box", "axis"], "value"
    )
    cum_users = col("n_through")
    n_total = col("n_total")
    imbalance = when(
        least(cum_users, n_total - cum_users) >= k,
        struct(F.abs(2 * cum_users - n_total), "value"),
    )
    axis_range = coalesce(
        *(when(col("axis") == axis, width) for axis, width in axis_ranges.items())
    )
    per_axis = cumulative.groupBy("box", "axis").agg(
        ((F.min("value") - F.max("value")) / axis_range).alias("narrowness"),
        F.min(imbalance)["value"].alias("threshold"),
    )
    splits = (
        per_axis.dropna()
        .groupBy("box")
        .agg(F.min(struct("narrowness", "axis", "threshold")).alias("cut"))
    )
    value = coalesce(*(when(col("cut.axis") == axis, col(axis)) for axis in _AXES))
    child_box = concat_ws(
        "", "box", (value > col("cut.threshold")).cast("int").cast("string")
    )
    return (
        skew_join(points, splits, ["box"])
        .withColumns({"box": child_box, "final": isnull("cut")})
        .drop("cut")
    )


def _assign_equivalence_classes(
    points: DataFrame, k: int, points_per_task: int
) -> DataFrame:
    """Add ``box`` and ``part``, which together identify a point's equivalence class."""
    is_high = in_high_cohort("pct_minority")
    widths = (greatest(F.max(axis) - F.min(axis), lit(1)) for axis in _AXES)
    n_high, n_low, *widths = points.agg(
        total("n", is_high), total("n", ~is_high), *widths
    ).first()
    # Auditors need to distinguish the cohorts, so split by cohort first if both have at least k users.
    initial_box = when(is_high & lit(min(n_high, n_low) >= k), "1").otherwise("0")
    pending = points.filter(lit(n_high + n_low >= k)).withColumns(
        {"box": initial_box, "final": lit(False)}
    )
    small_boxes, final_boxes = [], []
    while True:
        final_boxes.append(
            pending.filter("final").withColumn("part", lit(0).cast("long"))
        )
        pending = pending.filter("NOT final")
        large_boxes = materialize(
            pending.groupBy("box")
            .count()
            .filter(col("count") > points_per_task)
            .select("box")
        )
        small_boxes.append(skew_join(pending, large_boxes, ["box"], "left_anti"))
        if large_boxes.isEmpty():
            break
        axis_ranges = dict(zip(_AXES, widths, strict=True))
        pending = materialize(
            _split_boxes_once(
                skew_join(pending, large_boxes, ["box"], "left_semi"), axis_ranges, k
            )
        )

    def partition_group(box: pa.Table) -> pa.Table:
        coords = np.column_stack([box[axis].to_numpy() for axis in _AXES])
        return box.append_column(
            "part",
            pa.array(partition_box(coords, box["n"].to_numpy(), np.array(widths), k)),
        )

    ship_package(points.sparkSession)
    return union_all(
        [
            union_all(small_boxes)
            .groupBy("box")
            .applyInArrow(partition_group, final_boxes[0].schema.toNullable()),
            *final_boxes,
        ]
    )


def anonymous_classes(
    users: DataFrame, k: int = MIN_CLASS_SIZE, points_per_task: int = POINTS_PER_TASK
) -> DataFrame:
    """Add ``released``, ``class_id``, ``class_size`` and the class ``BOUNDS`` to a DataFrame with one row per user.

    Users with a null quasi-identifier are suppressed, as are all users if fewer than ``k`` have both. Class bounding
    boxes never overlap, and no threshold could split a class into two of at least ``k`` users each.
    """
    user_counts = (
        users.filter(all_not_null(*QUASI_IDENTIFIERS))
        .groupBy(*QUASI_IDENTIFIERS)
        .agg(count("*").alias("n"))
    )
    points = materialize(
        user_counts.withColumns({axis: F.expr(expr) for axis, expr in _AXES.items()})
    )
    members = materialize(_assign_equivalence_classes(points, k, points_per_task))
    bounds = (
        agg_func(name) for name in QUASI_IDENTIFIERS for agg_func in (F.min, F.max)
    )
    classes = (
        members.groupBy("box", "part")
        .agg(F.sum("n"), *bounds)
        .toDF("box", "part", "class_size", *BOUNDS)
    )
    numbered = with_position(classes, BOUNDS).withColumnRenamed("position", "class_id")
    class_lookup = members.join(numbered, ["box", "part"]).select(
        *QUASI_IDENTIFIERS, "class_id", "class_size", *BOUNDS
    )
    return skew_join(users, class_lookup, QUASI_IDENTIFIERS).withColumn(
        "released", isnotnull("class_id")
    )


def aggregate_user_activity(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate facts per user: ``n_facts``, count and total price per event type, and the max of each demographic."""
    event_type = col("event_type_code")
    price = col("price_at_event")
    metrics = (
        metric
        for name in EVENT_TYPES
        for metric in (
            count_if(event_type == name).alias(f"n_{name}"),
            total(price, event_type == name).alias(f"{name}_amount"),
        )
    )
    demographics = locations.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in QUASI_IDENTIFIERS)
    )
    return (
        facts.groupBy("user_id")
        .agg(count("*").alias("n_facts"), *metrics)
        .join(demographics, "user_id", "left")
    )


def build_anonymized_release(classified_users: DataFrame) -> DataFrame:
    """Return one row per class, containing only its bounds, its recomputed size and its members' summed metrics."""
    metric_cols = [
        "n_facts",
        *(metric for name in EVENT_TYPES for metric in (f"n_{name}", f"{name}_amount")),
    ]
    classes = classified_users.filter("released").groupBy("class_id", *BOUNDS)
    return classes.agg(
        count("*").alias("class_size"),
        *(F.sum(name).alias(name) for name in metric_cols),
    )


def compute_release_coverage(classified_users: DataFrame) -> DataFrame:
    """Return one row with the counts of released and withheld users and facts."""
    conditions = {"released": col("released"), "withheld": ~col("released")}
    return classified_users.agg(
        *(
            count_if(condition).alias(f"n_users_{name}")
            for name, condition in conditions.items()
        ),
        *(
            total("n_facts", condition).alias(f"n_facts_{name}")
            for name, condition in conditions.items()
        ),
    )


def validate_release(
    released: DataFrame, coverage: DataFrame, users: DataFrame, k: int = MIN_CLASS_SIZE
) -> None:
    """Raise if any class has fewer than ``k`` users, or if the fact counts do not reconcile with ``users``."""
    n_too_small, n_released = released.agg(
        count_if(col("class_size") < k), total("n_facts")
    ).first()
    n_unreconciled = (
        users.agg(total("n_facts")).first()[0]
        - n_released
        - coverage.first().n_facts_withheld
    )
    require_zero_violations(
        {
            "classes that are too small": n_too_small,
            "facts unaccounted for": n_unreconciled,
        }
    )


def compute_information_loss(released: DataFrame) -> DataFrame:
    """Compute the user-weighted mean class width per quasi-identifier, absolute and as a share of the full range."""

    def compute_column_loss(name: str) -> DataFrame:
        low = col(f"{name}_min").cast("double")
        high = col(f"{name}_max").cast("double")
        size = col("class_size")
        mean_width = ratio(F.sum((high - low) * size), F.sum(size))
        return released.agg(
            lit(name).alias("column_name"),
            mean_width.alias("mean_width"),
            F.max(high - low).alias("max_width"),
            ratio(mean_width, F.max(high) - F.min(low)).alias("share_of_range"),
            total(size, low == high).alias("n_users_exact"),
        )

    return union_all(map(compute_column_loss, QUASI_IDENTIFIERS))
