"""Product label tools for data stewards: suggest valid paths for unmatched codes and distinguish re-tags from noise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, struct, zeroifnull

from fairfunnel.functions.formats import (
    CATEGORY_PATH,
    category_ancestor_paths,
    matches_fully,
)
from fairfunnel.functions.validation import holds
from fairfunnel.plans.edit_distance import find_pairs_within_distance
from fairfunnel.plans.segmentation import SLICE_INSTANTS, compute_penalised_runs
from fairfunnel.sources.scratch import materialize

MAX_EDITS = 3
TAGS = ("category_code", "brand")

# A re-tag is accepted only if it explains more than this many observations.
RETAG_PENALTY = 2


def build_canonical_paths(catalogue: DataFrame) -> DataFrame:
    """Materialize the catalogue's distinct well-formed ``category_code`` values and their ancestor paths."""
    codes = (
        catalogue.select("category_code")
        .filter(matches_fully("category_code", CATEGORY_PATH))
        .distinct()
    )
    return materialize(
        codes.select(
            explode(category_ancestor_paths("category_code")).alias("category_code")
        ).distinct()
    )


def suggest_paths(
    events: DataFrame, catalogue: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Suggest the nearest canonical path within ``max_edits``, if any, for each non-canonical code in the events.

    Comparison is sensitive to case and whitespace. Ties go to the lexicographically smallest path, and
    the suggestion is flagged ``ambiguous``.
    """
    paths = build_canonical_paths(catalogue)
    code_counts = (
        events.filter(isnotnull("category_code"))
        .groupBy("category_code")
        .agg(count("*").alias("n_events"))
    )
    unmatched_codes = materialize(code_counts.join(paths, "category_code", "left_anti"))
    candidates_by_distance = (
        find_pairs_within_distance(
            unmatched_codes.select("category_code"), paths.toDF("path"), max_edits
        )
        .groupBy("category_code", "distance")
        .agg(F.min("path").alias("suggested_path"), count("*").alias("n"))
    )
    best_matches = candidates_by_distance.groupBy("category_code").agg(
        F.sum("n").alias("n_candidates"),
        F.min(struct("distance", "suggested_path", "n")).alias("nearest"),
    )
    return unmatched_codes.join(best_matches, "category_code", "left").select(
        *unmatched_codes.columns,
        zeroifnull("n_candidates").alias("n_candidates"),
        "nearest.suggested_path",
        "nearest.distance",
        holds(col("nearest.n") > 1).alias("ambiguous"),
    )


def build_retag_history(
    events: DataFrame,
    penalty: int = RETAG_PENALTY,
    slice_instants: int = SLICE_INSTANTS,
) -> DataFrame:
    """Return the denoised validity periods of each product's category codes and brands, by ``attribute``."""
    observations = events.unpivot(
        ["product_id", col("event_time").alias("time")],
        list(TAGS),
        "attribute",
        "value",
    )
    return compute_penalised_runs(
        observations.dropna(), ["product_id", "attribute"], penalty, slice_instants
    )
