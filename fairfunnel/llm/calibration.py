"""Draw a training sample from labelled rows and tune decision thresholds on the holdout set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    isnotnull,
    lead,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fairfunnel.plans.frames import literal_frame

SCORE_STEPS = 1000

# At least one in this many labelled rows is held out from training.
_HOLDOUT_MODULUS = 4


def binary_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``, dropping ids with no 0/1 label or with conflicting labels."""
    label = col(label_col).cast("int")
    labels_by_doc = labels_df.filter(isnotnull("doc_id") & label.isin(0, 1)).groupBy(
        "doc_id"
    )
    consistent_df = labels_by_doc.agg(
        F.min(label).alias("lowest"), F.max(label).alias("highest")
    ).filter("lowest = highest")
    return consistent_df.select("doc_id", (col("highest") == 1).alias("label"))


def fitting_sample(labelled_df: DataFrame, max_rows: int, seed: int) -> list[Row]:
    """Collect the first ``max_rows`` rows of a materialized DataFrame, ordered by a seeded hash of ``doc_id``.

    A quarter of the rows is always held out, because a model's scores on its training data are too optimistic.
    A limit alone would fetch ``max_rows`` rows from every partition, so rows are pre-filtered by hash.
    """
    sample_key = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 1) / 2.0**63
    n_rows = labelled_df.count()
    candidates_df = labelled_df.filter(sample_key * n_rows < 1.2 * max_rows + 100)
    return (
        candidates_df.orderBy(sample_key, *labelled_df.columns)
        .limit(min(max_rows, n_rows - n_rows // _HOLDOUT_MODULUS))
        .collect()
    )


def exclude_sample(labelled_df: DataFrame, sample: Sequence[Row]) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in a sample from :func:`fitting_sample`."""
    sample_ids_df = literal_frame(
        labelled_df.sparkSession, ([row.doc_id] for row in sample), "doc_id long"
    )
    return labelled_df.join(broadcast(sample_ids_df), "doc_id", "left_anti")


def find_best_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str] = (), min_positives: int = 1
) -> DataFrame:
    """Find the ``threshold`` per group at which ``score >= threshold`` predicts ``label`` with the fewest errors.

    Scores range from 0 to 1. All rows are aggregated into a histogram of ``SCORE_STEPS`` bins per group, and
    the threshold is placed midway between two non-empty bins. A group is omitted if it has fewer than
    ``min_positives`` positive labels, or if predicting all rows as negative is at least as accurate.
    """
    score_bin = floor(col("score") * SCORE_STEPS).alias("step")
    histogram_df = scored_df.groupBy(*group_cols, score_bin).agg(
        count_if("label").alias("n_true"), count("*").alias("n")
    )
    descending_window = Window.partitionBy(*group_cols).orderBy(desc("step"))
    next_lower_bin = lead("step", default=-1).over(descending_window)
    thresholds_df = histogram_df.select(
        *group_cols,
        F.sum(2 * col("n_true") - col("n")).over(descending_window).alias("gain"),
        ((col("step") + next_lower_bin + 1) / (2 * SCORE_STEPS)).alias("threshold"),
        "n_true",
    )
    best_df = thresholds_df.groupBy(*group_cols).agg(
        F.max(struct("gain", "threshold")).alias("best"),
        F.sum("n_true").alias("n_true"),
    )
    return best_df.filter(
        (col("best.gain") > 0) & (col("n_true") >= min_positives)
    ).select(*group_cols, "best.threshold")
