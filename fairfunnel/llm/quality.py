"""Filter out low-quality documents using two fixed heuristics and an isolation forest over text statistics.

The forest is trained on documents labelled good, so it flags any outlier, including kinds of low-quality
text that have no labelled examples. The rejection threshold is calibrated on labelled documents of both classes.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from fairfunnel.llm.arrays import from_lists
from fairfunnel.llm.calibration import (
    find_best_thresholds,
    binary_labels,
    fitting_sample,
    exclude_sample,
)
from fairfunnel.llm.execution import adaptive_join, checkpoint, map_texts, wrapped
from fairfunnel.llm.isolation_forest import IsolationForest
from fairfunnel.llm.text_statistics import STATISTICS, count_statistics

BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Input features for the forest. Each ratio is smoothed as if the text had 30 more typical words and five
# more lines, so that short texts do not become outliers by chance.
FEATURES = {
    "symbol_share": "n_symbols / (word_chars + 150)",
    "punctuation_share": "n_punctuation / (word_chars + 150)",
    "capital_share": "n_capitals / (word_chars + 150)",
    "mark_share": "(n_symbols + n_punctuation) / (word_chars + 150)",
    "non_lower_case_share": "(n_symbols + n_punctuation + n_digits + n_capitals) / (word_chars + 150)",
    "word_length": "(word_chars + 150) / (n_words + 30)",
    "short_word_share": "(n_short_words + 9) / (n_words + 30)",
    "symbols_per_word": "n_symbols / (n_words + 30)",
    "marks_per_word": "(n_symbols + n_punctuation) / (n_words + 30)",
    "duplicate_line_share": "n_dup_lines / (n_lines + 5)",
}

_STATISTICS_TYPE = f"struct<{', '.join(f'{name}: long' for name in STATISTICS)}>"


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest settings. Training uses the first ``max_fit_rows`` good documents in seeded hash order."""

    max_fit_rows: int = 20_000
    n_trees: int = 100
    points_per_tree: int = 2048
    seed: int = 0


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    features: Mapping[str, str] = FEATURES,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the text statistics, ``base_failed``, ``anomaly_score`` and ``kept`` flag for each row.

    ``labels`` has ``doc_id`` and ``quality``: 1 for good, 0 for low quality. Null and conflicting labels are
    ignored. With fewer than two good documents, the score is null. Only the base rule applies unless the labels
    show that some threshold rejects more low-quality text than good text. Null or empty text fails that rule.
    Each row is scored on its own text, so ids may be null or duplicated.
    """
    return _compute_quality_flags(docs, labels, features, settings).drop("version")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    features: Mapping[str, str] = FEATURES,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``kept``."""
    rejected = (
        _compute_quality_flags(docs, labels, features, settings)
        .filter("NOT kept")
        .select("version")
        .distinct()
    )
    return adaptive_join(
        wrapped(docs).withColumn("version", _row_fingerprint("doc.text")),
        rejected,
        ["version"],
        "left_anti",
    ).select("doc.*")


def _row_fingerprint(text: str) -> Column:
    """Build a join key from ``doc_id`` and a text hash, to distinguish rows with null or duplicate ids."""
    return struct("doc_id", xxhash64(text).alias("text_hash"))


def _compute_quality_flags(
    docs: DataFrame,
    labels: DataFrame,
    features: Mapping[str, str],
    settings: ForestSettings,
) -> DataFrame:
    spark = docs.sparkSession
    counts = docs.select(
        "doc_id",
        _row_fingerprint("text").alias("version"),
        map_texts(spark, count_statistics, _STATISTICS_TYPE).alias("counts"),
    )
    statistics = checkpoint(counts.select("doc_id", "version", "counts.*")).withColumn(
        "base_failed", expr(BASE_RULE)
    )
    feature_vector = array(
        *(zeroifnull(expr(feature)).cast("double") for feature in features.values())
    )
    labelled = statistics.filter("NOT base_failed").join(
        binary_labels(labels, "quality"), "doc_id"
    )
    labelled = checkpoint(
        labelled.select(
            "doc_id", col("label").alias("good"), feature_vector.alias("point")
        )
    )

    score = lit(None).cast("double")
    threshold = float("inf")
    if (
        len(
            sample := fitting_sample(
                labelled.filter("good"), settings.max_fit_rows, settings.seed
            )
        )
        > 1
    ):
        feature_matrix = np.array([row.point for row in sample])
        forest = IsolationForest.fit(
            feature_matrix, settings.n_trees, settings.points_per_tree, settings.seed
        )
        score = _anomaly_score(spark, forest, feature_vector)
        calibration_set = exclude_sample(labelled, sample).select(
            _anomaly_score(spark, forest, col("point")).alias("score"),
            expr("NOT good AS label"),
        )
        if calibration := find_best_thresholds(calibration_set).first():
            threshold = calibration.threshold
    scored = statistics.withColumn("anomaly_score", score)
    return scored.withColumn(
        "kept", ~col("base_failed") & (zeroifnull("anomaly_score") < threshold)
    )


def _anomaly_score(
    spark: SparkSession, forest: IsolationForest, point: Column
) -> Column:
    forest_bc = spark.sparkContext.broadcast(forest)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield pa.array(
                forest_bc.value.anomaly_scores(
                    from_lists(vectors)[0].reshape(len(vectors), -1)
                )
            )

    return arrow_udf(score, "double").asNondeterministic()(point)
