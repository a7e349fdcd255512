"""Score documents for toxicity with a convolutional classifier, and flag them using per-language thresholds.

The score depends only on the text. One model serves all languages, but its confidence varies between
them, so the threshold is calibrated separately on each language's labelled documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from fairfunnel.llm.calibration import (
    find_best_thresholds,
    binary_labels,
    fitting_sample,
    exclude_sample,
)
from fairfunnel.llm.execution import (
    adaptive_join,
    checkpoint,
    map_texts,
    iter_slices,
    sanitize_text,
)
from fairfunnel.llm.text_cnn import HashedTexts, TextCnn, train
from fairfunnel.plans.frames import literal_frame

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. Whole texts are sampled in seeded hash order, subject to the row and byte limits."""

    max_fit_rows: int = 8_000
    max_fit_bytes: int = 32 << 20
    epochs: int = 3
    seed: int = 0


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    min_toxic_labels: int = 20,
) -> DataFrame:
    """Return each row's ``score`` from 0 to 1, the ``threshold`` for its ``lang``, and whether it is ``flagged``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null and conflicting labels are ignored. Unless both classes
    are present, training is skipped and every score is the fraction of toxic labels, or 0. Null texts are scored
    as empty strings. Thresholds are calibrated on the labelled rows held out from training. A null language,
    or one with fewer than ``min_toxic_labels`` held-out toxic labels, gets the default threshold.
    Rows are scored independently, so ids may be null or duplicated.
    """
    valid_labels = checkpoint(binary_labels(labels, "toxic"))
    # Sample using only ids and sizes, so that only the sampled texts are transferred.
    sizes = (
        docs.groupBy("doc_id")
        .agg(F.sum(octet_length(sanitize_text()) + 1).alias("size"))
        .join(valid_labels, "doc_id")
    )
    sample = fitting_sample(checkpoint(sizes), settings.max_fit_rows, settings.seed)
    texts, is_toxic = _collect_training_texts(docs, sample, settings.max_fit_bytes)
    if 0 < is_toxic.sum() < len(is_toxic):
        hashed = HashedTexts.concatenate(
            [
                HashedTexts.of(chunk[row_slice])
                for chunk in texts.chunks
                for row_slice in iter_slices(chunk)
            ]
        )
        score = build_toxicity_score_column(
            docs.sparkSession, train(hashed, is_toxic, settings.epochs, settings.seed)
        )
    else:
        score = lit(float(is_toxic.any()))
    scored = checkpoint(docs.select("doc_id", "lang", score.alias("score")))
    thresholds = find_best_thresholds(
        scored.join(exclude_sample(valid_labels, sample), "doc_id"),
        ["lang"],
        min_toxic_labels,
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return adaptive_join(scored, thresholds, ["lang"]).select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("flagged"),
    )


def build_toxicity_score_column(
    spark: SparkSession, model: TextCnn, text_col: str = "text"
) -> Column:
    """Return a column that scores ``text_col`` with a trained model. The model's size is fixed, so it is broadcast."""
    broadcast = spark.sparkContext.broadcast(model)
    return map_texts(
        spark,
        lambda texts: pa.array(broadcast.value.scores(HashedTexts.of(texts))),
        "double",
        text_col,
    )


def _collect_training_texts(
    docs: DataFrame, candidates: list[Row], max_bytes: int
) -> tuple[pa.ChunkedArray, np.ndarray]:
    selected, remaining_bytes = [], max_bytes
    for doc_id, size, label in candidates:
        if size <= remaining_bytes:
            selected.append((doc_id, float(label)))
            remaining_bytes -= size
    sample_labels = F.broadcast(
        literal_frame(docs.sparkSession, selected, "doc_id long, label double")
    )
    sample = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(sample_labels, "doc_id")
        .toArrow()
    )
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sample["text"], sample["label"].to_numpy()
