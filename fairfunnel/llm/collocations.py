"""Mine collocations: phrases whose words occur together far more often than separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
)

from fairfunnel.functions.arithmetic import integer_divide
from fairfunnel.llm.execution import checkpoint, top_n_per_group
from fairfunnel.llm.phrase_counts import count_phrases
from fairfunnel.plans.skew import skew_join

# The maximum score, reached when a phrase's parts occur only within that phrase.
SCORE_SCALE = 1_000_000


def _as_decimal(column: str) -> Column:
    return col(column).cast("decimal(19,0)")


def _n_words() -> Column:
    return size(split("phrase", " "))


def _slice_phrase(count: Column) -> Column:
    """Return the first ``count`` words of ``phrase``, or the last ``-count`` words if it is negative."""
    return call_function("substring_index", col("phrase"), lit(" "), count)


def count_extensions(counts_df: DataFrame) -> DataFrame:
    """Count each phrase's one-word left and right extensions, and find the count of its most frequent extension."""
    multiword_df = counts_df.filter(_n_words() > 1)
    suffix_and_prefix = array(
        _slice_phrase(1 - _n_words()), _slice_phrase(_n_words() - 1)
    )
    subphrases_df = multiword_df.select(
        "lang", "count", posexplode(suffix_and_prefix).alias("side", "phrase")
    )
    return subphrases_df.groupBy("lang", "phrase").agg(
        count_if(col("side") == 0).alias("n_left_extensions"),
        count_if(col("side") == 1).alias("n_right_extensions"),
        F.max("count").alias("top_extension"),
    )


def _min_split_scores(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Score every two-way split of each phrase and keep the minimum, breaking ties by the earliest split."""
    split_position = col("cut")
    splits_df = candidates_df.withColumn(
        "cut", explode(sequence(lit(1), _n_words() - 1))
    )
    splits_df = splits_df.withColumns(
        {
            "left": _slice_phrase(split_position),
            "right": _slice_phrase(split_position - _n_words()),
        }
    )
    for side in ("left", "right"):
        splits_df = skew_join(
            splits_df,
            counts_df.toDF("lang", side, f"{side}_count"),
            ["lang", side],
            "inner",
        )
    score = integer_divide(
        _as_decimal("count") * _as_decimal("count") * SCORE_SCALE,
        _as_decimal("left_count") * _as_decimal("right_count"),
    )
    min_split = F.min(
        struct(score.alias("score"), split_position, "left_count", "right_count")
    ).alias("weakest")
    return (
        splits_df.groupBy(*candidates_df.columns)
        .agg(min_split)
        .select(*candidates_df.columns, "weakest.*")
    )


def rank_collocations(
    counts_df: DataFrame, top_n: int = 2000, subsumption_percent: int = 50
) -> DataFrame:
    """Score and rank the multiword phrases in a materialized result of :func:`count_phrases`.

    ``score`` is ``SCORE_SCALE * count**2 // (left_count * right_count)`` at the lowest-scoring split (``cut``), in
    exact arithmetic. A phrase is dropped if a longer phrase accounts for at least ``subsumption_percent`` of its
    occurrences. If any longer phrase does, so does a one-word extension, so only those are checked. Ties are broken
    by descending count, then by ascending UTF-8 byte order.
    """
    extension_cols = ["n_left_extensions", "n_right_extensions", "top_extension"]
    candidates_df = counts_df.filter(_n_words() > 1).join(
        count_extensions(counts_df.filter(_n_words() > 2)), ["lang", "phrase"], "left"
    )
    standalone_df = candidates_df.fillna(0, extension_cols).filter(
        _as_decimal("top_extension") * 100 < _as_decimal("count") * subsumption_percent
    )
    scored_df = _min_split_scores(standalone_df.drop("top_extension"), counts_df)
    top_phrases_df = top_n_per_group(
        scored_df, ["lang"], [desc("score"), desc("count"), "phrase"], top_n
    )
    totals_df = counts_df.filter(col("phrase") == "").select(
        "lang", col("count").alias("n_words")
    )
    return skew_join(top_phrases_df, totals_df, ["lang"], "inner")


def mine_collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, top_n: int = 2000
) -> DataFrame:
    """Return the ``top_n`` collocations per ``lang`` with 2 to ``max_words`` words and a count of at least ``min_count``.

    Only ``lang`` and ``text`` are read. A null language becomes ``und``, null and empty texts are ignored, duplicate
    rows are all counted, and texts are never truncated. Empty input and languages with no qualifying phrases produce
    no rows. See :func:`rank_collocations` for scoring and tie-breaking. Extensions are counted within the same set
    of phrases, so a phrase of ``max_words`` words has none.
    """
    return rank_collocations(
        checkpoint(count_phrases(docs, max_words, min_count)), top_n
    )
