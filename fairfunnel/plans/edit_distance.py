"""Fuzzy join strings by edit distance without a cross join.

An edit changes at most one of a string's disjoint segments. Of any ``max_edits + 1`` segments, one therefore occurs
unchanged, near its original offset, in every string within ``max_edits`` edits (Li, Deng, Wang and Feng, 2011).
Reference strings are split into more segments than that and indexed by their least frequent ones, so a prefix shared
by thousands of them generates no candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    row_number,
    sequence,
    substring,
    xxhash64,
)

from fairfunnel.functions.arithmetic import integer_divide
from fairfunnel.plans.skew import skew_join
from fairfunnel.sources.scratch import materialize

_EXTRA_SEGMENTS = 3


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _with_signature(
    rows: DataFrame, text_col: str, n_segments: int, shift: Column
) -> DataFrame:
    """Return one row per ``segment`` of a string of ``length``, hashing ``text_col`` at that segment's shifted offsets."""
    start, stop = (
        integer_divide((col("segment") + boundary) * col("length"), lit(n_segments))
        for boundary in (0, 1)
    )
    segments = rows.withColumn("segment", _explode_range(0, n_segments - 1))
    valid_segments = segments.filter(
        (start + shift >= 0) & (stop + shift <= length(text_col))
    )
    segment_text = substring(
        text_col, (start + shift + 1).cast("int"), (stop - start).cast("int")
    )
    return valid_segments.withColumn(
        "signature", xxhash64("length", "segment", segment_text)
    )


def find_candidate_pairs(
    queries: DataFrame, references: DataFrame, max_edits: int
) -> DataFrame:
    """Return the distinct pairs that share a signature, a superset of those within ``max_edits`` edits.

    Each input must have a single column of distinct, non-null strings, and the two column names must differ.
    """
    (query_col,), (reference_col,), n_segments = (
        queries.columns,
        references.columns,
        max_edits + 1 + _EXTRA_SEGMENTS,
    )
    segments = _with_signature(
        references.withColumn("length", length(reference_col).cast("long")),
        reference_col,
        n_segments,
        lit(0),
    )
    segments_with_counts = skew_join(
        segments, segments.groupBy("signature").count(), ["signature"]
    )
    frequency_rank = row_number().over(
        Window.partitionBy(reference_col).orderBy("count", "segment")
    )
    index = materialize(
        segments_with_counts.withColumn("rarity", frequency_rank).filter(
            col("rarity") <= max_edits + 1
        )
    )

    length_diff = col("surplus")
    shift = col("shift")
    expanded_queries = queries.withColumn(
        "surplus", _explode_range(-max_edits, max_edits)
    )
    expanded_queries = expanded_queries.withColumn(
        "length", (length(query_col) - length_diff).cast("long")
    )
    shifted = skew_join(
        expanded_queries, index.select("length").distinct(), ["length"], "left_semi"
    )
    # Edits before a segment must account for its shift, and edits after it for the remaining length difference.
    shifted = shifted.withColumn("shift", _explode_range(-max_edits, max_edits)).filter(
        F.abs(shift) + F.abs(length_diff - shift) <= max_edits
    )
    probes = _with_signature(shifted, query_col, n_segments, shift).select(
        query_col, "signature"
    )
    return (
        skew_join(
            probes, index.select("signature", reference_col), ["signature"], "inner"
        )
        .select(query_col, reference_col)
        .distinct()
    )


def find_pairs_within_distance(
    queries: DataFrame, references: DataFrame, max_edits: int
) -> DataFrame:
    """Return every pair whose Levenshtein ``distance`` in code points is at most ``max_edits``."""
    pairs = find_candidate_pairs(queries, references, max_edits)
    return pairs.withColumn("distance", levenshtein(*pairs.columns, max_edits)).filter(
        col("distance") >= 0
    )
