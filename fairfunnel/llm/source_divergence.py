"""Measure vocabulary divergence between sources of the same language.

For each source, and for each language overall, every retained term gets a smoothed share in parts per billion:
``1 + 10**9 * (count + 1) // (N + V)``, for ``V`` retained terms with ``N`` total occurrences. The chi-squared
distance of share ``p`` from share ``q`` is ``(p - q)**2 // q``. All calculations use exact integer arithmetic.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fairfunnel.llm.arrays import unpack_counts
from fairfunnel.llm.execution import (
    LARGE_ROW_WRITE_OPTIONS,
    adaptive_join,
    checkpoint,
    top_n_per_group,
)
from fairfunnel.llm.perfect_hash import PerfectHash
from fairfunnel.llm.term_counts import MemoryLimits, sum_packed_counts, count_terms
from fairfunnel.sources.scratch import scratch_folder

_PAIRS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "other": pa.string(),
        "divergence": pa.int64(),
    }
)
_TERMS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "term": pa.string(),
        "excess": pa.int64(),
    }
)


class SourceAudit(NamedTuple):
    """Audit results with a 1-based ``rank`` per ``lang`` and ``source``, by descending value, then UTF-8 byte order."""

    # The ``divergence`` from each ``other`` source, summed over all retained terms.
    pairs: DataFrame
    # Terms overrepresented in the source relative to its language, with the distance as ``excess``.
    terms: DataFrame


def compute_smoothed_shares(counts: np.ndarray, mass: int) -> np.ndarray:
    """Convert counts to smoothed shares, where ``mass`` is ``N + V``. Base-1000 long division avoids int64 overflow."""
    quotient = np.zeros_like(counts)
    remainder = counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, mass)
        quotient = quotient * 1000 + digits
    return quotient + 1


def compute_share_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return the element-wise chi-squared distance of shares ``p`` from baseline shares ``q``."""
    return (p - q) ** 2 // q


def _unpack_row_counts(row: dict) -> np.ndarray:
    return (
        np.zeros(row["n_terms"], np.int64)
        if row["counts"] is None
        else unpack_counts(row["counts"])
    )


def _compute_source_shares(rows: pa.Table) -> dict[str, np.ndarray]:
    return {
        row["source"]: compute_smoothed_shares(_unpack_row_counts(row), row["mass"])
        for row in rows.to_pylist()
    }


def _compare_tiles(key: tuple, own: pa.Table, others: pa.Table) -> pa.Table:
    baselines = _compute_source_shares(others)
    partial_sums = [
        {
            "lang": key[0].as_py(),
            "source": source,
            "other": other,
            "divergence": int(compute_share_distance(p, q).sum()),
        }
        for source, p in _compute_source_shares(own).items()
        for other, q in baselines.items()
        if other != source
    ]
    return pa.Table.from_pylist(partial_sums, _PAIRS_SCHEMA)


def _find_overused_terms(
    top_n: int, source_vectors: pa.Table, lang_vectors: pa.Table
) -> pa.Table:
    results = [_TERMS_SCHEMA.empty_table()]
    for lang_row in lang_vectors.to_pylist():
        terms = PerfectHash.from_row(lang_row).keys.cast(pa.string())
        q = compute_smoothed_shares(_unpack_row_counts(lang_row), lang_row["mass"])
        for source_row in source_vectors.to_pylist():
            counts = _unpack_row_counts(source_row)
            p = compute_smoothed_shares(counts, source_row["mass"])
            term_idx = np.flatnonzero((counts > 0) & (p > q))
            overused = pa.table(
                {
                    "term": terms.take(term_idx),
                    "excess": compute_share_distance(p[term_idx], q[term_idx]),
                }
            )
            top_terms = overused.take(
                pc.sort_indices(
                    overused, [("excess", "descending"), ("term", "ascending")]
                )[:top_n]
            )
            key_columns = (
                pa.repeat(source_row[name], len(top_terms))
                for name in ("lang", "source")
            )
            results.append(
                pa.table([*key_columns, *top_terms.columns], schema=_TERMS_SCHEMA)
            )
    return pa.concat_tables(results)


def _with_mass(counts: DataFrame, keys: list[str]) -> DataFrame:
    return adaptive_join(
        counts,
        counts.groupBy(*keys).agg(F.sum(col("n") + col("n_terms")).alias("mass")),
        keys,
    )


def _replicate_across_tiles(df: DataFrame, tile_col: str) -> DataFrame:
    return df.withColumn(tile_col, explode(sequence(lit(0), col("n_tiles") - 1)))


def _compute_pairwise_divergence(source_vectors: DataFrame) -> DataFrame:
    """Rank source pairs by divergence. Each cogroup compares two tiles of sources within one vocabulary shard."""
    keys = ["lang", "shard", "tile", "other_tile"]
    left = _replicate_across_tiles(source_vectors, "other_tile")
    right = _replicate_across_tiles(
        source_vectors.withColumnRenamed("tile", "other_tile"), "tile"
    )
    cogrouped = (
        left.toDF(*left.columns)
        .groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
    )
    partial_sums = cogrouped.applyInArrow(
        _compare_tiles, "lang string, source string, other string, divergence long"
    )
    totals = partial_sums.groupBy("lang", "source", "other").agg(
        F.sum("divergence").alias("divergence")
    )
    return totals.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY lang, source ORDER BY divergence DESC, other) AS rank",
    )


def _get_top_terms(
    source_vectors: DataFrame, lang_vectors: DataFrame, top_n: int
) -> DataFrame:
    """Return each source's most overrepresented terms. Each vocabulary shard emits only its ``top_n`` per source."""
    keys = ["lang", "shard", "tile"]
    schema = "lang string, source string, term string, excess long"
    cogrouped = source_vectors.groupBy(*keys).cogroup(
        _replicate_across_tiles(lang_vectors, "tile").groupBy(*keys)
    )
    candidates = cogrouped.applyInArrow(
        lambda sources, language: _find_overused_terms(top_n, sources, language), schema
    )
    return top_n_per_group(
        candidates, ["lang", "source"], [desc("excess"), "term"], top_n
    )


def audit_sources(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    *,
    limits: MemoryLimits = MemoryLimits(),
    tile_sources: int = 64
) -> SourceAudit:
    """Compare the sources of each language using terms that occur in at least ``min_docs`` of its documents.

    Reads only ``lang``, ``source`` and the full ``text``, treating nulls as empty strings. Duplicate rows count as
    separate documents. Sources with no terms are included with uniform shares. If a language has no retained terms,
    all its divergences are 0. A single-source language yields no pairs, and empty input yields two empty DataFrames.
    """
    with scratch_folder(docs.sparkSession) as scratch_dir:
        vocab_shards, counts = count_terms(docs, min_docs, scratch_dir, limits)
        counts = checkpoint(counts, scratch_dir, **LARGE_ROW_WRITE_OPTIONS)
        tile_counts = counts.groupBy("lang").agg(
            ceil(count_distinct("source") / tile_sources).alias("n_tiles")
        )
        source_vectors = adaptive_join(
            _with_mass(counts, ["lang", "source"]), tile_counts, ["lang"]
        )
        source_vectors = source_vectors.withColumn(
            "tile", pmod(xxhash64("source"), "n_tiles")
        )

        lang_counts = checkpoint(
            sum_packed_counts(counts.dropna(), ["lang", "shard", "n_terms"]),
            scratch_dir,
            **LARGE_ROW_WRITE_OPTIONS
        )
        with_vocab = _with_mass(lang_counts, ["lang"]).join(
            vocab_shards.drop("n_terms").hint("merge"), ["lang", "shard"]
        )
        lang_vectors = adaptive_join(with_vocab, tile_counts, ["lang"])
        return SourceAudit(
            checkpoint(_compute_pairwise_divergence(source_vectors)),
            checkpoint(_get_top_terms(source_vectors, lang_vectors, top_terms)),
        )
