"""Count hashed n-grams over a whole corpus, and join the counts back to every occurrence.

In relational terms this is::

    exploded = the n-grams of each block of documents, with their count in the block
    counts   = SELECT gram, sum(n) FROM exploded GROUP BY gram        -- partitioned by hash
    answers  = exploded LEFT JOIN counts USING (gram)                 -- regrouped by block

One row per n-gram would shuffle many times the size of the corpus. Instead, each row is a sorted *run*:
the n-grams of one block that fall into one hash partition. The join merges these sorted runs. N-grams are
pre-aggregated per block, so frequent ones do not skew the partitions. Blocks and partitions
have a fixed size; only their number grows with the corpus.

At scale, one run per block and partition would shrink to a single n-gram, so a block is split into at most
``MAX_FAN_OUT`` hash ranges. If there are more partitions, a task merges one range of a *bundle* of blocks and
repartitions the sums into finer ranges, level by level. Lookup results propagate back through the same levels. This
keeps runs long at any corpus size, and a task receives a bounded number of copies even of an n-gram in every block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from fairfunnel.functions.arithmetic import integer_divide
from fairfunnel.llm.arrays import changes, from_binary, to_binary
from fairfunnel.llm.execution import (
    LARGE_ROW_WRITE_OPTIONS,
    checkpoint,
    iter_slices,
    sanitize_text,
)
from fairfunnel.llm.words import split_words
from fairfunnel.plans.frames import union_all
from fairfunnel.plans.workers import ship_package
from fairfunnel.sources.filesystem import Location

GRAMS_PER_PARTITION = 1_500_000
MAX_FAN_OUT = 8192

_BLOCKS_SCHEMA = "n_words long, doc_ids array<long>, bounds binary, vocabulary binary, word_ids binary"
_RUNS_SCHEMA = "part long, block long, grams binary, counts binary, large_counts binary"
_COUNTS_SCHEMA = "part long, grams binary, counts binary, large_counts binary"
_LOOKUP_RESULTS_SCHEMA = "block long, part long, counts binary, large_counts binary"

_COUNT_OVERFLOW_MARKER = 255


@dataclass(frozen=True)
class Block:
    """A batch of documents stored as a flat array of word hashes."""

    doc_ids: pa.Array
    bounds: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class Corpus:
    """Documents stored as numbered blocks of lower-cased words, with the total word count."""

    blocks: DataFrame
    n_words: int


NGramExtractor = Callable[[Block], np.ndarray]


def store_corpus(docs: DataFrame, folder: Location) -> Corpus:
    """Tokenize the texts on whitespace and checkpoint them, so that every later pass sees the same blocks."""
    ship_package(docs.sparkSession)
    serialized = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(_serialize_blocks, _BLOCKS_SCHEMA)
    with_block_ids = serialized.withColumn("block", monotonically_increasing_id())
    blocks = checkpoint(
        with_block_ids, folder, compression="none", **LARGE_ROW_WRITE_OPTIONS
    )
    return Corpus(blocks, blocks.agg(F.sum("n_words")).first()[0] or 0)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = split_words(batch["text"][row_slice], lower=True)
            doc_ids = batch["doc_id"][row_slice]
            block = {
                "n_words": [len(words.ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "bounds": [words.bounds.tobytes()],
                "vocabulary": [words.vocabulary_hashes().tobytes()],
                # The high bytes of the ids compress far better when stored separately from the low bytes.
                "word_ids": [
                    zstandard.compress(
                        words.ids.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                    )
                ],
            }
            yield pa.record_batch(block)


def _deserialize_block(rows: pa.RecordBatch | pa.Table, row_idx: int) -> Block:
    def read_field(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(rows[name][row_idx].as_py(), dtype)

    id_bytes = np.frombuffer(
        zstandard.decompress(rows["word_ids"][row_idx].as_py()), np.uint8
    )
    words = read_field("vocabulary", np.uint64)[
        np.stack(np.split(id_bytes, 4), axis=1).ravel().view(np.int32)
    ]
    return Block(rows["doc_ids"][row_idx].values, read_field("bounds", np.int64), words)


def _encode_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Encode the runs' counts as one byte each, storing the few that overflow in a separate column."""
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW_MARKER)
    return {
        "counts": to_binary(
            np.minimum(counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8), bounds
        ),
        "large_counts": to_binary(
            counts[overflow_indices], np.searchsorted(overflow_indices, bounds)
        ),
    }


def _decode_counts(runs: pa.Table) -> np.ndarray:
    counts = from_binary(runs["counts"])[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = from_binary(
        runs["large_counts"], np.int64
    )[0]
    return counts


def _sum_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ``runs`` in ascending order, and their total counts."""
    grams = from_binary(runs["grams"], np.uint64)[0]
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    group_starts = np.flatnonzero(changes(grams))
    return grams[group_starts], np.add.reduceat(
        _decode_counts(runs)[order], group_starts
    )


def _scatter_totals_to_runs(runs: pa.Table, answers: pa.Table) -> pa.Table:
    """Map the lookup results for a merged bundle back to its individual runs."""
    query_grams, bounds = from_binary(runs["grams"], np.uint64)
    totals = _decode_counts(answers.sort_by("finer_part"))[
        np.unique(query_grams, return_inverse=True)[1]
    ]
    return pa.table(
        {"block": runs["block"], "part": runs["part"], **_encode_counts(totals, bounds)}
    )


@dataclass(frozen=True)
class MergeTree:
    """A multi-level shuffle plan from blocks to partitions, which are equal ranges of the hash space.

    At a given ``height``, a ``part`` spans ``fan_out ** height`` partitions.
    """

    n_sweeps: int
    n_levels: int
    fan_out: int

    @classmethod
    def for_corpus(cls, n_words: int, grams_per_word: int) -> "MergeTree":
        """Return the shallowest tree that fits the corpus. Each level adds a shuffle, offset by smaller sweeps."""
        n_partitions = max(n_words, 1) / GRAMS_PER_PARTITION
        n_levels = 1
        while n_levels * MAX_FAN_OUT**n_levels < n_partitions:
            n_levels += 1
        return cls(
            grams_per_word * n_levels,
            n_levels,
            math.ceil((n_partitions / n_levels) ** (1 / n_levels)),
        )

    def _part_of(self, grams: np.ndarray, height: int) -> np.ndarray:
        width = (1 << 63) // (self.n_sweeps * self.fan_out**self.n_levels) + 1
        return ((grams >> 1) // np.uint64(width * self.fan_out**height)).view(np.int64)

    def _deal(
        self, grams: np.ndarray, counts: np.ndarray, block: pa.Scalar, height: int
    ) -> pa.RecordBatch:
        part_ids = self._part_of(grams, height)
        bounds = np.append(np.flatnonzero(changes(part_ids)), len(grams))
        keys = {
            "part": part_ids[bounds[:-1]],
            "block": pa.repeat(block, len(bounds) - 1),
        }
        return pa.record_batch(
            {
                **keys,
                "grams": to_binary(grams, bounds),
                **_encode_counts(counts, bounds),
            }
        )

    def _bundled(self, runs: DataFrame, height: int) -> GroupedData:
        block_key = xxhash64("block") if height == self.n_levels - 1 else col("block")
        return runs.withColumn(
            "bundle", pmod(block_key, lit(self.fan_out**height))
        ).groupBy("part", "bundle")

    def _merged(self, runs: DataFrame, height: int) -> DataFrame:
        def merge_bundle(bundle: pa.Table) -> pa.Table:
            return pa.table(
                self._deal(*_sum_runs(bundle), bundle["bundle"][0], height - 1)
            )

        return self._bundled(runs, height).applyInArrow(merge_bundle, _RUNS_SCHEMA)

    def explode(
        self, blocks: DataFrame, extract_ngrams: NGramExtractor, sweep: int
    ) -> list[DataFrame]:
        """Return one sweep's runs by height. The last level is per block; at lower levels ``block`` is a bundle id."""

        def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    grams = extract_ngrams(_deserialize_block(batch, row_idx))
                    gram_counts = np.unique(
                        grams[self._part_of(grams, self.n_levels) == sweep],
                        return_counts=True,
                    )
                    yield self._deal(
                        *gram_counts, batch["block"][row_idx], self.n_levels - 1
                    )

        levels = [blocks.mapInArrow(build_runs, _RUNS_SCHEMA)]
        for height in range(self.n_levels - 1, 0, -1):
            levels.insert(0, self._merged(levels[0], height))
        return levels

    def look_up(self, levels: list[DataFrame], table: DataFrame) -> DataFrame:
        """Join the result of :meth:`explode` with a count table, and propagate the totals back to the blocks."""
        totals = (
            levels[0]
            .groupBy("part")
            .cogroup(table.groupBy("part"))
            .applyInArrow(_merge_join, _LOOKUP_RESULTS_SCHEMA)
        )
        for height in range(1, self.n_levels):
            bundle_totals = totals.withColumnsRenamed(
                {"block": "bundle", "part": "finer_part"}
            )
            bundle_totals = bundle_totals.withColumn(
                "part", integer_divide("finer_part", lit(self.fan_out))
            )
            bundles = self._bundled(levels[height], height).cogroup(
                bundle_totals.groupBy("part", "bundle")
            )
            totals = bundles.applyInArrow(
                _scatter_totals_to_runs, _LOOKUP_RESULTS_SCHEMA
            )
        return totals


def _build_count_table(runs: DataFrame, min_count: int) -> DataFrame:
    """Aggregate each partition into one sorted run, keeping n-grams whose total is at least ``min_count``."""

    def aggregate_partition(group: pa.Table) -> pa.Table:
        grams, totals = _sum_runs(group)
        is_frequent = totals >= min_count
        bounds = np.array([0, is_frequent.sum()])
        run = {
            "grams": to_binary(grams[is_frequent], bounds),
            **_encode_counts(totals[is_frequent], bounds),
        }
        return pa.table({"part": group["part"][:1], **run})

    return runs.groupBy("part").applyInArrow(aggregate_partition, _COUNTS_SCHEMA)


def _merge_join(runs: pa.Table, table: pa.Table) -> pa.Table:
    """Look up the totals for each run's n-grams, preserving order. N-grams missing from ``table`` get 0."""
    query_grams, bounds = from_binary(runs["grams"], np.uint64)
    grams = from_binary(table["grams"], np.uint64)[0]
    counts = _decode_counts(table)
    totals = np.zeros(len(query_grams), np.int64)
    if len(grams):
        indices = np.minimum(np.searchsorted(grams, query_grams), len(grams) - 1)
        totals = np.where(grams[indices] == query_grams, counts[indices], 0)
    return pa.table(
        {"block": runs["block"], "part": runs["part"], **_encode_counts(totals, bounds)}
    )


def join_counts(
    docs: Corpus,
    reference: Corpus,
    extract_ngrams: NGramExtractor,
    summarise: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
    *,
    grams_per_word: int,
    folder: Location,
) -> DataFrame:
    """Call ``summarise`` on each block of ``docs`` with the counts of its n-grams in ``reference``.

    The counts align with the distinct values of ``extract_ngrams(block)`` in ascending order. The hash space is
    processed in sweeps, each of which deletes its shuffle files, so that at most about one n-gram per word is on
    disk at a time.
    """
    tree = MergeTree.for_corpus(max(docs.n_words, reference.n_words), grams_per_word)
    # Most n-grams occur once. In a self-join, they can be left out of the count table and default to 1.
    default_count = int(docs is reference)

    def run_sweep(sweep_idx: int) -> DataFrame:
        levels = tree.explode(docs.blocks, extract_ngrams, sweep_idx)
        reference_levels = (
            levels
            if docs is reference
            else tree.explode(reference.blocks, extract_ngrams, sweep_idx)
        )
        return checkpoint(
            tree.look_up(
                levels, _build_count_table(reference_levels[0], default_count + 1)
            ),
            folder,
        )

    def summarise_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        return summarise(
            _deserialize_block(block, 0),
            np.maximum(_decode_counts(answers.sort_by("part")), default_count),
        )

    answers = union_all([run_sweep(sweep_idx) for sweep_idx in range(tree.n_sweeps)])
    return (
        docs.blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(summarise_block, schema)
    )
