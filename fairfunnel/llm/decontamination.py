"""Find and remove benchmark text in training documents.

The benchmark's word n-grams are broadcast as a hash set, and every n-gram of every document is looked
up in it. Hash matches are verified word by word, so collisions cannot cause false positives.
Documents are never shuffled.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_union,
    col,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from fairfunnel.llm.arrays import (
    changes,
    coverage_mask,
    parent_indices,
    concat_ranges,
    to_lists,
)
from fairfunnel.llm.execution import (
    SLICE_BYTES,
    checkpoint,
    map_texts,
    sanitize_text,
    with_text,
    wrapped,
)
from fairfunnel.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    iter_ngram_hashes,
    split_words,
    count_remaining_words,
)
from fairfunnel.plans.skew import get_shuffle_partitions
from fairfunnel.plans.workers import ship_package
from fairfunnel.sources.filesystem import Location
from fairfunnel.sources.scratch import scratch_folder

# Maximum benchmark text per broadcast shard, excluding its last item. The index is about five times this size.
MAX_SHARE_BYTES = 16 << 20

_FILTER_BITS = 22
_HITS_SCHEMA = "struct<n_words: long, words: array<struct<number: long, start: long, stop: long>>, item_ids: array<string>>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams of ``window`` words cover at least ``percent``% of its words."""

    window: int = 13
    percent: int = 5


def _ngrams_equal(
    ids: np.ndarray,
    starts: np.ndarray,
    other: np.ndarray,
    other_starts: np.ndarray,
    n: int,
) -> np.ndarray:
    return np.logical_and.reduce(
        [ids[starts + offset] == other[other_starts + offset] for offset in range(n)]
    )


class _WindowIndex:
    """Inverted index from the distinct benchmark n-grams of one length, sorted by hash, to their items."""

    def __init__(
        self, words: TokenizedTexts, hashes: np.ndarray, starts: np.ndarray, length: int
    ):
        starts = starts[np.argsort(hashes[starts])]
        is_new = changes(hashes[starts])
        is_new[1:] |= ~_ngrams_equal(
            words.ids, starts[1:], words.ids, starts[:-1], length
        )
        self.length, self.word_ids = length, words.ids
        self.hashes = hashes[starts[is_new]]
        self.starts = starts[is_new].astype(np.int32)
        self.items = parent_indices(words.bounds)[starts].astype(np.int32)
        self.item_bounds = np.append(np.flatnonzero(is_new), len(starts)).astype(
            np.int32
        )

    def find(
        self, word_ids: np.ndarray, hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` that exactly match a benchmark n-gram, and the indices of the matched n-grams."""
        first_match = np.searchsorted(self.hashes, hashes[starts])
        n_matches = (
            np.searchsorted(self.hashes, hashes[starts], side="right") - first_match
        )
        starts = np.repeat(starts, n_matches)
        ngram_indices = concat_ranges(first_match, n_matches)
        is_exact = _ngrams_equal(
            word_ids, starts, self.word_ids, self.starts[ngram_indices], self.length
        )
        return starts[is_exact], ngram_indices[is_exact]

    def items_of(
        self, text_indices: np.ndarray, ngram_indices: np.ndarray
    ) -> np.ndarray:
        """Map (text, n-gram) pairs to distinct (text, item) pairs, returned as a two-row array."""
        pairs = [np.empty((2, 0), np.int64)]
        group_starts = np.flatnonzero(changes(text_indices))
        for text_idx, ngrams in zip(
            text_indices[group_starts],
            np.split(ngram_indices, group_starts[1:]),
            strict=False,
        ):
            ngrams = np.unique(ngrams)
            items = np.unique(
                self.items[
                    concat_ranges(
                        self.item_bounds[ngrams],
                        self.item_bounds[ngrams + 1] - self.item_bounds[ngrams],
                    )
                ]
            )
            pairs.append(np.stack([np.full(len(items), text_idx), items]))
        return np.hstack(pairs)


class BenchmarkIndex:
    """N-gram index over benchmark items. An item shorter than ``window`` words is indexed as a single n-gram."""

    def __init__(self, item_ids: list[str | None], texts: list[str], window: int):
        words = split_words(pa.array(texts, pa.string()), NON_ALPHANUMERIC, lower=True)
        ngram_lengths = np.minimum(np.diff(words.bounds), window)[
            parent_indices(words.bounds)
        ]
        in_bounds = count_remaining_words(words.bounds) >= ngram_lengths
        self.item_ids = pa.array(item_ids, pa.string())
        self.vocabulary = words.vocabulary
        self.by_length: dict[int, _WindowIndex] = {}
        # Prefilter on hash prefixes, so that most lookups can skip the binary search.
        self.occupied = np.zeros(1 << _FILTER_BITS, bool)
        for n, hashes in enumerate(iter_ngram_hashes(words.hashes(), window), 1):
            if len(starts := np.flatnonzero(in_bounds & (ngram_lengths == n))):
                self.by_length[n] = _WindowIndex(words, hashes, starts, n)
                self.occupied[hashes[starts] >> (64 - _FILTER_BITS)] = True

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, the words covered by benchmark n-grams, and the matching item ids."""
        words = split_words(texts, NON_ALPHANUMERIC, lower=True)
        word_ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        text_indices = parent_indices(words.bounds)
        n_remaining = count_remaining_words(words.bounds)
        is_hit = np.zeros(len(text_indices), bool)
        pairs = [np.empty((2, 0), np.int64)]
        for n, hashes in enumerate(
            iter_ngram_hashes(words.hashes(), max(self.by_length, default=1)), 1
        ):
            if index := self.by_length.get(n):
                candidates = np.flatnonzero(
                    self.occupied[hashes >> (64 - _FILTER_BITS)] & (n_remaining >= n)
                )
                starts, ngram_indices = index.find(word_ids, hashes, candidates)
                is_hit |= coverage_mask(starts, n, len(text_indices))
                pairs.append(index.items_of(text_indices[starts], ngram_indices))
        hits, (matched_texts, matched_items) = np.flatnonzero(is_hit), np.unique(
            np.hstack(pairs), axis=1
        )
        positions = [
            hits - words.bounds[text_indices[hits]],
            words.starts[hits],
            words.starts[hits] + words.lengths[hits],
        ]
        columns = [
            np.diff(words.bounds),
            to_lists(
                pa.StructArray.from_arrays(positions, ["number", "start", "stop"]),
                np.searchsorted(hits, words.bounds),
            ),
            to_lists(
                self.item_ids.take(matched_items),
                np.searchsorted(matched_texts, np.arange(len(texts) + 1)),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "words", "item_ids"])


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and a ``contaminated`` flag for each row.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. ``spans`` holds the
    ``start`` and ``stop`` UTF-8 byte offsets of each run of matched words. Rows are evaluated independently, so ids
    may be null or duplicated. A benchmark item without words matches nothing, duplicate items count once, and
    an item with a null id still matches words but is omitted from ``item_ids``.
    """
    return _flag_contaminated(docs, benchmark, rule).drop("doc")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop contaminated documents or, with ``remove="spans"``, keep all documents and remove every matched span."""
    if remove not in ("documents", "spans"):
        raise ValueError('remove must be "documents" or "spans"')
    flagged = _flag_contaminated(docs, benchmark, rule)
    if remove == "documents":
        return flagged.filter("NOT contaminated").select("doc.*")
    cleaned = with_text(
        col("doc"),
        _text_outside_spans(sanitize_text("doc.text").cast("binary"), col("spans")),
        docs.columns,
    )
    return flagged.select(
        when(col("n_hit") > 0, cleaned).otherwise(col("doc")).alias("doc")
    ).select("doc.*")


def _iter_shard_indexes(benchmark: DataFrame, window: int) -> Iterator[BenchmarkIndex]:
    """Build an index for each benchmark shard on the executors, then collect the indexes one at a time."""
    ship_package(benchmark.sparkSession)

    def build_index(items: pa.Table) -> pa.Table:
        serialized = pickle.dumps(
            BenchmarkIndex(
                items["item_id"].to_pylist(), items["text"].to_pylist(), window
            )
        )
        starts = list(range(0, len(serialized), SLICE_BYTES))
        chunks = [serialized[start : start + SLICE_BYTES] for start in starts]
        return pa.table(
            {
                "share": pa.repeat(items["share"][0], len(starts)),
                "start": starts,
                "piece": chunks,
            }
        )

    with scratch_folder(benchmark.sparkSession) as folder:
        by_shard = _shard_benchmark(benchmark, folder).groupBy("share")
        indexes = checkpoint(
            by_shard.applyInArrow(build_index, "share long, start long, piece binary"),
            folder,
            ["share"],
        )
        shard_ids = sorted(
            row.share for row in indexes.filter("start = 0").select("share").collect()
        )
        for shard_id in shard_ids:
            chunks = sorted(
                indexes.filter(col("share") == shard_id)
                .select("start", "piece")
                .collect()
            )
            yield pickle.loads(b"".join(chunk for _, chunk in chunks))
    if not shard_ids:
        yield BenchmarkIndex([], [], window)


def _shard_benchmark(benchmark: DataFrame, folder: Location) -> DataFrame:
    """Deduplicate items and assign each a shard id, ``share``: its cumulative byte offset // ``MAX_SHARE_BYTES``."""
    n_buckets = get_shuffle_partitions(benchmark.sparkSession)
    size = octet_length("text").cast("long") + 1
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    items = checkpoint(
        items.withColumn("cell", pmod(F.hash("item_id", "text"), lit(n_buckets))),
        folder,
    )
    bucket_sizes = dict(items.groupBy("cell").agg(F.sum(size)).collect())
    bucket_offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(n_buckets)), initial=0
    )
    bucket_offset = get(
        array(*(lit(offset).cast("long") for offset in bucket_offsets)), col("cell")
    )
    offset = (
        bucket_offset
        + F.sum(size).over(Window.partitionBy("cell").orderBy("item_id", "text"))
        - size
    )
    return items.select(
        "item_id", "text", floor(offset / MAX_SHARE_BYTES).alias("share")
    )


def _add_shard_hits(rows: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Merge the hits from one benchmark shard with those from earlier shards."""
    broadcast_index = rows.sparkSession.sparkContext.broadcast(index)
    hits = map_texts(
        rows.sparkSession,
        lambda texts: broadcast_index.value.scan(texts),
        _HITS_SCHEMA,
        "doc.text",
    )
    if "hits" not in rows.columns:
        return rows.withColumn("hits", hits)
    merged = (
        sort_array(array_union(f"hits.{name}", f"more.{name}")).alias(name)
        for name in ("words", "item_ids")
    )
    # The checkpoint forces a stage boundary, so a task never holds two shard indexes in memory.
    return (
        checkpoint(rows)
        .withColumn("more", hits)
        .withColumn("hits", struct("hits.n_words", *merged))
        .drop("more")
    )


def _flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    rows = wrapped(docs)
    for index in _iter_shard_indexes(benchmark, rule.window):
        rows = _add_shard_hits(rows, index)
    n_hit = F.size("hits.words").cast("long")
    return rows.select(
        "doc_id",
        "doc",
        "hits.n_words",
        n_hit.alias("n_hit"),
        sort_array(array_distinct(array_compact("hits.item_ids"))).alias("item_ids"),
        _merge_word_spans(col("hits.words")).alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= rule.percent * col("hits.n_words"))).alias(
            "contaminated"
        ),
    )


def _merge_word_spans(words: Column) -> Column:
    """Merge each run of consecutive words into a single span."""

    def without_neighbour(offset: int) -> Column:
        return F.filter(
            words,
            lambda word, i: ~get(words, i + offset).number.eqNullSafe(
                word.number + offset
            ),
        )

    return zip_with(
        without_neighbour(-1),
        without_neighbour(1),
        lambda first, last: struct(first.start.alias("start"), last.stop.alias("stop")),
    )


def _text_outside_spans(utf8: Column, spans: Column) -> Column:
    """Concatenate the text before, between and after the spans."""
    starts = array_prepend(spans.stop, 0)
    stops = array_append(spans.start, F.length(utf8).cast("long"))
    segments = zip_with(
        starts,
        stops,
        lambda start, stop: substring(utf8, start + 1, stop - start).cast("string"),
    )
    return array_join(segments, "")
