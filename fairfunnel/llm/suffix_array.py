"""Find substrings repeated across pages of the same host using a distributed suffix array.

A suffix starts at every token with at least ``min_length`` tokens left in its block. A substring cannot occur on more
pages than its parts, so suffixes are only sorted to that depth; longer repeats are chains of overlapping matches.

Each suffix is shuffled as a small fixed-size record: its position and a 63-bit prefix hash (``beginning``) of those
tokens and the host. A host's suffixes are partitioned by prefix hash into buckets (*lanes*), with more lanes for larger
hosts. Each task sorts its lanes and counts the distinct pages in each interval of equal hashes, which represents one
substring. Hot prefixes too large for one task are partitioned by page instead, and Spark aggregates their page counts.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
)

from fairfunnel.llm.arrays import (
    lengths_to_offsets,
    changes,
    from_binary,
    argsort_hashes,
    parent_indices,
    concat_ranges,
    to_binary,
)
from fairfunnel.llm.execution import adaptive_join, checkpoint, iter_slices
from fairfunnel.llm.words import iter_ngram_hashes, mix64, split_words
from fairfunnel.plans.frames import union_all
from fairfunnel.plans.skew import (
    get_hot_key_threshold,
    skew_join,
    get_shuffle_partitions,
)
from fairfunnel.plans.workers import coalesce_batches
from fairfunnel.sources.filesystem import Location

# Number of sequential sort passes (waves). Each wave frees its disk space before the next starts.
_N_WAVES = 7
# Bounds on input text bytes per lane; the target grows with the corpus. Lanes of small hosts are sorted together.
_MIN_LANE_BYTES = 1 << 20
_MAX_LANE_BYTES = 4 << 20
_SAMPLES_PER_HOT_PREFIX = 200

_SUFFIX_DTYPE = np.dtype([("beginning", "<i8"), ("block", "<i4"), ("start", "<i4")])
_PARTITIONED_SUFFIXES_SCHEMA = "lane long, host long, page long, suffixes binary"
_MATCHES_SCHEMA = (
    "page long, block int, start int, n_suffixes long, n_pages long, hot_beginning long"
)


def _extract_suffixes(
    pages: pa.RecordBatch, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all suffixes in a batch of pages and the row index of each.

    Blocks shorter than ``min_length`` are padded with their entry in ``marks``, which represents their markup.
    """
    lines = pc.split_pattern(pages["text"], "\n")
    words = split_words(lines.flatten())
    block_bounds = lengths_to_offsets(lines.value_lengths().to_numpy())
    n_words = np.diff(words.bounds)
    bounds = lengths_to_offsets(np.maximum(n_words, min_length))
    tokens = np.repeat(
        pages["marks"].flatten().to_numpy().astype(np.uint64), np.diff(bounds)
    )
    tokens[concat_ranges(bounds[:-1], n_words)] = words.hashes()

    *_, ngram_hashes = iter_ngram_hashes(tokens, min_length)
    n_suffixes = np.diff(bounds) - min_length + 1
    block_rows = parent_indices(block_bounds)
    starts = concat_ranges(bounds[:-1], n_suffixes)
    row_idx = np.repeat(block_rows, n_suffixes)
    suffixes = np.empty(len(starts), _SUFFIX_DTYPE)
    suffixes["beginning"] = mix64(
        ngram_hashes[starts] + pages["host"].to_numpy().view(np.uint64)[row_idx]
    ) >> np.uint64(1)
    suffixes["block"] = np.repeat(
        np.arange(len(block_rows)) - block_bounds[block_rows], n_suffixes
    )
    suffixes["start"] = starts - np.repeat(bounds[:-1], n_suffixes)
    return suffixes, row_idx


def _deduplicate_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate pages by ``version`` within each batch to avoid processing redundant copies."""
    for batch in batches:
        deduplicated = batch.take(
            np.unique(batch["version"].to_numpy(), return_index=True)[1]
        )
        yield from (
            deduplicated[row_slice] for row_slice in iter_slices(deduplicated["text"])
        )


def _deal(
    min_length: int, hot: list[int], wave: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition suffixes into lanes, emitting one row per page and lane in this wave, with suffixes in text order."""
    for pages in _deduplicate_pages(batches):
        suffixes, row_idx = _extract_suffixes(pages, min_length)
        partition_keys = suffixes["beginning"].copy()
        is_hot = np.isin(suffixes["beginning"], hot)
        partition_keys[is_hot] = pages["page"].to_numpy()[row_idx[is_hot]]
        lanes = (
            pages["first_lane"].to_numpy()[row_idx]
            + partition_keys % pages["n_lanes"].to_numpy()[row_idx]
        )
        selected = np.flatnonzero(lanes % _N_WAVES == wave)
        selected = selected[np.argsort(lanes[selected], kind="stable")]
        group_starts = np.flatnonzero(changes(lanes[selected], row_idx[selected]))
        yield pa.record_batch(
            {
                "lane": lanes[selected[group_starts]],
                "host": pages["host"].take(row_idx[selected[group_starts]]),
                "page": pages["page"].take(row_idx[selected[group_starts]]),
                "suffixes": to_binary(
                    suffixes.take(selected), np.append(group_starts, len(selected))
                ),
            }
        )


def sort_suffixes(
    group_keys: np.ndarray, tokens: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each entry's longest common prefix (LCP) length with the previous entry.

    Suffixes are sorted by ``group_keys`` first, and the LCP is 0 at group boundaries.
    """
    lengths = np.diff(bounds)
    padded = np.full((len(lengths), lengths.max() + 1), -1)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = tokens
    order = np.lexsort([*padded.T[::-1], group_keys])
    padded = padded[order]
    lcp = np.append(0, ((padded[1:] != padded[:-1]) | (padded[1:] < 0)).argmax(axis=1))
    return order, np.where(changes(group_keys[order]), 0, lcp)


def _count_matching_pages(
    hosts: np.ndarray, prefix_hashes: np.ndarray, pages: np.ndarray
) -> np.ndarray:
    """For each suffix, count the distinct ``pages`` in its interval of the host's suffix array."""
    order, lcp = sort_suffixes(hosts, prefix_hashes, np.arange(len(prefix_hashes) + 1))
    interval_ids = np.empty_like(order)
    interval_ids[order] = np.cumsum(lcp == 0)
    interval_page_keys = np.sort(interval_ids << 32 | pages)
    return np.bincount(interval_page_keys[changes(interval_page_keys)] >> 32)[
        interval_ids
    ]


def _find_matches(
    hot: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive shared suffixes with the same page count.

    Each suffix with a hot prefix forms its own run and retains its prefix hash for later aggregation.
    """
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["suffixes"])
    )
    for lane_batch in coalesce_batches(chunks, _MIN_LANE_BYTES, "lane"):
        suffixes, bounds = from_binary(lane_batch["suffixes"], _SUFFIX_DTYPE)
        prefix_hashes = np.ascontiguousarray(suffixes["beginning"])
        order = argsort_hashes(prefix_hashes.view(np.uint64))
        is_candidate = np.isin(prefix_hashes, hot)
        is_first = changes(prefix_hashes[order])
        is_candidate[order[~(is_first & np.roll(is_first, -1))]] = True
        if not is_candidate.any():
            continue
        suffixes = suffixes[is_candidate]
        prefix_hashes = prefix_hashes[is_candidate]
        row_idx = parent_indices(bounds)[is_candidate]
        pages = lane_batch["page"].dictionary_encode().indices.to_numpy()
        n_pages = _count_matching_pages(
            lane_batch["host"].to_numpy()[row_idx], prefix_hashes, pages[row_idx]
        )
        is_hot = np.isin(prefix_hashes, hot)
        suffix_idx = np.arange(len(row_idx))
        run_starts = np.flatnonzero(
            changes(
                row_idx,
                suffixes["block"],
                suffixes["start"] - suffix_idx,
                n_pages,
                is_hot,
            )
            | is_hot
        )
        matches = {
            "page": lane_batch["page"].take(row_idx[run_starts]),
            "block": suffixes["block"][run_starts],
            "start": suffixes["start"][run_starts],
            "n_suffixes": np.diff(run_starts, append=len(row_idx)),
            "n_pages": n_pages[run_starts],
            "hot_beginning": pa.array(
                prefix_hashes[run_starts], mask=~is_hot[run_starts]
            ),
        }
        yield pa.record_batch(matches).filter((is_hot | (n_pages > 1))[run_starts])


def _extract_prefixes(
    min_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in _deduplicate_pages(batches):
        yield pa.record_batch(
            {
                "beginning": np.ascontiguousarray(
                    _extract_suffixes(pages, min_length)[0]["beginning"]
                )
            }
        )


def _find_hot_prefixes(pages: DataFrame, min_length: int) -> list[int]:
    """Find the most frequent prefixes that would overload a task. The sampled estimate only affects partitioning."""
    spark = pages.sparkSession
    fraction = min(_SAMPLES_PER_HOT_PREFIX / get_hot_key_threshold(spark), 1.0)
    sampled_prefixes = pages.sample(fraction, 0).mapInArrow(
        partial(_extract_prefixes, min_length), "beginning long"
    )
    hot = (
        sampled_prefixes.groupBy("beginning")
        .count()
        .filter(col("count") > fraction * get_hot_key_threshold(spark))
    )
    return [
        row.beginning
        for row in hot.orderBy(desc("count"))
        .limit(_N_WAVES * get_shuffle_partitions(spark))
        .collect()
    ]


def _assign_host_lanes(pages: DataFrame, folder: Location) -> DataFrame:
    """Add ``first_lane`` and ``n_lanes``, which define the range of lanes assigned to each page's host."""
    host_sizes = checkpoint(
        pages.groupBy("host").agg(F.sum(octet_length("text")).alias("size")), folder
    )
    bytes_per_partition = (
        host_sizes.agg(F.sum("size")).first()[0] or 0
    ) / get_shuffle_partitions(pages.sparkSession)
    lane_bytes = min(max(bytes_per_partition, _MIN_LANE_BYTES), _MAX_LANE_BYTES)
    lane_counts = host_sizes.select(
        "host", ceil(col("size") / lane_bytes).alias("n_lanes")
    )
    pages_with_lanes = adaptive_join(
        pages, lane_counts.filter("n_lanes > 1"), ["host"]
    ).fillna({"n_lanes": 1})
    return pages_with_lanes.withColumn("first_lane", shiftrightunsigned("host", 2))


def _merge_adjacent_runs(runs: DataFrame, min_length: int) -> DataFrame:
    """Merge runs split across lanes (gaps and islands): adjacent runs have the same number of skipped suffixes."""
    group_keys = ["page", "block", "n_pages"]
    distinct_runs = (
        runs.select(*group_keys, "start", "n_suffixes").repartition("page").distinct()
    )
    running_total = F.sum("n_suffixes").over(
        Window.partitionBy(*group_keys).orderBy("start")
    )
    islands = distinct_runs.withColumn(
        "left_out", col("start") + col("n_suffixes") - running_total
    )
    length = (F.sum("n_suffixes") + min_length - 1).cast("int").alias("length")
    merged = islands.groupBy(*group_keys, "left_out").agg(
        F.min("start").alias("start"), length
    )
    return merged.select(
        "page", "block", "start", array_repeat("n_pages", "length").alias("n_pages")
    )


def repeated_stretches(
    pages: DataFrame, min_length: int, folder: Location
) -> DataFrame:
    """Return repeated spans in which every ``min_length``-token window occurs on the same number of the host's pages.

    ``pages`` must be a materialized table with ``host``, ``page``, a non-empty ``text`` with one block per line, the
    blocks' ``marks``, and a ``version`` that distinguishes rows of the same page. Each span has a ``page``, a
    ``block``, a ``start`` offset in that block, and an ``n_pages`` array with the page count for each token. Every
    ``min_length``-token window of a block that also occurs on another page is covered by a span. Spans may overlap.
    """
    pages = pages.select("host", "page", "version", "text", "marks")
    hot = _find_hot_prefixes(pages, min_length)
    pages_with_lanes = _assign_host_lanes(pages, folder)

    def process_wave(wave: int) -> DataFrame:
        wave_pages = pages_with_lanes.filter(
            pmod(wave - col("first_lane"), lit(_N_WAVES)) < col("n_lanes")
        )
        suffixes = wave_pages.mapInArrow(
            partial(_deal, min_length, hot, wave), _PARTITIONED_SUFFIXES_SCHEMA
        )
        partitioned = suffixes.repartition("lane").sortWithinPartitions("lane")
        return checkpoint(
            partitioned.mapInArrow(partial(_find_matches, hot), _MATCHES_SCHEMA), folder
        )

    matches = union_all(map(process_wave, range(_N_WAVES)))
    hot_matches = matches.filter(isnotnull("hot_beginning")).drop("n_pages")
    hot_counts = hot_matches.groupBy("hot_beginning").agg(
        count_distinct("page").alias("n_pages")
    )
    runs = matches.filter(isnull("hot_beginning")).unionByName(
        skew_join(hot_matches, hot_counts, ["hot_beginning"])
    )
    return _merge_adjacent_runs(runs.filter("n_pages > 1"), min_length)
