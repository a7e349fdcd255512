"""Compute exact counts of short phrases (n-grams) using an FM-index per text shard and tree aggregation across shards.

Most phrases occur once per shard, so one Spark row per phrase would be several times larger than the text. Instead,
each shard hashes its phrases into a bounded number of partitions, each of which is shuffled as one compressed row.
A task sums one partition over a bounded number of shards. If that does not cover all shards, it splits the sums into
finer partitions for the next level. Every task therefore holds about one shard's worth of phrases at any corpus size,
and even the most frequent phrase appears only once per input row.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    octet_length,
    spark_partition_id,
    split,
    substring_index,
    unhex,
    xxhash64,
)

from fairfunnel.functions.arithmetic import total, integer_divide
from fairfunnel.llm.arrays import (
    lengths_to_offsets,
    changes,
    from_binary,
    parent_indices,
    pack_counts,
    to_binary,
    unpack_counts,
)
from fairfunnel.llm.execution import sanitize_text, iter_text_shards
from fairfunnel.llm.fm_index import SEPARATOR, BidirectionalIndex
from fairfunnel.llm.words import hash_bytes, split_words
from fairfunnel.plans.workers import ship_package

# Phrases never span a byte in PHRASE_BREAKS. WORD_BREAKS delimit the words within a phrase.
PHRASE_BREAKS = b".,;:!?\n\v\f\r"
WORD_BREAKS = b" \t"
UNKNOWN_LANGUAGE = "und"

SHARD_BYTES = 6 << 20
MAX_FAN_OUT = 1024

_IS_BREAK = bytes(code in PHRASE_BREAKS for code in range(256))
_PARTITIONS_SCHEMA = "part long, shard long, keys binary, counts binary"


class _PartitionedCounts(NamedTuple):
    """Phrases and their counts. Partition ``i`` is the slice from ``bounds[i]`` to ``bounds[i + 1]``."""

    keys: pa.BinaryArray
    counts: np.ndarray
    bounds: np.ndarray


def _order_by_partition(
    hashes: np.ndarray, fan_out: int
) -> tuple[np.ndarray, np.ndarray]:
    partition_ids = (hashes % fan_out).astype(np.uint16)
    return np.argsort(partition_ids, kind="stable"), lengths_to_offsets(
        np.bincount(partition_ids, minlength=fan_out)
    )


def _count_shard(
    shard: pa.RecordBatch, longest: int, fan_out: int
) -> Iterator[_PartitionedCounts]:
    """Yield a shard's phrase counts for each length from 0 to ``longest``, hashed into ``fan_out`` partitions.

    A phrase's key is its ``lang``, then each word prefixed with a space, then a newline. The empty phrase holds
    the total word count for its language. A phrase's partition is derived from its word hashes, so each key is
    materialized only once, already in partition order.
    """
    words = split_words(shard["text"], PHRASE_BREAKS + WORD_BREAKS, lower=True)
    languages = shard["lang"]
    languages = languages.cast(pa.binary()).dictionary_encode()
    ids, language_indices, vocab_indices = words.per_label(languages.indices.to_numpy())

    (raw, text_starts), text_indices = from_binary(shard["text"]), parent_indices(
        words.bounds
    )
    breaks = np.flatnonzero(np.frombuffer(raw.tobytes().translate(_IS_BREAK), bool))
    is_segment_start = np.append(changes(text_indices), True)
    is_segment_start[
        np.searchsorted(words.starts + text_starts[text_indices], breaks)
    ] = True
    index = BidirectionalIndex(
        np.insert(ids + 1, np.flatnonzero(is_segment_start), SEPARATOR), longest
    )

    spaced_words = pc.binary_join_element_wise(b"", words.vocabulary, b" ").take(
        vocab_indices
    )
    key_prefixes = pc.binary_join_element_wise(
        languages.dictionary.take(language_indices), spaced_words, b""
    )
    hashes = [
        (hash_bytes(spaced_words, seed=pos) % fan_out).astype(np.int32)
        for pos in range(longest)
    ]

    def append_newline(keys: pa.BinaryArray) -> pa.BinaryArray:
        return pc.binary_join_element_wise(keys, b"\n", b"")

    order, bounds = _order_by_partition(hash_bytes(languages.dictionary), fan_out)
    n_words = np.bincount(language_indices[ids], minlength=len(order))
    yield _PartitionedCounts(
        append_newline(languages.dictionary.take(order)), n_words[order], bounds
    )
    for length, ngrams in enumerate(index.levels(), 1):
        symbols, fragments_by_pos = ngrams.symbols - 1, [
            key_prefixes,
            *[spaced_words] * (length - 1),
        ]
        order, bounds = _order_by_partition(
            sum(hashes[pos].take(symbols[:, pos]) for pos in range(length)), fan_out
        )
        fragments = pa.concat_arrays(
            [*fragments_by_pos[:-1], append_newline(fragments_by_pos[-1])]
        )
        fragment_indices = symbols.take(order, axis=0) + np.arange(
            length, dtype=np.int32
        ) * len(spaced_words)
        data, offsets = from_binary(fragments.take(fragment_indices.ravel()))
        yield _PartitionedCounts(
            to_binary(data, offsets[::length]), ngrams.counts.take(order), bounds
        )


def _serialize_partitions(
    chunks: Iterable[_PartitionedCounts], first_partition: int, shard_id: int
) -> pa.RecordBatch:
    """Serialize each non-empty partition as one compressed row."""
    keys = defaultdict(list)
    counts = defaultdict(list)
    for chunk in chunks:
        (data, offsets), bounds = from_binary(chunk.keys), chunk.bounds
        for partition in np.flatnonzero(np.diff(bounds)).tolist():
            keys[partition].append(
                data[offsets[bounds[partition]] : offsets[bounds[partition + 1]]]
            )
            counts[partition].append(
                chunk.counts[bounds[partition] : bounds[partition + 1]]
            )
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "part": first_partition + np.fromiter(keys, np.int64),
            "shard": np.full(len(keys), shard_id),
            "keys": pa.array(
                [compress(b"".join(slices)) for slices in keys.values()], pa.binary()
            ),
            "counts": pa.array(
                [pack_counts(np.concatenate(slices)) for slices in counts.values()],
                pa.binary(),
            ),
        }
    )


def _sum_phrase_counts(table: pa.Table) -> tuple[pa.BinaryArray, np.ndarray]:
    data = np.frombuffer(
        b"".join(map(zstandard.decompress, table["keys"].to_pylist())), np.uint8
    )
    keys = to_binary(
        data, np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    ).dictionary_encode()
    sums = np.zeros(len(keys.dictionary), np.int64)
    np.add.at(
        sums,
        keys.indices.to_numpy(),
        np.concatenate([*map(unpack_counts, table["counts"].to_pylist())]),
    )
    return keys.dictionary, sums


def _count_shard_phrases(
    longest: int,
    shard_bytes: int,
    fan_out: int,
    n_levels: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in iter_text_shards(batches, shard_bytes):
        shard_id = shard["draw"][0].as_py() % fan_out**n_levels
        yield _serialize_partitions(_count_shard(shard, longest, fan_out), 0, shard_id)


def count_phrases(
    docs: DataFrame,
    longest: int = 3,
    min_count: int = 10,
    *,
    shard_bytes: int = SHARD_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Count phrases of up to ``longest`` words, keeping those that occur at least ``min_count`` times.

    The result has ``lang``, ``phrase`` and ``count``. A-Z are lowercased, overlapping occurrences are counted, and
    words are joined by one space. The empty phrase holds the total word count for its language. A null ``lang``
    becomes ``und``, a null ``text`` has no words, and duplicate rows are each counted. ``min_count`` applies only
    to the final totals, so sharding does not affect the result.
    """
    ship_package(docs.sparkSession)
    # Hex-encode the language so it cannot contain the key delimiters.
    language = F.hex(coalesce("lang", lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(language.alias("lang"), sanitize_text().alias("text"))
    n_shards = max(
        math.ceil(docs.agg(total(octet_length("text"))).first()[0] / shard_bytes), 2
    )
    n_levels = math.ceil(math.log(n_shards, max_fan_out))
    fan_out = math.ceil(n_shards ** (1 / n_levels))

    def merge_level(level: int, partitions: DataFrame) -> DataFrame:
        def sum_and_repartition(key: tuple, table: pa.Table) -> pa.Table:
            keys, sums = _sum_phrase_counts(table)
            order, bounds = _order_by_partition(hash_bytes(keys, seed=level), fan_out)
            partitioned = _PartitionedCounts(keys.take(order), sums[order], bounds)
            return pa.table(
                _serialize_partitions(
                    [partitioned], key[0].as_py() * fan_out, key[1].as_py()
                )
            )

        regrouped = partitions.withColumn(
            "shard", integer_divide("shard", lit(fan_out))
        )
        return regrouped.groupBy("part", "shard").applyInArrow(
            sum_and_repartition, _PARTITIONS_SCHEMA
        )

    def sum_and_filter(table: pa.Table) -> pa.Table:
        keys, sums = _sum_phrase_counts(table)
        return pa.table({"key": keys.cast(pa.string()), "count": sums}).filter(
            sums >= min_count
        )

    # Route all of a task's shards to the same merge groups, so a retried task sends each group the same totals
    # even if its input rows arrive in a different order.
    keyed_texts = texts.withColumn("draw", xxhash64(spark_partition_id()))
    partitions = keyed_texts.mapInArrow(
        partial(_count_shard_phrases, longest, shard_bytes, fan_out, n_levels),
        _PARTITIONS_SCHEMA,
    )
    for level in range(1, n_levels):
        partitions = merge_level(level, partitions)
    frequent = partitions.groupBy("part").applyInArrow(
        sum_and_filter, "key string, count long"
    )
    fields = split(substring_index("key", "\n", 1), " ", 2)
    phrase = coalesce(get(fields, 1), lit(""))
    return frequent.select(
        unhex(fields[0]).cast("string").alias("lang"), phrase.alias("phrase"), "count"
    )
