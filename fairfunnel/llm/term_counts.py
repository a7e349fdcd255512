"""Count the frequent terms of each language per source, in two passes over the texts.

The first pass computes exact document frequencies and keeps the terms that meet the minimum. These are
hash-partitioned into shards, and tasks build a minimal perfect hash for each shard. The second pass looks up every
term in the broadcast hashes and increments its slot in a dense per-source vector, so no term is shuffled again.

Each broadcast holds a *wave*: a size-bounded group of shards. If the vocabulary needs several waves, the texts are
partitioned by wave first, so each word is still looked up only once.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
)

from fairfunnel.functions.arithmetic import total
from fairfunnel.llm.arrays import (
    changes,
    parent_indices,
    pack_counts,
    concat_ranges,
    to_lists,
    unpack_counts,
)
from fairfunnel.llm.execution import (
    LARGE_ROW_WRITE_OPTIONS,
    adaptive_join,
    checkpoint,
    sanitize_text,
    iter_text_shards,
)
from fairfunnel.llm.perfect_hash import STORAGE_SCHEMA, PerfectHash
from fairfunnel.llm.words import TokenizedTexts, hash_bytes, split_words
from fairfunnel.plans.frames import union_all
from fairfunnel.plans.skew import skew_join
from fairfunnel.plans.workers import ship_package
from fairfunnel.sources.filesystem import Location

# Term separators: every ASCII byte that is not a letter.
NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

_TEXT_BYTES = 8 << 20
# Storage overhead per term: an offset, plus its share of the bit vectors and rank index.
_BYTES_PER_TERM = 5
_COUNTS_SCHEMA = "lang string, source string, shard long, counts binary"


class MemoryLimits(NamedTuple):
    """Size limits that bound memory use. They affect how the work is partitioned, never the term counts."""

    shard_terms: int = 1 << 15
    wave_bytes: int = 48 << 20
    open_slots: int = 1 << 25


class TermCounts(NamedTuple):
    """The vocabulary ``shards`` of each language, and the packed ``counts`` per source and shard."""

    shards: DataFrame
    counts: DataFrame


def _hash_to_wave(hashes: np.ndarray, n_waves: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64) % n_waves


def _group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with the indices where it occurs."""
    order = np.argsort(labels, kind="stable")
    group_starts = np.flatnonzero(changes(labels[order]))
    return zip(
        labels[order[group_starts]].tolist(),
        np.split(order, group_starts[1:]),
        strict=False,
    )


def _tokenize_terms(batch: pa.RecordBatch) -> TokenizedTexts:
    return split_words(batch["text"], NON_LETTERS, lower=True)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_shards(batches, _TEXT_BYTES):
        words = _tokenize_terms(batch)
        languages = batch["lang"].dictionary_encode()
        term_ids, term_lang_ids, vocab_ids = words.per_label(
            languages.indices.to_numpy()
        )
        doc_term_keys = np.sort(parent_indices(words.bounds) << 32 | term_ids)
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(term_lang_ids),
                "term": words.vocabulary.take(vocab_ids),
                "n_docs": np.bincount(
                    doc_term_keys[changes(doc_term_keys)] & 0xFFFFFFFF
                ),
            }
        )


def _with_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.append_column("hash", pa.array(hash_bytes(batch["term"]).view(np.int64)))
        for batch in batches
    )


def _build_shard(key: tuple, rows: pa.Table) -> pa.Table:
    terms = rows["term"].combine_chunks().drop_null().sort()
    hash_row = PerfectHash.build(terms, hash_bytes(terms)).to_row()
    hash_row["level_sizes"] = pa.scalar(hash_row["level_sizes"], pa.list_(pa.int64()))
    return pa.Table.from_pylist(
        [{"lang": key[0], "shard": key[1], "n_terms": len(terms), **hash_row}]
    )


def _build_shards(
    vocabulary: DataFrame, languages: DataFrame, n_waves: int, shard_terms: int
) -> DataFrame:
    """Build a perfect hash per shard, where ``shard % n_waves`` is the wave. Every language has shard 0, even empty."""
    with_wave = vocabulary.withColumn("wave", shiftrightunsigned("hash", 32) % n_waves)
    shard_counts = with_wave.groupBy("lang", "wave").agg(
        ceil(count("*") / shard_terms).alias("width")
    )
    shard_id = col("wave") + col("hash").bitwiseAND(0xFFFFFFFF) % col("width") * n_waves
    sharded = adaptive_join(with_wave, shard_counts, ["lang", "wave"]).select(
        "lang", shard_id.alias("shard"), "term"
    )
    shard_ids = sequence(
        "wave", col("wave") + (col("width") - 1) * n_waves, lit(n_waves).cast("long")
    )
    all_shards = shard_counts.select("lang", explode(shard_ids).alias("shard")).union(
        languages.select("lang", lit(0))
    )
    grouped = sharded.unionByName(all_shards, allowMissingColumns=True).groupBy(
        "lang", "shard"
    )
    return grouped.applyInArrow(
        _build_shard, f"lang string, shard long, n_terms long, {STORAGE_SCHEMA}"
    )


def _split_by_wave(
    n_waves: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Regroup the terms of each batch into one space-separated text per wave, language and source."""
    for batch in iter_text_shards(batches, _TEXT_BYTES):
        batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        words = _tokenize_terms(batch)
        labels = (
            batch[name].dictionary_encode().indices.to_numpy()
            for name in ("lang", "source")
        )
        group_ids = np.cumsum(changes(*labels))
        waves = _hash_to_wave(hash_bytes(words.vocabulary), n_waves)[words.ids]
        order = np.argsort(waves, kind="stable")
        waves = waves[order]
        text_indices = parent_indices(words.bounds)[order]
        starts = np.flatnonzero(changes(waves, group_ids[text_indices]))
        joined = pc.binary_join(
            to_lists(
                words.vocabulary.take(words.ids[order]), np.append(starts, len(order))
            ),
            b" ",
        )
        rows = batch.select(["lang", "source"]).take(text_indices[starts])
        yield rows.append_column("text", joined.cast(pa.string())).append_column(
            "wave", pa.array(waves[starts])
        )


class _Vocabulary:
    """One language's shards within a wave, with their slot ranges concatenated."""

    def __init__(self, rows: list[dict]):
        self.shards = [row["shard"] for row in rows]
        self.hashes = [PerfectHash.from_row(row) for row in rows]
        self.bounds = np.cumsum([0, *(row["n_terms"] for row in rows)])

    def slots(self, terms: pa.BinaryArray) -> np.ndarray:
        """Return the slot of each term. Out-of-vocabulary terms share one extra slot at the end."""
        hashes = hash_bytes(terms)
        slots = np.full(len(terms), self.bounds[-1])
        for shard_index, term_indices in _group_indices_by_label(
            (hashes.view(np.int64) & 0xFFFFFFFF) % len(self.hashes)
        ):
            shard_slots = self.hashes[shard_index].slots(
                terms.take(term_indices), hashes[term_indices]
            )
            slots[term_indices[shard_slots >= 0]] = (
                self.bounds[shard_index] + shard_slots[shard_slots >= 0]
            )
        return slots


class _TermCounter:
    """The dense count vectors of one task, keyed by language and source."""

    def __init__(self, wave: dict[str, list[dict]]):
        self._vocabularies = {
            language: _Vocabulary(rows) for language, rows in wave.items()
        }
        self._counters: dict[tuple[str, str], np.ndarray] = {}
        self._n_slots = self._n_words = 0

    def add(self, batch: pa.RecordBatch, open_slots: int) -> Iterator[pa.RecordBatch]:
        """Count the terms in a batch, flushing whenever the counters exceed ``open_slots`` slots or could overflow."""
        words = _tokenize_terms(batch)
        languages = batch["lang"].dictionary_encode()
        text_lang_ids = languages.indices.to_numpy()
        sources = batch["source"].dictionary_encode()
        term_ids, term_lang_ids, vocab_ids = words.per_label(text_lang_ids)
        lang_names = languages.dictionary.to_pylist()
        slots = np.empty_like(term_lang_ids)
        lengths = np.diff(words.bounds)
        for lang_id, term_indices in _group_indices_by_label(term_lang_ids):
            if vocabulary := self._vocabularies.get(lang_names[lang_id]):
                slots[term_indices] = vocabulary.slots(
                    words.vocabulary.take(vocab_ids[term_indices])
                )
        for key, text_indices in _group_indices_by_label(
            text_lang_ids.astype(np.int64) << 32 | sources.indices.to_numpy()
        ):
            if (language := lang_names[key >> 32]) in self._vocabularies:
                word_slots = slots[
                    term_ids[
                        concat_ranges(words.bounds[text_indices], lengths[text_indices])
                    ]
                ]
                np.add.at(
                    self._counter(
                        language, sources.dictionary[key & 0xFFFFFFFF].as_py()
                    ),
                    word_slots,
                    np.uint32(1),
                )
                self._n_words += len(word_slots)
                if self._n_slots > open_slots or self._n_words >= 1 << 31:
                    yield from self.flush()

    def _counter(self, language: str, source: str) -> np.ndarray:
        if (language, source) not in self._counters:
            self._counters[language, source] = np.zeros(
                self._vocabularies[language].bounds[-1] + 1, np.uint32
            )
            self._n_slots += len(self._counters[language, source])
        return self._counters[language, source]

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Emit every counter as one row per shard, then reset the counters."""
        for (language, source), counter in self._counters.items():
            vocabulary = self._vocabularies[language]
            by_shard = zip(
                vocabulary.shards,
                np.split(counter, vocabulary.bounds[1:]),
                strict=False,
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "lang": language,
                        "source": source,
                        "shard": shard,
                        "counts": pack_counts(n),
                    }
                    for shard, n in by_shard
                ]
            )
        self._counters, self._n_slots, self._n_words = {}, 0, 0


def _count_partition_terms(
    wave: Broadcast, open_slots: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = _TermCounter(wave.value)
    for batch in iter_text_shards(batches, _TEXT_BYTES):
        yield from counter.add(batch, open_slots)
    yield from counter.flush()


def sum_packed_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the packed ``counts`` element-wise per key and add their total ``n``. Groups are streamed in batches."""

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            unpack_counts(packed)
            for batch in batches
            for packed in batch["counts"].to_pylist()
        )
        key_values = dict(zip(keys, key, strict=True))
        yield pa.RecordBatch.from_pylist(
            [{**key_values, "counts": pack_counts(sums), "n": int(sums.sum())}]
        )

    schema = counts.select(*keys, "counts", lit(None).cast("long").alias("n")).schema
    return counts.groupBy(*keys).applyInArrow(sum_group, schema)


def _count_wave(
    texts: DataFrame, shards: DataFrame, open_slots: int, checkpoint_dir: Location
) -> DataFrame:
    shards_by_language: dict[str, list[dict]] = {}
    for row in shards.toArrow().sort_by("shard").to_pylist():
        shards_by_language.setdefault(row["lang"], []).append(row)
    wave_broadcast = texts.sparkSession.sparkContext.broadcast(shards_by_language)
    try:
        counts = texts.mapInArrow(
            partial(_count_partition_terms, wave_broadcast, open_slots), _COUNTS_SCHEMA
        )
        return checkpoint(
            sum_packed_counts(counts, ["lang", "source", "shard"]),
            checkpoint_dir,
            **LARGE_ROW_WRITE_OPTIONS,
        )
    finally:
        wave_broadcast.destroy()


def count_terms(
    docs: DataFrame,
    min_docs: int,
    checkpoint_dir: Location,
    limits: MemoryLimits = MemoryLimits(),
) -> TermCounts:
    """Count, per ``lang`` and ``source``, the terms that occur in at least ``min_docs`` texts of that language.

    A term is a run of letters and non-ASCII characters, with A to Z lowercased. Nulls are treated as empty strings.
    ``counts`` is null where a source has no words in a shard's wave. The results need ``checkpoint_dir`` to exist.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        *(sanitize_text(name).alias(name) for name in ("lang", "source", "text"))
    )
    groups = checkpoint(texts.select("lang", "source").distinct(), checkpoint_dir)
    doc_freqs = texts.drop("source").mapInArrow(
        _count_document_frequencies, "lang string, term binary, n_docs long"
    )
    frequent = (
        doc_freqs.groupBy("lang", "term")
        .agg(F.sum("n_docs").alias("n_docs"))
        .filter(col("n_docs") >= min_docs)
    )
    vocabulary = checkpoint(
        frequent.drop("n_docs").mapInArrow(
            _with_hashes, "lang string, term binary, hash long"
        ),
        checkpoint_dir,
    )

    n_bytes = vocabulary.agg(total(octet_length("term") + _BYTES_PER_TERM)).first()[0]
    n_waves = max(math.ceil(n_bytes / limits.wave_bytes), 1)
    built_shards = _build_shards(
        vocabulary, groups.select("lang").distinct(), n_waves, limits.shard_terms
    )
    shards = checkpoint(built_shards, checkpoint_dir, **LARGE_ROW_WRITE_OPTIONS)
    texts_by_wave = [texts]
    if n_waves > 1:
        split = texts.mapInArrow(
            partial(_split_by_wave, n_waves),
            "lang string, source string, text string, wave long",
        )
        split = checkpoint(
            split, checkpoint_dir, split_by=["wave"], **LARGE_ROW_WRITE_OPTIONS
        )
        texts_by_wave = [
            split.filter(col("wave") == wave).drop("wave") for wave in range(n_waves)
        ]
    wave_counts = union_all(
        _count_wave(
            wave_texts,
            shards.filter(f"shard % {n_waves} = {wave} AND n_terms > 0"),
            limits.open_slots,
            checkpoint_dir,
        )
        for wave, wave_texts in enumerate(texts_by_wave)
    )
    source_shards = skew_join(
        groups, shards.select("lang", "shard", "n_terms"), ["lang"], "inner"
    )
    counts = source_shards.join(
        wave_counts.hint("merge"), ["lang", "source", "shard"], "left"
    )
    return TermCounts(shards, counts.fillna(0, "n"))
