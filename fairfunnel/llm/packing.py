"""Pack documents into fixed-length training sequences in which every source has its target share of the tokens.

Each source's documents form a queue in seeded random order. Deficit round-robin merges the queues into one stream,
which is split into context windows, so only the final window can have padding. The rounds are partitioned into *lanes*
that run in parallel. Each lane starts with exactly the deficits left by the preceding lanes, so the result matches
a single sequential scheduler regardless of partitioning or source size.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    concat,
    desc,
    expr,
    inline_outer,
    length,
    lit,
    shiftright,
    substring,
    xxhash64,
)

from fairfunnel.functions.arithmetic import integer_divide
from fairfunnel.llm.arrays import (
    lengths_to_offsets,
    changes,
    from_binary,
    parent_indices,
    concat_ranges,
    to_binary,
    to_lists,
)
from fairfunnel.llm.execution import adaptive_join, checkpoint, map_texts, sanitize_text
from fairfunnel.llm.round_robin import RoundRobinScheduler
from fairfunnel.llm.word_encoder import get_max_token_id, shared_encoder
from fairfunnel.plans.skew import get_shuffle_partitions

# The dtype of the ids in the ``tokens`` column, as read by a training data loader.
ID_TYPE = np.dtype("<u4")

_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, tokens binary, "
    "pieces array<struct<doc_id long, source string, start long, length long, doc_tokens long, offset long>>"
)
_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class Mixture:
    """Settings for mixing sources within a window.

    ``weights`` maps sources to relative token shares. Unlisted sources are weighted by their share of the corpus,
    so by default every window matches the corpus distribution and all queues are exhausted together. Unlisted
    sources outside the top ``max_queues`` by document count share one queue. A queue emits multiples of ``packet``
    tokens: a larger packet gives longer pieces but a less even mix per window.
    """

    weights: Mapping[str, float] | None = None
    packet: int = 1
    max_queues: int = 256
    seed: int = 0

    def __post_init__(self):
        if self.packet < 1 or not all(
            weight > 0 for weight in (self.weights or {}).values()
        ):
            raise ValueError("the packet and all weights must be positive")


@dataclass(frozen=True)
class _PackingPartitions:
    """Partitions the schedule into lanes, each of which builds the windows that start in its rounds.

    To complete its last window, a lane reads ahead by one window in each queue.
    """

    schedule: RoundRobinScheduler
    rounds: int
    id_type: np.dtype
    pad_id: int

    def route(
        self, queues: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        """Return the lanes that read each document, with the ``start`` and ``length`` of each lane's slice."""
        schedule, ends = self.schedule, offsets + lengths
        first_lane = (
            schedule.round_of(queues, np.maximum(offsets - schedule.window, 0))
            // self.rounds
        )
        n_lanes = schedule.round_of(queues, ends - 1) // self.rounds - first_lane + 1
        lanes = concat_ranges(first_lane, n_lanes)
        doc_idx = parent_indices(lengths_to_offsets(n_lanes))
        begin = np.maximum(
            schedule.sent_before(lanes * self.rounds, queues[doc_idx]), offsets[doc_idx]
        )
        end = np.minimum(
            schedule.sent_before((lanes + 1) * self.rounds, queues[doc_idx])
            + schedule.window,
            ends[doc_idx],
        )
        slices = pa.StructArray.from_arrays(
            [lanes, begin - offsets[doc_idx], end - begin], ["lane", "start", "length"]
        )
        return to_lists(slices, lengths_to_offsets(n_lanes))

    def _stream(self, lane: int, base_offsets: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the lane's first window id and its token indices in stream order, given each queue's base offset."""
        schedule = self.schedule
        window = self.schedule.window
        begin, end = (
            int(schedule.sent_before(lane_id * self.rounds).sum())
            for lane_id in (lane, lane + 1)
        )
        first_window = -(-begin // window)
        stop = min(-(-end // window) * window, int(schedule.sizes.sum()))
        starts, lengths, position = [], [], begin
        for heads, sent in schedule.serve_from(lane * self.rounds):
            starts.append(base_offsets + heads)
            lengths.append(sent)
            position += sent.sum()
            if position >= stop:
                break
        return (
            first_window,
            concat_ranges(np.concatenate(starts), np.concatenate(lengths))[
                first_window * window - begin : stop - begin
            ],
        )

    def fill(self, key: tuple, slices: pa.Table) -> pa.Table:
        """Pack the document slices routed to a lane into sequences."""
        slices = slices.sort_by([("queue", "ascending"), ("place", "ascending")])
        window = self.schedule.window
        (ids, slice_offsets), queues = (
            from_binary(slices["ids"], self.id_type),
            slices["queue"].to_numpy(),
        )
        base_offsets = np.zeros_like(self.schedule.sizes)
        is_slice_start = np.zeros(len(ids), bool)
        base_offsets[queues], is_slice_start[slice_offsets[:-1]] = (
            slice_offsets[:-1] - slices["place"].to_numpy(),
            True,
        )
        first_window, token_idx = self._stream(key[0].as_py(), base_offsets)

        is_piece_start = is_slice_start[token_idx] | changes(
            token_idx - np.arange(len(token_idx))
        )
        is_piece_start[::window] = True
        piece_starts = np.flatnonzero(is_piece_start)
        slice_idx = np.searchsorted(slice_offsets, token_idx[piece_starts], "right") - 1
        metadata = slices.drop_columns("ids").take(slice_idx)
        pieces = {
            "doc_id": metadata["doc_id"].combine_chunks(),
            "source": metadata["source"].combine_chunks(),
            "start": metadata["start"].to_numpy()
            + token_idx[piece_starts]
            - slice_offsets[slice_idx],
            "length": np.diff(piece_starts, append=len(token_idx)),
            "doc_tokens": metadata["doc_tokens"].to_numpy(),
            "offset": piece_starts % window,
        }
        window_offsets = np.append(np.arange(0, len(token_idx), window), len(token_idx))
        n_tokens = np.diff(window_offsets)
        remainder = len(token_idx) % window
        padding = np.full(
            window - remainder if remainder.bit_count() > 1 else 0, self.pad_id, ID_TYPE
        )
        tokens = np.concatenate([ids[token_idx], padding], dtype=ID_TYPE)
        piece_structs = pa.StructArray.from_arrays(pieces.values(), list(pieces))
        return pa.table(
            {
                "sequence_id": first_window + np.arange(len(n_tokens)),
                "n_tokens": n_tokens,
                "tokens": to_binary(
                    tokens, np.append(window_offsets[:-1], len(tokens))
                ),
                "pieces": to_lists(
                    piece_structs, np.searchsorted(piece_starts, window_offsets)
                ),
            }
        )


def _select_queue_sources(sources: DataFrame, mixture: Mixture) -> list[str]:
    top_sources = (
        sources.groupBy("source")
        .count()
        .orderBy(desc("count"), "source")
        .limit(mixture.max_queues)
    )
    return sorted(
        {row.source for row in top_sources.collect()} | set(mixture.weights or ())
    )


def _encode_with_eos(
    docs: DataFrame, tokenizer_json: str, id_type: np.dtype, eos_id: int
) -> Column:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ids = map_texts(
        docs.sparkSession,
        lambda texts: shared_encoder(tokenizer_bc.value, id_type.str).encode(texts),
        "binary",
    )
    return concat(ids, lit(np.array(eos_id, id_type).tobytes()))


def _with_queue_offsets(encoded: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, each document's token offset within its queue.

    Each queue is ordered by a hash and bucketed by its leading bits, so the cumulative sums run in parallel.
    """
    n_bits = (
        get_shuffle_partitions(encoded.sparkSession) * _BUCKETS_PER_TASK
    ).bit_length()
    hashed = encoded.withColumn("draw", xxhash64(lit(seed), "doc_id", "ids"))
    bucket_window = Window.partitionBy("queue", "stretch").orderBy(
        "draw", "doc_id", "source", "ids"
    )
    local_offset = F.sum("doc_tokens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("doc_tokens")
    bucketed = hashed.withColumn("stretch", shiftright("draw", 64 - n_bits))
    with_offsets = checkpoint(
        bucketed.withColumn("place", local_offset).drop("draw"),
        **{"parquet.block.size": 16 << 20},
    )
    bucket_sizes = with_offsets.groupBy("queue", "stretch").agg(
        F.sum("doc_tokens").alias("size")
    )
    bucket_start = F.sum("size").over(
        Window.partitionBy("queue").orderBy("stretch")
    ) - col("size")
    bucket_offsets = bucket_sizes.select(
        "queue", "stretch", bucket_start.alias("ahead")
    )
    return adaptive_join(with_offsets, bucket_offsets, ["queue", "stretch"]).select(
        *encoded.columns, expr("ahead + place AS place")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | PathLike,
    eos_id: int,
    window: int = 2048,
    mixture: Mixture = Mixture(),
    *,
    pad_id: int = 0,
    lane_tokens: int = 1 << 21,
) -> DataFrame:
    """Return one row per packed sequence: a zero-based ``sequence_id``, ``n_tokens``, ``tokens`` and ``pieces``.

    Each text is encoded with the given ``tokenizers`` file and followed by ``eos_id``. Every token belongs to exactly
    one piece, which records its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` in the document,
    its ``length`` and its ``offset`` in the sequence. The last sequence is padded to ``window`` unless its length is
    a power of two.

    Only ``doc_id``, ``source`` and ``text`` are read. A null or empty text encodes to just ``eos_id``, and a long text
    spans multiple sequences. A null source becomes the empty string, and a null id stays null. Duplicate rows are each
    packed. Ties in the random order are broken by ascending id, source and tokens. Empty input yields no sequences.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = np.dtype(
        np.min_scalar_type(max(get_max_token_id(tokenizer_json), eos_id))
    ).newbyteorder("<")
    source = sanitize_text("source").alias("source")
    queue_sources = _select_queue_sources(docs.select(source), mixture)
    token_ids = _encode_with_eos(docs, tokenizer_json, id_type, eos_id).alias("ids")
    encoded = docs.select(col("doc_id").cast("long"), source, token_ids)
    # Queue 0 is shared by all sources without a dedicated queue.
    queue = array_position(
        array(*map(lit, queue_sources)).cast("array<string>"), col("source")
    )
    n_tokens = integer_divide(length("ids"), lit(id_type.itemsize))
    queued = _with_queue_offsets(
        encoded.withColumns({"queue": queue, "doc_tokens": n_tokens}), mixture.seed
    )

    totals = dict(queued.groupBy("queue").agg(F.sum("doc_tokens")).collect())
    sizes = [totals.get(queue_id, 0) for queue_id in range(len(queue_sources) + 1)]
    total_tokens = max(sum(totals.values()), 1)
    explicit_weights = mixture.weights or {}
    weights = [
        explicit_weights.get(name, size / total_tokens)
        for name, size in zip([None, *queue_sources], sizes, strict=True)
    ]
    schedule = RoundRobinScheduler(sizes, weights, window, mixture.packet)
    lanes = _PackingPartitions(schedule, max(lane_tokens // window, 1), id_type, pad_id)

    @arrow_udf("array<struct<lane long, start long, length long>>")
    def route(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (
            lanes.route(*(column.to_numpy() for column in batch)) for batch in batches
        )

    def pack_lane(key: tuple, slices: pa.Table) -> pa.Table:
        return lanes.fill(key, slices)

    routed = queued.select("*", inline_outer(route("queue", "place", "doc_tokens")))
    sliced_ids = substring(
        "ids", col("start") * id_type.itemsize + 1, col("length") * id_type.itemsize
    )
    slices = routed.withColumns(
        {"ids": sliced_ids, "place": col("place") + col("start")}
    ).drop("length")
    return slices.groupBy("lane").applyInArrow(pack_lane, _SEQUENCES_SCHEMA)
