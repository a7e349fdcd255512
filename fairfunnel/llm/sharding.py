"""Assign documents to size-balanced shards, keeping each group in a single shard.

Uses longest-processing-time (LPT) scheduling (Graham, 1969): groups are sorted by descending size, and a
min-heap assigns each to the least-loaded shard. A single task cannot hold all groups, so they are hashed into
buckets (*lanes*), which are packed in parallel into balanced *bins*. The bins become the groups of the next
level until few remain. A final pass assigns those to shards, along with the groups left unbinned at each level:
those large enough to cause skew, and a few lanes of small groups that fill the gaps between whole bins.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    format_string,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from fairfunnel.functions import ColumnOrName
from fairfunnel.llm.execution import checkpoint, sanitize_text
from fairfunnel.plans.ranking import with_position
from fairfunnel.plans.skew import skew_join
from fairfunnel.plans.workers import ship_package

# A group is large if it exceeds 1/N of the average shard size, so there are at most N large groups per shard.
LARGE_GROUPS_PER_SHARD = 64
LANE_GROUPS_PER_SHARD = 128
# Whole bins leave each shard at most one bin short. One unbinned lane roughly fills that gap; the second is a margin.
_UNGROUPED_LANES = 2


def schedule(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Greedily assign each size to the least-loaded shard, breaking ties by lowest shard index."""
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    assignments = []
    for size in sizes:
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        assignments.append(shard)
    return assignments


def assign_shards(
    docs: DataFrame, n_shards: int = 16, group: ColumnOrName = "text"
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot``. Rows with the same ``group`` are adjacent.

    ``size`` is the text length in UTF-8 bytes plus one for a separator, and ``text_crc32`` is a checksum readers can
    verify. Null text is treated as empty, and null group keys form a regular group. Every row gets its own slot,
    including duplicates and rows without an ID. A group larger than the average shard gets a dedicated shard.
    """
    rows = docs.select(
        "doc_id",
        _size().alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        _digest(group).alias("group"),
    )
    rows = checkpoint(rows)
    sharded = checkpoint(
        skew_join(rows, _assign_groups_to_shards(rows, n_shards), ["group"])
    )
    numbered = with_position(sharded, ["group", "doc_id"], within=["shard"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (col("position") - 1).alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int = 16, group: ColumnOrName = "text"
) -> None:
    """Write rows as ``doc`` structs to new ``shard=N`` Parquet partitions, in slot order."""
    rows = docs.select(
        "doc_id",
        _size().alias("size"),
        _digest(group).alias("group"),
        struct("*").alias("doc"),
    )
    sharded = skew_join(rows, _assign_groups_to_shards(rows, n_shards), ["group"])
    sort_keys = ["shard", "group", "doc_id"]
    sharded.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).select(
        "shard", "doc"
    ).write.parquet(path, partitionBy="shard")


def _size() -> Column:
    return octet_length(sanitize_text()).cast("long") + 1


def _digest(group: ColumnOrName) -> Column:
    key = col(group) if isinstance(group, str) else group
    return coalesce(unhex(md5(key.cast("string"))), lit(b""))


def _assign_groups_to_shards(rows: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(rows.sparkSession)
    top_level, levels = _pack_into_bins(rows, n_shards)
    scheduled = checkpoint(
        _schedule_lanes(top_level.withColumn("lane", lit(0)), n_shards).select(
            "group", "shard"
        )
    )
    assignments = scheduled
    for bin_mapping in reversed(levels):
        unpacked = skew_join(
            bin_mapping, assignments.withColumnRenamed("group", "bin"), ["bin"]
        )
        assignments = scheduled.unionByName(unpacked.select("group", "shard"))
    return assignments


def _pack_into_bins(
    rows: DataFrame, n_shards: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return a small set of top-level groups and bins covering all rows, and each level's group-to-``bin`` mapping."""
    unbinned, levels = [], []
    while True:
        groups = checkpoint(rows.groupBy("group").agg(F.sum("size").alias("size")))
        n_groups, total = groups.agg(count("*"), zeroifnull(F.sum("size"))).first()
        n_lanes = math.ceil(n_groups / (n_shards * LANE_GROUPS_PER_SHARD))
        if n_lanes <= _UNGROUPED_LANES:
            return reduce(DataFrame.unionByName, unbinned, groups), levels
        groups = groups.withColumn(
            "lane", pmod(xxhash64("group"), lit(n_lanes)).cast("int")
        )
        is_unbinned = (col("size") * (n_shards * LARGE_GROUPS_PER_SHARD) > total) | (
            col("lane") < _UNGROUPED_LANES
        )
        unbinned.append(groups.filter(is_unbinned).drop("lane"))
        # Bin IDs are longer than a digest, so they cannot collide with group keys.
        bin_id = (
            format_string("%08d/%08d/%d", lit(len(levels)), "lane", "shard")
            .cast("binary")
            .alias("bin")
        )
        levels.append(
            checkpoint(
                _schedule_lanes(groups.filter(~is_unbinned), n_shards).select(
                    "group", "size", bin_id
                )
            )
        )
        rows = levels[-1].select(col("bin").alias("group"), "size")


def _schedule_lanes(groups: DataFrame, n_shards: int) -> DataFrame:
    """Run LPT scheduling independently for each ``lane``, starting from empty shards."""

    def schedule_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("size", "descending"), ("group", "ascending")])
        assignments = schedule(lane["size"].to_pylist(), [0] * n_shards)
        return lane.append_column("shard", pa.array(assignments, pa.int32()))

    return groups.groupBy("lane").applyInArrow(
        schedule_lane, "group binary, size long, lane int, shard int"
    )
