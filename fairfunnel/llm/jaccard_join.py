"""An exact self-join of documents on the Jaccard similarity of their word shingles.

It combines a prefix filter with the two skipping techniques from Wang et al., "Leveraging Set Relations
in Exact Set Similarity Join" (2017):

- *Index-level skipping.* Each shingle's posting list is split into blocks of equal set size, sorted by the
  shingle's position. If a block's first entry cannot reach the required overlap, the whole block is skipped.
- *Answer-level skipping.* Highly similar sets form a cluster (the ``family`` column) around an anchor and
  are stored as small deltas from it. A cluster probes the index as a unit. The overlap of two anchors is
  computed once, and the overlaps of all their members are derived from it using the deltas.

Clusters are found by MinHash and are only an optimization: any clustering gives the same result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fairfunnel.llm.execution import adaptive_join, checkpoint, wrapped
from fairfunnel.llm.set_deltas import (
    Tile,
    compute_intersection_sizes,
    label_bipartite_components,
)
from fairfunnel.llm.shingle_sets import Threshold, build_shingle_sets
from fairfunnel.plans.components import connected_components
from fairfunnel.plans.ranking import first_per_key
from fairfunnel.plans.skew import skew_join
from fairfunnel.sources.filesystem import Location
from fairfunnel.sources.scratch import scratch_folder

BLOCK_ENTRIES = 256
# Clusters are compared in tiles of about this many sets, or this many delta shingles.
TILE_SETS, TILE_SHINGLES = 512, 250_000
# When only components are needed, each tile of a large cluster is first compared with this many tiles.
SCOUTED_TILES = 6

_LINKS_SCHEMA = "set_id long, linked_set_id long, n_links long"


def similarity_classes(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in its connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. A document's set is its distinct shingles
    of ``width`` words, or its whole text if that is shorter. Two rows are linked if their sets have at least
    the given Jaccard similarity. Rows without words or without an id are never linked. Repeated rows are
    treated like any other duplicates. Shingles are compared by 64-bit hashes.

    With ``count_links``, ``n_links`` is the number of other rows that a row is linked to. This requires
    comparing loosely similar members of a cluster with each other, tile by tile. Without it, sets already
    known to be connected are not compared, and a well-connected cluster takes linear time.
    """
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    threshold = Threshold.of(similarity)
    with scratch_folder(docs.sparkSession) as folder:
        shingled = checkpoint(
            build_shingle_sets(docs, width, threshold, folder), folder
        )
        shingled = shingled.withColumn(
            "digest", when(isnotnull("doc_id"), col("digest"))
        )
        sets = checkpoint(_distinct_sets(shingled), folder)
        links = checkpoint(_find_links(sets, threshold, count_links, folder), folder)
        labeled = skew_join(
            shingled.filter(isnotnull("digest")),
            _assign_components(sets, links),
            ["digest"],
        )
        result = labeled.unionByName(
            shingled.filter(isnull("digest")), allowMissingColumns=True
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
            zeroifnull("n_links").alias("n_links"),
        )
        return checkpoint(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each component found by ``similarity_classes``.

    At most one row is kept per id, except that rows without words or without an id are always kept.
    """
    components = similarity_classes(docs, width, similarity, count_links=False).filter(
        "n_shingles > 0"
    )
    duplicate_flags = components.groupBy("doc_id").agg(
        bool_and(col("component_id") != col("doc_id")).alias("is_copy"),
        count("*").alias("n_rows"),
    )
    flagged = adaptive_join(
        wrapped(docs), duplicate_flags.filter("is_copy OR n_rows > 1"), ["doc_id"]
    )
    deduplicated = first_per_key(
        flagged.filter("NOT is_copy"), ["doc_id"], [desc("doc.text")]
    )
    return flagged.filter("is_copy IS NULL").unionByName(deduplicated).select("doc.*")


def drop_former_duplicates(
    docs: DataFrame, originals: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate documents whose ``originals`` are near duplicates, keeping the one that lost the least text.

    Line deduplication can reduce all but one of a group of near duplicates to fragments that are no longer similar.
    Ties go to the lowest ``doc_id``. Rows with no id, no original or no words in the original are always kept.
    """

    def get_text_lengths(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("doc_id").agg(
            zeroifnull(F.max(octet_length("text"))).alias(alias)
        )

    lengths = checkpoint(
        get_text_lengths(docs, "now").join(
            get_text_lengths(originals, "before"), "doc_id"
        )
    )
    original_texts = skew_join(
        originals.select("doc_id", "text"),
        lengths.hint("merge"),
        ["doc_id"],
        "left_semi",
    )
    members = similarity_classes(
        original_texts, width, similarity, count_links=False
    ).join(lengths, "doc_id")
    representatives = first_per_key(
        members, ["component_id"], [col("before") - col("now"), "doc_id"]
    )
    duplicate_ids = members.select("doc_id").subtract(representatives.select("doc_id"))
    return adaptive_join(wrapped(docs), duplicate_ids, ["doc_id"], "left_anti").select(
        "doc.*"
    )


def _distinct_sets(shingled: DataFrame) -> DataFrame:
    """Deduplicate sets by non-null digest, keeping the lowest ``doc_id`` and the number of copies."""
    set_columns = (
        any_value(name).alias(name)
        for name in ("size", "shared", "bands", "typicality")
    )
    by_digest = shingled.filter(isnotnull("digest")).groupBy("digest")
    sets = by_digest.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"), *set_columns
    )
    return sets.withColumn("set_id", monotonically_increasing_id())


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Map each set's ``digest`` to its ``component`` (the lowest ``doc_id`` in it) and the ``n_links`` per copy."""
    roots = connected_components(links, "set_id", "linked_set_id").toDF(
        "set_id", "root"
    )
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    with_roots = sets.join(roots, "set_id", "left").withColumn(
        "root", coalesce("root", "set_id")
    )
    component_ids = with_roots.groupBy("root").agg(F.min("doc_id").alias("component"))
    n_links = (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links")
    return skew_join(
        with_roots.join(degrees, "set_id", "left"), component_ids, ["root"]
    ).select("digest", "component", n_links)


def _find_links(
    sets: DataFrame, threshold: Threshold, count_links: bool, folder: Location
) -> DataFrame:
    """Return edges that span every component, with ``n_links`` values that sum to each set's link count."""
    members = checkpoint(_build_cluster_members(sets, threshold, count_links), folder)
    with_stats = _with_group_stats(members.drop("prefix"))
    if not count_links:
        with_stats = _expand_cores(with_stats, sets, threshold, folder)
    tiles = checkpoint(_build_tiles(with_stats, sets), folder)
    pairs = _tile_pairs(tiles, _candidate_cluster_pairs(members, threshold))
    return _link_core_members(with_stats).unionByName(_verified(pairs, threshold))


def _with_group_stats(members: DataFrame) -> DataFrame:
    """Add the tile count, lowest set id and row count of each member's core or non-core group."""
    fractional_tiles = greatest(
        count("*") / TILE_SETS,
        F.sum(F.size("added") + F.size("removed")) / TILE_SHINGLES,
    )
    group_stats = members.groupBy("family", "in_core").agg(
        ceil(fractional_tiles).alias("n_tiles"),
        F.min("set_id").alias("linked_set_id"),
        F.sum("n_copies").alias("n_rows"),
    )
    return adaptive_join(members, group_stats, ["family", "in_core"])


def _link_core_members(members: DataFrame) -> DataFrame:
    return members.filter("in_core").selectExpr(
        "set_id", "linked_set_id", "n_rows - n_copies AS n_links"
    )


def _verified(tile_pairs: DataFrame, threshold: Threshold) -> DataFrame:
    return tile_pairs.hint("rebalance").mapInArrow(
        lambda batches: _verify_tile_pairs(batches, threshold), _LINKS_SCHEMA
    )


def _expand_cores(
    members: DataFrame, sets: DataFrame, threshold: Threshold, folder: Location
) -> DataFrame:
    """In clusters with many non-core members, set the core to the largest component found in a linear pass.

    Variants of a template that is not in the corpus are mostly too dissimilar to link directly, yet nearly all are
    transitively connected. Each tile is compared only with the next few tiles and one core tile. Members left outside
    the new core are later compared exhaustively, so no link between two components is missed.
    """
    large_clusters = (
        members.filter(f"NOT in_core AND n_tiles > {2 * SCOUTED_TILES}")
        .select("family")
        .distinct()
    )
    if large_clusters.isEmpty():
        return members
    large_cluster_members = checkpoint(
        skew_join(members, large_clusters, ["family"], "left_semi"), folder
    )
    tiles = checkpoint(_build_tiles(large_cluster_members, sets), folder)
    # Tile number -1 refers to the first core tile.
    next_tiles_sql = ", ".join(
        f"(place.number + {step}) % n_tiles" for step in range(SCOUTED_TILES)
    )
    probes = tiles.filter("NOT place.in_core").selectExpr(
        "*", f"explode(array(-1, {next_tiles_sql})) AS number"
    )
    other_tiles = tiles.filter("NOT place.in_core OR place.number = 0").selectExpr(
        "family",
        "if(place.in_core, -1, place.number) AS number",
        "place AS other_place",
        "tile AS other_tile",
    )
    pairs = skew_join(probes, other_tiles, ["family", "number"], "inner")
    probe_links = _verified(
        pairs.selectExpr("tile", "other_tile", "place = other_place"), threshold
    )
    links = checkpoint(
        probe_links.unionByName(_link_core_members(large_cluster_members)), folder
    )
    roots = connected_components(links, "set_id", "linked_set_id").toDF(
        "set_id", "root"
    )
    with_roots = checkpoint(
        large_cluster_members.join(roots, "set_id", "left").withColumn(
            "root", coalesce("root", "set_id")
        ),
        folder,
    )
    component_sizes = with_roots.groupBy("family", "root").count()
    largest = component_sizes.groupBy("family").agg(
        F.max(struct("count", "root")).root.alias("largest")
    )
    regrouped = adaptive_join(with_roots, largest, ["family"]).withColumn(
        "in_core", col("root") == col("largest")
    )
    expanded = _with_group_stats(
        regrouped.drop("root", "largest", "n_tiles", "linked_set_id", "n_rows")
    )
    return skew_join(members, large_clusters, ["family"], "left_anti").unionByName(
        expanded
    )


def _choose_anchors(sets: DataFrame) -> DataFrame:
    """Choose each set's anchor by plurality vote, where each of its MinHash bands votes for its most typical set."""
    bands = sets.select(
        "set_id",
        struct("typicality", "set_id").alias("nominee"),
        explode("bands").alias("band"),
    )
    candidates = bands.groupBy("band").agg(F.max("nominee").alias("nominee"))
    votes = skew_join(bands.drop("nominee"), candidates, ["band"], "inner").repartition(
        "set_id"
    )
    vote_counts = votes.groupBy("set_id", "nominee").count()
    return vote_counts.groupBy("set_id").agg(
        F.max(struct("count", "nominee")).nominee.set_id.alias("family")
    )


def _as_anchors(sets: DataFrame) -> DataFrame:
    return sets.select("set_id", "shared", "size").toDF(
        "family", "anchor", "anchor_size"
    )


def _assign_to_anchors(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Add each set's cluster id (``family``), its ``anchor`` and the anchor shingles it lacks (``removed``).

    A set more than about two hops from its chosen anchor becomes the anchor of its own cluster.
    """
    with_anchors = skew_join(
        sets.join(_choose_anchors(sets), "set_id"),
        _as_anchors(sets),
        ["family"],
        "inner",
    )
    two_hop_threshold = Threshold.of((threshold.numerator / threshold.denominator) ** 2)
    is_near = two_hop_threshold.met(
        _count("anchor") - _count("removed"), col("size"), col("anchor_size")
    )
    fallbacks = {"family": col("set_id"), "anchor": col("shared"), "removed": array()}
    return with_anchors.withColumn(
        "removed", array_except("anchor", "shared")
    ).withColumns(
        {
            name: when(is_near, col(name)).otherwise(fallback)
            for name, fallback in fallbacks.items()
        }
    )


def _count(array_col: str) -> Column:
    return F.size(array_col).cast("long")


def _build_cluster_members(
    sets: DataFrame, threshold: Threshold, count_links: bool
) -> DataFrame:
    """Return each set's cluster, delta from the anchor, and prefix.

    Members flagged ``in_core`` need not be compared with each other. When counting links, these are the
    sets so close to the anchor that any two are linked even if they lack different anchor shingles.
    Otherwise each only needs to be linked to the anchor.
    """
    size = col("size")
    if count_links:
        in_core = threshold.met(_count("anchor") - 2 * _count("removed"), size, size)
    else:
        is_anchor = col("set_id") == col("family")
        in_core = is_anchor | threshold.met(
            _count("anchor") - _count("removed"), size, col("anchor_size")
        )
    min_overlap = ceil(size * threshold.numerator / threshold.denominator)
    return _assign_to_anchors(sets, threshold).select(
        "set_id",
        "n_copies",
        "size",
        "family",
        "removed",
        array_except("shared", "anchor").alias("added"),
        in_core.alias("in_core"),
        _count("shared").alias("n_shared"),
        F.slice("shared", 1, (_count("shared") - min_overlap + 1).cast("int")).alias(
            "prefix"
        ),
    )


def _candidate_cluster_pairs(members: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the pairs of different clusters that pass the prefix, length and position filters.

    ``room`` counts a set's shingles from a position to its end, an upper bound on the overlap of two sets whose
    first common shingle is there. A cluster has one entry per shingle and set size, with its maximum ``room``.
    """
    entries = (
        members.select(
            "family",
            "size",
            "n_shared",
            posexplode("prefix").alias("position", "shingle"),
        )
        .groupBy("shingle", "size", "family")
        .agg(F.max(col("n_shared") - col("position")).alias("room"))
    )
    # An entry is only probed by sets at least as large, so the index prefix can be shorter than the probe prefix.
    indexed = entries.filter(threshold.met(col("room"), col("size"), col("size")))
    row_number = F.row_number().over(
        Window.partitionBy("shingle", "size").orderBy(desc("room"), "family")
    )
    blocks = (
        indexed.withColumn("block", ceil(row_number / BLOCK_ENTRIES))
        .groupBy("shingle", col("size").alias("block_size"), "block")
        .agg(
            sort_array(collect_list(struct("room", "family")), asc=False).alias(
                "entries"
            )
        )
    )

    def can_meet_threshold(max_overlap: Column) -> Column:
        return threshold.met(
            least(max_overlap, col("room")), col("size"), col("block_size")
        )

    candidate_blocks = skew_join(entries, blocks, ["shingle"], "inner").filter(
        (col("block_size") <= col("size")) & can_meet_threshold(col("entries")[0].room)
    )
    matches = F.filter(
        "entries",
        lambda entry: can_meet_threshold(entry.room) & (entry.family != col("family")),
    )
    pairs = candidate_blocks.select("family", explode(matches.family).alias("other"))
    return pairs.select(
        least("family", "other").alias("family"),
        greatest("family", "other").alias("other"),
    )


def _build_tiles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Split clusters into tiles: rows of bounded size, each holding the anchor and a subset of the members."""
    member = struct("set_id", "n_copies", "size", "added", "removed")
    tile_number = pmod(xxhash64("set_id"), "n_tiles").alias("number")
    tiles = members.groupBy("family", "in_core", "n_tiles", tile_number).agg(
        collect_list(member).alias("members")
    )
    with_anchors = skew_join(tiles, _as_anchors(sets), ["family"], "inner")
    return with_anchors.selectExpr(
        "family",
        "n_tiles",
        "struct(in_core, number) place",
        "struct(anchor, members) tile",
    )


def _tile_pairs(tiles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the tile pairs to compare: across candidate clusters, and within a cluster unless both are core tiles."""
    self_pairs = tiles.filter("NOT place.in_core").select(
        "family", col("family").alias("other")
    )
    cluster_pairs = candidates.unionByName(self_pairs).distinct()
    other_tiles = tiles.drop("n_tiles").toDF("other", "other_place", "other_tile")
    pairs = skew_join(
        skew_join(cluster_pairs, tiles, ["family"], "inner"),
        other_tiles,
        ["other"],
        "inner",
    )
    required_pairs = pairs.filter(
        "family != other OR (NOT place.in_core AND place <= other_place)"
    )
    return required_pairs.selectExpr(
        "tile", "other_tile", "family = other AND place = other_place AS same"
    )


def _verify_tile_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Threshold
) -> Iterator[pa.RecordBatch]:
    """Find the links within each tile pair and emit one row per linked set."""
    for batch in batches:
        links = [
            _links_between(
                Tile.of(tile), Tile.of(other), is_same_tile.as_py(), threshold
            )
            for tile, other, is_same_tile in zip(*batch.columns, strict=True)
        ]
        yield pa.record_batch(
            list(np.hstack(links)), ["set_id", "linked_set_id", "n_links"]
        )


def _links_between(
    tile: Tile, other: Tile, is_same_tile: bool, threshold: Threshold
) -> np.ndarray:
    adjacency = threshold.met(
        compute_intersection_sizes(tile, other), tile.sizes[:, None], other.sizes
    )
    if is_same_tile:
        adjacency = np.triu(adjacency, 1)
    n_links = np.concatenate([adjacency @ other.n_copies, tile.n_copies @ adjacency])
    set_ids = np.concatenate([tile.set_ids, other.set_ids])
    return np.stack([set_ids, set_ids[label_bipartite_components(adjacency)], n_links])[
        :, n_links > 0
    ]
