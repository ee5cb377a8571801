"""Exact Jaccard similarity join of sets that share a key, computed as a block-sparse incidence matrix product.

The input has one row per set: a unique ``id``, its ``size``, its ``members`` and its ``keys``. ``members`` may omit
elements that occur in no other set. Keys select the candidate pairs and are either the rarest members or MinHash bands.

1. Each set is assigned to the *group* of the smallest id that it shares a key with, which co-locates similar sets.
2. Groups are split into *blocks* of bounded size.
3. A *tile* is a pair of blocks. A set is shuffled only to the tiles of blocks that share one of its keys and pass the
   size filter, so most tiles are pruned. One task multiplies each tile; candidate pairs never become join rows.

For connected components, near duplicates that span many blocks are first linked along a binary tree of those blocks.
Tiles within the resulting *cluster* cannot change the components and are skipped, so the work per cluster is linear.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components, local_components
from riskframe.llm.overlaps import overlap_counts
from riskframe.llm.ragged import Ragged, run_offsets
from riskframe.operators.joins import salted_join, lookup_join
from riskframe.sources.workspace import StageFn

SIMILARITY_THRESHOLD = 0.8
MAX_SETS_PER_BLOCK = 500

# When sizing blocks, a set counts once per this many members, and at least once.
_MEMBERS_PER_SET = 1000
# Sentinel cluster id for sets that are not known to belong to a large component.
_UNCLUSTERED = -1


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to an exact fraction, so that pairs exactly at the threshold are included."""
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Self-join of a materialized ``sets`` table. ``block_sets`` limits task memory and does not affect the result."""

    sets: DataFrame
    threshold: Fraction
    stage: StageFn
    block_sets: int = MAX_SETS_PER_BLOCK

    def links(self) -> DataFrame:
        """Return each similar pair once, as ``left`` and ``right`` ids with their ``similarity``."""
        blocked = self.stage(self._blocked(self._grouped()))
        return self._multiply(
            self._partners(blocked),
            _all_edges,
            "left bigint, right bigint, similarity double",
        )

    def components(self) -> DataFrame:
        """Return each ``id`` connected to a smaller one, with the smallest reachable id as its ``component``."""
        blocked = self.stage(self._blocked(self._grouped()))
        oversized = blocked.where(F.col("slices") > 1)
        if oversized.isEmpty():
            return connected_components(
                self._forests(self._partners(blocked)), self.stage
            )
        seed_candidates = _tree_block_pairs(oversized).union(
            self._partners(oversized.where(F.col("slice") == 0))
        )
        seed_components = connected_components(
            self._forests(seed_candidates), self.stage
        )
        blocked = self.stage(self._blocked(self._clustered(blocked, seed_components)))
        return connected_components(
            seed_components.union(self._forests(self._partners(blocked))), self.stage
        )

    def _blocks_filled(self) -> Column:
        return F.sum(F.greatest("size", F.lit(_MEMBERS_PER_SET))) / (
            _MEMBERS_PER_SET * self.block_sets
        )

    def _grouped(self) -> DataFrame:
        """Assign a ``group`` to each set that shares a key with another set, keeping only the shared keys."""
        postings = self.sets.select("id", "size", F.explode("keys").alias("key"))
        key_stats = postings.groupBy("key").agg(
            F.min("id").alias("leader"), F.count("*").alias("holders")
        )
        shared_postings = salted_join(
            postings, key_stats.where(F.col("holders") > 1), ["key"]
        )
        grouped = shared_postings.groupBy("id", "size").agg(
            F.collect_list("key").alias("keys"), F.min("leader").alias("group")
        )
        return self.stage(
            grouped.withColumn("cluster", F.lit(_UNCLUSTERED).cast("bigint"))
        )

    def _clustered(self, df: DataFrame, components: DataFrame) -> DataFrame:
        """Assign a ``cluster`` to each component that fills at least half a block."""
        component = F.coalesce("component", "id").alias("component")
        df = self.stage(
            df.join(components, "id", "left").select(
                "id", "size", "keys", "group", component
            )
        )
        sizes = (
            df.groupBy("component")
            .agg(self._blocks_filled().alias("blocks"))
            .where(F.col("blocks") >= 0.5)
        )
        cluster = (
            F.when(F.col("blocks").isNotNull(), F.col("component"))
            .otherwise(_UNCLUSTERED)
            .alias("cluster")
        )
        return self.stage(
            lookup_join(df, sizes, ["component"]).select(
                "id", "size", "keys", "group", cluster
            )
        )

    def _blocked(self, df: DataFrame) -> DataFrame:
        """Hash-partition the sets of each group and cluster into as many ``slices`` as needed, one per ``block``."""
        slice_counts = df.groupBy("group", "cluster").agg(
            F.ceil(self._blocks_filled()).alias("slices")
        )
        return (
            lookup_join(
                df, slice_counts.where(F.col("slices") > 1), ["group", "cluster"]
            )
            .fillna(1, "slices")
            .withColumn("slice", F.pmod(F.xxhash64("id"), "slices"))
            .withColumn("block", _block_id(F.col("slice")))
        )

    def _partners(self, blocked: DataFrame) -> DataFrame:
        """Pair each set's ``id`` and ``block`` with every ``other`` block that may contain an undiscovered match."""
        postings = blocked.select(
            "id", "size", "block", "cluster", F.explode("keys").alias("key")
        )
        block_stats = postings.groupBy(
            "key",
            F.col("cluster").alias("other_cluster"),
            F.col("block").alias("other"),
        ).agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
        clusters = block_stats.select(
            "key", F.col("other_cluster").alias("cluster")
        ).distinct()
        target_blocks = clusters.join(block_stats, "key").where(
            f"cluster = {_UNCLUSTERED} OR cluster != other_cluster"
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        size_filter = f"{denominator} * size >= {numerator} * smallest AND {denominator} * largest >= {numerator} * size"
        candidates = salted_join(postings, target_blocks, ["key", "cluster"])
        return candidates.where(size_filter).select("id", "block", "other").distinct()

    def _forests(self, candidates: DataFrame) -> DataFrame:
        return self._multiply(candidates, _spanning_forest, "left bigint, right bigint")

    def _multiply(
        self, candidates: DataFrame, build_edges: "_Report", schema: str
    ) -> DataFrame:
        tile_key = [
            F.least("block", "other").alias("first"),
            F.greatest("block", "other").alias("second"),
        ]
        is_right = (F.col("block") > F.col("other")).alias("is_right")
        tile_rows = candidates.join(self.sets, "id").select(
            *tile_key, is_right, "id", "size", "members"
        )
        threshold = self.threshold

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tiles in _rebatch_by_tile(batches):
                edges = [
                    build_edges(*pairs)
                    for pairs in _similar_pairs_by_tile(tiles, threshold)
                ]
                if edges:
                    yield pa.record_batch(
                        {
                            name: np.concatenate([chunk[name] for chunk in edges])
                            for name in edges[0]
                        }
                    )

        partitioned = tile_rows.repartition("first", "second").sortWithinPartitions(
            "first", "second", "is_right", "id"
        )
        return partitioned.mapInArrow(multiply_tiles, schema)


def _block_id(slice_number: Column) -> Column:
    return F.xxhash64("group", "cluster", slice_number)


def _tree_block_pairs(blocked: DataFrame) -> DataFrame:
    """Pair each block with its parent and children in a binary tree of its group's slices."""
    adjacent_slices = "array(shiftright(slice - 1, 1), 2 * slice + 1, 2 * slice + 2)"
    neighbours = blocked.selectExpr("*", f"explode({adjacent_slices}) AS near").where(
        "near >= 0 AND near < slices"
    )
    return neighbours.select("id", "block", _block_id(F.col("near")).alias("other"))


def _tile_bounds(tiles: pa.Table) -> np.ndarray:
    return run_offsets(tiles["first"].to_numpy(), tiles["second"].to_numpy())


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by tile so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        if rows.num_rows:
            last_tile_start = _tile_bounds(rows)[-2]
            yield rows[:last_tile_start]
            pending = rows[last_tile_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _similar_pairs_by_tile(
    tiles: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each tile with similar pairs, yield its set ids and each pair's left index, right index and similarity.

    Sets of sizes ``a`` and ``b`` meet threshold ``t`` if and only if they share at least ``(a + b) t / (1 + t)`` members.
    """
    members = Ragged.of_lists(tiles["members"])
    ids, sizes, is_right = (
        tiles[name].to_numpy() for name in ("id", "size", "is_right")
    )
    is_diagonal = tiles["first"].to_numpy() == tiles["second"].to_numpy()
    numerator, denominator = threshold.as_integer_ratio()
    for start, end in pairwise(_tile_bounds(tiles).tolist()):
        left_end = end - np.count_nonzero(is_right[start:end])
        right_start = start if is_diagonal[start] else left_end
        if left_end == start or right_start == end or end - start == 1:
            continue
        left = members.between(start, left_end)
        overlaps = overlap_counts(
            left, left if is_diagonal[start] else members.between(right_start, end)
        )
        size_sums = sizes[start:left_end, None] + sizes[right_start:end]
        is_similar = overlaps * (numerator + denominator) >= size_sums * numerator
        pairs = np.nonzero(np.triu(is_similar, 1) if is_diagonal[start] else is_similar)
        if len(pairs[0]):
            similarity = overlaps[pairs] / (size_sums[pairs] - overlaps[pairs])
            yield ids[start:end], pairs[0], pairs[1] + (right_start - start), similarity


# Converts the output of _similar_pairs_by_tile for one tile into edge columns.
_EdgeBuilder = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]
]


def _all_edges(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: np.ndarray
) -> dict[str, np.ndarray]:
    return {"left": ids[left], "right": ids[right], "similarity": similarity}


def _spanning_forest(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> dict[str, np.ndarray]:
    """Return one edge per non-root set, linking it to the smallest id reachable within this tile."""
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    roots = sorted_ids[local_components(len(ids), ranks[left], ranks[right])]
    return {
        "left": roots[roots != sorted_ids],
        "right": sorted_ids[roots != sorted_ids],
    }
