"""Find near-duplicate embeddings using a forest of random-projection spill trees.

Each label has its own forest. A node splits its vectors with a random hyperplane through the
label's mean, and vectors close to the hyperplane go to both children. Tree depth is chosen to keep
the average leaf small, and the number of trees is chosen so that a pair at the similarity threshold
shares a leaf with the target probability. All pairs within a leaf are verified in double precision.
Oversized leaves, such as those around a cluster of near-duplicates, are verified in tiles without
dropping any pairs.

Each hyperplane is derived from a hash of the node's path, so there is no index to fit or broadcast.

A vector matches nothing if its label is null, if it is null, empty or all zeros, or if it contains
a null or non-finite component. Vectors of different dimensions never match. Identical vectors are
deduplicated before comparison and match each other. Rows are deduplicated by ``vec_id``, keeping
the first vector in sort order. Rows with a null id are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slottrace.llm.arrays import RaggedArray, splitmix64
from slottrace.llm.frames import materialize_lookup, materialize
from slottrace.llm.links import classes, compare_tiles, intersection_sizes
from slottrace.workspace import broadcast_if_small

_NUM_PROJECTIONS = 1024
_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ForestConfig:
    """Settings for the random-projection forest.

    ``spill`` is the margin around a hyperplane within which a vector goes to both children, in
    standard deviations of the projections. ``recall`` is the target probability of finding a pair
    exactly at the threshold; more similar pairs have higher recall. Leaves with more than
    ``tile_size`` vectors are verified across several tasks.
    """

    leaf_size: int = 256
    spill: float = 0.1
    recall: float = 0.999
    tile_size: int = 1024
    seed: int = 0

    def depth(self, num_vectors: int) -> int:
        """Return the tree depth at which a leaf holds at most ``leaf_size`` vectors on average."""
        child_fraction = NormalDist().cdf(self.spill)
        return max(0, math.ceil(math.log(self.leaf_size / num_vectors, child_fraction)))

    def trees(self, depth: int, distance: float) -> int:
        """Return the number of trees needed to reach ``recall`` at a projected ``distance``."""
        normal = NormalDist()
        gap = 2 * self.spill / distance
        separation_prob = (
            2 * normal.pdf(0) * distance * (normal.pdf(gap) - gap * normal.cdf(-gap))
        )
        miss_prob = 1 - (1 - min(separation_prob, 0.5)) ** depth
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob > 0 else 1

    def leaves(
        self,
        unit_vectors: np.ndarray,
        group: int,
        group_size: int,
        mean: np.ndarray,
        threshold: float,
    ) -> RaggedArray:
        """Return the leaf ids of each unit vector, given the size and ``mean`` of its ``group``."""
        distance = max(math.sqrt(2 - 2 * threshold), 1e-6)
        spread = math.sqrt(max(1 - mean @ mean, 0))
        # If the group's spread is within the match distance, a split loses as much as it prunes.
        depth = self.depth(group_size) if spread > distance else 0
        num_trees = self.trees(depth, distance / spread) if depth else 1
        rows = np.repeat(np.arange(len(unit_vectors)), num_trees)
        nodes = np.tile(
            splitmix64(np.int64(group) ^ np.arange(num_trees)), len(unit_vectors)
        )
        if depth:
            directions = np.random.default_rng(self.seed).normal(
                size=(len(mean), _NUM_PROJECTIONS)
            )
            projections = (unit_vectors - mean) @ directions / spread
        for _ in range(depth):
            margins = projections[rows, nodes % np.uint64(_NUM_PROJECTIONS)]
            below = margins <= self.spill
            above = margins > -self.spill
            rows = np.concatenate([rows[below], rows[above]])
            nodes = splitmix64(np.concatenate([nodes[below], ~nodes[above]]))
        return RaggedArray.of_lengths(
            nodes[np.argsort(rows, kind="stable")], np.bincount(rows)
        )


def find_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return one row per vector with ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label`` columns. Vectors with the same
    label are linked if their cosine similarity is at least ``threshold``. The smallest id in each
    connected component is its ``component_id``, and that vector is marked as kept.
    """
    if not (-1 <= threshold <= 1 and 0 < forest.recall < 1):
        raise ValueError(
            "the threshold must be a cosine, and the recall between 0 and 1"
        )
    content = F.when(_is_valid_embedding(), F.struct("label", "embedding"))
    deduplicated = materialize(
        embeddings.where(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(content).alias("content"))
    )
    vectors = materialize(
        deduplicated.where(F.col("content").isNotNull())
        .groupBy(_content_digest(), "content")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    exact_duplicates = vectors.where(F.col("copies") > 1).select(
        "digest", "id", "copies"
    )
    members = (
        deduplicated.select("vec_id", _content_digest())
        .join(materialize_lookup(exact_duplicates), "digest", "left")
        .select(
            "vec_id",
            F.coalesce("id", "vec_id").alias("representative"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )
    )
    vectors_with_leaves = _assign_leaves(
        vectors.select("id", "copies", "content.*"), threshold, forest
    )
    tiles = _assign_tiles(vectors_with_leaves, forest.tile_size)
    tile_results = compare_tiles(
        tiles, ["leaf", "low", "high"], partial(_find_new_links, threshold)
    )
    is_kept = (F.col("vec_id") == F.col("component_id")).alias("kept")
    return classes(members, tile_results).select(
        "vec_id", "n_links", "component_id", is_kept
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _content_digest() -> Column:
    return F.array(F.xxhash64("content"), F.xxhash64(F.lit(1), "content")).alias(
        "digest"
    )


def _normalize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = (
        RaggedArray.from_arrow(vectors)
        .values.astype(np.float64)
        .reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Split the batches into size-limited tables that each contain a single ``group``."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by("group")
        group_ranges = np.unique(
            table["group"].to_numpy(), return_index=True, return_counts=True
        )
        for group, offset, count in zip(*group_ranges):
            for start in range(0, count, _VECTOR_BATCH_SIZE):
                yield int(group), table.slice(
                    offset + start, min(_VECTOR_BATCH_SIZE, count - start)
                )


def _compute_group_means(vectors: DataFrame) -> DataFrame:
    """Return a lookup table with the ``size`` of each ``group`` and the ``mean`` of its unit vectors."""
    scale = 2**20

    # Integer sums are order-independent, which keeps the resulting trees deterministic.
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group, table in _split_by_group(batches):
            sums = (
                np.rint(_normalize_vectors(table["embedding"]) * scale)
                .astype(np.int64)
                .sum(axis=0)
            )
            yield pa.record_batch(
                {"group": [group], "size": [len(table)], "sums": [sums]}
            )

    mean_vector = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    means = materialize(
        vectors.select("group", "embedding")
        .mapInArrow(compute_partial_sums, "group long, size long, sums array<long>")
        .select("group", "size", F.posexplode("sums").alias("axis", "sum"))
        .groupBy("group", "axis")
        .agg(
            F.sum("size").alias("size"),
            (F.sum("sum") / F.sum("size") / scale).alias("mean"),
        )
        .groupBy("group", "size")
        .agg(mean_vector.alias("mean"))
    )
    return broadcast_if_small(means, means.agg(F.sum(F.size("mean"))).first()[0] or 0)


def _assign_leaves(
    vectors: DataFrame, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Add a ``leaves`` column with each vector's leaf ids across all trees."""
    columns = vectors.columns

    def traverse_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, table in _split_by_group(batches):
            size = table["size"][0].as_py()
            mean = table["mean"][0].values.to_numpy()
            leaves = forest.leaves(
                _normalize_vectors(table["embedding"]), group, size, mean, threshold
            )
            yield from table.select(columns).append_column(
                "leaves", leaves.to_arrow()
            ).to_batches()

    schema = vectors.withColumn("leaves", F.lit(None).cast("array<long>")).schema
    grouped = vectors.withColumn("group", F.xxhash64("label", F.size("embedding")))
    return materialize(
        grouped.join(_compute_group_means(grouped), "group").mapInArrow(
            traverse_trees, schema
        )
    )


def _assign_tiles(vectors_with_leaves: DataFrame, tile_size: int) -> DataFrame:
    """Assign vectors to tiles by leaf. Large leaves are split into blocks, one tile per block pair."""
    leaf_members = vectors_with_leaves.withColumn("leaf", F.explode("leaves"))
    large_leaves = (
        leaf_members.groupBy("leaf")
        .agg(F.ceil(F.count("*") / tile_size).alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("id"), num_blocks)
    partner_block = F.col("partner")
    return (
        leaf_members.join(materialize_lookup(large_leaves), "leaf", "left")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            "id",
            "copies",
            "embedding",
            "leaf",
            F.filter("leaves", lambda leaf: leaf < F.col("leaf")).alias(
                "earlier_leaves"
            ),
            F.least(block, partner_block).alias("low"),
            F.greatest(block, partner_block).alias("high"),
            (block <= partner_block).alias("left"),
            (block >= partner_block).alias("right"),
        )
    )


def _find_new_links(threshold: float, left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return a mask of matching pairs that share no earlier leaf, so each pair is counted once."""
    is_match = (
        _normalize_vectors(left["embedding"]) @ _normalize_vectors(right["embedding"]).T
        >= threshold
    )
    is_match &= left["id"].to_numpy()[:, None] != right["id"].to_numpy()
    rows = np.flatnonzero(is_match.any(axis=1))
    columns = np.flatnonzero(is_match.any(axis=0))
    left_leaves = RaggedArray.from_arrow(left["earlier_leaves"]).take(rows)
    right_leaves = RaggedArray.from_arrow(right["earlier_leaves"]).take(columns)
    is_match[np.ix_(rows, columns)] &= (
        intersection_sizes(left_leaves, right_leaves) == 0
    )
    return is_match
