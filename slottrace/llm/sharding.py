"""Partition documents into size-balanced shards with a k-d tree, co-locating similar documents.

Each tree node covers a contiguous range of shards. It is split at the byte-weighted median of its
widest metadata dimension, relative to the whole corpus; a node with an odd number of shards is
split proportionally. Medians are found by iteratively refining histograms, which use map-side
aggregation, so no node is ever sorted or collected. Ties in a dimension are broken by a hash, so a
skewed source is split like any other range.

A document's size is the UTF-8 byte length of its text plus one; null text has length zero.
Duplicate texts stay in one shard unless their total size exceeds both the largest document and
``GROUP_SHARE`` of a shard, in which case they may be split. Rows with the same ``doc_id`` and text
always stay together, each in its own slot. Null and non-finite numbers sort first, and other nulls
are treated as a distinct value. With fewer documents than shards, some shards stay empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from slottrace.functions.columns import ColumnOrName, as_column, integer_divide
from slottrace.llm.frames import (
    materialize_lookup,
    with_running_total,
    unique_column_name,
    materialize,
)
from slottrace.workspace import broadcast_if_small

TARGET_BYTES = 512 * 2**20
GROUP_SHARE = 0.02

# Maximum error of an approximate median, as a fraction of the shard size.
_TOLERANCE = 0.001
_HISTOGRAM_ROWS = 2**13
_MIN_BUCKETS = 4

# Bit layout of a position along a dimension, from high to low: coordinate, text hash, row hash.
_COORDINATE_BITS = 20
_GROUP_BITS = 16
_POINT_BITS = 26


def document_size() -> Column:
    """Return a document's size in bytes: its text plus a one-byte terminator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def shard_documents(
    documents: DataFrame,
    dimensions: Sequence[ColumnOrName],
    num_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both consecutive from 0.

    Numeric ``dimensions`` are split in value order. Others are categorical, with equal values kept
    adjacent. If ``num_shards`` is omitted, it is derived from ``target_bytes``. The tree is built
    from sizes and metadata only; the texts are shuffled once.
    """
    if (
        not dimensions
        or target_bytes < 1
        or (num_shards is not None and num_shards < 1)
    ):
        raise ValueError(
            "sharding needs a dimension, and at least one shard of at least one byte"
        )
    row_hash = F.xxhash64(F.xxhash64("text"), "doc_id")
    axes = {
        f"axis_{i}": _coordinate(documents, dim) for i, dim in enumerate(dimensions)
    }
    points = materialize(
        documents.groupBy(
            row_hash.alias("point"), F.xxhash64("text").alias("group")
        ).agg(
            F.sum(document_size()).alias("size"),
            F.count("*").alias("rows"),
            *(F.min(value).alias(axis) for axis, value in axes.items()),
        )
    )
    corpus_stats = points.agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("size"),
        F.coalesce(F.max("size"), F.lit(0)).alias("largest"),
        *(F.array(F.min(axis), F.max(axis)).alias(axis) for axis in axes),
    ).first()
    num_shards = num_shards or max(1, math.ceil(corpus_stats.size / target_bytes))
    shard_size = corpus_stats.size / num_shards
    positions = _compute_positions(
        points,
        list(axes),
        corpus_stats,
        max(corpus_stats.largest, GROUP_SHARE * shard_size),
    )
    leaves = _build_partition_tree(
        positions, list(axes), num_shards, _TOLERANCE * shard_size
    )

    join_key = unique_column_name(documents, "point")
    assignment_col = unique_column_name(documents, "place")
    assignments = with_running_total(
        leaves.select("point", "rows", "node"), "node", "point", "rows"
    ).select(
        F.col("point").alias(join_key), F.struct("node", "before").alias(assignment_col)
    )
    duplicate_index = (
        F.row_number().over(Window.partitionBy(join_key).orderBy(join_key)) - 1
    )
    shard = F.col(assignment_col)["node"].cast("int")
    slot = F.col(assignment_col)["before"] + duplicate_index
    return (
        documents.withColumn(join_key, row_hash)
        .join(assignments.hint("merge"), join_key)
        .withColumns({"shard": shard, "slot": slot})
        .drop(join_key, assignment_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one ``shard=N`` partition per shard. Reading its files by name gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _coordinate(documents: DataFrame, dimension: ColumnOrName) -> Column:
    value = as_column(dimension)
    if isinstance(documents.select(value).schema[0].dataType, NumericType):
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return F.xxhash64(value).cast("double")


def _compute_positions(
    points: DataFrame, axes: list[str], corpus_stats: Row, max_group_bytes: float
) -> DataFrame:
    """Encode coordinates as positions, shared by duplicate texts up to ``max_group_bytes``."""
    duplicate_groups = (
        points.groupBy("group")
        .agg(
            F.count("*").alias("points"),
            F.sum("size").alias("group_size"),
            F.min(F.struct(*axes)).alias("shared"),
        )
        .where(F.col("points") > 1)
    )
    split_hash = F.when(
        F.col("group_size") > max_group_bytes, F.col("point")
    ).otherwise(F.col("group"))
    tiebreaker = F.shiftleft(
        F.shiftrightunsigned("group", 64 - _GROUP_BITS), _POINT_BITS
    )
    tiebreaker += F.pmod(split_hash, F.lit(2**_POINT_BITS))

    def encode_position(axis: str) -> Column:
        low, high = (bound or 0.0 for bound in corpus_stats[axis])
        value = F.coalesce(F.coalesce("shared", F.struct(*axes))[axis], F.lit(low))
        normalized = (value / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
        coordinate = F.floor(normalized * (2**_COORDINATE_BITS - 1))
        return (F.shiftleft(coordinate, _GROUP_BITS + _POINT_BITS) + tiebreaker).alias(
            axis
        )

    root = F.lit(0).cast("long").alias("node")
    joined_df = points.join(materialize_lookup(duplicate_groups), "group", "left")
    return materialize(
        joined_df.select("point", "size", "rows", root, *map(encode_position, axes))
    )


def _build_partition_tree(
    points: DataFrame, axes: list[str], num_shards: int, tolerance: float
) -> DataFrame:
    """Assign each point to a leaf, level by level. A ``node`` is identified by its first shard."""
    position = F.array(*axes)[F.col("axis").cast("int")]
    shard_counts = pd.Series({0: num_shards})
    corpus_widths = None
    while (shard_counts := shard_counts[shard_counts > 1]).size:
        widths = [
            F.shiftright(F.max(axis) - F.min(axis), _GROUP_BITS + _POINT_BITS).alias(
                axis
            )
            for axis in axes
        ]
        nodes = _collect_node_stats(
            points.groupBy("node").agg(F.sum("size").alias("size"), *widths)
        )
        nodes = nodes[nodes.index.isin(shard_counts.index)]
        if nodes.empty:
            break
        if corpus_widths is None:
            corpus_widths = nodes[axes].to_numpy().clip(min=1)
        shard_counts = shard_counts[nodes.index]
        lower_counts = shard_counts // 2
        splits = pd.DataFrame(
            {
                "axis": (nodes[axes].to_numpy() / corpus_widths).argmax(axis=1),
                "wanted": nodes["size"] * (lower_counts / shard_counts),
                "upper": nodes.index + lower_counts,
            },
            nodes.index,
        )
        splits["cut"] = _weighted_medians(
            points, position, splits[["axis", "wanted"]], tolerance
        )
        child_node = F.when(position >= F.col("cut"), F.col("upper")).otherwise(
            F.col("node")
        )
        reassigned_df = _join_nodes(points, splits, "left").withColumn(
            "node", child_node
        )
        points = materialize(reassigned_df.select(*points.columns))
        shard_counts = pd.concat(
            [lower_counts, (shard_counts - lower_counts).set_axis(splits["upper"])]
        )
    return points


def _weighted_medians(
    points: DataFrame, position: Column, searches: pd.DataFrame, tolerance: float
) -> pd.Series:
    """For each node, find the position on its ``axis`` with about ``wanted`` bytes below it.

    Each iteration buckets the search range and narrows it to the bucket containing the median,
    until that bucket is a single position or holds at most ``tolerance`` bytes.
    """
    searches = searches.assign(
        low=0, high=2 ** (_COORDINATE_BITS + _GROUP_BITS + _POINT_BITS)
    )
    medians = []
    while len(searches):
        num_buckets = max(_MIN_BUCKETS, _HISTOGRAM_ROWS // len(searches))
        bucket_width = integer_divide(F.col("high") - F.col("low"), num_buckets) + 1
        histogram = _collect_node_stats(
            _join_nodes(points, searches, "inner")
            .where(position.between(F.col("low"), F.col("high")))
            .groupBy(
                "node",
                "axis",
                "wanted",
                integer_divide(position - F.col("low"), bucket_width),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min(position).alias("low"),
                F.max(position).alias("high"),
            )
        ).sort_values("low")
        histogram["wanted"] -= (
            histogram.groupby("node")["size"].cumsum() - histogram["size"]
        )
        histogram = histogram[
            (histogram["wanted"] > 0) & (histogram["wanted"] <= histogram["size"])
        ]
        converged = (histogram["low"] == histogram["high"]) | (
            histogram["size"] <= tolerance
        )
        medians.append(
            histogram["low"].where(
                histogram["wanted"] < histogram["size"] / 2, histogram["high"] + 1
            )[converged]
        )
        searches = histogram.loc[~converged, ["axis", "wanted", "low", "high"]]
    return pd.concat(medians).astype(np.int64)


def _collect_node_stats(node_stats: DataFrame) -> pd.DataFrame:
    """Collect node statistics to the driver. The number of rows per shard must be bounded."""
    return node_stats.toArrow().to_pandas().set_index("node")


def _join_nodes(points: DataFrame, nodes: pd.DataFrame, how: str) -> DataFrame:
    nodes_df = points.sparkSession.createDataFrame(
        pa.Table.from_pandas(nodes.reset_index())
    )
    return points.join(broadcast_if_small(nodes_df, len(nodes)), "node", how)
