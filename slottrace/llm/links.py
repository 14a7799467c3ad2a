"""Near-duplicate clustering from tiled comparisons, without materializing all matching pairs.

A tile compares a bounded set of ``left`` rows with a bounded set of ``right`` rows. Matching pairs
are the links (edges) of a similarity graph. Each tile emits only a link count and a single link per
row, which is enough to preserve its connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slottrace.llm.arrays import RaggedArray
from slottrace.llm.frames import materialize_lookup, materialize

LINKS_PER_TASK = 1_000_000

_VALUES_PER_PRODUCT = 4096


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in ``left`` and ``right``."""
    _, value_ids, counts = np.unique(
        np.concatenate([left.values, right.values]),
        return_inverse=True,
        return_counts=True,
    )
    is_shared = counts > 1
    shared_mask = is_shared[value_ids]
    row_idx = np.concatenate([left.owners, len(left) + right.owners])[shared_mask]
    chunk_ids, col_idx = np.divmod(
        (np.cumsum(is_shared) - 1)[value_ids[shared_mask]], _VALUES_PER_PRODUCT
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros(
            (len(left) + len(right), col_idx[in_chunk].max() + 1), np.float32
        )
        incidence[row_idx[in_chunk], col_idx[in_chunk]] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes


def compare_tiles(
    rows: DataFrame, tile: list[str], linked: Callable[[pa.Table, pa.Table], np.ndarray]
) -> DataFrame:
    """Apply ``linked`` to each tile and return ``id``, ``n_links`` and ``root`` for matched rows.

    ``rows`` must contain the ``tile`` grouping keys, ``id``, ``copies`` (the number of records the
    row represents), and the ``left`` and ``right`` flags. ``linked`` returns an adjacency matrix of
    left rows by right rows. A pair is counted once even if both rows appear on both sides.
    """

    def compare_tile(table: pa.Table) -> pa.Table:
        ids, first_idx = np.unique(table["id"].to_numpy(), return_index=True)
        table = table.take(first_idx)
        on_left = table["left"].to_numpy()
        on_right = table["right"].to_numpy()
        left = np.flatnonzero(on_left)
        right = np.flatnonzero(on_right)
        src = dst = np.zeros(0, np.int64)
        if len(left) and len(right) and len(ids) > 1:
            src, dst = np.nonzero(linked(table.take(left), table.take(right)))
        src, dst = left[src], right[dst]
        dedup_mask = (src < dst) | ~(on_right[src] & on_left[dst])
        src, dst = src[dedup_mask], dst[dedup_mask]
        copies = table["copies"].to_numpy()
        n_links = np.zeros(len(ids), np.int64)
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        roots = ids[_find_component_roots(len(ids), src, dst)]
        return pa.table({"id": ids, "n_links": n_links, "root": roots}).filter(
            n_links > 0
        )

    return rows.groupBy(*tile).applyInArrow(
        compare_tile, "id long, n_links long, root long"
    )


def classes(members: DataFrame, tile_results: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members`` from the output of :func:`compare_tiles`.

    Each member has a ``representative`` that was compared on its behalf and a count of ``copies``.
    Copies are linked to each other and inherit all of their representative's links.
    """
    tile_results = materialize(tile_results)
    link_counts = tile_results.groupBy("id").agg(F.sum("n_links").alias("found"))
    components = link_counts.join(
        connected_components(tile_results.select("id", "root")), "id", "left"
    )
    return members.join(
        materialize_lookup(components.withColumnRenamed("id", "representative")),
        "representative",
        "left",
    ).select(
        *members.columns,
        (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "representative").alias("component_id"),
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest ID in its connected component.

    ``links`` is a materialized, undirected edge list with columns ``id`` and ``root``. Tasks first
    contract bounded batches of links locally. Large-star and small-star steps (Kiveris et al.,
    2014) then alternate until only stars remain, which takes few iterations even for long chains.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    n_partitions = links.count() // links_per_task + 1
    links = materialize(
        links.repartition(n_partitions).mapInArrow(
            contract_partition, "id long, root long"
        )
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([links["id"].to_numpy(), links["root"].to_numpy()])
    ids, node_idx = np.unique(endpoints, return_inverse=True)
    roots = ids[_find_component_roots(len(ids), *node_idx.reshape(2, -1))]
    return pa.record_batch({"id": ids, "root": roots}).filter(roots != ids)


def _get_min_roots(links: DataFrame, join_key: str) -> DataFrame:
    return materialize_lookup(
        links.groupBy(F.col("id").alias(join_key)).agg(F.min("root").alias("least"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return links.join(_get_min_roots(links, "root"), "root", "left").select(
        "id", F.coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("root") == F.col("least"), F.col("id")).otherwise(F.col("root"))
    with_min_root = links.join(_get_min_roots(links, "id"), "id")
    return with_min_root.select(
        node.alias("id"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check that no node has multiple roots and that no root has a root of its own."""
    endpoints = links.select("id", F.lit(1).alias("roots")).union(
        links.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("links")
    )
    return degrees.where((F.col("roots") > 0) & (F.col("links") > 1)).count() == 0
