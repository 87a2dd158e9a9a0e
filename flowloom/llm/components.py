"""Connected components, computed in memory for a single tile or on Spark for a full edge list."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from flowloom.llm.frames import (
    TILE_KEYS,
    salted_join,
    stored,
    aggregate_with_salts,
    replicate_to_tiles,
)
from flowloom.llm.tasks import map_groups, tile_block_indices

Comparison = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for each node in a two-column edge list.

    In each iteration, every node takes its smallest neighbour as its parent, shortcuts to its grandparent
    and moves its other edges to the parents. The edge count never grows, and the graph converges to stars
    in roughly a logarithmic number of iterations. Joins are salted to handle skew from stars of any size.
    """
    src_col, dst_col = edges.columns
    edges = stored(_orient_edges(edges, col(src_col), col(dst_col)).distinct(), "links")
    while True:
        adjacency = edges.selectExpr("high AS id", "low AS neighbour").union(
            edges.select("low", "high")
        )
        min_endpoint = least("id", "neighbour")
        is_converged = (F.min(min_endpoint) == F.max(min_endpoint)).alias("settled")
        parents = stored(
            aggregate_with_salts(
                adjacency,
                ["id"],
                ["neighbour"],
                F.min(min_endpoint).alias("parent"),
                is_converged,
            ),
            "parents",
        )
        if parents.filter(~col("settled")).isEmpty():
            return parents.select("id", col("parent").alias("component"))

        for endpoint, neighbour in (("high", "low"), ("low", "high")):
            endpoint_parents = parents.selectExpr(
                f"id AS {endpoint}", f"parent AS {endpoint}_parent", "salts"
            )
            edges = salted_join(edges, endpoint_parents, [endpoint], [neighbour])
        new_endpoint = when(col("high_parent") == col("low"), col("high")).otherwise(
            col("high_parent")
        )
        edges = stored(_orient_edges(edges, new_endpoint, col("low_parent")), "links")


def compare_in_tiles(
    members: DataFrame, group_col: str, n_blocks: Column, compare_fn: Comparison
) -> DataFrame:
    """Compare all pairs within each group, block by block, without materializing a table of pairs.

    Each member has an ``id`` and represents ``copies`` rows. ``compare_fn(tile, left, right)`` returns the
    boolean adjacency matrix between two sets of a tile's rows. Returns one row per member and tile in which it
    has edges: ``id``, ``n_links`` (weighted by ``copies``) and ``root``, the smallest id reachable in that tile.
    """

    def compare_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = tile_block_indices(tile)
        rows, columns = np.nonzero(compare_fn(tile, left, right))
        is_unique_pair = (rows < columns) | (tile["side"][0].as_py() != 0)
        src = left[rows[is_unique_pair]]
        dst = right[columns[is_unique_pair]]
        degrees = np.bincount(src, copies[dst], len(ids)) + np.bincount(
            dst, copies[src], len(ids)
        )
        has_edges = degrees > 0
        return (
            ids[has_edges],
            degrees[has_edges].astype(np.int64),
            label_components(ids, src, dst)[has_edges],
        )

    partition_keys = [group_col, *TILE_KEYS]
    tiles = (
        replicate_to_tiles(members, n_blocks)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
    )
    return map_groups(
        tiles, partition_keys, compare_tile, "id bigint, n_links bigint, root bigint"
    )


def label_components(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest reachable id for each of ``ids``. ``src`` and ``dst`` give edges as indices into ``ids``."""
    sorted_ids, rank = np.unique(ids, return_inverse=True)
    root = np.arange(len(sorted_ids))
    src, dst = rank[src], rank[dst]
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return sorted_ids[root[rank]]


def propagate_to_duplicates(
    df: DataFrame, distinct_df: DataFrame, edge_counts: DataFrame, components: DataFrame
) -> DataFrame:
    """Propagate results from distinct items to their duplicates, returning ``id``, ``n_links`` and ``component``.

    ``distinct_df`` aggregates ``df`` by ``fingerprint``, with the smallest ``id`` and the number of ``copies``.
    Duplicates are connected to each other. A row whose fingerprint is not in ``distinct_df`` is its own component.
    """
    degrees = edge_counts.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    results = (
        distinct_df.join(degrees, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "fingerprint",
            "salts",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component, id) AS component",
        )
        .filter("n_links > 0")
    )
    labelled_df = salted_join(
        df.select("id", "fingerprint"), results, ["fingerprint"], ["id"], "left"
    )
    return labelled_df.selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(component, id) AS component"
    )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    return edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    ).filter("high > low")
