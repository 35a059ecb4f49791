"""Distributed connected components.

Each iteration contracts every partition's edges into stars and points each node at its grandparent (pointer jumping),
so even a long chain converges in a logarithmic number of iterations. Edges are partitioned by leaf rather than by
root, which avoids skew from a giant component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgauge.operators.groups import join_lookup
from millgauge.session import stored

_STAR_SCHEMA = "node long, root long"
_LINKS_PER_TASK = 2**20


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges_df`` must have two integer columns without nulls. Direction, duplicate edges and self-loops are ignored.
    """
    stars_df = _contract_to_stars(
        edges_df.toDF("node", "root").selectExpr("bigint(node)", "bigint(root)")
    )
    while _stars_overlap(stars_df):
        parents_df = stars_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        compressed_df = join_lookup(stars_df, parents_df, ["root"]).selectExpr(
            "node", "coalesce(above, root) AS root"
        )
        stars_df = _contract_to_stars(compressed_df.repartition("node"))
    return stars_df


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Contract each partition into stars, repeating while the output files are small enough to be read together."""
    stars_df = stored(edges_df.mapInArrow(_contract_partition, _STAR_SCHEMA))
    num_partitions = stars_df.rdd.getNumPartitions()
    should_merge = (
        0 < 2 * num_partitions <= len(stars_df.inputFiles())
        and stars_df.count() <= num_partitions * _LINKS_PER_TASK
    )
    return _contract_to_stars(stars_df) if should_merge else stars_df


def _stars_overlap(stars_df: DataFrame) -> bool:
    """Return whether a leaf of one star also appears in another star."""
    roles_by_node = stars_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_leaf)"
    ).groupBy("node")
    return (
        not roles_by_node.agg(
            (F.bool_or("is_leaf") & (F.count("*") > 1)).alias("shared")
        )
        .filter("shared")
        .isEmpty()
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one star per local connected component."""
    if edge_batches := list(batches):
        endpoints = np.concatenate(
            [
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            ]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[_find_component_roots(*np.split(node_indices, 2), len(nodes))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    parent = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent
