"""Connected components using distributed union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from clickrank.sources.workspace import materialise

EDGES_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per non-root ``node``, with its component's root (the smallest node) as ``parent``.

    ``edges`` has the same columns, with ``parent < node``. Each iteration redirects edges to their grandparents
    (pointer jumping), then runs union-find within each partition. Edges are partitioned by their larger endpoint, so
    the root of a large component is not a hot key in that shuffle. Adaptive query execution handles skew in the join.
    """
    edges = materialise(edges)
    while not (unconverged := materialise(_find_unconverged_nodes(edges))).isEmpty():
        jumped = edges.join(unconverged, "parent", "left").select(
            "node", coalesce("above", "parent").alias("parent")
        )
        edges = materialise(
            jumped.repartition("node").mapInArrow(_union_find_partition, EDGES_SCHEMA)
        )
    return edges


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges from ``left`` to ``right``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes that have multiple parents, or both a parent and a child.

    Each node is returned in the ``parent`` column, with its smallest parent in ``above``.
    """
    endpoints = edges.select("node", "parent").union(edges.select("parent", lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("above"), count("*").alias("degree")
    )
    unconverged = nodes.filter(col("above").isNotNull() & (col("degree") > 1))
    return unconverged.select(col("node").alias("parent"), "above")


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["node"], batch["parent"]]) for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        roots = nodes[union_find(len(nodes), *node_indices.reshape(-1, 2).T)]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "parent": roots[roots < nodes]}
        )
