"""Two-level clustering that prunes the search space for approximate nearest neighbour search.

Spark clusters the points into regions, and each query is routed to its nearest regions. Within a region, a task
clusters its points into small cells and compares the query with a fixed number of points from the nearest cells.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from clickrank.functions.values import unit_hash
from clickrank.models.arrays import (
    mask_to_list_array,
    row_chunks,
    squared_distances,
    to_matrix,
)
from clickrank.operators.dataset import repartition_deterministically
from clickrank.settings import SEED
from clickrank.sources.workspace import materialise

POINTS_PER_CELL = 48
POINTS_PER_PROBE = 1024

# Approximate centroids are sufficient, because cluster assignments and distances are then computed exactly.
_SAMPLES_PER_CENTROID = 200
_CLUSTERING_ITERATIONS = 4


@dataclass(frozen=True)
class Regions:
    """Materialised ``points`` with their assigned ``region``, plus the size and centroid of each non-empty region."""

    points: DataFrame
    sizes: dict[int, int]
    centres: np.ndarray

    @classmethod
    def single(cls, points: DataFrame, num_points: int) -> "Regions":
        return cls(
            points.withColumn("region", lit(0)), {0: num_points}, np.empty((1, 0))
        )

    @classmethod
    def fit(cls, points: DataFrame, num_points: int) -> "Regions":
        """Cluster materialised points into regions. Mean region size grows with the cube root of ``num_points``."""
        num_regions = math.ceil(num_points ** (2 / 3) / 64)
        if num_regions < 2:
            return cls.single(points, num_points)
        # Cast to single precision so that floating-point noise does not change a point's region assignment.
        vectors = points.withColumn(
            "vector", array_to_vector(col("features").cast("array<float>"))
        )
        sample_size = min(num_points, num_regions * _SAMPLES_PER_CENTROID)
        sample = vectors.filter(
            unit_hash(lit("centre"), col("id"), seed=SEED) < sample_size / num_points
        )
        k_means = KMeans(
            featuresCol="vector",
            predictionCol="region",
            k=num_regions,
            initMode="random",
            maxIter=_CLUSTERING_ITERATIONS,
        )
        model = k_means.setSeed(SEED).fit(
            repartition_deterministically(sample.select("id", "vector"), sample_size)
        )
        assigned = materialise(model.transform(vectors).drop("vector"))
        sizes = dict(sorted(assigned.groupBy("region").count().collect()))
        return cls(assigned, sizes, np.array(model.clusterCenters())[list(sizes)])

    def nearest(self, probes: int, k: int) -> Column:
        """Return the ``probes`` regions nearest to a query's ``features``, or more if needed to cover ``k`` points."""
        if len(self.sizes) <= probes:
            return lit(list(self.sizes))
        (region_ids, sizes), centroids = (
            np.array(list(self.sizes.items())).T,
            self.centres,
        )

        @arrow_udf("array<int>")
        def nearest_regions(features: pa.Array) -> pa.Array:
            queries = to_matrix(features)
            batches = (
                queries[chunk] for chunk in row_chunks(len(queries), len(region_ids))
            )
            return pa.concat_arrays(
                [
                    mask_to_list_array(
                        _nearest_cluster_mask(batch, centroids, sizes, probes, k),
                        region_ids,
                    )
                    for batch in batches
                ]
            )

        return nearest_regions("features")


def find_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and point indices for the ``k`` nearest points in each query's probed cells, ordered by query."""
    centroids, assignments = _cells(points)
    sizes = np.bincount(assignments, minlength=len(centroids))
    min_points = max(k, POINTS_PER_PROBE)
    chunks = row_chunks(len(queries), len(centroids))
    probe_mask = np.vstack(
        [
            _nearest_cluster_mask(queries[chunk], centroids, sizes, 1, min_points)
            for chunk in chunks
        ]
    )
    best_dist = np.full((len(queries), k), np.inf)
    best_idx = np.full((len(queries), k), -1)
    for cell in np.flatnonzero(sizes):
        point_idx, query_idx = np.flatnonzero(assignments == cell), np.flatnonzero(
            probe_mask[:, cell]
        )
        for rows in (
            query_idx[chunk] for chunk in row_chunks(len(query_idx), len(point_idx))
        ):
            distances = np.hstack(
                [best_dist[rows], squared_distances(queries[rows], points[point_idx])]
            )
            candidates = np.hstack([best_idx[rows], np.tile(point_idx, (len(rows), 1))])
            top_k = distances.argpartition(k - 1)[:, :k]
            best_dist[rows], best_idx[rows] = np.take_along_axis(
                distances, top_k, 1
            ), np.take_along_axis(candidates, top_k, 1)
    return np.nonzero(best_idx >= 0)[0], best_idx[best_idx >= 0]


def _cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run a few k-means iterations and return the centroids and each point's cell assignment."""
    centroids = points[::POINTS_PER_CELL].copy()
    chunks = row_chunks(len(points), len(centroids))
    for _ in range(_CLUSTERING_ITERATIONS):
        assignments = np.concatenate(
            [
                squared_distances(points[chunk], centroids).argmin(axis=1)
                for chunk in chunks
            ]
        )
        for cell in np.unique(assignments):
            centroids[cell] = points[assignments == cell].mean(axis=0)
    return centroids, assignments


def _nearest_cluster_mask(
    queries: np.ndarray,
    centroids: np.ndarray,
    sizes: np.ndarray,
    min_clusters: int,
    min_points: int,
) -> np.ndarray:
    """Return a mask of each query's nearest clusters, enough to reach both ``min_clusters`` and ``min_points``."""
    nearest_first = np.argsort(
        squared_distances(queries, centroids), axis=1, kind="stable"
    )
    points_before = sizes[nearest_first].cumsum(axis=1) - sizes[nearest_first]
    mask = np.zeros(nearest_first.shape, bool)
    np.put_along_axis(
        mask,
        nearest_first,
        (np.arange(len(sizes)) < min_clusters) | (points_before < min_points),
        axis=1,
    )
    return mask
