"""K-means clustering of embeddings using exact integer arithmetic on bit planes.

Vectors are quantized and packed into bit planes once. With the typical eleven planes, the packed data is a third of the
original size and is all that an iteration reads. Each task assigns its vectors using AND-popcounts against the centroid
planes and returns one partial sum per centroid, so vectors are never shuffled, regardless of cluster size. Integer sums
are order-independent, so results do not depend on partitioning or task retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    floor,
    forall,
    lit,
    sha2,
    transform,
)

from lendlake.llm import bit_planes
from lendlake.llm.batches import from_arrow
from lendlake.scratch import ScratchSpace

# Approximate number of vector-centroid pairs compared at a time, which bounds task memory.
_PAIR_BATCH_SIZE = 2**14
_CLUSTER_SUMS_SCHEMA = pa.schema(
    {
        "cluster": pa.int64(),
        "component": pa.int64(),
        "total": pa.decimal128(38),
        "size": pa.int64(),
    }
)


class ClusteringResult(NamedTuple):
    """The final centroids, one per row, and the cluster assignment (vec_id, cluster, distance) of each vector."""

    centroids: np.ndarray
    members: DataFrame


@dataclass(frozen=True)
class KMeans:
    """Lloyd's algorithm on components quantized as ``floor(scale * x)``.

    Only the centroids and their sums are exchanged between tasks and the driver: ``clusters * dimensions`` values.

    :param seed: the initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order.
    """

    clusters: int = 8
    iterations: int = 10
    dimensions: int = 64
    scale: int = 1024
    seed: int = 3

    def __post_init__(self):
        if min(self.clusters, self.dimensions, self.scale) < 1 or self.iterations < 0:
            raise ValueError(
                "clusters, dimensions and scale must be at least 1, and iterations at least 0."
            )

    def cluster(self, embeddings: DataFrame) -> ClusteringResult:
        """Cluster ``embeddings`` (vec_id, embedding) and assign each vector to its nearest final centroid.

        ``distance`` is the squared distance, or null if it overflows 64 bits. Ties go to the lowest cluster index. Each
        centroid is updated to the mean of its vectors, rounded down, and is left unchanged if its cluster is empty.

        Vectors that are null, have the wrong length, or contain a null, infinite or NaN component are dropped.
        Quantized components are clamped to 64 bits. Duplicate rows are kept, and rows with a null id are chosen last as
        initial centroids. With fewer vectors than ``clusters`` there is one centroid per vector, so empty input yields
        no centroids and no rows.
        """
        with ScratchSpace(embeddings.sparkSession, "k-means") as scratch:
            packed_df = scratch.table(self._packed(embeddings))
            centroids = self._first_centroids(packed_df)
            for _ in range(self.iterations):
                prev_centroids, centroids = centroids, self._moved(packed_df, centroids)
                if np.array_equal(prev_centroids, centroids):
                    break
            return ClusteringResult(
                centroids, scratch.result(self._members(packed_df, centroids))
            )

    def assign(self, embeddings: DataFrame, centroids: np.ndarray) -> DataFrame:
        """Return (vec_id, cluster, distance) for new vectors, using centroids from an earlier :meth:`cluster` call."""
        if not len(centroids):
            raise ValueError("There is no centroid to assign to.")
        return self._members(self._packed(embeddings), centroids)

    def _packed(self, embeddings: DataFrame) -> DataFrame:
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                planes = bit_planes.pack_bit_planes(
                    from_arrow(batch["components"]).values.reshape(-1, self.dimensions)
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "planes": bit_planes.to_rows(planes).to_arrow(),
                    }
                )

        vector = col("embedding").cast("array<double>")
        is_valid = (F.size(vector) == self.dimensions) & forall(
            vector, lambda x: F.abs(x) < float("inf")
        )
        components = transform(vector, lambda x: floor(x * self.scale)).alias(
            "components"
        )
        quantized_df = embeddings.filter(is_valid).select(
            col("vec_id").cast("long"), components
        )
        return quantized_df.mapInArrow(pack_batches, "vec_id long, planes array<long>")

    def _planes(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return bit_planes.from_rows(
            from_arrow(rows["planes"]), -(-self.dimensions // bit_planes.WORD_BITS)
        )

    def _first_centroids(self, packed_df: DataFrame) -> np.ndarray:
        sample_key = sha2(
            concat(lit(f"{self.seed}:"), col("vec_id").cast("string")), 256
        )
        sample_df = (
            packed_df.withColumn("draw", sample_key)
            .orderBy(asc_nulls_last("draw"), "planes")
            .limit(self.clusters)
        )
        rows = sample_df.toArrow()
        vectors = [
            bit_planes.component_sums(self._planes(rows.slice(i, 1)))
            for i in range(rows.num_rows)
        ]
        return np.array(
            [vector[: self.dimensions] for vector in vectors], np.int64
        ).reshape(-1, self.dimensions)

    def _assigned(
        self, batches: Iterator[pa.RecordBatch], centroid_planes: np.ndarray
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield slices of each batch along with their bit planes and nearest centroid indices."""
        slice_size = max(_PAIR_BATCH_SIZE // self.clusters, 1)
        for rows in (
            batch.slice(start, slice_size)
            for batch in batches
            for start in range(0, batch.num_rows, slice_size)
        ):
            planes = self._planes(rows)
            yield rows, planes, bit_planes.nearest(planes, centroid_planes)

    def _moved(self, packed_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
        centroid_planes = bit_planes.pack_bit_planes(centroids)
        shape = centroids.shape

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, object)
            sizes = np.zeros(shape[0], np.int64)
            for _, planes, labels in self._assigned(batches, centroid_planes):
                sizes += np.bincount(labels, minlength=len(sizes))
                for cluster in np.unique(labels):
                    totals[cluster] += bit_planes.component_sums(
                        planes[:, :, labels == cluster]
                    )[: self.dimensions]
            cluster, component = np.nonzero(np.broadcast_to(sizes[:, None], shape))
            yield pa.record_batch(
                [
                    cluster,
                    component,
                    totals[cluster, component].tolist(),
                    sizes[cluster],
                ],
                _CLUSTER_SUMS_SCHEMA,
            )

        sums_df = (
            packed_df.select("planes")
            .mapInArrow(
                compute_partial_sums,
                "cluster long, component long, total decimal(38,0), size long",
            )
            .groupBy("cluster", "component")
            .agg(F.sum("total"), F.sum("size"))
        )
        new_centroids = centroids.copy()
        for cluster, component, total, size in sums_df.collect():
            new_centroids[cluster, component] = int(total) // size
        return new_centroids

    def _members(self, packed_df: DataFrame, centroids: np.ndarray) -> DataFrame:
        centroid_planes = bit_planes.pack_bit_planes(centroids)

        def assign_clusters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, planes, labels in self._assigned(batches, centroid_planes):
                distances = bit_planes.squared_distances(
                    planes, centroid_planes[:, :, labels]
                )
                overflow_mask = distances > np.iinfo(np.int64).max
                distance_array = pa.array(
                    np.where(overflow_mask, 0, distances).astype(np.int64),
                    mask=overflow_mask,
                )
                yield pa.record_batch(
                    {
                        "vec_id": rows["vec_id"],
                        "cluster": np.int32(labels),
                        "distance": distance_array,
                    }
                )

        return packed_df.mapInArrow(
            assign_clusters, "vec_id long, cluster int, distance long"
        )
