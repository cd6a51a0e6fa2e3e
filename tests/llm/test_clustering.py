import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm import bit_planes
from lendlake.llm.batches import to_ragged_array
from lendlake.llm.clustering import KMeans
from lendlake.llm.queries import embedding_clusters
from lendlake.runtime import create_small_df
from tests.llm.helpers import with_colliding_columns


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_embeddings(spark, rows, num_partitions=3):
    return with_colliding_columns(
        create_small_df(
            spark, list(rows), "vec_id long, embedding array<double>"
        ).repartition(num_partitions)
    )


def reference_k_means(rows, clusters=8, iterations=10):
    """Run k-means on Python integers and return the centroids and each vector's (vec_id, cluster, distance)."""
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    hash_ordered = sorted(
        vectors, key=lambda row: (row[0] is None, sha256(f"3:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in hash_ordered[:clusters]]

    def assign(vector):
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(iterations):
        labels = [assign(vector)[0] for _, vector in vectors]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(vectors, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(component) // len(members) for component in zip(*members)
            ]
    return centroids, [(vec_id, *assign(vector)) for vec_id, vector in vectors]


@given(
    st.sampled_from([1, 10, 27, 28, 40, 63]),
    st.sampled_from([1, 64, 130]),
    st.randoms(use_true_random=True),
)
@settings(deadline=None, database=None, max_examples=60)
def test_popcounts_give_exact_products_and_sums(bits, dimensions, rng):
    def random_vectors(count):
        extremes = [-(2**bits), 2**bits - 1]
        components = [
            rng.choice([*extremes, rng.randint(*extremes)])
            for _ in range(count * dimensions)
        ]
        return np.reshape(components, (count, dimensions))

    left, right = random_vectors(4), random_vectors(4)
    left_planes = bit_planes.pack_bit_planes(left)
    right_planes = bit_planes.pack_bit_planes(right)
    left_exact = left.astype(object)
    assert (
        bit_planes.dot_products(left_planes, right_planes).tolist()
        == (left_exact * right).sum(axis=1).tolist()
    )
    assert (
        bit_planes.squared_distances(left_planes, right_planes).tolist()
        == ((left_exact - right) ** 2).sum(axis=1).tolist()
    )
    assert (
        bit_planes.component_sums(left_planes)[:dimensions].tolist()
        == left_exact.sum(axis=0).tolist()
    )


def test_from_rows_combines_vectors_packed_with_different_bit_widths():
    small = np.array([[-1, 0] * 40])
    large = np.array([[300, -300] * 40])
    packed_rows = [
        bit_planes.to_rows(bit_planes.pack_bit_planes(vector)).values
        for vector in (small, large)
    ]
    assert [len(words) for words in packed_rows] == [2, 20]
    assert np.array_equal(
        bit_planes.from_rows(to_ragged_array(packed_rows), 2),
        bit_planes.pack_bit_planes(np.vstack([small, large])),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_matches_reference_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    rows = [(n, [rng.gauss(n % 3 - 1, 1) for _ in range(70)]) for n in range(150)]
    kmeans = KMeans(clusters=5, iterations=3, dimensions=70)
    result = kmeans.cluster(make_embeddings(spark, rows, partitions))
    assert (
        result.centroids.tolist(),
        sorted(result.members.collect()),
    ) == reference_k_means(rows, 5, 3)
    assert sorted(
        kmeans.assign(make_embeddings(spark, rows), result.centroids).collect()
    ) == sorted(result.members.collect())


def test_drops_invalid_vectors_and_keeps_duplicates_and_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [(1, [0.5, -0.0001])] * 2 + [
        (2, [0.5, -0.0001]),
        (3, [1e6, -1e6]),
        (4, [0.0, 0.0]),
        (None, [2.0, 2.0]),
    ]
    result = KMeans(clusters=4, dimensions=2).cluster(
        make_embeddings(spark, [*enumerate(invalid_vectors, start=10), *valid_rows])
    )
    centroids, members = reference_k_means(valid_rows, clusters=4)
    assert result.centroids.tolist() == centroids and Counter(
        map(tuple, result.members.collect())
    ) == Counter(members)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(7, [0.25] * 64)], [(7, 0, 0, 0, 0, sha256(",".join(["256"] * 64)))])],
    ids=["empty", "one"],
)
def test_fewer_vectors_than_clusters(spark, tmp_path, rows, expected):
    make_embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert embedding_clusters(spark, str(tmp_path)).collect() == expected


def test_distance_is_null_on_int64_overflow(spark):
    result = KMeans(clusters=1, dimensions=1).cluster(
        make_embeddings(spark, [(1, [1e12]), (2, [-1e12]), (3, [1.0])])
    )
    assert sorted(result.members.collect()) == [
        (1, 0, None),
        (2, 0, None),
        (3, 0, (1024 - 341) ** 2),
    ]


def test_query_matches_reference_k_means(spark, sample):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{sample}/embeddings.parquet").to_pylist()
    ]
    centroids, members = reference_k_means(rows)
    inertias = [
        sum(distance for _, label, distance in members if label == cluster)
        for cluster in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*member, inertias[member[1]], sum(inertias), digests[member[1]])
        for member in members
    ]
    assert sorted(embedding_clusters(spark, sample).collect()) == sorted(expected)
