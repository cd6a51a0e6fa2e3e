"""Integer vectors as bit planes, for use inside tasks.

Plane ``p`` of a vector holds bit ``p`` of each component, 64 components to a word, in two's complement. A set of
vectors is an array of shape (planes, words, vectors), with no more planes than its largest component needs.
"""

import numpy as np

from lendlake.llm.batches import RaggedArray, sizes_to_offsets

WORD_BITS = 64


def pack_bit_planes(vectors: np.ndarray) -> np.ndarray:
    """The planes of a matrix of 64-bit integers that has one vector to a row."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % WORD_BITS)))
    needed = int(np.maximum(padded, ~padded).max(initial=0)).bit_length() + 1
    bits = ((padded >> plane & 1).astype(np.uint8) for plane in range(needed))
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little").view("<u8").T for plane in bits]
    )


def to_rows(planes: np.ndarray) -> RaggedArray:
    """The words of each vector, plane after plane, as they are stored."""
    depth, words, vectors = planes.shape
    return RaggedArray(
        planes.transpose(2, 0, 1).ravel().view(np.int64),
        sizes_to_offsets([depth * words] * vectors),
    )


def from_rows(rows: RaggedArray, words: int) -> np.ndarray:
    """Stored vectors as planes again. Those that were packed with fewer planes repeat their sign."""
    depths = rows.sizes // words
    starts = (
        rows.offsets[:-1]
        + np.minimum(np.arange(depths.max())[:, None], depths - 1) * words
    )
    return rows.values.view(np.uint64)[starts[:, None, :] + np.arange(words)[:, None]]


def _plane_weights(planes: np.ndarray) -> list[int]:
    """What a bit of each plane is worth. The last plane is the sign."""
    return [*(2**plane for plane in range(len(planes) - 1)), -(2 ** (len(planes) - 1))]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact dot products, as the weighted number of bits that each two planes have in common.

    The axes after planes and words broadcast. Products that might not leave room in 64 bits are Python integers.
    """
    fits = len(left) + len(right) + (left.shape[1] * WORD_BITS).bit_length() <= 62
    right_weights = np.array(_plane_weights(right), np.int64 if fits else object)
    common_bits = (
        np.bitwise_count(plane & right).sum(axis=1, dtype=np.int64) for plane in left
    )
    return sum(
        weight * np.tensordot(right_weights, common, 1)
        for weight, common in zip(_plane_weights(left), common_bits)
    )


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centroid; of equally near ones, the smallest."""
    products = dot_products(vectors[:, :, None, :], centroids[:, :, :, None])
    return (dot_products(centroids, centroids)[:, None] - 2 * products).argmin(axis=0)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        dot_products(left, left)
        - 2 * dot_products(left, right)
        + dot_products(right, right)
    )


def component_sums(vectors: np.ndarray) -> np.ndarray:
    """The exact sum of the vectors, from how many of them have each bit set. Padding components are included."""
    octets = np.ascontiguousarray(vectors)[..., None].view(np.uint8)
    set_bits = np.unpackbits(octets, axis=3, bitorder="little").sum(
        axis=2, dtype=np.int64
    )
    return np.array(_plane_weights(vectors), object) @ set_bits.reshape(
        len(vectors), -1
    )
