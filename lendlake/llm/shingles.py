"""Executor-side helpers for building shingle sets and comparing two bounded-size blocks of them."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from lendlake.llm.batches import (
    dictionary_encode,
    splitmix64,
    ngram_hashes,
    to_ragged_array,
    hash_whitespace_tokens,
    hash_word_ngrams,
)

_TOKEN_BATCH_SIZE = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes. A non-empty text under ``width`` words is one shingle."""
    words = hash_whitespace_tokens(texts)
    sets = []
    for doc_words, shingles in zip(words.rows(), hash_word_ngrams(words, width).rows()):
        if 0 < len(doc_words) < width:
            shingles = ngram_hashes(doc_words, len(doc_words))
        shingles = np.sort(shingles)
        is_first_occurrence = np.ones(len(shingles), dtype=bool)
        is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
        sets.append(shingles[is_first_occurrence])
    return sets


def compute_set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(tokens) for tokens in sets], dtype=np.uint64
    ).view(np.int64)


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    combined = to_ragged_array(left + right)
    rows = combined.owners()
    right_start = combined.offsets[len(left)]
    tokens, codes = dictionary_encode(combined.values)
    in_left, in_right = (
        np.bincount(side, minlength=len(tokens)) > 0
        for side in (codes[:right_start], codes[right_start:])
    )
    is_shared = in_left & in_right
    shared_indices = np.flatnonzero(is_shared[codes])
    rows = rows[shared_indices]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_indices]]
    num_shared = int(is_shared.sum())

    sizes = np.zeros((len(left), len(right)), dtype=np.int64)
    for start in range(0, num_shared, _TOKEN_BATCH_SIZE):
        incidence = np.zeros(
            (len(left) + len(right), min(_TOKEN_BATCH_SIZE, num_shared - start)),
            dtype=np.float32,
        )
        in_batch = (columns >= start) & (columns < start + _TOKEN_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes


def hashed_prefix(tokens: np.ndarray, seed: int, threshold: Fraction) -> np.ndarray:
    """Return a set's prefix-filter keys under a seeded global hash ordering. Similar sets share at least one key."""
    min_overlap = -(-len(tokens) * threshold.numerator // threshold.denominator)
    return np.sort(splitmix64(tokens + seed))[: len(tokens) - min_overlap + 1]


def find_similar_pairs(
    sets: list[np.ndarray],
    rare_prefixes: list[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
    num_hash_orderings: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs (i from ``left``, j from ``right``, i < j) whose sets meet the Jaccard threshold.

    A pair is verified only if it passes the size filter, and the prefix filter under the rarest-first ordering and
    every hash ordering.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    smaller = np.minimum.outer(sizes[left], sizes[right])
    larger = np.maximum.outer(sizes[left], sizes[right])
    candidates = np.less.outer(left, right) & (
        smaller * threshold.denominator >= larger * threshold.numerator
    )

    def get_prefixes(indices: np.ndarray, ordering: int) -> list[np.ndarray]:
        return [
            (
                hashed_prefix(sets[index], ordering, threshold)
                if ordering
                else rare_prefixes[index]
            )
            for index in indices
        ]

    for ordering in range(num_hash_orderings + 1):
        if candidates.any():
            candidates &= (
                intersection_sizes(
                    get_prefixes(left, ordering), get_prefixes(right, ordering)
                )
                > 0
            )
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        left, right, candidates = (
            left[rows],
            right[columns],
            candidates[rows][:, columns],
        )
    if not candidates.any():
        return left, right

    intersection = intersection_sizes(
        [sets[index] for index in left], [sets[index] for index in right]
    )
    union = np.add.outer(sizes[left], sizes[right]) - intersection
    rows, columns = np.nonzero(
        candidates
        & (intersection * threshold.denominator >= union * threshold.numerator)
    )
    return left[rows], right[columns]


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node id in its connected component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
