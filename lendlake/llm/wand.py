"""One shard of an inverted index, and block-max WAND over it (Ding and Suel, 2011), for use inside tasks.

WAND reorders its cursors for every pivot, and the more terms a query has, the fewer postings it can skip. Queries as
long as whole documents are therefore evaluated by its relative, block-max MaxScore, on whole arrays. Both are exact.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendlake.llm.batches import (
    RaggedArray,
    dictionary_encode,
    count_unique,
    sizes_to_offsets,
    hash_alphanumeric_tokens,
    split_batches,
    expand_spans,
)

SHARD_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<long>, list_sizes array<long>, docs binary, counts binary"
# Scores are whole multiples of one over this. Their sums are then exact in any order, and so are ties and bounds.
SCORE_UNITS = 2**30

_DOC_TYPE = np.dtype("<u2")
_COUNT_TYPE = np.dtype("<u4")
# With one more slice of texts, a shard's documents still fit their type.
_MAX_SHARD_DOCS = 60_000
_POSTINGS_PER_BLOCK = 32
_DOCS_PER_BLOCK = 8
# A list is long if it holds this share of a shard's documents.
_LONG_LIST_SHARE = 1 / 16
# Lists worth this share of the threshold lag. Any share below 1 is exact, but near 1 every document is a pivot.
_LAGGING_SHARE = 0.75


def _build_shard(doc_ids: list[np.ndarray], words: list[RaggedArray]) -> pa.RecordBatch:
    ids = np.concatenate(doc_ids)
    lengths = np.concatenate([piece.sizes for piece in words])
    # Documents of like length share a block, whose maxima are then close to the scores of all of them.
    by_length = np.argsort(lengths, kind="stable")
    terms, codes = dictionary_encode(np.concatenate([piece.values for piece in words]))
    by_term = np.argsort(terms)
    cells = np.argsort(by_term)[codes] * len(ids)
    cells += np.repeat(np.argsort(by_length), lengths)
    cells, counts = count_unique(cells)
    lists = {
        "doc_ids": ids[by_length],
        "lengths": lengths[by_length],
        "terms": terms[by_term],
        "list_sizes": np.bincount(cells // len(ids)),
    }
    columns = {
        name: RaggedArray(values, sizes_to_offsets([len(values)])).to_arrow()
        for name, values in lists.items()
    }
    postings = {
        "docs": (cells % len(ids)).astype(_DOC_TYPE),
        "counts": counts.astype(_COUNT_TYPE),
    }
    return pa.record_batch(
        columns | {name: [values.tobytes()] for name, values in postings.items()}
    )


def build_shards(
    batches: Iterator[pa.RecordBatch], shard_words: int
) -> Iterator[pa.RecordBatch]:
    """One row per shard of about ``shard_words`` words, with its terms in order and their postings end to end."""
    doc_ids, words = [], []
    for batch in split_batches(batches, size=min(shard_words, 2**19)):
        doc_ids.append(batch["doc_id"].to_numpy().copy())
        words.append(hash_alphanumeric_tokens(batch["text"]))
        if (
            sum(len(piece.values) for piece in words) >= shard_words
            or sum(map(len, doc_ids)) >= _MAX_SHARD_DOCS
        ):
            yield _build_shard(doc_ids, words)
            doc_ids, words = [], []
    if doc_ids:
        yield _build_shard(doc_ids, words)


class Bm25(NamedTuple):
    k1: float
    b: float
    mean_length: float

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term that occurs ``counts`` times adds to the score of a document, per unit of its weight."""
        return (
            counts
            * (self.k1 + 1)
            / (counts + self.k1 * (1 - self.b + self.b * lengths / self.mean_length))
        )


class TopK:
    """The best ``k`` documents that a query has met so far, by score and then by smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.doc_ids = np.empty(0, dtype=np.int64)
        self.scores = np.empty(0)
        self.scored = 0

    @property
    def threshold(self) -> float:
        """A document whose score is bounded below this cannot enter. One that only equals it might, by its id."""
        return self.scores[-1] if len(self.scores) == self.k else 1.0

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        self.scored += len(scores)
        entering = scores >= self.threshold
        doc_ids = np.append(self.doc_ids, doc_ids[entering])
        scores = np.append(self.scores, scores[entering])
        order = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[order], scores[order]


class PostingCursor:
    """A place in a posting list, which is cut into blocks that each know their last document and largest gain."""

    def __init__(self, docs: np.ndarray, gains: np.ndarray):
        starts = np.arange(0, len(docs), _POSTINGS_PER_BLOCK)
        self._docs = memoryview(docs)
        self._gains = memoryview(gains)
        self._place = 0
        self._block_ends = [*np.maximum.reduceat(docs, starts).tolist(), math.inf]
        self._block_maxima = [*np.maximum.reduceat(gains, starts).tolist(), 0.0]
        self.doc, self.maximum, self.postings_read = (
            self._docs[0],
            max(self._block_maxima),
            1,
        )

    @property
    def gain(self) -> float:
        return self._gains[self._place]

    def block_of(self, doc: int) -> tuple[float, float]:
        """The largest gain and the last document of the block that would hold ``doc``. No posting is read."""
        block = bisect_left(self._block_ends, doc)
        return self._block_maxima[block], self._block_ends[block]

    def skip_to(self, doc: float) -> None:
        if self.doc < doc:
            self._place = bisect_left(self._docs, doc, self._place)
            self.doc = (
                self._docs[self._place] if self._place < len(self._docs) else math.inf
            )
            self.postings_read += 1


def block_max_wand(
    cursors: list[PostingCursor], doc_ids: np.ndarray, best: TopK
) -> None:
    """Offer to ``best`` every document that could enter it.

    With the cursors in document order, the pivot is the document of the first at which their maxima add up to the
    threshold. If the maxima of their blocks there do not, all skip to where the first of these blocks ends.
    """
    at, threshold = attrgetter("doc"), best.threshold
    while cursors := sorted(
        (cursor for cursor in cursors if cursor.doc < math.inf), key=at
    ):
        enough = bisect_left(
            list(accumulate(cursor.maximum for cursor in cursors)), threshold
        )
        if enough == len(cursors):
            return
        pivot = target = cursors[enough].doc
        front = cursors[: bisect_right(cursors, pivot, key=at)]
        maxima, ends = zip(*(cursor.block_of(pivot) for cursor in front))
        if sum(maxima) < threshold:
            target = min([min(ends) + 1, *map(at, cursors[len(front) :][:1])])
        elif front[0].doc == pivot:
            target = pivot + 1
            score = sum(cursor.gain for cursor in front)
            if score >= threshold:
                best.offer(doc_ids[pivot:target], np.array([score]))
                threshold = best.threshold
        for cursor in front:
            cursor.skip_to(target)


class Shard:
    """The posting lists of some terms, with the largest gain of each list, and of each long list in each block.

    Gains depend on the statistics of the whole corpus, so they are derived when the shard is opened. Long lists are
    also laid out by document, so that they can skip to any pivot in one step.

    :param terms: the terms that queries will ask for. A query names them by their places here.
    :param weights: their inverse document frequencies, in score units.
    """

    def __init__(
        self, row: pa.RecordBatch, terms: np.ndarray, weights: np.ndarray, bm25: Bm25
    ):
        self._doc_ids, lengths, own_terms, own_sizes = (
            row[name].flatten().to_numpy()
            for name in ("doc_ids", "lengths", "terms", "list_sizes")
        )
        lists = np.searchsorted(own_terms, terms)
        self._sizes = np.append(own_sizes, 0)[lists] * (
            np.append(own_terms, 0)[lists] == terms
        )
        self._starts = sizes_to_offsets(self._sizes)[:-1]
        postings = expand_spans(sizes_to_offsets(own_sizes)[lists], self._sizes)
        term_of = np.repeat(np.arange(len(terms)), self._sizes)
        self._docs = np.frombuffer(row["docs"][0].as_buffer(), _DOC_TYPE)[
            postings
        ].astype(np.intp)
        counts = np.frombuffer(row["counts"][0].as_buffer(), _COUNT_TYPE)[postings]
        self._gains = np.ceil(
            bm25.impacts(counts, lengths[self._docs]) * weights[term_of]
        )
        self._maxima = np.zeros(len(terms))
        np.maximum.at(self._maxima, term_of, self._gains)

        blocks = -(-len(lengths) // _DOCS_PER_BLOCK)
        self._is_long = self._sizes >= _LONG_LIST_SHARE * blocks * _DOCS_PER_BLOCK
        self._long_numbers, in_long = (
            np.cumsum(self._is_long) - 1,
            self._is_long[term_of],
        )
        self._by_document = np.zeros((self._is_long.sum(), blocks * _DOCS_PER_BLOCK))
        self._by_document[self._long_numbers[term_of[in_long]], self._docs[in_long]] = (
            self._gains[in_long]
        )
        self._block_maxima = self._by_document.reshape(-1, blocks, _DOCS_PER_BLOCK).max(
            axis=2
        )

    def cursors(self, query: np.ndarray) -> list[PostingCursor]:
        lists = (
            slice(start, start + size)
            for start, size in zip(self._starts[query], self._sizes[query])
            if size
        )
        return [
            PostingCursor(self._docs[postings], self._gains[postings])
            for postings in lists
        ]

    def search(self, query: np.ndarray, best: TopK, wand_terms: int) -> None:
        """Offer to ``best`` every document that could enter it."""
        if len(query) <= wand_terms:
            block_max_wand(self.cursors(query), self._doc_ids, best)
        else:
            self._block_max_score(query, best)

    def _block_max_score(self, query: np.ndarray, best: TopK) -> None:
        """The longest lists, whose maxima stay below the threshold, lag, and all pivots are read off the others.

        A pivot is scored in full only if the lagging lists' maxima in its block can lift it to the threshold. The most
        promising go first, to raise it for the rest.
        """
        lists = query[np.argsort(-self._sizes[query])]
        reachable = np.cumsum(self._maxima[lists])
        if not len(lists) or reachable[-1] < best.threshold:
            return
        behind = np.count_nonzero(
            self._is_long[lists] & (reachable < _LAGGING_SHARE * best.threshold)
        )
        lagging = self._long_numbers[lists[:behind]]
        leading = lists[behind:]

        postings = expand_spans(self._starts[leading], self._sizes[leading])
        known = np.bincount(
            self._docs[postings], self._gains[postings], len(self._doc_ids)
        )
        pivots = np.flatnonzero(
            known >= best.threshold - (reachable[behind - 1] if behind else 0)
        )
        bounds = (
            known[pivots]
            + self._block_maxima[lagging].sum(axis=0)[pivots // _DOCS_PER_BLOCK]
        )

        by_promise = (
            np.argpartition(-bounds, best.k)
            if len(pivots) > best.k
            else np.arange(len(pivots))
        )
        for wave in (by_promise[: best.k], by_promise[best.k :]):
            docs = pivots[wave[bounds[wave] >= best.threshold]]
            if len(docs):
                best.offer(
                    self._doc_ids[docs],
                    known[docs] + self._by_document[lagging[:, None], docs].sum(axis=0),
                )
