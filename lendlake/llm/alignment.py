"""Smith-Waterman local alignment of word sequences, for use on executors."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each DP cell is encoded as score * _SCORE_UNIT + the alignment's start offset in the passage.
_SCORE_UNIT = 2**32


class Alignment(NamedTuple):
    """The best alignment score and its zero-based word range ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, using memory linear in the passage length.

    Each DP row is vectorized. With a linear gap penalty, gaps within a row reduce to a cumulative maximum.
    """
    zero_score_row = np.arange(len(passage) + 1)
    gap_penalties = zero_score_row * (GAP * _SCORE_UNIT)
    row, best = zero_score_row, Alignment(0, 0, 0)
    for word in item:
        cells = np.maximum(zero_score_row, row + GAP * _SCORE_UNIT)
        np.maximum(
            cells[1:],
            row[:-1]
            + np.where(passage == word, MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), _SCORE_UNIT)
        if score > best.score:
            best = Alignment(score, start, end)
    return best


def find_candidate_passages(
    diagonals: np.ndarray, item_length: int
) -> list[tuple[int, int]]:
    """Return word ranges around the item start offsets implied by seed matches, merging overlapping ranges.

    An alignment with a positive score skips fewer than ``item_length * MATCH / -GAP`` passage words, so each range
    covers every alignment that passes through one of its seeds.
    """
    margin = item_length * MATCH // -GAP
    diagonals = np.sort(diagonals)
    clusters = np.split(
        diagonals, np.flatnonzero(np.diff(diagonals) > item_length + 2 * margin) + 1
    )
    return [
        (max(int(cluster[0]) - margin, 0), int(cluster[-1]) + item_length + margin)
        for cluster in clusters
    ]


def score_upper_bound(item_words: set[int], passage: list[int]) -> int:
    """Return an upper bound on the score: the maximum subarray sum, counting every word in the item as a match."""
    penalty = max(MISMATCH, GAP)
    prefix_sums = np.cumsum(
        [0, *(MATCH if word in item_words else penalty for word in passage)]
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


class Aligner:
    """Aligns items against one text, caching results for items that have the same overlap with a passage."""

    def __init__(self, text: np.ndarray):
        self._text = text
        self._known: dict[tuple[int, int, bytes], Alignment] = {}

    def best(
        self, item: np.ndarray, diagonals: np.ndarray, min_score: float
    ) -> Alignment | None:
        """Return the best alignment near any seed, or None if below ``min_score``. Ties go to the first passage."""
        best, item_words = None, item.tolist()
        for start, end in find_candidate_passages(diagonals, len(item)):
            passage = self._text[start:end].tolist()
            passage_words = set(passage)
            in_passage = [word in passage_words for word in item_words]
            if (
                MATCH * sum(in_passage) < min_score
                or score_upper_bound(set(item_words), passage) < min_score
            ):
                continue
            # Mask and trim words absent from the passage: they all score alike and never start or end a best alignment.
            masked_item = np.trim_zeros(item * in_passage)
            cache_key = start, len(passage), masked_item.tobytes()
            if cache_key not in self._known:
                self._known[cache_key] = align(masked_item, self._text[start:end])
            if (alignment := self._known[cache_key]).score >= min_score:
                best = Alignment(
                    alignment.score, start + alignment.start, start + alignment.end
                )
                min_score = alignment.score + 1
        return best
