"""Smith-Waterman local alignment of two integer sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each matrix cell packs the alignment's start offset into these low bits and its score above them.
_START_BITS = 32


class Alignment(NamedTuple):
    """The best alignment score and its span in the passage; ``end`` is exclusive."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment between ``query`` and ``passage``.

    Only one row of the scoring matrix is kept in memory. Horizontal gaps are computed with a
    cumulative maximum, so each row takes only a few vectorized operations.
    """
    match, mismatch, gap = (weight << _START_BITS for weight in (MATCH, MISMATCH, GAP))
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = gap * initial_row
    row = initial_row
    best = Alignment(0, 0, 0)
    for term in query:
        candidates = np.maximum(initial_row, row + gap)
        diagonal = row[:-1] + np.where(passage == term, match, mismatch)
        np.maximum(candidates[1:], diagonal, out=candidates[1:])
        row = np.maximum.accumulate(candidates - gap_penalties) + gap_penalties
        end = int((row >> _START_BITS).argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best.score:
            best = Alignment(score, start, end)
    return best


def compute_score_upper_bounds(
    query: np.ndarray, passages: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each passage's alignment score against ``query``.

    ``passages`` holds the concatenated passages and ``lengths`` their sizes; none may be empty. A
    term absent from the query incurs a mismatch or gap penalty, and any other term scores at most
    a match. If a bigram is absent from the query, its terms can't both match without a gap. The
    bound is the maximum subarray sum of these scores within the passage.
    """
    term_in_query = _approx_isin(passages, query)
    bigram_in_query = _approx_isin(
        3 * passages[:-1] + passages[1:], 3 * query[:-1] + query[1:]
    )
    base_scores = np.where(term_in_query, MATCH, max(MISMATCH, GAP))
    scores = base_scores.copy()
    scores[1:] += GAP * (term_in_query[:-1] & term_in_query[1:] & ~bigram_in_query)
    # Penalize each boundary by more than the previous passage can score, so nothing carries over.
    passage_starts = np.cumsum(lengths) - lengths
    scores[passage_starts[1:]] -= MATCH * lengths[:-1] + 1
    prefix_sums = np.cumsum(scores)
    max_ending_here = prefix_sums + np.maximum.accumulate(base_scores - prefix_sums)
    return np.maximum.reduceat(max_ending_here, passage_starts).clip(
        0, MATCH * len(query)
    )


def _approx_isin(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Test which ``values`` are in ``members`` by their low bits. False positives are possible."""
    lookup = np.zeros(256 << len(members).bit_length(), bool)
    bit_mask = len(lookup) - 1
    lookup[members & bit_mask] = True
    return lookup[(values & bit_mask).astype(np.intp)]
