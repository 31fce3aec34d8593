"""Find the maximal scoring segments of a sequence and estimate their statistical significance.

The algorithm is from Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring
Subsequences" (1999). The statistics follow Karlin and Altschul, "Applications and statistics for
multiple high-scoring segments in molecular sequences" (1993).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Segment scores are differences of prefix sums, so equal scores can differ by this rounding error.
_ROUNDING_TOLERANCE = 1e-6


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, exclusive end, score) for every maximal scoring segment.

    These are the highest-scoring segment and, recursively, those to its left and right.
    """
    prefix_sums = np.append(0.0, np.cumsum(scores))
    # Each entry holds start, end, the prefix sums at both, and the index of the nearest preceding
    # segment with a lower starting prefix sum.
    segments: list[tuple[int, int, float, float, int]] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start, start_sum, end_sum = (
            position,
            prefix_sums[position],
            prefix_sums[position + 1],
        )
        candidate = len(segments) - 1
        while True:
            while candidate >= 0 and segments[candidate][2] >= start_sum:
                candidate = segments[candidate][4]
            if candidate < 0 or segments[candidate][3] >= end_sum:
                break
            start, _, start_sum, _, predecessor = segments[candidate]
            del segments[candidate:]
            candidate = predecessor
        segments.append((start, position + 1, start_sum, end_sum, candidate))
    return [
        (start, end, float(end_sum - start_sum))
        for start, end, start_sum, end_sum, _ in segments
    ]


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null model for the scores of segments that occur by chance in background text.

    Segments scoring at least `level` occur at `rate` per token, and higher scores have an
    exponential tail with rate `decay`. A text's maximum score then follows a Gumbel distribution.
    """

    level: float
    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: Sequence[float], n_tokens: int) -> ExtremeValueModel:
        """Fit to the upper half of background scores, plus one theoretical pseudo-observation."""
        level = float(np.median(scores)) if scores else 0.0
        exceedances = [
            score - level for score in scores if score > level - _ROUNDING_TOLERANCE
        ] + [1.0]
        return cls(
            level,
            len(exceedances) / (n_tokens + 1),
            len(exceedances) / math.fsum(exceedances),
        )

    def surprise(self, score: float, n_tokens: int) -> float:
        """Return the surprisal, -ln P(max segment score >= `score`), for `n_tokens` of background."""
        reduced_score = self.decay * (score - self.level) - math.log(
            self.rate * n_tokens
        )
        return (
            max(reduced_score, 0.0)
            if abs(reduced_score) > 30
            else -math.log(-math.expm1(-math.exp(-reduced_score)))
        )

    def joint_surprise(self, scores: Sequence[float], n_tokens: int) -> float:
        """Return the joint surprisal of a text's top r segments, maximized over r."""
        max_surprisal = running_total = 0.0
        for rank, score in enumerate(sorted(scores, reverse=True), start=1):
            running_total += self.surprise(score, n_tokens) - math.log(rank)
            max_surprisal = max(max_surprisal, running_total)
        return max_surprisal
