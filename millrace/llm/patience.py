"""Align two sequences of lines using patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

Lines = Sequence[Hashable]


def patience_diff(earlier: Lines, later: Lines) -> dict[int, int]:
    """Map the index of each aligned line in `later` to its index in `earlier`.

    The common prefix and suffix are aligned first, followed by the longest common subsequence of
    lines that occur exactly once on each side. The process then repeats on the remaining gaps.
    """
    alignment = {}
    gaps = [(range(len(earlier)), range(len(later)))]
    while gaps:
        old, new = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while old and new and earlier[old[end]] == later[new[end]]:
                alignment[new[end]] = old[end]
                old, new = old[rest], new[rest]
        old_unique = _index_unique_lines(earlier, old)
        matches = [
            (old_unique[line], j)
            for line, j in _index_unique_lines(later, new).items()
            if line in old_unique
        ]
        if matches:
            anchors = _longest_increasing_subsequence(matches)
            alignment.update((j, i) for i, j in anchors)
            boundaries = [
                (old.start - 1, new.start - 1),
                *anchors,
                (old.stop, new.stop),
            ]
            for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:]):
                if i + 1 < next_i and j + 1 < next_j:
                    gaps.append((range(i + 1, next_i), range(j + 1, next_j)))
    return alignment


def find_common_blocks(earlier: Lines, later: Lines) -> Iterator[tuple[int, int]]:
    """Yield (start, exclusive end) of each block in `later` that matches a block in `earlier`.

    A diff only captures in-order matches. A common line that it misses, because its block was moved
    or repeated, is aligned with its first occurrence in `earlier` and extended in both directions.
    """
    alignment = patience_diff(earlier, later)
    first_index = {line: index for index, line in reversed(list(enumerate(earlier)))}
    end = 0
    for index, line in enumerate(later):
        if index < end or line not in first_index:
            continue
        shift = alignment.get(index, first_index[line]) - index
        start, end = index, index + 1
        while (
            min(start, start + shift) > 0
            and later[start - 1] == earlier[start - 1 + shift]
        ):
            start -= 1
        while (
            end < min(len(later), len(earlier) - shift)
            and later[end] == earlier[end + shift]
        ):
            end += 1
        yield start, end


def _index_unique_lines(lines: Lines, indices: range) -> dict[Hashable, int]:
    counts = Counter(lines[indices.start : indices.stop])
    return {lines[index]: index for index in indices if counts[lines[index]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest increasing subsequence of `pairs`, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair)
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = [pile_tops[-1]]
    while predecessors[subsequence[-1]] is not None:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
