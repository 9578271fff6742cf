"""Enhanced suffix array for a small batch of short texts, with maximal repeat detection over its LCP interval tree.

LCP stands for longest common prefix. The scan is the bottom-up traversal from Abouelhoda, Kurtz and
Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from stockflow.llm.arrays import concat_ranges, is_run_start
from stockflow.llm.texts import Texts

BOUNDARY_SYMBOL = 0

type Step = tuple[int, int, bool]
"""A suffix's index in the array, its LCP with the next suffix, and whether their preceding symbols differ."""

SENTINEL_STEP: Step = (-1, 0, False)


class Repeat(NamedTuple):
    """A repeated substring of `length` bytes that is a prefix of exactly the suffixes in `[first, last)`."""

    length: int
    first: int
    last: int


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes of at least `shortest` bytes. Suffixes never cross text boundaries."""

    shortest: int
    text: np.ndarray
    offset: np.ndarray
    common: np.ndarray
    """The LCP array: the length of the longest common prefix of each suffix and the next."""
    preceding: np.ndarray
    """The symbol before each suffix: the byte value plus one, or `BOUNDARY_SYMBOL` at the start of a text."""

    @classmethod
    def of(cls, texts: Texts, min_length: int) -> "SuffixArray":
        """Build the suffix array by prefix doubling and derive the LCP array from each round's ranks."""
        symbols = np.insert(
            texts.data.astype(np.int32) + 1, texts.bounds[1:], BOUNDARY_SYMBOL
        )
        ranks_by_level = [symbols]
        for level in range(int(texts.lengths.max()).bit_length()):
            ranks_by_level.append(_prefix_doubling_step(ranks_by_level[-1], 1 << level))

        suffix_counts = np.maximum(texts.lengths - min_length + 1, 0)
        text_ids = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
        offsets = concat_ranges(0, suffix_counts)
        positions = texts.bounds[text_ids] + text_ids + offsets
        order = np.argsort(ranks_by_level.pop()[positions])
        text_ids, offsets, positions = text_ids[order], offsets[order], positions[order]

        lcp = np.zeros(len(positions), np.int64)
        for level, ranks in reversed(list(enumerate(ranks_by_level))):
            current_ranks, next_ranks = (
                ranks.take(starts + lcp[:-1], mode="clip")
                for starts in (positions[:-1], positions[1:])
            )
            lcp[:-1] += (current_ranks == next_ranks) * (1 << level)
        return cls(
            min_length,
            text_ids,
            offsets,
            np.minimum(lcp, texts.lengths[text_ids] - offsets),
            symbols[positions - 1],
        )

    def maximal_repeats(self) -> Iterator[Repeat]:
        """Find repeats of at least `shortest` bytes that cannot be extended either way without losing an occurrence."""
        depths = np.where(self.common >= self.shortest, self.common, 0)
        left_differs = (depths > 0) & (
            (self.preceding != np.roll(self.preceding, -1))
            | (self.preceding == BOUNDARY_SYMBOL)
        )
        # Most subtrees lie inside a longer repeat and have a single preceding symbol, so they can be skipped.
        subtree_ids = np.cumsum(depths == 0) - (depths == 0)
        indices = np.flatnonzero(np.isin(subtree_ids, subtree_ids[left_differs]))
        steps = zip(
            indices.tolist(), depths[indices].tolist(), left_differs[indices].tolist()
        )
        return scan_lcp_intervals(chain([SENTINEL_STEP], steps), unfinished=[])


def scan_lcp_intervals(
    steps: Iterable[Step], unfinished: list[Step]
) -> Iterator[Repeat]:
    """Traverse the LCP interval tree with a stack and yield the maximal repeats in post-order.

    Every interval is right-maximal. It is also left-maximal (left-diverse) if the preceding symbols
    differ at any of its steps, a property that propagates from children to their parent.

    `steps` may cover any contiguous range of a suffix array. An interval that reaches either end of the
    range is appended to `unfinished` as a single step. Scanning the unfinished steps of adjacent ranges
    completes it.
    """
    stack = []
    for index, depth, left_differs in steps:
        start, left_diverse = index, False
        while stack and depth < stack[-1][1]:
            start, length, popped_left_diverse = stack.pop()
            left_diverse |= popped_left_diverse
            if not stack:
                unfinished.append((start, length, left_diverse))
                start, left_diverse = index, False
            elif left_diverse:
                yield Repeat(length, start, index + 1)
        if stack and depth == stack[-1][1]:
            start, _, popped_left_diverse = stack.pop()
            left_diverse |= popped_left_diverse
        stack.append((start, depth, left_diverse or left_differs))
    unfinished += stack


def _prefix_doubling_step(ranks: np.ndarray, prefix_length: int) -> np.ndarray:
    """Given the ranks of all substrings of `prefix_length` symbols, rank the substrings of twice that length."""
    rank_bits = int(ranks.max()).bit_length()
    index_bits = len(ranks).bit_length()
    pairs = ranks.astype(np.int64) << rank_bits
    pairs[:-prefix_length] |= ranks[prefix_length:]
    if 2 * rank_bits + index_bits < 64:
        # Sorting values with their indices packed into the low bits is several times faster than argsort.
        pairs = np.sort(pairs << index_bits | np.arange(len(ranks)))
        order = pairs & (1 << index_bits) - 1
        pairs = pairs >> index_bits
    else:
        order = np.argsort(pairs)
        pairs = pairs[order]
    new_ranks = np.empty(len(ranks), np.int32)
    new_ranks[order] = np.cumsum(is_run_start(pairs), dtype=np.int32)
    return new_ranks
