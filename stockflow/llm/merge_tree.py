"""Apply byte-pair encoding (BPE) merges to words using a segment tree over the ranks of adjacent token pairs.

Each leaf stores the rank of the pair that starts at its position, with the position in the low bits.
Each internal node stores the minimum of its children, so the root identifies the leftmost pair with the
lowest rank. Merging that pair updates three leaves, each in logarithmic time. This repeats until no
mergeable pair remains.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from stockflow.llm.arrays import lengths_to_bounds, slice_by_size, concat_ranges

_DELETED = -1
_NO_PAIR = np.iinfo(np.int64).max
_POSITION_MASK = (1 << 32) - 1

# Equal-sized trees are vectorized in batches of this many leaves, if there are enough trees to offset the overhead.
_FOREST_LEAVES = 1 << 16
_MIN_TREES = 32


class MergeRules:
    """The BPE merge rules of a vocabulary, as (left, right, merged) token ids in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left, right, self.merged = np.array(rules, np.int64).reshape(-1, 3).T
        self.pairs = pd.Index(left << 32 | right)

    def apply(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's token ids until no rule applies. Return the merged ids and the new word bounds."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(bounds)
        heights = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int8)
        for height in np.unique(heights[heights > 0]).tolist():
            word_idx = np.flatnonzero(heights == height)
            for chunk in slice_by_size(
                np.full(len(word_idx), 1 << height),
                max(_FOREST_LEAVES, _MIN_TREES << height),
            ):
                batch = word_idx[chunk]
                if len(batch) < _MIN_TREES:
                    for start, end in zip(bounds[batch], bounds[batch + 1]):
                        symbols[start:end] = self._merge_one(
                            symbols[start:end].tolist(), height
                        )
                else:
                    positions = concat_ranges(bounds[batch], lengths[batch])
                    symbols[positions] = self._merge_many(
                        symbols[positions], lengths[batch], height
                    )
        keep_mask = symbols != _DELETED
        return symbols[keep_mask].astype(np.int32), lengths_to_bounds(keep_mask)[bounds]

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_one(self, symbols: list[int], height: int) -> list[int]:
        size = len(symbols)
        width = 1 << height
        ranks = self._ranks
        tree = [_NO_PAIR] * (2 * width)
        symbols.append(_DELETED)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def update_leaf(pos: int) -> None:
            rank = ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            node = width + pos
            value = _NO_PAIR if rank is None else rank << 32 | pos
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])

        for pos in range(size):
            update_leaf(pos)
        while tree[1] != _NO_PAIR:
            pos = tree[1] & _POSITION_MASK
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = int(self.merged[tree[1] >> 32]), _DELETED
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (right_pos, pos, max(prev_pos[pos], 0)):
                update_leaf(changed_pos)
        return symbols[:size]

    def _merge_many(
        self, symbols: np.ndarray, lengths: np.ndarray, height: int
    ) -> np.ndarray:
        """Vectorized `_merge_one`, with one merge per word per step. Word w's symbols and nodes start at 2 * width * w."""
        width = 1 << height
        tree_offsets = np.arange(len(lengths)) * 2 * width
        positions = concat_ranges(tree_offsets, lengths)
        padded_symbols = np.full(2 * width * len(lengths), _DELETED)
        padded_symbols[positions] = symbols
        next_pos = np.arange(1, len(padded_symbols) + 1)
        prev_pos = np.arange(-1, len(padded_symbols) - 1)
        prev_pos[tree_offsets] = tree_offsets

        def compute_leaf_values(pos: np.ndarray) -> np.ndarray:
            ranks = self.pairs.get_indexer(
                padded_symbols[pos] << 32 | padded_symbols[next_pos[pos]]
            )
            return np.where(ranks < 0, _NO_PAIR, ranks << 32 | pos)

        nodes = np.full(len(padded_symbols), _NO_PAIR)
        nodes[positions + width] = compute_leaf_values(positions)
        forest = nodes.reshape(-1, 2 * width)
        for size in (width >> level for level in range(1, height + 1)):
            children = forest[:, 2 * size : 4 * size]
            np.minimum(
                children[:, ::2], children[:, 1::2], out=forest[:, size : 2 * size]
            )

        while len(tree_offsets := tree_offsets[nodes[tree_offsets + 1] != _NO_PAIR]):
            roots = nodes[tree_offsets + 1]
            pos = roots & _POSITION_MASK
            right_pos = next_pos[pos]
            padded_symbols[pos], padded_symbols[right_pos] = (
                self.merged[roots >> 32],
                _DELETED,
            )
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            changed_pos = np.stack((pos, prev_pos[pos], right_pos))
            nodes[changed_pos[:2] + width] = compute_leaf_values(
                changed_pos[:2].ravel()
            ).reshape(2, -1)
            nodes[right_pos + width] = _NO_PAIR
            node = changed_pos - tree_offsets + width
            for _ in range(height):
                left_child = tree_offsets + (node & ~1)
                node >>= 1
                nodes[tree_offsets + node] = np.minimum(
                    nodes[left_child], nodes[1:][left_child]
                )
        return padded_symbols[positions]
