"""Text batches stored as contiguous UTF-8 byte arrays, with word tokenization and byte n-gram extraction."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockflow.llm.arrays import (
    lengths_to_bounds,
    mix64,
    slice_by_size,
    concat_ranges,
    segment_sums,
)

# Tasks process text in chunks of this size so their arrays stay small enough for the CPU cache.
CHUNK_BYTES = 1 << 19

# Sentinel byte that never occurs in UTF-8.
END_OF_TEXT = 0xFE

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def slice_text_column(column: pa.Array, target_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of a text column of about `target_bytes` each. Individual texts are never split."""
    return slice_by_size(
        pc.binary_length(column).fill_null(0).to_numpy() + 64, target_bytes
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` in its `text` column."""
    for batch in batches:
        for row_slice in slice_text_column(batch["text"], target_bytes):
            yield batch[row_slice]


@dataclass(frozen=True)
class Texts:
    """A batch of concatenated texts, where text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column. Nulls are treated as empty texts."""
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.bounds)

    def column(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data | ((self.data - ord("A") < 26).view(np.uint8) << 5), self.bounds
        )

    def ended(self) -> "Texts":
        """Return the texts with `END_OF_TEXT` appended to each."""
        return Texts(
            np.insert(self.data, self.bounds[1:], END_OF_TEXT),
            self.bounds + np.arange(len(self.bounds)),
        )

    def grams(self, order: int) -> np.ndarray:
        """Pack each byte and the `order` bytes before it into an integer, with the current byte least significant.

        Positions before the start of a text are padded with 0xFF, which never occurs in UTF-8.
        """
        padded = np.concatenate((np.zeros(7, np.uint8), self.data))
        ngrams = (
            np.ndarray(len(self.data), ">u8", padded, strides=1)
            & _LOW_BYTE_MASKS[order + 1]
        )
        for offset in range(order):
            ngrams[self.bounds[:-1][self.lengths > offset] + offset] |= (
                _LOW_BYTE_MASKS[order + 1] ^ _LOW_BYTE_MASKS[offset + 1]
            )
        return ngrams.view(np.int64)

    def words(self) -> "Words":
        """Split the texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        is_word_byte = np.pad((self.data != 0x20) & (self.data - 0x09 > 4), 1)
        word_before = is_word_byte[:-1]
        word_after = is_word_byte[1:]
        inside_word = word_before & word_after
        inside_word[self.bounds] = False
        starts = np.flatnonzero(word_after & ~inside_word)
        return Words(
            self.data,
            starts,
            np.flatnonzero(word_before & ~inside_word),
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where word j is `data[starts[j]:ends[j]]` and text i has words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in eight-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        hashes[long_words] += segment_sums(
            hash_blocks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
            lengths_to_bounds(n_extra_blocks),
        )
        return hashes

    def where(self, mask: np.ndarray) -> "Words":
        """Filter the words by a boolean mask."""
        return Words(
            self.data,
            self.starts[mask],
            self.ends[mask],
            lengths_to_bounds(mask)[self.bounds],
        )

    def joined(self) -> Texts:
        """Join each text's words with single spaces."""
        needs_separator = np.ones(len(self.starts), bool)
        needs_separator[self.bounds[1:][self.counts > 0] - 1] = False
        lengths = self.ends - self.starts + needs_separator
        offsets = lengths_to_bounds(lengths)
        data = self.data[concat_ranges(self.starts, lengths)]
        data[offsets[1:][needs_separator] - 1] = 0x20
        return Texts(data, offsets[self.bounds])
