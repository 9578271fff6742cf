"""Encode and decode text with a byte-level BPE vocabulary in the file format of the `tokenizers` library.

Merges use our own implementation in `merge_tree`. Because words repeat often, each batch is split into
segments at spaces. Only distinct segments are pre-tokenized, and merges are applied only to distinct words.
"""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm.arrays import (
    lengths_to_bounds,
    from_list_array,
    slice_by_size,
    is_run_start,
    to_list_array,
)
from stockflow.llm.merge_tree import MergeRules
from stockflow.llm.shipping import prepare_workers
from stockflow.llm.texts import CHUNK_BYTES, Texts, slice_text_column

# Byte-level pre-tokenization pattern, used unless the tokenizer file defines its own.
DEFAULT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"

# Below the combining marks (U+0300), all Unicode versions agree on letters and case, and NFC is a no-op.
_NON_LATIN_PATTERN = r"[^\x00-\x1b\x20-\x{2ff}]"

# Character classes for those code points. `DEFAULT_PATTERN` splits text into runs of a single class.
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_CHAR_CLASSES = np.array(
    [
        _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex
        for code_point in range(0x300)
    ],
    np.uint8,
)
_WHITESPACE_CLASS = _CHAR_CLASSES[0x20]

# Contractions and two-byte whitespace cannot be split by byte runs, so they fall back to the regex.
_REGEX_FALLBACK_PATTERN = r"['\x{85}\x{a0}]"

_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BytePairCodec:
    """A BPE vocabulary and its merge rules, loaded once on the driver and shipped to the executors.

    Token ids match those of `tokenizers` without added special tokens, truncation or padding. As in that
    library, a special token appearing literally in the text is encoded as its id. Null text encodes to an
    empty array, and null ids decode to empty text. Rows, including duplicates, are processed independently, and
    other columns are unchanged. Empty input returns no rows. Task memory is proportional to the longest text.
    """

    def __init__(self, name: str, folder: str | None = None):
        """Load the tokenizer file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        config = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
        )
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._splitter = _PreTokenizer(config)
        self._joins_bytes = (config["decoder"] or {}).get("type") == "ByteLevel"
        has_unsupported_decoder = config["decoder"] and not self._joins_bytes
        if (
            model["type"] != "BPE"
            or has_unsupported_decoder
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        ):
            raise ValueError(f"{name} is not a plain byte-level BPE vocabulary")

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeRules(
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in pairs
            ]
        )
        alphabet = [
            chr(code_point)
            for code_point in sorted(_UNICODE_TO_BYTE, key=_UNICODE_TO_BYTE.get)
        ]
        self._inner_ids = np.array([vocabulary[char] for char in alphabet])
        self._final_ids = np.array([vocabulary[char + suffix] for char in alphabet])
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self._special_ids).items()
        }
        to_bytes = _token_to_bytes if self._joins_bytes else str.encode
        self._tokens = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 1)
            ]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids. Invalid UTF-8 is replaced with U+FFFD."""

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        prepare_workers(SparkSession.active())
        return encode_udf(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token ids to text. Null and unknown ids are skipped."""

        @F.arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self.decode_lists(chunk)
                for id_lists in batches
                for chunk in _chunk_lists(id_lists)
            )

        prepare_workers(SparkSession.active())
        return decode_udf(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token `ids` and their `decoded` text, using one Python worker per task instead of two."""

        @F.arrow_udf("ids array<int>, decoded string")
        def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in self._encoded(batches):
                yield pa.StructArray.from_arrays(
                    [id_lists, self.decode_lists(id_lists)], ["ids", "decoded"]
                )

        prepare_workers(SparkSession.active())
        return round_trip_udf(F.make_valid_utf8(text))

    def encode_texts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts and return the flat token ids and their bounds."""
        segment_bounds = self._splitter.cuts(texts)
        segments = (
            Texts(texts.data, segment_bounds)
            .column()
            .view(pa.string())
            .dictionary_encode()
        )
        words, word_bounds = self._splitter.words(segments.dictionary)
        words = words.dictionary_encode()
        ids_by_segment = _gather_and_concat(
            self._encode_words(words.dictionary), words.indices, word_bounds
        )
        # Arrow would otherwise retain the hash tables' memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        ids_by_text = _gather_and_concat(
            ids_by_segment,
            segments.indices,
            np.searchsorted(segment_bounds, texts.bounds),
        )
        return ids_by_text.values.to_numpy(), ids_by_text.offsets.to_numpy()

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode a batch of token id lists. If the vocabulary has no decoder, join the tokens with spaces."""
        ids, bounds = from_list_array(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            tokens, bounds = (
                tokens.drop_null(),
                lengths_to_bounds(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    bounds
                ],
            )
        joined = pc.binary_join(
            to_list_array(tokens, bounds), b"" if self._joins_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_text_column(texts, 16 * CHUNK_BYTES):
                yield from _chunk_lists(
                    to_list_array(*self.encode_texts(Texts.of(texts[rows])))
                )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_bytes = Texts.of(words)
        symbols = self._inner_ids[word_bytes.data]
        last_positions = word_bytes.bounds[1:] - 1
        symbols[last_positions] = self._final_ids[word_bytes.data[last_positions]]
        merged = to_list_array(*self.merges.apply(symbols, word_bytes.bounds))
        special_indices = pc.index_in(
            words, pa.array(list(self._special_ids), pa.string())
        )
        if special_indices.null_count == len(words):
            return merged
        return pc.coalesce(
            pa.array([[i] for i in self._special_ids.values()], merged.type).take(
                special_indices
            ),
            merged,
        )


class _PreTokenizer:
    """Normalizes text and splits it into words and special tokens according to the tokenizer config."""

    def __init__(self, config: dict):
        normalizers = _get_stage_steps(config["normalizer"], "normalizers")
        match _get_stage_steps(config["pre_tokenizer"], "pretokenizers"):
            case [
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
            ] if not normalizers:
                pattern = DEFAULT_PATTERN
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if not regex.search(
                r"\s", "".join(regex.findall(pattern, "a b\n1 2\t. ,  "))
            ):
                pass
            case steps:
                raise ValueError(
                    f"these steps for splitting text are not supported: {steps}"
                )
        has_options = any(
            token[option]
            for token in config["added_tokens"]
            for option in _TOKEN_OPTIONS
        )
        self._specials = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        if (
            has_options
            or " " in "".join(self._specials)
            or any(s not in _SUPPORTED_NORMALIZERS for s in normalizers)
        ):
            raise ValueError(
                "the vocabulary has a normalizer or a special token that is not supported"
            )
        self._pattern = regex.compile(pattern)
        self._splits_into_runs = pattern == DEFAULT_PATTERN and not normalizers
        self._hard = "|".join([_NON_LATIN_PATTERN, *map(regex.escape, self._specials)])
        self._lower_case = {"type": "Lowercase"} in normalizers
        self._without_model = json.dumps(
            {**config, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )

    def cuts(self, texts: Texts) -> np.ndarray:
        """Return the bounds of segments that can be pre-tokenized independently. Each space before a word starts one."""
        starts_word = np.ones(256, bool)
        starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._specials)]
        ] = False
        spaces = np.flatnonzero(texts.data[:-1] == 0x20)
        spaces = spaces[starts_word[texts.data[1:][spaces]]]
        bounds = np.insert(spaces, np.searchsorted(spaces, texts.bounds), texts.bounds)
        # Do not split at a trailing space, since the following word belongs to the next text.
        is_trailing_space = np.zeros(len(bounds), bool)
        last_segments = np.searchsorted(bounds, texts.bounds[1:][texts.lengths > 1]) - 1
        is_trailing_space[last_segments] = (
            bounds[last_segments] + 1 == bounds[last_segments + 1]
        )
        return bounds[is_run_start(bounds) & ~is_trailing_space]

    def words(self, segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize segments and return the flat words and their per-segment bounds."""
        if not self._splits_into_runs:
            return self._words_one_by_one(segments)
        texts = Texts.of(segments)
        is_word_start = _find_run_starts(texts)
        needs_fallback = pc.match_substring_regex(
            segments, f"{self._hard}|{_REGEX_FALLBACK_PATTERN}"
        )
        # The default pattern matches every byte, so the fallback words map contiguously onto their original positions.
        fallback_positions = np.flatnonzero(
            np.repeat(needs_fallback.to_numpy(zero_copy_only=False), texts.lengths)
        )
        words, _ = self._words_one_by_one(segments.filter(needs_fallback))
        is_word_start[fallback_positions] = False
        is_word_start[fallback_positions[Texts.of(words).bounds[:-1]]] = True
        byte_bounds = np.flatnonzero(is_word_start)
        return Texts(texts.data, byte_bounds).column().view(
            pa.string()
        ), np.searchsorted(byte_bounds, texts.bounds)

    def _words_one_by_one(self, segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        needs_library = pc.match_substring_regex(segments, self._hard)
        texts = segments.to_numpy(zero_copy_only=False)
        words = list(
            map(
                self._pattern.findall,
                map(str.lower, texts) if self._lower_case else texts,
            )
        )
        for i in pc.indices_nonzero(needs_library).to_pylist():
            words[i] = list(self._words_by_library(texts[i]))
        return pa.array(
            list(chain.from_iterable(words)), pa.string()
        ), lengths_to_bounds(np.fromiter(map(len, words), int))

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._without_model)

    def _words_by_library(self, text: str) -> Iterator[str]:
        """Pre-tokenize with `tokenizers`, whose Unicode tables differ from Python's for newer characters."""
        parts = (
            regex.split(f"({'|'.join(map(regex.escape, self._specials))})", text)
            if self._specials
            else [text]
        )
        for part in parts:
            if part in self._specials:
                yield part
                continue
            normalized = (
                self._library.normalizer.normalize_str(part)
                if self._library.normalizer
                else part
            )
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normalized):
                yield _token_to_bytes(word).decode()


def _find_run_starts(texts: Texts) -> np.ndarray:
    """Return a byte mask marking the start of each run of one Latin character class, plus the end of the data.

    The last whitespace character before a run is split from any preceding whitespace, and joins the run if it is a space.
    """
    data = texts.data
    classes = _CHAR_CLASSES[data]
    leads = np.flatnonzero((data >= 0xC2) & (data <= 0xCB))
    classes[leads] = classes[leads + 1] = _CHAR_CLASSES[
        (data[leads] & 0x1F).astype(np.int64) << 6 | data[leads + 1] & 0x3F
    ]
    is_class_change = np.append(is_run_start(classes), False)
    is_class_change[texts.bounds] = False
    is_start = is_class_change & np.append(True, data != 0x20)
    is_start[:-1] |= is_class_change[1:] & (classes == _WHITESPACE_CLASS)
    is_start[texts.bounds] = True
    return is_start


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _chunk_lists(lists: pa.Array) -> list[pa.Array]:
    return [
        lists[rows]
        for rows in slice_by_size(4 * np.diff(from_list_array(lists)[1]), CHUNK_BYTES)
    ]


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """Gather the lists at `indices` and concatenate them within each group defined by `bounds`."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(bounds), gathered.values)
