"""Find and remove duplicate byte substrings using suffix arrays sharded by content.

The seed of a fixed-length window is its minimizer: the smallest hash among its shorter substrings.
A segment is a run of overlapping windows with the same seed. Equal windows have equal seeds, so a
suffix array over the segments of one seed finds every occurrence of the windows they contain.

Segments are initially shuffled as digests. Only one copy of each is sorted, and only if its seed
also occurs elsewhere. A skewed seed, one with too many distinct segments, is split by re-segmenting
with longer seeds. In the limit, a seed covers the whole window and has a single distinct segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm import arrays
from stockflow.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    SPANS_TYPE,
    extract_slices,
    map_groups,
    row_key,
    settle,
    settled,
    with_joined_fields,
)
from stockflow.llm.shipping import prepare_workers
from stockflow.llm.suffix_array import SuffixArray
from stockflow.llm.texts import Texts, rebatch_by_text_size, slice_text_column

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SEGMENT_SCHEMA = "seed: long, digest_high: long, digest_low: long, start: int, size: int, periodic: boolean"
_REPEAT_SCHEMA = "digest_high long, digest_low long, offset long, length long"

# Chunk size in bytes at which hashing and sorting are fastest.
_CACHED_BYTES = 1 << 15


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 400,
    whole_characters: bool = False,
    crowd: int = 2000,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once in the corpus.

    Expects `doc_id` and `text` columns, and adds `n_bytes`, `n_removed`, `spans` (the maximal removed
    byte ranges, half-open) and `kept_bytes`. Texts are compared as UTF-8, and matches never cross
    document boundaries. All occurrences are removed, including the first and any that overlap. With
    `whole_characters`, partially repeated characters are kept so that the output is valid UTF-8.

    Null texts are treated as empty, and texts shorter than `length` are unchanged. Each row is a separate
    document: ids may be null or non-unique, and duplicate rows count as repeats. Other columns pass through
    unless an output column has the same name. Task memory is proportional to the task's longest text.
    `crowd` caps the number of segments per seed in a suffix array and does not affect the result.
    Empty input returns no rows.
    """
    spans_df = _find_repeated_spans(documents, length, crowd, merged=True)
    return with_joined_fields(
        documents,
        spans_df,
        lambda text: _remove_spans_column(text, F.col("covered"), whole_characters),
    )


def find_repeat_starts(documents: DataFrame, length: int, crowd: int) -> DataFrame:
    """Return (doc_id, content, spans, starts) for documents with repeated `spans`.

    Every maximal repeat begins at one of the offsets in `starts`.
    """
    matched_df = documents.select(*row_key(), "doc_id", "text").join(
        _find_repeated_spans(documents, length, crowd, merged=False), ROW_KEY
    )
    return matched_df.select(
        "doc_id",
        F.col("text").cast("binary").alias("content"),
        _remove_spans_column(F.col("text"), F.col("covered"), whole_characters=False)[
            "spans"
        ].alias("spans"),
        F.array_distinct("covered.start").alias("starts"),
    )


@settled
def _find_repeated_spans(
    documents: DataFrame, length: int, crowd: int, merged: bool
) -> DataFrame:
    """Return `ROW_KEY` and `covered`, the byte spans of the maximal repeats within segments."""
    if length < 1 or crowd < 1:
        raise ValueError("length and crowd must be positive")
    prepare_workers(documents.sparkSession)
    # Seeds cover a quarter of the window: shorter ones recur by chance, and longer ones produce more segments.
    repeats_df = _RepeatFinder(length, length - length // 4, crowd, merged).run(
        documents.select(*row_key(), "text")
    )
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    return repeats_df.groupBy(*ROW_KEY).agg(F.collect_set(span).alias("covered"))


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeated windows of `length` bytes. Each window's seed is the minimum hash of `choices` substrings."""

    length: int
    choices: int
    crowd: int
    merged: bool
    """Whether to merge overlapping occurrences within a segment into one span."""

    def run(self, texts_df: DataFrame) -> DataFrame:
        """Return `ROW_KEY`, start and length for each repeat occurrence. Expects `ROW_KEY` and `text` columns."""
        occurrences_df = self._shared_segments(texts_df)
        # Copies are identical, so any one can be the representative.
        representative = (F.first(name).alias(name) for name in (*ROW_KEY, "start"))
        copy_count = F.count("*").alias("copies")
        segments_df = settle(
            occurrences_df.groupBy("seed", *_DIGEST_COLUMNS, "size", "periodic").agg(
                copy_count, *representative
            )
        )
        duplicates_df = segments_df.where(F.col("copies") > 1).select(
            *_DIGEST_COLUMNS, F.lit(0), "size"
        )
        repeats_df = settle(self._within(segments_df, texts_df).union(duplicates_df))
        start = (F.col("start") + F.col("offset")).alias("start")
        return occurrences_df.join(repeats_df, _DIGEST_COLUMNS).select(
            *ROW_KEY, start, "length"
        )

    @settled
    def _shared_segments(self, texts_df: DataFrame) -> DataFrame:
        """Return the segment occurrences whose seed appears more than once."""
        segmented_df = settle(
            texts_df.mapInArrow(
                self._cut,
                f"{ROW_KEY_SCHEMA}, segments array<struct<{_SEGMENT_SCHEMA}>>",
            )
        )
        occurrences_df = segmented_df.select(*ROW_KEY, F.inline("segments"))
        return occurrences_df.join(
            settle(_find_recurring_seeds(occurrences_df).select("seed")), "seed"
        )

    def _within(self, segments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Find repeats across distinct segments with the same seed, and within periodic segments."""
        candidates_df = segments_df.join(
            settle(_find_recurring_seeds(segments_df)), "seed"
        )
        is_skewed = ((F.col("segments") > self.crowd) & F.lit(self.choices > 1)).alias(
            "crowded"
        )
        candidates_by_text_df = candidates_df.groupBy(*ROW_KEY).agg(
            F.collect_list(
                F.struct("seed", *_DIGEST_COLUMNS, "start", "size", is_skewed)
            ).alias("wanted")
        )
        sources_df = texts_df.join(candidates_by_text_df, ROW_KEY).dropDuplicates(
            ROW_KEY
        )
        slices = extract_slices(
            F.col("text").cast("binary"),
            "wanted",
            lambda content, segment: segment.withField(
                "text", F.substring(content, segment["start"] + 1, segment["size"])
            ),
        )
        segment_texts_df = settle(
            sources_df.select(F.inline(slices)).drop("start", "size")
        )
        repeats_df = map_groups(
            segment_texts_df.where(~F.col("crowded")),
            "seed",
            self._scan,
            _REPEAT_SCHEMA,
        )
        skewed_df = (
            segment_texts_df.where("crowded")
            .select(*_DIGEST_COLUMNS, "text")
            .toDF(*ROW_KEY, "text")
        )
        if skewed_df.isEmpty():
            return repeats_df
        return repeats_df.union(
            replace(self, choices=max(self.choices // 16, 1)).run(skewed_df)
        )

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            texts = Texts.of(batch["text"])
            chunk_segments = [
                self._segments(texts, chunk_start, chunk_end)
                for chunk_start, chunk_end in _iter_chunk_ranges(texts)
            ]
            seeds, starts, ends, is_periodic = map(np.concatenate, zip(*chunk_segments))
            content = memoryview(texts.data)
            digests = [
                xxhash.xxh3_128_digest(content[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            bounds = np.searchsorted(starts, texts.bounds)
            fields = {
                "seed": seeds,
                **dict(
                    zip(
                        _DIGEST_COLUMNS,
                        np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T,
                    )
                ),
                "start": (starts - texts.bounds[arrays.parent_indices(bounds)]).astype(
                    np.int32
                ),
                "size": (ends - starts).astype(np.int32),
                "periodic": is_periodic,
            }
            segments = arrays.to_list_array(
                pa.record_batch(fields).to_struct_array(), bounds
            )
            yield batch.select(ROW_KEY).append_column("segments", segments)

    def _segments(
        self, texts: Texts, chunk_start: int, chunk_end: int
    ) -> tuple[np.ndarray, ...]:
        """Return segment seeds, starts, ends and periodic flags for windows starting in `[chunk_start, chunk_end)`."""
        data = texts.data[chunk_start : chunk_end + self.length - 1]
        hashes = arrays.rolling_hashes(data, self.length - self.choices + 1).view(
            np.int64
        )
        seeds = arrays.sliding_minimum(hashes, self.choices)
        bounds = texts.bounds - chunk_start
        start_limits = np.maximum(bounds[1:] - self.length + 1, bounds[:-1])
        split_points = np.union1d(
            np.flatnonzero(arrays.is_run_start(seeds)),
            np.append(bounds, start_limits).clip(0, len(seeds)),
        )
        # Only periodic text keeps the same seed for more than `length` consecutive windows.
        segment_counts = -(-np.diff(split_points) // self.length)
        starts = (
            np.repeat(split_points[:-1], segment_counts)
            + arrays.concat_ranges(0, segment_counts) * self.length
        )
        last_window_starts = np.append(starts, split_points[-1])[1:] - 1
        within_text = (
            starts < start_limits[np.searchsorted(bounds, starts, "right") - 1]
        )
        starts = starts[within_text]
        last_window_starts = last_window_starts[within_text]

        # A segment can contain a duplicate window only if its seed is unchanged after one occurrence of it slides out.
        seed_exits = np.flatnonzero(hashes[: len(seeds)] == seeds)
        is_periodic = np.searchsorted(seed_exits, last_window_starts) > np.searchsorted(
            seed_exits, starts
        )
        return (
            seeds[starts],
            chunk_start + starts,
            chunk_start + last_window_starts + self.length,
            is_periodic,
        )

    def _scan(
        self, batch: pa.RecordBatch, group_bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        repeat_batches = []
        for group_slice in arrays.slice_by_size(
            np.diff(Texts.of(batch["text"]).bounds[group_bounds]), _CACHED_BYTES
        ):
            segments = batch[
                group_bounds[group_slice.start] : group_bounds[group_slice.stop]
            ]
            suffix_array = SuffixArray.of(Texts.of(segments["text"]), self.length)
            # Keep only the longest repeat starting at each suffix, since it covers the nested ones.
            max_lengths = np.zeros(len(suffix_array.text), np.int64)
            for length, first, last in reversed(list(suffix_array.maximal_repeats())):
                max_lengths[first:last] = length
            starts = (suffix_array.text << 32 | suffix_array.offset)[max_lengths > 0]
            ends = starts + max_lengths[max_lengths > 0]
            starts, ends = (
                arrays.merge_spans(starts, ends) if self.merged else (starts, ends)
            )
            columns = [
                *segments.select(_DIGEST_COLUMNS).take(starts >> 32).columns,
                starts % (1 << 32),
                ends - starts,
            ]
            repeat_batches.append(
                pa.record_batch(columns, [*_DIGEST_COLUMNS, "offset", "length"])
            )
        yield pa.concat_batches(repeat_batches)


def _iter_chunk_ranges(texts: Texts) -> Iterator[tuple[int, int]]:
    """Iterate over byte ranges that each cover a few short texts or part of a long one.

    Copies of a long text are split at the same offsets.
    """
    chunk_size = 4 * _CACHED_BYTES
    split_counts = np.maximum(texts.lengths - 1, 0) // chunk_size
    inner_splits = (
        np.repeat(texts.bounds[:-1], split_counts)
        + arrays.concat_ranges(1, split_counts) * chunk_size
    )
    boundary_splits = texts.bounds[
        [
            row_slice.start
            for row_slice in arrays.slice_by_size(texts.lengths, chunk_size)
        ]
    ]
    return pairwise(
        [*np.union1d(inner_splits, boundary_splits).tolist(), len(texts.data)]
    )


def _find_recurring_seeds(segments_df: DataFrame) -> DataFrame:
    seed_stats_df = segments_df.groupBy("seed").agg(
        F.count("*").alias("segments"), F.bool_or("periodic").alias("periodic")
    )
    return seed_stats_df.where((F.col("segments") > 1) | F.col("periodic")).drop(
        "periodic"
    )


def _remove_spans_column(
    text: Column, covered_spans: Column, whole_characters: bool
) -> Column:
    @F.arrow_udf(f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept_bytes binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in slice_text_column(texts):
                yield _remove_spans(
                    Texts.of(texts[row_slice]), spans[row_slice], whole_characters
                )

    # Mark the UDF nondeterministic, or a filter on its result makes Spark evaluate it twice, in two Python workers.
    return remove_spans_udf.asNondeterministic()(text, covered_spans)


def _remove_spans(
    texts: Texts, covered_spans: pa.Array, whole_characters: bool
) -> pa.Array:
    spans, bounds = arrays.from_list_array(covered_spans)
    starts, ends = arrays.merge_spans(
        *(
            arrays.parent_indices(bounds) << 32 | offsets.to_numpy()
            for offsets in spans.flatten()
        )
    )
    row_indices = starts >> 32
    starts, ends = (
        texts.bounds[row_indices] + packed_offsets % (1 << 32)
        for packed_offsets in (starts, ends)
    )
    if whole_characters:
        is_continuation_byte = np.append(texts.data >> 6 == 0b10, False)
        for _ in range(3):
            starts, ends = (
                starts + is_continuation_byte[starts],
                ends - is_continuation_byte[ends],
            )
        row_indices, starts, ends = (
            values[starts < ends] for values in (row_indices, starts, ends)
        )
    bounds = np.searchsorted(row_indices, np.arange(len(texts.bounds)))
    n_removed = arrays.segment_sums(ends - starts, bounds)
    deduplicated = Texts(
        np.delete(texts.data, arrays.concat_ranges(starts, ends - starts)),
        texts.bounds - arrays.lengths_to_bounds(n_removed),
    )
    spans = pa.StructArray.from_arrays(
        [starts - texts.bounds[row_indices], ends - texts.bounds[row_indices]],
        ["start", "end"],
    )
    fields = {
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "spans": arrays.to_list_array(spans, bounds),
        "kept_bytes": deduplicated.column(),
    }
    return pa.record_batch(fields).to_struct_array()
