"""Remove repeated word sequences by extending hits on fixed-block anchors.

Every window contains a full block of half its length, so two identical windows produce a hit in
`anchor_index`. Each window near a hit selects one anchor based only on content, so identical windows
select the same one. All hits of an anchor are then extended together, word by word in both directions,
by refining them into equivalence classes, which avoids pairwise comparisons. The windows that still
have a duplicate are merged into maximal repeated spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm import arrays
from stockflow.llm.anchor_index import find_anchor_hits
from stockflow.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    SPANS_TYPE,
    map_groups,
    row_key,
    settle,
    with_joined_fields,
)
from stockflow.llm.texts import (
    CHUNK_BYTES,
    Texts,
    Words,
    rebatch_by_text_size,
    slice_text_column,
)

_NO_HIT = np.iinfo(np.int64).max
_HOT_KEY_FLAG = 1 << 62


def remove_repeated_words(
    documents: DataFrame, window: int = 35, crowd: int = 10_000
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs elsewhere in the corpus.

    Expects `doc_id` and `text` columns. Adds `n_words`, `n_removed`, `spans` (the maximal removed runs, as
    half-open word ranges) and `kept_text` (the remaining words, joined by single spaces). Words are
    compared exactly, and every occurrence is removed, including the first and repeats within a document.

    Null text is treated as empty, and texts shorter than the window keep all their words. Each row is a
    separate document: ids may be null or duplicated, and duplicate rows count as repeats. Other columns
    pass through unless an output column has the same name. Task memory is proportional to the longest text.
    To limit skew, hits of an anchor with more than `crowd` occurrences are partitioned by window hash,
    which does not affect the result. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    extender = _HitExtender(window, block=(window + 1) // 2)
    texts = documents.select(*row_key(), "text")
    hits = settle(find_anchor_hits(texts, extender.block, crowd))
    contexts = texts.join(hits, ROW_KEY).mapInArrow(
        extender.contexts,
        f"{ROW_KEY_SCHEMA}, start long, anchor long, before long, words binary",
    )
    # Every window of a duplicated context is a repeat, so the location only matters for unique contexts.
    distinct_contexts = contexts.groupBy("anchor", "before", "words").agg(
        F.count("*").alias("copies"),
        *(F.min(name).alias(name) for name in (*ROW_KEY, "start")),
    )
    unmatched = map_groups(
        distinct_contexts,
        "anchor",
        extender.unmatched,
        f"{ROW_KEY_SCHEMA}, starts array<long>",
    )
    unmatched_by_doc = settle(
        unmatched.groupBy(*ROW_KEY).agg(
            F.flatten(F.collect_list("starts")).alias("unmatched")
        )
    )
    return with_joined_fields(
        documents, hits.join(unmatched_by_doc, ROW_KEY, "left"), extender.removal
    )


@dataclass(frozen=True)
class _HitExtender:
    """Extends hits of `block` words into repeats of at least `window` words."""

    window: int
    block: int

    @property
    def slack(self) -> int:
        """The number of words needed to extend a hit to a full window."""
        return self.window - self.block

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the words of each run of windows that select the same hit, with the hit's offset in those words."""
        for batch in rebatch_by_text_size(batches):
            words = Texts.of(batch["text"]).words()
            starts, selected_hits = self._choices(words, batch["hits"])
            run_starts = np.flatnonzero(
                arrays.is_run_start(selected_hits) | (selected_hits >= _HOT_KEY_FLAG)
            )
            lengths = np.diff(run_starts, append=len(starts)) + self.window - 1
            starts = starts[run_starts]
            selected_hits = selected_hits[run_starts]
            hit_positions = selected_hits % (1 << 32)
            hashes = words.hashes()
            anchors = arrays.rolling_hashes(hashes, self.block)[hit_positions]
            anchors = np.where(
                selected_hits >= _HOT_KEY_FLAG,
                arrays.rolling_hashes(hashes, self.window)[starts],
                anchors,
            )
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            for chunk in arrays.slice_by_size(
                words.ends[starts + lengths - 1] - words.starts[starts], CHUNK_BYTES
            ):
                indices = arrays.concat_ranges(starts[chunk], lengths[chunk])
                context = Words(
                    words.data,
                    words.starts[indices],
                    words.ends[indices],
                    arrays.lengths_to_bounds(lengths[chunk]),
                )
                yield pa.record_batch(
                    {
                        **{name: batch[name].take(rows[chunk]) for name in ROW_KEY},
                        "start": starts[chunk] - words.bounds[rows[chunk]],
                        "anchor": anchors[chunk].view(np.int64),
                        "before": hit_positions[chunk] - starts[chunk],
                        "words": context.joined().column(),
                    }
                )

    def unmatched(
        self, contexts: pa.RecordBatch, _bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Extend hits by exact word comparison and yield the start positions of windows that have no duplicate."""
        num_hits = len(contexts)
        words, bounds = arrays.from_list_array(pc.split_pattern(contexts["words"], " "))
        before = contexts["before"].to_numpy()
        after = np.diff(bounds) - before - self.block
        # One column per hit, aligned on the anchor. Positions outside a hit's context get a sentinel unique to that hit.
        word_ids = np.tile(np.arange(num_hits), (self.window + self.slack, 1))
        context_indices = arrays.concat_ranges(
            self.slack - before, np.diff(bounds)
        ), arrays.parent_indices(bounds)
        word_ids[context_indices] = (
            num_hits + words.dictionary_encode().indices.to_numpy()
        )

        anchor_classes = reduce(_refine_classes, word_ids[self.slack : self.window])
        left_classes = accumulate(
            word_ids[: self.slack][::-1], _refine_classes, initial=anchor_classes
        )
        right_classes = list(
            accumulate(word_ids[self.window :], _refine_classes, initial=anchor_classes)
        )
        is_unmatched = np.empty((num_hits, self.slack + 1), bool)
        for offset, left in enumerate(left_classes):
            classes = _refine_classes(left, right_classes[self.slack - offset])
            duplicate_counts = (
                np.bincount(classes, contexts["copies"].to_numpy())[classes] - 1
            )
            is_unmatched[:, offset] = (
                (duplicate_counts == 0)
                & (offset <= before)
                & (self.slack - offset <= after)
            )

        hit_indices, offset = np.nonzero(is_unmatched)
        starts = (
            contexts["start"].to_numpy()[hit_indices] + before[hit_indices] - offset
        )
        starts_by_hit = arrays.to_list_array(
            starts, arrays.lengths_to_bounds(is_unmatched.sum(axis=1))
        )
        yield contexts.select(ROW_KEY).append_column("starts", starts_by_hit).filter(
            is_unmatched.any(axis=1)
        )

    def removal(self, text: Column) -> Column:
        """Remove windows that contain a hit and are not in `unmatched`, returning the text and statistics as a struct."""

        @F.arrow_udf(
            f"n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string"
        )
        def remove_repeats_udf(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, hits, unmatched in batches:
                for rows in slice_text_column(texts):
                    yield self._without_repeats(
                        Texts.of(texts[rows]).words(), hits[rows], unmatched[rows]
                    )

        return remove_repeats_udf(text, "hits", "unmatched")

    def _without_repeats(
        self, words: Words, hits: pa.Array, unmatched: pa.Array
    ) -> pa.Array:
        is_repeated = np.zeros(len(words.starts), bool)
        is_repeated[
            self._windows_over(words, _get_hit_positions(words, hits)[0], 0)[0]
        ] = True
        starts, bounds = arrays.from_list_array(unmatched)
        is_repeated[words.bounds[arrays.parent_indices(bounds)] + starts.to_numpy()] = (
            False
        )
        starts = np.flatnonzero(is_repeated)
        # Pad each text by one position so that spans from adjacent texts are not merged.
        padded_bounds = words.bounds + np.arange(len(words.bounds))
        starts += np.searchsorted(words.bounds, starts, "right") - 1
        starts, ends = arrays.merge_spans(starts, starts + self.window)
        bounds = np.searchsorted(starts, padded_bounds)
        rows = arrays.parent_indices(bounds)
        keep_mask = np.ones(len(words.starts), bool)
        keep_mask[arrays.concat_ranges(starts - rows, ends - starts)] = False
        spans = pa.StructArray.from_arrays(
            [starts - padded_bounds[rows], ends - padded_bounds[rows]], ["start", "end"]
        )
        fields = {
            "n_words": words.counts,
            "n_removed": arrays.segment_sums(ends - starts, bounds),
            "spans": arrays.to_list_array(spans, bounds),
            "kept_text": words.where(keep_mask).joined().column().view(pa.string()),
        }
        return pa.record_batch(fields).to_struct_array()

    def _choices(self, words: Words, hits: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Select a hit for each window that has one, preferring non-hot keys, then lowest hash, then leftmost position."""
        positions, is_hot = _get_hit_positions(words, hits)
        hash_ranks = (
            arrays.rolling_hashes(words.hashes(), self.block)[positions] >> 35
        ).view(np.int64)
        return self._windows_over(
            words, positions, is_hot * _HOT_KEY_FLAG | hash_ranks << 32 | positions
        )

    def _windows_over(
        self, words: Words, positions: np.ndarray, ranks: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        rank_by_position = np.full(len(words.starts), _NO_HIT)
        rank_by_position[positions] = ranks
        starts = arrays.concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.window + 1, 0)
        )
        min_ranks = arrays.sliding_minimum(rank_by_position, self.slack + 1)[starts]
        return starts[min_ranks != _NO_HIT], min_ranks[min_ranks != _NO_HIT]


def _get_hit_positions(words: Words, hits: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each hit's word position within the batch and its hot-key flag."""
    values, bounds = arrays.from_list_array(hits)
    positions, is_hot = np.divmod(values.to_numpy(), 2)
    return words.bounds[arrays.parent_indices(bounds)] + positions, is_hot


def _refine_classes(classes: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Split equivalence classes so that their members also share the same `by` value."""
    return arrays.factorize(classes << 32 | by)[1]
