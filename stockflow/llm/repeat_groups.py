"""Find the full-length maximal repeats in a corpus and list all of their occurrences.

`suffix_dedup` finds where repeats start, but processes long repeats one segment at a time. This module
sorts the full suffixes at the true start positions into a distributed sparse suffix array. The array is
scanned in blocks, and longest common prefix (LCP) intervals that cross a block boundary are resolved
in later passes with progressively larger blocks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.frames import extract_slices, map_groups, settle
from stockflow.llm.suffix_array import (
    SENTINEL_STEP,
    BOUNDARY_SYMBOL,
    scan_lcp_intervals,
)
from stockflow.llm.suffix_dedup import find_repeat_starts
from stockflow.operators.keys import union_by_name
from stockflow.session import get_commit_parallelism

_STEP_SCHEMA = "place long, depth long, differs boolean"
# A completed interval has the fields of an LCP step plus its exclusive end rank, `last`.
_SCAN_RESULT_SCHEMA = f"{_STEP_SCHEMA}, last long"
_SCAN_RESULT_TYPE = pa.struct(
    {
        "place": pa.int64(),
        "depth": pa.int64(),
        "differs": pa.bool_(),
        "last": pa.int64(),
    }
)


def find_repeat_groups(
    documents: DataFrame, length: int = 400, crowd: int = 2000, block: int = 2000
) -> DataFrame:
    """Return (repeat_id, length, doc_id, start) for each occurrence of a maximal repeat of at least `length` bytes.

    A repeat is maximal if extending it at either end would lose an occurrence; `repeat_id` is the MD5
    of its bytes. Together the repeats cover what `remove_repeated_bytes` removes; see that function for
    input edge cases and `crowd`. Occurrences are scanned and emitted `block` at a time, however many
    documents share a passage. The block size does not affect the result.

    The output can be larger than the corpus: near duplicates produce many nested repeats, and a word
    repeated n times in a row yields about n * n / 2 occurrences. Filter out such texts first.
    """
    if block < 2:
        raise ValueError("a block has at least two suffixes")
    suffixes = _left_diverse_suffixes(
        find_repeat_starts(documents, length, crowd), length
    )
    suffix_array, n_suffixes = _rank_suffixes(
        suffixes.groupBy("suffix").agg(
            F.count("*").alias("copies"), _unique_preceding_symbol()
        )
    )
    intervals = _find_maximal_intervals(
        _compute_lcp_steps(suffix_array, block, length), n_suffixes, block
    )

    repeat_id = F.md5(F.substring("suffix", 1, "depth")).alias("repeat_id")
    repeats = intervals.join(suffix_array, "place").select(
        repeat_id, F.col("depth").alias("length"), "place", "last"
    )
    chunks = repeats.withColumn(
        "place", F.explode(F.sequence("place", F.col("last") - 1, F.lit(block)))
    )
    ranks = F.sequence("place", F.least("last", F.col("place") + block) - 1)
    # An explicit partition count stops Spark from coalescing these few rows into one task before the explode.
    members = chunks.repartition(
        get_commit_parallelism(chunks.sparkSession), "place"
    ).withColumn("place", F.explode(ranks))
    digest = F.md5("suffix").alias("digest")
    member_digests = members.join(
        suffix_array.where(~F.col("is_twin")).select("place", digest), "place"
    )
    return member_digests.join(
        suffixes.select("doc_id", "start", digest), "digest"
    ).select("repeat_id", "length", "doc_id", "start")


def _left_diverse_suffixes(repeat_starts: DataFrame, length: int) -> DataFrame:
    """Return suffixes whose `length`-byte prefix occurs after different symbols, truncated to the repeated span."""

    def build_prefix(content: Column, start: Column) -> Column:
        byte_before = F.conv(F.hex(F.substring(content, start, 1)), 16, 10).cast("int")
        preceding = F.when(start > 0, byte_before + 1).otherwise(BOUNDARY_SYMBOL)
        prefix_hash = F.xxhash64(F.substring(content, start + 1, length))
        return F.struct(
            start.alias("start"),
            prefix_hash.alias("head"),
            preceding.alias("preceding"),
        )

    def with_suffix(content: Column, prefix: Column) -> Column:
        end = F.filter("spans.end", lambda span_end: span_end > prefix["start"])[0]
        return prefix.withField(
            "suffix", F.substring(content, prefix["start"] + 1, end - prefix["start"])
        )

    repeat_starts = settle(
        repeat_starts.withColumn("row", F.monotonically_increasing_id())
    )
    prefixes = repeat_starts.select(
        "row", F.inline(extract_slices(F.col("content"), "starts", build_prefix))
    )
    left_diverse_hashes = settle(
        prefixes.groupBy("head")
        .agg(_unique_preceding_symbol())
        .where(F.col("preceding") == BOUNDARY_SYMBOL)
        .select("head")
    )
    prefix_list = F.collect_list(F.struct("start", "head", "preceding")).alias("wanted")
    prefixes_by_row = (
        prefixes.join(left_diverse_hashes, "head").groupBy("row").agg(prefix_list)
    )
    suffixes = extract_slices(F.col("content"), "wanted", with_suffix)
    return settle(
        repeat_starts.join(prefixes_by_row, "row").select("doc_id", F.inline(suffixes))
    )


def _unique_preceding_symbol() -> Column:
    """Return a group's preceding symbol if it is unique, else `BOUNDARY_SYMBOL`, which never counts as a match."""
    return (
        F.when(F.min("preceding") == F.max("preceding"), F.min("preceding"))
        .otherwise(BOUNDARY_SYMBOL)
        .alias("preceding")
    )


def _rank_suffixes(distinct_suffixes: DataFrame) -> tuple[DataFrame, int]:
    """Return the suffixes with their global sort rank in `place`, and the total row count.

    A suffix that occurs more than once gets one extra row, flagged `is_twin`, to represent all its duplicates.
    """
    duplicate_flag = F.explode(
        F.array_distinct(F.array(F.lit(False), F.col("copies") > 1))
    ).alias("is_twin")
    ordered = (
        settle(distinct_suffixes)
        .repartitionByRange("suffix")
        .sortWithinPartitions("suffix")
    )
    ordered = ordered.select("suffix", "preceding", duplicate_flag)
    ordered = settle(
        ordered.withColumns(
            {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    # Collect only one row per partition; the generated ids are consecutive within each partition.
    partition_stats = sorted(
        ordered.groupBy("part").agg(F.min("place"), F.count("*")).collect()
    )
    offsets = list(accumulate((size for *_, size in partition_stats), initial=0))
    shifts = [
        (partition_id, offset - min_id)
        for (partition_id, min_id, _), offset in zip(partition_stats, offsets)
    ]
    shifted = ordered.join(
        F.broadcast(
            ordered.sparkSession.createDataFrame(shifts, "part int, shift long")
        ),
        "part",
    )
    return (
        shifted.withColumn("place", F.col("place") + F.col("shift")).drop(
            "part", "shift"
        ),
        offsets[-1],
    )


def _compute_lcp_steps(
    suffix_array: DataFrame, block: int, min_length: int
) -> DataFrame:
    """Compute the LCP length of each pair of adjacent suffixes, and whether their preceding symbols differ.

    Each block's first suffix is replicated to the previous block to cover the pair that spans the boundary.
    """

    def compare_adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows, steps = rows[-1:] + batch.to_pylist(), []
            for row, next_row in pairwise(rows):
                if row["block"] == next_row["block"]:
                    lcp = _common_prefix_length(row["suffix"], next_row["suffix"])
                    differs = (
                        row["preceding"] == BOUNDARY_SYMBOL
                        or row["preceding"] != next_row["preceding"]
                    )
                    steps.append(
                        (row["place"], lcp if lcp >= min_length else 0, differs, None)
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(steps, _SCAN_RESULT_TYPE))

    blocks = F.array_distinct(
        F.array(
            _block_index(F.col("place") - 1, block), _block_index(F.col("place"), block)
        )
    )
    block_rows = suffix_array.select(
        "place", "suffix", "preceding", F.explode(blocks).alias("block")
    )
    return (
        block_rows.repartition("block")
        .sortWithinPartitions("block", "place")
        .mapInArrow(compare_adjacent, _SCAN_RESULT_SCHEMA)
        .drop("last")
    )


def _find_maximal_intervals(steps: DataFrame, n_suffixes: int, block: int) -> DataFrame:
    """Return (place, depth, last) per maximal repeat. A block defers at most two steps per depth to the next pass."""
    steps = steps.union(
        steps.sparkSession.createDataFrame(
            [SENTINEL_STEP, (n_suffixes - 1, 0, False)], _STEP_SCHEMA
        )
    )
    completed, width = [], 1
    while not completed or width < n_suffixes:
        width *= block
        block_steps = steps.withColumn("block", _block_index(F.col("place"), width))
        scanned = settle(map_groups(block_steps, "block", _scan, _SCAN_RESULT_SCHEMA))
        completed.append(scanned.where(F.col("last").isNotNull()).drop("differs"))
        steps = scanned.where(F.col("last").isNull()).drop("last")
    return union_by_name(completed)


def _scan(batch: pa.RecordBatch, blocks: np.ndarray) -> Iterator[pa.RecordBatch]:
    steps = list(
        zip(*(batch[name].to_pylist() for name in ("place", "depth", "differs")))
    )
    rows, pending_steps = [], []
    for start, end in pairwise(blocks):
        repeats = scan_lcp_intervals(sorted(steps[start:end]), pending_steps)
        rows += [
            (start_rank, length, True, end_rank)
            for length, start_rank, end_rank in repeats
        ]
    rows += [(*step, None) for step in pending_steps]
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _SCAN_RESULT_TYPE))


def _block_index(rank: Column, width: int) -> Column:
    return F.floor(F.greatest(rank, F.lit(0)) / width)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    return int(
        np.append(
            np.frombuffer(left, np.uint8, size) != np.frombuffer(right, np.uint8, size),
            True,
        ).argmax()
    )
