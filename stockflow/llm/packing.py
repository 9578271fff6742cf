"""Split tokenized documents into pieces and pack them into training sequences with sum-of-squares bin packing.

The algorithm counts open sequences by remaining capacity (gap) and assigns each piece so as to minimize
the sum of the squared counts. This keeps gaps of all sizes available, so most pieces fill one
exactly. See Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006).

The paper assumes unbounded input, but a shard is finite and any gaps left at its end are wasted. Pieces
are therefore packed longest first, and a new sequence is opened only when no open one has room.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.llm.arrays import concat_ranges
from stockflow.llm.bpe import BytePairCodec
from stockflow.llm.frames import flatten_result, settle
from stockflow.llm.shipping import prepare_workers
from stockflow.llm.texts import CHUNK_BYTES, Texts, rebatch_by_text_size


def tokenize_and_split(
    documents: DataFrame, codec: BytePairCodec, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset), `length` and `ids` (little-endian
    uint32). Only a document's first piece may be shorter than `capacity`. A null text is treated as empty
    and yields only `end_id`. Duplicate rows and rows with a null id are processed too; other columns are
    ignored. Task memory is proportional to the longest text.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 16 * CHUNK_BYTES):
            ids, bounds = codec.encode_texts(Texts.of(batch["text"]))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            sizes = np.diff(bounds).astype(np.int64) + 1
            piece_counts = -(-sizes // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                sizes[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            id_bytes = Texts(
                ids.view(np.uint8), 4 * np.append(0, np.cumsum(lengths))
            ).column()
            columns = [
                batch["doc_id"].take(row_indices),
                piece_indices.astype(np.int32),
                ends - lengths,
                lengths,
                id_bytes,
            ]
            yield pa.record_batch(columns, schema.names)

    prepare_workers(documents.sparkSession)
    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    schema = StructType(
        [
            texts.schema["doc_id"],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )
    return texts.mapInArrow(tokenize_batches, schema)


def pack(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 50_000
) -> DataFrame:
    """Pack pieces contiguously into sequences of at most `capacity` tokens, adding `sequence_id` and `offset`.

    Expects `doc_id`, `piece` and `length`. Rows are hash-partitioned into shards of about `shard_pieces`
    rows, so each shard reflects the corpus's length distribution. Shards are packed longest piece first,
    with ties broken by `doc_id` and `piece`. Duplicate rows are packed separately. A piece whose length
    is null or outside [1, `capacity`] gets nulls. Other columns pass through unless an output column
    has the same name. Empty input returns no rows.
    """
    prepare_workers(pieces.sparkSession)
    rows = settle(pieces.select(F.struct("*").alias("row")))
    n_shards = max(math.ceil(rows.count() / shard_pieces), 1)
    # Salt with the row index in the materialized file to avoid skew from null or duplicate ids.
    shard_hash = F.xxhash64("row.doc_id", "row.piece", "_metadata.row_index")
    valid_length = F.when(F.col("row.length").between(1, capacity), F.col("row.length"))
    sharded = rows.select(
        "row",
        F.pmod(shard_hash, F.lit(n_shards)).alias("shard"),
        valid_length.alias("length"),
    )
    ordered = sharded.repartition("shard").sortWithinPartitions(
        "shard", F.desc("length"), "row.doc_id", "row.piece"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            placements = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = SumOfSquaresPacker(capacity, first_id=shard << 32)
                placements.append(packer.place(length) if length else (None, None))
            result = pa.array(
                placements, pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})
            )
            yield pa.record_batch({"row": batch["row"], "result": result})

    schema = StructType(
        [
            rows.schema["row"],
            *StructType.fromDDL("result struct<sequence_id: long, offset: long>"),
        ]
    )
    return flatten_result(ordered.mapInArrow(pack_partition, schema))


class SumOfSquaresPacker:
    """Online bin packer that tracks only the sequences with remaining capacity."""

    def __init__(self, capacity: int, first_id: int = 0):
        self.capacity = capacity
        self._ids = itertools.count(first_id)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]
        # Change in the sum of squares from removing or adding a gap of each size. Full sequences do not count.
        self._losing = np.full(capacity + 1, np.inf)
        self._gaining = np.append(0, np.ones(capacity))

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return (sequence_id, offset). Ties go to the smallest gap."""
        gap = length + int(
            (
                self._losing[length:] + self._gaining[: self.capacity + 1 - length]
            ).argmin()
        )
        if self._open[gap]:
            sequence_id = self._open[gap].pop()
            self._recount(gap)
        else:
            sequence_id, gap = next(self._ids), self.capacity
        if gap > length:
            self._open[gap - length].append(sequence_id)
            self._recount(gap - length)
        return sequence_id, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._open[gap])
        self._losing[gap] = 1 - 2 * count if count else np.inf
        self._gaining[gap] = 1 + 2 * count
