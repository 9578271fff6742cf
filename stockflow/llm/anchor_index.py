"""A distributed index of the non-overlapping word blocks of all texts, probed with every rolling window.

There is one probe per word in the corpus, so probes are packed into eight bytes each for the shuffle:

1. A task collects up to a million windows into a chunk (identified by the `sheet` column), deduplicates
   them and hash-partitions them across shards. Even a window making up a third of the corpus overloads no shard.
2. Each shard indexes the blocks it received, looks up the probes, and returns the hits for each chunk.
3. Each chunk's directory maps the hits back to word positions in documents.
"""

import io
from collections.abc import Iterator, Sized
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    rolling_hashes,
    is_run_start,
    to_list_array,
)
from stockflow.llm.frames import ROW_KEY, ROW_KEY_SCHEMA
from stockflow.llm.shipping import prepare_workers
from stockflow.llm.texts import Texts, rebatch_by_text_size

# Probe layout, from high to low bits: fingerprint, log2 of its count in the chunk, position in the chunk.
POSITION_BITS = 20
_COUNT_BITS = 5

_PACKET_SCHEMA = "shard int, kind tinyint, sheet long, content binary"
_BLOCKS, _PROBES, _DIRECTORY = range(3)


def find_anchor_hits(texts: DataFrame, block: int, crowd: int) -> DataFrame:
    """Find the windows of `block` words that match an indexed block and occur more than once.

    `texts` must have `ROW_KEY` and `text`. Returns `ROW_KEY` and `hits`, with each hit encoded as twice its word
    position, plus one for hot keys (more than about `crowd` occurrences). Identical windows get identical results.
    Matching uses fingerprints, so false positives are possible but false negatives are not.
    """
    prepare_workers(texts.sparkSession)
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sort so that a task retried after executor loss produces the same chunks.
    packets = texts.sortWithinPartitions(*ROW_KEY).mapInArrow(
        partial(_emit_packets, block=block, shards=shards), _PACKET_SCHEMA
    )
    sharded_packets = packets.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "kind"
    )
    responses = sharded_packets.mapInArrow(
        partial(_match_probes, crowd=crowd), _PACKET_SCHEMA
    )
    hits = responses.groupBy("sheet").applyInArrow(
        _resolve_hits, f"{ROW_KEY_SCHEMA}, hits array<long>"
    )
    return hits.groupBy(*ROW_KEY).agg(F.flatten(F.collect_set("hits")).alias("hits"))


def _emit_packets(
    batches: Iterator[pa.RecordBatch], block: int, shards: int
) -> Iterator[pa.RecordBatch]:
    chunk_ids = count(TaskContext.get().partitionId() << 32)
    for id_keys, text_keys, window_counts, hashes in _batch_window_hashes(
        batches, block
    ):
        is_block = concat_ranges(0, window_counts) % block == 0
        for start in range(0, len(hashes), 1 << POSITION_BITS):
            chunk = slice(start, start + (1 << POSITION_BITS))
            documents = np.stack(
                (id_keys, text_keys, lengths_to_bounds(window_counts)[:-1] - start)
            )
            yield from _build_chunk_packets(
                next(chunk_ids), hashes[chunk], is_block[chunk], documents, shards
            )


def _batch_window_hashes(
    batches: Iterator[pa.RecordBatch], block: int
) -> Iterator[list[np.ndarray]]:
    """Yield row keys, window counts and window hashes, buffering texts until they nearly fill a chunk."""
    buffer = []
    for batch in rebatch_by_text_size(batches):
        words = Texts.of(batch["text"]).words()
        window_counts = np.maximum(words.counts - block + 1, 0)
        hashes = rolling_hashes(words.hashes(), block)[
            concat_ranges(words.bounds[:-1], window_counts)
        ]
        buffer.append(
            (
                *(batch[name].to_numpy().copy() for name in ROW_KEY),
                window_counts,
                hashes,
            )
        )
        if sum(len(entry[-1]) for entry in buffer) > 0.85 * (1 << POSITION_BITS):
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer = []
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _build_chunk_packets(
    chunk_id: int,
    hashes: np.ndarray,
    is_block: np.ndarray,
    documents: np.ndarray,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(hashes)
    is_first = is_run_start(hashes[order])
    run_starts = np.flatnonzero(is_first)
    counts = np.diff(run_starts, append=len(order))
    positions = np.minimum.reduceat(order, run_starts)
    canonical = np.repeat(positions, counts)
    directory = io.BytesIO()
    np.savez(
        directory,
        documents=documents,
        repeats=np.stack((order, canonical))[:, order != canonical].astype(np.int32),
    )
    yield _build_packet_batch(
        _DIRECTORY, [hash((chunk_id,)) % shards], [chunk_id], [directory.getvalue()]
    )

    # Derive the shard from the hash bits that a probe omits, so more shards give longer effective fingerprints.
    low_bits = hashes[positions] % (1 << POSITION_BITS + _COUNT_BITS)
    probes = (
        hashes[positions]
        - low_bits
        + (np.log2(counts).astype(np.int64) << POSITION_BITS | positions).view(
            np.uint64
        )
    )
    shard_ids = (low_bits % shards).astype(np.min_scalar_type(shards))
    for kind, selection in (
        (_BLOCKS, np.logical_or.reduceat(is_block[order], run_starts)),
        (_PROBES, slice(None)),
    ):
        shard_sizes = np.bincount(shard_ids[selection])
        target_shards = np.flatnonzero(shard_sizes)
        sorted_probes = probes[selection][
            np.argsort(shard_ids[selection], kind="stable")
        ]
        payloads = Texts(
            sorted_probes.view(np.uint8),
            8 * lengths_to_bounds(shard_sizes[target_shards]),
        ).column()
        yield _build_packet_batch(
            kind, target_shards, np.full(len(target_shards), chunk_id), payloads
        )


def _match_probes(
    batches: Iterator[pa.RecordBatch], crowd: int
) -> Iterator[pa.RecordBatch]:
    for shard, shard_group in groupby(_group_packets(batches), itemgetter(0)):
        index, matches = np.empty(0, np.uint64), []
        for kind, kind_group in groupby(shard_group, itemgetter(1)):
            packets = map(itemgetter(2), kind_group)
            if kind == _BLOCKS:
                index = np.sort(
                    np.concatenate(
                        [
                            _extract_fingerprints(_unpack_probes(batch)[1])
                            for batch in packets
                        ]
                    )
                )
            elif kind == _PROBES and len(index):
                matches = [
                    _probe_index(index, *_unpack_probes(batch)) for batch in packets
                ]
            elif kind == _DIRECTORY:
                yield from packets

        totals = np.zeros(len(index), np.int64)
        for _, entries, probes in matches:
            np.add.at(totals, entries, 1 << (probes >> POSITION_BITS))
        for match in matches:
            chunk_ids, entries, probes = (
                values[totals[match[1]] > 1] for values in match
            )
            hits = (
                probes % (1 << POSITION_BITS) * 2 + (totals[entries] > crowd)
            ).astype(np.int32)
            run_starts = np.flatnonzero(is_run_start(chunk_ids))
            payloads = Texts(
                hits.view(np.uint8), 4 * np.append(run_starts, len(hits))
            ).column()
            yield _build_packet_batch(
                _PROBES,
                np.full(len(run_starts), shard),
                chunk_ids[run_starts],
                payloads,
            )


def _group_packets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Split packet batches into slices that share a shard and kind."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        kinds = batch["kind"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(shards) | is_run_start(kinds)), len(batch)]
        ):
            yield shards[start], kinds[start], batch[start:end]


def _unpack_probes(packets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack packets into parallel arrays of chunk ids and probes."""
    payloads = Texts.of(packets["content"])
    return np.repeat(
        packets["sheet"].to_numpy(), payloads.lengths // 8
    ), payloads.data.view(np.uint64)


def _probe_index(
    index: np.ndarray, chunk_ids: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk id, index entry, and packed count and position of each matching probe."""
    entries = np.minimum(
        np.searchsorted(index, _extract_fingerprints(probes)), len(index) - 1
    )
    is_match = index[entries] == _extract_fingerprints(probes)
    return (
        chunk_ids[is_match],
        entries[is_match],
        (probes[is_match] % (1 << POSITION_BITS + _COUNT_BITS)).view(np.int64),
    )


def _resolve_hits(packets: pa.Table) -> pa.Table:
    *responses, directory = packets.sort_by("kind")["content"].to_pylist()
    directory = np.load(io.BytesIO(directory))
    (id_keys, text_keys, doc_starts), (duplicates, canonical) = (
        directory["documents"],
        directory["repeats"],
    )
    packed_hits = np.frombuffer(b"".join(responses), np.int32)
    hot_flags = np.full(1 << POSITION_BITS, -1, np.int8)
    hot_flags[packed_hits // 2] = packed_hits % 2
    hot_flags[duplicates] = hot_flags[canonical]
    positions = np.flatnonzero(hot_flags >= 0)
    doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
    hit_documents, hit_counts = np.unique(doc_indices, return_counts=True)
    hits = to_list_array(
        (positions - doc_starts[doc_indices]) * 2 + hot_flags[positions],
        lengths_to_bounds(hit_counts),
    )
    return pa.table(
        [id_keys[hit_documents], text_keys[hit_documents], hits], [*ROW_KEY, "hits"]
    )


def _extract_fingerprints(probes: np.ndarray) -> np.ndarray:
    return probes >> POSITION_BITS + _COUNT_BITS


def _build_packet_batch(
    kind: int, shards: Sized, chunk_ids: Sized, payloads: Sized
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array(shards, pa.int32()),
            "kind": np.full(len(shards), kind, np.int8),
            "sheet": pa.array(chunk_ids, pa.int64()),
            "content": pa.array(payloads, pa.binary()),
        }
    )
