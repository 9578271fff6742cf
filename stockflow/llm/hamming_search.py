"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Each code is split into m segments, each with its own hash table. Every step increases the search radius
of one table by one, and each candidate is verified against its full code. A row not yet seen after
step s (zero-based) differs in more than s bits, so a query is complete once its k-th verified distance
is at most s. See Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index
hashing" (2014).
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.arrays import lengths_to_bounds, slice_by_size, concat_ranges
from stockflow.llm.frames import settle
from stockflow.llm.shipping import prepare_workers
from stockflow.llm.texts import Texts
from stockflow.llm.vectors import (
    TopKCandidates,
    select_candidates,
    hash_bucket,
    explode_buckets,
    rank_top_k,
    deduplicate_by_id,
    filter_valid_vectors,
)

# Number of buckets probed, or rows verified, per chunk.
_CHUNK_SIZE = 1 << 18


def compute_sign_codes(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, code) for each vector that passes `filter_valid_vectors`, setting a bit per positive component."""
    byte_count = F.ceil(F.size("embedding") / 8).cast("int")

    def encode_hex_byte(byte_idx: Column) -> Column:
        components = F.slice("embedding", byte_idx * 8 + 1, 8)
        byte = F.aggregate(
            components, F.lit(0), lambda acc, x: acc * 2 + (x > 0).cast("int")
        )
        return F.lpad(F.hex(byte), 2, "0")

    code = F.unhex(
        F.array_join(
            F.transform(F.sequence(F.lit(0), byte_count - 1), encode_hex_byte), ""
        )
    )
    return filter_valid_vectors(vectors).select("vec_id", code.alias("code"))


def find_nearest_codes(
    queries: DataFrame, codes: DataFrame, k: int = 10, block_rows: int = 65_536
) -> DataFrame:
    """Return each query's `k` nearest codes by Hamming distance as (query_id, rank, vec_id, distance).

    Both inputs need `vec_id` and a binary `code`; other columns are ignored. Each input is hash-partitioned
    by id into blocks of about `block_rows` rows, so frequent codes cause no skew, and every query block
    searches the index of every code block. The default averages one row per bucket of a 16-bit table.

    Ties go to the smaller id. A query never matches its own id or a code of a different length, and gets
    all candidates if there are fewer than `k`. Rows with a null id, or a null or empty code, are dropped.
    For duplicate ids, the row with the smallest code is kept. If either input is empty, the result is empty.
    """
    prepare_workers(codes.sparkSession)
    queries, codes = (
        settle(deduplicate_by_id(df.where(F.length("code") > 0), "code"))
        for df in (queries, codes)
    )
    num_shards, num_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (codes, queries)
    )
    num_blocks = max(
        num_blocks,
        math.ceil(codes.sparkSession.sparkContext.defaultParallelism / num_shards),
    )
    width = F.length("code").alias("width")
    query_df = queries.select(
        "*",
        width,
        hash_bucket(num_blocks).alias("block"),
        explode_buckets(num_shards).alias("shard"),
    )
    code_df = codes.select(
        "*",
        width,
        explode_buckets(num_blocks).alias("block"),
        hash_bucket(num_shards).alias("shard"),
    )
    group_keys = ("width", "block", "shard")
    cogrouped = query_df.groupBy(*group_keys).cogroup(code_df.groupBy(*group_keys))
    matches = cogrouped.applyInArrow(
        partial(_search_cell, k), "query_id long, vec_id long, distance long"
    )
    return rank_top_k(matches, "distance", k)


class MultiIndex:
    """An index with one hash table per code segment. Codes are given as the rows of a byte matrix."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.words = ids, _pack_codes(codes, 8)
        # A table performs best when its bucket count is close to the number of codes.
        self.segment_bytes = 2 if len(ids) > 1 << 12 else 1
        self.buckets = 1 << 8 * self.segment_bytes
        segments = _pack_codes(codes, self.segment_bytes).T
        self.members = [np.argsort(values, kind="stable") for values in segments]
        self.bounds = [
            lengths_to_bounds(np.bincount(values, minlength=self.buckets))
            for values in segments
        ]

    def search(self, ids: np.ndarray, codes: np.ndarray, k: int) -> TopKCandidates:
        """Expand the search radii until every query has its exact `k` nearest rows, excluding its own id."""
        segments = _pack_codes(codes, self.segment_bytes)
        words = _pack_codes(codes, 8)
        top_k = TopKCandidates(k, np.full(len(ids), 8 * codes.shape[1]))
        popcounts = np.bitwise_count(np.arange(self.buckets))
        for step, (radius, table_idx) in enumerate(
            product(range(8 * self.segment_bytes + 1), range(len(self.members)))
        ):
            active_queries = np.flatnonzero(top_k.limits >= step)
            if not len(active_queries):
                break
            match_batches = []
            for active_idx, row_idx in self._probe(
                table_idx,
                segments[active_queries, table_idx],
                np.flatnonzero(popcounts == radius),
            ):
                query_idx = active_queries[active_idx]
                distances = np.bitwise_count(
                    words[query_idx] ^ self.words[row_idx]
                ).sum(axis=1, dtype=np.int64)
                is_match = (distances <= top_k.limits[query_idx]) & (
                    ids[query_idx] != self.ids[row_idx]
                )
                match_batches.append(
                    (
                        query_idx[is_match],
                        self.ids[row_idx[is_match]],
                        distances[is_match],
                    )
                )
                if sum(len(batch[0]) for batch in match_batches) > _CHUNK_SIZE:
                    top_k.offer(*map(np.concatenate, zip(*match_batches)))
                    match_batches = []
            if match_batches:
                top_k.offer(*map(np.concatenate, zip(*match_batches)))
        return top_k

    def _probe(
        self, table_idx: int, values: np.ndarray, xor_masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (value, row) index pairs where the row's segment is the value XOR one of `xor_masks`."""
        for chunk in slice_by_size(np.full(len(values), len(xor_masks)), _CHUNK_SIZE):
            buckets = (values[chunk, None] ^ xor_masks).ravel()
            starts = self.bounds[table_idx][buckets]
            sizes = self.bounds[table_idx][buckets + 1] - starts
            for probes in slice_by_size(sizes, _CHUNK_SIZE):
                value_idx = chunk.start + np.arange(probes.start, probes.stop) // len(
                    xor_masks
                )
                yield np.repeat(value_idx, sizes[probes]), self.members[table_idx][
                    concat_ranges(starts[probes], sizes[probes])
                ]


def _search_cell(k: int, queries: pa.Table, codes: pa.Table) -> pa.Table:
    if not len(queries) or not len(codes):
        return pa.table(
            {
                name: pa.array([], pa.int64())
                for name in ("query_id", "vec_id", "distance")
            }
        )
    (query_ids, query_codes), (ids, indexed_codes) = _extract_ids_and_codes(
        queries
    ), _extract_ids_and_codes(codes)
    candidates = select_candidates(ids, indexed_codes, k)
    top_k = MultiIndex(ids[candidates], indexed_codes[candidates]).search(
        query_ids, query_codes, k
    )
    return pa.table(
        {
            "query_id": query_ids[top_k.queries],
            "vec_id": top_k.ids,
            "distance": top_k.distances,
        }
    )


def _extract_ids_and_codes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), Texts.of(
        table["code"].combine_chunks()
    ).data.reshape(len(table), -1)


def _pack_codes(codes: np.ndarray, word_bytes: int) -> np.ndarray:
    """Pack the codes into unsigned integers of `word_bytes` bytes, padding with zeros."""
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % word_bytes))).view(
        f"<u{word_bytes}"
    )
