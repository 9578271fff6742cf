"""Approximate nearest neighbour search over an inverted file (IVF) index, with block-wise distance pruning.

After a random rotation, the first d of D dimensions account for about d / D of any squared distance. A
candidate is therefore pruned as soon as its partial distance makes it unlikely to be closer than the
query's k-th nearest neighbour. See Gao and Long, "High-dimensional approximate nearest neighbor search:
with reliable and efficient distance comparison operations" (2023).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.arrays import (
    list_array_to_matrix,
    slice_by_size,
    matrix_to_list_array,
)
from stockflow.llm.frames import settle
from stockflow.llm.shipping import prepare_workers
from stockflow.llm.vectors import (
    TopKCandidates,
    select_candidates,
    hash_bucket,
    explode_buckets,
    rank_top_k,
    filter_valid_vectors,
)

_RESULT_SCHEMA = "query_id long, vec_id long, score double"

# Number of distances computed per chunk.
_CHUNK_SIZE = 1 << 16
_CALIBRATION_QUERIES = 500
_CLUSTERING_ITERATIONS = 10


def find_nearest_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    max_sample_values: int = 2_000_000,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and `embedding`; other columns are ignored. `score` is the Euclidean
    distance between the original vectors in double precision, and ties go to the smaller id. Every
    vector is indexed. The centroids, and the number of probes needed to reach `recall`, are fitted on a
    sample of at most `max_sample_values` vector components. An inverted list with more than `block_rows`
    vectors or queries is split across tasks.

    Only vectors of the most common dimension that pass `filter_valid_vectors` are used, which also handles
    nulls and duplicate ids. A query never matches its own id, and gets all candidates if there are fewer
    than `k`. If either input is empty, the result is empty.
    """
    prepare_workers(vectors.sparkSession)
    vectors = settle(filter_valid_vectors(vectors))
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions, num_vectors = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    queries, vectors = (
        df.where(F.size("embedding") == dimensions)
        for df in (filter_valid_vectors(queries), vectors)
    )
    if not num_vectors:
        return rank_top_k(
            vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA), "score", k
        )

    index = InvertedLists.fit(
        _sample_vectors(vectors, num_vectors, max(max_sample_values // dimensions, 1)),
        num_vectors,
        k,
        recall,
    )
    members = settle(vectors.withColumn("list", index.nearest(1)[0]))
    scan = _InvertedListScan(DimensionScan(dimensions), members, k, block_rows)

    # Scan each query's nearest list first, so its k-th distance can prune the other lists from the start.
    routed_queries = settle(
        queries.withColumns(
            {"lists": index.nearest(index.probes), "limit": F.lit(math.inf)}
        )
    )
    initial_matches = settle(
        rank_top_k(
            scan.run(routed_queries.withColumn("lists", F.slice("lists", 1, 1))),
            "score",
            k,
        )
    )
    limits = initial_matches.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    bounded_queries = routed_queries.join(limits, "vec_id", "left").withColumns(
        {
            "lists": F.slice("lists", 2, index.probes),
            "limit": F.coalesce("score", "limit"),
        }
    )
    matches = settle(
        rank_top_k(
            initial_matches.drop("rank").union(scan.run(bounded_queries)), "score", k
        )
    )

    complete_ids = matches.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id")
    )
    incomplete_queries = settle(
        routed_queries.join(complete_ids, "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return matches
    unprobed_lists = F.array_except(
        F.sequence(F.lit(0), F.lit(len(index.centres) - 1)), "lists"
    )
    return rank_top_k(
        matches.drop("rank").union(
            scan.run(incomplete_queries.withColumn("lists", unprobed_lists))
        ),
        "score",
        k,
    )


@dataclass(frozen=True)
class InvertedLists:
    """The centroids of an IVF index and the number of lists to probe per query."""

    centres: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_vectors: int, k: int, recall: float
    ) -> "InvertedLists":
        """Run k-means on a sample drawn from `num_vectors` vectors, and calibrate the probe count on held-out rows."""
        held_out, training = np.split(
            sample, [min(_CALIBRATION_QUERIES, len(sample) // 5)]
        )
        distinct = training[np.sort(np.unique(training, axis=0, return_index=True)[1])]
        centres = distinct[
            : max(min(math.isqrt(num_vectors), len(distinct) // 16), 1)
        ].copy()
        for _ in range(_CLUSTERING_ITERATIONS):
            assignments = _nearest_indices(distinct, centres, 1)[:, 0]
            sizes = np.bincount(assignments, minlength=len(centres))
            totals = np.column_stack(
                [
                    np.bincount(assignments, column, len(centres))
                    for column in distinct.T
                ]
            )
            centres[sizes > 0] = totals[sizes > 0] / sizes[sizes > 0, None]
        if len(centres) == 1:
            return cls(centres, 1)
        neighbour_lists = _nearest_indices(distinct, centres, 1)[
            _nearest_indices(held_out, distinct, k), 0
        ]
        probe_ranks = np.argsort(
            _nearest_indices(held_out, centres, len(centres)), axis=1
        )
        required_probes = np.take_along_axis(probe_ranks, neighbour_lists, axis=1) + 1
        return cls(centres, int(np.quantile(required_probes, recall, method="higher")))

    def nearest(self, num_lists: int) -> Column:
        """Return the ids of the `num_lists` lists whose centroids are nearest to a row's `embedding`, nearest first."""

        @F.arrow_udf("array<int>")
        def nearest_lists(embeddings: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                _nearest_indices(
                    list_array_to_matrix(embeddings), self.centres, num_lists
                ).astype(np.int32)
            )

        return nearest_lists("embedding")


class DimensionScan:
    """Compares queries with the vectors of one inverted list, in blocks of rotated dimensions."""

    def __init__(self, dimensions: int, block: int = 16, confidence: float = 2.1):
        """Build the rotation and thresholds. A larger `confidence` prunes less and loses fewer true neighbours."""
        self.rotation = np.linalg.qr(
            np.random.default_rng(0).standard_normal((dimensions, dimensions))
        )[0]
        self.blocks = [
            slice(start, min(start + block, dimensions))
            for start in range(0, dimensions, block)
        ]
        scanned_dims = np.array([columns.stop for columns in self.blocks])
        self.shares = np.minimum(
            scanned_dims / dimensions * (1 + confidence / np.sqrt(scanned_dims)) ** 2, 1
        )

    def columns(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate the vectors and return one matrix per block of dimensions."""
        return [vectors @ self.rotation[:, columns] for columns in self.blocks]

    def survivors(
        self,
        query_blocks: list[np.ndarray],
        row_blocks: list[np.ndarray],
        limits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs that pass every pruning test. The blocks come from `columns`."""
        query_norms, row_norms = (
            sum((block * block).sum(axis=1) for block in blocks)
            for blocks in (query_blocks, row_blocks)
        )
        # Allow for rounding error from the rotation, so a row exactly at the limit is not pruned.
        thresholds = limits[:, None] ** 2 * self.shares + 1e-12 * (
            query_norms[:, None] + row_norms.max()
        )
        first_block_distances = _squared_distances(query_blocks[0], row_blocks[0])
        query_idx, row_idx = np.nonzero(first_block_distances <= thresholds[:, :1])
        partial_distances = first_block_distances[query_idx, row_idx]
        for block in range(1, len(self.blocks)):
            diffs = query_blocks[block][query_idx] - row_blocks[block][row_idx]
            partial_distances += np.einsum("ij,ij->i", diffs, diffs)
            in_range = partial_distances <= thresholds[query_idx, block]
            query_idx = query_idx[in_range]
            row_idx = row_idx[in_range]
            partial_distances = partial_distances[in_range]
        return query_idx, row_idx

    def search(
        self, queries: pa.Table, members: pa.Table, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the `k` nearest list members within each query's `limit`, with their exact distances."""
        ids, vectors = _extract_ids_and_vectors(members)
        candidates = select_candidates(ids, vectors, k)
        ids, vectors = ids[candidates], vectors[candidates]
        row_blocks = self.columns(vectors)
        batch_size = math.isqrt(_CHUNK_SIZE)
        for start in range(0, len(queries), batch_size):
            query_ids, query_vectors = _extract_ids_and_vectors(
                queries[start : start + batch_size]
            )
            query_blocks = self.columns(query_vectors)
            top_k = TopKCandidates(
                k, queries["limit"][start : start + batch_size].to_numpy()
            )
            for chunk in slice_by_size(np.ones(len(ids), int), batch_size):
                query_idx, row_idx = self.survivors(
                    query_blocks, [block[chunk] for block in row_blocks], top_k.limits
                )
                row_idx += chunk.start
                query_idx, row_idx = (
                    indices[query_ids[query_idx] != ids[row_idx]]
                    for indices in (query_idx, row_idx)
                )
                top_k.offer(
                    query_idx,
                    ids[row_idx],
                    np.sqrt(
                        ((query_vectors[query_idx] - vectors[row_idx]) ** 2).sum(axis=1)
                    ),
                )
            matches = {
                "query_id": query_ids[top_k.queries],
                "vec_id": top_k.ids,
                "score": top_k.distances,
            }
            yield pa.record_batch(matches)


@dataclass(frozen=True)
class _InvertedListScan:
    """Cogroups queries with the members of the inverted lists they probe, and searches each group."""

    scan: DimensionScan
    members: DataFrame
    k: int
    block_rows: int

    def run(self, queries: DataFrame) -> DataFrame:
        """Return up to k matches per query and list partition. `queries` needs `lists` and `limit` columns."""
        probes = queries.select(
            "vec_id", "embedding", "limit", F.explode("lists").alias("list")
        )
        part_counts, block_counts = (
            df.groupBy("list").agg(F.ceil(F.count("*") / self.block_rows).alias(name))
            for df, name in ((self.members, "parts"), (probes, "blocks"))
        )
        bucket_counts = settle(part_counts.join(block_counts, "list"))
        query_df = probes.join(bucket_counts, "list").withColumn(
            "block", hash_bucket(F.col("blocks"))
        )
        member_df = self.members.join(bucket_counts, "list").withColumn(
            "part", hash_bucket(F.col("parts"))
        )
        group_keys = ("list", "part", "block")
        query_df = query_df.withColumn("part", explode_buckets(F.col("parts"))).select(
            *group_keys, "vec_id", "embedding", "limit"
        )
        member_df = member_df.withColumn(
            "block", explode_buckets(F.col("blocks"))
        ).select(*group_keys, "vec_id", "embedding")
        scan, k = self.scan, self.k

        def search_group(group_queries: pa.Table, group_members: pa.Table) -> pa.Table:
            batches = (
                scan.search(group_queries, group_members, k)
                if len(group_members)
                else []
            )
            return pa.Table.from_batches(
                batches,
                pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"}),
            )

        return (
            query_df.groupBy(*group_keys)
            .cogroup(member_df.groupBy(*group_keys))
            .applyInArrow(search_group, _RESULT_SCHEMA)
        )


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, sample_size: int
) -> np.ndarray:
    """Return a deterministic sample of at most `sample_size` vectors, ordered by id hash."""
    sample_key = F.xxhash64("vec_id") / 2.0**64 + 0.5
    sample = (
        vectors.where(sample_key <= (1.2 * sample_size + 100) / num_vectors)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
    )
    return _extract_ids_and_vectors(sample.toArrow())[1]


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), list_array_to_matrix(
        table["embedding"].combine_chunks()
    ).astype(np.float64)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left * left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + (right * right).sum(axis=1)
    )


def _nearest_indices(vectors: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` nearest `candidates` for each vector, nearest first."""
    indices = []
    for chunk in slice_by_size(
        np.full(len(vectors), len(candidates)), 16 * _CHUNK_SIZE
    ):
        distances = _squared_distances(vectors[chunk].astype(np.float64), candidates)
        indices.append(
            distances.argmin(axis=1)[:, None]
            if k == 1
            else distances.argsort(axis=1)[:, :k].copy()
        )
    return np.concatenate(indices)
