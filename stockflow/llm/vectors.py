"""Shared utilities for nearest-neighbour search over embeddings and binary codes."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.arrays import concat_ranges, is_run_start
from stockflow.operators.keys import first_per_key, top_per_key


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) for rows with a non-null id and a nonzero vector of finite values.

    If several valid rows share an id, the one with the smallest vector is kept.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_df = df.where(is_finite & F.exists("embedding", lambda value: value != 0))
    return deduplicate_by_id(valid_df, "embedding")


def deduplicate_by_id(df: DataFrame, value_column: str) -> DataFrame:
    """Return each `vec_id`, cast to long, with its smallest `value_column`. Rows with a null in either are dropped."""
    return first_per_key(
        df.select(F.col("vec_id").cast("long"), value_column).dropna(),
        ["vec_id"],
        [value_column],
    )


def rank_top_k(candidates_df: DataFrame, distance_column: str, k: int) -> DataFrame:
    """Return (query_id, rank, vec_id, distance) for each query's `k` nearest candidates. Ties go to the smaller id."""
    ranked_df = top_per_key(
        candidates_df, ["query_id"], [distance_column, "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", distance_column)


def hash_bucket(n_buckets: Column | int) -> Column:
    """Assign each row to one of `n_buckets` buckets by hashing its `vec_id`."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets).cast("long"))


def explode_buckets(n_buckets: Column | int) -> Column:
    """Generate one row for each bucket in `[0, n_buckets)`."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets).cast("long") - 1))


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of consecutive equal values."""
    return concat_ranges(
        0, np.diff(np.flatnonzero(is_run_start(values)), append=len(values))
    )


def select_candidates(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the vectors that can be among any query's `k` nearest neighbours.

    Keeps the k + 1 smallest ids in each group of identical vectors, since self-matches are excluded.
    """
    vector_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    return order[positions_in_runs(group_ids[order]) <= k]


class TopKCandidates:
    """Tracks each query's `k` nearest candidates so far and the maximum distance allowed for new ones."""

    def __init__(self, k: int, max_distances: np.ndarray):
        self.k = k
        self.limits = max_distances.copy()
        self.queries = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.distances = max_distances[:0]

    def offer(
        self, queries: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        """Merge new candidates into the top k, dropping duplicates. `queries` holds indices into `self.limits`."""
        within_limit = distances <= self.limits[queries]
        if not within_limit.any():
            return
        existing = (self.queries, self.ids, self.distances)
        incoming = (queries, ids, distances)
        queries, ids, distances = (
            np.concatenate((old, new[within_limit]))
            for old, new in zip(existing, incoming)
        )
        order = np.lexsort((ids, distances, queries))
        order = order[is_run_start(queries[order]) | is_run_start(ids[order])]
        ranks = positions_in_runs(queries[order])
        top_k = order[ranks < self.k]
        kth_nearest = order[ranks == self.k - 1]
        self.queries, self.ids, self.distances = (
            queries[top_k],
            ids[top_k],
            distances[top_k],
        )
        self.limits[queries[kth_nearest]] = distances[kth_nearest]
