import math

import numpy as np
import pytest

from stockflow.llm import queries
from stockflow.llm.dimension_scan import DimensionScan, find_nearest_vectors
from stockflow.llm.hamming_search import find_nearest_codes, compute_sign_codes
from tests.llm.support import read_table_rows

CODE_SCHEMA = "vec_id long, code binary"
VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(ids, vectors, query_step, distance_fn, k=10):
    ids, neighbours = np.array(ids), []
    for query_index in np.flatnonzero(ids % query_step == 0):
        distances = distance_fn(vectors[query_index], vectors)
        nearest_indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if i != query_index
        ][:k]
        neighbours += [
            (ids[query_index], rank, ids[i], distances[i])
            for rank, i in enumerate(nearest_indices, 1)
        ]
    return sorted(neighbours)


def hamming(bits, others):
    return (bits != others).sum(axis=1)


def euclidean(vector, others):
    return np.linalg.norm(others.astype(float) - vector.astype(float), axis=1)


def assert_neighbour_recall(result_df, ids, vectors, query_step):
    rows = sorted(result_df.collect())
    expected = brute_force_knn(ids, vectors, query_step, euclidean)
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert rows == sorted(rows, key=lambda row: (row.query_id, row.score, row.vec_id))
    vectors_by_id = dict(zip(ids, vectors.tolist()))
    distances = [
        math.dist(vectors_by_id[row.query_id], vectors_by_id[row.vec_id])
        for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(distances, 1e-12)
    assert len(
        {(row[0], row[2]) for row in rows} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    ("count", "size", "block_rows"), [(9000, 8, 65_536), (600, 3, 70), (300, 17, 1000)]
)
def test_hamming_search_is_exact_with_ties_and_skewed_codes(
    spark, distributed, count, size, block_rows
):
    codes = np.random.default_rng(size).integers(0, 256, (count, size), np.uint8)
    codes[::3] = codes[0]
    codes_df = spark.createDataFrame(
        [(vec_id, code.tobytes()) for vec_id, code in enumerate(codes)], CODE_SCHEMA
    )
    result_df = find_nearest_codes(
        codes_df.where("vec_id % 7 = 0"), codes_df, block_rows=block_rows
    )
    assert sorted(result_df.collect()) == brute_force_knn(
        range(count), np.unpackbits(codes, axis=1), 7, hamming
    )


def test_hamming_search_handles_invalid_and_duplicate_rows(spark):
    input_rows = [
        (1, b"\x00"),
        (1, b"\x07"),
        (2, b"\xff"),
        (2, b"\xff"),
        (3, None),
        (4, b""),
        (None, b"\x00"),
        (5, b"ab"),
    ]
    codes_df = spark.createDataFrame(input_rows, CODE_SCHEMA).selectExpr(
        "*", "1 shard", "2 distance"
    )
    assert sorted(find_nearest_codes(codes_df, codes_df).collect()) == [
        (1, 1, 2, 8),
        (2, 1, 1, 8),
    ]
    assert (
        find_nearest_codes(codes_df, codes_df.limit(0)).collect()
        == find_nearest_codes(codes_df.limit(0), codes_df).collect()
        == []
    )


@pytest.mark.parametrize(("clusters", "block_rows"), [(1, 20_000), (40, 50)])
def test_vector_index_has_high_recall_with_skewed_vectors(
    spark, distributed, clusters, block_rows
):
    rng = np.random.default_rng(clusters)
    centroids = 3 * rng.standard_normal((clusters, 40))
    vectors = (
        centroids[rng.integers(0, clusters, 3000)] + rng.standard_normal((3000, 40))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = find_nearest_vectors(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, block_rows=block_rows
    )
    assert_neighbour_recall(result_df, range(3000), vectors, 10)
    assert [
        row.vec_id for row in sorted(result_df.where("query_id = 60").collect())
    ] == list(range(0, 30, 3))


def test_dimension_scan_prunes_distant_candidates_with_few_false_negatives():
    vectors = (
        np.random.default_rng(11).standard_normal((2000, 128))
        * np.linspace(0.1, 3, 2000)[:, None]
    )
    scan = DimensionScan(128)
    _, candidate_indices = scan.survivors(
        scan.columns(np.zeros((1, 128))), scan.columns(vectors), np.array([11.0])
    )
    indices_within_radius = np.flatnonzero(np.linalg.norm(vectors, axis=1) <= 11)
    assert set(candidate_indices) <= set(indices_within_radius)
    assert len(candidate_indices) >= 0.99 * len(indices_within_radius)


def test_search_probes_more_inverted_lists_when_candidates_are_insufficient(spark):
    vectors = np.random.default_rng(12).standard_normal((200, 4)).astype(np.float32)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    actual = find_nearest_vectors(
        vectors_df.where("vec_id % 100 = 0"), vectors_df, k=150, recall=0.01
    ).collect()
    expected = brute_force_knn(range(200), vectors, 100, euclidean, k=150)
    assert sorted(row[:3] for row in actual) == [row[:3] for row in expected]


def test_vector_search_and_sign_codes_handle_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    input_rows = [
        (1, [3.0, 0.0]),
        (1, [9.0, 9.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (3, [0.0, -4.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*input_rows, (4, [1.0]), *enumerate(invalid_vectors, 5)], VECTOR_SCHEMA
    ).selectExpr("*", "1 list")
    actual = sorted(
        find_nearest_vectors(vectors_df.where("vec_id != 3"), vectors_df).collect()
    )
    assert actual == [(1, 1, 2, 5), (1, 2, 3, 5), (2, 1, 1, 5), (2, 2, 3, 8)]
    assert sorted(compute_sign_codes(vectors_df).collect()) == [
        (1, b"\x02"),
        (2, b"\x01"),
        (3, b"\x00"),
        (4, b"\x01"),
    ]
    assert (
        find_nearest_vectors(vectors_df, vectors_df.limit(0)).collect()
        == find_nearest_vectors(vectors_df.limit(0), vectors_df).collect()
        == []
    )


def test_neighbour_queries_against_brute_force_on_sample(spark, sample):
    rows = read_table_rows(sample, "embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    expected = brute_force_knn(ids, vectors > 0, 20, hamming)
    assert (
        sorted(queries.hamming_neighbours(spark, sample.folder).collect()) == expected
    )
    assert_neighbour_recall(
        queries.euclidean_neighbours(spark, sample.folder), ids, vectors, 100
    )
