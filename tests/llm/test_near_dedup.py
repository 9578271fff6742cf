import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stockflow.llm import queries
from stockflow.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from stockflow.llm.odd_sketches import Sketcher, compute_shingle_sets
from stockflow.llm.texts import Texts
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    lowered,
    create_documents_df,
    generate_text,
    read_table_rows,
    words,
)


def shingles(text):
    tokens = words(lowered(text))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def expected_groups(texts: dict, percent: int):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        sizes = sorted((len(shingle_sets[left_id]), len(shingle_sets[right_id])))
        if sizes[0] and 100 * sizes[0] >= percent * sizes[1]:
            intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
            if 100 * intersection_size >= percent * (sum(sizes) - intersection_size):
                min_root, max_root = sorted(
                    (component_ids[left_id], component_ids[right_id])
                )
                component_ids = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in component_ids.items()
                }
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in component_ids.items()
    }


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = generate_text(rng, 1)
    return " ".join(tokens)


@pytest.mark.parametrize(("percent", "tile_side"), [(85, 512), (80, 7)])
def test_chains_and_clusters_near_threshold_match_brute_force(
    spark, distributed, percent, tile_side
):
    rng = random.Random(percent)
    texts = [generate_text(rng, 150)]
    for _ in range(120):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(5)))
    cluster_base_text = generate_text(rng, 110)
    texts += [
        apply_random_edits(rng, cluster_base_text, rng.choice((1, 2)))
        for _ in range(60)
    ]
    texts += [
        texts[0].upper(),
        "a b c",
        "A  b\nC",
        "a b c d",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), percent / 100, tile_side=tile_side
    )
    assert index_by_id(result_df) == expected_groups(dict(enumerate(texts)), percent)


def test_similarity_threshold_is_inclusive_for_short_and_long_texts(spark):
    rng = random.Random(5)
    short_a, short_b, long_tokens = (
        generate_text(rng, count, 10**9).split() for count in (24, 24, 100_004)
    )
    texts = [
        " ".join(tokens)
        for tokens in (
            short_a,
            short_a[:21],
            short_b,
            short_b[:20],
            long_tokens,
            long_tokens[:85_004],
            long_tokens[15_001:],
        )
    ]
    rows = (
        find_near_duplicate_groups(create_documents_df(spark, texts), 0.85)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 4, 6]


def test_odd_sketches_estimate_high_similarities():
    rng, sketcher = random.Random(6), Sketcher(0.85)
    texts = [generate_text(rng, 1000)]
    texts += [apply_random_edits(rng, texts[0], num_edits) for num_edits in range(20)]
    sketches = sketcher.sketches(
        sketcher.minima(*compute_shingle_sets(Texts.of(pa.array(texts)), 5))
    ).view(np.uint64)
    estimates = sketcher.similarity(
        np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    )
    base_shingles = shingles(texts[0])
    exact_jaccard = [
        len(base_shingles & shingles(text)) / len(base_shingles | shingles(text))
        for text in texts
    ]
    assert np.abs(estimates - exact_jaccard).mean() < 0.02
    assert estimates[1] == 1


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    long_text = "a b c d e f g"
    input_rows = [
        (1, "x"),
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (None, "y"),
        (3, None),
        (3, None),
        (4, None),
        (5, "x"),
    ]
    documents_df = spark.createDataFrame(input_rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "false kept", "7 row", "8 text_key"
    )
    groups = sorted(find_near_duplicate_groups(documents_df).collect())
    assert groups == [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 1, 5, True),
    ]
    deduplicated_rows = sorted(drop_near_duplicates(documents_df).collect())
    assert deduplicated_rows == [
        (*row, False, 7, 8) for row in [(1, long_text), (3, None), (4, None), (5, "x")]
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force_on_sample(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    assert index_by_id(
        queries.near_duplicates(spark, sample.folder)
    ) == expected_groups(texts, 85)
