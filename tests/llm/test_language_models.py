import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from stockflow.llm import queries
from stockflow.llm.context_tree import context_tree_scores
from stockflow.llm.unigrams import unigram_scores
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

HOLDOUT_CONDITION = "doc_id % 3 = 2"


def iter_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the text."""
    padded = b"\xff" * depth + lowered(text).encode() + b"\xfe"
    for pos in range(depth, len(padded)):
        bits = f"{padded[pos]:08b}"
        yield from (
            (bits[:bit_index], padded[pos - depth : pos][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def log_weighted(seen):
    """Compute the context tree weighting (CTW) log probability of (context, bit) pairs from its definition."""
    counts = Counter()
    kt_log_prob = 0.0
    children = defaultdict(list)
    for context, bit in seen:
        kt_log_prob += math.log((counts[bit] + 0.5) / (counts.total() + 1))
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return kt_log_prob
    low, high = sorted((kt_log_prob, sum(map(log_weighted, children.values()))))
    return high + math.log((1 + math.exp(low - high)) / 2)


def expected_baseline(texts, is_held_out):
    tokens_by_doc = {
        doc_id: [*words(lowered(text)), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return {
        doc_id: (
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / (total + len(counts) + 1))
                    for token in tokens
                ),
                1e-10,
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    }


def extract_baseline(rows):
    return {
        doc_id: (r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
        for doc_id, r in rows.items()
    }


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 10_000), (4, 20)])
def test_context_tree_scores_match_reference_ctw(
    spark, distributed, depth, broadcast_keys
):
    rng = random.Random(depth)
    texts = [
        " ".join(rng.choices(["The", "then", "hen", "eté"], k=6)) for _ in range(9)
    ] + EDGE_CASE_TEXTS
    train_pairs = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for prefix, context, bit in (
            iter_bit_contexts(text, depth) if doc_id % 3 != 2 else ()
        ):
            train_pairs[prefix].append((context, bit))

    @cache
    def score_bit(prefix, context, bit):
        return (
            log_weighted([*train_pairs[prefix], (context, bit)])
            - log_weighted(train_pairs[prefix])
        ) / math.log(10)

    scores_df = context_tree_scores(
        create_documents_df(spark, texts),
        F.expr(HOLDOUT_CONDITION),
        depth,
        broadcast_keys,
    ).orderBy("doc_id")
    expected = [
        sum(score_bit(*bit_context) for bit_context in iter_bit_contexts(text, depth))
        for text in texts
    ]
    assert [row.score for row in scores_df.collect()] == pytest.approx(expected, 1e-9)


@pytest.mark.parametrize("broadcast_keys", [0, 30])
def test_unigram_scores_are_independent_of_broadcast_size(
    spark, distributed, broadcast_keys
):
    rng = random.Random(7)
    texts = (
        [generate_text(rng, 40, 300) for _ in range(20)]
        + EDGE_CASE_TEXTS
        + ["a" * 50, "a" * 51, generate_text(rng, 200_000)]
    )
    rows = index_by_id(
        unigram_scores(
            create_documents_df(spark, texts), F.expr(HOLDOUT_CONDITION), broadcast_keys
        )
    )
    assert extract_baseline(rows) == expected_baseline(
        dict(enumerate(texts)), lambda doc_id: doc_id % 3 == 2
    )


def test_untrained_model_scores_eight_bits_per_byte_on_edge_case_rows(spark):
    input_rows = [(1, "ab"), (1, "ab"), (1, "é" * 400_000), (None, None)]
    documents = spark.createDataFrame(input_rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 score", "2 label", "3 row"
    )
    rows = context_tree_scores(documents, F.lit(True)).orderBy("n_bytes").collect()
    assert [(row.doc_id, row.n_bytes) for row in rows] == [
        (None, 1),
        (1, 3),
        (1, 3),
        (1, 800_001),
    ]
    assert [row.bits_per_byte for row in rows] == pytest.approx([8] * 4)
    assert {
        (row.n_known, row.base_score)
        for row in unigram_scores(documents, F.lit(True)).collect()
    } == {(0, 0)}


def test_empty_input_returns_no_rows(spark):
    for score_fn in (context_tree_scores, unigram_scores):
        assert score_fn(create_documents_df(spark, []), F.lit(False)).collect() == []


def test_language_model_scores_query_on_sample(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    rows = index_by_id(queries.language_model_scores(spark, sample.folder))
    assert extract_baseline(rows) == expected_baseline(
        texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    held_out_bits_per_byte = sorted(
        row.bits_per_byte for row in rows.values() if row.held_out
    )
    assert 1 < held_out_bits_per_byte[len(held_out_bits_per_byte) // 2] < 3
