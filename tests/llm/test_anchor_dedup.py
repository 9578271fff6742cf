import hashlib
import random

import pytest

from stockflow.llm import queries
from stockflow.llm.anchor_dedup import remove_repeated_words
from stockflow.llm.anchor_index import POSITION_BITS
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_text,
    mark_repeated_windows,
    find_marked_spans,
    read_table_rows,
    words,
)


def expected_results(texts, window):
    sequences = [tuple(words(text)) for text in texts]
    return [
        (
            len(tokens),
            sum(mask),
            find_marked_spans(mask),
            " ".join(word for word, is_removed in zip(tokens, mask) if not is_removed),
        )
        for tokens, mask in zip(sequences, mark_repeated_windows(sequences, window))
    ]


def assert_matches_brute_force(spark, texts, window, **options):
    rows = (
        remove_repeated_words(create_documents_df(spark, texts), window, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.n_words, row.n_removed, row.spans, row.kept_text) for row in rows
    ] == expected_results(texts, window)


@pytest.mark.parametrize(
    ("window", "vocabulary", "crowd"),
    [(1, 9000, 99), (4, 9, 9999), (9, 3, 9999), (11, 2, 40)],
)
def test_matches_brute_force_on_small_vocabularies(
    spark, distributed, window, vocabulary, crowd
):
    rng = random.Random(window)
    texts = [generate_text(rng, rng.randrange(60), vocabulary) for _ in range(60)]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, window, crowd=crowd)


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_detects_duplicates_of_at_least_window_length_at_any_alignment(spark, crowd):
    rng = random.Random(1)
    passages = [
        generate_text(rng, length) for length in (34, 35, 36) for _ in range(18)
    ]
    texts = [
        f"{generate_text(rng, i % 18)}\n{passage}  {generate_text(rng, i % 5)}"
        for i, passage in enumerate(passages)
    ]
    texts += [f"{generate_text(rng, 7)} {passage}" for passage in passages]
    texts += ["x " * 35, "y " * 36, "a b " * 300, f"{generate_text(rng, 40)} " * 2]
    assert_matches_brute_force(spark, texts, 35, crowd=crowd)


def test_detects_duplicates_beyond_position_bits_limit(spark):
    num_words = (1 << POSITION_BITS) + 5000
    passage = generate_text(random.Random(2), 50)
    documents = create_documents_df(
        spark, [" ".join(map(str, range(num_words))) + " " + passage, passage + " end"]
    )
    rows = index_by_id(remove_repeated_words(documents).select("doc_id", "spans"))
    assert (rows[0].spans, rows[1].spans) == ([(num_words, num_words + 50)], [(0, 50)])


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    input_rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f"),
        (None, "g h x"),
        (None, "y g h"),
        (2, None),
    ]
    extra_columns = "7 hits", "8 `id.key`", "'old' N_WORDS", "9 row"
    documents = spark.createDataFrame(input_rows, DOCUMENT_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    result = remove_repeated_words(documents, window=2)
    assert result.columns == [
        "doc_id",
        "text",
        "hits",
        "id.key",
        "row",
        "n_words",
        "n_removed",
        "spans",
        "kept_text",
    ]
    actual = sorted(
        (row.text or "", row.hits, row.kept_text) for row in result.collect()
    )
    assert actual == [
        ("", 7, ""),
        *[("a b c", 7, "")] * 2,
        ("d e f", 7, "d e f"),
        ("g h x", 7, "x"),
        ("y g h", 7, "y"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(create_documents_df(spark, [])).collect() == []


def test_repeated_words_query_matches_brute_force_on_sample(spark, sample):
    documents = read_table_rows(sample, "documents")
    expected = {
        row["doc_id"]: (
            row["doc_id"],
            num_words,
            num_removed,
            hashlib.sha256(kept_text.encode()).hexdigest(),
        )
        for row, (num_words, num_removed, _, kept_text) in zip(
            documents, expected_results([row["text"] for row in documents], 35)
        )
    }
    assert index_by_id(queries.repeated_words(spark, sample.folder)) == expected
