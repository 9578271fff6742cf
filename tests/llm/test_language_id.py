import base64
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stockflow.llm import queries
from stockflow.llm.language_id import LanguageIdentifier, filter_by_language_confidence
from stockflow.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    read_table_rows,
)

LABELLED_SCHEMA = "lang string, text string"


def iter_contexts_and_bytes(text, order):
    padded = b"\xff" * order + (text or "").encode()
    for pos in range(order, len(padded)):
        yield [padded[pos - depth : pos] for depth in range(order, -1, -1)], padded[pos]


def expected_code_length(train_texts, text, order):
    """Compute the reference code length in bits, byte by byte, using PPM escape method C with exclusions."""
    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair
        for train_text in train_texts
        for pair in iter_contexts_and_bytes(train_text, order)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_contexts_and_bytes(text, order):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(spark, order):
    rng = random.Random(order)
    training = {
        lang: ["".join(rng.choices(lang, k=60)) for _ in range(4)]
        for lang in ("abc ", "bcdé")
    }
    labelled = spark.createDataFrame(
        [(lang, text) for lang, texts in training.items() for text in texts],
        LABELLED_SCHEMA,
    )
    identifier = LanguageIdentifier.fit(labelled, order)
    texts = ["".join(rng.choices("abcdé x", k=30)) for _ in range(10)] + EDGE_CASE_TEXTS
    expected = [
        [
            expected_code_length(train_texts, text, order)
            for train_texts in training.values()
        ]
        for text in texts
    ]
    assert identifier.code_lengths(Texts.of(pa.array(texts))) == pytest.approx(
        np.array(expected)
    )
    abc_continuations = int.from_bytes(b"abc\0") + np.arange(256)
    assert np.exp2(
        -identifier.matchers["abc "].code_lengths(abc_continuations)
    ).sum() == pytest.approx(1)


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    labelled = [
        ("b", "same"),
        ("a", "same"),
        ("a", "same"),
        ("ru", "привет мир"),
        (None, "zzz"),
        ("zz", None),
    ]
    identifier = LanguageIdentifier.fit(
        spark.createDataFrame(labelled, LABELLED_SCHEMA)
    )
    texts = [
        None,
        "",
        "12 !?",
        "same" * 3,
        "мир",
        "мир",
        "1 " * 9 + "привет мир" * 200_000,
    ]
    documents = create_documents_df(spark, texts).selectExpr(
        "*", "'old' score", "5 result"
    )
    rows = (
        identifier.identify(documents)
        .orderBy("doc_id")
        .select("lang_pred", "score", "result")
        .collect()
    )
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "a",
        "ru",
        "ru",
        "ru",
    ]
    assert [row.score for row in rows] == pytest.approx(
        [0, 0, 0, 0.5, 1, 1, 1], abs=1e-3
    )
    assert {row.result for row in rows} == {5}
    assert sorted(
        filter_by_language_confidence(documents, identifier).drop("text").collect()
    ) == [(doc_id, "old", 5) for doc_id in (4, 5, 6)]


def test_rejects_incompressible_texts_regardless_of_confidence(spark, sample):
    documents = spark.read.parquet(f"{sample.folder}/documents.parquet")
    identifier = LanguageIdentifier.fit(documents)
    # Synthetic input: base64-encoded random bytes.
    encoded = base64.b64encode(random.Random(7).randbytes(300)).decode()
    unknown_lang_df = create_documents_df(
        spark,
        [
            "Сегодня на складе пересчитали весь товар.",
            "今天仓库清点了所有的货物。",
            encoded,
        ],
    )
    assert all(
        row.score > 0.5 and row.bits_per_byte > 8
        for row in identifier.identify(unknown_lang_df).collect()
    )
    assert filter_by_language_confidence(unknown_lang_df, identifier).isEmpty()
    assert (
        filter_by_language_confidence(documents, identifier).count()
        == documents.count()
    )
    out_of_domain_text = "The committee reviewed the proposal yesterday and decided that further work would be required."
    assert (
        filter_by_language_confidence(
            create_documents_df(spark, [out_of_domain_text]), identifier
        ).count()
        == 1
    )


def test_bits_per_byte_uses_code_length_of_predicted_language(spark):
    training = {"a": "abab cab", "b": "déd bed"}
    identifier = LanguageIdentifier.fit(
        spark.createDataFrame(training.items(), LABELLED_SCHEMA)
    )
    rows = (
        identifier.identify(create_documents_df(spark, ["cab ab", "bédé", None, "12"]))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        expected_code_length([training["a"]], "cab ab", 3) / 6,
        expected_code_length([training["b"]], "bédé", 3) / 6,
        None,
        None,
    ]
    assert [row.bits_per_byte for row in rows] == pytest.approx(expected)


def test_training_sample_is_capped_per_language(spark):
    labelled = [("many", f"{letter}x") for letter in "abcdefgh"] + [("few", "z")]
    identifier = LanguageIdentifier.fit(
        spark.createDataFrame(labelled, LABELLED_SCHEMA), order=0, texts_per_language=3
    )
    assert {
        lang: len(model.symbols[0].keys) - 1
        for lang, model in identifier.matchers.items()
    } == {"few": 1, "many": 4}


def test_predicts_undetermined_without_training_data(spark):
    identifier = LanguageIdentifier.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identifier.identify(create_documents_df(spark, ["word"])).collect() == [
        (0, "word", "und", 0, None)
    ]
    assert identifier.identify(create_documents_df(spark, [])).collect() == []


def test_languages_query_is_accurate_on_held_out_documents(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    rows = index_by_id(queries.languages(spark, sample.folder))
    assert {doc_id: row.held_out for doc_id, row in rows.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == labels[doc_id]
                for doc_id, row in rows.items()
                if row.held_out
            ]
        )
        > 0.95
    )
    assert all(0 <= row.score <= 1 for row in rows.values())
