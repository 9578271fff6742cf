import hashlib
import json
import os
import random
from functools import cache
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockflow.llm import queries
from stockflow.llm.arrays import lengths_to_bounds, to_list_array
from stockflow.llm.bpe import BytePairCodec
from stockflow.llm.merge_tree import MergeRules
from stockflow.llm.texts import Texts
from tests.llm.support import (
    MANY_EXAMPLES,
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    read_table_rows,
)

VOCABULARIES = [queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY]
FRAGMENTS = [" ", "  ", "\n", "\u00a0", "\x85", "\x1c"]
FRAGMENTS += ["'s", "'LL", "İ", "ΑΣ", "e\u0301", "<|endoftext|>", "<", "12", "ab"]


@cache
def codec_and_library(name):
    return BytePairCodec(name), Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def assert_matches_reference_tokenizer(name, texts):
    codec, reference = codec_and_library(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = to_list_array(*codec.encode_texts(Texts.of(pa.array(texts))))
    assert ids.to_pylist() == expected
    assert codec.decode_lists(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("count", [5, 3000])
def test_merges_leftmost_lowest_rank_pair_first(count):
    rules = [
        (0, 0, 2),
        (1, 0, 3),
        (2, 2, 4),
        (2, 1, 5),
        (3, 3, 6),
        (1, 5, 7),
        (4, 0, 8),
    ]
    rng = random.Random(count)
    words = [rng.choices((0, 0, 1), k=rng.randint(1, 40)) for _ in range(count)]
    merged = MergeRules(rules).apply(
        np.concatenate(words),
        lengths_to_bounds(np.array([len(word) for word in words])),
    )
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    for word in words:
        while pairs := [
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(word, word[1:]))
            if pair in ranks
        ]:
            rank, pos = min(pairs)
            word[pos : pos + 2] = [rules[rank][2]]
    assert to_list_array(*merged).to_pylist() == words


@pytest.mark.parametrize("name", VOCABULARIES)
@MANY_EXAMPLES
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_matches_reference_tokenizer_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_matches_reference_tokenizer_on_low_code_points_and_long_words(name):
    rng = random.Random(8)
    texts = [
        f"a{chr(code_point)}b  {chr(code_point) * 2} 1{chr(code_point)}.{chr(code_point)} "
        for code_point in range(0x3100)
    ]
    assert_matches_reference_tokenizer(
        name,
        [
            *texts,
            "a" * 50_001,
            "".join(rng.choices("etaoin", k=50_000)),
            " " * 9000 + "x",
        ],
    )


def test_plain_latin_words_skip_python_regex_fallback(monkeypatch):
    splitter = codec_and_library(queries.BYTE_VOCABULARY)[0]._splitter
    pattern_spy = Mock(wraps=splitter._pattern)
    monkeypatch.setattr(splitter, "_pattern", pattern_spy)
    assert_matches_reference_tokenizer(
        queries.BYTE_VOCABULARY,
        ["Señor Weiß paid 12.50,\n\n  twice (2×): ½ off, it's said. "],
    )
    assert [call.args for call in pattern_spy.findall.call_args_list] == [(" it's",)]


def test_splitter_matches_regex_on_all_character_class_combinations():
    splitter = codec_and_library(queries.BYTE_VOCABULARY)[0]._splitter
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("sñ1².× \n'\u00a0", repeat=size)
    ]
    assert to_list_array(*splitter.words(pa.array(texts))).to_pylist() == list(
        map(splitter._pattern.findall, texts)
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(name):
    codec, reference = codec_and_library(name)
    id_lists = [[158, 99_999, 64, 172, 253], [], list(range(100, 256))]
    decoded = codec.decode_lists(
        pa.array([*id_lists, None, [None, -1]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [
        *reference.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(codec_and_library(queries.WORD_VOCABULARY)[1].to_str())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        BytePairCodec("other.json", str(tmp_path))


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2])
def test_column_round_trip_preserves_edge_case_texts(spark, texts):
    codec = codec_and_library(queries.BYTE_VOCABULARY)[0]
    documents = create_documents_df(spark, texts).selectExpr("*", "1 ids")
    rows = documents.select("ids", codec.decode(codec.encode("text"))).collect()
    assert rows == [(1, text or "") for text in texts]


def test_replaces_invalid_utf8_input(spark):
    codec = codec_and_library(queries.BYTE_VOCABULARY)[0]
    # Synthetic input with a truncated UTF-8 sequence.
    malformed_df = spark.sql("SELECT string(X'61C3') AS text")
    assert (
        malformed_df.select(codec.decode(codec.encode("text"))).first()[0] == "a\ufffd"
    )


def test_token_round_trip_query_matches_reference_on_sample(spark, sample):
    reference = codec_and_library(queries.WORD_VOCABULARY)[1]
    expected = {}
    for row in read_table_rows(sample, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected[row["doc_id"]] = (row["doc_id"], len(ids), *digests)
    assert index_by_id(queries.token_round_trip(spark, sample.folder)) == expected
