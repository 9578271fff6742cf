import hashlib
import random
from collections import defaultdict
from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockflow.llm import queries
from stockflow.llm.repeat_groups import find_repeat_groups
from stockflow.llm.suffix_array import SENTINEL_STEP, SuffixArray, scan_lcp_intervals
from stockflow.llm.suffix_dedup import remove_repeated_bytes
from stockflow.llm.texts import Texts
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    MANY_EXAMPLES,
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_text,
    mark_repeated_windows,
    find_marked_spans,
    read_table_rows,
)


def brute_force_dedup(texts, min_length):
    encoded_texts = [(text or "").encode() for text in texts]
    return [
        (
            len(content),
            sum(mask),
            find_marked_spans(mask),
            bytes(byte for byte, is_repeated in zip(content, mask) if not is_repeated),
        )
        for content, mask in zip(
            encoded_texts, mark_repeated_windows(encoded_texts, min_length)
        )
    ]


def assert_matches_brute_force(spark, texts, min_length, **options):
    rows = (
        remove_repeated_bytes(create_documents_df(spark, texts), min_length, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.n_bytes, row.n_removed, row.spans, row.kept_bytes) for row in rows
    ] == brute_force_dedup(texts, min_length)


def maximal_repeats(texts, min_length):
    """Map each maximal repeat to its occurrences, treating every document boundary as a unique character."""
    occurrences = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((doc_id, start))
    return {
        substring: positions
        for substring, positions in occurrences.items()
        if len({texts[doc_id][:start][-1:] or doc_id for doc_id, start in positions})
        > 1
        and len(
            {
                texts[doc_id][start + len(substring) :][:1] or doc_id
                for doc_id, start in positions
            }
        )
        > 1
    }


@MANY_EXAMPLES
@given(
    st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=5), st.integers(1, 5)
)
def test_lcp_interval_scan_finds_all_maximal_repeats_and_occurrences(texts, min_length):
    suffix_array = SuffixArray.of(Texts.of(pa.array(texts)), min_length)
    positions = list(zip(suffix_array.text.tolist(), suffix_array.offset.tolist()))
    actual = [
        (
            texts[positions[start][0]][positions[start][1] :][:length],
            set(positions[start:end]),
        )
        for length, start, end in suffix_array.maximal_repeats()
    ]
    assert sorted(actual) == sorted(maximal_repeats(texts, min_length).items())


@MANY_EXAMPLES
@given(
    st.lists(st.tuples(st.integers(0, 4), st.booleans()), max_size=60),
    st.integers(1, 20),
)
def test_blockwise_scan_matches_full_scan_with_bounded_carryover(
    lcp_entries, block_size
):
    steps = [
        SENTINEL_STEP,
        *((i, *entry) for i, entry in enumerate([*lcp_entries, (0, False)])),
    ]
    intervals, carryover_steps = [], []
    for block in batched(steps, block_size):
        pending_steps = []
        intervals += scan_lcp_intervals(block, pending_steps)
        assert len(pending_steps) < 2 * len({depth for _, depth, _ in block})
        carryover_steps += pending_steps
    assert sorted([*intervals, *scan_lcp_intervals(carryover_steps, [])]) == sorted(
        scan_lcp_intervals(steps, [])
    )


@pytest.mark.parametrize(
    ("length", "letters", "crowd"),
    [(1, "abcdefgh", 99), (6, "abcé ", 999), (12, "ab", 3)],
)
def test_dedup_matches_brute_force_on_small_alphabets(
    spark, distributed, length, letters, crowd
):
    rng = random.Random(length)
    texts = ["".join(rng.choices(letters, k=rng.randrange(70))) for _ in range(50)]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, length, crowd=crowd)


@pytest.mark.parametrize("crowd", [2, 2000])
def test_dedup_handles_repeats_near_min_length_and_periodic_and_long_texts(
    spark, crowd
):
    rng = random.Random(3)
    passages = [generate_text(rng, 200)[:size] for size in (399, 400, 401, 1000)]
    texts = [
        f"{generate_text(rng, i)}{delimiter}{passage}{delimiter}"
        for passage in passages
        for i, delimiter in enumerate("<>|#%")
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "z" * 5000,
        "ab" * 201,
        generate_text(rng, 30) * 4,
        passages[1][:200],
        passages[1][200:],
    ]
    long_text = generate_text(rng, 30_000)
    texts += [long_text + passages[3], long_text[130_700:131_500]]
    assert_matches_brute_force(spark, texts, 400, crowd=crowd)


@pytest.mark.parametrize("block", [7, 2000])
def test_repeat_groups_list_all_occurrences_and_cover_removed_spans(
    spark, distributed, block
):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc", k=150)) for _ in range(20)]
    texts += [texts[0], "ab" * 40, texts[0]]
    texts += [
        f"{rng.choice('xyz')}a common passage{''.join(rng.choices('de', k=8))}"
        for _ in range(150)
    ]
    groups = defaultdict(list)
    coverage_masks = [[False] * len(text) for text in texts]
    for row in find_repeat_groups(
        create_documents_df(spark, texts), length=8, block=block
    ).collect():
        groups[row.repeat_id, texts[row.doc_id][row.start :][: row.length]].append(
            (row.doc_id, row.start)
        )
        coverage_masks[row.doc_id][row.start : row.start + row.length] = [
            True
        ] * row.length
    assert coverage_masks == mark_repeated_windows(texts, 8)
    assert (
        len({repeat_id for repeat_id, _ in groups})
        == len({substring for _, substring in groups})
        == len(groups)
    )
    assert {
        substring: sorted(positions) for (_, substring), positions in groups.items()
    } == {
        substring: sorted(positions)
        for substring, positions in maximal_repeats(texts, 8).items()
    }


def test_whole_characters_option_preserves_partially_repeated_characters(spark):
    documents_df = create_documents_df(spark, ["Ã shared é", "Ń shared è"])
    assert {
        row.kept_bytes for row in remove_repeated_bytes(documents_df, 6).collect()
    } == {b"\xc3\xa9", b"\xc5\xa8"}
    rows = remove_repeated_bytes(documents_df, 6, whole_characters=True).collect()
    assert {row.kept_bytes.decode() for row in rows} == {"Ãé", "Ńè"}


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    input_rows = [
        (1, "abc"),
        (1, "abc"),
        (1, "def"),
        (None, "ghx"),
        (None, "ygh"),
        (2, None),
    ]
    documents_df = spark.createDataFrame(input_rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "7 covered", "8 text_key", "'old' spans"
    )
    result_df = remove_repeated_bytes(documents_df, length=2)
    assert result_df.columns == [
        "doc_id",
        "text",
        "covered",
        "text_key",
        "n_bytes",
        "n_removed",
        "spans",
        "kept_bytes",
    ]
    actual = sorted(
        (row.text or "", row.covered, row.kept_bytes) for row in result_df.collect()
    )
    assert actual == [
        ("", 7, b""),
        *[("abc", 7, b"")] * 2,
        ("def", 7, b"def"),
        ("ghx", 7, b"x"),
        ("ygh", 7, b"y"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []
    assert find_repeat_groups(create_documents_df(spark, [])).collect() == []


def test_repeated_bytes_query_uses_byte_threshold_and_reports_input_size(
    spark, tmp_path
):
    passage_a, passage_b = (
        " ".join(f"{letter}{number:03}" for number in range(80)) for letter in "ab"
    )
    texts = [f"<{passage_a}>", f"[{passage_a}]", f"<{passage_b}.>", f"[{passage_b}.]"]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.repeated_bytes(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.n_bytes, row.n_removed) for row in rows] == [
        (401, 0),
        (401, 0),
        (402, 400),
        (402, 400),
    ]


def test_repeated_bytes_query_matches_brute_force_on_sample(spark, sample):
    documents = read_table_rows(sample, "documents")
    results = brute_force_dedup([row["text"] for row in documents], 400)
    expected = {
        row["doc_id"]: (
            row["doc_id"],
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (n_bytes, n_removed, spans, kept_bytes) in zip(documents, results)
    }
    assert index_by_id(queries.repeated_bytes(spark, sample.folder)) == expected
