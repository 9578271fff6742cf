import random
from pathlib import Path

import pytest

import corpus_pipeline
from stockflow.scratch import get_shared_root
from tests.llm.support import index_by_id, create_documents_df, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def iter_stage_outputs(spark, docs, output_dir):
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        yield docs


def test_stages_filter_deduplicate_and_pack_while_preserving_clean_documents(
    spark, tmp_path
):
    rng = random.Random(13)
    original, passage, clean_text, suffix, prefix, long_text = (
        generate_text(rng, num_words) for num_words in (300, 51, 80, 40, 40, 150_000)
    )
    texts = {
        1: original,
        2: original,
        3: original + " more",
        4: f"é{passage}ü{suffix}",
        5: f"{prefix}©{passage}ö",
    }
    texts |= {
        6: passage,
        7: clean_text,
        8: None,
        9: "",
        10: "1234 !",
        11: long_text,
        None: "w1 w2",
    }
    rows = [
        (doc_id, text, None if doc_id == 7 else "en", None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    docs = spark.createDataFrame([*rows, rows[6]], DOCUMENT_SCHEMA).selectExpr(
        "*", "1 score", "2 kept", "3 spans", "4 row"
    )
    *stage_dfs, packed_df = iter_stage_outputs(spark, docs, tmp_path)

    assert [df.dtypes for df in stage_dfs] == [docs.dtypes] * 3
    assert [row.doc_id for row in stage_dfs[0].orderBy("doc_id").collect()] == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        11,
    ]
    assert set(index_by_id(stage_dfs[1])) == {1, 4, 5, 6, 7, 11}
    expected = {
        1: original,
        4: f"éü{suffix}",
        5: f"{prefix}©ö",
        7: clean_text,
        11: long_text,
    }
    actual = {
        doc_id: (row.text, *row[4:])
        for doc_id, row in index_by_id(stage_dfs[2]).items()
    }
    assert actual == {
        doc_id: (text, len(text), 1, 2, 3, 4) for doc_id, text in expected.items()
    }
    assert {row.doc_id for row in packed_df.collect()} == set(expected)
    assert packed_df.where(
        "length(ids) != 4 * length OR offset + length > 2048"
    ).isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert [
        docs.count()
        for docs in iter_stage_outputs(
            spark, spark.createDataFrame([], DOCUMENT_SCHEMA), tmp_path
        )
    ] == [0] * 4


def test_packs_most_sample_documents_into_full_sequences(spark, sample):
    packed_df = corpus_pipeline.run(spark, sample.folder)
    num_documents, num_sequences, num_tokens = packed_df.selectExpr(
        "count(DISTINCT doc_id)", "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert (
        0.75
        < num_documents
        / spark.read.parquet(f"{sample.folder}/documents.parquet").count()
        < 0.95
    )
    assert num_tokens / num_sequences == pytest.approx(2048, 0.01)


def test_stage_leaves_only_its_results_in_shared_scratch_dir(spark):
    shared_root = Path(get_shared_root(spark).removeprefix("file:"))
    existing_paths = set(shared_root.glob("stockflow-rows-*"))
    result = corpus_pipeline.cut_repeated_passages(
        spark, create_documents_df(spark, ["a" * 300, "b"]), ""
    )
    assert result.collect() == [(1, "b")]
    assert len(set(shared_root.glob("stockflow-rows-*")) - existing_paths) == 1
