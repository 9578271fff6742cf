"""Pipeline that converts raw documents into packed training sequences. Part of `stockflow.llm`.

Each stage processes the full output of the previous one, and every stage except the last preserves
its input columns, including any extras. Empty input produces empty output at every stage. Task
memory usage is proportional to the longest text in the task.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.bpe import BytePairCodec
from stockflow.llm.language_id import LanguageIdentifier, filter_by_language_confidence
from stockflow.llm.near_dedup import drop_near_duplicates
from stockflow.llm.packing import pack, tokenize_and_split
from stockflow.llm.queries import BYTE_VOCABULARY
from stockflow.llm.suffix_dedup import remove_repeated_bytes
from stockflow.scratch import create_scratch_folder, scratch_scope
from stockflow.session import build_session

SIMILARITY = 0.8
# A lower bound for fifty words of typical prose, but longer than a boilerplate phrase or license line.
PASSAGE_BYTES = 200
SEQUENCE_TOKENS = 2048


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose most likely language, among the labels in `lang`, has a probability above 0.5.

    Drops texts that are null, contain no letters or tie between languages, and all rows if none is labeled.
    Unknown scripts and encoded data are dropped because even the best language model cannot compress them.
    Filtering depends only on the text, so duplicate rows and nulls in other columns are preserved.
    """
    return filter_by_language_confidence(
        docs, LanguageIdentifier.fit(docs), min_score=0.5
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster.

    Drops rows with a null ID and keeps one row per ID. All texts without words are retained.
    """
    return drop_near_duplicates(docs, SIMILARITY, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a duplicated passage from the texts and update `n_chars`.

    Drops documents reduced to whitespace, including long duplicate rows, which match each other in
    full. Documents with nothing removed are returned unchanged, even if their text is null or empty.
    """
    wrapped_df = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    deduped_df = remove_repeated_bytes(wrapped_df, PASSAGE_BYTES, whole_characters=True)
    text = F.col("kept_bytes").cast("string")
    is_unchanged = F.col("n_removed") == 0
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.where(is_unchanged | text.rlike(r"\S"))
    return filtered_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and pack the chunks with their `ids` into sequences."""
    chunks_df = tokenize_and_split(
        docs, BytePairCodec(BYTE_VOCABULARY), SEQUENCE_TOKENS
    )
    return pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in shared scratch storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in PIPELINE_STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(stage_dir, mode="append")
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line or with spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
