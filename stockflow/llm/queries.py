"""Queries that run each corpus operator on a full table in a folder, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.anchor_dedup import remove_repeated_words
from stockflow.llm.bpe import BytePairCodec
from stockflow.llm.context_tree import context_tree_scores
from stockflow.llm.dimension_scan import find_nearest_vectors
from stockflow.llm.hamming_search import find_nearest_codes, compute_sign_codes
from stockflow.llm.language_id import LanguageIdentifier
from stockflow.llm.near_dedup import find_near_duplicate_groups
from stockflow.llm.packing import pack, tokenize_and_split
from stockflow.llm.page_archive import archive_pages, read_archived_pages
from stockflow.llm.suffix_dedup import remove_repeated_bytes
from stockflow.llm.unigrams import unigram_scores
from stockflow.operators.keys import join_null_safe
from stockflow.scratch import create_scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated spans of at least 35 words and summarize each cleaned document."""
    cleaned = remove_repeated_words(
        _read_table(spark, folder, "documents").select("doc_id", "text"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        _read_table(spark, folder, "documents"), threshold=0.85, shingle_words=5
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with context tree and unigram models, holding out one of seven folds."""
    documents = _read_table(spark, folder, "documents")
    held_out = _is_held_out(folds=7)
    join_keys = ["doc_id", "text_key"]
    tree_scores = (
        context_tree_scores(documents, held_out)
        .drop("held_out")
        .dropDuplicates(join_keys)
    )
    return join_null_safe(
        unigram_scores(documents, held_out), tree_scores, join_keys, "inner"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to new WARC archives and read the records back."""
    archive_folder = create_scratch_folder(spark, "archives")
    archive_pages(
        _read_table(spark, folder, "pages"), archive_folder, min_revisit_bytes=0
    )
    return read_archived_pages(spark, archive_folder)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into 2048-token training sequences and return each piece's placement."""
    pieces = tokenize_and_split(
        _read_table(spark, folder, "documents"),
        BytePairCodec(BYTE_VOCABULARY),
        capacity=2048,
        end_id=0,
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def hamming_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact 10 nearest neighbours of every 20th embedding by Hamming distance between sign codes."""
    codes = compute_sign_codes(_read_table(spark, folder, "embeddings"))
    return find_nearest_codes(codes.where(F.col("vec_id") % 20 == 0), codes, k=10)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the ids and decoded text."""
    codec = BytePairCodec(WORD_VOCABULARY)
    round_trips = _read_table(spark, folder, "documents").select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return round_trips.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated spans of at least 400 bytes and summarize each cleaned document."""
    cleaned = remove_repeated_bytes(
        _read_table(spark, folder, "documents").select("doc_id", "text"), length=400
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def euclidean_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search the index for the 10 nearest neighbours of every 100th embedding by Euclidean distance."""
    embeddings = _read_table(spark, folder, "embeddings")
    return find_nearest_vectors(
        embeddings.where(F.col("vec_id") % 100 == 0), embeddings, k=10
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of three of four folds."""
    documents = _read_table(spark, folder, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    identifier = LanguageIdentifier.fit(documents.where(~F.col("held_out")))
    return identifier.identify(documents).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_held_out(folds: int) -> Column:
    """Flag documents in the held-out fold. Hashing `doc_id` keeps the split stable as the corpus grows."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
