"""Unigram language model with add-one (Laplace) smoothing, used as the baseline for other language models."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.frames import prepare_scoring_input, settle
from stockflow.llm.tallies import (
    MAX_BROADCAST_KEYS,
    sum_lookup_values,
    compute_partial_counts,
)
from stockflow.llm.texts import Texts

_END_TOKEN = 0


def unigram_scores(
    documents: DataFrame, held_out: Column, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Score every text with a unigram model trained on the texts that are not `held_out`.

    Tokens are the 64-bit hashes of the ASCII-lowercased words, followed by one end token. Returns the
    columns of `prepare_scoring_input` except `text`, plus `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens` and `base_score`, the sum of log10((count + 1) / (train_tokens + vocab_size + 1)).
    Edge-case rows are handled as in `context_tree_scores`.
    """
    texts_df = prepare_scoring_input(documents, held_out)
    train_df = texts_df.where(~F.col("held_out")).withColumn("label", F.lit(0))
    counts_df = (
        compute_partial_counts(train_df, _tokens)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    lookup_df = settle(counts_df).withColumn("value", F.log10(F.col("count") + 1))
    train_tokens, vocab_size = lookup_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    return sum_lookup_values(texts_df, _tokens, lookup_df, broadcast_keys).select(
        *texts_df.drop("text").columns,
        F.col("n_keys").alias("n_tokens"),
        F.col("n_found").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("total") - F.col("n_keys") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.lowered().words()
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))
