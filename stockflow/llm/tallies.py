"""Count key frequencies across a corpus and sum lookup table values for each text.

A key is a 64-bit integer identifying a word or byte n-gram. Lookup tables grow with the corpus, so
only a bounded number of the most frequent keys is broadcast, and the rest are resolved with a join.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.llm.arrays import lengths_to_bounds, segment_sums, to_list_array
from stockflow.llm.frames import settle
from stockflow.llm.shipping import prepare_workers
from stockflow.llm.texts import CHUNK_BYTES, Texts, rebatch_by_text_size

type KeysOf = Callable[[Texts], tuple[np.ndarray, np.ndarray]]
"""A function that returns the keys of a batch of texts and their per-text bounds."""

# At 24 bytes per key, the broadcast part of a lookup table stays under 13 MB.
MAX_BROADCAST_KEYS = 500_000


def compute_partial_counts(texts_df: DataFrame, extract_keys: KeysOf) -> DataFrame:
    """Return per-batch (label, key, count) rows for the caller to sum. Expects `text` and an integer `label`."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 8 * CHUNK_BYTES):
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                chunks = rebatch_by_text_size([batch.filter(labels == label)])
                keys = pa.chunked_array(
                    [extract_keys(Texts.of(chunk["text"]))[0] for chunk in chunks]
                )
                distinct_keys, counts = keys.value_counts().flatten()
                yield pa.record_batch(
                    {
                        "label": np.full(len(counts), label),
                        "key": distinct_keys,
                        "count": counts,
                    }
                )

    prepare_workers(texts_df.sparkSession)
    return texts_df.select("text", F.col("label").cast("int")).mapInArrow(
        count_keys, "label int, key long, count long"
    )


def sum_lookup_values(
    texts_df: DataFrame,
    extract_keys: KeysOf,
    lookup_df: DataFrame,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace `text` with `n_keys`, `n_found` (keys matched in `lookup_df`) and `total` (the sum of their values).

    `lookup_df` must have one row per `key`, with its corpus `count` and its `value`.
    """
    prepare_workers(texts_df.sparkSession)
    top_entries = (
        _select_most_frequent(lookup_df, broadcast_keys)
        .select("key", "value")
        .toArrow()
    )
    broadcast_lookup = texts_df.sparkSession.sparkContext.broadcast(
        (top_entries["key"].to_numpy(), top_entries["value"].to_numpy())
    )

    def apply_broadcast_lookup(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_index = pd.Index(broadcast_lookup.value[0])
        values = np.append(broadcast_lookup.value[1], 0.0)
        for batch in rebatch_by_text_size(batches):
            keys, bounds = extract_keys(Texts.of(batch["text"]))
            value_indices = key_index.get_indexer(keys)
            rare_indices = np.flatnonzero(value_indices < 0)
            n_rare = np.diff(np.searchsorted(rare_indices, bounds))
            added_columns = [
                np.diff(bounds),
                np.diff(bounds) - n_rare,
                segment_sums(values[value_indices], bounds),
            ]
            columns = [
                *batch.drop_columns("text").columns,
                *added_columns,
                to_list_array(keys[rare_indices], lengths_to_bounds(n_rare)),
            ]
            yield pa.record_batch(columns, schema.names)

    added_fields = StructType.fromDDL(
        "n_keys long, n_found long, total double, rare array<long>"
    )
    schema = StructType([*texts_df.drop("text").schema, *added_fields])
    partial_totals_df = settle(
        texts_df.mapInArrow(apply_broadcast_lookup, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_matches_df = partial_totals_df.select(
        "row", F.explode("rare").alias("key")
    ).join(lookup_df, "key")
    rare_totals_df = rare_matches_df.groupBy("row").agg(
        F.count("*").alias("more_found"), F.sum("value").alias("more")
    )
    return partial_totals_df.join(rare_totals_df, "row", "left").select(
        *texts_df.drop("text").columns,
        "n_keys",
        (F.col("n_found") + F.coalesce("more_found", F.lit(0))).alias("n_found"),
        (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
    )


def _select_most_frequent(lookup_df: DataFrame, limit: int) -> DataFrame:
    """Select at most `limit` rows with the highest counts, using a histogram with four buckets per power of two."""
    bucket_expr = F.floor(4 * F.log2("count"))
    for bucket, bucket_size in sorted(
        lookup_df.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        limit -= bucket_size
        if limit < 0:
            return lookup_df.where(bucket_expr > bucket)
    return lookup_df
