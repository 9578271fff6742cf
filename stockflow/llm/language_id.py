"""Language identification using prediction by partial matching (PPM): pick the model that compresses a text best.

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed. Every longer context adds an escape cost, using method C of Moffat, "Implementing the PPM data
compression scheme" (1990), and excludes the bytes it would have predicted. The models are static, so
the cost of every byte and escape is precomputed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.arrays import factorize, segment_sums
from stockflow.llm.frames import with_struct_fields
from stockflow.llm.shipping import prepare_workers
from stockflow.llm.tallies import compute_partial_counts
from stockflow.llm.texts import CHUNK_BYTES, Texts, slice_text_column
from stockflow.operators.keys import top_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Above this rate, the encoding is larger than the raw text. Out-of-domain prose can come close to it.
MAX_BITS_PER_BYTE = 8.0


class _Costs(NamedTuple):
    """A lookup table from sorted keys to code lengths in bits. The last key is a sentinel that never matches."""

    keys: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, probs: np.ndarray) -> "_Costs":
        """Build the table from the probability of each key."""
        return cls(
            np.append(keys, np.iinfo(np.int64).max), np.append(-np.log2(probs), 0)
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each key is present, and its code length in bits (zero if missing)."""
        indices = np.searchsorted(self.keys, keys)
        is_known = self.keys[indices] == keys
        return is_known, self.bits[indices] * is_known


@dataclass(frozen=True)
class PartialMatcher:
    """The PPM context tree of one language, stored by depth starting from the empty context."""

    symbols: list[_Costs]
    escapes: list[_Costs]

    @classmethod
    def fit(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> "PartialMatcher":
        """Fit the model from the counts of distinct n-grams, encoded as by `Texts.grams`."""
        symbols, escapes = [], []
        # The empty context backs off to a uniform distribution over all bytes.
        backoff_keys = np.arange(256)
        backoff_probs = np.full(256, 1 / 256)
        for depth in range(order + 1):
            keys, key_idx = np.unique(
                ngrams % (1 << 8 * (depth + 1)), return_inverse=True
            )
            key_counts = np.bincount(key_idx, counts)
            contexts, context_idx, distinct_counts = np.unique(
                keys >> 8, return_inverse=True, return_counts=True
            )
            context_totals = np.bincount(context_idx, key_counts) + distinct_counts
            # The excluded probability mass does not depend on the next byte, so it can be included in the escape cost.
            suffix_idx = np.searchsorted(backoff_keys, keys % (1 << 8 * max(depth, 1)))
            excluded_mass = np.bincount(context_idx, backoff_probs[suffix_idx])
            backoff_keys = keys
            backoff_probs = key_counts / context_totals[context_idx]
            symbols.append(_Costs.of(keys, backoff_probs))
            escapes.append(
                _Costs.of(
                    contexts, distinct_counts / context_totals / (1 - excluded_mass)
                )
            )
        return cls(symbols, escapes)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        lengths = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth in reversed(range(len(self.symbols))):
            keys = ngrams[pending] % (1 << 8 * (depth + 1))
            is_known, bits = self.symbols[depth].look_up(keys)
            lengths[pending] += bits
            pending = pending[~is_known]
            lengths[pending] += self.escapes[depth].look_up(keys[~is_known] >> 8)[1]
        lengths[pending] += 8
        return lengths


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one `PartialMatcher` per language, sorted by language name."""

    order: int
    matchers: dict[str, PartialMatcher]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        order: int = 3,
        texts_per_language: int = 1000,
        max_ngrams: int = 1_000_000,
    ) -> "LanguageIdentifier":
        """Train on the `text` and `lang` columns only, skipping rows where either is null.

        Up to `texts_per_language` distinct full texts are sampled per language by hash. The model keeps the
        sample's `max_ngrams` most frequent n-grams, which bounds the broadcast size.
        """
        if not 0 <= order <= 6:
            raise ValueError("contexts have up to 6 bytes")
        training_df = labelled_df.where(
            F.col("lang").isNotNull() & (F.col("text") != "")
        )
        training_df = training_df.select(
            "lang", "text", (F.xxhash64("text") / 2.0**64 + 0.5).alias("lot")
        )
        text_counts = dict(
            training_df.groupBy("lang")
            .agg(F.approx_count_distinct("lot"))
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(text_counts) > MAX_LANGUAGES:
            raise ValueError(f"there are over {MAX_LANGUAGES} different values in lang")
        if not text_counts:
            return cls(order, {})

        # Prefilter to slightly more texts than the sample needs, however many a language has.
        languages = list(text_counts)
        fractions = [
            (1.25 * texts_per_language + 50) / count for count in text_counts.values()
        ]
        training_df = training_df.withColumn(
            "label", (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
        )
        candidates = training_df.where(
            F.col("lot") <= F.get(F.lit(fractions), "label")
        ).distinct()
        sample = top_per_key(
            candidates, ["label"], ["lot"], texts_per_language, "place"
        )
        counts_df = compute_partial_counts(
            sample, lambda texts: (texts.grams(order), texts.bounds)
        )
        counts_df = counts_df.groupBy("label", "key").agg(F.sum("count").alias("count"))
        top_ngrams = (
            counts_df.orderBy(F.desc("count"), "label", "key")
            .limit(max_ngrams)
            .toArrow()
        )
        labels, ngrams, counts = (column.to_numpy() for column in top_ngrams.columns)
        matchers = [
            PartialMatcher.fit(ngrams[labels == i], counts[labels == i], order)
            for i in range(len(languages))
        ]
        return cls(order, dict(zip(languages, matchers)))

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return the total code length in bits of each text, with one column per language."""
        ngrams, ngram_idx = factorize(texts.grams(self.order))
        # Lookups are much faster with sorted keys.
        ngrams, inverse = np.unique(ngrams, return_inverse=True)
        lengths = (
            matcher.code_lengths(ngrams)[inverse] for matcher in self.matchers.values()
        )
        return np.column_stack(
            [
                segment_sums(ngram_bits[ngram_idx], texts.bounds)
                for ngram_bits in lengths
            ]
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` and `bits_per_byte` columns, computed from `text` only.

        The score is the posterior probability of the predicted language, with a uniform prior over the trained
        languages. A text in an unseen language gets the closest trained one, often with a high score, so it
        can only be detected by its code length. Ties go to the language whose name sorts first.

        Texts that are null or contain no letters get `und`, 0 and null, as do all texts if the model has no
        languages. Rows are scored independently, including duplicates, and there is no shuffle. Other columns
        pass through unless an output column has the same name. Empty input gives empty output. Task memory
        is proportional to the task's longest text.
        """

        @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in slice_text_column(texts, 4 * CHUNK_BYTES):
                    yield self._verdicts(texts[chunk])

        prepare_workers(documents.sparkSession)
        return with_struct_fields(
            documents,
            predict_language(F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))),
        )

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        labels, (scores, bits_per_byte) = np.full(
            len(texts), len(self.matchers)
        ), np.zeros((2, len(texts)))
        if self.matchers:
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            contents = Texts.of(texts)
            bits = self.code_lengths(contents)[is_valid]
            labels[is_valid] = bits.argmin(axis=1)
            scores[is_valid] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(
                axis=1
            )
            bits_per_byte[is_valid] = bits.min(axis=1) / contents.lengths[is_valid]
        fields = {
            "lang_pred": pa.array([*self.matchers, UNDETERMINED]).take(labels),
            "score": scores,
            "bits_per_byte": pa.array(bits_per_byte, mask=labels == len(self.matchers)),
        }
        return pa.record_batch(fields).to_struct_array()


def filter_by_language_confidence(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.5,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Return the rows, unchanged, that score above `min_score` and encode within `max_bits_per_byte`.

    The first check rejects undetermined or ambiguous texts; the second rejects unseen scripts and encoded data.
    """
    predictions = identifier.identify(
        documents.select(F.struct("*").alias("row"), "text")
    )
    return predictions.where(
        (F.col("score") > min_score) & (F.col("bits_per_byte") <= max_bits_per_byte)
    ).select("row.*")
