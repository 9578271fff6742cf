"""Score texts with byte-level context-tree weighting (CTW).

Each byte is decomposed into eight binary decisions. Each decision, conditioned on the earlier bits of its
byte, has a tree that branches on the preceding bytes. A node averages its Krichevsky-Trofimov (KT) estimate
with the product of its children's weighted probabilities, giving a mixture over all depths. See Willems,
Shtarkov and Tjalkens, "The context-tree weighting method: basic properties" (1995).

The weights depend only on counts, which Spark can aggregate. Nodes with at least two bytes of context
are partitioned into up to 65,536 subtrees that are weighted independently. Only the top two levels,
which have a fixed size, are computed on the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.arrays import factorize
from stockflow.llm.frames import map_groups, prepare_scoring_input, settle
from stockflow.llm.tallies import (
    MAX_BROADCAST_KEYS,
    sum_lookup_values,
    compute_partial_counts,
)
from stockflow.llm.texts import Texts

_NODE_SCHEMA = "node long, zeros double, ones double, log_weighted double"
_NODE_SUM_COLUMNS = ("zeros", "ones", "log_weighted")


def context_tree_scores(
    documents: DataFrame,
    held_out: Column,
    depth: int = 4,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on all texts that are not `held_out`, then score every text with the frozen tree.

    Each text is modeled as its ASCII-lowercased UTF-8 bytes plus an end marker. Returns the columns of
    `prepare_scoring_input` except `text`, plus `n_bytes` (including the marker), `score` (log10 probability)
    and `bits_per_byte`. `depth` is the maximum context length, from 2 to 4 bytes, so a subtree has at most
    256 ** (depth - 1) n-grams regardless of corpus size.

    Null text is treated as empty. Each row counts separately in training and scoring, even if it is a duplicate
    or has no id. Other columns are ignored. With no training data, every byte costs eight bits.
    Empty input returns no rows. Task memory is proportional to the longest text.
    """
    if not 2 <= depth <= 4:
        raise ValueError("contexts have 2 to 4 bytes")
    texts = prepare_scoring_input(documents, held_out)
    extract_grams = partial(_extract_ngrams, depth=depth)
    counts = compute_partial_counts(
        texts.withColumn("label", ~F.col("held_out")), extract_grams
    )
    train_count = F.sum(F.col("count") * F.col("label")).alias("learned")
    grams = settle(
        counts.groupBy("key").agg(F.sum("count").alias("count"), train_count)
    )
    grams = grams.withColumn("subtree", F.shiftright("key", 8) % (1 << 16))

    subtree_stats = map_groups(
        grams, "subtree", partial(_summarize_subtrees, depth=depth), _NODE_SCHEMA
    )
    top = _Top.of(
        subtree_stats.groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in _NODE_SUM_COLUMNS))
        .toArrow()
    )
    lookup = map_groups(
        grams,
        "subtree",
        partial(_predict_log_probs, depth=depth, top=top),
        "key long, count long, value double",
    )
    return sum_lookup_values(
        texts, extract_grams, settle(lookup), broadcast_keys
    ).select(
        *texts.drop("text").columns,
        F.col("n_keys").alias("n_bytes"),
        F.col("total").alias("score"),
        (-F.col("total") / math.log10(2) / F.col("n_keys")).alias("bits_per_byte"),
    )


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree depth. A node id packs the context in its high bytes and the decision in its low byte."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    """Log of the weighted probability of all bits observed at each node."""
    trust: np.ndarray
    """Mixture weight: the fraction of that probability contributed by the node's own KT estimate."""

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None,
    ) -> "_Level":
        """Build a level by mixing each node's KT estimate with its children's product. `log_children` is None for leaves."""
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_sum = np.logaddexp(log_kt, log_children)
        return cls(nodes, zeros, ones, log_sum - math.log(2), np.exp(log_kt - log_sum))

    def parents(self, depth: int) -> tuple["_Level", np.ndarray]:
        """Return the parent level, whose contexts have `depth` bytes, and the index of each node's parent in it."""
        nodes, parent_indices = factorize(self.nodes % (1 << 8 * (depth + 1)))
        return (
            _Level.of(
                nodes,
                *(
                    np.bincount(parent_indices, getattr(self, name))
                    for name in _NODE_SUM_COLUMNS
                ),
            ),
            parent_indices,
        )

    def blend(
        self, indices: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's KT estimate with the prediction from deeper nodes."""
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        weights = self.trust[indices]
        return (
            weights * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weights) * child_probs
        )


@dataclass(frozen=True)
class _Top:
    """The top two tree levels (one-byte and empty contexts), stored densely and indexed by node id."""

    branches: _Level
    roots: _Level

    @classmethod
    def of(cls, child_stats: pa.Table) -> "_Top":
        """Build both levels from the summed child statistics of each node with one byte of context."""
        nodes = child_stats["node"].to_numpy()
        sums = (
            np.bincount(nodes, child_stats[name].to_numpy(), 1 << 16)
            for name in _NODE_SUM_COLUMNS
        )
        branches = _Level.of(np.arange(1 << 16), *sums)
        return cls(branches, branches.parents(0)[0])


def _compute_subtree_weights(
    grams: pa.RecordBatch, depth: int
) -> Iterator[tuple[_Level, np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit position, yield the subtree roots and each n-gram's root node id, bit value and bit probability."""
    keys = grams["key"].to_numpy()
    train_counts = grams["learned"].to_numpy()
    contexts, symbols = keys >> 8, keys % 256
    for bit_index in range(8):
        bits = symbols >> (7 - bit_index) & 1
        nodes, indices = factorize(contexts << 8 | (256 | symbols) >> (8 - bit_index))
        level = _Level.of(
            nodes,
            np.bincount(indices, train_counts * (1 - bits)),
            np.bincount(indices, train_counts * bits),
            None,
        )
        probs = level.blend(indices, bits, 0.0)
        for parent_depth in range(depth - 1, 1, -1):
            level, parent_indices = level.parents(parent_depth)
            indices = parent_indices[indices]
            probs = level.blend(indices, bits, probs)
        yield level, level.nodes[indices], bits, probs


def _summarize_subtrees(
    grams: pa.RecordBatch, _subtrees: np.ndarray, depth: int
) -> Iterator[pa.RecordBatch]:
    for level, *_ in _compute_subtree_weights(grams, depth):
        yield pa.record_batch(
            {
                "node": level.nodes % (1 << 16),
                **{name: getattr(level, name) for name in _NODE_SUM_COLUMNS},
            }
        )


def _predict_log_probs(
    grams: pa.RecordBatch, _subtrees: np.ndarray, depth: int, top: _Top
) -> Iterator[pa.RecordBatch]:
    log_probs = sum(
        np.log10(
            top.roots.blend(
                nodes % 256, bits, top.branches.blend(nodes % (1 << 16), bits, probs)
            )
        )
        for _, nodes, bits, probs in _compute_subtree_weights(grams, depth)
    )
    yield grams.select(["key", "count"]).append_column("value", pa.array(log_probs))


def _extract_ngrams(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    terminated = texts.lowered().ended()
    return terminated.grams(depth), terminated.bounds


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, indices = factorize(values)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[indices]
