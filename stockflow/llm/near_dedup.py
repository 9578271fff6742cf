"""Near-duplicate detection: MinHash LSH candidates, filtered by odd sketches and verified on full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest are compared in two passes, so
a large group of near duplicates costs one comparison per member without losing connectivity:

1. Compare each document with its hub, the best-connected document in any of its buckets. This splits
   each hub's documents into two clusters (the `camp` column): those that match the hub, and the rest.
2. Probe the larger clusters in each document's buckets, and its own cluster if that is unmatched.
   Probing documents (guests) are compared with cluster members (hosts) in tiles of bounded size.
   Sketches are compared first, and shingle sets are joined in only for documents that pass. Each tile
   emits a spanning forest rather than every matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm import arrays
from stockflow.llm.frames import map_groups, settle, settled
from stockflow.llm.odd_sketches import Sketcher, compute_shingle_sets
from stockflow.llm.shipping import prepare_workers
from stockflow.llm.texts import Texts, rebatch_by_text_size
from stockflow.operators.components import find_connected_components
from stockflow.operators.keys import first_per_key

_DOCUMENT_KEY = ["doc_id", "text_key"]
_SKETCH_SCHEMA = "bands array<long>, sketch array<long>"
_TILE_SCHEMA = f"tile long, is_guest boolean, doc_id long, label long, {_SKETCH_SCHEMA}"

# Documents with more shingles than this count as more than one slot when sizing tiles.
_SHINGLES_PER_SLOT = 1000


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_side: int = 512,
) -> DataFrame:
    """Find connected components of documents whose shingle sets have Jaccard similarity >= `threshold`.

    Expects an integer `doc_id` and a `text` column; other columns are ignored. Returns `doc_id`,
    `n_shingles`, `component_id` (the smallest id in the component) and `kept` (true for that id).
    See `compute_shingle_sets` for shingling and `Sketcher` for the false negative rate.

    Texts that are null or have no words never match. Rows with a null id are dropped, and duplicate
    ids resolve to the text with the most shingles. Task memory is proportional to the longest text.
    `tile_side` is the approximate number of documents on each side of a tile and does not affect the
    result. Empty input returns no rows.
    """
    return (
        _SimilarityLinker(Sketcher(threshold), shingle_words, tile_side)
        .groups(documents)
        .drop("text_key")
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_side: int = 512,
) -> DataFrame:
    """Return one full input row per document kept by `find_near_duplicate_groups`, with the same edge cases."""
    kept = (
        _SimilarityLinker(Sketcher(threshold), shingle_words, tile_side)
        .groups(documents)
        .where("kept")
    )
    rows = documents.select(F.struct("*").alias("row"), *_document_key())
    kept_keys = settle(kept.select("doc_id", F.col("text_key").alias("kept_key")))
    # Join on doc_id alone so that deduplication does not shuffle the texts a second time.
    order = [F.col("text_key") != F.col("kept_key")]
    return first_per_key(rows.join(kept_keys, "doc_id"), ["doc_id"], order).select(
        "row.*"
    )


@dataclass(frozen=True)
class _SimilarityLinker:
    sketcher: Sketcher
    shingle_words: int
    tile_side: int

    @settled
    def groups(self, documents: DataFrame) -> DataFrame:
        """Return the `find_near_duplicate_groups` result plus the `text_key` of the text selected for each id."""
        prepare_workers(documents.sparkSession)
        texts = documents.select(*_document_key(), "text").where(
            F.col("doc_id").isNotNull()
        )
        schema = f"doc_id long, text_key long, n_shingles long, set_digest binary, {_SKETCH_SCHEMA}"
        dedup_order = [F.desc("n_shingles"), "text_key"]
        sketched = settle(
            first_per_key(
                texts.mapInArrow(self._sketch, schema), ["doc_id"], dedup_order
            )
        )
        non_empty = sketched.where(F.col("n_shingles") > 0)
        unique_docs = settle(first_per_key(non_empty, ["set_digest"], ["doc_id"]))

        members = _find_shared_buckets(unique_docs)
        candidates = texts.join(
            unique_docs.join(_assign_hubs(members), "doc_id").drop("set_digest"),
            _DOCUMENT_KEY,
        )
        shingle_schema = f"doc_id long, n_shingles long, {_SKETCH_SCHEMA}, hub long, shingles array<long>"
        shingle_sets = settle(
            candidates.dropDuplicates(_DOCUMENT_KEY)
            .drop("text_key")
            .mapInArrow(self._shingle, shingle_schema)
        )
        clusters = settle(self._camps(shingle_sets))
        hub_edges = clusters.select(
            F.col("doc_id").alias("node"), F.col("label").alias("target")
        )
        roots = find_connected_components(
            hub_edges.union(self._further_links(members, clusters, shingle_sets))
        )

        components = unique_docs.select(
            "set_digest", F.col("doc_id").alias("node")
        ).join(roots, "node", "left")
        roots_by_digest = settle(
            components.select("set_digest", F.coalesce("target", "node").alias("root"))
        )
        component = F.coalesce("root", "doc_id")
        return sketched.join(roots_by_digest, "set_digest", "left").select(
            *_DOCUMENT_KEY,
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("doc_id")).alias("kept"),
        )

    def _camps(self, shingle_sets: DataFrame) -> DataFrame:
        """Cluster documents by hub and whether they match it. `label` is the hub id on a match, else `doc_id`."""
        hubs = shingle_sets.select("doc_id", "sketch", "shingles").toDF(
            "hub", "hub_sketch", "hub_shingles"
        )
        word_indices = range(self.sketcher.bits // 64)
        odd_bits = reduce(
            add,
            (
                F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("hub_sketch")[i]))
                for i in word_indices
            ),
        )
        intersection_size = F.size(F.array_intersect("shingles", "hub_shingles")).cast(
            "long"
        )
        matches_hub = (F.col("doc_id") == F.col("hub")) | (
            (odd_bits <= self.sketcher.most_odd_bits)
            & self._is_similar(
                intersection_size, F.col("n_shingles") + F.size("hub_shingles")
            )
        )
        compared = shingle_sets.join(hubs, "hub").select(
            "doc_id", "n_shingles", "hub", matches_hub.alias("linked")
        )
        label = F.when(F.col("linked"), F.col("hub")).otherwise(F.col("doc_id"))
        return compared.select(
            "doc_id",
            "n_shingles",
            F.struct("hub", "linked").alias("camp"),
            label.alias("label"),
        )

    def _further_links(
        self, members: DataFrame, clusters: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        candidates = settle(_find_cross_cluster_candidates(members, clusters))
        slots = F.greatest(F.col("n_shingles") / _SHINGLES_PER_SLOT, F.lit(1))
        sides = {"guests": F.col("is_guest"), "hosts": ~F.col("is_guest")}
        block_counts = (
            F.ceil(F.sum(F.when(side, slots)) / self.tile_side).alias(name)
            for name, side in sides.items()
        )
        tiled = candidates.join(
            settle(candidates.groupBy("host").agg(*block_counts)), "host"
        )
        tiled = tiled.join(shingle_sets.select("doc_id", "bands", "sketch"), "doc_id")
        for name, side in sides.items():
            hash_block = F.pmod(F.xxhash64("doc_id"), F.col(name))
            all_blocks = F.sequence(F.lit(0), F.col(name) - 1)
            tiled = tiled.withColumn(
                name, F.explode(F.when(side, F.array(hash_block)).otherwise(all_blocks))
            )
        tiled = tiled.select(
            F.xxhash64("host", *sides).alias("tile"),
            "is_guest",
            "doc_id",
            "label",
            "bands",
            "sketch",
        )
        filtered = map_groups(tiled, "tile", self._sift, _TILE_SCHEMA).join(
            shingle_sets.select("doc_id", "shingles"), "doc_id"
        )
        return settle(
            map_groups(filtered, "tile", self._confirm, "node long, target long")
        )

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, bounds = compute_shingle_sets(
                Texts.of(batch["text"]), self.shingle_words
            )
            signatures = self.sketcher.minima(shingles, bounds)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in _DOCUMENT_KEY},
                    "n_shingles": np.diff(bounds),
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(bounds)
                    ],
                    "bands": arrays.matrix_to_list_array(
                        self.sketcher.band_keys(signatures)
                    ),
                    "sketch": arrays.matrix_to_list_array(
                        self.sketcher.sketches(signatures)
                    ),
                }
            )

    def _shingle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, bounds = compute_shingle_sets(
                Texts.of(batch["text"]), self.shingle_words
            )
            yield batch.drop_columns("text").append_column(
                "shingles", arrays.to_list_array(shingles.view(np.int64), bounds)
            )

    def _sift(
        self, batch: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Keep the documents that have a candidate match in their tile."""
        has_candidate = np.zeros(len(batch), bool)
        for row, candidates in self._candidates(batch, tile_bounds):
            has_candidate[row] = has_candidate[candidates] = True
        yield batch.filter(has_candidate)

    def _confirm(
        self, batch: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield edges verified by exact Jaccard similarity, skipping pairs already connected within the tile."""
        values, bounds = arrays.from_list_array(batch["shingles"])
        shingles = values.to_numpy().view(np.uint64)
        sizes = np.diff(bounds)
        labels = batch["label"].to_numpy().copy()
        edges = []
        row_to_tile = arrays.parent_indices(tile_bounds)
        for row, candidates in self._candidates(batch, tile_bounds):
            candidates = candidates[labels[candidates] != labels[row]]
            row_shingles = shingles[bounds[row] : bounds[row + 1]]
            candidate_shingles = shingles[
                arrays.concat_ranges(bounds[candidates], sizes[candidates])
            ]
            is_shared = (
                row_shingles.take(
                    np.searchsorted(row_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            intersection_sizes = arrays.segment_sums(
                is_shared.astype(np.int64), arrays.lengths_to_bounds(sizes[candidates])
            )
            matched_labels = np.unique(
                labels[
                    candidates[
                        self._is_similar(
                            intersection_sizes, sizes[candidates] + sizes[row]
                        )
                    ]
                ]
            )
            edges += [(label, labels[row]) for label in matched_labels]
            tile_labels = labels[
                tile_bounds[row_to_tile[row]] : tile_bounds[row_to_tile[row] + 1]
            ]
            tile_labels[np.isin(tile_labels, matched_labels)] = labels[row]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "target"]
        )

    def _candidates(
        self, batch: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each guest row with the host rows in its tile that share an LSH band and pass the sketch filter."""
        bands = arrays.list_array_to_matrix(batch["bands"])
        sketches = arrays.list_array_to_matrix(batch["sketch"]).view(np.uint64)
        is_guest = batch["is_guest"].to_numpy(zero_copy_only=False)
        labels = batch["label"].to_numpy()
        min_similarity = self.sketcher.similarity(self.sketcher.most_odd_bits)
        for start, end in pairwise(tile_bounds):
            hosts = start + np.flatnonzero(~is_guest[start:end])
            for row in start + np.flatnonzero(is_guest[start:end]):
                candidates = hosts[
                    (labels[hosts] != labels[row])
                    & (bands[hosts] == bands[row]).any(axis=1)
                ]
                odd_bits = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
                    axis=1
                )
                candidates = candidates[
                    self.sketcher.similarity(odd_bits) >= min_similarity
                ]
                if len(candidates):
                    yield row, candidates

    def _is_similar[T: (Column, np.ndarray)](
        self, intersection_size: T, size_sum: T
    ) -> T:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.sketcher.threshold).limit_denominator(1_000_000)
        return (
            intersection_size * (ratio.numerator + ratio.denominator)
            >= size_sum * ratio.numerator
        )


def _document_key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
    ]


def _find_shared_buckets(sketched: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, count) for LSH buckets that contain more than one document."""
    members = sketched.select("doc_id", F.explode("bands").alias("bucket"))
    return settle(
        members.join(
            settle(members.groupBy("bucket").count().where(F.col("count") > 1)),
            "bucket",
        )
    )


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Return (doc_id, hub), where the hub is the best-connected document in any of the document's buckets.

    This favours the original of a group of near duplicates, which shares the most buckets with them.
    """
    weighted = members.join(
        members.groupBy("doc_id").agg(F.sum("count").alias("weight")), "doc_id"
    )
    bucket_hubs = settle(
        weighted.groupBy("bucket").agg(
            F.min(F.struct(-F.col("weight"), "doc_id")).alias("best")
        )
    )
    return settle(
        members.join(bucket_hubs, "bucket")
        .groupBy("doc_id")
        .agg(F.min("best")["doc_id"].alias("hub"))
    )


def _find_cross_cluster_candidates(
    members: DataFrame, clusters: DataFrame
) -> DataFrame:
    """For each `host` cluster, return the documents that probe it and its members that share a bucket with them."""
    sized = clusters.join(settle(clusters.groupBy("camp").count()), "camp").withColumn(
        "camp", F.struct("count", "camp.*")
    )
    members = settle(members.drop("count").join(sized.drop("count"), "doc_id"))
    bucket_clusters = settle(
        members.groupBy("bucket", F.col("camp").alias("host")).count()
    )
    probes_own_cluster = (
        (F.col("camp") == F.col("host")) & ~F.col("host.linked") & (F.col("count") > 1)
    )
    guests = members.join(bucket_clusters, "bucket").where(
        (F.col("camp") < F.col("host")) | probes_own_cluster
    )
    probed_buckets = settle(guests.select("bucket", "host").distinct())
    hosts = members.withColumnRenamed("camp", "host").join(
        probed_buckets, ["bucket", "host"]
    )
    columns = ("host", "doc_id", "label", "n_shingles")
    return (
        guests.select(*columns, F.lit(True).alias("is_guest"))
        .union(hosts.select(*columns, F.lit(False)))
        .distinct()
    )
