"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a signature for each document: the minima of many universal hash functions over its
   shingles. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Bucket documents that match on a whole band of the signature. Pairs whose full signatures are
   also similar enough are candidates, and connected candidates form a candidate cluster.
3. Within each cluster, verify edges by exact Jaccard similarity on the full shingle sets.
4. Compute the connected components of the verified edges with large-star and small-star steps.

Steps 2 and 3 use :mod:`chipledger.llm.linking` to avoid enumerating all pairs in a bucket or cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    hash_ranges,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from chipledger.llm.batches import Columns, map_texts
from chipledger.llm.components import connected_components, add_root_self_loops
from chipledger.llm.corpus import select_ids_and_texts, deduplicate_by_id
from chipledger.llm.linking import BLOCK_ROWS, SimilarityPredicate, link_within_groups
from chipledger.llm.words import hash_words
from chipledger.llm.workspace import (
    Workspace,
    broadcast_if_small,
    aggregate_for_skew_join,
)

# Signature matches may fall this many standard deviations below the count expected at the threshold.
_SIGNATURE_SLACK = 5
_SET_DIGEST_COLUMNS = ["digest_a", "digest_b"]


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set holds
    the 64-bit hashes of its distinct n-grams of ``shingle_words`` words; a shorter text is a single
    shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``.

    A pair at similarity ``s`` shares no bucket with probability ``(1 - s**band_rows)**bands``: with
    the defaults, 3 in a million at 0.8 and 1 in 10**14 at 0.9. There are no false positive links.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"need positive sizes and a threshold in (0, 1]: {self}")

    def shingle_sets(self, texts: RaggedArray) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text."""
        data = texts.values
        lowered = np.where((data >= ord("A")) & (data <= ord("Z")), data + 32, data)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        words = hash_words(
            RaggedArray(lowered, texts.offsets), *runs(in_word, texts.offsets)
        )
        width = np.minimum(words.lengths, self.shingle_words)
        counts = words.lengths - width + (width > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        shingles = hash_ranges(words.values, starts, starts + np.repeat(width, counts))
        return RaggedArray(shingles, lengths_to_offsets(counts)).distinct()

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute one signature row per set, with one byte derived from each hash function's minimum.

        The hash functions are ``a * x + b`` modulo 2**32 with odd ``a``. Different minima collide on
        the same byte with probability 1/256, which only adds candidates.
        """
        num_hashes = self.bands * self.band_rows
        random_bits = mix64(
            (np.arange(num_hashes, dtype=np.uint64) + np.uint64((self.seed << 32) + 1))
            * GOLDEN_GAMMA
        )
        multipliers = random_bits.astype(np.uint32) | 1
        increments = (random_bits >> 32).astype(np.uint32)
        keys = sets.values.astype(np.uint32)
        non_empty = np.flatnonzero(sets.lengths)
        starts = sets.offsets[non_empty]

        min_hashes = np.zeros((num_hashes, len(sets.lengths)), np.uint64)
        hashed = np.empty_like(keys)
        for hash_idx in range(num_hashes):
            np.multiply(keys, multipliers[hash_idx], out=hashed)
            hashed += increments[hash_idx]
            min_hashes[hash_idx, non_empty] = np.minimum.reduceat(hashed, starts)
        return mix64(min_hashes).T.astype(np.uint8, order="C")

    def sketch(self, rows: pa.RecordBatch, texts: RaggedArray) -> Columns:
        """Return each document's id, shingle count, two-part shingle set digest and signature."""
        sets = self.shingle_sets(texts)
        digests = sets.sums(), RaggedArray(mix64(sets.values), sets.offsets).sums()
        signatures = [signature.tobytes() for signature in self.signatures(sets)]
        return (
            rows["doc_id"],
            sets.lengths,
            *(digest.view(np.int64) for digest in digests),
            signatures,
        )

    def signatures_agree(
        self, signatures: RaggedArray, _tile_ids: np.ndarray
    ) -> SimilarityPredicate:
        """Build the signature similarity predicate that selects candidate pairs within a bucket."""
        num_hashes = self.bands * self.band_rows
        std_dev = math.sqrt(num_hashes * self.threshold * (1 - self.threshold))
        min_matches = num_hashes * self.threshold - _SIGNATURE_SLACK * std_dev
        matrix = signatures.values.reshape(-1, num_hashes)
        return (
            lambda left, right: (matrix[left] == matrix[right]).sum(axis=1)
            >= min_matches
        )

    def sets_overlap(
        self, texts: RaggedArray, tile_ids: np.ndarray
    ) -> SimilarityPredicate:
        """Build the exact Jaccard similarity predicate for pairs within a candidate cluster."""
        sets = self.shingle_sets(texts)
        sizes = sets.lengths
        starts = sets.offsets[:-1]
        ends = sets.offsets[1:]
        # Salt the shingles by tile so that they get distinct ids and all tiles can share one mask.
        salted = sets.values + np.repeat(
            tile_ids.astype(np.uint64) * GOLDEN_GAMMA, sizes
        )
        shingles, shingle_ids = np.unique(salted, return_inverse=True)
        in_left = np.zeros(len(shingles), bool)
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pivots = np.unique(left)
            left_shingles = RaggedArray.of_ranges(
                shingle_ids, starts[pivots], ends[pivots]
            ).values
            right_shingles = RaggedArray.of_ranges(
                shingle_ids, starts[right], ends[right]
            )
            in_left[left_shingles] = True
            intersection = RaggedArray(
                in_left[right_shingles.values], right_shingles.offsets
            ).sums(np.int64)
            in_left[left_shingles] = False
            union = sizes[left] + sizes[right] - intersection
            return intersection * ratio.denominator >= union * ratio.numerator

        return is_similar


def near_duplicates(
    docs: DataFrame,
    config: MinHashConfig | None = None,
    *,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity.

    A null, empty or blank text has an empty shingle set and is never linked. Identical texts share
    a component, represented by its smallest id. Null ids, duplicate ids and extra columns are
    handled as described in :mod:`chipledger.llm`; an empty input returns no rows.

    Args:
        block_rows: See :func:`~chipledger.llm.linking.link_within_groups`; does not affect results.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
        component) and ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    config = config or MinHashConfig()
    texts = select_ids_and_texts(deduplicate_by_id(docs))
    schema = (
        "doc_id long, n_shingles long, digest_a long, digest_b long, signature binary"
    )
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.save(map_texts(texts, config.sketch, schema))
        distinct_sets = workspace.save(_deduplicate_sets(sketches))
        bucketed = workspace.save(
            _shared_buckets(distinct_sets.select("id", "signature"), config)
        )

        bucket_members = bucketed.select(
            F.explode("buckets").alias("group"),
            "id",
            "weight",
            F.col("signature").alias("payload"),
        )
        candidate_edges = link_within_groups(
            bucket_members, config.signatures_agree, workspace, block_rows
        )
        clusters = add_root_self_loops(connected_components(candidate_edges, workspace))
        candidate_docs = workspace.save(
            clusters.join(bucketed.select("id", "weight"), "id")
        )
        cluster_members = workspace.save(
            texts.withColumnsRenamed({"doc_id": "id", "text": "payload"})
            .join(broadcast_if_small(candidate_docs), "id")
            .withColumnRenamed("root", "group")
        )
        verified_edges = link_within_groups(
            cluster_members, config.sets_overlap, workspace, block_rows
        )

        component_id = F.coalesce("root", "id")
        return workspace.keep(
            sketches.join(
                distinct_sets.where("copies > 1"), _SET_DIGEST_COLUMNS, "left"
            )
            .withColumn("id", F.coalesce("id", "doc_id"))
            .join(connected_components(verified_edges, workspace), "id", "left")
            .select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its smallest ``doc_id`` as ``id``."""
    return (
        sketches.where("n_shingles > 0")
        .groupBy(_SET_DIGEST_COLUMNS)
        .agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            F.any_value("signature").alias("signature"),
        )
    )


def _shared_buckets(signatures: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the documents that share an LSH bucket with another, along with those ``buckets``.

    ``weight`` is the total size of a document's shared buckets. It is highest for the document that
    the rest of its candidate cluster was derived from.
    """
    band = F.substring(
        "signature", F.col("band") * config.band_rows + 1, config.band_rows
    )
    assignments = signatures.withColumn(
        "band", F.explode(F.lit(list(range(config.bands))))
    ).select("id", F.xxhash64("band", band).alias("bucket"))
    shared_buckets = aggregate_for_skew_join(
        assignments, "bucket", F.count("*").alias("size")
    ).where("size > 1")
    return (
        assignments.join(shared_buckets, "bucket")
        .repartition("id")
        .groupBy("id")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("size").alias("weight"))
        .join(signatures, "id")
    )
