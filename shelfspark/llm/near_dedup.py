"""Near-duplicate detection using the Jaccard similarity of word shingles.

A single hash function maps shingles to 64 bits, and a document's bottom-k sketch keeps its ``k``
lowest hashes (Cohen and Kaplan, PODC 2007). Identical shingle sets are deduplicated first. Then:

1. An inverted index on the sketch hashes finds overlapping sketches. Each connected component of
   sketches with enough overlap is a candidate group, and further comparisons stay within groups.
2. Within a group, similarity is estimated from the ``k`` lowest hashes in the union of two sketches,
   and the pairs that pass are verified on their full shingle sets.

There are therefore no false positives. The false negative rate is below one in a million for pairs
exactly at the threshold, and far lower for more similar pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.arrays import (
    Batches,
    offsets_from_sizes,
    union_edges,
    first_occurrence_indices,
    to_list_array,
    segment_ids,
    concat_ranges,
    splitmix64,
    sorted_distinct,
)
from shelfspark.llm.linking import BlockSize, connect_within_groups
from shelfspark.llm.words import (
    LOWER_CASE,
    split_words,
    chunk_text_batches,
    translate_bytes,
)
from shelfspark.operators.joins import skew_join
from shelfspark.scratch import materialize, temporary_tables

# Size of the sketch bitmap stored with each posting.
_BITMAP_BITS = 256
# Hashes that occur in more sketches than this are indexed only when rarer ones are not enough.
_COMMON_FROM = 256
# Fixed per-document overhead in a block's weight, added to the estimated word count.
_DOCUMENT_WEIGHT = 256
_BYTES_PER_WORD = 6
# Candidate groups with more documents than this are split across tasks.
_SHARED_OUT_FROM = 64


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    block_documents: int = 4096,
    bounded: bool = False,
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, kept) for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    words forms one shingle. Documents are linked if their similarity is at least ``threshold``.
    ``component_id`` is the lowest id in the connected component, and that document is ``kept``. A
    task compares at most about ``2 * block_documents`` documents at a time, fewer if they are long.

    Set ``bounded`` only when the document count has a small fixed limit, as in a sample. Ids are
    then broadcast to select sketches and texts, which avoids shuffling either.

    Null texts and texts without words have no shingles and no links. Rows with a null id are never
    linked and always kept. Duplicate rows get the same result, and different texts with the same id
    may merge their components. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    bottom_k = BottomK(
        shingle_words, Fraction(threshold).limit_denominator(), sketch_size
    )
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    with temporary_tables(documents.sparkSession) as keep:
        sketches = documents.mapInArrow(bottom_k.sketch, BottomK.SCHEMA)
        if bounded:
            sketches = sketches.withColumn("row", F.monotonically_increasing_id())
        sketches = materialize(sketches)
        is_linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        unique_sketches = materialize(
            _deduplicate_sketches(sketches.filter(is_linkable), bounded)
        )

        postings = _build_postings(unique_sketches, bottom_k)
        posting_block_size = BlockSize(block_documents, block_documents)
        candidate_groups = connect_within_groups(
            postings, bottom_k.link_overlapping, posting_block_size
        )
        # Use a hash join on the candidate groups to avoid sorting the texts.
        candidate_groups = candidate_groups.toDF("node", "group").hint(
            "broadcast" if bounded else "shuffle_hash"
        )
        texts = documents.toDF("node", "text").filter(F.col("text").rlike(r"\S"))
        weight = (F.octet_length("text") / _BYTES_PER_WORD + _DOCUMENT_WEIGHT).cast(
            "long"
        )
        members = materialize(
            texts.join(candidate_groups, "node").distinct().withColumn("weight", weight)
        )
        text_block_size = BlockSize(
            block_documents * _DOCUMENT_WEIGHT, _SHARED_OUT_FROM
        )
        roots = connect_within_groups(members, bottom_k.link_similar, text_block_size)

        components = unique_sketches.join(roots, "node", "left").select(
            "fingerprint", F.coalesce("root", "node").alias("root")
        )
        labelled_docs = skew_join(sketches, components, "fingerprint", "left")
        component_id = F.when(is_linkable, F.col("root")).otherwise(F.col("doc_id"))
        result = labelled_docs.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return keep(materialize(result))


def _deduplicate_sketches(sketches: DataFrame, bounded: bool) -> DataFrame:
    """Return one sketch per distinct shingle set, with the lowest document id as ``node``."""
    sketch_cols = ["fingerprint", "n_shingles", "sketch", "bitmap"]
    node = F.min("doc_id").alias("node")
    if not bounded:
        return sketches.groupBy(sketch_cols).agg(node)
    # Identical sets have identical sketches, so any row can represent its fingerprint.
    representatives = sketches.groupBy("fingerprint").agg(
        node, F.min("row").alias("row")
    )
    return sketches.join(
        F.broadcast(representatives.select("row", "node")), "row"
    ).select(*sketch_cols, "node")


def _build_postings(unique_sketches: DataFrame, bottom_k: BottomK) -> DataFrame:
    """Build the inverted index: one row per sketch and indexed hash, with the hash as ``group``.

    Uses prefix filtering. All sketches share one ordering: rare hashes by value, then common hashes
    by frequency. The first hash shared by two similar sketches is near the start of both, so only a
    prefix is indexed. Each common hash extends the prefix by one, since the overlap may consist of
    common hashes.
    """
    sketch_hashes = unique_sketches.select(
        "fingerprint", F.explode("sketch").alias("value")
    )
    common_hashes = (
        sketch_hashes.groupBy("value").count().filter(F.col("count") > _COMMON_FROM)
    )
    hashes_by_frequency = F.sort_array(F.collect_list(F.struct("count", "value")))[
        "value"
    ]
    common_by_sketch = skew_join(
        sketch_hashes, materialize(common_hashes), "value"
    ).groupBy("fingerprint")
    common_by_sketch = common_by_sketch.agg(hashes_by_frequency.alias("common")).hint(
        "shuffle_hash"
    )

    common_suffix = F.coalesce("common", F.array())
    max_unshared = F.floor(F.size("sketch") * (1 - bottom_k.min_estimate) + 1e-9)
    prefix_length = F.least(
        bottom_k.first_values + F.size(common_suffix), max_unshared + 1
    ).cast("int")
    prefix = F.slice(
        F.concat(F.array_except("sketch", common_suffix), common_suffix),
        1,
        prefix_length,
    )
    postings = unique_sketches.join(common_by_sketch, "fingerprint", "left")
    postings = materialize(
        postings.select("node", "n_shingles", "bitmap", prefix.alias("group"))
    )
    return postings.withColumn("group", F.explode("group")).withColumn(
        "weight", F.lit(1)
    )


@dataclass(frozen=True)
class BottomK:
    """Executor-side logic for building bottom-k sketches and comparing the documents in a tile."""

    shingle_words: int
    threshold: Fraction
    size: int

    SCHEMA = "doc_id long, n_shingles long, fingerprint binary, sketch array<long>, bitmap binary"

    @property
    def min_estimate(self) -> float:
        """Cutoff six standard deviations below the expected estimate for a pair at the threshold."""
        std_dev = math.sqrt(self.threshold * (1 - self.threshold) / self.size)
        return max(0.0, self.threshold - max(6 * std_dev, 6 / self.size) - 1e-9)

    @property
    def first_values(self) -> int:
        """Prefix length at which a pair at the threshold shares no hash with probability <= 1e-8."""
        return (
            1 if self.threshold == 1 else math.ceil(math.log(1e-8, 1 - self.threshold))
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        words, word_offsets = split_words(translate_bytes(texts, LOWER_CASE))
        words = words.cast(pa.binary()).dictionary_encode()
        vocab = words.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )

        # Zero-pad each text so that one shorter than the shingle width still forms a shingle.
        width = self.shingle_words
        word_counts = np.diff(word_offsets)
        starts = offsets_from_sizes(word_counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], starts[:-1] + word_counts)] = word_hashes[
            words.indices.to_numpy()
        ]
        shingles = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles += padded[offset : offset + len(shingles)]
        shingles = splitmix64(shingles).view(np.int64)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        return [
            sorted_distinct(shingles[start : start + n])
            for start, n in zip(starts, shingle_counts)
        ]

    def sketch(self, batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches):
            shingle_sets = self.shingle_sets(chunk["text"])
            set_sizes = np.array([len(hashes) for hashes in shingle_sets])
            sketch_hashes = np.concatenate(
                [hashes[: self.size] for hashes in shingle_sets]
            )
            offsets = offsets_from_sizes(np.minimum(set_sizes, self.size))
            bits = np.zeros((len(shingle_sets), _BITMAP_BITS), bool)
            bits[segment_ids(offsets), sketch_hashes % _BITMAP_BITS] = True
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": set_sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "sketch": to_list_array(sketch_hashes, offsets),
                    "bitmap": [row.tobytes() for row in np.packbits(bits, axis=1)],
                }
            )

    def link_overlapping(
        self, postings: pa.Table, tile_offsets: np.ndarray, roots: np.ndarray
    ) -> None:
        """Connect the sketches in each posting list that pass the size and bitmap filters.

        Each bit that differs between two bitmaps implies at least one hash found in only one sketch.
        """
        set_sizes = postings["n_shingles"].to_numpy()
        tile_ids = segment_ids(tile_offsets)
        bitmaps = np.frombuffer(b"".join(postings["bitmap"].to_numpy()), np.uint64)
        bitmaps = bitmaps.reshape(len(set_sizes), -1)
        sketch_sizes = np.minimum(set_sizes, self.size)
        min_overlap = self.min_estimate * self.size
        size_order = np.lexsort((set_sizes, tile_ids))
        positions = np.arange(len(set_sizes))
        # Vectorized over all lists: compare each posting with the one `step` ahead in size order.
        for step in count(1):
            positions = positions[positions + step < len(set_sizes)]
            a = size_order[positions]
            b = size_order[positions + step]
            is_candidate = (tile_ids[a] == tile_ids[b]) & self._reaches(
                set_sizes[a], set_sizes[b]
            )
            positions = positions[is_candidate]
            if not len(positions):
                return
            needs_comparison = is_candidate & (roots[a] != roots[b])
            a, b = a[needs_comparison], b[needs_comparison]
            hamming_distance = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = (sketch_sizes[a] + sketch_sizes[b] - hamming_distance) // 2
            fits_in_sketch = set_sizes[b] <= self.size
            is_match = np.where(
                fits_in_sketch,
                self._reaches(max_overlap, set_sizes[b]),
                max_overlap >= min_overlap,
            )
            union_edges(roots, a[is_match], b[is_match])

    def link_similar(
        self, members: pa.Table, tile_offsets: np.ndarray, roots: np.ndarray
    ) -> None:
        """Connect the documents in each tile that pass the estimated and exact Jaccard checks."""
        chunks = chunk_text_batches(members.select(["text"]).to_batches())
        shingle_sets = (
            hashes for chunk in chunks for hashes in self.shingle_sets(chunk["text"])
        )
        tile_roots = np.arange(len(roots))
        for start, stop in pairwise(tile_offsets):
            tile_sets = [next(shingle_sets) for _ in range(start, stop)]
            tile_roots[start:stop] = start + self._components(
                tile_sets, first_occurrence_indices(roots[start:stop])
            )
        union_edges(roots, np.arange(len(roots)), tile_roots)

    def _components(
        self, shingle_sets: list[np.ndarray], roots: np.ndarray
    ) -> np.ndarray:
        # Map shingles to dense ids in hash order; one extra sentinel id pads short sketches.
        unique_hashes, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        set_sizes = np.array([len(hashes) for hashes in shingle_sets])
        offsets = offsets_from_sizes(set_sizes)
        positions = np.arange(self.size)
        sketches = shingle_ids.take(offsets[:-1, None] + positions, mode="clip")
        sketches[positions >= set_sizes[:, None]] = len(unique_hashes)

        ranks = np.full(len(unique_hashes) + 1, -1, np.int32)
        min_estimate = self.min_estimate
        for i in range(len(shingle_sets) - 1):
            candidates = i + 1 + np.flatnonzero(roots[i + 1 :] != roots[i])
            pair_sizes = set_sizes[candidates], set_sizes[i]
            candidates = candidates[
                self._reaches(np.minimum(*pair_sizes), np.maximum(*pair_sizes))
            ]
            if not len(candidates):
                continue
            doc_shingles = shingle_ids[offsets[i] : offsets[i + 1]]
            ranks[doc_shingles[: self.size]] = positions[: len(doc_shingles)]
            estimates = self._estimates(
                ranks[sketches[candidates]], set_sizes[candidates] + set_sizes[i]
            )
            candidates = candidates[estimates >= min_estimate]

            ranks[doc_shingles] = 0
            is_shared = (
                ranks[
                    shingle_ids[
                        concat_ranges(offsets[candidates], offsets[candidates + 1])
                    ]
                ]
                == 0
            )
            n_shared = np.add.reduceat(
                is_shared,
                offsets_from_sizes(set_sizes[candidates])[:-1],
                dtype=np.int64,
            )
            candidates = candidates[
                self._reaches(n_shared, set_sizes[candidates] + set_sizes[i] - n_shared)
            ]
            union_edges(roots, candidates, np.full(len(candidates), i))
            ranks[doc_shingles] = -1
        return roots

    def _estimates(self, ranks: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Estimate each pair's Jaccard similarity as the shared fraction of its union sketch.

        ``ranks`` holds each candidate sketch hash's position in the current sketch, or -1 if absent.
        """
        is_shared = ranks >= 0
        cumulative_shared = np.cumsum(is_shared, axis=1, dtype=np.int32)
        union_ranks = (
            ranks + np.arange(self.size, dtype=np.int32) - (cumulative_shared - 1)
        )
        union_size = np.minimum(self.size, size_sums - cumulative_shared[:, -1])
        return (is_shared & (union_ranks < self.size)).sum(axis=1) / union_size

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )
