"""Toxicity scoring by k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

A toxic text differs from a clean one in a few words among hundreds, so with plain TF-IDF its
nearest neighbours would only share its topic. Terms therefore also get a supervised weight derived
from the labels (Debole and Sebastiani, SAC 2003). No weight is zero, so vectors cover every term in
the examples. The neighbour search is exact. Votes are weighted by similarity, and a logistic
function fitted on leave-one-out votes converts the result to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.arrays import (
    Batches,
    offsets_from_sizes,
    to_list_array,
    segment_ids,
    concat_ranges,
)
from shelfspark.llm.block_max import BlockMaxIndex
from shelfspark.llm.near_dedup import find_near_duplicates
from shelfspark.llm.sampling import downsample
from shelfspark.llm.terms import term_counts
from shelfspark.llm.words import (
    ALPHANUMERIC,
    Words,
    split_words,
    chunk_text_batches,
    translate_bytes,
)
from shelfspark.scratch import discard, materialize, temporary_tables

# Baseline weight of a rare term regardless of labels, relative to 1 for a clearly toxic term.
_BASE_WEIGHT = 1e-3
# Fractional example counts use fixed point so that their sums do not depend on row order.
_FIXED_POINT_SCALE = 1 << 32
# Sublinear TF lookup table for term counts that fit in a signed byte.
_LOG_COUNTS = np.append(0, 1 + np.log(np.arange(1, 128)))


@dataclass(frozen=True)
class TfIdf:
    """Vectoriser that produces L2-normalised TF-IDF vectors with sublinear term frequencies."""

    vocabulary: pa.StringArray
    term_weights: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (terms, weights, offsets), with text ``i`` at ``offsets[i]:offsets[i + 1]``."""
        return self.counted_vectors(texts)[:3]

    def counted_vectors(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the output of ``vectors``, plus term counts and norms before normalisation."""
        rows, terms, counts = _count_known_terms(texts, self.vocabulary)
        weights = (1 + np.log(counts)) * self.term_weights[terms]
        norms = np.sqrt(np.bincount(rows, weights**2, len(texts)))
        weights /= norms[rows]
        return (
            terms,
            weights,
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            counts,
            norms,
        )


@dataclass(frozen=True)
class _CountedWeights:
    """Example weights computed on demand from one-byte counts, since every task loads them all.

    Weights of mean vectors and of larger counts are stored explicitly in ``listed`` and marked
    with a count of 0.
    """

    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray
    term_weights: np.ndarray
    listed_places: np.ndarray
    listed: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        counts = self.counts.take(indices)
        weights = _LOG_COUNTS.take(counts) * self.term_weights.take(
            self.terms.take(indices)
        )
        weights /= self.lengths.take(self.bounds[1:].searchsorted(indices, "right"))
        if (is_explicit := counts == 0).any():
            weights[is_explicit] = self.listed[
                self.listed_places.searchsorted(indices[is_explicit])
            ]
        return weights.astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples with their ids and labels, and the calibration from votes to scores.

    ``shared`` is the uncalibrated model, broadcast once in the session that fitted it.
    """

    tf_idf: TfIdf
    telling: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    intercept: float = 0.0
    slope: float = 0.0
    shared: Broadcast | None = None

    def vote(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        """Return the cosine-weighted vote in [-1, 1]. Missing neighbours count as cosine 0."""
        return float((2 * self.labels[examples] - 1) @ cosines) / self.neighbours


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score, terms, evidence) for every row, based only on its full ``text``.

    ``score`` is the probability of label 1. ``evidence`` lists the voting neighbours as (doc_id,
    label, cosine), nearest first, with ties broken by the index's fixed order. ``terms`` lists the
    text's clearly toxic words for reviewers; the score uses all of its words. A text that shares no
    word with any example, such as a null or empty one, has no evidence and gets the score of a tied
    vote. Null ids and duplicate rows are preserved, and empty input returns no rows.
    """
    documents = documents.select("doc_id", "text")
    model_bc = model.shared or documents.sparkSession.sparkContext.broadcast(model)
    intercept, slope = model.intercept, model.slope

    def score_batches(batches: Batches) -> Batches:
        model = model_bc.value
        for chunk in chunk_text_batches(batches):
            terms, weights, offsets = model.tf_idf.vectors(chunk["text"])
            nearest = [(terms[:0], weights[:0])] * len(chunk)
            votes = np.zeros(len(chunk))
            for row in np.flatnonzero(np.diff(offsets)):
                span = slice(offsets[row], offsets[row + 1])
                nearest[row] = model.index.search(
                    terms[span], weights[span], model.neighbours
                )
                votes[row] = model.vote(*nearest[row])
            examples, cosines = map(np.concatenate, zip(*nearest))
            evidence = pa.StructArray.from_arrays(
                [model.doc_ids[examples], model.labels[examples], cosines],
                ["doc_id", "label", "cosine"],
            )
            toxic_indices = np.flatnonzero(model.telling[terms])
            toxic_terms = model.tf_idf.vocabulary.take(terms[toxic_indices])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": _sigmoid(intercept + slope * votes),
                    "terms": to_list_array(
                        toxic_terms, np.searchsorted(toxic_indices, offsets)
                    ),
                    "evidence": to_list_array(
                        evidence, offsets_from_sizes([len(rows) for rows, _ in nearest])
                    ),
                }
            )

    return documents.mapInArrow(
        score_batches,
        f"{documents.select('doc_id').schema.toDDL()}, score double, terms array<string>, "
        "evidence array<struct<doc_id: bigint, label: int, cosine: double>>",
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    min_surprise: float = 10.0,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model on (doc_id, label) rows, computing IDF over all ``documents``.

    At most ``max_examples`` labelled rows are used, sampled by hash. Near-duplicates with the same
    label, linked at 80% word-bigram similarity, are merged into a single example with their mean
    vector and lowest id. Labels other than 0 and 1 are ignored, and an id that has both counts as
    toxic. A term's weight grows with its excess toxic rate and with the statistical significance
    of that excess; the label-based weight is halved at a p-value bound of ``exp(-min_surprise)``.
    With no labels, every score is 0.5.
    """
    labels = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.max("label").cast("int").alias("label"))
    with temporary_tables(documents.sparkSession):
        sampled = downsample(materialize(labels), "doc_id", max_examples)
        texts = materialize(
            documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
        )
        examples = _group_near_duplicates(texts)
        vocabulary, weights, is_toxic_term = _fit_term_weights(examples, min_surprise)
        # Arrow's pool would retain the term statistics' memory, where the index cannot reuse it.
        pa.default_memory_pool().release_unused()
        with _temporary_broadcast(documents, vocabulary) as broadcast:
            weights *= _compute_idf(documents, broadcast, len(vocabulary))
        tf_idf = TfIdf(vocabulary, weights)
        with _temporary_broadcast(documents, tf_idf) as broadcast:
            vectors = materialize(_example_vectors(examples, broadcast))
        discard(texts)
        model = ToxicityModel(
            tf_idf, is_toxic_term, *_indexed(vectors, tf_idf), neighbours
        )
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    votes = _leave_one_out_votes(
        documents.sparkSession.range(len(model.labels)), model_bc
    )
    intercept, slope = _calibrate(votes["vote"].to_numpy(), votes["label"].to_numpy())
    return replace(model, intercept=intercept, slope=slope, shared=model_bc)


@contextmanager
def _temporary_broadcast(rows: DataFrame, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` in the session of ``rows`` and destroy the broadcast on exit."""
    broadcast = rows.sparkSession.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _extract_words(texts: pa.Array) -> Words:
    """Tokenise texts into lower-case runs of Unicode letters, marks and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    return split_words(translate_bytes(pc.utf8_lower(cleaned), ALPHANUMERIC))


def _count_known_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Return (text index, term id, count) for in-vocabulary terms, ordered by text.

    The hash table is built from the texts' words, since the vocabulary is far larger.
    """
    words = _extract_words(texts)
    distinct_words = words.words.unique()
    indices = pc.index_in(vocabulary, distinct_words)
    vocab_ids = np.full(len(distinct_words), -1, np.int32)
    vocab_ids[indices.drop_null().to_numpy()] = pc.indices_nonzero(
        indices.is_valid()
    ).to_numpy()
    rows, terms, counts = term_counts(words, distinct_words)
    in_vocab = vocab_ids[terms] >= 0
    return rows[in_vocab], vocab_ids[terms[in_vocab]], counts[in_vocab]


def _group_near_duplicates(texts: DataFrame) -> DataFrame:
    """Return (doc_id, label, text, copies), giving same-label near-duplicates their lowest id."""
    components = find_near_duplicates(
        texts, shingle_words=2, threshold=0.8, bounded=True
    )
    # Texts without words are duplicates of each other too. The struct makes the join null-safe.
    component = F.struct(F.when(F.col("n_shingles") > 0, F.col("component_id")))
    components = components.groupBy("doc_id").agg(F.min(component).alias("component"))
    members = texts.select("doc_id", "label").join(components, "doc_id")
    group_keys = ["component", "label"]
    groups = members.groupBy(group_keys).agg(
        F.min("doc_id").cast("long").alias("lowest"), F.count("*").alias("copies")
    )
    id_mapping = materialize(members.distinct().join(F.broadcast(groups), group_keys))
    mapped = texts.join(F.broadcast(id_mapping), ["doc_id", "label"])
    return mapped.select(F.col("lowest").alias("doc_id"), "label", "text", "copies")


def _fit_term_weights(
    examples: DataFrame, min_surprise: float
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    vocabulary, toxic_freq, doc_freq = _term_statistics(examples)
    return vocabulary, *_label_weights(toxic_freq, doc_freq, min_surprise)


def _term_statistics(
    examples: DataFrame,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return all terms, most frequent first, with their toxic and total document frequencies.

    Each example contributes the fraction of its texts that contain the term.
    """

    def count_terms(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches):
            words = _extract_words(chunk["text"])
            distinct_words = words.words.unique()
            rows, terms, _ = term_counts(words, distinct_words)
            text_weights = _FIXED_POINT_SCALE // chunk["copies"].to_numpy()
            counts = (
                np.bincount(terms, weights[rows], len(distinct_words)).astype(np.int64)
                for weights in (text_weights * chunk["label"].to_numpy(), text_weights)
            )
            yield pa.record_batch([distinct_words, *counts], ["term", "toxic", "held"])

    counts = examples.mapInArrow(count_terms, "term string, toxic bigint, held bigint")
    sums = [
        (F.sum(name) / _FIXED_POINT_SCALE).alias(name) for name in ("toxic", "held")
    ]
    counts = counts.groupBy("term").agg(*sums).toArrow()
    counts = counts.sort_by([("held", "descending"), ("term", "ascending")])
    return (
        counts["term"].combine_chunks(),
        counts["toxic"].to_numpy(),
        counts["held"].to_numpy(),
    )


def _label_weights(
    toxic_freq: np.ndarray, doc_freq: np.ndarray, min_surprise: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return positive supervised term weights and a mask of the terms to report as toxic."""
    base = _BASE_WEIGHT / (1 + doc_freq)
    if not 0 < toxic_freq.sum() < doc_freq.sum():
        return base, np.zeros(len(doc_freq), bool)

    def kl_term(observed: np.ndarray, expected_rate: float) -> np.ndarray:
        return observed * np.log(
            np.where(observed > 0, observed / doc_freq / expected_rate, 1)
        )

    # The Chernoff bound on the probability of this many toxic examples is exp(-surprise).
    prior = toxic_freq.sum() / doc_freq.sum()
    surprise = kl_term(toxic_freq, prior) + kl_term(doc_freq - toxic_freq, 1 - prior)
    # Ranges from 0 at the prior to 1 for all toxic. One pseudocount at the prior smooths rare terms.
    excess_rate = np.maximum(toxic_freq / doc_freq - prior, 0) / (1 - prior)
    weights = base + (excess_rate * doc_freq / (1 + doc_freq)) ** 2 * _sigmoid(
        surprise - min_surprise
    )
    return weights, (excess_rate >= 0.5) & (surprise >= min_surprise)


def _compute_idf(
    documents: DataFrame, vocab_bc: Broadcast, vocab_size: int
) -> np.ndarray:
    """Compute each term's smoothed IDF. Most terms are rare, so tasks emit only non-zero counts."""

    def count_documents(batches: Batches) -> Batches:
        # The extra last entry holds the total document count.
        counts = np.zeros(vocab_size + 1, np.int64)
        for chunk in chunk_text_batches(batches):
            np.add.at(counts, _count_known_terms(chunk["text"], vocab_bc.value)[1], 1)
            counts[vocab_size] += len(chunk)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = documents.select("text").mapInArrow(
        count_documents, "term bigint, texts bigint"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freq = np.bincount(
        totals["term"].to_numpy(), totals["texts"].to_numpy(), vocab_size + 1
    )
    return 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))


def _example_vectors(examples: DataFrame, tf_idf_bc: Broadcast) -> DataFrame:
    """Return one unit vector per example: the normalised mean of its texts' vectors.

    ``weights`` has entries only for terms marked with a count of 0; see ``_CountedWeights``.
    """

    def vectorise(batches: Batches) -> Batches:
        tf_idf = tf_idf_bc.value
        for chunk in chunk_text_batches(batches):
            terms, weights, offsets, counts, norms = tf_idf.counted_vectors(
                chunk["text"]
            )
            is_duplicate = (chunk["copies"].to_numpy() > 1).repeat(np.diff(offsets))
            explicit = np.flatnonzero(is_duplicate | (counts >= len(_LOG_COUNTS)))
            counts[explicit], weights = 0, weights.astype(np.float32)
            yield (
                chunk.select(["doc_id", "label"])
                .append_column("terms", to_list_array(terms, offsets))
                .append_column(
                    "weights",
                    to_list_array(weights[explicit], explicit.searchsorted(offsets)),
                )
                .append_column("counts", to_list_array(counts.astype(np.int8), offsets))
                .append_column("length", pa.array(norms))
                .append_column("heaviest", _top_weighted_terms(terms, weights, offsets))
            )

    schema = (
        "doc_id bigint, label int, terms array<int>, weights array<float>, "
        "counts array<tinyint>, length double, heaviest int"
    )
    singletons = examples.filter("copies = 1").mapInArrow(vectorise, schema)
    duplicates = examples.filter("copies > 1").mapInArrow(vectorise, schema)
    # Sum as decimals so that the result does not depend on row order.
    weight_sum = F.sum(F.col("weights").cast("decimal(28, 27)")).cast("double")
    l2_norm = F.sqrt(
        F.aggregate("sums.weights", F.lit(0.0), lambda acc, x: acc + x * x)
    )
    norms = F.array_repeat(l2_norm, F.size("sums"))
    unit_vector = F.zip_with(
        "sums.weights", norms, lambda x, norm: (x / norm).cast("float")
    )
    centroids = (
        duplicates.select("doc_id", "label", F.inline(F.arrays_zip("terms", "weights")))
        .groupBy("doc_id", "label", "terms")
        .agg(weight_sum.alias("weights"))
        .groupBy("doc_id", "label")
        .agg(F.sort_array(F.collect_list(F.struct("terms", "weights"))).alias("sums"))
        .select("doc_id", "label", "sums.terms", unit_vector.alias("weights"))
        .withColumn("counts", F.array_repeat(F.lit(0).cast("tinyint"), F.size("terms")))
        .withColumn("length", F.lit(1.0))
        .withColumn("heaviest", F.array_max(F.arrays_zip("weights", "terms"))["terms"])
    )
    return singletons.unionByName(centroids).withColumn(
        "example", F.monotonically_increasing_id()
    )


def _top_weighted_terms(
    terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return each vector's top-weighted term (highest id on ties), or null for an empty vector."""
    rows = segment_ids(offsets)
    max_weights = np.zeros(len(offsets) - 1, weights.dtype)
    top_terms = np.full(len(offsets) - 1, -1)
    np.maximum.at(max_weights, rows, weights)
    is_max = weights == max_weights[rows]
    np.maximum.at(top_terms, rows[is_max], terms[is_max])
    return pa.array(top_terms, pa.int32(), mask=top_terms < 0)


def _indexed(
    vectors: DataFrame, tf_idf: TfIdf
) -> tuple[BlockMaxIndex, np.ndarray, np.ndarray]:
    """Build the example index and return it with the document id and label of each row."""
    sizes = [F.size(name).alias(name) for name in ("terms", "weights")]
    metadata = vectors.select(
        "example", "doc_id", "label", "length", "heaviest", *sizes
    ).toArrow()
    # Cluster similar examples together to keep the block-max bounds tight.
    metadata = metadata.sort_by(
        [(name, "ascending") for name in ("heaviest", "doc_id")]
    )
    doc_ids, labels, norms = (
        metadata[name].to_numpy() for name in ("doc_id", "label", "length")
    )
    offsets, explicit_offsets = (
        offsets_from_sizes(metadata[name].to_numpy()) for name in ("terms", "weights")
    )
    terms = np.empty(offsets[-1], np.int32)
    counts = np.empty(offsets[-1], np.int8)
    explicit_weights = np.empty(explicit_offsets[-1], np.float32)
    for batch in _iter_batches(vectors.select("example", "terms", "counts", "weights")):
        rows = pc.index_in(batch["example"], metadata["example"]).to_numpy()
        indices = concat_ranges(offsets[rows], offsets[rows + 1])
        terms[indices], counts[indices] = (
            batch["terms"].flatten(),
            batch["counts"].flatten(),
        )
        explicit_weights[
            concat_ranges(explicit_offsets[rows], explicit_offsets[rows + 1])
        ] = batch["weights"].flatten()
    weights = _CountedWeights(
        terms,
        counts,
        offsets,
        norms,
        tf_idf.term_weights,
        np.flatnonzero(counts == 0),
        explicit_weights,
    )
    return (
        BlockMaxIndex(terms, weights, offsets, len(tf_idf.vocabulary)),
        doc_ids,
        labels,
    )


def _iter_batches(rows: DataFrame, batch_size: int = 512) -> Batches:
    """Stream rows to the driver in small Arrow batches, fetching one partition at a time."""

    def serialize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                parts = batch.schema, batch[start : start + batch_size]
                serialized = [
                    pa.array([part.serialize().to_pybytes()]) for part in parts
                ]
                yield pa.record_batch(serialized, ["schema", "batch"])

    for row in rows.mapInArrow(
        serialize_batches, "schema binary, batch binary"
    ).toLocalIterator():
        schema, batch = map(pa.py_buffer, row)
        yield pa.ipc.read_record_batch(batch, pa.ipc.read_schema(schema))


def _leave_one_out_votes(examples: DataFrame, model_bc: Broadcast) -> pa.Table:
    """Return the leave-one-out (label, vote) of each example, where ``id`` is its index row."""

    def compute_votes(batches: Batches) -> Batches:
        model = model_bc.value
        for batch in batches:
            rows = batch["id"].to_numpy()
            votes = np.zeros(len(batch))
            for i, (row, held_out_id) in enumerate(zip(rows, model.doc_ids[rows])):
                nearest, cosines = model.index.search(
                    *model.index.row(row), model.neighbours + 1
                )
                others = np.flatnonzero(model.doc_ids[nearest] != held_out_id)[
                    : model.neighbours
                ]
                votes[i] = model.vote(nearest[others], cosines[others])
            yield pa.record_batch({"label": model.labels[rows], "vote": votes})

    votes = examples.mapInArrow(compute_votes, "label int, vote double").toArrow()
    return votes.sort_by([("label", "ascending"), ("vote", "ascending")])


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with a damped Newton method and return (intercept, slope)."""
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.stack([np.ones(len(votes)), votes], axis=1)

    def loss(coeffs: np.ndarray) -> float:
        return (np.logaddexp(0, design @ coeffs) - targets * (design @ coeffs)).sum()

    coeffs, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probs = _sigmoid(design @ coeffs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probs))
        while loss(coeffs + step) >= loss(coeffs) and np.abs(step).max() > 1e-8:
            step /= 2
        coeffs += step
    return float(coeffs[0]), float(coeffs[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
