"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, shared by
two texts, and is normalised to 1 for identical texts (Ionescu, Popescu and Cahill, EMNLP 2014).
A one-vs-rest kernel ridge regression is fitted for each language in the span of a few landmark
texts (the Nystroem method). The solution is then converted once into per-n-gram weights, so scoring
a batch of texts is a single matrix product and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.arrays import (
    Batches,
    offsets_from_sizes,
    to_list_array,
    segment_ids,
    sorted_distinct,
)
from shelfspark.llm.sampling import hash_sample
from shelfspark.llm.words import chunk_text_batches, translate_bytes
from shelfspark.scratch import materialize, temporary_tables

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which bounds the model size regardless of text length.
_NGRAM_HASH_BITS = 20
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_CHUNK_LIMITS = {"max_bytes": 1 << 17, "max_rows": 128}
_LETTERS_PER_BATCH = 1 << 19
_EXAMPLES_PER_TASK = 512


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over hashed character n-grams.

    ``weights`` has one row per landmark n-gram in ``grams`` and one column per language.
    """

    languages: tuple[str, ...]
    max_order: int
    grams: np.ndarray
    weights: np.ndarray


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``documents`` with the ``lang_pred`` and ``score`` columns added or replaced.

    Both depend only on the full ``text``. ``score`` is the probability of the predicted language;
    ties resolve to the first language in code-point order. Texts that are null or contain no
    letters get ``und`` with score 0, as do all texts if the model has no languages.
    Duplicate rows get identical results, and empty input returns no rows.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if model.languages and len(texts):
            column_lookup = _build_column_lookup(model.grams)
            logits = []
            for chunk in chunk_text_batches(
                [pa.record_batch({"text": texts})], **_CHUNK_LIMITS
            ):
                presence, columns, norms = _presence_matrix(
                    chunk["text"], model.max_order, column_lookup
                )
                logits.append(presence @ model.weights[columns] / norms[:, None])
            probs = _softmax(np.concatenate(logits))
            has_letters = np.array(
                pc.match_substring_regex(texts.fill_null(""), r"\p{L}")
            )
            label_ids = np.where(has_letters, probs.argmax(1), -1)
            scores = has_letters * probs.max(1)
        columns = [pa.array(labels[label_ids], pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # Mark the UDF nondeterministic so a downstream filter does not evaluate it a second time.
    predictions = documents.withColumn("score", predict.asNondeterministic()("text"))
    other_cols = documents.drop("lang_pred", "score").columns
    return predictions.select(
        *(f"`{name}`" for name in other_cols), "score.lang_pred", "score.score"
    )


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 4000,
    landmarks: int = 384,
    max_order: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on (doc_id, text, lang) rows, ignoring rows with nulls or no letters.

    Training uses the full text of at most ``max_examples`` rows, of which up to ``landmarks`` span
    the solution. Both sets are hash-sampled and stratified equally by language, with at least one
    row per language.
    """
    valid_df = labelled.select("doc_id", "text", "lang").dropna()
    valid_df = valid_df.filter(F.col("text").rlike(r"\p{L}"))
    with temporary_tables(labelled.sparkSession):
        ids = materialize(valid_df.select("doc_id", "lang").distinct())
        languages = ids.select("lang").distinct().limit(landmarks + 1).collect()
        languages = tuple(sorted(row.lang for row in languages))
        if len(languages) > min(landmarks, max_examples):
            raise ValueError("there are more languages than landmarks or examples")
        if not languages:
            return LanguageModel((), max_order, np.zeros(0, np.int64), np.zeros((0, 0)))

        sampled_ids = hash_sample(
            ids, "doc_id", max_examples // len(languages), per="lang"
        )
        examples = materialize(
            valid_df.join(F.broadcast(sampled_ids), ["doc_id", "lang"])
            .groupBy("lang", "sample_rank")
            .agg(F.min("text").alias("text"))
            .repartition(max_examples // _EXAMPLES_PER_TASK + 1)
        )
        landmarks_per_lang = landmarks // len(languages)
        ngrams, landmark_columns = _landmark_ngrams(
            examples.filter(F.col("sample_rank") <= landmarks_per_lang), max_order
        )
        rows = _kernel_rows(examples, ngrams, landmark_columns, max_order)

    kernel = pc.list_flatten(rows["kernel"]).to_numpy().reshape(len(rows), -1)
    labels = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
    is_landmark = rows["sample_rank"].to_numpy() <= landmarks_per_lang
    coefficients = _fit_coefficients(
        kernel, is_landmark, np.eye(len(languages))[labels], ridge
    )

    weights = np.zeros((len(ngrams), len(languages)))
    for indices, coefficient in zip(landmark_columns, coefficients, strict=True):
        weights[indices] += coefficient / np.sqrt(len(indices))
    # Sums of multiples of 2^-30 are exact, so a text's score does not depend on its batch.
    return LanguageModel(
        languages, max_order, ngrams, np.round(weights * 2**30) / 2**30
    )


def hash_ngrams(texts: pa.Array, max_order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes as (hashes, offsets), for at most 4,096 texts.

    Texts are lower-cased, and non-letter ASCII characters are treated as spaces.
    """
    texts = translate_bytes(pc.utf8_lower(texts), _LETTERS_ONLY).to_numpy(
        zero_copy_only=False
    )
    padding = " " * max_order
    chars = "".join(f" {text}{padding}" for text in texts) + padding
    chars = np.frombuffer(chars.encode("utf-32-le"), np.uint32)
    offsets = offsets_from_sizes([1 + len(text) + max_order for text in texts])
    text_prefixes = np.arange(len(texts), dtype=np.uint32) << _NGRAM_HASH_BITS
    char_prefixes = np.repeat(text_prefixes, np.diff(offsets))
    # N-grams starting in the padding could cross into the next text; use the space unigram instead.
    pad_positions = (offsets[1:, None] - 1 - np.arange(max_order)).ravel()

    key_batches = []
    for start in range(0, offsets[-1], _LETTERS_PER_BATCH):
        stop = min(start + _LETTERS_PER_BATCH, offsets[-1])
        keys = np.empty((max_order, stop - start), np.uint32)
        hashes = np.zeros(stop - start, np.uint32)
        for order, row in enumerate(keys):
            hashes += chars[start + order : stop + order]
            hashes *= np.uint32(0x9E3779B1)
            np.right_shift(hashes, 32 - _NGRAM_HASH_BITS, out=row)
        pad_columns = (
            pad_positions[(pad_positions >= start) & (pad_positions < stop)] - start
        )
        keys[:, pad_columns] = keys[0, pad_columns]
        keys |= char_prefixes[start:stop]
        key_batches.append(sorted_distinct(keys.ravel()))
    keys = reduce(lambda a, b: sorted_distinct(np.append(a, b)), key_batches)
    ngram_offsets = np.append(np.searchsorted(keys, text_prefixes), len(keys))
    return (keys & ((1 << _NGRAM_HASH_BITS) - 1)).astype(np.int64), ngram_offsets


def _build_column_lookup(ngrams: np.ndarray) -> np.ndarray:
    """Map every possible hash to its index in ``ngrams``, or -1 if absent."""
    column_lookup = np.full(1 << _NGRAM_HASH_BITS, -1, np.int32)
    column_lookup[ngrams] = np.arange(len(ngrams))
    return column_lookup


def _presence_matrix(
    texts: pa.Array, max_order: int, column_lookup: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a binary text-by-n-gram matrix and return (matrix, columns, norms).

    Only in-vocabulary n-grams that occur in at least one text get a column.
    """
    ngrams, offsets = hash_ngrams(texts, max_order)
    columns = column_lookup[ngrams]
    # Out-of-vocabulary n-grams map to an extra last column, which is dropped.
    is_used = np.zeros(columns.max() + 2, bool)
    is_used[columns] = is_used[-1] = True
    compact_index = np.cumsum(is_used) - 1
    presence = np.zeros((len(texts), compact_index[-1] + 1))
    presence[segment_ids(offsets), compact_index[columns]] = 1
    return presence[:, :-1], np.flatnonzero(is_used[:-1]), np.sqrt(np.diff(offsets))


def _landmark_ngrams(
    landmarks: DataFrame, max_order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the landmarks' n-gram vocabulary and each landmark's indices into it."""

    def extract_ngrams(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches, **_CHUNK_LIMITS):
            ngrams = to_list_array(*hash_ngrams(chunk["text"], max_order))
            yield chunk.drop_columns("text").append_column("grams", ngrams)

    rows = _collect_sorted(
        landmarks.mapInArrow(
            extract_ngrams, "lang string, sample_rank int, grams array<long>"
        )
    )
    ngrams_per_landmark = rows["grams"].to_numpy()
    ngrams = sorted_distinct(np.concatenate(ngrams_per_landmark))
    return ngrams, [np.searchsorted(ngrams, hashes) for hashes in ngrams_per_landmark]


def _kernel_rows(
    examples: DataFrame,
    ngrams: np.ndarray,
    landmark_columns: list[np.ndarray],
    max_order: int,
) -> pa.Table:
    """Compute the kernel values between each example and the landmarks."""
    bitmap = np.zeros((len(ngrams), len(landmark_columns) // 8 + 1), np.uint8)
    for landmark, indices in enumerate(landmark_columns):
        bitmap[indices, landmark // 8] |= 128 >> landmark % 8
    landmark_norms = np.sqrt([len(indices) for indices in landmark_columns])

    def compute_kernel(batches: Batches) -> Batches:
        column_lookup = _build_column_lookup(ngrams)
        for chunk in chunk_text_batches(batches, **_CHUNK_LIMITS):
            presence, columns, norms = _presence_matrix(
                chunk["text"], max_order, column_lookup
            )
            landmark_presence = np.unpackbits(
                bitmap[columns], axis=1, count=len(landmark_norms)
            )
            shared_counts = presence.astype(np.float32) @ landmark_presence.astype(
                np.float32
            )
            kernel = shared_counts / np.outer(norms, landmark_norms)
            yield chunk.drop_columns("text").append_column(
                "kernel", pa.array(list(kernel))
            )

    schema = "lang string, sample_rank int, kernel array<double>"
    return _collect_sorted(examples.mapInArrow(compute_kernel, schema))


def _collect_sorted(examples: DataFrame) -> pa.Table:
    return examples.toArrow().sort_by(
        [("lang", "ascending"), ("sample_rank", "ascending")]
    )


def _fit_coefficients(
    kernel: np.ndarray, is_landmark: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit the landmark coefficients, scaled so that the softmax probabilities are calibrated."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[is_landmark])
    is_nonzero = eigenvalues > 1e-8 * eigenvalues.max()
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    features = kernel @ whitening
    solver = np.linalg.solve(
        features.T @ features + ridge * np.eye(is_nonzero.sum()), features.T
    )
    solution = solver @ targets

    # Temperature scaling: choose the scale that minimises the leave-one-out log loss.
    leverage = np.einsum("ij,ji->i", features, solver)[:, None]
    loo_logits = (features @ solution - leverage * targets) / (1 - leverage)
    smoothed = (targets * len(targets) + 1) / (len(targets) + targets.shape[1])
    scales = np.geomspace(1, 64, 25)
    losses = [
        -(smoothed * np.log(_softmax(scale * loo_logits) + 1e-300)).sum()
        for scale in scales
    ]
    return whitening @ solution * scales[np.argmin(losses)]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
