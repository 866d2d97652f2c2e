"""Per-text term counts and corpus-wide IDF for a fixed vocabulary."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.arrays import Batches, segment_ids, run_offsets
from shelfspark.llm.words import Words, chunk_text_batches


def encode_terms(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
    return pc.index_in(words.words, vocabulary).fill_null(-1).to_numpy()


def term_counts(
    words: Words, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term counts as (text index, term id, count) arrays, sorted by text and term."""
    term_ids = encode_terms(words, vocabulary)
    keys = np.sort((segment_ids(words.bounds) << 32 | term_ids)[term_ids >= 0])
    offsets = run_offsets(keys)
    return keys[offsets[:-1]] >> 32, keys[offsets[:-1]] & 0xFFFFFFFF, np.diff(offsets)


def inverse_document_frequencies(
    documents: DataFrame,
    vocabulary: pa.Array,
    extract_words: Callable[[pa.Array], Words],
) -> np.ndarray:
    """Compute each term's smoothed IDF over all documents. Each task emits one count per term."""
    vocab_size = len(vocabulary)

    def count_documents(batches: Batches) -> Batches:
        # The extra last entry holds the total document count.
        counts = np.zeros(vocab_size + 1, np.int64)
        for chunk in chunk_text_batches(batches):
            _, term_ids, _ = term_counts(extract_words(chunk["text"]), vocabulary)
            counts += np.append(np.bincount(term_ids, minlength=vocab_size), len(chunk))
        yield pa.record_batch({"term": np.arange(vocab_size + 1), "documents": counts})

    partials = documents.select("text").mapInArrow(
        count_documents, "term bigint, documents bigint"
    )
    totals = dict(partials.groupBy("term").agg(F.sum("documents")).collect())
    frequencies = np.array(
        [totals.get(term_id, 0) for term_id in range(vocab_size + 1)]
    )
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))
