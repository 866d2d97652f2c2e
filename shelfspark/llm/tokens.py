"""Tokenize texts using a ``tokenizers`` file, which must be readable by every executor.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, the format that
training code memory-maps.
"""

from __future__ import annotations

import os
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from shelfspark.llm.arrays import Batches, offsets_from_sizes, to_list_array
from shelfspark.llm.words import split_words, chunk_text_batches

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_PUNCTUATION = ".,;:!?"
# Lower-casing these letters does not affect normalisation or word boundaries.
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_WORDS_PER_CALL = 64
_BYTES_PER_BATCH = 1 << 23
_PROBE_TEXT = " It's  Plain,\tplain TEXT!?\nÉté; 3.14 (maybe).\r\n"


def tokenize(
    documents: DataFrame, tokenizer_file: str, end_id: int | None = None
) -> DataFrame:
    """Replace ``text`` with ``ids``: its token ids, followed by ``end_id`` if given.

    Null text is treated as empty. Other columns are preserved, except an existing ``ids`` column.
    """
    documents = documents.drop("ids")
    end_bytes = b"" if end_id is None else np.array([end_id], ID_TYPE).tobytes()

    def encode_batches(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer_file)
        for chunk in chunk_text_batches(batches, _BYTES_PER_BATCH, max_rows=1 << 16):
            ids = pc.binary_join_element_wise(
                encoder.encode(chunk["text"]), end_bytes, b""
            )
            yield chunk.append_column("ids", ids).drop_columns("text")
        # The worker process outlives its task, and Arrow would otherwise retain the freed memory.
        del encoder
        pa.default_memory_pool().release_unused()

    schema = StructType(
        [*documents.drop("text").schema, StructField("ids", BinaryType())]
    )
    return documents.mapInArrow(encode_batches, schema)


def token_count(ids_col: str) -> Column:
    return (F.octet_length(ids_col) / ID_BYTES).cast("long")


class Encoder:
    """Encodes batches of texts within one task.

    An uncased tokenizer with an end-of-word suffix gives a word the same ids in any context, so
    each distinct word is encoded once and cached, which is several times faster. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_file: str, remembered_words: int = 1_000_000):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        self._forget()
        self.by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
            self.by_word = self._by_word(pa.array([_PROBE_TEXT])) == self._each(
                pa.array([_PROBE_TEXT])
            )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if self.by_word:
            return self._by_word(texts)
        return self._each(texts)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [
            np.array(encoding.ids, ID_TYPE)
            for batch in batched(texts, 16)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def _each(self, texts: pa.Array) -> pa.BinaryArray:
        encoded = self._ids(texts.fill_null("").to_pylist())
        return pa.array([ids.tobytes() for ids in encoded], pa.binary())

    def _by_word(self, texts: pa.Array) -> pa.BinaryArray:
        chunks = chunk_text_batches(
            [pa.record_batch({"text": texts.cast(pa.string())})]
        )
        word_chunks = (split_words(chunk["text"]) for chunk in chunks)
        dict_encoded = [
            (words.dictionary_encode(), bounds) for words, bounds in word_chunks
        ]
        ids = self._of_words(
            pa.concat_arrays([words.dictionary for words, _ in dict_encoded])
        )
        dict_offsets = offsets_from_sizes(
            [len(words.dictionary) for words, _ in dict_encoded]
        )
        encoded_chunks = [
            pc.binary_join(to_list_array(ids[start:].take(words.indices), bounds), b"")
            for start, (words, bounds) in zip(dict_offsets, dict_encoded)
        ]
        return pa.concat_arrays(encoded_chunks)

    def _of_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode letters and trailing punctuation separately: ``Word,`` as ``word`` and ``,``."""
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        can_split = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        letters = pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION))
        parts = pa.concat_arrays(
            [pc.if_else(can_split, letters, words), pc.if_else(can_split, suffixes, "")]
        )
        ids = self._remembered(parts)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _remembered(self, words: pa.StringArray) -> pa.BinaryArray:
        if len(self._known) > self._remembered_words:
            self._forget()
        # Cached words come first, so their dictionary indices stay stable.
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, words]).dictionary_encode()
        self._known, uncached = (
            dict_encoded.dictionary,
            dict_encoded.dictionary[num_cached:],
        )
        is_alpha = pc.utf8_is_alpha(uncached)
        ids = [
            self._each(uncached.filter(pc.invert(is_alpha))),
            self._together(uncached.filter(is_alpha)),
        ]
        order = np.argsort(np.argsort(np.array(is_alpha), stable=True))
        self._known_ids = pa.concat_arrays(
            [self._known_ids, pa.concat_arrays(ids).take(order)]
        )
        return self._known_ids.take(dict_encoded.indices[num_cached:])

    def _together(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode alphabetic words in batches, then split the ids at end-of-word tokens."""
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        groups = to_list_array(words, bounds)
        encoded = [np.zeros(0, ID_TYPE)]
        sizes = [np.zeros(0, np.int64)]
        for group, ids in zip(
            groups, self._ids(pc.binary_join(groups, " ").to_pylist())
        ):
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(group):
                encoded.append(ids)
                sizes.append(np.diff(word_ends, prepend=-1))
            else:
                per_word_ids = self._ids(group.as_py())
                encoded += per_word_ids
                sizes.append(list(map(len, per_word_ids)))
        offsets = (ID_BYTES * offsets_from_sizes(np.concatenate(sizes))).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(encoded))]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)
