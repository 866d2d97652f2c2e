"""Vectorised tokenisation of text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.arrays import Batches, slice_by_weight

# Byte translation tables. Both lower-case A-Z; the second also replaces non-alphanumeric ASCII
# characters with spaces.
LOWER_CASE = bytes(range(256)).lower()
ALPHANUMERIC = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in LOWER_CASE
)


class Words(NamedTuple):
    """Flattened words of several texts, in order; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    words: pa.StringArray
    bounds: np.ndarray


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 21, max_rows: int = 8192
) -> Batches:
    """Split batches by ``text`` size. An oversized text is kept intact in its own chunk."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(
            np.maximum(sizes, max_bytes // max_rows), max_bytes
        ):
            yield batch[row_slice]


def translate_bytes(texts: pa.Array, table: bytes) -> pa.StringArray:
    """Map each byte through the translation ``table``. Nulls become empty strings."""
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = data[offsets[0] : offsets[-1]].to_pybytes().translate(table)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty token.
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return Words(
        tokens.filter(non_empty),
        offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets),
    )
