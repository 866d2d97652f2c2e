"""Test token IDs against the tokenizers library, and packing against a naive best-fit search."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfspark.llm import queries
from shelfspark.llm.packing import OpenWindows, assemble_sequences, pack_documents
from shelfspark.llm.tokens import Encoder
from tests.llm.corpus import documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *"aAjJIsSt'. ,!?\n\t\x0b\x1c\x85\xa0 İΣςßÉé7½中😀́̌क़",
    "'re",
    "<|endoftext|>",
    "Word",
]


def as_list(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary, remembered_words=500)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.by_word
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert [as_list(ids) for ids in encoded] == [ids_of(text)[:-1] for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_text(vocabulary):
    path = os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.json")
    text = "Two  spaces,\n and Case."
    encoded = Encoder(path).encode(pa.array([text, None])).to_pylist()
    assert list(map(as_list, encoded)) == [
        Tokenizer.from_file(path).encode(text).ids,
        [],
    ]


@given(st.data(), st.integers(1, 70))
def test_place_selects_best_fit_window(data, window_size):
    windows, fill_levels = OpenWindows(window_size), []
    for length in data.draw(st.lists(st.integers(1, window_size), max_size=80)):
        expected_offset = max(
            (used for used in fill_levels if used + length <= window_size), default=0
        )
        window_id, offset = windows.place(length)
        fill_levels += [0] * (window_id == len(fill_levels))
        assert offset == fill_levels[window_id] == expected_offset
        fill_levels[window_id] += length


def assert_gapless(pieces, window_size: int) -> int:
    """Assert that each sequence is contiguous and fits the window; return the sequence count."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= window_size
    return len(end_offsets)


def test_edge_case_rows_round_trip(spark, vocabulary, ids_of):
    rows = [(doc_id, generate_text(doc_id, doc_id * 3)) for doc_id in range(30)]
    rows += [
        (40, None),
        (41, ""),
        (None, "no id"),
        (42, generate_text("long", 20_000)),
        rows[5],
        rows[5],
    ]
    packed_df = pack_documents(
        documents(spark, rows), vocabulary, 2, window=64, documents_per_pool=8
    )
    pieces = packed_df.collect()

    expected = Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + 64]))
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )
    actual = Counter(
        (p.doc_id, p.start, p.doc_tokens, tuple(as_list(p.ids))) for p in pieces
    )
    assert actual == expected

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 64).collect()
    }
    assert len(sequences) == assert_gapless(pieces, 64)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        ids = as_list(sequence.ids)
        assert ids[piece.offset : piece.offset + piece.length] == as_list(piece.ids)
        assert ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
        assert piece.offset in sequence.offsets


def test_packs_longest_pieces_first_and_breaks_ties_by_id(spark, vocabulary):
    lengths = {1: 3, 2: 7, 3: 6, 4: 3, 5: 4}
    rows = [(doc_id, "a " * (length - 1)) for doc_id, length in lengths.items()]
    pieces = pack_documents(documents(spark, rows), vocabulary, 2, window=10).collect()
    placements = {piece.doc_id: (piece.sequence_id, piece.offset) for piece in pieces}
    assert placements == {2: (0, 0), 3: (1, 0), 5: (1, 6), 1: (0, 7), 4: (2, 0)}


def test_empty_input(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 2).collect() == []


def test_packs_sample_with_low_padding_overhead(spark, sample_dir, ids_of):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in docs_df.collect()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens / (assert_gapless(pieces, 4096) * 4096) > 0.99
