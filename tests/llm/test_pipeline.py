"""Test each stage in isolation on edge cases, and the pipeline end to end on synthetic data."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, replace_words, generate_text

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)
PASSAGE = generate_text("passage", 60)
BASE = generate_text("base", 300)
LONG = generate_text("long", 50_000)


def create_corpus_df(spark, rows: list[tuple]):
    rows = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return documents(spark, rows, "lang string, source string, n_chars bigint")


EDGE_CASE_DOCUMENTS = [
    (1, f"{PASSAGE}\n{BASE}", "aa", "web"),
    (2, f"{generate_text(2, 80)}\n{PASSAGE}", None, "web"),
    (3, f"{PASSAGE} {replace_words(BASE, 2, 3)}", "aa", "web"),
    (4, PASSAGE, "aa", "web"),
    (5, None, "aa", "web"),
    (6, "", "aa", "web"),
    (7, LONG, "aa", "web"),
    (7, LONG, "aa", "web"),
    (None, generate_text(8, 50), "aa", "web"),
]


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", {5, 6}),
        ("line_dedup", {4}),
        ("near_dedup", {3}),
        ("mixing", set()),
    ],
)
def test_stage_preserves_schema_and_valid_rows(spark, name, dropped):
    docs_df = create_corpus_df(spark, EDGE_CASE_DOCUMENTS)
    result_df = STAGES[name](spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    expected = [row for row in EDGE_CASE_DOCUMENTS if row[0] not in dropped]
    if name == "line_dedup":
        expected[1] = (2, generate_text(2, 80), None, "web")
    assert Counter(result_df.collect()) == Counter(
        create_corpus_df(spark, expected).collect()
    )


def test_packed_output_reflects_all_stages(spark, tmp_path, ids_of):
    rows = [
        (doc_id, generate_text(doc_id, 80), "aa", "web") for doc_id in range(10, 70)
    ]
    rows += [
        (doc_id, generate_text(doc_id, 40, "αβγδεζηθ"), "bb", None)
        for doc_id in range(70, 76)
    ]
    rows += [
        (doc_id, text, lang, "books")
        for doc_id, text, lang, _ in EDGE_CASE_DOCUMENTS[:6]
    ]
    create_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    piece_counts = Counter(piece.doc_id for piece in pieces)
    assert not piece_counts.keys() & {3, 4, 5, 6}
    assert all(2 <= piece_counts[doc_id] <= 4 for doc_id in (1, 2))
    assert all(piece_counts[doc_id] for doc_id in range(70, 76))
    assert 20 < sum(piece_counts[doc_id] for doc_id in range(10, 70)) < 55
    assert {p.doc_tokens for p in pieces if p.doc_id == 2} == {
        len(ids_of(generate_text(2, 80)))
    }


def test_empty_input(spark, tmp_path):
    create_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
