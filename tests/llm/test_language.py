"""Test the string kernel against plain n-gram sets, and the classifier's held-out accuracy."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import queries
from shelfspark.llm.language import fit_language_model, identify_language, hash_ngrams
from tests.llm.corpus import documents, generate_text

# Synthetic languages mapped to their alphabets.
ALPHABETS = {"low": "abcdefgh", "mid": "efghijkl", "greek": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def model(spark):
    languages = ["low"] * 200 + ["mid"] * 30 + ["greek"] * 30
    rows = [
        (doc_id, generate_text(doc_id, 40, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [rows[0], (300, None, "void"), (301, "123", "void"), (302, "abc", None)]
    labelled_df = documents(spark, [*rows, (None, "abc", "void")], "lang string")
    return fit_language_model(labelled_df, max_examples=90, landmarks=30)


def test_hashed_ngrams_preserve_set_sizes_and_overlaps():
    texts = ["The cat sat.", "the CAT, the hat", "Ünï çödé 中文", "x", ""]
    hashes, offsets = hash_ngrams(pa.array(texts), 3)
    hash_sets = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    ngram_sets = []
    for text in texts:
        padded = " " + "".join(c if c.isalpha() else " " for c in text.lower()) + "  "
        ngram_sets.append(
            {padded[i : i + n] for i in range(len(text) + 1) for n in (1, 2, 3)}
        )
    assert list(map(len, hash_sets)) == list(map(len, ngram_sets))
    for a, b in combinations(range(len(texts)), 2):
        assert len(hash_sets[a] & hash_sets[b]) == len(ngram_sets[a] & ngram_sets[b])


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("greek", "low", "mid")
    mostly_greek = (
        generate_text(1, 5, ALPHABETS["low"])
        + " 7" * 500_000
        + generate_text(2, 500, ALPHABETS["greek"])
    )
    mid_text = generate_text("new", 30, ALPHABETS["mid"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 -- ½"),
        (4, mostly_greek),
        (5, mid_text),
        (5, mid_text),
        (None, mid_text),
    ]
    predictions = identify_language(
        documents(spark, [*rows, (6, "中文")]), model
    ).collect()
    assert len(predictions) == 8 and {row.label for row in predictions} == {"other"}
    results = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert results[1] == results[2] == results[3] == ("und", 0)
    assert results[4][0] == "greek"
    assert (
        results[5] == results[None]
        and results[5][0] == "mid"
        and 0.9 < results[5][1] <= 1
    )
    assert results[6][0] in ALPHABETS and results[6][1] < 0.5
    assert identify_language(documents(spark, []), model).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, [], "lang string"))
    prediction = identify_language(documents(spark, [(1, "text")]), model).first()
    assert (prediction.lang_pred, prediction.score) == ("und", 0)


def test_breaks_ties_alphabetically(spark):
    labelled_df = documents(spark, [(1, "same", "b"), (2, "same", "a")], "lang string")
    prediction = identify_language(labelled_df, fit_language_model(labelled_df)).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_held_out_accuracy_with_masked_labels(spark, sample_dir, tmp_path):
    source_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    true_labels = dict(source_df.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "hidden").otherwise(
        F.col("lang")
    )
    source_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predictions = (
        queries.document_languages(spark, str(tmp_path)).filter("held_out").collect()
    )
    assert sorted(row.doc_id for row in predictions) == sorted(held_out_ids)
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        > 0.98
    )
