"""Test block-max search against brute force, and the toxicity model's held-out accuracy."""

import pickle
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import queries
from shelfspark.llm.arrays import offsets_from_sizes, segment_ids
from shelfspark.llm.block_max import BlockMaxIndex
from shelfspark.llm.sampling import downsample
from shelfspark.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.helpers import make_df
from tests.llm.corpus import documents, replace_words, generate_text

# Synthetic toxic terms for testing.
INSULTS = ["zorg", "wux", "qyx", "jézz"]


def create_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows).withColumn(
        "text", F.lit("other")
    )


def fit_with_near_copies(spark, text, num_duplicates):
    """Fit a model on 40 toxic and 1,960 clean texts, plus toxic near-duplicates of ``text``."""
    texts = [
        f"{generate_text(n, 200, 'abc')} {INSULTS[n % 4] if n < 40 else ''}"
        for n in range(2000)
    ]
    texts += [replace_words(text, 2, seed) for seed in range(num_duplicates)]
    labels = [(n, int(not 40 <= n < 2000)) for n in range(len(texts))]
    return fit_toxicity_model(
        documents(spark, list(enumerate(texts))), create_labels_df(spark, labels)
    )


def score_unseen_texts(spark, model):
    """Return the score of an unseen clean text, then its score with each insult appended."""
    rows = [
        (n, f"{generate_text('unseen', 200, 'abc')} {word}")
        for n, word in enumerate(["", *INSULTS])
    ]
    return [
        row.score
        for row in sorted(score_toxicity(documents(spark, rows), model).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(doc_id, 150, "abc"),
                    *rng.choices(INSULTS, k=3 * is_toxic),
                ]
            ),
        )
        for doc_id, is_toxic in labels
    ]
    rows += [rows[0], (400, None), (401, ""), (None, "zorg")]
    labels += [(0, 0), (1, None), (2, 7), (400, 0), (401, 0), (None, 1), (999, 1)]
    return fit_toxicity_model(documents(spark, rows), create_labels_df(spark, labels))


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_block_max_search_is_exact(k):
    rng = np.random.default_rng(k)
    # Weights that are multiples of 0.25 produce many ties and sum without rounding error.
    dense = (
        rng.integers(1, 5, (2000, 30))
        / 4
        * (rng.random((2000, 30)) < 0.6 / np.arange(1, 31))
    )
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex(
        terms, dense[rows, terms], offsets_from_sizes((dense > 0).sum(1)), 30, 16
    )
    for query in dense[:100]:
        scores = dense @ query
        expected_ids = [
            row for row in np.argsort(-scores, stable=True)[:k] if scores[row]
        ]
        top_ids, top_scores = index.search(np.flatnonzero(query), query[query > 0], k)
        assert (
            top_ids.tolist() == expected_ids
            and top_scores.tolist() == scores[expected_ids].tolist()
        )


def test_index_inversion_peak_memory_per_posting_is_bounded():
    rng = np.random.default_rng(0)
    terms = (
        (rng.integers(0, 300, (20_000, 300)) + 300 * np.arange(300))
        .astype(np.int32)
        .ravel()
    )
    weights = rng.uniform(0.1, 1, len(terms)).astype(np.float32)
    index = BlockMaxIndex(
        terms, weights, offsets_from_sizes(np.full(20_000, 300)), 90_000
    )
    tracemalloc.start()
    try:
        top_ids, _ = index.search(terms[:300], weights[:300], 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert top_ids.tolist() == [0] and peak_bytes < 8 * len(terms)


def test_search_distinguishes_nearly_equal_weights():
    rng = np.random.default_rng(1)
    dense = rng.uniform(1, 1.01, (20_000, 12)) * (rng.random((20_000, 12)) < 0.5)
    dense *= 0.5 ** np.arange(12)
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex(
        terms, dense[rows, terms], offsets_from_sizes((dense > 0).sum(1)), 12, 16
    )
    for query in rng.uniform(0.5, 1, (20, 12)):
        top_ids, _ = index.search(np.arange(12), query, 30)
        assert top_ids.tolist() == np.argsort(-(dense @ query))[:30].tolist()


def test_serialized_index_size_per_posting_is_bounded(model):
    num_postings = sum(
        len(set(generate_text(doc_id, 150, "abc").split())) for doc_id in range(400)
    )
    index_bytes = len(pickle.dumps((model.tf_idf, model.index))) - len(
        pickle.dumps(model.tf_idf)
    )
    assert index_bytes < 6 * num_postings


def test_index_preserves_weights_for_high_term_frequencies(spark):
    term_counts = [1, 127, 128, 256, 70_000]
    docs_df = documents(
        spark, [(n, generate_text(n, 50, "abc") + " zorg" * n) for n in term_counts]
    )
    model = fit_toxicity_model(
        docs_df, create_labels_df(spark, [(n, n % 2) for n in term_counts])
    )
    for row in score_toxicity(docs_df, model).collect():
        assert (row.evidence[0].doc_id, row.evidence[0].cosine) == (
            row.doc_id,
            pytest.approx(1),
        )


def test_downsample_respects_row_limit(spark):
    assert 950 < downsample(spark.range(30_000), "id", 1000).count() <= 1000
    assert downsample(spark.range(1000), "id", 1000).count() == 1000


def test_handles_edge_case_rows(spark, model):
    assert sorted(model.tf_idf.vocabulary.filter(model.telling).to_pylist()) == sorted(
        INSULTS
    )
    long_text = generate_text("long", 100_000, "abc")
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} «JÉZZ», wux!"),
        (None, "wux jézz"),
    ]
    results = score_toxicity(documents(spark, [*rows, rows[3]]), model).collect()
    assert len(results) == 6
    results = {row.doc_id: row for row in results}
    assert results[1][1:] == results[2][1:] == (results[1].score, [], [])
    assert results[3].terms == [] and 0 < results[3].score < results[1].score
    assert [example.label for example in results[3].evidence] == [0] * 15
    assert 0 < results[1].score < 0.05 and 0.9 < results[4].score < 1
    assert 0 < results[None].score - results[4].score < 0.002
    assert sorted(results[4].terms) == sorted(results[None].terms) == ["jézz", "wux"]
    cosines = [example.cosine for example in results[4].evidence]
    assert len(cosines) == 15 and cosines == sorted(cosines, reverse=True)
    assert all(
        example.label == 1 and example.doc_id % 5 == 0
        for example in results[4].evidence
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_near_duplicates_of_long_toxic_text_do_not_displace_toxic_terms(spark):
    model = fit_with_near_copies(spark, generate_text("rant", 3000, "defghiklm"), 20)
    assert set(INSULTS) <= set(model.tf_idf.vocabulary.to_pylist())
    clean_score, *toxic_scores = score_unseen_texts(spark, model)
    assert clean_score < 0.05 and min(toxic_scores) >= 0.7


def test_large_near_duplicate_cluster_is_deduplicated_to_one_example(spark):
    text = f"{generate_text('hot', 350, 'abc')} {INSULTS[0]}"
    model = fit_with_near_copies(spark, text, 1000)
    assert sorted(model.doc_ids) == list(range(2001))
    vocabulary = model.tf_idf.vocabulary
    assert sorted(vocabulary.filter(model.telling).to_pylist()) == sorted(INSULTS)
    assert set(replace_words(text, 2, 999).split()) <= set(vocabulary.to_pylist())
    clean_score, *toxic_scores = score_unseen_texts(spark, model)
    assert clean_score < 0.05 and min(toxic_scores) >= 0.7


def test_neighbours_match_brute_force_over_full_vocabulary(spark):
    texts = [
        f"{generate_text(n, 150, 'abc')} {INSULTS[n % 2] if n < 40 else ''}"
        for n in range(300)
    ]
    labels_df = create_labels_df(spark, [(n, int(n < 40)) for n in range(300)])
    model = fit_toxicity_model(documents(spark, list(enumerate(texts))), labels_df)
    assert set(model.tf_idf.vocabulary.to_pylist()) == set(" ".join(texts).split())

    query_texts = [
        "ab",
        "ab zorg",
        *(generate_text(-n, 10 * n, "abc") for n in range(1, 20)),
    ]
    terms, weights, offsets = model.tf_idf.vectors(pa.array(texts + query_texts))
    dense = np.zeros((len(offsets) - 1, len(model.tf_idf.vocabulary)))
    dense[segment_ids(offsets), terms] = weights
    for row in score_toxicity(
        documents(spark, list(enumerate(query_texts, 300))), model
    ).collect():
        cosines = dense[:300] @ dense[row.doc_id]
        expected = pytest.approx(np.sort(cosines)[::-1][:15])
        assert [example.cosine for example in row.evidence] == expected
        assert [cosines[example.doc_id] for example in row.evidence] == expected


def test_empty_training_set_scores_one_half(spark):
    model = fit_toxicity_model(documents(spark, []), create_labels_df(spark, []))
    assert score_toxicity(documents(spark, [(1, "zorg")]), model).first().score == 0.5


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = queries.toxicity_scores(spark, sample_dir)
    held_out_pdf = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    is_toxic = held_out_pdf.toxic == 1
    is_flagged = held_out_pdf.predicted == 1
    assert (is_toxic & is_flagged).sum() >= 0.9 * is_flagged.sum()
    assert (is_toxic & is_flagged).sum() >= 0.6 * is_toxic.sum()
    assert abs(held_out_pdf.score.mean() - is_toxic.mean()) < 0.05

    flip_mask = F.col("doc_id").isin(held_out_pdf.doc_id.tolist()).cast("int")
    flipped_df = labels_df.withColumn("toxic", F.col("toxic").bitwiseXOR(flip_mask))
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert sorted(rescored_df.collect()) == sorted(scored_df.collect())
