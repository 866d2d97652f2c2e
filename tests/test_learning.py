"""Test models on holdout accuracy and synthetic ground truth. All names and texts are fictional."""

import random
from collections import defaultdict
from decimal import Decimal
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from shelfspark import Catalog, DataFolder
from shelfspark.learning.author_matching import match_author_records
from shelfspark.learning.bio_themes import ThemeSettings, cluster_author_bios
from shelfspark.learning.edition_kind import predict_edition_kind
from shelfspark.learning.work_rating import predict_work_rating
from shelfspark.queries import models
from tests.helpers import assert_same_rows, make_catalog


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return DataFolder(spark, sample_dir)


def changed(catalog: Catalog, **overrides) -> Catalog:
    return Catalog.of(catalog.spark, **{**catalog.tables(), **overrides})


def predictions_by_key(rows) -> dict:
    return {key: prediction for key, _, prediction in rows}


def test_edition_kind_beats_publisher_baseline_without_label_leakage(sample):
    rows = predict_edition_kind(sample).collect()
    digital = {row.isbn10 for row in sample.digital_editions.collect()}
    physical = {row.isbn10 for row in sample.physical_editions.collect()}
    labels_by_publisher = defaultdict(list)
    for isbn, split, _ in rows:
        expected_split = "test" if isbn[8:9] in ("0", "1") else "train"
        assert split == (
            expected_split if (isbn in digital) != (isbn in physical) else "unlabelled"
        )
        labels_by_publisher[isbn[:2]] += [isbn in digital] if split == "train" else []
    test_rows = [
        (isbn, isbn in digital, p_digital)
        for isbn, split, p_digital in rows
        if split == "test"
    ]
    baseline_brier = fmean(
        (label - fmean(labels_by_publisher[isbn[:2]])) ** 2
        for isbn, label, _ in test_rows
    )
    assert (
        fmean((label - p_digital) ** 2 for _, label, p_digital in test_rows)
        < baseline_brier
    )

    is_train = ~F.substring("isbn10", 9, 1).isin("0", "1")
    masked_catalog = changed(
        sample, digital_editions=sample.digital_editions.filter(is_train)
    )
    masked_df = predict_edition_kind(masked_catalog)
    assert predictions_by_key(masked_df.collect()) == pytest.approx(
        predictions_by_key(rows), abs=1e-9
    )


def test_work_rating_beats_mean_baseline_without_label_leakage(sample):
    rows = predict_work_rating(sample).collect()
    latest_ratings = {row.wid: row for row in sorted(sample.ratings.collect())}
    labels = {
        wid: float(row.avg_rating)
        for wid, row in latest_ratings.items()
        if (row.cnt or 0) > 0 and 1 <= (row.avg_rating or 0) <= 5
    }
    for wid, split, _ in rows:
        is_test = wid in labels and latest_ratings[wid].rid % 5 == 0
        assert split == (
            "test" if is_test else "train" if wid in labels else "unlabelled"
        )
    train_mean = fmean(labels[wid] for wid, split, _ in rows if split == "train")
    test_rows = [
        (labels[wid], predicted) for wid, split, predicted in rows if split == "test"
    ]
    rmse = fmean((label - predicted) ** 2 for label, predicted in test_rows) ** 0.5
    assert (
        rmse < 0.95 * fmean((label - train_mean) ** 2 for label, _ in test_rows) ** 0.5
    )

    masked_rating = F.when(F.col("rid") % 5 == 0, Decimal("1.00")).otherwise(
        F.col("avg_rating")
    )
    masked_catalog = changed(
        sample, ratings=sample.ratings.withColumn("avg_rating", masked_rating)
    )
    masked_df = predict_work_rating(masked_catalog)
    assert predictions_by_key(masked_df.collect()) == pytest.approx(
        predictions_by_key(rows), abs=1e-9
    )


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_models_cover_every_row_of_messy_and_empty_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    data = DataFolder(spark, folder)
    kinds_df = models.predict_edition_kind(spark, folder).filter(
        "p_digital BETWEEN 0 AND 1"
    )
    ratings_df = models.predict_work_rating(spark, folder).filter(
        "predicted BETWEEN 1 AND 5"
    )
    assert_same_rows(kinds_df.select("isbn10"), data.editions.select("isbn10"))
    assert_same_rows(ratings_df.select("wid"), data.works.select("wid"))
    assert_same_rows(
        models.match_author_records(spark, folder).select("aid", "name"), data.authors
    )
    with_bio_df = data.authors.join(
        data.bios.filter("b_text != ''"), "aid", "left_semi"
    )
    assert_same_rows(
        models.cluster_author_bios(spark, folder).select("aid", "name"), with_bio_df
    )


def test_bio_clustering_recovers_synthetic_topics(spark):
    rng = random.Random(0)
    topics = ["sea", "war", "food", "love"]
    authors, bios = [], []
    for i in range(240):
        topic = topics[i % 4]
        words = [topic + letter for letter in rng.sample("abcdefghijklmnopqrst", 6)]
        words += ["any" + letter for letter in rng.sample("abcdefghijklmnopqrst", 3)]
        authors.append((f"{topic}-{i}", f"Writer {i}"))
        bios.append((f"{topic}-{i}", i, "The writer of " + " ".join(words), "OpenLib"))
    unrelated_bio = " ".join("war" + letter for letter in "abcdefghijklm")
    bios.append(("sea-0", 1000, f"Not them: {unrelated_bio}", "Wikipedia"))
    authors.append(("mute", "Mute"))
    bios.append(("mute", 1001, "1987, 1988.", "Wikipedia"))

    rows = cluster_author_bios(
        make_catalog(spark, authors=authors, bios=bios), themes=4
    ).collect()
    (unclustered,) = [row for row in rows if row.theme is None]
    assert (unclustered.aid, unclustered.verified) == ("mute", False)
    clustered = [(row.aid.split("-")[0], row) for row in rows if row.theme]
    topic_theme_pairs = {(topic, row.theme) for topic, row in clustered}
    assert sorted(theme for _, theme in topic_theme_pairs) == [1, 2, 3, 4]
    assert all(
        word.startswith(topic) for topic, row in clustered for word in row.theme_words
    )


def test_author_matching_requires_similar_name_and_evidence(spark):
    long_bio = " ".join(f"word{i}" for i in range(60))
    records = [
        ("A1", "Adaline Valemont", "Ash", None, "A1", "work"),
        ("A2", " ADALINE  VALEMONT", "ash ", None, "A1", "work"),
        ("A3", "Valémont, Adaline", "Ash", "She sails.", "A1", "both"),
        ("A4", "Adaline Q. Valemont", None, "she  sails.\n", "A1", "biography"),
        ("A5", "Adaline Valemnot", "Ash", None, "A1", "work"),
        ("A6", "Adaline Valemont", "Elm", "Another life.", "A6", None),
        ("B1", "Jon Reed", "Ash", None, "B1", None),
        ("B2", "Jan Reed", "Ash", None, "B2", None),
        ("C1", "Cyril A. Dunmore", "Oak", None, "C1", None),
        ("C2", "Cyril B. Dunmore", "Oak", None, "C2", None),
        ("E1", "Edda Moss", None, long_bio, "E1", "biography"),
        ("E2", "Edda Moss", None, f"{long_bio} and a sequel", "E1", "biography"),
        ("D1", "", "Oak", None, "D1", None),
        ("D2", "", "Oak", None, "D2", None),
    ]
    catalog = make_catalog(
        spark,
        authors=[record[:2] for record in records],
        works=[(f"W{aid}", title, None) for aid, _, title, *_ in records if title],
        work_authors=[(f"W{aid}", aid) for aid, *_ in records],
        bios=[(aid, 1, text, "OpenLib") for aid, _, _, text, *_ in records]
        + [(aid, 2, "One page for all namesakes.", "Wikipedia") for aid, *_ in records],
    )
    expected = [
        (aid, name, person_aid, {"A1": 5, "E1": 2}.get(person_aid, 1), evidence)
        for aid, name, _, _, person_aid, evidence in records
    ]
    assert_same_rows(match_author_records(catalog), expected)


def test_theme_settings_control_vocabulary_filtering(spark):
    authors = [(f"A{i}", "Ada") for i in range(4)]
    texts = ["sails north", "sails south", "sails east", "bakes bread"]
    bios = [(aid, 1, text, "OpenLib") for (aid, _), text in zip(authors, texts)]
    catalog = make_catalog(spark, authors=authors, bios=bios)
    assert cluster_author_bios(catalog, 2).filter("theme > 0").count() == 0
    permissive_settings = ThemeSettings(min_texts=1, max_term_share=1.0, tolerance=1e-4)
    assert (
        cluster_author_bios(catalog, 2, permissive_settings).filter("theme > 0").count()
        == 4
    )


def resolve_author_duplicates(spark, credits: list[tuple]) -> dict[str, str]:
    """Map each duplicate aid to its canonical (lowest) aid, given (aid, name, wid, title) rows."""
    catalog = make_catalog(
        spark,
        authors={(aid, name) for aid, name, _, _ in credits},
        works={(wid, title, None) for _, _, wid, title in credits},
        work_authors={(wid, aid) for aid, _, wid, _ in credits},
    )
    duplicates_df = match_author_records(catalog).filter("aid != person_aid")
    return dict(duplicates_df.select("aid", "person_aid").collect())


def test_generic_titles_and_unambiguous_initials_match_only_on_shared_work(spark):
    credits = [("A1", "John Smith", "W1", "Poems"), ("A2", "John Smith", "W2", "Poems")]
    credits += [
        ("B1", "J. Rowland", "W3", "Ash"),
        ("B2", "Joanne Rowland", "W3", "Ash"),
    ]
    credits += [
        (f"C{name}", f"{name} Vale", "W4", "Elm") for name in ("A.", "Al", "Ada")
    ]
    credits += [("D1", "Edda Moss", "W5", "Poems"), ("D2", "Moss, Edda", "W5", "Poems")]
    assert resolve_author_duplicates(spark, credits) == {"B2": "B1", "D2": "D1"}


def test_author_matching_precision_and_recall_with_common_names_and_titles(spark):
    rng = random.Random(0)

    def generate_phrase() -> str:
        return " ".join("".join(rng.choices("abdeiklmnorstu", k=7)) for _ in range(2))

    common_names = [generate_phrase() for _ in range(10)]
    common_titles = [generate_phrase() for _ in range(40)]
    credits, expected = [], {}
    for i in range(1500):
        name = rng.choice(common_names) if i % 3 == 0 else generate_phrase()
        unique_title = generate_phrase()
        credits.append((f"A{i}", name, f"W{i}", unique_title))
        credits.append((f"A{i}", name, f"V{i}", rng.choice(common_titles)))
        if i % 10 == 0:
            # Half of the duplicate authors link to the same work, and half to a duplicate of it.
            wid = f"U{i}" if i % 20 else f"W{i}"
            credits.append((f"B{i}", name.upper(), wid, unique_title))
            expected[f"B{i}"] = f"A{i}"
    actual = resolve_author_duplicates(spark, credits)
    true_positives = len(actual.items() & expected.items())
    assert true_positives >= 0.99 * len(actual) and true_positives >= 0.8 * len(
        expected
    )
