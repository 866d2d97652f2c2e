"""Cluster authors into themes for browsing, based on the text of their biographies.

Short texts are too sparse to run k-means directly on term vectors, so each author is first
projected into a low-dimensional space (latent semantic analysis) and the projections are clustered.
Words are hashed to a fixed number of *terms*, which bounds the size of the model, and only the
model is collected to the driver. Both fits run until convergence.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.functions.evaluation import prevent_filter_pushdown
from shelfspark.operators.winners import top_per_group
from shelfspark.plans.integrity import join_bios_with_authors
from shelfspark.schema import ENCYCLOPEDIA_SOURCE
from shelfspark.scratch import materialize

# Extra latent dimensions beyond one per theme, so that a weak theme is not lost to noise.
_OVERSAMPLING_DIMENSIONS = 4
_UNLIMITED = 2**31 - 1
_CLUSTERS_PER_THEME = 4
_WORDS_PER_THEME = 6


@dataclass(frozen=True)
class ThemeSettings:
    """Hyperparameters for theme clustering.

    Attributes:
        terms: the number of hash buckets (terms) that words are mapped to.
        min_texts: the minimum document frequency. Rarer terms link no authors and are dropped.
        max_term_share: the maximum document frequency, as a fraction of the texts. More common
            terms do not distinguish themes and are dropped.
        tolerance: the convergence threshold, applied to the relative gain in captured variance
            for the latent space and to the angle that each centroid moves for k-means.
    """

    terms: int = 2**17
    min_texts: int = 2
    max_term_share: float = 0.5
    tolerance: float = 0.01


def cluster_author_bios(
    catalog: Catalog, themes: int, settings: ThemeSettings = ThemeSettings()
) -> DataFrame:
    """Cluster the authors who have a biography into at most ``themes`` themes.

    Returns (aid, name, theme, theme_words, verified). Themes are numbered from 1, largest first,
    and ``theme_words`` are a theme's most distinctive words. Both are null for an author whose
    texts have no informative term. ``verified`` is false where the only text is an encyclopedia
    page that does not name the author; such a page is ignored if the author has a trusted text.
    """
    if themes < 2:
        raise ValueError(f"There must be at least two themes, not {themes}.")
    if settings.tolerance <= 0:
        raise ValueError(f"The tolerance must be positive, not {settings.tolerance}.")
    terms = F.transform(
        "words", lambda word: F.pmod(F.hash(word), F.lit(settings.terms))
    )
    authors = materialize(
        _tokenize_author_bios(catalog).withColumn("terms", F.array_distinct(terms))
    )
    # Deduplicate so that a text shared by many authors, such as a disambiguation page, counts once.
    texts = materialize(authors.select("terms").distinct())
    doc_freqs = _document_frequencies(texts, settings)
    if len(doc_freqs) == 0:
        theme_types = {"theme": "int", "theme_words": "array<string>"}
        clustered = authors.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in theme_types.items()}
        )
    else:
        space = _fit_latent_space(
            texts, doc_freqs, themes + _OVERSAMPLING_DIMENSIONS, settings.tolerance
        )
        projections = space.features(texts), space.features(authors)
        assignments = _assign_themes(*projections, themes, settings.tolerance)
        clustered = materialize(authors.join(assignments, "aid", "left"))
        # Safe to broadcast: one row per theme.
        clustered = clustered.join(
            F.broadcast(_top_theme_words(clustered)), "theme", "left"
        )
    return clustered.select("aid", "name", "theme", "theme_words", "verified")


def _tokenize_author_bios(catalog: Catalog) -> DataFrame:
    """Return (aid, name, verified, words). An author has at most one biography per source."""
    is_trusted = F.col("names_author") | (F.col("source") != ENCYCLOPEDIA_SOURCE)
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("b_text"), F.lit(r"[\p{L}\p{M}]{2,}"), 0)
    )
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    texts = F.collect_list(F.struct(is_trusted.alias("trusted"), words.alias("words")))
    preferred_words = F.flatten(
        F.filter("texts", lambda text: text["trusted"] == F.col("verified"))["words"]
    )
    return (
        join_bios_with_authors(catalog)
        .groupBy("aid", "name")
        .agg(F.max(is_trusted).alias("verified"), texts.alias("texts"))
        .select(
            "aid",
            "name",
            "verified",
            F.array_except(preferred_words, stop_words).alias("words"),
        )
    )


def _document_frequencies(texts: DataFrame, settings: ThemeSettings) -> pa.Table:
    """Return the document frequency of each informative term; at most ``settings.terms`` rows."""
    counts = texts.select(F.explode("terms").alias("term")).groupBy("term").count()
    doc_freqs = counts.withColumn("share", F.col("count") / texts.count())
    is_informative = (F.col("count") >= settings.min_texts) & (
        F.col("share") <= settings.max_term_share
    )
    # A term that occurs in every text would have an IDF of zero.
    return (
        doc_freqs.filter(is_informative & (F.col("share") < 1))
        .toArrow()
        .sort_by("term")
    )


@dataclass(frozen=True)
class _LatentSpace:
    """A low-dimensional basis for term vectors weighted by inverse document frequency (IDF)."""

    terms: pa.Array
    weights: np.ndarray
    directions: np.ndarray

    def placed(self, texts: DataFrame) -> DataFrame:
        """Add each text's latent projection as ``place``, dropping texts with no known term."""
        vocabulary = self.terms
        weights = self.weights
        directions = self.directions

        @F.arrow_udf("array<double>")
        def project(term_lists: pa.Array) -> pa.Array:
            matches = pc.index_in(pc.list_flatten(term_lists), vocabulary)
            row_ids = (
                pc.list_parent_indices(term_lists).filter(matches.is_valid()).to_numpy()
            )
            term_ids = matches.drop_null().to_numpy()
            norms = np.sqrt(
                np.bincount(row_ids, weights[term_ids] ** 2, len(term_lists))
            )
            normalized = weights[term_ids] / norms[row_ids]
            coords = [
                np.bincount(row_ids, normalized * axis[term_ids], len(norms))
                for axis in directions.T
            ]
            offsets = np.arange(len(norms) + 1) * len(coords)
            values = np.column_stack(coords).ravel().astype(float)
            return pa.ListArray.from_arrays(offsets, values, mask=pa.array(norms == 0))

        return texts.withColumn(
            "place", prevent_filter_pushdown(project("terms"))
        ).dropna(subset="place")

    def features(self, texts: DataFrame) -> DataFrame:
        """Add each text's projection as the ML vector ``features``, dropping zero vectors."""
        projected = self.placed(texts).filter(
            F.exists("place", lambda coordinate: coordinate != 0)
        )
        return projected.withColumn("features", array_to_vector(F.col("place")))


def _fit_latent_space(
    texts: DataFrame, doc_freqs: pa.Table, dimensions: int, tolerance: float
) -> _LatentSpace:
    """Compute the leading singular vectors of the document-term matrix by subspace iteration."""
    basis = np.random.default_rng(0).normal(
        size=(len(doc_freqs), min(dimensions, len(doc_freqs)))
    )
    basis = np.linalg.qr(basis)[0]
    space = _LatentSpace(
        doc_freqs["term"].combine_chunks(),
        -np.log(doc_freqs["share"].to_numpy()),
        basis,
    )
    axis_sums = [F.sum(F.col("place")[axis]) for axis in range(basis.shape[1])]
    prev_variance, variance = -1.0, 0.0
    while variance - prev_variance > tolerance * variance:
        occurrences = space.placed(texts).select(
            F.explode("terms").alias("term"), "place"
        )
        term_sums = occurrences.groupBy("term").agg(*axis_sums).toArrow()
        term_matrix = np.column_stack(
            term_sums.take(pc.index_in(space.terms, term_sums["term"])).columns[1:]
        )
        directions, singular_values, _ = np.linalg.svd(
            term_matrix * space.weights[:, None], full_matrices=False
        )
        space = replace(space, directions=directions)
        prev_variance = variance
        variance = singular_values.sum()
    return space


def _assign_themes(
    texts: DataFrame, authors: DataFrame, themes: int, angle_tolerance: float
) -> DataFrame:
    """Return (aid, theme), over-clustering as k-means often hits local optima with k = themes."""
    kmeans = KMeans(k=themes * _CLUSTERS_PER_THEME, distanceMeasure="cosine", seed=0)
    kmeans.setParams(maxIter=_UNLIMITED, tol=1 - np.cos(angle_tolerance))
    model = kmeans.fit(materialize(texts.select("features")))
    theme = F.lit(_merge_clusters(model, themes))[F.col("prediction")]
    return model.transform(authors).select("aid", theme.alias("theme"))


def _merge_clusters(model: KMeansModel, themes: int) -> list[int]:
    """Merge the lowest-cost pairs (Ward's method) and return each cluster's theme number."""
    centroids = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes[: len(centroids)])

    groups = [[cluster] for cluster in range(len(centroids))]
    while len(groups) > themes:
        sums = np.array([sizes[group] @ centroids[group] for group in groups])
        norms = np.linalg.norm(sums, axis=1)
        left, right = np.triu_indices(len(groups), k=1)
        merged_norms = np.linalg.norm(sums[left] + sums[right], axis=1)
        best_pair = np.argmin(norms[left] + norms[right] - merged_norms)
        groups[left[best_pair]] += groups.pop(right[best_pair])
    groups.sort(key=lambda group: -sizes[group].sum())
    theme_by_cluster = {
        cluster: theme for theme, group in enumerate(groups, 1) for cluster in group
    }
    return [theme_by_cluster[cluster] for cluster in range(len(centroids))]


def _top_theme_words(authors: DataFrame) -> DataFrame:
    """Return (theme, theme_words): each theme's top words by observed minus expected count."""
    word_counts = (
        authors.withColumn("word", F.explode("words")).groupBy("theme", "word").count()
    )
    theme_shares = authors.groupBy("theme").agg(
        (F.count("*") / authors.count()).alias("share")
    )
    # Each window partition and the broadcast table have at most one row per theme.
    totals = word_counts.withColumn(
        "total", F.sum("count").over(Window.partitionBy("word"))
    )
    order = [(F.col("count") - F.col("total") * F.col("share")).desc(), F.asc("word")]
    top_words = top_per_group(
        totals.join(F.broadcast(theme_shares), "theme"),
        "theme",
        order,
        _WORDS_PER_THEME,
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return top_words.groupBy("theme").agg(ranked["word"].alias("theme_words"))
