"""Predict the probability that an edition is digital from its publisher and publication year."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.functions.editions import publisher_prefix
from shelfspark.learning.features import date_features
from shelfspark.operators.joins import skew_join
from shelfspark.plans.reports import editions_with_kinds
from shelfspark.scratch import materialize

_FEATURES = ["publisher", "era", "undated"]
# Prior variance of each coefficient, in log odds. It shrinks rare publishers towards the average.
_PRIOR_VARIANCE = 4.0


def predict_edition_kind(catalog: Catalog) -> DataFrame:
    """Return (isbn10, split, p_digital) for every edition, using logistic regression.

    An ISBN is labelled if it appears in exactly one format table. Labelled ISBNs whose ninth
    character is 0 or 1 are held out as ``test``, and the model is fitted on the rest (``train``).
    Editions with identical features are pre-aggregated, so the optimiser iterates over weighted
    groups instead of individual editions.
    """
    split = (
        F.when(F.col("digital") == F.col("physical"), "unlabelled")
        .when(F.substring("isbn10", 9, 1).isin("0", "1"), "test")
        .otherwise("train")
    )
    features = {
        # Spark ML does not accept the empty string as a category.
        "publisher": F.concat(F.lit("#"), publisher_prefix(F.col("isbn10"))),
        **date_features(F.col("publish_date")),
    }
    editions = editions_with_kinds(catalog).withColumns({"split": split, **features})
    editions = materialize(editions.select("isbn10", "split", "digital", *_FEATURES))

    label = F.when(F.col("split") == "train", F.col("digital").cast("double"))
    groups = materialize(editions.groupBy(*_FEATURES, label.alias("label")).count())
    predictions = _predict_probabilities(
        groups.filter(F.col("label").isNotNull()), groups.select(_FEATURES).distinct()
    )
    return skew_join(editions, predictions, _FEATURES).select(
        "isbn10", "split", "p_digital"
    )


def _predict_probabilities(training: DataFrame, to_score: DataFrame) -> DataFrame:
    n_total, n_digital = training.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()
    if not n_total or n_digital in (0, n_total):
        return to_score.withColumn(
            "p_digital", F.lit(n_digital / n_total if n_total else 0.5)
        )

    formula = "label ~ " + " + ".join(_FEATURES)
    encoder = RFormula(formula=formula, handleInvalid="keep").fit(training)
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1 / (_PRIOR_VARIANCE * n_total),
        standardization=False,
        tol=1e-5,
    )
    scored = estimator.fit(encoder.transform(training)).transform(
        encoder.transform(to_score)
    )
    probability = vector_to_array(F.col("probability"))[1]
    return materialize(scored.select(*_FEATURES, probability.alias("p_digital")))
