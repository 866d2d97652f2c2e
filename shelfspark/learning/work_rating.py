"""Predict each work's rating from its authors' other works, its year and its editions."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.learning.features import clamp, date_features
from shelfspark.operators.joins import skew_join
from shelfspark.plans.ratings import current_ratings
from shelfspark.scratch import materialize

_LOWEST, _HIGHEST = 1.0, 5.0
_FEATURES = ["author_lift", "log_authors", "log_isbns", "era", "undated"]
# Smoothing pseudo-count of average works per author, which limits the effect of a single rating.
_PRIOR_WORKS = 1.0
# Ridge penalty, expressed as an equivalent number of training rows.
_PRIOR_ROWS = 5.0


def predict_work_rating(catalog: Catalog) -> DataFrame:
    """Return (wid, split, predicted) for every work, using ridge regression.

    A work is labelled if its current rating has votes and an average from 1 to 5. Those whose rid
    is divisible by 5 are held out as ``test``, and the model is fitted on the rest (``train``).
    """
    has_label = F.col("avg_rating").between(_LOWEST, _HIGHEST) & (F.col("cnt") > 0)
    split = F.when(has_label, F.when(F.col("rid") % 5 == 0, "test").otherwise("train"))
    works = materialize(
        catalog.works.join(current_ratings(catalog.ratings), "wid", "left")
        .withColumns({"split": split.otherwise("unlabelled")})
        .withColumns(date_features(F.col("first_publish_date")))
        .withColumn(
            "label",
            F.when(F.col("split") == "train", F.col("avg_rating").cast("double")),
        )
        .select("wid", "split", "label", "era", "undated")
    )
    n_train, mean, stddev = works.agg(
        F.count("label"), F.avg("label"), F.std("label")
    ).first()
    if not stddev:
        return works.select("wid", "split", F.lit(mean or 3.0).alias("predicted"))

    isbn_features = catalog.editions.groupBy("wid").agg(
        F.log1p(F.count("*")).alias("log_isbns")
    )
    examples = materialize(
        works.join(_author_features(catalog.work_authors, works, mean), "wid", "left")
        .join(isbn_features, "wid", "left")
        .fillna(0.0, _FEATURES)
    )
    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        examples
    )
    estimator = LinearRegression(regParam=_PRIOR_ROWS / n_train, solver="normal")
    scored = estimator.fit(examples.filter(F.col("split") == "train")).transform(
        examples
    )
    predicted = clamp(F.col("prediction"), _LOWEST, _HIGHEST)
    return scored.select("wid", "split", predicted.alias("predicted"))


def _author_features(
    work_authors: DataFrame, works: DataFrame, mean: float
) -> DataFrame:
    """Compute, per work, how far above the mean its authors' other training works are rated.

    This is leave-one-out target encoding: the work's own label is excluded, so the feature has the
    same meaning for training and unseen works.
    """
    work_lifts = skew_join(
        work_authors, works.select("wid", (F.col("label") - mean).alias("lift")), "wid"
    )
    author_stats = work_lifts.groupBy("aid").agg(
        F.sum("lift").alias("total"), F.count("lift").alias("rated")
    )
    other_lift_sum = F.zeroifnull("total") - F.zeroifnull("lift")
    n_other_works = F.col("rated") - F.col("lift").isNotNull().cast("long")
    return (
        skew_join(work_lifts, author_stats, "aid")
        .groupBy("wid")
        .agg(
            F.avg(other_lift_sum / (n_other_works + _PRIOR_WORKS)).alias("author_lift"),
            F.log1p(F.count("*")).alias("log_authors"),
        )
    )
