"""Feature engineering helpers shared by several models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.dates import year_of


def clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def date_features(date_text: Column) -> dict[str, Column]:
    """Return ``era``, the year scaled to about -4 to 2, and ``undated``, a 0/1 missing-year flag.

    The year is clamped so that a mistyped value cannot dominate a linear model.
    """
    year = year_of(date_text)
    return {
        "era": (clamp(F.coalesce(year, F.lit(2000)), 1900, 2050) - 2000) / 25,
        "undated": year.isNull().cast("double"),
    }
