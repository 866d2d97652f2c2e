"""Helpers to avoid repeated evaluation of Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(expression: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so downstream filters do not recompute it.

    Predicate pushdown inlines the expression into a filter once per reference. Spark cannot push
    the filter past an explode, even of a single-element array.
    """
    return F.explode(F.array(expression))
