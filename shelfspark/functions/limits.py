"""Validate raw values against column constraints and convert them for storage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.schema import RATING_DECIMAL, TEXT, Field

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def too_long(text: Column, field: Field) -> Column:
    """Check whether the text exceeds the maximum length, ignoring trailing spaces. Never null."""
    if field.max_length is None:
        return F.lit(False)
    return text.isNotNull() & (F.length(F.rtrim(text)) > field.max_length)


def trim_excess_padding(text: Column, field: Field) -> Column:
    """Trim spaces beyond the maximum length. Values that would still be too long are unchanged."""
    if field.max_length is None:
        return text
    return F.when(too_long(text, field), text).otherwise(
        text.substr(1, field.max_length)
    )


def misfit(text: Column, field: Field) -> Column:
    """Return an error code (``too_long``, ``not_a_number``, ``out_of_range``), or null if valid."""
    if field.sql_type == TEXT:
        return F.when(too_long(text, field), "too_long")
    is_number = text.rlike(
        _DECIMAL_PATTERN if field.sql_type == RATING_DECIMAL else _INTEGER_PATTERN
    )
    overflows = text.isNotNull() & text.try_cast(field.sql_type).isNull()
    return F.when(~is_number, "not_a_number").when(overflows, "out_of_range")


def stored_value(text: Column, field: Field) -> Column:
    """Convert a valid string to the field's type. Decimals are rounded half away from zero."""
    return (
        trim_excess_padding(text, field)
        if field.sql_type == TEXT
        else text.try_cast(field.sql_type)
    )
