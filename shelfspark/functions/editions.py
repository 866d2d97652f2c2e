"""ISBN-10 validation and edition format classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats containing any of these keywords are classified as digital.
DIGITAL_KEYWORDS = ("audio", "digital", "ebook", "electronic")

# Sentinel for an unknown ISBN. Sharing it does not imply that two works are related.
PLACEHOLDER_ISBN = "0000000000"


def is_valid_isbn(isbn: Column) -> Column:
    """Check that a stored ISBN is nine ASCII digits plus a digit or uppercase X. Never null."""
    return isbn.isNotNull() & isbn.rlike(r"\A[0-9]{9}[0-9X]\z")


def clean_isbn(raw: Column) -> Column:
    """Normalize a raw ISBN, or return null if invalid. Only a trailing ``x`` is corrected."""
    isbn = F.replace(raw, F.lit("x"), F.lit("X"))
    return F.when(is_valid_isbn(isbn), isbn)


def isbn_check_digit(digits: Column) -> Column:
    """Compute the ISBN-10 check digit from the first nine digits, given as a single number."""
    weighted_sum = sum(
        (digits / 10 ** (9 - position)).cast("int") % 10 * position
        for position in range(1, 10)
    )
    return F.substring(F.lit("0123456789X"), weighted_sum % 11 + 1, 1)


def publisher_prefix(isbn: Column) -> Column:
    """Return the prefix shared by ISBNs from the same publisher."""
    return isbn.substr(1, 2)


def format_kind(edition_format: Column) -> Column:
    """Classify a format as ``digital`` or ``physical``, or return null if it is null or empty."""
    is_digital = F.lower(edition_format).rlike("|".join(DIGITAL_KEYWORDS))
    return F.when(is_digital, "digital").when(edition_format != "", "physical")
