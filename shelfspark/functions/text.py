"""Helpers for cleaning and comparing free text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F; U+3000 is the highest such code point.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def key_id(key: Column) -> Column:
    """Extract the id after the last slash in a key such as ``/works/W1``."""
    return F.substring_index(key, "/", -1)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def plain(text: Column) -> Column:
    """Normalize text by lowercasing, trimming and collapsing consecutive spaces."""
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")


def format_key(columns: Iterable[str]) -> Column:
    """Format a single-column or composite key as one string for cross-table reports."""
    return F.concat_ws("|", *columns)


def fields_as_strings(columns: Iterable[str]) -> Column:
    """Return a row's values as a string array named ``fields`` for cross-table reports."""
    return F.array([F.col(column).cast("string") for column in columns]).alias("fields")


def lookup_value(text: Column, mapping: Mapping[str, object]) -> Column:
    """Look up the text in a small static mapping, returning null if it is not found."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[text]
