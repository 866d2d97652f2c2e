"""Encode and decode plain-text SQL dump rows: tab-separated fields with backslash escapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.schema import Table

END_MARKER = "\\."
NULL_FIELD = "\\N"

_BACKSLASH = "\\"
# Control characters and their escape sequences in the dump format.
_ESCAPES = {
    "\b": "\\b",
    "\f": "\\f",
    "\n": "\\n",
    "\r": "\\r",
    "\t": "\\t",
    "\v": "\\v",
}

_HEADER_PATTERN = r"\ACOPY public\.([^\t]+?) \(([^\t]*)\) FROM stdin;\z"
_SETVAL_PATTERN = (
    r"\ASELECT pg_catalog\.setval\('public\.(\w+)_seq', ([0-9]+)(, \w+)?\);\z"
)


def format_copy_header(table: Table) -> str:
    """Build the COPY header that starts the table's data block."""
    return f"COPY public.{table.name} ({', '.join(table.columns)}) FROM stdin;"


def format_setval(table: Table, last_id: int) -> str:
    """Build the ``setval`` statement recording the last id issued for the table's serial column."""
    return f"SELECT pg_catalog.setval('public.{table.name}_{table.serial}_seq', {last_id}, true);"


def is_marker(line: Column) -> Column:
    """Check whether a line is a COPY header or an end-of-data marker."""
    return (line == END_MARKER) | (
        line.startswith("COPY ") & line.rlike(_HEADER_PATTERN)
    )


def parse_copy_header(header: Column) -> tuple[Column, Column]:
    """Extract the table name and column names from a COPY header."""
    columns = F.split(F.regexp_extract(header, _HEADER_PATTERN, 2), ",")
    return F.regexp_extract(header, _HEADER_PATTERN, 1), F.transform(
        columns, lambda name: F.trim(name)
    )


def is_setval(line: Column) -> Column:
    return line.startswith("SELECT ") & line.rlike(_SETVAL_PATTERN)


def parse_setval(line: Column) -> tuple[Column, Column]:
    """Extract ``<table>_<column>`` and the sequence value (or null) from a ``setval`` statement."""
    return F.regexp_extract(line, _SETVAL_PATTERN, 1), F.regexp_extract(
        line, _SETVAL_PATTERN, 2
    ).try_cast("long")


def encode_row(table: Table) -> Column:
    """Serialize a table row as a dump line."""
    return F.concat_ws(
        "\t", *[_encode_field(F.col(name).cast("string")) for name in table.columns]
    )


def decode_row(line: Column) -> Column:
    """Split a dump line into decoded fields without validating the field count."""
    fields = F.split(line, "\t")
    return F.when(
        line.contains(_BACKSLASH), F.transform(fields, _decode_field)
    ).otherwise(fields)


def _encode_field(text: Column) -> Column:
    for character, escape in {_BACKSLASH: _BACKSLASH * 2, **_ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(NULL_FIELD))


def _decode_field(field: Column) -> Column:
    # Split on escaped backslashes first, so every remaining backslash starts an escape sequence.
    segments = F.transform(F.split(field, r"\\\\"), _unescape_segment)
    return F.when(field != NULL_FIELD, F.array_join(segments, _BACKSLASH))


def _unescape_segment(piece: Column) -> Column:
    for character, escape in _ESCAPES.items():
        piece = F.replace(piece, F.lit(escape), F.lit(character))
    return F.regexp_replace(piece, r"(?s)\\(.)", "$1")
