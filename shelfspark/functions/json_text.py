"""Strict JSON parsing with Spark's built-in parser."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.schema import RATING_DECIMAL, VOTES

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# By default, Spark treats JSON with deep nesting or very long numbers as malformed.
_NO_LENGTH_LIMITS = dict.fromkeys(("maxNumLen", "maxStringLen"), str(2**31 - 1))
_NO_LIMITS = {**_NO_LENGTH_LIMITS, "maxNestingDepth": str(2**31 - 1)}
_WHITESPACE_PATTERN = r"[ \t\r\n]*"


def read_json(text: Column, schema: str) -> Column:
    """Parse the fields declared in ``schema``, regardless of other values' depth or length."""
    return F.from_json(text, schema, _NO_LIMITS)


def is_json_object(text: Column, allow_empty: bool = True) -> Column:
    """Check whether the entire string is a single valid JSON object. Never null.

    Spark's JSON functions ignore content after the first value. To detect it, parse the input as
    the first element of an array, followed by a sentinel containing the input's hash. The sentinel
    is the second element only if the input is exactly one value.
    """
    prefix_pattern = rf"\A{_WHITESPACE_PATTERN}\{{" + (
        "" if allow_empty else f'{_WHITESPACE_PATTERN}"'
    )
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    elements = F.from_json(
        wrapped_json, "array<struct<_seal:string>>", _STRICT_OPTIONS | _NO_LIMITS
    )
    return F.coalesce(
        text.rlike(prefix_pattern) & (F.get(elements, 1)["_seal"] == sentinel),
        F.lit(False),
    )


def _extract_value(
    text: Column, path: tuple[str, ...], sql_type: str, options: dict[str, str]
) -> Column:
    schema = reduce(
        lambda inner, name: f"struct<{name}:{inner}>", reversed(path), sql_type
    )
    return reduce(
        lambda parent, name: parent[name], path, F.from_json(text, schema, options)
    )


def extract_json_string(text: Column, *path: str) -> Column:
    """Extract the JSON string at a path, or return null for any other value type.

    Spark can read any JSON value as a string, so only a variant distinguishes 5 from "5". Variants
    are built recursively, so they are evaluated only for values whose type is ambiguous.
    """
    string_value = _extract_value(text, path, "string", _NO_LIMITS)
    variant = _extract_value(text, path, "variant", _NO_LENGTH_LIMITS)
    is_ambiguous = string_value.rlike(
        r"(?s)\A(\{.*\}|\[.*\]|true|false|-?[0-9][0-9.eE+-]*)\z"
    )
    return F.when(
        ~is_ambiguous | (F.schema_of_variant(variant) == "STRING"), string_value
    )


def build_string_schema(*names: str) -> str:
    """Build a schema that reads the named fields as raw strings and ignores all other fields."""
    return f"struct<{', '.join(f'{name}:string' for name in names)}>"


def has_json_field(text: Column, *path: str) -> Column:
    """Check whether a field is present, even if its value is null. Never null for non-null input.

    Unlike a struct, a map distinguishes missing fields from null ones. If a sibling is too deeply
    nested to parse into a map, fall back to searching the raw JSON for the field name.
    """
    fields = _extract_value(text, path[:-1], "map<string,string>", _NO_LIMITS)
    return F.coalesce(
        F.map_contains_key(fields, path[-1]),
        text.rlike(f'"{path[-1]}"{_WHITESPACE_PATTERN}:'),
    )


def extract_rating_values(
    text: Column,
    path: tuple[str, ...],
    fields: Column,
    count_field: str,
    average_field: str,
) -> dict[str, Column]:
    """Return ``cnt``, ``avg_rating`` and the validity flag ``fit`` for the JSON object at a path.

    ``fields`` holds the object's ``count_field`` and ``average_field`` as strings. A missing count
    uses the column default, while an explicit null is preserved. The average is rounded to two
    decimal places from the original digits rather than from a double.
    """
    vote_count = fields[count_field].try_cast(VOTES.sql_type)
    has_count = fields[count_field].isNotNull() | (
        fields.isNotNull() & has_json_field(text, *path, count_field)
    )
    # Handle extreme exponents by magnitude alone, since exact arithmetic would expand them.
    magnitude = F.abs(fields[average_field].try_cast("double"))
    rounded = _extract_value(text, (*path, average_field), RATING_DECIMAL, _NO_LIMITS)
    avg_rating = F.when(magnitude < 0.001, F.lit(0).cast(RATING_DECIMAL)).when(
        magnitude < 10, rounded
    )
    return {
        "cnt": F.when(has_count, vote_count).otherwise(VOTES.default),
        "avg_rating": avg_rating,
        "fit": fields.isNotNull()
        & (fields[count_field].isNull() | vote_count.isNotNull())
        & (fields[average_field].isNull() | avg_rating.isNotNull()),
    }
