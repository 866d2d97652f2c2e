"""Parse dates from free text such as ``Mar 05, 1987``, ``1987-03`` or ``c1987``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = (
    "january february march april may june july august september october november december"
).split()

# Supported formats: Y is a year, M a month number, N a month name and D a day.
_DATE_FORMATS = ("Y", "Y-M", "Y M", "Y-M-D", "N Y", "N D, Y", "Y N", "Y N D")
_TOKEN_PATTERNS = {
    "Y": "[0-9]{4}",
    "M": "[0-9]{1,2}",
    "D": "[0-9]{1,2}",
    "N": "(?:{})".format("|".join(f"{month[:3]}(?:{month[3:]})?" for month in _MONTHS)),
}
_DATE_PATTERN = r"(?i)\A *(?:{}) *\z".format(
    "|".join(_DATE_FORMATS).translate(str.maketrans(_TOKEN_PATTERNS))
)

_MICROS_PER_HOUR = 3_600_000_000


def year_of(text: Column) -> Column:
    """Extract the first sequence of exactly four ASCII digits as the year, or null if absent."""
    return F.regexp_substr(text, F.lit("(?<![0-9])[0-9]{4}(?![0-9])")).cast("int")


def extract_month_and_day(text: Column) -> Column:
    """Extract the month and day, where present, as an array of zero, one or two integers.

    Return null unless the entire string matches a supported format. Values are not range-checked.
    """
    month_abbr = F.lower(F.regexp_extract(text, "[A-Za-z]{3}", 0))
    month_number = F.array_position(
        F.lit([month[:3] for month in _MONTHS]), month_abbr
    ).cast("int")
    numeric_parts = F.regexp_extract_all(
        text, F.lit("(?<![0-9])[0-9]{1,2}(?![0-9])"), 0
    )
    date_parts = F.concat(
        F.array_remove(F.array(month_number), 0), numeric_parts.cast("array<int>")
    )
    return F.when(text.rlike(_DATE_PATTERN), date_parts)


def is_valid_date(year: Column, month: Column, day: Column) -> Column:
    """Check for a valid Gregorian date, treating a null month or day as a wildcard."""
    one, zero = F.lit(1), F.lit(0)
    midnight = F.try_make_timestamp_ntz(
        year, F.coalesce(month, one), F.coalesce(day, one), zero, zero, zero
    )
    return midnight.isNotNull() & (year > 0)


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
