"""Point lookups on tables whose file layout is optimised for access by key.

Key predicates are pushed down to the Parquet reader, which skips row groups based on their
statistics or Bloom filters.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.operators.joins import semi_join
from shelfspark.schema import DIGITAL, PHYSICAL
from shelfspark.session import run_concurrently

# Above this many keys, use a semi join instead of a filter.
_MAX_FILTER_KEYS = 64


def lookup(
    catalog: Catalog, table_name: str, column: str, *values: str | int
) -> DataFrame:
    """Return the rows whose ``column`` (wid, aid, isbn10 or rid) matches any of ``values``."""
    # Use ORed equality predicates because Spark pushes a long IN list down only as a range.
    predicates = [F.col(column) == value for value in values]
    return catalog[table_name].filter(reduce(or_, predicates, F.lit(False)))


def get_work_record(catalog: Catalog, wid: str) -> Catalog:
    """Return a catalogue of all rows related to a work, or an empty one if it does not exist."""
    table_names = ("works", "work_authors", "ratings", "editions")
    work_tables = {name: lookup(catalog, name, "wid", wid) for name in table_names}
    is_missing, author_tables, format_tables = run_concurrently(
        catalog.spark,
        work_tables["works"].isEmpty,
        lambda: _get_related_rows(
            catalog, work_tables["work_authors"], "aid", "authors", "bios"
        ),
        lambda: _get_related_rows(
            catalog, work_tables["editions"], "isbn10", DIGITAL.name, PHYSICAL.name
        ),
    )
    return Catalog.of(
        catalog.spark,
        **({} if is_missing else work_tables | author_tables | format_tables),
    )


def _get_related_rows(
    catalog: Catalog, df: DataFrame, join_key: str, *table_names: str
) -> dict[str, DataFrame]:
    """Return the rows of each named table that match ``df`` on ``join_key``."""
    key_values = [
        value for (value,) in df.select(join_key).limit(_MAX_FILTER_KEYS + 1).collect()
    ]
    if len(key_values) <= _MAX_FILTER_KEYS:
        return {
            name: lookup(catalog, name, join_key, *key_values) for name in table_names
        }
    return {name: semi_join(catalog[name], df, join_key) for name in table_names}
