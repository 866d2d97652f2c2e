"""Schema definitions for the eight catalogue tables and their input datasets.

Readers, integrity checks, cascades, dumps and file layout are all driven by these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

TEXT = "string"
INT = "int"
BIGINT = "bigint"
RATING_DECIMAL = "decimal(3,2)"

# Values of bios.source: the Open Library author record and Wikipedia.
RECORD_SOURCE = "OpenLib"
ENCYCLOPEDIA_SOURCE = "Wikipedia"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` applies when the column is omitted, not when it is null."""

    name: str
    sql_type: str = TEXT
    max_length: int | None = None
    required: bool = False
    default: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        key: the primary key.
        parents: tables referenced by a foreign key with the same name as their primary key.
        unique: the columns of an additional unique constraint, if any.
        serial: the auto-increment id column, if any.
        lookup: the column that determines file layout, if different from the primary key.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    parents: tuple[Table, ...] = ()
    unique: tuple[str, ...] = ()
    serial: str | None = None
    lookup: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)

    @property
    def unique_rules(self) -> dict[str, tuple[str, ...]]:
        """Map the name of each unique constraint, including the primary key, to its columns."""
        secondary_constraints = (
            {"_".join(self.unique): self.unique} if self.unique else {}
        )
        return {"primary_key": self.key, **secondary_constraints}


AID = Field("aid", max_length=20, required=True)
WID = Field("wid", max_length=20, required=True)
ISBN10 = Field("isbn10", max_length=10, required=True)
NAME = Field("name", max_length=255, required=True)
TITLE = Field("title", max_length=255, required=True)
FIRST_PUBLISH_DATE = Field("first_publish_date", max_length=50)
PUBLISH_DATE = Field("publish_date", max_length=50)
BID = Field("bid", BIGINT, required=True)
BIO_TEXT = Field("b_text")
BIO_SOURCE = Field("source", max_length=10, required=True)
RID = Field("rid", BIGINT, required=True)
VOTES = Field("cnt", INT, default=0)
AVERAGE = Field("avg_rating", RATING_DECIMAL)
DIGITAL_FORM = Field("form", max_length=30)
PHYSICAL_TYPE = Field("type", max_length=DIGITAL_FORM.max_length)

AUTHORS = Table("authors", (AID, NAME), key=("aid",))
WORKS = Table("works", (WID, TITLE, FIRST_PUBLISH_DATE), key=("wid",), lookup="title")
WORK_AUTHORS = Table(
    "work_authors",
    (WID, AID),
    key=("wid", "aid"),
    parents=(WORKS, AUTHORS),
    lookup="wid",
)
BIOS = Table(
    "bios",
    (AID, BID, BIO_TEXT, BIO_SOURCE),
    key=("aid", "bid"),
    parents=(AUTHORS,),
    unique=("aid", "source"),
    serial="bid",
    lookup="aid",
)
RATINGS = Table(
    "ratings", (RID, WID, VOTES, AVERAGE), key=("rid",), parents=(WORKS,), serial="rid"
)
EDITIONS = Table(
    "editions", (ISBN10, WID, PUBLISH_DATE), key=("isbn10",), parents=(WORKS,)
)
DIGITAL = Table(
    "digital_editions", (ISBN10, DIGITAL_FORM), key=("isbn10",), parents=(EDITIONS,)
)
PHYSICAL = Table(
    "physical_editions", (ISBN10, PHYSICAL_TYPE), key=("isbn10",), parents=(EDITIONS,)
)

# Topological order: a table's parents are all in earlier dependency levels.
DEPENDENCY_LEVELS = (
    (AUTHORS, WORKS),
    (WORK_AUTHORS, BIOS, RATINGS, EDITIONS),
    (DIGITAL, PHYSICAL),
)
TABLES = {table.name: table for level in DEPENDENCY_LEVELS for table in level}
SERIAL_TABLES = tuple(table for table in TABLES.values() if table.serial)

INPUT_SCHEMAS = {
    "load_list": "list_pos bigint, wid string",
    "responses": (
        "fetch_seq bigint, feed string, request_key string, fetched_at timestamp, "
        "status int, body string"
    ),
    "dump_lines": "file_name string, line_no bigint, line string",
    "catalog_edits": (
        "edit_id bigint, made_at timestamp, op string, table_name string, "
        "row_key string, payload string"
    ),
}


def get_schema(name: str) -> str:
    """Return the DDL schema string for a catalogue table or input dataset."""
    return TABLES[name].ddl if name in TABLES else INPUT_SCHEMAS[name]
