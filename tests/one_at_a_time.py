"""Row-by-row reference implementations of the catalogue load and edit replay, in plain Python."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

from shelfspark.schema import TABLES


class ColumnConstraintError(Exception):
    """Raised when a value violates a column constraint."""


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(name: str):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _coerce_text(
    value: str | None, max_length: int, required: bool = False
) -> str | None:
    if (value is None and required) or len((value or "").rstrip(" ")) > max_length:
        raise ColumnConstraintError
    return value and value[:max_length]


def _coerce_rating(votes: int | None, average) -> tuple:
    rounded = (
        average
        if average is None
        else Decimal(average).quantize(Decimal(".01"), ROUND_HALF_UP)
    )
    if abs(rounded or 0) >= 10 or not -(2**31) <= (votes or 0) < 2**31:
        raise ColumnConstraintError
    return votes, rounded


class SequentialCatalog:
    """In-memory reference catalogue that stores the eight tables as lists of rows."""

    def __init__(self, tables: dict[str, list[tuple]]):
        self.tables = {
            table_name: list(tables.get(table_name, [])) for table_name in TABLES
        }
        self.last_rid = max((row[0] for row in self.tables["ratings"]), default=0)
        self.last_bid = max((row[1] for row in self.tables["bios"]), default=0)
        self._rated: set[str] = set()

    def find(self, table_name: str, key: str) -> tuple | None:
        return next((row for row in self.tables[table_name] if row[0] == key), None)

    def insert(self, table_name: str, row: tuple) -> None:
        if table_name == "ratings":
            self.last_rid += 1
            row = (self.last_rid, *row)
        if table_name == "bios":
            self.last_bid += 1
            row = (row[0], self.last_bid, *row[1:])
        key_indices = {"work_authors": (0, 1), "bios": (0, 3)}.get(table_name, (0,))
        if not any(
            all(existing[i] == row[i] for i in key_indices)
            for existing in self.tables[table_name]
        ):
            self.tables[table_name].append(row)

    def delete(self, table_name: str, key_index: int, key: str) -> None:
        child_tables = {
            "works": [("work_authors", 0), ("ratings", 1), ("editions", 1)],
            "authors": [("work_authors", 1), ("bios", 0)],
            "editions": [("digital_editions", 0), ("physical_editions", 0)],
        }
        for row in [row for row in self.tables[table_name] if row[key_index] == key]:
            self.tables[table_name].remove(row)
            for child_table, foreign_key_index in child_tables.get(table_name, []):
                self.delete(child_table, foreign_key_index, row[0])

    def load(self, load_list: list[tuple], responses: list[tuple]) -> dict[str, str]:
        """Load the listed works in order and return outcomes. Each id adds at most one rating."""
        documents = {}
        for _, feed, key, _, status, body in sorted(responses, key=lambda row: row[0]):
            if status == 200 and parse_json_object(body):
                documents.setdefault((feed, key), parse_json_object(body))
        outcomes = {}
        for _, requested_wid in sorted(load_list):
            if requested_wid is not None and requested_wid not in outcomes:
                outcomes[requested_wid] = self._load_work(documents, requested_wid)
        return outcomes

    def _load_work(self, documents: dict, requested_wid: str) -> str:
        work = documents.get(("works", requested_wid))
        if work is None:
            return "no_document"
        wid = (work.get("key") or "").rpartition("/")[2]
        stages = {
            "work": _generate_work_rows,
            "author": _authors,
            "rating": _ratings,
            "edition": _editions,
        }
        rows = []
        for stage, generate_rows in stages.items():
            try:
                rows.extend(generate_rows(documents, work, wid))
            except ColumnConstraintError:
                return f"bad_{stage}"
        for table_name, row in rows:
            if table_name != "ratings" or requested_wid not in self._rated:
                self.insert(table_name, row)
            if table_name == "ratings":
                self._rated.add(requested_wid)
        return "accepted"

    def replay(self, edits: list[tuple]) -> dict[int, str]:
        """Apply the deduplicated edits in order and return the outcomes by edit id."""
        sorted_edits = sorted(set(edits), key=lambda edit: edit[0])
        return {edit_id: self._apply(*edit) for edit_id, _, *edit in sorted_edits}

    def _apply(
        self, op: str, table_name: str, key: str | None, payload: str | None
    ) -> str:
        allowed_ops = {
            "works": "insert delete",
            "authors": "delete",
            "ratings": "insert",
        }
        allowed_ops["editions"] = "insert update delete"
        values = {} if op == "delete" else parse_json_object(payload)
        if (
            op not in allowed_ops.get(table_name, "").split()
            or key is None
            or values is None
        ):
            return "invalid"
        existing = None if table_name == "ratings" else self.find(table_name, key)
        if (op == "insert") == (existing is not None):
            return "ignored"
        if op == "delete":
            self.delete(table_name, 0, key)
            return "applied"
        try:
            row = self._edited_row(table_name, key, values, existing)
        except ColumnConstraintError:
            return "refused"
        if existing:
            self.tables[table_name].remove(existing)
        self.insert(table_name, row)
        return "applied"

    def _edited_row(
        self, table_name: str, key: str, values: dict, existing: tuple | None
    ) -> tuple:
        def validate_work_id(wid: str | None) -> str:
            if self.find("works", _coerce_text(wid, 20, required=True)) is None:
                raise ColumnConstraintError
            return wid[:20]

        if table_name == "works":
            return next(_generate_work_rows({}, values, key))[1]
        if table_name == "ratings":
            return validate_work_id(key), *_coerce_rating(
                values.get("cnt", 0), values.get("avg_rating")
            )
        if not re.fullmatch("[0-9]{9}[0-9X]", key):
            raise ColumnConstraintError
        wid = (
            existing[1]
            if existing and "wid" not in values
            else validate_work_id(values.get("wid"))
        )
        preserve_date = existing and "publish_date" not in values
        return (
            key,
            wid,
            (
                existing[2]
                if preserve_date
                else _coerce_text(values.get("publish_date"), 50)
            ),
        )


def _generate_work_rows(documents: dict, work: dict, wid: str):
    title = work.get("title")
    date = work.get("first_publish_date")
    yield "works", (
        _coerce_text(wid, 20),
        _coerce_text(title, 255, required=True),
        _coerce_text(date, 50),
    )


def _get_json_path(value, *path):
    """Return the value at a JSON path; a 0 segment selects the first element or field value."""
    for segment in path:
        if segment == 0 and value:
            value = next(iter(value.values() if isinstance(value, dict) else value))
        else:
            value = value.get(segment) if isinstance(value, dict) else None
    return value


def _authors(documents: dict, work: dict, wid: str):
    for author_ref in work.get("authors") or []:
        aid = _coerce_text(
            _get_json_path(author_ref, "author", "key"), 1000, required=True
        ).rpartition("/")[2]
        if author := documents.get(("authors", aid)):
            name = author.get("name")
            yield "authors", (
                _coerce_text(aid, 20),
                _coerce_text(name, 255, required=True),
            )
            yield "work_authors", (wid[:20], aid[:20])
            title = _get_json_path(
                name and documents.get(("search", name)), "query", "search", 0, "title"
            )
            extract = _get_json_path(
                documents.get(("extracts", title)), "query", "pages", 0, "extract"
            )
            openlib_bio = _get_json_path(author, "bio", "value") or author.get("bio")
            for source, text in (
                ("OpenLib", openlib_bio),
                ("Wikipedia", (extract or "").strip()),
            ):
                if text and isinstance(text, str):
                    yield "bios", (aid[:20], text, source)


def _ratings(documents: dict, work: dict, wid: str):
    if document := documents.get(("ratings", wid)):
        if (summary := document.get("summary")) is None:
            raise ColumnConstraintError
        yield "ratings", (
            wid[:20],
            *_coerce_rating(summary.get("count", 0), summary.get("average")),
        )


def _editions(documents: dict, work: dict, wid: str):
    for entry in _get_json_path(documents.get(("editions", wid)), "entries") or []:
        raw_isbns = [raw or "" for raw in _get_json_path(entry, "isbn_10") or []]
        for isbn in [
            raw.upper() for raw in raw_isbns if re.fullmatch("[0-9]{9}[0-9Xx]", raw)
        ]:
            yield "editions", (
                isbn,
                wid[:20],
                _coerce_text(entry.get("publish_date"), 50),
            )
            if book_format := _coerce_text(entry.get("physical_format"), 30):
                is_digital = re.search(
                    "audio|digital|ebook|electronic", book_format.lower()
                )
                yield "digital_editions" if is_digital else "physical_editions", (
                    isbn,
                    book_format,
                )
