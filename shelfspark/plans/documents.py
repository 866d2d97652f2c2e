"""Parsing of landed web responses into typed documents.

A response is *valid* if its status is 200 and its whole body is a non-empty JSON object. A request
is identified by its feed and request key, and its *document* is its valid response with the lowest
``fetch_seq``. A malformed body never fails a job: unparseable content is treated as missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.editions import clean_isbn, format_kind
from shelfspark.functions.evaluation import prevent_filter_pushdown
from shelfspark.functions.json_text import (
    is_json_object,
    build_string_schema,
    extract_rating_values,
    read_json,
    extract_json_string,
)
from shelfspark.functions.text import key_id, null_if_empty, strip
from shelfspark.operators.joins import semi_join, skew_join, union_all
from shelfspark.operators.winners import first_by
from shelfspark.scratch import materialize

REQUEST_KEY_COLUMNS = ["feed", "request_key"]
_ENVELOPE_COLUMNS = ["request_key", "fetch_seq", "fetched_at"]


@dataclass(frozen=True)
class Feed:
    """The schema of a feed's response bodies, and the columns extracted from a parsed body."""

    body_schema: str
    columns: Callable[[Column], dict[str, Column]]


def _extract_work(body: Column) -> dict[str, Column]:
    aids = F.transform(
        body["authors"], lambda author_entry: key_id(author_entry["author"]["key"])
    )
    return {
        "wid": F.coalesce(key_id(body["key"]), F.lit("")),
        "title": body["title"],
        "first_publish_date": body["first_publish_date"],
        "aids": F.coalesce(aids, F.array()),
    }


def _extract_author(body: Column) -> dict[str, Column]:
    bio = F.coalesce(
        extract_json_string(F.col("body"), "bio", "value"),
        extract_json_string(F.col("body"), "bio"),
    )
    return {"name": body["name"], "bio": F.when(body["bio"].isNotNull(), bio)}


def _extract_rating(body: Column) -> dict[str, Column]:
    return extract_rating_values(
        F.col("body"), ("summary",), body["summary"], "count", "average"
    )


def _extract_edition_list(body: Column) -> dict[str, Column]:
    return {"entries": body["entries"]}


def _extract_first_hit(body: Column) -> dict[str, Column]:
    return {"page_title": F.get(body["query"]["search"], 0)["title"]}


def _extract_first_page(body: Column) -> dict[str, Column]:
    return {"extract": strip(F.get(F.map_values(body["query"]["pages"]), 0)["extract"])}


FEEDS = {
    "works": Feed(
        "key string, title string, first_publish_date string, "
        "authors array<struct<author:struct<key:string>>>",
        _extract_work,
    ),
    "authors": Feed("name string, bio string", _extract_author),
    "ratings": Feed(
        f"summary {build_string_schema('count', 'average')}", _extract_rating
    ),
    "editions": Feed(
        "entries array<struct<isbn_10:array<string>, publish_date:string, physical_format:string>>",
        _extract_edition_list,
    ),
    "search": Feed(
        "query struct<search:array<struct<title:string>>>", _extract_first_hit
    ),
    "extracts": Feed(
        "query struct<pages:map<string,struct<extract:string>>>", _extract_first_page
    ),
}


def is_good() -> Column:
    """Return whether a response is valid. The result is never null."""
    return F.col("status").eqNullSafe(200) & is_json_object(
        F.col("body"), allow_empty=False
    )


def filter_valid_responses(responses: DataFrame, *feeds: str) -> DataFrame:
    """Return the valid responses of the given feeds (all by default). Supports streaming input."""
    feed_responses = (
        responses.filter(F.col("feed").isin(*feeds)) if feeds else responses
    )
    return feed_responses.filter(is_good()).select("feed", *_ENVELOPE_COLUMNS, "body")


def parse_bodies(valid_responses: DataFrame, feed: str) -> DataFrame:
    """Parse the bodies of one feed's valid responses into typed columns."""
    columns = FEEDS[feed].columns(F.col("parsed"))
    parsed = prevent_filter_pushdown(read_json(F.col("body"), FEEDS[feed].body_schema))
    return (
        valid_responses.withColumn("parsed", parsed)
        .withColumns(columns)
        .select(*_ENVELOPE_COLUMNS, *columns)
    )


def read_feed(responses: DataFrame, feed: str) -> DataFrame:
    """Parse every valid response of a feed, including refetches. Supports streaming input."""
    return parse_bodies(filter_valid_responses(responses, feed), feed)


def read_documents(responses: DataFrame, feed: str) -> DataFrame:
    """Parse the first valid response for each request of one feed."""
    return parse_bodies(
        first_by(filter_valid_responses(responses, feed), "request_key", "fetch_seq"),
        feed,
    )


def find_invalid_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Return a feed's invalid responses, with ``bad_body`` or ``failed`` as the reason."""
    invalid_responses = responses.filter((F.col("feed") == feed) & ~is_good())
    return invalid_responses.withColumn(
        "reason", _failure_reason(F.col("status") == 200)
    )


def _failure_reason(has_ok_status: Column) -> Column:
    return F.when(has_ok_status, "bad_body").otherwise("failed")


def filter_responses_for_load(load_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Return only the responses relevant to ``load_list``, following references across feeds.

    This avoids validating or parsing any other body, at the cost of one scan per feed.
    """

    def filter_by_keys(feed: str, keys: DataFrame) -> DataFrame:
        feed_responses = responses.filter(F.col("feed") == feed)
        return materialize(
            semi_join(feed_responses, keys.toDF("request_key"), "request_key")
        )

    works = filter_by_keys("works", load_list.select("wid"))
    work_documents = read_documents(works, "works")
    authors = filter_by_keys("authors", work_documents.select(F.explode("aids")))
    search = filter_by_keys("search", read_documents(authors, "authors").select("name"))
    extracts = filter_by_keys(
        "extracts", read_documents(search, "search").select("page_title")
    )
    child_responses = [
        filter_by_keys(feed, work_documents.select("wid"))
        for feed in ("ratings", "editions")
    ]
    return union_all([works, authors, search, extracts, *child_responses])


class Documents:
    """The documents of several feeds, deduplicated and parsed in one pass, materialized for reuse.

    ``documents["works"]`` has the same rows as ``read_documents(responses, "works")``.
    """

    def __init__(self, responses: DataFrame, feeds: Iterable[str] = FEEDS):
        feeds = {name: FEEDS[name] for name in feeds}
        valid_response = F.when(is_good(), F.struct("fetch_seq", "fetched_at", "body"))
        requests = (
            responses.filter(F.col("feed").isin(*feeds))
            .select(*REQUEST_KEY_COLUMNS, "status", valid_response.alias("usable"))
            .groupBy(REQUEST_KEY_COLUMNS)
            .agg(
                F.min("usable").alias("first"),
                F.max(F.col("status") == 200).alias("answered"),
            )
            .select(*REQUEST_KEY_COLUMNS, "answered", "first.*")
        )
        parsed = requests.withColumns(
            {
                name: F.when(
                    F.col("feed") == name, read_json(F.col("body"), feed.body_schema)
                )
                for name, feed in feeds.items()
            }
        )
        typed_columns = {
            name: F.struct(
                [value.alias(key) for key, value in feed.columns(F.col(name)).items()]
            )
            for name, feed in feeds.items()
        }
        self._requests = materialize(parsed.withColumns(typed_columns).drop("body"))
        self._of_feed = cache(self._select)

    def __getitem__(self, feed: str) -> DataFrame:
        return self._of_feed(feed)

    def _select(self, feed: str) -> DataFrame:
        documents = self._requests.filter(
            (F.col("feed") == feed) & F.col("fetch_seq").isNotNull()
        )
        return documents.select(*_ENVELOPE_COLUMNS, f"{feed}.*")

    def by(self, key_alias: str, feed: str, *columns: str | Column) -> DataFrame:
        """Select columns from a feed's documents, with the request key renamed to ``key_alias``."""
        return self[feed].select(F.col("request_key").alias(key_alias), *columns)

    def misses(self, expected_requests: DataFrame) -> DataFrame:
        """Return requests without a document, with reason ``not_fetched``, ``bad_body`` or ``failed``."""
        outcomes = self._requests.select(
            *REQUEST_KEY_COLUMNS,
            "fetch_seq",
            _failure_reason(F.col("answered")).alias("reason"),
        )
        missing = skew_join(
            expected_requests, outcomes, REQUEST_KEY_COLUMNS, "left"
        ).filter(F.col("fetch_seq").isNull())
        return missing.drop("fetch_seq").fillna({"reason": "not_fetched"})


def isbn_candidates(edition_lists: DataFrame) -> DataFrame:
    """Explode each entry's ISBN list into one row per ISBN, keeping the other input columns.

    ``isbn10`` is null where ``raw_isbn`` is malformed.
    """
    passthrough_cols = [name for name in edition_lists.columns if name != "entries"]
    entries = edition_lists.select(
        *passthrough_cols, F.posexplode("entries").alias("entry_pos", "entry")
    )
    candidates = entries.select(
        *passthrough_cols,
        "entry_pos",
        F.posexplode("entry.isbn_10").alias("isbn_pos", "raw_isbn"),
        "entry.publish_date",
        "entry.physical_format",
    )
    return candidates.select(
        *passthrough_cols,
        "entry_pos",
        "isbn_pos",
        "raw_isbn",
        clean_isbn(F.col("raw_isbn")).alias("isbn10"),
        "publish_date",
        "physical_format",
        format_kind(F.col("physical_format")).alias("kind"),
    )


def encyclopedia_bios(authors: DataFrame, documents: Documents) -> DataFrame:
    """Return (aid, page_title, b_text), joining each name to its first search hit's page text.

    The first hit is assumed to be correct. Authors unmatched in either join are dropped.
    """
    hits = documents.by("name", "search", "page_title").filter(F.col("name") != "")
    pages = documents.by(
        "page_title", "extracts", null_if_empty(F.col("extract")).alias("b_text")
    )
    bios = skew_join(skew_join(authors, hits, "name"), pages.dropna(), "page_title")
    return bios.select("aid", "page_title", "b_text")
