"""Standard catalogue reports and views."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.profile import count_rows
from shelfspark.plans import reports, views
from shelfspark.queries.outputs import resolve_output_folder
from shelfspark.sources.folder import DataFolder
from shelfspark.workflows.reporting import ReportParameters, save_reports

DEFAULTS = ReportParameters(
    date_text="2000-01-01",
    rid=1,
    min_works=2,
    physical_type="paperback",
    average=Decimal("2.50"),
    first_wid="BK1W",
    second_wid="BK2W",
    aid="BK1A",
    author_name="Orvaneth Quellmick",
)


def report_suite(
    spark: SparkSession,
    data_dir: str,
    parameters: ReportParameters = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Save all standard reports and return the row count of each."""
    data = DataFolder(spark, data_dir)
    saved_reports = save_reports(data, parameters, resolve_output_folder(data, out_dir))
    return count_rows("report", row_count=saved_reports)


def works_published_after(
    spark: SparkSession, data_dir: str, date_text: str = DEFAULTS.date_text
) -> DataFrame:
    """Return titles of works first published after ``date_text``, comparing dates as strings."""
    return reports.works_published_after(DataFolder(spark, data_dir), date_text)


def rating_by_id(
    spark: SparkSession, data_dir: str, rid: int = DEFAULTS.rid
) -> DataFrame:
    """Look up a rating row by id."""
    return reports.rating_by_id(DataFolder(spark, data_dir), rid)


def unrated_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles of works that have a rating row with a null average."""
    return reports.unrated_works(DataFolder(spark, data_dir))


def isbn_count_per_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ISBNs per work, excluding works with none."""
    return reports.isbn_count_per_work(DataFolder(spark, data_dir))


def prolific_authors(
    spark: SparkSession, data_dir: str, min_works: int = DEFAULTS.min_works
) -> DataFrame:
    """Return authors with at least ``min_works`` works."""
    return reports.prolific_authors(DataFolder(spark, data_dir), min_works)


def work_editions_by_title(
    spark: SparkSession, data_dir: str, collation: str = "UTF8_BINARY"
) -> DataFrame:
    """Return each work-ISBN pair with a global row number ordered by title."""
    return reports.work_editions_by_title(DataFolder(spark, data_dir), collation)


def works_with_format(
    spark: SparkSession, data_dir: str, physical_type: str = DEFAULTS.physical_type
) -> DataFrame:
    """Return titles of works with a physical format that exactly matches ``physical_type``."""
    return reports.works_with_format(DataFolder(spark, data_dir), physical_type)


def works_with_rating(
    spark: SparkSession, data_dir: str, average: Decimal = DEFAULTS.average
) -> DataFrame:
    """Return titles of works with an average rating equal to ``average``."""
    return reports.works_with_rating(DataFolder(spark, data_dir), average)


def edition_digital_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join editions to digital editions, keeping only editions with a digital form."""
    return reports.editions_with_digital(DataFolder(spark, data_dir), "inner")


def edition_digital_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join editions to digital editions; unmatched editions have a null form."""
    return reports.editions_with_digital(DataFolder(spark, data_dir), "left")


def edition_digital_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join editions to digital editions; unmatched digital rows have a null ISBN."""
    return reports.editions_with_digital(DataFolder(spark, data_dir), "right")


def edition_digital_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join editions to digital editions."""
    return reports.editions_with_digital(DataFolder(spark, data_dir), "full")


def edition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ISBNs that are both digital and physical."""
    return reports.edition_overlap(DataFolder(spark, data_dir))


def edition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ISBN as digital, physical, both or neither."""
    return reports.edition_coverage(DataFolder(spark, data_dir))


def shared_authors(
    spark: SparkSession,
    data_dir: str,
    first_wid: str = DEFAULTS.first_wid,
    second_wid: str = DEFAULTS.second_wid,
) -> DataFrame:
    """Return the authors that two works have in common."""
    return reports.shared_authors(DataFolder(spark, data_dir), first_wid, second_wid)


def either_authors(
    spark: SparkSession,
    data_dir: str,
    first_wid: str = DEFAULTS.first_wid,
    second_wid: str = DEFAULTS.second_wid,
) -> DataFrame:
    """Return the distinct authors of either of two works."""
    return reports.either_authors(DataFolder(spark, data_dir), first_wid, second_wid)


def either_authors_bag(
    spark: SparkSession,
    data_dir: str,
    first_wid: str = DEFAULTS.first_wid,
    second_wid: str = DEFAULTS.second_wid,
) -> DataFrame:
    """Return the author credits of two works; an author of both appears twice."""
    return reports.get_credits_for_works(
        DataFolder(spark, data_dir), first_wid, second_wid
    )


def other_works(
    spark: SparkSession,
    data_dir: str,
    aid: str = DEFAULTS.aid,
    except_wid: str = DEFAULTS.first_wid,
) -> DataFrame:
    """Return an author's works, excluding ``except_wid``."""
    return reports.other_works(DataFolder(spark, data_dir), aid, except_wid)


def works_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return works absent from editions and, separately, the load list (SQL NOT IN semantics)."""
    data = DataFolder(spark, data_dir)
    return reports.works_not_in(
        data, editions=data.editions, load_list=data["load_list"]
    )


def required_author_pairs(
    spark: SparkSession, data_dir: str, name: str = DEFAULTS.author_name
) -> DataFrame:
    """Cross join each link's work with all authors named ``name``, for relational division."""
    return reports.required_author_pairs(DataFolder(spark, data_dir), name)


def divide_by_author_name(
    spark: SparkSession, data_dir: str, name: str = DEFAULTS.author_name
) -> DataFrame:
    """Return titles of works linked to every author named ``name``."""
    return reports.divide_by_author_name(DataFolder(spark, data_dir), name)


def divide_all_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each author name, return the works linked to every author with that name."""
    return reports.divide_all_names(DataFolder(spark, data_dir))


def admin_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define and return ``admin_view``: every work with its ratings and its ISBNs."""
    return views.define_view(
        "admin_view", views.admin_view(DataFolder(spark, data_dir))
    )


def user_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define and return ``user_view``: title, date and average rating, without ids."""
    return views.define_view("user_view", views.user_view(DataFolder(spark, data_dir)))


def author_works_view(
    spark: SparkSession, data_dir: str, aid: str = DEFAULTS.aid
) -> DataFrame:
    """Define and return ``db_workauthors``: the work-author links for one author."""
    return views.define_author_view(DataFolder(spark, data_dir), aid)
