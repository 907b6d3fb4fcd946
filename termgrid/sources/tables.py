"""Readers for the landed tables, always with a declared schema."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid import schemas
from termgrid.functions.columns import subject_of
from termgrid.session import stored

# Listing pages that one task parses at most, about.
PAGES_AT_ONCE = 250


class DuplicateRosterKey(ValueError):
    """Raised when a (lastname, firstname) pair occurs more than once."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_schedule(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "schedule")


def dedupe_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id: landings of one page are identical copies.

    Surplus copies are named by file and row, which takes a scan of the ids alone.
    The pages themselves are then read once and those few rows left out. Pages that
    don't come straight from files are written first. Parsing pages is dear and files
    hold very many of them, so pages are dealt out: the more there are, the more tasks.
    """
    place = ["_file", "_row"]

    def placed(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))

    try:
        rows = placed(pages)
    except AnalysisException:
        pages = stored(pages, "pages")
        rows = placed(pages)
    ids = rows.select("page_id", F.struct(*place).alias("place"))
    repeated = ids.groupBy("page_id").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    surplus = stored(ids.join(repeated, "page_id").where("place != first").select("place.*"), "surplus-pages")
    once = rows.join(surplus, place, "left_anti").drop(*place)
    cores = pages.sparkSession.sparkContext.defaultParallelism
    return once.repartition(max(4 * cores, math.ceil(pages.count() / PAGES_AT_ONCE)))


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed listing pages, one row per distinct page_id, values as landed."""
    return dedupe_pages(read_table(spark, root, "listing_pages"))


def check_roster(roster: DataFrame) -> DataFrame:
    """Fail when any (lastname, firstname) pair, as exact text, repeats."""
    dup = (
        roster.groupBy("lastname", "firstname")
        .count()
        .where(F.col("count") > 1)
        .limit(1)
        .collect()
    )
    if dup:
        raise DuplicateRosterKey(
            f"roster lists ({dup[0]['lastname']!r}, {dup[0]['firstname']!r}) "
            f"{dup[0]['count']} times"
        )
    return roster


def read_roster(spark: SparkSession, root: str) -> DataFrame:
    """The teaching-staff roster, refused when a person appears twice."""
    return check_roster(read_table(spark, root, "roster"))


def import_roster_file(spark: SparkSession, path: str) -> DataFrame:
    """Load a hand-kept roster from headerless five-column CSV and save it as a table.

    Values stay as written, quoted line breaks and outer spaces included; an empty
    field is an empty text. A record without exactly five fields, or a person who
    appears twice, fails the load.
    """
    rows = (
        spark.read.schema(schemas.ROSTER)
        .options(header=False, mode="FAILFAST", multiLine=True, escape='"')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
    return check_roster(stored(rows.na.fill(""), "roster"))


# The full crawl range: September and January terms of 2007..2021.
ALL_TERMS = [f"{y}{m}" for y in range(2007, 2022) for m in ("01", "09")]


def select_scope(
    schedule: DataFrame,
    semesters: Iterable[str] | str = "all",
    subjects: Iterable[str] | None = None,
) -> DataFrame:
    """Restrict schedule rows to chosen terms and subjects.

    ``semesters`` is a list of YYYYMM terms or 'all' (the 30 September and
    January terms 2007..2021). ``subjects`` are upper-cased and compared
    with the text of code before its first space; None means no
    restriction. Empty lists select nothing. The term filter reaches the
    Parquet scan and prunes the terms of a snapshot; the subject is computed
    from the code of the rows read.
    """
    terms = ALL_TERMS if semesters == "all" else list(semesters)
    out = schedule.where(F.col("semester").isin(terms))
    if subjects is not None:
        subs = [s.upper() for s in subjects]
        out = out.where(subject_of(F.col("code")).isin(subs))
    return out
