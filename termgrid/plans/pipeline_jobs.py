"""Ingestion and publication jobs: pages to schedule, snapshots, export.

Jobs read the tables under ``root``; anything they publish goes to a new
folder under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.operators import availability as av
from termgrid.operators import crawls as cr
from termgrid.operators import extract as ex
from termgrid.operators import listings
from termgrid.operators import search
from termgrid.schemas import SCHEDULE, SCHEDULE_COLUMNS
from termgrid.session import new_path, stored
from termgrid.sources import export, snapshot
from termgrid.sources.tables import (
    dedupe_pages,
    read_pages,
    read_roster,
    read_schedule,
    read_table,
    select_scope,
)

CAMPUS_PREFIX = "LKT"
SCOPE_TERMS = "all"
SCOPE_SUBJECTS = ["comp", "MATH", "chem"]

SELECT_SCOPE_SQL = """
SELECT * FROM schedule
WHERE semester IN (SELECT CAST(y AS VARCHAR) || m FROM range(2007, 2022) t(y), (VALUES ('01'), ('09')) v(m))
  AND split_part(code, ' ', 1) IN ('COMP', 'MATH', 'CHEM')
"""

READ_PAGES_SQL = "SELECT DISTINCT page_id, crawl_id, semester, subject, fetched_at, html FROM listing_pages"

READ_ROSTER_SQL = "SELECT lastname, firstname, category, email, faculty FROM roster"

CRAWL_COMPLETENESS_SQL = """
WITH p AS (SELECT DISTINCT page_id, crawl_id, fetched_at,
                  regexp_matches(html, '<table[^>]*class\\s*=\\s*"[^"]*\\bdatadisplaytable\\b') AS has_listing
           FROM listing_pages)
SELECT c.crawl_id, c.pages AS reported, count(p.page_id) AS landed,
       count(*) FILTER (WHERE p.fetched_at > c.finished_at) AS late,
       count(*) FILTER (WHERE p.page_id IS NOT NULL AND NOT p.has_listing) AS empty,
       coalesce(c.finished_at IS NOT NULL AND count(p.page_id) >= c.pages, FALSE) AS publishable
FROM crawls c LEFT JOIN p ON p.crawl_id = c.crawl_id
GROUP BY c.crawl_id, c.pages, c.finished_at
"""


def time_stamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


# ------------------------------------------------------------------ sources


def read_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed listing pages, one row per page_id."""
    return read_pages(spark, root)


def read_roster_job(spark: SparkSession, root: str) -> DataFrame:
    """The staff roster, refused on a repeated name pair."""
    return read_roster(spark, root)


def select_scope_job(spark: SparkSession, root: str) -> DataFrame:
    """Schedule rows of the full crawl range for three subjects."""
    return select_scope(read_schedule(spark, root), SCOPE_TERMS, SCOPE_SUBJECTS)


def crawl_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages of each crawl against what it reported."""
    return cr.crawl_completeness(
        read_table(spark, root, "crawls"), read_table(spark, root, "listing_pages")
    )


# --------------------------------------------------------------- extraction


def _pages(spark, root):
    return read_pages(spark, root)


def split_sections(spark: SparkSession, root: str) -> DataFrame:
    """Every landed page cut into sections."""
    return ex.split_sections(_pages(spark, root)).drop("crawl_id")


def section_headers(spark: SparkSession, root: str) -> DataFrame:
    return ex.section_headers(ex.split_sections(_pages(spark, root)))


def section_attributes(spark: SparkSession, root: str) -> DataFrame:
    return ex.section_attributes(ex.split_sections(_pages(spark, root)), CAMPUS_PREFIX)


def section_requisites(spark: SparkSession, root: str) -> DataFrame:
    return ex.section_requisites(ex.split_sections(_pages(spark, root)))


def section_seats(spark: SparkSession, root: str) -> DataFrame:
    return ex.section_seats(ex.split_sections(_pages(spark, root)))


def fill_sections(spark: SparkSession, root: str) -> DataFrame:
    return ex.fill_sections(ex.split_sections(_pages(spark, root)), carry_forward=False)


def section_meetings(spark: SparkSession, root: str) -> DataFrame:
    return ex.section_meetings(ex.split_sections(_pages(spark, root)))


def meeting_times(spark: SparkSession, root: str) -> DataFrame:
    return ex.meeting_times(ex.section_meetings(ex.split_sections(_pages(spark, root))))


def meeting_dates(spark: SparkSession, root: str) -> DataFrame:
    return ex.meeting_dates(ex.section_meetings(ex.split_sections(_pages(spark, root))))


def meeting_instructors(spark: SparkSession, root: str) -> DataFrame:
    return ex.meeting_instructors(ex.section_meetings(ex.split_sections(_pages(spark, root))))


def extract_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The schedule extracted from every landed page."""
    return ex.extract_schedule(_pages(spark, root), CAMPUS_PREFIX, carry_forward=False)


def extraction_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable pages and sections of every landed page, published beside the schedule."""
    target = new_path(spark, "snapshots")
    sections = stored(ex.split_sections_raw(_pages(spark, root)), "sections")
    tables = {"schedule": ex.schedule_from_sections(sections, CAMPUS_PREFIX), "rejects": ex.rejects_from_sections(sections)}
    snapshot.write_snapshot(spark, tables, target, time_stamp())
    return snapshot.read_snapshot(spark, target, "rejects")


# ---------------------------------------------------------------- snapshots


def derived_tables(spark: SparkSession, schedule: DataFrame) -> dict[str, DataFrame]:
    """The six tables a snapshot carries beside the facts."""
    return {
        "search_text": search.search_text(schedule),
        "time_slots": av.time_slots(spark),
        "room_profile": av.room_profile(schedule, "north"),
        "teaching_days": av.teaching_days(schedule),
        "occupancy": av.occupancy(schedule),
        "availability_grid": av.availability_grid(schedule, "north"),
    }


def publish_schedule(
    spark: SparkSession, schedule: DataFrame, snapshot_root: str, version: str,
    extra: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Write facts, derived tables and extras as one stamped snapshot."""
    tables = {"schedule": schedule, **derived_tables(spark, schedule), **(extra or {})}
    return snapshot.write_snapshot(spark, tables, snapshot_root, version)


def write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish the schedule and its derived tables as a new snapshot."""
    return publish_schedule(spark, read_schedule(spark, root), new_path(spark, "snapshots"), time_stamp())


def build_derived_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the schedule with its six derived tables; one count row per derived table."""
    return write_snapshot(spark, root).where("table_name != 'schedule'")


def _published_schedule_root(spark, root):
    snap = new_path(spark, "snapshots")
    snapshot.write_snapshot(spark, {"schedule": read_schedule(spark, root)}, snap, time_stamp())
    return snap


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish the schedule, then open the latest snapshot's facts."""
    return snapshot.read_snapshot(spark, _published_schedule_root(spark, root))


def snapshot_info(spark: SparkSession, root: str) -> DataFrame:
    """Publish the schedule, then report the snapshot's stamp and counts."""
    return snapshot.snapshot_info(spark, _published_schedule_root(spark, root))


def pick_crawl(crawls: DataFrame, crawl_id: int | None = None) -> int | None:
    """The requested crawl, or the latest completed one."""
    if crawl_id is not None:
        return crawl_id
    row = cr.latest_complete_crawl(crawls).select("crawl_id").collect()
    return row[0][0] if row else None


def build_schedule_snapshot_at(
    spark: SparkSession,
    pages: DataFrame,
    crawls: DataFrame,
    snapshot_root: str,
    crawl_id: int | None = None,
    version: str | None = None,
    carry_forward: bool = False,
) -> DataFrame:
    """Extract one crawl's pages and publish schedule and rejects.

    The version names the crawl and the pages it has landed: the same pages are
    published once, and pages that land late make a new version. With no
    completed crawl nothing is published and no row returned. Returns the
    published schedule read back from the snapshot.
    """
    cid = pick_crawl(crawls, crawl_id)
    if cid is None:
        return spark.createDataFrame([], SCHEDULE)
    landed = pages.where(F.col("crawl_id") == F.lit(cid))
    if version is None:
        ids = landed.select("page_id").distinct()
        count, mark = ids.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("page_id")), F.lit(0))).first()
        version = f"crawl-{cid}-{count}-{mark & (1 << 64) - 1:016x}"
    if snapshot.stamps(spark, snapshot_root).where(F.col("version") == version).isEmpty():
        sections = stored(ex.split_sections_raw(dedupe_pages(landed)), "sections")
        schedule = stored(ex.schedule_from_sections(sections, CAMPUS_PREFIX, carry_forward), "schedule")
        rejects = ex.rejects_from_sections(sections, carry_forward)
        publish_schedule(spark, schedule, snapshot_root, version, {"rejects": rejects})
    return snapshot.read_snapshot(spark, snapshot_root, "schedule", version)


def build_schedule_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest completed crawl's pages published as a schedule snapshot."""
    return build_schedule_snapshot_at(
        spark,
        read_table(spark, root, "listing_pages"),
        read_table(spark, root, "crawls"),
        new_path(spark, "snapshots"),
    )


def export_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The schedule as ';'-separated lines; also written as text files."""
    schedule = read_schedule(spark, root)
    export.write_export(spark, schedule, new_path(spark, "export"))
    return export.export_lines(spark, schedule)


def assemble_current_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The schedule from the newest page of each term and subject, published with the pages' rejects."""
    pages = listings.current_pages(read_pages(spark, root))
    sections = stored(ex.split_sections_raw(pages), "sections")
    rows = stored(ex.schedule_from_sections(sections, CAMPUS_PREFIX, lineage=True).drop("crawl_id"), "current-schedule")
    tables = {"schedule": rows.select(*SCHEDULE_COLUMNS), "rejects": ex.rejects_from_sections(sections)}
    snapshot.write_snapshot(spark, tables, new_path(spark, "snapshots"), time_stamp())
    return rows


def section_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in each section between successive listings of its term and subject."""
    pages = read_table(spark, root, "listing_pages")
    sections = ex.split_sections_raw(dedupe_pages(pages))
    rows = stored(ex.schedule_from_sections(sections, CAMPUS_PREFIX, lineage=True), "page-rows")
    return listings.section_changes(pages, rows)
