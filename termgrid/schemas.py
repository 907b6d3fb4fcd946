"""Declared schemas of every input and published table.

Inputs are always read with these schemas, never an inferred one, so a
file with a drifted type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The flat fact table: one row per section meeting x instructor x weekday.
SCHEDULE = StructType(
    [
        StructField("semester", StringType()),
        StructField("title", StringType()),
        StructField("crn", StringType()),
        StructField("code", StringType()),
        StructField("levels", StringType()),
        StructField("credits", DoubleType()),
        StructField("campus", StringType()),
        StructField("section", IntegerType()),
        StructField("capacity", IntegerType()),
        StructField("actual", IntegerType()),
        StructField("starthour", IntegerType()),
        StructField("startmin", IntegerType()),
        StructField("endhour", IntegerType()),
        StructField("endmin", IntegerType()),
        StructField("weekday", StringType()),
        StructField("room", StringType()),
        StructField("datestart", StringType()),
        StructField("dateend", StringType()),
        StructField("schtype", StringType()),
        StructField("instructor", StringType()),
        StructField("prereq", StringType()),
        StructField("coreq", StringType()),
    ]
)
SCHEDULE_COLUMNS = [f.name for f in SCHEDULE.fields]

LISTING_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("crawl_id", LongType()),
        StructField("semester", StringType()),
        StructField("subject", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("html", StringType()),
    ]
)

CRAWLS = StructType(
    [
        StructField("crawl_id", LongType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("pages", IntegerType()),
        StructField("scope", StringType()),
    ]
)

WEB_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("logged_at", TimestampType()),
        StructField("route", StringType()),
        StructField("query_string", StringType()),
        StructField("client", StringType()),
    ]
)

ROSTER = StructType(
    [
        StructField("lastname", StringType()),
        StructField("firstname", StringType()),
        StructField("category", StringType()),
        StructField("email", StringType()),
        StructField("faculty", StringType()),
    ]
)

ACADEMIC_YEARS = StructType(
    [
        StructField("semester", StringType()),
        StructField("s", StringType()),
    ]
)

# Output of the page splitter: one row per section of a listing page.
# A page without a listing table yields one row with a NULL seq.
SECTIONS = StructType(
    [
        StructField("page_id", LongType()),
        StructField("crawl_id", LongType()),
        StructField("semester", StringType()),
        StructField("seq", IntegerType()),
        StructField("header", StringType()),
        StructField("detail", StringType()),
        StructField("notes", ArrayType(StringType())),
        StructField("seat_cells", ArrayType(StringType())),
        StructField("meeting_cells", ArrayType(ArrayType(StringType()))),
    ]
)

TABLES = {
    "schedule": SCHEDULE,
    "listing_pages": LISTING_PAGES,
    "crawls": CRAWLS,
    "web_requests": WEB_REQUESTS,
    "roster": ROSTER,
    "academic_years": ACADEMIC_YEARS,
}

__all__ = [
    "SCHEDULE",
    "SCHEDULE_COLUMNS",
    "LISTING_PAGES",
    "CRAWLS",
    "WEB_REQUESTS",
    "ROSTER",
    "ACADEMIC_YEARS",
    "SECTIONS",
    "TABLES",
    "BooleanType",
]
