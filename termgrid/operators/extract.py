"""Listing pages to the 22-column schedule.

Only :func:`split_sections` runs Python (the HTML splitter, batched
through Arrow with ``mapInArrow``). Every field reader after it is a
native expression on the section texts, so headers, attributes,
requisites, seats, meetings, times, dates and names are read in one
code-generated projection and the fan-out is two explodes. Extraction is
narrow: no shuffle unless carry-forward is asked for, which needs a
window per page.

Sections that cannot be read are not fatal: they are listed by
:func:`extraction_rejects` with the page, position and reason, and give
no schedule rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termgrid.functions.columns import uws_trim
from termgrid.functions.html_sections import split_batches
from termgrid.schemas import SCHEDULE_COLUMNS, SECTIONS

# Header: title - crn - code - section, title greedy (it may hold ' - ').
HEADER_RX = r"(?U)^([^\n]*) - (\d+) - (\S+ \d+[A-Z]) - (\d+)"
INT_RX = r"^[+-]?[0-9]+$"
TIME_PART_RX = r"(?U)^(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9])\s+([AaPp][Mm])$"
# Prerequisites: each 'XXXX dddd...' up to the next parenthesis becomes
# '"XXXX ddddU"'; corequisites keep the first course only as 'XXXX ddddU'.
PREREQ_RX = r"(?U)(\S{4})\s+(\d{4})[^()]*"
COREQ_RX = r"(?sU)(\S{4})\s+(\d{4}).*"
# One-token parentheses such as '(P)' are marks, not names.
NAME_MARK_RX = r"(?U)\(\s*(\S+)\s*\)"


def split_sections_raw(pages: DataFrame) -> DataFrame:
    """All splitter rows, including a NULL-seq row per page without a table."""
    cols = ["page_id", "semester", "html"] + (["crawl_id"] if "crawl_id" in pages.columns else [])
    return pages.select(*cols).mapInArrow(split_batches, SECTIONS)


def split_sections(pages: DataFrame) -> DataFrame:
    """Each listing page cut into sections (see the splitter for the texts)."""
    return split_sections_raw(pages).where(F.col("seq").isNotNull())


# ------------------------------------------------------------ field readers


def header_fields(header: Column) -> dict[str, Column]:
    ok = F.coalesce(header.rlike(HEADER_RX), F.lit(False))
    return {
        "title": F.when(ok, F.regexp_extract(header, HEADER_RX, 1)),
        "crn": F.when(ok, F.regexp_extract(header, HEADER_RX, 2)),
        "code": F.when(ok, F.regexp_extract(header, HEADER_RX, 3)),
        "section": F.when(ok, F.regexp_extract(header, HEADER_RX, 4).try_cast("int")),
    }


def attribute_fields(detail: Column, campus_prefix: str = "LKT") -> dict[str, Column]:
    campus_rx = r"(?U)" + re.escape(campus_prefix).replace("\\ ", " ") + r" - ([\S ]+)"
    credits_rx = r"(?U)\s+(\d\.\d+)"
    levels_rx = r"Levels: ([^\n]*)"
    return {
        "campus": F.when(detail.rlike(campus_rx), uws_trim(F.regexp_extract(detail, campus_rx, 1))),
        "credits": F.when(
            detail.rlike(credits_rx), F.regexp_extract(detail, credits_rx, 1).try_cast("double")
        ),
        "levels": F.when(detail.rlike(levels_rx), uws_trim(F.regexp_extract(detail, levels_rx, 1))),
    }


def _requisite(notes: Column, marker: str, rx: str, repl: str) -> Column:
    tag = re.escape(marker)
    lines = F.filter(notes, lambda n: n.contains(marker))
    rewritten = F.transform(
        lines,
        lambda n: F.regexp_replace(uws_trim(F.regexp_extract(n, tag + r"([^\n]*)", 1)), rx, repl),
    )
    joined = uws_trim(F.regexp_replace(F.array_join(rewritten, " "), r"(?U)\s+", " "))
    return F.when(F.size(lines) > 0, joined)


def requisite_fields(notes: Column) -> dict[str, Column]:
    return {
        "prereq": _requisite(notes, "** PRERQ:", PREREQ_RX, '"$1 $2U"'),
        "coreq": _requisite(notes, "** COREQ:", COREQ_RX, "$1 $2U"),
    }


def seat_fields(cells: Column) -> dict[str, Column]:
    c0 = F.get(cells, 0)
    c1 = F.get(cells, 1)
    has3 = F.size(cells) >= 3
    ok = has3 & c0.rlike(INT_RX) & c1.rlike(INT_RX)
    return {
        "capacity": F.when(ok, c0.try_cast("int")),
        "actual": F.when(ok, c1.try_cast("int")),
        "_bad_seats": has3 & ~ok,
    }


def time_fields(time: Column) -> dict[str, Column]:
    parts = F.split(time, "-", 2)
    a = uws_trim(F.get(parts, 0))
    b = uws_trim(F.get(parts, 1))
    ok = (time != "TBA") & (F.size(parts) == 2) & a.rlike(TIME_PART_RX) & b.rlike(TIME_PART_RX)

    def hour(p: Column) -> Column:
        h = F.regexp_extract(p, TIME_PART_RX, 1).cast("int")
        pm = F.upper(F.regexp_extract(p, TIME_PART_RX, 3)) == "PM"
        return F.when(h == 12, F.when(pm, 12).otherwise(0)).otherwise(F.when(pm, h + 12).otherwise(h))

    def minute(p: Column) -> Column:
        return F.regexp_extract(p, TIME_PART_RX, 2).cast("int")

    return {
        "starthour": F.when(ok, hour(a)),
        "startmin": F.when(ok, minute(a)),
        "endhour": F.when(ok, hour(b)),
        "endmin": F.when(ok, minute(b)),
    }


def date_fields(dates: Column) -> dict[str, Column]:
    parts = F.split(dates, "-", 2)
    two = F.size(parts) == 2
    return {
        "datestart": F.when(two, uws_trim(F.get(parts, 0))),
        "dateend": F.when(two, uws_trim(F.get(parts, 1))),
    }


def instructor_names(instructors: Column) -> Column:
    """Array of names: line feeds and '(P)'-style marks removed, split on commas, trimmed."""
    cleaned = F.regexp_replace(F.replace(instructors, F.lit("\n"), F.lit("")), NAME_MARK_RX, "")
    return F.transform(F.split(cleaned, ","), uws_trim)


# ------------------------------------------------------------ section level


def _with_section_fields(
    sections: DataFrame, campus_prefix: str = "LKT", carry_forward: bool = False
) -> DataFrame:
    """Sections with every section-level field and reject flag attached."""
    f = {}
    f.update(header_fields(F.col("header")))
    f.update(attribute_fields(F.col("detail"), campus_prefix))
    f.update(requisite_fields(F.col("notes")))
    f.update(seat_fields(F.col("seat_cells")))
    f["_header_ok"] = f["code"].isNotNull()
    f["_bad_cells"] = F.exists("meeting_cells", lambda t: F.size(t) % 7 != 0)
    df = sections.withColumns(f)
    if carry_forward:
        w = Window.partitionBy("page_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        head = F.last(
            F.when(F.col("_header_ok"), F.struct("title", "crn", "code", "section")), True
        ).over(w)
        seats = F.last(
            F.when(F.col("capacity").isNotNull() | F.col("actual").isNotNull(),
                   F.struct("capacity", "actual")),
            True,
        ).over(w)
        df = df.withColumns({"_head": head, "_seats": seats}).withColumns(
            {
                "title": F.col("_head.title"),
                "crn": F.col("_head.crn"),
                "code": F.col("_head.code"),
                "section": F.col("_head.section"),
                "capacity": F.coalesce(F.col("capacity"), F.col("_seats.capacity")),
                "actual": F.when(F.col("capacity").isNotNull(), F.col("actual")).otherwise(
                    F.col("_seats.actual")
                ),
            }
        )
    reasons = F.filter(
        F.array(
            F.when(F.col("detail").isNull(), F.lit("empty_section")),
            F.when(F.col("code").isNull(), F.lit("bad_header")),
            F.when(F.col("_bad_seats"), F.lit("bad_seats")),
            F.when(F.col("_bad_cells"), F.lit("meeting_cells")),
        ),
        lambda r: r.isNotNull(),
    )
    return df.withColumn("_reasons", reasons)


def section_headers(sections: DataFrame) -> DataFrame:
    return sections.select("page_id", "seq", *[v.alias(k) for k, v in header_fields(F.col("header")).items()])


def section_attributes(sections: DataFrame, campus_prefix: str = "LKT") -> DataFrame:
    fields = attribute_fields(F.col("detail"), campus_prefix)
    return sections.select("page_id", "seq", fields["campus"].alias("campus"),
                           fields["credits"].alias("credits"), fields["levels"].alias("levels"))


def section_requisites(sections: DataFrame) -> DataFrame:
    return sections.select("page_id", "seq", *[v.alias(k) for k, v in requisite_fields(F.col("notes")).items()])


def section_seats(sections: DataFrame) -> DataFrame:
    f = seat_fields(F.col("seat_cells"))
    return sections.select("page_id", "seq", f["capacity"].alias("capacity"), f["actual"].alias("actual"))


def fill_sections(sections: DataFrame, carry_forward: bool = False) -> DataFrame:
    df = _with_section_fields(sections, carry_forward=carry_forward)
    return df.select("page_id", "seq", "title", "crn", "code", "section", "capacity", "actual")


# ------------------------------------------------------------ meeting level


def _meetings(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per seven-cell meeting group of each well-formed table."""
    tables = df.select(*keep, F.posexplode("meeting_cells").alias("tbl", "_cells")).where(
        (F.size("_cells") % 7 == 0) & (F.size("_cells") > 0)
    )
    groups = tables.withColumn(
        "k", F.explode(F.sequence(F.lit(0), (F.size("_cells") / 7).cast("int") - 1))
    ).withColumn("_g", F.slice("_cells", F.col("k") * 7 + 1, 7))
    return groups.select(
        *keep,
        "tbl",
        "k",
        *[F.get("_g", n).alias(name) for n, name in
          [(1, "time"), (2, "days"), (3, "room"), (4, "dates"), (5, "schtype"), (6, "instructors")]],
    )


def section_meetings(sections: DataFrame) -> DataFrame:
    return _meetings(sections, ["page_id", "seq"])


def meeting_times(meetings: DataFrame) -> DataFrame:
    return meetings.select("page_id", "seq", "tbl", "k",
                           *[v.alias(k) for k, v in time_fields(F.col("time")).items()])


def meeting_dates(meetings: DataFrame) -> DataFrame:
    return meetings.select("page_id", "seq", "tbl", "k",
                           *[v.alias(k) for k, v in date_fields(F.col("dates")).items()])


def meeting_instructors(meetings: DataFrame) -> DataFrame:
    return meetings.select(
        "page_id", "seq", "tbl", "k",
        F.posexplode(instructor_names(F.col("instructors"))).alias("pos", "instructor"),
    )


# --------------------------------------------------------------- composed


def schedule_from_sections(
    sections: DataFrame, campus_prefix: str = "LKT", carry_forward: bool = False,
    lineage: bool = False,
) -> DataFrame:
    """The 22-column schedule from split sections (NULL-seq rows ignored)."""
    df = _with_section_fields(
        sections.where(F.col("seq").isNotNull()), campus_prefix, carry_forward
    ).where(F.size("_reasons") == 0)
    section_cols = ["semester", "title", "crn", "code", "levels", "credits", "campus", "section",
                    "capacity", "actual", "prereq", "coreq"]
    keep = (["page_id", "crawl_id"] if lineage else []) + section_cols
    m = _meetings(df, keep)
    m = m.withColumns({**time_fields(F.col("time")), **date_fields(F.col("dates"))})
    m = m.withColumn("instructor", F.explode(instructor_names(F.col("instructors"))))
    m = m.withColumn(
        "weekday", F.explode(F.regexp_extract_all(uws_trim(F.col("days")), F.lit(r"(?s)(.)"), 1))
    )
    out = (["page_id", "crawl_id"] if lineage else []) + SCHEDULE_COLUMNS
    return m.select(*out)


def rejects_from_sections(sections: DataFrame, carry_forward: bool = False) -> DataFrame:
    """(page_id, seq, reason) for every unreadable page and section."""
    pages = sections.where(F.col("seq").isNull()).select(
        "page_id", F.col("seq"), F.lit("no_listing_table").alias("reason")
    )
    secs = _with_section_fields(sections.where(F.col("seq").isNotNull()), carry_forward=carry_forward)
    per = secs.select("page_id", "seq", F.explode("_reasons").alias("reason"))
    return pages.unionByName(per)


def extract_schedule(pages: DataFrame, campus_prefix: str = "LKT", carry_forward: bool = False) -> DataFrame:
    """Schedule rows of the given (already deduplicated) pages."""
    return schedule_from_sections(split_sections_raw(pages), campus_prefix, carry_forward)


def extraction_rejects(pages: DataFrame, carry_forward: bool = False) -> DataFrame:
    """Unreadable pages and sections of the given pages, with reasons."""
    return rejects_from_sections(split_sections_raw(pages), carry_forward)
