"""Extraction of hand-written listing pages, snapshots and the export."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from termgrid.functions import html_sections
from termgrid.operators import crawls
from termgrid.operators import extract as ex
from termgrid.sources import export
from termgrid.sources.tables import read_pages, read_table

# A made-up listing page in the shape the registration site serves.
PAGE = """<table class="datadisplaytable">
<tr><th>Programming - Part I - 40001 - CSCI 1060U - 001</th></tr>
<tr><td>
Levels: Undergraduate
LKT - North Campus
 3.000 Credits
<table class="bordertable"><caption>Registration Availability</caption>
<tr><td class="dbdefault">100</td><td class="dbdefault">80</td><td class="dbdefault">20</td></tr>
</table>
<table class="bordertable"><caption>Scheduled Meeting Times</caption>
<tr><td class="dbdefault">&nbsp;</td><td class="dbdefault">8:10 am - 9:30 am</td>
<td class="dbdefault">MW</td><td class="dbdefault">Main Hall H101</td>
<td class="dbdefault">Sep 08, 2016 - Dec 05, 2016</td><td class="dbdefault">Lecture</td>
<td class="dbdefault">Ada Stone (P), Bo Reed</td></tr>
</table>
</td></tr>
<tr><td>** PRERQ: (CSCI 1030U) and (MATH 1010U)</td></tr>
<tr><td>** COREQ: MATH 1020U Calculus</td></tr>
<tr><th>Bad header without crn</th></tr>
<tr><td>LKT - North Campus
<table class="bordertable"><caption>Scheduled Meeting Times</caption>
<tr><td class="dbdefault">x</td><td class="dbdefault">TBA</td></tr></table></td></tr>
<tr><th>Seminar - 40002 - CSCI 4000U - 002</th></tr>
<tr><td>LKT - Downtown
<table class="bordertable"><caption>Scheduled Meeting Times</caption>
<tr><td class="dbdefault">&nbsp;<td class="dbdefault">12:10 pm - 1:00 pm<td class="dbdefault">&nbsp;
<td class="dbdefault">Side Street D1<td class="dbdefault">TBA<td class="dbdefault">Other<td class="dbdefault">TBA
</table></td></tr>
<tr><th>Studio - 40003 - CSCI 4100U - 003</th></tr>
<tr><td>LKT - North Campus
<table class="bordertable"><caption>Scheduled Meeting Times</caption>
<tr><td class="dbdefault">&nbsp;</td><td class="dbdefault">12:10 pm - 1:00 pm</td><td class="dbdefault">F</td>
<td class="dbdefault">Main Hall H102</td><td class="dbdefault">TBA</td><td class="dbdefault">Laboratory</td>
<td class="dbdefault">Cy  Marsh</td></tr></table></td></tr>
</table>"""


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(
        [(1, 9, "201609", PAGE.replace("\n", "\r\n")), (2, 9, "201609", "<html>no listing</html>"),
         (1, 9, "201609", PAGE.replace("\n", "\r\n"))],
        "page_id long, crawl_id long, semester string, html string",
    ).dropDuplicates(["page_id"])


def test_first_section_fans_out(pages):
    rows = ex.extract_schedule(pages).where(F.col("crn") == "40001").collect()
    assert len(rows) == 4
    r = rows[0]
    assert (r.title, r.section, r.credits, r.campus) == ("Programming - Part I", 1, 3.0, "North Campus")
    assert (r.capacity, r.actual, r.starthour, r.startmin, r.endhour, r.endmin) == (100, 80, 8, 10, 9, 30)
    assert r.prereq == '"CSCI 1030U" and "MATH 1010U"' or r.prereq.startswith('("CSCI 1030U")')
    assert r.coreq == "MATH 1020U"
    assert {(x.instructor, x.weekday) for x in rows} == {
        ("Ada Stone", "M"), ("Ada Stone", "W"), ("Bo Reed", "M"), ("Bo Reed", "W")}
    assert (r.datestart, r.dateend) == ("Sep 08, 2016", "Dec 05, 2016")


def test_blank_days_give_no_rows_and_inner_spaces_survive(pages):
    s = ex.extract_schedule(pages)
    assert s.where(F.col("crn") == "40002").count() == 0
    r = s.where(F.col("crn") == "40003").first()
    assert r.instructor == "Cy  Marsh" and (r.starthour, r.endhour) == (12, 13)
    assert r.capacity is None and r.datestart is None


def test_rejects(pages):
    got = {(r.page_id, r.seq, r.reason) for r in ex.extraction_rejects(pages).collect()}
    assert (2, None, "no_listing_table") in got
    assert (1, 1, "bad_header") in got and (1, 1, "meeting_cells") in got
    assert not any(r[1] in (0, 2, 3) for r in got)


def test_carry_forward_inherits_header(pages):
    filled = {r.seq: r for r in ex.fill_sections(ex.split_sections(pages), carry_forward=True).collect()}
    assert filled[1].crn == "40001"


def test_export_quotes_and_nulls(spark):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    schema = StructType([StructField("title", StringType()), StructField("credits", DoubleType())])
    df = spark.createDataFrame([('x;"y"', 1.5), (None, None)], schema)
    lines = [r.line for r in export.export_lines(spark, df, schema).collect()]
    assert lines[0] == "title;credits"
    assert set(lines[1:]) == {'"x;""y""";1.5', "None;None"}


def test_a_page_is_listed_by_the_same_rule_as_it_is_extracted(spark):
    pages = [
        '<table class="datadisplaytable x"><tr><th>a</th></tr></table>',
        "<table id=1 class='x datadisplaytable'>", "<TABLE CLASS=datadisplaytable>", '<table class="my-datadisplaytable">',
        '<!-- <table class="datadisplaytable"> --><p>', '<table data-class="datadisplaytable">', "", None,
    ]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr(
        "page_id", "1L AS crawl_id", "timestamp'2020-01-01' AS fetched_at", "html"
    )
    got = {r.page_id: r.has_listing for r in crawls.page_facts(df).collect()}
    assert got == {i: next(html_sections.page_sections(html), ()) is not None for i, html in enumerate(pages)}


def test_sections_are_handed_out_as_the_page_is_read(monkeypatch):
    row = "<tr><th>Stones &amp; {0}<tr><td>about {0}<table class=bordertable><caption>Scheduled</caption><td class=dbdefault>M</table>"
    html = "<p><table class=datadisplaytable>" + "".join(row.format(i) for i in range(50)) + "</table><th>after"
    whole = list(html_sections.page_sections(html))
    assert whole == [(f"Stones & {i}", f"about {i}ScheduledM", [], [], [["M"]]) for i in range(50)]
    parsed = []
    feed = html_sections._ListingParser.feed
    monkeypatch.setattr(html_sections, "PIECE", 7)
    monkeypatch.setattr(html_sections._ListingParser, "feed", lambda self, part: (parsed.append(part), feed(self, part)))
    sections = html_sections.page_sections(html)
    assert next(sections) == whole[0] and sum(map(len, parsed)) < 3 * len(row)
    assert list(sections) == whole[1:]


def test_repeated_pages_are_left_out_in_one_scan(spark, data_dir, tmp_path):
    pages = read_table(spark, f"{data_dir}/sf0.001", "listing_pages")
    repeated = pages.unionAll(pages.limit(3))
    repeated.write.parquet(f"{tmp_path}/listing_pages.parquet")
    once = read_pages(spark, str(tmp_path))
    scans = once._jdf.queryExecution().executedPlan().toString().split("FileScan parquet ")[1:]
    assert sum("html#" in scan.split("]")[0] for scan in scans) == 1
    assert rows_of(once) == rows_of(pages.distinct())
