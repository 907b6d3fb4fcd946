"""What jobs write beside the rows they return, read back from the work folder."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from conftest import rows_of

from termgrid.operators import availability, enrolment
from termgrid.plans import availability_jobs, report_jobs
from termgrid.schemas import CRAWLS, LISTING_PAGES
from termgrid.sources.tables import read_schedule


@pytest.fixture
def root(data_dir):
    return f"{data_dir}/sf0.001"


def written(spark, name: str) -> str:
    """The newest folder that a job made under this name."""
    folders = Path(spark.conf.get("spark.checkpoint.dir")).glob(f"{name}-*")
    return str(max(folders, key=lambda f: f.stat().st_mtime_ns))


def test_growth_study_tables(spark, root):
    report_jobs.enrolment_growth_report(spark, root)
    folder, schedule = written(spark, "growth-study"), read_schedule(spark, root)
    courses = enrolment.course_enrolment(schedule, "COMP", "2015")
    assert rows_of(spark.read.parquet(f"{folder}/course_enrolment")) == rows_of(courses)
    totals = {}
    for row in courses.collect():
        totals[row.code] = totals.get(row.code, 0) + (row.actual or 0)
    largest = min(totals, key=lambda code: (-totals[code], code))
    trend = enrolment.course_trend(schedule, largest, "COMP", "2015")
    assert rows_of(spark.read.parquet(f"{folder}/course_trend")) == rows_of(trend)
    for name in ("cohort_enrolment", "staffing_mix"):
        assert rows_of(spark.read.parquet(f"{folder}/{name}")) == rows_of(getattr(report_jobs, name)(spark, root))


def test_windows_are_written_by_term(spark, root):
    windows = availability_jobs.free_windows_all_terms(spark, root)
    schedule = read_schedule(spark, root)
    assert rows_of(windows) == rows_of(availability.free_windows_all_terms(schedule))
    terms = {f.name for f in Path(written(spark, "free-windows")).glob("semester=*")}
    assert terms == {f"semester={r[0]}" for r in windows.select("semester").distinct().collect()}
