"""Every job with a SQL statement beside it agrees with DuckDB on sf0.001."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from termgrid.plans import availability_jobs, pipeline_jobs, report_jobs

CASES = [
    (availability_jobs, name)
    for name in [
        "room_profile", "teaching_days", "occupancy", "availability_grid",
        "room_utilisation", "blocked_slots", "free_slots", "contiguous_windows",
        "bounded_windows", "find_free_rooms", "free_room_listing", "free_windows_all_terms",
    ]
] + [
    (report_jobs, name)
    for name in [
        "course_enrolment", "course_trend", "lecture_totals", "non_lecture_counts",
        "enrolment_growth_report", "subject_comparison", "cohort_enrolment", "staffing_mix",
        "enrolment_trend_fit", "with_academic_year", "roster_load", "load_by_person",
        "labs_by_year", "courses_by_year", "students_by_year", "teaching_load_reports",
        "instructor_graph", "connected_instructors", "instructor_graph_report",
        "instructor_components", "room_conflicts", "instructor_conflicts", "search_text",
        "match_courses", "search_schedule", "teaching_schedule_report", "schedule_checks",
        "sections_from_meetings", "courses_requiring", "unavoidable_course_clashes", "roster_name_gaps",
    ]
] + [
    (pipeline_jobs, "crawl_completeness"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, data_dir, module, name):
    root = f"{data_dir}/sf0.001"
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(getattr(module, name)(spark, root), root, sql)


def test_select_scope_matches_sql(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_same_rows(pipeline_jobs.select_scope_job(spark, root), root, pipeline_jobs.SELECT_SCOPE_SQL)
