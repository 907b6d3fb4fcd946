"""Listings, names, clashes and request reports, with rows made up for each test."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from termgrid.operators import availability, conflicts, enrolment, listings, prerequisites, quality, teaching_load
from termgrid.operators.extract import extract_schedule
from termgrid.schemas import LISTING_PAGES, ROSTER, SCHEDULE, SCHEDULE_COLUMNS, WEB_REQUESTS
from termgrid.sources import tables
from termgrid.sources.tables import DuplicateRosterKey, dedupe_pages, import_roster_file, read_schedule, read_table
from termgrid.streaming import pipelines

AT = dt.datetime(2020, 1, 1, 12)


def schedule(spark, *rows):
    usual = {"semester": "201609", "title": "Stones", "crn": "1", "code": "COMP 1000U", "weekday": "M", "room": "H1",
             "instructor": "Ada Stone", "schtype": "Lecture", "campus": "North"}
    return spark.createDataFrame([tuple((usual | r).get(c) for c in SCHEDULE_COLUMNS) for r in rows], SCHEDULE)


def at(start: int, end: int, **more):
    return {"starthour": start, "startmin": 0, "endhour": end, "endmin": 0} | more


def page(i: int, hour: int, subject="COMP", semester="201609"):
    return (i, 1, semester, subject, AT + dt.timedelta(hours=hour), f"<p>{i}</p>")


def test_newest_page_of_each_listing_counts(spark):
    pages = spark.createDataFrame(
        [page(1, 5), page(2, 5), page(2, 5), page(3, 1), page(4, 1, "MATH"), page(5, 9, semester="209901")], LISTING_PAGES
    )
    assert sorted(r.page_id for r in listings.current_pages(pages).collect()) == [2, 2, 4]
    assert [r.page_id for r in dedupe_pages(listings.current_pages(pages, ["201609"], ["comp"])).collect()] == [2]
    assert rows_of(dedupe_pages(pages)) == rows_of(pages.distinct())


def test_section_changes(spark):
    pages = spark.createDataFrame([page(7, 1), page(3, 2), page(9, 3)], LISTING_PAGES)
    same, moved, seats = at(9, 10, crn="1"), at(9, 10, crn="2", actual=5), at(9, 10, crn="3", actual=5)
    first = schedule(spark, same, same, moved, seats).withColumn("page_id", F.lit(7).cast("long"))
    then = schedule(spark, same, moved | {"room": "H2"}, seats | {"actual": 6}, {"crn": "4"})
    rows = first.unionByName(then.withColumn("page_id", F.lit(3).cast("long")))
    found = {(r.page_id, r.crn): (r.previous_page_id, r.change, r.actual_before, r.actual_after, r.moved)
             for r in listings.section_changes(pages, rows).collect()}
    assert found == {
        (3, "2"): (7, "changed", 5, 5, True), (3, "3"): (7, "changed", 5, 6, False), (3, "4"): (7, "added", None, None, None),
        (9, "1"): (3, "removed", None, None, None), (9, "2"): (3, "removed", 5, None, None),
        (9, "3"): (3, "removed", 6, None, None), (9, "4"): (3, "removed", None, None, None),
    }


def test_requirements_may_run_in_a_circle(spark):
    needs = {"B": '"A" or "X', "C": '("B") and "A"', "D": '"C"', "A": '"D"', "E": None}
    rows = schedule(spark, *({"code": c, "prereq": p} for c, p in needs.items()))
    found = {r.course: r.distance for r in prerequisites.courses_requiring(rows, "A").collect()}
    assert found == {"B": 1, "C": 1, "D": 2}
    assert not prerequisites.courses_requiring(rows, "X").count()


def test_clashes_need_every_pair_of_sections(spark):
    a, b, c = "COMP 1000U", "comp 2000u", "COMP 3000U"
    rows = schedule(
        spark, at(9, 11, code=a, crn="1"), at(9, 11, code=a, crn="2"), at(10, 12, code=b, crn="3"),
        at(11, 12, code=c, crn="4"), at(10, 12, code=b, crn="3", instructor="Bo"), {"code": "COMP 4000U", "crn": "5"},
    )
    assert rows_of(conflicts.unavoidable_clashes(rows, "COMP")) == {("201609", a, b, 2, 1): 1, ("201609", c, b, 1, 1): 1}


def test_courses_with_one_timetable_are_compared_together(spark):
    codes = [f"COMP 1{i:03}U" for i in range(60)]
    rows = schedule(spark, *(at(9 + i % 2, 10 + i % 2, code=c, crn=str(i)) for i, c in enumerate(codes)))
    found = conflicts.unavoidable_clashes(rows, "COMP")
    assert found.count() == 2 * 30 * 29 // 2
    # Only the two timetables are brought together by hour, not the courses.
    stages = [p for p in found.inputFiles() if "first-patterns" in p]
    assert stages and spark.read.parquet(*stages).count() == 2


def test_only_rows_with_a_repeated_hash_are_grouped(spark):
    rows = schedule(spark, {"crn": "1"}, {"crn": "1"}, {"crn": "1"}, {"crn": "2", "weekday": "?"}, {"crn": "3"})
    single, copies = quality._split_by_copies(rows)
    assert sorted(r.crn for r in single.collect()) == ["2", "3"]
    assert [(r.crn, r._copies) for r in copies.collect()] == [("1", 3)]
    failed = rows_of(quality.quarantine_rows(rows).select("crn", "failed_checks"))
    assert failed == {("1", ("repeated_rows",)): 2, ("2", ("bad_weekday",)): 1}


def test_instructor_conflicts_deal_meetings_out_once(spark, capsys):
    rows = schedule(spark, at(9, 11, crn="2"), at(10, 12, crn="1"), at(11, 12, crn="3"), at(9, 11, crn="2", weekday="T"),
                    at(10, 12, crn="1", weekday="T"), at(10, 12, crn="1", weekday="T"), at(12, 11, crn="4"))
    found = conflicts.instructor_conflicts(rows)
    assert rows_of(found) == {("201609", "Ada Stone", "1", "2", 2): 1, ("201609", "Ada Stone", "1", "3", 1): 1}
    found.explain()
    assert "weekday#" in (plan := capsys.readouterr().out) and "bucket" not in plan


def test_windows_of_all_terms_are_made_where_the_masks_were_dealt_to(spark, capsys):
    found = availability.free_windows_all_terms(schedule(spark, at(9, 10), at(9, 10, semester="201701")), [20, 21])
    assert rows_of(found.select("semester", "n", "weekday", "i")) == {("201609", 20, "M", 4): 1, ("201701", 20, "M", 4): 1}
    found.explain()
    # A plan is printed from its last step on: no rows are dealt out after windows are made.
    plan = capsys.readouterr().out
    assert "REPARTITION" in plan and plan.index("Generate") < plan.index("Exchange")


def test_names_written_differently(spark):
    people = spark.createDataFrame([("Élan", "Zoé ", None, None, None), ("Sørli", "Bo", None, None, None)], ROSTER)
    names = ["ZOE elan", "Zoé  Élan", "Bo Sorli", "Bo Sørli"]
    found = teaching_load.roster_name_gaps(people, schedule(spark, *({"instructor": n, "actual": 3} for n in names)))
    assert rows_of(found) == {("Élan", "Zoé ", "ZOE elan", 1, 3): 1}


def test_a_room_under_two_campus_spellings_has_its_windows_once(spark, data_dir):
    rows = read_schedule(spark, f"{data_dir}/sf0.001")
    found = availability.windows_by_physical_room(rows, 1.5).where("semester = '201609'")
    profiles = availability.find_free_rooms(rows, "201609", 1.5).groupBy("room", "weekday", "i").agg(
        F.count(F.lit(1)).alias("profile_rows"), F.sort_array(F.collect_set("campus")).alias("campuses")
    )
    columns = ["room", "weekday", "i", "profile_rows", "campuses"]
    assert rows_of(found.select(*columns)) == rows_of(profiles.select(*columns))


def test_more_pages_are_read_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PAGES_AT_ONCE", 5)
    # made-up pages in a single file
    rows = [(i, 1, "201609", "MATH", AT, "<p>none</p>") for i in range(400)]
    spark.createDataFrame(rows, LISTING_PAGES).coalesce(1).write.parquet(str(tmp_path / "pages"))
    pages = dedupe_pages(spark.read.schema(LISTING_PAGES).parquet(str(tmp_path / "pages")))
    assert pages.rdd.getNumPartitions() == 80
    assert pages.count() == 400


def test_a_stream_keeps_the_tables_of_its_first_whole_start(spark, tmp_path):
    def build(n, broken=False):
        def tables(store):
            kept = store(spark.range(n), "numbers")
            if broken:
                raise ValueError("stopped")
            return kept
        return tables

    root = str(tmp_path / "kept")
    with pytest.raises(ValueError):
        pipelines.pinned(spark, build(2, broken=True), root)
    assert [pipelines.pinned(spark, build(n), root).count() for n in (3, 9)] == [3, 3]


def test_page_stream_goes_on_after_a_stop(spark, data_dir, tmp_path):
    pages = read_table(spark, f"{data_dir}/sf0.001", "listing_pages")
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    for part in (pages.where("page_id % 2 = 0"), pages.where("page_id % 2 = 1 OR page_id % 4 = 0")):
        part.coalesce(1).write.mode("append").parquet(landed)
        pipelines._run(pipelines.extract_pages_stream(spark, landed, out, str(tmp_path / "state")))
    whole = extract_schedule(pages.dropDuplicates(["page_id"]))
    assert rows_of(pipelines.extracted_rows(spark, out).drop("page_id", "crawl_id")) == rows_of(whole)


def test_a_repeated_roster_row_counts_once(spark):
    roster = spark.createDataFrame([("Stone", "Zoé")] * 2, "lastname string, firstname string")  # a made-up person
    rows = schedule(spark, {"semester": "201609", "instructor": "Zoe  stone", "actual": 7})
    assert [tuple(r) for r in teaching_load.roster_name_gaps(roster, rows).collect()] == [("Stone", "Zoé", "Zoe  stone", 1, 7)]


def test_forecast_follows_the_season(spark):
    rows = schedule(spark, *(
        {"semester": t, "actual": n, "crn": t} for t, n in [("201509", 10), ("201609", 20), ("201709", 30), ("201801", 5)]
    ), {"semester": "201601", "actual": 9, "code": "COMP 2000U"}, {"semester": "201609", "actual": 7, "code": "COMP 3000U"})
    found = enrolment.forecast_course_enrolment(rows).collect()
    assert {(r.code[5], r.next_semester, r.method, round(r.forecast)) for r in found} == {
        ("1", "201809", "season_trend", 40), ("2", "201809", "dropped", 0), ("3", "201809", "last_value", 7)
    }


def test_roster_file_keeps_values_as_written(spark, tmp_path):
    # Made-up people in a hand-kept list.
    lines = 'Stone, Ada ,Core,Ada@x.org,\n"O""Reed","Bo\nLee",,b\\c@x.org,"Arts, Music"\nstone,Ada,,,\n'
    good, twice, short = (tmp_path / n for n in ("good.csv", "twice.csv", "short.csv"))
    good.write_text(lines)
    assert {tuple(r) for r in import_roster_file(spark, str(good)).collect()} == {
        ("Stone", " Ada ", "Core", "Ada@x.org", ""), ('O"Reed', "Bo\nLee", "", "b\\c@x.org", "Arts, Music"), ("stone", "Ada", "", "", "")
    }
    twice.write_text(lines + "stone,Ada,x,y,z\n")
    with pytest.raises(DuplicateRosterKey):
        import_roster_file(spark, str(twice))
    short.write_text(lines + "a,b,c\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        import_roster_file(spark, str(short))
