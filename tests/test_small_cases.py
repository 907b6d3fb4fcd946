"""Hand-computed cases on small tables built here (all names and rooms made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termgrid.functions.columns import avoided_codes, constant, search_words
from termgrid.operators import availability as av
from termgrid.operators import enrolment
from termgrid.schemas import SCHEDULE

# (semester, code, crn, title, schtype, days, start, end, room, campus, capacity, actual, instructors)
SECTIONS = [
    ("201609", "CSCI 1060U", "40001", "Programming", "Lecture", "MW", (8, 10), (9, 30), "Main Hall H101", "North Campus", 100, 80, ["Ada Stone", "Bo Reed"]),
    ("201609", "CSCI 1060U", "40002", "Programming", "Laboratory", "M", (10, 10), (11, 0), "Main Hall H102", "North Campus", 24, 20, ["TBA"]),
    ("201609", "PHY 1010U", "40003", "Mechanics", "Lecture", "M", (11, 0), (12, 0), "Main Hall H101", "North Campus", 120, 90, ["Cy Marsh"]),
    ("201609", "CSCI 3070U", "40004", "Algorithms", "Lecture", "T", None, None, "TBA", "North Campus", 40, 30, ["Ada Stone"]),
    ("201609", "CHEM 1010U", "40005", "Chemistry", "Lecture", "M", (8, 10), (9, 0), "Side Street D1", "Downtown", 30, 25, ["Di Vale"]),
    ("201701", "CSCI 1060U", "70001", "Programming", "Lecture", "M", (19, 10), (21, 0), "Main Hall H101", "North Campus", 60, 50, ["Cy Marsh"]),
]


@pytest.fixture(scope="module")
def small(spark):
    rows = []
    for sem, code, crn, title, typ, days, st, en, room, campus, cap, act, people in SECTIONS:
        for who in people:
            for d in days:
                rows.append((sem, title, crn, code, "Undergraduate", 3.0, campus, 1, cap, act,
                             st[0] if st else None, st[1] if st else None,
                             en[0] if en else None, en[1] if en else None,
                             d, room, None, None, typ, who, None, None))
    return spark.createDataFrame(rows, SCHEDULE)


def test_fan_out_gives_nine_rows(small):
    assert small.count() == 9


def test_room_profile(small):
    got = {(r.room, r.flex, r.capacity) for r in av.room_profile(small).collect()}
    assert got == {("Main Hall H101", 2, 120), ("Main Hall H102", 1, 24)}


def test_teaching_days(small):
    assert av.teaching_day_list(small) == ["M", "T", "W"]


def test_occupancy_and_grid(small):
    assert av.occupancy(small).count() == 20
    grid = av.availability_grid(small)
    assert grid.count() == 294
    assert grid.where(F.col("code").isNull()).count() == 276


def test_find_free_rooms_monday(small):
    w = av.find_free_rooms(small, "201609", hours=1.5, room="H101", weekdays="m").collect()
    assert len(w) == 15
    assert sorted(r.i for r in w) == [3] + list(range(8, 22))


def test_find_free_rooms_avoiding(small):
    w = av.find_free_rooms(small, "201609", hours=1.5, room="H101", weekdays="m", avoid="csci1060").collect()
    assert len(w) == 14 and 3 not in {r.i for r in w}


def test_mask_windows_equal_window_function(small):
    for n in (1, 2, 3, 5):
        a = av.free_windows(small, "201609", n).collect()
        b = av.contiguous_windows(av.free_slots(small, "201609"), n).collect()
        assert sorted(a) == sorted(b)


def test_unknown_term_has_no_rows(small):
    assert av.free_slots(small, "209901").count() == 0


def test_hours_must_be_positive(small):
    with pytest.raises(ValueError):
        av.find_free_rooms(small, "201609", hours=0)


def test_course_enrolment(small):
    got = {(r.semester, r.code, r.actual) for r in enrolment.course_enrolment(small, "CSCI", "2015").collect()}
    assert got == {("201609", "CSCI 1060U", 80), ("201609", "CSCI 3070U", 30), ("201701", "CSCI 1060U", 50)}


def test_lecture_and_non_lecture_totals(small):
    lt = {r.year: r.total_in_lectures for r in enrolment.lecture_totals(small, "CSCI", "2015").collect()}
    nl = {r.year: r.lab_or_tutorial for r in enrolment.non_lecture_counts(small, "CSCI", None, "2015").collect()}
    assert lt == {"2016": 110, "2017": 50} and nl == {"2016": 1}


def test_staffing_mix(small):
    got = {(r.semester, r.type, r.courses) for r in enrolment.staffing_mix(small, "CSCI", ["A%Stone"], "2015").collect()}
    assert got == {("201609", "core", 2), ("201609", "sessional", 1), ("201701", "sessional", 1)}


@pytest.mark.parametrize("text, codes", [
    ("csci3030, phy 1010", ["CSCI 3030U", "PHY 1010U"]),
    (" Math 1010U and phy 2020 ,,zzz", ["MATH 1010U"]),
    ("12 bio  7", ["BIO 7U"]),
    ("zzz", []), ("", []), (None, []),
])
def test_avoided_codes(spark, text, codes):
    assert constant(spark, avoided_codes(F.lit(text))) == codes


@pytest.mark.parametrize("query, required, optional", [
    ("+Ada  lab-2 c++ +", ["ada", ""], ["lab", "2", "c++"]),
    ("Caf\u00e9 +x+y", ["x+y"], ["caf"]),
    ("?!", [], []), (None, [], []),
])
def test_search_words(spark, query, required, optional):
    assert list(constant(spark, F.struct(*search_words(F.lit(query))))) == [required, optional]
