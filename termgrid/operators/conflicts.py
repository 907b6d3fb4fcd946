"""Double bookings: rooms and instructors used by two sections at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions.columns import ascii_lower, end_minute, ilike_ascii, start_minute, times_known
from termgrid.operators.availability import occupancy
from termgrid.session import stored

# Meetings of course patterns are bucketed by hour of day for the overlap join.
BUCKET_MIN = 60


def room_conflicts(schedule: DataFrame) -> DataFrame:
    """Pairs of sections of a term booked into one physical room at once.

    Cells are occupancy slots; TBA and virtual rooms are not physical. Each
    (cell, crn) is kept once before the self-join, so repeated rows and
    several instructors add nothing; slots counts shared cells.
    """
    cells = (
        occupancy(schedule.where((F.col("room") != "TBA") & ~ilike_ascii(F.col("room"), "Virtual%")),
                  extra=["crn"])
        .select("semester", "room", "weekday", "i", "crn")
        .distinct()
    )
    a = cells.withColumnRenamed("crn", "crn_a")
    b = cells.withColumnRenamed("crn", "crn_b")
    pairs = a.join(b, ["semester", "room", "weekday", "i"]).where(F.col("crn_a") < F.col("crn_b"))
    return pairs.groupBy("semester", "room", "crn_a", "crn_b").agg(
        F.count(F.lit(1)).alias("slots")
    )


def instructor_conflicts(schedule: DataFrame) -> DataFrame:
    """Instructors in two sections at overlapping times on one weekday.

    Meetings are dealt out once, by term, instructor and weekday. Repeated rows are
    dropped and meetings compared where they then are.
    """
    day = ["semester", "instructor", "weekday"]
    rows = (
        schedule.where(
            times_known()
            & (F.col("instructor") != "TBA")
            & ~ilike_ascii(F.col("instructor"), "X %")
        )
        .select(*day, "crn", start_minute().alias("s"), end_minute().alias("e"))
        .repartition(*day)
        .distinct()
    )
    a, b = (rows.select(*day, *(F.col(c).alias(f"{c}_{side}") for c in ("crn", "s", "e"))) for side in ("a", "b"))
    pairs = a.join(b, day).where("crn_a < crn_b AND s_a < e_b AND s_b < e_a")
    return pairs.groupBy("semester", "instructor", "crn_a", "crn_b").agg(F.count_distinct("weekday").alias("days"))


def unavoidable_clashes(schedule: DataFrame, subject: str) -> DataFrame:
    """Pairs of a subject's courses whose lecture sections all overlap each other in a term.

    Sections that meet at the same times share a pattern, and each two patterns of a
    term are compared once, in the hour in which the later meeting starts. Courses with the same
    patterns share a timetable. Timetables are brought together by their first patterns
    and the rest of their patterns is looked at then. A course with a section that has no
    known times clashes with none.
    """
    code = ascii_lower(F.col("code"))
    timed = times_known() & (end_minute() > start_minute())
    meeting = F.struct("weekday", start_minute().alias("s"), end_minute().alias("e"))
    sections = (
        schedule.where((F.col("schtype") == "Lecture") & code.startswith(subject.lower()) & code.endswith("u"))
        .groupBy("semester", "code", "crn")
        .agg(F.sort_array(F.collect_set(F.when(timed, meeting))).alias("meetings"))
    )
    courses = stored(
        sections.groupBy("semester", "code")
        .agg(F.count(F.lit(1)).alias("sections"), F.sort_array(F.collect_set("meetings")).alias("timetable"))
        .where(F.size(F.get("timetable", 0)) > 0),
        "lecture-courses",
    )
    timetables = stored(
        courses.groupBy("semester", "timetable").agg(F.sort_array(F.collect_list(F.struct("code", "sections"))).alias("courses"))
        .withColumn("first", F.get("timetable", 0)),
        "timetables",
    )
    patterns = stored(
        timetables.select("semester", F.col("first").alias("meetings")).distinct().withColumn("pattern", F.monotonically_increasing_id()),
        "first-patterns",
    )
    rows = patterns.select("semester", "pattern", F.inline("meetings"))
    hour = F.sequence(F.floor(F.col("s") / BUCKET_MIN), F.floor((F.col("e") - 1) / BUCKET_MIN))
    earlier = rows.select("semester", "weekday", F.col("pattern").alias("x"), F.col("s").alias("s_x"), F.col("e").alias("e_x"), F.explode(hour).alias("hour"))
    later = rows.select("semester", "weekday", F.col("pattern").alias("y"), "s", F.floor(F.col("s") / BUCKET_MIN).alias("hour"))
    overlapping = (
        earlier.join(later, ["semester", "weekday", "hour"]).where("s_x <= s AND s < e_x")
        .select(F.explode(F.array(F.struct(F.col("x").alias("a"), F.col("y").alias("b")), F.struct(F.col("y").alias("a"), F.col("x").alias("b")))).alias("p"))
        .distinct().select("p.*")
    )
    numbered = timetables.join(patterns.withColumnRenamed("meetings", "first"), ["semester", "first"])
    a, b = (
        numbered.select("semester", F.col("pattern").alias(side), F.col("timetable").alias(f"timetable_{side}"), F.col("courses").alias(f"courses_{side}"))
        for side in ("a", "b")
    )
    # Both orders of two timetables meet, so each pair of courses is kept in the order of their codes.
    return (
        a.join(overlapping, "a").join(b.drop("semester"), "b").where(_all_overlap(F.col("timetable_a"), F.col("timetable_b")))
        .select("semester", F.explode("courses_a").alias("a"), "courses_b")
        .select("semester", "a", F.explode("courses_b").alias("b")).where("a.code < b.code")
        .select("semester", F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b"),
                F.col("a.sections").alias("sections_a"), F.col("b.sections").alias("sections_b"))
    )


def _all_overlap(one: Column, other: Column) -> Column:
    """Whether every pattern of one timetable overlaps every pattern of the other."""

    def overlap(x: Column, y: Column) -> Column:
        return (x["weekday"] == y["weekday"]) & (x["s"] < y["e"]) & (y["s"] < x["e"])

    return F.forall(one, lambda p: F.forall(other, lambda q: F.exists(p, lambda x: F.exists(q, lambda y: overlap(x, y)))))
