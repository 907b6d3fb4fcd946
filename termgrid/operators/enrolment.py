"""Enrolment growth of a subject: students in lectures, non-lecture load,
cohorts of instructors and the core/sessional staffing mix.

The schedule repeats a section's whole enrolment on every meeting,
instructor and weekday row, so every student count first takes the
largest ``actual`` per section and only then sums. Both levels are hash
aggregations with map-side partial aggregation, so a course holding a
large share of all rows is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.columns import ilike_any, ilike_ascii


def _year() -> F.Column:
    return F.substring("semester", 1, 4)


def _subjects_frame(schedule: DataFrame, subjects: Sequence[str], undergrad: bool) -> DataFrame:
    """Schedule rows tagged with each listed subject whose code they match.

    One scan serves several subjects: the subject list is exploded as a
    literal array and each row kept once per subject it matches.
    """
    subs = list(dict.fromkeys(subjects))
    if not subs:
        return schedule.withColumn("subject", F.lit(None).cast("string")).where("false")
    tagged = schedule.withColumn("subject", F.explode(F.array(*[F.lit(s) for s in subs])))
    cond = F.lit(False)
    for s in subs:
        pat = s + ("%U" if undergrad else "%")
        cond = cond | ((F.col("subject") == s) & ilike_ascii(F.col("code"), pat))
    return tagged.where(cond)


def _course_enrolment_by_subject(
    schedule: DataFrame, subjects: Sequence[str], since: str
) -> DataFrame:
    rows = _subjects_frame(schedule, subjects, undergrad=True).where(
        (F.col("schtype") == "Lecture") & (F.col("semester") >= since)
    )
    per_section = rows.groupBy("subject", "semester", "code", "crn").agg(
        F.max("actual").alias("actual"), F.min("title").alias("title")
    )
    return per_section.groupBy("subject", "semester", "code").agg(
        _year().alias("year"),
        F.min("title").alias("title"),
        F.sum("actual").alias("actual"),
    )


def course_enrolment(schedule: DataFrame, subject: str = "COMP", since: str = "2015") -> DataFrame:
    """Students per course and term in a subject's undergraduate lectures.

    Rows whose code starts with ``subject`` and ends with U (ASCII case
    ignored), type exactly 'Lecture' and term >= ``since`` as text. The
    largest actual per (term, code, crn) undoes the fan-out; those are
    summed per (term, code). Ordered by year, then code.
    """
    out = _course_enrolment_by_subject(schedule, [subject], since)
    return out.select("year", "semester", "code", "title", "actual").orderBy("year", "code")


def course_trend(
    schedule: DataFrame, code: str, subject: str | None = None, since: str = "2015"
) -> DataFrame:
    """Enrolment of one course per term (a year can appear twice)."""
    subject = subject or code.split(" ")[0]
    enrol = _course_enrolment_by_subject(
        schedule.where(F.col("code") == code), [subject], since
    )
    return enrol.where(F.col("code") == code).select("semester", "year", "actual")


def _lecture_totals_by_subject(schedule, subjects, since):
    return (
        _course_enrolment_by_subject(schedule, subjects, since)
        .groupBy("subject", "year")
        .agg(F.sum("actual").alias("total_in_lectures"))
    )


def lecture_totals(schedule: DataFrame, subject: str = "COMP", since: str = "2015") -> DataFrame:
    """Total students in a subject's lecture sections per calendar year."""
    return _lecture_totals_by_subject(schedule, [subject], since).select(
        "year", "total_in_lectures"
    )


def _non_lecture_by_subject(schedule, subjects, since, below: dict | None = None):
    rows = _subjects_frame(schedule, subjects, undergrad=True).where(
        (F.col("semester") >= since) & ~F.col("schtype").eqNullSafe("Lecture")
    )
    cond = F.lit(False)
    for s in dict.fromkeys(subjects):
        limit = (below or {}).get(s, s + " 3")
        cond = cond | ((F.col("subject") == s) & (F.col("code") < limit))
    return (
        rows.where(cond)
        .groupBy("subject", _year().alias("year"))
        .agg(F.count(F.lit(1)).alias("lab_or_tutorial"))
    )


def non_lecture_counts(
    schedule: DataFrame, subject: str = "COMP", below: str | None = None, since: str = "2015"
) -> DataFrame:
    """Non-lecture meeting rows of a subject's lower-level courses per year.

    Rows, not sections, are counted (fan-out and repeats included); a NULL
    type counts as non-lecture. ``below`` defaults to subject + ' 3'.
    """
    b = {subject: below} if below else None
    return _non_lecture_by_subject(schedule, [subject], since, b).select("year", "lab_or_tutorial")


def _growth_by_subject(schedule, subjects, since):
    lt = _lecture_totals_by_subject(schedule, subjects, since)
    nl = _non_lecture_by_subject(schedule, subjects, since)
    return lt.join(nl, ["subject", "year"], "full")


def enrolment_growth_report(
    schedule: DataFrame, subject: str = "COMP", since: str = "2015"
) -> DataFrame:
    """Per calendar year: students in lectures and non-lecture rows.

    A year present in only one of the two parts has NULL in the other.
    """
    return (
        _growth_by_subject(schedule, [subject], since)
        .select("year", "total_in_lectures", "lab_or_tutorial")
        .orderBy("year")
    )


def subject_comparison(
    schedule: DataFrame, subjects: Sequence[str] = ("COMP", "CHEM"), since: str = "2015"
) -> DataFrame:
    """Enrolment growth of several subjects side by side, year by year."""
    return (
        _growth_by_subject(schedule, list(subjects), since)
        .select("subject", "year", "total_in_lectures", "lab_or_tutorial")
        .orderBy("subject", "year")
    )


def cohort_enrolment(
    schedule: DataFrame, subject: str = "COMP", patterns: Sequence[str] = ()
) -> DataFrame:
    """Students taught per year by instructors matching any name pattern.

    All types, levels and terms count. The largest actual per (instructor,
    term, crn) is summed per calendar year, so a section shared by two
    matching instructors counts twice.
    """
    pats = list(patterns)
    rows = schedule.where(
        ilike_ascii(F.col("code"), subject + "%") & ilike_any(F.col("instructor"), pats)
    )
    per = rows.groupBy("instructor", "semester", "crn").agg(F.max("actual").alias("actual"))
    return per.groupBy(_year().alias("year")).agg(F.sum("actual").alias("undergrads"))


def staffing_mix(
    schedule: DataFrame,
    subject: str = "COMP",
    core_patterns: Sequence[str] = (),
    since: str = "2015",
) -> DataFrame:
    """Per term, a subject's lecture courses taught by core and sessional staff.

    'core' when the instructor matches a pattern, else 'sessional' (TBA
    included); a course taught by both kinds counts in both. Terms are
    strictly after ``since``.
    """
    rows = schedule.where(
        ilike_ascii(F.col("code"), subject + "%U")
        & (F.col("schtype") == "Lecture")
        & (F.col("semester") > since)
    )
    kind = F.when(ilike_any(F.col("instructor"), core_patterns), "core").otherwise("sessional")
    return rows.groupBy("semester", kind.alias("type")).agg(
        F.count_distinct("code").alias("courses")
    )


def growth_study_tables(
    schedule: DataFrame, subject: str, cohort: Sequence[str], since: str = "2015"
) -> dict[str, DataFrame]:
    """The tables behind the growth study: enrolment by course, the trend of the
    course with the most students (ties: first code), cohort enrolment and staffing."""
    courses = course_enrolment(schedule, subject, since)
    largest = courses.groupBy("code").agg(F.sum("actual").alias("students")).orderBy(F.desc("students"), "code").first()
    return {
        "course_enrolment": courses,
        "course_trend": course_trend(schedule, largest["code"] if largest else "", subject, since),
        "cohort_enrolment": cohort_enrolment(schedule, subject, cohort),
        "staffing_mix": staffing_mix(schedule, subject, cohort, since),
    }


def _term_x() -> F.Column:
    """Term as a fractional year: year + (month - 1) / 12."""
    return F.substring("semester", 1, 4).cast("double") + (
        F.substring("semester", 5, 2).cast("double") - 1
    ) / 12


def enrolment_trend_fit(
    schedule: DataFrame, subject: str = "COMP", since: str = "2015"
) -> DataFrame:
    """Least-squares enrolment trend per course over its terms.

    Points are course_enrolment rows with non-NULL actual, x the term as a
    fractional year and y the students; courses with at least three points
    and two distinct x get slope and intercept.
    """
    pts = (
        _course_enrolment_by_subject(schedule, [subject], since)
        .where(F.col("actual").isNotNull())
        .select("code", _term_x().alias("x"), F.col("actual").cast("double").alias("y"))
    )
    fit = pts.groupBy("code").agg(
        F.count(F.lit(1)).alias("terms"),
        F.count_distinct("x").alias("_nx"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    return fit.where((F.col("terms") >= 3) & (F.col("_nx") >= 2)).select(
        "code", "terms", "slope", "intercept"
    )


def _next_term(semester: F.Column) -> F.Column:
    """The regular term after this one: 01 -> 09 of the same year, 09 and
    summer 05 -> the following one (05 -> 09, 09 -> 01 of next year)."""
    y = F.substring(semester, 1, 4).cast("int")
    m = F.substring(semester, 5, 2)
    return (
        F.when(m == "01", F.concat(y.cast("string"), F.lit("09")))
        .when(m == "05", F.concat(y.cast("string"), F.lit("09")))
        .otherwise(F.concat((y + 1).cast("string"), F.lit("01")))
    )


def forecast_course_enrolment(
    schedule: DataFrame, subject: str = "COMP", since: str = "2015", years_kept: int = 2
) -> DataFrame:
    """Forecast next regular term's lecture enrolment per course.

    All courses are forecast for the term after the schedule's latest one with
    enrolment. A course not held in the ``years_kept`` years before it counts as
    dropped, with a forecast of 0. Terms of
    the same month form a season (September intakes differ from January
    ones): with two or more past terms of that season, the forecast is the
    season's least-squares line at the forecast term ('season_trend');
    otherwise the latest enrolment of the season, or of the course, is
    carried forward ('last_value'). Forecasts are never negative.
    """
    enrol = (
        _course_enrolment_by_subject(schedule, [subject], since)
        .where(F.col("actual").isNotNull())
        .select("code", "semester", "actual", _term_x().alias("x"))
    )
    latest = enrol.groupBy("code").agg(
        F.max("semester").alias("last_semester"),
        F.max_by("actual", "semester").alias("last_actual"),
    )
    newest = schedule.where(F.col("actual").isNotNull()).agg(F.max("semester")).scalar()
    target = latest.withColumn("next_semester", _next_term(newest))
    season = enrol.withColumn("month", F.substring("semester", 5, 2)).groupBy("code", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("x").alias("nx"),
        F.regr_slope(F.col("actual").cast("double"), "x").alias("slope"),
        F.regr_intercept(F.col("actual").cast("double"), "x").alias("intercept"),
        F.max_by("actual", "semester").alias("season_last"),
    )
    t = target.withColumn("month", F.substring("next_semester", 5, 2)).join(
        season, ["code", "month"], "left"
    )
    nx = F.substring("next_semester", 1, 4).cast("double") + (
        F.substring("next_semester", 5, 2).cast("double") - 1
    ) / 12
    trend = F.col("intercept") + F.col("slope") * nx
    use_trend = (F.col("nx") >= 2) & trend.isNotNull()
    kept_from = F.concat(F.substring("next_semester", 1, 4).cast("int") - years_kept, F.col("month"))
    dropped = F.col("last_semester") < kept_from
    value = F.when(dropped, 0.0).when(use_trend, trend).otherwise(
        F.coalesce(F.col("season_last"), F.col("last_actual")).cast("double")
    )
    return t.select(
        "code",
        "last_semester",
        "next_semester",
        F.greatest(F.lit(0.0), value).alias("forecast"),
        F.when(dropped, "dropped").when(use_trend, "season_trend").otherwise("last_value").alias("method"),
        F.coalesce(F.col("n"), F.lit(0)).alias("season_terms"),
    )
