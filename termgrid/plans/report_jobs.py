"""Enrolment, teaching-load, graph, search and data-quality jobs.

Each job reads the tables under ``root`` and runs one operator with the
parameters below. The DuckDB statement beside a job states the same result
over the same tables (registered as views under their names), in the plain
relational form: raw self-joins for the graph, correlated filters for the
search, a recursive closure for the components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termgrid.operators import availability, conflicts, enrolment, graph, prerequisites, quality, search, teaching_load
from termgrid.session import new_path, stored
from termgrid.sources.tables import read_roster, read_schedule, read_table

SUBJECT = "COMP"
OTHER_SUBJECT = "CHEM"
SINCE_YEAR = "2015"
TREND_CODE = "MATH 1010U"
COHORT_PATTERNS = ["Uma%", "%van Elholko", "Eero%"]
LOAD_SINCE = "201409"
GRAPH_SINCE = "201109"
SEARCH_TERM = "201609"
SEARCH_QUERY = "+calculus lab tutorial"
TEACHER_PATTERN = "Uma%"

_COHORT_SQL = " OR ".join(f"instructor ILIKE '{p}'" for p in COHORT_PATTERNS)

# --------------------------------------------------------------- enrolment

COURSE_ENROLMENT_SQL = f"""
WITH sec AS (
  SELECT semester, code, crn, max(actual) AS a, min(title) AS t FROM schedule
  WHERE code ILIKE '{SUBJECT}%U' AND schtype = 'Lecture' AND semester >= '{SINCE_YEAR}'
  GROUP BY semester, code, crn)
SELECT substr(semester, 1, 4) AS year, semester, code, min(t) AS title, CAST(sum(a) AS BIGINT) AS actual
FROM sec GROUP BY semester, code ORDER BY year, code
"""

COURSE_TREND_SQL = f"""
WITH sec AS (
  SELECT semester, crn, max(actual) AS a FROM schedule
  WHERE code = '{TREND_CODE}' AND schtype = 'Lecture' AND semester >= '{SINCE_YEAR}'
  GROUP BY semester, crn)
SELECT semester, substr(semester, 1, 4) AS year, CAST(sum(a) AS BIGINT) AS actual FROM sec GROUP BY semester
"""


def _lectures_sql(subject: str) -> str:
    return f"""
SELECT substr(semester, 1, 4) AS year, CAST(sum(a) AS BIGINT) AS total_in_lectures FROM (
  SELECT semester, code, crn, max(actual) AS a FROM schedule
  WHERE code ILIKE '{subject}%U' AND schtype = 'Lecture' AND semester >= '{SINCE_YEAR}'
  GROUP BY semester, code, crn) s
GROUP BY 1"""


def _non_lecture_sql(subject: str) -> str:
    return f"""
SELECT substr(semester, 1, 4) AS year, count(*) AS lab_or_tutorial FROM schedule
WHERE code ILIKE '{subject}%U' AND code < '{subject} 3' AND semester >= '{SINCE_YEAR}'
  AND schtype IS DISTINCT FROM 'Lecture'
GROUP BY 1"""


def _growth_sql(subject: str) -> str:
    return f"""
SELECT coalesce(l.year, n.year) AS year, l.total_in_lectures, n.lab_or_tutorial
FROM ({_lectures_sql(subject)}) l FULL OUTER JOIN ({_non_lecture_sql(subject)}) n ON l.year = n.year"""


LECTURE_TOTALS_SQL = _lectures_sql(SUBJECT)
NON_LECTURE_COUNTS_SQL = _non_lecture_sql(SUBJECT)
ENROLMENT_GROWTH_REPORT_SQL = _growth_sql(SUBJECT) + "\nORDER BY year"
SUBJECT_COMPARISON_SQL = f"""
SELECT '{SUBJECT}' AS subject, * FROM ({_growth_sql(SUBJECT)}) a
UNION ALL
SELECT '{OTHER_SUBJECT}' AS subject, * FROM ({_growth_sql(OTHER_SUBJECT)}) b
"""

COHORT_ENROLMENT_SQL = f"""
SELECT substr(semester, 1, 4) AS year, CAST(sum(a) AS BIGINT) AS undergrads FROM (
  SELECT instructor, semester, crn, max(actual) AS a FROM schedule
  WHERE code ILIKE '{SUBJECT}%' AND ({_COHORT_SQL})
  GROUP BY instructor, semester, crn) s
GROUP BY 1
"""

STAFFING_MIX_SQL = f"""
SELECT semester, CASE WHEN {_COHORT_SQL} THEN 'core' ELSE 'sessional' END AS type,
       count(DISTINCT code) AS courses
FROM schedule
WHERE code ILIKE '{SUBJECT}%U' AND schtype = 'Lecture' AND semester > '{SINCE_YEAR}'
GROUP BY 1, 2
"""

ENROLMENT_TREND_FIT_SQL = f"""
WITH e AS ({COURSE_ENROLMENT_SQL.replace('ORDER BY year, code', '')}),
p AS (SELECT code, CAST(substr(semester, 1, 4) AS DOUBLE) + (CAST(substr(semester, 5, 2) AS DOUBLE) - 1) / 12 AS x,
             CAST(actual AS DOUBLE) AS y FROM e WHERE actual IS NOT NULL)
SELECT code, count(*) AS terms, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM p GROUP BY code HAVING count(*) >= 3 AND count(DISTINCT x) >= 2
"""

# ----------------------------------------------------------- teaching load

WITH_ACADEMIC_YEAR_SQL = """
SELECT s.*, g.s AS year FROM schedule s LEFT JOIN academic_years g ON g.semester = s.semester
"""

ROSTER_LOAD_SQL = f"""
SELECT g.s AS year, r.lastname, r.firstname, s.code, s.schtype, s.actual AS students
FROM roster r JOIN schedule s ON s.instructor = r.firstname || ' ' || r.lastname AND s.semester >= '{LOAD_SINCE}'
LEFT JOIN academic_years g ON g.semester = s.semester
"""

LOAD_BY_PERSON_SQL = f"""
SELECT year, lastname, firstname, schtype, CAST(sum(students) AS BIGINT) AS students
FROM ({ROSTER_LOAD_SQL}) l GROUP BY 1, 2, 3, 4
"""

LABS_BY_YEAR_SQL = f"""
SELECT year, count(*) AS labs FROM ({ROSTER_LOAD_SQL}) l WHERE schtype ILIKE '%lab%' GROUP BY 1
"""

COURSES_BY_YEAR_SQL = f"""
SELECT year, count(DISTINCT code) AS courses FROM ({ROSTER_LOAD_SQL}) l GROUP BY 1
"""

STUDENTS_BY_YEAR_SQL = f"""
SELECT year, CAST(sum(students) AS BIGINT) AS students FROM ({ROSTER_LOAD_SQL}) l GROUP BY 1
"""

TEACHING_LOAD_REPORTS_SQL = f"""
SELECT year, count(DISTINCT code) AS courses,
       count(*) FILTER (WHERE schtype ILIKE '%lab%') AS labs,
       CAST(sum(students) AS BIGINT) AS students
FROM ({ROSTER_LOAD_SQL}) l GROUP BY 1
"""

# ------------------------------------------------------------------- graph

_EDGES_SQL = f"""
WITH e AS (SELECT code, instructor FROM schedule
           WHERE semester >= '{GRAPH_SINCE}' AND instructor <> 'TBA' AND NOT instructor ILIKE 'X %')
SELECT a.instructor AS x, b.instructor AS y, count(DISTINCT a.code) AS weight
FROM e a JOIN e b ON a.code = b.code AND a.instructor < b.instructor
GROUP BY 1, 2
"""

INSTRUCTOR_GRAPH_SQL = _EDGES_SQL + "ORDER BY weight DESC, x, y"

CONNECTED_INSTRUCTORS_SQL = f"""
SELECT count(DISTINCT v) AS instructors FROM (
  SELECT x AS v FROM ({_EDGES_SQL}) a UNION SELECT y FROM ({_EDGES_SQL}) b) u
"""

INSTRUCTOR_GRAPH_REPORT_SQL = CONNECTED_INSTRUCTORS_SQL

INSTRUCTOR_COMPONENTS_SQL = f"""
WITH RECURSIVE edges AS ({_EDGES_SQL}),
und AS (SELECT x AS a, y AS b FROM edges UNION SELECT y, x FROM edges),
reach(a, b) AS (SELECT a, a FROM und UNION SELECT r.a, u.b FROM reach r JOIN und u ON r.b = u.a)
SELECT a AS instructor, min(b) AS component, count(DISTINCT b) AS size FROM reach GROUP BY a
"""

# --------------------------------------------------------------- conflicts

ROOM_CONFLICTS_SQL = """
WITH slots AS (SELECT CAST(i AS INTEGER) AS i, 480 + 30 * i AS s0, 510 + 30 * i AS s1 FROM range(24) t(i)),
c AS (SELECT DISTINCT sc.semester, sc.room, sc.weekday, sl.i, sc.crn
      FROM schedule sc JOIN slots sl
        ON sc.starthour * 60 + sc.startmin < sl.s1 AND sl.s0 < sc.endhour * 60 + sc.endmin
       AND sc.starthour * 60 + sc.startmin < sc.endhour * 60 + sc.endmin
      WHERE sc.room <> 'TBA' AND NOT sc.room ILIKE 'Virtual%')
SELECT a.semester, a.room, a.crn AS crn_a, b.crn AS crn_b, count(*) AS slots
FROM c a JOIN c b ON a.semester = b.semester AND a.room = b.room AND a.weekday = b.weekday
                 AND a.i = b.i AND a.crn < b.crn
GROUP BY 1, 2, 3, 4
"""

INSTRUCTOR_CONFLICTS_SQL = """
WITH r AS (SELECT semester, instructor, weekday, crn,
                  starthour * 60 + startmin AS s, endhour * 60 + endmin AS e
           FROM schedule
           WHERE starthour IS NOT NULL AND startmin IS NOT NULL AND endhour IS NOT NULL AND endmin IS NOT NULL
             AND instructor <> 'TBA' AND NOT instructor ILIKE 'X %')
SELECT a.semester, a.instructor, a.crn AS crn_a, b.crn AS crn_b, count(DISTINCT a.weekday) AS days
FROM r a JOIN r b ON a.semester = b.semester AND a.instructor = b.instructor AND a.weekday = b.weekday
                 AND a.crn < b.crn AND a.s < b.e AND b.s < a.e
GROUP BY 1, 2, 3, 4
"""

# ------------------------------------------------------------------ search

SEARCH_TEXT_SQL = """
SELECT semester, code, title,
       replace(code, ' ', '') || ' ' || title || ' ' || room || ' ' || instructor || ' ' || schtype AS t
FROM schedule
"""

MATCH_COURSES_SQL = f"""
SELECT DISTINCT code, semester FROM ({SEARCH_TEXT_SQL}) x
WHERE semester = '{SEARCH_TERM}' AND coalesce((t ILIKE '%calculus%' AND t ILIKE '%lab%') OR t ILIKE '%tutorial%', FALSE)
ORDER BY code LIMIT 100
"""

SEARCH_SCHEDULE_SQL = f"""
WITH m AS ({MATCH_COURSES_SQL}),
d AS (SELECT DISTINCT code, title, weekday, starthour, startmin, endhour, endmin, instructor, room, schtype, prereq, coreq
      FROM schedule WHERE semester = '{SEARCH_TERM}' AND code IN (SELECT code FROM m))
SELECT weekday || CAST(starthour AS VARCHAR) || ':' || CAST(startmin AS VARCHAR) || ':' || CAST(endhour AS VARCHAR)
         || ':' || CAST(endmin AS VARCHAR) AS slot_id,
       code, title, weekday, starthour, startmin, endhour, endmin, instructor, room, schtype, prereq, coreq,
       CASE weekday WHEN 'M' THEN 1 WHEN 'T' THEN 2 WHEN 'W' THEN 3 WHEN 'R' THEN 4 WHEN 'F' THEN 5 ELSE 6 END AS weekday_o,
       printf('%02d:%02d', starthour, startmin) AS start, printf('%02d:%02d', endhour, endmin) AS "end"
FROM d ORDER BY weekday_o, start NULLS FIRST, code
"""

TEACHING_SCHEDULE_REPORT_SQL = f"""
SELECT instructor, semester, code, weekday,
       printf('%02d:%02d', starthour, startmin) AS start, printf('%02d:%02d', endhour, endmin) AS "end",
       room, actual, capacity
FROM schedule
WHERE code ILIKE '{SUBJECT}%' AND instructor ILIKE '{TEACHER_PATTERN}' AND NOT instructor ILIKE '%tba%'
ORDER BY instructor,
         CASE weekday WHEN 'M' THEN 1 WHEN 'T' THEN 2 WHEN 'W' THEN 3 WHEN 'R' THEN 4 WHEN 'F' THEN 5 ELSE 10 END,
         start NULLS FIRST
"""

# ----------------------------------------------------------------- quality

SCHEDULE_CHECKS_SQL = """
WITH f AS (
  SELECT
    sum(CASE WHEN (CAST(starthour IS NULL AS INT) + CAST(startmin IS NULL AS INT) + CAST(endhour IS NULL AS INT)
                   + CAST(endmin IS NULL AS INT)) BETWEEN 1 AND 3 THEN 1 ELSE 0 END) AS partial_times,
    sum(CASE WHEN endhour * 60 + endmin <= starthour * 60 + startmin THEN 1 ELSE 0 END) AS end_not_after_start,
    sum(CASE WHEN coalesce(weekday IN ('M', 'T', 'W', 'R', 'F', 'S'), FALSE) THEN 0 ELSE 1 END) AS bad_weekday,
    sum(CASE WHEN coalesce(regexp_full_match(code, '\\p{L}+ [0-9]{4}[A-Z]'), FALSE) THEN 0 ELSE 1 END) AS bad_code,
    sum(CASE WHEN coalesce(regexp_full_match(semester, '[0-9]{4}(01|05|09)'), FALSE) THEN 0 ELSE 1 END) AS bad_semester,
    sum(CASE WHEN (capacity IS NULL) <> (actual IS NULL) THEN 1 ELSE 0 END) AS seats_half_null,
    sum(CASE WHEN actual > capacity THEN 1 ELSE 0 END) AS over_capacity
  FROM schedule),
rep AS (SELECT sum(n - 1) AS repeated_rows FROM (SELECT count(*) AS n FROM schedule GROUP BY ALL_COLUMNS) g)
SELECT * FROM (VALUES ('partial_times'), ('end_not_after_start'), ('bad_weekday'), ('bad_code'), ('bad_semester'),
                      ('seats_half_null'), ('over_capacity'), ('repeated_rows')) v("check")
""".replace(
    "GROUP BY ALL_COLUMNS",
    "GROUP BY semester, title, crn, code, levels, credits, campus, section, capacity, actual, starthour, "
    "startmin, endhour, endmin, weekday, room, datestart, dateend, schtype, instructor, prereq, coreq",
)
SCHEDULE_CHECKS_SQL = SCHEDULE_CHECKS_SQL.rstrip() + """
CROSS JOIN f CROSS JOIN rep
"""
SCHEDULE_CHECKS_SQL = f"""
WITH x AS ({SCHEDULE_CHECKS_SQL})
SELECT "check", CAST(coalesce(CASE "check"
    WHEN 'partial_times' THEN partial_times WHEN 'end_not_after_start' THEN end_not_after_start
    WHEN 'bad_weekday' THEN bad_weekday WHEN 'bad_code' THEN bad_code WHEN 'bad_semester' THEN bad_semester
    WHEN 'seats_half_null' THEN seats_half_null WHEN 'over_capacity' THEN over_capacity
    ELSE repeated_rows END, 0) AS BIGINT) AS rows
FROM x
"""

SECTIONS_FROM_MEETINGS_SQL = """
WITH g AS (
  SELECT semester, crn, min(code) AS code, min(title) AS title, max(capacity) AS capacity, max(actual) AS actual,
         count(*) AS rows, list_sort(list(DISTINCT instructor)) AS instructors
  FROM schedule GROUP BY semester, crn),
d AS (
  SELECT semester, crn, string_agg(weekday, '' ORDER BY coalesce(nullif(strpos('MTWRFS', weekday), 0), 7), weekday) AS weekdays
  FROM (SELECT DISTINCT semester, crn, weekday FROM schedule) w GROUP BY semester, crn)
SELECT g.semester, g.crn, g.code, g.title, g.capacity, g.actual, g.rows, g.instructors, d.weekdays
FROM g JOIN d ON g.semester = d.semester AND g.crn = d.crn
"""


# -------------------------------------------------------------------- jobs


def course_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Students per course and term in the subject's lecture sections."""
    return enrolment.course_enrolment(read_schedule(spark, root), SUBJECT, SINCE_YEAR)


def course_trend(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment of the largest first-year course per term."""
    return enrolment.course_trend(read_schedule(spark, root), TREND_CODE, "MATH", SINCE_YEAR)


def lecture_totals(spark: SparkSession, root: str) -> DataFrame:
    """Students in the subject's lecture sections per calendar year."""
    return enrolment.lecture_totals(read_schedule(spark, root), SUBJECT, SINCE_YEAR)


def non_lecture_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-lecture rows of the subject's lower-level courses per year."""
    return enrolment.non_lecture_counts(read_schedule(spark, root), SUBJECT, None, SINCE_YEAR)


def enrolment_growth_report(spark: SparkSession, root: str) -> DataFrame:
    """The subject growth study, year by year; the tables it rests on are written aside."""
    schedule = read_schedule(spark, root)
    folder = new_path(spark, "growth-study")
    for name, table in enrolment.growth_study_tables(schedule, SUBJECT, COHORT_PATTERNS, SINCE_YEAR).items():
        table.write.parquet(f"{folder}/{name}")
    return enrolment.enrolment_growth_report(schedule, SUBJECT, SINCE_YEAR)


def subject_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Growth of two subjects side by side."""
    return enrolment.subject_comparison(
        read_schedule(spark, root), [SUBJECT, OTHER_SUBJECT], SINCE_YEAR
    )


def cohort_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Students taught per year by a cohort of instructors."""
    return enrolment.cohort_enrolment(read_schedule(spark, root), SUBJECT, COHORT_PATTERNS)


def staffing_mix(spark: SparkSession, root: str) -> DataFrame:
    """Lecture courses per term taught by core and sessional staff."""
    return enrolment.staffing_mix(read_schedule(spark, root), SUBJECT, COHORT_PATTERNS, SINCE_YEAR)


def enrolment_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Linear enrolment trend per course of the subject."""
    return enrolment.enrolment_trend_fit(read_schedule(spark, root), SUBJECT, SINCE_YEAR)


def forecast_course_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Next-term enrolment forecast per course of the subject."""
    return enrolment.forecast_course_enrolment(read_schedule(spark, root), SUBJECT, SINCE_YEAR)


def with_academic_year(spark: SparkSession, root: str) -> DataFrame:
    """Schedule rows labelled with their academic year."""
    return teaching_load.with_academic_year(
        read_schedule(spark, root), read_table(spark, root, "academic_years")
    )


def _load(spark: SparkSession, root: str, check: bool = False) -> DataFrame:
    roster = read_roster(spark, root) if check else read_table(spark, root, "roster")
    return teaching_load.roster_load(
        read_schedule(spark, root), roster, read_table(spark, root, "academic_years"), LOAD_SINCE
    )


def roster_load(spark: SparkSession, root: str) -> DataFrame:
    """Rostered staff joined to what they teach from 201409 on."""
    return _load(spark, root)


def load_by_person(spark: SparkSession, root: str) -> DataFrame:
    """Students per person, academic year and meeting type."""
    return teaching_load.load_by_person(_load(spark, root))


def labs_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Lab load rows per academic year."""
    return teaching_load.labs_by_year(_load(spark, root))


def courses_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct courses the rostered staff taught per academic year."""
    return teaching_load.courses_by_year(_load(spark, root))


def students_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Students the rostered staff taught per academic year."""
    return teaching_load.students_by_year(_load(spark, root))


def teaching_load_reports(spark: SparkSession, root: str) -> DataFrame:
    """The teaching-load study: validates the roster, writes the five
    reports beside the work folder and returns the per-year summary."""
    load = _load(spark, root, check=True)
    teaching_load.write_load_reports(load, new_path(spark, "teaching-load-reports"))
    return teaching_load.teaching_load_reports(load)


def instructor_graph(spark: SparkSession, root: str) -> DataFrame:
    """Instructors linked by shared course codes since 201109."""
    return graph.instructor_graph(read_schedule(spark, root), GRAPH_SINCE)


def connected_instructors(spark: SparkSession, root: str) -> DataFrame:
    """Instructors with at least one shared-course edge."""
    return graph.connected_instructors(read_schedule(spark, root), GRAPH_SINCE)


def instructor_graph_report(spark: SparkSession, root: str) -> DataFrame:
    """The shared-course count of the 201109-on graph."""
    return graph.connected_instructors(read_schedule(spark, root), GRAPH_SINCE)


def instructor_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of the shared-course graph."""
    return graph.instructor_components(read_schedule(spark, root), GRAPH_SINCE)


def approx_connected_instructors(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of the connected-instructor count."""
    return graph.approx_connected_instructors(read_schedule(spark, root), GRAPH_SINCE)


def room_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sections double-booked into one room."""
    return conflicts.room_conflicts(read_schedule(spark, root))


def instructor_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Instructors booked into two sections at once."""
    return conflicts.instructor_conflicts(read_schedule(spark, root))


def search_text(spark: SparkSession, root: str) -> DataFrame:
    """The searchable text of every schedule row."""
    return search.search_text(read_schedule(spark, root))


def match_courses(spark: SparkSession, root: str) -> DataFrame:
    """Courses of the term matching the keyword query."""
    return search.match_courses(read_schedule(spark, root), SEARCH_TERM, SEARCH_QUERY)


def search_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Every meeting of the courses the keyword query matches."""
    return search.search_schedule(read_schedule(spark, root), SEARCH_TERM, SEARCH_QUERY)


def teaching_schedule_report(spark: SparkSession, root: str) -> DataFrame:
    """When and where matching instructors teach the subject."""
    return search.teaching_schedule_report(read_schedule(spark, root), SUBJECT, TEACHER_PATTERN)


def schedule_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rule-breaking row counts; failing rows go to a quarantine table."""
    return quality.count_failed(stored(quality.quarantine_rows(read_schedule(spark, root)), "schedule-quarantine"))


def sections_from_meetings(spark: SparkSession, root: str) -> DataFrame:
    """One row per section, undoing the fan-out."""
    return quality.sections_from_meetings(read_schedule(spark, root))


def approx_subject_instructors(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct instructors per term and subject."""
    return quality.approx_subject_instructors(read_schedule(spark, root))


# ------------------------------------------------- prerequisites, clashes, names

COURSES_REQUIRING_SQL = f"""
WITH RECURSIVE parts AS (SELECT DISTINCT code, string_split(prereq, '"') AS p FROM schedule WHERE prereq IS NOT NULL),
needs AS (SELECT DISTINCT code AS course, p[k] AS needed FROM (SELECT code, p, unnest(range(2, len(p), 2)) AS k FROM parts)),
found AS (
  SELECT course, 1 AS distance FROM needs WHERE needed = '{TREND_CODE}'
  UNION
  SELECT n.course, f.distance + 1 FROM found f JOIN needs n ON n.needed = f.course
  WHERE f.distance < (SELECT count(DISTINCT course) FROM needs))
SELECT course, CAST(min(distance) AS INTEGER) AS distance FROM found WHERE course != '{TREND_CODE}' GROUP BY course
"""

UNAVOIDABLE_COURSE_CLASHES_SQL = f"""
WITH m AS (SELECT DISTINCT semester, code, crn, weekday, starthour * 60 + startmin AS s, endhour * 60 + endmin AS e
           FROM schedule WHERE code ILIKE '{SUBJECT}%U' AND schtype = 'Lecture'),
sec AS (SELECT DISTINCT semester, code, crn FROM m),
hit AS (SELECT DISTINCT a.semester, a.code AS code_a, b.code AS code_b, a.crn AS crn_a, b.crn AS crn_b
        FROM m a JOIN m b ON a.semester = b.semester AND a.code < b.code AND a.weekday = b.weekday
         AND a.s < b.e AND b.s < a.e AND a.s < a.e AND b.s < b.e)
SELECT a.semester, a.code AS code_a, b.code AS code_b,
       count(DISTINCT a.crn) AS sections_a, count(DISTINCT b.crn) AS sections_b
FROM sec a JOIN sec b ON a.semester = b.semester AND a.code < b.code
LEFT JOIN hit h ON h.semester = a.semester AND h.code_a = a.code AND h.code_b = b.code AND h.crn_a = a.crn AND h.crn_b = b.crn
GROUP BY a.semester, a.code, b.code HAVING count(h.crn_a) = count(*)
"""

ROSTER_NAME_GAPS_SQL = f"""
WITH people AS (SELECT DISTINCT lastname, firstname, firstname || ' ' || lastname AS name FROM roster),
missed AS (SELECT instructor, count(*) AS rows, CAST(sum(actual) AS BIGINT) AS students FROM schedule
           WHERE semester >= '{LOAD_SINCE}' AND instructor NOT IN (SELECT name FROM people) GROUP BY instructor)
SELECT lastname, firstname, instructor, rows, students FROM people JOIN missed
  ON trim(regexp_replace(lower(strip_accents(name)), '[\\s\\p{{Z}}]+', ' ', 'g'))
   = trim(regexp_replace(lower(strip_accents(instructor)), '[\\s\\p{{Z}}]+', ' ', 'g'))
"""


def courses_requiring(spark: SparkSession, root: str) -> DataFrame:
    """Every course that needs the largest first-year course, directly or through others."""
    return prerequisites.courses_requiring(read_schedule(spark, root), TREND_CODE)


def unavoidable_course_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Courses of a subject that no student can take in the same term."""
    return conflicts.unavoidable_clashes(read_schedule(spark, root), SUBJECT)


def roster_name_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Rostered staff whose classes the load study misses because their name is written differently."""
    return teaching_load.roster_name_gaps(read_table(spark, root, "roster"), read_schedule(spark, root), LOAD_SINCE)


def room_availability_by_campus_spelling(spark: SparkSession, root: str) -> DataFrame:
    """Free one-hour windows of each physical room in every term."""
    return availability.windows_by_physical_room(read_schedule(spark, root))
