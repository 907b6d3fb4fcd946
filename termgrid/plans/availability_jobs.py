"""Availability jobs over a folder of landed tables.

Each job reads the tables under ``root`` and runs one availability
operator with the parameters below. Beside each job is a DuckDB statement
over the same tables (registered as views under their names) that states
the same result through a different formulation: an overlap join instead
of bit masks, NOT EXISTS instead of mask tests, counting instead of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termgrid.operators import availability as av
from termgrid.session import stored
from termgrid.sources.tables import read_schedule

TERM = "201609"
AVOID = "math1010, comp 1296"
HOURS = 1.5  # three half-hour slots
WINDOW_SLOTS = 3
AFTER = "9:00"
BEFORE = "17:30"

# ------------------------------------------------------------ shared SQL

SLOTS_SQL = "SELECT CAST(i AS INTEGER) AS i, 480 + 30 * i AS s0, 510 + 30 * i AS s1 FROM range(24) t(i)"

OCCUPANCY_SQL = f"""
SELECT sc.code, sc.room, sc.weekday, sl.i, sc.semester
FROM schedule sc JOIN ({SLOTS_SQL}) sl
  ON sc.starthour * 60 + sc.startmin < sl.s1 AND sl.s0 < sc.endhour * 60 + sc.endmin
 AND sc.starthour * 60 + sc.startmin < sc.endhour * 60 + sc.endmin
"""

ROOM_PROFILE_SQL = """
SELECT room, campus, count(DISTINCT substr(code, 1, 4)) AS flex, max(capacity) AS capacity
FROM schedule
WHERE campus ILIKE '%north%' AND NOT room ILIKE 'Virtual%' AND room <> 'TBA'
GROUP BY room, campus
"""

TEACHING_DAYS_SQL = """
SELECT DISTINCT weekday FROM schedule WHERE weekday IN ('M', 'T', 'W', 'R', 'F')
"""


def _free_cells_sql(term: str, codes: list[str]) -> str:
    code_list = ", ".join(f"'{c}'" for c in codes) or "NULL"
    return f"""
WITH occ AS ({OCCUPANCY_SQL}),
prof AS ({ROOM_PROFILE_SQL}),
days AS ({TEACHING_DAYS_SQL}),
blocked AS (SELECT DISTINCT weekday, i FROM occ WHERE semester = '{term}' AND code IN ({code_list}))
SELECT '{term}' AS semester, p.room, p.campus, p.flex, p.capacity, d.weekday, sl.i
FROM prof p CROSS JOIN days d CROSS JOIN ({SLOTS_SQL}) sl
WHERE EXISTS (SELECT 1 FROM schedule x WHERE x.semester = '{term}')
  AND NOT EXISTS (SELECT 1 FROM occ o WHERE o.semester = '{term}' AND o.room = p.room
                  AND o.weekday = d.weekday AND o.i = sl.i)
  AND NOT EXISTS (SELECT 1 FROM blocked b WHERE b.weekday = d.weekday AND b.i = sl.i)
"""


def _windows_sql(term: str, codes: list[str], n: int) -> str:
    return f"""
WITH free AS ({_free_cells_sql(term, codes)})
SELECT f.semester, f.room, f.campus, f.flex, f.capacity, f.weekday, f.i, f.i + {n - 1} AS j
FROM free f
WHERE (SELECT count(*) FROM free g
       WHERE g.room = f.room AND g.campus = f.campus AND g.weekday = f.weekday
         AND g.i BETWEEN f.i AND f.i + {n - 1}) = {n}
"""


def _clock_sql(inner: str) -> str:
    return f"""
SELECT w.*,
       CAST((480 + 30 * i) // 60 AS INTEGER) AS starthour,
       CAST((480 + 30 * i) % 60 AS INTEGER) AS startmin,
       CAST((510 + 30 * j) // 60 AS INTEGER) AS endhour,
       CAST((510 + 30 * j) % 60 AS INTEGER) AS endmin,
       lpad(CAST((480 + 30 * i) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST((480 + 30 * i) % 60 AS VARCHAR), 2, '0') AS start,
       lpad(CAST((510 + 30 * j) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST((510 + 30 * j) % 60 AS VARCHAR), 2, '0') AS "end"
FROM ({inner}) w
"""


_CODES = ["MATH 1010U", "COMP 1296U"]  # the avoid list above, parsed

TIME_SLOTS_SQL = """
SELECT CAST(i AS INTEGER) AS i,
       CAST((480 + 30 * i) // 60 AS INTEGER) AS starthour, CAST((480 + 30 * i) % 60 AS INTEGER) AS startmin,
       CAST((510 + 30 * i) // 60 AS INTEGER) AS endhour, CAST((510 + 30 * i) % 60 AS INTEGER) AS endmin
FROM range(24) t(i)
"""

BLOCKED_SLOTS_SQL = f"""
SELECT DISTINCT weekday, i FROM ({OCCUPANCY_SQL}) o
WHERE semester = '{TERM}' AND code IN ('MATH 1010U', 'COMP 1296U')
"""

FREE_SLOTS_SQL = _free_cells_sql(TERM, _CODES)

CONTIGUOUS_WINDOWS_SQL = _windows_sql(TERM, _CODES, WINDOW_SLOTS)

BOUNDED_WINDOWS_SQL = f"""
SELECT * FROM ({_clock_sql(_windows_sql(TERM, _CODES, WINDOW_SLOTS))}) b
WHERE 480 + 30 * i >= 9 * 60 AND 510 + 30 * j <= 17 * 60 + 30
"""

FIND_FREE_ROOMS_SQL = f"""
SELECT semester, weekday, room, campus, flex, capacity, i, j, starthour, startmin, endhour, endmin, start, "end"
FROM ({_clock_sql(_windows_sql(TERM, _CODES, WINDOW_SLOTS))}) b
ORDER BY semester,
         CASE weekday WHEN 'M' THEN 1 WHEN 'T' THEN 2 WHEN 'W' THEN 3 WHEN 'R' THEN 4 WHEN 'F' THEN 5 ELSE 6 END,
         i, room, campus
"""

FREE_ROOM_LISTING_SQL = f"""
SELECT semester, weekday, room, campus, i,
       printf('%10s %1s %10s %10s %4d %4s', semester, weekday, start || '-' || "end",
              CASE WHEN regexp_matches(room, '^.*\\s+(\\S*\\d)$') THEN regexp_extract(room, '^.*\\s+(\\S*\\d)$', 1) ELSE room END,
              flex, coalesce(CAST(capacity AS VARCHAR), 'None')) AS line
FROM ({_clock_sql(_windows_sql(TERM, _CODES, WINDOW_SLOTS))}) b
"""

OCCUPANCY_ROWS_SQL = OCCUPANCY_SQL

AVAILABILITY_GRID_SQL = f"""
WITH occ AS ({OCCUPANCY_SQL}),
rooms AS (SELECT DISTINCT room FROM ({ROOM_PROFILE_SQL}) p),
days AS ({TEACHING_DAYS_SQL}),
terms AS (SELECT DISTINCT semester FROM schedule)
SELECT t.semester, r.room, d.weekday, sl.i, o.code
FROM terms t CROSS JOIN rooms r CROSS JOIN days d CROSS JOIN ({SLOTS_SQL}) sl
LEFT JOIN occ o ON o.semester = t.semester AND o.room = r.room AND o.weekday = d.weekday AND o.i = sl.i
"""

ROOM_UTILISATION_SQL = f"""
WITH grid AS ({AVAILABILITY_GRID_SQL})
SELECT semester, room, count(DISTINCT weekday || ':' || i) AS cells,
       count(DISTINCT CASE WHEN code IS NOT NULL THEN weekday || ':' || i END) AS occupied,
       count(DISTINCT CASE WHEN code IS NOT NULL THEN weekday || ':' || i END) * 1.0
         / count(DISTINCT weekday || ':' || i) AS utilisation
FROM grid GROUP BY semester, room
"""

FREE_WINDOWS_ALL_TERMS_SQL = f"""
WITH occ AS ({OCCUPANCY_SQL}),
prof AS ({ROOM_PROFILE_SQL}),
days AS ({TEACHING_DAYS_SQL}),
terms AS (SELECT DISTINCT semester FROM schedule),
free AS (
  SELECT t.semester, p.room, p.campus, p.flex, p.capacity, d.weekday, sl.i
  FROM terms t CROSS JOIN prof p CROSS JOIN days d CROSS JOIN ({SLOTS_SQL}) sl
  WHERE NOT EXISTS (SELECT 1 FROM occ o WHERE o.semester = t.semester AND o.room = p.room
                    AND o.weekday = d.weekday AND o.i = sl.i)
),
ns AS (SELECT CAST(n AS INTEGER) AS n FROM range(1, 9) t(n)),
win AS (
  SELECT ns.n, f.*, CAST(f.i + ns.n - 1 AS INTEGER) AS j FROM free f JOIN ns ON f.i + ns.n - 1 <= 23
  WHERE (SELECT count(*) FROM free g WHERE g.semester = f.semester AND g.room = f.room AND g.campus = f.campus
         AND g.weekday = f.weekday AND g.i BETWEEN f.i AND f.i + ns.n - 1) = ns.n
)
SELECT n, semester, weekday, room, campus, flex, capacity, i, j,
       lpad(CAST((480 + 30 * i) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST((480 + 30 * i) % 60 AS VARCHAR), 2, '0') AS start,
       lpad(CAST((510 + 30 * j) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST((510 + 30 * j) % 60 AS VARCHAR), 2, '0') AS "end"
FROM win
"""


# ------------------------------------------------------------------ jobs


def time_slots(spark: SparkSession, root: str) -> DataFrame:
    """The 24 half-hour slots of a teaching day."""
    return av.time_slots(spark)


def room_profile(spark: SparkSession, root: str) -> DataFrame:
    """North-campus room profiles over all terms."""
    return av.room_profile(read_schedule(spark, root), "north")


def teaching_days(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays, Monday to Friday, on which anything is taught."""
    return av.teaching_days(read_schedule(spark, root))


def occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Every timed meeting row mapped onto the slots it overlaps."""
    return av.occupancy(read_schedule(spark, root))


def availability_grid(spark: SparkSession, root: str) -> DataFrame:
    """Free and taken cells of every profiled room, per term."""
    return av.availability_grid(read_schedule(spark, root), "north")


def room_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Share of each profiled room's weekly slots taken, per term."""
    return av.room_utilisation(read_schedule(spark, root), "north")


def blocked_slots(spark: SparkSession, root: str) -> DataFrame:
    """Slots used in the term by the courses on the avoid list."""
    return av.blocked_slots(read_schedule(spark, root), TERM, AVOID)


def free_slots(spark: SparkSession, root: str) -> DataFrame:
    """Free, unblocked cells of profiled rooms in the term."""
    return av.free_slots(read_schedule(spark, root), TERM, AVOID)


def contiguous_windows(spark: SparkSession, root: str) -> DataFrame:
    """Runs of three free, unblocked slots in the term."""
    return av.free_windows(read_schedule(spark, root), TERM, WINDOW_SLOTS, AVOID)


def bounded_windows(spark: SparkSession, root: str) -> DataFrame:
    """Three-slot windows with clock times, between 9:00 and 17:30."""
    w = av.free_windows(read_schedule(spark, root), TERM, WINDOW_SLOTS, AVOID)
    return av.bounded_windows(w, AFTER, BEFORE)


def find_free_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Rooms free for an hour and a half in the term, avoiding two courses."""
    return av.find_free_rooms(read_schedule(spark, root), TERM, hours=HOURS, avoid=AVOID)


def free_room_listing(spark: SparkSession, root: str) -> DataFrame:
    """The free-room answer as fixed-width text lines."""
    return av.free_room_listing(find_free_rooms(spark, root))


def free_windows_all_terms(spark: SparkSession, root: str) -> DataFrame:
    """Windows of one to eight slots for every term, written by term for serving and read back."""
    windows = av.free_windows_all_terms(read_schedule(spark, root), range(1, 9))
    return stored(windows, "free-windows", "semester", dealt_out=True)
