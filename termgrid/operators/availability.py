"""Room occupancy and the free-room finder.

A term's week is cut into 24 half-hour slots (08:00-20:00) per weekday.
Instead of materialising the terms x rooms x days x slots grid and
anti-joining it with occupancy, each (term, room) is reduced to five 24-bit
masks, one per teaching day, by a partially aggregated ``bit_or``. Free
cells, runs of n free slots and utilisation are then bit arithmetic on one
row per room: one aggregation and one join replace the grid, the interval
join and the window over cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termgrid.functions.columns import (
    DAY_START_MIN,
    SLOT_MIN,
    SLOTS_PER_DAY,
    WEEKDAYS_TAUGHT,
    avoided_codes,
    constant,
    contains_like_ascii,
    hhmm,
    ilike_ascii,
    parse_clock,
    shl,
    shr,
    slot_mask,
    slot_range,
    times_known,
    weekday_order,
)
from termgrid.session import spread

FULL_DAY = (1 << SLOTS_PER_DAY) - 1
# Tasks that a term's rooms are dealt out to when the windows of all terms are listed.
TERM_SHARES = 16


def _mask_col(day: str) -> str:
    return f"m_{day}"


# ---------------------------------------------------------------- dimensions


def time_slots(spark: SparkSession) -> DataFrame:
    """The 24 half-hour slots from 08:00 to 20:00, numbered i = 0..23."""
    i = F.col("id").cast("int")
    s = DAY_START_MIN + SLOT_MIN * i
    e = s + SLOT_MIN
    return spark.range(SLOTS_PER_DAY).select(
        i.alias("i"),
        (s / 60).cast("int").alias("starthour"),
        (s % 60).cast("int").alias("startmin"),
        (e / 60).cast("int").alias("endhour"),
        (e % 60).cast("int").alias("endmin"),
    )


def bookable(
    campus: str = "north", exclude_room_prefixes: Sequence[str] = ("Virtual",), exclude_rooms: Sequence[str] = ("TBA",)
) -> Column:
    """Whether a schedule row uses a real room of the campus."""
    keep = contains_like_ascii(F.col("campus"), campus) & ~F.col("room").isin(list(exclude_rooms))
    for prefix in exclude_room_prefixes:
        keep = keep & ~ilike_ascii(F.col("room"), prefix + "%")
    return keep


def room_profile(
    schedule: DataFrame,
    campus: str = "north",
    exclude_room_prefixes: Sequence[str] = ("Virtual",),
    exclude_rooms: Sequence[str] = ("TBA",),
) -> DataFrame:
    """Bookable rooms of a campus over all terms.

    One row per (room, campus) as stored: flex is the number of distinct
    four-character code prefixes using the room, capacity its largest
    section. Rooms whose campus does not contain ``campus`` (ASCII case
    ignored; NULL never does), virtual rooms and TBA are left out.
    """
    return (
        schedule.where(bookable(campus, exclude_room_prefixes, exclude_rooms))
        .groupBy("room", "campus")
        .agg(
            F.count_distinct(F.substring("code", 1, 4)).alias("flex"),
            F.max("capacity").alias("capacity"),
        )
    )


def teaching_days(schedule: DataFrame) -> DataFrame:
    """Which of M, T, W, R, F occur as weekday anywhere in the schedule."""
    return schedule.where(F.col("weekday").isin(WEEKDAYS_TAUGHT)).select("weekday").distinct()


def teaching_day_list(schedule: DataFrame) -> list[str]:
    """Teaching days as a list, in M, T, W, R, F order (at most five values)."""
    days = {row["weekday"] for row in teaching_days(schedule).collect()}
    return [d for d in WEEKDAYS_TAUGHT if d in days]


# ---------------------------------------------------------------- occupancy


def occupancy(schedule: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every timed meeting row mapped onto the half-hour slots it overlaps.

    The interval join to the 24 slots is replaced by computing the first
    and last overlapped slot and exploding that range, so it stays a narrow,
    code-generated projection. NULL times, time outside 08:00-20:00 and
    ends not after the start occupy nothing; duplicates are kept.
    """
    lo, hi = slot_range()
    return (
        schedule.where(times_known())
        .select("code", "room", "weekday", "semester", *extra, lo.alias("_lo"), hi.alias("_hi"))
        .where(F.col("_lo") <= F.col("_hi"))
        .select(
            "code",
            "room",
            "weekday",
            F.explode(F.sequence("_lo", "_hi")).alias("i"),
            "semester",
            *extra,
        )
    )


def room_masks(schedule: DataFrame, keys: Sequence[str] = ("semester", "room")) -> DataFrame:
    """Per key, the occupied-slot mask of each teaching day (m_M .. m_F).

    ``bit_or`` is partially aggregated before the shuffle, so a hot room or
    term ships one row per map task, not its meetings.
    """
    mask = slot_mask()
    aggs = [
        F.bit_or(F.when(F.col("weekday") == d, mask).otherwise(F.lit(0).cast("long"))).alias(
            _mask_col(d)
        )
        for d in WEEKDAYS_TAUGHT
    ]
    return (
        schedule.where(times_known() & F.col("weekday").isin(WEEKDAYS_TAUGHT))
        .select(*keys, "weekday", "starthour", "startmin", "endhour", "endmin")
        .groupBy(*keys)
        .agg(*aggs)
    )


def cell_masks(cells: DataFrame, *keys: str) -> DataFrame:
    """Per key, the same masks as :func:`room_masks` gives, from stored occupancy rows."""
    bit = shl(F.lit(1).cast("long"), F.col("i"))
    return cells.groupBy(*keys).agg(
        *[F.bit_or(F.when(F.col("weekday") == d, bit).otherwise(F.lit(0).cast("long"))).alias(_mask_col(d)) for d in WEEKDAYS_TAUGHT]
    )


def _day_mask(day: Column, prefix: str = "m_") -> Column:
    expr = F.lit(0).cast("long")
    for d in reversed(WEEKDAYS_TAUGHT):
        expr = F.when(day == d, F.coalesce(F.col(prefix + d), F.lit(0).cast("long"))).otherwise(
            expr
        )
    return expr


def profile_masks(schedule: DataFrame, campus: str = "north") -> DataFrame:
    """Room profiles (from all terms) with their occupancy masks per term.

    One row per (semester, room, campus) for every term of the schedule; rooms
    unused in a term get all-zero masks. Terms come a few a year, so one value
    holds them all, and each profile is repeated for each.
    """
    return masks_by_term(room_profile(schedule, campus), room_masks(schedule), schedule)


def masks_by_term(profiles: DataFrame, masks: DataFrame, terms: DataFrame) -> DataFrame:
    """Each room profile with its masks in every semester that ``terms`` has."""
    semesters = terms.agg(F.collect_set("semester")).scalar()
    rooms = profiles.withColumn("semester", F.explode(semesters))
    out = rooms.join(masks, ["semester", "room"], "left")
    return out.select(
        "semester",
        "room",
        "campus",
        "flex",
        "capacity",
        *[F.coalesce(F.col(_mask_col(d)), F.lit(0).cast("long")).alias(_mask_col(d)) for d in WEEKDAYS_TAUGHT],
    )


def availability_grid(schedule: DataFrame, campus: str = "north") -> DataFrame:
    """Every profiled room's week as cells per term, free (code NULL) or taken.

    Cells are terms x distinct profiled rooms x teaching days x 24 slots. A
    free cell gives one row with NULL code; an occupied cell one row per
    occupancy row. Free cells come from the masks; occupied rows are the
    occupancy rows of profiled rooms, so no grid is joined to occupancy.
    """
    days = teaching_day_list(schedule)
    rooms = room_profile(schedule, campus).select("room").distinct()
    pm = profile_masks(schedule, campus).dropDuplicates(["semester", "room"])
    free = (
        pm.select("semester", "room", *[_mask_col(d) for d in WEEKDAYS_TAUGHT])
        .withColumn("weekday", F.explode(F.array(*[F.lit(d) for d in days])) if days else F.lit(None))
        .where(F.col("weekday").isNotNull())
        .withColumn("_m", _day_mask(F.col("weekday")))
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))))
        .where(shr(F.col("_m"), F.col("i")).bitwiseAND(F.lit(1)) == 0)
        .select("semester", "room", "weekday", "i", F.lit(None).cast("string").alias("code"))
    )
    taken = (
        occupancy(schedule)
        .where(F.col("weekday").isin(days))
        .join(rooms, "room", "left_semi")
        .select("semester", "room", "weekday", "i", "code")
    )
    return free.unionByName(taken)


def room_utilisation(schedule: DataFrame, campus: str = "north") -> DataFrame:
    """Share of each profiled room's weekly teaching slots that are taken.

    One row per (semester, room): cells = teaching days x 24, occupied =
    cells with at least one meeting, utilisation = occupied / cells.
    """
    days = teaching_day_list(schedule)
    pm = profile_masks(schedule, campus).dropDuplicates(["semester", "room"])
    occupied = F.lit(0)
    for d in days:
        occupied = occupied + F.bit_count(F.col(_mask_col(d)).bitwiseAND(F.lit(FULL_DAY)))
    cells = len(days) * SLOTS_PER_DAY
    out = pm.select(
        "semester",
        "room",
        F.lit(cells).cast("long").alias("cells"),
        occupied.cast("long").alias("occupied"),
    ).withColumn("utilisation", F.col("occupied") / F.col("cells"))
    return out.where(F.col("cells") > 0)


# ------------------------------------------------------------- free rooms


def blocked_slots(schedule: DataFrame, semester: str, avoid: str | None) -> DataFrame:
    """Weekday slots used in the term by any course on the avoid list."""
    codes = constant(schedule.sparkSession, avoided_codes(F.lit(avoid)))
    rows = schedule.where((F.col("semester") == semester) & F.col("code").isin(codes))
    return occupancy(rows).select("weekday", "i").distinct()


def _term_blocks(schedule: DataFrame, semester: str, codes: list[str]) -> DataFrame:
    """One row for the term if it exists, carrying the avoided courses' masks.

    Grouping the term's rows by semester yields at most one row, which both
    proves the term exists and carries the blocked masks (b_M .. b_F).
    """
    mask = slot_mask()
    is_avoided = F.col("code").isin(codes)
    aggs = [
        F.bit_or(
            F.when(is_avoided & (F.col("weekday") == d), mask).otherwise(F.lit(0).cast("long"))
        ).alias("b_" + d)
        for d in WEEKDAYS_TAUGHT
    ]
    return (
        schedule.where(F.col("semester") == semester)
        .select("semester", "code", "weekday", "starthour", "startmin", "endhour", "endmin")
        .groupBy("semester")
        .agg(*aggs)
    )


def _filter_profiles(
    df: DataFrame,
    room: str | None,
    campus: str | None,
    min_flex: int | None,
    min_capacity: int | None,
) -> DataFrame:
    if room:
        df = df.where(contains_like_ascii(F.col("room"), room))
    if campus:
        df = df.where(contains_like_ascii(F.col("campus"), campus))
    if min_flex:
        df = df.where(F.col("flex") >= int(min_flex))
    if min_capacity:
        df = df.where(F.col("capacity") >= int(min_capacity))
    return df


def _free_day_masks(
    schedule: DataFrame,
    semester: str,
    avoid: str | None,
    room: str | None,
    weekdays: str | None,
    campus: str | None,
    min_flex: int | None,
    min_capacity: int | None,
    profile_campus: str,
) -> DataFrame:
    """Profiled rooms x selected teaching days of one term with the taken mask
    (occupied or blocked) of that day in column ``_m``."""
    days = teaching_day_list(schedule)
    if weekdays:
        wanted = set(weekdays.upper())
        days = [d for d in days if d in wanted]
    codes = constant(schedule.sparkSession, avoided_codes(F.lit(avoid)))
    profiles = _filter_profiles(
        room_profile(schedule, profile_campus), room, campus, min_flex, min_capacity
    )
    term = schedule.where(F.col("semester") == semester)
    masks = room_masks(term)
    blocks = F.broadcast(_term_blocks(schedule, semester, codes))  # at most one row
    df = (
        profiles.withColumn("semester", F.lit(semester))
        .join(masks, ["semester", "room"], "left")
        .join(blocks, "semester", "inner")
    )
    if not days:
        return df.withColumn("weekday", F.lit(None).cast("string")).withColumn(
            "_m", F.lit(0).cast("long")
        ).where("false")
    df = df.withColumn("weekday", F.explode(F.array(*[F.lit(d) for d in days])))
    return df.withColumn(
        "_m", _day_mask(F.col("weekday")).bitwiseOR(_day_mask(F.col("weekday"), "b_"))
    )


def free_slots(
    schedule: DataFrame,
    semester: str,
    avoid: str | None = "",
    room: str | None = None,
    weekdays: str | None = None,
    campus: str | None = None,
    min_flex: int | None = 0,
    min_capacity: int | None = 0,
    profile_campus: str = "north",
) -> DataFrame:
    """Free, unblocked cells of profiled rooms in one term.

    One row per room profile and (weekday, i) that no meeting occupies in
    the term and that no avoided course uses. Room and campus filters are
    substrings (ASCII case ignored, % and _ wildcards), weekdays a string of
    day letters, min_flex and min_capacity lower bounds (0 or empty: none).
    Profiles and teaching days come from all terms; an unknown term gives
    no rows.
    """
    df = _free_day_masks(
        schedule, semester, avoid, room, weekdays, campus, min_flex, min_capacity, profile_campus
    )
    return (
        df.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))))
        .where(shr(F.col("_m"), F.col("i")).bitwiseAND(F.lit(1)) == 0)
        .select("semester", "room", "campus", "flex", "capacity", "weekday", "i")
    )


def _window_starts(taken: Column, n: Column | int) -> Column:
    """Array of starts i with slots i..i+n-1 all free under mask ``taken``."""
    n = F.lit(n) if isinstance(n, int) else n
    run = shl(F.lit(1).cast("long"), n) - 1
    return F.when(
        (n >= 1) & (n <= SLOTS_PER_DAY),
        F.filter(
            F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY) - n),
            lambda i: taken.bitwiseAND(shl(run, i)) == 0,
        ),
    ).otherwise(F.array().cast("array<int>"))


def contiguous_windows(free: DataFrame, n: int) -> DataFrame:
    """Every run of n consecutive free slots in the same room and day.

    Works on any free-cells frame (such as :func:`free_slots` output): a
    start i qualifies when the (n-1)-th next free slot of its room and day
    is i+n-1. Every overlapping window is returned; j = i+n-1.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy("semester", "room", "campus", "weekday").orderBy("i")
    return (
        free.withColumn("_next", F.lead("i", n - 1).over(w) if n > 1 else F.col("i"))
        .where(F.col("_next") == F.col("i") + (n - 1))
        .withColumn("j", F.col("i") + (n - 1))
        .select("semester", "room", "campus", "flex", "capacity", "weekday", "i", "j")
    )


def free_windows(
    schedule: DataFrame,
    semester: str,
    n: int,
    avoid: str | None = "",
    room: str | None = None,
    weekdays: str | None = None,
    campus: str | None = None,
    min_flex: int | None = 0,
    min_capacity: int | None = 0,
    profile_campus: str = "north",
) -> DataFrame:
    """Runs of n free, unblocked slots of one term, straight from the masks.

    Same rows as ``contiguous_windows(free_slots(...), n)`` without the
    cell explode and the window: a start i qualifies when the n bits from
    i are clear in the day's taken mask.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    df = _free_day_masks(
        schedule, semester, avoid, room, weekdays, campus, min_flex, min_capacity, profile_campus
    )
    return (
        df.withColumn("i", F.explode(_window_starts(F.col("_m"), n)))
        .withColumn("j", F.col("i") + (n - 1))
        .select("semester", "room", "campus", "flex", "capacity", "weekday", "i", "j")
    )


def with_clock(windows: DataFrame) -> DataFrame:
    """Add starthour, startmin, endhour, endmin and 'HH:MM' start and end."""
    s = DAY_START_MIN + SLOT_MIN * F.col("i")
    e = DAY_START_MIN + SLOT_MIN * (F.col("j") + 1)
    return (
        windows.withColumn("starthour", (s / 60).cast("int"))
        .withColumn("startmin", (s % 60).cast("int"))
        .withColumn("endhour", (e / 60).cast("int"))
        .withColumn("endmin", (e % 60).cast("int"))
        .withColumn("start", hhmm(F.col("starthour"), F.col("startmin")))
        .withColumn("end", hhmm(F.col("endhour"), F.col("endmin")))
    )


def bounded_windows(windows: DataFrame, after: str | None = None, before: str | None = None) -> DataFrame:
    """Clock times for each window, kept inside optional after/before bounds."""
    lo = parse_clock(after)
    hi = parse_clock(before)
    out = with_clock(windows)
    if lo is not None:
        out = out.where(DAY_START_MIN + SLOT_MIN * F.col("i") >= lo)
    if hi is not None:
        out = out.where(DAY_START_MIN + SLOT_MIN * (F.col("j") + 1) <= hi)
    return out


def slots_for_hours(hours: float) -> int:
    """Slots needed for a duration: ceiling(2 * hours); hours must be > 0."""
    import math

    if hours is None or hours <= 0:
        raise ValueError("hours must be greater than 0")
    return int(math.ceil(hours * 2 - 1e-12))


FREE_ROOM_COLUMNS = [
    "semester",
    "weekday",
    "room",
    "campus",
    "flex",
    "capacity",
    "i",
    "j",
    "starthour",
    "startmin",
    "endhour",
    "endmin",
    "start",
    "end",
]


def find_free_rooms(
    schedule: DataFrame,
    semester: str,
    hours: float | None = 1,
    n: int | None = None,
    avoid: str | None = "",
    room: str | None = None,
    weekdays: str | None = None,
    campus: str | None = None,
    min_flex: int | None = 0,
    min_capacity: int | None = 0,
    after: str | None = None,
    before: str | None = None,
    limit: int | None = None,
    profile_campus: str = "north",
) -> DataFrame:
    """Rooms free for a number of hours in one term, avoiding chosen courses.

    n = ceiling(2 * hours) slots unless given directly. Rows are every
    bounded window, ordered by term, weekday (M..F then others), start
    slot, room and campus; ``limit`` keeps the first rows of that order.
    """
    if n is None:
        n = slots_for_hours(hours)
    w = free_windows(
        schedule, semester, n, avoid, room, weekdays, campus, min_flex, min_capacity, profile_campus
    )
    out = bounded_windows(w, after, before).select(*FREE_ROOM_COLUMNS)
    out = out.orderBy(
        "semester", weekday_order(F.col("weekday")), "i", "room", "campus"
    )
    if limit is not None:
        out = out.limit(int(limit))
    return out


def free_room_listing(windows: DataFrame) -> DataFrame:
    """One fixed-width text line per free window, with a short room name.

    The short room is the last white-space-separated token when it ends in
    a digit and has white space before it, else the whole room.
    """
    short = F.when(
        F.col("room").rlike(r"(?U)^.*\s+(\S*\d)$"),
        F.regexp_extract("room", r"(?U)^.*\s+(\S*\d)$", 1),
    ).otherwise(F.col("room"))
    span = F.concat(F.col("start"), F.lit("-"), F.col("end"))
    cap = F.coalesce(F.col("capacity").cast("string"), F.lit("None"))
    line = F.format_string("%10s %1s %10s %10s %4d %4s", "semester", "weekday", span, short, "flex", cap)
    return windows.select("semester", "weekday", "room", "campus", "i", line.alias("line"))


def free_windows_all_terms(
    schedule: DataFrame, ns: Iterable[int] = range(1, 9), profile_campus: str = "north"
) -> DataFrame:
    """Free-room windows of each length in ``ns`` for every term at once.

    Rows equal find_free_rooms(term, n=...) without avoid list or filters,
    for every term of the schedule, with n added: one pass over the masks
    serves all lengths and terms. The masks are dealt out by term, as they are far
    fewer than the windows made from them.
    """
    ns = sorted({int(n) for n in ns})
    days = teaching_day_list(schedule)
    pm = profile_masks(schedule, profile_campus)
    if not days or not ns:
        return with_clock(
            pm.select(F.lit(0).alias("n"), "semester", F.lit("").alias("weekday"), "room", "campus",
                      "flex", "capacity", F.lit(0).alias("i"), F.lit(0).alias("j"))
        ).select("n", "semester", "weekday", "room", "campus", "flex", "capacity", "i", "j",
                 "start", "end").where("false")
    out = (
        spread(pm.withColumn("_share", F.pmod(F.xxhash64("room"), F.lit(TERM_SHARES))), "semester", "_share")
        .withColumn("weekday", F.explode(F.array(*[F.lit(d) for d in days])))
        .withColumn("_m", _day_mask(F.col("weekday")))
        .withColumn("n", F.explode(F.array(*[F.lit(n) for n in ns])))
        .withColumn("i", F.explode(_window_starts(F.col("_m"), F.col("n"))))
        .withColumn("j", F.col("i") + F.col("n") - 1)
    )
    return with_clock(out).select(
        "n", "semester", "weekday", "room", "campus", "flex", "capacity", "i", "j", "start", "end"
    )


def windows_by_physical_room(schedule: DataFrame, hours: float = 1, campus: str = "north") -> DataFrame:
    """Free windows of every term with one row per room, whatever spellings its campus has.

    A room's meetings count under any campus, so all its profiles are free at the
    same times: profile_rows, the rows that find_free_rooms has for a window, is
    the number of spellings.
    """
    n = slots_for_hours(hours)
    rooms = schedule.where(bookable(campus)).groupBy("room").agg(
        F.sort_array(F.collect_set("campus")).alias("campuses"),
        F.count_distinct(F.substring("code", 1, 4)).alias("flex"),
        F.max("capacity").alias("capacity"),
    )
    terms = schedule.agg(F.collect_set("semester")).scalar()
    days = teaching_day_list(schedule)
    windows = (
        rooms.withColumn("semester", F.explode(terms))
        .join(room_masks(schedule), ["semester", "room"], "left")
        .withColumn("weekday", F.explode(F.array(*map(F.lit, days)).cast("array<string>")))
        .withColumn("i", F.explode(_window_starts(_day_mask(F.col("weekday")), n)))
        .withColumn("j", F.col("i") + (n - 1))
    )
    return with_clock(windows).select(
        "semester", "room", "weekday", "i", "j", "start", "end", "campuses",
        F.size("campuses").cast("long").alias("profile_rows"), "flex", "capacity",
    )
