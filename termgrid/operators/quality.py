"""Data-quality checks, the section view of the fact table and a
distinct-instructor sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.columns import end_minute, start_minute, subject_of
from termgrid.schemas import SCHEDULE_COLUMNS
from termgrid.session import stored

# Hashes of repeated rows that every task may hold, about 100 MB.
MAX_BROADCAST_HASHES = 4_000_000

CHECKS = [
    "partial_times",
    "end_not_after_start",
    "bad_weekday",
    "bad_code",
    "bad_semester",
    "seats_half_null",
    "over_capacity",
    "repeated_rows",
]


def _row_checks() -> dict[str, F.Column]:
    clock = [F.col(c) for c in ("starthour", "startmin", "endhour", "endmin")]
    nulls = sum((c.isNull().cast("int") for c in clock), F.lit(0))
    return {
        "partial_times": (nulls > 0) & (nulls < 4),
        "end_not_after_start": (nulls == 0) & (end_minute() <= start_minute()),
        "bad_weekday": ~F.coalesce(F.col("weekday").isin("M", "T", "W", "R", "F", "S"), F.lit(False)),
        "bad_code": ~F.coalesce(F.col("code").rlike(r"^\p{L}+ [0-9]{4}[A-Z]$"), F.lit(False)),
        "bad_semester": ~F.coalesce(F.col("semester").rlike(r"^[0-9]{4}(01|05|09)$"), F.lit(False)),
        "seats_half_null": F.col("capacity").isNull() != F.col("actual").isNull(),
        "over_capacity": F.coalesce(F.col("actual") > F.col("capacity"), F.lit(False)),
    }


def _split_by_copies(schedule: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that surely have no copy, and distinct rows that may have some with their number of copies.

    Copies have equal hashes, so whole rows are brought together only where a hash
    occurs more than once. NULL equals NULL.
    """
    hashed = schedule.withColumn("_hash", F.xxhash64(*SCHEDULE_COLUMNS))
    repeated = stored(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated-hashes")
    if repeated.count() <= MAX_BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    single = hashed.join(repeated, "_hash", "left_anti").select(*SCHEDULE_COLUMNS)
    copies = hashed.join(repeated, "_hash", "left_semi").groupBy(*SCHEDULE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return single, copies


def _failed_checks() -> F.Column:
    """Names of the rules that a row breaks on its own."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in _row_checks().items()]), lambda x: x.isNotNull())


def schedule_checks(schedule: DataFrame) -> DataFrame:
    """Rows breaking each of the eight rules, always all eight."""
    return count_failed(quarantine_rows(schedule))


def count_failed(quarantined: DataFrame) -> DataFrame:
    """Rows breaking each of the eight rules, from those of :func:`quarantine_rows`."""
    wide = quarantined.agg(*[F.count_if(F.array_contains("failed_checks", c)).alias(c) for c in CHECKS])
    stack = ", ".join(f"'{c}', `{c}`" for c in CHECKS)
    return wide.selectExpr(f"stack({len(CHECKS)}, {stack}) as (check, rows)")


def quarantine_rows(schedule: DataFrame) -> DataFrame:
    """Every schedule row failing a rule, with the names of the failed rules.

    Of a set of repeated rows the first copy only fails its other rules;
    each further copy also fails 'repeated_rows'.
    """
    single, copies = _split_by_copies(schedule)
    numbered = copies.withColumn("failed_checks", _failed_checks()).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    failed = F.when(
        F.col("_copy") > 1, F.array_append(F.col("failed_checks"), F.lit("repeated_rows"))
    ).otherwise(F.col("failed_checks"))
    rows = single.withColumn("failed_checks", _failed_checks()).unionByName(
        numbered.select(*SCHEDULE_COLUMNS, failed.alias("failed_checks"))
    )
    return rows.where(F.size("failed_checks") > 0)


def _day_rank(d: F.Column) -> F.Column:
    """M, T, W, R, F, S as 0..5 and any other letter as 6."""
    return F.coalesce(F.nullif(F.instr(F.lit("MTWRFS"), d), F.lit(0)) - 1, F.lit(6))


def sections_from_meetings(schedule: DataFrame) -> DataFrame:
    """One row per (semester, crn) with its enrolment, instructors and days.

    code and title are the smallest values, capacity and actual the largest,
    rows the section's fact rows, instructors the sorted distinct names and
    weekdays the distinct letters in M, T, W, R, F, S order, then others.
    """
    g = schedule.groupBy("semester", "crn").agg(
        F.min("code").alias("code"),
        F.min("title").alias("title"),
        F.max("capacity").alias("capacity"),
        F.max("actual").alias("actual"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("instructor")).alias("instructors"),
        F.collect_set("weekday").alias("_days"),
    )
    ranked = F.sort_array(
        F.transform(
            "_days", lambda d: F.struct(_day_rank(d).alias("r"), d.alias("d"))
        )
    )
    return g.select(
        "semester",
        "crn",
        "code",
        "title",
        "capacity",
        "actual",
        "rows",
        "instructors",
        F.array_join(F.transform(ranked, lambda s: s["d"]), "").alias("weekdays"),
    )


def approx_subject_instructors(schedule: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct instructors per (semester, subject).

    An HLL sketch per group is built map-side and merged, so no group's
    names are ever gathered in one place. Small groups are counted from
    the sketch's exact coupon list.
    """
    return schedule.groupBy("semester", subject_of(F.col("code")).alias("subject")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("instructor", lg_k)).cast("double").alias(
            "instructors_est"
        )
    )
