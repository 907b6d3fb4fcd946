"""Teaching-load study: the staff roster joined to the schedule.

Load rows are at the schedule's fan-out grain unless ``per_section`` is
set, so student sums count a section once per weekday, meeting and
matching person, as the study defines them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.columns import WHITESPACE, ilike_ascii

def with_academic_year(df: DataFrame, academic_years: DataFrame) -> DataFrame:
    """Add ``year``, the academic-year label of each row's term (NULL if unlisted).

    The lookup's semester is unique, so the left join never multiplies or
    drops rows.
    """
    lookup = academic_years.select("semester", F.col("s").alias("year"))
    return df.join(lookup, "semester", "left").select(
        *df.columns, "year"
    )


def roster_load(
    schedule: DataFrame,
    roster: DataFrame,
    academic_years: DataFrame,
    since: str = "201409",
    per_section: bool = False,
) -> DataFrame:
    """Roster people paired with the schedule rows they teach, from ``since`` on.

    A person teaches a row when its instructor equals firstname, one space,
    lastname exactly. students is the row's actual. With ``per_section``
    one row per (person, term, crn, code, type) keeps the largest actual.
    """
    people = roster.select(
        "lastname",
        "firstname",
        F.concat(F.col("firstname"), F.lit(" "), F.col("lastname")).alias("instructor"),
    )
    rows = schedule.where(F.col("semester") >= since).select(
        "semester", "crn", "code", "schtype", "instructor", "actual"
    )
    pairs = rows.join(people, "instructor", "inner")
    pairs = with_academic_year(pairs, academic_years)
    if per_section:
        pairs = pairs.groupBy(
            "year", "lastname", "firstname", "semester", "crn", "code", "schtype"
        ).agg(F.max("actual").alias("actual"))
    return pairs.select(
        "year", "lastname", "firstname", "code", "schtype", F.col("actual").alias("students")
    )


def load_by_person(load: DataFrame) -> DataFrame:
    """Students per (year, person, meeting type)."""
    return load.groupBy("year", "lastname", "firstname", "schtype").agg(
        F.sum("students").alias("students")
    )


def _is_lab() -> F.Column:
    return ilike_ascii(F.col("schtype"), "%lab%")


def labs_by_year(load: DataFrame) -> DataFrame:
    """Load rows per year whose type contains 'lab' (ASCII case ignored)."""
    return load.where(_is_lab()).groupBy("year").agg(F.count(F.lit(1)).alias("labs"))


def courses_by_year(load: DataFrame) -> DataFrame:
    """Distinct course codes taught per year."""
    return load.groupBy("year").agg(F.count_distinct("code").alias("courses"))


def students_by_year(load: DataFrame) -> DataFrame:
    """Students taught per year."""
    return load.groupBy("year").agg(F.sum("students").alias("students"))


def teaching_load_reports(load: DataFrame) -> DataFrame:
    """courses, labs and students per academic year in one aggregation."""
    return load.groupBy("year").agg(
        F.count_distinct("code").alias("courses"),
        F.count(F.when(_is_lab(), F.lit(1))).alias("labs"),
        F.sum("students").alias("students"),
    )


def write_load_reports(load: DataFrame, root: str) -> dict[str, str]:
    """Write the five study reports as CSV with headers under ``root``.

    The load detail is computed once and reused by the four summaries.
    """
    load = load.persist()
    try:
        outputs = {
            "load": load,
            "load_by_person": load_by_person(load),
            "labs_by_year": labs_by_year(load),
            "courses_by_year": courses_by_year(load),
            "students_by_year": students_by_year(load),
        }
        paths = {}
        for name, df in outputs.items():
            path = f"{root.rstrip('/')}/{name}"
            df.write.mode("errorifexists").option("header", True).csv(path)
            paths[name] = path
        return paths
    finally:
        load.unpersist()


def _plain_names(names: pd.Series) -> pd.Series:
    """Names without accents, capitals and extra white space."""
    bare = names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn"))
    return bare.str.lower().str.replace(f"[{WHITESPACE}]+", " ", regex=True).str.strip(" ")


def roster_name_gaps(roster: DataFrame, schedule: DataFrame, since: str = "201409") -> DataFrame:
    """Instructors whose name differs from a rostered one only in accents, capitals or white space.

    The load study joins on the exact name and so misses their rows, counted here.
    Only distinct names are compared.
    """
    plain = F.pandas_udf(_plain_names, "string")
    people = roster.select("lastname", "firstname").distinct().withColumn("name", F.concat_ws(" ", "firstname", "lastname"))
    missed = (
        schedule.where(F.col("semester") >= since).groupBy("instructor")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("actual").alias("students"))
        .join(people, F.col("instructor") == F.col("name"), "left_anti")
    )
    return (
        people.withColumn("plain", plain("name")).join(missed.withColumn("plain", plain("instructor")), "plain")
        .select("lastname", "firstname", "instructor", "rows", "students")
    )
