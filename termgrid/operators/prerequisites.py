"""Which courses build on which others, by the prerequisites of schedule rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.session import stored


def requirements(schedule: DataFrame) -> DataFrame:
    """Distinct (course, needs): every text between a pair of double quotes in a course's prerequisites."""
    parts = F.split("prereq", '"')
    quoted = F.filter(parts, lambda part, i: (i % 2 == 1) & (i < F.size(parts) - 1))
    return (
        schedule.select("code", "prereq").distinct()
        .select(F.col("code").alias("course"), F.explode(quoted).alias("needs")).distinct()
    )


def courses_requiring(schedule: DataFrame, code: str) -> DataFrame:
    """Courses that need ``code`` directly or through others, with the fewest steps to it.

    Each round adds the courses one step further away, until there are none. A
    course is added once, so circular requirements end too.
    """
    needs = stored(requirements(schedule).where(F.col("course") != code), "requirements")
    found = last = needs.where(F.col("needs") == code).select("course", F.lit(1).alias("distance"))
    distance = 1
    while not last.isEmpty():
        distance += 1
        further = needs.join(last.select(F.col("course").alias("needs")), "needs").select("course").distinct()
        last = stored(further.join(found, "course", "left_anti").withColumn("distance", F.lit(distance)), "requiring")
        found = found.unionByName(last)
    return found
