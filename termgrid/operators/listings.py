"""Successive listings of the same term and subject: the current one, and what changed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termgrid.schemas import SCHEDULE_COLUMNS
from termgrid.sources.tables import ALL_TERMS


def current_pages(
    pages: DataFrame, semesters: Iterable[str] | str = "all", subjects: Iterable[str] | None = None
) -> DataFrame:
    """The newest landed page of each chosen term and subject, with its copies.

    Pages are chosen by their small columns, so the HTML of others is never parsed.
    """
    scope = pages.where(F.col("semester").isin(ALL_TERMS if semesters == "all" else list(semesters)))
    if subjects is not None:
        scope = scope.where(F.col("subject").isin([s.upper() for s in subjects]))
    newest = scope.groupBy("semester", "subject").agg(F.max(F.struct("fetched_at", "page_id")).alias("newest"))
    return scope.join(newest.select("newest.page_id"), "page_id", "left_semi")


def section_changes(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """Sections added, removed or changed from one page of a term and subject to the next.

    ``rows`` are the schedule rows of the pages, with page_id. A section is
    compared by its set of distinct rows; ``moved`` tells whether its times or
    rooms changed.
    """
    order = Window.partitionBy("semester", "subject").orderBy("fetched_at", "page_id")
    ordered = pages.select("page_id", "semester", "subject", "fetched_at").dropDuplicates(["page_id"]).select(
        "page_id", "semester", "subject",
        F.lag("page_id").over(order).alias("previous_page_id"), F.lead("page_id").over(order).alias("next_page_id"),
    )
    place = F.struct("weekday", "starthour", "startmin", "endhour", "endmin", "room")
    versions = rows.groupBy("page_id", "crn").agg(
        F.sort_array(F.collect_set(F.struct(*SCHEDULE_COLUMNS))).alias("version"),
        F.sort_array(F.collect_set(place)).alias("places"),
        F.max("actual").alias("actual"),
    )
    before = versions.join(ordered.where("next_page_id IS NOT NULL").select("page_id", "next_page_id"), "page_id").select(
        F.col("next_page_id").alias("page_id"), "crn",
        *(F.col(c).alias(f"{c}_before") for c in ("version", "places", "actual")),
    )
    both = versions.withColumnRenamed("actual", "actual_after").join(before, ["page_id", "crn"], "full")
    change = F.when(F.col("version_before").isNull(), "added").when(F.col("version").isNull(), "removed").otherwise("changed")
    return (
        both.where(~F.col("version").eqNullSafe(F.col("version_before")))
        .join(ordered.where("previous_page_id IS NOT NULL"), "page_id")
        .withColumn("change", change)
        .select(
            "page_id", "crn", "previous_page_id", "semester", "subject", "change", "actual_before", "actual_after",
            F.when(F.col("change") == "changed", F.col("places") != F.col("places_before")).alias("moved"),
        )
    )
