"""Crawl bookkeeping: which crawls landed completely and may be published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A listing table, as extraction knows it: a <table> tag outside comments with datadisplaytable among its classes.
COMMENT_RX = r"(?s)<!--.*?(?:-->|$)"
_CLASSES = r"(?-i:(?:[^{0}]*\s)?datadisplaytable(?:\s[^{0}]*)?)"
LISTING_TABLE_RX = (
    rf"(?i)<table\s(?:[^>]*\s)?class\s*=\s*(?:\"{_CLASSES.format('"')}\""
    rf"|'{_CLASSES.format("'")}'|(?-i:datadisplaytable)(?=[\s>/]))"
)


def page_facts(pages: DataFrame) -> DataFrame:
    """Per landed page: crawl, fetch time and whether it holds a listing table.

    The flag is read before deduplication so the html column never crosses
    a shuffle; copies of a page are identical, so dropping duplicates on the
    small columns keeps one row per page_id.
    """
    return pages.select(
        "page_id",
        "crawl_id",
        "fetched_at",
        F.coalesce(F.regexp_replace("html", COMMENT_RX, "").rlike(LISTING_TABLE_RX), F.lit(False)).alias("has_listing"),
    ).dropDuplicates(["page_id"])


def crawl_completeness(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Landed pages of each crawl checked against what the crawl reported."""
    facts = page_facts(pages)
    joined = crawls.select("crawl_id", "finished_at", F.col("pages").alias("reported")).join(
        facts, "crawl_id", "left"
    )
    agg = joined.groupBy("crawl_id", "finished_at", "reported").agg(
        F.count("page_id").alias("landed"),
        F.count(F.when(F.col("fetched_at") > F.col("finished_at"), 1)).alias("late"),
        F.count(F.when(F.col("page_id").isNotNull() & ~F.col("has_listing"), 1)).alias("empty"),
    )
    return agg.select(
        "crawl_id",
        "reported",
        "landed",
        "late",
        "empty",
        (F.col("finished_at").isNotNull() & F.coalesce(F.col("landed") >= F.col("reported"), F.lit(False))).alias(
            "publishable"
        ),
    )


def latest_complete_crawl(crawls: DataFrame) -> DataFrame:
    """The completed crawl with the latest finish (ties: larger crawl_id)."""
    return (
        crawls.where(F.col("finished_at").isNotNull())
        .orderBy(F.col("finished_at").desc(), F.col("crawl_id").desc())
        .limit(1)
    )
