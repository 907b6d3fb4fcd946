"""Streaming jobs run to completion over the landed tables.

Each job streams a table folder with ``availableNow`` (everything landed
so far, in micro-batches, then stop), keeps its checkpoint under the
shared work folder and returns the final state of its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termgrid.session import new_path
from termgrid.sources.tables import read_schedule, table_path
from termgrid.streaming import pipelines as sp


def extract_pages_stream(spark: SparkSession, root: str) -> DataFrame:
    """Schedule rows with lineage, extracted as pages land."""
    out = new_path(spark, "pages-stream")
    q = sp.extract_pages_stream(spark, table_path(root, "listing_pages"), out, out + "/_checkpoint")
    sp._run(q)
    return sp.extracted_rows(spark, out)


def refresh_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The published crawl after streaming crawls and pages to the end."""
    snaps = new_path(spark, "refresh")
    q = sp.refresh_snapshots(
        spark,
        table_path(root, "listing_pages"),
        table_path(root, "crawls"),
        snaps,
        snaps + "-checkpoint",
    )
    sp._run(q)
    return sp.published(spark, snaps)


def _request_job(spark: SparkSession, root: str, kind: str) -> DataFrame:
    out = new_path(spark, f"{kind}-requests-stream")
    schedule = read_schedule(spark, root)
    q = sp.request_stream(spark, table_path(root, "web_requests"), schedule, out, out + "/_checkpoint", kind)
    sp._run(q)
    return sp.answered(spark, out, kind)


def free_room_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Free-room requests answered as they are logged."""
    return _request_job(spark, root, "free")


def search_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Search requests answered as they are logged."""
    return _request_job(spark, root, "search")
