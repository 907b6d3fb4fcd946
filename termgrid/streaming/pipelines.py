"""Structured Streaming jobs: extraction as pages land, snapshot refresh as
crawls complete, and request answering as the service logs requests.

Every stream keeps its offsets and de-duplication state in a checkpoint
folder, so a restart neither loses nor repeats input. Outputs are written
from ``foreachBatch`` into folders partitioned by batch id with dynamic
partition overwrite: replaying a batch after a failure rewrites exactly
that batch's files, which makes the sink idempotent and the whole job
exactly-once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from termgrid import schemas
from termgrid.operators import extract as ex
from termgrid.operators import free_room_requests as fr
from termgrid.operators import search_requests as sr
from termgrid.operators.search import search_text
from termgrid.session import new_path
from termgrid.sources import snapshot

PAGE_COLUMNS = ["page_id", "crawl_id"] + schemas.SCHEDULE_COLUMNS
PAGE_STATE_KEYS = ["page_id"]


def _write_batch(df: DataFrame, path: str, batch_id: int, partitions: list[str]) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partitions)
        .parquet(path)
    )


def _read_batches(spark: SparkSession, path: str, schema, columns: list[str]) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema).select(*columns)
        raise


def read_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Stream a landing path: a folder of Parquet files, or one Parquet file.

    A single file is streamed through its folder with a glob filter on its
    name, so new files landed under that name are picked up as well.
    """
    reader = spark.readStream.schema(schema)
    if path.rstrip("/").endswith(".parquet") and "/" in path:
        folder, name = path.rstrip("/").rsplit("/", 1)
        import os

        if os.path.isfile(path) if "://" not in path else False:
            return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ page extraction


def extract_pages_stream(
    spark: SparkSession,
    pages_path: str,
    out_root: str,
    checkpoint: str,
    campus_prefix: str = "LKT",
    carry_forward: bool = False,
    available_now: bool = True,
):
    """Start extraction over landing listing pages.

    Each page_id is extracted once (the de-duplication state lives in the
    checkpoint); schedule rows carry page and crawl lineage and go to
    ``out_root/schedule`` partitioned by semester, unreadable pages and
    sections to ``out_root/rejects``. Returns the streaming query.
    """
    stream = read_stream(spark, pages_path, schemas.LISTING_PAGES)
    pages = stream.dropDuplicates(PAGE_STATE_KEYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        sections = ex.split_sections_raw(batch).persist()
        try:
            rows = ex.schedule_from_sections(sections, campus_prefix, carry_forward, lineage=True)
            _write_batch(rows, f"{out_root}/schedule", batch_id, ["semester"])
            rejects = ex.rejects_from_sections(sections, carry_forward)
            _write_batch(rejects, f"{out_root}/rejects", batch_id, [])
        finally:
            sections.unpersist()

    writer = pages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def extracted_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """Everything the extraction stream has written so far."""
    empty = StructType(
        [StructField("page_id", LongType()), StructField("crawl_id", LongType())]
        + list(schemas.SCHEDULE.fields)
    )
    return _read_batches(spark, f"{out_root}/schedule", empty, PAGE_COLUMNS)


# ------------------------------------------------------------ snapshot refresh


def _version(finished_at, crawl_id: int, pages: int) -> str:
    return f"{finished_at:%Y%m%dT%H%M%S%f}-{crawl_id:020d}-{pages:012d}"


def _parse_version(version: str) -> tuple[int, int]:
    _, cid, pages = version.rsplit("-", 2)
    return int(cid), int(pages)


def publish_newest(spark: SparkSession, changed: DataFrame, pages_path: str, crawls_path: str, snapshot_root: str) -> None:
    """Publish the newest completed crawl of ``changed`` unless the published one is as new.

    ``changed`` has crawl_id, finished_at and the number of pages landed so far. Newer
    means later finished_at, then larger crawl_id, then more pages; versions sort so.
    """
    from termgrid.operators.crawls import latest_complete_crawl
    from termgrid.plans.pipeline_jobs import build_schedule_snapshot_at

    newest = latest_complete_crawl(changed).first()
    if newest is None:
        return
    version = _version(newest["finished_at"], newest["crawl_id"], newest["pages"])
    latest = snapshot.stamps(spark, snapshot_root).agg(F.max("version")).first()[0]
    if latest is None or version > latest:
        pages, crawls = (
            spark.read.schema(schema).parquet(path)
            for schema, path in ((schemas.LISTING_PAGES, pages_path), (schemas.CRAWLS, crawls_path))
        )
        build_schedule_snapshot_at(spark, pages, crawls, snapshot_root, crawl_id=newest["crawl_id"], version=version)


def refresh_snapshots(
    spark: SparkSession,
    pages_path: str,
    crawls_path: str,
    snapshot_root: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the refresh stream: as crawls finish and pages land, publish the newest completed crawl.

    The pages of each crawl are counted in the stream's state, so a batch reads only
    what has landed since the last one; the crawl that is published is read whole.
    """
    finished = read_stream(spark, crawls_path, schemas.CRAWLS).select("crawl_id", "finished_at", F.lit(0).alias("page"))
    landed = read_stream(spark, pages_path, schemas.LISTING_PAGES).select("crawl_id", "page_id").dropDuplicates()
    events = finished.unionByName(landed.select("crawl_id", F.lit(1).alias("page")), allowMissingColumns=True)
    crawls = events.groupBy("crawl_id").agg(F.max("finished_at").alias("finished_at"), F.sum("page").alias("pages"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        publish_newest(spark, batch, pages_path, crawls_path, snapshot_root)

    writer = crawls.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """(crawl_id, pages) of the published snapshot; no row before the first."""
    try:
        row = snapshot._stamp_of(spark, snapshot_root, None)
    except snapshot.SnapshotError:
        return spark.createDataFrame([], "crawl_id bigint, pages bigint")
    cid, pages = _parse_version(row["version"])
    return spark.createDataFrame([(cid, pages)], "crawl_id bigint, pages bigint")


# ------------------------------------------------------------ request streams


def pinned(spark: SparkSession, build: Callable[[Callable[[DataFrame, str], DataFrame]], Any], root: str) -> Any:
    """What ``build`` made of the schedule when a stream first started with this folder.

    ``build`` gets a function that keeps a table under a name. The stamp is written
    after the last table, so a first start that was broken off leaves none to go on from.
    """
    version = "first-start"

    def kept(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(f"{root}/tables/{folder}/{name}")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/tables/{folder}/{name}")
        return kept(df, name)

    try:
        folder = snapshot.read_snapshot(spark, root, "folder", version).first()["folder"]
    except snapshot.SnapshotError:
        folder = uuid.uuid4().hex
        tables = build(keep)
        snapshot.write_snapshot(spark, {"folder": spark.createDataFrame([(folder,)], "folder string")}, root, version)
        return tables
    return build(kept)


def request_stream(
    spark: SparkSession,
    requests_path: str,
    schedule: DataFrame,
    out_root: str,
    checkpoint: str,
    kind: str,
    available_now: bool = True,
):
    """Answer logged requests of one route as they arrive.

    ``kind`` is 'free' or 'search'. A request_id logged twice is answered
    once, however late the copy arrives (the seen ids live in the
    checkpoint's state store). Answers go to ``out_root/answers``; ok
    free-room windows or search meetings to ``out_root/details``. What requests are
    answered from is made of the schedule at the first start and kept under
    ``out_root/schedule``, and a restarted stream goes on answering from that.
    """
    route = {"free": "/q/free", "search": "/q/search"}[kind]
    stream = (
        read_stream(spark, requests_path, schemas.WEB_REQUESTS)
        .where(F.col("route") == route)
        .dropDuplicates(["request_id"])
    )

    # The schedule side is built here, once for all batches.
    if kind == "free":
        answer, build = fr.answer_free_room_requests, lambda store: fr.room_tables(schedule, store=store)
    else:
        answer, build = sr.search_responses, lambda store: sr.search_tables(schedule, search_text(schedule), store)
    tables = pinned(spark, build, f"{out_root}/schedule")

    def write(batch: DataFrame, batch_id: int) -> None:
        # A stream's own session plans without measured sizes, so its batch is stored and answered in the caller's.
        landed = new_path(spark, "landed-requests")
        batch.write.parquet(landed)
        answers, details = answer(spark.read.schema(batch.schema).parquet(landed), tables)
        _write_batch(answers, f"{out_root}/answers", batch_id, [])
        _write_batch(details, f"{out_root}/details", batch_id, [])

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def answered(spark: SparkSession, out_root: str, kind: str) -> DataFrame:
    """All answers a request stream has written so far."""
    if kind == "free":
        schema = "request_id bigint, status string, windows bigint"
        cols = ["request_id", "status", "windows"]
    else:
        schema = "request_id bigint, status string, courses bigint, meetings bigint"
        cols = ["request_id", "status", "courses", "meetings"]
    return _read_batches(spark, f"{out_root}/answers", schema, cols)
