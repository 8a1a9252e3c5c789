"""One date's whole collection: collect, land as write-once batches, load exactly those batches.

The run can be repeated at any point. A batch that has landed is kept and never written again. Loading has
two steps: the batch is first written as Parquet into a folder of its own, which appears as a whole or not
at all, and then its files are moved into the raw table one by one. A file is in one of the two places, so a run that was stopped in
between loads the rest, and a run over a loaded batch adds nothing.

Both steps need a file system whose renames are atomic.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.collection import record_labels, run_batches
from vitrine.operators.quality import union_all
from vitrine.session import materialize
from vitrine.sources.batches import BatchExistsError, batch_path, raw_batch_scan, raw_batch_sink
from vitrine.sources.fs import FileSystem
from vitrine.sources.schemas import RAW_TABLE_OF_ENTITY
from vitrine.sources.tables import Tables


def load_batch_once(spark: SparkSession, landing_root: str, raw_root: str, entity: str, run_date: date, category: str = "beauty") -> int:
    """Append one landed batch to its raw table unless it is there already; returns the number of files moved.

    The rows in the table stay as they are. A batch that never landed adds nothing.
    """
    root = raw_root.rstrip("/")
    fs = FileSystem(spark, root)
    if not fs.exists(batch_path(landing_root, entity, category, run_date)):
        return 0
    staged = batch_path(f"{root}/_loads", entity, category, run_date)
    if not fs.exists(staged):
        incoming = f"{root}/_incoming-{uuid.uuid4().hex}"
        raw_batch_scan(spark, landing_root, entity, run_date, category).drop("ingested_date").write.parquet(incoming)
        fs.mkdirs(staged.rsplit("/", 1)[0])
        if not fs.move_new(incoming, staged):  # another run was faster
            fs.delete_own(incoming)
    table = f"{root}/{RAW_TABLE_OF_ENTITY[entity]}/ingested_date={run_date.isoformat()}"
    fs.mkdirs(table)
    files = [f for f in fs.list_files(staged) if f.endswith(".parquet")]
    return sum(fs.move_new(f, f"{table}/{f.rsplit('/', 1)[1]}") for f in files)


def daily_ingest_run(
    tables: Tables, latest_videos: DataFrame, landing_root: str, raw_root: str, run_date: date, category: str = "beauty"
) -> DataFrame:
    """Collect, land and load the search hits, channels and videos of ``run_date``.

    Returns (entity, source, record_id, ingested_date, rows_loaded) for the rows of this date's batches in the raw tables
    under ``raw_root``; ``source`` is the topic or handle as configured. An empty batch is neither landed nor loaded.
    """
    spark = tables.spark
    landed_at = F.lit(spark.range(1).select(F.current_timestamp()).first()[0])
    collected = run_batches(
        tables.watchlist, tables.tracked_topics, tables.raw_channels, tables.playlist_items, latest_videos, run_date, landed_at
    )
    fs = FileSystem(spark, landing_root)
    reports = []
    for entity, rows in collected.items():
        if not fs.exists(batch_path(landing_root, entity, category, run_date)):
            try:
                raw_batch_sink(materialize(rows, f"{entity}-batch"), landing_root, entity, category)
            except BatchExistsError:
                pass  # landed by another run in the meantime; that batch is the one to load
        load_batch_once(spark, landing_root, raw_root, entity, run_date, category)
        batch = raw_batch_scan(spark, landing_root, entity, run_date, category)
        source, record_id = record_labels(entity)
        labels = [F.lit(entity).alias("entity"), source.alias("source"), record_id.alias("record_id"), "ingested_date"]
        reports.append(batch.groupBy(*labels).agg(F.count(F.lit(1)).alias("rows_loaded")))
    return union_all(reports)
