"""Raw batches as newline-delimited JSON: write once, read back with declared schemas, load into raw tables.

A batch is all records of one entity and snapshot date, stored in the folder
``root/entity/category/YYYY-MM-DD``. Records keep their nested fields as JSON
objects and non-ASCII text unescaped; timestamps keep microseconds. A batch
folder is never overwritten: a batch whose folder exists is refused and the
folder is left as it is.
"""

from __future__ import annotations

import uuid
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.sources.fs import FileSystem
from vitrine.sources.schemas import RAW_SCHEMAS, RAW_TABLE_OF_ENTITY

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"}

MANIFEST_SCHEMA = "entity string, ingested_date date, path string, row_count bigint"


class BatchExistsError(RuntimeError):
    """Raised when a batch folder already exists; the existing folders are untouched."""


def batch_path(root: str, entity: str, category: str, run_date: date | str) -> str:
    d = run_date.isoformat() if isinstance(run_date, date) else str(run_date)
    return f"{root.rstrip('/')}/{entity}/{category}/{d}"


def check_entity(entity: str) -> None:
    if entity not in RAW_SCHEMAS:
        raise ValueError(f"unknown entity {entity!r}; expected one of {sorted(RAW_SCHEMAS)}")


def raw_batch_sink(df: DataFrame, root: str, entity: str, category: str = "beauty") -> DataFrame:
    """Write one JSON-lines batch per snapshot date of ``df``; return the manifest of written batches.

    All batches are written by one distributed job into a private folder and
    then moved into place. Dates whose batch folder already exists are not
    written, and a ``BatchExistsError`` names them after the others are in place.
    An empty frame writes nothing.
    """
    check_entity(entity)
    spark = df.sparkSession
    fs = FileSystem(spark, root)
    rows = df.where(F.col("ingested_date").isNotNull())
    sizes = rows.groupBy("ingested_date").agg(F.count(F.lit(1)).alias("n")).collect()
    targets = {r["ingested_date"]: (batch_path(root, entity, category, r["ingested_date"]), r["n"]) for r in sizes}
    taken = sorted(d for d, (p, _) in targets.items() if fs.exists(p))
    todo = {d: v for d, v in targets.items() if d not in taken}
    written = []
    if todo:
        incoming = f"{root.rstrip('/')}/_incoming-{uuid.uuid4().hex}"
        (
            rows.where(F.col("ingested_date").isin(list(todo)))
            .withColumn("_batch", F.date_format("ingested_date", "yyyy-MM-dd"))
            .write.partitionBy("_batch")
            .options(**JSON_OPTIONS)
            .json(incoming)
        )
        for d, (path, n) in sorted(todo.items()):
            fs.mkdirs(path.rsplit("/", 1)[0])
            if not fs.move_new(f"{incoming}/_batch={d.isoformat()}", path):
                taken.append(d)
                continue
            written.append((entity, d, path, n))
        fs.delete_own(incoming)
    if taken:
        raise BatchExistsError(f"{entity} batches already landed for {', '.join(str(d) for d in sorted(taken))}")
    return spark.createDataFrame(written, MANIFEST_SCHEMA)


def raw_batch_scan(
    spark: SparkSession,
    root: str,
    entity: str,
    run_date: date | str,
    category: str = "beauty",
    schema: StructType | None = None,
) -> DataFrame:
    """Records of one landed batch read with the declared raw schema; a batch never landed reads as empty."""
    check_entity(entity)
    schema = schema or RAW_SCHEMAS[entity]
    path = batch_path(root, entity, category, run_date)
    if not FileSystem(spark, root).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def landed_batches(spark: SparkSession, root: str, entity: str, category: str = "beauty") -> list[str]:
    """Folders of all landed batches of an entity."""
    check_entity(entity)
    return FileSystem(spark, root).list_dirs(f"{root.rstrip('/')}/{entity}/{category}")


def load_batches(
    spark: SparkSession,
    landing_root: str,
    raw_root: str,
    entities: tuple[str, ...] = ("videos", "channels", "search"),
    category: str = "beauty",
    run_date: date | str | None = None,
) -> DataFrame:
    """Append every landed batch, or only those of ``run_date``, unchanged to its entity's raw table, partitioned by snapshot date.

    Rows are neither filtered nor repaired: repeats, keyless rows and late
    batches are appended as they come. Returns one row per loaded batch with the
    rows it added and the rows of the entity's raw table after the load. A table that the
    incremental ingest writes is refused: readers of such a table see only the stream's own files.
    """
    for e in entities:
        check_entity(e)
    reports = []
    for entity in entities:
        folders = landed_batches(spark, landing_root, entity, category)
        if run_date is not None:
            folders = [f for f in folders if f.rstrip("/").endswith(f"/{run_date}")]
        if not folders:
            continue
        table = f"{raw_root.rstrip('/')}/{RAW_TABLE_OF_ENTITY[entity]}"
        if FileSystem(spark, table).exists(f"{table}/_spark_metadata"):
            raise RuntimeError(f"{table} is written by the incremental ingest; load batches into another table")
        batch = spark.read.schema(RAW_SCHEMAS[entity]).options(**JSON_OPTIONS).json(folders)
        batch = batch.withColumn("_batch", F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1))
        # The rows of each batch are counted while they are written, so the files are parsed once. The histogram has more
        # bins than there are batches, so each batch keeps its own and the heights are exact counts.
        noted = Observation()
        day = F.unix_date(F.to_date("_batch")).cast("double")
        batch = batch.observe(noted, F.histogram_numeric(day, F.lit(len(folders) + 1)).alias("rows_by_day"))
        batch.drop("_batch").write.mode("append").partitionBy("ingested_date").parquet(table)
        added: Counter[date] = Counter()
        for part in noted.get["rows_by_day"] or []:  # a day may come in several parts
            added[date(1970, 1, 1) + timedelta(days=round(part.x))] += round(part.y)
        total = spark.read.parquet(table).count()
        reports += [(entity, d, n, total) for d, n in sorted(added.items())]
    return spark.createDataFrame(reports, "entity string, ingested_date date, rows_loaded bigint, total_rows bigint")
