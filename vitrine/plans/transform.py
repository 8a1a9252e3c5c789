"""The daily rebuild: write every derived table in dependency order behind a staging gate.

Staging tables are written first and checked; any failing staging check skips
the six later tables. Otherwise the intermediate tables and the four marts are
written, each read back by the tables built on it, and the mart checks run on
the written tables. Every table is fully replaced, so a rerun over the same raw
tables writes the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_SETTINGS, Settings
from vitrine.functions.timeutil import Instant
from vitrine.operators.quality import INTERMEDIATE_TABLES, MART_TABLES, STAGING_TABLES, gate_rows, skipped_checks, union_all
from vitrine.plans.layers import Layers
from vitrine.sources.tables import Tables

CHECK_SCHEMA = "layer string, table_name string, check_name string, column_name string, failures bigint, passed boolean"
STATUS_SCHEMA = "table_name string, status string, row_count bigint"


@dataclass
class RebuildResult:
    status: DataFrame
    checks: DataFrame
    tables: dict[str, DataFrame]
    as_of: Column


def _frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def run_daily_transform(
    tables: Tables, root: str, as_of: Instant | None = None, settings: Settings = DEFAULT_SETTINGS
) -> RebuildResult:
    """Rebuild all derived tables under ``root`` (one Parquet folder per table)."""
    spark = tables.spark
    layers = Layers(tables, as_of, settings, pinned=False, ranged=True)
    written: dict[str, DataFrame] = {}
    status: list[tuple] = []

    def write(name: str) -> None:
        path = f"{root.rstrip('/')}/{name}"
        df = layers.table(name)
        # What is needed of the rows later is noted while they are written, so the table is not read again for it.
        noted = Observation()
        latest = F.max("ingested_date") if name in STAGING_TABLES else F.lit(None)
        rows = df.observe(noted, F.count(F.lit(1)).alias("rows"), latest.alias("latest"))
        if name in STAGING_TABLES:
            # Staged snapshots grow by one date a day; partitioning by it lets the
            # latest-snapshot reads of later layers prune to one folder. The layers
            # come in ranges of (date, key), so each task writes one or two date
            # folders instead of a file for every date.
            writer = rows.write.mode("overwrite").partitionBy("ingested_date")
        else:
            writer = rows.write.mode("overwrite")
        writer.option("compression", "zstd").parquet(path)
        df = spark.read.schema(df.schema).parquet(path)  # a table without rows has no file to tell its columns
        written[name] = df
        layers.use(name, df, noted.get["latest"])
        status.append((name, "built", noted.get["rows"]))

    for name in STAGING_TABLES:
        write(name)
    staging = [tuple(r) for r in gate_rows(written, ("staging",)).collect()]
    if any(r[4] for r in staging):
        for name in INTERMEDIATE_TABLES + MART_TABLES:
            status.append((name, "skipped", None))
        blocked = skipped_checks(spark, ("intermediate", "marts"))
        checks = _frame(spark, staging, CHECK_SCHEMA).unionByName(blocked)
        return RebuildResult(_frame(spark, status, STATUS_SCHEMA), checks, written, layers.as_of)

    for name in INTERMEDIATE_TABLES + MART_TABLES:
        write(name)
    later = [tuple(r) for r in gate_rows(written, ("intermediate", "marts")).collect()]
    checks = _frame(spark, staging + later, CHECK_SCHEMA)
    return RebuildResult(_frame(spark, status, STATUS_SCHEMA), checks, written, layers.as_of)


def complete_records(tables: Tables) -> Tables:
    """The same tables without the raw rows that staging's not-null checks object to."""
    title, channel = F.col("snippet.title").isNotNull(), F.col("snippet.channelId").isNotNull()
    return tables.replaced(
        raw_channels=tables.raw_channels.where(F.col("_handle").isNotNull() & title),
        raw_videos=tables.raw_videos.where(channel & title),
        raw_search=tables.raw_search.where(channel),
    )


def rebuild_landed_and_complete(
    tables: Tables, root: str, as_of: Instant | None = None, settings: Settings = DEFAULT_SETTINGS
) -> RebuildResult:
    """Two rebuilds side by side: ``root/landed`` from the raw tables as they are, ``root/complete`` from their complete records.

    The first shows whether the landed data can be trusted. The second gives usable tables even when the gate stops the first.
    ``status`` and ``checks`` begin with the column ``run``; ``tables`` are named ``run/table``.
    """
    landed = run_daily_transform(tables, f"{root.rstrip('/')}/landed", as_of, settings)
    # The run time is that of all rows, also when the latest ones are incomplete.
    complete = run_daily_transform(complete_records(tables), f"{root.rstrip('/')}/complete", landed.as_of, settings)
    runs = {"landed": landed, "complete": complete}

    def joined(part: str) -> DataFrame:
        return union_all([getattr(result, part).select(F.lit(run).alias("run"), "*") for run, result in runs.items()])

    written = {f"{run}/{name}": df for run, result in runs.items() for name, df in result.tables.items()}
    return RebuildResult(joined("status"), joined("checks"), written, landed.as_of)
