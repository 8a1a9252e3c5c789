"""Session helpers: a local session for tests and scratch folders for jobs that write.

Jobs that write intermediate results (batch landing, checkpoints, rebuilt
tables) place them under the folder that ``spark.checkpoint.dir`` names, which on
a cluster must be shared storage. A folder is only chosen here when the setting
is missing and Spark runs in local mode.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.fs import FileSystem


def local_session(cores: int = 8, app: str = "vitrine", shuffle_partitions: int | None = None) -> SparkSession:
    """A local-mode session with the settings the library assumes: UTC, ANSI, AQE, no UI."""
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Settings for large runs, to pass to ``SparkSession.builder.config`` or ``spark-submit --conf``.

    Size ``shuffle_partitions`` so that a partition of the largest shuffle (the
    staging dedup of the raw video table) is a few hundred MB; adaptive execution
    then merges small partitions and splits skewed ones (such as a channel that
    holds a large share of all videos) at run time.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


_written: list[tuple[SparkSession, str]] = []


@atexit.register
def remove_scratch() -> None:
    """Delete the tables that ``materialize`` has written in this run; frames that read them can't be used afterwards.

    Runs by itself when Python exits before Spark was stopped.
    """
    while _written:
        spark, path = _written.pop()
        if spark.sparkContext._jsc is not None:
            FileSystem(spark, path).delete_own(path)


def materialize(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh scratch folder and return a frame reading it.

    This cuts the lineage: later plans start from the written files, so they
    neither repeat the work nor depend on executors that may be gone. ``options`` go to
    the Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").options(**options).parquet(path)
    _written.append((spark, path))
    return spark.read.parquet(path)
