"""Where jobs write their tables, models and checkpoints.

Outputs live in the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), under ``churnkit/<dataset>/``.  Every write goes to a
fresh ``run=<time>-<id>`` folder and is recorded in an append-only run
registry, so jobs never delete or overwrite earlier output and a reader
always finds the newest complete run.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.sources.tables import read_events, read_if_written
from churnkit.spec import DEFAULT_SPEC


RUN_SCHEMA = "name string, path string, created double"


class WorkspaceError(RuntimeError):
    pass


def output_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local-mode session without it
    (a laptop or a test) gets a fresh temporary folder as its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise WorkspaceError(
            "spark.checkpoint.dir is not set: set it to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnkit-shared-"))
    return spark.sparkContext.getCheckpointDir()


def dataset_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Output folder for one input dataset (keyed by the dataset's path)."""
    norm = os.path.normpath(tables_dir)
    key = os.path.basename(norm) + "-" + hashlib.sha1(norm.encode()).hexdigest()[:10]
    return os.path.join(output_root(spark), "churnkit", key, *parts)


def log_version(spark: SparkSession, tables_dir: str) -> str:
    """Changes whenever events join or leave the log or are corrected; what is derived from the log is kept by it."""
    used = [F.col(c) for c in (DEFAULT_SPEC.user, DEFAULT_SPEC.session, DEFAULT_SPEC.ts, DEFAULT_SPEC.page, DEFAULT_SPEC.song, DEFAULT_SPEC.gender, "level")]
    # The hash skips NULLs, so which columns are NULL is hashed too.
    event = F.xxhash64(*used, *(c.isNull() for c in used))
    n, total = read_events(spark, tables_dir).agg(F.count(F.lit(1)), F.sum(event.cast("decimal(38,0)"))).first()
    return f"{n}-{total or 0}"


def new_run(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A fresh, never-used folder for one run of ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return dataset_dir(spark, tables_dir, name, f"run={stamp}-{uuid.uuid4().hex[:8]}")


def _registry(spark: SparkSession, tables_dir: str) -> str:
    return dataset_dir(spark, tables_dir, "_runs")


def register_run(spark: SparkSession, tables_dir: str, name: str, path: str) -> None:
    """Record a completed run; call only after its output is fully written."""
    row = spark.createDataFrame([(name, path, time.time())],
                                RUN_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(_registry(spark, tables_dir))


def latest_run(spark: SparkSession, tables_dir: str, name: str) -> str | None:
    """Path of the newest registered run of ``name``, or None."""
    runs = read_if_written(spark, _registry(spark, tables_dir), RUN_SCHEMA)
    top = (runs.where(F.col("name") == name)
           .orderBy(F.desc("created"), F.desc("path")).limit(1).collect())
    return top[0]["path"] if top else None


def write_table(spark: SparkSession, tables_dir: str, name: str, df: DataFrame,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new run of table ``name``, register it and read it back.

    Reading back cuts the lineage: later steps start from the stored table.
    """
    path = new_run(spark, tables_dir, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    register_run(spark, tables_dir, name, path)
    return spark.read.schema(df.schema).parquet(path)  # a partitioned table without rows has no file to infer it from


def read_latest(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    path = latest_run(spark, tables_dir, name)
    return spark.read.parquet(path) if path else None


def all_runs(spark: SparkSession, tables_dir: str, name: str) -> list[str]:
    """Paths of every registered run of ``name``, oldest first."""
    runs = read_if_written(spark, _registry(spark, tables_dir), RUN_SCHEMA)
    rows = (runs.where(F.col("name") == name).select("path", "created").distinct()
            .orderBy("created", "path").collect())
    return [r["path"] for r in rows]


def read_runs(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Union of several runs of one table; an empty DataFrame of ``schema`` when none."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
