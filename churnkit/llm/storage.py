"""Intermediate tables in the folder the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.plans.workspace import output_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path never used before, below ``spark.checkpoint.dir``."""
    return f"{output_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read again: cuts its lineage and survives lost executors.

    Such tables hold whole texts and stay until the folder is cleared, so they are packed tightly.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored with ``_row``, a number of each row's own: ids may be NULL or repeat."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), name)


def place_in_files() -> Column:
    """Orders the rows of a table read from Parquet as they were written."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    return F.shiftleft(part, 40) + F.col("_metadata.row_index")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
