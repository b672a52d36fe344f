"""Table readers.

Tables live as Parquet under one folder, one ``<name>.parquet`` path per table.
The event log can also be read from JSON lines with the fixed schema (or an
inferred one), which is how raw service logs usually arrive.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnkit.spec import LOG_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_events(spark: SparkSession, tables_dir: str, name: str = "listen_events") -> DataFrame:
    """The event log as stored (18 columns)."""
    return read_table(spark, tables_dir, name)


def read_events_json(spark: SparkSession, path: str, infer_schema: bool = False,
                     cache: bool = False) -> DataFrame:
    """Read a JSON-lines event log.

    With the fixed schema there is no inference pass over the data; malformed
    lines become rows of NULLs, which cleaning then drops.  ``infer_schema``
    reads the schema from the data instead, with one extra scan.
    """
    reader = spark.read if infer_schema else spark.read.schema(LOG_SCHEMA)
    df = reader.json(path)
    return df.persist() if cache else df


def read_accounts(spark: SparkSession, tables_dir: str, name: str = "user_accounts") -> DataFrame:
    return read_table(spark, tables_dir, name)


def feed_path(tables_dir: str, name: str = "listen_lines") -> str:
    """Pattern of the feed's files; each match is a Parquet file or a folder that Spark wrote."""
    return os.path.join(tables_dir, f"{name}*.parquet")


def read_feed_lines(spark: SparkSession, tables_dir: str, name: str = "listen_lines") -> DataFrame:
    """Every line of the feed; a folder without feed files is an error."""
    return spark.read.parquet(feed_path(tables_dir, name))
