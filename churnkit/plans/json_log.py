"""Load an event log from raw JSON text, one object per line."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.feed import parse_lines
from churnkit.plans.workspace import write_table
from churnkit.spec import LOG_COLUMNS

logger = logging.getLogger(__name__)


def load_json_log(spark: SparkSession, tables_dir: str, text: DataFrame) -> DataFrame:
    """Parse ``text`` (one column ``value``, as ``spark.read.text`` gives) and return the log.

    One pass stores both outcomes as table ``json_log`` of the dataset: the
    well-formed lines as events, and every other line as it was, with the
    reason.  The number of malformed lines is logged.  A line without user,
    time or page is still an event; cleaning decides about it later.
    """
    parsed = parse_lines(text, "value", required=(), nan_as_text=True)
    malformed = F.col("reason").isNotNull()
    stored = write_table(spark, tables_dir, "json_log", parsed.select(
        *LOG_COLUMNS, F.when(malformed, F.col("value")).alias("line"), "reason",
        F.when(malformed, "malformed").otherwise("event").alias("outcome")), partition_by=["outcome"])
    n_malformed = stored.where("outcome = 'malformed'").count()
    logger.log(logging.WARNING if n_malformed else logging.INFO, "%d malformed lines kept in json_log", n_malformed)
    return stored.where("outcome = 'event'").select(*LOG_COLUMNS)
