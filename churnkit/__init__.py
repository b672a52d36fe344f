"""churnkit: churn analytics for user-activity logs on Apache Spark.

The library profiles and cleans an activity log, labels users who cancel,
derives per-user behavioural features, trains and evaluates churn models, and
ingests a raw JSON-lines feed in batch or as a stream.  Every operator takes and
returns Spark DataFrames; the caller owns the SparkSession.
"""

from churnkit.spec import LogSpec, DEFAULT_SPEC

__all__ = ["LogSpec", "DEFAULT_SPEC"]
