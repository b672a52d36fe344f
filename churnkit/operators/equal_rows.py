"""Find rows that are equal in every column without shuffling whole tables.

Equal rows have equal hashes, so 8 bytes a row tell which rows may have an
equal at all.  Only those rows go on to the exact comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashes that every executor holds at once (about 100 MB).
MAX_BROADCAST_HASHES = 2_000_000


def row_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One column ``row_hash``; rows equal in ``columns`` (NULL = NULL, NaN = NaN) share their hash."""
    return df.select(F.xxhash64(*columns).alias("row_hash"))


def rows_by_hash(df: DataFrame, columns: Sequence[str], hashes: DataFrame) -> DataFrame:
    """At least the rows of ``df`` whose hash is in ``hashes``, a table of distinct ``row_hash``.

    Up to ``MAX_BROADCAST_HASHES`` hashes are broadcast and only their rows are
    returned, without a shuffle.  With more, all rows are: finding them
    would shuffle as much as comparing them.
    """
    hashes = hashes.checkpoint()
    n = hashes.count()
    if n > MAX_BROADCAST_HASHES:
        return df
    if n == 0:
        return df.where(F.lit(False))
    return (df.withColumn("row_hash", F.xxhash64(*columns))
            .join(F.broadcast(hashes), "row_hash", "left_semi").select(*df.columns))
