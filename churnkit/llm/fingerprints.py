"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint (a bottom-k sketch) has a fixed size whatever the text's length.
Two of them estimate how many shingles their texts share, and fingerprints of
parts merge into that of the whole.  All functions are column expressions, so
they run inside Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Hashes in a fingerprint: a resemblance near a half is off by about 0.04.
SIZE = 128
WORDS = 5
BITS = 48


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, words: int = WORDS, size: int = SIZE) -> Column:
    """Ascending array of the ``size`` smallest hashes of the text's distinct ``words``-word shingles.

    Words are split at ASCII white space and lower-cased.  A text with fewer
    words is one shingle; a NULL or empty one has none.
    """
    def shingles(w: Column) -> Column:
        def shingle(i: Column) -> Column:
            return F.shiftrightunsigned(F.xxhash64(*(F.get(w, i + k) for k in range(words))), 64 - BITS)
        return F.when(F.size(w) > 0, F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))), shingle)).otherwise(
            F.array().cast("array<bigint>"))

    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x09-\x0D\x20]+"), "")
    return F.slice(F.sort_array(F.array_distinct(_once(split, shingles))), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of the shingles of two texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_fingerprints(parts: DataFrame, keys: list[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """``keys`` and the merged fingerprint of all rows with the same keys.

    Hashes are made distinct and cut to the smallest before they are gathered,
    so a key with any number of parts takes a bounded array.  Keys whose parts
    are all without shingles get an empty fingerprint; NULL keys are a group.
    """
    hashes = parts.select(*keys, F.explode_outer(column).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_hash")))
    return (hashes.withColumn("_rank", rank).where(F.col("_rank") <= size)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Number of distinct shingles: exact below ``size``, else estimated from the greatest hash kept."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(F.lit(float((size - 1) * 2**BITS)) / F.element_at(a, -1))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the two texts' shingles that both have, 0 to 1; 1 if neither has any."""
    return _once(merged(a, b, size), lambda u: F.when(F.size(u) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1; 1 if the first has none."""
    both = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """The fingerprint as base64 text, eight characters a hash."""
    digits = F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), BITS // 4, "0")), "")
    return F.translate(F.base64(F.unhex(digits)), "\r\n", "")
