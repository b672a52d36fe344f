"""Parse and validate the raw JSON-lines feed.

Each line is parsed once into a struct of VARIANT fields, which keeps every
JSON value with its own type, so the checks run as built-in expressions
without a Python UDF:

* ``unparseable``: the text is not one JSON object (empty, truncated, an
  array, an HTML page, not JSON);
* ``wrong_type``: a log field is present with another JSON type than the log
  schema's (text for string fields, an integer for bigint fields, any number
  for ``length``); JSON null is allowed for every field;
* ``missing_field``: ``userId``, ``ts`` or ``page`` is absent or null.

The first reason that applies is reported.  Unknown fields are ignored and
field names match exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.operators.equal_rows import row_hashes, rows_by_hash
from churnkit.spec import LOG_COLUMNS, LOG_FIELDS

REQUIRED_FIELDS = ("userId", "ts", "page")
# Variant type names accepted for each log type.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_PATTERN = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"


def _type_ok(kind: Column, dtype: T.DataType) -> Column:
    """True when a present field's variant type fits ``dtype`` (VOID = JSON null fits)."""
    if isinstance(dtype, T.StringType):
        ok = kind.isin("STRING", "VOID")
    elif isinstance(dtype, T.LongType):
        ok = kind.isin(*_INTEGER_TYPES, "VOID")
    else:
        ok = kind.rlike(_NUMBER_PATTERN) | (kind == F.lit("VOID"))
    return ok


# Every log field read as VARIANT, so each value keeps its JSON type.
_VARIANT_SCHEMA = T.StructType([T.StructField(n, T.VariantType()) for n, _ in LOG_FIELDS])


def parse_lines(lines: DataFrame, line_col: str = "line", required: tuple[str, ...] = REQUIRED_FIELDS,
                nan_as_text: bool = False) -> DataFrame:
    """Add the 18 log fields (typed) and ``reason`` (NULL for a valid line).

    ``required`` names the fields a valid line must have.  ``nan_as_text``
    accepts the text "NaN" as a number, which is how JSON writers store it.

    Keeps every input column.  The line is parsed once into a struct of the
    18 fields, each a VARIANT: an absent field is SQL NULL, a JSON null is a
    variant null, and every other value keeps its JSON type for the checks.
    ``json_object_keys`` decides whether the text is one JSON object.  Fields
    of an invalid line may be partly filled and must not be used.
    """
    text = F.col(line_col)
    # The parsers ignore what follows the first value; a second value or a stray bracket breaks one of the two wrappings.
    is_object = (F.json_object_keys(text).isNotNull()
                 & F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
                 & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    parsed = lines.withColumn("_f", F.from_json(text, _VARIANT_SCHEMA))
    checks, fields = [], []
    for name, dtype in LOG_FIELDS:
        raw = F.col(f"_f.{name}")
        fits = raw.isNull() | _type_ok(F.schema_of_variant(raw), dtype)
        if nan_as_text and isinstance(dtype, T.DoubleType):
            fits = fits | F.coalesce(F.try_variant_get(raw, "$", "string") == "NaN", F.lit(False))
        checks.append(fits)
        fields.append(F.try_variant_get(raw, "$", dtype.simpleString()).alias(name))
    types_ok = reduce(lambda a, b: a & b, checks)
    required_ok = reduce(lambda a, b: a & b, [
        F.col(f"_f.{n}").isNotNull() & ~F.is_variant_null(F.col(f"_f.{n}")) for n in required], F.lit(True))
    reason = (F.when(~F.coalesce(is_object, F.lit(False)), F.lit("unparseable"))
              .when(~types_ok, F.lit("wrong_type"))
              .when(~required_ok, F.lit("missing_field")))
    return parsed.select(*lines.columns, *fields, reason.alias("reason"))


def valid_events(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Valid lines as log events (``keep`` columns first, then the 18 fields)."""
    return parsed.where(F.col("reason").isNull()).select(*keep, *[n for n, _ in LOG_FIELDS])


def late_events(valid_with_received: DataFrame, threshold_ms: int = 86_400_000) -> DataFrame:
    """Valid feed events delivered more than ``threshold_ms`` after their ``ts``.

    ``received`` is a UTC instant taken in whole milliseconds.
    """
    lateness = F.unix_millis(F.col("received")) - F.col("ts")
    return (valid_with_received.select("line_id", "userId", "ts", "received",
                                       lateness.alias("lateness_ms"))
            .where(F.col("lateness_ms") > F.lit(threshold_ms)))


def infer_schema(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per top-level field seen in the JSON objects: merged JSON type and presence counts.

    Types are merged across lines with ``schema_of_variant_agg``, a distributed
    aggregation, so nothing but one row per field name reaches the driver.
    Also flags whether the field is part of the log schema and its log type.
    """
    v = F.try_parse_json(F.col(line_col))
    obj = F.try_variant_get(v, "$", "map<string,variant>")
    kv = lines.select(F.explode(obj).alias("field", "value"))
    fixed = {n: t.simpleString() for n, t in LOG_FIELDS}
    fixed_type = F.create_map(*[x for n, t in fixed.items() for x in (F.lit(n), F.lit(t))])
    return (kv.groupBy("field").agg(
        F.schema_of_variant_agg("value").alias("inferred_type"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.is_variant_null("value")).alias("n_non_null"))
        .withColumn("log_type", fixed_type[F.col("field")])
        .withColumn("in_log_schema", F.col("log_type").isNotNull()))


def new_distinct_events(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct candidate events equal (all 18 fields, NULL = NULL) to no log row.

    The candidates' ``ts`` range becomes a scan filter on the log (Parquet row
    groups outside it are skipped).  Of the log rows left, only hashes are
    shuffled, to find those that may equal a candidate; one aggregation then
    compares these few with the candidates exactly and drops repeats.
    """
    cand = candidates.select(*LOG_COLUMNS)
    ts = F.col("ts")
    lo, hi, has_null = cand.agg(F.min(ts), F.max(ts), F.max(ts.isNull())).collect()[0]
    if has_null is None:
        return cand
    window = F.lit(False)
    if lo is not None:
        window = window | ts.between(lo, hi)
    if has_null:
        window = window | ts.isNull()
    nearby = log.select(*LOG_COLUMNS).where(window)
    shared = row_hashes(nearby, LOG_COLUMNS).intersect(row_hashes(cand, LOG_COLUMNS))
    known = rows_by_hash(nearby, LOG_COLUMNS, shared)
    both = cand.withColumn("in_log", F.lit(False)).unionByName(known.withColumn("in_log", F.lit(True)))
    return (both.groupBy(*LOG_COLUMNS).agg(F.max("in_log").alias("in_log"))
            .where(~F.col("in_log")).select(*LOG_COLUMNS))
