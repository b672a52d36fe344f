"""Profiling and data-quality operators.

Each profile is one scan.  Per-column statistics are computed by unpivoting
the columns into ``(column, value)`` rows and aggregating once, instead of one
job per column; integer sums are widened to decimal so that ``ts`` sums cannot
overflow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions import is_clean_user, page_is
from churnkit.spec import DEFAULT_SPEC, LogSpec


def _typed_values(df: DataFrame, columns: Sequence[str]) -> Column:
    """Array of one struct per column: its position and the value in a typed slot."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    items = []
    for pos, c in enumerate(columns, start=1):
        t = fields[c]
        s = F.col(c).cast("string") if isinstance(t, T.StringType) else F.lit(None).cast("string")
        i = F.col(c).cast("bigint") if isinstance(t, T.IntegralType) else F.lit(None).cast("bigint")
        d = (F.col(c).cast("double") if isinstance(t, (T.DoubleType, T.FloatType))
             else F.lit(None).cast("double"))
        items.append(F.struct(F.lit(pos).alias("position"), s.alias("s"), i.alias("i"), d.alias("d")))
    return F.array(*items)


def column_value_counts(df: DataFrame, columns: Sequence[str], clean: Column) -> DataFrame:
    """Rows ``(column_name, position, data_type, is_null, s, i, d, n_raw, n_clean)``.

    One row per column and distinct value (typed slot ``s``/``i``/``d``), with
    the number of rows holding it over all rows and over the rows where
    ``clean`` is true.  Grouping treats all NaN as one value.  The hash key is
    just (position, value); map-side partial aggregation collapses repeated
    values before the shuffle, and names and types are attached afterwards.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = F.create_map(*[x for pos, c in enumerate(columns, start=1)
                           for x in (F.lit(pos), F.lit(c))])
    types = F.create_map(*[x for pos, c in enumerate(columns, start=1)
                           for x in (F.lit(pos), F.lit(fields[c].simpleString()))])
    exploded = df.select(F.explode(_typed_values(df, columns)).alias("v"),
                         clean.alias("_clean")).select("v.*", "_clean")
    counts = exploded.groupBy("position", "s", "i", "d").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_if(F.col("_clean")).alias("n_clean"))
    is_null = F.col("s").isNull() & F.col("i").isNull() & F.col("d").isNull()
    return counts.select(names[F.col("position")].alias("column_name"), "position",
                         types[F.col("position")].alias("data_type"), is_null.alias("is_null"),
                         "s", "i", "d", "n_raw", "n_clean")


def profile_columns(df: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Profile of every column before ('raw') and after ('clean') cleaning.

    ``stage, column_name, data_type, n_rows, n_null, n_nan, n_empty, n_distinct``;
    ``n_distinct`` is exact over non-NULL values.
    """
    counts = column_value_counts(df, df.columns, is_clean_user(spec.user))
    nan = F.coalesce(F.isnan(F.col("d")), F.lit(False))
    empty = F.coalesce(F.col("s") == F.lit(""), F.lit(False))
    per_col = counts.groupBy("column_name", "position", "data_type").agg(
        F.sum("n_raw").alias("raw_rows"), F.sum("n_clean").alias("clean_rows"),
        F.sum(F.when(F.col("is_null"), F.col("n_raw"))).alias("raw_null"),
        F.sum(F.when(F.col("is_null"), F.col("n_clean"))).alias("clean_null"),
        F.sum(F.when(nan, F.col("n_raw"))).alias("raw_nan"),
        F.sum(F.when(nan, F.col("n_clean"))).alias("clean_nan"),
        F.sum(F.when(empty, F.col("n_raw"))).alias("raw_empty"),
        F.sum(F.when(empty, F.col("n_clean"))).alias("clean_empty"),
        F.count_if(~F.col("is_null")).alias("raw_distinct"),
        F.count_if(~F.col("is_null") & (F.col("n_clean") > 0)).alias("clean_distinct"),
    )
    stages = F.explode(F.array(
        *[F.struct(F.lit(st).alias("stage"),
                   F.col(f"{st}_rows").alias("n_rows"), F.col(f"{st}_null").alias("n_null"),
                   F.col(f"{st}_nan").alias("n_nan"), F.col(f"{st}_empty").alias("n_empty"),
                   F.col(f"{st}_distinct").alias("n_distinct"))
          for st in ("raw", "clean")]))
    out = per_col.select("column_name", "data_type", stages.alias("x")).select(
        "x.stage", "column_name", "data_type",
        *[F.coalesce(F.col(f"x.{c}"), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_rows", "n_null", "n_nan", "n_empty", "n_distinct")])
    return out


def value_domains(df: DataFrame, columns: Sequence[str] = ("page", "gender", "auth", "level",
                                                             "method", "status")) -> DataFrame:
    """Distinct values (as text, NULL included) of categorical columns with event counts."""
    counts = column_value_counts(df, columns, F.lit(True))
    value = F.coalesce(F.col("s"), F.col("i").cast("string"), F.col("d").cast("string"))
    return counts.select("column_name", value.alias("value"),
                         F.col("n_raw").cast("bigint").alias("n_events"))


def missing_values(df: DataFrame) -> DataFrame:
    """Per column: NaN, NULL and empty-string counts, in one aggregation.

    Tests apply only where the type allows (NaN on floating columns, '' on
    string columns); others report 0, which keeps ANSI mode happy.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        nan = F.count_if(F.isnan(c)) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.lit(0)
        empty = F.count_if(c == F.lit("")) if isinstance(f.dataType, T.StringType) else F.lit(0)
        aggs.append(F.struct(F.lit(f.name).alias("column_name"),
                             nan.cast("bigint").alias("n_nan"),
                             F.count_if(c.isNull()).cast("bigint").alias("n_null"),
                             empty.cast("bigint").alias("n_empty")))
    return df.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("x")).select("x.*")


def schema_profile(df: DataFrame) -> DataFrame:
    """Column position, name, SQL type and non-NULL count (NaN counts as non-NULL)."""
    aggs = [F.struct(F.lit(pos).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.count(F.col(f.name)).cast("bigint").alias("n_non_null"))
            for pos, f in enumerate(df.schema.fields, start=1)]
    return df.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("x")).select("x.*")


def numeric_summary(df: DataFrame, columns: Sequence[str] = ("length", "ts"),
                    spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Count, mean, sample stddev, min and max per stage and column, in one scan.

    NULL and NaN are both left out.
    """
    clean = is_clean_user(spec.user)
    rows = []
    for stage, mask in (("raw", F.lit(True)), ("clean", clean)):
        for c in columns:
            x = F.col(c).cast("double")
            v = F.when(mask & ~F.isnan(x), x)
            rows.append(F.struct(
                F.lit(stage).alias("stage"), F.lit(c).alias("column_name"),
                F.count(v).cast("bigint").alias("n"), F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min_value"), F.max(v).alias("max_value")))
    return df.agg(F.array(*rows).alias("a")).select(F.explode("a").alias("x")).select("x.*")


def event_count(df: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Number of events before and after cleaning, in one scan."""
    return df.agg(F.array(
        F.struct(F.lit("raw").alias("stage"), F.count(F.lit(1)).alias("n_events")),
        F.struct(F.lit("clean").alias("stage"),
                 F.count_if(is_clean_user(spec.user)).alias("n_events")),
    ).alias("a")).select(F.explode("a").alias("x")).select("x.*")


def distinct_users(df: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact distinct ids before cleaning (NULL and '' one value each) and after."""
    ids = df.select(spec.user).distinct()
    return ids.agg(F.array(
        F.struct(F.lit("raw").alias("stage"), F.count(F.lit(1)).alias("n_users")),
        F.struct(F.lit("clean").alias("stage"),
                 F.count_if(is_clean_user(spec.user)).alias("n_users")),
    ).alias("a")).select(F.explode("a").alias("x")).select("x.*")


def approx_distinct_users(df: DataFrame, spec: LogSpec = DEFAULT_SPEC,
                          rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids before and after cleaning.

    One pass with no shuffle of ids: each task keeps a fixed-size sketch, and
    sketches merge.  ``rsd`` is the relative standard deviation of the estimate.
    """
    u = F.col(spec.user)
    raw = (F.approx_count_distinct(u, rsd) + F.max(u.isNull().cast("int"))).cast("double")
    clean = F.approx_count_distinct(F.when(is_clean_user(spec.user), u), rsd).cast("double")
    return df.agg(F.array(
        F.struct(F.lit("raw").alias("stage"), raw.alias("n_users_est")),
        F.struct(F.lit("clean").alias("stage"), clean.alias("n_users_est")),
    ).alias("a")).select(F.explode("a").alias("x")).select("x.*")


NUMERIC_TOTAL_COLUMNS = (("itemInSession", "sum_item_in_session"),
                         ("registration", "sum_registration"),
                         ("sessionId", "sum_session_id"),
                         ("status", "sum_status"),
                         ("ts", "sum_ts"))


def numeric_totals(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Global sums of the numeric columns (integers exact as decimal(38,0)) and
    the number of cancellation events."""
    ints = {c: F.sum(F.col(c).cast("decimal(38,0)")).cast("decimal(38,0)").alias(name)
            for c, name in NUMERIC_TOTAL_COLUMNS}
    length = F.col(spec.length)
    return clean.agg(
        ints["itemInSession"],
        F.sum(F.when(~F.isnan(length), length)).alias("sum_length"),
        ints["registration"], ints["sessionId"], ints["status"], ints["ts"],
        F.count_if(page_is(spec.page, spec.cancel_event)).cast("bigint").alias("n_churn_events"),
    )


def category_cube(clean: DataFrame, dim: str = "gender") -> DataFrame:
    """Event counts per value of ``dim`` plus a grand-total row marked ``is_total``."""
    return clean.cube(dim).agg(
        (F.grouping_id() == 1).alias("is_total"),
        F.count(F.lit(1)).alias("n_events"))


def preview(df: DataFrame, n: int = 5, first: str = "ts") -> DataFrame:
    """First ``n`` rows by ``first`` then every other column, ascending, NULLs last.

    Planned as a per-partition top-k (``TakeOrderedAndProject``).
    """
    order = [F.col(first).asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in df.columns if c != first]
    return df.orderBy(*order).limit(n)
