"""Secret scans with a ledger of contents, for trees of files or documents with many versions.

A version's content is known by its hash.  A scan looks only at contents that
the ledger has not yet seen under the current rules, adds what it finds, and
joins the findings back to every path that ever held the content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.llm.storage import new_folder, read_table, stored


class Rule(NamedTuple):
    """``pattern`` finds candidates; those count whose ``group`` has at least ``least`` characters.

    ``sure``, if given, matches in exactly those texts that hold a candidate that counts.
    """
    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    sure: str = ""


BASE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16, r"AKIA[A-Z0-9]{12}"),
    Rule("hex", r"[0-9a-f]+", 0, 32, r"[0-9a-f]{32}"),
)
RULES = (
    *BASE,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)
_FINDINGS = "blob string, rules string, kind string, start long, end long"
_SCANNED = "blob string, rules string"


def new_ledger(spark: SparkSession) -> str:
    """An empty ledger in the shared folder; pass its path to every later scan."""
    path = new_folder(spark, "ledger")
    spark.createDataFrame([], _FINDINGS).write.parquet(f"{path}/findings")
    spark.createDataFrame([], _SCANNED).write.parquet(f"{path}/scanned")
    return path


def find_secrets(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob, kind, start, end`` of each secret in ``texts (blob, text)``, in characters, the end exclusive.

    What lies between the matches of a rule adds up to their places.
    """
    def candidates(rule: Rule):
        pattern = F.lit(rule.pattern)
        # A text without a candidate that counts is not taken apart.
        return F.when(F.col("text").rlike(rule.sure or rule.pattern), F.arrays_zip(
            F.split("text", rule.pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
            F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("secret")))

    found = texts.select("blob", F.explode(F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"), candidates(r).alias("all")) for r in rules))).alias("r"))
    each = found.where("r.all is not null").select("blob", "r.kind", "r.least", F.posexplode("r.all").alias("at", "m")).where("m.match is not null")
    end = F.sum(F.length("m.gap") + F.length("m.match")).over(Window.partitionBy("blob", "kind").orderBy("at"))
    return (each.withColumn("end", end).where(F.length("m.secret") >= F.col("least"))
            .select("blob", "kind", (F.col("end") - F.length("m.match")).alias("start"), "end"))


def scan_versions(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``id, blob, secrets`` of every version: an array of ``start, place, kind, end``, in order.

    ``place`` is the kind's position in ``rules``.  Versions of a path may
    repeat; NULL text counts as empty.  Contents that the ledger has seen under
    the same rules are not scanned again.  A scan that stops half-way leaves
    its contents unseen, and what it found already does no harm.
    """
    spark, version = versions.sparkSession, F.sha2(F.lit(repr(rules)), 256)
    versions = versions.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    paths = stored(versions.select("id", "blob"), "paths")
    seen = spark.read.schema(_SCANNED).parquet(f"{ledger}/scanned").where(F.col("rules") == version)
    unseen = stored(paths.groupBy("blob").agg(F.min("id").alias("id")).join(seen, "blob", "left_anti"), "unseen")

    # One version of each new content is scanned.  As a struct, a NULL id equals itself; a version that repeats counts once.
    version_key = F.struct("id", "blob").alias("key")
    texts = (versions.select(version_key, "blob", "text").join(unseen.select(version_key).hint("shuffle_hash"), "key", "left_semi")
             .dropDuplicates(["key"]).select("blob", "text"))
    find_secrets(texts, rules).select("blob", version.alias("rules"), "kind", "start", "end").write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", version.alias("rules")).write.mode("append").parquet(f"{ledger}/scanned")

    place = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("kind"))
    findings = (spark.read.schema(_FINDINGS).parquet(f"{ledger}/findings").where(F.col("rules") == version)
                .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", place.alias("place"), "kind", "end"))).alias("secrets")))
    return paths.join(findings, "blob", "left").select(F.col("id").alias(id_col), "blob", F.coalesce("secrets", F.array()).alias("secrets"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of those of the basic kinds."""
    found = scan_versions(read_table(spark, tables_dir, "documents"), new_ledger(spark))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE]
    base = of(*(r.kind for r in BASE))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
