"""URL filter: listed rules first, then trust and distrust propagated over links between hosts.

Pages that a rule allows or blocks make their hosts seeds.  Trust flows along
links, as a page vouches for what it links to: it is the share of a host's
PageRank that comes from allowed pages.  Distrust flows against links, as a
page that links to a blocked host is suspect: it is the chance that a reader
who follows links from the host comes to a blocked page.  Both lie between 0
and 1 however many links a host has, and a host is blocked where its distrust
is high and exceeds its trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.storage import read_table, stored

#: Verdict, host and path; a rule holds for the host's subdomains too.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: Chance that a reader follows another link.
DAMPING = 0.85
#: Largest change of a host's rank, relative to it if it is above 1, at which propagation stops.
SETTLED = 1e-4
#: Pages of unknown standing that every host is taken to have besides its own.
UNKNOWN_PAGES = 10
BLOCKED = 0.5

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/"'?#\s>]+)"""


def _lower(text):
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z folded) and ``path``; both are empty for NULL and for text without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    return pages.withColumn("host", _lower(F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", 1))).withColumn(
        "path", F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", 2))


def with_rule(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``rule``, the longest one that fits ``host`` and ``path`` or NULL, and its ``listed`` verdict."""
    fits = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path),
                   F.struct(F.lit(len(host + path)).alias("n"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, host, path in rules]
    best = F.array_max(F.array(*fits))
    return pages.withColumn("rule", best["rule"]).withColumn("listed", best["verdict"])


def host_ranks(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host, trust, distrust`` from ``seeds`` with the same columns and ``links (source, target, n)``.

    Seeds are the shares of a host's pages that are allowed and blocked.  Links
    are followed in proportion to ``n``.  A host without links keeps its own
    values; one that only ``links`` names has none to begin with.  Each round
    shrinks what is still to come by DAMPING, so the ranks settle.
    """
    share = links.join(links.groupBy("source").agg(F.sum("n").alias("all")), "source").select("source", "target", (F.col("n") / F.col("all")).alias("share"))
    flows = stored(share.withColumn("kind", F.explode(F.array(*map(F.lit, ("trust", "rank", "distrust"))))).select(
        "kind", F.when(F.col("kind") == "distrust", F.col("target")).otherwise(F.col("source")).alias("host"),
        F.when(F.col("kind") == "distrust", F.col("source")).otherwise(F.col("target")).alias("to"), "share"), "flows")
    named = links.select(F.explode(F.array("source", "target")).alias("host"), F.lit(0.0).alias("trust"), F.lit(0.0).alias("distrust"))
    start = (seeds.select("host", "trust", "distrust").union(named).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
             .withColumn("rank", F.lit(1.0)).unpivot("host", ["trust", "rank", "distrust"], "kind", "seed"))
    ranks = stored(start.select("kind", "host", "seed", F.col("seed").alias("value"), F.lit(0.0).alias("change")), "ranks")
    # A reader who has come to a blocked page goes no further.
    goes_on = F.when(F.col("kind") == "distrust", 1 - F.col("seed")).otherwise(1.0)
    settled = flows.isEmpty()
    while not settled:
        passed = flows.join(ranks, ["kind", "host"]).groupBy("kind", F.col("to").alias("host")).agg(F.sum(F.col("value") * F.col("share")).alias("passed"))
        value = F.col("seed") + DAMPING * goes_on * F.coalesce("passed", F.lit(0.0))
        ranks = stored(ranks.join(passed, ["kind", "host"], "left")
                       .select("kind", "host", "seed", value.alias("value"), (F.abs(value - F.col("value")) / F.greatest(value, F.lit(1.0))).alias("change")), "ranks")
        settled = ranks.agg(F.max("change")).first()[0] < SETTLED
    value = {k: F.sum(F.when(F.col("kind") == k, F.col("value"))) for k in ("trust", "rank", "distrust")}
    return ranks.groupBy("host").agg((value["trust"] / value["rank"]).alias("trust"), value["distrust"].alias("distrust"))


def judge_urls(pages: DataFrame, url_col: str = "url", html_col: str = "html", rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``pages`` without its html, with ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    A page without a fitting rule is blocked if its host's distrust reaches
    BLOCKED and exceeds its trust.  NULL urls have an empty host, which takes
    part like any other; pages may repeat.
    """
    judged = with_rule(with_host_and_path(pages.drop("host", "path", "rule", "listed", "verdict", "trust", "distrust"), url_col), rules)
    share = {k: F.count(F.when(F.col("listed") == v, 1)) / (F.count("*") + UNKNOWN_PAGES) for k, v in (("trust", "allow"), ("distrust", "block"))}
    seeds = judged.groupBy("host").agg(*(v.alias(k) for k, v in share.items()))
    links = (judged.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(html_col, F.lit(_LINK), F.lit(1))).alias("target"))
             .groupBy("source", _lower("target").alias("target")).agg(F.count("*").alias("n")).where("source <> target"))
    bad = (F.col("distrust") >= BLOCKED) & (F.col("distrust") > F.col("trust"))
    return (judged.drop(html_col).join(host_ranks(seeds, links), "host", "left")
            .withColumn("verdict", F.coalesce("listed", F.when(bad, "block").otherwise("allow"))).drop("listed"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
