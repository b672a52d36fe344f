"""How the words of each source differ from those of the other sources of its language.

Terms travel as 64-bit digests; their text is looked up late, once it is known
which terms are frequent enough to count.  A second pass over the texts then
gives every kept digest its least and greatest term.  Where these differ,
several terms share a digest, and that digest's terms are counted once more by
their text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.llm.storage import read_table, stored
from churnkit.llm.words import chunks, texts_of, word_hashes, word_table

#: ASCII characters other than letters.
SEPARATORS = bytes(b for b in range(0x80) if not chr(b).isalpha())
SCALE = 1_000_000_000
#: Digests are looked up in a bit table of this many bits: 2 MB, whatever the number of terms.
MARKS = 1 << 24
#: Counts that a task holds to add them up, and rows that it hands on at a time.
HELD, BATCH = 1 << 21, 1 << 16
#: Numbers in one block of the comparison of sources.
CELLS = 1 << 20


def _digests(texts: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, begins = word_hashes(texts, word_table(SEPARATORS))
    return (hashes >> np.uint64(64 - bits)).view(np.int64), begins


def _summed(keys: list[np.ndarray], sums: list[np.ndarray]) -> list[np.ndarray]:
    """One row for each combination of ``keys``, with its sums."""
    order = np.lexsort(keys)
    keys = [k[order] for k in keys]
    starts = np.flatnonzero(np.insert(np.logical_or.reduce([np.diff(k) != 0 for k in keys]), 0, True)) if len(order) else order
    return [*(k[starts] for k in keys), *(np.add.reduceat(x[order], starts) if len(starts) else x for x in sums)]


def _counted(bits: int):
    """``lang, source, digest, n, docs`` of the texts, added up over as many texts as memory allows."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        held = [[np.empty(0, np.int64)] * 4]

        def summed() -> list[np.ndarray]:
            group, digest, n, docs = (np.concatenate(c) for c in zip(*held, strict=True))
            return _summed([group, digest], [n, docs])

        def rows(group: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
            names = [pa.array([g[i] for g in groups], pa.string()) for i in (0, 1)]
            for at in range(0, len(group), BATCH):
                some = slice(at, at + BATCH)
                yield pa.record_batch([*(c.take(pa.array(group[some])) for c in names), *(pa.array(c[some]) for c in columns)], ["lang", "source", "digest", "n", "docs"])

        for batch in batches:
            texts, own = texts_of(batch.column(2)), list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            for first, last in chunks(texts):
                place = np.array([groups.setdefault(g, len(groups)) for g in own[first:last]], np.int64)
                digests, begins = _digests(texts[first:last], bits)
                text = np.repeat(np.arange(last - first), np.diff(begins))
                digests, text, n = _summed([digests, text], [np.ones(len(text), np.int64)])
                held.append([place[text], digests, n, np.ones(len(n), np.int64)])
                if sum(len(h[0]) for h in held) > HELD:
                    held = [summed()]
                    if len(held[0][0]) > HELD // 2:
                        yield from rows(*held[0])
                        groups, held = {}, [[np.empty(0, np.int64)] * 4]
        yield from rows(*summed())
    return count


def _marked(digests: DataFrame) -> np.ndarray:
    """Bit table of the ``digest`` column; other digests may fall on a marked bit too."""
    low = F.col("digest").bitwiseAND(F.lit(MARKS - 1))
    words = digests.groupBy(F.shiftright(low, 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(digest & 31 as int))")).alias("bits")).toPandas()
    table = np.zeros(MARKS // 32, np.uint32)
    table[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table


def _is_marked(table: np.ndarray, digests: np.ndarray) -> np.ndarray:
    low = digests & (MARKS - 1)
    return (table[low >> 5] >> (low & 31).astype(np.uint32) & 1).astype(bool)


def _spelt(bits: int, table: np.ndarray):
    """``digest, term`` of the marked terms, most of them once a task."""
    fold = word_table(SEPARATORS)

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[bytes] = set()
        for batch in batches:
            texts = texts_of(batch.column(0))
            for first, last in chunks(texts):
                new = list(set(b" ".join(texts[first:last]).translate(fold).split()) - known)
                if not new:
                    continue
                known = set(new) if len(known) + len(new) > 1_000_000 else known.union(new)
                digests = _digests(new, bits)[0]
                marked = np.flatnonzero(_is_marked(table, digests))
                yield pa.record_batch([pa.array(digests[marked]), pa.array([new[i] for i in marked], pa.binary()).cast(pa.string())], ["digest", "term"])
    return spell


def _counted_by_text(bits: int, table: np.ndarray):
    """``lang, source, digest, term, n, docs`` of the marked terms of each text."""
    fold = word_table(SEPARATORS)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts_of(batch.column(2)), strict=True):
                counts = Counter(text.translate(fold).split())
                terms = list(counts)
                digests = _digests(terms, bits)[0]
                rows += [(lang, source, int(digests[i]), terms[i].decode(), counts[terms[i]], 1) for i in np.flatnonzero(_is_marked(table, digests))]
            yield pa.RecordBatch.from_pylist([dict(zip(_BY_TEXT.names, r, strict=True)) for r in rows], schema=_BY_TEXT)
    return count


_BY_TEXT = pa.schema([("lang", pa.string()), ("source", pa.string()), ("digest", pa.int64()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
_GROUP, _TERM = ["lang", "source"], ["lang", "digest", "term"]


def frequent_terms(docs: DataFrame, least: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """Counts ``lang, source, digest, term, n, in_lang, first`` of the terms in at least ``least`` rows of their language, and ``digest, spelling``.

    ``term`` is empty unless several terms share the digest; ``first`` marks one row of each term of a language.
    """
    def kept(counts: DataFrame) -> DataFrame:
        # All sources of a term are dealt to one place, which serves both the sums and the windows.
        counts = counts.repartition(*_TERM).groupBy(*_GROUP, "digest", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        term = Window.partitionBy(*_TERM)
        return stored(counts.select("*", F.sum("docs").over(term).alias("all"), F.sum("n").over(term).alias("in_lang"), (F.col("source") == F.min("source").over(term)).alias("first"))
                      .where(F.col("all") >= least).drop("all", "docs"), "term-counts")

    counts = kept(docs.mapInArrow(_counted(bits), "lang string, source string, digest long, n long, docs long").withColumn("term", F.lit("")))
    spellings = docs.select("text").mapInArrow(_spelt(bits, _marked(counts)), "digest long, term string")
    spellings = stored(spellings.groupBy("digest").agg(F.min("term").alias("spelling"), F.max("term").alias("greatest")), "spellings")
    shared = spellings.where("spelling <> greatest").select("digest")
    if not shared.isEmpty():
        split = docs.mapInArrow(_counted_by_text(bits, _marked(shared)), "lang string, source string, digest long, term string, n long, docs long")
        counts = stored(counts.join(shared, "digest", "left_anti").unionByName(kept(split.join(shared, "digest", "left_semi"))), "term-counts")
    return counts, spellings.select("digest", "spelling")


def _distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, a, b, value``: the divergence of each two sources, summed over the batch's terms.

    A row is a term: its language, the sources that use it with their shares,
    and the share that every source of the language gives to an unused term.
    """
    for batch in batches:
        langs = batch.column(0).to_pylist()
        cuts = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True) if langs else ():
            unused = np.array(batch.column(3)[a].as_py(), np.int64)
            sums = np.zeros((len(unused), len(unused)), np.int64)
            step = max(1, CELLS // len(unused))
            for i in range(a, b, step):
                source, share = (batch.column(c).slice(i, min(step, b - i)) for c in (1, 2))
                p = np.tile(unused, (len(source), 1))
                p[np.repeat(np.arange(len(source)), np.diff(source.offsets)), source.flatten()] = share.flatten()
                for s in range(len(unused)):
                    sums[s] += ((p[:, s:s + 1] - p) ** 2 // (p[:, s:s + 1] + p)).sum(axis=0)
            x, y = np.indices(sums.shape).reshape(2, -1)
            yield pa.record_batch([pa.array([langs[a]] * len(x), pa.string()), pa.array(x), pa.array(y), pa.array(sums.ravel())], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least: int = 10, top: int = 10, bits: int = 64) -> DataFrame:
    """``lang, source, part, item, value, rank``: the other sources by divergence (``pair``) and the ``top`` terms that stand out (``term``).

    Terms are runs of letters and of characters beyond ASCII, with A-Z folded.
    A language keeps the terms of at least ``least`` of its rows.  A source
    gives a term the smoothed share ``p = 1 + 10**9 * (count + 2) div (all + 2 *
    terms)``; two shares differ by ``(p - q)**2 div (p + q)``, summed over all
    kept terms for two sources.  A term stands out where the source's share is
    greater than the whole language's.  NULL languages, sources and texts are
    empty strings, rows may repeat, and no rows give no result.

    The work on pairs grows with the square of the number of sources of a
    language, as the result does.  ``bits`` shortens the digests.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts, spellings = frequent_terms(docs, least, bits)

    def share(n: str, of: str) -> Column:
        return F.expr(f"1 + ({SCALE} * cast({n} + 2 as decimal(20,0))) div ({of} + 2 * terms)")

    langs = counts.where("first").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = counts.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = stored(docs.select(*_GROUP).distinct().join(langs, "lang", "left").join(totals, _GROUP, "left").na.fill(0)
                    .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
                    .withColumn("unused", F.when(F.col("terms") > 0, share("0", "total"))), "sources")

    shares = counts.join(groups, _GROUP).withColumn("p", share("n", "total"))
    by_term = shares.groupBy(*_TERM).agg(F.collect_list(F.struct("number", "p")).alias("used"))
    unused = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("number", "unused")))["unused"].alias("unused"))
    sums = (by_term.join(unused, "lang").select("lang", F.col("used.number").alias("number"), F.col("used.p").alias("p"), "unused")
            .mapInArrow(_distances, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = (groups.select("lang", "source", F.col("number").alias("a")).join(groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b")), "lang")
             .where("a <> b").join(sums, ["lang", "a", "b"], "left").select(*_GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    greatest = Window.partitionBy(*_GROUP).orderBy(F.desc("value"))
    terms = (shares.withColumn("q", share("in_lang", "lang_total")).where("p > q")
             .select(*_GROUP, "digest", "term", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
             .withColumn("rank", F.rank().over(greatest)).where(F.col("rank") <= top).join(spellings, "digest")
             .select(*_GROUP, F.lit("term").alias("part"), F.when(F.col("term") == "", F.col("spelling")).otherwise(F.col("term")).alias("item"), "value"))

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")))

    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_divergence(read_table(spark, tables_dir, "documents"))
