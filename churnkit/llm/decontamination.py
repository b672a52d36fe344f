"""Benchmark decontamination: documents that contain runs of words from test questions or answers.

All runs of a benchmark form one Aho-Corasick automaton over folded words, so a
text is scanned once, however many items there are.  The automaton steps from
word to word, by the words' numbers in the benchmark, which takes a fraction of
the memory that steps from character to character would.  Words that match are
mapped back to character offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.storage import numbered, read_table, stored
from churnkit.llm.words import PUNCTUATION, texts_of, word_table

WINDOW = 10
#: Characters of benchmark text in one automaton, which then takes up to about 200 MB; a larger benchmark takes several scans.
AUTOMATON = 3_000_000

_FOLD = word_table(PUNCTUATION)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


Runs = tuple[tuple[tuple[bytes, ...], tuple[str, ...]], ...]


def _runs(items: list[tuple[str | None, str | None]], window: int) -> Runs:
    """Every run of ``window`` words with the ids of its items; a shorter item is one run."""
    found: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        words = (text or "").encode().translate(_FOLD).split(b" ")
        words = [w for w in words if w]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(tuple(words[i:i + window]), set()).update([item] if item is not None else [])
    return tuple((run, tuple(sorted(ids))) for run, ids in sorted(found.items()))


class _Finder:
    """Occurrences of runs in a sequence of words."""

    def __init__(self, runs: Runs):
        self.numbers: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for run, ids in runs:
            self.automaton.add_word(tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in run), (len(run), ids))
        if runs:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[int, tuple[str, ...]]]]:
        """The last word's place, the length and the items of each occurrence."""
        return self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))) if self.numbers and words else iter(())


@lru_cache(maxsize=1)
def _finder(runs: Runs) -> _Finder:
    return _Finder(runs)


def _scan(runs: Runs):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(runs)
        for batch in batches:
            counts, hits, spans, items = [], [], [], []
            for text in texts_of(batch.column(1)):
                words = text.translate(_FOLD).split()
                counts.append(len(words))
                matches = list(finder.find(words))
                hit = np.zeros(len(words) + 1, np.int64)
                if matches:
                    last = np.array([end + 1 for end, _ in matches])
                    np.add.at(hit, last - [n for _, (n, _) in matches], 1)
                    np.add.at(hit, last, -1)
                which = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
                hits.append(which.tolist())
                spans.append(_places(text, which) if len(which) else [])
                items.append(sorted({i for _, (_, ids) in matches for i in ids}))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())),
                                   pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                   pa.array(items, pa.list_(pa.string()))], ["id", "n_words", "hits", "spans", "items"])
    return scan


def _places(text: bytes, which: np.ndarray) -> list[dict[str, int]]:
    """Start and end, in characters of the original text, of each unbroken run of hit words."""
    words = [m.span() for m in _WORD.finditer(text.decode())]
    cuts = np.flatnonzero(np.diff(which) > 1)
    return [{"start": words[a][0], "end": words[b][1]}
            for a, b in zip(which[np.append(0, cuts + 1)].tolist(), which[np.append(cuts, len(which) - 1)].tolist(), strict=True)]


def _place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [_places(text, np.unique(hits)) for text, hits in zip(texts_of(batch.column(1)), batch.column(2).to_pylist(), strict=True)]
        yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["_row", "spans"])


def _parts(items: DataFrame, item_col: str, text_col: str, window: int) -> Iterator[Runs]:
    """The runs of the benchmark, in parts of about AUTOMATON characters of text."""
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = -(-size // AUTOMATON) or 1
    for part in range(parts):
        yield _runs([tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()], window)


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document ``n_words``, ``n_hit``, ``items`` (those found, as strings, sorted) and ``spans``.

    Words are runs of ASCII letters and digits, folded to lower case, and of
    any other non-ASCII characters.  A word is hit if it lies in an occurrence
    of ``window`` consecutive words of an item; an item with fewer is one run.
    ``spans`` gives the hit passages' character offsets.  NULL and empty texts
    have no words; an item without words is never found, and one without an id
    marks words but is not named.  Document ids may repeat or be NULL.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, n_words long, hits array<long>, spans array<struct<start: long, end: long>>, items array<string>"
    parts = list(_parts(items, item_col, item_text_col, window))
    if len(parts) == 1:
        found = docs.mapInArrow(_scan(parts[0]), schema)
    else:
        # A row's own number brings together what the parts of the benchmark find in it.
        rows = numbered(docs, "contamination")
        schema = schema.replace(schema[:schema.index(",")], "id long")
        tables = [stored(rows.select("_row", "text").mapInArrow(_scan(runs), schema), "contamination") for runs in parts]
        whole = reduce(DataFrame.union, tables).groupBy(F.col("id").alias("_row")).agg(F.max("n_words").alias("n_words"), *(
            F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items")))
        found = rows.join(whole, "_row")
        placed = found.select("_row", "text", "hits").where(F.size("hits") > 0).mapInArrow(_place, "_row long, spans array<struct<start: long, end: long>>")
        found = found.drop("text").join(placed, "_row", "left").withColumn("spans", F.coalesce("spans", F.array().cast(placed.schema["spans"].dataType)))
    return found.select(F.col("id").alias(id_col), "n_words", F.size("hits").cast("long").alias("n_hit"),
                           F.array_sort("items").alias("items"), F.array_sort("spans").alias("spans"))


def without_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text",
                          item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any hit word, with all their columns."""
    place = docs.columns.index(text_col)

    def clean(runs: Runs):
        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = _finder(runs)
            for batch in batches:
                yield batch.filter(pa.array([next(finder.find(text.translate(_FOLD).split()), None) is None
                                             for text in texts_of(batch.column(place))], pa.bool_()))
        return scan

    for runs in _parts(items, item_col, item_text_col, window):
        docs = docs.mapInArrow(clean(runs), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words that lie in benchmark passages and a digest of the items found."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")
