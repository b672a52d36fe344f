"""Periodic runs: stretches of a text that say the same words over and over.

The search builds a dictionary of basic factors: for every power of two, equal
stretches of that many words get equal names, made from the names of their two
halves.  The next occurrence of a stretch, if it begins before the stretch has
ended, proposes its distance as a period; neighbouring proposals of one period
form a progression, which spans a whole run.  A period is read off at the one
length between it and its double.  There, the next occurrence lies exactly one
period on everywhere in a run, so a progression never breaks off early, needs
no further extension, and no run is found twice.

A length costs one sort of the stretches that repeat at all, which soon are few
in ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.words import chunks, texts_of

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def runs_of(words: np.ndarray, least: int = 6, repeats: int = 4) -> np.ndarray:
    """Rows of ``start, length, period``, by start and period, of all runs in a sequence of word numbers.

    A run is a stretch with that smallest period, of at least ``least`` words
    and ``repeats`` periods, that neither neighbouring word continues.
    """
    if repeats < 3:
        raise ValueError("a run has at least three periods")
    at, names, size, found = np.arange(len(words)), np.asarray(words, np.int64), 1, [np.empty((0, 3), np.int64)]
    while len(at):
        order = np.argsort(names, kind="stable")
        place, same = at[order], np.diff(names[order]) == 0
        distance = np.diff(place)
        near = np.flatnonzero(same & (distance <= size) & (2 * distance > size))
        near = near[np.argsort(place[near])]
        start, period = place[near], distance[near]
        breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(period) != 0)) + 1
        if len(start):
            first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(start)]]) - 1
            found.append(np.stack([start[first], start[last] - start[first] + size + period[first], period[first]], axis=1))

        # A stretch of double length can only repeat if both of its halves do.
        label = np.full(len(words) + size, -1, np.int64)
        again = np.append(same, False) | np.insert(same, 0, False)
        label[place[again]] = np.cumsum(np.insert(~same, 0, True))[again]
        at = np.flatnonzero((label[:-size] >= 0) & (label[size:] >= 0))
        names = label[at] * (len(words) + 1) + label[at + size]
        size *= 2
    runs = np.concatenate(found)
    runs = runs[(runs[:, 1] >= least) & (runs[:, 1] >= repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(least: int, repeats: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for first, last in chunks(texts):
                words, numbers, begins = [], [], [0]
                for text in texts[first:last]:
                    # Numbers of its own keep each text's stretches apart from all others.
                    own, known = text.split(), {}
                    numbers += [len(words) + known.setdefault(w, i) for i, w in enumerate(own)]
                    words += own
                    begins.append(len(words))
                runs = runs_of(np.array(numbers, np.int64), least, repeats)
                # Of each run, only the first period stays.
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
                np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
                dropped = np.cumsum(covered)[:-1] > 0
                cuts, found, short = np.searchsorted(runs[:, 0], begins), [], []
                for a, b, i, j in zip(begins[:-1], begins[1:], cuts[:-1], cuts[1:], strict=True):
                    found.append([{"start": s - a, "length": n, "period": p} for s, n, p in runs[i:j].tolist()])
                    short.append(b" ".join([w for w, out in zip(words[a:b], dropped[a:b].tolist(), strict=True) if not out] if i < j else words[a:b]))
                yield pa.record_batch([batch.column(0).slice(first, last - first), pa.array(np.diff(begins)), pa.array(found, _RUNS),
                                       pa.array(short, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])
    return search


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6, repeats: int = 4) -> DataFrame:
    """``id, n_words, runs, collapsed`` of every row of ``docs``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` in
    words, by start and period.  ``collapsed`` holds the text's words joined by
    one space, without those that only repeat an earlier period of a run.
    Words are split at ASCII white space and compared exactly.  A NULL or empty
    text has no words and no runs.  Rows are treated one by one: ids may be NULL
    or repeat, other columns are ignored, and no rows give no rows.
    """
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_collapse(least, repeats), "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest run, and checksums of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
                        (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
                        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
                        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))
