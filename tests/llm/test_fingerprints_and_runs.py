"""Fingerprints and periodic runs against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.llm.fingerprints import SIZE, as_text, containment, distinct_shingles, fingerprint, merge_fingerprints, resemblance
from churnkit.llm.periodic_runs import periodic_runs, run_digests, runs_of

SCHEMA = "doc_id long, text string, id string, runs string"


def plain_runs(words, least=6, repeats=4):
    found = []
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if j > i and len(run) >= max(least, repeats * q) and all(run[d:] != run[:-d] for d in range(1, q)):
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_every_period():
    draw = random.Random(1)
    for _ in range(2000):
        words = draw.choices(range(draw.choice([1, 2, 3])), k=draw.randint(0, 60))
        if draw.random() < 0.6 and words:
            a, p = draw.randrange(len(words)), draw.randint(1, 12)
            words[a:] = [words[a + i % min(p, len(words) - a)] for i in range(len(words) - a)]
        assert [tuple(r) for r in runs_of(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_documents_keep_one_period_of_each_run(spark):
    texts = [None, "", " \n", "a", "x a b\ta b a  b A b", "x a b a b a b a b y", "no no no no no no", "lo " * 70_000 + "end", "lo " * 5, "É é " * 4, "É é " * 4]
    rows = [(None if i == 1 else i // 2, t, "clash", "clash") for i, t in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    digests = run_digests(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert len(found) == len(digests) == len(rows)
    for (doc, text, *_), r, d in zip(rows, found, digests, strict=True):
        words = (text or "").split()
        runs = [(0, 70_000, 1)] if len(words) > 1000 else plain_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert (r.id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) == (doc, len(words), runs, kept)
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=None)
        assert (d.start, d.length, d.period) == (best or (None,) * 3) and d.exponent_milli == (best and 1000 * best[1] // best[2])
        assert d.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def pairs():
    draw = random.Random(3)
    words = [a + b for a in "ka lo mi né pu".split() for b in "ba dé fo gu".split()]
    texts = [None, "", "one", "ONE", "one two three four", "one two three four five"]
    for n in (40, 90, 600, 5000):
        base = draw.choices(words, k=n)
        texts += [" ".join(base), " ".join(base[:n * 2 // 3] + draw.choices(words, k=n // 3)), " ".join(base[n // 4:n // 2])]
    return [(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]


def test_estimates_are_near_the_shingle_sets(spark, pairs):
    f = spark.createDataFrame(pairs, "i int, a string, b string").select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    a, b = F.col("a"), F.col("b")
    rows = f.select("i", as_text(a).alias("text"), F.size(a).alias("n"), distinct_shingles(a).alias("distinct"), resemblance(a, b).alias("alike"), containment(a, b).alias("inside"))
    texts = {}
    for r, (_, x, y) in zip(rows.orderBy("i").collect(), pairs, strict=True):
        x, y = shingles(x), shingles(y)
        exact = len(x | y) <= SIZE
        assert r.alike == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0, abs=1e-9 if exact else 0.16)
        assert r.inside == pytest.approx(len(x & y) / len(x) if x else 1.0, abs=1e-9 if exact else 0.35)
        assert r.distinct == pytest.approx(len(x), rel=1e-9 if len(x) < SIZE else 0.35)
        assert r.n == min(len(x), SIZE) and len(r.text) == 8 * r.n
        assert texts.setdefault(frozenset(x), r.text) == r.text


def test_fingerprints_of_parts_merge_into_that_of_the_whole(spark):
    words = [f"w{i}" for i in range(900)]
    parts = [("x", " ".join(words[i:i + 104])) for i in range(0, 900, 100)] + [(None, None), (None, "one"), ("empty", "")]
    merged = merge_fingerprints(spark.createDataFrame(parts, "k string, text string").select("k", fingerprint(F.col("text")).alias("fingerprint")), ["k"])
    whole = spark.createDataFrame([("x", " ".join(words)), (None, "one"), ("empty", "")], "k string, text string").select("k", fingerprint(F.col("text")).alias("fingerprint"))
    assert {r.k: r.fingerprint for r in merged.collect()} == {r.k: r.fingerprint for r in whole.collect()}
