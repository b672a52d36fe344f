"""Source divergence against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from churnkit.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, digest long, term string"


def plain(rows, least=10, top=10):
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, s, part, item, -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = [a + b for a in "Ka lo mi né pu ra".split() for b in "ba dé fo gu 字".split()]
    made = [(i, " ".join(draw.choices(words, weights=range(1, 31), k=draw.randint(0, 60))), draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", "c", None]))
            for i in range(150)]
    made += [(None, None, "fr", "only"), (1, "", "en", "no words"), (2, "rare words", "es", "x"), (2, "rare words", "es", "y"), (3, "lo-ba1LOBA\0x " * 3000, "en", "long")]
    return [(*r, 1, "clash") for r in made]


@pytest.mark.parametrize("bits", [64, 3])
def test_equals_plain_counting_also_when_terms_share_digests(spark, rows, bits):
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), bits=bits)
    assert {tuple(r) for r in found.collect()} == plain(rows)


def test_no_rows_give_no_result(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
