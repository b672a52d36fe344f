"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic examples are used as labels; all other text counts as
unlabelled.  The risk of a classifier on clean text is estimated as its risk on
unlabelled text less the share that the toxic part of it explains, given how
common toxic text is.  Where that estimate falls below zero the classifier is
overfitting, and the step is reversed.  How common toxic text is can be given;
otherwise it is estimated from the same two groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.storage import read_table
from churnkit.llm.words import PUNCTUATION, chunks, texts_of, word_hashes, word_table

#: Most toxic and unlabelled documents that the classifier is fitted on.
POSITIVES, UNLABELLED = 3000, 12_000
BUCKETS = 1 << 18
STEM, DENSE = 6, 0.01
#: Features with a weight: those that surely are more frequent in toxic text, in standard errors, and in this share of it.
SURE, COMMON = 5.0, 0.02
ROUNDS = 200
#: Largest share of toxic text that an estimate may give.
MOST = 0.25
THRESHOLD = 0.3

_FOLD = word_table(PUNCTUATION)


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def _features(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray]]:
    """For ranges of texts, sorted pairs ``text * 2 * BUCKETS + feature``.

    A text has a feature for each of its words, and one for each word beginning
    that makes up at least DENSE of its words, which covers inflected forms.
    """
    for first, last in chunks(texts):
        words, bounds = word_hashes(texts[first:last], _FOLD)
        stems, _ = word_hashes(texts[first:last], _FOLD, STEM)
        size = np.diff(bounds)
        base = np.repeat(np.arange(last - first) * 2 * BUCKETS, size)
        pairs = np.unique(base + (words % np.uint64(BUCKETS)).astype(np.int64))
        dense, times = np.unique(base + (stems % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS, return_counts=True)
        dense = dense[times >= DENSE * size[dense // (2 * BUCKETS)]]
        yield first, last, np.sort(np.concatenate([pairs, dense]))


def _feature_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, pairs in _features(texts_of(batch.column(1))):
            cuts = np.searchsorted(pairs, np.arange(last - first + 1) * 2 * BUCKETS)
            own = (pairs % (2 * BUCKETS)).astype(np.uint32)
            yield pa.record_batch([batch.column(0).slice(first, last - first),
                                   pa.array([own[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())], ["toxic", "features"])


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = ROUNDS) -> ToxicityModel:
    """A linear classifier over features that minimises the non-negative risk; ``prior`` is the share of toxic text."""
    docs, n_p, n_u = positive + unlabelled, len(positive), len(unlabelled)
    owner, words = np.repeat(np.arange(len(docs)), [len(d) for d in docs]), np.concatenate(docs)
    p = np.bincount(words[owner < n_p], minlength=2 * BUCKETS)
    u = np.bincount(words[owner >= n_p], minlength=2 * BUCKETS)
    rate = (p + u) / len(docs)
    spread = (p / n_p - u / n_u) / np.sqrt(rate * (1 - rate) * (1 / n_p + 1 / n_u) + 1e-9)
    chosen = np.flatnonzero((spread >= SURE) & (p >= max(5, COMMON * n_p)))
    place = np.full(2 * BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[words] >= 0
    owner, words = owner[kept], place[words[kept]]

    w, m, v = np.zeros(len(chosen) + 1), 0.0, 0.0
    w[-1] = np.log(prior / (1 - prior))
    for r in range(1, rounds + 1):
        g = np.bincount(owner, w[words], len(docs)) + w[-1]
        chance = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
        clean_loss = np.logaddexp(0, g)
        clean_risk = clean_loss[n_p:].mean() - prior * clean_loss[:n_p].mean()
        towards_clean = np.concatenate([-prior * chance[:n_p] / n_p, chance[n_p:] / n_u])
        if clean_risk >= 0:
            slope = towards_clean.copy()
            slope[:n_p] -= prior * (1 - chance[:n_p]) / n_p
        else:
            slope = -towards_clean
        step = np.append(np.bincount(words, slope[owner], len(chosen)), slope.sum()) + 1e-4 * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * step, 0.99 * v + 0.01 * step * step
        w -= 0.05 * (m / (1 - 0.9 ** r)) / (np.sqrt(v / (1 - 0.99 ** r)) + 1e-8)
    weights = np.zeros(2 * BUCKETS)
    weights[chosen] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def estimate_prior(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> float:
    """The share of toxic text among unlabelled documents, at most MOST.

    Any group of documents holds at least ``prior`` times as much of the
    unlabelled text as of the toxic text.  So the least ratio bounds the prior
    from above, and a group without clean text attains it.  The groups are
    those above each score of a classifier that was fitted on the other half;
    shares count with their standard errors.  It takes some hundred toxic
    documents for an error of about a tenth.
    """
    if len(positive) < 2 or len(unlabelled) < 2:
        return MOST
    weights = fit(positive[::2], unlabelled[::2], MOST).weights
    p, u = (np.sort([weights[d].sum() for d in docs[1::2]]) for docs in (positive, unlabelled))
    of_p, of_u = (1 - np.searchsorted(x, p) / len(x) for x in (p, u))
    least = of_p - np.sqrt(of_p * (1 - of_p) / len(p))
    most = of_u + np.sqrt(of_u * (1 - of_u) / len(u)) + 1 / len(u)
    return float(min(MOST, *(most[least > 0] / least[least > 0])))


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, prior: float | None = None) -> ToxicityModel | None:
    """The classifier fitted on documents for which ``usable``, a condition on ``doc_id``, holds.

    Takes up to POSITIVES toxic and UNLABELLED other documents, those whose ids
    hash lowest.  ``prior`` is the share of toxic text, estimated by default.
    None if no usable document is labelled toxic.
    """
    toxic = labels.where(usable & (F.col("toxic") == 1)).select("doc_id", F.lit(1).alias("toxic")).distinct()
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = (toxic.orderBy(*order).limit(POSITIVES)
              .union(docs.where(usable).select("doc_id", F.lit(0).alias("toxic")).orderBy(*order).limit(UNLABELLED)))
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("toxic", "text").mapInArrow(_feature_lists, "toxic int, features binary").toPandas().sort_values(["toxic", "features"]))
    own = [[np.frombuffer(x, np.uint32).astype(np.int64) for x in rows.features[rows.toxic == t]] for t in (1, 0)]
    return fit(*own, prior or estimate_prior(*own)) if all(own) else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score``, 0 to 1, of every whole text; NULL and empty ones have the score of a text without known features.

    Without a model every score is 0.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, pairs in _features(texts_of(batch.column(1))):
                scores = np.zeros(last - first)
                if model:
                    g = np.bincount(pairs // (2 * BUCKETS), model.weights[pairs % (2 * BUCKETS)], last - first) + model.bias
                    scores = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
                yield pa.record_batch([batch.column(0).slice(first, last - first), pa.array(scores)], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(score, f"`{id_col}` {kind}, score double")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them, held out by a hash of their id, take no part in the fit.

    The labels name clean documents too, so the share of toxic text is read off
    them: few labels tell it better than the texts do.
    """
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labelled = labels.where(~held_out & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = labelled.agg(F.avg("toxic")).first()[0]
    model = train_toxicity(docs, labels, ~held_out, share if share != 1 else None)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
