"""Quality filter: a linear-chain conditional random field labels each line as content or boilerplate.

Counting rules reject texts that are too short or mostly repeat themselves.
For the others, Viterbi decoding finds the likeliest label sequence of the
lines, and the share of words on content lines decides whether the document is
kept.  The field is trained on a bounded sample of documents with a quality
label.  Lines of bad documents and of what surrounds texts on web pages are set
around and into good documents, so the field learns where labels change.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.storage import read_table
from churnkit.llm.words import WHITE_SPACE, chunks, mix, shingle_hashes, texts_of, word_hashes

#: Labelled documents that the field is trained on, and the lines of the longest one used.
TRAINING_DOCS = 2000
TRAINING_LINES = 64
ROUNDS = 150
#: Least share of words on content lines, and least number of words, in a kept document.
CONTENT_SHARE = 0.5
LEAST_WORDS = 50

#: Lines that surround texts on web pages.
SURROUNDINGS = (
    "Home | News | Sport | Contact", "Home > Articles > Archive", "Skip to main content", "Menu", "Log in or sign up", "Share on Facebook | Share on Twitter",
    "Read more", "Related articles", "Previous | Next", "Subscribe to our newsletter", "We use cookies to improve your experience. Accept all cookies",
    "Posted by admin on 12/03/2021", "3 comments", "Leave a comment", "Back to top", "Privacy policy | Terms of use | Imprint",
    "Copyright 2021 Example Ltd. All rights reserved.", "Startseite | Kontakt | Impressum | Datenschutz", "Alle Rechte vorbehalten.", "Mehr lesen",
    "Accueil | Contact | Mentions légales", "Tous droits réservés.", "Inicio | Contacto | Aviso legal", "Todos los derechos reservados.",
)
#: Phrases that tell such lines, in lower case.
TELLING = (
    "cookies", "copyright", "rights reserved", "rechte vorbehalten", "droits réservés", "derechos reservados", "privacy", "datenschutz", "impressum",
    "imprint", "mentions légales", "aviso legal", "terms of", "newsletter", "subscribe", "log in", "sign in", "sign up", "share on", "read more",
    "mehr lesen", "related articles", "leave a comment", "back to top", "main content",
)

_PHRASES = [phrase.encode() for phrase in TELLING]
_SPACES = bytes(0x20 if b in WHITE_SPACE else b for b in range(256))
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_CLASSES = [bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0xC0, 0x100)), bytes(range(ord("A"), ord("Z") + 1)),
            b"0123456789", _SYMBOLS, b"!?", b".,;:"]
_FEATURES = len(_CLASSES) + 8


class ChainModel(NamedTuple):
    """Weights of line features per label, of label pairs in sequence, and of the first label."""
    features: np.ndarray
    follows: np.ndarray
    first: np.ndarray


class Counts(NamedTuple):
    base: np.ndarray
    lines: np.ndarray
    numbers: np.ndarray
    line_words: np.ndarray
    bounds: np.ndarray


def _tells(text: bytes) -> bool:
    folded = text.lower()
    return any(phrase in folded for phrase in _PHRASES)


def _counts(texts: list[bytes]) -> Counts:
    """Per text the base counts; per line with a word its features, its number in the text and its number of words."""
    words, begins = word_hashes(texts, _SPACES)
    n_words = np.diff(begins)
    windows, starts = shingle_hashes(words, begins, 3)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    _, which, times = np.unique(windows ^ mix(owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    at = np.arange(len(windows)) - starts[owner] + begins[owner]
    at = at[(times[which] > 1) & (n_words[owner] >= 3)]
    repeated = np.zeros(len(words) + 1, np.int64)
    for k in range(3):
        repeated[at + k] = 1
    repeated = np.concatenate([[0], np.cumsum(repeated)])

    base, lines, numbers, copies, telling, bounds = [], [], [], [], [], [0]
    for i, text in enumerate(texts):
        split = text.split(b"\n")
        places = [k for k, line in enumerate(split) if line.strip()]
        own = [split[k] for k in places]
        seen: set[bytes] = set()
        for line in own:
            copies.append(line in seen)
            seen.add(line)
        lines += own
        numbers += places
        telling += map(_tells, own) if _tells(text) else [False] * len(own)
        bounds.append(len(lines))
        base.append((n_words[i], len(text.translate(None, WHITE_SPACE + _CONTINUATION)),
                     len(text) - len(text.translate(None, _SYMBOLS)), len(own) - len(seen),
                     repeated[begins[i + 1]] - repeated[begins[i]]))
    if not lines:
        return Counts(np.array(base, np.int64).reshape(-1, 5), np.empty((0, _FEATURES)), *np.empty((2, 0), np.int64), np.array(bounds))

    size = np.array([len(line) for line in lines])
    parts = [np.array([len(line) - len(line.translate(None, kind)) for line in lines]) for kind in _CLASSES]
    line_words = np.array([len(line.split()) for line in lines])
    ends = np.cumsum(line_words)
    again = (repeated[ends] - repeated[ends - line_words]) / np.maximum(line_words, 1)
    letters = np.maximum(parts[0] + parts[1], 1)
    features = np.stack([np.ones(len(lines)), parts[0] / size, parts[1] / letters, *(p / size for p in parts[2:]), again,
                         np.array(copies, float), np.minimum(size / np.maximum(line_words, 1), 20) / 20,
                         line_words < 4, np.log1p(line_words) / 10, telling], axis=1)
    return Counts(np.array(base, np.int64), np.hstack([features, features[:, 4:6].max(axis=1, keepdims=True) > 0.05]),
                  np.array(numbers), line_words, np.array(bounds))


def viterbi(scores: np.ndarray, bounds: np.ndarray, model: ChainModel) -> np.ndarray:
    """The best label sequence of each run of lines; all runs advance together."""
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    begins, length = bounds[:-1][order], length[order]
    came = np.zeros(scores.shape, np.int8)
    labels = np.zeros(len(scores), np.int8)
    best = model.first + np.zeros((len(begins), 2))
    active = []
    for t in range(int(length[0]) if len(length) else 0):
        n = int(np.searchsorted(-length, -t, side="left"))
        active.append(n)
        if t:
            step = best[:n, :, None] + model.follows
            came[begins[:n] + t] = step.argmax(axis=1)
            best[:n] = step.max(axis=1)
        best[:n] += scores[begins[:n] + t]
    last = best.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        labels[begins[:n] + t] = last[:n]
        last[:n] = came[begins[:n] + t, last[:n]]
    return labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = ROUNDS) -> ChainModel:
    """Maximum likelihood by gradient ascent from line features and labels; expected counts come from forward and backward messages."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    x, length = np.concatenate([sequences[i] for i in order]), np.array([len(sequences[i]) for i in order])
    begins, truth = np.cumsum(length) - length, np.eye(2)[np.concatenate([labels[i] for i in order])]
    # The lines at each position: the longest sequences come first, so those that go on are a prefix.
    at = [begins[:int(np.searchsorted(-length, -t, side="left"))] + t for t in range(length[0])]
    later = np.concatenate([np.empty(0, int), *at[1:]])
    weights = [np.zeros((x.shape[1], 2)), np.zeros((2, 2)), np.zeros(2)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    seen = [x.T @ truth, truth[later - 1].T @ truth[later], truth[begins].sum(axis=0)]
    for r in range(1, rounds + 1):
        features, follows, first = weights
        scores = x @ features
        ahead, back = scores.copy(), np.zeros_like(scores)
        ahead[begins] += first
        for here in at[1:]:
            ahead[here] += _log_sum(ahead[here - 1][:, :, None] + follows, 1)
        for here in reversed(at[1:]):
            back[here - 1] = _log_sum(follows + (scores[here] + back[here])[:, None], 2)
        total = np.repeat(_log_sum(ahead[begins] + back[begins], 1), length)[:, None]
        node = np.exp(ahead + back - total)
        edge = np.exp(ahead[later - 1][:, :, None] + follows + (scores + back - total)[later][:, None])
        for w, s, e, (m, v) in zip(weights, seen, [x.T @ node, edge.sum(axis=0), node[begins].sum(axis=0)], moments, strict=True):
            g = (s - e) / len(sequences) - 0.001 * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += 0.1 * (m / (1 - 0.9 ** r)) / (np.sqrt(v / (1 - 0.99 ** r)) + 1e-8)
    return ChainModel(*weights)


def training_sequences(good: list[np.ndarray], bad: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Line features and labels of documents in which content and boilerplate take turns.

    In turn, a good document stays as it is, gets surroundings, gets lines of a
    bad document, or both.  Bad documents also stand alone.
    """
    around = _counts(["\n".join(SURROUNDINGS).encode()]).lines
    sequences, labels = list(bad), [np.zeros(len(b), int) for b in bad]
    for i, own in enumerate(good):
        above, below = (np.roll(around, -k * i, axis=0)[:1 + i // k % 4] if i % 2 else around[:0] for k in (5, 7))
        other, cut = bad[i % len(bad)], i % (len(own) + 1)
        inside = other[:1 + i % 5] if i % 4 > 1 else other[:0]
        sequences.append(np.concatenate([above, own[:cut], inside, own[cut:], below]))
        labels.append(np.repeat([0, 1, 0, 1, 0], [len(above), cut, len(inside), len(own) - cut, len(below)]))
    return sequences, labels


def _line_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = texts_of(batch.column(1))
        for first, last in chunks(texts):
            found = _counts(texts[first:last])
            rows = [found.lines[a:b].ravel() if 0 < b - a <= TRAINING_LINES else None
                    for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
            yield pa.record_batch([batch.column(0).slice(first, last - first), pa.array(rows, pa.list_(pa.float64()))], ["label", "lines"])


def train_line_model(docs: DataFrame, labels: DataFrame) -> ChainModel | None:
    """The field fitted on up to TRAINING_DOCS documents with a ``quality`` label of 0 or 1.

    The sample is the documents whose ids hash lowest, so it is the same in
    every run.  None without documents of both labels.
    """
    chosen = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS))
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("label", "text").mapInArrow(_line_features, "label int, lines array<double>")
            .where("lines is not null").orderBy("label", F.hash("lines")).toPandas())
    if rows["label"].nunique() < 2:
        return None
    bad, good = ([np.asarray(x).reshape(-1, _FEATURES) for x in rows["lines"][rows["label"] == label]] for label in (0, 1))
    return train(*training_sequences(good, bad))


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _labels(found: Counts, model: ChainModel | None) -> np.ndarray:
    return viterbi(found.lines @ model.features, found.bounds, model) if model else np.ones(len(found.lines), np.int8)


def _content_share(found: Counts, good: np.ndarray) -> np.ndarray:
    content = np.concatenate([[0], np.cumsum(good * found.line_words)])[found.bounds]
    return np.diff(content) / np.maximum(found.base[:, 0], 1)


def _failed(found: Counts) -> np.ndarray:
    return (found.base[:, 0] < LEAST_WORDS) | (100 * found.base[:, 4] > 50 * found.base[:, 0])


def judge_lines(docs: DataFrame, model: ChainModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's counts, ``content_share``, ``base_failed``, ``kept`` and ``boilerplate``.

    Words are runs of characters other than ASCII white space.  A text fails
    with fewer than LEAST_WORDS words, or if over half of its words lie in three-word
    runs that occur again in it; NULL and empty texts have no words and fail.
    Otherwise it is kept if at least CONTENT_SHARE of its words lie on lines
    that the field marks as content; without a model, all lines are content.
    ``boilerplate`` lists the other lines by their number in the text, from 0.
    Ids may repeat or be NULL: every row is judged.
    """
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for first, last in chunks(texts):
                found = _counts(texts[first:last])
                good = _labels(found, model)
                share, failed = _content_share(found, good), _failed(found)
                marked = np.concatenate([[0], np.cumsum(good == 0)])[found.bounds]
                yield pa.record_batch([batch.column(0).slice(first, last - first), *(pa.array(c) for c in found.base.T),
                                       pa.array(share), pa.array(failed), pa.array(~failed & (share >= CONTENT_SHARE)),
                                       pa.ListArray.from_arrays(pa.array(marked, pa.int32()), pa.array(found.numbers[good == 0], pa.int32()))],
                                      [id_col, *_COUNTS, "content_share", "base_failed", "kept", "boilerplate"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        judge, f"`{id_col}` {kind}, " + ", ".join(f"{c} long" for c in _COUNTS) + ", content_share double, base_failed boolean, kept boolean, boilerplate array<int>")


def keep_content(docs: DataFrame, model: ChainModel | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_lines`` keeps, with all their columns, in one scan."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(place))
            for first, last in chunks(texts):
                found = _counts(texts[first:last])
                good = ~_failed(found) & (_content_share(found, _labels(found, model)) >= CONTENT_SHARE)
                yield batch.slice(first, last - first).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, with a field trained on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return judge_lines(docs, train_line_model(docs, read_table(spark, tables_dir, "labels"))).select(
        "doc_id", *_COUNTS, "base_failed", "kept", "content_share")
