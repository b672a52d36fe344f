"""Main text of web pages by inference over the tree of elements.

Every element is either content or not.  What it looks like speaks for one or
the other, and so does its parent: an element mostly is what its parent is.
One pass of messages up the tree and one down give each element's probability
of being content, exactly.  The weights are learnt from labelled pages.

Tags and names settle most pages.  Where they show no box with content in it, a
second set of weights also takes into account how much text an element holds, whether
it reads like sentences and how much of it is links.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.labelled_pages import labelled_pages, unnamed_pages
from churnkit.llm.storage import read_table

ROUNDS = 200
PAGES = 200

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_SILENT = frozenset("head script style template noscript title svg iframe object textarea select".split())
#: What can stand in a head; anything else ends one that is still open.
_IN_HEAD = frozenset("html head base basefont bgsound link meta title script style template noscript noframes".split())
#: An opening tag ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = frozenset("ul ol dl table tbody thead div article section main aside nav header footer form body blockquote".split())
_NAME = re.compile("[a-z]+")
#: Begins the features that depend on an element's text.
_OF_TEXT = "text: "
_SENTENCE = re.compile(r"[.!?…。！？][\"'”»)]*(\s|$)")


class Tree(NamedTuple):
    """Elements in page order; ``pieces`` are runs of text with their element and block."""
    parent: list[int]
    features: list[tuple[str, ...]]
    inline: list[bool]
    truth: list[int]
    pieces: list[tuple[int, int, str]]


class _Builder(HTMLParser):
    """``labelled``: ``data-content`` holds the labels of a training page; elsewhere it is an attribute like any other."""

    def __init__(self, labelled: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.labelled = labelled
        self.tree = Tree([-1], [("page",)], [False], [-1], [])
        self.open, self.silent, self.block = [("", 0)], 0, 0

    def close_down_to(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.silent -= tag in _SILENT
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = tag in _INLINE
        if tag == "body":
            self.close_down_to(1)
        elif self.open[-1][0] == "head" and tag not in _IN_HEAD:
            self.close_down_to(len(self.open) - 1)
        if not inline:
            self.block += 1
            ends = _ENDS.get(tag, set()) | {"p"}
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in ends:
                    self.close_down_to(depth)
                elif self.open[depth][0] in _HOLDS:
                    break
        if tag in _VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in _NAME.findall(v.lower())]
        known = dict(attrs).get("data-content") if self.labelled else None
        tree, parent = self.tree, self.open[-1][1]
        tree.parent.append(parent)
        tree.features.append((f"<{tag}>", f"{self.open[-1][0]} {tag}", *names))
        tree.inline.append(inline)
        tree.truth.append(int(known) if known else tree.truth[parent])
        self.open.append((tag, len(tree.parent) - 1))
        self.silent += tag in _SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag in ("svg", "path"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        inline = tag in _INLINE
        self.block += not inline
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self.close_down_to(depth)
                break
            if inline and self.open[depth][0] not in _INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.close_down_to(len(self.open) - 1)
        if not self.silent:
            self.tree.pieces.append((self.open[-1][1], self.block, data))


    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...`` is a comment up to the next ``>`` or the end, whatever it says."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)


def _text_features(tree: Tree) -> None:
    """Add to each block element what its own text is like, inline elements included."""
    texts: dict[int, list[str]] = {}
    linked: dict[int, int] = {}
    for element, _, text in tree.pieces:
        in_link = False
        while tree.inline[element]:
            in_link |= tree.features[element][0] == "<a>"
            element = tree.parent[element]
        texts.setdefault(element, []).append(text)
        linked[element] = linked.get(element, 0) + in_link * len(text.strip())
    for element, parts in texts.items():
        text = " ".join("".join(parts).split())
        if text:
            named = "named" if len(tree.features[element]) > 2 else "plain"
            tree.features[element] += (f"{_OF_TEXT}length {(len(text) > 25) + (len(text) > 150)}", f"{_OF_TEXT}{'links' if 2 * linked[element] > len(text) else 'words'}",
                                       f"{_OF_TEXT}{named} {'sentence' if len(text) > 25 and _SENTENCE.search(text) else 'phrase'}")


def parse(html: str, labelled: bool = False) -> Tree:
    builder = _Builder(labelled)
    builder.feed(html)
    builder.close()
    _text_features(builder.tree)
    return builder.tree


class TreeModel(NamedTuple):
    """Evidence of each feature for content, and log potentials of (parent, child) labels for block and inline elements."""
    names: dict[str, int]
    evidence: np.ndarray
    pairs: np.ndarray


class Forest(NamedTuple):
    """Trees of several pages side by side; ``levels`` holds the elements of each depth below the roots."""
    parent: np.ndarray
    inline: np.ndarray
    owner: np.ndarray
    feature: np.ndarray
    levels: list[np.ndarray]


def _forest(trees: list[Tree], names: dict[str, int]) -> Forest:
    offsets = np.cumsum([0, *(len(t.parent) for t in trees)])
    parent = np.concatenate([np.where(np.array(t.parent) < 0, -1, np.array(t.parent) + o) for t, o in zip(trees, offsets, strict=False)])
    pairs = [(i, names[f]) for i, own in enumerate(f for t in trees for f in t.features) for f in own if f in names]
    owner, feature = np.array(pairs, np.int64).reshape(-1, 2).T
    levels, level = [], np.flatnonzero(parent < 0)
    order = np.argsort(parent, kind="stable")
    ranked = parent[order]
    while len(level):
        begin, end = np.searchsorted(ranked, level), np.searchsorted(ranked, level, side="right")
        n = end - begin
        level = order[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())]
        levels.append(level)
    return Forest(parent, np.array([i for t in trees for i in t.inline], np.int64), owner, feature, levels[:-1])


def _log_sum(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(x[..., 0], x[..., 1])


def infer(forest: Forest, model: TreeModel) -> tuple[np.ndarray, np.ndarray]:
    """Each element's probabilities of both labels, and those of its pair with its parent (zero for roots)."""
    own = np.zeros((len(forest.parent), 2))
    own[:, 1] = np.bincount(forest.owner, model.evidence[forest.feature], len(own))
    up, down, pair = np.zeros_like(own), np.zeros_like(own), np.zeros((len(own), 2, 2))
    tables = model.pairs[forest.inline]
    for level in reversed(forest.levels):
        up[level] = _log_sum(tables[level] + own[level][:, None])
        np.add.at(own, forest.parent[level], up[level])
    for level in forest.levels:
        above = own[forest.parent[level]] + down[forest.parent[level]] - up[level]
        joint = above[:, :, None] + tables[level]
        down[level] = np.logaddexp(joint[:, 0], joint[:, 1])
        joint = joint + own[level][:, None]
        joint -= joint.max(axis=(1, 2), keepdims=True)
        joint = np.exp(joint)
        pair[level] = joint / joint.sum(axis=(1, 2), keepdims=True)
    belief = own + down
    return np.exp(belief - _log_sum(belief)[:, None]), pair


def train(pages: list[str], rounds: int = ROUNDS, with_text: bool = False) -> TreeModel:
    """Maximum likelihood on pages whose elements carry ``data-content`` 1 or 0, which holds for those inside too."""
    trees = [parse(p, labelled=True) for p in pages]
    truth = np.array([t for tree in trees for t in tree.truth])
    names = {n: i for i, n in enumerate(sorted({f for t in trees for own in t.features for f in own if with_text or not f.startswith(_OF_TEXT)}))}
    forest = _forest(trees, names)
    known = truth[forest.owner] >= 0
    child = np.flatnonzero((forest.parent >= 0) & (truth >= 0) & (truth[forest.parent] >= 0))
    model = TreeModel(names, np.zeros(len(names)), np.zeros((2, 2, 2)))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model[1:]]
    seen = np.zeros_like(model.pairs)
    np.add.at(seen, (forest.inline[child], truth[forest.parent[child]], truth[child]), 1)
    for r in range(1, rounds + 1):
        label, pair = infer(forest, model)
        slopes = [np.bincount(forest.feature[known], (truth[forest.owner] - label[forest.owner, 1])[known], len(names)), seen.copy()]
        np.add.at(slopes[1], forest.inline[child], -pair[child])
        for w, g, (m, v) in zip(model[1:], slopes, moments, strict=True):
            g = g / len(trees) - 0.002 * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += 0.1 * (m / (1 - 0.9 ** r)) / (np.sqrt(v / (1 - 0.99 ** r)) + 1e-8)
    return model


@cache
def default_model() -> TreeModel:
    return train(labelled_pages())


@cache
def text_model() -> TreeModel:
    """For pages on which tags and names show no box of content."""
    return train([*labelled_pages(), *unnamed_pages()], with_text=True)


def _content(trees: list[Tree], model: TreeModel) -> Iterator[tuple[str, bool]]:
    """Each page's content blocks, and whether any box of blocks is content."""
    forest, at = _forest(trees, model.names), 0
    content = infer(forest, model)[0][:, 1] > 0.5
    frame = np.array([own[0] in ("page", "<html>", "<body>") for t in trees for own in t.features])
    boxed = content & content[forest.parent] & ~frame[forest.parent] & (forest.parent >= 0) & (forest.inline == 0)
    for tree in trees:
        blocks: dict[int, list[str]] = {}
        for element, block, text in tree.pieces:
            if content[at + element]:
                blocks.setdefault(block, []).append(text)
        texts = (" ".join("".join(parts).split()) for parts in blocks.values())
        yield "\n\n".join(t for t in texts if t), bool(boxed[at:at + len(tree.parent)].any())
        at += len(tree.parent)


def main_texts(pages: list[str], *models: TreeModel) -> list[str]:
    """The content blocks of each page, in order, joined by an empty line; each model takes the pages on which those before it found no box of content."""
    trees, out = [parse(p) for p in pages], [""] * len(pages)
    left = [i for i, tree in enumerate(trees) if tree.pieces]
    for model in models:
        found = list(_content([trees[i] for i in left], model)) if left else []
        for i, (text, _) in zip(left, found, strict=True):
            out[i] = text or out[i]
        left = [i for i, (_, boxed) in zip(left, found, strict=True) if not boxed]
    return out


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", model: TreeModel | None = None) -> DataFrame:
    """``pages`` with ``text_col``, the main text of the whole html; an old column of that name goes.

    White space inside a block becomes one space.  NULL, empty and wholly
    boilerplate pages give an empty text.
    """
    models = (model,) if model else (default_model(), text_model())
    pages = pages.drop(text_col) if text_col != html_col else pages
    place = pages.columns.index(html_col)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES):
                some = batch.slice(at, PAGES)
                texts = main_texts([h or "" for h in some.column(place).to_pylist()], *models)
                yield pa.record_batch([*(c for i, c in enumerate(some.columns) if i != place), pa.array(texts, pa.string())],
                                      [*(n for n in some.schema.names if n != html_col), text_col])

    kept = [f for f in pages.schema.fields if f.name != html_col]
    return pages.mapInArrow(extract, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{text_col}` string"]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
