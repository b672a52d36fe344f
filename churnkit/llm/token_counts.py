"""Token counts by greedy longest match, from an automaton over the vocabulary.

The automaton is a trie with failure links.  Where a word leaves the trie, the
link leads on to the state that follows after the longest pieces are split off,
and a stored count tells how many those are.  So each character is read once
and no piece is ever built.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.storage import read_table
from churnkit.llm.token_files import tokenizer_definition
from churnkit.llm.words import WHITE_SPACE, chunks, texts_of, word_table

#: After LONG steps, words advance together only if there are more than TOGETHER: a step for all costs as much as a hundred for one.
LONG, TOGETHER = 2000, 100
END = 256
_SYMBOLS = END + 1
_FOLD = word_table(WHITE_SPACE)


class PieceAutomaton(NamedTuple):
    """``keys``, sorted, hold state and symbol of each transition to ``targets``; ``link`` is -1 where no split exists."""
    keys: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    popped: np.ndarray


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, others follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def word_pieces(definition: str, suffix: str = "</w>") -> list[tuple[int, ...]]:
    """The pieces of a byte-level vocabulary whose word-final pieces end with ``suffix``, as byte values and END."""
    known, special = byte_characters(), {t["content"] for t in json.loads(definition)["added_tokens"]}
    return [(*(known[c] for c in token.removesuffix(suffix)), *[END] * token.endswith(suffix))
            for token in json.loads(definition)["model"]["vocab"] if token not in special]


def build_automaton(pieces: Iterable[tuple[int, ...]]) -> PieceAutomaton:
    """States are numbered level by level, so a state's link, which is shorter, is known before it is needed."""
    trie: list[dict[int, int]] = [{}]
    whole = [False]
    for piece in pieces:
        at = 0
        for symbol in piece:
            if symbol not in trie[at]:
                trie[at][symbol] = len(trie)
                trie.append({})
                whole.append(False)
            at = trie[at][symbol]
        whole[at] = at > 0
    link, popped = [-1] * len(trie), [0] * len(trie)
    level = [0]
    while level:
        following = []
        for state in level:
            for symbol, child in trie[state].items():
                following.append(child)
                if whole[child]:
                    link[child], popped[child] = 0, 1
                    continue
                back, count = link[state], popped[state]
                while back >= 0 and symbol not in trie[back]:
                    count += popped[back]
                    back = link[back]
                if back >= 0:
                    link[child], popped[child] = trie[back][symbol], count
        level = following
    keys = np.array([s * _SYMBOLS + c for s, own in enumerate(trie) for c in own], np.int64)
    order = np.argsort(keys)
    targets = np.array([t for own in trie for t in own.values()], np.int64)[order]
    return PieceAutomaton(keys[order], targets, np.array(link), np.array(popped))


def _finish(word: bytes, at: int, state: int, count: int, steps: dict[int, int], automaton: tuple[list[int], list[int]]) -> int:
    """The count of one word that has been read up to ``at``."""
    link, popped = automaton
    for symbol in [*word[at:], END][:len(word) + 1 - at]:
        following = steps.get(state * _SYMBOLS + symbol)
        while following is None:
            count += popped[state]
            state = link[state]
            if state < 0:
                return 1
            following = steps.get(state * _SYMBOLS + symbol)
        state = following
    while state > 0:
        count += popped[state]
        state = link[state]
    return count if state == 0 else 1


def piece_counts(words: list[bytes], automaton: PieceAutomaton) -> np.ndarray:
    """Number of greedy longest pieces of each word, which END closes.

    Words advance together until few long ones are left.  A word that the
    vocabulary cannot spell counts as one unknown piece.
    """
    text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    sizes = np.array([len(w) for w in words], np.int64)
    at, stop = np.cumsum(sizes) - sizes, np.cumsum(sizes)
    counts, state, left = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.arange(len(words))
    step = 0
    while len(left) > (TOGETHER if step > LONG else 0):
        step += 1
        here, ended = state[left], at[left] > stop[left]
        symbol = np.where(at[left] < stop[left], text[np.minimum(at[left], len(text) - 1)], END)
        key = here * _SYMBOLS + symbol
        place = np.minimum(np.searchsorted(automaton.keys, key), len(automaton.keys) - 1)
        goes = (automaton.keys[place] == key) & ~ended
        state[left[goes]] = automaton.targets[place[goes]]
        at[left[goes]] += 1
        done = ended & (here == 0)
        back, others = left[~goes & ~done], here[~goes & ~done]
        counts[back] += automaton.popped[others]
        state[back] = automaton.link[others]
        lost = back[state[back] < 0]
        counts[lost] = 1
        state[lost] = -1
        left = left[~done & (state[left] >= 0)]
    if len(left):
        steps, links = dict(zip(automaton.keys.tolist(), automaton.targets.tolist(), strict=True)), (automaton.link.tolist(), automaton.popped.tolist())
        begins = stop - sizes
        for i in left.tolist():
            counts[i] = _finish(words[i], int(at[i] - begins[i]), int(state[i]), int(counts[i]), steps, links)
    return counts


def count_tokens(docs: DataFrame, automaton: PieceAutomaton, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_words`` and ``n_tokens`` of every whole text.

    Words are split at ASCII white space and A-Z is folded; NULL and empty
    texts have none.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for first, last in chunks(texts):
                words: list[bytes] = []
                ends = [0]
                for text in texts[first:last]:
                    words += text.translate(_FOLD).split()
                    ends.append(len(words))
                distinct = list(set(words))
                sizes = dict(zip(distinct, piece_counts(distinct, automaton).tolist(), strict=True))
                total = np.concatenate([[0], np.cumsum(np.fromiter(map(sizes.__getitem__, words), np.int64, len(words)))])
                yield pa.record_batch([batch.column(0).slice(first, last - first), pa.array(np.diff(ends), pa.int64()), pa.array(np.diff(total[ends]), pa.int64())],
                                      [id_col, "n_words", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(count, f"`{id_col}` {kind}, n_words long, n_tokens long")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"), build_automaton(word_pieces(tokenizer_definition("word_bpe_49k.json"))))
