"""Hashes of all words of a batch of texts at once, for operators on words and shingles.

Texts are UTF-8 bytes.  A word table maps every byte that separates words to a
space and A-Z to a-z; bytes above 127 always belong to words, so no character
is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])
PUNCTUATION = bytes(b for b in range(0x80) if not chr(b).isalnum())

#: Bytes hashed together; bounds the memory of long texts.
SLICE = 1 << 20
CHUNK = 4 << 20

_BASE = 0x9E3779B97F4A7C15


def word_table(separators: bytes) -> bytes:
    """Byte translation that folds A-Z and turns ``separators`` into spaces."""
    table = bytearray(range(256))
    table[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)
    for b in separators:
        table[b] = 0x20
    return bytes(table)


def texts_of(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8, NULL as an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def chunks(texts: list[bytes], most: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``most`` bytes; a longer text stands alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, SLICE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SLICE)


def _hash_slice(folded: bytes, prefix: int | None) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(folded, np.uint8)
    up, down = _UP, _DOWN
    if len(raw) > len(up):
        up, down = _powers(_BASE, len(raw)), _powers(pow(_BASE, -1, 1 << 64), len(raw))
    edges = np.flatnonzero(np.diff((raw != 0x20).view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:len(raw)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: list[bytes], table: bytes, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of ``texts``, and the position where each text's words begin.

    The second array has one more entry than there are texts.  With ``prefix``,
    only the first bytes of each word count.
    """
    joined = b" ".join(texts).translate(table)
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(joined):
        end = joined.find(b" ", at + SLICE - 1)
        end = len(joined) if end < 0 or len(joined) - at <= SLICE else end
        s, h = _hash_slice(joined[at:end], prefix)
        starts.append(s + at)
        hashes.append(h)
        at = end
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words, and where each text's runs begin.

    A text with fewer words, but not none, has its whole word sequence as one run.
    """
    counts = np.diff(bounds)
    end = np.repeat(bounds[1:], counts)
    at = np.arange(len(words))
    out = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        inside = at + k < end
        out = mix(out * np.uint64(_BASE) + np.where(inside, padded[k:k + len(words)], np.uint64(0)))
    first = np.zeros(len(words), bool)
    first[bounds[:-1][counts > 0]] = True
    keep = (at + size <= end) | first
    kept = np.concatenate([[0], np.cumsum(keep)])
    return out[keep], kept[bounds]
