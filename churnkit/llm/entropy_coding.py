"""Static range asymmetric numeral system (rANS) for token ids, many interleaved lanes at a time.

All blocks of a segment share one frequency table.  A block is coded on its
own: its tokens go round its lanes, which step together, and at regular steps
it stores the lanes' states and the place in its stream, where decoding can
start.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PRECISION = 20
LANES = 1024
BLOCK = LANES * 512
#: Steps between two places where decoding can start.
CHECKPOINT = 128

_LOW = np.uint64(1 << 31)
_M, _MASK, _WORD = np.uint64(PRECISION), np.uint64((1 << PRECISION) - 1), np.uint64(32)


class Table(NamedTuple):
    """Tokens that occur, ascending, with frequencies that add up to 2**PRECISION."""
    symbols: np.ndarray
    freq: np.ndarray

    @property
    def below(self) -> np.ndarray:
        return (np.cumsum(self.freq) - self.freq).astype(np.uint64)


class Block(NamedTuple):
    n: int
    lanes: int
    words: np.ndarray
    states: np.ndarray
    offsets: np.ndarray


def frequency_table(ids: np.ndarray) -> Table:
    """Frequencies of all tokens of ``ids``; each is at least 1, so every token can be coded."""
    counts = np.zeros(int(ids.max()) + 1 if len(ids) else 0, np.int64)
    for at in range(0, len(ids), BLOCK):
        counts += np.bincount(ids[at:at + BLOCK], minlength=len(counts))
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    freq = counts * ((1 << PRECISION) - len(symbols)) // max(len(ids), 1) + 1
    if len(freq):
        freq[freq.argmax()] += (1 << PRECISION) - freq.sum()
    return Table(symbols.astype(np.uint32), freq.astype(np.uint64))


def encode_block(ids: np.ndarray, table: Table) -> Block:
    n = len(ids)
    lanes = min(LANES, n // 64 + 1)
    place = np.zeros(int(table.symbols[-1]) + 1 if n else 0, np.int64)
    place[table.symbols] = np.arange(len(table.symbols))
    at = place[ids]
    freq, below = table.freq[at], table.below[at]
    limit = freq << np.uint64(63 - PRECISION)
    x = np.full(lanes, _LOW, np.uint64)
    out, states, offsets, written = [], [], [], 0
    steps = -(-n // lanes)
    for t in range(steps - 1, -1, -1):
        here = slice(t * lanes, min(n, (t + 1) * lanes))
        own, f = x[:here.stop - here.start], freq[here]
        full = own >= limit[here]
        out.append(own[full].astype(np.uint32))
        written += len(out[-1])
        own[full] >>= _WORD
        q = own // f
        own[:] = (q << _M) + (own - q * f) + below[here]
        if t % CHECKPOINT == 0:
            states.append(x.copy())
            offsets.append(written)
    return Block(n, lanes, np.concatenate([np.empty(0, np.uint32), *out[::-1]]),
                 np.concatenate([np.empty(0, np.uint64), *states[::-1]]), written - np.array(offsets[::-1], np.int64))


def decode_block(block: Block, table: Table, first: int = 0, lookup: np.ndarray | None = None) -> np.ndarray:
    """The tokens from position ``first`` on, decoded from the last checkpoint before it.

    ``lookup``: the table's entry for each of the 2**PRECISION slots, if known.
    """
    lookup = slots(table) if lookup is None else lookup
    below, lanes = table.below, block.lanes
    mark = first // lanes // CHECKPOINT
    x = block.states[mark * lanes:(mark + 1) * lanes].copy()
    start = mark * CHECKPOINT * lanes
    out = np.empty(max(block.n - start, 0), np.uint32)
    at = int(block.offsets[mark]) if len(block.offsets) else 0
    for begin in range(0, len(out), lanes):
        own = x[:min(lanes, len(out) - begin)]
        slot = own & _MASK
        s = lookup[slot]
        out[begin:begin + lanes] = s
        own[:] = table.freq[s] * (own >> _M) + slot - below[s]
        low = np.flatnonzero(own < _LOW)
        own[low] = (own[low] << _WORD) | block.words[at:at + len(low)]
        at += len(low)
    return table.symbols[out][first - start:]


def slots(table: Table) -> np.ndarray:
    return np.repeat(np.arange(len(table.symbols), dtype=np.uint32), table.freq.astype(np.int64))
