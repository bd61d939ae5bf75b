"""Range asymmetric numeral systems (rANS) for token ids, over numpy.

Many coder states run side by side: symbol ``i`` of a block belongs to lane ``i mod
lanes``, and one numpy step codes one symbol of every lane. A block holds its
lanes' last states and a stream of 32-bit words, so it decodes without any other
block, given the frequency table it was coded with.
"""

from __future__ import annotations

import numpy as np

#: Frequencies of a table sum to this power of two.
SCALE_BITS = 18
#: States stay in [2**31, 2**63); 32-bit words leave and enter them.
LOW = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)
MAX_LANES = 4096
#: Symbols that each lane has at least, so that states stay a small part of a block.
LANE_SYMBOLS = 256


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale symbol counts to sum to ``2**SCALE_BITS``, with at least 1 for each symbol that occurs."""
    total, goal = int(counts.sum()), 1 << SCALE_BITS
    used = np.flatnonzero(counts)
    if not total:
        return np.zeros(len(counts), np.uint64)
    if len(used) > goal:
        raise ValueError(f"more than {goal} different symbols in one table")
    share = counts[used].astype(np.float64) * (goal - len(used)) / total
    scaled = 1 + np.floor(share).astype(np.int64)
    short = goal - int(scaled.sum())
    scaled[np.argsort(np.floor(share) - share, kind="stable")[:short]] += 1
    out = np.zeros(len(counts), np.uint64)
    out[used] = scaled
    return out


def starts(freq: np.ndarray) -> np.ndarray:
    """Where each symbol's range of slots begins."""
    return np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)


def encode(symbols: np.ndarray, freq: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lanes' last states and the words of one block."""
    lanes = min(MAX_LANES, -(-len(symbols) // LANE_SYMBOLS))
    state, words = np.full(lanes, LOW, np.uint64), []
    limit = np.uint64(63 - SCALE_BITS)
    for first in range((len(symbols) - 1) // lanes * lanes, -1, -lanes) if lanes else ():
        part = symbols[first : first + lanes]
        x, f = state[: len(part)], freq[part]
        full = x >= f << limit
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> WORD_BITS, x)
        whole = x // f
        state[: len(part)] = (whole << SCALE) + (x - whole * f) + start[part]
    return state, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)


def decode(
    count: int, state: np.ndarray, words: np.ndarray, freq: np.ndarray, start: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """The ``count`` symbols of a block; ``slots`` names the symbol of each slot."""
    lanes, state, at = len(state), state.copy(), 0
    out, mask = np.empty(count, np.uint32), np.uint64((1 << SCALE_BITS) - 1)
    for first in range(0, count, lanes) if lanes else ():
        x = state[: min(lanes, count - first)]
        slot = x & mask
        part = slots[slot]
        x = freq[part] * (x >> SCALE) + slot - start[part]
        low = np.flatnonzero(x < LOW)
        if at + len(low) > len(words):
            raise ValueError("a block of token ids is damaged: it ends early")
        x[low] = x[low] << WORD_BITS | words[at : at + len(low)]
        at += len(low)
        state[: len(x)] = x
        out[first : first + lanes] = part
    return out


def slot_symbols(freq: np.ndarray) -> np.ndarray:
    """The symbol of each slot."""
    return np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
