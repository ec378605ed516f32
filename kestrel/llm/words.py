"""Words of text as 64-bit hashes, computed on whole Arrow buffers.

A word is a run of bytes other than the ASCII white space characters, with A-Z
lower-cased.  Its hash is a polynomial in a fixed odd base with a random
64-bit value for each letter, so it is the same in every task and run.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from kestrel.llm.columns import text_runs

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
_letters = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_letters[ord("A"):ord("Z") + 1] = _letters[ord("a"):ord("z") + 1]
LETTER = np.where(BLANK, np.uint64(0), _letters)
BASE = 0x9E3779B97F4A7C15
RUN_BYTES = 1 << 20


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of all rows, each word's first byte in ``data``, and the rows' offsets into the words."""
    found, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    first = 0
    for last in _cuts(data, offsets):
        part = data[first:last]
        fresh = np.empty(len(part), bool)
        blank = BLANK[part]
        fresh[:1] = True
        fresh[1:] = blank[:-1]
        a, b = np.searchsorted(offsets, [first, last])
        fresh[offsets[a:b] - first] = True
        starts = np.flatnonzero(fresh & ~blank)
        if len(starts):
            power, inverse = powers(max(2 * RUN_BYTES, 1 << int(len(part)).bit_length()))
            found.append(mix(np.add.reduceat(LETTER[part] * power[:len(part)], starts) * inverse[starts]))
            at.append(starts + first)
        first = last
    places = np.concatenate(at)
    return np.concatenate(found), places, np.searchsorted(places, offsets)


def _cuts(data: np.ndarray, offsets: np.ndarray):
    """Ends of stretches of about ``RUN_BYTES`` that split no word."""
    first = 0
    while first < len(data):
        last = first + RUN_BYTES
        while last < len(data):
            stop = int(offsets[np.searchsorted(offsets, last)])
            blanks = np.flatnonzero(BLANK[data[last:min(stop, last + 4096)]])
            if len(blanks) or stop <= last + 4096:
                last = last + int(blanks[0]) if len(blanks) else stop
                break
            last += 4096
        first = min(last, len(data))
        yield first


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; of the whole text if it has fewer."""
    size = min(size, len(words))
    if not size:
        return words
    salt = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for j in range(size):
        total += words[j:len(words) - size + 1 + j] * salt[j]
    return mix(total + np.uint64(size))


__all__ = ["BLANK", "powers", "word_hashes", "shingles", "mix", "text_runs"]
