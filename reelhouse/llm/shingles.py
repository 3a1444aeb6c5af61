"""Word shingles of whole batches of texts as arrays of hashes.

Words are runs of ASCII letters and digits and of any characters beyond ASCII, in lower case. A
text of fewer words than a shingle has one shingle of all its words; a text without words has none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5

_IN_WORD = np.zeros(256, bool)
_IN_WORD[128:] = True
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: list[str], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``texts``, repeated ones included, and the place of each one's text."""
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    joined = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    inside = _IN_WORD[joined]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a difference of running sums, divided by the power of the base at its start.
    room = 1 << max(16, len(joined).bit_length())
    sums = np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, room)[:len(joined)])
    words = _mixed((sums[ends - 1] - sums[starts - 1]) * _powers(_INVERSE, room)[starts])
    limits = np.cumsum([1 + len(e) for e in encoded])
    owner = np.searchsorted(limits, starts, side="right")
    counts = np.bincount(owner, minlength=len(texts))
    hashes, owners = [], []
    for size in range(1, width + 1):
        n = len(words) - size + 1
        if n <= 0:
            break
        first = owner[:n]
        whole = first == owner[size - 1:]
        whole &= counts[first] >= width if size == width else counts[first] == size
        at = np.flatnonzero(whole)
        if len(at):
            value = np.full(len(at), size, np.uint64)
            for k in range(size):
                value = value * np.uint64(_BASE) + words[at + k]
            hashes.append(_mixed(value))
            owners.append(first[at])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return hashes[order], owners[order]
