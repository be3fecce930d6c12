"""Hashes of words and of word shingles for many texts at once."""

from __future__ import annotations

import numpy as np

from cohortkit.llm.common import mix64

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTER = mix64(np.arange(1, 257, dtype=np.uint64))
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1]

_powers = {BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** k`` modulo 2 ** 64 for k below ``n``, kept between calls."""
    have = _powers[base]
    while len(have) < n:
        step = np.uint64(pow(base, len(have), 1 << 64))
        have = np.concatenate([have, have * step])
    _powers[base] = have
    return have[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` reads the polynomial hash of any span."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of spans; equal contents have equal hashes wherever they stand."""
    return mix64((sums[stops] - sums[starts]) * powers(_INVERSE, len(sums))[starts] + (stops - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, A-Z lower-cased, and the number of words before each text."""
    inside = np.append(~SPACE[data], False)
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    fresh[edges] = inside[edges]
    starts = np.flatnonzero(fresh)
    over = ~inside[1:]
    over[edges[edges > 0] - 1] = True
    stops = np.flatnonzero(over & inside[:-1]) + 1
    return span_hashes(prefix_sums(_LETTER[data]), starts, stops), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    A text of fewer words has one shingle, all of them; one without words has none.
    """
    hashes, first = word_hashes(data, offsets)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        runs[:len(hashes) - k] += mix64(hashes[k:] + np.uint64(k)) * powers(BASE, words + 1)[k + 1]
    runs = mix64(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            found = np.sort(runs[a:b - words + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            out.append(mix64(np.array([hash_short(hashes[a:b])], np.uint64)))
        else:
            out.append(runs[:0])
    return out


def hash_short(hashes: np.ndarray) -> int:
    """A text of too few words, told apart from any longer one by its length."""
    value = len(hashes)
    for x in hashes.tolist():
        value = (value * BASE + x) & 0xFFFFFFFFFFFFFFFF
    return value
