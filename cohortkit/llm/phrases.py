"""Cut texts into phrases at rolling-hash triggers, so that repeated strings are cut alike."""

from __future__ import annotations

import numpy as np

from cohortkit.llm.common import mix64
from cohortkit.llm.shingles import prefix_sums, span_hashes

GRAM = 8
_BYTE = mix64(np.arange(1001, 1257, dtype=np.uint64))


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE[data])


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the 8 bytes from each place on; the last places see zeros behind the data."""
    x = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for k in (1, 2, 4):
        x = x[:-k] | x[k:] << np.uint64(8 * k)
    return mix64(x[:len(data)])


def reach_of(length: int) -> int:
    """How many places a trigger is chosen among: the largest power of two that leaves it inside each string."""
    return 1 << (length - GRAM).bit_length() - 1


def triggers(data: np.ndarray, reach: int) -> np.ndarray:
    """For each place the trigger it belongs to: the first least gram hash within ``reach`` places."""
    n = len(data)
    rows = -(-n // reach) + 1
    bits = np.uint64(max(n, 2).bit_length())
    key = np.full(rows * reach, np.iinfo(np.uint64).max, np.uint64)
    key[:n] = (grams(data) >> bits) << bits | np.arange(n, dtype=np.uint64)
    table = key.reshape(rows, reach)
    ahead = np.minimum.accumulate(table, axis=1).reshape(-1)
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(behind[:n], ahead[reach - 1:n + reach - 1])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share a trigger, for strings of ``length`` bytes within one text.

    Returns for each phrase: text, first start, number of starts, core (hash of
    the bytes that every string with this trigger holds) and whole (hash of all
    bytes that the phrase's strings cover).
    """
    sizes = np.diff(offsets)
    last = np.repeat(offsets[1:] - length, sizes)
    valid = np.arange(len(data)) <= last
    if not valid.any():
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    reach = reach_of(length)
    trigger = triggers(data, reach)
    fresh = valid.copy()
    fresh[1:] &= (trigger[1:] != trigger[:-1]) | ~valid[:-1]
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    fresh[inner] = valid[inner]
    starts = np.flatnonzero(fresh)
    counts = np.diff(np.append(np.searchsorted(np.flatnonzero(valid), starts), valid.sum()))
    sums, at = byte_sums(data), trigger[starts]
    core = span_hashes(sums, at, at + (length - reach + 1))
    whole = span_hashes(sums, starts, starts + counts - 1 + length)
    text = np.searchsorted(offsets, starts, "right") - 1
    return text, starts - offsets[text], counts, core.view(np.int64), whole.view(np.int64)
