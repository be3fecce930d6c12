"""CRC-32C of many byte strings at once, as record files of training data carry it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

POLYNOMIAL = np.uint32(0x82F63B78)
MASK_ADD = np.uint32(0xA282EAD8)
BLOCK = 256


def _zero_bytes(state: np.ndarray, n: int) -> np.ndarray:
    """The checksum states after ``n`` more zero bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (POLYNOMIAL * (table & np.uint32(1)))
    for _ in range(n):
        state = table[state & np.uint32(255)] ^ (state >> np.uint32(8))
    return state


def _advance(n: int) -> Callable[[np.ndarray], np.ndarray]:
    """Advancing a state is linear, so two tables of its halves serve all states."""
    half = np.arange(1 << 16, dtype=np.uint32)
    low, high = _zero_bytes(half, n), _zero_bytes(half << np.uint32(16), n)
    return lambda state: low[state & np.uint32(0xFFFF)] ^ high[state >> np.uint32(16)]


def _seed() -> int:
    """The four bytes that take an empty state to the initial one, all bits set."""
    state = 0xFFFFFFFF
    for _ in range(32):
        state = ((state ^ int(POLYNOMIAL)) << 1 | 1) & 0xFFFFFFFF if state >> 31 else state << 1
    return state


SEED = np.frombuffer(_seed().to_bytes(4, "little"), np.uint8)
_by_word, _by_block = _advance(4), _advance(BLOCK)


def crc32c(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Checksums of the strings ``data[offsets[i]:offsets[i + 1]]``.

    Each string is set right-aligned into blocks behind the seed (leading
    zeros do not change an empty state).  All blocks are summed in parallel;
    then the blocks of a string are joined in order.
    """
    sizes = np.diff(offsets)
    if not len(sizes):
        return np.zeros(0, np.uint32)
    blocks = (sizes + 4 + BLOCK - 1) // BLOCK
    ends = np.cumsum(blocks) * BLOCK
    padded = np.zeros(ends[-1], np.uint8)
    for start, stop, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), ends.tolist()):
        first = end - (stop - start)
        padded[first:end] = data[start:stop]
        padded[first - 4:first] = SEED
    state = np.zeros(len(padded) // BLOCK, np.uint32)
    for word in np.ascontiguousarray(padded.view("<u4").reshape(-1, BLOCK // 4).T):
        state = _by_word(state ^ word)
    longest_first = np.argsort(-blocks, kind="stable")
    place, left = (ends // BLOCK - blocks)[longest_first], blocks[longest_first]
    joined = state[place]
    for k in range(1, int(left[0])):
        n = int(np.searchsorted(-left, -k, "left"))
        joined[:n] = _by_block(joined[:n]) ^ state[place[:n] + k]
    out = np.empty_like(joined)
    out[longest_first] = ~joined
    return out


def masked(crc: np.ndarray) -> np.ndarray:
    """Rotated and shifted, so that a checksum of data that holds checksums stays sound."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + MASK_ADD
