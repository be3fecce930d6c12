"""Token ids of whole texts, encoded once for each distinct word of a task."""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

# Distinct words that one Python worker keeps with their ids (about 200 bytes
# each).  The table is emptied when full, so results never depend on it.
WORD_CACHE = 300_000

# Latin-1 letters, perhaps with a run of ASCII punctuation behind them.
# Normalising such a word only lower-cases it, and splitting cuts it there.
# Quotes and the brackets of special tokens are left to the whole tokenizer.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=?@\[-`{}~]*)")


def byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write bytes without a printable character as the characters from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + k for k, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that lower-cases and always splits at white space.

    The ids of such a text are those of its space-separated words in a row,
    so each distinct word is encoded once: plain words by the vocabulary's
    merge model alone, all others by the whole tokenizer.  ``encode`` gives
    the ids as little-endian unsigned 32-bit integers in bytes.
    """

    def __init__(self, path: str, cache: int = WORD_CACHE):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.cache = cache
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out = []
        for text in texts:
            words = (text or "").replace("\n", " ").split(" ")
            new = set(words).difference(self.known)
            if new:
                if len(self.known) + len(new) > self.cache:
                    self.known = {"": b""}
                    new = set(words) - {""}
                self.known.update((word, self.word(word)) for word in new)
            out.append(b"".join(map(self.known.__getitem__, words)))
        return out

    def word(self, word: str) -> bytes:
        found = PLAIN.fullmatch(word)
        if not found:
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        stem = found[1].lower()
        if stem != word:
            if stem not in self.known:
                self.known[stem] = self.word(stem)
            return self.known[stem] + self.word_end(found[2]) if found[2] else self.known[stem]
        if not stem.isascii():
            stem = stem.encode().decode("latin-1").translate(self.letters)
        return b"".join([token.id.to_bytes(4, "little") for token in self.merge(stem)])

    def word_end(self, mark: str) -> bytes:
        if mark not in self.known:
            self.known[mark] = np.array(self.tokenizer.encode(mark, add_special_tokens=False).ids, "<u4").tobytes()
        return self.known[mark]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
