"""Token ids of whole texts from a public tokenizer file, with a cache of words."""

from __future__ import annotations

import os
import threading
import time
from array import array
from unicodedata import is_normalized

import numpy as np
import regex

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CACHE_ENTRIES = 700_000
IDLE_SECONDS = 3

# Controls that Python counts as white space and the tokenizer does not, and the
# capital whose lower case depends on its place in a word.
_SPECIAL = ("\x1c", "\x1d", "\x1e", "\x1f", "Σ", "<|")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Words beyond ASCII that fall into letter runs, digits and symbol runs in the same way.
_PLAIN = regex.compile(r"[\p{L}\x21-\x7e]+")
_encoders: dict = {}


def _byte_symbols() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


_SYMBOLS = _byte_symbols()


def default_tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space.

    Such a tokenizer gives a text the ids of its white-space separated words,
    one after another, and a word those of its letter runs, digits and symbol
    runs. Most words recur, so their ids are kept: up to ``CACHE_ENTRIES`` of
    them, beyond which new words are encoded each time. Texts with characters
    for which this does not hold are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.ids = {"": b""}
        self.last_used = time.monotonic()

    def _encode(self, text: str) -> bytes:
        if text.isalpha() and text.islower() and is_normalized("NFC", text):
            symbols = text if text.isascii() else text.encode().decode("latin-1").translate(_SYMBOLS)
            return array("I", [t.id for t in self.tokenize(symbols)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _keep(self, key: str, ids: bytes) -> bytes:
        if len(self.ids) < CACHE_ENTRIES:
            self.ids[key] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if word.isalpha() and word.islower():
            return self._keep(word, self._encode(word))
        if word.isascii() or _PLAIN.fullmatch(word) and is_normalized("NFC", word):
            pieces = _PIECES.findall(word.lower())
        else:
            pieces = [word] if not word.isalpha() else [word.lower()]
        parts = []
        for piece in pieces:
            ids = self.ids.get(piece)
            parts.append(self._keep(piece, self._encode(piece)) if ids is None else ids)
        ids = b"".join(parts)
        return self._keep(word, ids) if len(word) <= 12 else ids

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers; none for a null or empty text."""
        self.last_used = time.monotonic()
        if not text:
            return np.empty(0, np.uint32)
        if any(mark in text for mark in _SPECIAL):
            return np.frombuffer(self._encode(text), np.uint32)
        words = text.replace("\n", " ").split(" ")
        parts = list(map(self.ids.get, words))
        if None in parts:
            parts = [self._word(word) if ids is None else ids for word, ids in zip(words, parts)]
        return np.frombuffer(b"".join(parts), np.uint32)


def _release_when_idle(path: str) -> None:
    while time.monotonic() - _encoders[path].last_used < IDLE_SECONDS:
        time.sleep(IDLE_SECONDS / 4)
    del _encoders[path]


def encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer file and Python process, so that its cache lasts over tasks.

    Spark goes on using the process for other jobs, so the encoder is let go
    once no text has come for ``IDLE_SECONDS``.
    """
    known = _encoders.get(path)
    if known is None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        known = _encoders[path] = WordEncoder(path)
        threading.Thread(target=_release_when_idle, args=(path,), daemon=True).start()
    known.last_used = time.monotonic()
    return known
