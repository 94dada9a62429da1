"""Token ids of whole texts with a given tokenizer file."""

from __future__ import annotations

import string
from array import array
from codecs import charmap_decode
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 800_000  # they take some 300 bytes each
_MARKS = string.punctuation.encode()

# Byte-level models write each byte as a character: printable ones of Latin-1 as themselves, the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = iter(range(256, 512))
_BYTE_CHARS = "".join(chr(b if b in _PRINTABLE else next(_OTHERS)) for b in range(256))


def _plain(text: str) -> bool:
    """Only Latin letters that have one form in lower case: such words are one piece to the model."""
    return text.isalpha() and (text.isascii() or max(text) < "\u0250" and "\u0130" not in text)


class _Words(dict):
    """Token ids of each word as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        stem = word.rstrip(_MARKS)
        text = stem.decode()
        if not _plain(text):
            ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        elif len(stem) < len(word):  # marks after a word are tokens of their own
            ids = self[stem] + self[word[len(stem):]]
        elif (small := text.lower()) != text:
            ids = self[small.encode()]
        else:
            ids = array("I", [t.id for t in self.model.tokenize(charmap_decode(word, "strict", _BYTE_CHARS)[0])]).tobytes()
        self[word] = ids
        return ids


class Encoder:
    """Encodes UTF-8 texts to the ids that the tokenizer gives for them whole, without special tokens.

    Where the tokenizer drops white space and lower-cases, as a probe tells, words are
    encoded one by one and remembered, which is many times faster; other
    tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = _Words(self.tokenizer)
        probe = "Some words, of the\n\tpROBE. D\u00c9J\u00c0 vu, it's the end?! " + " ".join("mark" + m for m in string.punctuation)
        plain = self.tokenizer.encode(probe, add_special_tokens=False).ids
        try:
            self.by_word = plain == np.frombuffer(self._joined(probe.encode()), "<u4").tolist()
        except Exception:  # the model alone may not know the bytes of a word
            self.by_word = False

    def _joined(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))

    def __call__(self, text: bytes) -> bytes:
        """Ids as little-endian 32-bit integers."""
        if self.by_word:
            return self._joined(text)
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(2)
def encoder(definition: str) -> Encoder:
    """One encoder per Python process and tokenizer."""
    return Encoder(definition)
