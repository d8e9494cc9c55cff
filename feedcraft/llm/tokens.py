"""Token ids of whole texts by a byte-level BPE vocabulary, fast enough for a corpus.

A byte-level BPE with the usual split pattern never joins a word with the blank-led word after it, so
a text may be cut before every single blank that stands before a visible character and each part
encoded alone.  Parts repeat a lot, so every Python worker keeps the ids of the parts it has met.  The
result equals encoding the text in one piece.
"""

from __future__ import annotations

import os
import re
import sys
from functools import lru_cache
from struct import pack

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Vocabulary file looked for in the tokenizer folder.
VOCABULARY = "byte_bpe_50k.json"
#: Parts a worker remembers (about 220 bytes each); when full, it forgets those not met for longest.
REMEMBERED = 600_000
#: Longer parts are encoded each time instead of being remembered.
LONGEST_REMEMBERED = 64

_BEFORE_WORD = re.compile(r" (?=\S)")
_LETTERS = re.compile(r"[^\W\d_]+")
_LINE_END = re.compile(r"(\S*)\n(?=\S)")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_BYTE_LETTERS = _byte_letters()
_FORMATS = [f"<{n}I" for n in range(16)]


def _packed(ids: list[int]) -> bytes:
    return pack(_FORMATS[len(ids)] if len(ids) < len(_FORMATS) else f"<{len(ids)}I", *ids)


class _Spaced(Exception):
    """A part begins with white space, so the text was cut where it must not be."""


class _Parts(dict):
    """Little-endian 32-bit ids of a text part behind ``lead``, worked out at its first use."""

    def __init__(self, tokenizer: Tokenizer, lead: str, rest: _Parts | None = None):
        super().__init__()
        self.older: dict[str, bytes] = {}  # parts met before those in the dictionary itself
        self.tokenizer, self.model, self.lead = tokenizer, tokenizer.model, lead
        self.mark = "".join(_BYTE_LETTERS[b] for b in lead.encode())
        self.rest = self if rest is None else rest

    def __missing__(self, part: str) -> bytes:
        packed = self.older.get(part)
        if packed is None:
            packed = self._encoded(part)
        if len(part) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[part] = packed
        return packed

    def _encoded(self, part: str) -> bytes:
        if part.isalpha():
            # A run of letters is a unit of its own, whatever follows it: the merges apply to it directly.
            letters = part if part.isascii() else "".join([_BYTE_LETTERS[b] for b in part.encode()])
            return _packed([token.id for token in self.model.tokenize(self.mark + letters)])
        if self.lead and (not part or part[0].isspace()):
            raise _Spaced
        word = _LETTERS.match(part)
        if word and word[0].isalpha():
            return self[word[0]] + self.rest[part[word.end() :]]
        if len(part) <= LONGEST_REMEMBERED and (line := _LINE_END.match(part)):
            # A line break between visible characters is a unit of its own, too.
            return (self[line[1]] if line[1] else b"") + self.rest["\n"] + self.rest[part[line.end() :]]
        return _packed(self.tokenizer.encode(self.lead + part, add_special_tokens=False).ids)


class TextEncoder:
    """Encodes texts with the vocabulary given as the JSON text of its file."""

    def __init__(self, vocabulary: str):
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = True  # their strings inside a text are ordinary text
        self.greatest = max(tokenizer.get_vocab().values())  # of all ids
        self.first = _Parts(tokenizer, "")
        self.later = _Parts(tokenizer, " ", self.first)

    def packed_ids(self, text: str | None) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit integers; null and empty give none."""
        if not text:
            return b""
        try:  # cutting at every blank is far quicker, and right unless white space follows one
            return self._joined(text.split(" "))
        except _Spaced:
            return self._joined(_BEFORE_WORD.split(text))

    def _joined(self, parts: list[str]) -> bytes:
        head, *rest = parts
        return self.first[head] + b"".join(map(self.later.__getitem__, rest))


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> TextEncoder:
    return TextEncoder(vocabulary)


def encoder(vocabulary: Broadcast) -> TextEncoder:
    """This worker's encoder for a vocabulary sent out by :func:`send_vocabulary`."""
    return _encoder(sys.intern(vocabulary.value))


def send_vocabulary(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """Send the vocabulary file (a few MB) in ``folder``, by default ``$TOKENIZER_DIR``, to all workers."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
