"""Encoding whole texts with a byte-pair tokenizer, one distinct word at a time.

Most words of a corpus come back again and again, so each worker process
keeps the ids of the words it has met and asks the ``tokenizers`` library only
for new ones.  Texts are cut at spaces where the tokenizer itself always cuts,
so the ids equal those of encoding the text in one piece.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
# Letters, then signs, then perhaps a new line and what follows it: the
# tokenizer always cuts between these parts.
PARTS = re.compile(rf"({LETTERS})([-!#$%&()*+,./:;<=>?@|]*)(?:\n(\S.*))?", re.DOTALL).fullmatch
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
REMEMBERED_WORDS = 250_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: printable Latin-1 bytes stand for themselves, the others take
    the characters from 256 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


SYMBOLS = byte_symbols()


class RememberedWords(dict):
    """Word to value, computed on first use by ``compute``.

    At most ``2 * limit`` words are held: when the younger half is full, it
    replaces the older one, and words still in use move back as they are met.
    """

    def __init__(self, compute, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


class SpaceRun(Exception):
    """A text has several white-space characters in a row."""


class WordEncoder:
    """Texts to little-endian unsigned 32-bit ids, equal to the library's
    ``encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = {t.content: self._pack([i])
                        for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        # A vocabulary with word ends drops white space and letter case.
        self.drops_space = self.tokenizer.normalizer is not None
        self.words = RememberedWords(self._encode_word, remembered)
        self.starts = RememberedWords(self._encode_start, limit=50_000)

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_any(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_letters(self, text: str) -> bytes:
        """A run of plain letters is one unit, which goes straight to the model."""
        symbols = (text.replace(" ", SYMBOLS[32]) if text.isascii()
                   else text.encode().decode("latin-1").translate(SYMBOLS))
        return self._pack([t.id for t in self.model.tokenize(symbols)])

    def _encode_start(self, text: str) -> bytes:
        """Ids of a text that follows no space."""
        parts = None if self.drops_space else PARTS(text)
        if parts is None:
            return self._encode_any(text)
        return self._encode_parts(parts, self._encode_letters(text[:parts.end(1)]))

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word that follows a space."""
        if not self.drops_space and (not word or word[0].isspace()):
            raise SpaceRun
        parts = PARTS(word)
        if parts is None:
            return self._encode_any(word if self.drops_space else " " + word)
        letters = parts[1]
        if len(letters) < len(word):
            return self._encode_parts(parts, self.words[letters])
        return self._encode_letters(word.lower() if self.drops_space else " " + word)

    def _encode_parts(self, parts: re.Match, ids: bytes) -> bytes:
        if parts[2]:
            ids += self.starts[parts[2]]
        if parts[3]:
            ids += self.starts["\n"] + self.starts[parts[3]]
        return ids

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``; none for a null or empty text."""
        if not text:
            return b""
        pieces = self.split_special(text) if "<|" in text else [text]
        return b"".join([self.special[p] if p in self.special else self._encode_plain(p)
                         for p in pieces if p])

    def _encode_plain(self, text: str) -> bytes:
        if self.drops_space:
            return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))
        first, *rest = text.split(" ")
        try:
            return self.starts[first] + b"".join(map(self.words.__getitem__, rest))
        except SpaceRun:
            # White space stays with the word before it, but for the last
            # space of a run, which belongs to the next word.
            first, *rest = SPACE_BEFORE_WORD.split(text)
            return self.starts[first] + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def word_encoder(path: str, remembered: int = REMEMBERED_WORDS) -> WordEncoder:
    """One encoder for each worker process and vocabulary file."""
    return WordEncoder(path, remembered)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which every executor must see;
    the default folder is named by the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
