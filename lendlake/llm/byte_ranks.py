"""Byte-level BPE by merge ranks, which needs no memory of words.

The ``tiktoken`` library merges bytes by rank and is several times faster than the
``tokenizers`` library.  In a byte-level vocabulary whose ids follow the order of
its merges, an id is its token's rank, so both give the same ids.  A run of white
space too long for the splitting pattern goes to the ``tokenizers`` library.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from lendlake.llm.words import SYMBOLS

# The split of byte-level vocabularies of this kind: contractions, letters,
# numbers, signs and white space, each with at most one space before it.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


BYTES = {ord(symbol): byte for byte, symbol in SYMBOLS.items()}


def token_bytes(token: str) -> bytes:
    """The bytes that a token's characters stand for."""
    return token.translate(BYTES).encode("latin-1")


class RankEncoder:
    """Texts to ids, equal to the library's ``encode(text, add_special_tokens=False)``.
    Unless ``read_special``, the names of special tokens are plain text."""

    def __init__(self, path: str, read_special: bool = True):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.ranks = {token_bytes(t): n for t, n in model["model"]["vocab"].items() if t not in special}
        merged = [self.ranks[token_bytes("".join(pair))] for pair in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        self.by_rank = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=self.ranks,
                                         special_tokens=special if read_special else {})
        self.path, self.read_special = path, read_special

    def encode(self, text: str) -> np.ndarray:
        try:
            ids = self.by_rank.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:
            tokenizer = Tokenizer.from_file(self.path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = not self.read_special
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4")


@lru_cache(maxsize=2)
def rank_encoder(path: str, read_special: bool = True) -> RankEncoder:
    """One encoder for each worker process and vocabulary file."""
    return RankEncoder(path, read_special)
