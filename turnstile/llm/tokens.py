"""Exact token ids of whole texts, encoded word by word with a cache.

The tokenizers' own first step never joins characters across the cuts made here,
so the ids of a text are the ids of its words one after another.
Natural text repeats its words, and encoding each only once per worker is several
times faster than encoding whole texts.
"""

from __future__ import annotations

import operator
import os
import re
from array import array
from functools import lru_cache

# Unicode white space as the tokenizers split it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
# A run of letters ends for sure before these: ASCII characters that are no letters.
ENDS_LETTERS = r"(?![^\x00-@\[-`{-\x7f])"
# The common words of several languages, in about 60 MB; rarer ones are encoded each time.
MAX_CACHED_WORDS = 300_000
ID = operator.attrgetter("id")


class Encoder(dict):
    """Maps a word to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, max_cached_words: int = MAX_CACHED_WORDS):
        super().__init__()
        self.max_cached_words = max_cached_words
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # The special tokens' strings are ordinary text when they occur in a document.
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.model._resize_cache(0)  # this class is the cache
        self.lowers = self.tokenizer.normalizer is not None
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        plain = [chr(c) for c in range(32, 256) if re.match(f"[ {LETTERS}]", chr(c))]
        self.as_bytes = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in plain}
        if self.lowers:  # white space between words has no ids
            self.find = re.compile(f"[{LETTERS}]++{ENDS_LETTERS}|[^{SPACE}]+").findall
        else:
            self.find = re.compile(f" ?[{LETTERS}]++{ENDS_LETTERS}|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        self.is_plain = re.compile(f" ?[{LETTERS}]+").fullmatch

    def __missing__(self, word: str) -> bytes:
        if self.is_plain(word):
            text = (word.lower() if self.lowers else word).translate(self.as_bytes)
            ids = map(ID, self.model.tokenize(text))
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        out = array("I", ids).tobytes()
        if len(self) < self.max_cached_words:
            self[word] = out
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, self.find(text)))


@lru_cache(maxsize=4)
def encoder(path: str, max_cached_words: int = MAX_CACHED_WORDS) -> Encoder:
    """The worker's encoder for a tokenizer file; it lives as long as the worker."""
    return Encoder(path, max_cached_words)
