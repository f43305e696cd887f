"""Token ids of whole texts, with repeated words encoded once.

A tokenizer splits a text into pieces before it merges anything, and a piece
never reaches from one word into the white space after it. So a text's ids are
those of its words, each with the white space before it, in a row; most words
come up again and again. The name of a special token, as in ``<|endoftext|>``,
gives that token's id, as the tokenizer itself has it. Texts that hold white space other than spaces and
line feeds go to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

REMEMBERED = 1_000_000
_RUNS = re.compile(r"[ \n]*[^ \n]+|[ \n]+\Z")
_OTHER_SPACE = re.compile(r"[^\S \n]")


def spaced_words(text: str) -> list[str]:
    """For tokenizers that keep white space: each word with the spaces and line feeds before it."""
    return _RUNS.findall(text) if not _OTHER_SPACE.search(text) else [text]


def bare_words(text: str) -> list[str]:
    """For tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")


class WordTokenizer:
    """Encodes texts with a tokenizer file, remembering the ids of words as little-endian 32-bit bytes."""

    def __init__(self, path: str, words: Callable[[str], list[str]], remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.words, self.remembered = words, remembered
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        words = self.words(text)
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            pass
        if len(self.known) > self.remembered:
            self.known.clear()
        new = list({word for word in words if word not in self.known})
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)  # ids only, no character offsets
        fresh = {word: np.array(one.ids, dtype="<u4").tobytes() for word, one in zip(new, found)}
        if len(words) == 1:  # a whole text or a single word: not worth remembering when long
            return fresh[words[0]]
        self.known.update(fresh)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=4)
def word_tokenizer(path: str, keeps_space: bool, remembered: int = REMEMBERED) -> WordTokenizer:
    """One tokenizer per Python process and file; a million remembered words take about 250 MB."""
    return WordTokenizer(path, spaced_words if keeps_space else bare_words, remembered)
