"""Counts over whole texts that quality rules and rankings are built from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from claimwise.llm import text_blocks as tb

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_MARKS = np.zeros(256, dtype=bool)
_MARKS[[ord(c) for c in "!?*#$%&|<>=~^_\\{}[]+@"]] = True
_DIGITS = np.zeros(256, dtype=bool)
_DIGITS[48:58] = True

WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_marks", "n_digits", "n_same_neighbour", "n_distinct_words", "n_lines"]


def _first_in_text(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flags the first occurrence of every (text, hash)."""
    keys = tb.combine(owner.astype(np.uint64), hashes)
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_words(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flags words inside a window of ``WINDOW`` words that its text holds twice or more."""
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    last = len(hashes) - WINDOW + 1
    if last < 1:
        return covered[:-1] > 0
    whole = np.flatnonzero(owner[:last] == owner[WINDOW - 1:])
    keys = tb.mix(owner[whole].astype(np.uint64))
    for k in range(WINDOW):
        keys = tb.combine(keys, hashes[whole + k])
    _, group, count = np.unique(keys, return_inverse=True, return_counts=True)
    twice = whole[count[group] > 1]
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW, -1)
    return np.cumsum(covered[:-1]) > 0


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for every text; a null or empty text has zeros throughout."""
    out = {name: np.zeros(len(texts), dtype=np.int64) for name in COUNTS}
    for block in tb.blocks(texts):
        rows = slice(block.first_row, block.first_row + block.rows)
        words, lines = tb.words(block), tb.lines(block)
        owner = np.repeat(np.arange(block.rows), np.diff(words.bounds))
        inside = tb.characters(block) & ~tb.is_space(block.data)
        out["n_words"][rows] = np.diff(words.bounds)
        out["word_chars"][rows] = tb.per_text(block, inside)
        for name, table in (("n_symbols", _SYMBOLS), ("n_upper", _UPPER), ("n_marks", _MARKS), ("n_digits", _DIGITS)):
            out[name][rows] = tb.per_text(block, table[block.data])
        if not len(owner):
            continue
        out["n_distinct_words"][rows] = _sums(_first_in_text(owner, words.hashes), words.bounds)
        out["n_repeat_words"][rows] = _sums(_repeated_words(owner, words.hashes), words.bounds)
        same = np.zeros(len(owner), dtype=bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        out["n_same_neighbour"][rows] = _sums(same, words.bounds)
        filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        line_owner = np.repeat(np.arange(block.rows), np.diff(lines.bounds))
        repeated = np.zeros(len(filled), dtype=bool)
        repeated[filled] = ~_first_in_text(line_owner[filled], lines.hashes[filled])
        out["n_lines"][rows] = _sums(filled, lines.bounds)
        out["n_dup_lines"][rows] = _sums(repeated, lines.bounds)
    return out


RATIOS = ["log_words", "word_length", "symbols", "duplicate_lines", "repeated_words",
          "upper_case", "marks", "digits", "same_neighbour", "distinct_words"]


def text_ratios(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``RATIOS`` per text: the counts made independent of the text's length."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return np.column_stack([
        np.log1p(counts["n_words"]),
        np.minimum(counts["word_chars"] / words, 40),
        counts["n_symbols"] / words,
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        counts["n_repeat_words"] / words,
        counts["n_upper"] / chars,
        counts["n_marks"] / chars,
        counts["n_digits"] / chars,
        counts["n_same_neighbour"] / words,
        counts["n_distinct_words"] / words,
    ])
