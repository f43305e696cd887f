"""Hashing the words and lines of many texts at once with numpy.

Texts arrive as Arrow string arrays. Their bytes are handled in blocks of half
a megabyte, so memory stays bounded whatever the batch holds; only a text that
is itself longer than a block makes a larger one. Intermediate arrays take about
40 times a block, in every Python worker at once; larger blocks are not faster.
White space is space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NEWLINE = np.zeros(256, dtype=bool)
_NEWLINE[10] = True
# ASCII characters other than letters and digits.
_NO_TERM = np.zeros(256, dtype=bool)
_NO_TERM[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

# One random 64-bit value per byte; the second table gives A-Z the values of a-z.
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right + np.uint64(0x632BE59BD9B4E019))


@dataclass
class Block:
    """Bytes of consecutive texts, with the first byte of each text and the end of the last."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Tokens:
    """Runs of bytes between separators: hashes, byte ranges and the first token of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string array into blocks of whole texts; null texts are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        yield Block(row, raw[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def _hash_runs(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               values: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    position = np.arange(len(inside), dtype=np.int64) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    factors = np.full(int(lengths.max()), _STEP, dtype=np.uint64)
    factors[0] = 1
    np.multiply.accumulate(factors, out=factors)
    terms = values[data[inside]] * factors[position]
    return mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def _tokens(block: Block, separators: np.ndarray, values: np.ndarray) -> Tokens:
    inside = ~separators[block.data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Tokens(none.astype(np.uint64), none, none, np.zeros(block.rows + 1, np.int64))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = block.bounds[1:-1]
    edges = edges[edges < len(inside)]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= opens[1:] | ~inside[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = _hash_runs(block.data, np.flatnonzero(inside), starts, ends, values)
    return Tokens(hashes, starts, ends, np.searchsorted(starts, block.bounds))


def words(block: Block, fold_case: bool = False) -> Tokens:
    """Maximal runs of bytes other than white space in each text of the block."""
    return _tokens(block, _SPACE, _FOLDED_VALUE if fold_case else _BYTE_VALUE)


def terms(block: Block) -> Tokens:
    """Maximal runs of letters, digits and characters outside ASCII in each text of the block, A-Z folded to a-z."""
    return _tokens(block, _NO_TERM, _FOLDED_VALUE)


def lines(block: Block) -> Tokens:
    """Non-empty lines of each text of the block, white space included."""
    return _tokens(block, _NEWLINE, _BYTE_VALUE)


def per_text(block: Block, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text have their flag set."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[block.bounds[1:]] - total[block.bounds[:-1]]


def characters(block: Block) -> np.ndarray:
    """Flags the first byte of every UTF-8 character."""
    return (block.data & 0xC0) != 0x80


def is_space(data: np.ndarray) -> np.ndarray:
    """Flags white-space bytes."""
    return _SPACE[data]
