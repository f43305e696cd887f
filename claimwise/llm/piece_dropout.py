"""SentencePiece segmentation with merges dropped by a keyed hash.

Byte-pair merges are applied in order of rank from an agenda. Whenever a
candidate merge comes up, a hash of the key, the document, the word's place in
it, the merge and its place in the word decides whether it is skipped for good.
So every occurrence of a word can be cut differently, while the same key always
gives the same ids, wherever the document is processed. Every segmentation
decodes to the text it came from; characters the vocabulary lacks become byte
pieces.

Words of one length are merged together: each has a column of candidates, whose
smallest is next on its agenda. Very long words have an agenda of their own.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimwise.llm.text_blocks import combine

SPACE = "▁"
PLACE_BITS = 6
LONGEST_TOGETHER = 1 << PLACE_BITS
CHARACTERS_AT_ONCE = 1 << 20
MERGED = -1
NEVER = np.int32(2**31 - 1)


@dataclass
class Words:
    """Characters of many texts as linked parts; the last slot stands for whatever lies outside a word."""

    parts: np.ndarray
    after: np.ndarray
    before: np.ndarray


@dataclass
class DropoutEncoder:
    """Vocabulary and settings of one way to encode; a drop share of 0 gives the plain segmentation.

    Parts are numbered by the rank of the merge that makes them. ``pairs`` holds
    each two parts that can merge, as one sorted number, and ``merges`` what they become.
    """

    characters: np.ndarray
    piece_ids: np.ndarray
    pairs: np.ndarray
    merges: np.ndarray
    shown: list[str]
    byte_first: int
    drop: float
    key: int

    @classmethod
    def load(cls, path: str, drop: float, key: int) -> DropoutEncoder:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        byte_first = next((k for k in every if model.is_byte(k)), None)
        if byte_first is None:
            raise ValueError(f"{path} has no byte pieces, so it cannot encode every text")
        usable = [k for k in every if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
        names = {k: model.id_to_piece(k) for k in usable}
        # Merges come in order of score; equal scores in order of id.
        usable.sort(key=lambda k: (-model.get_score(k), k))
        parts = {names[k]: rank for rank, k in enumerate(usable)}
        for character in sorted(set("".join(parts))):
            parts.setdefault(character, len(parts))
        size = len(parts) + 1  # the last number is for characters that no piece has
        characters = np.full(0x110000, size - 1, np.int32)
        for name, part in parts.items():
            if len(name) == 1 and name != SPACE:
                characters[ord(name)] = part
        characters[ord(" ")] = parts.get(SPACE, size - 1)  # a space mark of the text itself never merges
        joined = sorted((parts[name[:k]] * size + parts[name[k:]], parts[name]) for name in names.values()
                        for k in range(1, len(name)) if name[:k] in parts and name[k:] in parts)
        pairs, merges = np.array(joined, np.int64).reshape(-1, 2).T
        return cls(characters, np.array(usable + [-1] * (size - len(usable)), np.int64), pairs.copy(), merges.astype(np.int32),
                   [names.get(k, "").replace(SPACE, " ") for k in every], byte_first, drop, key)

    def _candidates(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The merges of neighbouring parts as rank and place in one number, ``NEVER`` where there is none."""
        wanted = left.astype(np.int64) * len(self.piece_ids) + right
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[found] == wanted, self.merges[found] << PLACE_BITS | place, NEVER)

    def _skipped(self, words: np.ndarray, place: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Whether each merge is dropped in its word; the share ``drop`` of all are."""
        merge = place.astype(np.uint64) << np.uint64(32) | rank.astype(np.uint64)
        return combine(words, merge) >> np.uint64(11) < np.uint64(int(self.drop * 2**53))

    def _merge_together(self, text: Words, begins: np.ndarray, length: int, words: np.ndarray) -> None:
        """Merge the parts of many words of one length; ``words`` holds a hash of each occurrence."""
        parts, after, before = text.parts, text.after, text.before
        at = begins + np.arange(length)[:, None]
        agenda = self._candidates(parts[at], parts[after[at]], np.arange(length, dtype=np.int32)[:, None])
        while True:
            best = agenda.min(axis=0)
            going = best < NEVER
            if not going.all():
                agenda, begins, words, best = agenda[:, going], begins[going], words[going], best[going]
            if not len(best):
                return
            place, rank, column = best & (LONGEST_TOGETHER - 1), best >> PLACE_BITS, np.arange(len(best))
            agenda[place, column] = NEVER
            first = begins
            if self.drop:
                column = np.flatnonzero(~self._skipped(words, place, rank))
                place, rank, first = place[column], rank[column], begins[column]
            left = first + place
            right, earlier = after[left], before[left]
            beyond = after[right]
            parts[left], parts[right] = rank, MERGED
            after[left], before[beyond] = beyond, left
            agenda[right - first, column] = NEVER
            agenda[place, column] = self._candidates(rank, parts[beyond], place)
            # What lies before the word counts as its last place, which has no merge either.
            back = np.minimum(earlier - first, length - 1).astype(np.int32)
            agenda[back, column] = self._candidates(parts[earlier], rank, back)

    def _merge_long(self, text: Words, begin: int, length: int, word: np.ndarray) -> None:
        """The same for one word with a heap, whose time grows little faster than the word."""
        parts = text.parts[begin:begin + length].tolist()
        after, before = [*range(1, length), -1], list(range(-1, length - 1))
        pairs, size = self._pair_ranks, len(self.piece_ids)
        agenda: list[tuple[int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right >= 0:
                pair = parts[left] * size + parts[right]
                if pair in pairs:
                    heapq.heappush(agenda, (pairs[pair], left, pair))

        for k in range(length - 1):
            propose(k, k + 1)
        while agenda:
            rank, left, pair = heapq.heappop(agenda)
            right = after[left]
            if parts[left] == MERGED or right < 0 or parts[left] * size + parts[right] != pair:
                continue  # one of the two has been merged with another part meanwhile
            if self.drop and self._skipped(word, np.array([left]), np.array([rank]))[0]:
                continue
            parts[left], parts[right] = rank, MERGED
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        text.parts[begin:begin + length] = parts

    @cached_property
    def _pair_ranks(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merges.tolist()))

    def _encode_block(self, texts: list[str], seeds: list[bytes]) -> Iterator[bytes]:
        codes = np.frombuffer("".join(f" {text}" for text in texts).encode("utf-32-le"), "<u4")
        bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        # A word begins with its spaces.
        space = codes == ord(" ")
        begin = space.copy()
        begin[1:] &= ~space[:-1]
        begin[bounds[:-1]] = True
        begins = np.flatnonzero(begin)
        lengths = np.diff(begins, append=len(codes))

        outside = len(codes)
        text = Words(np.append(self.characters[codes], np.int32(len(self.piece_ids) - 1)),
                     np.arange(1, outside + 2), np.arange(-1, outside))
        text.after[begins + lengths - 1] = text.before[begins] = text.after[outside] = outside

        first_word = np.searchsorted(begins, bounds)
        counts = np.diff(first_word)
        words = combine(np.repeat(np.frombuffer(b"".join(seeds), "<u8"), counts),
                        (np.arange(len(begins)) - np.repeat(first_word[:-1], counts)).astype(np.uint64))
        order = np.argsort(lengths, kind="stable")
        edges = np.flatnonzero(np.diff(lengths[order], prepend=0, append=0))
        for chosen in (order[a:b] for a, b in zip(edges, edges[1:])):
            length = int(lengths[chosen[0]])
            if length > LONGEST_TOGETHER:
                for k in chosen.tolist():
                    self._merge_long(text, int(begins[k]), length, words[k:k + 1])
            elif length > 1:
                self._merge_together(text, begins[chosen], length, words[chosen])
        yield from self._piece_ids_of(text.parts[:-1], codes, bounds)

    def _piece_ids_of(self, parts: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
        """The ids of each text's parts, with a byte piece for each byte of a character without a piece."""
        left = np.flatnonzero(parts != MERGED)
        ids = self.piece_ids[parts[left]]
        lacking = ids < 0
        unknown = codes[left[lacking]]
        sizes = np.ones(len(ids), np.int64)
        sizes[lacking] += (unknown > 0x7F).astype(np.int64) + (unknown > 0x7FF) + (unknown > 0xFFFF)
        out = np.repeat(ids, sizes)
        out[out < 0] = np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8) + np.int64(self.byte_first)
        ends = np.append(0, np.cumsum(sizes))[np.searchsorted(left, bounds)].tolist()
        out = out.astype("<u4")
        yield from (out[a:b].tobytes() for a, b in zip(ends, ends[1:]))

    def encode_all(self, texts: list[str | None], names: Iterable) -> Iterator[bytes]:
        """Ids of whole texts as little-endian 32-bit values; none for a null or empty text.

        Equal texts of different ``names`` get draws of their own.
        """
        block: list[str] = []
        seeds: list[bytes] = []
        empty: list[bool] = []
        size = 0

        def flush() -> Iterator[bytes]:
            ids = self._encode_block(block, seeds) if block else iter(())
            yield from (b"" if nothing else next(ids) for nothing in empty)
            for held in (block, seeds, empty):
                held.clear()

        for text, name in zip(texts, names, strict=True):
            empty.append(not text)
            if text:
                block.append(text)
                seeds.append(blake2b(f"{self.key} {name} {text}".encode(), digest_size=8).digest())
                size += len(text)
            if size >= CHARACTERS_AT_ONCE:
                yield from flush()
                size = 0
        yield from flush()

    def encode(self, text: str | None, name: object = None) -> bytes:
        """``encode_all`` for one text."""
        return next(self.encode_all([text], [name]))

    def decode(self, ids: bytes) -> str:
        """The text that the ids stand for."""
        numbers = np.frombuffer(ids, dtype="<u4").astype(np.int64)
        single = (numbers >= self.byte_first) & (numbers < self.byte_first + 256)
        edges = [0, *(np.flatnonzero(single[1:] != single[:-1]) + 1).tolist(), len(numbers)]
        return "".join((numbers[a:b] - self.byte_first).astype(np.uint8).tobytes().decode() if a < b and single[a]
                       else "".join(map(self.shown.__getitem__, numbers[a:b].tolist())) for a, b in zip(edges, edges[1:]))[1:]


@lru_cache(maxsize=4)
def dropout_encoder(path: str, drop: float, key: int) -> DropoutEncoder:
    """One encoder per Python process and setting."""
    return DropoutEncoder.load(path, drop, key)


def encode_pieces(documents: DataFrame, model: str, drop: float = 0.1, key: int = 1) -> DataFrame:
    """``doc_id, n_tokens, ids_crc32, ids, lossless`` of every row; ``lossless`` tells whether decoding gives the text.

    Null and empty texts have no ids.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = dropout_encoder(model, drop, key)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            ids = list(encoder.encode_all(texts, batch.column("doc_id").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(one) // 4 for one in ids], pa.int64()),
                 pa.array([zlib.crc32(one) for one in ids], pa.int64()),
                 pa.array([np.frombuffer(one, dtype="<i4") for one in ids], pa.list_(pa.int32())),
                 pa.array([encoder.decode(one) == text for one, text in zip(ids, texts)])],
                ["doc_id", "n_tokens", "ids_crc32", "ids", "lossless"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {kind}, n_tokens long, ids_crc32 long, ids array<int>, lossless boolean")
