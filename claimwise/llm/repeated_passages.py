"""Removing passages that an earlier document already holds, whatever surrounds them.

A passage is repeated when ``width`` consecutive words of it also stand in a
document with a smaller id. To find such windows without sending all of them
around, texts are recompressed: runs of one word get a name, then names are put
in two halves by their hash and every neighbouring pair from the first half to
the second gets a name, round after round. A name is the hash of what it
replaces, so all tasks give equal passages the same names inside, without any
lookup; only names next to a passage's edges depend on what surrounds it.

Each window is filed under one high-level name that it determines completely.
Equal windows choose the same name, most names occur once, and only windows
filed under a name of two documents are compared. A first pass counts names, so
that frequent ones, which would gather too many windows in one task, are not
chosen; a window without any other name is filed under its own hash.

Repeats within a task are settled there, so a passage that very many documents
share sends few rows to the task that compares its windows.

Rows with one id are one document; a row without an id loses nothing and makes
others lose nothing. Null and empty texts have no words. Texts of fewer than
``width`` words stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm import text_blocks as tb
from claimwise.llm.staging import staged

ROUNDS = 2
BLOCK_BYTES = 1 << 22
SLOTS = 1 << 20             # names are counted by slots of their hash
FREQUENT_SHARE = 1 / (1 << 17)
FREQUENT_TIMES = 100        # a name that occurs less often is never called frequent


@dataclass
class Names:
    """Names in text order; words ``first`` to ``end`` (exclusive) determine each one."""

    names: np.ndarray
    first: np.ndarray
    end: np.ndarray


def recompress(words: np.ndarray, opens: np.ndarray, rounds: int = ROUNDS) -> Names:
    """Names after some rounds over texts in a row; ``opens`` marks the first word of each text.

    A name at the edge of a text is never determined by the text alone, as another
    text may go on there.
    """
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & ~opens[1:]
    begin = np.flatnonzero(~again)
    end = np.append(begin[1:], len(words))
    names = np.where(end - begin > 1, tb.combine(words[begin], (end - begin).astype(np.uint64)), words[begin])
    opens, first, end = opens[begin], begin - 1, end + 1  # a run ends where another word stands
    for number in range(rounds if len(names) else 0):
        in_first_half = (tb.mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
        pairs = np.append(in_first_half[:-1] & ~in_first_half[1:] & ~opens[1:], False)
        # A name of the first half depends on the next name, one of the second half on the one before it.
        first = np.where(in_first_half, first, np.append(first[0] - 1, first[:-1]))
        end = np.where(in_first_half, np.append(end[1:], end[-1] + 1), end)
        names = np.where(pairs, tb.combine(names, np.append(names[1:], names[:1])), names)
        kept = np.append(True, ~pairs[:-1])
        names, first, end, opens = names[kept], first[kept], end[kept], opens[kept]
    return Names(names, first, end)


def file_windows(found: Names, starts: np.ndarray, width: int, frequent: np.ndarray) -> np.ndarray:
    """For each window the index of the name it is filed under, or -1: of its own names, the one that hashes highest."""
    chosen, highest = np.full(len(starts), -1), np.zeros(len(starts), dtype=np.uint64)
    if not len(found.names):
        return chosen
    order = tb.mix(found.names) | np.uint64(1)
    order[frequent[(found.names % np.uint64(len(frequent))).astype(np.int64)]] = 0
    at = np.searchsorted(found.first, starts)
    while True:
        name = np.minimum(at, len(order) - 1)
        inside = (at < len(order)) & (found.end[name] <= starts + width)
        if not inside.any():
            return chosen
        better = inside & (order[name] > highest)
        chosen[better], highest[better] = name[better], order[name[better]]
        at = at + 1


def _opens(tokens: tb.Tokens) -> np.ndarray:
    opens = np.zeros(len(tokens.hashes), dtype=bool)
    opens[tokens.bounds[:-1][np.diff(tokens.bounds) > 0]] = True
    return opens


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    total = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k, factor in enumerate(np.random.default_rng(5).integers(0, 2**63, width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)):
        total += words[k:k + len(total)] * factor
    return tb.mix(total)


def _binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value per length, holding that many of the values."""
    offsets = np.concatenate(([0], np.cumsum(lengths) * values.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _values(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in a row, and how many each row holds."""
    data = np.frombuffer(b"".join(column.to_pylist()), dtype=kind)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return data, np.diff(offsets) // data.itemsize


def _spread(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each beginning on, as many as its length says."""
    return np.arange(lengths.sum()) + np.repeat(begin - np.cumsum(lengths) + lengths, lengths)


def _frequent_names(documents: DataFrame) -> np.ndarray:
    """Flags the slots that hold more than a fixed small share of all names.

    A task reports a slot only if it holds a quarter of that share there, so slots
    above the share are found for certain, and no more are flagged than twice its inverse.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for block in tb.blocks(batch.column("text"), BLOCK_BYTES):
                tokens = tb.words(block)
                names = recompress(tokens.hashes, _opens(tokens)).names
                times += np.bincount((names % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        often = np.flatnonzero(times > times.sum() * FREQUENT_SHARE / 4)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *often]), pa.array([times.sum(), *times[often]])], ["slot", "times"])

    slots = staged(documents.select("text").mapInArrow(counted, "slot long, times long")
                   .groupBy("slot").agg(F.sum("times").alias("times")), "name-counts")
    total = slots.where("slot = -1").agg(F.max("times")).first()[0] or 0
    least = max(FREQUENT_TIMES, total * FREQUENT_SHARE / 2)
    found = slots.where((F.col("slot") >= 0) & (F.col("times") > least)).select("slot").toArrow()  # at most 2 / FREQUENT_SHARE
    flags = np.zeros(SLOTS, dtype=bool)
    flags[found["slot"].to_numpy()] = True
    return flags


def _merged(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of words per row, those that touch made one. All spans of a row come in a block of their own."""
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order], ends[order]
    reach = np.maximum.accumulate(ends + rows * (1 << 33)) - rows * (1 << 33)
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (starts[1:] > reach[:-1])
    return rows[new], starts[new], reach[np.append(np.flatnonzero(new)[1:], len(rows)) - 1] if len(rows) else ends


def _filed(documents: DataFrame, width: int, frequent: np.ndarray) -> DataFrame:
    """``name, doc_id, body, windows, places``: windows in a row under one name, and the words where they start.

    Rows without ``windows`` hold in ``places`` spans of words that are known to be repeated.
    """
    def rows_of(ids: np.ndarray, block: tb.Block, known: list[np.ndarray]) -> Iterator[tuple]:
        tokens = tb.words(block)
        text = np.repeat(np.arange(block.rows), np.diff(tokens.bounds))
        starts = np.flatnonzero(text[width - 1:] == text[:len(text) - width + 1]) if len(text) >= width else np.zeros(0, np.int64)
        if not len(starts):
            return
        hashes = window_hashes(tokens.hashes, width)[starts]
        names = recompress(tokens.hashes, _opens(tokens))
        chosen = file_windows(names, starts, width, frequent)
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (chosen[1:] < 0) | (np.diff(starts) != 1)
        begin = np.flatnonzero(new)
        count = np.diff(np.append(begin, len(starts)))
        name = np.where(chosen[begin] < 0, hashes[begin], names.names[chosen[begin]])
        # At most `width` windows share a name, so the first and the last hold all words between them.
        key = tb.combine(tb.combine(hashes[begin], hashes[begin + count - 1]), name)
        row, place = text[starts[begin]], starts[begin] - tokens.bounds[text[starts[begin]]]
        order = np.lexsort((place, row, ids[row], key))
        key, row, place, begin, count, name = (x[order] for x in (key, row, place, begin, count, name))
        opens = np.append(True, key[1:] != key[:-1])
        earliest = ids[row[opens]]
        at = np.minimum(np.searchsorted(known[0], key[opens]), len(known[0]) - 1)
        earliest = np.where(known[0][at] == key[opens], np.minimum(earliest, known[1][at]), earliest)
        least = np.repeat(earliest, np.diff(np.append(np.flatnonzero(opens), len(key))))
        repeated = ids[row] > least
        if repeated.any():
            yield from _repeats(row[repeated], place[repeated], place[repeated] + count[repeated] + width - 1)
            keys, firsts = np.concatenate((known[0], key[repeated])), np.concatenate((known[1], least[repeated]))
            latest = np.lexsort((firsts, keys))
            keys, firsts = keys[latest], firsts[latest]
            single = np.append(True, keys[1:] != keys[:-1])
            known[0], known[1] = keys[single], firsts[single]
        key, row, place, begin, count, name = (x[~repeated] for x in (key, row, place, begin, count, name))
        if len(key):
            opens = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (row[1:] != row[:-1])))
            yield (name[opens], row[opens], _binary(hashes[_spread(begin[opens], count[opens])], count[opens]),
                   _binary(place.astype("<i4"), np.diff(np.append(opens, len(key)))))

    def _repeats(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple]:
        row, start, end = _merged(row, start, end)
        opens = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        lengths = 2 * np.diff(np.append(opens, len(row)))
        yield (tb.mix(start[opens].astype(np.uint64) + row[opens].astype(np.uint64)), row[opens],
               pa.nulls(len(opens), pa.binary()), _binary(np.stack((start, end), 1).astype("<i4").ravel(), lengths))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.zeros(1, np.uint64), np.full(1, np.iinfo(np.int64).max)]  # repeats of this task and who has them first
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in tb.blocks(batch.column("text"), BLOCK_BYTES):
                for name, row, windows, places in rows_of(ids[block.first_row:block.first_row + block.rows], block, known):
                    of = pa.array(row + block.first_row)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(name.view(np.int64)), batch.column("doc_id").take(of), batch.column("body").take(of),
                         windows, places], ["name", "doc_id", "body", "windows", "places"])

    return documents.mapInArrow(filed, "name long, doc_id long, body int, windows binary, places binary")


def _compared(filed: DataFrame, width: int) -> DataFrame:
    """``doc_id, body, start, end``: spans of words that an earlier document holds."""
    def spans(doc_id: np.ndarray, body: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(body), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                                          ["doc_id", "body", "start", "end"])

    def decided(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        settled = rows.filter(rows["windows"].is_null()).combine_chunks()
        if settled.num_rows:
            places, lengths = _values(settled["places"].chunk(0), "<i4")
            row = np.repeat(np.arange(settled.num_rows), lengths // 2)
            yield spans(settled["doc_id"].to_numpy()[row], settled["body"].to_numpy()[row], places[::2], places[1::2])
        rows = rows.filter(rows["windows"].is_valid())
        name, doc_id = rows["name"].to_numpy(), rows["doc_id"].to_numpy()
        if not len(name):
            return
        opens = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
        several = np.minimum.reduceat(doc_id, opens) < np.maximum.reduceat(doc_id, opens)
        shared = np.flatnonzero(np.repeat(several, np.diff(np.append(opens, len(name)))))
        if not len(shared):
            return
        rows = rows.take(pa.array(shared[np.argsort(doc_id[shared], kind="stable")])).combine_chunks()
        name, doc_id, body = (rows[column].to_numpy() for column in ("name", "doc_id", "body"))
        windows, counts = _values(rows["windows"].chunk(0), "<u8")
        row = np.repeat(np.arange(len(name)), counts)
        _, first, same = np.unique(tb.combine(windows, name.view(np.uint64)[row]), return_index=True, return_inverse=True)
        repeated = doc_id[row[first]][same] < doc_id[row]  # rows are in the order of their ids
        if not repeated.any():
            return
        edge = np.append(True, row[1:] != row[:-1])
        begin = np.flatnonzero(repeated & (edge | ~np.append(False, repeated[:-1])))
        end = np.flatnonzero(repeated & (np.append(edge[1:], True) | ~np.append(repeated[1:], False)))
        offset = np.cumsum(counts) - counts
        places, copies = _values(rows["places"].chunk(0), "<i4")
        run = row[begin]
        place = places[_spread((np.cumsum(copies) - copies)[run], copies[run])]
        of = np.repeat(np.arange(len(run)), copies[run])
        yield spans(doc_id[run][of], body[run][of], place + (begin - offset[run])[of], place + (end - offset[run])[of] + width)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            name = batch.column("name").to_numpy()
            cut = int(np.searchsorted(name, name[-1]))
            if held and (cut or current != name[-1]):
                yield from decided(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield from decided(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
            current = name[-1]
        if held:
            yield from decided(pa.Table.from_batches(held))

    return (filed.repartition("name").sortWithinPartitions("name")
            .mapInArrow(compared, "doc_id long, body int, start int, end int"))


def drop_repeated_passages(documents: DataFrame, width: int = 13) -> DataFrame:
    """``document, n_words, n_removed, kept_text`` for every row of ``documents``.

    Words in a window of ``width`` words that also stands in a document with a
    smaller id are removed, the others joined by one space. ``document`` is the
    whole row as it came, whatever its columns are named.
    """
    body = F.hash("text")  # keeps texts apart that share an id
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), body.alias("body"), "text")
    filed = _filed(texts, width, _frequent_names(texts))
    repeats = staged(_compared(filed, width), "repeated-spans")
    spans = (repeats.groupBy(F.col("doc_id").alias("id"), "body")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, lost in zip(batch.column("document").field("text"), batch.column("spans")):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if lost.is_valid:
                    gone = np.zeros(len(words) + 1, dtype=np.int64)
                    edges = lost.values
                    np.add.at(gone, edges.field("start").to_numpy(), 1)
                    np.add.at(gone, edges.field("end").to_numpy(), -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["document", "n_words", "n_removed", "kept_text"])

    whole = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"), body.alias("body"))
    schema = f"document {whole.schema['document'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return whole.join(spans, ["id", "body"], "left").select("document", "spans").mapInArrow(kept, schema)
