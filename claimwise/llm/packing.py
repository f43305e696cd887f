"""Packing documents into training sequences of a fixed number of tokens.

How pieces fit depends on their lengths alone, so the packing is worked out
on the histogram of lengths, which never has more entries than a sequence has
tokens, however many documents there are. It is made of patterns: a list of
lengths that share a sequence, and how many sequences look like that.

Lengths are first reduced by dominance: a set of at most two pieces that no
other use of its largest piece can beat is fixed for good. Best fit in
descending order packs what remains. Spark then deals the actual pieces out to
the places of the patterns by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.staging import staged
from claimwise.llm.token_ids import REMEMBERED, word_tokenizer

END = np.array([0], dtype="<u4").tobytes()


def best_sum(lengths: dict[int, int], room: int) -> int:
    """Largest total of two or more of the pieces that fits into ``room``."""
    reach, pairs = 1, 0  # bit s: some pieces sum to s; in pairs: two or more pieces do
    mask = (1 << (room + 1)) - 1
    for length, count in lengths.items():
        for _ in range(min(count, room // length)):
            pairs |= ((pairs << length) | ((reach & ~1) << length)) & mask
            reach |= (reach << length) & mask
            if pairs >> room & 1:
                return room
    return pairs.bit_length() - 1 if pairs else 0


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fix sequences that dominate every alternative, taking their pieces out of ``counts``.

    For the largest piece j and the largest piece k that fits beside it, the
    set {j, k} dominates if k alone is at least as long as anything that two or
    more other pieces can put beside j: whatever another packing has there fits
    into the place that k leaves. If nothing fits beside j it stays alone.
    """
    fixed = []
    for largest in sorted(counts, reverse=True):
        while counts.get(largest, 0):
            room = capacity - largest
            others = {length: count - (length == largest) for length, count in counts.items()
                      if length <= room and count > (length == largest)}
            if not others:
                times, lengths = (counts[largest], [largest]) if largest > room else (1, [largest])
            else:
                partner = max(others)
                if partner < room and best_sum(others, room) > partner:
                    break
                lengths = [largest, partner]
                times = counts[largest] // 2 if partner == largest else min(counts[largest], counts[partner])
            for length in lengths:
                counts[length] -= times
                if not counts[length]:
                    del counts[length]
            fixed.append((lengths, times))
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Best fit in descending order: each piece goes where it leaves the least room.

    Pieces of one length are placed together: open sequences with equal room
    are alike, so the histogram of rooms is all that has to be kept.
    """
    open_by_room: dict[int, list[tuple[list[int], int]]] = {}
    rooms: list[int] = []

    def put(lengths: list[int], times: int) -> None:
        room = capacity - sum(lengths)
        if room not in open_by_room:
            open_by_room[room] = []
            rooms.insert(bisect_right(rooms, room), room)
        open_by_room[room].append((lengths, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_right(rooms, length - 1)
            if at == len(rooms):
                each = capacity // length
                if left >= each:
                    put([length] * each, left // each)
                if left % each:
                    put([length] * (left % each), 1)
                break
            room = rooms[at]
            lengths, times = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room]
                rooms.pop(at)
            fitting = min(room // length, left)
            used = min(times, left // fitting)
            put(lengths + [length] * fitting, used)
            if times > used:
                put(lengths, times - used)
            left -= used * fitting
    return [pattern for patterns in open_by_room.values() for pattern in patterns]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns (lengths, number of sequences) that hold every piece of the histogram."""
    left = dict(counts)
    return reduce_by_dominance(left, capacity) + best_fit(left, capacity)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, remembered: int = REMEMBERED) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids, cut where they exceed a sequence.

    Only the first piece of a longer document may be shorter than a sequence.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer, True, remembered).encode
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for k, text in enumerate(batch.column("text")):
                ids = encode(text.as_py()) + END
                total = len(ids) // 4
                end = total % capacity or min(total, capacity)
                begin = number = 0
                while begin < total:
                    row.append(k)
                    piece.append(number)
                    start.append(begin)
                    length.append(end - begin)
                    crc.append(zlib.crc32(ids[4 * begin:4 * end]))
                    begin, end, number = end, end + capacity, number + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(values, pa.int64()) for values in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048,
                   remembered: int = REMEMBERED) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every row.

    A null or empty text is its end mark alone. Rows with the same or no id are
    packed like any others. An empty table gives no pieces. Each Python worker
    keeps the ids of at most ``remembered`` words.
    """
    spark = documents.sparkSession
    groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = staged(token_pieces(documents, tokenizer, capacity, remembered), "token-pieces")
    # Pieces of one length are numbered in groups, so a frequent length is not one task's work.
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = pieces.groupBy("length", "group").count()
    histogram = {row["length"]: row["count"] for row in sizes.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    places, sequence = [], 0
    taken = dict.fromkeys(histogram, 0)
    for lengths, times in plan_sequences(histogram, capacity):
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            offset = sum(other for other in lengths if other > length)
            places.append((length, taken[length], taken[length] + times * each, each, sequence, offset))
            taken[length] += times * each
        sequence += times
    plan = spark.createDataFrame(places, "length long, low long, high long, each long, first long, base long")
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("inside", F.row_number().over(inside) - 1).join(offsets, ["length", "group"])
              .withColumn("rank", F.col("earlier") + F.col("inside")))
    ranges = plan.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("low", "high", "each", "first", "base"))).alias("ranges"))
    held = F.filter("ranges", lambda r: (r["low"] <= F.col("rank")) & (F.col("rank") < r["high"]))[0]
    return (ranked.join(F.broadcast(ranges), "length").withColumn("at", held)  # one row per length
            .withColumn("nth", F.col("rank") - F.col("at.low"))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("at.first") + F.floor(F.col("nth") / F.col("at.each"))).alias("sequence_id"),
                    (F.col("at.base") + F.col("length") * (F.col("nth") % F.col("at.each"))).alias("offset")))
