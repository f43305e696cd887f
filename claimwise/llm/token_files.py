"""Files of token ids in which any token can be read on its own.

Ids are split into chunks of eight bits, lowest first. Level 0 holds the first
chunk of every id, each next level the next chunk of those ids that have one.
A bitmap per level marks the ids that continue, and a directory of counts says
how many bits are set before every 512th. The chunk of id i on the next level
then stands at the rank of i's bit, so reading an id touches one byte per level
and decodes nothing else.

A table of segments, stored uncompressed as Parquet, carries these codes
together with the ids and places of the documents in them. Segments follow
each other in ascending document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.llm.token_ids import word_tokenizer

STRIDE = 512
SEGMENT_TOKENS = 1 << 20
_SCHEMA = ("part int, segment int, n_tokens long, doc_ids array<long>, starts array<long>, "
           "chunks array<binary>, more array<binary>, ranks array<binary>")


@dataclass
class DirectCodes:
    """Chunks, continuation bits and rank directory of every level."""

    chunks: list[np.ndarray]
    more: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        codes, rest = cls([], [], []), ids.astype(np.uint32)
        while True:
            codes.chunks.append((rest & 255).astype(np.uint8))
            going_on = rest > 255
            bits = np.packbits(going_on, bitorder="little")
            codes.more.append(bits)
            per_stride = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), STRIDE // 8), dtype=np.int64) \
                if len(bits) else np.zeros(0, np.int64)
            codes.ranks.append(np.concatenate(([0], np.cumsum(per_stride))).astype(np.uint32))
            if not going_on.any():
                return codes
            rest = rest[going_on] >> 8

    def _rank(self, level: int, at: int) -> int:
        """How many bits are set before ``at``."""
        block = at // STRIDE
        bits = self.more[level][block * STRIDE // 8:(at + 7) // 8]
        count = int(self.ranks[level][block]) + int(np.bitwise_count(bits).sum())
        return count - int(np.bitwise_count(bits[-1] >> np.uint8(at % 8))) if at % 8 else count

    def __getitem__(self, at: int) -> int:
        """The id at one place."""
        value = 0
        for level, chunk in enumerate(self.chunks):
            value |= int(chunk[at]) << (8 * level)
            if not self.more[level][at // 8] >> (at % 8) & 1:
                return value
            at = self._rank(level, at)
        return value

    def slice(self, begin: int, end: int) -> np.ndarray:
        """The ids from ``begin`` up to ``end``."""
        out = np.zeros(end - begin, dtype="<u4")
        places = np.arange(end - begin)
        for level, chunk in enumerate(self.chunks):
            if begin == end:
                break
            out[places] |= chunk[begin:end].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(self.more[level][begin // 8:(end + 7) // 8], bitorder="little")
            places = places[bits[begin % 8:begin % 8 + end - begin].astype(bool)]
            begin = self._rank(level, begin)
            end = begin + len(places)
        return out


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 1,
                      segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Null and empty texts are their end mark alone; a missing id sorts first.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = word_tokenizer(tokenizer, False).encode, TaskContext.get().partitionId(), 0
        names, texts, held = [], [], 0

        def segment() -> pa.RecordBatch:
            codes = DirectCodes.encode(np.frombuffer(b"".join(texts), dtype="<u4"))
            starts = np.cumsum([0, *(len(text) // 4 for text in texts)])
            values = [part, number, held, names, starts.tolist(), *(
                [level.tobytes() for level in levels] for levels in (codes.chunks, codes.more, codes.ranks))]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind.type) for value, kind in zip(values, _ARROW)], schema=_ARROW)

        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                names.append(name)
                texts.append(encode(text.as_py()) + end)
                held += len(texts[-1]) // 4
                if held >= segment_tokens:
                    yield segment()
                    names, texts, held, number = [], [], 0, number + 1
        if names:
            yield segment()

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(segments, _SCHEMA).write.option("compression", "none").parquet(path)


_ARROW = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
                    *((name, pa.list_(pa.binary())) for name in ("chunks", "more", "ranks"))])


def read_codes(row: dict) -> DirectCodes:
    """The codes of one segment row."""
    return DirectCodes([np.frombuffer(level, np.uint8) for level in row["chunks"]],
                       [np.frombuffer(level, np.uint8) for level in row["more"]],
                       [np.frombuffer(level, np.uint32) for level in row["ranks"]])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from the files.

    ``start`` counts the ids of all documents before it.
    """
    stored = spark.read.schema(_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (row for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
                codes, starts = read_codes(row), row["starts"]
                crc = [zlib.crc32(codes.slice(a, b).tobytes()) for a, b in zip(starts, starts[1:])]
                count = len(crc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * count, pa.int32()), pa.array([row["segment"]] * count, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts[:-1], pa.int64()),
                     pa.array(np.diff(starts), pa.int64()), pa.array(crc, pa.int64())],
                    ["part", "segment", "doc_id", "inner", "n_tokens", "ids_crc32"])

    sizes = stored.select("part", "segment", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per written file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    begins = (sizes.withColumn("before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(parts, "part")
              .select("part", "segment", (F.col("part_start") + F.col("before")).alias("begin")))
    found = stored.select(*_ARROW.names).mapInArrow(
        documents, "part int, segment int, doc_id long, inner long, n_tokens long, ids_crc32 long")
    return (found.join(begins, ["part", "segment"])
            .select("doc_id", (F.col("begin") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32"))
