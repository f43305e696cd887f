"""A Merkle manifest of a document table: one root digest, and a witness that proves each document.

A document's leaf is the digest of its fields. The leaves of one language form
a tree in the order of their ids, two neighbours giving a parent and a node
without a neighbour a parent of its own; the languages' roots form the last
tree. A witness lists the siblings on the way from a leaf to the root, so one
document can be checked against the root without reading any other.

Trees grow by appending. A task appends one aligned block of leaves at a time
and keeps the witness of every leaf in a subtree that is still open: when the
subtree's sibling is complete, the witnesses on both sides gain one entry. The
roots of the blocks are appended in the same way, block of blocks by block of
blocks, until one root per tree is left. So no task holds more than a block,
and the number of passes grows with the logarithm of the table.

Rows with a null id come first, rows with a null language form a tree of their
own, and rows with the same language and id are ordered by their leaf. An empty
table has an empty manifest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimwise.llm.staging import staged

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A witness entry: where the sibling stands (or that there is none), then its digest.
LEFT, RIGHT, ALONE = b"l", b"r", b"-"
_ENTRY = 33
_NO_DIGEST = bytes(32)


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def parent(*digests: bytes) -> bytes:
    """SHA-256 of the digests' hexadecimal text in a row."""
    return hashlib.sha256("".join(digest.hex() for digest in digests).encode()).digest()


class GrowingTree:
    """A hash tree to which digests are appended, with the witness of each as far as its subtree is complete."""

    def __init__(self):
        self.witnesses: list[bytearray] = []
        self.open: list[tuple[int, bytes, int]] = []  # height, root and first leaf of complete subtrees

    def append(self, digest: bytes) -> None:
        self.open.append((0, digest, len(self.witnesses)))
        self.witnesses.append(bytearray())
        while self._has_pair():
            self._join()

    def close(self, height: int = 0) -> bytes:
        """Root of a tree of at least this height, in which nodes without a neighbour stand alone."""
        while len(self.open) > 1 or self.open[0][0] < height:
            if self._has_pair():
                self._join()
            else:
                level, digest, first = self.open.pop()
                self._extend(first, len(self.witnesses), ALONE + _NO_DIGEST)
                self.open.append((level + 1, parent(digest), first))
        return self.open[0][1]

    def _has_pair(self) -> bool:
        return len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]

    def _join(self) -> None:
        level, right, middle = self.open.pop()
        _, left, first = self.open.pop()
        self._extend(first, middle, RIGHT + right)
        self._extend(middle, len(self.witnesses), LEFT + left)
        self.open.append((level + 1, parent(left, right), first))

    def _extend(self, first: int, end: int, entry: bytes) -> None:
        for at in range(first, end):
            self.witnesses[at] += entry


def fold(leaf: bytes, witness: bytes) -> bytes:
    """The root that a leaf and its witness lead to."""
    for at in range(0, len(witness), _ENTRY):
        side, sibling = witness[at:at + 1], witness[at + 1:at + _ENTRY]
        leaf = parent(leaf) if side == ALONE else parent(sibling, leaf) if side == LEFT else parent(leaf, sibling)
    return leaf


@F.pandas_udf(StringType())
def folded_root(leaf: pd.Series, witness: pd.Series) -> pd.Series:
    """The root, as hexadecimal text, that each leaf and witness lead to."""
    return pd.Series([fold(bytes(one), bytes(path)).hex() for one, path in zip(leaf, witness)], dtype=object)


@F.pandas_udf(StringType())
def witness_digest(witness: pd.Series) -> pd.Series:
    """SHA-256 of the siblings in each witness, from the leaf to the root."""
    def siblings(path: bytes) -> Iterator[bytes]:
        return (path[at + 1:at + _ENTRY] for at in range(0, len(path), _ENTRY) if path[at:at + 1] != ALONE)

    return pd.Series([parent(*siblings(bytes(path))).hex() for path in witness], dtype=object)


def _placed(leaves: DataFrame) -> DataFrame:
    """``tree, order, digest, ...`` with ``at``, each row's place in its tree, and ``n``, the tree's rows."""
    order = ["tree", "order", "digest"]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = staged(leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("row", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("row", 33)  # the number of the partition that held the row
    # One row per tree and partition; their sizes add up to the places.
    pieces = (sorted_rows.groupBy("tree", part.alias("part"))
              .agg(F.min("row").alias("first"), F.count("*").alias("size")))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("tree", "part", "first", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
                           F.sum("size").over(Window.partitionBy("tree")).alias("n"))
    return (sorted_rows.withColumn("part", part).join(pieces, ["tree", "part"])
            .withColumn("at", F.col("before") + F.col("row") - F.col("first")).drop("part", "row", "first", "before", "order"))


def _grown(nodes: DataFrame, block: int) -> DataFrame:
    """``nodes`` with the ``witness`` that leads to the root of their tree, and that ``root``."""
    height = block.bit_length() - 1

    def close(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        tree = GrowingTree()
        for digest in rows.column("digest").to_pylist():
            tree.append(digest)
        root = tree.close(height if rows.column("n")[0].as_py() > block else 0)
        yield from (rows.append_column("witness", pa.array(map(bytes, tree.witnesses), pa.binary()))
                    .append_column("root", pa.array([root] * rows.num_rows, pa.binary())).to_batches())

    def appended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            begin = 0
            for start in np.flatnonzero(batch.column("at").to_numpy() % block == 0):
                if start > begin:
                    held.append(batch.slice(begin, start - begin))
                if held:
                    yield from close(held)
                held, begin = [], start
            if batch.num_rows > begin:
                held.append(batch.slice(begin))
        if held:
            yield from close(held)

    number = F.floor(F.col("at") / block)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in nodes.schema)
    grown = staged(nodes.repartition("tree", number).sortWithinPartitions("tree", "at")
                   .mapInArrow(appended, f"{schema}, witness binary, root binary"), "witnesses")
    if (grown.agg(F.max("n")).first()[0] or 0) <= block:
        return grown
    roots = (grown.where(F.col("at") % block == 0)
             .select("tree", number.alias("at"), F.ceil(F.col("n") / block).alias("n"), F.col("root").alias("digest")))
    above = _grown(roots, block).select("tree", F.col("at").alias("number"), F.col("witness").alias("rest"),
                                        F.col("root").alias("top"))
    return (grown.withColumn("number", number).join(above, ["tree", "number"])
            .withColumn("witness", F.concat("witness", "rest")).withColumn("root", F.col("top"))
            .drop("number", "rest", "top"))


def build_manifest(documents: DataFrame, carried: Column | None = None, block: int = 1024) -> DataFrame:
    """``doc_id, carried, leaf, witness, subroot, root`` for every document; digests and witnesses are binary.

    ``carried`` is any column over ``documents`` to keep beside the leaf, null
    by default. ``block``, a power of two, is the number of leaves that a task
    appends before it passes their root on.
    """
    if block < 2 or block & (block - 1):
        raise ValueError(f"a block holds a power of two of leaves, not {block}")
    language = F.coalesce(F.concat(F.lit("+"), "lang"), F.lit(""))  # a null comes first and equals itself
    leaves = staged(documents.select(
        language.alias("tree"), F.col("doc_id").alias("order"), leaf_digest(*map(F.col, FIELDS)).alias("digest"),
        F.col("doc_id"), (F.lit(None).cast("string") if carried is None else carried).alias("carried")), "leaves")
    grown = staged(_grown(_placed(leaves), block), "language-trees")
    subroots = grown.groupBy("tree").agg(F.first("root").alias("digest"))
    top = _grown(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest",
                                         F.col("tree").alias("language"))), block)
    top = top.select(F.col("language").alias("tree"), F.col("witness").alias("rest"), F.col("root").alias("top"))
    return grown.join(top, "tree").select(
        "doc_id", "carried", F.col("digest").alias("leaf"), F.concat("witness", "rest").alias("witness"),
        F.col("root").alias("subroot"), F.col("top").alias("root"))
