"""Nearest neighbours by inner product through learned partitions.

A graph links each vector of a bounded sample to its nearest neighbours. The
graph is cut into parts of about equal size so that few links cross. A small
classifier then learns which parts a vector's neighbours lie in. It places
every vector in its most probable part and sends a query to its several most
probable ones, whose vectors are compared exactly.

Vectors that are null, zero, of another length than the rest, or hold null or
non-finite values take no part. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.staging import staged

BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 2048


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors as rows in double precision, and where they stand in the array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(lengths == width)
    rows = vectors.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    usable = np.isfinite(rows).all(axis=1) & (rows != 0).any(axis=1)
    return rows[usable], at[usable]


def neighbour_graph(rows: np.ndarray, links: int) -> np.ndarray:
    """The places of each row's nearest other rows."""
    near = np.empty((len(rows), links), dtype=np.int64)
    for begin in range(0, len(rows), 1024):
        scores = rows[begin:begin + 1024] @ rows.T
        scores[np.arange(len(scores)), np.arange(begin, begin + len(scores))] = -np.inf
        near[begin:begin + 1024] = np.argpartition(-scores, links - 1, axis=1)[:, :links]
    return near


def cut_graph(near: np.ndarray, parts: int, sweeps: int = 30, slack: float = 1.1, seed: int = 1) -> np.ndarray:
    """A part for every node: parts grow from seeds, then nodes move to where most of their links lead."""
    rng = np.random.default_rng(seed)
    count, most = len(near), int(np.ceil(slack * len(near) / parts))
    source = np.concatenate([np.repeat(np.arange(count), near.shape[1]), near.ravel()])
    target = np.concatenate([near.ravel(), np.repeat(np.arange(count), near.shape[1])])
    part = rng.permutation(np.arange(count) % parts)
    for sweep in range(sweeps):
        links = np.bincount(source * parts + part[target], minlength=count * parts).reshape(count, parts)
        links = links + rng.random(links.shape) * 0.5
        order = np.argsort(-(links.max(axis=1) - links[np.arange(count), part]), kind="stable")
        sizes = np.zeros(parts, dtype=np.int64)
        wish = np.argsort(-links, axis=1)
        new = np.full(count, -1)
        for choice in range(parts):  # everyone still without a part asks for the next best; full parts turn away
            asking = order[new[order] < 0]
            if not len(asking):
                break
            wanted = wish[asking, choice]
            grouped = np.argsort(wanted, kind="stable")
            rank = np.arange(len(asking)) - np.searchsorted(wanted[grouped], wanted[grouped])
            taken = rank < (most - sizes)[wanted[grouped]]
            new[asking[grouped[taken]]] = wanted[grouped[taken]]
            sizes = np.bincount(new[new >= 0], minlength=parts)
        part = new
    return part


@dataclass
class Router:
    """One hidden layer that tells how probable each part is for a vector's neighbours."""

    inner: np.ndarray
    shift: np.ndarray
    outer: np.ndarray
    offset: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(rows @ self.inner + self.shift, 0) @ self.outer + self.offset


def train_router(rows: np.ndarray, shares: np.ndarray, hidden: int = 128, steps: int = 600, seed: int = 2) -> Router:
    """Fit the classifier to the shares of each row's neighbours per part (cross entropy, Adam)."""
    rng = np.random.default_rng(seed)
    scale = 1 / np.sqrt(np.mean(np.sum(rows ** 2, axis=1)))
    values = [rng.normal(0, scale * 1.4, (rows.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, 1 / np.sqrt(hidden), (hidden, shares.shape[1])), np.zeros(shares.shape[1])]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        pick = rng.integers(len(rows), size=min(1024, len(rows)))
        before = rows[pick] @ values[0] + values[1]
        active = np.maximum(before, 0)
        logits = active @ values[2] + values[3]
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - shares[pick]) / len(pick)
        back = (error @ values[2].T) * (before > 0)
        for k, slope in enumerate((rows[pick].T @ back, back.sum(axis=0), active.T @ error, error.sum(axis=0))):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            values[k] = values[k] - (0.01 * (1 - step / steps) * first[k] / (1 - 0.9 ** step)
                                     / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-9))
    return Router(*values)


def learn_partitions(rows: np.ndarray, parts: int, links: int = 20) -> Router:
    """Build the neighbour graph of the sample, cut it and train the router on the cut."""
    near = neighbour_graph(rows, min(links, len(rows) - 1))
    part = cut_graph(near, parts)
    shares = np.bincount((np.arange(len(rows))[:, None] * parts + part[near]).ravel(),
                         minlength=len(rows) * parts).reshape(len(rows), parts) + 2.0 * np.eye(parts)[part]
    return train_router(rows, shares / shares.sum(axis=1, keepdims=True))


@dataclass
class PartitionIndex:
    """A router, the vectors' length and how many parts a query visits."""

    router: Router
    width: int
    visits: int

    def parts(self, vectors: pa.Array, each: int) -> tuple[np.ndarray, np.ndarray]:
        """Where usable vectors stand in the array and their ``each`` most probable parts."""
        rows, at = matrix(vectors, self.width)
        return at, np.argsort(-self.router.logits(rows), axis=1, kind="stable")[:, :each]


def build_index(vectors: DataFrame, parts: int = 16, sample_rows: int = 8192, recall: float = 0.95,
                links: int = 20) -> PartitionIndex | None:
    """Learn the partitions from at most ``sample_rows`` vectors, chosen by a hash of their id.

    A query visits as many parts as hold, for the sample, the share ``recall``
    of all neighbours. None if there are no two usable vectors.
    """
    table = (vectors.where("vec_id is not null and embedding is not null").select("vec_id", "embedding")
             .orderBy(F.xxhash64(F.lit(3), "vec_id"), "vec_id").limit(sample_rows).toArrow().sort_by("vec_id"))
    lengths = [len(v) for v in table["embedding"]]
    width = max(set(lengths), key=lengths.count) if lengths else 0
    rows = matrix(table["embedding"], width)[0] if width else np.zeros((0, 0))
    if len(rows) < 2:
        return None
    parts = max(1, min(parts, len(rows) // 8))
    router = learn_partitions(rows, parts, links)
    logits = router.logits(rows)
    place = np.argsort(np.argsort(-logits, axis=1, kind="stable"), axis=1)
    held = np.take_along_axis(place, logits.argmax(axis=1)[neighbour_graph(rows, min(links, len(rows) - 1))], axis=1)
    visits = next(n for n in range(1, parts + 1) if (held < n).mean() >= recall)
    return PartitionIndex(router, width, visits)


def _routed(rows: DataFrame, index: PartitionIndex, each: int) -> DataFrame:
    """``part, id, vector``: each usable vector under its ``each`` most probable parts."""
    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, parts = index.parts(batch.column("vector"), each)
            row = pa.array(np.repeat(at, parts.shape[1]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts.ravel().astype(np.int32)), batch.column("id").take(row), batch.column("vector").take(row)],
                ["part", "id", "vector"])

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.mapInArrow(routed, f"part int, id long, vector {kind}")


def _nearest(width: int, k: int):
    def nearest(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [[], [], []]
        rows, at = matrix(vectors["vector"], width) if vectors.num_rows else (np.zeros((0, width)), np.zeros(0, np.int64))
        ids = vectors["id"].to_numpy()[at]
        asked, at = matrix(queries["vector"], width) if queries.num_rows else (np.zeros((0, width)), at)
        names = queries["id"].to_numpy()[at] if queries.num_rows else []
        for begin in range(0, len(asked) if len(ids) else 0, 128):
            scores = asked[begin:begin + 128] @ rows.T
            scores[ids[None, :] == names[begin:begin + 128, None]] = -np.inf
            least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            for name, query, line, bound in zip(names[begin:], asked[begin:], scores, least):
                # All that may tie with the last place are scored again, one by one in the same way.
                close = np.flatnonzero((line >= bound - 1e-9 * (1 + abs(bound))) & (line > -np.inf))
                exact = np.einsum("ij,j->i", rows[close], query)
                best = np.lexsort((ids[close], -exact))[:k]
                out[0].append(np.full(len(best), name))
                out[1].append(ids[close[best]])
                out[2].append(exact[best])
        flat = [np.concatenate(values) if values else np.zeros(0) for values in out]
        return pa.table({"query_id": pa.array(flat[0].astype(np.int64)), "vec_id": pa.array(flat[1].astype(np.int64)),
                         "score": pa.array(flat[2].astype(np.float64))})

    return nearest


def search(vectors: DataFrame, is_query: Column, k: int = 20, index: PartitionIndex | None = None) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other vectors found for each query row.

    Queries are rows of ``vectors`` (``vec_id``, ``embedding``) that meet
    ``is_query``. Within a part, vectors and queries are dealt out in blocks of
    bounded size, so no part has to fit into one task.
    """
    spark = vectors.sparkSession
    index = index or build_index(vectors)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("id"),
                                                      F.col("embedding").alias("vector"), is_query.alias("asks"))
    placed = staged(_routed(rows.select("id", "vector"), index, 1), "placed-vectors")
    asked = staged(_routed(rows.where("asks").select("id", "vector"), index, index.visits), "routed-queries")
    sizes = (placed.groupBy("part").agg((F.floor(F.count("*") / BLOCK_VECTORS) + 1).cast("int").alias("blocks"))
             .join(asked.groupBy("part").agg((F.floor(F.count("*") / BLOCK_QUERIES) + 1).cast("int").alias("groups")), "part"))

    def dealt(table: DataFrame, own: str, other: str, own_name: str, other_name: str) -> DataFrame:
        """One share of the table's own blocks, repeated for every block of the other side."""
        return (table.join(F.broadcast(sizes), "part")  # one row per part
                .withColumn(own_name, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("part", "block", "group", "id", "vector"))

    keys = ["part", "block", "group"]
    found = (dealt(asked, "groups", "blocks", "group", "block").groupBy(*keys)
             .cogroup(dealt(placed, "blocks", "groups", "block", "group").groupBy(*keys))
             .applyInArrow(_nearest(index.width, k), "query_id long, vec_id long, score double"))
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))  # k rows per visited block
            .select("query_id", F.posexplode("best").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"))
