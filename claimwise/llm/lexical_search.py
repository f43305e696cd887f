"""Ranked search of a document table for a set of items, by shared terms.

A term is a run of letters, digits and characters outside ASCII, A-Z folded to
a-z. A document's score for an item adds, for every term of the item, the
term's weight (rare terms weigh more) times a saturating function of how often
the document holds it, damped for long documents. All of that is integer
arithmetic, so equal inputs give equal scores everywhere.

Documents are reduced to the terms that any item holds. Each task sorts a few
thousand of these vectors, frequent terms first, into a tree in which documents
share the path of their common beginning. Every node knows how often each term
occurs at most in a document below it, and how short its shortest document is.
That bounds the score of everything below, so an item descends depth first
into the best branch and leaves out branches that cannot reach its best
documents so far. Nothing else is left out: the result is exact.

Items are taken in blocks of bounded size, each against all documents. An item
without terms finds nothing, repeated items each get their own ranking, rows
with equal ids are separate documents, and rows without an id count in the
statistics but are never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm import text_blocks as tb
from claimwise.llm.staging import staged

BLOCK_TERMS = 1 << 14       # terms of the items that are searched for together
TREE_DOCUMENTS = 4096       # documents of one tree
LEAF_DOCUMENTS = 64         # a branch with no more documents is not divided
TREE_CELLS = 1 << 24        # nodes times terms of one tree


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def saturated(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds per unit of weight; grows with its occurrences, falls with the document's damping."""
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


@dataclass
class Vectors:
    """Documents as the terms they share with the items: ``terms`` and ``times`` between ``bounds``."""

    ids: np.ndarray
    damping: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    times: np.ndarray

    def ordered(self) -> Vectors:
        """Terms ascending within each document, and documents by their terms."""
        rows = np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))
        within = np.lexsort((self.terms, rows))
        terms, times = self.terms[within], self.times[within]
        raw, ends = terms.astype(">u4").tobytes(), 4 * self.bounds
        order = np.array(sorted(range(len(self.ids)), key=lambda k: raw[ends[k]:ends[k + 1]]), dtype=np.int64)
        lengths = np.diff(self.bounds)[order]
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        source = np.arange(bounds[-1]) + np.repeat(self.bounds[order] - bounds[:-1], lengths)
        return Vectors(self.ids[order], self.damping[order], bounds, terms[source], times[source])


class DocumentTree:
    """Term vectors that share the path of their common beginning, with bounds for everything below a node."""

    def __init__(self, vectors: Vectors, vocabulary: int):
        self.vectors = vectors = vectors.ordered()
        self.ranges, self.children = [(0, len(vectors.ids))], [[]]
        most, waiting = max(1, TREE_CELLS // max(1, vocabulary)), [(0, 0)]
        while waiting:
            node, depth = waiting.pop()
            parts, depth = self._divide(*self.ranges[node], depth)
            if len(parts) > 1 and len(self.ranges) + len(parts) <= most:
                for first, end in parts:
                    self.children[node].append(len(self.ranges))
                    if end - first > LEAF_DOCUMENTS:
                        waiting.append((len(self.ranges), depth + 1))
                    self.ranges.append((first, end))
                    self.children.append([])
        self.most = np.zeros((len(self.ranges), vocabulary), dtype=np.int32)
        self.least_damping = np.zeros(len(self.ranges), dtype=np.int64)
        for node in range(len(self.ranges) - 1, -1, -1):  # children have higher numbers than their parent
            if below := self.children[node]:
                self.most[node] = self.most[below].max(axis=0)
                self.least_damping[node] = self.least_damping[below].min()
            else:
                first, end = self.ranges[node]
                held = slice(vectors.bounds[first], vectors.bounds[end])
                np.maximum.at(self.most[node], vectors.terms[held], vectors.times[held])
                self.least_damping[node] = vectors.damping[first:end].min()

    def _divide(self, first: int, end: int, depth: int) -> tuple[list[tuple[int, int]], int]:
        """Documents by their next term that differs; neighbouring small groups stay together."""
        starts, ends = self.vectors.bounds[first:end], self.vectors.bounds[first + 1:end + 1]
        if end - first <= LEAF_DOCUMENTS:
            return [], depth
        while True:
            at = starts + depth
            inside = at < ends
            if not inside.any():
                return [], depth
            following = np.full(end - first, -1, dtype=np.int64)
            following[inside] = self.vectors.terms[at[inside]]
            cuts = np.flatnonzero(np.diff(following)) + 1
            if len(cuts):
                break
            depth += 1
        parts = [(first, first)]
        for a, b in zip([0, *cuts], [*cuts, end - first]):
            if first + b - parts[-1][0] <= LEAF_DOCUMENTS:
                parts[-1] = (parts[-1][0], int(first + b))
            else:
                parts.append((int(first + a), int(first + b)))
        return [part for part in parts if part[0] < part[1]], depth

    def search(self, item: Item, found: Best) -> None:
        """Add the documents that belong to the item's best."""
        waiting = self._promising([0], item, found)
        while waiting:
            bound, node = waiting.pop()
            if bound < found.needed():
                continue
            if below := self.children[node]:
                waiting += self._promising(below, item, found)
            else:
                found.add(*self._scores(*self.ranges[node], item))

    def _promising(self, nodes: list[int], item: Item, found: Best) -> list[tuple[int, int]]:
        """The nodes that may hold one of the item's best, after the highest score possible below each; the best is last."""
        times = self.most[np.ix_(nodes, item.terms)].astype(np.int64)
        bounds = saturated(times, self.least_damping[nodes][:, None]) @ item.weights
        return sorted((int(bound), node) for bound, node in zip(bounds, nodes) if bound >= found.needed())

    def _scores(self, first: int, end: int, item: Item) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.vectors
        begin = vectors.bounds[first]
        places = item.places[vectors.terms[begin:vectors.bounds[end]]]
        hits = np.flatnonzero(places >= 0)
        rows = np.searchsorted(vectors.bounds[first:end + 1], hits + begin, side="right") - 1
        parts = item.weights[places[hits]] * saturated(vectors.times[begin + hits], vectors.damping[first + rows])
        scores = np.zeros(end - first, dtype=np.int64)
        np.add.at(scores, rows, parts)
        return scores, vectors.ids[first:end]


@dataclass
class Item:
    """An item's distinct terms, their weights times their repeats, and each term's place among them (or -1)."""

    terms: np.ndarray
    weights: np.ndarray
    places: np.ndarray


class Best:
    """The highest scores above 0 so far, equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def needed(self) -> int:
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        likely = scores >= self.needed()
        if likely.any():
            scores, ids = np.concatenate((self.scores, scores[likely])), np.concatenate((self.ids, ids[likely]))
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


def _term_vectors(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, times``: each document's length in terms and its terms of the vocabulary."""
    size = len(vocabulary)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, times = [], [], []
            for block in tb.blocks(batch.column("text")):
                tokens = tb.terms(block)
                counts = np.diff(tokens.bounds)
                place = np.minimum(np.searchsorted(vocabulary, tokens.hashes), size - 1)
                known = vocabulary[place] == tokens.hashes
                pairs, repeats = np.unique(np.repeat(np.arange(block.rows), counts)[known] * size + place[known],
                                           return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(block.rows + 1) * size)
                held, repeats = (pairs % size).astype("<i4"), repeats.astype("<i4")
                lengths += counts.tolist()
                terms += [held[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                times += [repeats[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()),
                                              pa.array(terms, pa.binary()), pa.array(times, pa.binary())],
                                             ["doc_id", "n", "terms", "times"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        reduced, "doc_id long, n long, terms binary, times binary")


def _holding(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4"), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    table = (vectors.select("terms").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
             .toArrow())  # no more rows than the vocabulary has terms
    holding = np.zeros(size, dtype=np.int64)
    holding[table["term"].to_numpy()] = table["n"].to_numpy()
    return holding


def _search_block(documents: DataFrame, numbers: list[int], hashes: list[np.ndarray], k: int) -> DataFrame:
    """``item, doc_id, score``: every task's best documents for each item."""
    vocabulary = np.unique(np.concatenate(hashes))
    size = len(vocabulary)
    vectors = staged(_term_vectors(documents, vocabulary), "term-vectors")
    count, total = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = _holding(vectors, size)
    rank = np.empty(size, dtype=np.int64)
    rank[np.argsort(-holding, kind="stable")] = np.arange(size)  # frequent terms first
    weights = np.array([term_weight(count, int(n)) for n in holding], dtype=np.int64)
    queries = [np.unique(np.searchsorted(vocabulary, one), return_counts=True) for one in hashes]

    def damping(lengths: np.ndarray) -> np.ndarray:
        return 25 + 75 * lengths * count // total

    def item(query: tuple[np.ndarray, np.ndarray]) -> Item:
        terms, repeats = query
        places = np.full(size, -1, dtype=np.int32)
        places[rank[terms]] = np.arange(len(terms))
        return Item(rank[terms], weights[terms] * repeats, places)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            for begin in range(0, batch.num_rows, TREE_DOCUMENTS):
                part = batch.slice(begin, TREE_DOCUMENTS)
                terms, times = (part.column(name).to_pylist() for name in ("terms", "times"))
                tree = DocumentTree(Vectors(
                    part.column("doc_id").to_numpy(), damping(part.column("n").to_numpy()),
                    np.concatenate(([0], np.cumsum([len(one) // 4 for one in terms]))),
                    rank[np.frombuffer(b"".join(terms), "<i4")],
                    np.frombuffer(b"".join(times), "<i4").astype(np.int64)), size)
                for query, found in zip(queries, best):
                    tree.search(item(query), found)
        for number, found in zip(numbers, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(found.ids), pa.int64()), pa.array(found.ids), pa.array(found.scores)],
                ["item", "doc_id", "score"])

    return vectors.where("doc_id is not null and length(terms) > 0").mapInArrow(
        searched, "item long, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each item of ``item_id, text``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in tb.blocks(batch.column("text")):
                tokens = tb.terms(block)
                found += [tokens.hashes[a:b].tobytes() for a, b in zip(tokens.bounds[:-1], tokens.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("item"), batch.column("item_id"), pa.array(found, pa.binary())],
                                             ["item", "item_id", "terms"])

    id_type = items.schema["item_id"].dataType.simpleString()
    items = staged(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text")
                   .mapInArrow(hashed, f"item long, item_id {id_type}, terms binary"), "item-terms")
    named = items.where("length(terms) > 0")
    blocks = -(-(named.agg(F.sum(F.length("terms"))).first()[0] or 0) // (8 * BLOCK_TERMS))
    found = []
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "terms").collect()
        if rows:
            found.append(_search_block(documents, [row["item"] for row in rows],
                                       [np.frombuffer(row["terms"], np.uint64) for row in rows], k))
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score"))
