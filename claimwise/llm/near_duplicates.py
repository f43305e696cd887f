"""Near-duplicate documents: linked when their word shingles overlap by 80 per cent.

A text is the set of its distinct runs of ``width`` words, A-Z folded to a-z;
a text of fewer words is one shingle, a text without words is the empty set
and is linked with nothing. Texts with equal sets are one class and enter the
comparison once.

MinHash signatures, cut into bands, propose pairs of classes. A proposal is
checked in steps: after every batch of signature positions the posterior of
its similarity (uniform prior) is looked at, and the pair is given up when the
chance that it still reaches the threshold falls below ``miss``. Surviving
pairs are confirmed on their full sets.

Large groups of near copies are not expanded into pairs. Members of a bucket
are first compared with one leader each, and the confirmed links merged into
components. Afterwards only members of different components still have to be
compared, and of those only the ones outside a bucket's largest component with
the rest of the bucket, so no link between two components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm import text_blocks as tb
from claimwise.llm.components import connect
from claimwise.llm.staging import staged


@dataclass(frozen=True)
class Rule:
    """Shingle width, similarity in per cent, signature layout and the accepted chance of missing a pair."""

    width: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 6
    batch: int = 32
    miss: float = 1e-6

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for block in tb.blocks(texts):
        words = tb.words(block, fold_case=True)
        joined = words.hashes
        for k in range(1, width):
            joined = tb.combine(joined[:-1], words.hashes[k:]) if len(joined) > 1 else joined[:0]
        for first, last in zip(words.bounds[:-1], words.bounds[1:]):
            if last - first >= width:
                yield np.unique(joined[first:last - width + 1])
            elif last > first:
                whole = np.uint64(last - first)
                for value in words.hashes[first:last]:
                    whole = tb.combine(np.array([whole]), np.array([value]))[0]
                yield np.array([whole], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)


def signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The smallest of each of many hashes over the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for begin in range(0, len(low), 2048):
        part = (low[begin:begin + 2048] ^ shifts[:, None]) * factors[:, None]
        np.minimum(smallest, part.min(axis=1), out=smallest)
    return smallest


def _hash_family(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return (rng.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, count, dtype=np.uint32))


def least_matches(rule: Rule) -> list[tuple[int, int]]:
    """(positions compared, matches needed to go on) after each batch of the signature.

    With a uniform prior and m of n positions equal, the similarity follows a
    Beta(m + 1, n - m + 1) distribution; its chance of exceeding t equals that
    of at most m successes in n + 1 trials of probability t.
    """
    t, steps = rule.percent / 100, []
    for n in range(rule.batch, rule.hashes + 1, rule.batch):
        trials, mass, chance, needed = n + 1, (1 - t) ** (n + 1), 0.0, 0
        for m in range(n + 1):
            chance += mass
            if chance >= rule.miss:
                needed = m
                break
            mass *= (trials - m) / (m + 1) * t / (1 - t)
        steps.append((n, needed))
    return steps


def measure(documents: DataFrame, rule: Rule) -> DataFrame:
    """``doc_id, n_shingles, class_key, signature`` of every document."""
    factors, shifts = _hash_family(rule.hashes)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for shingles in shingle_sets(batch.column("text"), rule.width):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(signature(shingles, factors, shifts).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "class_key", "signature"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measured, "doc_id long, n_shingles long, class_key binary, signature binary")


def bands(classes: DataFrame, rule: Rule) -> DataFrame:
    """``id, n, bucket``: one row per class and band; classes that agree on a whole band share a bucket."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint32)
            rows = rows.reshape(batch.num_rows, rule.bands, rule.rows).astype(np.uint64)
            bucket = np.broadcast_to(tb.mix(np.arange(1, rule.bands + 1, dtype=np.uint64)), rows.shape[:2])
            for k in range(rule.rows):
                bucket = tb.combine(bucket, rows[:, :, k])
            spread = np.repeat(np.arange(batch.num_rows), rule.bands)
            band = np.tile(np.arange(rule.bands, dtype=np.int32), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(spread)), batch.column("n").take(pa.array(spread)), pa.array(band),
                 pa.array(bucket.reshape(-1).view(np.int64))], ["id", "n", "band", "bucket"])

    return classes.select("id", "n", "signature").mapInArrow(cut, "id long, n long, band int, bucket long")


def _similar_signatures(rule: Rule) -> Column:
    steps = least_matches(rule)

    @F.pandas_udf("boolean")
    def similar(left, right):
        a = np.frombuffer(b"".join(left), dtype=np.uint32).reshape(len(left), rule.hashes)
        b = np.frombuffer(b"".join(right), dtype=np.uint32).reshape(len(right), rule.hashes)
        alive, matches, seen = np.arange(len(left)), np.zeros(len(left), dtype=np.int64), 0
        for n, needed in steps:
            matches = matches + (a[alive, seen:n] == b[alive, seen:n]).sum(axis=1)
            going_on = matches >= needed
            alive, matches, seen = alive[going_on], matches[going_on], n
        out = np.zeros(len(left), dtype=bool)
        out[alive] = True
        return left.__class__(out)

    return similar("left_signature", "right_signature")


def _confirmed(percent: int) -> Column:
    @F.pandas_udf("boolean")
    def linked(left, right):
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
            shared = len(a) + len(b) - len(np.union1d(a, b))
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return left.__class__(out)

    return linked("left_set", "right_set")


def _full_sets(documents: DataFrame, ids: DataFrame, rule: Rule) -> DataFrame:
    """``id, shingles`` of the documents whose ids are asked for."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles.tobytes() for shingles in shingle_sets(batch.column("text"), rule.width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    return texts.mapInArrow(sets, "id long, shingles binary")


def verify(pairs: DataFrame, classes: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the threshold."""
    signatures = classes.select("id", "signature")
    likely = staged(
        pairs.join(signatures.toDF("a", "left_signature"), "a").join(signatures.toDF("b", "right_signature"), "b")
        .where(_similar_signatures(rule)).select("a", "b"), "likely-pairs")

    return (likely.join(sets.toDF("a", "left_set"), "a").join(sets.toDF("b", "right_set"), "b")
            .where(_confirmed(rule.percent)).select("a", "b"))


def _leader_pairs(rows: DataFrame) -> DataFrame:
    """Each member of a bucket with one member of the bucket's largest component, if in another one.

    The leader is the smallest id after flipping the bits that the bucket's
    key has set, so different buckets of the same documents choose different
    leaders.
    """
    flipped = F.col("id").bitwiseXOR(F.col("bucket"))
    parts = rows.groupBy("bucket", "component").agg(F.count("*").alias("size"), F.min(flipped).alias("first"))
    leaders = (parts.groupBy("bucket")
               .agg(F.count("*").alias("parts"), F.max(F.struct("size", "component", "first")).alias("main"))
               .where("parts > 1").select("bucket", F.col("main.component").alias("main"),
                                          F.col("main.first").bitwiseXOR(F.col("bucket")).alias("leader")))
    return rows.join(leaders, "bucket").where("component <> main").select("id", F.col("leader").alias("other"))


def _shingle_weights(sets: DataFrame, slots: int) -> np.ndarray:
    """How often shingles of each of ``slots`` hash slots occur: a table of fixed size."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, dtype=np.int64)
        for batch in batches:
            for shingles in batch.column("shingles"):
                slot = np.frombuffer(shingles.as_py(), dtype=np.uint64) % np.uint64(slots)
                total += np.bincount(slot.astype(np.int64), minlength=slots) if len(slot) > slots // 8 else 0
                if len(slot) <= slots // 8:
                    np.add.at(total, slot.astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "times"])

    table = (sets.select("shingles").mapInArrow(counted, "slot long, times long")
             .groupBy("slot").agg(F.sum("times").alias("times")).toArrow())
    weights = np.zeros(slots, dtype=np.int64)
    weights[table["slot"].to_numpy()] = table["times"].to_numpy()
    return weights


def _remaining_pairs(rows: DataFrame, sets: DataFrame, rule: Rule, slots: int = 1 << 18) -> DataFrame:
    """Members of shared buckets that are in different components and can still reach the threshold.

    When both sets are sorted with rare shingles first, two sets that overlap
    enough share a shingle near their beginnings, at places that leave enough
    shingles to come. That holds for any common order, so no link is lost;
    rare-first keeps texts apart that merely share a widespread passage.
    """
    mixed = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = rows.join(mixed, "bucket", "left_semi").select("id", "component").distinct()
    sets = staged(sets.join(members, "id"), "undecided-sets")
    weights, percent = _shingle_weights(sets, slots), rule.percent

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, counts, places, sizes = [np.zeros(0, np.uint64)], [], [np.zeros(0, np.int64)], []
            for shingles in batch.column("shingles"):
                values = np.frombuffer(shingles.as_py(), dtype=np.uint64)
                values = values[np.lexsort((values, weights[(values % np.uint64(slots)).astype(np.int64)]))]
                length = len(values) - -(-percent * len(values) // 100) + 1
                tokens.append(values[:length])
                places.append(np.arange(length))
                counts.append(length)
                sizes.append(len(values))
            row = pa.array(np.repeat(np.arange(batch.num_rows), np.array(counts, dtype=np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(tokens).view(np.int64)), batch.column("id").take(row),
                 batch.column("component").take(row), pa.array(sizes, pa.int64()).take(row),
                 pa.array(np.concatenate(places))], ["bucket", "id", "component", "n", "place"])

    starts = staged(sets.mapInArrow(beginnings, "bucket long, id long, component long, n long, place long"),
                    "set-beginnings")
    parts = starts.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    main = (parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.max(F.struct("size", "component")).alias("main"))
            .where("parts > 1").select("bucket", F.col("main.component").alias("main")))
    outside = (starts.join(main, "bucket").where("component <> main")
               .select("bucket", F.col("id").alias("other"), F.col("component").alias("part"),
                       F.col("n").alias("m"), F.col("place").alias("at")))
    # An overlap of at least percent / (100 + percent) of both sizes together is needed.
    # For the first shingle that both share, everything shared lies at or after its places.
    possible = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("at"))
    return (starts.join(outside, "bucket")
            .where((F.col("component") != F.col("part"))
                   & ((100 + percent) * possible >= percent * (F.col("n") + F.col("m")))).select("id", "other"))


def near_duplicates(documents: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id that links lead to, the document
    itself included, and a document is kept when it is its own component's
    smallest. Null and empty texts have no shingles and stand alone. A row
    without an id is never linked: it has no component and is kept. Other
    columns of the input play no part.
    """
    measured = staged(measure(documents, rule), "shingle-counts")
    named = measured.where("n_shingles > 0 and doc_id is not null")
    classes = staged(named.groupBy("class_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
                                                    F.first("signature").alias("signature")), "shingle-classes")
    banded = bands(classes, rule)
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    banded = staged(banded.join(shared, "bucket", "left_semi"), "shared-buckets")
    # Texts are moved once: only those of documents that share a bucket are ever compared in full.
    sets = staged(_full_sets(documents, banded.select("id").distinct(), rule), "full-sets")
    components = None
    for stage in ("first bands", "leaders", "rest"):
        if components is None:
            rows = banded.where(F.col("band") < 4).withColumn("component", F.col("id"))
        else:
            rows = (banded.join(components.toDF("id", "component"), "id", "left")
                    .withColumn("component", F.coalesce("component", "id")))
        pairs = _remaining_pairs(rows, sets, rule) if stage == "rest" else _leader_pairs(rows)
        pairs = staged(pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct(),
                       "candidate-pairs")
        links = verify(pairs, classes, sets, rule)
        if components is not None:  # what was connected before stays connected
            links = links.unionByName(components.where("node <> component").toDF("a", "b"))
        components = connect(links)
    groups = (classes.select("class_key", "id").join(components.toDF("id", "component"), "id", "left")
              .select("class_key", F.coalesce("component", "id").alias("component_id")))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (measured.select("doc_id", "n_shingles", "class_key").join(groups, "class_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), alone).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
