"""Toxicity scores from averaged subword embeddings.

A word is the bag of its hashed byte n-grams, its two ends included, so a
misspelt or inflected word shares most of its vectors with the word it comes
from. The vectors of a passage's words are averaged and go into a linear
softmax of two classes; vectors and softmax are trained together. A document
is as toxic as its most toxic passage, because one insult in a long text is
still an insult.

Null and empty texts hold no word and get score 0; repeated rows get equal
scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm import text_blocks as tb
from claimwise.llm.labelled import labelled_sample

TOXIC_SCORE = 0.5
PASSAGE_WORDS = 6
SIZES = (3, 4, 5)
BUCKET_BITS = 16
_GAP = 32

# Letters, digits and all bytes of non-ASCII characters belong to words; the rest separates them.
_FOLD = np.full(256, _GAP, dtype=np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass
class Passages:
    """Folded bytes of a block with a gap around each text, and where words and texts begin."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def fold(block: tb.Block) -> Passages:
    owner = np.repeat(np.arange(block.rows), np.diff(block.bounds))
    codes = np.full(len(block.data) + block.rows + 1, _GAP, dtype=np.uint8)
    codes[np.arange(len(block.data)) + owner + 1] = _FOLD[block.data]
    inside = codes != _GAP
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    return Passages(codes, starts, ends, np.searchsorted(starts, block.bounds + np.arange(block.rows + 1)))


def ngrams(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: which positions begin an n-gram of one word, and the n-gram's bucket."""
    inside = codes != _GAP
    wide = codes.astype(np.uint32)
    value, whole = wide[:-1] * np.uint32(257) + wide[1:], np.ones(max(len(codes) - 1, 0), dtype=bool)
    for size in range(3, SIZES[-1] + 1):
        if len(value) < 2:
            return
        value = value[:-1] * np.uint32(0x01000193) + wide[size - 1:]
        whole = whole[:-1] & inside[size - 2:-1]
        if size in SIZES:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield whole, (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Per bucket, how much its vector adds to the toxic class over the other one."""

    weights: np.ndarray
    bias: float

    def worst_passages(self, texts: pa.Array) -> np.ndarray:
        """Highest mean word weight over any ``PASSAGE_WORDS`` successive words; -inf without words."""
        out = np.full(len(texts), -np.inf)
        for block in tb.blocks(texts):
            text = fold(block)
            if not len(text.starts):
                continue
            total, count = np.zeros(len(text.codes) + 1), np.zeros(len(text.codes) + 1)
            for whole, bucket in ngrams(text.codes):
                total[1:len(whole) + 1] += np.where(whole, self.weights[bucket], 0)
                count[1:len(whole) + 1] += whole
            total, count = np.cumsum(total), np.cumsum(count)
            words = ((total[text.ends] - total[text.starts - 1])
                     / np.maximum(count[text.ends] - count[text.starts - 1], 1))
            first, last = text.bounds[:-1], text.bounds[1:]
            until = np.repeat(last, last - first)
            begin = np.arange(len(words))
            end = np.minimum(begin + PASSAGE_WORDS, until)
            run = np.concatenate(([0.0], np.cumsum(words)))
            means = (run[end] - run[begin]) / (end - begin)
            partial = (end - begin < PASSAGE_WORDS) & (begin != np.repeat(first, last - first))
            means[partial] = -np.inf
            filled = np.flatnonzero(last > first)
            out[block.first_row + filled] = np.maximum.reduceat(means, first[filled])
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """Softmax probability of the toxic class for the worst passage of each whole text."""
        worst = self.worst_passages(texts)
        return np.where(np.isneginf(worst), 0.0, 1 / (1 + np.exp(-np.clip(worst + self.bias, -30, 30))))


class _Bags:
    """Groups of members in one flat array, such as the words of passages."""

    def __init__(self, members: np.ndarray, sizes: np.ndarray):
        self.members, self.sizes = members, sizes
        self.firsts = np.cumsum(sizes) - sizes

    def take(self, groups: np.ndarray) -> _Bags:
        sizes = self.sizes[groups]
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return _Bags(self.members[np.repeat(self.firsts[groups], sizes) + inner], sizes)

    def means(self, values: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(values[self.members], self.firsts)
        return (sums.T / self.sizes.astype(values.dtype)).T

    def index(self) -> None:
        """Prepare ``spread``: where each member occurs, when members are numbered without gaps."""
        order = np.argsort(self.members, kind="stable")
        self.groups = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        self.runs = np.flatnonzero(np.diff(self.members[order], prepend=-1))

    def spread(self, gradient: np.ndarray) -> np.ndarray:
        """Gradient of the members' values, given that of the groups' means."""
        return np.add.reduceat((gradient / self.sizes[:, None].astype(gradient.dtype))[self.groups], self.runs)


def _descend(state: dict, passages: _Bags, words: _Bags, label: np.ndarray, steps: int) -> None:
    """Gradient steps with momentum on the embeddings and the softmax, over the given passages; both labels weigh the same."""
    names, place = np.unique(passages.members, return_inverse=True)
    passages, words = _Bags(place, passages.sizes), words.take(names)
    used, place = np.unique(words.members, return_inverse=True)
    words = _Bags(place, words.sizes)
    passages.index()
    words.index()
    values = [state["vectors"][used], state["softmax"], state["bias"]]
    speed, largest = [np.zeros_like(v) for v in values], [0.0] * 3
    rates = (0.3, 0.02, 0.02)
    weight = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1)).astype(np.float32)
    label = label.astype(np.float32)
    for _ in range(steps):
        means = passages.means(words.means(values[0]))
        error = weight * (1 / (1 + np.exp(-np.clip(means @ values[1] + values[2], -30, 30))) - label)
        slope = words.spread(passages.spread(np.outer(error, values[1])))
        # Steps in proportion to the gradient keep rare n-grams near zero; common toxic ones grow.
        for k, gradient in enumerate((slope, means.T @ error, np.array([error.sum()]))):
            largest[k] = max(largest[k], float(np.abs(gradient).max()), 1e-12)
            speed[k] = 0.8 * speed[k] - rates[k] * gradient / largest[k]
            values[k] = values[k] + speed[k]
    state["vectors"][used], state["softmax"], state["bias"] = values


def train(texts: list[str], toxic: np.ndarray, rounds: int = 6, steps: int = 20, width: int = 4,
          seed: int = 9) -> ToxicityModel:
    """Train embeddings and softmax on passages of labelled texts.

    Most of a toxic text is harmless, so each toxic text stands in with its
    passage of highest score only. Clean texts contribute their own passages
    of highest score, gathered round after round, and random ones.
    """
    text = fold(next(tb.blocks(pa.array(texts, pa.large_string()), 1 << 40)))
    spelled = text.codes.tobytes()
    names, word = np.unique(np.array([spelled[a:b] for a, b in zip(text.starts, text.ends)], dtype=object),
                            return_inverse=True)
    gap = bytes([_GAP])
    codes = np.frombuffer(gap + gap.join(names) + gap, dtype=np.uint8)
    starts = np.flatnonzero(codes == _GAP)[:-1]
    found = [(np.flatnonzero(whole), bucket[whole]) for whole, bucket in ngrams(codes)]
    at = np.concatenate([positions for positions, _ in found])
    owner = np.searchsorted(starts, at, side="right") - 1
    words = _Bags(np.concatenate([bucket for _, bucket in found])[np.argsort(owner, kind="stable")],
                  np.bincount(owner, minlength=len(names)))

    in_text = np.arange(len(word)) - np.repeat(text.bounds[:-1], np.diff(text.bounds))
    firsts = np.flatnonzero(in_text % (PASSAGE_WORDS // 2) == 0)
    until = text.bounds[np.searchsorted(text.bounds, firsts, side="right")]
    sizes = np.minimum(PASSAGE_WORDS, until - firsts)
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passages = _Bags(word[np.repeat(firsts, sizes) + inner], sizes)
    passage_text = np.searchsorted(text.bounds, firsts, side="right") - 1
    label = toxic[passage_text].astype(np.float64)

    rng = np.random.default_rng(seed)
    state = {"vectors": np.zeros((1 << BUCKET_BITS, width), dtype=np.float32), "softmax": rng.normal(0, 0.3, width).astype(np.float32),
             "bias": np.zeros(1, dtype=np.float32)}
    # First guess at the passages that make a text toxic: n-grams more frequent in toxic texts.
    share = []
    for value in (1, 0):
        times = np.bincount(word, np.repeat(toxic == value, np.diff(text.bounds)), len(names))
        grams = np.bincount(words.members, np.repeat(times, words.sizes), 1 << BUCKET_BITS) + 2
        share.append(grams / grams.sum())
    scores = passages.means(words.means(np.log(share[0] / share[1])))
    clean, hard = np.flatnonzero(label == 0), np.zeros(0, dtype=np.int64)
    for _ in range(rounds):
        ranked = np.lexsort((-scores, passage_text))
        top = ranked[np.unique(passage_text[ranked], return_index=True)[1]]
        hard = np.union1d(hard, top[label[top] == 0])
        picked = np.concatenate([top[label[top] == 1], hard,
                                 rng.choice(clean, min(len(clean), 4 * len(texts)), replace=False)])
        _descend(state, passages.take(picked), words, label[picked], steps)
        scores = passages.means(words.means(state["vectors"] @ state["softmax"]))
    return ToxicityModel(state["vectors"] @ state["softmax"], float(state["bias"][0]))


def careful_cut(values: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The value with the least error, where flagging a clean text counts four times as much as missing a toxic one.

    ``values`` ascend; ``clean`` and ``toxic`` tell how many texts of each kind have the value.
    """
    right = 4 * np.cumsum(clean) / max(clean.sum(), 1) - np.cumsum(toxic) / max(toxic.sum(), 1)
    best = np.flatnonzero(right >= right.max() - 1e-12)
    k = int(best[len(best) // 2])
    return float((values[k] + values[min(k + 1, len(values) - 1)]) / 2)


def judged_cut(model: ToxicityModel, documents: DataFrame, labels: DataFrame, learned: list) -> float:
    """Where toxic begins, by the worst passages of all labelled documents that were not learned from.

    Long documents have more passages that may look toxic, so documents of
    every length take part. The driver gets counts per rounded value. If one
    kind of document was learned from in full, those learned from judge too.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.worst_passages(batch.column("text")))],
                                             ["doc_id", "worst"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.min("toxic").alias("toxic"))
    spare = ~F.col("doc_id").isin(learned)
    counts = (documents.select("doc_id", "text").mapInArrow(judged, f"doc_id {kind}, worst double").join(marks, "doc_id")
              .where(F.col("worst") > float("-inf")).groupBy(F.round("worst", 3).alias("value"))
              .agg(*(F.count_if((F.col("toxic") == toxic) & among) for among in (spare, F.lit(True)) for toxic in (0, 1)))
              .orderBy("value").collect())
    values, *counts = np.array(counts, dtype=np.float64).T
    return careful_cut(values, *(counts[:2] if counts[0].any() and counts[1].any() else counts[2:]))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                       max_rows: int = 1600, max_chars: int = 3000) -> ToxicityModel:
    """Learn from at most ``max_rows`` toxic and twice as many clean labelled documents.

    Learning uses labelled documents of at most ``max_chars`` characters, which
    bounds what the driver holds. A quarter of them is left out, to judge with
    all other labelled documents, of any length, where toxic begins.
    Without labelled documents of both kinds no document is toxic.
    """
    met = F.lit(True) if usable is None else usable
    short = documents.where(F.length("text") <= max_chars)
    known = labels.join(short.select("doc_id"), "doc_id", "left_semi")
    rows = [row for toxic, share in ((1, 1), (0, 2))
            for row in labelled_sample(short, known, "toxic", share * max_rows, met & (F.col("toxic") == toxic)).collect()]
    rows.sort(key=lambda row: (row["label"], row["doc_id"], row["text"]))
    texts, toxic = [row["text"] for row in rows], np.array([row["label"] for row in rows])
    ids = [row["doc_id"] for row in rows]
    has_words = np.array([bool(len(fold(block).starts)) for text in texts
                          for block in tb.blocks(pa.array([text or " "]))], dtype=bool)
    texts, ids, toxic = list(compress(texts, has_words)), list(compress(ids, has_words)), toxic[has_words]
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), -30.0)
    learned = np.ones(len(texts), dtype=bool)
    for value in (0, 1):
        learned[np.flatnonzero(toxic == value)[::4]] = (toxic == value).sum() < 40
    model = train(list(compress(texts, learned)), toxic[learned])
    model.bias = -judged_cut(model, documents.where(met), labels, list(compress(ids, learned)))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every document, from ``doc_id`` and ``text``."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))],
                                             ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def keep_harmless_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column("text")) < TOXIC_SCORE))

    return documents.mapInArrow(kept, documents.schema)
