"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from claimwise.llm import lexical_search
from claimwise.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, score string, terms int"


def _terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in term) for term in TERM.findall(text or "")]


def _expected(documents, items, k):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text, *_ in documents]
    lengths = [sum(held.values()) for _, held in counts if held]
    n_documents, total, found = len(lengths), sum(lengths), Counter()
    holding = Counter(term for _, held in counts for term in held)
    for item_id, text in items:
        ranked = []
        for doc_id, held in counts:
            if doc_id is None or not held:
                continue
            m = 100 - 75 + 75 * sum(held.values()) * n_documents // total
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[term] + 1)))
                        * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * m)) for term in _terms(text) if term in held)
            if score > 0:
                ranked.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(ranked)[:k], 1):
            found[item_id, rank, doc_id, -score] += 1
    return found


def _tables():
    rng = random.Random(3)
    vocabulary = [f"w{k}" if k % 7 else f"Wé{k}" for k in range(300)]
    weights = [1 / (k + 1) for k in range(300)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 60, 200]))) for _ in range(700)]
    texts += [None, "", "...", "w1-W1_w1", "w2 " * 30_000, *texts[:40], *["w3 w4 w5 w250"] * 200]
    documents = [(k, text, "clash", 1) for k, text in enumerate(texts)] + [(None, texts[0], None, None), (5, "w250 w251", None, 2)]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for k in range(25)]
    return documents, items + [(3, "w1, w1; w3 w250"), (3, "w1, w1; w3 w250"), (90, None), (91, "?!"), (92, "absent"), (None, "W2")]


@pytest.mark.parametrize("block_terms", [60, 1 << 14])
def test_rankings_equal_brute_force(spark, monkeypatch, block_terms):
    documents, items = _tables()
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    found = search_documents(spark.createDataFrame(documents, DOCUMENTS).repartition(3),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter(tuple(row) for row in found) == _expected(documents, items, 10)


def test_documents_of_every_tree_are_ranked(spark, monkeypatch):
    """One task holds several trees, and the later ones hold better documents than the first."""
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", 50)
    documents = [(k, "alpha " * (1 + k // 50) + "beta " * (k % 7), None, None) for k in range(400)]
    items = [(1, "alpha"), (2, "alpha beta")]
    found = search_documents(spark.createDataFrame(documents, DOCUMENTS).coalesce(1),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter(tuple(row) for row in found) == _expected(documents, items, 10)


@pytest.mark.parametrize("leaf, cells", [(1, 1 << 24), (5, 1 << 24), (5, 400), (64, 1 << 24)])
def test_every_shape_of_tree_finds_the_best(monkeypatch, leaf, cells):
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(lexical_search, "TREE_CELLS", cells)
    rng = np.random.default_rng(leaf)
    held = [np.flatnonzero(rng.random(40) < 1 / np.arange(2, 42)) for _ in range(600)]
    bounds, terms = np.cumsum([0, *map(len, held)]), np.concatenate(held)
    times, damping = rng.integers(1, 6, len(terms)), rng.integers(25, 300, 600)
    tree = lexical_search.DocumentTree(lexical_search.Vectors(np.arange(600), damping, bounds, terms, times), 40)
    for _ in range(30):
        wanted = np.sort(rng.choice(40, 6, replace=False))
        places = np.full(40, -1)
        places[wanted] = np.arange(6)
        weights, best = rng.integers(1, 5000, 6), lexical_search.Best(10)
        tree.search(lexical_search.Item(wanted, weights, places), best)
        scores = [sum(int(weights[places[t]]) * (10**9 * int(n) // (1000 * int(n) + 8 * int(damping[k])))
                      for t, n in zip(terms[a:b], times[a:b]) if places[t] >= 0)
                  for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]
        expected = sorted((-score, k) for k, score in enumerate(scores) if score)[:10]
        assert list(zip((-best.scores).tolist(), best.ids.tolist())) == expected


def test_branches_below_the_best_are_left_out():
    """A tree of two languages: an item of one visits no leaf of the other."""
    terms = np.array([[0, 2 + k % 50] if k < 1000 else [1, 60 + k % 50] for k in range(2000)]).ravel()
    tree = lexical_search.DocumentTree(lexical_search.Vectors(
        np.arange(2000), np.full(2000, 100), np.arange(0, 4001, 2), terms, np.ones(4000, np.int64)), 120)
    visited = []
    scores = tree._scores
    tree._scores = lambda first, end, item: visited.append((first, end)) or scores(first, end, item)
    places = np.full(120, -1)
    places[[0, 5]] = [0, 1]
    best = lexical_search.Best(10)
    tree.search(lexical_search.Item(np.array([0, 5]), np.array([10, 5000]), places), best)
    assert best.ids.tolist() == list(range(3, 503, 50)) and all(end <= 1000 for _, end in visited) and len(visited) < 5


def test_a_second_tree_is_left_out_only_when_it_holds_nothing_better():
    """Ten good documents from one tree do not hide better ones of the next; worse ones cost no visit."""
    def tree(first, times):
        return lexical_search.DocumentTree(lexical_search.Vectors(
            np.arange(first, first + 20), np.full(20, 100), np.arange(21), np.zeros(20, np.int64), np.full(20, times)), 1)

    item = lexical_search.Item(np.array([0]), np.array([1000]), np.array([0]))
    best = lexical_search.Best(10)
    for first, times in ((0, 2), (100, 5)):
        tree(first, times).search(item, best)
    assert best.ids.tolist() == list(range(100, 110))
    poor = tree(200, 1)
    poor._scores = None  # a visit would call it
    poor.search(item, best)
    assert best.ids.tolist() == list(range(100, 110))


@pytest.mark.parametrize("documents, items", [([], [(1, "a")]), ([(1, "a", None, None)], [])])
def test_empty_tables(spark, documents, items):
    assert search_documents(spark.createDataFrame(documents, DOCUMENTS),
                            spark.createDataFrame(items, "item_id long, text string")).count() == 0
