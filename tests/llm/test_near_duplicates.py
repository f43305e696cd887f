"""Near-duplicate groups against a brute-force comparison of all shingle sets."""

import random

import pytest

from claimwise.llm.components import connect
from claimwise.llm.near_duplicates import Rule, near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def _shingles(text, width):
    words = [w for w in _fold(text or "").split() if w]
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}


def _fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _groups(rows, width):
    sets = {i: _shingles(t, width) for i, t, _ in rows if i is not None}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    rng = random.Random(width)
    rows, number = [], 0
    for base in range(12):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 40, 120]))]
        for _ in range(rng.randint(1, 9)):
            copy = [w.upper() if rng.random() < 0.2 else w for w in words]
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 99)}"
            rows.append((number, " \n".join(copy), "clash"))
            number += 7
    rows += [(-5, None, None), (5000, "", None), (5001, " \t ", None), (5002, "one", None), (5003, "ONE", None), (None, "one", None)]
    rng.shuffle(rows)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), Rule(width=width)).collect()
    expected = _groups(rows, width)
    assert len(found) == len(rows)
    for row in found:
        if row["doc_id"] is None:
            assert row["component_id"] is None and row["kept"]
            continue
        assert (row["n_shingles"], row["component_id"]) == expected[row["doc_id"]]
        assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    found = {row["node"]: row["component"] for row in connect(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
