"""Removed passages against a comparison of all windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from claimwise.llm import repeated_passages as rp

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, id int"


def _expected(rows, width):
    words = [(row[0], WORD.findall(row[1] or "")) for row in rows]
    first = {}
    for doc_id, held in words:
        if doc_id is not None:
            for k in range(len(held) - width + 1):
                window = tuple(held[k:k + width])
                first[window] = min(first.get(window, doc_id), doc_id)
    found = Counter()
    for doc_id, held in words:
        lost = set()
        for k in range(len(held) - width + 1):
            if doc_id is not None and first[tuple(held[k:k + width])] < doc_id:
                lost.update(range(k, k + width))
        found[doc_id, len(held), len(lost), " ".join(w for k, w in enumerate(held) if k not in lost)] += 1
    return found


def _rows(rng):
    vocabulary = [f"wört{k}" for k in range(60)]
    passages = [rng.choices(vocabulary, k=rng.choice([12, 13, 14, 30, 80])) for _ in range(12)]
    passages += [["la"] * 40, ["la"] * 13, ["do", "re"] * 20]
    rows = []
    for doc_id in rng.sample(range(1000), 90):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choices(vocabulary, k=rng.randint(0, 20)) + rng.choice(passages)[rng.choice([0, 0, 1, 5]):]
        rows.append((doc_id, rng.choice([" ", "\n", " \t\x0b "]).join(words), "clash", 1))
    rows += [(2000 + k, rows[k][1], None, None) for k in range(10)]
    rows += [(None, rows[0][1], None, 1), (3000, None, "a", 1), (3001, "", "a", 1), (3002, "few words", "a", 1)]
    rows += [rows[0], (rows[0][0], rows[1][1], "same id, other text", 1), (3003, "so long " * 30_000, None, 1)]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("width", [13, 5])
def test_removed_words_equal_brute_force(spark, seed, width):
    rows = _rows(random.Random(seed))
    found = rp.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), width)
    result = Counter((row["document"]["doc_id"], row["n_words"], row["n_removed"], row["kept_text"]) for row in found.collect())
    assert result == _expected(rows, width)


def test_equal_windows_are_filed_under_equal_names():
    """Whatever surrounds a passage, and whichever names count as frequent."""
    rng = np.random.default_rng(4)
    passage = rng.integers(0, 2**63, 40, dtype=np.uint64)[rng.integers(0, 12, 40)]
    frequent = rng.random(1 << 10) < 0.2
    found = []
    for _ in range(200):
        before, after = (rng.choice(passage, rng.integers(0, 9)) for _ in range(2))
        words = np.concatenate((before, passage, after))
        opens = np.zeros(len(words), dtype=bool)
        opens[0] = True
        names = rp.recompress(words, opens)
        chosen = rp.file_windows(names, len(before) + np.arange(28), 13, frequent)
        found.append(np.where(chosen < 0, 0, names.names[chosen]).tolist())
    assert all(one == found[0] for one in found) and len(set(found[0])) > 3


def test_empty_table(spark):
    assert rp.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
