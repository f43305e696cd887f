"""Hashing of whole texts: memory."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from claimwise.llm.quality_ranking import features


def test_memory_does_not_follow_the_batch():
    """Several workers share an executor, so measuring a batch of 8 MB takes each at most 50 MB more."""
    texts = pa.array([" ".join(f"word{(k * 37 + j) % 9000}" for j in range(1000)) for k in range(1000)])
    features(texts[:1])
    tracemalloc.start()
    features(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
