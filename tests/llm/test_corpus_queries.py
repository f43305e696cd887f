"""Corpus queries over the smallest generated tables."""

import hashlib

from claimwise.llm import queries
from claimwise.sources.tables import read_table


def test_kept_text_and_its_digest_agree(spark, tiny):
    texts = {r.doc_id: (r.text or "").split() for r in read_table(spark, tiny, "documents").select("doc_id", "text").collect()}
    found = queries.passage_dedup(spark, tiny).collect()
    assert {r.doc_id for r in found} == set(texts) and any(r.n_removed for r in found)
    for r in found:
        assert 0 <= r.n_removed <= r.n_words
        if not r.n_removed:
            assert r.kept_sha256 == hashlib.sha256(" ".join(texts[r.doc_id]).encode()).hexdigest()


def test_ranks_follow_scores(spark, tiny):
    ranked = {}
    for r in sorted(queries.ranked_documents(spark, tiny).collect(), key=lambda r: (r.item_id, r["rank"])):
        ranked.setdefault(r.item_id, []).append(r)
    assert len(ranked) == read_table(spark, tiny, "benchmark").count()
    for rows in ranked.values():
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert [(-r.score, r.doc_id) for r in rows] == sorted((-r.score, r.doc_id) for r in rows)
