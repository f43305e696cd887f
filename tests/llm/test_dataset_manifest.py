"""The manifest against a plain construction, level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from claimwise.llm.dataset_manifest import FIELDS, build_manifest, folded_root, leaf_digest, witness_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, root int"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(nodes):
    """Root and, for every node, its siblings from the bottom up."""
    siblings, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        pairs = range(0, len(nodes), 2)
        for k in pairs:
            for side, other in ((k, k + 1), (k + 1, k)):
                if max(side, other) < len(nodes):
                    for leaf in under[side]:
                        siblings[leaf].append(nodes[other])
        nodes, under = (["".join(nodes[k:k + 2]) for k in pairs], [sum(under[k:k + 2], []) for k in pairs])
        nodes = [_digest(node) for node in nodes]
    return nodes[0], siblings


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault((row[2] is not None, (row[2] or "").encode()), []).append(row)
    trees = []
    for _, members in sorted(groups.items()):
        members.sort(key=lambda row: (row[0] is not None, row[0] or 0, _leaf(row)))
        trees.append((members, *_tree([_leaf(row) for row in members])))
    root, above = _tree([subroot for _, subroot, _ in trees])
    return sorted((row[0] is not None, row[0] or 0, _leaf(row), subroot, root, _digest("".join(path + upper)))
                  for (members, subroot, paths), upper in zip(trees, above) for row, path in zip(members, paths))


def _rows():
    rows = [(3 * k, f"src{k % 3}", ["en", "de", None, "", "é", "z"][min(k % 11, 5)], k, f"text é {k}", "clash", 1) for k in range(150)]
    rows += [(None, None, None, None, None, None, None), (7000, "s", "alone", 1, "", None, 1), (7001, "s", "en", 1, "x" * 200_000, "c", 2)]
    return rows + rows[:2]  # repeated rows


@pytest.mark.parametrize("block", [2, 4, 1024])
def test_digests_equal_a_plain_construction(spark, block):
    rows = _rows()
    found = build_manifest(spark.createDataFrame(rows, SCHEMA), block=block).select(
        "doc_id", F.lower(F.hex("leaf")), F.lower(F.hex("subroot")), F.lower(F.hex("root")), witness_digest("witness"))
    assert sorted((r[0] is not None, r[0] or 0, *r[1:]) for r in found.collect()) == _expected(rows)


def test_only_unchanged_documents_lead_to_the_root(spark):
    documents = spark.createDataFrame(_rows(), SCHEMA)
    changed = {"n_chars": F.col("n_chars") + (F.col("doc_id") % 2).cast("long")}
    presented = leaf_digest(*(changed.get(name, F.col(name)) for name in FIELDS))
    found = build_manifest(documents, presented, block=8).select(
        "doc_id", (folded_root("carried", "witness") == F.lower(F.hex("root"))).alias("proved")).collect()
    assert all(row["proved"] == (row["doc_id"] is None or row["doc_id"] % 2 == 0) for row in found)


def test_empty_and_single_tables(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    row = build_manifest(spark.createDataFrame(_rows()[:1], SCHEMA)).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["witness"] == b""
