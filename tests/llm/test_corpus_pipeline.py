"""The stages from documents to packed sequences, on planted copies, repeated lines and repeated ids."""

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, texts):
    return spark.createDataFrame([(doc_id, text, "en", "s", len(text or "")) for doc_id, text in texts], SCHEMA)


def _kept(stage, docs):
    found = stage(docs.sparkSession, docs, "")
    assert found.schema.simpleString() == docs.schema.simpleString()
    return sorted(((row["doc_id"], row["text"], row["n_chars"]) for row in found.collect()), key=str)


def test_documents_without_text_left_go(spark):
    shared = "a line that many hold\nand another such line"
    docs = _documents(spark, [(1, shared), (2, shared), (3, f"{shared}\nown words"), (4, None), (5, " \n\t"), (6, "ß")])
    assert _kept(cp.without_repeated_lines, docs) == [(1, shared, len(shared)), (3, "own words", 9), (6, "ß", 1)]


def test_one_near_copy_stays_and_other_texts_of_an_id_too(spark):
    words = [f"word{k}" for k in range(40)]
    near = [*words[:20], "changed", *words[21:]]
    docs = _documents(spark, [(7, " ".join(near)), (3, " ".join(words)), (9, " ".join(words)), (9, "something else entirely"),
                              (9, "yet another text"), (None, "without an id"), (None, " ".join(words)), (11, None), (12, "")])
    assert [(doc_id, text) for doc_id, text, _ in _kept(cp.one_of_each_group, docs)] == sorted(
        [(3, " ".join(words)), (9, "something else entirely"), (9, "yet another text"), (None, "without an id"),
         (11, None), (12, "")], key=str)


@pytest.mark.parametrize("stage", [cp.without_repeated_lines, cp.one_of_each_group])
def test_empty_tables(spark, stage):
    assert _kept(stage, _documents(spark, []).limit(0)) == []


def test_no_piece_comes_from_a_blank_text(spark, tiny):
    pieces = cp.run(spark, tiny).collect()
    assert pieces and all(row["length"] > 1 for row in pieces if row["piece"] == 0)
