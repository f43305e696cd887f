"""Small cases of the corpus operators, odd rows included."""

import math
import os
import random
import tempfile
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimwise.llm import piece_dropout, repeated_lines, token_files, token_ids, toxicity, vector_search
from claimwise.llm.packing import pack_documents, plan_sequences
from claimwise.llm.page_text import main_text
from claimwise.llm.quality_ranking import fit_pairs, fit_quality_ranking, score_quality
from claimwise.llm.repeated_lines import drop_repeated_lines
from claimwise.llm.rule_outliers import fit_outlier_model, judge_documents
from claimwise.llm.text_statistics import text_counts
from claimwise.llm.token_ids import word_tokenizer

ODD_TEXTS = [None, "", " ", "\n\n", "a", "tab\there  two  spaces \n", "é ß 日本 <|endoftext|>", "word " * 5000, "x" * 3000]


@pytest.fixture()
def odd_documents(spark):
    rows = [(k, text, "clash", 1.0) for k, text in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, start double")


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_lines_stay_only_in_the_first_document(spark):
    rows = [(3, "A shared line here\nown three\n", 9), (1, " a SHARED line here \t\nshort\na shared line here", 9),
            (2, "short\na shared line here\nÄnother line of two", 9), (4, None, 9), (None, "a shared line here", 9)]
    found = {row["document"]["doc_id"]: (row["n_lines"], row["n_dropped"], row["kept_text"]) for row in
             drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int"), batches=3).collect()}
    assert found == {1: (3, 0, rows[1][1]), 2: (3, 1, "short\nÄnother line of two"), 3: (3, 1, "own three\n"),
                     4: (1, 0, ""), None: (1, 0, "a shared line here")}


def test_few_lines_make_few_files(spark, monkeypatch, scratch):
    monkeypatch.setattr(repeated_lines, "fresh_workspace", lambda _, name: tempfile.mkdtemp(dir=scratch) + f"/{name}")
    documents = spark.range(400).selectExpr("id as doc_id", "concat('a line of its own ', id, '\\nshared by all') as text")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert drop_repeated_lines(documents).where("n_dropped = 1").count() == 399
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    runs = [len(list(run.glob("*.parquet"))) for run in Path(scratch).glob("*/line-run")]
    assert len(runs) == 5 and max(runs) == 1


def test_plans_hold_every_piece_once():
    for seed in range(100):
        rng = random.Random(seed)
        capacity, counts = rng.choice([10, 64]), {}
        for _ in range(rng.randint(0, 40)):
            length = rng.randint(1, capacity)
            counts[length] = counts.get(length, 0) + rng.randint(1, 9)
        used = {}
        for lengths, times in plan_sequences(counts, capacity):
            assert sum(lengths) <= capacity and times > 0
            for length in lengths:
                used[length] = used.get(length, 0) + times
        assert used == counts


def test_packed_pieces_fill_sequences_without_gaps(odd_documents):
    rows = pack_documents(odd_documents, _file("byte_bpe_50k.json"), capacity=64).collect()
    places, documents = {}, {}
    for row in rows:
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        documents.setdefault(row["doc_id"], []).append((row["piece"], row["start"], row["length"]))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    assert len(documents) == 2 * len(ODD_TEXTS)
    for pieces in documents.values():
        assert all(length == 64 for _, _, length in sorted(pieces)[1:])


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_remembered_words_give_the_tokenizers_ids(name, keeps_space):
    encoder = word_tokenizer(_file(name), keeps_space)
    plain = Tokenizer.from_file(_file(name))
    for text in ODD_TEXTS + ["it's  don't\n 12 34.5\n\n", "a b c " * 9, "one<|endoftext|>two <|endoftext|> \n<|endoftext|>"]:
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_a_full_memory_changes_no_ids():
    encoder, rng = token_ids.WordTokenizer(_file("word_bpe_49k.json"), token_ids.bare_words, 50), random.Random(1)
    for _ in range(1000):
        text = " ".join(rng.choice("abcdé ") * rng.randint(0, 4) + str(rng.randint(0, 300)) for _ in range(rng.randint(0, 9)))
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected
    assert len(encoder.known) < 100


def test_any_stored_token_can_be_read_alone():
    ids = np.random.default_rng(1).integers(0, 2**20, 5000).astype("<u4")
    ids[::3] %= 200
    codes = token_files.DirectCodes.encode(ids)
    assert [codes[k] for k in range(0, 5000, 7)] == ids[::7].tolist()
    assert all((codes.slice(a, b) == ids[a:b]).all() for a, b in [(0, 5000), (13, 13), (511, 1025), (4999, 5000)])


def test_token_files_round_trip(spark, odd_documents, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_documents, _file("word_bpe_49k.json"), path, segment_tokens=1000)
    found = sorted(token_files.read_token_files(spark, path).collect())
    encoder, start = word_tokenizer(_file("word_bpe_49k.json"), False), 0
    for row, text in zip(found, ODD_TEXTS + ODD_TEXTS, strict=True):
        ids = encoder.encode(text) + np.array([1], "<u4").tobytes()
        assert tuple(row)[1:] == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def _library():
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))


def test_merge_dropout_varies_and_decodes():
    plain = piece_dropout.DropoutEncoder.load(_file("piece_bpe_32k.model"), 0.0, 1)
    one, two = (piece_dropout.DropoutEncoder.load(_file("piece_bpe_32k.model"), 0.3, key) for key in (1, 2))
    text = "International understanding of misspellings, 日本 \U0001f600\n  twice"
    for t in [text, "a" * 3000, "  ", " x  y ", "internationalisation" * 9, *ODD_TEXTS]:
        assert np.frombuffer(plain.encode(t), "<u4").tolist() == _library().encode(t or "")
    assert one.encode(text) == one.encode(text) != two.encode(text)
    texts = [text, "a ▁ mark of its▁own", "▁", "ab" * 500, *ODD_TEXTS]
    assert all(encoder.decode(encoder.encode(t)) == (t or "") for encoder in (plain, one, two) for t in texts)
    assert list(one.encode_all(texts, range(len(texts)))) == [one.encode(t, k) for k, t in enumerate(texts)]


def test_every_occurrence_of_a_word_draws_its_own_merges():
    encoder, names = piece_dropout.DropoutEncoder.load(_file("piece_bpe_32k.model"), 0.1, 1), _library().id_to_piece
    pieces = [names(k) for k in np.frombuffer(encoder.encode("a " * 20000 + "a"), "<u4").tolist()]
    assert 0.09 < pieces.count("a") / 20001 < 0.11  # the one merge of this word, skipped
    pieces = "".join(f"|{names(k)}" for k in np.frombuffer(encoder.encode("international " * 5000), "<u4").tolist())
    assert len(set(pieces.split(f"|{piece_dropout.SPACE}"))) > 20
    assert encoder.encode("international " * 50, 1) != encoder.encode("international " * 50, 2)


def test_words_merged_together_equal_words_merged_one_by_one(monkeypatch):
    encoder = piece_dropout.DropoutEncoder.load(_file("piece_bpe_32k.model"), 0.3, 1)
    texts = ["international mississippi  aaaaaaaaaaaaaaaa bookkeeping " * 40, "naïve 日本 ▁ \n\n while  ", *ODD_TEXTS]
    together = list(encoder.encode_all(texts, range(len(texts))))
    monkeypatch.setattr(piece_dropout, "LONGEST_TOGETHER", 1)
    assert together == list(encoder.encode_all(texts, range(len(texts))))


def test_every_row_has_its_pieces(spark, odd_documents):
    found = sorted(piece_dropout.encode_pieces(odd_documents, _file("piece_bpe_32k.model")).collect())
    assert [row.doc_id for row in found] == list(range(2 * len(ODD_TEXTS)))
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in found)
    assert [row.n_tokens > 0 for row in found] == [bool(text) for text in ODD_TEXTS * 2]
    assert piece_dropout.encode_pieces(odd_documents.limit(0), _file("piece_bpe_32k.model")).count() == 0


def test_search_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(1500, 8)) + 3 * np.eye(8)[rng.integers(8, size=1500)]
    data = [(k, row.tolist(), "x") for k, row in enumerate(rows)] + [
        (2000, None, "x"), (2001, [0.0] * 8, "x"), (2002, [float("nan")] * 8, "x"), (2003, [1.0], "x"), (2004, rows[20].tolist(), "x")]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, score string")
    found = vector_search.search(table, F.col("vec_id") % 20 == 0, k=5).collect()
    every = np.vstack([rows, rows[20]])
    hits = 0
    for query in range(0, 1500, 20):
        scores = every @ rows[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:5]) & {1500 if r["vec_id"] == 2004 else r["vec_id"] for r in found if r["query_id"] == query})
    assert hits >= 0.9 * 5 * 75
    assert {r["vec_id"] for r in found} | {r["query_id"] for r in found} <= {*range(1500), 2004}
    assert vector_search.search(table.limit(0), F.lit(True)).count() == 0


def test_article_without_its_surroundings():
    page = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><a href=x>Menu</a></nav>
      <div class="ad">Buy, now, please</div><div id=main><h1>Head &amp; title</h1><p>First, with <b>bold</b>
      words.<p>Second &lt;one&gt;.</div><div class="comments"><p>Reader, says, much, more, than, the article.</p></div>
      <footer>End</footer></body></html>"""
    assert main_text(page) == "Head & title\n\nFirst, with bold words.\n\nSecond <one>."
    assert main_text(None) == main_text("") == main_text("<nav>only</nav>") == ""


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<main><div>{}</div></main>", "<div id=page>{}</div>"])
def test_article_in_parts_of_unequal_size_stays_whole(frame):
    long = "A sentence of the long part, with commas, and with words enough to be read as prose by anybody."
    parts = (f"<div><p>An intro.</p></div><h3>Facts</h3><ul><li>one</li><li>two</li></ul><div><div>{f'<p>{long}</p>' * 10}</div></div>"
             "<table><tr><td>1</td><td>2</td></tr></table><ul><li><a href=x>More of this</a></li></ul><section><p>The end.</p></section>")
    expected = ["An intro.", "Facts", "one", "two", *[long] * 10, "1", "2", "The end."]
    assert main_text(f"<body><nav>Menu</nav>{frame.format(parts)}<footer>End</footer></body>").split("\n\n") == expected


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article>{}</article></div>',
    '<div class="content-sidebar-wrap"><main>{}</main><div class="sidebar"><p>About us, and more.</p></div></div>',
    '<div class="page comments-open">{}</div>',
    '<div class="elementor-widget elementor-widget-text">{}</div>',
    '<form action=x><nav>Menu</nav><div>{}</div></form>',
    '<form action=x><article>{}</article><div class="related"><article><p>Another, shorter.</p></article></div></form>',
    '<div class="widget"><article>{}</article></div><div class="comments"><article><p>I like it.</p></article></div>',
    '<article>{}</article><form><p>Write to us, at any time, about anything that you would like to tell us, or to ask.</p></form>'])
def test_article_inside_unwanted_names_and_tags(page):
    text = "<h1>Title</h1><p>The first paragraph, of some length.</p><p>The second one.</p>"
    page = f"<html><head><title>t</title><body>{page.format(text)}<footer><p>End</p></footer></body></html>"
    assert main_text(page) == "Title\n\nThe first paragraph, of some length.\n\nThe second one."


def test_counts_of_a_text():
    text = "a b c d e x a b c d e\nsame line\nsame line\n\n#5 é*"
    counts = {name: int(values[0]) for name, values in text_counts(pa.array([text])).items()}
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"]) == (17, 31, 2)
    assert (counts["n_dup_lines"], counts["n_repeat_words"]) == (1, 10)


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up texts: poor ones shout, toxic ones hold an invented insult in varying spellings.
    rng, documents, labels = random.Random(8), [], []
    for k in range(600):
        poor, toxic = k % 5 == 0, k % 3 == 0
        words = ["".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(30, 80))]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["zorgwick", "zorgwicks", "zorgwik", "xzorgwick"])
        documents.append((k, " ".join(w.upper() + "!!" if poor else w for w in words), 5))
        labels.append((k, int(not poor), int(toxic)))
    return (spark.createDataFrame(documents + [(900, None, 5), (901, "", 5)], "doc_id long, text string, label int"),
            spark.createDataFrame(labels + [(900, None, None)], "doc_id long, quality int, toxic int"))


def test_classifiers_on_held_out_rows(labelled):
    documents, labels = labelled
    learn, truth = F.col("doc_id") % 4 != 1, {row["doc_id"]: row for row in labels.collect()}
    good = {r["doc_id"]: r["score"] >= 0.7 for r in score_quality(documents, fit_quality_ranking(documents, labels, learn)).collect()}
    toxic = {r["doc_id"]: r["score"] >= 0.5 for r in
             toxicity.score_toxicity(documents, toxicity.fit_toxicity_model(documents, labels, learn)).collect()}
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(documents, fit_outlier_model(documents, labels)).collect()}
    held = [k for k in range(600) if k % 4 == 1]
    assert len(good) == len(toxic) == len(kept) == 602 and not toxic[900] and not kept[900]
    assert np.mean([good[k] == truth[k]["quality"] for k in held]) > 0.97
    assert np.mean([toxic[k] == truth[k]["toxic"] for k in held]) > 0.95
    assert np.mean([kept[k] == truth[k]["quality"] for k in held]) > 0.95


@pytest.fixture(scope="module")
def many_labelled(spark):
    # Made-up texts, of which some shout; more of them than one task learns from.
    rng, documents = random.Random(12), []
    for k in range(13_000):
        words = ["".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(11, 25))]
        documents.append((k, " ".join(w.upper() + "!" if k % 5 == 0 else w for w in words), int(k % 5 > 0)))
    table = spark.createDataFrame(documents, "doc_id long, text string, quality int").cache()
    return table.select("doc_id", "text"), table.select("doc_id", "quality")


def test_quality_is_learned_from_every_labelled_document(many_labelled):
    documents, labels = many_labelled
    scores = score_quality(documents, fit_quality_ranking(documents, labels)).join(labels, "doc_id")
    low, right = scores.agg(F.count_if(F.expr("score < 0.7")), F.avg(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()
    assert low == 2600 and right > 0.99  # as many as all poor documents


def test_every_document_is_in_a_pair():
    own = np.eye(30)  # a feature for each document
    assert (fit_pairs(own, np.zeros((1, 30)), pairs=10) > 0).all()
    assert (fit_pairs(np.zeros((1, 30)), own, pairs=10) < 0).all()


def test_outlier_cut_keeps_its_share_of_every_good_document(many_labelled):
    documents, labels = many_labelled
    model = fit_outlier_model(documents, labels)
    judged = (judge_documents(documents, model).join(labels, "doc_id")
              .where((F.col("quality") == 1) & ~F.col("base_failed") & (F.xxhash64(F.lit(11), "doc_id") % 2 != 0)))
    count, kept = judged.agg(F.count("*"), F.count_if(F.col("kept"))).first()
    assert count > 5000 and kept == math.ceil(0.998 * count)


def test_long_clean_documents_are_not_toxic(spark, labelled):
    documents, labels = labelled
    # Made-up long texts, harmless but for words that look somewhat like the invented insult.
    rng, long = random.Random(9), []
    for k in range(1000, 1200):
        words = ["".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 8))) for _ in range(900)]
        words[rng.randrange(900)] = "zorgen"
        long.append((k, " ".join(words), 5))
    long = spark.createDataFrame(long, documents.schema)
    marks = labels.unionByName(long.selectExpr("doc_id", "1 quality", "0 toxic"))
    model = toxicity.fit_toxicity_model(documents.union(long), marks, F.col("doc_id") % 4 != 1)
    toxic = {row["doc_id"] for row in toxicity.score_toxicity(documents.union(long), model).where("score >= 0.5").collect()}
    assert len([k for k in toxic if k >= 1000]) <= 2
    assert len(toxic & set(range(0, 600, 3))) > 190


def test_classifiers_without_labels(labelled):
    documents, labels = labelled
    none = labels.limit(0)
    assert score_quality(documents, fit_quality_ranking(documents, none)).where("score < 0.7").count() == 0
    assert toxicity.score_toxicity(documents, toxicity.fit_toxicity_model(documents, none)).where("score >= 0.5").count() == 0
    assert judge_documents(documents.limit(0), fit_outlier_model(documents, none)).count() == 0
