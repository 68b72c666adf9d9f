"""Stages of the corpus pipeline, on small rows made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from clickstar.llm import bpe
from clickstar.session import run_dir

SCHEMA = "doc_id long, text string, lang string"


def test_documents_without_language_are_kept_and_labelled(spark):
    german, english = "der Hund und die Katze über der Straße", "the dog and the cat with their other things"
    texts = [german, english] * 20 + ["123 --", None]
    stage = lambda langs: {
        r.doc_id: r.lang
        for r in corpus_pipeline.known_language(spark, spark.createDataFrame([*zip(range(42), texts, langs)], SCHEMA), "").collect()
    }
    assert stage([None] * 42) == dict.fromkeys(range(40))
    labels = ["de", "en"] * 20
    assert stage([*labels[:30], *[None] * 12]) == dict(enumerate(labels))


def test_documents_without_id_are_kept(spark):
    texts = ["the dog sleeps under the old table", "eine Katze sitzt auf der hohen Mauer", "the dog sleeps under the old table"]
    rows = [(1, texts[0], "en"), (None, texts[1], "de"), (2, texts[2], "en")]
    found = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {(r.doc_id, r.text) for r in found} == {(1, texts[0]), (None, texts[1])}


def test_pipeline_keeps_one_of_each_text_and_cuts_shared_passages(spark):
    """Texts made up for the test, with an exact copy and a passage that two documents share."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = prose(60)
    texts = {i: prose(150) for i in range(12)}
    texts |= {20: f"{prose(90)} {shared}", 21: f"{shared} {prose(90)}", 22: texts[3], 23: "12 -- 34", 24: None}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    folder = run_dir(spark, "landed")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {*range(12), 20, 21}
    coder = bpe.load_ranks(bpe.rank_path())
    want = texts | {21: texts[21][len(shared) :]}
    for doc, row in found.items():
        assert row.n_tokens == len(row.ids) // 4 and row.n_chars == len(row.text)
        assert row.text == want[doc] or (doc == 21 and abs(len(row.text) - len(want[21])) <= 1)
    decoded = bpe.decode(spark.createDataFrame([(r.doc_id, r.ids) for r in found.values()], "doc_id long, ids binary"), coder)
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded.collect()} == {d: r.text for d, r in found.items()}
