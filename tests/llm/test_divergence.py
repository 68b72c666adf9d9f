"""Divergence of sources against its statement in SQL, on small rows made up for the test."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import functions as F

from clickstar.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string"


def test_divergence_equals_sql(spark, scratch):
    rng = random.Random(5)
    words = ["der", "Hund", "ÉTÉ", "été", "the", "cat", "漢字", "x1y", "--", "a\0b"]
    text = lambda: " ".join(rng.choice(words[: rng.randint(1, 10)]) for _ in range(rng.randint(0, 40)))
    rows = [(i, text(), rng.choice(["de", "en", None]), rng.choice(["a", "b", "é", None]), "kept") for i in range(150)]
    # A language too small to keep words, a source without words, null and empty texts.
    rows += [(200, "rare words", "fr", "a", ""), (201, "more", "fr", "b", ""), (202, "123", "de", "digits", ""), (203, None, "de", "a", ""), (204, "", "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    docs.write.parquet(f"{scratch}/documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{scratch}/documents.parquet/*.parquet'")
    want = sorted(con.execute(divergence.REFERENCE_SQL).fetchall())
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == want
    assert {r[2] for r in want} == {"pair", "term"}


def test_results_do_not_depend_on_shard_and_block_sizes(spark, monkeypatch):
    rows = [(i, f"common w{i % 7} v{i % 3} " * (i % 5 + 1), "en", f"s{i % 4}", "") for i in range(120)]
    docs = spark.createDataFrame(rows, SCHEMA)
    letters = docs.withColumn("text", F.translate("text", "0123456789", "abcdefghij"))
    found = lambda: sorted(map(tuple, divergence.source_divergence(letters).collect()))
    whole = found()
    monkeypatch.setattr(divergence, "SHARD_WORDS", 3)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 8)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 10)
    assert found() == whole and len(whole) > 12


def test_empty_table_gives_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_billionths_are_exact():
    import numpy as np

    counts, total = np.array([2, 12_345_678_901_234, 9 * 10**15 - 1]), 9 * 10**15
    assert divergence.billionths(counts, total).tolist() == [1 + 10**9 * int(c) // total for c in counts]
