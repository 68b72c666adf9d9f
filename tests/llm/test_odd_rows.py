"""Rows without ids and columns with awkward names, on small tables made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickstar.llm import language, mixing, repeats, shards, warc
from clickstar.session import run_dir


def test_documents_without_id_are_written_to_shards(spark):
    stored = run_dir(spark, "documents")
    rows = [(1, b"abc"), (None, b"def"), (2, b"ghi"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, tokens binary").coalesce(1).write.parquet(stored)
    folder = run_dir(spark, "shards")
    manifest = shards.write_shards(spark.read.parquet(stored), folder).collect()
    assert [r.doc_ids for r in manifest] == [[1, 2]]
    assert b"".join(shards.sequences(folder)).rstrip(shards.FILL) == b"abcdefghi"


def test_documents_without_id_are_sampled_one_by_one(spark):
    rows = [(None, "web", f"text {i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("extra", F.create_map("source", "text"))
    found = mixing.sampling(df, {"source": F.col("source")}, F.lit(1).cast("long"), budget=1000).toPandas()
    assert abs(found.selected.mean() - 0.5) < 0.05


def test_pages_without_id_come_back_from_the_archives(spark):
    page = "<p>made up</p>" * 100
    df = spark.createDataFrame([(None, "a", page), (3, "b", page), (5, "c", page), (None, "d", None)], "page_id long, url string, html string")
    folder = run_dir(spark, "archives")
    warc.write_archives(df, folder)
    found = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(spark, folder).collect()}
    assert found == {(None, 1400, "response", None), (3, 1400, "revisit", 5), (5, 1400, "response", None), (None, 0, "response", None)}


def test_columns_of_any_name_are_kept(spark):
    text = "the same passage is found in two texts, " * 4
    names = ("legible", "_legible", "runs", "_runs", "spans", "_spans")
    df = spark.createDataFrame([(1, text, *names), (2, text, *names)], ["doc_id", "text", *names])
    left = repeats.remove_repeats(df).orderBy("doc_id").collect()
    assert left[0].n_removed < left[1].n_removed == len(text)
    for found in (*left, *language.identify(df, None).collect()):
        assert [found[n] for n in names] == list(names)
