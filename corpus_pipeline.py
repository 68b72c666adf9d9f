"""Prepare a training corpus: from raw documents to token ids, stage by stage.

Each stage takes the documents its predecessor kept and decides on all of
them; its result is written as a table and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm import bpe, language, mixing, repeats, simhash
from clickstar.llm.common import bound_batches
from clickstar.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter, and give those without a language the predicted one.

    If no document has a language to learn from, they stay without.
    """
    legible = docs.where(F.col("text").rlike(r"\p{L}"))
    model = language.fit(legible)
    if model is None:
        return legible
    return language.identify(legible, model).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; rows that repeat it go as well.

    Documents without an id are not compared and all stay.
    """
    named = docs.where("doc_id is not null")
    groups = simhash.near_duplicates(named)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.union(docs.where("doc_id is null"))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that start earlier elsewhere; a document of which nothing is left goes."""
    left = repeats.remove_repeats(docs).where("n_removed < n_bytes or n_bytes = 0")
    # A cut can fall inside a character, of which a replacement character is left.
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target weights."""
    sampled = mixing.sampling(docs, mixing.document_margins(), mixing.word_count("text"))
    return sampled.where("selected").select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``ids``, the token ids as little-endian unsigned 32-bit integers, and their number ``n_tokens``."""
    encoded = bpe.encode(docs, bpe.load_ranks(bpe.rank_path()))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language ID", known_language),
    ("SimHash near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("mixing to target weights", mixed),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    bound_batches(spark)
    work = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
