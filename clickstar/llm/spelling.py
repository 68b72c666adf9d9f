"""Group the spelling variants of words that differ by one letter.

A word is seen as the multiset of its letters, a vector over the alphabet. One
letter inserted, deleted or replaced changes at most two places of it. The
alphabet is split into ``PARTS`` parts, and for every two parts a word has a
signature: its letters outside them. Two words one edit apart share the
signature that leaves out the changed letters, so an equi-join on signatures
finds them all; an exact comparison then drops the others. Such words also
agree in their first or their second half. Each signature is issued once with
either half, which keeps words that merely use the same letters apart.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import shared_dir

LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
# A word is a variant of a neighbour that is at least so many times as frequent.
DOMINANCE = 10
PARTS = 4
ACCENTED = [chr(c) for c in range(0xC0, 0x100)]
# One in so many occurrences loses a letter.
SLIP_EVERY = 31


def letter_runs(text: str) -> Column:
    """All maximal runs of Latin letters long enough to be words, A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text), F.lit(rf"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, ascii_uppercase, ascii_lowercase))


def with_slips(run: Column, key: Column) -> Column:
    """``run`` as typed: one in ``SLIP_EVERY`` loses a letter, by a checksum of ``key`` and the run."""
    check = F.crc32(F.concat(F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), run))
    place = (check % F.length(run)).cast("int")
    short = F.concat(F.substring(run, F.lit(1), place), F.substring(run, place + 2, F.length(run)))
    return F.when(check % SLIP_EVERY == 0, short).otherwise(run)


def signatures(word: str, length: Column) -> Column:
    """Hashes that ``word`` shares with any word one edit away, if the shorter of the two has ``length`` letters."""
    alphabet = [*ascii_lowercase, *ascii_uppercase, *ACCENTED]
    parts = ["".join(c for c in alphabet if ord(c) % PARTS == part) for part in range(PARTS)]
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    half = F.floor(length / 2).cast("int")
    halves = F.substring(word, F.lit(1), half), F.substring(word, F.length(word) - length + half + 1, length)
    return F.array(*[
        F.xxhash64(F.lit(f"{a}{b}{side}"), length, same, F.translate(letters, parts[a] + parts[b], ""))
        for a, b in combinations(range(PARTS), 2)
        for side, same in enumerate(halves)
    ])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for each two words of ``(word, n)`` that are one edit apart, both ways.

    Words must be distinct. Each two are compared with the shorter one, or the first of equal length, in front.
    """
    length = F.length("word")
    front = words.select("word", "n", F.explode(signatures("word", length)).alias("signature"))
    either = F.concat(signatures("word", length), signatures("word", length - 1))
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(either).alias("signature"))
    ordered = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = front.join(other, "signature").where(ordered & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.inline(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the steps from word to ``form`` end. Steps must not run in circles."""
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        # Each round doubles the length of the steps, which grow with the frequency and so are few.
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        found = found.checkpoint()
        moved = not found.where("moved").isEmpty()
        found = found.select("word", "root")
        if not moved:
            return found


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group counted words ``(word, n)`` with the far more frequent word they are a variant of.

    Adds ``form``, the most frequent word one edit away if it is at least
    ``DOMINANCE`` times as frequent (ties: the first in code-point order),
    ``root``, the end of the chain of forms, ``n_near``, how many words are one
    edit away, and ``form_n``.
    """
    shared_dir(words.sparkSession)
    words = words.checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    found = words.join(near, "word", "left")
    form_n = -F.col("best.rank")
    found = found.withColumn("form_n", F.when(form_n >= DOMINANCE * F.col("n"), form_n))
    found = found.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("best.form"))).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
    )


def typed_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: words of all texts as typed with occasional slips, that occur often enough.

    Only ``doc_id`` and ``text`` are read. A null text has no words, a null id
    counts as an empty one, and repeated rows count again.
    """
    typed = docs.select("doc_id", F.explode(letter_runs("text")).alias("run")).select(with_slips(F.col("run"), F.col("doc_id")).alias("word"))
    counts = typed.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= LEAST_OCCURRENCES)


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of ``documents``."""
    return spelling_variants(typed_words(spark.read.parquet(f"{folder}/documents.parquet")))
