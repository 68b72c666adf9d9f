"""Spelling variants against a comparison of every two words, on small rows made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from clickstar.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    forms = {w: f for w, f in best.items() if counts[f] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(11)
    counts = {"abcdefgh": 10**6, "ééééééé": 3, "éééééééé": 40}
    for _ in range(300):
        word = list(rng.choice([*counts]))
        place = rng.randrange(len(word))
        change = rng.choice(["insert", "delete", "replace"])
        word[place : place + (change != "insert")] = [] if change == "delete" else [rng.choice("abcdéÀz")]
        if len(word) >= 7:
            counts.setdefault("".join(word), rng.choice([2, 5, 30, 400, 5000, 10**5]))
    words = spark.createDataFrame([*counts.items()], "word string, n long").repartition(4)
    want = expected(counts)
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == want
    assert any(form and root != form for _, form, root, *_ in want)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_are_counted_as_typed(spark):
    texts = ["Spelling spelling SPELLING misspelt123misspelt", "übermäßig ÜBERMÄSSIG " * 400, None, "", "short x"]
    rows = [(i if i != 3 else None, t, "", "") for i, t in enumerate(texts * 40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = Counter()
    for doc, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m.group().lower(), run)
            check = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            if check % 31 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            want[run] += len(run) >= 7
    found = {r.word: r.n for r in spelling.typed_words(docs).collect()}
    assert found == {w: n for w, n in want.items() if n >= 2} and len(found) > 4
