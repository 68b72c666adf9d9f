"""Personal data in texts. All addresses and numbers here are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from clickstar.llm import personal_data as pii

SCHEMA = "doc_id long, text string, spans string, row string, cut_email string"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def right(kind: str, hit: str) -> bool:
    digits = re.sub("[^0-9]", "", hit)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(part) <= 255 for part in hit.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def strict(text: str | None) -> list[tuple]:
    found = [(m.start(), place, m.end(), k, m.group()) for place, k in enumerate(PATTERNS) for m in re.finditer(PATTERNS[k], text or "")]
    return sorted(f[:3] for f in found if right(*f[3:]))


def card(rng: random.Random) -> str:
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(body + d for d in "0123456789" if luhn(body + d))


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    finds = [
        lambda: f"ann.{number(2)}@mail.example.com", lambda: ".".join(str(rng.randint(0, 300)) for _ in range(4)),
        lambda: card(rng), lambda: number(16), lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: number(3),
        lambda: "0001.2.3.4.5.6.7.8", lambda: "a@b.c_d@e.fg+x@y", lambda: "é🙂", lambda: f"{card(rng)}-{number(5)}",
    ]
    rows = [(i, " words ".join(rng.choice(finds)() for _ in range(rng.randint(1, 12))), "", "", "") for i in range(400)]
    return rows + [(None, None, "", "", ""), (None, "", "", "", ""), (7, "a" * 2000 + "1." * 50_000, "", "", ""), (8, "a@b" + ".c" * 50_000, "", "", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(4)


def test_strict_finds_equal_plain_search(docs):
    found = pii.find(docs, None)
    assert found.columns == ["doc_id", "text", "row", "cut_email", "strict_spans", "spans"]
    for row in found.collect():
        assert [(s.start, s.place, s.end) for s in row.strict_spans] == strict(row.text)
        assert row.spans == row.strict_spans
    assert pii.find(docs.limit(0), None).count() == 0


def test_trees_add_numbers_that_ran_together(spark, docs):
    scorer = pii.fit(docs)
    rng = random.Random(9)
    first, second = card(rng), card(rng)
    texts = [f"{first} {second}", "+1 (212) 555-0134 10.20.30.40", "version 1.2.3 of 1234567812345678", "nothing at all"]
    found = pii.find(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), scorer)
    added = {r.doc_id: [r.text[s.start : s.end] for s in r.spans if s not in r.strict_spans] for r in found.collect()}
    assert added[0] == [first, second]
    assert added[1] == ["+1 (212) 555-0134"] and not added[2] and not added[3]


def test_nothing_is_learned_from_texts_without_finds(spark):
    assert pii.fit(spark.createDataFrame([(1, "no data here"), (2, None)], "doc_id long, text string")) is None


def test_every_text_is_learned_from(docs, monkeypatch):
    seen = []
    monkeypatch.setattr(pii, "proposals", lambda texts, text, real=pii.proposals: seen.append(texts) or real(texts, text))
    pii.fit(docs.limit(0).unionByName(docs.sparkSession.range(30_000).selectExpr(
        "id as doc_id", "'nothing' as text", "'' as spans", "'' as row", "'' as cut_email"
    )))
    assert seen[0].count() == 30_000
