"""Training-data operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from clickstar.llm import bpe, context_tree, language, mixing, neighbours, repeats, shards, simhash, sketches, warc
from clickstar.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, ids string, _note string"


def made_up_texts() -> list[str | None]:
    """Texts with copies, near copies, shared passages, nulls, emptiness and one long text."""
    rng = random.Random(7)
    words = ["der", "und", "the", "of", "una", "señor", "élan", "mat", "lot", "vin", "straße", "x1", "--", "漢字"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = text(60)
    texts = [text(rng.randint(1, 120)) for _ in range(30)]
    texts += [texts[3], texts[3] + " end", text(20) + passage, passage + text(30), passage * 2, text(9000)]
    return texts + [None, "", " \n\t", "a", "a" * 450, "é" * 300, "🙂🙂"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de" if i % 2 else None, f"s{i % 3}", 0, "old", "old", "kept") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(df) -> dict[int, bytes]:
    return {r.doc_id: (r.text or "").encode() for r in df.select("doc_id", "text").collect()}


def test_bpe_equals_tiktoken_and_decodes(docs, empty):
    coder = bpe.load_ranks(bpe.rank_path())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    peer = tiktoken.Encoding("peer", pat_str=pattern, mergeable_ranks=coder.prepare().ranks, special_tokens={})
    encoded = bpe.encode(docs, coder)
    assert set(encoded.columns) == set(docs.columns)
    for row in bpe.decode(encoded, coder).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == peer.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode() and row._note == "kept"
    assert bpe.encode(empty, coder).count() == 0


def test_repeats_equal_brute_force(docs, empty):
    seen, want = set(), {}
    for doc, data in sorted(texts_of(docs).items()):
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        want[doc] = (bytes(c for c, g in zip(data, gone) if not g), len(data), sum(gone), (b"\0" + gone).count(b"\0\1"))
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs).collect()}
    assert found == want and any(w[2] for w in want.values())
    assert repeats.remove_repeats(empty).count() == 0


def test_simhash_components_equal_brute_force(docs, empty):
    prints = {}
    for doc, data in texts_of(docs).items():
        words = data.lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    found = simhash.near_duplicates(docs.union(docs.where("doc_id = 3"))).collect()
    assert len(found) == len(prints) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {d: (f"{prints[d]:016x}", root[d]) for d in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_links_join_exactly_what_short_distances_join(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << i for i in rng.sample(range(64), n)) for b in base for n in range(7)}
    signed = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fp long")
    linked = {(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.links(signed).collect()}

    def groups(pairs) -> set[frozenset[int]]:
        root = {p: p for p in prints}
        find = lambda p: p if root[p] == p else find(root[p])
        for a, b in pairs:
            root[find(a)] = find(b)
        return {frozenset(p for p in prints if find(p) == r) for r in {find(p) for p in prints}}

    assert groups(linked) == groups((a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4)


def test_empty_bins_follow_their_own_way_to_a_filled_one():
    turns = sketches.detours()
    for text in (b"one", b"a b c d e f", b" ".join(b"w%d" % i for i in range(40))):
        words = text.split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 5]), 42) for i in range(max(1, len(words) - 4))]
        kept = {h >> 56: min(g for g in hashes if g >> 56 == h >> 56) & 255 for h in hashes}
        found = sketches.sketch(text, turns)
        for place in range(256):
            route = [place, *turns[:, place].tolist()]
            first = next((b for b in route if b in kept), None)
            assert found[place] == (kept[first] if first is not None else found[place])
        assert set(found) == set(kept.values())


def test_sketches_estimate_likeness(docs, empty):
    turns = sketches.detours()
    words = [f"w{i}".encode() for i in range(900)]
    a, b = b" ".join(words[:600]), b" ".join(words[200:800])
    near = sketches.likeness(sketches.sketch(a, turns), sketches.sketch(b, turns))
    assert near == pytest.approx(396 / 796, abs=0.12)
    rows = sketches.with_sketches(docs, {"print": "text"}, {"self": ("print", "print")}).collect()
    assert all(r.self == 1.0 and len(r.print) == 2 * sketches.BINS for r in rows)
    by_id = {r.doc_id: r.print for r in rows}
    assert by_id[3] == by_id[30]
    assert sketches.with_sketches(empty, {"print": "text"}, {}).count() == 0


def test_context_tree_gives_probabilities_and_exact_baseline(spark, docs, empty):
    held = F.col("doc_id") % 5 == 0
    rows = context_tree.score_documents(docs, held).collect()
    counts: dict[bytes | None, int] = {}
    words = {d: [*t.lower().split(), None] for d, t in texts_of(docs).items()}
    for doc, tokens in words.items():
        for token in tokens if doc % 5 else ():
            counts[token] = counts.get(token, 0) + 1
    total, size = sum(counts.values()), len(counts)
    for r in rows:
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (size + 1))) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.score < 0
        assert (r.n_tokens, r.n_known) == (len(words[r.doc_id]), sum(w in counts for w in words[r.doc_id]))
    assert context_tree.score_documents(empty, held).count() == 0
    # The chances of all 256 next bytes add up to one, after known and unknown contexts.
    counts = context_tree.corpus_counts(docs.select("text")).where("not word").select("key", "n", "times")
    contexts = [int.from_bytes(before, "big") << 8 for before in (b"und d", b"qqqqq", b"\xff" * 5)]
    asked = spark.createDataFrame([(c + i, 0, 0) for c in contexts for i in range(256)], "key long, n long, times long")
    every = counts.union(asked).groupBy("key").agg(F.sum("n").alias("n"), F.sum("times").alias("times"))
    chances = {r.key: 10**r.chance for r in context_tree.gram_chances(every).collect()}
    for c in contexts:
        assert sum(chances[c + i] for i in range(256)) == pytest.approx(1)


def test_scores_do_not_depend_on_how_many_grams_are_held(docs, monkeypatch):
    score = lambda: {r.doc_id: r.score for r in context_tree.score_documents(docs, F.col("doc_id") % 5 == 0).collect()}
    want = score()
    monkeypatch.setattr(context_tree, "HELD_BITS", 4)
    assert score() == pytest.approx(want)


def test_language_gradients_and_odd_texts(docs, empty):
    rng = np.random.default_rng(0)
    model = language.LanguageModel(["a", "b"], rng)
    rows, label = rng.integers(0, 200, (4, 6)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss() -> float:
        ways = []
        for way in (0, 1):
            state, states = np.zeros((language.STATE, 4), np.float32), []
            for column in rows.T[:: 1 - 2 * way]:
                state = language.step(model.inputs[way][:, column], model.recurrent[way], state)[0]
                states.append(state)
            ways.append(states[:: 1 - 2 * way])
        return -np.mean([np.log(model.position_chances(a, b)[label, np.arange(4)]) for a, b in zip(*ways)])

    weight, slope = model.recurrent[1], model.gradients(rows, label)[3]
    at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
    weight[at] += 0.01
    above = loss()
    weight[at] -= 0.02
    assert (above - loss()) / 0.02 == pytest.approx(slope[at], rel=0.05)
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    for doc, data in texts_of(docs).items():
        letters = any(c.isalpha() for c in data.decode())
        assert (found[doc].lang_pred != "und") == letters and 0 <= found[doc].score <= 1
    assert language.fit(empty) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_languages_are_told_apart_on_held_out_documents(spark, sf01):
    docs = language.read_table(spark, sf01, "documents")
    found = language.document_languages(spark, sf01).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert right / total > 0.95


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [v.tolist() for v in rng.standard_normal((60, 8)).astype(np.float32)]
    vectors += [vectors[0]] * 30 + [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] + [0.0] * 6, [50.0] * 8]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    usable = {i: np.array(v, float) for i, v in enumerate(vectors) if i not in (90, 91, 92, 93)}
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in (0, 20, 40, 60, 80):
        scores = {i: float((usable[q] * v).sum()) for i, v in usable.items() if i != q}
        assert found[q] == sorted(scores, key=lambda i: (-scores[i], i))[:20]
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_hashing_finds_most_neighbours(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((100, 32))
    rows = [(i, (centres[i % 100] + 0.3 * rng.standard_normal(32)).tolist()) for i in range(3000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 100 == 0).select("query_id", "vec_id").collect()
    x = np.array([r[1] for r in rows])
    want = {(q, int(v)) for q in range(0, 3000, 100) for v in np.argsort(-(x @ x[q]))[:21] if v != q}
    assert len(want & {tuple(r) for r in found}) / len(found) > 0.9


def test_isolated_queries_get_all_their_neighbours(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(32)
    # Five vectors point one way, all others the opposite way.
    rows = [(i, ((1 if i < 5 else -1) * centre + 0.01 * rng.standard_normal(32)).tolist()) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") < 5).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(5), 20)


def test_archives_round_trip(spark):
    page = "<p>made up</p>" * 100
    html = [page, "short", "short", None, "", page, "é" * 600, page]
    df = spark.createDataFrame([(i, "http://a b\r\nc" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = run_dir(spark, "archives")
    index = warc.write_archives(df, folder).collect()
    for r in warc.read_archives(spark, folder).collect():
        data = (html[r.page_id] or "").encode()
        revisit = html[r.page_id] == page and r.page_id != 7
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if revisit else ("response", None))
    for r in index:
        assert warc.read_record(folder, r.bundle, r.frame, r.offset, r.length)[0]["warc-record-id"] == f"<urn:page:{r.page_id}>"
    nothing = run_dir(spark, "archives")
    warc.write_archives(df.limit(0), nothing)
    assert warc.read_archives(spark, nothing).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_slots_are_a_permutation(size):
    assert sorted(shards.permuted(np.arange(size), size, 9)) == list(range(size))


def test_shards_hold_every_token_in_training_order(spark, docs, empty):
    tokens = F.concat(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), F.lit(shards.END_OF_TEXT))
    folder, stored = run_dir(spark, "shards"), run_dir(spark, "documents")
    docs.write.parquet(stored)
    table = spark.read.parquet(stored)
    manifest = shards.write_shards(table.select("doc_id", tokens.alias("tokens")), folder).collect()
    found = list(shards.sequences(folder))
    assert sorted(r.slot for r in manifest) == list(range(len(found)))
    assert list(shards.sequences(folder, len(found) - 2)) == found[-2:]
    stream = b"".join(found[s] for s in shards.permuted(np.arange(len(found)), len(found), shards.KEY))
    assert sorted(stream.rstrip(shards.FILL).split(b"\xff")[:-1]) == sorted(texts_of(docs).values())
    assert {d for r in manifest for d in r.doc_ids} == set(texts_of(docs))
    assert shards.write_shards(empty.select("doc_id", tokens.alias("tokens")), run_dir(spark, "shards")).count() == 0


def test_mixture_meets_every_margin(spark, sf01, docs, empty):
    found = mixing.document_mixture(spark, sf01).toPandas()
    for margin in ("source", "lang", "topic"):
        tokens = found.groupby(margin).n_tokens.sum() ** mixing.TEMPER
        share = (found.n_tokens * found.probability).groupby(found[margin]).sum()
        assert np.allclose(share / share.sum(), tokens / tokens.sum(), atol=1e-5)
    assert abs(found.selected.mean() - found.probability.mean()) < 0.06
    margins = mixing.document_margins()
    assert mixing.sampling(docs, margins, mixing.word_count("text")).count() == docs.count()
    assert mixing.sampling(empty, margins, mixing.word_count("text")).count() == 0


def test_small_source_does_not_set_the_rate_of_others(spark):
    rows = [(i, "web" if i % 3 else "books", 100) for i in range(3000)]
    tiny = [(3000, "new", 10)]
    source, size = {"source": F.col("source")}, F.col("size")
    frame = lambda data: spark.createDataFrame(data, "doc_id long, source string, size long")
    before = mixing.sampling(frame(rows), source, size).agg(F.avg("probability")).first()[0]
    found = mixing.sampling(frame(rows + tiny), source, size).toPandas().set_index("doc_id")
    assert found.probability[:2999].mean() == pytest.approx(before, abs=0.001)
    assert found.probability[3000] == pytest.approx(1)
    # A budget is met in full, also where a source has less than its share.
    found = mixing.sampling(frame(rows + tiny), source, size, budget=200_000).toPandas()
    assert (found.probability * found.n_tokens).sum() == pytest.approx(200_000)
    assert mixing.sampling(frame(rows + tiny), source, size, budget=1e9).where("not selected").count() == 0
