"""Corpus jobs against plain brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import json
import random
import tracemalloc
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moraflow.llm import languages, minhash, mixing, near_documents, near_lines, neighbours, packing, passages, remembered, textarrays, vectors
from moraflow.llm.components import connected

DOCS = "doc_id long, text string, group string, root int"
#: Lengths and repeats chosen at random, but the same in every run.
WORDS = [f"w{n}" for n in range(400)]


def _texts() -> list[tuple]:
    draw = random.Random(7)
    base = [" ".join(draw.choices(WORDS, k=60)) for _ in range(12)]
    rows = list(enumerate(base))
    rows += [(20 + n, base[n]) for n in range(4)]  # copies
    rows += [(30 + n, base[0].replace(base[0].split()[4 * n], f"new{n}", 1)) for n in range(15)]  # one word changed
    rows += [(50, base[5] + " " + base[6]), (51, "x " * 30 + base[7][:150]), (52, base[8].replace(" ", "\t\n "))]
    rows += [(60, None), (61, ""), (62, " \n\n "), (63, "one two"), (64, "one two"), (65, "a " * 5000), (66, "é" * 3000)]
    return [(i, t, "clash", 1) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), DOCS).cache()


def _sets() -> dict[int, set]:
    found = {}
    for i, text, *_ in _texts():
        words = (text or "").split()
        found[i] = {tuple(words[a : a + 5]) for a in range(len(words) - 4)} or ({tuple(words)} if words else set())
    return found


def _components(nodes, links) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_documents_equal_all_pairs(docs):
    sets = _sets()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = _components(sets, links)
    expected = {i: (root[i], sum(i in link for link in links)) for i in sets}
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_documents.near_documents(docs).collect()}
    assert found == expected
    assert len(links) > 50
    assert {r.doc_id for r in near_documents.first_of_each_class(docs).collect()} == set(root.values())


def test_near_documents_take_repeated_rows_and_no_rows(spark, docs):
    twice = docs.unionByName(docs.where("doc_id < 3")).unionByName(spark.createDataFrame([(None, "a b c", "", 1)], DOCS))
    found = near_documents.near_documents(twice)
    assert found.count() == docs.count()
    assert near_documents.near_documents(docs.limit(0)).count() == 0


def test_large_group_is_compared_in_blocks(docs, monkeypatch):
    whole = near_documents.near_documents(docs).collect()
    monkeypatch.setattr("moraflow.llm.neighbours.BLOCK_BYTES", 5000)
    assert sorted(near_documents.near_documents(docs).collect()) == sorted(whole)


def test_a_large_group_takes_little_memory():
    draw = random.Random(3)
    base = "".join(draw.choices("abcdefgh ", k=200))
    texts = [f"{base[:at]}{n % 10}{base[at + 1:]}" for n in range(1500) for at in [draw.randrange(200)]]  # made-up near copies
    count = len(texts)
    none = np.zeros(count, np.int32)
    table = pa.table({"text": texts, "name": np.arange(count), "copies": np.ones(count, np.int64), "group_name": none.astype(np.int64)}
                     | {name: none for name in ("more", "group_more", "block", "low", "high")})
    remembered.remembered("words of an earlier task", lambda: bytearray(100 << 20))
    tracemalloc.start()
    found = neighbours.compare(table, partial(textarrays.char_shingles, size=5), 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found["links"].to_pylist()) == {count - 1} and set(found["head_name"].to_pylist()) == {0}
    assert peak < 64 << 20
    assert not remembered._remembered


def test_similar_counts_shared_members():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 60, 40).astype(np.uint64)) for _ in range(30)]
    expected = [[len(np.intersect1d(a, b)) >= 0.4 * len(np.union1d(a, b)) for b in sets] for a in sets]
    assert np.array_equal(minhash.similar(sets, 0.4, columns=16), np.array(expected))


def test_banding_reaches_its_recall():
    for threshold in (0.5, 0.8, 0.9):
        bands, rows = minhash.banding(threshold, 0.99)
        assert 1 - (1 - threshold**rows) ** bands >= 0.99


def test_repeated_lines_keep_the_first(spark):
    long = "this line of the page footer says that all rights are reserved by its owner in the year 2019"
    rows = [
        (1, f"alpha beta gamma delta\n{long}\n\nshort", "", 1), (2, f"{long.replace('2019', '2020')}\n\nown words of the second text", "", 1),
        (3, long, "", 1), (4, None, "", 1), (5, "", "", 1), (6, "short\nshort\nx", "", 1), (6, "short\nshort\nx", "", 1), (None, long, "", 1),
    ]
    cut = near_lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS))
    found = {(r.doc_id, r.text, *r.line_counts) for r in cut.collect()}
    assert found == {
        (1, rows[0][1], 4, 0), (2, "\nown words of the second text", 3, 1), (3, "", 1, 1), (4, None, 0, 0), (5, "", 1, 0),
        (6, "x", 3, 2), (None, long, 1, 0),
    }
    assert cut.columns == ["doc_id", "text", "group", "root", "line_counts"]


def test_short_lines_with_one_changed_letter_are_repeats(spark):
    draw = random.Random(3)
    lines = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=size)) for size in range(52, 77, 2)]
    changed = [line[:25] + "#" + line[26:] for line in lines]
    rows = [(1, "\n".join(lines), "", 1), (2, "\n".join(changed), "", 1)]
    found = {r.doc_id: r.line_counts.removed for r in near_lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: 0, 2: len(lines)}


@pytest.mark.parametrize("words", [3, 13])
def test_repeated_passages_equal_a_plain_search(docs, words):
    texts = {i: (t or "").split() for i, t, *_ in _texts()}
    first: dict = {}
    for i in sorted(texts):
        for a in range(len(texts[i]) - words + 1):
            first.setdefault(tuple(texts[i][a : a + words]), i)
    expected = {}
    for i, own in texts.items():
        gone = {a + n for a in range(len(own) - words + 1) if first[tuple(own[a : a + words])] < i for n in range(words)}
        expected[i] = (" ".join(w for n, w in enumerate(own) if n not in gone), len(own), len(gone))
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in passages.drop_repeated_passages(docs, words).collect()}
    assert found == expected
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_a_repeated_id_leaves_other_documents_alone(spark):
    own, other = (" ".join(f"{letter}{n}" for n in range(43)) for letter in "xy")
    rows = [(0, other), (1, own), (2, other), (2, "only three words"), (2, other), (3, own)]
    found = {r.doc_id: (r.n_words, r.n_removed) for r in passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: (43, 0), 1: (43, 0), 2: (46, 43), 3: (43, 43)}


def _embeddings(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(150, 8))
    near = base[:60] + draw.normal(size=(60, 8)) * 0.1
    rows = [(n, [float(x) for x in v], n % 2) for n, v in enumerate([*base, *near, *([base[0]] * 5)])]
    rows = [(i, v, 0 if i >= 210 else label) for i, v, label in rows]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.0] * 8]
    rows += [(1000 + n, v, 0) for n, v in enumerate(odd)] + [(1100, rows[0][1], None)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def _live(rows):
    return {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v)}


def test_top_k_equals_all_scores(spark):
    rows, table = _embeddings(spark)
    whole = {i: np.floor(1024 * v).astype(int) for i, v in _live(rows).items()}
    expected = set()
    for query in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        expected |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in vectors.top_k(table).collect()} == expected
    assert vectors.top_k(table.limit(0)).count() == 0
    assert vectors.top_k(table.where("vec_id in (0, 1)")).count() == 1


def test_near_vectors_equal_all_pairs(spark):
    rows, table = _embeddings(spark)
    live, labels = _live(rows), {i: label for i, _, label in rows}
    unit = {i: v / np.linalg.norm(v) for i, v in live.items() if v.any() and labels[i] is not None}
    links = [(a, b) for a in unit for b in unit if a < b and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.93]
    root = _components(labels, links)
    expected = {i: (sum(i in link for link in links), root[i], root[i] == i) for i in labels}
    assert {r.vec_id: tuple(r)[1:] for r in vectors.near_vectors(table).collect()} == expected
    assert vectors.near_vectors(table.limit(0)).count() == 0
    twice = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.01], 1), (2, [0.0, 1.0], 1)], table.schema)
    assert {tuple(r) for r in vectors.near_vectors(twice).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}


def test_connected_joins_long_chains(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)], "node long, head long")
    assert {tuple(r) for r in connected(links).collect()} == {(n, 0) for n in range(1, 41)} | {(101, 100)}


#: A tokenizer made up for the test: every letter is a token.
LETTERS = json.dumps({
    "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
    "pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None, "decoder": None,
    "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": None,
              "fuse_unk": False, "byte_fallback": False, "ignore_merges": False, "vocab": {c: n + 1 for n, c in enumerate("abcdw0123456789|")}, "merges": []},
})


def test_pieces_and_sequences(spark):
    texts = {1: "ab c|d", 2: None, 3: "", 4: "abcd " * 7, 5: "w1 w2 w3", 6: "a" * 9, 7: "a" * 10}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = packing.pack(packing.token_pieces(docs, LETTERS, length=10), capacity=10).collect()
    vocabulary = json.loads(LETTERS)["model"]["vocab"]
    expected = set()
    for i, text in texts.items():
        ids = [vocabulary[c] for c in (text or "") if c != " "] + [0]
        expected |= {(i, a // 10, a, len(ids[a : a + 10]), zlib.crc32(np.array(ids[a : a + 10], "<u4").tobytes())) for a in range(0, len(ids), 10)}
    assert {tuple(r)[:5] for r in pieces} == expected
    places = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    for (one, at, length), (two, following, _) in zip(places, places[1:]):
        assert following == (at + length if one == two else 0)
    assert max(at + length for _, at, length in places) <= 10
    assert packing.pack(packing.token_pieces(docs.limit(0), LETTERS)).count() == 0


def test_exchanges_empty_a_bin_that_best_fit_leaves():
    lengths = np.array([5, 5, 4, 4, 3, 3, 3, 3])  # three bins of ten hold these, best fit needs four
    start = packing.best_fit(lengths, 10)
    assert packing.fewest(lengths, 10) == 3
    end = packing.empty_bins([list(b) for b in start], lengths, 10, 3)
    assert sorted(p for b in end for p in b) == list(range(8))
    assert all(lengths[b].sum() <= 10 for b in end)
    assert len(end) <= len(start)


def test_languages_of_held_out_and_mixed_documents(spark):
    draw = random.Random(5)
    words = {"aa": ["tok", "mit", "rak", "kip", "tram"], "bb": ["loue", "ouai", "eure", "oile", "ulie"]}
    rows = [(n, " ".join(draw.choices(words[lang], k=30)), lang) for n, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(200, " ".join(["tok mit rak"] * 20 + ["loue ouai"] * 10), None), (201, None, "aa"), (202, "12 %% 34", "aa"), (203, "", None)]
    found = {r.doc_id: r for r in languages.identify_all(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[n].lang_pred == lang for n, _, lang in rows[:120])
    assert all(found[n].held_out == (zlib.crc32(str(n).encode()) % 4 == 2) for n in found)
    assert found[200].lang_pred == "aa" and found[200].score == pytest.approx(0.75, abs=0.05)
    assert {found[n].lang_pred for n in (201, 202, 203)} == {"und"}


def test_mixing_meets_its_targets(spark):
    draw = random.Random(9)
    kinds = {"good": ["calm", "clear", "known"], "poor": ["zz", "qq", "%"], "toxic": ["vile"]}
    rows = []
    for n in range(600):
        kind = ["good", "good", "poor", "toxic"][n % 4]
        rows.append((n, " ".join(draw.choices(["the", "of", "and"], k=20) + draw.choices(kinds[kind], k=10)), kind))
    docs = spark.createDataFrame([*rows, (900, None, ""), (901, "", "")], "doc_id long, text string, rate string")
    labels = spark.createDataFrame([(n, kind) for n, _, kind in rows if n % 3 == 0], "doc_id long, domain string")
    mixed = mixing.mix(docs, labels, {"good": 0.8, "poor": 0.2}).cache()
    kind = F.element_at(F.array(*[F.lit(k) for k in ("good", "good", "poor", "toxic")]), (F.col("doc_id") % 4 + 1).cast("int"))
    totals = dict(mixed.where("doc_id < 600").groupBy(kind).agg(F.sum(F.col("rate") * F.col("tokens"))).collect())
    assert totals["poor"] / totals["good"] == pytest.approx(0.25, abs=0.02)
    assert totals["toxic"] < 0.02 * totals["good"]
    assert mixed.count() == 602
    assert {r.rate for r in mixing.mix(docs, labels.limit(0), {"good": 1.0}).collect()} == {1.0}




@pytest.mark.parametrize("good", [2, 18])
def test_corpus_has_the_wanted_shares_and_every_clean_document(spark, tmp_path, good):
    draw = random.Random(9)
    kinds = {"good": ["calm", "clear", "known"], "poor": ["zz", "qq", "%"], "toxic": ["vile"]}
    kind = {n: "toxic" if n % 21 == 20 else "good" if n % 21 < good else "poor" for n in range(1050)}
    rows = [(n, " ".join(draw.choices(["the", "of", "and"], k=20) + draw.choices(kinds[k], k=10))) for n, k in kind.items()]
    labels = [(n, int(k == "toxic"), int(k == "good")) for n, k in kind.items()]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    used = [r.doc_id for r in corpus_pipeline.mix_domains(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()]
    assert set(used) == {n for n, k in kind.items() if k != "toxic"}
    assert sum(kind[n] == "good" for n in used) / len(used) == pytest.approx(0.75, abs=0.03)


def test_a_document_given_several_times_is_used_as_often(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "a b", 7)] * 3 + [(2, None, 8)], "doc_id long, text string, uses int")
    assert sorted(tuple(r) for r in corpus_pipeline.mix_domains(spark, docs, str(tmp_path)).collect()) == [(1, "a b", 7)] * 3 + [(2, None, 8)]
