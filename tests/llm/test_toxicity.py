"""Toxicity scores of held-out documents, on made-up texts with made-up insults."""

from __future__ import annotations

import random
import zlib

import numpy as np

from moraflow.llm import toxicity

INSULTS = ["grumbold", "snarkle", "vexo", "blighter"]


def _documents() -> list[tuple]:
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghijklm", k=draw.randint(2, 8))) for _ in range(500)]
    rows = []
    for n in range(1500):
        text = draw.choices(words, k=draw.randint(5, 120))
        toxic = n % 8 == 0
        if toxic:
            for _ in range(draw.randint(1, 4)):
                text.insert(draw.randrange(len(text)), draw.choice(INSULTS).title() + draw.choice(["", "s", "ish", "!!"]))
        rows.append((n, " ".join(text), int(toxic), "clash"))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = _documents()
    odd = [(None, "x", 0, ""), (5000, None, 0, ""), (5001, "", 0, ""), (5002, "snarkle " * 50_000, 0, ""), (1, rows[1][1], 0, "")]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, toxic int, votes string")
    labels = spark.createDataFrame([(n, toxic) for n, _, toxic, _ in rows if n % 3] + [(7, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.score_all(docs, labels).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {row.doc_id: row for row in found}
    held = [n for n, *_ in rows if zlib.crc32(str(n).encode()) % 5 == 0]
    assert {n for n in by_id if by_id[n].held_out} == {*held, *(n for n in (5000, 5001, 5002) if zlib.crc32(str(n).encode()) % 5 == 0)}
    right = np.array([by_id[n].predicted == rows[n][2] for n in held])
    assert right.mean() > 0.98
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in found)
    assert by_id[5000].score == by_id[5001].score < 0.5 < by_id[5002].score


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [row.score for row in toxicity.score_all(docs, none).collect()] == [0.0, 0.0]
    assert toxicity.score_all(docs.limit(0), none).count() == 0


def test_voters_that_repeat_each_other_count_less():
    draw = np.random.default_rng(2)
    toxic = draw.random(20_000) < 0.2
    votes = np.zeros((len(toxic), toxicity.VOTERS), bool)
    for voter in range(4):
        votes[:, voter] = np.where(toxic, draw.random(len(toxic)) < 0.6, draw.random(len(toxic)) < 0.05)
    votes[:, 4] = votes[:, 3]  # says the same as voter 3
    cells = np.zeros((2, toxicity.VOTERS + 1, toxicity.VOTERS + 1))
    ballots = np.hstack([np.ones((len(toxic), 1)), votes])
    for which in (0, 1):
        own = ballots[toxic == which]
        cells[which] = own.T @ own
    model = toxicity._estimate(cells)
    assert abs(model.rates[1, 0] - 0.6) < 0.03 and abs(model.rates[0, 0] - 0.05) < 0.01
    assert model.own[3] < 0.6 < 0.95 < model.own[0]
