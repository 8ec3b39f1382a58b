"""Places that share a key are linked only if their marks are alike."""

from functools import partial

import numpy as np
import pytest

from moraflow.llm import minhash, neighbours
from moraflow.llm.components import reachable
from moraflow.llm.meeting import shared_keys
from moraflow.llm.textarrays import char_shingles


@pytest.mark.parametrize("texts", [40, 300])
def test_chance_keys_do_not_join_unlike_places(spark, texts):
    """One key for all; the links connect what comparing all pairs of marks connects, and nothing else."""
    draw = np.random.default_rng(texts)
    kinds = draw.integers(0, 2**63, 6, dtype=np.uint64)
    noise = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (5, texts), dtype=np.uint64))
    marks = kinds[draw.integers(0, 6, texts)] ^ noise

    def entries(batch):
        ids = batch.column("doc_id").to_numpy()
        yield np.full(len(ids), 7), ids, np.zeros(len(ids), np.int32), marks[ids]

    docs = spark.range(texts).withColumnRenamed("id", "doc_id").repartition(3)
    links = np.array([(r.doc_id, r.head_doc) for r in shared_keys(docs, entries, agree=56).collect()])
    one, two = np.nonzero(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 8)
    expected = reachable(texts, one, two)
    assert len(set(expected)) >= 6
    assert np.array_equal(reachable(texts, links[:, 0], links[:, 1]), expected)
    assert len(links) < texts


def test_lines_that_meet_by_chance_are_not_candidates(spark):
    """Bands of one value let many unlike lines meet; only changed copies of a line stay in one group."""
    draw = np.random.default_rng(5)
    texts = []
    for _ in range(20):
        letters = draw.integers(97, 123, 80)
        for at in (0, 30, 60, 79):  # invented lines, each with one letter changed
            changed = letters.copy()
            changed[at] = 48
            texts.append(bytes(changed.tolist()).decode())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = neighbours._candidates(docs, partial(char_shingles, size=5), True, 64, 1, 0.8).groupBy("group").count()
    assert [row["count"] for row in found.collect()] == [4] * 20


@pytest.mark.parametrize(("similarity", "fewest", "most"), [(0.8, 0.999, 1), (0.3, 0, 0.02)])
def test_marks_tell_unlike_texts_apart(similarity, fewest, most):
    """Chance links grow with the square of a corpus, so marks have to stop nearly all of them."""
    pairs, size, values = 3000, 300, 119
    common = round(2 * size * similarity / (1 + similarity))
    one, two = np.random.default_rng(8).integers(0, 2**64, (2, pairs, size), dtype=np.uint64)
    two[:, :common] = one[:, :common]
    firsts = np.arange(pairs + 1) * size
    marks = [minhash.marks(minhash.signatures(x.ravel(), firsts, values)).reshape(pairs, -1) for x in (one, two)]
    agreeing = 64 * marks[0].shape[1] - np.bitwise_count(marks[0] ^ marks[1]).sum(axis=1, dtype=int)
    assert fewest <= np.mean(agreeing >= minhash.agreement(0.8, values)) <= most
