"""Score documents for toxicity, by a classifier that learns from many unsure voters.

1. Labelled documents tell which words, and beginnings of words, are signs of
   toxic text.  These make up word lists; every list is a voter, and so are some
   patterns of writing.
2. A generative model of the votes estimates, from all documents it may learn
   from, how often each voter is right and which voters only repeat each other.
   It gives each document a probability.
3. A linear classifier on the signs is trained on these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.llm import textarrays
from moraflow.session import checkpoint_dir

#: Words and beginnings of words are told apart by this many bits of a hash.
SIGN_BITS = 22
#: Bytes of a word's beginning that count as a sign, besides the whole word.
BEGINNINGS = (4, 5)
#: Word lists among the voters, and the signs on each; the patterns in ``_patterns`` vote too.
LISTS, LISTED = 36, 4
SLICE_BYTES = 1 << 20

#: Bytes of UTF-8 that belong to words: ASCII letters and everything beyond ASCII.
_LETTER = np.array([chr(byte).isalpha() or byte > 127 for byte in range(256)])


def _signs(texts: textarrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and beginning of a word."""
    letters = np.where(_LETTER[texts.data], texts.data, np.uint8(32))
    starts, ends, bounds = textarrays.word_spans(textarrays.Texts(texts.first, letters, texts.offsets))
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found_rows, found = [rows], [textarrays.hash_spans(letters, starts, ends)]
    for size in BEGINNINGS:
        long = np.flatnonzero(ends - starts > size)
        found_rows.append(rows[long])
        found.append(textarrays.mix(textarrays.hash_spans(letters, starts[long], starts[long] + size) + np.uint64(size)))
    return np.concatenate(found_rows), (np.concatenate(found) >> np.uint64(64 - SIGN_BITS)).astype(np.int64)


def _distinct(rows: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(rows << SIGN_BITS | signs)
    return both >> SIGN_BITS, both & ((1 << SIGN_BITS) - 1)


def _patterns(texts: textarrays.Texts) -> np.ndarray:
    """Votes of the patterns: many exclamation marks, question marks, digits or signs among the characters."""
    def share(which: np.ndarray) -> np.ndarray:
        seen = np.concatenate([[0], np.cumsum(which)])[texts.offsets]
        return np.diff(seen) / np.maximum(np.diff(texts.offsets), 1)

    data = texts.data
    other = ~_LETTER[data] & (data > 32)
    return np.stack([share(data == ord("!")) > 0.01, share(data == ord("?")) > 0.01, share((data >= 48) & (data < 58)) > 0.1, share(other) > 0.2])


VOTERS = LISTS + 4


def telling_signs(labelled: DataFrame, most_signs: int = 2048, least: float = 3.0, times: float = 5.0, seen: int = 3) -> np.ndarray:
    """Signs that toxic documents hold more often than others, the clearest first.

    ``labelled`` has ``text`` in lower case and ``toxic``.  A sign has to be in
    ``seen`` toxic documents, and its share of these to be ``times`` its share of
    the others, and ``least`` standard errors above it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for texts in textarrays.slices(batch.column("text"), 4 * SLICE_BYTES):
                rows, signs = _distinct(*_signs(texts))
                own = toxic[rows + texts.first]
                found, at = np.unique(signs, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.bincount(at, own, len(found)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(found)))],
                    ["sign", "toxic", "docs"],
                )

    sizes = labelled.agg(F.sum(F.col("toxic").cast("long")), F.count("*")).first()
    toxic, clean = float(sizes[0] or 0), float(sizes[1] - (sizes[0] or 0))
    if not toxic or not clean:
        return np.zeros(0, np.int64)
    counts = labelled.select("toxic", "text").mapInArrow(count, "sign long, toxic long, docs long")
    counts = counts.groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")).where(F.col("toxic") >= seen)
    others = F.col("docs") - F.col("toxic")
    counts = counts.where(F.col("toxic") / toxic >= times * (others + 1) / clean)
    above = F.col("toxic") / toxic - others / clean
    error = F.sqrt((F.col("docs") + 1) / (toxic + clean) * (1 / toxic + 1 / clean))
    clearest = counts.select("sign", (above / error).alias("clear")).where(F.col("clear") > least)
    return np.array([row.sign for row in clearest.orderBy(F.desc("clear"), "sign").limit(most_signs).collect()], np.int64)


def read_signs(docs: DataFrame, telling: np.ndarray) -> DataFrame:
    """Adds ``signs``, the places in ``telling`` of the signs that a text holds, and ``votes``, a bit per voter; drops ``text``."""
    order = np.argsort(telling)
    sorted_signs = telling[order]
    others = [field for field in docs.schema if field.name != "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textarrays.slices(batch.column("text"), SLICE_BYTES):
                rows, signs = _signs(texts)
                at = np.minimum(np.searchsorted(sorted_signs, signs), max(len(telling) - 1, 0))
                live = sorted_signs[at] == signs if len(telling) else np.zeros(len(signs), bool)
                rows, places = _distinct(rows[live], order[at[live]])
                bits = np.zeros((VOTERS, len(texts)), bool)
                listed = places < LISTS * LISTED
                bits[places[listed] % LISTS, rows[listed]] = True
                bits[LISTS:] = _patterns(texts)
                votes = (bits.astype(np.int64) << np.arange(VOTERS)[:, None]).sum(axis=0)
                firsts = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
                held = pa.ListArray.from_arrays(pa.array(firsts), pa.array(places.astype(np.int32)))
                own = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(field.name) for field in others), held, pa.array(votes)], [*(field.name for field in others), "signs", "votes"]
                )

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in others)
    return docs.select(*[field.name for field in others], "text").mapInArrow(read, f"{kinds}, signs array<int>, votes long")


def _ballots(votes: np.ndarray) -> np.ndarray:
    return (votes[:, None] >> np.arange(VOTERS) & 1).astype(np.float64)


@dataclass
class LabelModel:
    """How the voters vote on clean and on toxic documents.

    ``rates`` holds how often each voter votes for toxic in both classes.
    ``own`` is the part of a vote that is not already said by voters it goes
    along with, whatever the class; only that part counts.
    """

    prior: float
    rates: np.ndarray
    own: np.ndarray

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        ballots = _ballots(votes)
        for_it, against = np.log(self.rates[1] / self.rates[0]), np.log((1 - self.rates[1]) / (1 - self.rates[0]))
        evidence = np.log(self.prior / (1 - self.prior)) + ballots @ (self.own * for_it) + (1 - ballots) @ (self.own * against)
        return 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))


def learn_votes(patterns: DataFrame, rounds: int = 8, tolerance: float = 1e-3) -> LabelModel:
    """Fit the label model by expectation-maximisation.

    ``patterns`` holds ``votes``, ``toxic`` (the label, or null) and ``docs``,
    the number of documents alike in both.  Labels set the start; after that
    every document counts by its votes alone.  A round is one aggregation of
    each voter's votes and each two voters' common votes, by class.
    """
    model = None
    for _ in range(rounds):
        before = model

        def add(batches: Iterator[pa.RecordBatch], model: LabelModel | None = model) -> Iterator[pa.RecordBatch]:
            cells = np.zeros((2, VOTERS + 1, VOTERS + 1))
            for batch in batches:
                votes, docs = batch.column("votes").to_numpy(), batch.column("docs").to_numpy().astype(float)
                ballots = np.hstack([np.ones((len(votes), 1)), _ballots(votes)])
                toxic = model.probabilities(votes) if model else batch.column("toxic").fill_null(0).to_numpy(zero_copy_only=False).astype(float)
                if not model:
                    docs = docs * batch.column("toxic").is_valid().to_numpy(zero_copy_only=False)
                for which, share in enumerate((1 - toxic, toxic)):
                    cells[which] += (ballots * (docs * share)[:, None]).T @ ballots
            yield pa.RecordBatch.from_pydict({"cell": np.arange(cells.size), "total": cells.ravel()})

        cells = np.zeros(2 * (VOTERS + 1) ** 2)
        for row in patterns.mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect():
            cells[row.cell] = row.total
        model = _estimate(cells.reshape(2, VOTERS + 1, VOTERS + 1))
        if before and np.abs(model.rates - before.rates).max() < tolerance:
            break
    return model


def _estimate(cells: np.ndarray) -> LabelModel:
    """The model that fits sums of votes and common votes per class."""
    sizes = cells[:, 0, 0] + 1
    rates = (cells[:, 0, 1:] + 0.01) / (sizes[:, None] + 0.02)
    together = cells[:, 1:, 1:] / sizes[:, None, None] - rates[:, :, None] * rates[:, None, :]
    spread = np.sqrt(rates * (1 - rates))
    alike = np.clip(together / (spread[:, :, None] * spread[:, None, :]), 0, 1).max(axis=0)
    np.fill_diagonal(alike, 0)
    return LabelModel(float(np.clip(sizes[1] / sizes.sum(), 1e-4, 0.5)), rates, 1 / (1 + (alike**2).sum(axis=1)))


@dataclass
class Classifier:
    """Weight of each sign, and the score of a text without any."""

    weights: np.ndarray
    base: float

    def scores(self, signs: pa.ListArray) -> np.ndarray:
        row = np.repeat(np.arange(len(signs)), signs.value_lengths().to_numpy(zero_copy_only=False))
        total = np.bincount(row, self.weights[signs.flatten().to_numpy()], len(signs)) if len(row) else np.zeros(len(signs))
        return 1 / (1 + np.exp(-np.clip(total + self.base, -30, 30)))


def train(signs: pa.ListArray, wanted: np.ndarray, count: int, rounds: int = 400, penalty: float = 1e-4) -> Classifier:
    """Logistic regression of probabilities on signs, by gradient steps scaled to how common a sign is."""
    row = np.repeat(np.arange(len(signs)), signs.value_lengths().to_numpy(zero_copy_only=False))
    sign = signs.flatten().to_numpy(zero_copy_only=False)
    seen = np.bincount(sign, minlength=count) if len(sign) else np.zeros(count)
    model = Classifier(np.zeros(count), float(np.log((wanted.mean() + 1e-3) / (1 - wanted.mean() + 1e-3))))
    width = max(1.0, len(sign) / max(1, len(np.unique(row))))
    for _ in range(rounds):
        error = model.scores(signs) - wanted
        slope = np.bincount(sign, error[row], count) if len(sign) else np.zeros(count)
        model.weights -= 4 / width * (slope / (seen + 1) + penalty * model.weights)
        model.base -= error.mean()
    return model


def held_out() -> Column:
    """A fixed fifth of all documents, by doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_all(docs: DataFrame, labels: DataFrame, most_labelled: int = 40_000, most_trained: int = 40_000) -> DataFrame:
    """Learn from the documents that are not held out, and score all.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or null).  Signs are looked for
    in about ``most_labelled`` labelled documents and the classifier is trained
    on about ``most_trained`` documents, both chosen by a hash of their id; the
    votes of all documents count.  Returns ``doc_id``, ``held_out``, ``score``
    (0 to 1) and ``predicted`` (1 from 0.5 on) for every row of ``docs``.
    Null and empty texts get the score of texts without signs.  Rows without a
    doc_id are scored too.  A doc_id with several labels is toxic if one of them
    says so.  Without toxic and clean labelled documents every score is 0.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", held_out().alias("held_out"), F.lower("text").alias("text"))
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.where(~held_out())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    few = known.where(draw < most_labelled / max(1, known.count()))
    telling = telling_signs(docs.join(F.broadcast(few), "doc_id"))  # so that no text is shuffled
    if not len(telling):
        return docs.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    read = read_signs(docs, telling).checkpoint()
    learned = read.where("not held_out and doc_id is not null")
    patterns = learned.join(known, "doc_id", "left").groupBy("votes", "toxic").agg(F.count("*").alias("docs")).checkpoint()
    model = learn_votes(patterns)
    sample = learned.where(draw < most_trained / max(1, learned.count())).select("signs", "votes").toArrow().combine_chunks()
    signs, votes = (sample[name].combine_chunks() for name in ("signs", "votes"))
    classifier = train(signs, model.probabilities(votes.to_numpy()), len(telling))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = classifier.scores(batch.column("signs"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    return read.select("doc_id", "held_out", "signs").mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
