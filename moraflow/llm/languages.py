"""Tell which languages a document is written in, and in what shares."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.llm import textarrays

BUCKETS = 1 << 16
#: Bytes of text handled in one go; each byte takes a row of likelihoods.
SLICE_BYTES = 1 << 20
UNKNOWN = "und"


def _grams(texts: textarrays.Texts) -> np.ndarray:
    """For every byte, the bucket of it and its two neighbours; white space and text ends read as a blank."""
    data = np.where(texts.data <= 32, np.uint8(32), texts.data).astype(np.uint32)
    before, after = np.empty_like(data), np.empty_like(data)
    before[1:], after[:-1] = data[:-1], data[1:]
    filled = texts.offsets[:-1][texts.offsets[1:] > texts.offsets[:-1]]
    before[filled] = 32
    after[filled[1:] - 1] = 32
    after[-1:] = 32
    return ((before << 16 | data << 8 | after) * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Log probabilities of three-byte sequences (rows) in each language (columns)."""

    languages: list[str]
    likelihoods: np.ndarray

    def words(self, texts: textarrays.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of every word in every language, and where each text's words begin."""
        starts, ends, bounds = textarrays.word_spans(texts)
        if not len(starts):
            return np.zeros((0, len(self.languages))), bounds
        summed = np.zeros((len(texts.data) + 1, len(self.languages)))
        np.cumsum(self.likelihoods[_grams(texts)], axis=0, out=summed[1:])
        return summed[ends] - summed[starts], bounds

    def shares(self, texts: textarrays.Texts, penalty: float, rounds: int = 15) -> np.ndarray:
        """Share of each language in every text, nought for languages outside its chosen set.

        Each word comes from one of the text's languages, which one is unknown:
        expectation-maximisation finds the shares that make the words most
        likely.  Sets of one language, two and so on are tried, in the order of
        their shares in a fit with all, and the set with the greatest log
        likelihood less ``penalty`` times log(words) per language is chosen.
        """
        words, bounds = self.words(texts)
        filled = np.flatnonzero(np.diff(bounds))
        chosen = np.zeros((len(texts), len(self.languages)))
        if not len(filled):
            return chosen
        counts = np.diff(bounds)[filled]
        top = words.max(axis=1)
        likely = np.exp(words - top[:, None])
        every, _ = _fit(likely, counts, np.ones((len(filled), len(self.languages)), dtype=bool), rounds)
        order = np.argsort(-every, axis=1, kind="stable")
        best = np.full(len(filled), -np.inf)
        open_texts = np.arange(len(filled))
        firsts = np.cumsum(counts) - counts
        for size in range(1, len(self.languages) + 1):
            allowed = np.zeros((len(open_texts), len(self.languages)), dtype=bool)
            np.put_along_axis(allowed, order[open_texts, :size], True, axis=1)
            own = np.arange(counts[open_texts].sum()) + np.repeat(firsts[open_texts] - np.cumsum(counts[open_texts]) + counts[open_texts], counts[open_texts])
            found, fitness = _fit(likely[own], counts[open_texts], allowed, rounds if size > 1 else 1)
            fitness -= penalty * size * np.log(counts[open_texts] + 1)
            better = fitness > best[open_texts]
            best[open_texts[better]] = fitness[better]
            chosen[filled[open_texts[better]]] = found[better]
            open_texts = open_texts[better]
            if not len(open_texts):
                break
        return chosen


def _fit(likely: np.ndarray, counts: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares per text after some rounds of expectation-maximisation, and the log likelihood they give."""
    firsts = np.cumsum(counts) - counts
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = likely * np.repeat(shares, counts, axis=0)
        whole = np.maximum(joint.sum(axis=1), 1e-300)
        shares = np.add.reduceat(joint / whole[:, None], firsts, axis=0) / counts[:, None]
    return shares, np.add.reduceat(np.log(whole), firsts)


def learn(labelled: DataFrame, per_language: int = 2000, smoothing: float = 0.5) -> LanguageModel:
    """Fit a model to rows with ``doc_id``, ``text`` and ``lang``.

    Of each language about ``per_language`` documents are read, chosen by a hash of their id.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    sizes = {lang: count for lang, count in labelled.groupBy("lang").count().collect()}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    wanted = F.lit(False)
    for lang, count in sizes.items():
        wanted = wanted | ((F.col("lang") == lang) & (part < min(1.0, per_language / count)))

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for texts in textarrays.slices(batch.column("text"), SLICE_BYTES):
                grams = _grams(texts)
                owner = np.repeat(langs[texts.first : texts.first + len(texts)], np.diff(texts.offsets))
                for lang in set(owner):
                    seen = np.bincount(grams[owner == lang], minlength=BUCKETS)
                    found[lang] = found.get(lang, 0) + seen
        if found:
            yield pa.RecordBatch.from_pydict({"lang": list(found), "seen": [x.astype("<i8").tobytes() for x in found.values()]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), "<i8") for x in table["seen"])
        return pa.table({"lang": table["lang"][:1], "seen": pa.array([total.tobytes()])})

    lowered = labelled.where(wanted).select("lang", F.lower("text").alias("text"))
    counted = lowered.mapInArrow(count_grams, "lang string, seen binary").groupBy("lang").applyInArrow(add, "lang string, seen binary")
    rows = sorted(counted.collect())
    seen = np.array([np.frombuffer(row.seen, "<i8") for row in rows], dtype=np.float64).reshape(len(rows), BUCKETS).T + smoothing
    return LanguageModel([row.lang for row in rows], np.log(seen / seen.sum(axis=0)))


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 2.0) -> DataFrame:
    """The main language of every document: ``doc_id``, ``lang_pred``, ``score`` and ``languages``.

    ``score`` is that language's share of the words, and ``languages`` maps every
    language of the document to its share.  A text that is null or has no
    letter, or any text if the model knows no language, is ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, letters = batch.column("doc_id"), batch.column("letters").to_numpy(zero_copy_only=False)
            for texts in textarrays.slices(batch.column("text"), SLICE_BYTES):
                known = letters[texts.first : texts.first + len(texts)].astype(bool)
                shares = model.shares(texts, penalty) if model.languages else np.zeros((len(texts), 1))
                best = np.argmax(shares, axis=1)
                score = np.where(known, shares[np.arange(len(best)), best], 0.0)
                names = [model.languages[i] if s > 0 else UNKNOWN for i, s in zip(best, score, strict=True)]
                mixed = [{model.languages[i]: float(row[i]) for i in np.flatnonzero(row)} if s > 0 else {} for row, s in zip(shares, score, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(texts.first, len(texts)), pa.array(names), pa.array(np.minimum(score, 1.0)),
                     pa.array([list(m.items()) for m in mixed], pa.map_(pa.string(), pa.float64()))],
                    ["doc_id", "lang_pred", "score", "languages"],
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", F.lower("text").alias("text"), letters).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages map<string, double>"
    )


def held_out() -> Column:
    """A fixed quarter of all documents, by doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_all(docs: DataFrame, **options) -> DataFrame:
    """Learn from the labelled documents that are not held out, and identify all."""
    model = learn(docs.where(~held_out()), **options)
    found = identify(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
