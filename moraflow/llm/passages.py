"""Remove passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.llm import textarrays
from moraflow.llm.meeting import Entries, shared_keys
from moraflow.session import checkpoint_dir

#: Windows of up to this many words are searched for without a shorter level before them.
SHORTEST = 7


def levels(words: int) -> list[int]:
    """Window lengths to search in turn, each at most twice the one before, up to ``words``."""
    found = [words]
    while found[0] > SHORTEST:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _least_in(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` places, the place of its smallest hash (the first of equals)."""
    starts = np.arange(len(hashes) - width + 1)
    least = starts
    for step in range(1, width):
        other = starts + step
        least = np.where(hashes[other] < hashes[least], other, least)
    return least


class Windows:
    """Word windows of ``size`` in the texts of one slice, with the document and word number of each."""

    def __init__(self, texts: textarrays.Texts):
        starts, ends, self.bounds = textarrays.word_spans(texts)
        self.words = textarrays.hash_spans(texts.data, starts, ends)

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        places, firsts = textarrays.inside(self.bounds, size)
        return places, np.repeat(np.arange(len(self.bounds) - 1), np.diff(firsts))

    def anchors(self, size: int, part: int) -> np.ndarray:
        """For every window of ``size`` words, the word at which its anchor starts.

        The anchor is the window's ``part`` consecutive words with the smallest
        hash, so equal windows have equal anchors, and neighbours mostly share one.
        """
        places, _ = self.of(size)
        if not len(places):
            return places
        return _least_in(textarrays.windows(self.words, part), size - part + 1)[places]

    def named(self, places: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the windows of ``size`` words at some places, different for different texts."""
        row = np.searchsorted(self.bounds, places, side="right").astype(np.uint64)
        return textarrays.joined(textarrays.windows(self.words, size)[places], row)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int, Windows, textarrays.Texts]]:
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    for texts in textarrays.slices(batch.column("text")):
        yield ids[texts.first : texts.first + len(texts)], texts.first, Windows(texts), texts


def _flags(column: pa.Array, first: int, bounds: np.ndarray) -> np.ndarray:
    """Word numbers listed per row as flags over the words of a slice."""
    flags = np.zeros(bounds[-1] + 1, dtype=bool)
    part = column.slice(first, len(bounds) - 1)
    counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flags[part.flatten().to_numpy(zero_copy_only=False) + np.repeat(bounds[:-1], counts)] = True
    return flags


def _per_document(places: DataFrame) -> DataFrame:
    return places.groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def repeated_windows(docs: DataFrame, words: int = 13) -> DataFrame:
    """Where windows of ``words`` words start that also start in a document with a smaller doc_id.

    The search goes from short windows to long ones.  Of the shortest length
    only the anchors of longer windows are compared.  A window of the next
    length, up to twice as long, is a candidate only if the anchor inside it is
    shared with another document, and the search ends with the full length or
    when nothing is shared.  Words are compared by 64-bit hashes of whole
    windows.  Returns ``doc_id`` and ``places``, an array of word numbers from
    0; documents without such a window have no row.
    """
    lengths = levels(words)
    found = None
    for at, size in enumerate(lengths):
        last = at == len(lengths) - 1
        part, longer = (lengths[at - 1] if at else 0), (size if last else lengths[at + 1])

        def entries(batch: pa.RecordBatch, size: int = size, part: int = part, longer: int = longer) -> Iterator[Entries]:
            for ids, first, windows, _ in _slices(batch):
                places, row = windows.of(size)
                if part and len(places):
                    shared = np.flatnonzero(_flags(batch.column("places"), first, windows.bounds))
                    live = np.isin(windows.named(windows.anchors(size, part), part), windows.named(shared, part))
                    places, row = places[live], row[live]
                if longer > size and len(places):
                    used = np.zeros(len(windows.words), dtype=bool)
                    used[windows.anchors(longer, size)] = True
                    places, row = places[used[places]], row[used[places]]
                if len(places):
                    keys = textarrays.windows(windows.words, size)[places].view(np.int64)
                    yield keys, ids[row], (places - windows.bounds[row]).astype(np.int32)

        source = docs if found is None else docs.join(found, "doc_id")
        links = shared_keys(source, entries, across=True)
        if not last:
            heads = links.select(F.col("head_doc").alias("doc_id"), F.col("head_place").alias("place"))
            links = links.select("doc_id", "place").unionByName(heads)
        found = _per_document(links)
    return found


def _kept(texts: textarrays.Texts, gone: np.ndarray) -> pa.Array:
    """The words that are not gone, joined by single spaces, text by text."""
    starts, ends, bounds = textarrays.word_spans(texts)
    kept = ~gone
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))[kept]
    starts, size = starts[kept], (ends - starts)[kept]
    spaced = np.zeros(len(row), dtype=bool)
    spaced[:-1] = row[1:] == row[:-1]
    size = size + spaced
    stops = np.cumsum(size)
    total = int(stops[-1]) if len(stops) else 0
    content = np.concatenate([texts.data, [np.uint8(32)]])[np.arange(total) + np.repeat(starts - (stops - size), size)]
    content[stops[spaced] - 1] = 32
    offsets = np.concatenate([[0], stops])[np.searchsorted(row, np.arange(len(texts) + 1))]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content))


def _one_text_each(docs: DataFrame) -> DataFrame:
    """Join the texts of rows that repeat a doc_id; the texts of all others stay where they are."""
    checkpoint_dir(docs.sparkSession)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if not repeated.limit(1).count():
        return docs
    joined = docs.join(repeated, "doc_id", "left_semi").distinct().groupBy("doc_id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(joined)


def drop_repeated_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """Documents without the words that lie in a passage of an earlier document.

    A word goes if a window of ``words`` consecutive words covers it whose word
    sequence also starts in a document with a smaller doc_id.  Windows are
    judged on the input, not on what is left of it.  Words are runs of anything
    but ASCII white space and stay unchanged.  Returns ``doc_id``, ``text`` (the
    words left, joined by single spaces), ``n_words`` and ``n_removed``.  A null
    text has no words and gives an empty text.  Rows that repeat a doc_id are
    one document: its different texts, in their own order, are read as one.
    Rows without a doc_id are left out.
    """
    docs = _one_text_each(docs.select("doc_id", "text").where("doc_id is not null"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, first, windows, texts in _slices(batch):
                bounds = windows.bounds
                starts = _flags(batch.column("places"), first, bounds)
                change = starts.astype(np.int32)
                change[words:] -= starts[:-words]
                gone = np.cumsum(change)[:-1] > 0
                removed = np.concatenate([[0], np.cumsum(gone)])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), _kept(texts, gone).cast(pa.string()), pa.array(np.diff(bounds)), pa.array(np.diff(removed))],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    return docs.join(repeated_windows(docs, words), "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long"
    )
