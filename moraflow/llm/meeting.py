"""Find which places of a corpus share a key, when there are many keys per document.

A place is a pair of numbers, such as a document and a word number in it.  One
row per key would be too many rows to shuffle, so each task packs its entries
into one binary row per partition.  It first links places with an equal key to
the smallest of them and passes on only that one, so a key that is very common
costs one entry a task.

Where a key may be shared by chance, entries carry a mark of many bits as well,
and only places whose marks agree in most bits are linked.  Chance links grow
with the square of a corpus, and a few of them join ever more places into one
group.  As marks tell such places apart, half of each key is enough to meet by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moraflow.llm.components import reachable

#: Entries a task holds before it passes them on.
HELD_ENTRIES = 500_000
#: Entries with one key up to which all pairs of marks are compared at once, and up to which marks are compared at all.
FEW_ALIKE, MOST_ALIKE = 64, 100_000
_ENTRIES = "part int, keys binary, docs binary, places binary, marks binary, head_docs binary, head_places binary"
_LINKS = "doc_id long, place int, head_doc long, head_place int"

Entries = tuple[np.ndarray, ...]


def _heads(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key, document and place, and the position of the first entry with each entry's key."""
    order = np.lexsort((places, docs, keys))
    keys = keys[order]
    if not len(keys):
        return order, order
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    return order, np.flatnonzero(new)[np.cumsum(new) - 1]


def _distinct(*columns: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort(columns)
    columns = [c[order] for c in columns]
    if not len(order):
        return columns
    new = np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)])
    return [c[new] for c in columns]


def _once(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, marks: np.ndarray) -> tuple[Entries, np.ndarray]:
    """Entries in order of their keys, each place once a key, and their marks."""
    order = np.lexsort((places, docs, keys))
    columns = keys[order], docs[order], places[order]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return tuple(c[new] for c in columns), marks[order[new]]


def _linked(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, across: bool) -> tuple[list[np.ndarray], Entries]:
    """Links to the first place with the same key, and the entries that are left without one."""
    order, head = _heads(keys, docs, places)
    keys, docs, places = keys[order], docs[order], places[order]
    follows = docs != docs[head]
    if across:
        left = ~follows
    else:
        follows |= places != places[head]
        left = head == np.arange(len(keys))
    links = [docs[follows], places[follows], docs[head[follows]], places[head[follows]]]
    return links, (keys[left], docs[left], places[left])


def _differ(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """In how many bits marks differ; a mark is a row of 64-bit numbers."""
    return np.bitwise_count(one ^ two).sum(axis=-1, dtype=np.int32)


def _grown(marks: np.ndarray, differ: int) -> np.ndarray:
    """The first entry that each is connected to, over entries whose marks differ in ``differ`` bits at most."""
    root = np.arange(len(marks))
    left, due = np.arange(len(marks)), []
    while left.size:
        if not due:
            first, left = int(left[0]), left[1:]
            due.append(first)
        near = _differ(marks[left], marks[due.pop()]) <= differ
        root[left[near]] = first
        due += left[near].tolist()
        left = left[~near]
    return root


def _alike(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, marks: np.ndarray, agree: int) -> list[np.ndarray]:
    """Links that connect places with an equal key and marks that agree in ``agree`` bits or more.

    A key with more than ``MOST_ALIKE`` places links them all, whatever their marks.
    """
    (keys, docs, places), marks = _once(keys, docs, places, marks)
    differ = 64 * marks.shape[1] - agree
    bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)
    size = np.diff(bounds)
    end = np.repeat(bounds[1:], size)
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at, step = np.flatnonzero(np.repeat(size <= FEW_ALIKE, size)), 1
    while at.size:
        at = at[at + step < end[at]]
        near = at[_differ(marks[at], marks[at + step]) <= differ]
        first.append(near)
        second.append(near + step)
        step += 1
    for low, high in zip(bounds[:-1][size > FEW_ALIKE], bounds[1:][size > FEW_ALIKE], strict=True):
        first.append(low + (_grown(marks[low:high], differ) if high - low <= MOST_ALIKE else np.zeros(high - low, np.int64)))
        second.append(np.arange(low, high))
    head = reachable(len(keys), np.concatenate(first), np.concatenate(second))
    follows = head != np.arange(len(keys))
    return [docs[follows], places[follows], docs[head[follows]], places[head[follows]]]


def _packed(held: list[Entries], parts: int, across: bool, agree: int | None) -> pa.RecordBatch:
    entries = tuple(map(np.concatenate, zip(*held, strict=True)))
    if agree is None:
        links, entries = _linked(*entries, across)
        links = _distinct(*links)
    else:
        links = [np.zeros(0, np.int64)] * 4
        own, marks = _once(*entries)
        entries = *own, marks
    keys = entries[0]
    part = (keys.view(np.uint64) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    if agree is not None:
        entries = (keys >> 32).astype(np.int32), *entries[1:]
    spread = np.linspace(0, len(links[0]), parts + 1).astype(np.int64)
    rows: list[tuple] = []
    for p in range(parts):
        at = order[cuts[p] : cuts[p + 1]]
        if len(at):
            own = [c[at].tobytes() for c in entries]
            rows.append((p, *own, *[None] * (6 - len(own))))
        if spread[p] < spread[p + 1]:
            docs, places, *heads = (c[spread[p] : spread[p + 1]].tobytes() for c in links)
            rows.append((p, None, docs, places, None, *heads))
    columns = list(zip(*rows, strict=True)) or [[]] * 7
    kinds = [pa.int32(), *[pa.binary()] * 6]
    names = ["part", "keys", "docs", "places", "marks", "head_docs", "head_places"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _read(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column if x.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def shared_keys(docs: DataFrame, entries: Callable[[pa.RecordBatch], Iterator[Entries]], across: bool = False, agree: int | None = None) -> DataFrame:
    """Links from places to the first place with the same key.

    ``entries`` turns a batch of ``docs`` into arrays of keys (int64),
    document ids (int64) and places (int32).  The links connect all places
    that share a key; they are not all pairs.  With ``across`` a place is
    linked only to one of a smaller document, and every place of the other
    documents is.  With ``agree`` the entries have a fourth array, marks
    (uint64, one or more in a row), and places are connected only over marks
    that agree in so many bits.  Columns: ``doc_id``, ``place``, ``head_doc``, ``head_place``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Entries] = []
        count = 0
        for batch in batches:
            for found in entries(batch):
                held.append(found)
                count += len(found[0])
                if count >= HELD_ENTRIES:
                    yield _packed(held, parts, across, agree)
                    held, count = [], 0
        if count:
            yield _packed(held, parts, across, agree)

    def meet(table: pa.Table) -> pa.Table:
        own, known = table.filter(table["keys"].is_valid()), table.filter(table["keys"].is_null())
        entries = _read(own["keys"], np.int64 if agree is None else np.int32), _read(own["docs"], np.int64), _read(own["places"], np.int32)
        found = _linked(*entries, across)[0] if agree is None else _alike(*entries, _read(own["marks"], np.uint64).reshape(len(entries[0]), -1), agree)
        names = (("docs", np.int64), ("places", np.int32), ("head_docs", np.int64), ("head_places", np.int32))
        earlier = [_read(known[name], kind) for name, kind in names]
        links = _distinct(*(np.concatenate(x) for x in zip(found, earlier, strict=True)))
        return pa.table(dict(zip(("doc_id", "place", "head_doc", "head_place"), links, strict=True)))

    return docs.mapInArrow(deal, _ENTRIES).groupBy("part").applyInArrow(meet, _LINKS)
