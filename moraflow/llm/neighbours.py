"""Texts that resemble each other: candidates by MinHash bands, then exact Jaccard similarity.

The text compared may be a whole document or one line of it.  Its place is the
pair (document, line number), where a whole document is line 0, and its name
is a 96-bit hash of its bytes, so that equal texts are one text from the start.

1. Texts that agree in a whole band of their signatures, and in most bits of a
   mark made from all of it, are linked, which gives candidate groups.
2. The first copy of every text in a candidate group is fetched again.
3. The texts of a group are compared with each other on their full shingle
   sets, in blocks of bounded size, which return counts and a spanning set of
   links rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.llm import minhash, textarrays
from moraflow.llm.blocks import deal
from moraflow.llm.components import connected, reachable, spread
from moraflow.llm.meeting import Entries, shared_keys
from moraflow.llm.remembered import forget
from moraflow.llm.storing import stored

#: Bytes of text that one comparison block holds, and the least that a text counts for.
BLOCK_BYTES, TEXT_BYTES = 2 << 20, 2 << 10
#: MinHash values worked out in one go; bounds a task's memory when texts are short and many.
SIGNATURE_VALUES = 2_000_000
#: Larger groups are compared by matrix products, smaller ones pair by pair.
SMALL_GROUP = 12
#: Rows of about 100 bytes that are few enough to send to all tasks, in place of a shuffle of all texts.
FEW_ROWS = 250_000

Shingler = Callable[[textarrays.Texts], tuple[np.ndarray, np.ndarray]]
_PLACES = "doc_id long, line_no int, name long, more int, bytes int"
_NAME = ["name", "more"]


def _names(texts: textarrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    content, bounds = texts.data.tobytes(), texts.offsets.tolist()
    digests = b"".join([xxhash.xxh3_128_digest(content[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    halves = np.frombuffer(digests, dtype="<i8").reshape(-1, 2)
    return halves[:, 0], halves[:, 1].astype(np.int32)


def _pieces(batch: pa.RecordBatch, by_line: bool) -> Iterator[tuple[np.ndarray, np.ndarray, textarrays.Texts]]:
    """Documents, line numbers and texts of a batch with columns ``doc_id`` and ``text``."""
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    for texts in textarrays.slices(batch.column("text")):
        own = ids[texts.first : texts.first + len(texts)]
        if by_line:
            texts, row, number = textarrays.lines_of(texts)
            yield own[row], number.astype(np.int32), texts
        else:
            yield own, np.zeros(len(own), np.int32), texts


def _places(docs: DataFrame, by_line: bool) -> DataFrame:
    """Every text that is not empty, with its name and length."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, numbers, texts in _pieces(batch, by_line):
                names, more = _names(texts)
                sizes = np.diff(texts.offsets).astype(np.int32)
                live = sizes > 0
                columns = [pa.array(c[live]) for c in (ids, numbers, names, more, sizes)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line_no", "name", "more", "bytes"])

    return docs.mapInArrow(name, _PLACES)


def _candidates(docs: DataFrame, shingler: Shingler, by_line: bool, bands: int, rows: int, threshold: float) -> DataFrame:
    """Groups of different texts that are connected by equal bands and like marks: ``name``, ``more`` and ``group``."""

    def entries(batch: pa.RecordBatch) -> Iterator[Entries]:
        forget()
        for _, _, texts in _pieces(batch, by_line):
            hashes, firsts = shingler(texts)
            names, more = _names(texts)
            step = max(1, SIGNATURE_VALUES // (bands * rows))
            for start in range(0, len(texts), step):
                part = firsts[start : start + step + 1]
                live = np.diff(part) > 0
                found = minhash.signatures(hashes[part[0] : part[-1]], part - part[0], bands * rows)
                keys = minhash.band_keys(found, bands, rows)[live]
                own = names[start : start + step], more[start : start + step], minhash.marks(found)
                yield keys.ravel(), *(np.repeat(c[live], bands, axis=0) for c in own)

    links = shared_keys(docs, entries, agree=minhash.agreement(threshold, bands * rows))
    near = connected(links.select(
        F.struct(F.col("doc_id").alias("name"), F.col("place").alias("more")).alias("node"),
        F.struct(F.col("head_doc").alias("name"), F.col("head_place").alias("more")).alias("head"),
    ))
    near = near.unionByName(near.select(F.col("root").alias("node"), "root").distinct())
    return near.select("node.*", F.col("root").alias("group"))


def _with_text(docs: DataFrame, wanted: DataFrame, by_line: bool) -> DataFrame:
    """Add the text at ``doc_id`` and ``line_no`` to each row."""
    columns = [c for c in wanted.columns if c != "doc_id"]
    few = wanted.count() <= FEW_ROWS
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("wanted"))
    found = docs.join(F.broadcast(wanted) if few else wanted, "doc_id").select("text", "doc_id", F.explode("wanted").alias("at")).select("text", "doc_id", "at.*")
    return found.withColumn("text", F.get(F.split("text", "\n"), F.col("line_no"))) if by_line else found


def groups(docs: DataFrame, shingler: Shingler, by_line: bool, threshold: float, recall: float, most_hashes: int = 192) -> DataFrame:
    """Every text that equals or resembles another one.

    Columns: ``doc_id``, ``line_no``, ``n_links`` (how many others it equals or
    resembles) and the first place of its connected group, ``group_doc`` and ``group_line``.
    """
    docs = docs.select("doc_id", "text")
    bands, rows = minhash.banding(threshold, recall, most_hashes)
    near = _candidates(docs, shingler, by_line, bands, rows, threshold)
    places = _places(docs, by_line)
    at = F.struct("doc_id", "line_no")
    same = places.distinct().groupBy(*_NAME).agg(F.min(at).alias("at"), F.count("*").alias("copies"), F.first("bytes").alias("bytes"))
    same = stored(same.join(near, _NAME, "left").where("copies > 1 or group is not null"))

    wanted = same.where("group is not null").select("at.*", *_NAME, "copies", "bytes", "group")
    dealt = deal(wanted, ["group"], _NAME, F.greatest("bytes", F.lit(TEXT_BYTES)), BLOCK_BYTES)
    similar = _with_text(docs, dealt.withColumns({"group_name": F.col("group.name"), "group_more": F.col("group.more")}).drop("group", "bytes"), by_line)
    similar = stored(similar.groupBy("bundle", "low", "high").applyInArrow(
        lambda table: compare(table, shingler, threshold), "name long, more int, links long, head_name long, head_more int"
    ))
    roots = connected(similar.select(
        F.struct(*_NAME).alias("node"), F.struct(F.col("head_name").alias("name"), F.col("head_more").alias("more")).alias("head")
    ))
    counts = similar.groupBy(*_NAME).agg(F.sum("links").alias("links"))
    told = same.join(counts, _NAME, "left").where("copies > 1 or links is not null")
    told = told.join(roots.select("node.*", "root"), _NAME, "left").withColumn("root", F.coalesce("root", F.struct(*_NAME)))
    firsts = told.groupBy("root").agg(F.min("at").alias("first"))
    told = told.join(firsts, "root").select(
        *_NAME, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("first.doc_id").alias("group_doc"), F.col("first.line_no").alias("group_line"),
    )
    return places.join(told, _NAME).select("doc_id", "line_no", "n_links", "group_doc", "group_line")


def _pairs_in_small(group: np.ndarray, sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs within groups of a few texts each; rows are ordered by group."""
    first: list[int] = []
    second: list[int] = []
    bounds = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(group) else group
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        for i in range(low, high):
            for j in range(i + 1, high):
                less, more = sorted((len(sets[i]), len(sets[j])))
                if less < threshold * more - 1e-6:
                    continue
                both = np.concatenate([sets[i], sets[j]])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                if common and common >= threshold * (less + more - common) - 1e-6:
                    first.append(i)
                    second.append(j)
    return np.array(first, np.int64), np.array(second, np.int64)


def compare(table: pa.Table, shingler: Shingler, threshold: float) -> pa.Table:
    """Compare the texts of each group in one block, or those of two blocks with each other.

    Returns for every text that resembles another: how many texts it does
    (``copies`` of each counted), and the first text it is connected to here.
    """
    forget()
    table = table.sort_by([(name, "ascending") for name in ("group_name", "group_more", "name", "more")])
    sets: list[np.ndarray] = []
    for texts in textarrays.slices(table["text"]):
        hashes, firsts = shingler(texts)
        sets += [np.unique(hashes[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
    column = {name: table[name].to_numpy() for name in ("group_name", "group_more", "name", "more", "copies", "block", "low", "high")}
    new = (column["group_name"][1:] != column["group_name"][:-1]) | (column["group_more"][1:] != column["group_more"][:-1])
    group = np.cumsum(np.concatenate([[True], new]))
    size = np.bincount(group)[group]
    small = np.flatnonzero(size <= SMALL_GROUP)
    one, two = _pairs_in_small(group[small], [sets[i] for i in small], threshold)
    first, second = small[one], small[two]
    block, copies, within = column["block"], column["copies"], column["low"] == column["high"]
    due = within[first] | (block[first] != block[second])
    first, second = first[due], second[due]
    links = np.bincount(first, copies[second], len(sets)) + np.bincount(second, copies[first], len(sets))
    root = reachable(len(sets), first, second)
    for number in np.unique(group[size > SMALL_GROUP]):
        rows = np.flatnonzero(group == number)
        near = minhash.similar([sets[i] for i in rows], threshold)
        near &= within[rows] | (block[rows][:, None] != block[rows])
        np.fill_diagonal(near, False)
        links[rows] = [copies[rows[own]].sum() for own in near]
        root[rows] = rows[spread(near)]
    found = np.flatnonzero(links > 0)
    return pa.table({
        "name": column["name"][found], "more": column["more"][found], "links": links[found].astype(np.int64),
        "head_name": column["name"][root[found]], "head_more": column["more"][root[found]],
    })
