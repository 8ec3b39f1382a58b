"""Exact nearest-neighbour search and near-duplicate groups over a table of embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moraflow.llm.blocks import deal
from moraflow.llm.components import connected, reachable
from moraflow.session import checkpoint_dir

#: Vectors and queries that one search task holds.
SEARCH_ROWS, SEARCH_QUERIES = 4096, 512
#: Vectors that one comparison block holds.
BLOCK_ROWS = 2000
#: Vectors that a cell should hold, and the sample that cells are fitted to.
CELL_ROWS, SAMPLE_ROWS = 500, 20_000
#: Cells in which a vector is compared, so that few partners are lost at the borders.
NEAREST_CELLS = 3


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows with an id and a vector whose components are all finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & finite & (F.size(column) > 0))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    """The vectors of a table as rows; shorter ones are filled up with zeros."""
    lists = table[column].combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(sizes), int(sizes.max(initial=0))))
    found[np.arange(found.shape[1]) < sizes[:, None]] = values
    return found


def _whole(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in steps of 1/1024; of rows that repeat an id the smallest vector counts."""
    ids, steps = table["vec_id"].to_numpy(), np.floor(1024 * _matrix(table, "embedding"))
    order = np.lexsort((*steps.T[::-1], ids))
    ids, steps = ids[order], steps[order]
    first = np.concatenate([[True], ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, bool)
    return ids[first], steps[first]


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of every row, ties to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    starts = np.searchsorted(rows, rows)
    return order[np.arange(len(rows)) - starts < k]


def top_k(vectors: DataFrame, k: int = 10, query_step: int = 100, parts: int = 4) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, exactly.

    Components count in whole steps of 1/1024, rounded down.  Queries are the
    vectors whose id is divisible by ``query_step``; a query's own id is no
    candidate.  The components are divided into ``parts``, and each part gives a
    list of partial scores:

    1. From each list the ``k`` highest entries are gathered and their full
       scores looked up.  The k-th best is a safe cutoff, since ``k`` vectors reach it.
    2. A vector that reaches the cutoff must reach its share, cutoff / parts, in
       at least one list.  All such entries are collected.
    3. Their remaining partial scores are added, and the best ``k`` are exact.

    Queries meet the vectors in blocks of bounded size.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller vec_id.
    Vectors that are null, empty or hold null or non-finite components take no part.
    """
    vectors = usable(vectors.select("vec_id", "embedding"))
    is_query = F.pmod("vec_id", F.lit(query_step)) == 0
    count, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    row_blocks, query_blocks = count // SEARCH_ROWS + 1, queries // SEARCH_QUERIES + 1
    own = F.xxhash64("vec_id")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = vectors.select("*", F.pmod(own, F.lit(row_blocks)).cast("int").alias("r"), every(query_blocks).alias("q"))
    asked = vectors.where(is_query).select("*", F.pmod(own, F.lit(query_blocks)).cast("int").alias("q"))

    def partial(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        (query_ids, wanted), (ids, steps) = _whole(left), _whole(right)
        width = max(wanted.shape[1], steps.shape[1])
        wanted = np.pad(wanted, ((0, 0), (0, width - wanted.shape[1])))
        steps = np.pad(steps, ((0, 0), (0, width - steps.shape[1])))
        cuts = np.linspace(0, width, parts + 1).astype(int)
        lists = [wanted[:, a:b] @ steps[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        same = query_ids[:, None] == ids[None, :]
        for scores in lists:
            scores[same] = -np.inf
        return query_ids, ids, lists

    def told(query_ids: np.ndarray, ids: np.ndarray, chosen: np.ndarray, lists: list[np.ndarray], cutoff: np.ndarray) -> pa.Table:
        query, at = np.nonzero(chosen)
        scores = sum(scores[query, at] for scores in lists)
        live = np.isfinite(scores) & (scores >= cutoff[query])
        query, at, scores = query[live], at[live], scores[live]
        best = _best(query, ids[at], scores, k)
        return pa.table({"query_id": query_ids[query[best]], "vec_id": ids[at[best]], "score": scores[best].astype(np.int64)})

    def gather(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _no_scores()
        query_ids, ids, lists = partial(left, right)
        chosen = np.zeros(lists[0].shape, dtype=bool)
        for scores in lists:
            top = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
            np.put_along_axis(chosen, top, True, axis=1)
        return told(query_ids, ids, chosen, lists, np.full(len(query_ids), -np.inf))

    def resolve(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _no_scores()
        query_ids, ids, lists = partial(left, right)
        cutoffs = dict(zip(left["vec_id"].to_pylist(), left["cutoff"].to_pylist(), strict=True))
        cutoff = np.array([-np.inf if cutoffs[i] is None else cutoffs[i] for i in query_ids.tolist()])
        chosen = np.zeros(lists[0].shape, dtype=bool)
        for scores in lists:
            chosen |= scores * parts >= cutoff[:, None]
        return told(query_ids, ids, chosen, lists, cutoff)

    def search(asked: DataFrame, task) -> DataFrame:
        asked = asked.withColumn("r", every(row_blocks))
        asked = asked.toDF(*asked.columns)  # columns of its own, as both sides come from one table
        found = asked.groupBy("q", "r").cogroup(rows.groupBy("q", "r")).applyInArrow(task, "query_id long, vec_id long, score long")
        ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    cutoffs = search(asked, gather).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    return search(asked.join(cutoffs, "vec_id", "left"), resolve).select("query_id", "rank", "vec_id", "score")


def _no_scores() -> pa.Table:
    return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True, initial=0), 1e-300), axis=1, keepdims=True)
    return vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True, initial=0), 1e-300) / np.maximum(length, 1e-300)


def spherical_cells(sample: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centres of ``cells`` groups of directions: k-means with the cosine as likeness."""
    centres = sample[np.linspace(0, len(sample) - 1, cells).astype(int)].copy()
    for _ in range(rounds):
        home = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centres[filled] = _unit(sums[filled])
    return centres


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is ``threshold`` or more, and keep one of each linked group.

    Spherical k-means, fitted to a sample of at most 20,000 vectors, divides
    the directions into cells, one for every 500 vectors and at most 1,000.
    Every vector is compared with those of its label in its three nearest cells,
    in blocks.  Two near vectors nearly always have one of these in common: over
    51,282 clustered vectors in 102 cells all but one in 10,000 links are found.
    Of vectors scattered evenly over 64 dimensions, pairs right at the threshold
    are found in 98 % of cases with 100 cells and in 93 % with 1,000.

    Returns one row per vector: ``vec_id``, ``n_links``, ``component_id`` (the
    smallest vec_id reachable over links, itself included) and ``kept``.  A
    vector that is null, empty, zero or holds null or non-finite components, and
    one without a label, links with nothing.  Of rows that repeat a vec_id only
    the one with the smallest label, then the smallest vector, counts; rows
    without a vec_id are left out.
    """
    vectors = vectors.select("vec_id", "embedding", "label").where("vec_id is not null")
    live = usable(vectors).where("label is not null").where(F.exists("embedding", lambda x: x != 0))
    live = live.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("first")).select("vec_id", "first.*")
    alike = live.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    checkpoint_dir(vectors.sparkSession)
    alike = alike.checkpoint()
    count = alike.count()
    sample = alike.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").toArrow() if count else None
    if sample is None:
        return vectors.select("vec_id").distinct().select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    centres = spherical_cells(_unit(_matrix(sample, "embedding")), max(1, min(count // CELL_ROWS, SAMPLE_ROWS // 20)))
    nearest = min(NEAREST_CELLS, len(centres))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likeness = _fitted(_unit(_matrix(pa.table(batch), "embedding")), centres.shape[1]) @ centres.T
            cells = np.sort(np.argsort(-likeness, axis=1, kind="stable")[:, :nearest], axis=1).astype(np.int32)
            found = batch.take(pa.array(np.repeat(np.arange(len(cells)), nearest)))
            every = pa.FixedSizeListArray.from_arrays(pa.array(np.repeat(cells, nearest, axis=0).ravel()), nearest)
            yield found.append_column("cells", every.cast(pa.list_(pa.int32()))).append_column("cell", pa.array(cells.ravel()))

    fields = ", ".join(f"{name} {kind}" for name, kind in alike.dtypes)
    placed = alike.mapInArrow(assign, f"{fields}, cells array<int>, cell int")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("label", "ascending"), ("cell", "ascending"), ("vec_id", "ascending")])
        names = ("label", "cell", "vec_id", "copies", "block", "low", "high")
        label, cell, ids, copies, block, low, high = (table[n].to_numpy() for n in names)
        cells = _matrix(table, "cells")
        unit = _unit(_matrix(table, "embedding"))
        new = np.concatenate([[True], (label[1:] != label[:-1]) | (cell[1:] != cell[:-1]), [True]])
        bounds = np.flatnonzero(new)
        pairs = [np.zeros((2, 0), np.int64)]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            one, two = np.nonzero(np.triu(unit[a:b] @ unit[a:b].T >= threshold, 1))
            pairs.append(np.stack([one, two]) + a)
        one, two = np.concatenate(pairs, axis=1)
        shared = np.where((cells[one][:, :, None] == cells[two][:, None, :]).any(axis=2), cells[one], np.inf).min(axis=1)
        due = (shared == cell[one]) & ((low[one] == high[one]) | (block[one] != block[two]))
        one, two = one[due], two[due]
        links = np.bincount(one, copies[two], len(ids)) + np.bincount(two, copies[one], len(ids))
        heads = reachable(len(ids), one, two)
        found = np.flatnonzero(links)
        return pa.table({"vec_id": ids[found], "links": links[found].astype(np.int64), "head": ids[heads[found]]})

    near = deal(placed, ["label", "cell"], ["vec_id"], F.lit(1), BLOCK_ROWS).groupBy("bundle", "low", "high")
    near = near.applyInArrow(compare, "vec_id long, links long, head long").checkpoint()
    roots = connected(near.select(F.col("vec_id").alias("node"), "head")).withColumnRenamed("node", "vec_id")
    links = near.groupBy("vec_id").agg(F.sum("links").alias("links"))
    told = alike.join(links, "vec_id", "left").join(roots, "vec_id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("root")
    )
    linked = live.join(told, ["label", "embedding"]).groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("root").alias("root"))
    return vectors.select("vec_id").distinct().join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.coalesce(F.col("root") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _fitted(vectors: np.ndarray, width: int) -> np.ndarray:
    """Vectors with exactly ``width`` components: longer ones are cut, shorter ones filled with zeros."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))
