"""The tree of beginnings that conversations share.

Conversations often start alike: the same instructions, the same first question.
Every distinct beginning is a node, named by its depth and the smallest
conversation that has it.

Beginnings are compared by fingerprints that can be put together: the
fingerprint of turns 1 to n is a sum of one term per turn, and moving turns to
another place multiplies their terms by a constant.  So a conversation that is
rebuilt from the first turns of another one and the last turns of its own gets
its fingerprints from those of both, without writing its texts again; and one
that is spread over several tasks gets them from the sums of its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.session import checkpoint_dir

#: Fingerprints are sums modulo this prime, one for each of the lanes.
PRIME = (1 << 31) - 1
LANES = 3
#: Conversations whose ids are written into one string at a time.
IDS_TOGETHER = 4096

_STATE = "struct<pos: long, print: array<long>, bytes: long>"


def multipliers(attempt: int) -> list[int]:
    """One multiplier per lane, others for every attempt."""
    return [int.from_bytes(hashlib.sha256(f"{attempt}-{lane}".encode()).digest()[:4], "big") % (PRIME - 2) + 2 for lane in range(LANES)]


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each exponent, modulo the prime, from tables for both halves of the exponent."""
    low = np.array([pow(base, n, PRIME) for n in range(1 << 8)], np.uint64)
    result = low[exponents & 0xFF]
    rest = exponents >> 8
    while rest.any():
        base = pow(base, 1 << 8, PRIME)
        low = np.array([pow(base, n, PRIME) for n in range(1 << 8)], np.uint64)
        result = result * low[rest & 0xFF] % PRIME
        rest = rest >> 8
    return result


def _ordered(turns: DataFrame) -> DataFrame:
    """Every turn's digest and length, sorted by conversation and turn over all tasks.

    Texts are carried along only where a conversation has several turns of one number.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    tied = turns.groupBy("conv_id", "turn").count().where("count > 1").select(F.col("conv_id").alias("tied_conv"), F.col("turn").alias("tied_turn"))
    same = F.col("conv_id").eqNullSafe(F.col("tied_conv")) & F.col("turn").eqNullSafe(F.col("tied_turn"))
    by_text = F.when(F.col("tied_conv").isNotNull(), F.struct("role", "text")).alias("by_text")
    # the role's length keeps role and text apart
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)).alias("digest")
    turns = turns.join(tied, same, "left").select("conv_id", "turn", by_text, digest, F.octet_length("text").cast("long").alias("size"))
    ordered = turns.orderBy("conv_id", F.asc_nulls_first("turn"), "by_text")
    return ordered.select(F.spark_partition_id().alias("part"), "conv_id", "digest", "size").checkpoint()


def _running(ordered: DataFrame, bases: list[int]) -> DataFrame:
    """Adds to every turn its position, the fingerprint and bytes up to it, and the fingerprint before it, within its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, pos, size, prints = None, 0, 0, np.zeros(LANES, np.uint64)  # where the batch before ended
        for batch in batches:
            if not len(batch):
                continue
            convs = batch.column("conv_id").to_numpy()
            new = np.concatenate([[conv is None or convs[0] != conv], convs[1:] != convs[:-1]])
            first = np.maximum.accumulate(np.where(new, np.arange(len(convs)), 0))
            carried = (np.cumsum(new) == 0).astype(np.int64)
            place = np.arange(len(convs)) - first + 1 + pos * carried
            sizes = np.cumsum(batch.column("size").to_numpy())
            sizes = sizes - np.concatenate([[0], sizes])[first] + size * carried
            digests = np.frombuffer(b"".join(batch.column("digest").to_pylist()), ">u4").reshape(len(batch), -1)
            after, before = np.empty((len(convs), LANES), np.uint64), np.empty((len(convs), LANES), np.uint64)
            for lane, base in enumerate(bases):
                terms = digests[:, lane].astype(np.uint64) % PRIME * _power(base, place) % PRIME
                sums = np.cumsum(terms)
                sums = (sums - np.concatenate([[np.uint64(0)], sums])[first] + prints[lane] * carried.astype(np.uint64)) % PRIME
                after[:, lane], before[:, lane] = sums, (sums + np.uint64(PRIME) - terms) % PRIME
            conv, pos, size, prints = convs[-1], int(place[-1]), int(sizes[-1]), after[-1]
            offsets = pa.array(np.arange(0, LANES * len(convs) + 1, LANES, dtype=np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int64).ravel())) for x in (after, before)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("part", "conv_id", "digest", "size")), pa.array(place), lists[0], lists[1], pa.array(sizes)],
                ["part", "conv_id", "digest", "size", "pos", "print", "before", "bytes"],
            )

    return ordered.mapInArrow(
        run, "part int, conv_id long, digest binary, size long, pos long, print array<long>, before array<long>, bytes long"
    )


def _lanes(value) -> Column:
    return F.array(*[F.pmod(value(lane), F.lit(PRIME)) for lane in range(LANES)])


def _across_tasks(running: DataFrame, bases: list[int]) -> DataFrame:
    """Continue conversations that began in an earlier task: one row per task, its last turn, says how it ended."""
    state = F.struct("conv_id", "pos", "print", "bytes")
    ends = running.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(state).alias("last")).orderBy("part").collect()
    carried, state = [], None
    for end in ends:
        conv, pos, prints, size = end.last
        if state and state[0] == end.first:
            moved = [pow(base, state[1], PRIME) for base in bases]
            carried.append((end.part, *state, moved))
            if conv == end.first:
                pos, size = pos + state[1], size + state[3]
                prints = [(s + m * p) % PRIME for s, m, p in zip(state[2], moved, prints, strict=True)]
        state = (conv, pos, prints, size)
    if not carried:
        return running.drop("part")
    earlier = running.sparkSession.createDataFrame(
        carried, "part int, conv_id long, pos_0 long, print_0 array<long>, bytes_0 long, moved array<long>"
    )
    joined = running.join(F.broadcast(earlier), ["part", "conv_id"], "left")

    def moved(name: str) -> Column:
        return F.when(F.col("pos_0").isNull(), F.col(name)).otherwise(_lanes(lambda i: F.col("print_0")[i] + F.col("moved")[i] * F.col(name)[i]))

    return joined.select(
        "conv_id", "digest", "size", (F.col("pos") + F.coalesce("pos_0", F.lit(0))).alias("pos"), moved("print").alias("print"),
        moved("before").alias("before"), (F.col("bytes") + F.coalesce("bytes_0", F.lit(0))).alias("bytes"),
    )


def _rebuilt(turns: DataFrame, base: Column, length: Column, longest: int, bases: list[int]) -> tuple[DataFrame, DataFrame]:
    """The beginnings of every rebuilt conversation, and the conversations with their number of turns.

    ``turns`` are the stored turns with their fingerprints.  A conversation is
    rebuilt from the first ``length`` turns of ``base``, and its own after as many.
    """
    nothing = F.struct(F.lit(0).cast("long"), F.array(*[F.lit(0).cast("long")] * LANES), F.lit(0).cast("long")).cast(_STATE)
    state = F.struct("pos", "print", "bytes")
    plan = turns.groupBy("conv_id").agg(F.max("pos").alias("own"), F.max(F.when(F.col("pos") <= length, state)).alias("cut"))
    plan = plan.select("conv_id", "own", F.coalesce("cut", nothing).alias("cut"), base.alias("base"), length.cast("long").alias("wanted"))
    had = plan.select(F.col("conv_id").alias("base"), F.col("own").alias("had"))
    plan = plan.join(had, "base", "left").withColumn("taken", F.least("wanted", F.coalesce("had", F.lit(0))))
    plan = plan.withColumn("turns", F.col("taken") + F.greatest(F.col("own") - F.col("wanted"), F.lit(0))).drop("had").checkpoint()

    first = turns.where(F.col("pos") <= longest).withColumnRenamed("conv_id", "base")
    heads = plan.where("taken > 0").select("conv_id", "base", "taken", "turns").join(first, "base").where("pos <= taken")
    ends = heads.where("pos = taken").select("conv_id", state.alias("head"))
    rest = plan.where("own > wanted").join(ends, "conv_id", "left").withColumn("head", F.coalesce("head", nothing))
    rest = rest.select("conv_id", "wanted", "taken", "turns", "cut", "head").join(turns, "conv_id").where("pos > wanted")
    inverse = F.array(*[F.array(*[F.lit(pow(b, -n, PRIME)) for n in range(longest + 1)]) for b in bases])
    back = (F.col("wanted") - F.col("taken")).cast("int")

    def moved(name: str) -> Column:
        return _lanes(lambda i: F.col("head.print")[i] + F.pmod(F.col(name)[i] - F.col("cut.print")[i], F.lit(PRIME)) * inverse[i][back])

    heads = heads.select("conv_id", F.col("pos").alias("depth"), "print", "before", "digest", "size", "bytes", "turns")
    rest = rest.select(
        "conv_id", (F.col("pos") - back).alias("depth"), moved("print").alias("print"), moved("before").alias("before"), "digest", "size",
        (F.col("head.bytes") + F.col("bytes") - F.col("cut.bytes")).alias("bytes"), "turns",
    )
    return heads.unionByName(rest), plan.select("conv_id", "turns")


def _nodes(beginnings: DataFrame, bases: list[int]) -> tuple[DataFrame, bool]:
    """One node per depth and fingerprint, and whether all members of each node really begin alike.

    They do if their last turns are the same stored text and the beginnings before these are one node.
    """
    found = beginnings.groupBy("depth", "print").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum((F.col("depth") == F.col("turns")).cast("long")).alias("n_ends"),
        F.min("before").alias("before"), F.max("before").alias("other_before"), F.min("digest").alias("digest"), F.max("digest").alias("other_digest"),
    ).checkpoint()
    unlike = found.where("before != other_before or digest != other_digest").limit(1).count()
    return found.select("depth", "print", "conv_id", "n_convs", "n_ends", "before"), not unlike


def _ids_digest(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of the ascending ids in ``member`` for each ``conv_id`` and ``depth``.

    Ids are joined to strings in bounded runs, and a task reads the strings of a node one after the other.
    """
    runs = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / IDS_TOGETHER).alias("run"))
    runs = runs.agg(F.array_join(F.sort_array(F.collect_list("member")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "depth", "ids")), strict=True):
                if (conv, depth) == node:
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (conv, depth), hashlib.sha256(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, running.hexdigest())])

    return runs.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "run").mapInArrow(
        digest, "conv_id long, depth long, ends_sha256 string"
    )


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["conv_id", "depth", "ends_sha256"])


def prefix_tree(turns: DataFrame, base: Column | None = None, length: Column | None = None, longest: int = 0) -> DataFrame:
    """The nodes of the tree of conversation beginnings.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns go by
    their number, null first, and those of one number by role and text; a null
    role or text is empty.  Repeated rows are turns of their own.  Rows without
    a conv_id are left out.

    With ``base`` and ``length``, which are formulas of ``conv_id``, each
    conversation is first rebuilt: from the first ``length`` turns of
    conversation ``base`` (all, if it has fewer; none, if there is no such
    conversation), and its own turns after its first ``length``.  ``longest`` is
    the greatest length.

    A node is a distinct beginning of ``depth`` turns; the root has none.
    Columns: ``conv_id`` (the smallest conversation with this beginning),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``
    (conversations with this beginning), ``n_children``, ``n_leaves`` (nodes
    without children at or below this one), ``saved_tokens`` (bytes of text at
    or below this node that need not be stored again, as a smaller conversation
    has them in the same place) and ``ends_sha256`` (of the conversations that
    end here, ascending and separated by commas).  No turns give no nodes.
    """
    checkpoint_dir(turns.sparkSession)
    if base is None:
        base, length = F.col("conv_id"), F.lit(0)
    ordered = _ordered(turns.where("conv_id is not null"))
    for attempt in count():  # other multipliers, should two unlike beginnings ever have one fingerprint
        bases = multipliers(attempt)
        stored = _across_tasks(_running(ordered, bases), bases)
        beginnings, convs = _rebuilt(stored, base, length, longest, bases)
        beginnings = beginnings.checkpoint()
        nodes, right = _nodes(beginnings, bases)
        if right:
            break
    top = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum((F.col("turns") == 0).cast("long")).alias("n_ends"))
    root = F.array(*[F.lit(0).cast("long")] * LANES)
    top = top.where("n_convs > 0").select(F.lit(0).cast("long").alias("depth"), root.alias("print"), "conv_id", "n_convs", "n_ends", F.lit(None).cast("array<long>").alias("before"))
    nodes = nodes.unionByName(top)

    # What a conversation shares with smaller ones, down to which depth, and whether it ends in a leaf of its own.
    members = beginnings.join(nodes.select("depth", "print", F.col("conv_id").alias("first"), (F.col("n_ends") == F.col("n_convs")).alias("closed")), ["depth", "print"])
    last = F.col("depth") == F.col("turns")
    told = members.groupBy("conv_id").agg(
        F.max(F.when(F.col("first") != F.col("conv_id"), F.struct("depth", "bytes"))).alias("shared"),
        F.max(F.when(last & F.col("closed") & (F.col("first") == F.col("conv_id")), 1).otherwise(0)).alias("leaf"),
        F.max(F.when(last, F.col("first"))).alias("end"), F.max("turns").alias("turns"),
    ).checkpoint()
    repeated = F.when(F.col("depth") <= F.col("shared.depth"), F.col("shared.bytes") - F.col("bytes") + F.col("size")).otherwise(0)
    counts = beginnings.join(told.where("shared is not null or leaf = 1").select("conv_id", "shared", "leaf"), "conv_id")
    counts = counts.groupBy("depth", "print").agg(F.sum("leaf").alias("n_leaves"), F.sum(repeated).alias("saved_tokens"))
    all_counts = told.agg(F.sum("leaf").alias("n_leaves"), F.coalesce(F.sum("shared.bytes"), F.lit(0)).alias("saved_tokens"))
    counts = counts.unionByName(all_counts.select(F.lit(0).cast("long").alias("depth"), root.alias("print"), "n_leaves", "saved_tokens"))

    smallest = F.lit(convs.agg(F.min("conv_id")).first()[0]).cast("long").alias("conv_id")
    ends = told.select(F.col("end").alias("conv_id"), F.col("turns").alias("depth"), F.col("conv_id").alias("member")).unionByName(
        convs.where("turns = 0").select(smallest, F.lit(0).cast("long").alias("depth"), F.col("conv_id").alias("member"))
    )
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("print")).agg(F.count("*").alias("n_children"))
    tree = nodes.join(counts, ["depth", "print"], "left").join(children, ["depth", "print"], "left").join(above, ["depth", "before"], "left")
    tree = tree.join(_ids_digest(ends), ["conv_id", "depth"], "left")
    none = hashlib.sha256(b"").hexdigest()
    return tree.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.greatest(F.coalesce("n_leaves", F.lit(0)), (F.coalesce("n_children", F.lit(0)) == 0).cast("long")).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )
