"""Consecutive positions 1..n over a total order, computed without one big partition.

A window ordered over the whole table would move every row into a single
task.  Instead the rows are range-partitioned and sorted by Spark's global
sort, each row takes its partition id and index from
``monotonically_increasing_id``, and the per-partition row counts (one row
per partition, so a proven small table) give each partition its offset.
The sorted rows are checkpointed first so both uses read the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moraflow.session import checkpoint_dir

_INDEX_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "posicion", as_type: str = "int") -> DataFrame:
    """Add ``name`` = 1..n following ``order``; list tie-breakers last in ``order``.

    Reports use ``int`` positions; internal positions over large tables use ``bigint``.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    located = ordered.withColumn("_part", F.shiftright("_rid", _INDEX_BITS)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"))
        .alias("_offset"),
    )
    positioned = located.join(F.broadcast(offsets), "_part")
    out = positioned.withColumn(name, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast(as_type))
    return out.drop("_rid", "_part", "_idx", "_offset")


def rank_within(df: DataFrame, key: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 1..n within each ``key`` group following ``order``, without a per-group window.

    Rows are positioned by one global sort on (key, order); a group's rank is
    its position minus the group's first position.  The first positions are
    an aggregate (combined map-side) joined back on the key, so a group
    holding a third of all rows still spreads over many tasks.
    """
    placed = with_positions(df, [F.col(key).asc(), *order], name="_gpos", as_type="bigint")
    first = placed.groupBy(key).agg(F.min("_gpos").alias("_gfirst"))
    ranked = placed.join(first, key).withColumn(name, (F.col("_gpos") - F.col("_gfirst") + F.lit(1)).cast("int"))
    return ranked.drop("_gpos", "_gfirst")
