"""Deal groups of any size into blocks, so that all members of a group can be compared in bounded tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal(rows: DataFrame, group: list[str], member: list[str], weight: Column, block: int) -> DataFrame:
    """Which comparison blocks each member of a group takes part in.

    A block holds members whose ``weight`` adds up to about ``block``.  Groups
    that fit one block are bundled, so that a task compares many of them in one
    call.  A larger group is dealt into several blocks by a hash of the
    ``member`` columns, and every two of its blocks meet once.  Members of
    groups of one are left out.  Adds ``bundle``, ``low`` and ``high``, which
    together name a task, and ``block``; members of different blocks belong to
    the task where their blocks differ.
    """
    sizes = rows.groupBy(*group).agg(F.count("*").alias("members"), F.sum(weight).alias("weight")).where("members > 1")
    total = sizes.agg(F.sum("weight")).first()[0] or 0
    own = F.xxhash64(*group)
    sizes = sizes.select(*group, F.greatest(F.ceil(F.col("weight") / block), F.lit(1)).cast("int").alias("blocks"))
    sizes = sizes.withColumn("bundle", F.when(F.col("blocks") == 1, F.pmod(own, F.lit(int(total // block + 1)))).otherwise(own))
    dealt = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(*member), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
