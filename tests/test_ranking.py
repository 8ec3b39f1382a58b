"""Positions are 1..n in order and do not depend on how the rows are partitioned."""

from pyspark.sql import functions as F

from moraflow.operators.ranking import with_positions


def test_positions_follow_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 5000).alias("b"))
    for parts in (1, 7, 23):
        out = with_positions(df.repartition(parts), [F.col("a").desc(), F.col("b").asc()]).collect()
        ranked = sorted(out, key=lambda r: r["posicion"])
        assert [r["posicion"] for r in ranked] == list(range(1, 5001))
        assert [(r["a"], r["b"]) for r in ranked] == sorted(((r["a"], r["b"]) for r in out), key=lambda x: (-x[0], x[1]))


def test_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("a"))
    assert with_positions(df, [F.col("a")]).count() == 0
