"""Intermediate tables kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moraflow.session import checkpoint_dir

#: Whether Spark deletes a query's shuffle files as soon as the query ends.
FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, read back from the checkpoint folder.

    Nothing needs the shuffle files behind them any more, so these are deleted
    at once.  A job of many steps then takes no more disk than its largest step.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(FILE_CLEANUP, None)
    spark.conf.set(FILE_CLEANUP, "true")
    try:
        return rows.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(FILE_CLEANUP)
        else:
            spark.conf.set(FILE_CLEANUP, before)
