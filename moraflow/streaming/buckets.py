"""Tables laid out in buckets by account, so that a micro-batch reads only the buckets it touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from moraflow.sources.tables import COMPLETE, mark_complete, path_exists

#: Stored bytes of the largest table per bucket, and the bounds on the number of buckets.
BUCKET_BYTES, FEWEST, MOST = 64 * 1024 * 1024, 4, 4096


class BucketedTables:
    """Copies of a stream's tables as they were when it first started, stored once under ``root``."""

    def __init__(self, spark: SparkSession, root: str, largest: int, buckets: int | None = None):
        """The number of buckets follows from the ``largest`` table's bytes unless given; a resumed run keeps the first one."""
        self.spark = spark
        self.root = root.rstrip("/")
        path = f"{self.root}/buckets"
        if not path_exists(spark, f"{path}/{COMPLETE}"):
            number = buckets or min(MOST, max(FEWEST, largest // BUCKET_BYTES))
            spark.range(number, number + 1).coalesce(1).write.mode("overwrite").parquet(path)
            mark_complete(spark, path)
        self.buckets = spark.read.parquet(path).first()[0]

    def bucket(self, key: str) -> Column:
        """The bucket of a key column's value."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int").alias("bucket")

    def store(self, name: str, make: Callable[[], DataFrame], key: str = "folio") -> None:
        """Keep the rows that ``make`` returns by the bucket of ``key``, unless an earlier run has done so.

        The rows of a bucket are dealt to four tasks, so that one busy account does not fill a single one.
        """
        path = f"{self.root}/{name}"
        if path_exists(self.spark, f"{path}/{COMPLETE}"):
            return
        rows = make()
        plain = [field.name for field in rows.schema if field.dataType.typeName() != "map"]
        salt = F.pmod(F.xxhash64(*plain), F.lit(4))
        dealt = rows.withColumn("bucket", self.bucket(key)).repartition("bucket", salt).sortWithinPartitions("bucket", key)
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(path)
        # kept apart, as a table without rows leaves no file that tells its columns
        self.spark.createDataFrame([], rows.schema).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/columnas/{name}")
        mark_complete(self.spark, path)

    def rows(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """The stored rows, all or those of some buckets; other buckets' files are not read."""
        columns = self.spark.read.parquet(f"{self.root}/columnas/{name}").schema
        found = self.spark.read.schema(StructType(list(columns.fields)).add("bucket", IntegerType())).parquet(f"{self.root}/{name}")
        if buckets is not None:
            found = found.where(F.col("bucket").isin(buckets))
        return found.drop("bucket")
