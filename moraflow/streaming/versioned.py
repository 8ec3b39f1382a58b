"""A keyed table kept on plain Parquet as a base plus one delta folder per micro-batch.

Each micro-batch writes the new rows of the keys it touched, and the list of
those keys, under ``batch=<id>``; rewriting the same batch id replaces the
same folders, so a replayed micro-batch writes nothing twice.  The current
table takes, for every key, the rows of the newest batch that touched it,
falling back to the base.  Cost per batch follows the batch, not the table.
Every ``MERGED`` batches the deltas so far are merged into one, so a reader
meets few of them however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from moraflow.sources.tables import COMPLETE, mark_complete, path_exists

MERGED = 16


def with_batch(schema: StructType) -> StructType:
    """A copy of ``schema`` with the ``batch`` partition column added."""
    return StructType(list(schema.fields) + [StructField("batch", IntegerType())])


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, name: str, key: str):
        self.spark = spark
        self.rows_path = f"{root.rstrip('/')}/{name}"
        self.keys_path = f"{root.rstrip('/')}/{name}_claves"
        self.key = key

    def write(self, rows: DataFrame, touched: DataFrame, batch_id: int) -> None:
        touched.select(self.key).distinct().write.mode("overwrite").parquet(f"{self.keys_path}/batch={batch_id}")
        rows.write.mode("overwrite").parquet(f"{self.rows_path}/batch={batch_id}")
        if batch_id % MERGED == MERGED - 1:
            self._merge(rows.schema, batch_id)

    def written(self, batch_id: int, schema: StructType) -> DataFrame:
        """The rows that one batch wrote: all there are of the keys it touched."""
        return self.spark.read.schema(schema).parquet(f"{self.rows_path}/batch={batch_id}")

    def _merge(self, schema: StructType, upto: int) -> None:
        """Write the newest rows of every key touched so far in one place; a batch that runs again does so again."""
        path = f"{self.rows_path}_unidos/{upto}"
        latest, fresh = self._newest(schema, upto, upto - 1)
        latest.write.mode("overwrite").parquet(f"{path}/claves")
        fresh.write.mode("overwrite").parquet(f"{path}/filas")
        mark_complete(self.spark, path)

    def _merged_before(self, upto: int) -> int | None:
        """The last batch up to which deltas are merged, at or before ``upto``."""
        last = upto - (upto + 1) % MERGED
        while last >= 0 and not path_exists(self.spark, f"{self.rows_path}_unidos/{last}/{COMPLETE}"):
            last -= MERGED
        return last if last >= 0 else None

    def _batches(self) -> list[int]:
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.rows_path)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(root):
            return []
        return sorted(int(found.getPath().getName().split("=")[1]) for found in files.listStatus(root) if "=" in found.getPath().getName())

    def _newest(self, schema: StructType, upto: int | None, merged_upto: int | None = None) -> tuple[DataFrame, DataFrame] | None:
        """Keys touched up to a batch with the last one that did, and the rows it wrote; None if there are none."""
        batches = [b for b in self._batches() if upto is None or b <= upto]
        if not batches:
            return None
        merged = self._merged_before(batches[-1] if merged_upto is None else merged_upto)
        newer = [b for b in batches if merged is None or b > merged]
        keys_schema, rows_schema = with_batch(StructType([schema[self.key]])), with_batch(schema)
        parts = [[f"{path}/batch={b}" for b in newer] for path in (self.keys_path, self.rows_path)]
        keys, rows = (
            self.spark.read.schema(kind).option("basePath", path).parquet(*own) if own else None
            for kind, path, own in zip((keys_schema, rows_schema), (self.keys_path, self.rows_path), parts, strict=True)
        )
        if merged is not None:
            path = f"{self.rows_path}_unidos/{merged}"
            old_keys, old_rows = self.spark.read.schema(keys_schema).parquet(f"{path}/claves"), self.spark.read.schema(rows_schema).parquet(f"{path}/filas")
            keys, rows = (old_keys, old_rows) if keys is None else (old_keys.unionByName(keys), old_rows.unionByName(rows))
        latest = keys.groupBy(self.key).agg(F.max("batch").alias("batch"))
        return latest, rows.join(latest, [self.key, "batch"], "left_semi")

    def current(self, base: DataFrame, upto: int | None = None) -> DataFrame:
        """Rows as of batch ``upto`` (all batches when None)."""
        found = self._newest(base.schema, upto)
        if found is None:
            return base
        latest, fresh = found
        untouched = base.join(latest, self.key, "left_anti")
        return untouched.unionByName(fresh.drop("batch")).select(*base.columns)
