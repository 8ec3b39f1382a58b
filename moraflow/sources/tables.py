"""Read the stored tables with their explicit schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with a
fixed schema keeps types stable whatever the writer inferred, and Catalyst
prunes columns and pushes filters into the scan from there.

Runs publish their tables in versions: ``<folder>/<name>.versiones/<number>``
holds the rows and, once all are written, an empty file ``_COMPLETA``.  Readers
take the newest complete version, so a run that stops while it writes, or one
that still writes, leaves them with the table as it was before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from moraflow import schemas
from moraflow.operators.payments import day_receipts


RECEIPTS = "folio string, dia date, importe decimal(28,2)"
#: Marks a version whose rows are all written.  Spark skips files that begin with an underscore.
COMPLETE = "_COMPLETA"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, folder: str, name: str) -> list[tuple[str, bool]]:
    """Paths of a table's versions, oldest first, and whether each is complete."""
    files, root = _file_system(spark, f"{folder.rstrip('/')}/{name}.versiones")
    if not files.exists(root):
        return []
    found = sorted(status.getPath().toString() for status in files.listStatus(root))
    return [(path, path_exists(spark, f"{path}/{COMPLETE}")) for path in found]


def stored_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Where the rows of a table lie: its newest complete version, or else the plain dataset; None if there is neither."""
    complete = [path for path, done in _versions(spark, folder, name) if done]
    if complete:
        return complete[-1]
    plain = table_path(folder, name)
    return plain if path_exists(spark, plain) else None


def receipts_path(path: str) -> str:
    """Where the receipts per account and day of a version of the payments lie."""
    return path.replace("/pagos.versiones/", "/pagos.recibos/")


def publish_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write a new version of a table and make it the current one; earlier versions stay as they are.

    Payments get their receipts per account and day stored with them, so that
    later runs need not read and sum the payment lines again.
    """
    spark = df.sparkSession
    numbers = [int(path.rsplit("/", 1)[1].split("-")[0]) for path, _ in _versions(spark, folder, name)]
    path = f"{folder.rstrip('/')}/{name}.versiones/{max(numbers, default=0) + 1:09d}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by or []).parquet(path)
    if name == "pagos":
        day_receipts(spark.read.schema(schemas.TABLES[name]).parquet(path)).write.parquet(receipts_path(path))
    mark_complete(spark, path)
    return path


def mark_complete(spark: SparkSession, path: str) -> None:
    """Say that everything under ``path`` is written."""
    files, done = _file_system(spark, f"{path}/{COMPLETE}")
    files.create(done).close()


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of a stored or published table, with its fixed schema if it has one."""
    path = stored_path(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"no complete table {name!r} in {folder!r}")
    return (spark.read.schema(schemas.TABLES[name]) if name in schemas.TABLES else spark.read).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    files, jpath = _file_system(spark, path)
    return files.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, jpath = _file_system(spark, path)
    return files.getFileStatus(jpath).isDirectory()


class Tables:
    """Lazy access to stored tables: ``Tables(spark, folder).pagos``.

    ``folder`` may list several folders separated by commas; each table is
    read from the first one that holds it.  A run writes only the tables it
    changes, so ``"<run output>,<stored tables>"`` reads its results over the
    unchanged rest.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict | None = None):
        self.spark = spark
        self.folder = folder
        self._folders = [f.strip() for f in folder.split(",") if f.strip()]
        self._frames = dict(overrides or {})

    def _home(self, name: str) -> str:
        if len(self._folders) == 1:
            return self._folders[0]
        for folder in self._folders:
            if stored_path(self.spark, folder, name):
                return folder
        return self._folders[-1]

    def stream_files(self, name: str) -> tuple[str, str]:
        """Folder and file name pattern under which a stream finds every file of a table.

        A table may be one file or, as Spark writes it, a folder of part files.
        A missing table is an error, since a stream over it would end without rows.
        """
        path = table_path(self._home(name), name)
        if not path_exists(self.spark, path):
            raise FileNotFoundError(f"no table {name!r} in {self.folder!r}")
        if is_folder(self.spark, path):
            return path, "*.parquet"
        return path.rsplit("/", 1)[0], path.rsplit("/", 1)[1]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_stored(self.spark, self._home(name), name)
        return self._frames[name]

    @property
    def receipts(self) -> DataFrame:
        """Receipts per account and day: those stored with the current payments, or summed from them."""
        if "pagos" not in self._frames:
            path = stored_path(self.spark, self._home("pagos"), "pagos")
            if path and receipts_path(path) != path:
                return self.spark.read.schema(RECEIPTS).parquet(receipts_path(path))
        return day_receipts(self.pagos)

    def bytes_of(self, name: str) -> int:
        """Stored size of a table, nought if there is none."""
        path = stored_path(self.spark, self._home(name), name)
        if path is None:
            return 0
        files, jpath = _file_system(self.spark, path)
        return files.getContentSummary(jpath).getLength()

    def stored_bodies(self) -> DataFrame | None:
        """Notice bodies kept by earlier runs, if there are any."""
        path = stored_path(self.spark, self._home("cartas_archivo"), "cartas_archivo")
        return self.spark.read.parquet(path) if path else None

    def replace(self, **frames: DataFrame) -> "Tables":
        """A view of the same folder with some tables swapped for new versions."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)
