"""Live count of distinct accounts each agent worked per local business day, from the contact stream.

Late contacts count however late they arrive, so there is no watermark:
the distinct (agent, day, folio) keys are kept as streaming state (bounded
by agents x days x accounts, not by the number of contacts) and counted per
agent and day in complete mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow import schemas
from moraflow.functions.dates import local_date


def daily_goal_counts(contacts: DataFrame, zone: str) -> DataFrame:
    keys = contacts.filter(F.col("agente").isNotNull()).select(
        "agente", local_date("fecha", zone).alias("dia"), "folio").dropDuplicates(["agente", "dia", "folio"])
    return keys.groupBy("agente", "dia").agg(F.count(F.lit(1)).cast("bigint").alias("expedientes_gestionados"))


def run_daily_goal_stream(spark: SparkSession, contacts_folder: str, out_dir: str, checkpoint: str, zone: str,
                          files_per_batch: int | None = None, file_glob: str = "*.parquet") -> str:
    """Drain the contact stream; each micro-batch rewrites the complete counts under ``out_dir/batch=<id>``."""
    reader = spark.readStream.schema(schemas.CONTACTOS).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = daily_goal_counts(reader.parquet(contacts_folder), zone)

    def publish(frame: DataFrame, batch_id: int) -> None:
        frame.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={batch_id}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return out_dir


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "agente string, dia date, expedientes_gestionados bigint, batch int"
    published = spark.read.schema(schema).option("basePath", out_dir).parquet(f"{out_dir.rstrip('/')}/batch=*")
    last = published.agg(F.max("batch").alias("batch"))
    return published.join(F.broadcast(last), "batch").drop("batch")
