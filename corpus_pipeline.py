"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it kept.  ``run`` stores each result as
Parquet in the shared checkpoint folder, so a lost executor costs at most the
stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import languages, mixing, near_documents, near_lines, packing, queries
from moraflow.session import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without letters."""
    known = languages.identify_all(docs).where(F.col("lang_pred") != languages.UNKNOWN).select("doc_id")
    return docs.join(known, "doc_id", "left_semi")


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each set of similar lines; documents with no text left go."""
    cut = near_lines.drop_repeated_lines(docs).drop("line_counts")
    return cut.where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_first_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_documents.first_of_each_class(docs).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic text, and repeat good or poor text, whichever is too scarce for its wanted share."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    rates = mixing.mix(docs, queries.domains(labels), queries.DOMAIN_WEIGHTS, repeat=True)
    rates = rates.groupBy("doc_id").agg(F.max("rate").alias("rate"))  # rows that repeat a doc_id are used alike
    uses = rates.select("doc_id", mixing.uses(F.col("rate"), F.col("doc_id")).alias("uses")).where("uses > 0")
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(uses, "doc_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("uses")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack(packing.token_pieces(docs, queries.tokenizer_definition()))


STAGES = [
    ("language", keep_known_languages),
    ("lines", keep_first_lines),
    ("documents", keep_first_documents),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    found = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, found, sf_dir).write.parquet(f"{folder}/{name}")
        found = spark.read.parquet(f"{folder}/{name}")
    return found
