"""The corpus jobs over stored tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import conversation_tree, languages, mixing, near_lines, packing, page_text, passages, token_alignment, toxicity, vectors
from moraflow.llm import near_documents as near


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links."""
    return near.near_documents(_table(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    found = near_lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "text", F.col("line_counts.lines").alias("n_lines"), F.col("line_counts.removed").alias("n_removed"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after removing passages of 13 words or more that an earlier one has."""
    found = passages.drop_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by exact inner product, of every hundredth vector."""
    return vectors.top_k(_table(spark, folder, "embeddings"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links to near-duplicates, its group, and whether it is the one kept."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer's JSON text; the file lies in the folder that TOKENIZER_DIR names unless given."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def align_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer fit together in every document."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    definition = tokenizer_definition(os.path.join(tokenizers, "byte_bpe_50k.json"))
    return token_alignment.align(_table(spark, folder, "documents"), definition, model)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model learned from the labelled documents not held out."""
    return toxicity.score_all(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of beginnings that conversations share, each rebuilt on the first turns of its group's first one.

    Conversations come in groups of five.  A fixed hash of its id says how many
    turns, up to eight, a conversation takes over from the first of its group.
    """
    length = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    base = F.col("conv_id") - F.col("conv_id") % 5
    return conversation_tree.prefix_tree(_table(spark, folder, "conversations"), base, length, longest=8)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, folder, "documents"), tokenizer_definition()))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, by a model learned from the labelled documents not held out."""
    return languages.identify_all(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract(_table(spark, folder, "pages"))


#: Wanted shares of the corpus; toxic documents are not wanted.
DOMAIN_WEIGHTS = {"good": 0.75, "poor": 0.25}


def domains(labels: DataFrame) -> DataFrame:
    """The domain of every labelled document: toxic, or else good or poor by its quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null")


def mix_domains(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document for a corpus of good and poor documents in fixed shares, without toxic ones."""
    labels = _table(spark, folder, "labels")
    return mixing.mix(_table(spark, folder, "documents"), domains(labels), DOMAIN_WEIGHTS)
