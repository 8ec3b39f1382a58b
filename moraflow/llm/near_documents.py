"""Join documents that share most of their word n-grams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.llm import neighbours
from moraflow.llm.textarrays import word_shingles


def near_documents(docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """How many documents each document resembles, and the class it belongs to.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word n-grams is ``threshold`` or more.  Candidates come from
    MinHash bands, sized so that a pair at the threshold is found with
    probability ``recall``; every link is verified on the full sets.

    Returns one row per document: ``doc_id``, ``class_id`` (the smallest
    doc_id that it reaches over links, itself included) and ``n_links``
    (documents linked directly, copies included).  A document of one to four
    words has one n-gram, all its words.  Null texts and texts without words
    have no n-grams and link with nothing.  Rows that repeat a doc_id count as
    one document with all their texts.  Rows without a doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    linked = neighbours.groups(docs, partial(word_shingles, size=words), False, threshold, recall)
    linked = linked.groupBy("doc_id").agg(F.min("group_doc").alias("group_doc"), F.max("n_links").alias("n_links"))
    return docs.select("doc_id").distinct().join(linked, "doc_id", "left").select(
        "doc_id", F.coalesce("group_doc", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def first_of_each_class(docs: DataFrame, **options) -> DataFrame:
    """The documents without those that resemble an earlier one: one document of every class stays."""
    classes = near_documents(docs, **options)
    return docs.join(classes.where("doc_id != class_id"), "doc_id", "left_anti")
