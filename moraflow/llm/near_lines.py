"""Remove lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.llm import neighbours
from moraflow.llm.textarrays import char_shingles


def repeated_lines(docs: DataFrame, chars: int = 5, threshold: float = 0.8, recall: float = 0.98, most_hashes: int = 120) -> DataFrame:
    """Lines that equal or resemble another line, with the first line of their component.

    Lines are linked if the Jaccard similarity of their sets of ``chars``-byte
    shingles is ``threshold`` or more.  Short shingles let short lines resemble
    each other in spite of a changed word; unlike lines share some of them too,
    so ``most_hashes`` allows for long bands, which keep groups of candidates
    small.  Columns: ``doc_id``, ``line_no`` (from 0), ``first_doc``,
    ``first_line``.  Empty lines link with nothing.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    found = neighbours.groups(docs, partial(char_shingles, size=chars), True, threshold, recall, most_hashes)
    return found.select("doc_id", "line_no", F.col("group_doc").alias("first_doc"), F.col("group_line").alias("first_line"))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Documents with one line kept of every component of similar lines, the first by (doc_id, line).

    Returns the rows and columns of ``docs`` with the lines cut out of
    ``text``, and ``line_counts``, the number of ``lines`` and of those
    ``removed``.  Empty lines always stay.  A document that loses every line has
    an empty text; a null text stays null, with no lines.  Rows that repeat a
    doc_id are the same document, so their lines are no repeats of each other.
    Rows without a doc_id lose nothing.
    """
    repeats = repeated_lines(docs, **options).where("doc_id != first_doc or line_no != first_line")
    gone = repeats.groupBy(F.col("doc_id").alias("_cut_doc")).agg(F.collect_set("line_no").alias("_cut_lines"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, at: ~F.array_contains("_cut_lines", at))
    counts = F.struct(F.coalesce(F.size(lines), F.lit(0)).alias("lines"), F.coalesce(F.size("_cut_lines"), F.lit(0)).alias("removed"))
    cut = F.when(F.col("_cut_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(gone, F.col("doc_id") == F.col("_cut_doc"), "left")
    return joined.withColumns({"line_counts": counts, "text": cut}).drop("_cut_doc", "_cut_lines")
