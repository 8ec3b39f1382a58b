"""Align the tokens that two tokenizers make of the same text, and count which of them meet.

The text is cut where both tokenizers end a token.  Between two such cuts lies a
group of one tokenizer's tokens that says the same as a group of the other's.

1. Every text is tokenized once, and the ids are stored.
2. Links between tokens that share bytes are counted by pair of ids: once a
   document within the task, then summed by Spark.
3. The counts go back to the documents.  Those of the most common pairs, a fixed
   number, are sent to all tasks; links of rarer pairs are joined with theirs.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm.remembered import forget, remembered
from moraflow.session import checkpoint_dir

#: The most common pairs, whose counts every task gets (16 bytes each).
COMMON_PAIRS = 1 << 20
#: Tokens aligned in one go, and pairs a task holds before it passes their counts on.
SLICE_TOKENS, HELD_PAIRS = 1 << 17, 1 << 19
#: Spark's setting for the size of the batches in which tasks get their rows, and its value here.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20
#: Characters of text tokenized in one go; longer texts are cut between two plain words.
LONG_TEXT = 1 << 20
#: How byte-level vocabularies split text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BETWEEN_WORDS = re.compile(r"(?<=[a-z]) (?=[a-z])")


class ByteTokenizer:
    """A byte-level tokenizer, from the text of its JSON file; special tokens are plain text."""

    def __init__(self, definition: str):
        import tiktoken

        parts = json.loads(definition)
        special = {token["id"] for token in parts["added_tokens"]}
        vocabulary = {_plain_bytes(token): i for token, i in parts["model"]["vocab"].items() if i not in special}
        self.tokens = _by_id(vocabulary)
        self.encoding = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with a space before it."""
        return [self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int32) for text in texts]


class PieceTokenizer:
    """A word piece tokenizer, from the bytes of its model file."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.tokens = pa.array([
            bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ], pa.large_binary())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; the tokenizer itself puts a space before it."""
        found = pa.array(self.processor.encode(texts, num_threads=1), pa.large_list(pa.int32()))
        ids, bounds = found.flatten().to_numpy(), found.offsets.to_pylist()
        return [ids[x:y] for x, y in zip(bounds[:-1], bounds[1:], strict=True)]


def _plain_bytes(token: str) -> bytes:
    """The bytes of a vocabulary entry, in which every byte is written as a visible character."""
    return bytes(_visible()[letter] for letter in token)


@cache
def _visible() -> dict[str, int]:
    """Visible Latin-1 characters stand for themselves, the other bytes for those from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


def _by_id(vocabulary: dict[bytes, int]) -> pa.Array:
    entries = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        entries[i] = token
    return pa.array(entries, pa.large_binary())


def _tokenizers(definition: str, model: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    return remembered((definition, model), lambda: (ByteTokenizer(definition), PieceTokenizer(base64.b64decode(model))))


def _parts(text: str) -> list[str]:
    """A long text in parts that are tokenized as they would be within it."""
    parts, start = [], 0
    while len(text) - start > LONG_TEXT and (cut := BETWEEN_WORDS.search(text, start + LONG_TEXT)):
        parts.append(text[start : cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


def _encode(tokenizer: ByteTokenizer | PieceTokenizer, texts: list[str]) -> list[np.ndarray]:
    """Ids of every text, none where its tokens don't spell a space and the text."""
    parts = [_parts(text) if text else [] for text in texts]
    encoded = tokenizer.encode([part for own in parts for part in own])
    bounds = np.cumsum([0, *map(len, parts)]).tolist()
    found = [np.concatenate([np.zeros(0, np.int32), *encoded[x:y]]) for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
    spelled = tokenizer.tokens.take(pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
    offsets = np.frombuffer(spelled.buffers()[1], np.int64)[np.cumsum([0, *map(len, found)])].tolist()
    content = memoryview(spelled.buffers()[2] or b"").cast("B")
    same = [content[x:y] == b" " + text.encode() for x, y, text in zip(offsets[:-1], offsets[1:], texts, strict=True)]
    return [ids if own else ids[:0] for ids, own in zip(found, same, strict=True)]


def tokenize(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``row``, ``doc_id`` and the ids ``a`` and ``b`` that the two tokenizers give each text.

    Texts whose tokens of either kind don't spell the text have none, like null and empty ones.
    """
    packed = base64.b64encode(model).decode()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = _tokenizers(definition, packed)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [text or "" for text in part.column("text").to_pylist()]
                a, b = _encode(one, texts), _encode(two, texts)
                live = [len(x) > 0 and len(y) > 0 for x, y in zip(a, b, strict=True)]
                lists = [_lists([x if ok else x[:0] for x, ok in zip(ids, live, strict=True)]) for ids in (a, b)]
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), *lists], ["row", "doc_id", "a", "b"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return numbered.mapInArrow(encode, "row long, doc_id long, a array<int>, b array<int>")


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *values])))


class Aligned:
    """The tokens of some documents laid side by side over the bytes of all their texts."""

    def __init__(self, batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]):
        self.rows = len(batch)
        sides = [_flat(batch.column(name), size) for name, size in zip("ab", sizes, strict=True)]
        (self.a, self.a_doc, self.a_end), (self.b, self.b_doc, self.b_end) = sides

    @cached_property
    def closing(self) -> np.ndarray:
        """Tokens of ``a`` that end where one of ``b`` does, so that a group ends there.

        Ends count on from document to document, so each names its document too.
        """
        ends = pa.table({"end": self.a_end, "at": np.arange(len(self.a))})
        both = ends.join(pa.table({"end": self.b_end}), "end", join_type="inner", use_threads=False)
        return np.sort(both["at"].to_numpy())

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document and ids of every two tokens that share bytes: one link up to each end of either."""
        length = int(self.a_end[-1]) + 1 if len(self.a) else 0
        a_ends, b_ends = np.zeros(length, bool), np.zeros(length, bool)
        a_ends[self.a_end] = True
        b_ends[self.b_end] = True
        ends = np.flatnonzero(a_ends | b_ends)
        first, second = ((np.cumsum(x, dtype=np.int32) - x)[ends] for x in (a_ends, b_ends))  # tokens that ended before
        return self.a_doc[first], self.a[first], self.b[second]

    def groups(self) -> np.ndarray:
        """Number of groups of each document."""
        return np.bincount(self.a_doc[self.closing], minlength=self.rows)

    def digests(self, written: tuple[pa.Array, pa.Array]) -> list[str]:
        """SHA-256 of every document's groups, written ``a1,a2|b1;a3|b2``; empty without tokens.

        ``written`` holds every id of each side followed by the comma, by the
        sign that ends its side of a group, and by nothing, one after the other.
        """
        last = self.a_end[self.closing]
        a_group, b_group = np.searchsorted(last, self.a_end), np.searchsorted(last, self.b_end)
        a_closes, b_closes = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (a_group, b_group))
        b_last = np.append(self.b_doc[1:] != self.b_doc[:-1], True)[: len(self.b)]
        a_count, b_count = np.bincount(a_group, minlength=len(last)), np.bincount(b_group, minlength=len(last))
        order = np.empty(len(self.a) + len(self.b), np.int64)
        vocabulary = len(written[0]) // 3, len(written[1]) // 3
        order[np.arange(len(self.a)) + (np.cumsum(b_count) - b_count)[a_group]] = self.a + vocabulary[0] * a_closes
        order[np.arange(len(self.b)) + np.cumsum(a_count)[b_group]] = (
            len(written[0]) + self.b + vocabulary[1] * (b_closes.astype(np.int64) + b_last)
        )
        text = pa.concat_arrays(written).take(pa.array(order))
        tokens = np.bincount(self.a_doc, minlength=self.rows) + np.bincount(self.b_doc, minlength=self.rows)
        offsets = np.frombuffer(text.buffers()[1], np.int64)[: len(text) + 1][np.concatenate([[0], np.cumsum(tokens)])]
        content = memoryview(text.buffers()[2] or b"")
        return [hashlib.sha256(content[x:y]).hexdigest() if y > x else "" for x, y in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def _flat(lists: pa.ListArray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's id, the row it belongs to, and where it ends in the bytes of all texts."""
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    return ids, pc.list_parent_indices(lists).to_numpy(), np.cumsum(sizes[ids])


def _written(vocabulary: int, closing: str) -> pa.Array:
    """Decimal ids, each followed by a comma; then all by ``closing`` and by what ends a document's side."""
    numbers = pa.array(np.arange(vocabulary)).cast(pa.large_string())
    return pa.concat_arrays([pc.binary_join_element_wise(numbers, pa.scalar(sign, pa.large_string()), pa.scalar("", pa.large_string())) for sign in (",", closing, "")])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``SLICE_TOKENS`` tokens."""
    for batch in batches:
        tokens = np.cumsum(pc.list_value_length(batch.column("a")).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = tokens[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(tokens, before + SLICE_TOKENS)))
            yield batch.slice(start, stop - start)
            start = stop


def _document_pairs(aligned: Aligned) -> pa.Table:
    """Every document's pairs of linked ids, and how many links of it they have."""
    doc, a, b = aligned.links()
    links = pa.table({"doc": doc, "pair": a.astype(np.int64) << 32 | b})
    return links.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["doc", "pair", "links"])


def count_pairs(tokens: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """How many documents link each pair of ids: ``pair`` (a and b as the halves of a number) and ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        held: list[pa.Table] = []
        for part in _slices(batches):
            pairs = _document_pairs(Aligned(part, sizes))
            held.append(pairs.select(["pair"]).append_column("docs", pa.array(np.ones(len(pairs), np.int64))))
            if sum(map(len, held)) > HELD_PAIRS:
                held = [_summed(held)]
                if len(held[0]) > HELD_PAIRS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from _summed(held).to_batches()

    return tokens.mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def _summed(held: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("docs", "sum")]).rename_columns(["pair", "docs"])


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Lets tasks get their rows in small batches, as these take memory outside Spark's heap and in Python."""
    before = spark.conf.get(BATCH_LIMIT, None)
    spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_LIMIT)
        else:
            spark.conf.set(BATCH_LIMIT, before)


def align(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document.

    ``definition`` is the JSON text of a byte-level tokenizer (a), ``model`` the
    model file of a piece tokenizer (b).  Each text is read with a space before
    it.  Columns, with one row for each row of ``docs``:

    * ``doc_id``; ``n_a`` and ``n_b``, the number of tokens; ``n_groups``, the
      smallest groups of tokens that say the same;
    * ``n_links``, pairs of an a-token and a b-token that share bytes;
    * ``n_best``, links whose pair of ids is linked in as many documents as any
      other pair of that a-id; ``count_sum``, these numbers of documents summed over the links;
    * ``groups_sha256``, a digest of the groups.

    Texts that are null, empty or can't be spelled by both tokenizers have no
    tokens: zeros and an empty digest.  Rows that repeat a doc_id, or have none,
    are documents of their own.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/alignment-{uuid.uuid4()}"
    with _small_batches(spark):
        tokenize(docs.select("doc_id", "text"), definition, model).write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    one, two = _tokenizers(definition, base64.b64encode(model).decode())
    sizes = tuple(pc.binary_length(t.tokens).to_numpy().astype(np.int64) for t in (one, two))
    written = _written(len(one.tokens), "|"), _written(len(two.tokens), ";")

    with _small_batches(spark):
        counts = count_pairs(tokens, sizes).checkpoint()
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("most"))  # at most one row an id
    told = counts.join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a"))
    told = told.select("pair", F.when(F.col("docs") == F.col("most"), F.col("docs")).otherwise(-F.col("docs")).alias("docs"))
    told = told.checkpoint()  # the pairs that are not an a-id's best have their number below nought
    common = told.orderBy(F.abs("docs").desc(), "pair").limit(COMMON_PAIRS).toArrow().sort_by("pair")
    common_pairs, common_docs = (spark.sparkContext.broadcast(common[name].to_numpy()) for name in ("pair", "docs"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        known, known_docs = common_pairs.value, common_docs.value
        for part in _slices(batches):
            aligned = Aligned(part, sizes)
            pairs = _document_pairs(aligned)
            doc, pair, links = (pairs[name].to_numpy() for name in ("doc", "pair", "links"))
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            is_common = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            number = np.where(is_common, known_docs[at], 0) if len(known) else np.zeros(len(pair), np.int64)
            rare = np.flatnonzero(~is_common)
            rare = rare[np.argsort(doc[rare], kind="stable")]
            places = pa.array(np.searchsorted(doc[rare], np.arange(aligned.rows + 1)).astype(np.int32))
            entries = pa.StructArray.from_arrays([pa.array(pair[rare]), pa.array(links[rare])], ["pair", "links"])

            def total(values: np.ndarray, doc: np.ndarray = doc, rows: int = aligned.rows) -> pa.Array:
                summed = np.zeros(rows, np.int64)
                np.add.at(summed, doc, values)
                return pa.array(summed)

            lengths = [pc.list_value_length(part.column(name)).cast(pa.int64()) for name in "ab"]
            columns = {
                "row": part.column("row"), "doc_id": part.column("doc_id"), "n_a": lengths[0], "n_b": lengths[1],
                "n_groups": pa.array(aligned.groups().astype(np.int64)), "n_links": total(links),
                "n_best": total(links * (number > 0)), "count_sum": total(links * np.abs(number)),
                "groups_sha256": pa.array(aligned.digests(written)), "rare": pa.ListArray.from_arrays(places, entries),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    with _small_batches(spark):
        found = tokens.mapInArrow(
            look_up, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,"
            " groups_sha256 string, rare array<struct<pair: long, links: long>>"
        ).checkpoint()
    rare = found.select("row", F.explode("rare").alias("rare")).select("row", "rare.*").join(told, "pair")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("docs") > 0, F.col("links")).otherwise(0)).alias("more_best"),
        F.sum(F.col("links") * F.abs("docs")).alias("more_sum"),
    )
    return found.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256",
    )
