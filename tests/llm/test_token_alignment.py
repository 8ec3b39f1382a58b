"""Alignment of two tokenizers against a plain search over token pairs, with the public vocabularies."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from moraflow.llm import token_alignment as alignment

TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "the the the quick fox", None, "", "Größe öäü, ça va? ñandú 12345", "x <|endoftext|> </s> <unk> y",
    "two  spaces\tand\ntabs", " leading space", "trailing ", "日本語のテキスト 🙂", "internationalization of tokenizers", "the the the quick fox", "a" * 700,
    "line one\n\nline two", "▁odd", "zero​width", "the dog",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as one, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as two:
        return one.read(), two.read()


def _spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[: n + 1])) for n in range(len(tokens))]
    return list(zip([0, *ends], ends, strict=False))


def _expected(files) -> list[tuple]:
    definition, model = files
    one, two = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    one.encode_special_tokens = True
    aligned = []
    for text in TEXTS:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = two.encode(text or "")
        a_bytes = [alignment._plain_bytes(one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [two.id_to_piece(i)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            aligned.append(([], [], [], []))
            continue
        a_spans, b_spans = _spans(a_bytes), _spans(b_bytes)
        links = [(i, j) for i, (s, e) in zip(a, a_spans, strict=True) for j, (t, f) in zip(b, b_spans, strict=True) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            sides = [[str(i) for i, (s, e) in zip(ids, spans, strict=True) if start <= s and e <= end] for ids, spans in ((a, a_spans), (b, b_spans))]
            groups.append("|".join(map(",".join, sides)))
            start = end
        aligned.append((a, b, groups, links))
    docs = Counter(pair for *_, links in aligned for pair in set(links))
    best = {}
    for (a, _), count in docs.items():
        best[a] = max(best.get(a, 0), count)
    return [
        (n, len(a), len(b), len(groups), len(links), sum(docs[x] == best[x[0]] for x in links), sum(docs[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n, (a, b, groups, links) in enumerate(aligned)
    ]


@pytest.mark.parametrize("common", [1 << 20, 5, 0])
def test_alignment_equals_a_plain_search(spark, files, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    docs = spark.createDataFrame([(n, text, "clash") for n, text in enumerate(TEXTS)], "doc_id long, text string, a string")
    expected = _expected(files)
    assert sum(row[1] > 0 for row in expected) > 10
    assert sorted(tuple(row) for row in alignment.align(docs, *files).collect()) == expected


def test_tasks_get_tokens_in_small_batches(spark, files, monkeypatch):
    slices, before = alignment._slices, spark.conf.get(alignment.BATCH_LIMIT)

    def slices_of_small(batches):
        for batch in batches:
            assert batch.nbytes < 100_000, "a batch of any number of tokens"
            yield from slices([batch])

    monkeypatch.setattr(alignment, "BATCH_BYTES", 50_000)
    monkeypatch.setattr(alignment, "_slices", slices_of_small)
    docs = spark.range(0, 100, 1, 1).selectExpr("id AS doc_id", "repeat('the quick fox ', 300) AS text")
    assert {row.n_a for row in alignment.align(docs, *files).collect()} == {901}
    assert spark.conf.get(alignment.BATCH_LIMIT) == before


def test_no_documents(spark, files):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_long_texts_are_tokenized_as_a_whole(files, monkeypatch):
    text = "Some words of a text, 12 of them; and some more of the same kind follow. " * 30
    for tokenizer in (alignment.ByteTokenizer(files[0]), alignment.PieceTokenizer(files[1])):
        whole = alignment._encode(tokenizer, [text])[0]
        monkeypatch.setattr(alignment, "LONG_TEXT", 100)
        assert len(alignment._parts(text)) > 10
        assert alignment._encode(tokenizer, [text])[0].tolist() == whole.tolist()
        monkeypatch.undo()


def test_byte_tokenizer_equals_the_vocabulary_files_own(files):
    tokenizer = Tokenizer.from_str(files[0])
    tokenizer.encode_special_tokens = True
    for text in TEXTS:
        assert alignment.ByteTokenizer(files[0]).encode([text or ""])[0].tolist() == tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
