"""Speculative byte-level BPE against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest

SIGNS = ["  ", " ", "\n", "\t", "a", "the", "é", "ß", "12", ".", "'s", "'", "\x1c", "\x85", "日本", "😀", "aaaa", "\r\n",
         "<|endoftext|>", "<|", "ing", "tion", "̀", "٣"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference(path):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_reference_tokenizer(path, reference, monkeypatch):
    from tallyspark.llm import speculative_bpe

    draw = random.Random(1)
    texts = ["".join(draw.choices(SIGNS, k=i % 25)) for i in range(2000)]
    texts += ["".join(draw.choices("abcdeinorst", k=2000)) for _ in range(10)]
    texts += ["a" * i for i in (1, 2, 3, 39, 40, 41, 1001)] + [" " * i for i in range(1, 99, 7)]
    monkeypatch.setattr(speculative_bpe, "TOGETHER", 3000)
    monkeypatch.setattr(speculative_bpe, "CACHED", 50_000)
    with open(path, encoding="utf-8") as file:
        bpe = speculative_bpe.SpeculativeBpe(file.read())
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert memoryview(ids).cast("I").tolist() == reference(text)
        assert bpe.decode(ids) == text


def test_words_merged_together_and_alone_agree(path):
    from tallyspark.llm.speculative_bpe import SpeculativeBpe

    with open(path, encoding="utf-8") as file:
        bpe = SpeculativeBpe(file.read())
    draw = random.Random(2)
    words = ["".join(draw.choices("aeinrst ", k=1 + i % 40)).encode() for i in range(500)]
    alone = [bpe.merge(bpe.bytes[list(word)].tolist()) for word in words]
    assert [memoryview(ids).cast("I").tolist() for ids in bpe.merge_together(words)] == alone
    assert [memoryview(ids).cast("I").tolist() for ids in bpe.encode_words(words)] == alone


def test_documents_with_odd_texts(spark, path, reference):
    from tallyspark.llm.speculative_bpe import encode_texts

    texts = [None, "", "Some words, some words.", "x" * 30_000 + " é" * 20_000, "a<|endoftext|>b", "Some words, some words."]
    rows = [(i, text, 7, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int, encoded string")
    for row in encode_texts(docs, path).select("doc.text", "encoded.*").collect():
        text = row["text"] or ""
        assert memoryview(bytes(row["ids"])).cast("I").tolist() == reference(text)
        assert (row["n_tokens"], row["decoded"]) == (len(reference(text)), text)
    assert encode_texts(docs.limit(0), path).count() == 0
