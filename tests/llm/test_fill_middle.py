"""Rearranged documents against whole strings cut by a regular expression."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest


def rearranged(doc_id: int, text: str) -> tuple:
    """n, form, code points of prefix and middle, and the rearranged text."""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    drawn = sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(tokens)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("chunk", [50_000, 3])
def test_texts_and_digests_match_whole_strings(spark, monkeypatch, chunk):
    from tallyspark.llm import fill_middle

    monkeypatch.setattr(fill_middle, "CHUNK", chunk)
    draw = random.Random(4)
    signs = ["word", " ", "\n", "É", "日", "😀", "a", "Z", "@", "[", "`", "{", "0", "<", "P>", "S>", "<M"]
    texts = [None, "", "a", "<P>", "x <M> y", "long words " * (3_000 if chunk > 3 else 30)]
    texts += ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(300)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string").repartition(5)
    expected = sorted((i, *rearranged(i, text or "")) for i, text, _ in rows)
    pieces = fill_middle.rearrange(docs)
    assert sorted(map(tuple, fill_middle.whole_texts(pieces).collect())) == expected
    found = sorted(map(tuple, fill_middle.check_restoration(pieces).collect()))
    assert found == [(i, *facts, sha256(output.encode()).hexdigest(), sha256((texts[i] or "").encode()).hexdigest())
                     for i, *facts, output in expected]
    assert {row[2] for row in found} == {"plain", "psm", "spm"}


def test_rows_without_id_and_an_empty_table(spark):
    from tallyspark.llm.fill_middle import check_restoration, rearrange, whole_texts

    docs = spark.createDataFrame([(None, "some words"), (None, "other words"), (None, None)], "doc_id bigint, text string")
    restored = {r["restored_sha256"] for r in check_restoration(rearrange(docs)).collect()}
    assert restored == {sha256(x).hexdigest() for x in (b"some words", b"other words", b"")}
    assert whole_texts(rearrange(docs.limit(0))).count() == 0
