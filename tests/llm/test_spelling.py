"""Spelling variants against a comparison of words that share a part."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(texts: list[str | None], min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> dict[str, tuple]:
    """word: (form, root, n, n_near, form_n), by comparing every word with all that share it or a part without one letter."""
    words = Counter(word for text in texts for word in re.findall(
        "[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    words = {word: n for word, n in words.items() if len(word) >= min_chars and n >= min_count}
    parts = {word: {word, *(word[:i] + word[i + 1:] for i in range(len(word)))} for word in words}
    sharing = defaultdict(set)
    for word in words:
        for part in parts[word]:
            sharing[part].add(word)
    forms, counts = {}, {}
    for word, n in words.items():
        others = sorted((-words[other], other) for other in set().union(*map(sharing.get, parts[word]))
                        if near(word, other))
        counts[word] = len(others)
        if others and -others[0][0] >= ratio * n:
            forms[word] = others[0][1]

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {word: (forms.get(word), root(word), n, counts[word], words.get(forms.get(word))) for word, n in words.items()}


def texts_with_variants(n: int, seed: int) -> list[str]:
    """Made-up words, some of them changed by one or more edits, in very different numbers."""
    draw = random.Random(seed)
    words = {"".join(draw.choices("abcé", k=draw.randint(6, 12))) for _ in range(n)} | {"aaaaaaa", "aaaaaaaa", "a" * 300}
    for word in sorted(words):
        for _ in range(draw.randint(0, 3)):
            i = draw.randrange(len(word))
            word = word[:i] + draw.choice(["", "a", "é", "ab"]) + word[i + draw.randint(0, 1):]
            words.add(word)
    return [f"{word}, {word.upper().replace('É', 'é')}! " * draw.choice([1, 1, 2, 15, 200]) for word in sorted(words)]


@pytest.mark.parametrize("crowded", [5_000, 3])
def test_variants_match_all_pairs(spark, monkeypatch, crowded):
    from tallyspark.llm import spelling

    monkeypatch.setattr(spelling, "CROWDED", crowded)
    monkeypatch.setattr(spelling, "COUNTED", 50)
    texts = [None, "", "123 _ no", *texts_with_variants(150, 3)]
    docs = spark.createDataFrame([(text, "clash") for text in texts], "text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).select(
        "word", "form", "root", "n", "n_near", "form_n").collect()}
    assert found == expected(texts)
    assert sum(form is not None for form, *_ in found.values()) > 20
    assert any(form != root for form, root, *_ in found.values() if form)


def test_acceptor_is_minimal_and_accepts_its_words():
    from tallyspark.llm.spelling import Acceptor

    words = sorted(a + b + c for a in "abc" for b in "xy" for c in ("ing", "ed", ""))
    acceptor = Acceptor(words)
    assert sorted(acceptor.common(acceptor.start, acceptor.start)) == words
    assert len(acceptor.arcs) == 7


def test_no_words(spark):
    from tallyspark.llm.spelling import spelling_variants

    docs = spark.createDataFrame([(None,), ("",), ("short",)], "text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
