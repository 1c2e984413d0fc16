"""Group spelling variants of words by composing finite-state machines.

Two words are near if one edit (a code point inserted, deleted or replaced)
turns one into the other.  The near pairs are what the composition of three
machines accepts: the minimal acceptor of the vocabulary, a transducer of one
edit, and the acceptor again.  Before the edit both words take the same way, so
the composition starts in a single state, and every such initial state is a piece
of work of its own.

A piece holds the words of two neighbouring lengths that agree outside of a
zone in which the edit lies.  Two zones cover every word at first; a piece with
too many words is dealt again by the halves of its zone, down to a single place,
where only the alphabet can tell the words apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import stage

WORD = "[A-Za-zÀ-ÿ]"
MIN_CHARS = 7
MIN_COUNT = 2
#: How many times as frequent as the word its normal form must be.
FORM_RATIO = 10
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Words of a piece from which its zone is halved.
CROWDED = 5_000
PIECE = ["size", "low", "high", "start", "stop"]


def count_words(docs: DataFrame, min_chars: int) -> DataFrame:
    """Occurrences of every word of at least ``min_chars`` letters, with A-Z in lower case."""
    find = re.compile(f"{WORD}{{{min_chars},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(find((text.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(counts) >= COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    words = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def in_zone(words: DataFrame, low: Column, high: Column) -> DataFrame:
    """The piece of each word for an edit at the places ``low`` to ``high``; ``size`` is the shorter length there."""
    after = F.greatest(F.col("size") - high, F.lit(0))
    return words.select("size", low.alias("low"), high.alias("high"), F.substring("word", F.lit(1), low).alias("start"),
                        F.substring("word", F.length("word") - after + 1, after).alias("stop"), "word", "n")


def in_pieces(words: DataFrame) -> DataFrame:
    """Each word with every piece that it takes part in; no piece is crowded unless its zone is one place."""
    sizes = F.array(F.length("word"), F.length("word") - 1)
    words = words.select("word", "n", F.explode(sizes).alias("size"))
    middle = F.floor((F.col("size") + 1) / 2).cast("int")
    dealt = in_zone(words, F.lit(0), middle).union(in_zone(words, middle, F.col("size") + 1))
    finished = []
    while True:
        dealt = stage(dealt, "spelling-pieces")
        crowded = stage(dealt.filter("high - low > 1").groupBy(*PIECE).agg(F.count("*").alias("words"))
                        .filter(F.col("words") > CROWDED).select(*PIECE), "crowded-pieces")
        if crowded.isEmpty():
            return reduce(DataFrame.union, finished, dealt)
        finished.append(dealt.join(crowded, PIECE, "left_anti").select(*dealt.columns))
        halved = dealt.join(crowded, PIECE, "left_semi")
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        dealt = in_zone(halved, F.col("low"), middle).union(in_zone(halved, middle, F.col("high")))


class Acceptor:
    """The minimal deterministic acceptor of sorted words."""

    def __init__(self, words: list[str]):
        states: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], list]] = [({}, [])]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                arcs, accepts = path.pop()
                state = states.setdefault((bool(accepts), *arcs.items()), len(states))
                path[-1][0][last[len(path) - 1]] = state

        for word in words:
            depth = 0
            while depth < min(len(word), len(last)) and word[depth] == last[depth]:
                depth += 1
            close(depth)
            path += [({}, []) for _ in word[depth:]]
            path[-1][1].append(True)
            last = word
        close(0)
        self.start = states.setdefault((bool(path[0][1]), *path[0][0].items()), len(states))
        self.accepts = [state[0] for state in states]
        self.arcs = [dict(state[1:]) for state in states]

    def common(self, p: int, q: int) -> Iterator[str]:
        """What both states accept."""
        stack = [(p, q, "")]
        while stack:
            p, q, text = stack.pop()
            if self.accepts[p] and self.accepts[q]:
                yield text
            others = self.arcs[q]
            stack += [(state, others[sign], text + sign) for sign, state in self.arcs[p].items() if sign in others]

    def edits(self, p: int) -> list[tuple[str, str]]:
        """Pairs of words accepted from ``p`` whose first code points are where their one edit lies."""
        arcs = list(self.arcs[p].items())
        pairs = [(a + rest, b + rest) for i, (a, state) in enumerate(arcs) for b, other in arcs[:i]
                 for rest in self.common(state, other)]
        return pairs + [(a + rest, rest) for a, state in arcs for rest in self.common(state, p) if rest[:1] != a]

    def near_pairs(self) -> Iterator[tuple[str, str, int]]:
        """All pairs of words that one edit tells apart, with the number of code points before it."""
        known: dict[int, list[tuple[str, str]]] = {}
        stack = [(self.start, "")]
        while stack:
            p, before = stack.pop()
            if p not in known:
                known[p] = self.edits(p)
            for a, b in known[p]:
                yield before + a, before + b, len(before)
            stack += [(state, before + sign) for sign, state in self.arcs[p].items()]


def near_words(words: DataFrame) -> DataFrame:
    """Every word with each word near it and that word's count, once for each; ``words`` has distinct words and ``n``."""

    def compose(piece: tuple, counts: dict[str, int]) -> Iterator[tuple[str, str, int]]:
        size, low, high, start, stop = piece
        inner = [word[low:len(word) - len(stop)] for word in counts]
        shorter = size - low - len(stop)
        for a, b, before in Acceptor(sorted(inner)).near_pairs():
            # Other edits belong to a neighbouring zone or to the next length.
            if before < high - low and min(len(a), len(b)) == shorter:
                a, b = start + a + stop, start + b + stop
                yield a, b, counts[b]
                yield b, a, counts[a]

    def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, counts = None, {}

        def found(pairs: list[tuple[str, str, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([pair[i] for pair in pairs], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))],
                names=["word", "near", "near_n"])

        for batch in batches:
            pairs = []
            for *key, word, n in zip(*[column.to_pylist() for column in batch.columns]):
                if key != piece:
                    if len(counts) > 1:
                        pairs += compose(piece, counts)
                    piece, counts = key, {}
                counts[word] = n
            yield found(pairs)
        yield found(list(compose(piece, counts)) if len(counts) > 1 else [])

    pieces = in_pieces(words).repartition(*PIECE).sortWithinPartitions(*PIECE)
    return pieces.mapInArrow(enumerate_pairs, "word string, near string, near_n bigint")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that its forms lead to; ``forms`` has the form of words that have one."""
    reached = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stage(reached.join(further, "root", "left"), "spelling-roots")
        reached = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.filter("further is not null").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """Group the words of all whole ``text`` values with the form that they are variants of.

    A word is a maximal run of Latin-1 letters, with A-Z in lower case; words of
    fewer than ``min_chars`` letters or ``min_count`` occurrences are left out.
    Returns a row per word: ``word``, ``form`` (its most frequent near word, the
    first of equally frequent ones, if that is at least ``ratio`` times as
    frequent as the word, else null), ``root`` (the end of the chain of forms,
    the word itself without one), ``n``, ``n_near`` (how many words are near) and
    ``form_n``.  Null and empty texts have no words; other columns play no part.
    """
    words = stage(count_words(docs, min_chars).filter(F.col("n") >= min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    near = words.join(near, "word", "left")
    enough = -F.col("best.n") >= ratio * F.col("n")
    near = stage(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                             F.when(enough, F.col("best.word")).alias("form"),
                             F.when(enough, -F.col("best.n")).alias("form_n")), "near-words")
    roots = follow_forms(near.filter("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
