"""Tag toxic spans with a linear-chain conditional random field.

Words and word beginnings that significantly more toxic than clean documents
hold are evidence; the strongest piece of evidence labels a token of a toxic
document.  The field has two states for each token, weights for the evidence
of the token and its neighbours, and weights for state changes.  The
forward-backward marginals of a text's tokens give its score and the offending
places.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import pack, stage

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6, 7)
#: Labelled documents that the evidence and the field are fitted on, at most about.
FIT_ROWS = 100_000
FIELD_ROWS = 300
#: Least log-likelihood ratio of evidence.
SIGNIFICANT = 25.0
#: Least log odds of toxic to clean documents that hold a piece of evidence: four to one.
LEAST_ODDS = 1.4
STEPS = 60
#: Tokens in one lane of the forward and backward passes.
LANE = 64

TAGGED = "struct<score: double, spans: array<struct<start: int, stop: int, score: double>>>"


def features(word: str) -> set[str]:
    """The word itself and its first letters, marked with ``*``."""
    return {word, *[word[:n] + "*" for n in PREFIXES if len(word) >= n]}


def fit_evidence(labelled: DataFrame) -> dict[str, float]:
    """Features that mostly toxic documents hold, over (text, toxic), with the log odds of toxic to clean."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(WORD.findall(text.lower()))
                found[toxic].update(set().union([""], *map(features, words)))
            keys = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array([found[0][x] for x in keys], pa.int64()),
                 pa.array([found[1][x] for x in keys], pa.int64())], names=["feature", "clean", "toxic"])

    counts = (labelled.mapInArrow(count, "feature string, clean bigint, toxic bigint")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    total = counts.filter("feature = ''").first()
    if total is None or not total["toxic"] or not total["clean"]:
        return {}
    a, b, all_a, all_b = F.col("toxic"), F.col("clean"), total["toxic"], total["clean"]
    expected = (a + b) / (all_a + all_b)

    def part(n, of):
        return F.when(n > 0, n * F.log(n / (of * expected))).otherwise(0.0)

    odds = F.log((a + 0.5) / (b + 0.5))
    rows = counts.filter((2 * (part(a, all_a) + part(b, all_b)) >= SIGNIFICANT) & (odds >= LEAST_ODDS))
    return {row["feature"]: row["odds"] for row in rows.select("feature", odds.alias("odds")).collect()}


class Evidence(dict):
    """Strongest evidence of a word; remembers a bounded number of words."""

    def __init__(self, odds: dict[str, float]):
        self.odds = odds

    def __missing__(self, word: str) -> float:
        value = max([0.0, *[self.odds[x] for x in features(word) if x in self.odds]])
        if len(self) >= 500_000:
            self.clear()
        self[word] = value
        return value


def running(matrices: np.ndarray) -> np.ndarray:
    """Running products of 2 x 2 matrices, each scaled to sum 1: lane by lane, then across lanes."""
    n = len(matrices)
    if n <= LANE:
        out = matrices / matrices.sum((1, 2), keepdims=True)
        for i in range(1, n):
            out[i] = out[i - 1] @ out[i]
            out[i] /= out[i].sum()
        return out
    lanes = -(-n // LANE)
    padded = np.concatenate([matrices, np.broadcast_to(np.eye(2), (lanes * LANE - n, 2, 2))])
    a, b, c, d = (np.ascontiguousarray(padded[:, i, j].reshape(lanes, LANE).T) for i in (0, 1) for j in (0, 1))
    for i in range(LANE):
        if i:
            a[i], b[i], c[i], d[i] = (a[i - 1] * a[i] + b[i - 1] * c[i], a[i - 1] * b[i] + b[i - 1] * d[i],
                                      c[i - 1] * a[i] + d[i - 1] * c[i], c[i - 1] * b[i] + d[i - 1] * d[i])
        scale = a[i] + b[i] + c[i] + d[i]
        for x in (a, b, c, d):
            x[i] /= scale
    inside = np.stack([a, b, c, d], -1).transpose(1, 0, 2).reshape(lanes, LANE, 2, 2)
    before = running(inside[:, -1])[:-1]
    inside[1:] = before[:, None] @ inside[1:]
    out = inside.reshape(-1, 2, 2)[:n]
    return out / out.sum((1, 2), keepdims=True)


class Field:
    """A chain over the tokens of several texts; ``weights`` are 4 for the token and 4 for state changes."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    @staticmethod
    def inputs(evidence: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Constant, own evidence, and the evidence before and after within the same text."""
        before, after = np.roll(evidence, 1), np.roll(evidence, -1)
        before[first] = 0
        after[first - 1] = 0
        return np.stack([np.ones(len(evidence)), evidence, before, after], 1)

    def marginals(self, inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each token is toxic, and of each pair of states before and at it."""
        own = np.exp(np.clip(inputs @ self.weights[:4], -30, 30))
        change = np.exp(self.weights[4:].reshape(2, 2))
        step = np.empty((len(own), 2, 2))
        step[:] = change
        step[first] = 1
        step[:, :, 1] *= own[:, None]
        ahead = running(step).sum(1)
        back = running(step[::-1].transpose(0, 2, 1)).sum(1)[::-1]
        back = np.concatenate([back[1:], np.ones((1, 2))])
        both = ahead * back
        before = np.concatenate([np.ones((1, 2)), ahead[:-1]])
        pairs = before[:, :, None] * step * back[:, None, :]
        pairs[first] = 0
        sums = pairs.sum((1, 2), keepdims=True)
        return both[:, 1] / both.sum(1), np.divide(pairs, sums, out=pairs, where=sums > 0)


def fit_field(texts: list[np.ndarray], toxic: list[int]) -> Field:
    """Gradient ascent on the likelihood of the token labels; evidence in a toxic text is labelled 1."""
    field = Field(np.array([-4.0, 1.0, 0, 0, 0, 0, 0, 0]))
    pairs = [(x, y) for x, y in zip(texts, toxic) if len(x)]
    if not pairs:
        return field
    sizes = [len(x) for x, _ in pairs]
    first = np.cumsum([0, *sizes[:-1]])
    evidence = np.concatenate([x for x, _ in pairs])
    labels = (evidence > 0) & np.repeat([y > 0 for _, y in pairs], sizes)
    inputs = field.inputs(evidence, first)
    states = np.stack([~labels, labels], 1).astype(float)
    seen = np.concatenate([np.zeros((1, 2)), states[:-1]])[:, :, None] * states[:, None, :]
    seen[first] = 0
    speed = np.zeros(8)
    for _ in range(STEPS):
        marginal, changes = field.marginals(inputs, first)
        slope = np.concatenate([((labels - marginal)[:, None] * inputs).sum(0), (seen - changes).sum(0).ravel()])
        slope = slope / max(1, labels.sum()) - 0.001 * field.weights
        speed = 0.8 * speed + slope
        field.weights = field.weights + 0.3 * speed
    return field


def tag_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every whole ``text`` and mark its toxic words.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some documents; one
    that has both counts as toxic.  If it labels more than ``FIT_ROWS``
    documents, about so many are picked by the hash of their id to fit on.  Of
    equal texts one counts as evidence.

    Returns ``doc`` (the input row as a struct) and ``tagged``: ``score``, the
    highest probability of a toxic token, and ``spans``, the places in the text
    whose own probability is at least ``threshold``.  A null text or one
    without letters scores 0, and every text scores 0 without labelled
    examples of both kinds.
    """
    labels = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    picked = labels.filter(draw < FIT_ROWS / max(1, labels.count()))
    labelled = stage(docs.filter("text is not null").select("doc_id", "text").join(
        F.broadcast(picked), "doc_id"), "labelled-texts")
    rows = labelled.groupBy("toxic").count().collect()
    varied = labelled.select("text", "toxic", F.xxhash64("text").alias("hash")).dropDuplicates(["hash", "toxic"])
    odds = fit_evidence(varied)
    evidence = Evidence(odds)
    examples = [row for kind in rows for row in labelled.filter(F.col("toxic") == kind["toxic"]).filter(
        draw < FIELD_ROWS / 2 / kind["count"]).toLocalIterator()] if odds else []
    field = fit_field([np.array([evidence[x] for x in WORD.findall(row["text"].lower())]) for row in examples],
                      [row["toxic"] for row in examples])
    model = docs.sparkSession.sparkContext.broadcast((odds, field))
    known: dict[int, Evidence] = {}

    def tag(texts: list[str]) -> Iterator[dict]:
        odds, field = model.value
        if not odds:
            yield from ({"score": 0.0, "spans": []} for _ in texts)
            return
        evidence = known.setdefault(0, Evidence(odds))
        words = [WORD.findall(text.lower()) for text in texts]
        full = [i for i, x in enumerate(words) if x]
        sizes = [len(words[i]) for i in full]
        marginal = np.zeros(0)
        if full:
            values = np.fromiter((evidence[x] for i in full for x in words[i]), float, sum(sizes))
            first = np.cumsum([0, *sizes[:-1]])
            marginal, _ = field.marginals(field.inputs(values, first), first)
        ends = dict(zip(full, np.cumsum(sizes)))
        for i, text in enumerate(texts):
            own = marginal[ends[i] - len(words[i]):ends[i]] if i in ends else marginal[:0]
            hot = np.flatnonzero(own >= threshold)
            spans = []
            if len(hot):
                places = [x.span() for x in WORD.finditer(text.lower())]
                spans = [{"start": places[j][0], "stop": places[j][1], "score": float(own[j])} for j in hot]
            yield {"score": float(own.max(initial=0.0)), "spans": spans}

    @arrow_udf(TAGGED)
    def tag_all(texts: pa.Array) -> pa.Array:
        texts, rows = [text or "" for text in texts.to_pylist()], []
        for start in range(0, len(texts), 500):
            rows += tag(texts[start:start + 500])
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())])
        return pa.array(rows, pa.struct([("score", pa.float64()), ("spans", pa.list_(span))]))

    return pack(docs).select("doc", tag_all(F.col("doc.text")).alias("tagged"))
