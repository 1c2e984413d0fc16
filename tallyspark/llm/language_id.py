"""Language identification as a mixture: which languages, and how much of each, a text is made of.

Every language has a smoothed distribution over hashed letter trigrams, counted
over all labelled documents.  Expectation-maximisation finds the proportions
under which a text's trigrams are likeliest.  Then the smallest language is
left out again and again, as long as the likelihood loses less than the penalty
of a free proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import each_batch, pack, tidy

BUCKETS = 1 << 16
SMOOTHING = 0.5
STEPS = 12
#: Characters that are worked on at once.
CHUNK = 1_000_000
UNKNOWN = "und"

GUESS = "struct<lang: string, score: double, languages: array<struct<lang: string, share: double>>>"


@cache
def folded() -> np.ndarray:
    """For every code point: the letter in lower case, or 0 for what is no letter."""
    return np.array([ord(x.lower()[0]) if (x := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, trigram bucket and count of each distinct trigram; and the letters of each text."""
    codes = np.frombuffer("\0\0".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = folded()[codes]
    ends = np.cumsum([len(text) + 2 for text in texts])
    owners = np.repeat(np.arange(len(texts)), [len(text) + 2 for text in texts])
    letters = np.add.reduceat(codes[2:] > 0, np.concatenate([[0], ends[:-1]])) if len(texts) else ends
    grams = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77)
             + codes[2:] * np.uint32(0xC2B2AE3D))
    grams = (grams ^ grams >> 15) % BUCKETS
    keys = (owners * BUCKETS + grams)[codes[1:-1] > 0]
    keys, counts = np.unique(keys, return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, counts, letters


def chunks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``CHUNK`` characters together."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the probability of each trigram bucket in each, over all of (text, lang)."""

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in set(langs):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for part in chunks([text for text, x in zip(texts, langs) if x == lang]):
                    _, grams, counts, _ = trigrams(part)
                    total += np.bincount(grams, counts, BUCKETS).astype(np.int64)
        for lang, total in totals.items():
            grams = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int32()),
                 pa.array(total[grams], pa.int64())], names=["lang", "gram", "n"])

    rows = (labelled.mapInArrow(count, "lang string, gram int, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    table = np.full((BUCKETS, len(langs)), SMOOTHING)
    table[rows["gram"], rows["lang"].map({lang: i for i, lang in enumerate(langs)})] += rows["n"]
    return langs, table / table.sum(0)


def mix(starts: np.ndarray, counts: np.ndarray, likely: np.ndarray,
        shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many texts at once: proportions and log-likelihoods.

    ``starts`` is where each text's trigrams begin; a language with share 0 stays out.
    """
    sizes = np.diff(np.append(starts, len(counts)))
    totals = np.add.reduceat(counts, starts)[:, None]
    for _ in range(STEPS):
        parts = likely * np.repeat(shares, sizes, axis=0)
        parts *= (counts / parts.sum(1))[:, None]
        shares = np.add.reduceat(parts, starts) / totals
    each = np.log((likely * np.repeat(shares, sizes, axis=0)).sum(1))
    return shares, np.add.reduceat(counts * each, starts)


def proportions(texts: list[str], table: np.ndarray) -> np.ndarray:
    """Share of every language in each text; all 0 for a text without letters."""
    owners, grams, counts, _ = trigrams(texts)
    result = np.zeros((len(texts), table.shape[1]))
    if not len(owners) or not table.shape[1]:
        return result
    numbers, starts = np.unique(owners, return_index=True)
    likely = table[grams]
    shares, fit = mix(starts, counts, likely, np.full((len(numbers), table.shape[1]), 1 / table.shape[1]))
    open_ = np.arange(len(numbers))
    while len(open_ := open_[(shares[open_] > 0).sum(1) > 1]):
        fewer = shares[open_]
        fewer[np.arange(len(open_)), np.where(fewer > 0, fewer, 2).argmin(1)] = 0
        fewer /= fewer.sum(1)[:, None]
        sizes = np.diff(np.append(starts, len(counts)))[open_]
        own = np.repeat(starts[open_] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        fewer, new_fit = mix(np.cumsum(sizes) - sizes, counts[own], likely[own], fewer)
        penalty = 0.5 * np.log(np.add.reduceat(counts, starts)[open_]) + 1
        better = new_fit >= fit[open_] - penalty
        open_ = open_[better]
        shares[open_], fit[open_] = fewer[better], new_fit[better]
    result[numbers] = shares
    return result


def identify_languages(docs: DataFrame, labelled: Column, lang_column: str = "lang") -> DataFrame:
    """Predict the languages of every whole ``text``.

    The trigram counts come from the rows where ``labelled`` holds and the
    language is not null.  Returns ``doc`` (the input row as a struct) and
    ``guess``: ``lang``, its share of the text as ``score``, and all
    ``languages`` with their shares, largest first (ties by name).  A text that
    is null or has no letter is ``und`` with score 0, and so is every text if
    there are no labelled rows.
    """
    training = docs.filter(labelled & F.col(lang_column).isNotNull() & F.col("text").isNotNull())
    langs, table = fit_languages(training.select("text", F.col(lang_column).alias("lang")))
    model = docs.sparkSession.sparkContext.broadcast(table)

    @arrow_udf(GUESS)
    @each_batch
    def guess(texts: pa.Array) -> pa.Array:
        rows = []
        for part in chunks([text or "" for text in texts.to_pylist()]):
            for shares in proportions(part, model.value):
                found = sorted((-share, langs[i]) for i, share in enumerate(shares) if share > 0)
                rows.append({"lang": found[0][1] if found else UNKNOWN,
                             "score": min(1.0, -found[0][0]) if found else 0.0,
                             "languages": [{"lang": lang, "share": -share} for share, lang in found]})
        language = pa.struct([("lang", pa.string()), ("share", pa.float64())])
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()),
                                         ("languages", pa.list_(language))]))

    return pack(docs).select("doc", guess(F.col("doc.text")).alias("guess"))
