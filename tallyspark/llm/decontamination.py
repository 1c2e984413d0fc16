"""Find benchmark items inside documents by greedy string tiling.

Rolling Karp-Rabin hashes of ``SEED`` words join each document with the items
that share a seed.  Seeds that follow each other grow into matches; the
longest match is marked as a tile, its words can match no more, and so on until
no match of ``SEED`` words is left.  The share of an item's words under tiles
shows a leak even where its sentences come in another order.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import each_batch, pack, stage

SEED = 5
COVERAGE = 0.5
#: Text of the benchmark that is sent to the executors at once.
BLOCK_BYTES = 16_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)

WORD = re.compile(r"[^\W_]+")
HITS = "array<struct<item_id: bigint, coverage: double>>"


def rolling(ids: np.ndarray) -> np.ndarray:
    """Karp-Rabin hash of every ``SEED`` consecutive word numbers."""
    n = len(ids) - SEED + 1
    ids, total = ids.astype(np.uint64), np.zeros(max(n, 0), np.uint64)
    for i in range(SEED if n > 0 else 0):
        total = total * BASE + ids[i:i + n]
    return total


def tiled(seeds: list[tuple[int, int]]) -> int:
    """Item words under tiles; ``seeds`` are pairs of equal places in the document and the item."""
    matches: list[tuple[int, int, int]] = []
    for shift, place in sorted((place - item_place, place) for place, item_place in seeds):
        if matches and matches[-1][0] == shift and matches[-1][1] + matches[-1][2] - SEED + 1 == place:
            matches[-1] = (shift, matches[-1][1], matches[-1][2] + 1)
        else:
            matches.append((shift, place, SEED))
    used: set[int] = set()
    used_item: set[int] = set()
    while matches:
        matches.sort(key=lambda x: (x[2], -x[1]))
        shift, start, length = matches.pop()
        free, runs = 0, []
        for place in range(start, start + length + 1):
            if place < start + length and place not in used and place - shift not in used_item:
                free += 1
            elif free:
                runs.append((shift, place - free, free))
                free = 0
        if runs == [(shift, start, length)]:
            used.update(range(start, start + length))
            used_item.update(range(start - shift, start - shift + length))
        else:
            matches += [run for run in runs if run[2] >= SEED]
    return len(used_item)


class SeedIndex:
    """Seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.words: dict[str, int] = {}
        self.lengths: dict[int, int] = {}
        places = defaultdict(list)
        for number, (_, text) in enumerate(items):
            words = WORD.findall(text.lower())
            self.lengths[number] = len(words)
            ids = np.array([self.words.setdefault(word, len(self.words) + 1) for word in words])
            for place, seed in enumerate(rolling(ids).tolist()):
                places[seed].append((number, place))
        self.places = dict(places)
        self.seeds = np.array(sorted(places), np.uint64)
        self.item_ids = [item_id for item_id, _ in items]

    def hits(self, text: str, least: float) -> list[dict]:
        words = WORD.findall(text.lower())
        ids = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        starts = np.flatnonzero(known[SEED:] - known[:-SEED] == SEED)
        if not len(starts) or not len(self.seeds):
            return []
        hashes = rolling(ids)[starts]
        at = np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)
        same = self.seeds[at] == hashes
        by_item = defaultdict(list)
        for start, seed in zip(starts[same].tolist(), hashes[same].tolist()):
            for number, place in self.places[seed]:
                by_item[number].append((start, place))
        found = {}
        for number, seeds in by_item.items():
            share = tiled(seeds) / self.lengths[number]
            if share >= least:
                item_id = self.item_ids[number]
                found[item_id] = max(share, found.get(item_id, 0.0))
        return [{"item_id": item_id, "coverage": share} for item_id, share in sorted(found.items())]


def finder(index: Broadcast, coverage: float):
    """A column function from texts to the hits of one block of items."""

    @arrow_udf(HITS)
    @each_batch
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.hits(text.as_py() or "", coverage) for text in texts],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())])))

    return find


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Items of which at least ``coverage`` of the words lie in the document, in tiles of ``SEED`` words.

    Returns ``doc`` (the input row as a struct) and ``hits``, an array of
    item_id and coverage in the order of the items; it is empty for clean,
    empty and null texts.  Words are letters and digits in lower case.  Items
    of fewer than ``SEED`` words, without text or without id take no part:
    finding a few words shows nothing.  Rows that share an item_id count as one
    item, by their best coverage.

    The benchmark goes to the executors in blocks of bounded size, and every
    block meets all documents.
    """
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = pack(docs).withColumn("hits", F.array().cast(HITS))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(SeedIndex([tuple(row) for row in rows]))

        found = found.select("doc", F.concat("hits", finder(index, coverage)(F.col("doc.text"))).alias("hits"))
        if block + 1 < blocks:
            found = stage(found, "benchmark-hits")
    return found
