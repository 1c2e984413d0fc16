"""Judge URLs against a list of hosts and path prefixes: a blocked Bloom filter before an exact join.

A listed entry is a host and a path prefix, written together as one canonical
text such as ``example.org/news/``.  A URL may match through each of its
parent domains and each listed prefix length; the Bloom filter discards nearly
all of these keys inside the scan, and an exact hash join removes the false
positives among the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import pack

#: A block of the filter has this many 64-bit words; a key sets one bit in each.
WORDS = 4
#: Listed keys for each block.
KEYS_PER_BLOCK = 12
#: A filter of up to this many blocks, 64 MB, is sent to every executor; a larger one is joined by block.
SENT_BLOCKS = 2_000_000
#: Copies of each block in that join, so that the parent domains of very many URLs don't meet in one task.
COPIES = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(F.regexp_extract(rest, r"^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/]*", 0)
    return F.translate(host, UPPER, LOWER), F.substring(rest, F.length(host) + 1, F.length(rest))


def bit(key: Column, word: int) -> Column:
    """The bit that a key sets in a word of its block: six bits of a second hash each."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(1), key), 6 * word).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter of the column ``key``: one row of ``words`` for each ``block`` that has a bit set."""
    return keys.groupBy(block_of(F.col("key"), blocks).alias("block")).agg(
        F.array(*[F.bit_or(bit(F.col("key"), word)) for word in range(WORDS)]).alias("words"))


def in_one_row(set_bits: DataFrame, blocks: int) -> DataFrame:
    """The words of all blocks one after another, for a filter small enough to send."""
    every = set_bits.sparkSession.range(blocks).withColumnRenamed("id", "block")
    words = F.coalesce("words", F.array_repeat(F.lit(0).cast("bigint"), WORDS))
    ordered = F.array_sort(F.collect_list(F.struct("block", words.alias("words"))))
    return every.join(set_bits, "block", "left").agg(F.flatten(ordered["words"]).alias("bits"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               url_column: str = "url") -> DataFrame:
    """Give each page the verdict of the longest listed entry that fits its URL.

    ``rules`` has ``host``, ``path`` and ``verdict``; an entry fits its host
    and all subdomains if the URL's path starts with the entry's.  Of equally
    long entries the one with the longer host wins, and of repeated entries
    the smallest verdict.  Returns ``doc`` (the input row as a struct),
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``
    (``default`` if none fits).  A null URL or one without ``://`` has an
    empty host and path and gets the default.
    """
    listed = rules.filter("host is not null and path is not null").groupBy("host", "path").agg(
        F.min("verdict").alias("verdict")).withColumn("key", F.concat("host", "path"))
    size = listed.agg(F.count("*"), F.collect_set(F.length("path"))).first()
    blocks = max(1, math.ceil(size[0] / KEYS_PER_BLOCK))
    set_bits = bloom_blocks(listed, blocks)

    host, path = url_parts(F.col(f"doc.`{url_column}`"))
    judged = pack(pages).select("doc", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(
        ".", F.slice(labels, i, F.size(labels))))
    prefixes = F.transform(F.array(*[F.lit(n) for n in sorted(size[1])]), lambda n: F.struct(
        n.alias("length"), F.substring("path", F.lit(1), n).alias("path")))
    prefixes = F.filter(prefixes, lambda x: F.length(x["path"]) == x["length"])
    keys = F.flatten(F.transform(parents, lambda h: F.transform(prefixes, lambda p: F.struct(
        h.alias("host"), p["path"].alias("path")))))

    def may_be_listed(key: Column, words: str, start: Column) -> Column:
        tests = [F.get(words, (start + word).cast("int")).bitwiseAND(bit(key, word)) != 0
                 for word in range(WORDS)]
        return tests[0] & tests[1] & tests[2] & tests[3]

    def key_of(candidate: Column) -> Column:
        return F.concat(candidate["host"], candidate["path"])

    distinct = judged.filter("host <> ''").select("host", "path").distinct()
    if blocks <= SENT_BLOCKS:
        passing = F.filter(keys, lambda x: may_be_listed(key_of(x), "bits", block_of(key_of(x), blocks) * WORDS))
        hits = distinct.crossJoin(F.broadcast(in_one_row(set_bits, blocks))).select(
            "host", "path", F.explode(passing).alias("hit"))
    else:
        candidates = distinct.select("host", "path", F.explode(keys).alias("hit")).withColumns({
            "block": block_of(key_of(F.col("hit")), blocks), "copy": F.pmod(F.xxhash64("host", "path"), F.lit(COPIES))})
        copies = set_bits.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(COPIES - 1).cast("bigint"))))
        hits = candidates.join(copies, ["block", "copy"]).filter(
            may_be_listed(key_of(F.col("hit")), "words", F.lit(0))).select("host", "path", "hit")
    exact = hits.join(listed.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "key", "verdict"),
        (F.col("hit.host") == F.col("rule_host")) & (F.col("hit.path") == F.col("rule_path")))
    longest = exact.groupBy("host", "path").agg(F.max_by(
        F.struct(F.col("key").alias("rule"), "verdict"),
        F.struct(F.length("key"), F.length("rule_host"))).alias("best"))
    return judged.join(longest, ["host", "path"], "left").select(
        "doc", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
