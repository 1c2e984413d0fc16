"""Drop lines that many documents repeat, with levelled sorted runs of line hashes.

The line index is a set of runs: Parquet tables of 128-bit line hashes, each
sorted by hash, with the number of documents and the largest document id that
hold the line.  Documents come in batches, the largest ids first.  A new batch
anti-joins the lines that the runs already know to be repeated and adds its
remaining lines as a run of its own; when a level holds ``FANOUT`` runs, they
are merged into one run of the next level.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import pack, stage, tidy
from tallyspark.session import new_work_dir

SPACES = b" \t\n\x0b\x0c\r"
FANOUT = 4
BATCHES = 6
MIN_CHARS = 20
MIN_DOCS = 3
KEY = ["hi", "lo"]

REWRITTEN = "struct<text: string, n_lines: bigint, n_dropped: bigint>"


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct line key: id, text hash, 128-bit key hash, line numbers.

    A key is the line without white space at its ends and with A-Z in lower
    case; keys under ``min_chars`` characters are left out.
    """

    @tidy
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, digests, places = [], [], []
            for row, text in enumerate(batch.column(2)):
                lines: dict[bytes, list[int]] = {}
                for place, line in enumerate((text.as_py() or b"").split(b"\n")):
                    key = line.strip(SPACES).lower()
                    if len(key) < min_chars:
                        continue
                    if len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
                        continue
                    lines.setdefault(xxhash.xxh3_128_digest(key), []).append(place)
                owners += [row] * len(lines)
                digests += lines.keys()
                places += lines.values()
            halves = pa.py_buffer(b"".join(digests))
            halves = pa.Array.from_buffers(pa.int64(), 2 * len(digests), [None, halves])
            every_other = pa.array(range(0, 2 * len(digests), 2), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())),
                 batch.column(1).take(pa.array(owners, pa.int64())),
                 halves.take(every_other), halves[1:].take(every_other) if digests else halves,
                 pa.array(places, pa.list_(pa.int32()))],
                names=["doc_id", "text_hash", "hi", "lo", "places"])

    return docs.mapInArrow(
        keys, "doc_id bigint, text_hash bigint, hi bigint, lo bigint, places array<int>")


class LineRuns:
    """Levelled sorted runs of line hashes below the shared checkpoint folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[list[str]] = [[]]

    def repeated(self, min_docs: int) -> DataFrame | None:
        """Keys that a single run already shows in ``min_docs`` documents; the filter reaches the files."""
        paths = [path for level in self.levels for path in level]
        return self.spark.read.parquet(*paths).filter(F.col("docs") >= min_docs) if paths else None

    def merged(self, paths: list[str] | None = None) -> DataFrame:
        """Several runs as one: counts add up, the largest id stays."""
        paths = paths or [path for level in self.levels for path in level]
        return (self.spark.read.parquet(*paths).groupBy(*KEY)
                .agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper")))

    def add(self, keys: DataFrame, level: int = 0) -> None:
        """Write a sorted run; a full level is compacted into the next one."""
        path = new_work_dir(self.spark, f"line-run-{level}")
        keys.sortWithinPartitions(*KEY).write.parquet(path)
        self.levels[level].append(path)
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.add(self.merged(full), level + 1)


def without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The texts without the lines at the places, with their numbers of lines before and dropped."""
    kept, counts, drops = [], [], []
    for text, places_ in zip(texts, places):
        text, gone = text.as_py(), set(places_.as_py() or ())
        lines = (text or "").split("\n")
        counts.append(len(lines))
        drops.append(len(gone))
        kept.append("\n".join([x for i, x in enumerate(lines) if i not in gone]) if gone else text)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(drops, pa.int64())],
        names=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                        batches: int = BATCHES) -> DataFrame:
    """Drop each line found in ``min_docs`` documents or more, except in the largest ``doc_id``.

    Returns ``doc`` (the input row as a struct) and ``lines``, a struct of the
    remaining ``text``, ``n_lines`` before and ``n_dropped``.

    Every row counts as a document; rows that share the largest id all keep
    the line.  A null or empty text is one empty line and stays as it is.  A
    row without ``doc_id`` takes no part and keeps its text.
    """
    spark = docs.sparkSession
    packed = pack(docs).withColumn("text_hash", F.xxhash64("doc.text"))
    texts = packed.filter("doc.doc_id is not null and doc.text is not null").select(
        F.col("doc.doc_id").cast("bigint").alias("doc_id"), "text_hash",
        F.col("doc.text").cast("binary").alias("text"))
    lines = stage(line_keys(texts, min_chars), "line-keys")

    low, high = lines.agg(F.min("doc_id"), F.max("doc_id")).first()
    runs = LineRuns(spark)
    if low is not None:
        step = (high - low) // batches + 1
        for top in range(high, low - 1, -step):
            batch = lines.filter(F.col("doc_id").between(top - step + 1, top))
            new = batch.groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
            known = runs.repeated(min_docs)
            runs.add(new.join(known, KEY, "left_anti") if known is not None else new)
        repeated = stage(runs.merged().filter(F.col("docs") >= min_docs), "repeated-lines")
        lines = lines.join(repeated, KEY).filter(F.col("doc_id") < F.col("keeper"))
    dropped = (lines.groupBy("doc_id", "text_hash")
               .agg(F.flatten(F.collect_list("places")).alias("places")))

    @arrow_udf(REWRITTEN)
    @tidy
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            yield without_lines(texts, places)

    dropped = dropped.withColumnsRenamed({"doc_id": "dropped_id", "text_hash": "dropped_hash"})
    same = (F.col("doc.doc_id") == F.col("dropped_id")) & (F.col("text_hash") == F.col("dropped_hash"))
    return (packed.join(dropped, same, "left")
            .select("doc", without(F.col("doc.text"), F.col("places")).alias("lines")))
