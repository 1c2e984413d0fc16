"""Rearrange documents for fill-in-the-middle training, by a secondary sort of their pieces.

A document is cut into units, and the units into prefix, middle and suffix.  Its
text leaves the cutting task as pieces of bounded numbers of units, keyed by the
document and their place in the rearranged text.  One shuffle brings the pieces of
a document together, sorted by place, so later steps read every text as a stream and
hold one piece at a time.  Sorting the same pieces by where they came from gives
the original back, without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the middle and the suffix of a rearranged text.
PREFIX, MIDDLE, SUFFIX = MARKS = (b"<P>", b"<M>", b"<S>")
#: Percentage of texts that stay as they are, and of the others that start with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Units of a piece.
CHUNK = 50_000

DOCUMENT = ["doc_id", "text_hash", "row"]
FACTS = "n bigint, form string, prefix_chars bigint, middle_chars bigint"
PIECES = f"doc_id bigint, text_hash bigint, row bigint, place bigint, pieces bigint, {FACTS}, piece binary"
DIGESTS = f"doc_id bigint, {FACTS}, output_sha256 string, restored_sha256 string"


def units(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where units start in UTF-8 text, and which bytes start a code point; a unit is a run of A-Z letters or one sign."""
    data = np.frombuffer(text, np.uint8)
    letter = (data | 32) - np.uint8(ord("a")) < 26
    starts_sign = data & 0xC0 != 0x80
    joined = letter.copy()
    joined[1:] &= letter[:-1]
    joined[:1] = False
    return np.flatnonzero(starts_sign & ~joined), starts_sign


def arranged(doc_id: int | None, text: bytes, seed: int) -> tuple[tuple, list[bytes]]:
    """Number of units, form, code points of prefix and middle, and the pieces of the rearranged text in order."""
    starts, starts_sign = units(text)
    n = len(starts)
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, keep, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    bounds = np.append(starts, len(text))

    def pieces(start: int, stop: int) -> list[bytes]:
        cuts = [*bounds[start:stop:CHUNK].tolist(), int(bounds[stop])]
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    if not text or keep % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in MARKS):
        return (n, "plain", None, None), pieces(0, n) or [b""]
    start, stop = sorted((first % (n + 1), second % (n + 1)))
    prefix, suffix = [PREFIX, *pieces(0, start)], [SUFFIX, *pieces(stop, n)]
    suffix_first = order % 100 < SUFFIX_FIRST_PERCENT
    chars = [int(np.count_nonzero(starts_sign[bounds[a]:bounds[b]])) for a, b in ((0, start), (start, stop))]
    return ((n, "spm" if suffix_first else "psm", *chars),
            [*(suffix + prefix if suffix_first else prefix + suffix), MIDDLE, *pieces(start, stop)])


def rearrange(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The rearranged texts as pieces: all of a document in one partition, in the order of the text.

    Units are runs of A-Z letters in either case and single other code points.
    ``n`` is their number.  The ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``: a tenth of the texts, empty and
    null ones, and texts that already hold a mark stay as they are.  The seed and
    ``doc_id`` decide the form and the cuts.  ``place`` counts the ``pieces`` of a
    text from 0.  Rows that share a ``doc_id``, or have none, are documents of their
    own; other columns play no part.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, places, totals, facts, every = [], [], [], [], []
            for owner, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(3))):
                fact, pieces = arranged(doc_id, text.as_py() or b"", seed)
                owners += [owner] * len(pieces)
                places += range(len(pieces))
                totals += [len(pieces)] * len(pieces)
                facts += [fact] * len(pieces)
                every += pieces
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i).take(pa.array(owners, pa.int64())) for i in range(3)],
                 pa.array(places, pa.int64()), pa.array(totals, pa.int64()),
                 *[pa.array([fact[i] for fact in facts], pa.string() if i == 1 else pa.int64()) for i in range(4)],
                 pa.array(every, pa.binary())],
                names=[*DOCUMENT, "place", "pieces", "n", "form", "prefix_chars", "middle_chars", "piece"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        F.monotonically_increasing_id().alias("row"), F.col("text").cast("binary").alias("text"))
    return (texts.mapInArrow(cut, PIECES).repartition("doc_id", "text_hash")
            .sortWithinPartitions(*DOCUMENT, "place"))


def whole_texts(pieces: DataFrame) -> DataFrame:
    """One row per document with its rearranged ``text``, from the pieces of ``rearrange``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[bytes] = []
        for batch in batches:
            last, texts = [], []
            for i, (total, piece) in enumerate(zip(batch.column("pieces").to_pylist(), batch.column("piece"))):
                parts.append(piece.as_py())
                if len(parts) == total:
                    last.append(i)
                    texts.append(b"".join(parts))
                    parts.clear()
            rows = batch.take(pa.array(last, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [rows.column(name) for name in ("doc_id", "n", "form", "prefix_chars", "middle_chars")]
                + [pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return pieces.mapInArrow(join, f"doc_id bigint, {FACTS}, text string")


def check_restoration(pieces: DataFrame) -> DataFrame:
    """SHA-256 digests of every rearranged text and of the original that is restored from it.

    The first pass reads the pieces of ``rearrange`` in order.  The marks tell
    which part of the original a piece belongs to, and a local sort by part and
    place restores the original for the second pass.
    """

    def place_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, part = sha256(), 0
        for batch in batches:
            parts, digests = [], []
            for place, total, form, piece in zip(*[
                    batch.column(name).to_pylist() for name in ("place", "pieces", "form", "piece")]):
                if place == 0:
                    digest, part = sha256(), 0
                digest.update(piece)
                is_mark = form != "plain" and piece in MARKS
                if is_mark:
                    part = MARKS.index(piece)
                parts.append(-1 if is_mark else part)
                digests.append(digest.hexdigest() if place == total - 1 else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(parts, pa.int32()), pa.array(digests, pa.string())],
                names=[*batch.schema.names, "part", "output_sha256"])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, seen, output = sha256(), 0, None
        for batch in batches:
            last, outputs, restored = [], [], []
            for i, (total, piece, part, output_digest) in enumerate(zip(*[
                    batch.column(name).to_pylist() for name in ("pieces", "piece", "part", "output_sha256")])):
                seen, output = seen + 1, output_digest or output
                if part >= 0:
                    digest.update(piece)
                if seen == total:
                    last.append(i)
                    outputs.append(output)
                    restored.append(digest.hexdigest())
                    digest, seen, output = sha256(), 0, None
            rows = batch.take(pa.array(last, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [rows.column(name) for name in ("doc_id", "n", "form", "prefix_chars", "middle_chars")]
                + [pa.array(outputs, pa.string()), pa.array(restored, pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"])

    placed = pieces.mapInArrow(place_back, f"{PIECES}, part int, output_sha256 string")
    return placed.sortWithinPartitions(*DOCUMENT, "part", "place").mapInArrow(restore, DIGESTS)
