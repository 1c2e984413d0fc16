"""Remove byte strings of a given length that occur more than once, by a distributed merge sort of suffixes.

Sorting every suffix of a corpus would move it hundreds of times.  Each window
of ``LENGTH`` bytes has an anchor, the place in it where a hash is least, and
equal windows have equal anchors; so only suffixes that start at anchors are
sorted, and of those only the ones whose anchor text occurs again in different
surroundings.  Tasks sort their suffixes and exchange them as front-coded runs.
A loser tree merges the runs and never compares a prefix twice that it knows to
be common.  The common prefixes of neighbours, with hashes of the text before
the anchor, then tell for every window whether it occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import pack, stage

LENGTH = 200
#: Bytes that are hashed at every place to choose anchors.
GRAM = 48
#: Text that is hashed at once; longer texts are cut into overlapping pieces.
PIECE = 4_000_000
#: Suffixes in a usual merge; and the most that may share an anchor before they are split over
#: several merges, which keeps a merge under about 100 MB.
MERGE = 1024
SHARED = 20_000
ODD = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64((1 << 24) - 1)

SEGMENTS = "row bigint, anchor_hash bigint, content bigint, start int, windows int, anchor int"
SUFFIX = "anchor_hash bigint, content bigint, anchor int, windows int, parts int, before binary, suffix binary"
RUNS = """bucket bigint, anchor_hash array<bigint>, content array<bigint>, anchor array<int>,
    windows array<int>, before array<binary>, common array<int>, rest array<binary>"""
COVERED = "anchor_hash bigint, content bigint, least int, most int"
REMOVED = "struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every place, put together from ever longer pieces."""
    done, size, power, width, left = None, 0, data.astype(np.uint64) + np.uint64(1), 1, GRAM

    def joined(a: np.ndarray, size_a: int, b: np.ndarray, size_b: int) -> np.ndarray:
        n = len(data) - size_a - size_b + 1
        return a[:n] * np.uint64(pow(int(ODD), size_b, 1 << 64)) + b[size_a:size_a + n]

    while left:
        if left & 1:
            done = power if done is None else joined(done, size, power, width)
            size += width
        left >>= 1
        if left:
            power, width = joined(power, width, power, width), 2 * width
    return mixed(done)


def segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, anchor and its hash."""
    hashes = rolling(np.frombuffer(data, np.uint8))
    least = keys = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
    width, step = LENGTH - GRAM + 1, 1
    while 2 * step <= width:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    n = len(keys) - width + 1
    anchors = (np.minimum(least[:n], least[width - step:width - step + n]) & PLACE).astype(np.int64)
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    return starts, np.diff(np.append(starts, n)), anchors[starts], hashes[anchors[starts]].view(np.int64)


def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of every text, each with a hash of all bytes that its windows cover."""
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            for base in range(0, max(1, len(text) - LENGTH + 1), PIECE):
                data = text[base:base + PIECE + LENGTH - 1]
                if len(data) < LENGTH:
                    continue
                starts, counts, anchors, hashes = segments(data)
                content = [xxhash.xxh3_64_intdigest(data[a:a + n + LENGTH - 1], seed=anchor - a) for a, n, anchor
                           in zip(starts.tolist(), counts.tolist(), anchors.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), row)), pa.array(hashes),
                     pa.array(np.array(content, np.uint64).view(np.int64)), pa.array((starts + base).astype(np.int32)),
                     pa.array(counts.astype(np.int32)), pa.array((anchors - starts).astype(np.int32))],
                    names=["row", "anchor_hash", "content", "start", "windows", "anchor"])


def cut_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text before and from the anchor for the wanted segments of every text."""
    for batch in batches:
        for text, wanted in zip(batch.column(0), batch.column(1)):
            text, wanted = text.as_py(), wanted.as_py()
            middles = [x["start"] + x["anchor"] for x in wanted]
            before = [text[x["start"]:at] for x, at in zip(wanted, middles)]
            suffix = [text[at:x["start"] + x["windows"] + LENGTH - 1] for x, at in zip(wanted, middles)]
            kinds = {"anchor_hash": pa.int64(), "content": pa.int64(), "anchor": pa.int32(),
                     "windows": pa.int32(), "parts": pa.int32()}
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[name] for x in wanted], kind) for name, kind in kinds.items()]
                + [pa.array(before, pa.binary()), pa.array(suffix, pa.binary())],
                names=[*kinds, "before", "suffix"])


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    n = min(len(a), len(b))
    while known + 16 <= n and a[known:known + 16] == b[known:known + 16]:
        known += 16
    while known < n and a[known] == b[known]:
        known += 1
    return known


def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted, front-coded run for each merge and input batch."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            row["key"] = row["anchor_hash"].to_bytes(8, "big", signed=True) + row["suffix"]
        rows.sort(key=lambda x: (x["bucket"], x["key"]))
        runs = []
        for bucket, run in groupby(rows, key=lambda x: x["bucket"]):
            run, last = list(run), b""
            coded = {"bucket": bucket, "common": [], "rest": []} | {
                name: [x[name] for x in run] for name in ("anchor_hash", "content", "anchor", "windows", "before")}
            for row in run:
                coded["common"].append(common_prefix(last, row["key"], 0))
                last = row["key"]
                coded["rest"].append(last[coded["common"][-1]:])
            runs.append(coded)
        if runs:
            longs, ints, texts = (pa.list_(x) for x in (pa.int64(), pa.int32(), pa.binary()))
            yield pa.RecordBatch.from_pylist(runs, pa.schema([
                ("bucket", pa.int64()), ("anchor_hash", longs), ("content", longs), ("anchor", ints),
                ("windows", ints), ("before", texts), ("common", ints), ("rest", texts)]))


def merge(runs: list[dict]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded runs with a loser tree: run, place in it, and common prefix with the one before.

    Every waiting suffix knows its common prefix with the last one that left.
    The longer one comes first; only if both are equally long, the bytes after
    it are compared, and the loser keeps what that comparison found.
    """
    width = len(runs)
    heads, places = [run["rest"][0] for run in runs], [0] * width
    known: list[int] = [0] * width

    def beats(a: int, b: int) -> bool:
        """Whether run ``a`` comes first; the loser's common prefix is then with the winner."""
        if heads[a] is None or heads[b] is None:
            return heads[b] is None
        if known[a] != known[b]:
            return known[a] > known[b]
        n = common_prefix(heads[a], heads[b], known[a])
        first = heads[a][n:n + 1] < heads[b][n:n + 1] or heads[a][n:n + 1] == heads[b][n:n + 1] and a < b
        known[b if first else a] = n
        return first

    losers = [0] * width

    def build(node: int) -> int:
        if node >= width:
            return node - width
        a, b = build(2 * node), build(2 * node + 1)
        winner, losers[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner = build(1) if width > 1 else 0
    while heads[winner] is not None:
        yield winner, places[winner], known[winner]
        places[winner] = at = places[winner] + 1
        run = runs[winner]
        if at < len(run["rest"]):
            known[winner] = run["common"][at]
            heads[winner] = heads[winner][:known[winner]] + run["rest"][at]
        else:
            heads[winner] = None
        node = (winner + width) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def padded(texts: list[bytes], width: int, right: bool) -> np.ndarray:
    """Texts as rows of bytes, filled with zeros at the right or left; bytes count from 1."""
    table = np.zeros((len(texts), width), np.uint64)
    for row, text in zip(table, texts):
        values = np.frombuffer(text, np.uint8)[:width] if right else np.frombuffer(text, np.uint8)[-width:]
        if len(values):
            row[slice(len(values)) if right else slice(-len(values), None)] = values
            row[slice(len(values)) if right else slice(-len(values), None)] += np.uint64(1)
    return table


def hashes_before(before: list[bytes]) -> np.ndarray:
    """Column ``n`` has the hash of the last ``n`` bytes before each anchor."""
    table = padded(before, LENGTH, right=False)[:, ::-1]
    powers = np.cumprod(np.full(LENGTH, ODD))
    return mixed(np.concatenate([np.zeros((len(before), 1), np.uint64), np.cumsum(table * powers, 1)], 1))


def repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each bucket and find the windows that occur in several segments."""

    def solved(runs: list[dict]) -> pa.RecordBatch:
        order = list(merge(runs))
        column = {name: [runs[run][name][at] for run, at, _ in order]
                  for name in ("anchor_hash", "content", "anchor", "windows", "before")}
        shared = np.array([common for _, _, common in order]) - 8
        anchor, windows = np.array(column["anchor"]), np.array(column["windows"])
        before = hashes_before(column["before"])
        least, most = np.full(len(order), LENGTH), np.full(len(order), -1)
        for offset in range(int((anchor - windows).min()) + 1, int(anchor.max()) + 1):
            own = np.flatnonzero((offset <= anchor) & (offset > anchor - windows))
            same_after = np.cumsum(shared < LENGTH - offset)[own].astype(np.uint64)
            keys = mixed(before[own, offset] + same_after * ODD)
            _, places, counts = np.unique(keys, return_inverse=True, return_counts=True)
            again = own[counts[places] > 1]
            least[again] = np.minimum(least[again], offset)
            most[again] = offset
        found = np.flatnonzero(most >= 0)
        return pa.RecordBatch.from_arrays(
            [pa.array([column[name][i] for i in found], pa.int64()) for name in ("anchor_hash", "content")]
            + [pa.array(x[found].astype(np.int32)) for x in (least, most)],
            names=["anchor_hash", "content", "least", "most"])

    runs: list[dict] = []
    for batch in batches:
        for run in batch.to_pylist():
            if runs and runs[0]["bucket"] != run["bucket"]:
                yield solved(runs)
                runs = []
            runs.append(run)
    if runs:
        yield solved(runs)


def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of a segment with its offset from the anchor and a 64-bit hash."""
    for batch in batches:
        for row in batch.to_pylist():
            offsets = np.arange(row["anchor"] - row["windows"] + 1, row["anchor"] + 1)
            after = np.cumsum(padded([row["suffix"]], LENGTH, right=True)[0] * np.cumprod(np.full(LENGTH, ODD)))
            hashes = mixed(hashes_before([row["before"]])[0][offsets] * ODD + after[LENGTH - offsets - 1])
            n = len(offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, row["anchor_hash"])), pa.array(np.full(n, row["content"])),
                 pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64))],
                names=["anchor_hash", "content", "offset", "hash"])


def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What stays of each text without its spans, and how much went."""
    rows = []
    for text, cuts in zip(texts, spans):
        text, kept, end, gone, runs = text.as_py() or b"", [], 0, 0, 0
        for cut in sorted((x["start"], x["stop"]) for x in cuts.as_py() or ()):
            if cut[0] > end or not runs:
                kept.append(text[end:cut[0]])
                runs += 1
                end = cut[0]
            gone += max(0, cut[1] - end)
            end = max(end, cut[1])
        rows.append({"kept": b"".join([*kept, text[end:]]), "n_bytes": len(text), "n_removed": gone, "n_spans": runs})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                     ("n_spans", pa.int64())]))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of ``LENGTH`` bytes which also starts anywhere else.

    Texts are taken as UTF-8 bytes, and strings do not cross texts.  Both
    copies go, also within one text.  Returns ``doc`` (the input row as a
    struct) and ``removal``: ``kept`` (bytes; a cut may split a character),
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of separate pieces
    removed.  A null text counts as empty; texts under ``LENGTH`` bytes stay.
    """
    packed = pack(docs).withColumn("row", F.xxhash64("doc.doc_id", "doc.text"))
    texts = packed.select("row", F.col("doc.text").cast("binary").alias("text")).filter(
        F.octet_length("text") >= LENGTH)
    found = stage(texts.mapInArrow(find_segments, SEGMENTS), "segments")
    same = ["anchor_hash", "content"]

    anchors = stage(found.groupBy("anchor_hash").count().filter("count > 1").select("anchor_hash"), "repeated-anchors")
    again = stage(found.join(anchors, "anchor_hash"), "repeated-segments")
    contents = again.groupBy(*same).agg(F.count("*").alias("copies"), F.min(
        F.struct("row", "start", "windows", "anchor")).alias("sample"))
    contents = stage(contents, "segment-contents")
    several = stage(contents.groupBy("anchor_hash").agg(F.count("*").alias("n")).filter("n > 1"), "shared-anchors")
    wanted = contents.join(several, "anchor_hash").select(
        "sample.row", F.struct(*same, "sample.start", "sample.windows", "sample.anchor",
                               F.ceil(F.col("n") / SHARED).cast("int").alias("parts")).alias("wanted"))
    wanted = wanted.groupBy("row").agg(F.collect_list("wanted").alias("wanted"))
    suffixes = stage(texts.dropDuplicates(["row"]).join(wanted, "row").select("text", "wanted").mapInArrow(
        cut_suffixes, SUFFIX), "suffixes")

    buckets = suffixes.count() // MERGE + 1
    part = F.pmod("content", F.col("parts"))
    runs = suffixes.withColumn("bucket", F.pmod(F.xxhash64("anchor_hash", part), F.lit(buckets))).mapInArrow(
        sort_runs, RUNS)
    merged = runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(repeated_windows, COVERED)

    windows = suffixes.filter("parts > 1").mapInArrow(
        hash_windows, "anchor_hash bigint, content bigint, offset int, hash bigint")
    key = ["anchor_hash", "hash", "offset"]
    twice = stage(windows.groupBy(*key).count().filter("count > 1").drop("count"), "repeated-windows")
    across = windows.join(twice, key).groupBy(*same).agg(F.min("offset").alias("least"), F.max("offset").alias("most"))

    copied = contents.filter("copies > 1").select(
        *same, (F.col("sample.anchor") - F.col("sample.windows") + 1).alias("least"), F.col("sample.anchor").alias("most"))
    covered = stage(merged.union(across).union(copied).groupBy(*same).agg(
        F.min("least").alias("least"), F.max("most").alias("most")), "covered")
    middle = F.col("start") + F.col("anchor")
    spans = again.join(covered, same).select("row", F.struct(
        (middle - F.col("most")).alias("start"), (middle - F.col("least") + LENGTH).alias("stop")).alias("span"))
    spans = spans.groupBy("row").agg(F.collect_list("span").alias("spans")).withColumnRenamed("row", "cut_row")
    return packed.join(spans, F.col("row") == F.col("cut_row"), "left").select(
        "doc", arrow_udf(remove, REMOVED)(F.col("doc.text").cast("binary"), F.col("spans")).alias("removal"))
