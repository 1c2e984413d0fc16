"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch holds its
``SKETCH`` smallest ones.  Inverted lists of retained values bring overlapping
sketches together; the share of common values in the sketch of the union
estimates the similarity and drops the clear misses.  What is left forms groups
of candidates, inside which the full shingle sets decide exactly.

Two sketches that share half of their values share one of the rarer half of each,
so only those have lists.  Documents that have no more than a common passage, a
licence or a footer, never meet: its values are the most frequent ones.

Documents with equal sets are one class from the start.  Long lists and large
groups are cut into blocks, and each pair of blocks is a piece of work of its
own, so no group has to fit into a task.  Members are first compared with a hub;
what that connects carries one label from then on, and only links between
different labels are reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import each_batch, stage, tidy
from tallyspark.llm.components import components

WORDS = 5
SIMILAR = 85
SKETCH = 32
#: Retained values are counted by this many buckets of their last bits, which tells the frequent ones well enough.
BUCKETS = 1 << 20
#: Estimated percentage from which a pair is verified; linked pairs fall below about once in a million.
ESTIMATE = 50
#: Lists up to this length are joined pair by pair; longer ones go block by block.
SHORT_LIST = 24
#: Sets of a block, and bytes of its sets unless that leaves fewer than the hubs of a group.
BLOCK = 512
BLOCK_BYTES = 16_000_000
#: Members of a group that are compared with all others first.
HUBS = 64

SETS = "doc_id bigint, n_shingles bigint, set_hi bigint, set_lo bigint, sketch array<bigint>"
LINKS = "a bigint, b bigint"


class WordHashes(dict):
    """64-bit hashes of words; remembers a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= 500_000:
            self.clear()
        self[word] = value
        return value


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.int64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ values[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((mixed ^ mixed >> np.uint64(32)).view(np.int64))


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Size, 128-bit digest and bottom-k sketch of every document's shingle set."""

    @tidy
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for text in batch.column(1):
                values = shingles(text.as_py() or b"", hashes)
                sizes.append(len(values))
                digests.append(np.frombuffer(xxhash.xxh3_128_digest(values.tobytes()), np.int64))
                sketches.append(values[:SKETCH])
            halves = np.array(digests, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 pa.array(sketches, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hi", "set_lo", "sketch"])

    return docs.mapInArrow(sketch, SETS)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, through the inverted lists of the values, some lists at a time."""
    every = [*left, *right]
    values = np.concatenate(every)
    owners = np.repeat(np.arange(len(every)), [len(x) for x in every])
    _, places, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[places] > 1
    places, owners = (np.cumsum(counts > 1) - 1)[places[shared]], owners[shared]
    order = np.argsort(places, kind="stable")
    places, owners = places[order], owners[order]
    total = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, int(places[-1]) + 1 if len(places) else 0, width):
        low, high = np.searchsorted(places, [start, start + width])
        table = np.zeros((len(every), width), np.float32)
        table[owners[low:high], places[low:high] - start] = 1
        total += table[:len(left)] @ table[len(left):].T
    return total


class Links:
    """Pairs of ids, kept as the fewest links that connect the same ids."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    def add(self, pairs: Iterator[tuple[int, int]]) -> None:
        for a, b in pairs:
            a, b = self.root(a), self.root(b)
            self.parent[max(a, b)] = min(a, b)

    def spanning(self) -> list[tuple[int, int]]:
        """Each id with the smallest id that it is connected with."""
        return [(x, self.root(x)) for x in list(self.parent) if self.root(x) != x]


def in_blocks(rows: DataFrame, key: str, block: Column) -> DataFrame:
    """Deal the sets of each key into blocks of ``block`` sets, so that every ``minor`` set meets all sets.

    Each pair of a block of the ``minors`` minor sets and a block of all ``size``
    sets gets its own copies.  With few minor sets that is about one copy of a
    row, however large the key is; larger keys get larger blocks, so it is never
    more than the square root of a key's rows.
    """
    block = F.greatest(block, F.sqrt("size"))
    rows = rows.withColumns({"is": F.ceil(F.col("minors") / block).cast("int"),
                             "js": F.ceil(F.col("size") / block).cast("int")})
    i, j = F.pmod(F.xxhash64("id", F.lit("minor")), "is").cast("int"), F.pmod(F.xxhash64("id"), "js").cast("int")

    def cells(of: str, cell: Callable[[Column], tuple[Column, Column, Column, Column]]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(of) - 1), lambda x: F.struct(*[
            value.alias(name) for name, value in zip(("i", "j", "left", "right"), cell(x))]))

    met = cells("is", lambda x: (x, j, F.col("minor") & (x == i), F.lit(True)))
    meets = F.filter(cells("js", lambda x: (i, x, F.lit(True), F.lit(False))), lambda cell: cell["j"] != j)
    every = F.when(F.col("minor"), F.concat(met, meets)).otherwise(met)
    return rows.select(F.col(key).alias("key"), "label", "set", F.explode(every).alias("cell")).select(
        "key", "cell.i", "cell.j", "cell.left", "cell.right", "label", "set")


def in_parts(members: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """The members of all keys that the components ``found`` leave in several parts, each with the label of its part.

    All but the largest part of a key are ``minor``.
    """
    members = members.join(found, F.col("id") == F.col("node"), "left").withColumn(
        "label", F.coalesce("component", "id")).drop("node", "component")
    members = stage(members, "labelled-members")
    parts = members.groupBy(key, "label").agg(F.count("*").alias("n"))
    keys = parts.groupBy(key).agg(F.max(F.struct("n", "label")).alias("major"), F.sum("n").alias("size"))
    keys = stage(keys.filter("major.n < size").select(
        key, "size", F.col("major.label").alias("major"), (F.col("size") - F.col("major.n")).alias("minors")), "parted")
    return members.join(keys, key).withColumn("minor", F.col("label") != F.col("major")).drop("major")


def compare_blocks(rows: DataFrame, linked: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Compare the left with the right sets in each pair of blocks; returns links that connect what ``linked`` accepts."""

    def compare(is_left: list[bool], is_right: list[bool], ids: list[int], sets: list[bytes]) -> Iterator[tuple[int, int]]:
        sets = [np.frombuffer(x, np.int64) for x in sets]
        left, right = np.flatnonzero(is_left), np.flatnonzero(is_right)
        sizes = np.array([len(x) for x in sets])
        common = overlaps([sets[x] for x in left], [sets[x] for x in right])
        a, b = np.nonzero(linked(common, sizes[left][:, None], sizes[right][None, :]))
        return ((ids[x], ids[y]) for x, y in zip(left[a].tolist(), right[b].tolist()))

    @tidy
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, group, rows = Links(), None, ([], [], [], [])

        def finish() -> None:
            if len(rows[0]) > 1:
                found.add(compare(*rows))
            for column in rows:
                column.clear()

        for batch in batches:
            keys = zip(*[batch.column(i).to_pylist() for i in range(3)])
            for key, *row in zip(keys, *[batch.column(i).to_pylist() for i in range(3, 7)]):
                if key != group:
                    finish()
                    group = key
                for column, value in zip(rows, row):
                    column.append(value)
        finish()
        pairs = found.spanning()
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in pairs], pa.int64()) for i in (0, 1)],
                                         names=["a", "b"])

    return (rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(links, LINKS))


def rarer_values(sketches: DataFrame) -> Column:
    """The retained values of each sketch without its most frequent ones.

    Enough stay that two sketches with ``ESTIMATE`` percent in common share one.
    """
    buckets = F.transform("sketch", lambda value: value.bitwiseAND(F.lit(BUCKETS - 1)))
    frequent = sketches.select(F.explode(buckets).alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > SHORT_LIST)
    frequent = frequent.toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[frequent["bucket"].to_numpy()] = frequent["n"].to_numpy()
    counts = sketches.sparkSession.sparkContext.broadcast(counts)

    @arrow_udf("array<bigint>")
    @each_batch
    def rarer(sketches: pa.Array) -> pa.Array:
        values, sizes = sketches.flatten().to_numpy(), sketches.value_lengths().to_numpy()
        order = np.lexsort((values, counts.value[values & BUCKETS - 1], np.repeat(np.arange(len(sizes)), sizes)))
        kept = sizes - -(-sizes * ESTIMATE // 100) + 1
        place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        offsets = np.append(0, np.cumsum(kept)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[order[place < np.repeat(kept, sizes)]]))

    return rarer("sketch")


def sketch_links(sketches: DataFrame) -> DataFrame:
    """Links that connect all (id, sketch) rows whose sketches overlap enough."""
    lists = sketches.select("id", rarer_values(sketches).alias("values")).select("id", F.explode("values").alias("value"))
    lengths = stage(lists.groupBy("value").agg(F.count("*").alias("length"), F.min("id").alias("hub"))
                    .filter("length > 1"), "list-lengths")
    lists = stage(lists.join(lengths, "value"), "inverted-lists")

    short = lists.filter(F.col("length") <= SHORT_LIST)
    pairs = short.select("value", F.col("id").alias("a")).join(
        short.select("value", F.col("id").alias("b")), "value").filter("a < b").select("a", "b")
    long = lists.filter(F.col("length") > SHORT_LIST)
    pairs = pairs.union(long.filter("id > hub").select("hub", "id")).distinct()
    pairs = pairs.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a").join(
        sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
    pairs = pairs.withColumn("both", F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH))
    common = F.size(F.array_intersect(F.array_intersect("both", "sketch_a"), "sketch_b"))
    found = components(pairs.filter(100 * common >= ESTIMATE * F.size("both")).select("a", "b"))

    def may_link(common: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return 100 * common >= ESTIMATE * np.minimum(SKETCH, left + right - common)

    @arrow_udf("binary")
    @each_batch
    def pack(sketches: pa.Array) -> pa.Array:
        return pa.array([x.values.to_numpy().tobytes() for x in sketches], pa.binary())

    long = in_parts(long.select("value", "id"), "value", found).join(sketches, "id").withColumn("set", pack("sketch"))
    return compare_blocks(in_blocks(long, "value", F.lit(BLOCK)), may_link).union(found)


def exact_links(docs: DataFrame, groups: DataFrame, similar: int) -> DataFrame:
    """Links between documents of a group whose full shingle sets are at least ``similar`` percent alike."""

    @tidy
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(text.as_py() or b"", hashes).tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sets, pa.binary())],
                                             names=["group", "id", "set"])

    def alike(common: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return 100 * common.astype(np.int64) >= similar * (left + right - common.astype(np.int64))

    # A merge join at every size: the plan that large inputs need is the one that small inputs test.
    members = docs.hint("merge").join(groups, F.col("doc_id") == F.col("id")).select("group", "id", "text")
    sets = stage(members.mapInArrow(full_sets, "group bigint, id bigint, set binary"), "full-sets")
    sizes = sets.groupBy("group").agg(F.count("*").alias("size"), F.avg(F.length("set")).alias("bytes"))
    block = F.greatest(F.lit(HUBS), F.least(F.lit(BLOCK), F.lit(BLOCK_BYTES) / F.col("bytes")))
    sizes = stage(sizes.withColumn("block", block), "group-sizes")
    # A few hubs of each group meet all members; the rest is only needed where that leaves parts.
    hubs = F.ceil(F.col("size") / HUBS)
    first = sets.join(sizes, "group").withColumns({
        "label": F.col("id"), "minor": F.pmod(F.xxhash64("id", F.lit("hub")), hubs) == 0, "minors": F.lit(1)})
    found = components(compare_blocks(in_blocks(first, "group", F.col("block")), alike))
    large = sets.join(sizes.filter(F.col("size") > HUBS).select("group", "block"), "group")
    rest = in_parts(large.select("group", "id", "block").distinct(), "group", found)
    return compare_blocks(in_blocks(rest.join(sets, ["group", "id"]), "group", F.col("block")), alike).union(found)


def near_duplicates(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least ``similar`` percent alike.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to, itself included) and kept (whether it
    is that one).  Words are separated by ASCII white space and compared with A-Z in lower
    case; a text of fewer than five words is one shingle.  Texts without words,
    empty or null, and rows without doc_id are linked with nothing and kept.
    Rows that share a doc_id are one document for the links.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = stage(sketch_documents(texts), "sketches")
    linkable = sketches.filter("doc_id is not null and n_shingles > 0")
    same = ["set_hi", "set_lo"]
    classes = stage(linkable.groupBy(*same).agg(F.min("doc_id").alias("id")), "equal-sets")
    copies = linkable.join(classes, same).filter("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))

    varied = linkable.filter(F.col("n_shingles") * (100 - similar) >= similar)
    heads = varied.join(classes, same).filter("doc_id = id").select("id", "sketch").dropDuplicates(["id"])
    heads = stage(heads, "class-sketches")
    groups = components(sketch_links(heads))
    groups = groups.select(F.col("node").alias("id"), F.col("component").alias("group"))
    groups = groups.union(groups.select("group", "group").distinct())
    near = exact_links(texts, groups, similar)

    found = stage(components(copies.union(near)), "components")
    result = sketches.join(found, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
