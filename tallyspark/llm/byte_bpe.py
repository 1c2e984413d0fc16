"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Pre-tokens start as single bytes in a linked list.  Each adjacent pair that can
merge waits in the bucket of its merge rank.  Two levels of bitmaps mark the
buckets that hold something, so find-first-set gives the lowest rank in a few
steps, however long a pre-token is; entries whose pair has changed since are
skipped when they come up.  Many pre-tokens share one list and one queue: no
pair spans two of them, so their merges cannot disturb each other.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import pack, tidy

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before a visible character always starts a pre-token.
BOUNDARY = re.compile(r"(?= \S)")
#: Characters of text that are encoded together.
TOGETHER = 2_000_000
#: Rough bytes that each of a worker's two caches may hold, and what an entry takes besides its characters.
CACHED, ENTRY = 80_000_000, 200

ENCODED = "struct<ids: binary, n_tokens: bigint, decoded: binary>"


def lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class ByteBpe:
    """Encodes and decodes texts with the merge ranks of a ``.tiktoken`` file's content.

    The ids of pieces of text are remembered in two generations.  A full one
    becomes the older one and replaces the one before, so memory is bounded and
    frequent pieces stay.
    """

    def __init__(self, rank_lines: bytes):
        lines = [line.split() for line in rank_lines.splitlines() if line]
        self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = [ranks[bytes([x])] for x in range(256)]
        #: Rank of every two neighbours that make up a token.
        self.pairs = {
            (ranks[token[:i]], ranks[token[i:]]): rank for token, rank in ranks.items()
            for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.split = regex.compile(SPLIT).findall
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.cached = 0

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        group, size = [], 0
        for text in texts:
            group.append(BOUNDARY.split(text))
            size += len(text)
            if size >= TOGETHER:
                yield from self._encode_pieces(group)
                group, size = [], 0
        yield from self._encode_pieces(group)

    def _encode_pieces(self, texts: list[list[str]]) -> list[bytes]:
        if self.cached > CACHED:
            self.recent, self.older, self.cached = {}, self.recent, 0
        new = set().union(*texts).difference(self.recent)
        self.recent.update((piece, self.older[piece]) for piece in new if piece in self.older)
        missing = [piece for piece in new if piece not in self.older]
        self.recent.update(zip(missing, self.merge([[x.encode() for x in self.split(piece)] for piece in missing])))
        self.cached += sum(map(len, new)) + ENTRY * len(new)
        return [b"".join(map(self.recent.__getitem__, pieces)) for pieces in texts]

    def forget(self) -> None:
        """Free what is remembered of texts."""
        self.recent, self.older, self.cached = {}, {}, 0

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))

    def merge(self, pieces: list[list[bytes]]) -> Iterator[bytes]:
        """The ids of each list of pre-tokens: always merge the pair of the lowest rank, leftmost first."""
        pair_rank = self.pairs.get
        # None ends a pre-token; a place that was merged into an earlier one is None too.
        ids: list[int | None] = [None]
        ends = []
        for piece in pieces:
            for data in piece:
                rank = self.ranks.get(data)
                ids.extend(map(self.bytes.__getitem__, data) if rank is None else [rank])
                ids.append(None)
            ends.append(len(ids))
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = list(map(pair_rank, zip(ids, ids[1:])))
        buckets: defaultdict[int, list[int]] = defaultdict(list)
        for i, rank in enumerate(waiting):
            if rank is not None:
                buckets[rank].append(i)
        words: defaultdict[int, int] = defaultdict(int)
        top = 0
        for rank in buckets:
            words[rank >> 8] |= 1 << (rank & 255)
            top |= 1 << (rank >> 8)

        while top:
            word = lowest_bit(top)
            rank = word << 8 | lowest_bit(words[word])
            bucket = buckets[rank]
            bucket.sort(reverse=True)
            lowest = rank
            while bucket and lowest == rank:
                i = bucket.pop()
                if waiting[i] != rank:
                    continue
                j, left = after[i], before[i]
                right = after[j]
                ids[i], ids[j], waiting[i], waiting[j] = rank, None, None, None
                after[i], before[right] = right, i
                for place, other in ((left, ids[left]), (i, ids[right])):
                    if other is None:
                        continue
                    new = waiting[place] = pair_rank((rank, other) if place == i else (other, rank))
                    if new is None:
                        continue
                    if new in buckets:
                        buckets[new].append(place)
                    else:
                        buckets[new] = [place]
                        words[new >> 8] |= 1 << (new & 255)
                        top |= 1 << (new >> 8)
                    if new < lowest:
                        lowest = new
            if not bucket:
                del buckets[rank]
                words[word] ^= 1 << (rank & 255)
                if not words[word]:
                    top ^= 1 << word
        start = 0
        for end in ends:
            yield array("I", [x for x in ids[start:end] if x is not None]).tobytes()
            start = end


#: The rank tables that a worker read last; the next task of the worker finds them here.
_loaded: dict[int, ByteBpe] = {}


def loaded(rank_lines: bytes) -> ByteBpe:
    key = hash(rank_lines)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteBpe(rank_lines)
    return _loaded[key]


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every whole ``text`` and decode the ids again.

    ``rank_file`` is a ``.tiktoken`` rank file that the driver can read.
    Returns ``doc`` (the input row as a struct) and ``encoded``, a struct of
    ``ids`` (little-endian unsigned 32-bit integers), ``n_tokens`` and
    ``decoded`` (the bytes that the ids stand for).  A null or empty text has
    no tokens.  No text is read as a special token.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @arrow_udf(ENCODED)
    @tidy
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = loaded(ranks.value)
        try:
            for texts in batches:
                ids = list(bpe.encode(text.as_py() or "" for text in texts))
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(map(bpe.decode, ids), pa.binary())],
                    names=["ids", "n_tokens", "decoded"])
        finally:
            bpe.forget()

    return pack(docs).select("doc", encode(F.col("doc.text")).alias("encoded"))


def decode_ids(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Texts of stored ``ids`` (as ``encode_documents`` writes them), next to the input row ``doc``.

    Null ids give a null text; bytes that are no valid UTF-8 are replaced.
    """
    with open(rank_file, "rb") as file:
        ranks = tokens.sparkSession.sparkContext.broadcast(file.read())

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = loaded(ranks.value)
        return pa.array([None if x is None else bpe.decode(x).decode("utf-8", "replace")
                         for x in ids.to_pylist()], pa.string())

    return pack(tokens).select("doc", decode(F.col("doc.ids")).alias("text"))
