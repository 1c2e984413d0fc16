"""Byte-level BPE that guesses the tokens of many words at once and merges only where the guess fails.

The guess takes the longest token at every place, from left to right.  It is
the true encoding exactly if every two neighbours would also be the encoding of
their own text, which array operations check for all distinct pairs together:
they undo the merges of both neighbours, the latest first, and look for a merge
across the border that would have come earlier.  Words with a pair that fails
are merged rule by rule.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import pack

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a visible character always starts a word.
BOUNDARY = re.compile(r"(?= \S)")
#: Characters of text that are encoded together.
TOGETHER = 2_000_000
#: Rough bytes of remembered pieces of text, after which a task forgets them, and what each takes besides its characters.
CACHED, ENTRY = 60_000_000, 200
#: Failing words up to this many bytes are merged together, one rule of each at a time; longer ones keep a heap.
SHORT = 40
NEVER = np.iinfo(np.int64).max

ENCODED = "struct<ids: binary, n_tokens: bigint, decoded: string>"


def byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary: itself, or the next one from 256 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


class SpeculativeBpe:
    """Encodes and decodes texts by the content of a ``tokenizers`` JSON file with byte-level BPE."""

    def __init__(self, content: str):
        settings = json.loads(content)
        model, signs = settings["model"], byte_signs()
        vocab = model["vocab"]
        self.tokens = {i: bytes(map(signs.__getitem__, token)) for token, i in vocab.items()}
        self.special = {x["content"]: x["id"] for x in settings["added_tokens"]}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        self.width = max(self.tokens) + 1
        self.bytes = np.zeros(256, np.int64)
        for sign, byte in signs.items():
            self.bytes[byte] = vocab[sign]
        rules = [tuple(rule.split(" ")) if isinstance(rule, str) else tuple(rule) for rule in model["merges"]]
        left, right = (np.array([vocab[rule[i]] for rule in rules], np.int64) for i in (0, 1))
        made = np.array([vocab[a + b] for a, b in rules], np.int64)
        #: Rank and result of every merge rule.
        self.rules = {pair: (rank, new) for rank, (pair, new) in reversed(list(enumerate(zip(
            zip(left.tolist(), right.tolist()), made.tolist()))))}
        keys, first = np.unique(left * self.width + right, return_index=True)
        self.pairs, self.pair_ranks = np.append(keys, NEVER), np.append(first, NEVER)
        self.pair_made = np.append(made[first], 0)
        #: The rule that makes a token, -1 for none, and the two parts that it joins.
        self.rank = np.full(self.width, -1)
        made, first = np.unique(made, return_index=True)
        self.rank[made] = first
        self.parts = np.zeros((2, self.width), np.int64)
        self.parts[:, made] = left[first], right[first]
        stands = self.compatible(*self.parts[:, made], self.rank[made])
        self._build_trie([*self.bytes.tolist(), *made[stands].tolist()])

    def _build_trie(self, tokens: list[int]) -> None:
        children: dict[int, int] = {}
        ends = {}
        for token in tokens:
            node = 0
            for byte in self.tokens[token]:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            ends[node] = token
        order = sorted(children)
        self.edges = np.array([*order, NEVER])
        self.nodes = np.array([*map(children.get, order), 0])
        self.node_tokens = np.full(len(children) + 1, -1)
        self.node_tokens[list(ends)] = list(ends.values())

    def rules_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the rule for each pair of symbols; the rank is ``NEVER`` if there is none."""
        key = left * self.width + right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], NEVER), self.pair_made[at]

    def compatible(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge joins each pair of neighbours across their border, among the rules under ``before``."""
        stands, open_ = np.ones(len(left), bool), np.arange(len(left))
        # Ranks at which the symbols at the border are merged into their own side.
        until_left = until_right = np.full(len(left), before)
        while len(open_):
            rank, _ = self.rules_of(left, right)
            # Of equal merges the leftmost comes first.
            joined = (rank < until_left) & (rank <= until_right) & (rank < NEVER)
            stands[open_[joined]] = False
            left_rank, right_rank = self.rank[left], self.rank[right]
            undo_right = right_rank >= left_rank
            until_left, until_right = (np.where(undo_right, until_left, left_rank),
                                       np.where(undo_right, right_rank, until_right))
            left, right = (np.where(undo_right, left, self.parts[1, left]),
                           np.where(undo_right, self.parts[0, right], right))
            go_on = ~joined & (np.maximum(left_rank, right_rank) >= 0)
            open_, left, right, until_left, until_right = (
                x[go_on] for x in (open_, left, right, until_left, until_right))
        return stands

    def longest(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token that starts at every place and its length; ``ends`` says where the place's word ends."""
        token, length = self.bytes[data], np.ones(len(data), np.int64)
        place, node, depth = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while len(place):
            key = node << 8 | data[place + depth]
            at = np.searchsorted(self.edges, key)
            known = self.edges[at] == key
            place, node, depth = place[known], self.nodes[at[known]], depth + 1
            found = self.node_tokens[node]
            whole = found >= 0
            token[place[whole]], length[place[whole]] = found[whole], depth
            inside = place + depth < ends[place]
            place, node = place[inside], node[inside]
        return token, length

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of every word as little-endian unsigned 32-bit integers; no word is empty."""
        if not words:
            return []
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.cumsum(sizes)
        starts, ends = stops - sizes, np.repeat(stops, sizes)
        token, length = self.longest(data, ends)
        taken, at = np.zeros(len(data), bool), starts
        while len(at):
            taken[at] = True
            after = at + length[at]
            at = after[after < ends[at]]
        tokens, counts = token[taken], np.add.reduceat(taken, starts, dtype=np.int64)
        stops = np.cumsum(counts)
        owner = np.repeat(np.arange(len(words)), counts)

        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[inner] * self.width + tokens[inner + 1], return_inverse=True)
        failed = np.unique(owner[inner[~self.compatible(pairs // self.width, pairs % self.width)[which]]])
        ids, bounds = tokens.astype("<u4").tobytes(), [0, *(4 * stops).tolist()]
        encoded = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        short = failed[sizes[failed] <= SHORT]
        for word, merged in zip(short.tolist(), self.merge_together([words[i] for i in short])):
            encoded[word] = merged
        for word in failed[sizes[failed] > SHORT].tolist():
            encoded[word] = array("I", self.merge(self.bytes[list(words[word])].tolist())).tobytes()
        return encoded

    def merge_together(self, words: list[bytes]) -> list[bytes]:
        """Apply the merge rules to many short words; each round merges the first pair of the lowest rank in every word."""
        symbols = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
        finished = [(symbols[:0], owner[:0])]
        while len(symbols):
            border = owner[1:] != owner[:-1]
            rank, made = self.rules_of(symbols, np.append(symbols[1:], 0))
            rank[np.append(border, True)] = NEVER
            starts = np.flatnonzero(np.append(True, border))
            least = np.minimum.reduceat(rank, starts)
            least = np.repeat(least, np.diff(np.append(starts, len(owner))))
            best = np.flatnonzero((rank == least) & (rank < NEVER))
            best = best[np.diff(owner[best], prepend=-1) > 0]
            symbols[best] = made[best]
            finished.append((symbols[least == NEVER], owner[least == NEVER]))
            stay = least < NEVER
            stay[best + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        symbols, owner = map(np.concatenate, zip(*finished))
        ids = symbols[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        stops = [0, *(4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()]
        return [ids[a:b] for a, b in zip(stops, stops[1:])]

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merge rules to the symbols of one word: always the lowest rank, leftmost first."""
        rule, none = self.rules.get, (NEVER, 0)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(*rule(pair, none), i, *pair) for i, pair in enumerate(zip(ids, ids[1:]))]
        heapify(heap)
        while heap and heap[0][0] < NEVER:
            _, new, i, a, b = heappop(heap)
            j = after[i]
            if ids[i] != a or j == len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                heappush(heap, (*rule((new, ids[after[i]]), none), i, new, ids[after[i]]))
            if before[i] >= 0:
                heappush(heap, (*rule((ids[before[i]], new), none), before[i], ids[before[i]], new))
        return [x for x in ids if x >= 0]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        known: dict[str, bytes] = {text: array("I", [i]).tobytes() for text, i in self.special.items()}
        group, size, cached = [], 0, 0
        for text in texts:
            parts = self.at_special.split(text) if self.at_special else [text]
            group.append([piece for i, part in enumerate(parts)
                          for piece in ([part] if i % 2 else BOUNDARY.split(part))])
            size += len(text)
            if size >= TOGETHER:
                yield from self._encode_pieces(group, known)
                group, size = [], 0
                if sum(map(len, known)) + ENTRY * len(known) > CACHED:
                    known = {text: known[text] for text in self.special}
        yield from self._encode_pieces(group, known)

    def _encode_pieces(self, texts: list[list[str]], known: dict[str, bytes]) -> Iterator[bytes]:
        new = list(set().union(*texts).difference(known))
        split = list(map(WORDS.findall, new))
        words = list(set().union(*split))
        ids = dict(zip(words, self.encode_words([word.encode() for word in words])))
        known.update((piece, b"".join(map(ids.__getitem__, parts))) for piece, parts in zip(new, split))
        for pieces in texts:
            yield b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The text that the ids stand for; bytes that are no valid UTF-8 are replaced."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole ``text`` and decode the ids again.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library with a
    byte-level BPE model, which the driver can read.  Returns ``doc`` (the input
    row as a struct) and ``encoded``, a struct of ``ids`` (little-endian unsigned
    32-bit integers), ``n_tokens`` and ``decoded``.  A null or empty text has no
    tokens.  The file's added tokens count wherever a text spells them out.
    What a task remembers of its texts is bounded and goes when the task ends.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    @arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = SpeculativeBpe(content.value)
        for texts in batches:
            ids = list(bpe.encode(text.as_py() or "" for text in texts))
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(map(bpe.decode, ids), pa.string())],
                names=["ids", "n_tokens", "decoded"])

    return pack(docs).select("doc", encode(F.col("doc.text")).alias("encoded"))
