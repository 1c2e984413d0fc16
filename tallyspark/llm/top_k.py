"""Exact top-k search by inner product: columnar branch and bound over blocks of vectors.

Vectors are packed into blocks that store one dimension after another.  For a
query, scores add up over a few dimensions at a time.  What the remaining
dimensions can still add is at most the product of both remaining lengths
(Cauchy-Schwarz), so a candidate whose best case stays under the k-th best
worst case leaves the block; the survivors are compacted and go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import stage

#: Rows in a block of candidates and in a block of queries; dimensions added at a time.
CANDIDATES = 8192
QUERIES = 512
DIMENSIONS = 16
SCALE = 256

BLOCK = "block bigint, n int, ids binary, columns binary"


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack (vec_id, vector) rows: ids, and whole-number components, dimension by dimension.

    Components are ``floor(SCALE * x)``.  Vectors with a non-finite component
    are left out; shorter vectors count as ending in zeros.
    """

    def packed(ids: list[int], vectors: list[np.ndarray]) -> tuple[int, bytes, bytes]:
        table = np.zeros((max(map(len, vectors)), len(ids)))
        for i, vector in enumerate(vectors):
            table[:len(vector), i] = vector
        return len(ids), np.array(ids, np.int64).tobytes(), table.tobytes()

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        vectors: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            n, id_bytes, columns = packed(ids, vectors)
            number = int(np.frombuffer(id_bytes, np.int64)[0])
            ids.clear()
            vectors.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([n], pa.int32()), pa.array([id_bytes], pa.binary()),
                 pa.array([columns], pa.binary())], names=["block", "n", "ids", "columns"])

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                vector = np.floor(SCALE * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
                if np.isfinite(vector).all():
                    ids.append(vec_id)
                    vectors.append(vector)
                if len(ids) == rows:
                    yield block()
        if ids:
            yield block()

    return vectors.mapInArrow(pack_rows, BLOCK)


def remaining(table: np.ndarray) -> np.ndarray:
    """Length of each column's part from every block of dimensions on; the last row is 0."""
    starts = range(0, len(table), DIMENSIONS)
    squares = [np.square(table[start:start + DIMENSIONS]).sum(0) for start in starts]
    tails = np.cumsum([np.zeros(table.shape[1]), *squares[::-1]], axis=0)[::-1]
    return np.sqrt(tails) * (1 + 1e-12)


def best(query: np.ndarray, tails: np.ndarray, table: np.ndarray, table_tails: np.ndarray,
         k: int, least: float, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns of ``table`` that may hold the k best products of at least ``least``, with their scores."""
    scores = np.zeros(len(alive))
    for step, start in enumerate(range(0, len(table), DIMENSIONS)):
        stop = start + DIMENSIONS
        part = table[start:stop] if len(alive) == table.shape[1] else table[start:stop, alive]
        scores = scores + query[start:stop] @ part
        slack = tails[step + 1] * table_tails[step + 1, alive]
        if len(alive) > k:
            least = max(least, np.partition(scores - slack, -k)[-k])
        stays = scores + slack >= least
        alive, scores = alive[stays], scores[stays]
    return alive, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each query row.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id.  A query's own id is no candidate for it.  An id that repeats, as a query
    or as a neighbour, counts once, with its best score.  Rows with a null id, a null
    vector or a null or non-finite component take no part.  With fewer than
    ``k`` candidates all are returned.
    """
    usable = vectors.filter(
        F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()
        & ~F.exists(vector_column, lambda x: x.isNull()))
    pick = [F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).alias("vector")]
    candidates = stage(blocks(usable.select(*pick), CANDIDATES), "candidate-blocks")
    queries = stage(blocks(usable.filter(is_query).select(*pick), QUERIES), "query-blocks")
    queries = queries.withColumnsRenamed({name: f"query_{name}" for name in queries.columns})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[x], np.int64) for x in ("ids", "query_ids"))
                table, query_table = (np.frombuffer(row[x]).reshape(-1, n) if n else None for x, n in (
                    ("columns", row["n"]), ("query_columns", row["query_n"])))
                height = max(len(table), len(query_table))
                table, query_table = (np.pad(x, ((0, height - len(x)), (0, 0))) for x in (table, query_table))
                tails, query_tails = remaining(table), remaining(query_table)
                # The k best ids are among so many best columns, however often an id repeats.
                most = k * int(np.unique(ids, return_counts=True)[1].max())
                for i, query_id in enumerate(query_ids.tolist()):
                    old_ids, old = found.get(query_id, (ids[:0], np.zeros(0)))
                    least = old[-1] if len(old) == k else -np.inf
                    alive, scores = best(query_table[:, i], query_tails[:, i], table, tails, most, least,
                                         np.flatnonzero(ids != query_id))
                    if len(alive):
                        new_ids, scores = np.append(old_ids, ids[alive]), np.append(old, scores)
                        order = np.lexsort((new_ids, -scores))
                        _, first = np.unique(new_ids[order], return_index=True)
                        order = order[np.sort(first)[:k]]
                        found[query_id] = new_ids[order], scores[order]
        if found:
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(list(found), [len(x) for x, _ in found.values()]), pa.int64()),
                pa.array(np.concatenate([x for x, _ in found.values()]), pa.int64()),
                pa.array(np.concatenate([x for _, x in found.values()]).astype(np.int64), pa.int64()),
            ], names=["query_id", "vec_id", "score"])

    pairs = candidates.crossJoin(queries).mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    pairs = pairs.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
