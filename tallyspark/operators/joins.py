"""Joins against small tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast; bigger ones shuffle.
BROADCAST_ROW_LIMIT = 100_000


def bounded_row_count(df: DataFrame, limit: int) -> int:
    """Row count of ``df`` if it is at most ``limit``, else ``limit + 1``."""
    return df.limit(limit + 1).count()


def join_small(df: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "left",
               row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``df`` to a dimension table, broadcasting it only when it is proven small.

    The check counts at most ``row_limit + 1`` rows of the dimension; a
    bigger one takes the ordinary shuffle join (and adaptive execution may
    still switch strategy at run time).
    """
    if bounded_row_count(dim, row_limit) <= row_limit:
        dim = F.broadcast(dim)
    return df.join(dim, on=on if isinstance(on, str) else list(on), how=how)


def hot_keys(df: DataFrame, key: str, share: float = 0.01, limit: int = 1_000) -> list:
    """Keys holding more than ``share`` of the rows (at most ``1 / share`` of them exist).

    One aggregation with a partial step per task; only the hot keys reach the driver.
    """
    total = df.count()
    if total == 0:
        return []
    counts = df.groupBy(key).count().where(F.col("count") > share * total)
    return [r[key] for r in counts.orderBy(F.col("count").desc()).limit(limit).collect()]


def lookup_join(df: DataFrame, dim: DataFrame, key: str, how: str = "left", salt_buckets: int = 64,
                row_limit: int = BROADCAST_ROW_LIMIT, hot_share: float = 0.01) -> DataFrame:
    """Many-to-one join of ``df`` to a dimension with unique ``key`` values, safe against hot keys.

    A dimension proven small is broadcast.  Otherwise the keys that hold more
    than ``hot_share`` of ``df``'s rows are salted: their rows spread over
    ``salt_buckets`` partitions by a hash of the row, and their dimension rows
    are copied once per bucket, so no single task receives a hot key's rows.
    """
    if bounded_row_count(dim, row_limit) <= row_limit:
        return df.join(F.broadcast(dim), on=key, how=how)
    hot = hot_keys(df, key, hot_share)
    if not hot:
        return df.join(dim, on=key, how=how)
    is_hot = F.col(key).isin(hot)
    salted = df.withColumn("_salt", F.when(is_hot, F.abs(F.xxhash64(*df.columns)) % salt_buckets).otherwise(0))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    dim_salted = dim.withColumn("_salt", F.explode(copies))
    return salted.join(dim_salted, on=[key, "_salt"], how=how).drop("_salt")
