"""Rows that are equal in every column, found without moving the whole table.

Only a 64-bit hash of each row is shuffled.  A row whose hash no other row has
is certainly unlike all others; only the few that share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir
from tallyspark.sources.sinks import write_parquet

#: Name of the added hash column.
ROW_HASH = "_row_hash"
#: Shared hashes that are sent to every executor; with more, the whole rows meet by a shuffle.
MAX_SENT_HASHES = 5_000_000


def split_by_copies(df: DataFrame, max_sent: int = MAX_SENT_HASHES) -> tuple[DataFrame, DataFrame]:
    """Rows that certainly have no copy, and all others; both with the column ``ROW_HASH``.

    Copies share their hash, so grouping the second part by it and every column gives the exact groups.
    """
    hashed = df.withColumn(ROW_HASH, F.xxhash64(*df.columns))
    path = new_work_dir(df.sparkSession, "shared-hashes")
    write_parquet(hashed.groupBy(ROW_HASH).count().where("count > 1").select(ROW_HASH), path)
    shared = df.sparkSession.read.parquet(path)
    if shared.count() > max_sent:
        return hashed.limit(0), hashed.repartition(ROW_HASH)
    shared = F.broadcast(shared)
    return hashed.join(shared, ROW_HASH, "left_anti"), hashed.join(shared, ROW_HASH, "left_semi")


def drop_exact_duplicates(df: DataFrame, max_sent: int = MAX_SENT_HASHES) -> DataFrame:
    """Keep one row of every group of rows equal in all columns (nulls compare equal)."""
    alone, others = split_by_copies(df, max_sent)
    return alone.unionByName(others.dropDuplicates()).select(*df.columns)


def copy_counts(df: DataFrame, max_sent: int = MAX_SENT_HASHES) -> DataFrame:
    """Each distinct row that may have copies, with the number of its rows as ``count``; rows left out have none."""
    _, others = split_by_copies(df, max_sent)
    return others.groupBy(ROW_HASH, *df.columns).count().drop(ROW_HASH)
