"""Helpers that the text operators share: staged tables and packed input rows."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read the files, so a lost executor
    costs one task and not the steps before.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_memory() -> None:
    """Give unused memory of a Python worker back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def tidy(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over the batches of a task that frees its memory when the task ends.

    Spark keeps idle Python workers for later tasks, each with the memory it has
    grown to, next to the workers that run.
    """

    @wraps(function)
    def run(batches):
        yield from function(batches)
        free_memory()

    return run


def each_batch(function: Callable[[pa.Array], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """A column function over the batches of a task, from one over a single batch; it frees its memory too."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(function, batches)
        free_memory()

    return run


def pack(docs: DataFrame) -> DataFrame:
    """The rows as one struct column ``doc``, so their own column names cannot clash with new ones."""
    return docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("doc"))


def unpack(packed: DataFrame, **replaced: Column) -> DataFrame:
    """The input's columns again, some of them replaced."""
    return packed.select(*[
        replaced.get(name, F.col("doc").getField(name)).alias(name)
        for name in packed.schema["doc"].dataType.fieldNames()])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
