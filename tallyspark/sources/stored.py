"""Tables that outlive a session, at a path where the next one finds them.

Such a table is a folder of complete versions.  Replacing it writes a new
version beside the old ones, and readers take the newest that was written to its
end, so a job that fails halfway leaves the table as it was and running readers
keep their files.  Old versions stay until the folder's owner removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.sinks import write_parquet


def source_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file at or below ``path``, in any file system that Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found, listed = [], files.listFiles(folder, True)
    while listed.hasNext():
        file = listed.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(found)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions; Spark marks the end of a write with a ``_SUCCESS`` file."""
    names = (re.search(r"/version-(\d+)/_SUCCESS$", name) for name, _, _ in source_files(spark, path))
    return sorted(int(name[1]) for name in names if name)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None if there is none."""
    versions = _versions(spark, path)
    return spark.read.parquet(f"{path}/version-{versions[-1]}") if versions else None


def replace_stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df``, which may be made from the stored table, as the next version and read it back."""
    target = f"{path}/version-{max(_versions(df.sparkSession, path), default=0) + 1}"
    write_parquet(df, target)
    return df.sparkSession.read.parquet(target)
