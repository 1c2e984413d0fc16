"""CSV files for other tools that give back exactly the rows that were written.

A null is an empty field and an empty text is ``""``; text is quoted where it
needs to be, with quotation marks doubled.  Timestamps carry their offset from
UTC and six decimal places.  A table needs at least two columns: a lone null
would be an empty line, which readers skip.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A file whose quoted text may hold line breaks is read by one task, so files are kept this short.
ROWS_PER_FILE = 1_000_000

FORMAT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_exchange_csv(df: DataFrame, path: str) -> None:
    """Write the rows as UTF-8 CSV files with a header line, replacing earlier files at ``path``."""
    df.write.mode("overwrite").options(**FORMAT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_exchange_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of ``write_exchange_csv`` with their declared types; a value that doesn't fit is an error.

    The reader puts a marker in empty fields and takes the marker for null.  It is
    new for each call, so no text can equal it.
    """
    return spark.read.schema(schema).options(
        **FORMAT, multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex, emptyValue="").csv(path)
