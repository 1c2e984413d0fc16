"""Prepare a corpus for training: five stages, each on all that the one before kept.

Every stage takes (spark, docs, folder) and returns a DataFrame; all but the
last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.byte_bpe import encode_documents
from tallyspark.llm.common import read_table, stage, unpack
from tallyspark.llm.decontamination import benchmark_hits
from tallyspark.llm.language_id import UNKNOWN, identify_languages
from tallyspark.llm.line_dedup import drop_repeated_lines
from tallyspark.llm.near_dedup import near_duplicates
from tallyspark.llm.queries import RANKS

#: Percentage from which two documents are near-duplicates.
SIMILAR = 80


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language can be told, and note it where it is missing.

    With no labelled text to learn languages from, all documents with letters stay.
    """
    nothing_known = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).isEmpty()
    told = F.col("doc.text").rlike(r"\p{L}") if nothing_known else F.col("guess.lang") != UNKNOWN
    guessed = identify_languages(docs, F.lit(True)).filter(told)
    return unpack(guessed, lang=F.coalesce("doc.lang", "guess.lang"))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that three or more documents repeat, except in the last; documents left empty go."""
    kept = drop_repeated_lines(docs).filter(F.trim("lines.text") != "")
    return unpack(kept, text=F.col("lines.text"), n_chars=F.length("lines.text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = near_duplicates(docs, SIMILAR).filter("not kept").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    found = benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    return unpack(found.filter(F.size("hits") == 0))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return encoded.select("doc.doc_id", "encoded.n_tokens", "encoded.ids",
                          (F.col("encoded.decoded") == F.col("doc.text").cast("binary")).alias("round_trip"))


STAGES = [
    ("language", keep_languages),
    ("lines", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name)
    return docs
