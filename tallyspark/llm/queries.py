"""The text operators applied to whole tables of a folder; each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.byte_bpe import encode_documents
from tallyspark.llm.common import read_table
from tallyspark.llm.decontamination import benchmark_hits
from tallyspark.llm.fill_middle import check_restoration, rearrange
from tallyspark.llm.language_id import identify_languages
from tallyspark.llm.line_dedup import drop_repeated_lines
from tallyspark.llm.near_dedup import near_duplicates
from tallyspark.llm.pii import replace_personal_data
from tallyspark.llm.speculative_bpe import encode_texts
from tallyspark.llm.suffix_dedup import remove_repeated_text
from tallyspark.llm.top_k import top_k
from tallyspark.llm.toxicity import tag_toxicity
from tallyspark.llm.url_filter import judge_urls

#: The rank file in the tokenizer folder that the environment names.
RANKS = "byte_bpe_multi_50k.tiktoken"
#: The tokenizer with merge rules in the same folder.
TOKENIZER = "byte_bpe_50k.json"

#: Host, path prefix and verdict of the listed URLs.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block")]

#: Decides the surrogates of this query; a run on real data takes a secret one.
SURROGATE_KEY = "example key"
#: A third of the documents is held out: no model learns from their labels.
HELD_OUT = "crc32(cast(cast(doc_id AS string) AS binary)) % 3 = 1"
TOXIC_FROM = 0.7


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped as repeats, and the digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select(
        "doc.doc_id", "lines.n_lines", "lines.n_dropped",
        F.sha2(F.coalesce("lines.text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other vectors, by inner product, of every 50th vector."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("doc.page_id", "host", "path", "rule", "verdict")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, digest of its ids, digest of what they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), rank_file)
    return encoded.select(
        "doc.doc_id", "encoded.n_tokens", F.sha2("encoded.ids", 256).alias("ids_sha256"),
        F.sha2("encoded.decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it holds benchmark items, which, and how much of the one it holds most of."""
    found = benchmark_hits(read_table(spark, folder, "documents").select("doc_id", "text"),
                           read_table(spark, folder, "benchmark"))
    return found.select(
        "doc.doc_id", (F.size("hits") > 0).alias("contaminated"), F.col("hits.item_id").alias("item_ids"),
        F.coalesce(F.array_max("hits.coverage"), F.lit(0.0)).alias("coverage"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    guessed = identify_languages(docs, ~F.expr(HELD_OUT))
    return guessed.select("doc.doc_id", "guess").select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("guess.lang").alias("lang_pred"), "guess.score",
        "guess.languages")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with its toxic places, learned from labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tagged = tag_toxicity(docs, read_table(spark, folder, "labels").filter(~F.expr(HELD_OUT)), TOXIC_FROM)
    return tagged.select("doc.doc_id", "tagged").select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "tagged.score",
        (F.col("tagged.score") >= TOXIC_FROM).cast("int").alias("predicted"), "tagged.spans")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its shingle set, its group of near-duplicates, and whether it stands for the group."""
    return near_duplicates(read_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes removed as repeats, removed pieces, and the digest of what stays."""
    removed = remove_repeated_text(read_table(spark, folder, "documents").select("doc_id", "text"))
    return removed.select("doc.doc_id", "removal.n_bytes", "removal.n_removed", "removal.n_spans",
                          F.sha2("removal.kept", 256).alias("kept_sha256"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with made-up data in place of personal data, and how many entities were replaced."""
    replaced = replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"),
                                     SURROGATE_KEY)
    return replaced.select("doc.doc_id", "text", F.size("kinds").alias("n_entities"), "kinds")


def merge_rule_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens by the merge rules, digest of their ids, digest of the text they decode to."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file)
    return encoded.select(
        "doc.doc_id", "encoded.n_tokens", F.sha2("encoded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("encoded.decoded").cast("binary"), 256).alias("decoded_sha256"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how it is rearranged for filling in the middle, and digests of the result and of its restoration."""
    return check_restoration(rearrange(read_table(spark, folder, "documents")))
