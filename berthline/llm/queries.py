"""Jobs over a folder of text tables, one function of (session, folder) each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.llm.benchmark_leaks import benchmark_leaks
from berthline.llm.boundaries import fill_in_middle, restored_text
from berthline.llm.byte_pairs import decode_ids, encode_texts
from berthline.llm.importance import draw_like_target
from berthline.llm.language_model import score_documents
from berthline.llm.licenses import find_licenses
from berthline.llm.near_duplicates import near_duplicates
from berthline.llm.packing import pack_documents
from berthline.llm.passages import drop_repeated_passages
from berthline.llm.quality_model import fit_quality, score_quality
from berthline.llm.quality_rules import rate_quality
from berthline.llm.suffixes import drop_repeated_strings
from berthline.llm.url_filter import judge_urls


def words_digest(text: str) -> Column:
    """SHA-256 of a text's words joined by single spaces."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")), 256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that an earlier one holds in a 50-word passage, with a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id",
        F.col("passage_words").alias("n_words"),
        F.col("passage_removed").alias("n_removed"),
        words_digest("text").alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles, and the one of each that stays."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, similarity=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality; a fifth of the ids stays out of the labels learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    score = F.col("quality_score")
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the score of its alignment."""
    return benchmark_leaks(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, their checksums and their places in sequences of 4,096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=False)


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol and repetition counts of every document, and whether the rules' weighed votes keep it."""
    rated = rate_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rated.select("doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


#: Verdicts on hosts with their subdomains, and on the paths below them.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that mentions a licence, with its family and whether a template confirms it."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document in 200-byte strings that start anywhere else, with a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = drop_repeated_strings(docs)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document's word pairs."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document with its middle moved last, and of the text rebuilt from that."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored_text("text", "form"), 256).alias("restored_sha256"),
    )


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    table = tokenizer_file("byte_bpe_50k.tiktoken")
    return decode_ids(encode_texts(docs, table), table).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256")
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's wording, and the rank of the tenth drawn by it."""
    return draw_like_target(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
