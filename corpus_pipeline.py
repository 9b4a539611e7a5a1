"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

``STAGES`` lists the steps in order. Each takes (session, documents, folder)
and returns what the next one reads; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.llm.benchmark_leaks import benchmark_leaks
from berthline.llm.near_duplicates import near_duplicates
from berthline.llm.packing import pack_documents
from berthline.llm.passages import drop_repeated_passages
from berthline.llm.quality_model import fit_quality, score_quality
from berthline.llm.queries import tokenizer_file
from berthline.llm.rows import saved

#: Probability of good quality below which a document goes.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a classifier of the labelled ones doesn't reject."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).where(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def keep_first_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages of 50 words that an earlier one holds; ``n_chars`` follows the text."""
    kept = drop_repeated_passages(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item, not even an edited one."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, placed in sequences of 4,096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", keep_first_passages),
    ("benchmarks", drop_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written and read back before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
