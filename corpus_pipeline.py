"""Prepare a document corpus for training: filter, de-duplicate, decontaminate and pack.

Each stage takes the documents that its predecessor kept and returns documents with the
same columns; the last returns the packed pieces.  ``run`` writes every stage's result as
Parquet below the shared checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import decontamination, near_duplicates, packing, quality, suffix_dedup
from aerolith.llm.encoding import default_tokenizer
from aerolith.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept.

    Null and empty texts go, repeated rows all stay, and an empty table stays empty.
    """
    verdict = quality.judge(docs.select(F.struct(*docs.columns).alias("document"), "text"))
    return verdict.where("kept").select("document.*")


def near_duplicate_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, null coming last.

    Of rows that agree in id and text one stays.  Null texts count as empty ones, which are one group.
    """
    return near_duplicates.keep_one_of_each(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; what loses everything goes.

    Earlier means a smaller id, null coming last; rows with one id do not repeat each other.
    Null and empty texts stay as they are.  ``n_chars``, where there is one, follows the text.
    """
    others = [c for c in docs.columns if c != "text"]
    found = suffix_dedup.remove_repeated_text(
        docs.select("doc_id", "text", F.struct(*others).alias("others")), whole_characters=True)
    whole = F.size("removed") == 0
    text = F.when(whole, F.col("text")).otherwise(F.col("kept").cast("string"))
    result = {c: F.col("others").getField(c) for c in others} | {"text": text}
    if "n_chars" in others:
        result["n_chars"] = F.when(whole, result["n_chars"]).otherwise(F.length(text))
    return found.where(whole | (F.octet_length("kept") > 0)).select(*[result[c].alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that hold a benchmark question; null and empty texts hold none."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its place in a sequence of 1024 tokens."""
    return packing.pack(packing.cut_into_pieces(docs, default_tokenizer()))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_join),
    ("repeated text", repeated_text),
    ("benchmark leaks", benchmark_leaks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
