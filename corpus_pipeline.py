"""From raw documents to packed training sequences.

Each stage is written as Parquet and read again by the next.  All but the last
return documents in their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import importance, line_cleaning, packing, repeats, simhash
from marketlens.llm.jobs import tokenizer_file
from marketlens.session import work_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes page furniture line by line and documents that are mostly made of it."""
    return line_cleaning.clean_documents(docs, n_chars="n_chars")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that read like those labelled good."""
    # The rules may have left no bad documents to learn from, so it learns from all.
    return importance.select_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"),
                                     corpus=spark.read.parquet(f"{sf_dir}/documents.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that stood earlier in the corpus."""
    return repeats.drop_repeated_text(docs, n_chars="n_chars")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all tokens in training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality rules", quality_rules), ("quality classifier", quality_classifier),
          ("near duplicates", near_duplicates), ("repeated text", repeated_text),
          ("packing", packed_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
