"""Corpus jobs over a folder of tables.

Each job takes a session and the folder that holds ``documents``, ``pages``
and ``labels``, works on whole tables and returns its result.  Tokenizer files
are looked up in ``tokenizers``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import chunk_recipes, importance, line_cleaning, packing, piece_sampling, repeats, simhash
from marketlens.llm import site_style, target_sample, web_archive, winnowing
from marketlens.session import work_folder


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without text that stood earlier."""
    cut = repeats.remove_repeats(_read(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return site_style.extract_main_text(_read(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    return packing.pack(_read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line and word counts of each document, and whether it is kept."""
    return (_read(spark, folder, "documents")
            .select("doc_id", line_cleaning.line_report(F.col("text")).alias("report"))
            .select("doc_id", "report.n_words", "report.word_chars", "report.n_symbols", "report.n_dup_lines",
                    "report.n_repeat_words", "report.base_failed", "report.kept", "report.n_lost_words"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and describes each record as read back."""
    archive = work_folder(spark, "web-archive")
    web_archive.write_archive(_read(spark, folder, "pages"), archive)
    return web_archive.read_archive(spark, archive).select(
        "page_id", "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type", "refers_to")


def sampled_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """A sampled segmentation of each document, and whether it decodes to the
    exact text."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    ids = piece_sampling.encode_sampled(F.col("text"), F.col("doc_id"), model)
    return (_read(spark, folder, "documents").select("doc_id", "text", ids.alias("ids"))
            .select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"),
                    (piece_sampling.decode_pieces(F.col("ids"), model) == F.coalesce("text", F.lit(""))).alias("lossless")))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of each document and whether resampling selects it."""
    return importance.resample(_read(spark, folder, "documents"), _read(spark, folder, "labels")).drop("text_hash")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(_read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, next to those of an edited copy and of the
    next document."""
    return winnowing.compare_with_next(_read(spark, folder, "documents"))


def target_sample_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of each document when five in a hundred are
    drawn to resemble the texts of ``benchmark``."""
    drawn = target_sample.draw_like_target(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one that stays."""
    groups = chunk_recipes.equal_text_groups(_read(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
