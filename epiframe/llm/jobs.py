"""Corpus jobs: each takes (spark, tables_dir) and reads <tables_dir>/<table>.parquet whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm import (codebooks, context_trees, exact_copies, language, mixing, packing, page_text, piece_counts, repeats,
                          simhash, token_files, vectors, whitening)
from epiframe.sources.tables import read_named
from epiframe.sources.workspace import fresh_dir


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens, one row per piece."""
    return packing.pack_documents(read_named(spark, tables_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_named(spark, tables_dir, "documents")
    held_out = language.is_held_out(F.col("doc_id"))
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document stands in a mixture with tempered source weights."""
    mixed = mixing.mix_sources(read_named(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "mix_slot", "mix_key")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids, written to token-id files and read back from them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_named(spark, tables_dir, "documents"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    return exact_copies.exact_copies(read_named(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram pieces of every document."""
    return piece_counts.count_pieces(read_named(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_named(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, near-duplicate group and representative of every embedding."""
    return vectors.near_vectors(read_named(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return page_text.extract_text(read_named(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes that occur elsewhere."""
    return repeats.remove_repeats(read_named(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; a tenth is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read_named(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    return context_trees.score_texts(docs).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, and how far the code is from it."""
    return codebooks.compress_vectors(read_named(spark, tables_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four directions in which all vary most, with unit variance."""
    return whitening.whiten(read_named(spark, tables_dir, "embeddings"))
