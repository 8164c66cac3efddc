"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages
but the last return the columns of the documents they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm import exact_copies, language, mixing, packing, simhash
from epiframe.llm.storage import numbered, stored
from epiframe.sources.tables import read_named


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter and fill in missing languages, as far as labelled documents tell them."""
    found = language.identify_languages(docs, language.learn_profiles(docs))
    return found.where(~F.col("lang_pred").eqNullSafe(language.UNKNOWN)).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those that are equal but for white space."""
    rows = numbered(docs, "_row")
    found = exact_copies.exact_copies(rows.select(F.col("_row").alias("doc_id"), "text"))
    return rows.join(found.where("not kept").select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by fingerprints of three-word shingles, three bits apart at most."""
    rows = numbered(docs, "_row")
    found = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order whose every prefix follows the source weights."""
    return mixing.mix_sources(docs).orderBy("mix_slot", "mix_key").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, one row per piece with its ids.

    The documents are packed in the order in which they were written, so the
    sequences follow the mixture when they are read by sequence_id.
    """
    return packing.pack_documents(numbered(docs, "_row").orderBy("_row"), keep_encoder=False)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_named(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
