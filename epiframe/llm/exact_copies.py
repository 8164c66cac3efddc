"""Exact duplicates of documents by progressive refinement.

Documents are grouped by length and by a hash of their first characters;
only the groups that still have several members go on to be grouped by the
hash of the full text. White space is left out of the comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
PREFIX_LENGTH = 256


def exact_copies(docs: DataFrame, prefix_length: int = PREFIX_LENGTH) -> DataFrame:
    """For each row of (doc_id, text), the row that stays for its group of equal texts.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text
    without white space). The row with the longest original text stays, of
    those the smallest doc_id. Null texts count as empty and are equal to all
    texts of white space. Rows that repeat a doc_id count towards the group
    and share its answer; other columns are ignored.
    """
    bare = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), WHITE_SPACE, "")
    digests = stored(docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_points"), bare.alias("bare"))
                     .select("doc_id", "n_points", F.char_length("bare").alias("length"),
                             F.xxhash64(F.substring("bare", 1, prefix_length)).alias("prefix"),
                             F.sha2("bare", 256).alias("text_sha256")), "text-digests")
    alike = stored(digests.groupBy("length", "prefix").count().where("count > 1").drop("count"), "alike-texts")
    groups = stored(digests.join(alike, ["length", "prefix"], "left_semi").groupBy("text_sha256").agg(
        F.max_by("doc_id", F.struct("n_points", -F.col("doc_id"))).alias("keep_id"),
        F.count("*").alias("group_size")).where("group_size > 1"), "equal-texts")
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(keep_id == F.col("doc_id"), F.lit(True)).alias("kept"), "text_sha256")
