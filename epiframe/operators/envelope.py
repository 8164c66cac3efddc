"""Envelope encryption: texts under one data key per group, data keys under a master key.

Changing the master key rewrites the small table of data keys only; the texts
stay as they are. Key bytes travel in columns, never in query text or plans.
Encrypted values are laid out as in `crypto`.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.joins import bounded_broadcast


def _with_master(data_keys: DataFrame, keyring: DataFrame, name: str, column: str) -> DataFrame:
    keys = bounded_broadcast(keyring.select(F.col("key_id").alias(name), F.col("key").alias(column)))
    return data_keys.join(keys, name, "left")


def new_data_keys(df: DataFrame, keyring: DataFrame, master_key_id: str, group: str = "region") -> DataFrame:
    """(group, wrapped_key, master_key_id): a random 32-byte key for every
    distinct group, NULL being one too, encrypted under the master key.

    The keys differ each time the result is computed, so write it before use.
    """
    def draw(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            keys = pa.array([os.urandom(32) for _ in range(len(batch))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), keys], [group, "_data_key"])

    kind = df.schema[group].dataType.simpleString()
    drawn = df.select(group).distinct().mapInArrow(draw, f"`{group}` {kind}, _data_key binary")
    keyed = _with_master(drawn.withColumn("master_key_id", F.lit(master_key_id)), keyring, "master_key_id", "_master")
    master = F.coalesce("_master", F.raise_error(F.lit(f"key not in the keyring: {master_key_id}")).cast("binary"))
    return keyed.select(group, F.aes_encrypt("_data_key", master, F.lit("GCM")).alias("wrapped_key"), "master_key_id")


def encrypt_by_group(df: DataFrame, data_keys: DataFrame, keyring: DataFrame, group: str = "region",
                     column: str = "sensitive_data", out: str = "sensitive_enc") -> DataFrame:
    """Replace `column` by `out`, its text encrypted under the group's data key; NULL without text."""
    keys = _with_master(data_keys, keyring, "master_key_id", "_master").select(
        F.col(group).alias("_group"), F.aes_decrypt("wrapped_key", "_master", F.lit("GCM")).alias("_data_key"))
    joined = df.join(bounded_broadcast(keys), F.col(group).eqNullSafe(F.col("_group")), "left")
    key = F.coalesce("_data_key", F.raise_error(F.lit("a group has no data key")).cast("binary"))
    text = F.when(F.col(column).isNotNull(), F.aes_encrypt(F.encode(column, "UTF-8"), key, F.lit("GCM")))
    return joined.withColumn(out, text).drop(column, "_group", "_data_key")


def decrypt_by_group(df: DataFrame, data_keys: DataFrame, keyring: DataFrame, group: str = "region",
                     column: str = "sensitive_data", enc: str = "sensitive_enc") -> DataFrame:
    """Turn `enc` back into `column`; a text that fails to authenticate fails the job."""
    keys = _with_master(data_keys, keyring, "master_key_id", "_master").select(
        F.col(group).alias("_group"), F.aes_decrypt("wrapped_key", "_master", F.lit("GCM")).alias("_data_key"))
    joined = df.join(bounded_broadcast(keys), F.col(group).eqNullSafe(F.col("_group")), "left")
    return joined.withColumn(column, F.aes_decrypt(enc, "_data_key", F.lit("GCM")).cast("string")).drop(
        enc, "_group", "_data_key")


def change_master_key(data_keys: DataFrame, keyring: DataFrame, new_key_id: str) -> DataFrame:
    """The same data keys encrypted under another master key.

    Fails before anything is written when a data key can't be decrypted, or
    the keyring lacks the new key.
    """
    opened = _with_master(data_keys, keyring, "master_key_id", "_old").withColumn(
        "_data_key", F.try_aes_decrypt("wrapped_key", "_old", F.lit("GCM")))
    lost = opened.where("_data_key is null").count()
    if lost or keyring.where(F.col("key_id") == new_key_id).isEmpty():
        raise ValueError(f"{lost} data keys can't be decrypted" if lost else f"key not in the keyring: {new_key_id}")
    keyed = _with_master(opened.drop("master_key_id", "_old").withColumn("master_key_id", F.lit(new_key_id)),
                         keyring, "master_key_id", "_new")
    return keyed.withColumn("wrapped_key", F.aes_encrypt("_data_key", "_new", F.lit("GCM"))).select(*data_keys.columns)
