"""Column encryption with AES-GCM and keys from a keyring table.

Key bytes never appear in query text, plans or logs: they are attached to
rows by an equi-join on `key_id` with the (small, broadcast) keyring table.
GCM ciphertext is the 12-byte random nonce, the encrypted bytes and the
16-byte tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.operators.joins import bounded_broadcast


def active_key_id(keyring: DataFrame, status: str = "active") -> str:
    """Id of the single keyring row with the given status (ids are not secret)."""
    rows = keyring.where(F.col("status") == status).select("key_id").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one {status} key, found {len(rows)}")
    return rows[0].key_id


def _with_key(df: DataFrame, keyring: DataFrame, key_id_col: str, key_alias: str) -> DataFrame:
    keys = bounded_broadcast(keyring.select(F.col("key_id").alias("_kid"), F.col("key").alias(key_alias)))
    return df.join(keys, F.col(key_id_col).eqNullSafe(F.col("_kid")), "left").drop("_kid")


def _required(key: str, key_id: Column) -> Column:
    """The key's bytes; a key that the keyring lacks fails the job, since its text would be lost."""
    return F.coalesce(F.col(key), F.raise_error(F.concat(F.lit("key not in the keyring: "), key_id)))


def encrypt_column(df: DataFrame, keyring: DataFrame, predicate: Column,
                   column: str = "sensitive_data", out: str = "sensitive_enc",
                   key_id: str | None = None) -> DataFrame:
    """Encrypt `column` of rows matching `predicate` under one key.

    Matching rows with a non-NULL value: `out` holds the ciphertext of the
    UTF-8 text, `column` becomes NULL and `key_id` names the key. Other rows
    keep their text with NULL `out` and `key_id`.
    """
    kid = key_id or active_key_id(keyring)
    hit = F.coalesce(predicate, F.lit(False)) & F.col(column).isNotNull()
    tagged = df.withColumn("key_id", F.when(hit, F.lit(kid)))
    keyed = _with_key(tagged, keyring, "key_id", "_key")
    enc = F.aes_encrypt(F.encode(F.col(column), "UTF-8"), _required("_key", F.col("key_id")), F.lit("GCM"))
    return (keyed.withColumns({
        out: F.when(F.col("key_id").isNotNull(), enc),
        column: F.when(F.col("key_id").isNull(), F.col(column)),
    }).select(*df.columns, out, "key_id"))


def decrypt_column(df: DataFrame, keyring: DataFrame, column: str = "sensitive_data",
                   enc: str = "sensitive_enc") -> DataFrame:
    """Decrypt `enc` with the key named by `key_id` into `column`.

    A missing key or a failed authentication gives NULL; rows without
    ciphertext keep their text.
    """
    keyed = _with_key(df, keyring, "key_id", "_key")
    plain = F.try_aes_decrypt(F.col(enc), F.col("_key"), F.lit("GCM")).cast("string")
    return keyed.withColumn(column, F.when(F.col(enc).isNotNull(), plain)
                            .otherwise(F.col(column))).drop("_key")


def rotate_key(df: DataFrame, keyring: DataFrame, old_key_id: str,
               new_key_id: str | None = None, enc: str = "sensitive_enc") -> DataFrame:
    """Re-encrypt every row under `old_key_id` with the new (default: active) key.

    Decryption uses the raising `aes_decrypt`, so a ciphertext that fails to
    authenticate fails the job instead of being replaced by NULL.
    """
    new = new_key_id or active_key_id(keyring)
    keyed = _with_key(df, keyring, "key_id", "_old")
    hit = F.col("key_id") == F.lit(old_key_id)
    tagged = keyed.withColumn("_new_id", F.when(hit, F.lit(new)))
    keys = bounded_broadcast(keyring.select(F.col("key_id").alias("_nid"), F.col("key").alias("_new")))
    j = tagged.join(keys, F.col("_new_id").eqNullSafe(F.col("_nid")), "left")
    plain = F.aes_decrypt(F.col(enc), _required("_old", F.col("key_id")), F.lit("GCM"))
    return (j.withColumns({
        enc: F.when(hit, F.aes_encrypt(plain, _required("_new", F.lit(new)), F.lit("GCM"))).otherwise(F.col(enc)),
        "key_id": F.when(hit, F.lit(new)).otherwise(F.col("key_id")),
    }).select(*df.columns))
