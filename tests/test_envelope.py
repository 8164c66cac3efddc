"""Envelope encryption of made-up notes."""

import pytest
from pyspark.sql import functions as F

from epiframe.operators import envelope as E
from epiframe.plans.governance import envelope_key_rotation
from epiframe.sources.tables import read_named
from epiframe.sources.workspace import fresh_dir


@pytest.fixture(scope="module")
def keyring(spark):
    rows = [("old", bytes(range(32)), "retired"), ("new", bytes(range(1, 17)), "active")]
    return spark.createDataFrame(rows, "key_id string, key binary, status string")


@pytest.fixture(scope="module")
def notes(spark):
    rows = [(1, "SP", "note é"), (2, "sp", "other"), (3, None, "nowhere"), (4, "SP", None), (5, "SP", "")]
    return spark.createDataFrame(rows, "id long, region string, sensitive_data string")


def test_master_key_change_keeps_texts(spark, keyring, notes):
    run = fresh_dir(spark, "envelope-test")
    E.new_data_keys(notes, keyring, "old").write.parquet(f"{run}/keys")
    keys = spark.read.parquet(f"{run}/keys")
    assert keys.count() == 3
    E.encrypt_by_group(notes, keys, keyring).write.parquet(f"{run}/texts")
    texts = spark.read.parquet(f"{run}/texts")
    assert texts.where("sensitive_enc is null").select("id").collect() == [(4,)]
    E.change_master_key(keys, keyring, "new").write.parquet(f"{run}/new-keys")
    for held in (keys, spark.read.parquet(f"{run}/new-keys")):
        plain = E.decrypt_by_group(texts, held, keyring).select(*notes.columns)
        assert sorted(plain.collect(), key=lambda row: row.id) == notes.orderBy("id").collect()


def test_lost_keys_fail_the_change(spark, keyring, notes):
    keys = spark.createDataFrame([("SP", b"x" * 60, "old")], "region string, wrapped_key binary, master_key_id string")
    with pytest.raises(ValueError, match="1 data keys"):
        E.change_master_key(keys, keyring, "new")
    with pytest.raises(ValueError, match="not in the keyring"):
        E.change_master_key(keys.limit(0), keyring, "other")
    with pytest.raises(Exception, match="not in the keyring"):
        E.new_data_keys(notes, keyring, "other").collect()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_whole_table_decrypts_under_the_active_key(spark, request, which):
    tables = request.getfixturevalue(which)
    sealed = envelope_key_rotation(spark, tables)
    key = read_named(spark, tables, "keyring").where("status = 'active'").select(F.col("key_id").alias("master_key_id"), "key")
    opened = sealed.join(key, "master_key_id").select("id", F.aes_decrypt(
        "sensitive_enc", F.aes_decrypt("wrapped_key", "key")).cast("string").alias("sensitive_data"))
    rows = read_named(spark, tables, "governed_facts").select("id", "sensitive_data")
    assert sorted(opened.collect()) == sorted(rows.collect())
    assert sealed.select("wrapped_key").distinct().count() == sealed.select("region").distinct().count()
