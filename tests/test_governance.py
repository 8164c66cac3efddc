import pytest
from pyspark.sql import functions as F

from epiframe.operators import crypto as C
from epiframe.operators import governance as G
from epiframe.plans import governance as P
from tests.oracle import assert_same

QUERIES = [
    ("row_filter_by_group", P.row_filter_by_group, P.ROW_FILTER_BY_GROUP_SQL),
    ("row_filter_privileged", P.row_filter_privileged, P.ROW_FILTER_PRIVILEGED_SQL),
    ("row_filter_by_region", P.row_filter_by_region, P.ROW_FILTER_BY_REGION_SQL),
    ("column_mask", P.column_mask, P.COLUMN_MASK_SQL),
    ("governed_query", P.governed_query, P.GOVERNED_QUERY_SQL),
    ("region_access_matrix", P.region_access_matrix, P.REGION_ACCESS_MATRIX_SQL),
    ("create_governed_table", P.create_governed_table, P.CREATE_GOVERNED_TABLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_governance_matches_reference_sql(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


@pytest.fixture()
def principals(spark):
    mem = spark.createDataFrame(
        [("a_user", "gestor_a"), ("b_user", "gestor_b"), ("both", "gestor_a"), ("both", "gestor_b"),
         ("x", None)], "user_id string, group_name string")
    gov = spark.createDataFrame(
        [(1, "SP", "population_female", 10, "t1"), (2, "RJ", "population_male", 20, "t2"),
         (3, None, "population", -1, None), (4, "sp", "population_male", None, "t4")],
        "id bigint, region string, indicator string, value int, sensitive_data string")
    grants = spark.createDataFrame([("gestor_a", "SP"), ("gestor_b", "RJ"), ("gestor_b", "RJ")],
                                   "group_name string, region string")
    return gov, mem, grants


@pytest.mark.parametrize("user,expected", [("a_user", "population_female"), ("b_user", "population_male"),
                                           ("both", "population_female"), ("nobody", "population_male")])
def test_group_filter_for_each_kind_of_user(principals, user, expected):
    gov, mem, _ = principals
    assert {r.indicator for r in G.row_filter_by_group(gov, mem, user).collect()} == {expected}


@pytest.mark.parametrize("user,hidden", [("a_user", False), ("b_user", True), ("both", False),
                                         ("nobody", False)])
def test_mask_for_each_kind_of_user(principals, user, hidden):
    gov, mem, _ = principals
    vals = {r.id: r.value for r in G.column_mask(gov, mem, user).collect()}
    assert (vals[1] is None) == hidden


def test_region_filter_is_exact_and_skips_null(principals):
    gov, mem, grants = principals
    assert [r.id for r in G.row_filter_by_region(gov, mem, grants, "a_user").collect()] == [1]
    assert sorted(r.id for r in G.row_filter_by_region(gov, mem, grants, "both").collect()) == [1, 2]
    assert G.row_filter_by_region(gov, mem, grants, "x").count() == 0


def test_encrypt_decrypt_round_trip(spark, sf001):
    gov = spark.read.parquet(f"{sf001}/governed_facts.parquet")
    keys = spark.read.parquet(f"{sf001}/keyring.parquet")
    enc = C.encrypt_column(gov, keys, F.col("region") == "SP").cache()
    hit = enc.where(F.col("key_id").isNotNull())
    assert hit.where(F.col("sensitive_data").isNotNull()).count() == 0
    assert {r.key_id for r in hit.select("key_id").distinct().collect()} == {"k2023c"}
    back = C.decrypt_column(enc, keys).select("id", "sensitive_data")
    assert back.exceptAll(gov.select("id", "sensitive_data")).count() == 0
    assert back.count() == gov.count()


def test_wrong_key_reads_null_and_fails_rotation(spark, sf001):
    gov = spark.read.parquet(f"{sf001}/governed_facts.parquet")
    keys = spark.read.parquet(f"{sf001}/keyring.parquet")
    enc = C.encrypt_column(gov, keys, F.col("region") == "SP", key_id="k2023b")
    # relabel the ciphertext as if another key had made it
    wrong = enc.withColumn("key_id", F.when(F.col("key_id").isNotNull(), F.lit("k2023a")))
    got = C.decrypt_column(wrong, keys).where(F.col("sensitive_enc").isNotNull())
    assert got.where(F.col("sensitive_data").isNotNull()).count() == 0
    with pytest.raises(Exception):
        C.rotate_key(wrong, keys, "k2023a").collect()


def test_rotation_keeps_text(spark, sf001):
    gov = spark.read.parquet(f"{sf001}/governed_facts.parquet")
    keys = spark.read.parquet(f"{sf001}/keyring.parquet")
    enc = C.encrypt_column(gov, keys, F.col("region") == "SP", key_id="k2023b")
    rot = C.rotate_key(enc, keys, "k2023b")
    assert rot.where(F.col("key_id") == "k2023b").count() == 0
    back = C.decrypt_column(rot, keys).select("id", "sensitive_data")
    assert back.exceptAll(gov.select("id", "sensitive_data")).count() == 0


def test_key_bytes_not_in_plan(spark, sf001):
    gov = spark.read.parquet(f"{sf001}/governed_facts.parquet")
    keys = spark.read.parquet(f"{sf001}/keyring.parquet")
    key = keys.where("status = 'active'").collect()[0].key
    plan = C.encrypt_column(gov, keys, F.col("region") == "SP")._jdf.queryExecution().toString()
    assert key.hex() not in plan.lower() and str(list(key)) not in plan


def test_create_table_twice_is_harmless(spark, sf001):
    a = P.create_governed_table(spark, sf001).count()
    b = P.create_governed_table(spark, sf001).count()
    assert a == b == spark.read.parquet(f"{sf001}/governed_facts.parquet").count()
