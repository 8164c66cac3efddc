"""Governance jobs over the governed table: row filters, masks, grants and
encryption, each evaluated for one caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import crypto as C
from epiframe.operators import envelope as E
from epiframe.operators import governance as G
from epiframe.sources.catalog import GOVERNED_DDL, create_table, replace_contents
from epiframe.sources.tables import read_named
from epiframe.sources.workspace import fresh_dir, shared_root


def _member_sql(user: str, group: str) -> str:
    return (f"EXISTS (SELECT 1 FROM memberships WHERE user_id = '{user}' "
            f"AND group_name = '{group}')")


ROW_FILTER_BY_GROUP_SQL = f"""SELECT * FROM governed_facts WHERE CASE WHEN {_member_sql('user_123', 'gestor_a')}
  THEN indicator = 'population_female' ELSE indicator = 'population_male' END"""

ROW_FILTER_PRIVILEGED_SQL = f"""SELECT * FROM governed_facts WHERE CASE WHEN {_member_sql('user_0001', 'gestor_b')}
  THEN true ELSE indicator = 'population_male' END"""


def _region_rows_sql(user: str) -> str:
    return f"""SELECT * FROM governed_facts WHERE region IN (
  SELECT g.region FROM memberships m JOIN region_grants g ON m.group_name = g.group_name
  WHERE m.user_id = '{user}')"""


def _mask_sql(user: str) -> str:
    return (f"CASE WHEN {_member_sql(user, 'gestor_a')} THEN value "
            f"WHEN {_member_sql(user, 'gestor_b')} THEN NULL ELSE value END")


ROW_FILTER_BY_REGION_SQL = _region_rows_sql("admin")

COLUMN_MASK_SQL = f"""SELECT id, region, indicator, {_mask_sql('user_0001')} AS value, sensitive_data
FROM governed_facts"""

GOVERNED_QUERY_SQL = f"""SELECT region, indicator, count(*) AS row_count, CAST(sum(v) AS BIGINT) AS value_sum
FROM (SELECT region, indicator, {_mask_sql('admin')} AS v FROM ({_region_rows_sql('admin')}))
GROUP BY region, indicator"""

REGION_ACCESS_MATRIX_SQL = """SELECT DISTINCT m.user_id, g.region FROM memberships m
JOIN region_grants g ON m.group_name = g.group_name"""

CREATE_GOVERNED_TABLE_SQL = "SELECT id, region, indicator, value, sensitive_data FROM governed_facts"


def _tables(spark, tables_dir, *names):
    return [read_named(spark, tables_dir, n) for n in names]


def row_filter_by_group(spark: SparkSession, tables_dir: str, user_id: str = "user_123") -> DataFrame:
    """Group A sees female population rows, everyone else male ones."""
    gov, mem = _tables(spark, tables_dir, "governed_facts", "memberships")
    return G.row_filter_by_group(gov, mem, user_id)


def row_filter_privileged(spark: SparkSession, tables_dir: str, user_id: str = "user_0001") -> DataFrame:
    """Group B sees every row, everyone else male population rows."""
    gov, mem = _tables(spark, tables_dir, "governed_facts", "memberships")
    return G.row_filter_privileged(gov, mem, user_id)


def row_filter_by_region(spark: SparkSession, tables_dir: str, user_id: str = "admin") -> DataFrame:
    """Rows of the regions granted to the user's groups."""
    gov, mem, grants = _tables(spark, tables_dir, "governed_facts", "memberships", "region_grants")
    return G.row_filter_by_region(gov, mem, grants, user_id)


def column_mask(spark: SparkSession, tables_dir: str, user_id: str = "user_0001") -> DataFrame:
    """value clear for group A, hidden for group B, clear for others."""
    gov, mem = _tables(spark, tables_dir, "governed_facts", "memberships")
    return G.column_mask(gov, mem, user_id)


def governed_query(spark: SparkSession, tables_dir: str, user_id: str = "admin") -> DataFrame:
    """Per region and indicator, what the user may see after filter and mask."""
    gov, mem, grants = _tables(spark, tables_dir, "governed_facts", "memberships", "region_grants")
    return G.governed_query(gov, mem, grants, user_id)


def region_access_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which users may see which regions."""
    mem, grants = _tables(spark, tables_dir, "memberships", "region_grants")
    return G.region_access_matrix(mem, grants)


def encrypt_column(spark: SparkSession, tables_dir: str, predicate=None) -> DataFrame:
    """Encrypt sensitive text of matching governed rows with the active key."""
    gov, keys = _tables(spark, tables_dir, "governed_facts", "keyring")
    pred = predicate if predicate is not None else (F.col("region") == "SP")
    return C.encrypt_column(gov, keys, pred)


def decrypt_for_user(spark: SparkSession, encrypted: DataFrame, tables_dir: str,
                     user_id: str = "admin") -> DataFrame:
    """Decrypt an encrypted governed table on read, behind the region filter."""
    keys, mem, grants = _tables(spark, tables_dir, "keyring", "memberships", "region_grants")
    visible = G.row_filter_by_region(encrypted, mem, grants, user_id)
    return C.decrypt_column(visible, keys).select("id", "region", "sensitive_data")


def create_governed_table(spark: SparkSession, tables_dir: str, namespace: str = "governance",
                          table: str = "governed_facts") -> DataFrame:
    """Create the namespace and typed table if absent, refill it from the
    governed data and return it read back."""
    location = f"{shared_root(spark)}/catalog/{namespace}/{table}"
    qualified = create_table(spark, namespace, table, GOVERNED_DDL, location)
    return replace_contents(spark, qualified, read_named(spark, tables_dir, "governed_facts"))


def envelope_key_rotation(spark: SparkSession, tables_dir: str, first_key: str = "k2023b", dest: str | None = None) -> DataFrame:
    """Encrypt sensitive text under a data key per region, then move the data
    keys from `first_key` to the active master key. The texts are written once."""
    dest = dest or fresh_dir(spark, "envelope")
    rows, keyring = read_named(spark, tables_dir, "governed_facts"), read_named(spark, tables_dir, "keyring")
    E.new_data_keys(rows, keyring, first_key).write.parquet(f"{dest}/data-keys-1")
    keys = spark.read.parquet(f"{dest}/data-keys-1")
    E.encrypt_by_group(rows.select("id", "region", "sensitive_data"), keys, keyring).write.parquet(f"{dest}/texts")
    E.change_master_key(keys, keyring, C.active_key_id(keyring)).write.parquet(f"{dest}/data-keys-2")
    keys = spark.read.parquet(f"{dest}/data-keys-2").withColumnRenamed("region", "_region")
    return spark.read.parquet(f"{dest}/texts").join(keys, F.col("region").eqNullSafe(F.col("_region"))).select(
        "id", "region", "sensitive_enc", "wrapped_key", "master_key_id")
