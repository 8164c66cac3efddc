"""Catalog tables: an idempotent namespace and typed table, then a refill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GOVERNED_DDL = "id BIGINT, region STRING, indicator STRING, value INT, sensitive_data STRING"


def _ident(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"bad identifier {name!r}")
    return f"`{name}`"


def create_table(spark: SparkSession, namespace: str, table: str, ddl: str, location: str,
                 fmt: str = "parquet") -> str:
    """Create the namespace and an external table with declared columns, each
    only if absent; rerunning is harmless. Returns the qualified name."""
    ns, t = _ident(namespace), _ident(table)
    loc = location.replace("'", "")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.{t} ({ddl}) USING {fmt} LOCATION '{loc}'")
    return f"{ns}.{t}"


def replace_contents(spark: SparkSession, qualified: str, data: DataFrame) -> DataFrame:
    """Overwrite the table's rows with `data`, matching columns by name and
    casting to the declared types; returns the table read back."""
    target = spark.table(qualified)
    cols = [data[f.name].cast(f.dataType).alias(f.name) for f in target.schema.fields]
    data.select(*cols).write.insertInto(qualified, overwrite=True)
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)
