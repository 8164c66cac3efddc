"""Intermediate tables in the shared folder, which survive lost executors."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.sources.workspace import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new folder of the shared work folder and read it back.

    This cuts the lineage, computes the rows once for several readers, and
    lets adaptive execution split hot keys of later joins, because both sides
    of such a join are then plain exchanges.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, column: str) -> DataFrame:
    """Add each row's number in the order in which the table was written, the same at every read.

    The numbers have gaps. Spark reads the files of a table by size, so they
    also serve to restore the order. A table that isn't read from Parquet
    files is stored first.
    """
    try:
        places = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    except AnalysisException:
        return numbered(stored(df, "rows"), column)
    files = sorted((row["_file"] for row in places.select("_file").distinct().collect()), key=lambda name: (len(name), name))
    order = df.sparkSession.createDataFrame(list(enumerate(files)), "_number long, _file string")
    return places.join(F.broadcast(order), "_file").select(
        *df.columns, (F.shiftleft("_number", 40) + F.col("_at")).alias(column))
