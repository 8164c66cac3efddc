"""Table scans and writers.

Tables are addressed by path; the format is a parameter (Parquet by default).
Writers refuse a destination that overlaps one of the plan's inputs, because
overwriting a path that the same plan reads deletes the input first.
"""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table stored as `<tables_dir>/<name>.parquet`."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table of a tables folder."""
    return read_table(spark, table_path(tables_dir, name))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               merge_schema: bool = False, recursive: bool = False) -> DataFrame:
    """Read a stored table by path; fail with an error naming the path."""
    reader = spark.read.format(fmt)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    try:
        return reader.load(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"cannot read table at {path}: {exc}") from exc


def read_lookup_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a lookup CSV with its header; types are inferred unless a schema is given."""
    reader = spark.read.option("header", "true").option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    try:
        return reader.csv(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"cannot read lookup file {path}: {exc}") from exc


def inline_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A small dimension from literal rows, e.g. a hand-maintained lookup."""
    return spark.createDataFrame(rows, schema)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as CSV with a header, keeping surrounding white space
    and quoting with doubled quotes, so `read_wide(..., fmt="csv")` and
    `read_lookup_csv` read it back unchanged."""
    check_destination(df, path)
    (df.write.mode(mode).option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def _norm(path: str) -> str:
    p = unquote(path).rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def input_paths(df: DataFrame) -> list[str]:
    """Files the DataFrame's plan reads."""
    return list(df.inputFiles())


def overlaps(dest: str, sources) -> bool:
    """True when `dest` equals, contains or lies inside one of the sources."""
    d = _norm(dest)
    for src in sources:
        s = _norm(src)
        if s == d or s.startswith(d + "/") or d.startswith(s + "/"):
            return True
    return False


def qualified(spark: SparkSession, path: str) -> str:
    """A path with its file system and full folder, as Spark names input files."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri().toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at the path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def check_destination(df: DataFrame, dest: str, extra_sources=()) -> None:
    """Refuse to write `df` to `dest` when the destination overlaps its inputs."""
    spark = df.sparkSession
    sources = input_paths(df) + [qualified(spark, str(s)) for s in extra_sources]
    if overlaps(qualified(spark, dest), sources):
        raise ValueError(f"destination {dest} overlaps an input of the plan; write to a new path")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by=None, sort_within=None, extra_sources=()) -> None:
    """Write a table, refusing a destination that overlaps the plan's inputs.

    A failure is re-raised with the destination named.
    """
    check_destination(df, path, extra_sources)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.save(path)
    except Exception as exc:
        raise RuntimeError(f"writing table {path} failed: {exc}") from exc
